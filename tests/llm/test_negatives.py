import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkstat.llm.negatives import mine_hard_negatives


def brute_force(rows, every, positives=5, negatives=3):
    """All scores of every anchor, sorted: the same result without bounds or blocks."""
    fine = [(i, l, np.floor(np.array(v, dtype=np.float64) * 256)) for i, v, l in rows
            if i is not None and l is not None and v and None not in v and np.isfinite(v).all()]
    matrix = np.array([v for _, _, v in fine])
    found = set()
    for i, label, vector in fine:
        if i % every:
            continue
        scores = (matrix @ vector).astype(int).tolist()
        ranked = sorted((-s, j, l) for s, (j, l, _) in zip(scores, fine) if j != i)
        for s, p, _ in [r for r in ranked if r[2] == label][:positives]:
            hard = [(n, -t) for t, n, l in ranked if l != label and 50 * -s <= 100 * -t <= 95 * -s][:negatives]
            found |= {(i, p, k + 1, n, -s, t) for k, (n, t) in enumerate(hard)}
    return found


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_against_all_pairs(spark, folder, request):
    frame = spark.read.parquet(f"{request.getfixturevalue(folder)}/embeddings.parquet")
    frame = frame.select("vec_id", "embedding", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"))
    got = mine_hard_negatives(frame, "vec_id", "embedding", "label", F.col("vec_id") % 50 == 0).collect()
    assert len(got) > 50 and {tuple(r) for r in got} == brute_force([tuple(r) for r in frame.collect()], 50)


def test_anchors_in_several_blocks(spark, monkeypatch):
    draw = np.random.default_rng(4)
    rows = [(i, v, i % 3) for i, v in enumerate((draw.standard_normal((300, 10)) + 0.5).round(1).tolist())]
    frame = spark.createDataFrame(rows, "id long, v array<double>, label int").repartition(5)
    monkeypatch.setattr("sparkstat.llm.negatives.ANCHOR_BLOCK", 40)
    got = mine_hard_negatives(frame, "id", "v", "label", F.col("id") % 2 == 0)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 2)


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.75, 0.0], 2), (3, [0.75, 0.5], 2), (4, None, 2),
            (5, [], 2), (6, [nan, 0.0], 2), (7, [None, 0.75], 2), (8, [0.75, 0.0], None), (None, [0.75, 0.0], 2), (9, [0.75], 2)]
    frame = spark.createDataFrame([(*r, "x", 5) for r in rows], "id long, v array<double>, label int, vector string, rank int")
    got = mine_hard_negatives(frame, "id", "v", "label", F.col("id") == 0).collect()
    assert [tuple(r) for r in sorted(got)] == [(0, 1, 1, 2, 65536, 49152), (0, 1, 2, 3, 65536, 49152)]
    assert mine_hard_negatives(frame.limit(0), "id", "v", "label", F.col("id") == 0).count() == 0
