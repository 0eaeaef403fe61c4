import numpy as np
import pytest

from sparkstat.llm import jobs
from sparkstat.llm.embeddings import near_duplicate_vectors
from tests.llm.test_simhash import reachable


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_all_pairs(spark, folder, request):
    data = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{data}/embeddings.parquet").select("vec_id", "embedding").collect()]
    fine = [(i, v) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]
    ids, unit = np.array([i for i, _ in fine]), np.array([v for _, v in fine])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    place = {i: n for n, i in enumerate(ids.tolist())}
    want = reachable(place, lambda i: ids[near[place[i]]].tolist())
    got = jobs.near_duplicate_embeddings(spark, data).toPandas()
    assert len(got) == len(rows)
    links = {i: near[n].sum() - 1 for i, n in place.items()}
    exact = sum(links.values())
    found = sum(got["n_links"])
    assert 0.98 * exact <= found <= exact
    assert (got["n_links"] <= got["vec_id"].map(lambda i: links.get(i, 0))).all()
    assert (got["component_id"] == got["vec_id"].map(lambda i: want.get(i, i))).mean() > 0.99
    assert (got["kept"] == (got["vec_id"] == got["component_id"])).all()


@pytest.mark.parametrize("width, spread", [(64, 4.0), (24, 3.3)])
def test_recall_at_the_threshold(spark, width, spread):
    draw = np.random.default_rng(2)
    base, other = draw.standard_normal((2, 400, width))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    other -= (other * base).sum(axis=1, keepdims=True) * base
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    vectors = np.concatenate([base, 3 * (0.951 * base + np.sqrt(1 - 0.951**2) * other)])
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "id long, v array<double>")
    assert near_duplicate_vectors(frame, "id", "v", spread=spread).where("n_links > 0").count() >= 0.95 * 800


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0]), (4, None), (5, []), (6, [0.0, 0.0]), (7, [nan, 1.0]),
            (8, [None, 1.0]), (9, [1.0, 0.0, 0.0]), (10, [float("inf"), 1.0]), (None, [0.0, 1.0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "id long, v array<double>, n_links string")
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in near_duplicate_vectors(frame, "id", "v").collect()}
    assert got[1] == got[2] == got[3] == (2, 1) and len(got) == len(rows)
    assert all(got[i] == (0, i) for i in (4, 5, 6, 7, 8, 9, 10, None))
    assert near_duplicate_vectors(frame.limit(0), "id", "v").count() == 0
