"""Value shift between training rows and upload batches, and the range totals behind it."""

import numpy as np
import pytest

from sparkstat.operators.drift import value_shift
from sparkstat.operators.metrics import ranking_auc
from sparkstat.operators.order_stats import totals_below
from sparkstat.plans.training import SCORING_DRIFT_SQL, scoring_drift
from tests.support import assert_frames_match, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(scoring_drift(spark, data_dir), duck(data_dir, SCORING_DRIFT_SQL), ["batch", "feature"])


def test_small_shifts(spark):
    trained = spark.createDataFrame([("f", v) for v in (1.0, 2.0, 2.0, 4.0)], "feature string, value double")
    rows = [("same", v) for v in (1.0, 2.0, 2.0, 4.0)] + [("above", 5.0), ("above", float("inf"))]
    rows += [("between", 3.0), ("none", None), ("none", float("nan"))]
    rows = spark.createDataFrame([(b, "f", v) for b, v in rows], "batch string, feature string, value double")
    got = {r["batch"]: (r["n"], r["missing"], r["outside"], r["ks"]) for r in value_shift(trained, rows, "batch").collect()}
    assert got == {"same": (4, 0, 0, 0.0), "above": (1, 1, 1, 1.0), "between": (1, 0, 0, 0.75), "none": (0, 2, 0, None)}
    untrained = value_shift(trained.limit(0), rows, "batch").where("batch = 'same'").first()
    assert (untrained["n"], untrained["outside"], untrained["ks"]) == (4, 0, None)


def test_totals_below_over_many_ranges(spark):
    rng = np.random.default_rng(5)
    rows = [(int(g != 0), i, int(n)) for i, (g, n) in enumerate(zip(rng.integers(0, 6, 3000), rng.integers(0, 9, 3000)))]
    table = spark.createDataFrame(rows, "g int, place long, n long").repartition(7)
    got = totals_below(table, ["g"], "place", ["n"]).toPandas().sort_values("place")
    for _, part in got.groupby("g"):
        assert (part["n_below"] == part["n"].cumsum() - part["n"]).all()


def test_auc_equals_all_pairs(spark):
    rng = np.random.default_rng(6)
    actual, score = rng.integers(0, 2, 300), rng.integers(0, 40, 300) / 4
    table = spark.createDataFrame([("m", int(a), float(s)) for a, s in zip(actual, score)], "model string, a int, s double")
    diff = score[actual == 1][:, None] - score[actual == 0][None]
    assert ranking_auc(table, ["model"], "a", "s").first()["auc"] == pytest.approx(((diff > 0) + (diff == 0) / 2).mean())
