import math

import pytest

from sparkstat.plans.experiments import classify_points, train_validate
from sparkstat.plans.points import parsed_points


def test_classifier_beats_majority(spark, sf0001):
    rows = classify_points(spark, sf0001, iterations=2, trees=20).collect()
    found = {(r["model"], r["iteration"], r["split"], r["metric"]): r for r in rows}
    assert len(found) == len(rows) == 16
    n = parsed_points(spark, sf0001).where("yc in (0, 1)").count()
    for (model, _, split, metric), row in found.items():
        assert row["n_rows"] == (math.ceil(0.3 * n) if split == "validation" else n - math.ceil(0.3 * n))
        if metric == "roc_auc":
            assert row["value"] == 0.5 if model == "baseline" else row["value"] > 0.5


def test_unsuitable_models_are_errors(spark, sf0001):
    with pytest.raises(ValueError):
        classify_points(spark, sf0001, models=("linear",))
    with pytest.raises(ValueError):
        train_validate(spark, sf0001, models=("linear", "nearest"), iterations=1)
