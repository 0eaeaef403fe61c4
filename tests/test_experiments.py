"""Whole experiments, against the same steps in NumPy."""

import numpy as np
import pytest

from sparkstat.plans import experiments as E
from sparkstat.plans import training as TR
from tests.support import duck

TREES = 20


def fitted(train_x, train_y, x):
    mean, spread = train_x.mean(axis=0), train_x.std(axis=0)
    columns = lambda m: np.hstack([np.ones((len(m), 1)), (m - mean) / np.where(spread > 0, spread, 1)])
    return columns(x) @ np.linalg.lstsq(columns(train_x), train_y, rcond=None)[0]


def test_repeated_holdout(spark, sf0001):
    got = E.train_validate(spark, sf0001, models=["linear", "extra_trees", "poly_svr", "boosted", "baseline"], iterations=2, trees=TREES).toPandas()
    assert len(got) == 5 * 2 * 2 * 7
    value = got.set_index(["model", "iteration", "split", "metric"])["value"]
    rows = duck(sf0001, TR.CLEAN_TRAINING_SQL).merge(TR.repeated_holdout(spark, sf0001, 2).toPandas(), on="row_id")
    for i, part in rows.groupby("iteration"):
        x, y, learn = np.vstack(part["features"]), part["label"].to_numpy(), (part["split"] == "train").to_numpy()
        miss = fitted(x[learn], y[learn], x) - y
        for split, own in (("train", learn), ("validation", ~learn)):
            assert np.isclose(value["linear", i, split, "mse"], (miss[own] ** 2).mean())
            assert np.isclose(value["linear", i, split, "median_ae"], np.median(np.abs(miss[own])))
        assert np.isclose(value["baseline", i, "train", "mse"], ((y[learn] - y[~learn].mean()) ** 2).mean())
        assert abs(value["baseline", i, "validation", "r2"]) < 1e-9
        for model in ("linear", "extra_trees", "boosted"):
            assert value[model, i, "validation", "mse"] < 0.5 * value["baseline", i, "validation", "mse"]


def test_errors_on_later_outcomes(spark, sf0001):
    got = E.outcome_errors(spark, sf0001, trees=TREES).toPandas()
    assert len(got) == 2 * 3 * 2 * 7
    value = got.set_index(["setting", "model", "split", "metric"])
    usable = "[x FOR x IN v IF x IS NOT NULL AND isfinite(x)]"
    tables = [f"SELECT row_id, v, {usable} AS u, y FROM (SELECT DISTINCT row_id, list_concat([f1, f5, f6, f7, f9], {{emb}}) v, y FROM {source}) WHERE isfinite(y)"
              for source in ("train_rows", "score_rows JOIN (SELECT DISTINCT row_id, y FROM score_outcomes) USING (row_id)")]
    for setting, emb, width in (("plain", "[]", 5), ("svd1_pca3", "emb", 13)):
        (x, y), (later_x, later_y) = (
            (np.vstack(t["u"]), t["y"].to_numpy())
            for t in (duck(sf0001, f"SELECT * FROM ({q.format(emb=emb)}) WHERE len(v) = {width} AND len(u) = {width}") for q in tables))
        if width == 13:
            top = np.linalg.svd(x, full_matrices=False)[2][:1]
            x, later_x = x - x @ top.T @ top, later_x - later_x @ top.T @ top
            middle = x[:, 5:].mean(axis=0)
            axes = np.linalg.svd(x[:, 5:] - middle, full_matrices=False)[2][:3]
            x, later_x = (np.hstack([m[:, :5], (m[:, 5:] - middle) @ axes.T]) for m in (x, later_x))
        for split, rows, actual in (("train", x, y), ("outcome", later_x, later_y)):
            assert value.loc[(setting, "linear", split, "mse"), "n_rows"] == len(actual)
            assert np.isclose(value.loc[(setting, "linear", split, "mse"), "value"], ((fitted(x, y, rows) - actual) ** 2).mean())
            assert np.isclose(value.loc[(setting, "baseline", split, "mae"), "value"], np.abs(y.mean() - actual).mean())
        assert value.loc[(setting, "extra_trees", "outcome", "mse"), "value"] < value.loc[(setting, "baseline", "outcome", "mse"), "value"]


def test_sweeps_take_any_model(spark, sf0001):
    plain = E.svd_sweep(spark, sf0001, ks=(0,), iterations=2, models=["linear", "boosted"]).toPandas()
    named = E.variation_sweep(spark, sf0001, variations=[("all", ())], iterations=2, models=["linear"]).toPandas()
    assert set(plain["model"]) == {"linear", "boosted"}
    named = named[(named["split"] == "validation") & (named["metric"] == "mse")]
    assert np.isclose(plain[(plain["model"] == "linear") & (plain["metric"] == "mse")]["mean"].item(), named["mean"].item())
