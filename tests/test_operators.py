import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkstat.functions.means import rowwise_geometric_mean, rowwise_harmonic_mean
from sparkstat.functions.numeric import truncate_toward_zero
from sparkstat.functions.strings import hamming_distance
from sparkstat.operators import density
from sparkstat.operators import metrics as M
from sparkstat.operators.density import gaussian_kde
from sparkstat.operators.distance import hamming_distance_counts, hamming_pairs
from sparkstat.operators.matrix import frobenius_symmetry, spectral_symmetry
from sparkstat.operators.means import weighted_geometric_mean, weighted_harmonic_mean
from sparkstat.operators.order_stats import exact_quantiles, rank_within_groups

NAN = float("nan")


def test_exact_quantiles_refinement_matches_numpy(spark):
    rng = np.random.default_rng(1)
    rows = []
    for g, n in [("hot", 3000), ("b", 7), ("c", 1), ("d", 400)]:
        vals = np.concatenate([rng.lognormal(size=n // 2), np.full(n - n // 2, 2.5)])
        vals[::97] = 1e200 if g == "hot" else vals[::97]
        rows += [(g, float(v)) for v in vals]
    rows += [("b", None), ("b", NAN)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["q1", "q2", "q3"], buckets=4, cap=5).toPandas()
    for _, r in got.iterrows():
        vals = np.array([v for g, v in rows if g == r["g"] and v is not None and not math.isnan(v)])
        assert r["_n"] == len(vals)
        for p, c in [(0.25, "q1"), (0.5, "q2"), (0.75, "q3")]:
            assert r[c] == pytest.approx(np.quantile(vals, p), rel=1e-12)


def test_rank_within_groups_matches_sort(spark):
    rng = np.random.default_rng(2)
    rows = [(int(g), float(rng.integers(0, 5)), i) for i, g in enumerate(rng.integers(0, 3, 500))]
    df = spark.createDataFrame(rows, "g long, a double, k long")
    got = rank_within_groups(df, ["g"], ["a", "k"], "pos").toPandas()
    for g, part in got.groupby("g"):
        expect = part.sort_values(["a", "k"])["k"].tolist()
        assert part.sort_values("pos")["k"].tolist() == expect
        assert sorted(part["pos"]) == list(range(len(part)))


def _matrix_rows(mid, a):
    return [(mid, i, j, float(a[i][j])) for i in range(len(a)) for j in range(len(a)) if a[i][j] != 0]


def test_matrix_symmetry_small_cases(spark):
    rows = _matrix_rows("m1", [[1, 2], [0, 1]]) + _matrix_rows("sym", [[1, 2], [2, 1]]) + _matrix_rows("anti", [[0, 1], [-1, 0]])
    rows += [("zero", 0, 0, 0.0), ("zero", 1, 1, None)]
    df = spark.createDataFrame(rows, "matrix_id string, i long, j long, v double")
    fro = {r["matrix_id"]: r["score"] for r in frobenius_symmetry(df).collect()}
    assert fro["m1"] == pytest.approx(0.585786, abs=1e-6)
    assert fro["sym"] == 1.0 and fro["anti"] == 0.0 and fro["zero"] is None
    spec = {r["matrix_id"]: r["score"] for r in spectral_symmetry(df).collect()}
    assert spec["m1"] == pytest.approx(2 / 3, abs=1e-9) and spec["zero"] is None


def test_spectral_power_iteration_agrees_with_dense(spark):
    rng = np.random.default_rng(3)
    q, _ = np.linalg.qr(rng.normal(size=(6, 6)))
    sym = q @ np.diag([10.0, 1.0, 0.5, 0.2, 0.1, 0.0]) @ q.T
    j = np.zeros((6, 6))
    for b, sigma in enumerate([5.0, 0.5, 0.1]):
        j[2 * b, 2 * b + 1], j[2 * b + 1, 2 * b] = sigma, -sigma
    a = sym + q @ j @ q.T
    df = spark.createDataFrame(_matrix_rows("m", a.tolist()), "matrix_id string, i long, j long, v double")
    dense = spectral_symmetry(df).first()["score"]
    power = spectral_symmetry(df, dense_width_cap=1, iterations=60, tol=1e-12).first()["score"]
    s, k = (a + a.T) / 2, (a - a.T) / 2
    exact = np.linalg.norm(s, 2) / (np.linalg.norm(s, 2) + np.linalg.norm(k, 2))
    assert dense == pytest.approx(exact, rel=1e-12)
    assert power == pytest.approx(exact, rel=1e-6)


MEANS = [
    ([2, 8], [1, 1], 4.0, 3.2),
    ([2, 8], [3, 1], 2.828427, 2.461538),
    ([4, NAN], [1, 1], 2.0, 8.0),
    ([4, 9], [1, NAN], 4.0, 4.0),
    ([0, 5], [1, 1], 0.0, 0.0),
    ([0, 5], [0, 1], 5.0, 5.0),
    ([-2, -8], [1, 1], 4.0, -3.2),
    ([-2, 8], [1, 1], None, -5.333333),
    ([2, 8], [0, 0], None, None),
    ([1e200, 1e200], [1, 1], 1e200, 1e200),
]


def test_weighted_means_small_cases(spark):
    rows = [(i, [float(x) for x in xs], [float(w) for w in ws]) for i, (xs, ws, _, _) in enumerate(MEANS)]
    df = spark.createDataFrame(rows, "id long, xs array<double>, ws array<double>")
    rowwise = df.select("id", rowwise_geometric_mean("xs", "ws").alias("g"), rowwise_harmonic_mean("xs", "ws").alias("h"))
    long = df.select("id", F.explode(F.arrays_zip("xs", "ws")).alias("p")).select("id", "p.xs", "p.ws")
    grouped = weighted_geometric_mean(long, ["id"], "xs", "ws", "g").join(weighted_harmonic_mean(long, ["id"], "xs", "ws", "h"), "id")
    for table in (rowwise, grouped):
        got = {r["id"]: (r["g"], r["h"]) for r in table.collect()}
        for i, (_, _, g, h) in enumerate(MEANS):
            for value, want in zip(got[i], (g, h)):
                if want is None:
                    assert value is None, (i, value)
                else:
                    assert value == pytest.approx(want, rel=1e-6), (i, value, want)


def test_rowwise_means_reject_length_mismatch(spark):
    df = spark.createDataFrame([([1.0, 2.0], [1.0])], "xs array<double>, ws array<double>")
    r = df.select(rowwise_geometric_mean("xs", "ws").alias("g"), rowwise_harmonic_mean("xs", "ws").alias("h")).first()
    assert r["g"] is None and r["h"] is None


def test_regression_metrics_small_case(spark):
    pairs = [(0.0, 0.0), (0.0, 2.0), (2.0, 1.0), (4.0, 5.0), (-4.0, -2.0)]
    df = spark.createDataFrame([("g", a, p) for a, p in pairs], "g string, actual double, predicted double")
    r = M.regression_metrics(df, ["g"]).first()
    expect = {"mse": 2, "mae": 1.2, "median_ae": 1, "r2": 0.715909, "mape": 41.666667, "smape": 35.555556, "maape": 0.548614}
    for k, v in expect.items():
        assert r[k] == pytest.approx(v, rel=1e-6), k


def test_binary_metrics_recorded_counts(spark):
    rows = [(1, 1)] * 69 + [(0, 1)] * 62 + [(0, 0)] * 63 + [(1, 0)] * 56
    df = spark.createDataFrame([("g", a, p) for a, p in rows], "g string, a int, p int")
    r = M.binary_confusion(df, ["g"], "a", "p").first()
    assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (69, 62, 63, 56)
    assert r["precision"] == pytest.approx(0.526718, rel=1e-5) and r["accuracy"] == pytest.approx(0.528)
    assert r["fscore"] == pytest.approx(0.5390625)


def test_kde_small_case(spark):
    df = spark.createDataFrame([("s", 0.0), ("s", 1.0), ("s", 3.0)], "series string, x double")
    got = gaussian_kde(df, "series", "x", grid_points=4).orderBy("grid_idx").toPandas()
    np.testing.assert_allclose(got["mass"], [0.261349, 0.293040, 0.251203, 0.194407], atol=1e-6)


def test_kde_tiny_bandwidth_still_sums_to_one(spark):
    df = spark.createDataFrame([("s", 0.0), ("s", 1e-9), ("s", 1000.0)], "series string, x double")
    got = gaussian_kde(df, "series", "x", grid_points=1000, bandwidth_factor=1e-12).toPandas()
    assert got["mass"].sum() == pytest.approx(1.0)


def test_kde_adds_up_parts_without_shuffling_grid_points(spark, monkeypatch):
    monkeypatch.setattr(density, "_PART_ROWS", 50)
    values = np.append(np.random.default_rng(3).normal(size=400), [0.5] * 30)
    df = spark.createDataFrame([("s", float(v)) for v in values], "series string, x double")
    found = gaussian_kde(df, "series", "x", grid_points=100)
    grid = np.linspace(values.min(), values.max(), 100)
    mass = np.exp(-0.5 * ((grid[:, None] - values) / (len(values) ** -0.2 * values.std(ddof=1))) ** 2).sum(axis=1)
    np.testing.assert_allclose(found.orderBy("grid_idx").toPandas()["mass"], mass / mass.sum(), rtol=1e-9)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "grid_idx" in line]


def test_hamming_fixture(spark):
    values = ["AATGC", "AATGC", "ATGCC", "CGTGC", "GGTGC", "TGTGC"]
    df = spark.createDataFrame([("p", i, v) for i, v in enumerate(values)], "panel string, seq_id long, value string")
    pairs = hamming_pairs(df, tile=2).toPandas()
    assert len(pairs) == 36
    m = {(r.seq_id_a, r.seq_id_b): r.distance for r in pairs.itertuples()}
    assert m[(0, 2)] == 3 and m[(3, 4)] == 1 and m[(2, 5)] == 4 and m[(4, 3)] == 1
    counts = {r["distance"]: r["pairs"] for r in hamming_distance_counts(df, tile=2).collect()}
    assert counts == {0: 8, 1: 6, 2: 12, 3: 4, 4: 6}
    one = spark.createDataFrame([("ABCD", "AX"), ("", "AX")], "a string, b string")
    assert [r[0] for r in one.select(hamming_distance("a", "b")).collect()] == [1, 0]


def test_distance_counts_equal_all_pairs(spark):
    values = ["", "A", "AB", "AB", "ab", "é\U0001f600b", "é\U0001f601b", "AB\0", "AB\0x", None, " AB", "B" * 300]
    df = spark.createDataFrame([(p, i, v) for p in ("p", "q", None) for i, v in enumerate(values)], "panel string, seq_id long, value string")
    df = df.where("value is not null")
    want = hamming_pairs(df, tile=4).groupBy("panel", "distance").count().collect()
    got = hamming_distance_counts(df, tile=4)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want))
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "zip_with" not in plan and "Join Inner, ((_ta" not in plan  # no row for every pair


def test_truncation(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,), (NAN,), (float("inf"),), (1e300,), (None,)], "x double")
    assert [r[0] for r in df.select(truncate_toward_zero("x")).collect()] == [2, -2, None, None, None, None]
