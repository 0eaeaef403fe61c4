import numpy as np
import pytest

from sparkstat.operators.matrix import sum_and_nuclear_symmetry

ORDERS = {"1": 1, "-1": -1, "inf": np.inf, "-inf": -np.inf, "nuc": "nuc", "-2": -2}


def test_scores_match_dense_norms(spark):
    draw = np.random.default_rng(4)
    matrices = {name: draw.integers(-3, 4, (size, size)).astype(float) for name, size in (("a", 3), ("b", 6), ("c", 1))}
    matrices["b"][2, :] = matrices["b"][:, 2] = 0
    matrices["zero"] = np.zeros((2, 2))
    cells = [(m, i, j, float(v)) for m, a in matrices.items() for (i, j), v in np.ndenumerate(a) if v or i == j == len(a) - 1]
    cells += [("a", 0, 0, None), ("a", 0, 1, 2.0), ("a", 0, 1, -2.0)]
    found = sum_and_nuclear_symmetry(spark.createDataFrame(cells, "matrix_id string, i int, j int, v double"), singular=("nuc", "-2")).collect()
    assert len(found) == len(matrices) * len(ORDERS)
    for row in found:
        a = matrices[row["matrix_id"]]
        s, k = (np.linalg.norm(x, ORDERS[row["norm"]]) for x in ((a + a.T) / 2, (a - a.T) / 2))
        assert row["score"] == (pytest.approx(s / (s + k)) if s + k else None), row


def test_wide_matrix_keeps_its_sum_norms(spark):
    cells = spark.createDataFrame([("a", 0, 9, 1.0), ("b", 0, 1, 1.0)], "matrix_id string, i int, j int, v double")
    found = {(r["matrix_id"], r["norm"]): r["score"] for r in sum_and_nuclear_symmetry(cells, dense_width_cap=9).collect()}
    assert len(found) == 10 and found["a", "nuc"] is None and found["b", "nuc"] == found["a", "1"] == found["a", "inf"] == 0.5
