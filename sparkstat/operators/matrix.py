"""Symmetry score of sparse square matrices stored as coordinate cells (id, i, j, v).

With S = (A + A')/2 and K = (A - A')/2 the score is |S| / (|S| + |K|): 1 for a symmetric
matrix, 0 for an antisymmetric one, NULL for the zero matrix. Repeated cells are summed,
NULL values and absent cells are 0.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstat.session import materialize

DENSE_WIDTH_CAP = 2048


def _pairs(cells: DataFrame, key: str, i: str, j: str, v: str) -> DataFrame:
    """One row per unordered index pair p <= q with a_pq and a_qp (one shuffle)."""
    vi, vj, vv = F.col(i), F.col(j), F.coalesce(F.col(v), F.lit(0.0))
    return cells.groupBy(key, F.least(vi, vj).alias("_p"), F.greatest(vi, vj).alias("_q")).agg(
        F.sum(F.when(vi <= vj, vv).otherwise(0.0)).alias("_apq"),
        F.sum(F.when(vi > vj, vv).otherwise(0.0)).alias("_aqp"),
    )


def frobenius_symmetry(cells: DataFrame, key: str = "matrix_id", i: str = "i", j: str = "j", v: str = "v") -> DataFrame:
    pairs = _pairs(cells, key, i, j, v)
    diag = F.col("_p") == F.col("_q")
    s = (F.col("_apq") + F.col("_aqp")) / 2
    k = (F.col("_apq") - F.col("_aqp")) / 2
    s2 = F.when(diag, F.col("_apq") * F.col("_apq")).otherwise(2 * s * s)
    k2 = F.when(diag, F.lit(0.0)).otherwise(2 * k * k)
    norms = pairs.groupBy(key).agg(F.sqrt(F.sum(s2)).alias("_s"), F.sqrt(F.sum(k2)).alias("_k"))
    return norms.select(key, F.try_divide(F.col("_s"), F.col("_s") + F.col("_k")).alias("score"))


def _parts(cells: DataFrame, key: str, i: str, j: str, v: str) -> DataFrame:
    """Entries of S and K in coordinate form: (key, r, c, s, k), both orientations."""
    pairs = _pairs(cells, key, i, j, v)
    diag = F.col("_p") == F.col("_q")
    s = F.when(diag, F.col("_apq")).otherwise((F.col("_apq") + F.col("_aqp")) / 2)
    k = F.when(diag, F.lit(0.0)).otherwise((F.col("_apq") - F.col("_aqp")) / 2)
    upper = pairs.select(key, F.col("_p").alias("r"), F.col("_q").alias("c"), s.alias("s"), k.alias("k"))
    lower = pairs.filter(F.col("_p") != F.col("_q")).select(
        key, F.col("_q").alias("r"), F.col("_p").alias("c"), s.alias("s"), (-k).alias("k")
    )
    return upper.unionByName(lower)


#: Norms that need the singular values, and how NumPy calls them.
SINGULAR_NORMS = {"2": 2, "-2": -2, "nuc": "nuc"}


def _dense_norms(order: int | str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Norms of S and K of one matrix, from its cells."""
    return lambda cells: _norms(cells, order)


def _norms(pdf: pd.DataFrame, order: int | str) -> pd.DataFrame:
    n = int(max(pdf["r"].max(), pdf["c"].max())) + 1
    s = np.zeros((n, n))
    k = np.zeros((n, n))
    r = pdf["r"].to_numpy(dtype=np.int64)
    c = pdf["c"].to_numpy(dtype=np.int64)
    s[r, c] = pdf["s"].to_numpy()
    k[r, c] = pdf["k"].to_numpy()
    return pd.DataFrame(
        {"_id": [pdf["_id"].iloc[0]], "_s": [float(np.linalg.norm(s, order))], "_k": [float(np.linalg.norm(k, order))]}
    )


def _power_norms(parts: DataFrame, key: str, value: str, iterations: int, tol: float) -> DataFrame:
    """Largest singular value of each matrix by distributed power iteration on M'M."""
    m = parts.select(key, "r", "c", F.col(value).alias("_a")).filter(F.col("_a") != 0)
    m = materialize(m)
    x = materialize(
        m.select(key, F.col("c").alias("idx")).distinct().withColumn(
            "x", F.lit(1.0) + F.abs(F.hash(key, "idx")) % 97 / 1000.0
        )
    )
    prev = None
    est = None
    for _ in range(iterations):
        y = m.join(x.withColumnRenamed("idx", "c"), [key, "c"]).groupBy(key, F.col("r").alias("idx")).agg(
            F.sum(F.col("_a") * F.col("x")).alias("x")
        )
        z = m.join(y.withColumnRenamed("idx", "r"), [key, "r"]).groupBy(key, F.col("c").alias("idx")).agg(
            F.sum(F.col("_a") * F.col("x")).alias("x")
        )
        xn = x.groupBy(key).agg(F.sum(F.col("x") * F.col("x")).alias("_xx"))
        zx = z.join(x.withColumnRenamed("x", "_x0"), [key, "idx"]).groupBy(key).agg(
            F.sum(F.col("x") * F.col("_x0")).alias("_zx")
        )
        zn = z.groupBy(key).agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("_zn"))
        est = materialize(zx.join(xn, key).select(key, F.sqrt(F.col("_zx") / F.col("_xx")).alias("_sigma")))
        x = materialize(z.join(zn, key).select(key, "idx", (F.col("x") / F.col("_zn")).alias("x")))
        if prev is not None:
            worst = (
                est.join(prev.withColumnRenamed("_sigma", "_prev"), key)
                .select(F.max(F.abs(F.col("_sigma") - F.col("_prev")) / F.col("_sigma")).alias("d"))
                .first()["d"]
            )
            if worst is None or worst < tol:
                break
        prev = est
    else:
        raise RuntimeError(f"spectral norms did not settle within {iterations} iterations")
    return est


def spectral_symmetry(
    cells: DataFrame,
    key: str = "matrix_id",
    i: str = "i",
    j: str = "j",
    v: str = "v",
    dense_width_cap: int = DENSE_WIDTH_CAP,
    iterations: int = 500,
    tol: float = 1e-12,
) -> DataFrame:
    """Score with the spectral norm (largest singular value).

    Matrices up to ``dense_width_cap`` wide are solved exactly per matrix from their
    (bounded) cells; wider ones use distributed power iteration on M'M.
    """
    parts = materialize(_parts(cells, key, i, j, v))
    width = parts.groupBy(key).agg((F.max(F.greatest("r", "c")) + 1).alias("_width"))
    sized = parts.join(width, key)
    small = sized.filter(F.col("_width") <= dense_width_cap).select(
        F.col(key).alias("_id"), "r", "c", "s", "k"
    )
    dense = small.groupBy("_id").applyInPandas(_dense_norms(2), "_id string, _s double, _k double")
    dense = dense.withColumnRenamed("_id", key)
    wide = sized.filter(F.col("_width") > dense_width_cap).drop("_width")
    all_ids = width.select(key)
    if wide.take(1):
        s_norm = _power_norms(wide, key, "s", iterations, tol).withColumnRenamed("_sigma", "_s")
        k_norm = _power_norms(wide, key, "k", iterations, tol).withColumnRenamed("_sigma", "_k")
        ids = wide.select(key).distinct()
        big = ids.join(s_norm, key, "left").join(k_norm, key, "left").select(
            key, F.coalesce("_s", F.lit(0.0)).alias("_s"), F.coalesce("_k", F.lit(0.0)).alias("_k")
        )
        dense = dense.unionByName(big)
    out = all_ids.join(dense, key, "left")
    return out.select(key, F.try_divide(F.col("_s"), F.col("_s") + F.col("_k")).alias("score"))


def sum_and_nuclear_symmetry(
    cells: DataFrame,
    key: str = "matrix_id",
    i: str = "i",
    j: str = "j",
    v: str = "v",
    dense_width_cap: int = DENSE_WIDTH_CAP,
    singular: tuple[str, ...] = ("nuc",),
) -> DataFrame:
    """Scores under the norms 1, -1, inf, -inf and those in ``singular``, one row per matrix and ``norm``.

    1 and -1 are the largest and smallest column sum of absolute values, inf and -inf those of
    the rows, which are equal here because S is symmetric and K antisymmetric. Rows and columns
    without cells count with sum 0, at any width. ``singular`` may name nuc, 2 and -2: the sum,
    the largest and the smallest of the singular values. They need a whole matrix in one task,
    so for matrices wider than ``dense_width_cap`` these scores are null.
    """
    parts = materialize(_parts(cells, key, i, j, v))
    sums = parts.groupBy(key, "c").agg(F.sum(F.abs("s")).alias("_s"), F.sum(F.abs("k")).alias("_k"))
    full = F.count(F.lit(1)) == F.max("c") + 1
    ends = sums.groupBy(key).agg(
        F.struct(F.max("_s").alias("_s"), F.max("_k").alias("_k")).alias("_most"),
        F.struct(*[F.when(full, F.min(x)).otherwise(0.0).alias(x) for x in ("_s", "_k")]).alias("_least"),
    )
    norms = {"1": "_most", "inf": "_most", "-1": "_least", "-inf": "_least"}
    named = F.array(*[F.struct(F.lit(n).alias("norm"), F.col(c).alias("_n")) for n, c in norms.items()])
    summed = ends.select(key, F.inline(named)).select(key, "norm", "_n._s", "_n._k")
    widths = parts.groupBy(key).agg((F.max("c") + 1).alias("_width"))
    narrow = parts.join(widths.where(F.col("_width") <= dense_width_cap), key).select(F.col(key).alias("_id"), "r", "c", "s", "k")
    both = summed
    for name in singular:
        found = narrow.groupBy("_id").applyInPandas(
            _dense_norms(SINGULAR_NORMS[name]), "_id string, _s double, _k double")
        found = widths.select(key).join(found.withColumnRenamed("_id", key), key, "left")
        both = both.unionByName(found.withColumn("norm", F.lit(name)))
    return both.select(key, "norm", F.try_divide(F.col("_s"), F.col("_s") + F.col("_k")).alias("score"))
