"""Grouped weighted geometric and harmonic means (long form: one row per observation).

The per-pair rules are those of ``sparkstat.functions.means``; here the terms are summed by
a grouped aggregate, so a hot group is combined map-side and never held in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstat.functions.means import geometric_finish, geometric_term, harmonic_finish, harmonic_term


def weighted_geometric_mean(df: DataFrame, keys: Sequence[str], x: str, w: str, name: str = "wgm") -> DataFrame:
    t = geometric_term(F.col(x), F.col(w))
    agg = df.select(*keys, t.alias("_t")).groupBy(*keys).agg(
        F.sum("_t.w").alias("_w"), F.sum("_t.k").alias("_k"), F.sum("_t.l").alias("_l"),
        F.sum("_t.o").alias("_o"), F.sum("_t.z").alias("_z"),
    )
    return agg.select(*keys, geometric_finish(F.col("_w"), F.col("_k"), F.col("_l"), F.col("_o"), F.col("_z")).alias(name))


def weighted_harmonic_mean(df: DataFrame, keys: Sequence[str], x: str, w: str, name: str = "whm") -> DataFrame:
    t = harmonic_term(F.col(x), F.col(w))
    agg = df.select(*keys, t.alias("_t")).groupBy(*keys).agg(
        F.sum("_t.w").alias("_w"), F.sum("_t.k").alias("_k"), F.sum("_t.d").alias("_d"),
        F.sum("_t.z").alias("_z"),
    )
    return agg.select(*keys, harmonic_finish(F.col("_w"), F.col("_k"), F.col("_d"), F.col("_z")).alias(name))
