"""Equal-width histograms per group with every bin present."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(
    df: DataFrame, keys: Sequence[str], value: str, bins: int, weight: str | None = None
) -> DataFrame:
    """Bins of equal width from each group's minimum to maximum.

    Bin b holds lo + b w <= x < lo + (b + 1) w and the last bin also holds the maximum.
    When every value of a group is equal the range is widened by 0.5 each way. A value's
    bin is the number of inner edges lo + k w (k = 1 .. bins-1) at or below it, which is the
    definition itself, so edge values never move because of division rounding.
    ``weight`` names a count column when rows stand for several equal values.
    Returns keys, bin, lower, upper, n with zero counts for empty bins.
    """
    keys = list(keys)
    x = F.col(value)
    wt = F.col(weight) if weight else F.lit(1)
    vals = df.select(*keys, x.cast("double").alias("_x"), wt.cast("long").alias("_wt"))
    rng = vals.groupBy(*keys).agg(F.min("_x").alias("_mn"), F.max("_x").alias("_mx"))
    same = F.col("_mn") == F.col("_mx")
    rng = rng.select(
        *keys,
        F.when(same, F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(same, F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    def edge(k):
        return F.col("_lo") + F.lit(k) * F.col("_w")

    b = sum((F.when(edge(k) <= F.col("_x"), 1).otherwise(0) for k in range(1, bins)), F.lit(0))
    counts = (
        vals.join(rng, keys)
        .withColumn("bin", b.cast("int"))
        .groupBy(*keys, "bin")
        .agg(F.sum("_wt").alias("n"))
    )
    grid = rng.select(*keys, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        grid.join(counts, keys + ["bin"], "left")
        .select(
            *keys,
            "bin",
            (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
            (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        )
    )
