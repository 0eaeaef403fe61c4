"""Repeatable random selection and exact-size splits keyed by a seeded hash of the row key.

A row's random draw is the first 13 hex digits (52 bits) of md5(seed | salt | key) as an
integer, so membership never depends on partitioning or row order, and DuckDB or any
other engine can recompute it. Ties in the draw are broken by the key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkstat.operators.order_stats import rank_within_groups


def draw(seed: int, key: Column, *salt: Column) -> Column:
    """Seeded 52-bit hash of ``salt`` and ``key``."""
    parts = [F.lit(str(seed))] + [s.cast("string") for s in salt] + [key.cast("string")]
    return F.conv(F.substring(F.md5(F.concat_ws("|", *parts)), 1, 13), 16, 10).cast("long")


def ceil_share(n: Column, share: float) -> Column:
    """ceil(share * n) in exact integer arithmetic (no floating error at whole numbers)."""
    fr = Fraction(share).limit_denominator(1_000_000)
    return F.floor((n * F.lit(fr.numerator) + F.lit(fr.denominator - 1)) / F.lit(fr.denominator)).cast("long")


def floor_share(n: Column, share: float) -> Column:
    fr = Fraction(share).limit_denominator(1_000_000)
    return F.floor(n * F.lit(fr.numerator) / F.lit(fr.denominator)).cast("long")


def stratified_quotas(counts: DataFrame, label: str, n: str, share: float) -> DataFrame:
    """How many rows of each class to draw (``_q``), together exactly ceil(share * all rows).

    Every class gets its share rounded down; the rows still missing go to the classes with the
    largest remainders, ties to the smaller label. ``counts`` has one row per class.
    """
    fr = Fraction(share).limit_denominator(1_000_000)
    everything = Window.partitionBy(F.lit(0))
    q = counts.select(
        label,
        F.floor(F.col(n) * fr.numerator / fr.denominator).cast("long").alias("_base"),
        F.pmod(F.col(n) * fr.numerator, F.lit(fr.denominator)).alias("_rem"),
        ceil_share(F.sum(n).over(everything), share).alias("_total"),
    )
    q = q.withColumn("_left", F.col("_total") - F.sum("_base").over(everything))
    q = q.withColumn("_order", F.row_number().over(everything.orderBy(F.desc("_rem"), label)))
    return q.select(label, (F.col("_base") + F.when(F.col("_order") <= F.col("_left"), 1).otherwise(0)).alias("_q"))


def first_k_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` smallest rows of each group by ``order`` (unique within a group), ranked 0..k-1.

    Small k runs as k algebraic min-passes (a hot group is combined map-side); large k uses
    the range-partitioned ranking.
    """
    keys, order = list(keys), list(order)
    if k > 8:
        ranked = rank_within_groups(df, keys, order, rank_col)
        return ranked.filter(F.col(rank_col) < k).withColumn(rank_col, F.col(rank_col).cast("int"))
    picked = None
    rest = df
    payload = [c for c in df.columns if c not in keys]
    for r in range(k):
        best = rest.groupBy(*keys).agg(F.min(F.struct(*order, *[c for c in payload if c not in order])).alias("_b"))
        best = best.select(*keys, "_b.*").withColumn(rank_col, F.lit(r))
        picked = best if picked is None else picked.unionByName(best)
        rest = rest.join(best.select(*keys, *order), keys + order, "left_anti")
    return picked.select(*df.columns, rank_col)


def holdout_membership(
    df: DataFrame,
    key: str,
    share: float,
    seed: int,
    groups: Sequence[str] = (),
    quota: Callable[[Column], Column] | DataFrame | None = None,
    inside: str = "validation",
    outside: str = "train",
    salt: Sequence[Column] = (),
) -> DataFrame:
    """Mark exactly ``ceil(share * n)`` rows of each group (or ``quota``) with ``inside``.

    Rows are ranked by (draw, key) inside each group; the first ``quota`` rows are inside.
    ``quota`` is a function of the group row count, or a table of ``groups + ['_q']``.
    """
    groups = list(groups)
    drawn = df.withColumn("_h", draw(seed, F.col(key), *salt))
    join_keys = groups or ["_all"]
    if not groups:
        drawn = drawn.withColumn("_all", F.lit(0))
    if isinstance(quota, DataFrame):
        counts = quota.withColumn("_all", F.lit(0)) if not groups else quota
    else:
        counts = drawn.groupBy(*join_keys).agg(F.count(F.lit(1)).alias("_n"))
        rule = quota if quota is not None else (lambda n: ceil_share(n, share))
        counts = counts.withColumn("_q", rule(F.col("_n")))
    ranked = rank_within_groups(drawn, groups, ["_h", key], "_pos")
    joined = ranked.join(counts.select(*join_keys, "_q"), join_keys)
    return joined.withColumn(
        "split", F.when(F.col("_pos") < F.col("_q"), F.lit(inside)).otherwise(F.lit(outside))
    ).drop("_h", "_pos", "_q", "_all")
