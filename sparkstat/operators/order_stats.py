"""Exact order statistics and within-group ranks that never gather a whole group in one task.

``exact_quantiles`` finds the k-th smallest value of every group by histogram refinement:
each pass counts the values of each group into a fixed number of equal-width buckets
(an algebraic aggregate, so a hot group is spread over all tasks by map-side combining),
keeps only the bucket that holds the wanted rank, and repeats on that bucket's range.
When the remaining candidates are few (at most ``cap`` values) they are sorted exactly.
Each pass shrinks the range by the bucket count, so a handful of passes suffice.

``rank_within_groups`` numbers rows inside groups by a sort key with a range-partitioned
global sort (balanced even when one group holds most rows, because the sort key includes
the order columns) plus a small table of per-partition offsets. ``totals_below`` adds up
columns in the same way.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkstat.session import materialize


_BUCKETS = 4096
# At most this many values of one group (1.6 MB of doubles) are ever sorted in one task.
_CAP = 200_000


def _bucket(v: Column, lo: Column, hi: Column, buckets: int, by_sign: bool) -> Column:
    """The bucket of ``v`` in its range; the smallest and largest value never share one, so that
    every pass narrows the range.

    Buckets have equal widths, or equal ratios where the range spans many magnitudes. After
    the first pass, a range around zero is split by sign to reach such a range.
    """
    def even(x: Column, low: Column, high: Column) -> Column:
        return F.floor(F.try_divide(x / 2 - low / 2, high / 2 - low / 2) * buckets)

    spread = F.greatest(F.abs(lo), F.abs(hi)) / buckets > F.least(F.abs(lo), F.abs(hi))
    ratio = F.when(lo > 0, even(F.log(v), F.log(lo), F.log(hi))).otherwise(even(-F.log(-v), -F.log(-lo), -F.log(-hi)))
    inner = F.when(((lo > 0) | (hi < 0)) & spread, ratio)
    if by_sign:
        inner = inner.when((lo <= 0) & (hi >= 0), F.signum(v) + 1)
    inner = F.coalesce(inner.otherwise(even(v, lo, hi)), F.lit(1))
    inside = F.greatest(F.least(inner, F.lit(buckets - 1)), F.lit(0))
    return F.when(v == lo, F.lit(0)).when(v == hi, F.lit(buckets - 1)).otherwise(inside).cast("int")


def _refine(v: DataFrame, keys: list[str], state: DataFrame, buckets: int, cap: int) -> DataFrame:
    """Narrow each (group, rank) range until it holds one value or at most ``cap`` values."""
    settled = []
    for step in itertools.count():
        flags = state.agg(
            F.max(F.when(F.col("_lo") == F.col("_hi"), 1).otherwise(0)).alias("done"),
            F.max(F.when((F.col("_lo") < F.col("_hi")) & (F.col("_cnt") <= cap), 1).otherwise(0)).alias("small"),
            F.max(F.when((F.col("_lo") < F.col("_hi")) & (F.col("_cnt") > cap), 1).otherwise(0)).alias("big"),
        ).first()
        if flags is None:
            break
        if flags["done"]:
            settled.append(
                state.filter(F.col("_lo") == F.col("_hi")).select(*keys, "_r", F.col("_lo").alias("_val"))
            )
        if flags["small"]:
            small = state.filter((F.col("_lo") < F.col("_hi")) & (F.col("_cnt") <= cap))
            cand = (
                v.join(small.select(*keys, "_r", "_lo", "_hi", "_rel"), keys)
                .filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
                .groupBy(*keys, "_r", "_rel")
                .agg(F.sort_array(F.collect_list("_v")).alias("_vals"))
            )
            settled.append(
                cand.select(*keys, "_r", F.element_at("_vals", F.col("_rel").cast("int") + 1).alias("_val"))
            )
        if not flags["big"]:
            break
        big = state.filter((F.col("_lo") < F.col("_hi")) & (F.col("_cnt") > cap))
        ranges = big.select(*keys, "_lo", "_hi").distinct()
        bucket = _bucket(F.col("_v"), F.col("_lo"), F.col("_hi"), buckets, by_sign=step > 0)
        hist = (
            v.join(ranges, keys)
            .filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
            .withColumn("_b", bucket)
            .groupBy(*keys, "_lo", "_hi", "_b")
            .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax"))
        )
        w = Window.partitionBy(*keys, "_lo", "_hi").orderBy("_b").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        hist = hist.withColumn("_cum", F.sum("_c").over(w))
        state = materialize(
            big.join(hist, keys + ["_lo", "_hi"])
            .filter((F.col("_cum") - F.col("_c") <= F.col("_rel")) & (F.col("_rel") < F.col("_cum")))
            .select(
                *keys, "_r",
                F.col("_bmin").alias("_lo"), F.col("_bmax").alias("_hi"),
                (F.col("_rel") - (F.col("_cum") - F.col("_c"))).alias("_rel"),
                F.col("_c").alias("_cnt"),
            )
        )
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def kth_smallest(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: DataFrame,
    rank: str = "_rank",
    buckets: int = _BUCKETS,
    cap: int = _CAP,
) -> DataFrame:
    """For every row of ``ranks`` (keys, rank), the value of 0-based rank ``rank`` in its group.

    ``values`` must hold non-NULL, non-NaN doubles in column ``value``. Returns
    ``keys + [rank, '_val']``.
    """
    keys = list(keys)
    v = values.select(*keys, F.col(value).cast("double").alias("_v"))
    stats = v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    state = materialize(
        ranks.select(*keys, F.col(rank).cast("long").alias("_r"))
        .join(stats, keys)
        .select(*keys, "_r", "_lo", "_hi", F.col("_r").alias("_rel"), "_cnt")
    )
    return _refine(v, keys, state, buckets, cap).withColumnRenamed("_r", rank)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    buckets: int = _BUCKETS,
    cap: int = _CAP,
) -> DataFrame:
    """Exact quantiles per group with linear interpolation at position p (n - 1).

    NULL and NaN values are ignored. The median of an even count is the mean of the two
    middle values. Returns ``keys + ['_n'] + names``; groups without values are absent.
    """
    keys = list(keys)
    v = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    stats = v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    pos = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    rank_list = F.array_distinct(
        F.array(*[F.floor(p).cast("long") for p in pos], *[F.ceil(p).cast("long") for p in pos])
    )
    state = materialize(
        stats.select(*keys, "_n", "_lo", "_hi", F.explode(rank_list).alias("_r")).select(
            *keys, "_r", "_lo", "_hi", F.col("_r").alias("_rel"), F.col("_n").alias("_cnt")
        )
    )
    counts = state.groupBy(*keys).agg(F.max("_cnt").alias("_n"))
    found = _refine(v, keys, state, buckets, cap)
    table = found.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("_r", "_val"))).alias("_m")
    )
    out = counts.join(table, keys)
    cols = []
    for p, name in zip(probs, names):
        position = F.lit(float(p)) * (F.col("_n") - 1)
        lo_r, hi_r = F.floor(position).cast("long"), F.ceil(position).cast("long")
        lo_v, hi_v = F.element_at("_m", lo_r), F.element_at("_m", hi_r)
        frac = position - F.floor(position)
        cols.append(
            F.when(lo_r == hi_r, lo_v).otherwise(lo_v + (hi_v - lo_v) * frac).alias(name)
        )
    return out.select(*keys, "_n", *cols)


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rank_col: str = "pos"
) -> DataFrame:
    """Add ``rank_col``: the 0-based position of each row inside its group by ``order``.

    ``order`` should make rows unique within a group (end it with a key column) so the
    numbering is deterministic. The sorted rows are stored once in the checkpoint folder, so
    partition layout and offsets stay consistent if a task is retried.
    """
    keys, order = list(keys), list(order)
    sort_cols = keys + order
    ordered = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_p", F.spark_partition_id())
        .withColumn("_m", F.monotonically_increasing_id())
    )
    ordered = materialize(ordered)
    offsets = ordered.groupBy(*keys, "_p").agg(
        F.count(F.lit(1)).alias("_c"), F.min("_m").alias("_m0")
    )
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy("_p")
    offsets = offsets.withColumn("_off", F.sum("_c").over(w) - F.col("_c"))
    return (
        ordered.join(offsets.select(*keys, "_p", "_off", "_m0"), keys + ["_p"])
        .withColumn(rank_col, F.col("_off") + F.col("_m") - F.col("_m0"))
        .drop("_p", "_m", "_off", "_m0")
    )


def totals_below(df: DataFrame, keys: Sequence[str], order: str, sums: Sequence[str]) -> DataFrame:
    """Add ``<column>_below`` for each of ``sums``: its total over the group's rows with a smaller ``order``.

    ``order`` must be unique within a group. Rows are split into ranges, so that a group of any
    size is added up by many tasks; a small table holds what lies below each range.
    """
    keys = list(keys)
    ranges = materialize(df.repartitionByRange(*keys, order).withColumn("_p", F.spark_partition_id()))
    lower = Window.partitionBy(*keys).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys, "_p").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy(*keys, "_p").agg(*[F.sum(c).alias(f"_o_{c}") for c in sums]).select(
        *keys, "_p", *[F.coalesce(F.sum(f"_o_{c}").over(lower), F.lit(0)).alias(f"_o_{c}") for c in sums])
    added = ranges.withColumns({f"{c}_below": F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in sums})
    return added.join(offsets, keys + ["_p"]).select(
        *df.columns, *[(F.col(f"{c}_below") + F.col(f"_o_{c}")).alias(f"{c}_below") for c in sums])
