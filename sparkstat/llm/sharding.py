"""Assign records to shards by rendezvous hashing, with gapless positions inside each shard."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sparkstat.llm.textbatch import column, map_batches, without
from sparkstat.session import materialize


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard that wins the weighted draw of this key.

    Each shard draws ``-ln(u) / weight`` from a hash of key and shard number, and the smallest
    draw wins. A further shard changes no other draw, so records move only into it; a shard's
    expected share is its weight over the sum. Null keys all draw alike and share one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    name = F.coalesce(F.concat(F.lit("k"), key.cast("string")), F.lit(""))

    def draw(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(name, F.lit(shard)), 11)
        return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(float(weight))

    draws = [F.struct(draw(i, w).alias("draw"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    return (draws[0] if len(draws) == 1 else F.least(*draws))["shard"]


def number_within(df: DataFrame, group: str, slot: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, in storage order.

    Tasks count their own rows per group while writing the rows once; only the counts, one
    per task and group, are summed up, so a group of any size stays spread over all tasks.
    """
    names = without(df.columns, [slot])
    source = df.select(*[column(n) for n in names], F.spark_partition_id().cast("long").alias("__part"))
    schema = StructType(source.schema.fields + [StructField("__place", LongType())])
    at = names.index(group)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        seen: dict = {}
        for batch in batches:
            values = batch.column(at).dictionary_encode()
            codes = values.indices.fill_null(len(values.dictionary)).to_numpy(zero_copy_only=False)
            place = np.empty(len(codes), dtype=np.int64)
            for code, value in enumerate([*values.dictionary.to_pylist(), None]):
                rows = np.flatnonzero(codes == code)
                place[rows] = seen.get(value, 0) + np.arange(len(rows))
                seen[value] = seen.get(value, 0) + len(rows)
            yield [*batch.columns, pa.array(place)]

    stored = materialize(map_batches(source, places, schema))
    key = column(group)
    counts = stored.groupBy(key.alias("__group"), F.col("__part").alias("__of")).agg(F.count("*").alias("__n"))
    order = Window.partitionBy("__group").orderBy("__of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(
        counts.select("__group", "__of", F.coalesce(F.sum("__n").over(order), F.lit(0)).alias("__before"))
    )
    joined = stored.join(offsets, key.eqNullSafe(F.col("__group")) & (F.col("__part") == F.col("__of")))
    return joined.select(*[column(n) for n in names], (F.col("__before") + F.col("__place")).alias(slot))


def shard_records(df: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one more shard of mean weight) and ``slot``.

    The key and the weights alone decide the shard. Records with equal keys stay together,
    null keys included. An empty table gives an empty result. ``write_shards`` stores it.
    """
    names = without(df.columns, ["shard", "grown_shard", "slot"])
    grown = [*weights, sum(weights) / len(weights)]
    placed = df.select(
        *[column(n) for n in names],
        rendezvous_shard(column(key), weights).cast("int").alias("shard"),
        rendezvous_shard(column(key), grown).cast("int").alias("grown_shard"),
    )
    return number_within(placed, "shard")


def write_shards(df: DataFrame, key: str, weights: Sequence[float], path: str) -> None:
    """Write the records as Parquet folders ``shard=0``, ``shard=1`` and so on."""
    names = without(df.columns, ["shard"])
    shard = rendezvous_shard(column(key), weights).cast("int").alias("shard")
    df.select(*[column(n) for n in names], shard).write.partitionBy("shard").parquet(path)
