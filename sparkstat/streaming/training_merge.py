"""Upsert arriving training rows into one keyed table, one micro-batch at a time.

The table is split into hash buckets of ``row_id``. A batch keeps, per row_id, its latest
row (by ``loaded_at``), reads only the buckets it touches, keeps the later of the stored
and the arriving row, and writes new versions of just those buckets under a folder named
by the batch id; a small manifest records which version of each bucket is current. The
result is the latest row per row_id whatever the batch sizes or arrival order, and
re-running a batch rewrites the same version, so it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkstat.session import read_if_present

BUCKETS = 16


def _latest(rows: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: the row with the greatest ``order``, then the stored one; copies collapse.

    A grouped maximum of a struct led by the ordering columns, so partial maxima are taken
    before the shuffle and a key delivered very many times never gathers in one task.
    """
    keys = [c for c in rows.columns if c in (key, "b")]
    others = [c for c in rows.columns if c not in (*keys, order, "_src")]
    best = F.max(F.struct(F.col(order).alias("_o"), F.col("_src").alias("_s"), *[F.col(c) for c in others]))
    top = rows.groupBy(*keys).agg(best.alias("_best"))
    picked = {order: F.col("_best._o"), "_src": F.col("_best._s")}
    return top.select(*[
        F.col(c) if c in keys else picked.get(c, F.col(f"_best.{c}")).alias(c) for c in rows.columns
    ])


def _manifest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    m = read_if_present(spark, f"{root}/manifest")
    if m is None:
        return None
    if before is not None:
        m = m.filter(F.col("batch_id") < before)
    return m.groupBy("b").agg(F.max("batch_id").alias("v"))


def read_table(spark: SparkSession, root: str, before: int | None = None, buckets: list[int] | None = None) -> DataFrame | None:
    """The current table (or its state before batch ``before``), optionally only some buckets."""
    m = _manifest(spark, root, before)
    if m is None:
        return None
    if buckets is not None:
        m = m.filter(F.col("b").isin(buckets))
    current = m.collect()
    if not current:
        return None
    return spark.read.parquet(*[f"{root}/versions/batch_id={r['v']}/b={r['b']}" for r in sorted(current, key=lambda r: r["b"])])


def _process(root: str, key: str, order: str, buckets: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cols = batch.columns
        bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).alias("b")
        touched = sorted(r["b"] for r in batch.select(bucket).distinct().collect())
        arriving = _latest(batch.withColumn("_src", F.lit(0)), key, order).select("*", bucket)
        stored = read_table(spark, root, before=batch_id, buckets=touched)
        merged = arriving
        if stored is not None:
            old = stored.select(*cols).withColumn("_src", F.lit(1)).select("*", bucket)
            merged = old.unionByName(arriving)
        # A task per bucket, so that a bucket is one file and not one from every task.
        merged = _latest(merged.repartition(buckets, "b"), key, order).drop("_src")
        merged.write.mode("overwrite").partitionBy("b").parquet(f"{root}/versions/batch_id={batch_id}")
        spark.createDataFrame([(b, batch_id) for b in touched], "b int, batch_id long").write.mode("overwrite").parquet(
            f"{root}/manifest/batch_id={batch_id}"
        )

    return run


def start(spark: SparkSession, source: str, schema, root: str, checkpoint: str, key: str = "row_id",
          order: str = "loaded_at", buckets: int = BUCKETS, files_per_trigger: int = 1) -> StreamingQuery:
    """Start the upsert stream over Parquet files arriving in ``source`` (runs until caught up)."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    return (
        stream.writeStream.foreachBatch(_process(root, key, order, buckets))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
