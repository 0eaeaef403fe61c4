"""Regression metrics maintained while prediction rows arrive as a stream.

Each micro-batch (``foreachBatch``) keeps the regression rows whose ``pred_id`` has not
been seen before, stores those rows with the batch, and stores the batch's partial sums
(count, squared and absolute error) per run, model, iteration and split. The result table
is the sum of all partials, rewritten (upserted by group key) after every batch. Every
write is keyed by the batch id and overwrites its own folder, so a batch replayed after a
stop changes nothing; the streaming checkpoint resumes where the last run stopped. No row
is dropped for lateness: deduplication is by id, not by event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkstat.functions.numeric import is_finite
from sparkstat.session import read_if_present

GROUP = ["run_id", "model", "iteration", "split"]


def _paths(root: str) -> dict:
    return {"seen": f"{root}/seen", "partials": f"{root}/partials", "result": f"{root}/result"}


def _committed(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    df = read_if_present(spark, path)
    return None if df is None else df.filter(F.col("batch_id") < batch_id)


def _process(root: str):
    p = _paths(root)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.filter(F.col("task") == "regression").select(*GROUP, "pred_id", "actual", "predicted")
        rows = rows.dropDuplicates(["pred_id"])
        seen = _committed(spark, p["seen"], batch_id)
        if seen is not None:
            rows = rows.join(seen.select("pred_id"), "pred_id", "left_anti")
        # Stored once and read back, not cached: a cached table would keep a partition, and so
        # later a file, for every shuffle partition of the session, however few rows there are.
        rows.write.mode("overwrite").parquet(f"{p['seen']}/batch_id={batch_id}")
        rows = spark.read.schema(rows.schema).parquet(f"{p['seen']}/batch_id={batch_id}")
        usable = rows.filter(is_finite("actual") & is_finite("predicted"))
        err = F.col("actual") - F.col("predicted")
        partial = usable.groupBy(*GROUP).agg(
            F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"), F.sum(F.abs(err)).alias("sae")
        )
        partial.write.mode("overwrite").parquet(f"{p['partials']}/batch_id={batch_id}")
        totals = spark.read.parquet(p["partials"]).filter(F.col("batch_id") <= batch_id)
        result = metrics_from_partials(totals)
        result.write.mode("overwrite").parquet(f"{p['result']}/batch_id={batch_id}")

    return run


def metrics_from_partials(partials: DataFrame) -> DataFrame:
    s = partials.groupBy(*GROUP).agg(F.sum("n").alias("n"), F.sum("sse").alias("sse"), F.sum("sae").alias("sae"))
    return s.filter(F.col("n") > 0).select(
        *GROUP, F.col("n").cast("long").alias("n"), (F.col("sse") / F.col("n")).alias("mse"),
        (F.col("sae") / F.col("n")).alias("mae"),
    )


def start(spark: SparkSession, source: str, schema, root: str, checkpoint: str,
          files_per_trigger: int = 1, once: bool = True) -> StreamingQuery:
    """Start the metrics stream over Parquet files arriving in ``source``."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    writer = stream.writeStream.foreachBatch(_process(root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_result(spark: SparkSession, root: str) -> DataFrame:
    """The most recent upserted metrics table."""
    p = _paths(root)
    partials = spark.read.parquet(p["partials"])
    return metrics_from_partials(partials)
