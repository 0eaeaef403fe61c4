"""Errors of a linear model in use, kept per day while rows and their outcomes arrive.

Rows to score and observed outcomes are two streams in any order. Spark's stream-to-stream
join holds each side's rows until the partner arrives, however late, so there is no watermark
and the state grows with the rows received. Pairs count once even if a side is delivered again.
Each micro-batch stores its sums per day in a folder named by its number; a batch that is
repeated after a stop overwrites its own folder and so changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sparkstat.functions.numeric import is_finite
from sparkstat.operators.linalg import linear_predict
from sparkstat.session import read_if_present
from sparkstat.sources.tables import scoring_rows

SUMS = "day date, n long, error double, absolute double, baseline double"


def start(
    spark: SparkSession, rows: str, rows_schema: StructType, outcomes: str, outcomes_schema: StructType,
    features: Sequence[str], coefficients: Sequence[float], mean: float, root: str,
    partitions: int = 8, files_per_trigger: int = 1,
) -> StreamingQuery:
    """Pair all files that have arrived in the folders ``rows`` and ``outcomes``, then stop.

    ``coefficients`` (intercept first) and ``mean``, the training mean as a baseline, belong to the
    model that is watched. Call again with the same ``root`` to go on. The first call fixes
    ``partitions``, over which the waiting rows are spread; choose it for the load to come.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))

    def arriving(folder: str, schema: StructType) -> DataFrame:
        return session.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)

    predicted = scoring_rows(arriving(rows, rows_schema), features).where("valid").select(
        "row_id", linear_predict(F.col("features"), coefficients).alias("prediction"))
    # Days are counted from 1970 in UTC, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("observed_at") / 86400).cast("int"))
    observed = arriving(outcomes, outcomes_schema).where(is_finite("y")).select("row_id", day.alias("day"), "y")
    pairs = predicted.join(observed, "row_id").dropDuplicates(["row_id"])

    def store(batch: DataFrame, number: int) -> None:
        error = F.col("prediction") - F.col("y")
        batch.groupBy("day").agg(
            F.count(F.lit(1)).alias("n"), F.sum(error).alias("error"), F.sum(F.abs(error)).alias("absolute"),
            F.sum(F.abs(F.lit(float(mean)) - F.col("y"))).alias("baseline"),
        ).write.mode("overwrite").parquet(f"{root}/sums/batch={number}")

    return pairs.writeStream.foreachBatch(store).option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start()


def daily_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day with a pair: ``n``, mean absolute error, mean error and the baseline's mean absolute error."""
    sums = read_if_present(spark, f"{root}/sums")
    sums = spark.createDataFrame([], SUMS) if sums is None else sums
    n = F.sum("n")
    return sums.groupBy("day").agg(
        n.alias("n"), (F.sum("absolute") / n).alias("mae"), (F.sum("error") / n).alias("bias"), (F.sum("baseline") / n).alias("baseline_mae"))
