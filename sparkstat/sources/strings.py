"""String lists kept as text: no trimming, case change or numeric conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_string_list(spark: SparkSession, path: str) -> DataFrame:
    """First column of a headerless CSV file as strings, so leading zeros and blanks survive."""
    schema = T.StructType([T.StructField("value", T.StringType(), True)])
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def string_items(sequences: DataFrame) -> DataFrame:
    """Non-NULL strings with their character length, exactly as stored."""
    return sequences.filter(F.col("value").isNotNull()).select(
        "panel", "seq_id", "value", F.length("value").alias("length")
    )
