"""Streams keep few files, however many shuffle partitions the session has."""

import glob

from pyspark.sql import functions as F

from sparkstat.streaming import prediction_metrics, training_merge


def test_a_batch_of_predictions_is_one_file(spark, out_dir):
    rows = spark.range(400).select(
        F.lit("r").alias("run_id"), F.lit("m").alias("model"), F.lit(0).alias("iteration"), F.lit("train").alias("split"),
        F.lit("regression").alias("task"), (F.col("id") % 200).alias("pred_id"), F.lit(3.0).alias("actual"), F.lit(1.0).alias("predicted"))
    rows.coalesce(1).write.parquet(f"{out_dir}/landing/a")
    prediction_metrics.start(spark, f"{out_dir}/landing/*", rows.schema, f"{out_dir}/kept", f"{out_dir}/at").awaitTermination()
    assert [(r["n"], r["mse"], r["mae"]) for r in prediction_metrics.latest_result(spark, f"{out_dir}/kept").collect()] == [(200, 4.0, 2.0)]
    assert len(glob.glob(f"{out_dir}/kept/seen/batch_id=0/part-*")) == 1


def test_a_bucket_of_training_rows_is_one_file(spark, out_dir):
    for at in range(2):
        rows = spark.range(300).select(F.col("id").alias("row_id"), F.lit(at).alias("loaded_at"), (F.col("id") * at).alias("x"))
        rows.where(F.col("row_id") >= 100 * at).coalesce(1).write.parquet(f"{out_dir}/landing/{at}")
        training_merge.start(spark, f"{out_dir}/landing/*", rows.schema, f"{out_dir}/kept", f"{out_dir}/at", buckets=4).awaitTermination()
    got = training_merge.read_table(spark, f"{out_dir}/kept").orderBy("row_id").collect()
    assert [tuple(r) for r in got] == [(i, int(i >= 100), i * (i >= 100)) for i in range(300)]
    for batch in range(2):
        assert len(glob.glob(f"{out_dir}/kept/versions/batch_id={batch}/b=*/part-*")) == 4
