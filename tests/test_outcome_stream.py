"""Outcomes that arrive before or after their rows, over two runs of the stream."""

from datetime import date, datetime, timezone

import pytest

from sparkstat.streaming import outcome_errors

ROWS = "row_id long, a double, b double"
OUTCOMES = "row_id long, observed_at timestamp, y double"


def test_pairs_wait_and_count_once(spark, out_dir):
    rows = spark.createDataFrame([(i, float(i), 1.0 if i != 6 else None) for i in range(8)], ROWS)

    def seen(i, y, day, hour=12):
        return (i, datetime(2024, 5, day, hour, tzinfo=timezone.utc), y)

    early = spark.createDataFrame([seen(5, 9.0, 1), seen(0, 2.0, 1, 23), seen(0, 2.0, 1, 23), seen(6, 1.0, 1)], OUTCOMES)
    late = spark.createDataFrame([seen(0, 2.0, 1, 23), seen(1, 9.0, 2, 0), seen(2, float("nan"), 2), seen(99, 1.0, 2)], OUTCOMES)

    def arrive(*parts):
        for table, place in parts:
            table.coalesce(1).write.mode("append").parquet(f"{out_dir}/{place}")
        query = outcome_errors.start(
            spark, f"{out_dir}/rows", rows.schema, f"{out_dir}/outcomes", early.schema, ["a", "b"], [1.0, 2.0, 0.5], 4.0,
            f"{out_dir}/state", partitions=2)
        query.awaitTermination()
        return {r["day"]: tuple(r)[1:] for r in outcome_errors.daily_errors(spark, f"{out_dir}/state").collect()}

    # The model predicts 1.5 + 2 a.
    first = arrive((rows.where("row_id < 4"), "rows"), (early, "outcomes"))
    assert first == {date(2024, 5, 1): pytest.approx((1, 0.5, -0.5, 2.0))}
    second = arrive((rows.where("row_id >= 4"), "rows"), (late, "outcomes"))
    assert second == {date(2024, 5, 1): pytest.approx((2, 1.5, 1.0, 3.5)), date(2024, 5, 2): pytest.approx((1, 5.5, -5.5, 5.0))}
    assert arrive() == second
