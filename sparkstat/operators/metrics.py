"""Grouped evaluation aggregates: one query scores every model, iteration and split at once.

All metrics skip pairs with a missing side; callers filter with ``is_finite`` first.
Every aggregate below is algebraic (sums and counts) except the median, which uses the
distributed exact selection in ``order_stats``; none holds a group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkstat.operators.order_stats import exact_quantiles, totals_below

REGRESSION_METRICS = ("mse", "mae", "median_ae", "r2", "mape", "smape", "maape")


def _err(actual: str, predicted: str) -> Column:
    return F.col(actual) - F.col(predicted)


def mse_col(actual: str = "actual", predicted: str = "predicted") -> Column:
    e = _err(actual, predicted)
    return F.avg(e * e)


def mae_col(actual: str = "actual", predicted: str = "predicted") -> Column:
    return F.avg(F.abs(_err(actual, predicted)))


def r2_col(actual: str = "actual", predicted: str = "predicted") -> Column:
    """1 - SSE/SST; for a constant target 1 when every prediction is exact, else 0."""
    var_y = F.var_pop(actual)
    exact = F.max(F.abs(_err(actual, predicted))) == 0
    # The variance of equal values is not always exactly 0 when partial sums are merged.
    return F.when(F.min(actual) == F.max(actual), F.when(exact, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        F.lit(1.0) - F.try_divide(mse_col(actual, predicted), var_y)
    )


def mape_col(actual: str = "actual", predicted: str = "predicted") -> Column:
    """Percent; pairs with actual 0 leave both sum and count; NULL when all actuals are 0."""
    a = F.col(actual)
    return F.lit(100.0) * F.avg(F.when(a != 0, F.abs(F.try_divide(_err(actual, predicted), a))))


def smape_col(actual: str = "actual", predicted: str = "predicted") -> Column:
    """0 to 100 with an unhalved denominator; a 0/0 pair adds 0 but stays in the count."""
    s = F.abs(F.col(actual)) + F.abs(F.col(predicted))
    return F.lit(100.0) * F.avg(
        F.when(s > 0, F.try_divide(F.abs(_err(actual, predicted)), s)).otherwise(F.lit(0.0))
    )


def maape_col(actual: str = "actual", predicted: str = "predicted") -> Column:
    """Mean arctangent of the relative error, radians: 0 for 0/0, pi/2 for any error at 0."""
    return F.avg(F.atan2(F.abs(_err(actual, predicted)), F.abs(F.col(actual))))


def regression_metrics(
    df: DataFrame,
    keys: Sequence[str],
    actual: str = "actual",
    predicted: str = "predicted",
    metrics: Sequence[str] = REGRESSION_METRICS,
) -> DataFrame:
    """Wide table: keys, n and one column per metric, for usable (finite) pairs of ``df``."""
    keys = list(keys)
    builders = {
        "mse": mse_col, "mae": mae_col, "r2": r2_col,
        "mape": mape_col, "smape": smape_col, "maape": maape_col,
    }
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [builders[m](actual, predicted).alias(m) for m in metrics if m != "median_ae"]
    out = df.groupBy(*keys).agg(*aggs)
    if "median_ae" in metrics:
        abs_err = df.select(*keys, F.abs(_err(actual, predicted)).alias("_ae"))
        med = exact_quantiles(abs_err, keys, "_ae", [0.5], ["median_ae"]).drop("_n")
        out = out.join(med, keys, "left")
    return out.select(*keys, "n", *metrics)


def to_long(wide: DataFrame, keys: Sequence[str], metrics: Sequence[str], n_col: str = "n") -> DataFrame:
    """Unpivot metric columns into (keys, metric, value, n) rows."""
    keys = list(keys)
    return wide.unpivot(keys + [n_col], list(metrics), "metric", "value").select(
        *keys, "metric", F.col("value").cast("double").alias("value"), n_col
    )


def binary_confusion(
    df: DataFrame, keys: Sequence[str], actual: str, predicted: str, positive: int = 1, negative: int = 0
) -> DataFrame:
    """TP, FP, TN, FN, n, precision, recall, F-score and accuracy per group.

    Classes other than ``positive`` and ``negative`` enter no cell but count in n.
    Each ratio is NULL when its denominator is 0.
    """
    a, p = F.col(actual), F.col(predicted)
    out = df.groupBy(*keys).agg(
        F.count_if((p == positive) & (a == positive)).alias("tp"),
        F.count_if((p == positive) & (a == negative)).alias("fp"),
        F.count_if((p == negative) & (a == negative)).alias("tn"),
        F.count_if((p == negative) & (a == positive)).alias("fn"),
        F.count(F.lit(1)).alias("n"),
    )
    precision = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    out = out.withColumn("precision", precision).withColumn("recall", recall)
    fscore = F.try_divide(
        F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")
    )
    return out.withColumn("fscore", fscore).withColumn(
        "accuracy", F.try_divide(F.col("tp") + F.col("tn"), F.col("n"))
    )


def confusion_cells(df: DataFrame, keys: Sequence[str], actual: str, predicted: str) -> DataFrame:
    """Counts for every (actual, predicted) pair of the classes seen in a group, zeros included."""
    keys = list(keys)
    counts = df.groupBy(*keys, actual, predicted).agg(F.count(F.lit(1)).alias("n"))
    classes = (
        counts.select(*keys, F.col(actual).alias("_c"))
        .unionByName(counts.select(*keys, F.col(predicted).alias("_c")))
        .distinct()
    )
    grid = classes.withColumnRenamed("_c", actual).join(
        classes.withColumnRenamed("_c", predicted), keys
    )
    return grid.join(counts, keys + [actual, predicted], "left").select(
        *keys, actual, predicted, F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def classification_report(df: DataFrame, keys: Sequence[str], actual: str, predicted: str) -> DataFrame:
    """Per-class precision, recall, F1 and support plus 'macro avg' and 'weighted avg' rows."""
    keys = list(keys)
    cells = confusion_cells(df, keys, actual, predicted)
    per_class = cells.groupBy(*keys, F.col(actual).alias("_c")).agg(
        F.sum(F.when(F.col(actual) == F.col(predicted), F.col("n")).otherwise(0)).alias("_tp"),
        F.sum("n").alias("support"),
    )
    predicted_totals = cells.groupBy(*keys, F.col(predicted).alias("_c")).agg(
        F.sum("n").alias("_pred")
    )
    per_class = per_class.join(predicted_totals, keys + ["_c"])
    zero = F.lit(0.0)
    precision = F.coalesce(F.try_divide(F.col("_tp"), F.col("_pred")), zero)
    recall = F.coalesce(F.try_divide(F.col("_tp"), F.col("support")), zero)
    per_class = per_class.withColumn("precision", precision).withColumn("recall", recall)
    per_class = per_class.withColumn(
        "f1",
        F.coalesce(
            F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
            zero,
        ),
    )
    rows = per_class.select(
        *keys,
        F.col("_c").cast("string").alias("class_label"),
        "precision", "recall", "f1",
        F.col("support").cast("long").alias("support"),
    )
    totals = rows.groupBy(*keys).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum("support").alias("s"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    macro = totals.select(
        *keys, F.lit("macro avg").alias("class_label"),
        F.col("mp").alias("precision"), F.col("mr").alias("recall"), F.col("mf").alias("f1"),
        F.col("s").cast("long").alias("support"),
    )
    weighted = totals.select(
        *keys, F.lit("weighted avg").alias("class_label"),
        F.coalesce(F.try_divide(F.col("wp"), F.col("s")), zero).alias("precision"),
        F.coalesce(F.try_divide(F.col("wr"), F.col("s")), zero).alias("recall"),
        F.coalesce(F.try_divide(F.col("wf"), F.col("s")), zero).alias("f1"),
        F.col("s").cast("long").alias("support"),
    )
    return rows.unionByName(macro).unionByName(weighted)


def ranking_auc(df: DataFrame, keys: Sequence[str], actual: str, score: str) -> DataFrame:
    """ROC AUC of class 1 against class 0 by ``score``, ties counting one half.

    Rows are first collapsed to (group, score value) counts; the cumulative count of
    negatives below each value then gives the Mann-Whitney statistic. Groups missing a
    class give no row.
    """
    keys = list(keys)
    a = F.col(actual)
    counts = (
        df.filter(a.isin(0, 1))
        .groupBy(*keys, F.col(score).cast("double").alias("_s"))
        .agg(F.count_if(a == 1).alias("_pos"), F.count_if(a == 0).alias("_neg"))
    )
    counts = totals_below(counts, keys, "_s", ["_neg"])
    return (
        counts.groupBy(*keys)
        .agg(
            F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * 0.5)).alias("_u"),
            F.sum("_pos").alias("_p"),
            F.sum("_neg").alias("_q"),
        )
        .filter((F.col("_p") > 0) & (F.col("_q") > 0))
        .select(*keys, (F.col("_u") / (F.col("_p") * F.col("_q"))).alias("auc"))
    )


def metric_summary(long_metrics: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Median, mean, min, max, population std and count of non-NULL values per group."""
    keys = list(keys)
    vals = long_metrics.filter(F.col(value).isNotNull() & ~F.isnan(value))
    agg = vals.groupBy(*keys).agg(
        F.avg(value).alias("mean"), F.min(value).alias("min"), F.max(value).alias("max"),
        F.stddev_pop(value).alias("std"), F.count(F.lit(1)).alias("iterations"),
    )
    med = exact_quantiles(vals, keys, value, [0.5], ["median"]).drop("_n")
    return agg.join(med, keys).select(*keys, "median", "mean", "min", "max", "std", "iterations")
