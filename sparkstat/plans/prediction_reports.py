"""Evaluation reports over stored model outputs (the ``predictions`` table).

A prediction row is identified by ``pred_id``; re-delivered copies count once. Regression
pairs are usable when both ``actual`` and ``predicted`` are finite; classification rows
need both classes non-NULL. Every report is grouped by run, model, iteration and split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstat.functions.numeric import is_finite, truncate_toward_zero
from sparkstat.operators import metrics as M
from sparkstat.operators.histogram import equal_width_histogram
from sparkstat.operators.order_stats import rank_within_groups
from sparkstat.session import materialize, read_table

GROUP = ["run_id", "model", "iteration", "split"]
REG_COLS = GROUP + ["pred_id", "actual", "predicted"]
CLS_COLS = GROUP + ["pred_id", "actual_class", "predicted_class"]


def regression_rows(spark: SparkSession, data_dir: str, usable: bool = True) -> DataFrame:
    """Distinct regression predictions, optionally only pairs with both sides finite.

    Rows sharing a ``pred_id`` are full copies, so a hash ``distinct`` (combined map-side)
    removes re-deliveries without a sort.
    """
    p = read_table(spark, data_dir, "predictions")
    rows = p.filter(F.col("task") == "regression").select(*REG_COLS).distinct()
    if usable:
        rows = rows.filter(is_finite("actual") & is_finite("predicted"))
    return rows


def classification_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct classification predictions with both classes present."""
    p = read_table(spark, data_dir, "predictions")
    return (
        p.filter(F.col("task") == "classification")
        .select(*CLS_COLS)
        .distinct()
        .filter(F.col("actual_class").isNotNull() & F.col("predicted_class").isNotNull())
    )


def _single(spark, data_dir, metric):
    return M.regression_metrics(regression_rows(spark, data_dir), GROUP, metrics=[metric])


def mean_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "mse")


def mean_absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "mae")


def median_absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "median_ae")


def mean_absolute_percentage_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "mape")


def symmetric_percentage_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "smape")


def arctangent_percentage_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "maape")


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven regression metrics per group as long rows (metric, value, n)."""
    wide = M.regression_metrics(regression_rows(spark, data_dir), GROUP)
    return M.to_long(wide, GROUP, M.REGRESSION_METRICS)


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, mean, min, max and population std of each metric across iterations.

    The report is written once (it has one row per group and metric) so that the jobs of
    the median do not each rescan the predictions.
    """
    report = materialize(regression_report(spark, data_dir))
    return M.metric_summary(report, ["run_id", "model", "split", "metric"])


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = classification_rows(spark, data_dir)
    return rows.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted_class") == F.col("actual_class")).cast("double")).alias("accuracy"),
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.binary_confusion(classification_rows(spark, data_dir), GROUP, "actual_class", "predicted_class")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of class 1 ranking rows by their hard predicted class."""
    return M.ranking_auc(classification_rows(spark, data_dir), GROUP, "actual_class", "predicted_class")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_cells(classification_rows(spark, data_dir), GROUP, "actual_class", "predicted_class")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_report(classification_rows(spark, data_dir), GROUP, "actual_class", "predicted_class")


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual per prediction and the joint maximum of actual and predicted per run and model.

    The maximum is a grouped aggregate joined back (not a window), so a hot run is combined
    map-side instead of being sorted in one task.
    """
    rows = regression_rows(spark, data_dir)
    peak = rows.groupBy("run_id", "model").agg(
        F.max(F.greatest("actual", "predicted")).alias("joint_max")
    )
    return rows.join(peak, ["run_id", "model"]).select(
        "pred_id", "run_id", "model",
        (F.col("predicted") - F.col("actual")).alias("residual"), "joint_max",
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = regression_rows(spark, data_dir).withColumn("_r", F.col("predicted") - F.col("actual"))
    return equal_width_histogram(rows, ["run_id", "model"], "_r", 10)


def sorted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each group numbered from 0 by ascending actual, ties by pred_id."""
    rows = regression_rows(spark, data_dir)
    ranked = rank_within_groups(rows, GROUP, ["actual", "pred_id"], "pos")
    return ranked.select(*GROUP, "pos", "pred_id", "actual", "predicted")


def truncated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions with the fraction removed toward zero; NULL when not representable."""
    rows = regression_rows(spark, data_dir, usable=False)
    return rows.select("pred_id", truncate_toward_zero("predicted").alias("predicted_int"))


# Reference SQL (DuckDB) over the same tables. ---------------------------------------------

REGRESSION_PAIRS_SQL = """
WITH d AS (
  SELECT DISTINCT ON (pred_id) run_id, model, iteration, split, pred_id, actual, predicted
  FROM predictions WHERE task = 'regression'
), u AS (SELECT * FROM d WHERE isfinite(actual) AND isfinite(predicted))
"""

CLASSIFICATION_ROWS_SQL = """
WITH c AS (
  SELECT * FROM (
    SELECT DISTINCT ON (pred_id) run_id, model, iteration, split, pred_id, actual_class, predicted_class
    FROM predictions WHERE task = 'classification')
  WHERE actual_class IS NOT NULL AND predicted_class IS NOT NULL
)
"""

MEAN_SQUARED_ERROR_SQL = REGRESSION_PAIRS_SQL + """
SELECT run_id, model, iteration, split, count(*) AS n,
       avg((actual - predicted) * (actual - predicted)) AS mse
FROM u GROUP BY run_id, model, iteration, split
"""

MEAN_ABSOLUTE_ERROR_SQL = REGRESSION_PAIRS_SQL + """
SELECT run_id, model, iteration, split, count(*) AS n, avg(abs(actual - predicted)) AS mae
FROM u GROUP BY run_id, model, iteration, split
"""

MEDIAN_ABSOLUTE_ERROR_SQL = REGRESSION_PAIRS_SQL + """
SELECT run_id, model, iteration, split, count(*) AS n, median(abs(actual - predicted)) AS median_ae
FROM u GROUP BY run_id, model, iteration, split
"""

MEAN_ABSOLUTE_PERCENTAGE_ERROR_SQL = REGRESSION_PAIRS_SQL + """
SELECT run_id, model, iteration, split, count(*) AS n,
       100 * avg(CASE WHEN actual <> 0 THEN abs((actual - predicted) / actual) END) AS mape
FROM u GROUP BY run_id, model, iteration, split
"""

SYMMETRIC_PERCENTAGE_ERROR_SQL = REGRESSION_PAIRS_SQL + """
SELECT run_id, model, iteration, split, count(*) AS n,
       100 * avg(CASE WHEN abs(actual) + abs(predicted) > 0
                      THEN abs(actual - predicted) / (abs(actual) + abs(predicted)) ELSE 0 END) AS smape
FROM u GROUP BY run_id, model, iteration, split
"""

ARCTANGENT_PERCENTAGE_ERROR_SQL = REGRESSION_PAIRS_SQL + """
SELECT run_id, model, iteration, split, count(*) AS n,
       avg(atan2(abs(actual - predicted), abs(actual))) AS maape
FROM u GROUP BY run_id, model, iteration, split
"""

REGRESSION_REPORT_SQL = REGRESSION_PAIRS_SQL + """
, w AS (
  SELECT run_id, model, iteration, split, count(*) AS n,
    avg((actual - predicted) * (actual - predicted)) AS mse,
    avg(abs(actual - predicted)) AS mae,
    median(abs(actual - predicted)) AS median_ae,
    CASE WHEN var_pop(actual) = 0 THEN (CASE WHEN max(abs(actual - predicted)) = 0 THEN 1.0 ELSE 0.0 END)
         ELSE 1 - avg((actual - predicted) * (actual - predicted)) / var_pop(actual) END AS r2,
    100 * avg(CASE WHEN actual <> 0 THEN abs((actual - predicted) / actual) END) AS mape,
    100 * avg(CASE WHEN abs(actual) + abs(predicted) > 0
                   THEN abs(actual - predicted) / (abs(actual) + abs(predicted)) ELSE 0 END) AS smape,
    avg(atan2(abs(actual - predicted), abs(actual))) AS maape
  FROM u GROUP BY run_id, model, iteration, split
)
SELECT run_id, model, iteration, split, 'mse' AS metric, mse AS value, n FROM w
UNION ALL SELECT run_id, model, iteration, split, 'mae', mae, n FROM w
UNION ALL SELECT run_id, model, iteration, split, 'median_ae', median_ae, n FROM w
UNION ALL SELECT run_id, model, iteration, split, 'r2', r2, n FROM w
UNION ALL SELECT run_id, model, iteration, split, 'mape', mape, n FROM w
UNION ALL SELECT run_id, model, iteration, split, 'smape', smape, n FROM w
UNION ALL SELECT run_id, model, iteration, split, 'maape', maape, n FROM w
"""

METRIC_SUMMARY_SQL = """
WITH r AS (""" + REGRESSION_REPORT_SQL + """)
SELECT run_id, model, split, metric, median(value) AS median, avg(value) AS mean,
       min(value) AS min, max(value) AS max, stddev_pop(value) AS std, count(*) AS iterations
FROM r WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY run_id, model, split, metric
"""

CLASSIFICATION_ACCURACY_SQL = CLASSIFICATION_ROWS_SQL + """
SELECT run_id, model, iteration, split, count(*) AS n,
       avg(CASE WHEN predicted_class = actual_class THEN 1.0 ELSE 0.0 END) AS accuracy
FROM c GROUP BY run_id, model, iteration, split
"""

BINARY_METRICS_SQL = CLASSIFICATION_ROWS_SQL + """
, k AS (
  SELECT run_id, model, iteration, split,
    count(*) FILTER (WHERE predicted_class = 1 AND actual_class = 1) AS tp,
    count(*) FILTER (WHERE predicted_class = 1 AND actual_class = 0) AS fp,
    count(*) FILTER (WHERE predicted_class = 0 AND actual_class = 0) AS tn,
    count(*) FILTER (WHERE predicted_class = 0 AND actual_class = 1) AS fn,
    count(*) AS n
  FROM c GROUP BY run_id, model, iteration, split
), r AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM k
)
SELECT run_id, model, iteration, split, tp, fp, tn, fn, n, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS fscore,
       (tp + tn) / n AS accuracy
FROM r
"""

ROC_AUC_SQL = CLASSIFICATION_ROWS_SQL + """
, b AS (SELECT * FROM c WHERE actual_class IN (0, 1)),
pos AS (SELECT * FROM b WHERE actual_class = 1),
neg AS (SELECT * FROM b WHERE actual_class = 0),
pairs AS (
  SELECT p.run_id, p.model, p.iteration, p.split,
    sum(CASE WHEN p.predicted_class > q.predicted_class THEN 1.0
             WHEN p.predicted_class = q.predicted_class THEN 0.5 ELSE 0.0 END * p.cnt * q.cnt) AS u,
    sum(p.cnt * q.cnt) AS total
  FROM (SELECT run_id, model, iteration, split, predicted_class, count(*) AS cnt FROM pos GROUP BY ALL) p
  JOIN (SELECT run_id, model, iteration, split, predicted_class, count(*) AS cnt FROM neg GROUP BY ALL) q
    USING (run_id, model, iteration, split)
  GROUP BY p.run_id, p.model, p.iteration, p.split
)
SELECT run_id, model, iteration, split, u / total AS auc FROM pairs
"""

CONFUSION_MATRIX_SQL = CLASSIFICATION_ROWS_SQL + """
, cls AS (
  SELECT DISTINCT run_id, model, iteration, split, actual_class AS k FROM c
  UNION SELECT DISTINCT run_id, model, iteration, split, predicted_class FROM c
), cnt AS (
  SELECT run_id, model, iteration, split, actual_class, predicted_class, count(*) AS n FROM c GROUP BY ALL
)
SELECT a.run_id, a.model, a.iteration, a.split, a.k AS actual_class, b.k AS predicted_class,
       coalesce(cnt.n, 0) AS n
FROM cls a JOIN cls b USING (run_id, model, iteration, split)
LEFT JOIN cnt ON cnt.run_id = a.run_id AND cnt.model = a.model AND cnt.iteration = a.iteration
  AND cnt.split = a.split AND cnt.actual_class = a.k AND cnt.predicted_class = b.k
"""

CLASSIFICATION_REPORT_SQL = CLASSIFICATION_ROWS_SQL + """
, cls AS (
  SELECT DISTINCT run_id, model, iteration, split, actual_class AS k FROM c
  UNION SELECT DISTINCT run_id, model, iteration, split, predicted_class FROM c
), per AS (
  SELECT g.run_id, g.model, g.iteration, g.split, g.k,
    count(*) FILTER (WHERE c.actual_class = g.k AND c.predicted_class = g.k) AS tp,
    count(*) FILTER (WHERE c.predicted_class = g.k) AS np,
    count(*) FILTER (WHERE c.actual_class = g.k) AS support
  FROM cls g JOIN c USING (run_id, model, iteration, split)
  GROUP BY g.run_id, g.model, g.iteration, g.split, g.k
), m AS (
  SELECT *, CASE WHEN np > 0 THEN tp / np ELSE 0 END AS precision,
            CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall FROM per
), f AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m
)
SELECT run_id, model, iteration, split, CAST(k AS VARCHAR) AS class_label, precision, recall, f1, support FROM f
UNION ALL
SELECT run_id, model, iteration, split, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)
FROM f GROUP BY run_id, model, iteration, split
UNION ALL
SELECT run_id, model, iteration, split, 'weighted avg',
  CASE WHEN sum(support) > 0 THEN sum(precision * support) / sum(support) ELSE 0 END,
  CASE WHEN sum(support) > 0 THEN sum(recall * support) / sum(support) ELSE 0 END,
  CASE WHEN sum(support) > 0 THEN sum(f1 * support) / sum(support) ELSE 0 END,
  sum(support)
FROM f GROUP BY run_id, model, iteration, split
"""

RESIDUALS_SQL = REGRESSION_PAIRS_SQL + """
SELECT pred_id, run_id, model, predicted - actual AS residual,
       max(greatest(actual, predicted)) OVER (PARTITION BY run_id, model) AS joint_max
FROM u
"""

RESIDUAL_HISTOGRAM_SQL = REGRESSION_PAIRS_SQL + """
, r AS (SELECT run_id, model, predicted - actual AS x FROM u),
g AS (
  SELECT run_id, model,
    CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
    CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM r GROUP BY run_id, model
), gw AS (SELECT *, (hi - lo) / 10 AS w FROM g),
bins AS (SELECT gw.*, b.bin FROM gw CROSS JOIN (SELECT range::INTEGER AS bin FROM range(10)) b),
cnt AS (
  SELECT r.run_id, r.model,
    (SELECT count(*) FROM range(1, 10) k WHERE gw.lo + k.range * gw.w <= r.x)::INTEGER AS bin,
    count(*) AS n
  FROM r JOIN gw USING (run_id, model) GROUP BY ALL
)
SELECT bins.run_id, bins.model, bins.bin, bins.lo + bins.bin * bins.w AS lower,
       bins.lo + (bins.bin + 1) * bins.w AS upper, coalesce(cnt.n, 0) AS n
FROM bins LEFT JOIN cnt USING (run_id, model, bin)
"""

SORTED_PREDICTIONS_SQL = REGRESSION_PAIRS_SQL + """
SELECT run_id, model, iteration, split,
  row_number() OVER (PARTITION BY run_id, model, iteration, split ORDER BY actual, pred_id) - 1 AS pos,
  pred_id, actual, predicted
FROM u
"""

TRUNCATED_PREDICTIONS_SQL = """
SELECT pred_id,
  CASE WHEN isfinite(predicted) AND predicted >= -9223372036854775808.0 AND predicted < 9223372036854775808.0
       THEN CAST(trunc(predicted) AS BIGINT) END AS predicted_int
FROM (SELECT DISTINCT ON (pred_id) pred_id, predicted FROM predictions WHERE task = 'regression')
"""
