import pytest

from sparkstat.plans import prediction_reports as R
from tests.support import assert_frames_match, duck

G = ["run_id", "model", "iteration", "split"]
CASES = [
    (R.mean_squared_error, R.MEAN_SQUARED_ERROR_SQL, G),
    (R.mean_absolute_error, R.MEAN_ABSOLUTE_ERROR_SQL, G),
    (R.median_absolute_error, R.MEDIAN_ABSOLUTE_ERROR_SQL, G),
    (R.mean_absolute_percentage_error, R.MEAN_ABSOLUTE_PERCENTAGE_ERROR_SQL, G),
    (R.symmetric_percentage_error, R.SYMMETRIC_PERCENTAGE_ERROR_SQL, G),
    (R.arctangent_percentage_error, R.ARCTANGENT_PERCENTAGE_ERROR_SQL, G),
    (R.regression_report, R.REGRESSION_REPORT_SQL, G + ["metric"]),
    (R.metric_summary, R.METRIC_SUMMARY_SQL, ["run_id", "model", "split", "metric"]),
    (R.classification_accuracy, R.CLASSIFICATION_ACCURACY_SQL, G),
    (R.binary_metrics, R.BINARY_METRICS_SQL, G),
    (R.roc_auc, R.ROC_AUC_SQL, G),
    (R.confusion_matrix, R.CONFUSION_MATRIX_SQL, G + ["actual_class", "predicted_class"]),
    (R.classification_report, R.CLASSIFICATION_REPORT_SQL, G + ["class_label"]),
    (R.residuals, R.RESIDUALS_SQL, ["pred_id"]),
    (R.residual_histogram, R.RESIDUAL_HISTOGRAM_SQL, ["run_id", "model", "bin"]),
    (R.sorted_predictions, R.SORTED_PREDICTIONS_SQL, ["pred_id"]),
    (R.truncated_predictions, R.TRUNCATED_PREDICTIONS_SQL, ["pred_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, job, sql, keys, which):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(job(spark, data_dir), duck(data_dir, sql), keys, rel=1e-8, abs_=1e-9)
