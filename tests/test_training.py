import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkstat.operators.features import split_tail
from sparkstat.plans import training as TR
from tests.support import assert_frames_match, duck

CASES = [
    (lambda s, d: TR.clean_training(s, d)[0], TR.CLEAN_TRAINING_SQL, ["row_id"]),
    (TR.cleaning_counts, TR.CLEANING_COUNTS_SQL, []),
    (TR.scoring_table, TR.SCORING_TABLE_SQL, ["row_id"]),
    (TR.scoring_columns_dropped, TR.SCORING_COLUMNS_DROPPED_SQL, ["row_id"]),
    (TR.assembled_feature_rows, TR.ASSEMBLED_FEATURES_SQL, ["row_id", "label"]),
    (TR.feature_profile, TR.FEATURE_PROFILE_SQL, ["column"]),
    (TR.holdout_split, TR.HOLDOUT_SPLIT_SQL, ["row_id"]),
    (TR.repeated_holdout, TR.REPEATED_HOLDOUT_SQL, ["iteration", "row_id"]),
    (TR.mean_baseline, TR.MEAN_BASELINE_SQL, ["iteration"]),
    (TR.scaled_scoring_rows, TR.SCALED_SCORING_ROWS_SQL, ["row_id"]),
    (TR.sliced_features, TR.SLICED_FEATURES_SQL, ["row_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[str(i) for i in range(len(CASES))])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, job, sql, keys, which):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(job(spark, data_dir), duck(data_dir, sql), keys, rel=1e-9, abs_=1e-9)


def test_strict_drop_fails_on_unknown_name(spark, sf001):
    with pytest.raises(ValueError):
        TR.scoring_columns_dropped(spark, sf001, names=("batch", "no_such_column"))


def test_linear_fit_matches_numpy(spark, sf001):
    clean = duck(sf001, TR.CLEAN_TRAINING_SQL)
    x = np.vstack(clean["features"].to_numpy())
    a = np.hstack([np.ones((len(x), 1)), x])
    expected, *_ = np.linalg.lstsq(a, clean["label"].to_numpy(), rcond=None)
    coef, names = TR.linear_fit(spark, sf001)
    assert names == ["f1", "f5", "f6", "f7", "f9"]
    np.testing.assert_allclose(coef, expected, rtol=1e-7, atol=1e-9)
    residuals = clean["label"].to_numpy() - a @ coef
    assert abs(residuals.sum()) < 1e-6 * len(residuals)


def with_features(frame):
    """Feature matrix of the rows that have one, and how many have none."""
    found = frame.toPandas()["features"]
    return np.vstack(found.dropna()), found.isna().sum()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_svd_denoise_is_orthogonal_to_removed_directions(spark, request, which):
    data_dir = request.getfixturevalue(which)
    clean = duck(data_dir, f"""SELECT count(*) n, count(*) FILTER (len(emb) = 8 AND list_bool_and([isfinite(x) AND x IS NOT NULL FOR x IN emb])) fit
        FROM ({TR.CLEAN_TRAINING_SQL}) JOIN (SELECT DISTINCT row_id, emb FROM train_rows WHERE emb IS NOT NULL) USING (row_id)""")
    (out, missing), (base, unfit) = (with_features(TR.svd_denoised(spark, data_dir, k=k)) for k in (2, 0))
    assert missing == unfit == clean["n"][0] - clean["fit"][0] and len(out) == clean["fit"][0]
    _, _, vt = np.linalg.svd(base, full_matrices=False)
    assert out.shape[1] == 13
    assert np.allclose(np.sort(out, axis=0), np.sort(base - base @ vt[:2].T @ vt[:2], axis=0))


def test_tail_pca_scores_are_centred_and_uncorrelated(spark, sf001):
    f, missing = with_features(TR.tail_pca(spark, sf001, c=3))
    scores = f[:, 5:]
    assert scores.shape[1] == 3 and missing > 0
    np.testing.assert_allclose(scores.mean(axis=0), 0, atol=1e-9)
    cov = np.cov(scores.T, bias=True)
    assert np.abs(cov - np.diag(np.diag(cov))).max() < 1e-8
    assert np.all(np.diff(np.diag(cov)) <= 1e-12)


def test_short_arrays_are_all_tail(spark):
    rows = spark.createDataFrame([([1.0, 2.0, 3.0],), ([1.0],), ([],), (None,)], "x array<double>")
    got = rows.select(*split_tail(F.col("x"), 2)).collect()
    assert [tuple(r) for r in got] == [([1.0], [2.0, 3.0]), ([], [1.0]), ([], []), (None, None)]
