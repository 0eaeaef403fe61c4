"""Jobs over the labelled training rows and the rows to score: cleaning, splits, transforms, fits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstat.functions.numeric import is_finite
from sparkstat.operators import features as T
from sparkstat.operators.drift import value_shift
from sparkstat.operators.linalg import least_squares, linear_predict
from sparkstat.operators.order_stats import exact_quantiles
from sparkstat.operators.sampling import ceil_share, holdout_membership
from sparkstat.operators.transforms import fit_chain, moments, tail_components, transform, without_directions
from sparkstat.session import read_table, scratch_path
from sparkstat.sources.tables import (
    SCORE_EXTRA_DROP, TRAIN_DROP, clean_training_rows, drop_columns, row_counts, scoring_rows,
)

FEATURES = ["f1", "f5", "f6", "f7", "f9"]
EMBEDDING_WIDTH = 8
SPLIT_SEED = 0
VALIDATION_SHARE = 0.3


def clean_training(spark: SparkSession, data_dir: str, drop=TRAIN_DROP + ("emb",)) -> tuple[DataFrame, list[str]]:
    """Distinct complete, finite training rows and the ordered feature names."""
    return clean_training_rows(read_table(spark, data_dir, "train_rows"), drop=drop, label="y")


def clean_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean training rows written to a table and read back, as later jobs consume them."""
    clean, _ = clean_training(spark, data_dir)
    path = scratch_path(spark, "clean-training")
    clean.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after removing rows with a missing or infinite value (repeats kept)."""
    train = read_table(spark, data_dir, "train_rows")
    return row_counts(train, TRAIN_DROP + ("emb",), FEATURES + ["y"])


def scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring row bound by name to the training features, invalid rows flagged."""
    return scoring_rows(read_table(spark, data_dir, "score_rows"), FEATURES)


def scoring_columns_dropped(spark: SparkSession, data_dir: str, names=TRAIN_DROP + ("emb",)) -> DataFrame:
    """Drop names strictly from training rows (checking them) and leniently from scoring rows."""
    drop_columns(read_table(spark, data_dir, "train_rows"), names, strict=True)
    score = read_table(spark, data_dir, "score_rows")
    return drop_columns(score, list(names) + list(SCORE_EXTRA_DROP), strict=False)


def assembled_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Label separated; named features then the embedding values in one array per row."""
    train = drop_columns(read_table(spark, data_dir, "train_rows"), TRAIN_DROP, strict=True)
    names = [c for c, t in train.dtypes if c not in ("row_id", "y") and not t.startswith("array")]
    arrays = [c for c, t in train.dtypes if c not in ("row_id", "y") and t.startswith("array")]
    feats = F.concat(F.array(*[F.col(c).cast("double") for c in names]), *[F.col(c) for c in arrays])
    out = train.select("row_id", feats.alias("features"), F.col("y").alias("label"))
    return out, names + arrays


def assembled_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return assembled_features(spark, data_dir)[0]


def assembled_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name of every position of the assembled array; those of an array column are numbered from 0."""
    train, names = read_table(spark, data_dir, "train_rows"), assembled_features(spark, data_dir)[1]
    arrays = [n for n, t in train.dtypes if n in names and t.startswith("array")]
    # Nearly all arrays of a column are equally long, so its usual length names the positions.
    widths = train.agg(*[F.mode(F.when(F.col(n).isNotNull(), F.size(n))).alias(n) for n in arrays]).first().asDict() if arrays else {}
    ordered = [m for n in names for m in ([f"{n}_{i}" for i in range(widths[n] or 0)] if n in arrays else [n])]
    return spark.createDataFrame(list(enumerate(ordered)), "position int, name string")


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each clean column."""
    clean, names = clean_training(spark, data_dir)
    cols = names + ["y"]
    wide = clean.select(*[F.col("features")[i].alias(n) for i, n in enumerate(names)], F.col("label").alias("y"))
    long = wide.unpivot([], cols, "column", "value")
    basic = long.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    q = exact_quantiles(long, ["column"], "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"]).drop("_n")
    return basic.join(q, "column", "left").select("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def holdout_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """One repeatable 70/30 split: validation holds exactly ceil(0.3 n) clean rows."""
    clean, _ = clean_training(spark, data_dir)
    return holdout_membership(clean.select("row_id"), "row_id", VALIDATION_SHARE, seed).select("row_id", "split")


def repeated_splits(clean: DataFrame, iterations: int = 10, seed: int = SPLIT_SEED) -> DataFrame:
    """Independent 70/30 splits, one per iteration, of the rows of ``clean``."""
    rows = clean.select("row_id").withColumn("iteration", F.explode(F.sequence(F.lit(0), F.lit(iterations - 1))))
    return holdout_membership(
        rows, "row_id", VALIDATION_SHARE, seed, groups=["iteration"], salt=[F.col("iteration")]
    ).select(F.col("iteration").cast("int").alias("iteration"), "row_id", "split")


def repeated_holdout(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    clean, _ = clean_training(spark, data_dir)
    return repeated_splits(clean, iterations)


def mean_baseline(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    """Per iteration, the constant validation-mean prediction scored on validation rows."""
    clean, _ = clean_training(spark, data_dir)
    val = repeated_splits(clean, iterations).filter(F.col("split") == "validation").join(clean, "row_id")
    return val.groupBy("iteration").agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("c"),
        F.when(F.min("label") == F.max("label"), F.lit(0.0)).otherwise(F.var_pop("label")).alias("mse"),
        F.when(F.min("label") == F.max("label"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("r2"),
    )


def scaled_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid scoring rows standardised with the mean and population std of clean training rows."""
    clean, names = clean_training(spark, data_dir)
    means, stds = T.standard_scaler_fit(clean, "features", len(names))
    score = scoring_table(spark, data_dir).filter("valid")
    return score.select("row_id", T.standard_scale(F.col("features"), means, stds).alias("features"))


def with_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean training rows that have an embedding, with it behind the other features.

    Features are null where the embedding hasn't the expected width or holds a missing or
    infinite value.
    """
    clean, _ = clean_training(spark, data_dir)
    emb = read_table(spark, data_dir, "train_rows").select("row_id", "emb").where("emb is not null").distinct()
    return clean.join(emb, "row_id").select("row_id", F.when(fits_embedding("emb"), F.concat("features", "emb")).alias("features"), "label")


def fits_embedding(name: str) -> Column:
    """Whether an embedding has the expected width and only finite values."""
    return F.coalesce((F.size(name) == EMBEDDING_WIDTH) & F.forall(name, is_finite), F.lit(False))


def sliced_features(spark: SparkSession, data_dir: str, tail: int = EMBEDDING_WIDTH) -> DataFrame:
    """Head and embedding tail of each row's feature array, and the two joined back."""
    train = read_table(spark, data_dir, "train_rows").select("row_id", *FEATURES, "emb").distinct().filter(F.col("emb").isNotNull())
    feats = F.concat(F.array(*[F.col(c) for c in FEATURES]), F.col("emb"))
    rows = train.select("row_id", feats.alias("_f"))
    head, rest = T.split_tail(F.col("_f"), tail)
    return rows.select("row_id", head.alias("head"), rest.alias("tail")).withColumn(
        "joined", F.concat("head", "tail")
    )


def svd_denoised(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Rows with the top-k right singular directions of the uncentred training matrix removed."""
    return _refitted(with_embedding(spark, data_dir), [without_directions(k)] if k else [])


def tail_pca(spark: SparkSession, data_dir: str, c: int = 3) -> DataFrame:
    """Head features followed by the top-c centred principal-component scores of the tail."""
    return _refitted(with_embedding(spark, data_dir), [tail_components(EMBEDDING_WIDTH, c)])


def _refitted(rows: DataFrame, steps: list) -> DataFrame:
    """Transform rows by steps fitted on those with features; the others keep null features."""
    chain = fit_chain(moments(rows, "features", len(FEATURES) + EMBEDDING_WIDTH), steps) if steps else []
    return transform(rows.select("row_id", "features"), chain)


def linear_fit(spark: SparkSession, data_dir: str):
    clean, names = clean_training(spark, data_dir)
    return least_squares(clean, "features", "label", len(names)), names


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit with intercept on clean rows, applied to valid scoring rows."""
    coef, _ = linear_fit(spark, data_dir)
    score = scoring_table(spark, data_dir).filter("valid")
    return score.select("row_id", linear_predict(F.col("features"), coef).alias("prediction"))


def scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each upload batch's feature values have moved from those of the clean training rows.

    Look at it before predicting: a model says little about values unlike those it was trained on.
    """
    clean, names = clean_training(spark, data_dir)
    name = F.array(*[F.lit(n) for n in names])
    trained = clean.select(F.posexplode("features").alias("_i", "value")).select(F.get(name, F.col("_i")).alias("feature"), "value")
    score = read_table(spark, data_dir, "score_rows").select("batch", *[F.col(n).cast("double").alias(n) for n in names])
    return value_shift(trained, score.unpivot(["batch"], names, "feature", "value"), "batch")



# Reference SQL (DuckDB). -------------------------------------------------------------------

CLEAN_TRAINING_SQL = """
SELECT row_id, [f1, f5, f6, f7, f9] AS features, y AS label
FROM (SELECT DISTINCT ON (row_id) * FROM train_rows)
WHERE isfinite(f1) AND isfinite(f5) AND isfinite(f6) AND isfinite(f7) AND isfinite(f9) AND isfinite(y)
"""

CLEANING_COUNTS_SQL = """
SELECT count(*) AS rows_before,
  count(*) FILTER (WHERE isfinite(f1) AND isfinite(f5) AND isfinite(f6) AND isfinite(f7) AND isfinite(f9) AND isfinite(y)) AS rows_after,
  count(*) - count(*) FILTER (WHERE isfinite(f1) AND isfinite(f5) AND isfinite(f6) AND isfinite(f7) AND isfinite(f9) AND isfinite(y)) AS rows_dropped
FROM train_rows
"""

SCORING_TABLE_SQL = """
SELECT row_id,
  [CASE WHEN isfinite(f1) THEN f1 END, CASE WHEN isfinite(f5) THEN f5 END, CASE WHEN isfinite(f6) THEN f6 END,
   CASE WHEN isfinite(f7) THEN f7 END, CASE WHEN isfinite(f9) THEN f9 END] AS features,
  coalesce(isfinite(f1) AND isfinite(f5) AND isfinite(f6) AND isfinite(f7) AND isfinite(f9), false) AS valid
FROM (SELECT DISTINCT ON (row_id) * FROM score_rows)
"""

SCORING_COLUMNS_DROPPED_SQL = "SELECT row_id, f1, f5, f6, f7, f9 FROM score_rows"

ASSEMBLED_FEATURES_SQL = """
SELECT row_id, CASE WHEN emb IS NOT NULL THEN list_concat([f1, f5, f6, f7, f9], emb) END AS features, y AS label
FROM train_rows
"""

FEATURE_PROFILE_SQL = f"""
WITH c AS ({CLEAN_TRAINING_SQL}),
l AS (
  SELECT 'f1' AS "column", features[1] AS v FROM c UNION ALL SELECT 'f5', features[2] FROM c
  UNION ALL SELECT 'f6', features[3] FROM c UNION ALL SELECT 'f7', features[4] FROM c
  UNION ALL SELECT 'f9', features[5] FROM c UNION ALL SELECT 'y', label FROM c
)
SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY "column"
"""

HOLDOUT_SPLIT_SQL = f"""
WITH c AS ({CLEAN_TRAINING_SQL}),
h AS (SELECT row_id, ('0x' || substr(md5('0|' || row_id::VARCHAR), 1, 13))::BIGINT AS hh FROM c),
r AS (SELECT row_id, row_number() OVER (ORDER BY hh, row_id) - 1 AS pos, count(*) OVER () AS n FROM h)
SELECT row_id, CASE WHEN pos < (n * 3 + 9) // 10 THEN 'validation' ELSE 'train' END AS split FROM r
"""

REPEATED_HOLDOUT_SQL = f"""
WITH c AS ({CLEAN_TRAINING_SQL}),
it AS (SELECT range::INTEGER AS iteration FROM range(10)),
h AS (
  SELECT iteration, row_id,
    ('0x' || substr(md5('0|' || iteration::VARCHAR || '|' || row_id::VARCHAR), 1, 13))::BIGINT AS hh
  FROM c CROSS JOIN it
),
r AS (
  SELECT iteration, row_id, row_number() OVER (PARTITION BY iteration ORDER BY hh, row_id) - 1 AS pos,
         count(*) OVER (PARTITION BY iteration) AS n
  FROM h
)
SELECT iteration, row_id, CASE WHEN pos < (n * 3 + 9) // 10 THEN 'validation' ELSE 'train' END AS split FROM r
"""

MEAN_BASELINE_SQL = f"""
WITH c AS ({CLEAN_TRAINING_SQL}), s AS ({REPEATED_HOLDOUT_SQL})
SELECT iteration, count(*) AS n, avg(label) AS c, var_pop(label) AS mse,
       CASE WHEN var_pop(label) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM s JOIN c USING (row_id) WHERE split = 'validation' GROUP BY iteration
"""

SCALED_SCORING_ROWS_SQL = f"""
WITH c AS ({CLEAN_TRAINING_SQL}),
m AS (
  SELECT avg(features[1]) a1, avg(features[2]) a2, avg(features[3]) a3, avg(features[4]) a4, avg(features[5]) a5,
    coalesce(nullif(stddev_pop(features[1]), 0), 1) s1, coalesce(nullif(stddev_pop(features[2]), 0), 1) s2,
    coalesce(nullif(stddev_pop(features[3]), 0), 1) s3, coalesce(nullif(stddev_pop(features[4]), 0), 1) s4,
    coalesce(nullif(stddev_pop(features[5]), 0), 1) s5
  FROM c
), s AS ({SCORING_TABLE_SQL})
SELECT row_id, [(features[1] - a1) / s1, (features[2] - a2) / s2, (features[3] - a3) / s3,
                (features[4] - a4) / s4, (features[5] - a5) / s5] AS features
FROM s, m WHERE valid
"""

SLICED_FEATURES_SQL = """
WITH t AS (SELECT row_id, list_concat([f1, f5, f6, f7, f9], emb) AS f
           FROM (SELECT DISTINCT ON (row_id) * FROM train_rows) WHERE emb IS NOT NULL)
SELECT row_id, f[1:len(f) - 8] AS head, f[len(f) - 7:] AS tail, f AS joined FROM t
"""

SCORING_DRIFT_SQL = f"""
WITH t AS (
  SELECT unnest(['f1', 'f5', 'f6', 'f7', 'f9']) AS feature, unnest(features) AS v FROM ({CLEAN_TRAINING_SQL})
), s AS (
  SELECT batch, unnest(['f1', 'f5', 'f6', 'f7', 'f9']) AS feature, unnest([f1, f5, f6, f7, f9]) AS v FROM score_rows
), u AS (SELECT * FROM s WHERE isfinite(v)),
places AS (SELECT feature, v FROM t UNION SELECT feature, v FROM u),
grid AS (SELECT DISTINCT b.batch, p.feature, p.v FROM (SELECT DISTINCT batch FROM s) b CROSS JOIN places p),
steps AS (
  SELECT g.batch, g.feature, g.v, coalesce(a.n, 0) AS in_training, coalesce(c.n, 0) AS in_batch
  FROM grid g LEFT JOIN (SELECT feature, v, count(*) AS n FROM t GROUP BY ALL) a USING (feature, v)
  LEFT JOIN (SELECT batch, feature, v, count(*) AS n FROM u GROUP BY ALL) c USING (batch, feature, v)
), shares AS (
  SELECT batch, feature, sum(in_training) OVER up / sum(in_training) OVER whole AS a,
         sum(in_batch) OVER up / nullif(sum(in_batch) OVER whole, 0) AS b
  FROM steps WINDOW up AS (PARTITION BY batch, feature ORDER BY v), whole AS (PARTITION BY batch, feature)
), ks AS (SELECT batch, feature, max(abs(a - b)) AS ks FROM shares GROUP BY ALL),
ends AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM t GROUP BY feature)
SELECT batch, feature, count(*) FILTER (WHERE isfinite(v)) AS n, count(*) - count(*) FILTER (WHERE isfinite(v)) AS missing,
       count(*) FILTER (WHERE isfinite(v) AND (v < lo OR v > hi)) AS outside, any_value(ks.ks) AS ks
FROM s JOIN ends USING (feature) LEFT JOIN ks USING (batch, feature) GROUP BY batch, feature
"""
