"""Model experiments: repeated holdout, full-data inference, SVD sweep and named variations.

Every iteration's transforms and models are fitted on that iteration's training rows only.
Iterations run together: every model is fitted for all of them at once, and the predictions
are stored before any metric reads them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstat.functions.numeric import is_finite
from sparkstat.operators import metrics as M
from sparkstat.operators.ensemble import fit_forest, predict_forest
from sparkstat.operators.linalg import grouped_cross_products
from sparkstat.operators.regressors import REGRESSORS, check_models, fit_and_predict
from sparkstat.operators.sampling import holdout_membership, stratified_quotas
from sparkstat.operators.transforms import (
    fit_chain, moments, read_chain, standardised, tail_components, transform, without_directions, write_chain,
)
from sparkstat.plans.points import parsed_points
from sparkstat.plans.prediction_reports import regression_report
from sparkstat.plans.training import (
    EMBEDDING_WIDTH, FEATURES, SPLIT_SEED, VALIDATION_SHARE, clean_training, fits_embedding, repeated_splits, scoring_table,
    with_embedding,
)
from sparkstat.session import materialize, read_table, scratch_path
from sparkstat.sources.sinks import (
    read_feature_names, read_manifest, read_metrics, read_predictions_csv, write_metrics,
    write_named_tables, write_predictions_csv,
)

ITERATIONS = 10
EXPERIMENT_TREES = 400
SUMMARY_METRICS = ("mse", "mae", "r2")


def _group_scaler(train: DataFrame, keys: list[str], width: int) -> DataFrame:
    aggs = []
    for i in range(width):
        x = F.col("features")[i]
        aggs += [F.avg(x).alias(f"_m{i}"), F.when(F.min(x) < F.max(x), F.stddev_pop(x)).alias(f"_s{i}")]
    return train.groupBy(*keys).agg(*aggs)


def _apply_scaler(rows: DataFrame, stats: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Scale by ``stats``, a row per group; they go to the rows, since few groups would gather in few tasks."""
    joined = rows.join(F.broadcast(stats), keys)
    scaled = F.array(*[
        (F.col("features")[i] - F.col(f"_m{i}")) / F.when(F.col(f"_s{i}") > 0, F.col(f"_s{i}")).otherwise(F.lit(1.0))
        for i in range(width)
    ])
    return joined.withColumn("features", scaled).drop(*[f"_m{i}" for i in range(width)], *[f"_s{i}" for i in range(width)])


def _group_predictions(rows: DataFrame, group: str, models: Sequence[str], trees: int = EXPERIMENT_TREES) -> DataFrame:
    """Predictions of every model for all scaled rows, each group fitted on its own training side.

    The baseline predicts the validation mean. The result is stored, so that metrics don't
    score the rows again.
    """
    check_models(models, [*REGRESSORS, "baseline"])
    train, out = rows.where("split = 'train'"), []
    for model in models:
        if model == "baseline":
            means = rows.where("split = 'validation'").groupBy(group).agg(F.avg("label").alias("predicted"))
            found = rows.join(F.broadcast(means), group)
        else:
            found = fit_and_predict(model, train, rows, group, trees)
        out.append(found.drop("features").withColumnRenamed("label", "actual").withColumn("model", F.lit(model)))
    return materialize(reduce(DataFrame.unionByName, out))


def _experiment_predictions(clean: DataFrame, splits: DataFrame, width: int, models: Sequence[str],
                            trees: int = EXPERIMENT_TREES) -> DataFrame:
    rows = splits.join(clean, "row_id").withColumn("iteration", F.col("iteration").cast("long"))
    stats = _group_scaler(rows.where("split = 'train'"), ["iteration"], width)
    return _group_predictions(materialize(_apply_scaler(rows, stats, ["iteration"], width)), "iteration", models, trees)


def _long_metrics(preds: DataFrame, keys: list[str]) -> DataFrame:
    wide = M.regression_metrics(preds, keys)
    return M.to_long(wide, keys, M.REGRESSION_METRICS).withColumnRenamed("n", "n_rows")


def train_validate(spark: SparkSession, data_dir: str, models=("linear", "extra_trees", "baseline"),
                   iterations: int = ITERATIONS, trees: int = EXPERIMENT_TREES, metrics_root: str | None = None) -> DataFrame:
    """Metrics of every model on both sides of ten independent 70/30 splits (long rows).

    The clean table is computed once; scaling and models are fitted per iteration on its
    training rows; the baseline predicts the validation mean on both sides. The metrics are
    written partitioned by run mode together with the feature names used.
    """
    clean, names = clean_training(spark, data_dir)
    clean = materialize(clean)
    splits = materialize(repeated_splits(clean, iterations))
    preds = _experiment_predictions(clean, splits, len(names), models, trees)
    metrics = _long_metrics(preds, ["model", "iteration", "split"]).withColumn("iteration", F.col("iteration").cast("int"))
    root = metrics_root or scratch_path(spark, "experiment")
    write_metrics(metrics, names, root, "train_validate")
    return read_metrics(spark, root).filter(F.col("run_mode") == "train_validate").select(
        "model", "iteration", "split", "metric", "value", "n_rows"
    )


def full_inference(spark: SparkSession, data_dir: str, model: str = "extra_trees", out_path: str | None = None,
                   trees: int = EXPERIMENT_TREES) -> tuple[DataFrame, DataFrame]:
    """Fit once on all clean rows and predict every scoring row (NULL when not valid).

    Returns ``(predictions, in_sample_metrics)``; predictions are also written as a headed
    CSV without index. Scaling is fitted on training rows and reused for scoring rows.
    """
    clean, names = clean_training(spark, data_dir)
    clean = materialize(clean.withColumn("_g", F.lit(0).cast("long")))
    width = len(names)
    stats = _group_scaler(clean, ["_g"], width)
    train = _apply_scaler(clean, stats, ["_g"], width)
    raw = read_table(spark, data_dir, "score_rows")
    bound = scoring_table(spark, data_dir).withColumn("_g", F.lit(0).cast("long"))
    score = _apply_scaler(bound, stats, ["_g"], width)
    both = train.select("_g", "features", "label", F.lit(None).cast("long").alias("row_id")).unionByName(
        score.where("valid").select("_g", "features", F.lit(None).cast("double").alias("label"), "row_id"))
    fitted = materialize(fit_and_predict(model, train, both, "_g", trees))
    in_sample = fitted.where("row_id is null").select(
        F.lit(model).alias("model"), F.lit("train").alias("split"), F.col("label").alias("actual"), "predicted")
    metrics = _long_metrics(in_sample, ["model", "split"])
    predictions = fitted.where("row_id is not null").select("row_id", F.col("predicted").alias("prediction"))
    out = raw.select("row_id", *FEATURES).join(predictions, "row_id", "left")
    path = out_path or scratch_path(spark, "predictions")
    write_predictions_csv(out, path)
    return out, metrics


def full_inference_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_inference(spark, data_dir)[0]


def full_inference_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the model fitted on all clean rows, on those same rows."""
    return full_inference(spark, data_dir)[1].select("model", "split", "metric", "value", "n_rows")


def _class_scores(predictions: DataFrame, keys: list[str]) -> DataFrame:
    """ROC AUC and F1 of class 1 from predicted classes, as long rows; an undefined F1 is 0."""
    actual, predicted = F.col("label") == 1, F.col("predicted") == 1
    counts = predictions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(actual & predicted).alias("_tp"), F.count_if(actual).alias("_p"),
        F.count_if(predicted).alias("_said"), F.count_if(~actual & ~predicted).alias("_tn"))
    auc = (F.try_divide("_tp", "_p") + F.try_divide(F.col("_tn"), F.col("n_rows") - F.col("_p"))) / 2
    f1 = F.coalesce(F.try_divide(2 * F.col("_tp"), F.col("_p") + F.col("_said")), F.lit(0.0))
    return M.to_long(counts.withColumns({"roc_auc": auc, "f1": f1}), keys, ("roc_auc", "f1"), "n_rows")


def classify_points(spark: SparkSession, data_dir: str, models=("extra_trees", "baseline"),
                    iterations: int = ITERATIONS, trees: int = EXPERIMENT_TREES) -> DataFrame:
    """ROC AUC and F1 of classifiers of the points' class, on both sides of stratified 70/30 splits.

    Points of classes other than 0 and 1 are left out. All models share the splits and the
    scaling fitted on the training side; the baseline predicts the training side's most
    frequent class. Metrics and feature names are stored, and models that can't classify are
    an error.
    """
    check_models(models, ["extra_trees", "baseline"])
    points = materialize(parsed_points(spark, data_dir).where(F.col("yc").isin(0, 1)).select(
        F.concat_ws("|", "line_no", "file_name").alias("row_id"), F.array("xs", "ys").alias("features"),
        F.col("yc").alias("label")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(iterations - 1).cast("long"))).alias("iteration")
    quotas = stratified_quotas(points.groupBy("label").count(), "label", "count", VALIDATION_SHARE).select("*", every)
    rows = holdout_membership(points.select("*", every), "row_id", VALIDATION_SHARE, SPLIT_SEED,
                              groups=["iteration", "label"], quota=quotas, salt=[F.col("iteration")])
    rows = materialize(rows)
    rows = materialize(_apply_scaler(rows, _group_scaler(rows.where("split = 'train'"), ["iteration"], 2), ["iteration"], 2))
    train = rows.where("split = 'train'")
    found = []
    if "extra_trees" in models:
        forest = fit_forest(train, group="iteration", trees=trees, classes=2)
        found.append(materialize(predict_forest(rows, forest, group="iteration", out="predicted").drop("predicted_shares"))
                     .withColumn("model", F.lit("extra_trees")))
    if "baseline" in models:
        usual = train.groupBy("iteration").agg(F.when(F.avg("label") > 0.5, 1).otherwise(0).alias("predicted"))
        found.append(rows.join(F.broadcast(usual), "iteration").withColumn("model", F.lit("baseline")))
    keys = ["model", "iteration", "split"]
    scores = reduce(DataFrame.unionByName, [_class_scores(f, keys) for f in found])
    root = scratch_path(spark, "classification")
    write_metrics(scores.withColumn("iteration", F.col("iteration").cast("int")), ["xs", "ys"], root, "classification")
    return read_metrics(spark, root).select(*keys, "metric", "value", "n_rows")


def svd_sweep(spark: SparkSession, data_dir: str, ks=(0, 1, 2, 3), iterations: int = ITERATIONS,
              models: Sequence[str] = ("linear", "baseline")) -> DataFrame:
    """Validation metrics after removing the top-k right singular directions, summarised per k.

    The same splits serve every k; the directions of each iteration come from one Gram matrix
    of its training rows, so every k shares a single distributed pass.
    """
    clean, names = clean_training(spark, data_dir)
    width = len(names)
    clean = materialize(clean)
    splits = materialize(repeated_splits(clean, iterations))
    rows = splits.join(clean, "row_id").withColumn("iteration", F.col("iteration").cast("long"))
    grams = grouped_cross_products(rows.filter(F.col("split") == "train"), F.col("iteration"), F.col("features"), width)
    proj = []
    for it, g in grams.items():
        vals, vecs = np.linalg.eigh(g)
        order = np.argsort(vals)[::-1]
        for k in ks:
            v = vecs[:, order[:k]]
            p = np.eye(width) - v @ v.T
            proj.append((int(k), int(it), [float(x) for x in p.ravel()]))
    proj_df = spark.createDataFrame(proj, "k int, iteration long, _p array<double>")
    moved = rows.join(F.broadcast(proj_df), "iteration").withColumn(
        "features",
        F.array(*[sum((F.element_at("_p", r * width + c + 1) * F.col("features")[c] for c in range(width)), F.lit(0.0))
                  for r in range(width)]),
    ).drop("_p").withColumn("_kg", F.col("k") * iterations + F.col("iteration"))
    train = moved.filter(F.col("split") == "train")
    stats = _group_scaler(train, ["_kg"], width)
    scaled = materialize(_apply_scaler(moved, stats, ["_kg"], width))
    preds = _group_predictions(scaled, "_kg", models).where("split = 'validation'")
    wide = M.regression_metrics(preds, ["k", "model", "iteration"], metrics=list(SUMMARY_METRICS))
    long = M.to_long(wide, ["k", "model", "iteration"], SUMMARY_METRICS)
    summary = M.metric_summary(long, ["k", "model", "metric"])
    return summary.select("k", "model", "metric", "median", "mean", "min", "max", "std")


VARIATIONS = (
    ("all_features", ()),
    ("without_f1", ("f1",)),
    ("without_f6_f9", ("f6", "f9")),
)


def variation_sweep(spark: SparkSession, data_dir: str, variations=VARIATIONS, iterations: int = ITERATIONS,
                    models: Sequence[str] = ("linear", "baseline")) -> DataFrame:
    """The holdout experiment once per named feature configuration.

    Each configuration drops its listed features before cleaning; the splits are the same for
    every configuration that keeps the same clean rows. Summaries are stacked by variation.
    """
    out = None
    for name, dropped in variations:
        clean, names = clean_training(spark, data_dir, drop=("batch", "loaded_at", "row_note", "emb") + tuple(dropped))
        clean = materialize(clean)
        splits = repeated_splits(clean, iterations)
        preds = _experiment_predictions(clean, splits, len(names), models)
        long = _long_metrics(preds, ["model", "iteration", "split"])
        summary = M.metric_summary(long, ["model", "split", "metric"]).withColumn("variation", F.lit(name))
        out = summary if out is None else out.unionByName(summary)
    return out.select("variation", "model", "split", "metric", "median", "mean", "min", "max", "std", "iterations")


def best_model_predictions(spark: SparkSession, data_dir: str, models: Sequence[str] = tuple(REGRESSORS),
                           iterations: int = ITERATIONS, trees: int = EXPERIMENT_TREES, metrics_root: str | None = None,
                           out_path: str | None = None) -> DataFrame:
    """Predictions for every scoring row by the model that did best in a repeated holdout experiment.

    The best model has the smallest mean of the validation median absolute errors, ties to the
    first name. It is chosen from the stored metrics and fitted again on all clean rows.
    """
    check_models(models, REGRESSORS)
    root = metrics_root or scratch_path(spark, "model-choice")
    train_validate(spark, data_dir, models, iterations, trees, root)
    errors = read_metrics(spark, root).where("split = 'validation' and metric = 'median_ae'")
    best = errors.groupBy("model").agg(F.avg("value").alias("error")).orderBy("error", "model").first()["model"]
    found, _ = full_inference(spark, data_dir, best, out_path, trees)
    return found.select("row_id", F.lit(best).alias("model"), "prediction")


#: Named chains of transforms: whether the embedding joins the features, and the steps before scaling.
SETTINGS = {"plain": (False, ()), "svd1_pca3": (True, (without_directions(1), tail_components(EMBEDDING_WIDTH, 3)))}


def outcome_errors(spark: SparkSession, data_dir: str, settings: Sequence[str] = tuple(SETTINGS),
                   models: Sequence[str] = ("linear", "extra_trees", "baseline"), trees: int = EXPERIMENT_TREES,
                   out_root: str | None = None) -> DataFrame:
    """Errors of models fitted on all training rows, on those rows and on outcomes observed later.

    For every setting the chain of transforms is fitted on the training rows and stored, read
    back and applied to the rows to score. The baseline is the mean training target. All
    predictions are written below ``out_root`` by setting, null where features are incomplete.
    """
    check_models(settings, SETTINGS)
    check_models(models, [*REGRESSORS, "baseline"])
    root = out_root or scratch_path(spark, "outcomes")
    observed = read_table(spark, data_dir, "score_outcomes").where(is_finite("y")).select("row_id", F.col("y").alias("actual")).distinct()
    reports = []
    for setting in settings:
        embedded, steps = SETTINGS[setting]
        train = with_embedding(spark, data_dir).where("features is not null") if embedded else clean_training(spark, data_dir)[0]
        train = materialize(train)
        width = len(FEATURES) + EMBEDDING_WIDTH * embedded
        write_chain(spark, fit_chain(moments(train, "features", width), [*steps, standardised]), f"{root}/transforms/setting={setting}")
        chain = read_chain(spark, f"{root}/transforms/setting={setting}")
        rows = transform(train.select(F.lit("train").alias("split"), "row_id", "features", "label"), chain).unionByName(
            transform(_scoring_features(spark, data_dir, embedded), chain)).withColumn("_g", F.lit(0).cast("long"))
        rows = materialize(rows)
        fit_rows, known = rows.where("split = 'train'"), rows.where("features is not null")
        for model in models:
            if model == "baseline":
                found = known.crossJoin(F.broadcast(fit_rows.agg(F.avg("label").alias("predicted"))))
            else:
                found = fit_and_predict(model, fit_rows, known, "_g", trees)
            found = materialize(found.select("split", "row_id", "label", "predicted"))
            to_score = rows.where("split = 'outcome'").select("row_id").join(found.where("split = 'outcome'"), "row_id", "left")
            write_predictions_csv(to_score.select("row_id", F.col("predicted").alias("prediction")), f"{root}/predictions/{setting}/{model}")
            pairs = found.where("split = 'train'").select("split", F.col("label").alias("actual"), "predicted").unionByName(
                found.where("split = 'outcome'").join(observed, "row_id").select("split", "actual", "predicted"))
            reports.append(pairs.select(F.lit(setting).alias("setting"), F.lit(model).alias("model"), "*"))
    errors = _long_metrics(materialize(reduce(DataFrame.unionByName, reports)), ["setting", "model", "split"])
    return errors.select("setting", "model", "split", "metric", "value", "n_rows")


def _scoring_features(spark: SparkSession, data_dir: str, embedded: bool) -> DataFrame:
    """All scoring rows; features are null where a value is missing or infinite."""
    values = F.array(*[F.col(c).cast("double") for c in FEATURES])
    usable = F.forall(values, is_finite)
    if embedded:
        usable, values = usable & fits_embedding("emb"), F.concat(values, "emb")
    return read_table(spark, data_dir, "score_rows").select(
        F.lit("outcome").alias("split"), "row_id", F.when(usable, values).alias("features"), F.lit(None).cast("double").alias("label"))


def prediction_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring rows with the linear-model prediction written as headed CSV and read back."""
    from pyspark.sql import types as T

    from sparkstat.plans.training import linear_predictions

    raw = read_table(spark, data_dir, "score_rows")
    pred = linear_predictions(spark, data_dir)
    out = raw.select("row_id", *FEATURES).join(pred.withColumnRenamed("prediction", "PREDICTIONS"), "row_id", "left")
    path = scratch_path(spark, "prediction-file")
    write_predictions_csv(out, path)
    schema = T.StructType([T.StructField("row_id", T.LongType())] + [T.StructField(c, T.DoubleType()) for c in FEATURES]
                          + [T.StructField("PREDICTIONS", T.DoubleType())])
    return read_predictions_csv(spark, path, schema)


def persisted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regression report stored partitioned by run mode with feature names, read back."""
    report = regression_report(spark, data_dir)
    root = scratch_path(spark, "metrics")
    write_metrics(report, FEATURES, root, "train_validate")
    read_feature_names(spark, root)
    return read_metrics(spark, root).select("run_mode", "run_id", "model", "iteration", "split", "metric", "value", "n")


def named_tables_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three report tables written under one root; the manifest read back with row counts."""
    from sparkstat.plans.prediction_reports import binary_metrics, confusion_matrix

    root = scratch_path(spark, "named-tables")
    write_named_tables([
        ("regression_report", regression_report(spark, data_dir)),
        ("binary_metrics", binary_metrics(spark, data_dir)),
        ("confusion_matrix", confusion_matrix(spark, data_dir)),
    ], root)
    return read_manifest(spark, root)
