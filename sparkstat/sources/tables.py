"""Training and scoring tables: column drops, missing-value cleaning and feature binding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstat.functions.numeric import finite_or_null, is_finite

TRAIN_DROP = ("batch", "loaded_at", "row_note")
SCORE_EXTRA_DROP = ("source_file",)


def drop_columns(df: DataFrame, names: Sequence[str], strict: bool) -> DataFrame:
    """Remove columns by exact (case-sensitive) name.

    Strict mode fails on a name the table lacks, as for training data; lenient mode
    ignores absent names, as for scoring data that may lack training-only columns.
    """
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if strict and missing:
        raise ValueError(f"cannot drop unknown columns: {missing}")
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in names])


def numeric_feature_names(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Scalar numeric columns other than ``exclude``, in table order."""
    numeric = ("double", "float", "int", "bigint", "smallint", "tinyint")
    return [n for n, t in df.dtypes if n not in exclude and (t in numeric or t.startswith("decimal"))]


def all_finite(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(c)
    return cond


def clean_training_rows(
    train: DataFrame,
    drop: Sequence[str] = TRAIN_DROP,
    label: str = "y",
    key: str = "row_id",
    features: Sequence[str] | None = None,
) -> tuple[DataFrame, list[str]]:
    """Distinct complete, finite training rows as (key, features array, label).

    ``drop`` is strict. Non-scalar columns (such as an embedding) are not features here.
    The feature order is the table order of the remaining numeric columns unless given.
    Returns the clean table and the ordered feature names (the label is never among them).
    """
    kept = drop_columns(train, drop, strict=True)
    names = list(features) if features is not None else numeric_feature_names(kept, [key, label])
    rows = kept.select(key, *names, label).distinct()
    clean = rows.filter(all_finite(names + [label]))
    return clean.select(key, F.array(*[F.col(c).cast("double") for c in names]).alias("features"),
                        F.col(label).cast("double").alias("label")), names


def scoring_rows(score: DataFrame, features: Sequence[str], key: str = "row_id") -> DataFrame:
    """Every scoring row bound to the feature list by name, with a ``valid`` flag.

    Non-finite elements become NULL inside the array; no row is removed.
    """
    feats = list(features)
    return score.select(
        key,
        F.array(*[finite_or_null(F.col(c).cast("double")) for c in feats]).alias("features"),
        all_finite(feats).alias("valid"),
    )


def row_counts(train: DataFrame, drop: Sequence[str], checked: Sequence[str]) -> DataFrame:
    """Rows before and after dropping rows with a missing or infinite checked value."""
    kept = drop_columns(train, drop, strict=True)
    return kept.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(all_finite(list(checked))).alias("rows_after"),
    ).select("rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_dropped"))
