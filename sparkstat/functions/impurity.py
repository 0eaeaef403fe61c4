"""Impurity of a class distribution given as an array of class counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkstat.functions.numeric import as_col


def entropy_of_counts(counts) -> Column:
    """Shannon entropy in bits, -sum p log2 p, over the non-zero counts."""
    counts = as_col(counts)
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, c: a + c)
    return F.aggregate(
        counts,
        F.lit(0.0),
        lambda a, c: a
        - F.when(c > 0, (c / total) * F.log2(c / total)).otherwise(F.lit(0.0)),
    )


def gini_of_counts(counts) -> Column:
    """Gini impurity 1 - sum p^2."""
    counts = as_col(counts)
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, c: a + c)
    return F.lit(1.0) - F.aggregate(
        counts, F.lit(0.0), lambda a, c: a + (c / total) * (c / total)
    )
