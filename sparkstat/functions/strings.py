"""String distances as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkstat.functions.numeric import as_col


def hamming_distance(a, b) -> Column:
    """Number of positions where two strings differ, compared up to the shorter length.

    Case-sensitive; blanks count as characters; 0 when either string is empty.
    NULL when either side is NULL.
    """
    a, b = as_col(a), as_col(b)
    diffs = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x != y)
    counted = F.size(F.filter(diffs, lambda d: F.coalesce(d, F.lit(False))))
    return F.when((F.length(a) == 0) | (F.length(b) == 0), F.lit(0)).otherwise(counted)
