"""Column expressions: pure functions from Column to Column, evaluated inside whole-stage codegen."""

from sparkstat.functions.numeric import finite_or_null, is_finite, truncate_toward_zero
from sparkstat.functions.means import rowwise_geometric_mean, rowwise_harmonic_mean
from sparkstat.functions.strings import hamming_distance
from sparkstat.functions.impurity import entropy_of_counts, gini_of_counts

__all__ = [
    "finite_or_null",
    "is_finite",
    "truncate_toward_zero",
    "rowwise_geometric_mean",
    "rowwise_harmonic_mean",
    "hamming_distance",
    "entropy_of_counts",
    "gini_of_counts",
]
