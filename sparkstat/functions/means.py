"""Weighted geometric and harmonic means across a record's own value and weight arrays.

Rules (shared with the grouped versions in ``sparkstat.operators.means``):

* a NULL or NaN weight drops the pair;
* a NULL or NaN value keeps its weight but contributes no factor / term;
* geometric: weight 0 is a factor of 1, a zero value with positive weight makes the mean 0,
  a negative value with a fractional weight acts as missing, a negative product is defined
  only when 1/W is whole; the product is accumulated in log space so it cannot overflow;
* harmonic: W / sum(w / x), skipping 0/0 terms; a zero value with non-zero weight gives 0;
* NULL when the weights sum to 0 (geometric) or the denominator is 0 (harmonic).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkstat.functions.numeric import as_col


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def geometric_term(x: Column, w: Column) -> Column:
    """Per-pair contribution as a struct (weight, log_abs, odd_negative, zero)."""
    keep = ~_missing(w)
    has_x = keep & ~_missing(x)
    positive_w = has_x & (w > 0)
    integer_w = w == F.floor(w)
    zero = positive_w & (x == 0)
    pos = has_x & (w != 0) & (x > 0)
    neg = has_x & (w != 0) & (x < 0) & integer_w
    log_abs = F.when(pos, w * F.ln(x)).when(neg, w * F.ln(-x)).otherwise(F.lit(0.0))
    odd_neg = F.when(neg & (F.pmod(w, F.lit(2.0)) == 1.0), F.lit(1)).otherwise(F.lit(0))
    return F.struct(
        F.when(keep, w).otherwise(F.lit(0.0)).alias("w"),
        F.when(keep, F.lit(1)).otherwise(F.lit(0)).alias("k"),
        log_abs.alias("l"),
        odd_neg.alias("o"),
        F.when(zero, F.lit(1)).otherwise(F.lit(0)).alias("z"),
    )


def geometric_finish(total_w: Column, kept: Column, log_sum: Column, odd: Column, zeros: Column) -> Column:
    """Combine summed terms into the mean; see the module rules."""
    inv = F.try_divide(F.lit(1.0), total_w)
    magnitude = F.exp(F.try_divide(log_sum, total_w))
    whole = inv == F.floor(inv)
    odd_power = F.pmod(inv, F.lit(2.0)) == 1.0
    negative = F.pmod(odd, F.lit(2)) == 1
    return (
        F.when((kept == 0) | (total_w == 0), F.lit(None).cast("double"))
        .when(zeros > 0, F.lit(0.0))
        .when(~negative, magnitude)
        .when(whole & odd_power, -magnitude)
        .when(whole, magnitude)
        .otherwise(F.lit(None).cast("double"))
    )


def harmonic_term(x: Column, w: Column) -> Column:
    """Per-pair contribution as a struct (weight, reciprocal_term, zero)."""
    keep = ~_missing(w)
    has_x = keep & ~_missing(x)
    zero_zero = has_x & (x == 0) & (w == 0)
    zero_value = has_x & (x == 0) & (w != 0)
    term = F.when(has_x & (x != 0), F.try_divide(w, x)).otherwise(F.lit(0.0))
    return F.struct(
        F.when(keep, w).otherwise(F.lit(0.0)).alias("w"),
        F.when(keep, F.lit(1)).otherwise(F.lit(0)).alias("k"),
        F.when(zero_zero, F.lit(0.0)).otherwise(term).alias("d"),
        F.when(zero_value, F.lit(1)).otherwise(F.lit(0)).alias("z"),
    )


def harmonic_finish(total_w: Column, kept: Column, denom: Column, zeros: Column) -> Column:
    return (
        F.when(zeros > 0, F.lit(0.0))
        .when((kept == 0) | (denom == 0), F.lit(None).cast("double"))
        .otherwise(F.try_divide(total_w, denom))
    )


def _zip_terms(xs: Column, ws: Column, term_fn) -> Column:
    return F.zip_with(xs, ws, lambda x, w: term_fn(x, w))


def rowwise_geometric_mean(xs, ws) -> Column:
    """Weighted geometric mean of paired arrays; NULL when the lengths differ."""
    xs, ws = as_col(xs), as_col(ws)
    zero = F.struct(
        F.lit(0.0).alias("w"), F.lit(0).alias("k"), F.lit(0.0).alias("l"),
        F.lit(0).alias("o"), F.lit(0).alias("z"),
    )
    acc = F.aggregate(
        _zip_terms(xs, ws, geometric_term),
        zero,
        lambda a, t: F.struct(
            (a["w"] + t["w"]).alias("w"), (a["k"] + t["k"]).alias("k"),
            (a["l"] + t["l"]).alias("l"), (a["o"] + t["o"]).alias("o"),
            (a["z"] + t["z"]).alias("z"),
        ),
    )
    value = geometric_finish(acc["w"], acc["k"], acc["l"], acc["o"], acc["z"])
    return F.when(F.size(xs) == F.size(ws), value)


def rowwise_harmonic_mean(xs, ws) -> Column:
    """Weighted harmonic mean of paired arrays; NULL when the lengths differ."""
    xs, ws = as_col(xs), as_col(ws)
    zero = F.struct(F.lit(0.0).alias("w"), F.lit(0).alias("k"), F.lit(0.0).alias("d"), F.lit(0).alias("z"))
    acc = F.aggregate(
        _zip_terms(xs, ws, harmonic_term),
        zero,
        lambda a, t: F.struct(
            (a["w"] + t["w"]).alias("w"), (a["k"] + t["k"]).alias("k"),
            (a["d"] + t["d"]).alias("d"), (a["z"] + t["z"]).alias("z"),
        ),
    )
    value = harmonic_finish(acc["w"], acc["k"], acc["d"], acc["z"])
    return F.when(F.size(xs) == F.size(ws), value)
