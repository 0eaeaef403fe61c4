"""Fitted feature transforms: fit on training rows with one aggregate, apply as native expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def array_width(df: DataFrame, col: str) -> int:
    return int(df.select(F.max(F.size(col)).alias("w")).first()["w"] or 0)


def standard_scaler_fit(df: DataFrame, col: str, width: int) -> tuple[list[float], list[float]]:
    """Per-position mean and population std; a constant position gets divisor 1."""
    aggs = []
    for i in range(width):
        x = F.col(col)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.when(F.min(x) < F.max(x), F.stddev_pop(x)).alias(f"s{i}")]
    r = df.agg(*aggs).first()
    means = [float(r[f"m{i}"]) for i in range(width)]
    stds = [float(r[f"s{i}"]) if r[f"s{i}"] else 1.0 for i in range(width)]
    return means, stds


def standard_scale(features: Column, means: Sequence[float], stds: Sequence[float]) -> Column:
    return F.array(*[(features.getItem(i) - F.lit(m)) / F.lit(s) for i, (m, s) in enumerate(zip(means, stds))])


def variance_filter_fit(df: DataFrame, col: str, width: int, threshold: float) -> list[int]:
    """Positions whose population variance is strictly above ``threshold``, ascending."""
    r = df.agg(*[F.var_pop(F.col(col)[i]).alias(f"v{i}") for i in range(width)]).first()
    return [i for i in range(width) if r[f"v{i}"] is not None and r[f"v{i}"] > threshold]


def select_positions(features: Column, positions: Sequence[int]) -> Column:
    """The values at ``positions`` as array<double>; an empty list still gives a typed array."""
    return F.array(*[features.getItem(i) for i in positions]).cast("array<double>")


def split_tail(features: Column, tail: int) -> tuple[Column, Column]:
    """(head, tail) of an array: the last ``tail`` values and everything before them.

    An array of at most ``tail`` values is all tail.
    """
    before = F.greatest(F.size(features) - tail, F.lit(0))
    return F.slice(features, F.lit(1), before), F.slice(features, before + 1, F.lit(tail))
