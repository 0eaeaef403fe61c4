"""Gaussian kernel density of 1-D samples on an evenly spaced grid, per group."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkstat.functions.numeric import is_finite

_CHUNK = 2048
#: Values of a group that one task adds up, and parts of a group, above which parts grow instead.
_PART_ROWS, _MOST_PARTS = 20_000, 1_000


def scott_factor(n: Column) -> Column:
    """Scott's rule, n^(-1/5)."""
    return F.pow(n, F.lit(-0.2))


def silverman_factor(n: Column) -> Column:
    """Silverman's rule, (3n/4)^(-1/5)."""
    return F.pow(n * 3.0 / 4.0, F.lit(-0.2))


def _grid(first: dict, points: int) -> np.ndarray:
    return first["_lo"] + np.arange(points, dtype=np.float64) * (first["_hi"] - first["_lo"]) / (points - 1)


def _log_kernels(values: np.ndarray, grid: np.ndarray, h: float) -> np.ndarray:
    """Logarithm of the kernels' sum at every grid point; the exponents are shifted, so that it is finite."""
    values, counts = np.unique(values, return_counts=True)
    best, total = np.full(len(grid), -np.inf), np.zeros(len(grid))
    for start in range(0, len(values), _CHUNK):
        z = (grid[None, :] - values[start:start + _CHUNK, None]) / h
        e = -0.5 * z * z
        new_best = np.maximum(best, e.max(axis=0))
        total = total * np.exp(best - new_best) + (counts[start:start + _CHUNK, None] * np.exp(e - new_best[None, :])).sum(axis=0)
        best = new_best
    return best + np.log(total)


def gaussian_kde(
    df: DataFrame,
    key: str,
    value: str,
    grid_points: int = 1000,
    bandwidth_factor: Callable[[Column], Column] | float | None = None,
) -> DataFrame:
    """Density on ``grid_points`` evenly spaced points from each group's min to max, summing to 1.

    The bandwidth is ``factor * stddev_samp`` with ``factor`` Scott's n^(-1/5) by default, a
    number, or a function of the count column. Groups with fewer than two finite values or
    zero variance give no rows. A group's values are dealt into parts, whose sums travel as one
    packed row each, so that few bytes are shuffled besides the values themselves.
    """
    vals = df.select(F.col(key).alias("_key"), F.col(value).cast("double").alias("_x")).filter(is_finite("_x"))
    stats = vals.groupBy("_key").agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("_x").alias("_sd"),
        F.min("_x").alias("_lo"), F.max("_x").alias("_hi"),
    ).filter((F.col("_n") >= 2) & (F.col("_hi") > F.col("_lo")) & (F.col("_sd") > 0))
    if bandwidth_factor is None:
        factor = scott_factor(F.col("_n"))
    elif callable(bandwidth_factor):
        factor = bandwidth_factor(F.col("_n"))
    else:
        factor = F.lit(float(bandwidth_factor))
    parts = F.least(F.lit(_MOST_PARTS), F.ceil(F.col("_n") / _PART_ROWS))
    stats = stats.select("_key", "_lo", "_hi", (factor * F.col("_sd")).alias("_h"), parts.alias("_parts"))
    kind = df.schema[key].dataType.simpleString()

    def add_up(part: pa.Table) -> pa.Table:
        first = part.slice(0, 1).to_pylist()[0]
        logs = _log_kernels(part["_x"].to_numpy(), _grid(first, grid_points), first["_h"])
        return part.select(["_key", "_lo", "_hi"]).slice(0, 1).append_column("_logs", pa.array([logs.tobytes()]))

    def share_out(sums: pa.Table) -> pa.Table:
        logs = np.stack([np.frombuffer(b) for b in sums["_logs"].to_pylist()])
        cells = np.exp(logs - logs.max()).sum(axis=0)
        return pa.table({key: pa.repeat(sums["_key"][0], grid_points), "grid_idx": np.arange(grid_points, dtype=np.int32),
                         "x": _grid(sums.slice(0, 1).to_pylist()[0], grid_points), "mass": cells / cells.sum()})

    dealt = vals.join(stats, "_key").withColumn("_part", F.pmod(F.xxhash64("_x"), "_parts"))
    sums = dealt.groupBy("_key", "_part").applyInArrow(add_up, f"_key {kind}, _lo double, _hi double, _logs binary")
    return sums.groupBy("_key").applyInArrow(share_out, f"`{key}` {kind}, grid_idx int, x double, mass double")
