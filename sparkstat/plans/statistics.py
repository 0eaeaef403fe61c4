"""Stand-alone statistics jobs: weighted means, matrix symmetry and kernel densities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstat.functions.means import rowwise_geometric_mean, rowwise_harmonic_mean
from sparkstat.operators.density import gaussian_kde
from sparkstat.operators.matrix import frobenius_symmetry, spectral_symmetry, sum_and_nuclear_symmetry
from sparkstat.operators.means import weighted_geometric_mean, weighted_harmonic_mean
from sparkstat.session import read_table


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted observations with re-delivered copies (same obs_id) counted once."""
    return read_table(spark, data_dir, "weighted_obs").select("obs_id", "series", "x", "w").distinct()


def series_geometric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighted_geometric_mean(_observations(spark, data_dir), ["series"], "x", "w", "wgm")


def series_harmonic_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighted_harmonic_mean(_observations(spark, data_dir), ["series"], "x", "w", "whm")


def record_geometric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geometric mean across each record's own arrays; mismatched lengths are rejected."""
    rows = read_table(spark, data_dir, "weighted_rows")
    return rows.select(
        "row_id", rowwise_geometric_mean("xs", "ws").alias("wgm"), (F.size("xs") == F.size("ws")).alias("valid")
    )


def record_harmonic_means(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "weighted_rows")
    return rows.select(
        "row_id", rowwise_harmonic_mean("xs", "ws").alias("whm"), (F.size("xs") == F.size("ws")).alias("valid")
    )


def matrix_symmetry_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return frobenius_symmetry(read_table(spark, data_dir, "matrix_cells"))


def matrix_spectral_symmetry_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return spectral_symmetry(read_table(spark, data_dir, "matrix_cells"))


def matrix_symmetry_by_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetry scores under the row-sum, column-sum and nuclear norms."""
    return sum_and_nuclear_symmetry(read_table(spark, data_dir, "matrix_cells"))


def sample_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaussian_kde(read_table(spark, data_dir, "samples_1d"), "series", "x", 1000)


# Reference SQL (DuckDB). -------------------------------------------------------------------

_GEOMETRIC_TERMS = """
  (w IS NOT NULL AND NOT isnan(w)) AS keep,
  CASE WHEN w IS NOT NULL AND NOT isnan(w) THEN w ELSE 0 END AS wk,
  CASE WHEN w IS NULL OR isnan(w) OR x IS NULL OR isnan(x) OR w = 0 THEN 0
       WHEN x > 0 THEN w * ln(x)
       WHEN x < 0 AND w = floor(w) THEN w * ln(-x) ELSE 0 END AS l,
  CASE WHEN w IS NOT NULL AND NOT isnan(w) AND x IS NOT NULL AND NOT isnan(x) AND w <> 0
            AND x < 0 AND w = floor(w) AND abs(w) % 2 = 1 THEN 1 ELSE 0 END AS o,
  CASE WHEN w IS NOT NULL AND NOT isnan(w) AND x IS NOT NULL AND NOT isnan(x) AND w > 0 AND x = 0
       THEN 1 ELSE 0 END AS z
"""

_GEOMETRIC_FINISH = """
  CASE WHEN sum(CASE WHEN keep THEN 1 ELSE 0 END) = 0 OR sum(wk) = 0 THEN NULL
       WHEN sum(z) > 0 THEN 0.0
       WHEN sum(o) % 2 = 0 THEN exp(sum(l) / sum(wk))
       WHEN 1 / sum(wk) = floor(1 / sum(wk)) AND abs(1 / sum(wk)) % 2 = 1 THEN -exp(sum(l) / sum(wk))
       WHEN 1 / sum(wk) = floor(1 / sum(wk)) THEN exp(sum(l) / sum(wk))
       ELSE NULL END
"""

_HARMONIC_TERMS = """
  (w IS NOT NULL AND NOT isnan(w)) AS keep,
  CASE WHEN w IS NOT NULL AND NOT isnan(w) THEN w ELSE 0 END AS wk,
  CASE WHEN w IS NOT NULL AND NOT isnan(w) AND x IS NOT NULL AND NOT isnan(x) AND x <> 0 THEN w / x ELSE 0 END AS d,
  CASE WHEN w IS NOT NULL AND NOT isnan(w) AND x IS NOT NULL AND NOT isnan(x) AND x = 0 AND w <> 0
       THEN 1 ELSE 0 END AS z
"""

_HARMONIC_FINISH = """
  CASE WHEN sum(z) > 0 THEN 0.0
       WHEN sum(CASE WHEN keep THEN 1 ELSE 0 END) = 0 OR sum(d) = 0 THEN NULL
       ELSE sum(wk) / sum(d) END
"""

SERIES_GEOMETRIC_MEANS_SQL = f"""
WITH o AS (SELECT DISTINCT ON (obs_id) series, x, w FROM weighted_obs),
t AS (SELECT series, {_GEOMETRIC_TERMS} FROM o)
SELECT series, {_GEOMETRIC_FINISH} AS wgm FROM t GROUP BY series
"""

SERIES_HARMONIC_MEANS_SQL = f"""
WITH o AS (SELECT DISTINCT ON (obs_id) series, x, w FROM weighted_obs),
t AS (SELECT series, {_HARMONIC_TERMS} FROM o)
SELECT series, {_HARMONIC_FINISH} AS whm FROM t GROUP BY series
"""

_PAIRS = """
WITH e AS (
  SELECT row_id, len(xs) = len(ws) AS valid, unnest(xs) AS x, unnest(ws) AS w FROM weighted_rows
)
"""

RECORD_GEOMETRIC_MEANS_SQL = _PAIRS + f"""
, t AS (SELECT row_id, valid, {_GEOMETRIC_TERMS} FROM e)
SELECT row_id, CASE WHEN bool_and(valid) THEN {_GEOMETRIC_FINISH} END AS wgm, bool_and(valid) AS valid
FROM t GROUP BY row_id
"""

RECORD_HARMONIC_MEANS_SQL = _PAIRS + f"""
, t AS (SELECT row_id, valid, {_HARMONIC_TERMS} FROM e)
SELECT row_id, CASE WHEN bool_and(valid) THEN {_HARMONIC_FINISH} END AS whm, bool_and(valid) AS valid
FROM t GROUP BY row_id
"""

MATRIX_SYMMETRY_SQL = """
WITH a AS (SELECT matrix_id, i, j, sum(coalesce(v, 0)) AS v FROM matrix_cells GROUP BY ALL),
p AS (
  SELECT coalesce(x.matrix_id, y.matrix_id) AS matrix_id,
         coalesce(x.v, 0) AS aij, coalesce(y.v, 0) AS aji
  FROM a x FULL OUTER JOIN a y ON x.matrix_id = y.matrix_id AND x.i = y.j AND x.j = y.i
),
n AS (
  SELECT matrix_id, sqrt(sum(((aij + aji) / 2) ^ 2)) AS s, sqrt(sum(((aij - aji) / 2) ^ 2)) AS k
  FROM p GROUP BY matrix_id
)
SELECT matrix_id, CASE WHEN s + k > 0 THEN s / (s + k) END AS score FROM n
"""

SAMPLE_DENSITIES_SQL = """
WITH v AS (SELECT series, x FROM samples_1d WHERE isfinite(x)),
s AS (
  SELECT series, count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi
  FROM v GROUP BY series HAVING count(*) >= 2 AND stddev_samp(x) > 0
),
g AS (
  SELECT s.series, k.range::INTEGER AS grid_idx, s.lo + k.range * (s.hi - s.lo) / 999 AS gx,
         pow(s.n, -0.2) * s.sd AS h
  FROM s CROSS JOIN range(1000) k
),
d AS (
  SELECT g.series, g.grid_idx, g.gx, sum(exp(-0.5 * ((g.gx - v.x) / g.h) * ((g.gx - v.x) / g.h))) AS dens
  FROM g JOIN v ON g.series = v.series GROUP BY g.series, g.grid_idx, g.gx
)
SELECT series, grid_idx, gx AS x, dens / sum(dens) OVER (PARTITION BY series) AS mass FROM d
"""
