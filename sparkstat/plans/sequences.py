"""Pairwise Hamming distance jobs over string panels (the ``sequences`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstat.operators.distance import group_profile, hamming_distance_counts, hamming_pairs
from sparkstat.operators.families import spelling_families
from sparkstat.operators.histogram import equal_width_histogram
from sparkstat.session import read_table
from sparkstat.sources.strings import string_items


def panel_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel's strings as text with their length."""
    return string_items(read_table(spark, data_dir, "sequences"))


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item count and string length range per panel, reported beside the distance matrix."""
    return group_profile(panel_strings(spark, data_dir))


def panel_hamming_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return hamming_pairs(panel_strings(spark, data_dir), "panel", "seq_id", "value")


def panel_distinct_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = hamming_distance_counts(panel_strings(spark, data_dir), "panel", "value")
    return counts.select("panel", F.col("distance").cast("int").alias("distance"), F.col("pairs").cast("long").alias("pairs"))


def panel_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = hamming_distance_counts(panel_strings(spark, data_dir), "panel", "value")
    return equal_width_histogram(counts, ["panel"], "distance", 6, weight="pairs")


def panel_string_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings of a panel that differ by single misread characters, with the usual spelling of their family."""
    return spelling_families(panel_strings(spark, data_dir), "panel", "seq_id", "value")


_HAMMING = """
  (SELECT count(*) FROM range(1, least(length(a.value), length(b.value)) + 1) r
   WHERE substr(a.value, r.range::INTEGER, 1) <> substr(b.value, r.range::INTEGER, 1))
"""

PANEL_STRINGS_SQL = """
SELECT panel, seq_id, value, length(value)::INTEGER AS length FROM sequences WHERE value IS NOT NULL
"""

PANEL_HAMMING_MATRIX_SQL = f"""
WITH s AS (SELECT panel, seq_id, value FROM sequences WHERE value IS NOT NULL)
SELECT a.panel, a.seq_id AS seq_id_a, b.seq_id AS seq_id_b, ({_HAMMING})::INTEGER AS distance
FROM s a JOIN s b ON a.panel = b.panel
"""

PANEL_DISTINCT_DISTANCES_SQL = f"""
WITH m AS ({PANEL_HAMMING_MATRIX_SQL})
SELECT panel, distance, count(*) AS pairs FROM m GROUP BY panel, distance
"""

PANEL_DISTANCE_HISTOGRAM_SQL = f"""
WITH m AS ({PANEL_HAMMING_MATRIX_SQL}),
g AS (
  SELECT panel,
    CASE WHEN min(distance) = max(distance) THEN min(distance) - 0.5 ELSE min(distance) END AS lo,
    CASE WHEN min(distance) = max(distance) THEN max(distance) + 0.5 ELSE max(distance) END AS hi
  FROM m GROUP BY panel
), gw AS (SELECT panel, lo::DOUBLE AS lo, ((hi - lo) / 6)::DOUBLE AS w FROM g),
bins AS (SELECT gw.*, b.range::INTEGER AS bin FROM gw CROSS JOIN range(6) b),
cnt AS (
  SELECT m.panel, (SELECT count(*) FROM range(1, 6) k WHERE gw.lo + k.range * gw.w <= m.distance)::INTEGER AS bin,
         count(*) AS n
  FROM m JOIN gw USING (panel) GROUP BY ALL
)
SELECT bins.panel, bins.bin, bins.lo + bins.bin * bins.w AS lower, bins.lo + (bins.bin + 1) * bins.w AS upper,
       coalesce(cnt.n, 0) AS n
FROM bins LEFT JOIN cnt USING (panel, bin)
"""

PANEL_STRING_FAMILIES_SQL = f"""
WITH RECURSIVE v AS (
  SELECT panel, value, min(seq_id) AS node, count(*) AS n FROM sequences WHERE value IS NOT NULL GROUP BY panel, value
), link AS (
  SELECT a.node, b.node AS other FROM v a JOIN v b ON a.panel = b.panel AND length(a.value) = length(b.value)
  WHERE {_HAMMING} <= 1
), reach AS (
  SELECT node, other FROM link UNION SELECT r.node, l.other FROM reach r JOIN link l ON l.node = r.other
), f AS (SELECT node, min(other) AS family FROM reach GROUP BY node),
best AS (SELECT family, arg_min(value, (-n, value)) AS corrected FROM v JOIN f USING (node) GROUP BY family)
SELECT s.panel, s.seq_id, s.value, f.family, best.corrected
FROM sequences s JOIN v ON s.panel = v.panel AND s.value = v.value JOIN f USING (node) JOIN best USING (family)
"""
