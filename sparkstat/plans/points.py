"""Jobs over raw point files: parsing, nearest centres, centres per class and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstat.operators.cluster import (
    aggregate_center, assign_fixed, lloyd, mean_center, median_center,
)
from sparkstat.operators.metrics import binary_confusion
from sparkstat.operators.order_stats import exact_quantiles
from sparkstat.operators.sampling import draw, first_k_by
from sparkstat.session import read_table
from sparkstat.sources.points import parse_point_lines

DEFAULT_CENTRES = [(0.0, 0.0), (2.5, 1.5), (-1.0, 3.0)]
SCORING_CENTRES = [(0.0, 0.0), (2.5, 1.5)]
MAIN_FILE = "points_main.txt"


def parsed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed points of every file; header lines and unparsable lines are left out."""
    return parse_point_lines(read_table(spark, data_dir, "point_lines"))[0]


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-header lines that are not points, with their file and line number."""
    return parse_point_lines(read_table(spark, data_dir, "point_lines"))[1]


def nearest_fixed_centres(spark: SparkSession, data_dir: str, centres=DEFAULT_CENTRES) -> DataFrame:
    pts = parsed_points(spark, data_dir)
    return assign_fixed(pts, centres, ["xs", "ys"]).select("file_name", "line_no", "cluster", "dist2")


def class_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median coordinates of each class in each file."""
    pts = parsed_points(spark, data_dir)
    keys = ["file_name", "yc"]
    means = pts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("xs").alias("mean_x"), F.avg("ys").alias("mean_y")
    )
    long = pts.select(*keys, F.col("xs").alias("median_x"), F.col("ys").alias("median_y")).unpivot(
        keys, ["median_x", "median_y"], "_coord", "_value"
    )
    med = exact_quantiles(long, keys + ["_coord"], "_value", [0.5], ["_med"])
    wide = med.groupBy(*keys).pivot("_coord", ["median_x", "median_y"]).agg(F.first("_med"))
    return means.join(wide, keys).select(*keys, "n", "mean_x", "mean_y", "median_x", "median_y")


def sampled_start_points(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 0) -> DataFrame:
    """k points per file drawn uniformly without replacement, ranked in draw order."""
    pts = parsed_points(spark, data_dir).withColumn("_h", draw(seed, F.col("line_no"), F.col("file_name")))
    picked = first_k_by(pts.select("file_name", "line_no", "xs", "ys", "_h"), ["file_name"], ["_h", "line_no"], k, "rank")
    return picked.select("file_name", "line_no", "xs", "ys", "rank")


def _cluster(spark, data_dir, center, k=2, seed=0):
    pts = parsed_points(spark, data_dir).select("file_name", "line_no", "xs", "ys")
    return lloyd(pts, ["file_name"], ["xs", "ys"], k=k, center=center, max_passes=1000, seed=seed)


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cluster(spark, data_dir, mean_center)[0].select("file_name", "line_no", "cluster")


def kmeans_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final centres, passes and converged flag of each file's k-means run."""
    return _cluster(spark, data_dir, mean_center)[1]


def kmedians_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cluster(spark, data_dir, median_center)[0].select("file_name", "line_no", "cluster")


def kmedians_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final median centres, passes and converged flag of each file's k-medians run."""
    return _cluster(spark, data_dir, median_center)[1]


def midrange_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Lloyd loop with a caller-chosen centre: here the midrange (min + max) / 2."""
    midrange = aggregate_center(lambda c: (F.min(c) + F.max(c)) / 2)
    return _cluster(spark, data_dir, midrange)[0].select("file_name", "line_no", "cluster")


def cluster_scores(spark: SparkSession, data_dir: str, centres=SCORING_CENTRES) -> DataFrame:
    """Binary confusion of nearest-centre ids against the class column, per file."""
    pts = parsed_points(spark, data_dir)
    assigned = assign_fixed(pts, centres, ["xs", "ys"])
    return binary_confusion(assigned, ["file_name"], "yc", "cluster")


def main_file_clustering(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 0):
    """Cluster the valid points of the main file and score cluster ids against classes.

    Returns ``(points_with_cluster, run_report, binary_metrics)``.
    """
    pts = parsed_points(spark, data_dir).filter(F.col("file_name") == MAIN_FILE)
    assigned, report = lloyd(pts.select("file_name", "line_no", "xs", "ys", "yc"), ["file_name"], ["xs", "ys"], k=k, seed=seed)
    metrics = binary_confusion(assigned, ["file_name"], "yc", "cluster")
    return assigned.select("file_name", "line_no", "xs", "ys", "yc", "cluster"), report, metrics


def main_file_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return main_file_clustering(spark, data_dir)[0]


def main_file_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres, passes and converged flag of the main file's two-group clustering."""
    return main_file_clustering(spark, data_dir)[1]


def main_file_cluster_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary metrics of the main file's cluster ids scored against its class column."""
    return main_file_clustering(spark, data_dir)[2]


# Reference SQL (DuckDB). -------------------------------------------------------------------

PARSED_POINTS_SQL = r"""
WITH t AS (
  SELECT file_name, line_no, regexp_extract_all(text, '\S+') AS tok FROM point_lines WHERE line_no <> 1
), p AS (
  SELECT file_name, line_no, len(tok) AS k,
    CASE WHEN regexp_full_match(tok[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[1] AS DOUBLE) END AS xs,
    CASE WHEN regexp_full_match(tok[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok[2] AS DOUBLE) END AS ys,
    CASE WHEN regexp_full_match(tok[3], '[+-]?[0-9]+') THEN TRY_CAST(tok[3] AS INTEGER) END AS yc
  FROM t
)
SELECT file_name, line_no, xs, ys, yc FROM p
WHERE k >= 3 AND isfinite(xs) AND isfinite(ys) AND yc IS NOT NULL
"""

NEAREST_FIXED_CENTRES_SQL = f"""
WITH p AS ({PARSED_POINTS_SQL}),
c AS (SELECT * FROM (VALUES (0, 0.0, 0.0), (1, 2.5, 1.5), (2, -1.0, 3.0)) v(k, cx, cy)),
d AS (SELECT file_name, line_no, k, (xs - cx) * (xs - cx) + (ys - cy) * (ys - cy) AS dist2 FROM p, c)
SELECT file_name, line_no, arg_min(k, (dist2, k)) AS cluster, min(dist2) AS dist2 FROM d GROUP BY file_name, line_no
"""

CLASS_CENTRES_SQL = f"""
WITH p AS ({PARSED_POINTS_SQL})
SELECT file_name, yc, count(*) AS n, avg(xs) AS mean_x, avg(ys) AS mean_y,
       median(xs) AS median_x, median(ys) AS median_y
FROM p GROUP BY file_name, yc
"""

SAMPLED_START_POINTS_SQL = f"""
WITH p AS ({PARSED_POINTS_SQL}),
h AS (
  SELECT *, ('0x' || substr(md5('0|' || file_name || '|' || line_no::VARCHAR), 1, 13))::BIGINT AS hh FROM p
)
SELECT file_name, line_no, xs, ys, rank FROM (
  SELECT *, (row_number() OVER (PARTITION BY file_name ORDER BY hh, line_no) - 1)::INTEGER AS rank FROM h
) WHERE rank < 2
"""

CLUSTER_SCORES_SQL = f"""
WITH p AS ({PARSED_POINTS_SQL}),
a AS (
  SELECT *, CASE WHEN (xs - 2.5) * (xs - 2.5) + (ys - 1.5) * (ys - 1.5) < xs * xs + ys * ys THEN 1 ELSE 0 END AS cluster
  FROM p
), k AS (
  SELECT file_name,
    count(*) FILTER (WHERE cluster = 1 AND yc = 1) AS tp, count(*) FILTER (WHERE cluster = 1 AND yc = 0) AS fp,
    count(*) FILTER (WHERE cluster = 0 AND yc = 0) AS tn, count(*) FILTER (WHERE cluster = 0 AND yc = 1) AS fn,
    count(*) AS n
  FROM a GROUP BY file_name
), r AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM k
)
SELECT file_name, tp, fp, tn, fn, n, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS fscore,
       (tp + tn) / n AS accuracy
FROM r
"""
