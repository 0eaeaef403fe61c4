"""Jobs over digit scans and their separately stored labels: impurity, splits and trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstat.functions.impurity import entropy_of_counts, gini_of_counts
from sparkstat.operators import tree as TREE
from sparkstat.operators.features import select_positions, variance_filter_fit
from sparkstat.operators.sampling import floor_share, holdout_membership, stratified_quotas
from sparkstat.session import read_table, scratch_path
from sparkstat.sources.digits import PIXELS, alignment_report, attach_labels, attach_labels_with_scanner

SEED = 0
TRAIN_SHARE = 0.7


def labelled_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """(image_id, features, label) for labelled scans with all 64 pixels."""
    return attach_labels(read_table(spark, data_dir, "digit_images"), read_table(spark, data_dir, "digit_labels"))


def label_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return alignment_report(read_table(spark, data_dir, "digit_images"), read_table(spark, data_dir, "digit_labels"))


def _scanner_counts(spark, data_dir):
    d = attach_labels_with_scanner(read_table(spark, data_dir, "digit_images"), read_table(spark, data_dir, "digit_labels"))
    return d.groupBy("scanner", "label").agg(F.count(F.lit(1)).alias("c"))


def scanner_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shannon entropy in bits of the label distribution per scanner."""
    c = _scanner_counts(spark, data_dir).groupBy("scanner").agg(F.collect_list("c").alias("_c"))
    return c.select("scanner", F.aggregate("_c", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"),
                    entropy_of_counts("_c").alias("entropy"))


def scanner_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _scanner_counts(spark, data_dir).groupBy("scanner").agg(F.collect_list("c").alias("_c"))
    return c.select("scanner", F.aggregate("_c", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"),
                    gini_of_counts("_c").alias("gini"))


def scanner_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent label per scanner, ties to the smallest label, with its count."""
    best = _scanner_counts(spark, data_dir).groupBy("scanner").agg(F.min(F.struct((-F.col("c")).alias("k"), "label")).alias("b"))
    return best.select("scanner", F.col("b.label").alias("label"), (-F.col("b.k")).alias("n"))


def pixel_threshold_sides(spark: SparkSession, data_dir: str, pixel: int = 27, threshold: float = 127.5) -> DataFrame:
    img = read_table(spark, data_dir, "digit_images").filter(F.size("pixels") >= pixel + 1)
    side = F.when(F.col("pixels")[pixel] <= threshold, F.lit("below")).otherwise(F.lit("above"))
    return img.groupBy(side.alias("side")).agg(F.count(F.lit(1)).alias("n"))


def variance_filtered_digits(spark: SparkSession, data_dir: str, threshold: float = 10_000.0):
    """Pixels with population variance above ``threshold``; returns (rows, kept positions)."""
    d = labelled_digits(spark, data_dir)
    kept = variance_filter_fit(d, "features", PIXELS, threshold)
    return d.select("image_id", select_positions(F.col("features"), kept).alias("features"), "label"), kept


def variance_filtered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return variance_filtered_digits(spark, data_dir)[0]


def variance_filter_positions(spark: SparkSession, data_dir: str, threshold: float = 10_000.0) -> DataFrame:
    """Every pixel position with its population variance and whether the filter keeps it."""
    d = labelled_digits(spark, data_dir)
    long = d.select(F.posexplode("features").alias("position", "value"))
    return long.groupBy("position").agg(F.var_pop("value").alias("variance")).select(
        F.col("position").cast("int").alias("position"),
        "variance",
        F.coalesce(F.col("variance") > F.lit(threshold), F.lit(False)).alias("kept"),
    )


def fixed_count_split(spark: SparkSession, data_dir: str, count: int | None = None, seed: int = SEED) -> DataFrame:
    """Exactly min(count, n) random rows are 'train' (default 70% rounded down), the rest 'test'."""
    d = labelled_digits(spark, data_dir).select("image_id")
    rule = (lambda n: F.least(F.lit(count).cast("long"), n)) if count is not None else (lambda n: floor_share(n, TRAIN_SHARE))
    return holdout_membership(d, "image_id", TRAIN_SHARE, seed, quota=rule, inside="train", outside="test").select(
        "image_id", "split"
    )


def stratified_split(spark: SparkSession, data_dir: str, share: float = 0.3, seed: int = SEED) -> DataFrame:
    """70/30 split keeping class shares: largest-remainder quotas, ties to the smaller label."""
    d = labelled_digits(spark, data_dir).select("image_id", "label")
    counts = d.groupBy("label").agg(F.count(F.lit(1)).alias("_c"))
    if counts.filter(F.col("_c") < 2).take(1):
        raise ValueError("a class with a single row cannot be split in a stratified way")
    quotas = stratified_quotas(counts, "label", "_c", share)
    return holdout_membership(d, "image_id", share, seed, groups=["label"], quota=quotas).select("image_id", "label", "split")


def best_root_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best single split of all labelled digits by entropy gain."""
    d = labelled_digits(spark, data_dir).withColumn("node", F.lit(1).cast("long"))
    s = TREE.node_splits(d, TREE.class_list(d), entropy_of_counts)
    return s.select("pixel", "threshold", "gain", "n_below", "n_above")


def fitted_tree(spark: SparkSession, data_dir: str, max_depth: int = 3, impurity=entropy_of_counts) -> DataFrame:
    d = labelled_digits(spark, data_dir)
    return TREE.node_table(TREE.grow(d, max_depth, impurity), max_depth)


def tree_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted_tree(spark, data_dir)


def tree_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    d = labelled_digits(spark, data_dir)
    nodes = TREE.node_table(TREE.grow(d, 3), 3)
    return TREE.predict(d, nodes).select("image_id", "label", "predicted")


def tree_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted node table written to Parquet and read back."""
    from sparkstat.sources.sinks import read_tree, write_tree

    path = scratch_path(spark, "tree")
    write_tree(fitted_tree(spark, data_dir), path)
    return read_tree(spark, path)


def misclassification_impurity(counts):
    """A caller-supplied impurity: 1 - largest class share."""
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, c: a + c)
    return F.lit(1.0) - F.array_max(counts) / total


def custom_impurity_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree growth with a caller-supplied impurity (misclassification error) in place of entropy."""
    return fitted_tree(spark, data_dir, 3, misclassification_impurity)


def depth_sweep(spark: SparkSession, data_dir: str, max_depth: int = 19, seed: int = SEED) -> DataFrame:
    """Train and test accuracy of trees with depth limits 1..max_depth from one growth.

    The tree is grown once to ``max_depth`` keeping every node's split, majority and child
    majorities; the tree for each smaller limit is a cut of it under the same rules.
    """
    d = labelled_digits(spark, data_dir)
    split = holdout_membership(d.select("image_id"), "image_id", TRAIN_SHARE, seed,
                               quota=lambda n: floor_share(n, TRAIN_SHARE), inside="train", outside="test")
    rows = d.join(split, "image_id")
    train = rows.filter(F.col("split") == "train")
    detail = TREE.grow(train, max_depth)
    preds = TREE.sweep_predictions(rows.select("image_id", "features", "label", "split"), detail, max_depth)
    long = preds.select("split", "label", F.posexplode("preds").alias("_d", "_p"))
    return long.groupBy((F.col("_d") + 1).alias("max_depth"), "split").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("_p") == F.col("label")).cast("double")).alias("accuracy")
    )


# Reference SQL (DuckDB). -------------------------------------------------------------------

LABELLED_DIGITS_SQL = """
SELECT i.image_id, list_transform(i.pixels, lambda p: p::DOUBLE) AS features, l.label
FROM digit_images i JOIN (SELECT DISTINCT image_id, label FROM digit_labels) l USING (image_id)
WHERE len(i.pixels) = 64
"""

_SCANNER_COUNTS = """
WITH d AS (
  SELECT i.scanner, l.label FROM digit_images i JOIN (SELECT DISTINCT image_id, label FROM digit_labels) l USING (image_id)
  WHERE len(i.pixels) = 64
), c AS (SELECT scanner, label, count(*) AS c FROM d GROUP BY ALL),
t AS (SELECT scanner, sum(c) AS n FROM c GROUP BY scanner)
"""

SCANNER_ENTROPY_SQL = _SCANNER_COUNTS + """
SELECT scanner, t.n::BIGINT AS n, -sum((c / t.n) * log2(c / t.n)) AS entropy FROM c JOIN t USING (scanner) GROUP BY scanner, t.n
"""

SCANNER_GINI_SQL = _SCANNER_COUNTS + """
SELECT scanner, t.n::BIGINT AS n, 1 - sum((c / t.n) * (c / t.n)) AS gini FROM c JOIN t USING (scanner) GROUP BY scanner, t.n
"""

SCANNER_MAJORITY_SQL = _SCANNER_COUNTS + """
SELECT scanner, arg_min(label, (-c, label)) AS label, max(c) AS n FROM c GROUP BY scanner
"""

PIXEL_THRESHOLD_SIDES_SQL = """
SELECT CASE WHEN pixels[28] <= 127.5 THEN 'below' ELSE 'above' END AS side, count(*) AS n
FROM digit_images WHERE len(pixels) >= 28 GROUP BY side
"""

FIXED_COUNT_SPLIT_SQL = f"""
WITH d AS ({LABELLED_DIGITS_SQL}),
h AS (SELECT image_id, ('0x' || substr(md5('0|' || image_id::VARCHAR), 1, 13))::BIGINT AS hh FROM d),
r AS (SELECT image_id, row_number() OVER (ORDER BY hh, image_id) - 1 AS pos, count(*) OVER () AS n FROM h)
SELECT image_id, CASE WHEN pos < (n * 7) // 10 THEN 'train' ELSE 'test' END AS split FROM r
"""

STRATIFIED_SPLIT_SQL = f"""
WITH d AS ({LABELLED_DIGITS_SQL}),
c AS (SELECT label, count(*) AS cnt FROM d GROUP BY label),
q0 AS (SELECT label, cnt, (cnt * 3) // 10 AS base, (cnt * 3) % 10 AS rem FROM c),
q1 AS (SELECT *, (sum(cnt) OVER () * 3 + 9) // 10 - sum(base) OVER () AS leftover,
              row_number() OVER (ORDER BY rem DESC, label) AS ord FROM q0),
q AS (SELECT label, base + CASE WHEN ord <= leftover THEN 1 ELSE 0 END AS quota FROM q1),
h AS (SELECT image_id, label, ('0x' || substr(md5('0|' || image_id::VARCHAR), 1, 13))::BIGINT AS hh FROM d),
r AS (SELECT image_id, label, row_number() OVER (PARTITION BY label ORDER BY hh, image_id) - 1 AS pos FROM h)
SELECT image_id, label, CASE WHEN pos < quota THEN 'validation' ELSE 'train' END AS split FROM r JOIN q USING (label)
"""

BEST_ROOT_SPLIT_SQL = f"""
WITH d AS ({LABELLED_DIGITS_SQL}),
ex AS (SELECT image_id, label, unnest(range(64))::INTEGER AS pixel, unnest(features) AS x FROM d),
mm AS (SELECT pixel, min(x) AS a, max(x) AS b FROM ex GROUP BY pixel),
th AS (SELECT pixel, j.range AS j, a + j.range * (b - a) / 9 AS t FROM mm CROSS JOIN range(10) j),
sides AS (
  SELECT th.pixel, th.j, th.t, ex.x <= th.t AS below, ex.label, count(*) AS c
  FROM ex JOIN th USING (pixel) GROUP BY ALL
),
sn AS (SELECT pixel, j, t, below, sum(c) AS n FROM sides GROUP BY ALL),
sh AS (
  SELECT s.pixel, s.j, s.t, s.below, sn.n, -sum((s.c / sn.n) * log2(s.c / sn.n)) AS h
  FROM sides s JOIN sn USING (pixel, j, t, below) GROUP BY ALL
),
tot AS (SELECT label, count(*) AS c FROM d GROUP BY label),
th0 AS (SELECT -sum((c / s) * log2(c / s)) AS h FROM tot, (SELECT sum(c) AS s FROM tot)),
cand AS (
  SELECT b.pixel, b.t, b.n AS n_below, a.n AS n_above,
         (SELECT h FROM th0) - (b.n * b.h + a.n * a.h) / (b.n + a.n) AS gain
  FROM sh b JOIN sh a ON a.pixel = b.pixel AND a.j = b.j AND b.below AND NOT a.below
)
SELECT pixel, t AS threshold, gain, n_below::BIGINT AS n_below, n_above::BIGINT AS n_above
FROM cand ORDER BY round(gain, 12) DESC, pixel, t LIMIT 1
"""
