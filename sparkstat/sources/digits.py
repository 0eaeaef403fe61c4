"""Digit scans stored apart from their labels, aligned into one labelled table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIXELS = 64


def attach_labels(images: DataFrame, labels: DataFrame, width: int = PIXELS) -> DataFrame:
    """(image_id, features array<double>, label) for images with a label and ``width`` pixels.

    Repeated label rows are identical copies and count once; unlabelled images, labels
    without an image and truncated scans are left out.
    """
    lab = labels.select("image_id", "label").distinct()
    img = images.filter(F.size("pixels") == width).select(
        "image_id", F.transform("pixels", lambda p: p.cast("double")).alias("features")
    )
    return img.join(lab, "image_id")


def attach_labels_with_scanner(images: DataFrame, labels: DataFrame, width: int = PIXELS) -> DataFrame:
    lab = labels.select("image_id", "label").distinct()
    img = images.filter(F.size("pixels") == width).select(
        "image_id", "scanner", F.transform("pixels", lambda p: p.cast("double")).alias("features")
    )
    return img.join(lab, "image_id")


def alignment_report(images: DataFrame, labels: DataFrame, width: int = PIXELS) -> DataFrame:
    """Counts of unlabelled images, labels naming no image and truncated scans."""
    lab = labels.select("image_id").distinct()
    img = images.select("image_id", (F.size("pixels") != width).alias("_short"))
    both = img.join(lab.withColumn("_l", F.lit(True)), "image_id", "full_outer")
    return both.agg(
        F.count_if(F.col("_l").isNull()).alias("unlabelled_images"),
        F.count_if(F.col("_short").isNull()).alias("orphan_labels"),
        F.count_if(F.coalesce(F.col("_short"), F.lit(False))).alias("truncated_scans"),
    )
