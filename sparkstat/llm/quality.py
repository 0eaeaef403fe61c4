"""Judge document quality from the text and from what its host and path usually hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from sparkstat.llm.textbatch import bounded_sample, column, slices, with_text_results, without
from sparkstat.session import materialize


def text_features(text: str | None) -> np.ndarray:
    """Shares of the ASCII characters, of other bytes and of repeated lines, and text size."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = data.split(b"\n")
    shares = np.sqrt(np.append(counts[:128], counts[128:].sum()) / max(1, len(data)))
    words = data.split()
    rest = [np.log1p(len(data)) / 10, 1 - len(set(lines)) / len(lines), len(set(words)) / max(1, len(words)),
            np.log1p(len(data) / max(1, len(words))), 1.0]
    return np.append(shares, rest)


def train(labelled: DataFrame, key: str, text: str, label: str, sample: int = 20_000, penalty: float = 0.3) -> np.ndarray:
    """Logistic weights of the text features, from about ``sample`` rows with label 0 or 1."""
    rows = bounded_sample(labelled.where(column(label).isin(0, 1)), key, sample).select(
        column(text).cast("string").alias("text"), column(label).cast("double").alias("label"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                found = pa.array([text_features(t) for t in part.column(0).to_pylist()], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([found, part.column(1)], names=["features", "label"])

    table = rows.mapInArrow(features, "features array<double>, label double").toArrow()
    width = len(text_features(None))
    x = table["features"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    y, weights = table["label"].to_numpy(), np.zeros(width)
    for _ in range(30):  # Newton steps
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - chance) - penalty * weights
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + penalty * np.eye(width), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _log_odds(chance: Column) -> Column:
    bounded = F.greatest(F.least(chance, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(bounded / (1 - bounded))


def _prior_weight(groups: DataFrame, total: str, count: str, prior: Column) -> Column:
    """How many documents the prior of a group counts for.

    That is variance within groups over variance between them, by the method of moments, so
    sites that are much alike are drawn more towards it. One aggregate of all groups gives it.
    """
    mean = F.col(total) / F.col(count)
    spread = groups.agg(
        (F.sum(F.col(count) * (mean - prior) ** 2) / F.sum(count)).alias("between"),
        (F.sum(F.col(count) * mean * (1 - mean)) / F.sum(count)).alias("within"),
        (F.count("*") / F.sum(count)).alias("rarity"),
    ).first()
    within = spread["within"] or 0.0
    between = max((spread["between"] or 0.0) - within * (spread["rarity"] or 0.0), 1e-4)
    return F.lit(max(within, 1e-4) / between)


def _shrunk(total: Column, count: Column, weight: Column, prior: Column) -> Column:
    """A group's mean drawn towards ``prior``, the more the fewer documents it has."""
    return (total + weight * prior) / (count + weight)


def score_quality(df: DataFrame, text: str, host: str, path: str, weights: np.ndarray, least: float = 0.5,
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``evidence``, ``host_quality``, ``path_quality``, ``quality`` and ``kept``.

    ``evidence`` is the classifier's chance that the text alone is good. A host's quality is
    the mean evidence of its other documents shrunk towards the mean of all, a path's is shrunk
    towards its host; a document's own evidence counts in neither. ``quality`` adds the path's
    log-odds against the mean of all to those of the text, and ``kept`` marks documents of
    quality ``least`` or more. Null hosts are one host, null paths one path of their host; a
    null text is judged as an empty one.
    """
    results = ["evidence", "host_quality", "path_quality", "quality", "kept"]
    names = without(df.columns, results) if keep is None else keep
    shared = df.sparkSession.sparkContext.broadcast(weights)
    # A null leaves a hash as it is, so each name comes with a mark that says whether there is one.
    site = [c for name in (host, path) for c in (column(name).isNull(), column(name))]

    def chances(texts: pa.Array) -> list:
        x = np.array([text_features(t) for t in texts.to_pylist()])
        return [1 / (1 + np.exp(-np.clip(x @ shared.value, -30, 30)))]

    scored = materialize(
        with_text_results(
            df.select(*[column(n) for n in dict.fromkeys([*names, text])],
                      F.xxhash64(F.lit(1), *site[:2]).alias("__host"), F.xxhash64(F.lit(2), *site).alias("__path")),
            text, [StructField("evidence", DoubleType())], chances, [*names, "__host", "__path"]))
    paths = materialize(scored.groupBy("__host", "__path").agg(F.sum("evidence").alias("path_total"), F.count("*").alias("path_n")))
    hosts = paths.groupBy("__host").agg(F.sum("path_total").alias("host_total"), F.sum("path_n").alias("host_n"))
    sums = hosts.agg(F.sum("host_total"), F.sum("host_n")).first()
    mean = F.lit((sums[0] or 0.0) / (sums[1] or 1))
    host, path = ((F.col(f"{site}_total"), F.col(f"{site}_n")) for site in ("host", "path"))
    host_weight = _prior_weight(hosts, "host_total", "host_n", mean)
    sites = materialize(paths.join(hosts, "__host").drop("__host").withColumnRenamed("__path", "__of"))
    path_weight = _prior_weight(sites, "path_total", "path_n", _shrunk(*host, host_weight, mean))
    others = [(total - F.col("evidence"), count - 1) for total, count in (host, path)]
    joined = scored.join(sites, F.col("__path") == F.col("__of"))
    joined = joined.withColumn("host_quality", _shrunk(*others[0], host_weight, mean))
    joined = joined.withColumn("path_quality", _shrunk(*others[1], path_weight, F.col("host_quality")))
    odds = _log_odds(F.col("evidence")) + _log_odds(F.col("path_quality")) - _log_odds(mean)
    joined = joined.withColumn("quality", 1 / (1 + F.exp(-odds)))
    return joined.select(*[column(n) for n in names], *results[:4], (F.col("quality") >= least).alias("kept"))
