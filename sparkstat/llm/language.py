"""Identify languages by the nearest of several TF-IDF centroids per language."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from sparkstat.llm.textbatch import column, joined_texts, slices, with_text_results

UNKNOWN = "und"
#: Letter triples are counted in this many cells.
CELLS = 4096
#: Rows are put in one of so many places by a hash, and those in the first ones are learned from.
PLACES = 10**12


def _letter_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return np.where((table >= 128) | ((table >= 97) & (table <= 122)), table, 32).astype(np.uint8)


LETTERS = _letter_table()


def triple_counts(texts: pa.Array) -> np.ndarray:
    """How often each hashed triple of bytes, word edges included, occurs in each text."""
    stream = joined_texts(texts, LETTERS).astype(np.uint64)
    row = np.cumsum(stream == 10)
    triple = stream[:-2] | stream[1:-1] << np.uint64(8) | stream[2:] << np.uint64(16)
    cell = (triple * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(52)).astype(np.int64)
    inside = (stream[:-2] != 10) & (stream[1:-1] != 10) & (stream[2:] != 10)
    return np.bincount((row[:-2] * CELLS + cell)[inside], minlength=len(texts) * CELLS).reshape(-1, CELLS)


class LanguageModel:
    """Inverse document frequencies and the unit centroids of each language's clusters."""

    def __init__(self, counts: np.ndarray, languages: list[str], clusters: int, passes: int = 10):
        self.weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
        vectors, names = self.vectors(counts), np.array(languages, dtype=object)
        self.languages, centroids = [], []
        for name in sorted(set(languages), key=lambda n: (-(names == n).sum(), n)):
            own = vectors[names == name]
            # Each further centre starts at the text farthest from the centres so far.
            centres = [own.mean(axis=0)]
            for _ in range(min(clusters, len(own)) - 1):
                centres.append(own[np.argmin((own @ np.array(centres).T).max(axis=1))])
            centres = np.array(centres)
            for _ in range(passes):
                nearest = (own @ centres.T).argmax(axis=1)
                sums = np.array([own[nearest == k].sum(axis=0) for k in range(len(centres))])
                norms = np.linalg.norm(sums, axis=1, keepdims=True)
                centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12))
            centroids.append(centres)
            self.languages += [name] * len(centres)
        self.centroids = np.concatenate(centroids) if centroids else np.empty((0, CELLS))
        # All but the farthest hundredth of the training texts are this near to a centroid.
        self.farthest = float(np.quantile(1 - (vectors @ self.centroids.T).max(axis=1), 0.99)) if centroids else 1.0

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.weights
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)

    def __call__(self, texts: pa.Array, farthest: float) -> tuple[list[str], np.ndarray]:
        names: list[str] = []
        scores = np.zeros(len(texts))
        for start in range(0, len(texts), 256):
            part = texts.slice(start, 256)
            letters = [t is not None and any(map(str.isalpha, t)) for t in part.to_pylist()]
            if not len(self.centroids):
                names += [UNKNOWN] * len(part)
                continue
            near = self.vectors(triple_counts(part)) @ self.centroids.T
            best, close = near.argmax(axis=1), np.clip(near.max(axis=1), 0, 1)
            known = np.array(letters) & (1 - close <= farthest)
            names += [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores[start : start + len(part)] = np.where(known, close, 0)
        return names, scores


def train(labelled: DataFrame, key: str, text: str, language: str, clusters: int = 4, sample: int = 3000,
          least: int = 50) -> LanguageModel:
    """Learn from about ``sample`` of the rows with a language, chosen by a hash of ``key``.

    Of each language at least about ``least`` rows are taken, all if it has fewer, so that
    rare languages are learned however large the table is.
    """
    named = labelled.where(column(language).isNotNull() & column(text).isNotNull()).select(
        column(language).cast("string").alias("language"), column(text).cast("string").alias("text"),
        F.pmod(F.xxhash64(column(key), F.lit(17)), F.lit(PLACES)).alias("place"))
    sizes = {r["language"]: r["count"] for r in named.groupBy("language").count().collect()}
    total = sum(sizes.values())
    ends = [(name, math.ceil(PLACES * min(1, max(sample / total, least / n)))) for name, n in sizes.items()]
    limits = labelled.sparkSession.createDataFrame(ends, "language string, end long")
    rows = named.join(F.broadcast(limits), "language").where("place < end").select("language", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, 1 << 20):
                for start in range(0, part.num_rows, 256):
                    few = part.slice(start, 256)
                    counts = triple_counts(few.column(1)).astype("<u4")
                    yield pa.RecordBatch.from_arrays(
                        [few.column(0), pa.array([c.tobytes() for c in counts], pa.binary())], names=["language", "counts"])

    found = rows.mapInArrow(count, "language string, counts binary").toArrow().sort_by("language")
    counts = np.frombuffer(b"".join(found["counts"].to_pylist()), "<u4").reshape(-1, CELLS)
    return LanguageModel(counts, found["language"].to_pylist(), clusters)


def identify_languages(df: DataFrame, text: str, model: LanguageModel, farthest: float | None = None,
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``language`` and ``similarity``, the cosine with the nearest centroid, from 0 to 1.

    Texts whose cosine distance from every centroid is above ``farthest`` are rejected as
    ``und``, and so are nulls and texts without a letter; their similarity is 0. The default is
    the distance that 99 % of the training texts keep to; 1 rejects no text for its distance.
    Of equally near languages the one with more training texts is taken.
    """
    limit = model.farthest if farthest is None else farthest
    shared = df.sparkSession.sparkContext.broadcast(model)
    fields = [StructField("language", StringType()), StructField("similarity", DoubleType())]
    return with_text_results(df, text, fields, lambda texts: list(shared.value(texts, limit)), keep)
