"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors are held by dimension, and an anchor reads the dimensions in the order of its own
largest components. What the unread dimensions can still add lies between bounds known from
the smallest and largest component of each, so most candidates drop out before all
dimensions are read, and only the rest get an exact score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkstat.llm.textbatch import column
from sparkstat.session import materialize

#: Anchors that are sent to all tasks at once; more are taken in several passes.
ANCHOR_BLOCK = 20_000
#: Dimensions read between two looks at the bounds.
STRIDE = 8
NO_ID = np.iinfo(np.int64).max


class Block:
    """Vectors by dimension, with the bounds of each dimension."""

    def __init__(self, batch: pa.RecordBatch, scale: float):
        self.ids, self.labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        self.values = whole_vectors(batch.column(2), scale).T.copy()
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)

    def scan(self, anchor: np.ndarray, alive: np.ndarray, fits: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Candidates that ``fits`` keeps to the end, and their exact inner products.

        ``alive`` marks the candidates. ``fits`` is given a lower and an upper bound of each
        one's score and says which may still be wanted.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        reach = np.stack([anchor * self.low, anchor * self.high])[:, order]
        rest = [np.append(np.cumsum(bound[::-1])[::-1], 0) for bound in (reach.min(axis=0), reach.max(axis=0))]
        left = np.flatnonzero(alive)
        score = np.zeros(len(left))
        for start in range(0, len(order), STRIDE):
            read = order[start : start + STRIDE]
            whole = len(left) == len(alive)
            score = score + anchor[read] @ (self.values[read] if whole else self.values[np.ix_(read, left)])
            after = start + len(read)
            kept = fits(score + rest[0][after], score + rest[1][after])
            left, score = left[kept], score[kept]
            if not len(left):
                break
        return left, score


class Best:
    """The ``size`` best rows of every slot so far: high scores first, then small ids."""

    def __init__(self, slots: int, size: int):
        self.size = size
        self.scores, self.ids = np.full((slots, size), -np.inf), np.full((slots, size), NO_ID)

    def add(self, slot: int, ids: np.ndarray, scores: np.ndarray) -> None:
        all_scores, all_ids = np.append(self.scores[slot], scores), np.append(self.ids[slot], ids)
        first = np.lexsort((all_ids, -all_scores))[: self.size]
        self.scores[slot], self.ids[slot] = all_scores[first], all_ids[first]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slot, place = np.nonzero(self.scores > -np.inf)
        return slot, self.ids[slot, place], self.scores[slot, place].astype(np.int64)


def whole_vectors(values: pa.Array, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers: ``scale`` times each component, rounded down."""
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).reshape(len(values), -1)


def nearest_of_label(batches: Iterator[pa.RecordBatch], anchors: pa.Table, scale: float, size: int) -> Iterator[pa.RecordBatch]:
    """The ``size`` rows of each anchor's label with the highest scores, among the rows of a task."""
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    vectors = whole_vectors(anchors["vector"].combine_chunks(), scale)
    best = Best(len(ids), size)
    for batch in batches:
        block = Block(batch, scale)
        for slot, anchor in enumerate(vectors):
            def fits(low: np.ndarray, high: np.ndarray, slot: int = slot) -> np.ndarray:
                least = best.scores[slot, -1]
                if len(low) > size:
                    least = max(least, np.partition(low, -size)[-size])
                return high >= least

            found, scores = block.scan(anchor, (block.labels == labels[slot]) & (block.ids != ids[slot]), fits)
            best.add(slot, block.ids[found], scores)
    slot, found, scores = best.rows()
    yield pa.RecordBatch.from_arrays([pa.array(ids[slot]), pa.array(found), pa.array(scores)], names=["anchor", "other", "score"])


def negatives_in_windows(
    batches: Iterator[pa.RecordBatch], anchors: pa.Table, windows: pa.Table, scale: float, size: int, least: int, most: int
) -> Iterator[pa.RecordBatch]:
    """Per anchor and positive, the ``size`` best rows of other labels between the two shares of the
    positive's score, among the rows of a task. ``windows`` is sorted by anchor, as ``anchors`` is."""
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    vectors = whole_vectors(anchors["vector"].combine_chunks(), scale)
    owner, positive, known = (windows[c].to_numpy() for c in ("anchor", "other", "score"))
    low_end, high_end = least * known.astype(np.float64), most * known.astype(np.float64)
    starts, stops = np.searchsorted(owner, ids), np.searchsorted(owner, ids, side="right")
    best = Best(len(owner), size)
    for batch in batches:
        block = Block(batch, scale)
        for anchor, label, start, stop in zip(vectors, labels, starts, stops):
            if start == stop:
                continue

            def fits(low: np.ndarray, high: np.ndarray, own: slice = slice(start, stop)) -> np.ndarray:
                floor = np.maximum(low_end[own], 100 * best.scores[own, -1])
                return ((100 * high >= floor[:, None]) & (100 * low <= high_end[own, None])).any(axis=0)

            found, scores = block.scan(anchor, block.labels != label, fits)
            for slot in range(start, stop):
                inside = (100 * scores >= low_end[slot]) & (100 * scores <= high_end[slot])
                best.add(slot, block.ids[found[inside]], scores[inside])
    slot, found, scores = best.rows()
    yield pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (owner[slot], positive[slot], known[slot], found, scores)],
        names=["anchor", "positive", "positive_score", "other", "score"])


def mine_hard_negatives(
    df: DataFrame, key: str, vector: str, label: str, anchor: Column, positives: int = 5, negatives: int = 3,
    least: int = 50, most: int = 95, scale: float = 256.0,
) -> DataFrame:
    """``negatives`` hard negatives for each of the ``positives`` nearest rows of every anchor's label.

    Anchors are the rows for which ``anchor`` holds, and all rows are searched. A score is the
    inner product of two vectors after every component was multiplied by ``scale`` and rounded
    down; it is exact below 2^46. A hard negative has another label and a score of ``least`` to ``most``
    percent of the positive's. High scores come first, ties by the smaller key.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    Rows without a key, label or vector and those with a null or non-finite component take no
    part. Of rows that repeat a key the one with the smallest label and vector counts. Vectors
    of different widths are not compared.
    """
    values = column(vector)
    broken = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    named = column(key).isNotNull() & column(label).isNotNull() & (F.size(values) > 0) & ~broken
    rows = materialize(
        df.where(named).select(column(key).cast("long").alias("id"), anchor.alias("anchor"),
                               F.struct(column(label).cast("long").alias("label"), values.alias("vector")).alias("row"))
        .groupBy("id").agg(F.min("row").alias("row"), F.coalesce(F.bool_or("anchor"), F.lit(False)).alias("anchor"))
        .select("id", "row.label", "row.vector", "anchor"))
    found = []
    for width, count in rows.groupBy(F.size("vector")).agg(F.count_if("anchor")).collect():
        alike = rows.where(F.size("vector") == width)
        blocks = -(-count // ANCHOR_BLOCK)
        for block in range(blocks):
            chosen = alike.where("anchor").where(F.pmod(F.xxhash64("id", F.lit(7)), F.lit(blocks)) == block)
            found.append(_mine_block(alike.drop("anchor"), chosen.drop("anchor"), positives, negatives, least, most, scale))
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    if not found:
        return df.sparkSession.createDataFrame([], "a long, b long, c int, d long, e long, f long").toDF(*names)
    return reduce(DataFrame.union, found).toDF(*names)


def _mine_block(rows: DataFrame, chosen: DataFrame, positives: int, negatives: int, least: int, most: int, scale: float) -> DataFrame:
    """The negatives of at most about ``ANCHOR_BLOCK`` anchors; only these and their positives pass through the driver."""
    context = rows.sparkSession.sparkContext
    anchors = chosen.toArrow().sort_by("id")
    shared = context.broadcast(anchors)
    near = rows.mapInArrow(lambda b: nearest_of_label(b, shared.value, scale, positives), "anchor long, other long, score long")
    best_first = [F.desc("score"), F.asc("other")]
    rank = F.row_number().over(Window.partitionBy("anchor").orderBy(*best_first))
    windows = near.withColumn("rank", rank).where(F.col("rank") <= positives).drop("rank").toArrow()
    known = context.broadcast(windows.sort_by([("anchor", "ascending"), ("score", "descending"), ("other", "ascending")]))
    hard = rows.mapInArrow(
        lambda b: negatives_in_windows(b, shared.value, known.value, scale, negatives, least, most),
        "anchor long, positive long, positive_score long, other long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(*best_first))
    return materialize(hard.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor", "positive", "rank", "other", "positive_score", "score"))
