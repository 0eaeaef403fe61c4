"""What each of several document filters removes, in every order in which they can be applied.

One filter drops copies of earlier texts. Copies are found with radix tries: texts are dealt
out by ranges of their beginnings, each task inserts its range into a trie that holds shared
beginnings once, and the place where a text ends holds the smallest id seen with it. With
that, every document becomes a mask of the filters it fails, and all orders are worked out
from the few mask counts of each part of the corpus.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkstat.llm.textbatch import column
from sparkstat.session import materialize

#: Bytes of different texts in one trie, and characters of the shortest beginning by which they are dealt out.
RANGE_BYTES, BEGINNING = 32 << 20, 16

UPPER = bytes(range(65, 91))
SYMBOLS = re.compile(rb"[#$%&*|]")


def text_filters(text: bytes) -> int:
    """Bits of the filters that a text fails: too short, repetitive, in capitals, with symbols."""
    words = text.split()
    points = len(text.decode("utf-8", "replace"))
    capitals = len(text) - len(text.translate(None, UPPER))
    return (
        (len(words) < 200)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * capitals > 2 * points) << 2
        | (SYMBOLS.search(text) is not None) << 3
    )


#: Letters of the filters above, in the order of their bits, and of the one that drops copies.
FILTERS = "ABCDE"
COPY = 1 << 4


class TextTrie:
    """Compressed trie of byte strings. Texts are numbered as they are first added, and
    ``least`` holds the smallest id added with each."""

    def __init__(self):
        self.root: list = [{}, None]
        self.least: list[int] = []

    def add(self, text: bytes, owner: int) -> int:
        """The number of the text. A node is [edges by first byte, number or None]."""
        node, at = self.root, 0
        while at < len(text):
            edge = node[0].get(text[at])
            if edge is None:
                node[0][text[at]] = [text[at:], leaf := [{}, None]]
                node = leaf
                break
            label = edge[0]
            if text.startswith(label, at):
                node, at = edge[1], at + len(label)
                continue
            same = _shared(label, text, at)
            fork = [{label[same]: [label[same:], edge[1]]}, None]
            edge[:] = [label[:same], fork]
            node, at = fork, at + same
        if node[1] is None:
            node[1] = len(self.least)
            self.least.append(owner)
        elif owner < self.least[node[1]]:
            self.least[node[1]] = owner
        return node[1]


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many bytes ``label`` and the rest of ``text`` have in common."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def filtered_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Masks of the text filters. Copies within a batch are settled by a trie at once; of each
    text only the row with the smallest id keeps its text, to be compared with other batches."""
    for batch in batches:
        ids, parts, texts = (batch.column(i).to_pylist() for i in range(3))
        texts = [t or b"" for t in texts]
        trie = TextTrie()
        numbers = [None if i is None else trie.add(t, i) for i, t in zip(ids, texts)]
        masks = [text_filters(t) for t in texts]
        rows: dict[tuple, list] = {}
        for i, part, text, number, mask in zip(ids, parts, texts, numbers, masks):
            first = number is not None and trie.least[number] == i
            copy = number is not None and not first
            row = rows.setdefault((i, part, mask, number), [i, part, mask | COPY * copy, 0, text if first else None])
            row[3] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows.values()), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.binary()))]
            if rows else [pa.array([], t) for t in (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.binary())],
            names=["id", "part", "mask", "copies", "text"])


def settled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks the rows whose text a smaller id has, from all rows with texts of one range."""
    trie, held = TextTrie(), []
    for batch in batches:
        ids = batch.column(0).to_pylist()
        numbers = [trie.add(t, i) for i, t in zip(ids, batch.column(4).to_pylist())]
        held.append((np.array(numbers, dtype=np.int64), batch.select(range(4))))
    least = np.array(trie.least, dtype=np.int64)
    for numbers, batch in held:
        copy = least[numbers] < batch.column(0).to_numpy()
        mask = batch.column(2).to_numpy() | COPY * copy
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(mask, pa.int32()), batch.column(3)], names=["id", "part", "mask", "copies"])


def by_beginning(rows: DataFrame, text: str, limit: int = RANGE_BYTES) -> DataFrame:
    """Deal rows out by ranges of their texts' beginnings, about ``limit`` bytes to a partition.

    Beginnings shared by longer texts of more than a sixteenth of a partition are made four
    times as long until they tell those texts apart. At most sixteen to a partition can be so
    common, and no others reach the driver.
    """
    size = F.octet_length(text)
    total = rows.agg(F.sum(size)).first()[0] or 0
    ranges = max(math.ceil(total / limit), rows.sparkSession.sparkContext.defaultParallelism)
    length, rows = BEGINNING, rows.withColumn("beginning", F.substring(text, 1, BEGINNING))
    while True:
        longer = rows.where((F.octet_length("beginning") == length) & (size > length))
        sizes = longer.groupBy(F.col("beginning").alias("common")).agg(F.sum(size).alias("bytes"))
        common = materialize(sizes.where(F.col("bytes") > total / ranges / 16).select("common"))
        if common.isEmpty():
            return rows.repartitionByRange(ranges, "beginning").drop("beginning")
        length *= 4
        rows = rows.join(F.broadcast(common), F.col("beginning") == F.col("common"), "left").withColumn(
            "beginning", F.when(F.col("common").isNull(), F.col("beginning")).otherwise(F.substring(text, 1, length))).drop("common")


def failed_filters(df: DataFrame, key: str, text: str, part: str) -> DataFrame:
    """The filters that documents fail: ``id``, ``part``, ``mask`` and ``copies``, the number of equal rows.

    A document fails the last filter if a smaller id has the same text, anywhere in the
    table. Rows without an id have no smaller one, and none is smaller than they are.
    """
    source = df.select(column(key).cast("long").alias("id"), F.coalesce(column(part).cast("string"), F.lit("")).alias("part"),
                       column(text).cast("binary").alias("text"))
    rows = materialize(source.mapInArrow(filtered_rows, "id long, part string, mask int, copies long, text binary"))
    open_rows = by_beginning(rows.where("text is not null"), "text")
    settled = open_rows.mapInArrow(settled_rows, "id long, part string, mask int, copies long")
    return rows.where("text is null").drop("text").union(settled)


def order_effects(filters: str) -> tuple[list[str], np.ndarray]:
    """All orders of the filters, and what each mask means at each of their steps.

    Effects are indexed by measure, mask, and step of an order: kept, removed, redundant,
    failing this filter alone, and the share of a removal in the sum over all orders.
    """
    size = len(filters)
    orders = list(itertools.permutations(range(size)))
    masks = np.arange(1 << size)[:, None]
    own = np.array([1 << f for order in orders for f in order])
    before = np.array([sum(1 << f for f in order[:step]) for order in orders for step in range(size)])
    fails, gone = (masks & own) > 0, (masks & before) > 0
    failed = np.array([int(m).bit_count() for m in masks[:, 0]])[:, None]
    # Of the filters a document fails, each comes first in equally many orders.
    share = fails * (math.factorial(size) // np.maximum(failed, 1))
    effects = np.stack([~fails & ~gone, fails & ~gone, fails & gone, fails & (failed == 1), share]).astype(np.int64)
    return ["".join(filters[f] for f in order) for order in orders], effects


def audit_filters(df: DataFrame, key: str, text: str, part: str, labels: DataFrame, good: Column, toxic: Column) -> DataFrame:
    """Per part of the corpus, order of the filters and step: what the step's filter does.

    Columns: part, filter_order, step (from 1), and as numbers of documents kept (after this
    step), removed (by it), redundant (they fail it, but are gone already), unique_fails (they
    fail nothing else), good_lost and toxic_lost (removed here, of those labelled so), and
    shapley (removed by this filter, added up over all orders).

    ``labels`` has the same ``key``; rows that repeat a key count as one with all their
    labels. Documents without a part belong to the part of the empty name, those without a
    text have an empty one, and repeated rows count each. An empty table gives no rows.
    """
    marks = labels.where(column(key).isNotNull()).groupBy(column(key).cast("long").alias("of")).agg(
        F.max(F.coalesce(good, F.lit(False)).cast("int")).alias("good"), F.max(F.coalesce(toxic, F.lit(False)).cast("int")).alias("toxic"))
    rows = failed_filters(df, key, text, part).join(marks, F.col("id") == F.col("of"), "left")
    counts = rows.groupBy("part", "mask").agg(
        F.sum("copies").alias("all"), F.coalesce(F.sum(F.col("copies") * F.col("good")), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.col("copies") * F.col("toxic")), F.lit(0)).alias("toxic"))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "all", "good", "toxic")).alias("counts"))
    orders, effects = order_effects(FILTERS)
    steps = len(FILTERS)
    schema = StructType.fromDDL(
        "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long")
    arrow = to_arrow_schema(schema)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, masks in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                table = np.zeros((3, 1 << steps), dtype=np.int64)
                for m in masks:
                    table[:, m["mask"]] = m["all"], m["good"], m["toxic"]
                kept, removed, redundant, alone, share = table[0] @ effects
                lost = table[1:] @ effects[1]
                cells = [[name] * len(kept), np.repeat(orders, steps).tolist(), np.tile(np.arange(1, steps + 1), len(orders)),
                         kept, removed, redundant, alone, *lost, share]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(cells, arrow)], schema=arrow)

    return parts.mapInArrow(report, schema)
