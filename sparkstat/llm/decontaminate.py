"""Find passages of test items in documents by Wu-Manber multi-pattern search."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from sparkstat.llm.textbatch import column, joined_texts, with_text_results, without
from sparkstat.session import materialize

#: Items are searched in blocks of at most this many bytes, so what a task holds is bounded.
BLOCK_BYTES = 16 << 20
TABLE_BITS = 20


def _word_table() -> np.ndarray:
    """Lower-case letters, digits and all bytes beyond ASCII are word characters."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    word = (table >= 128) | ((table >= 48) & (table <= 57)) | ((table >= 97) & (table <= 122))
    return np.where(word, table, 32).astype(np.uint8)


WORDS = _word_table()


def windows(text: str | None, width: int) -> set[bytes]:
    """Every run of ``width`` words, or all words of a shorter text, spaces at both ends."""
    words = re.findall(rb"[^ \n]+", joined_texts(pa.array([text], pa.string()), WORDS).tobytes())
    runs = range(max(1, len(words) - width + 1)) if words else ()
    return {b" " + b" ".join(words[i : i + width]) + b" " for i in runs}


class PatternTable:
    """Shift table and suffix buckets for patterns of at least ``self.reach`` bytes.

    A block is the last ``self.block`` bytes before a position. Its shift says how far the
    next possible match end lies ahead; where the shift is 0, the bucket of the block's hash
    names the patterns to compare.
    """

    def __init__(self, patterns: list[bytes]):
        self.patterns = patterns
        self.reach = min(map(len, patterns))
        self.block = min(8, self.reach)
        heads = np.frombuffer(b"".join(p[: self.reach] for p in patterns), np.uint8).reshape(len(patterns), self.reach)
        self.shift = np.full(1 << TABLE_BITS, self.reach - self.block + 1, dtype=np.int64)
        for end in range(self.block, self.reach + 1):
            padded = np.zeros((len(patterns), 8), np.uint8)
            padded[:, : self.block] = heads[:, end - self.block : end]
            keys = self.hashes(padded.view("<u8")[:, 0])
            np.minimum.at(self.shift, keys, self.reach - end)
        order = np.argsort(keys, kind="stable")
        self.bucket, self.member = keys[order], order

    def hashes(self, blocks: np.ndarray) -> np.ndarray:
        kept = blocks & np.uint64((1 << (8 * self.block)) - 1)
        return ((kept * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def find(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start and pattern number of every occurrence; many stretches advance side by side."""
        size = len(data)
        padded = data + b"\0" * 8
        blocks = np.ndarray((size + 1,), dtype="<u8", buffer=padded, strides=(1,))
        stretch = 2048
        at = np.arange(self.reach, size + 1, stretch)
        stop = np.minimum(at + stretch, size + 1)
        ends = []
        while len(at):
            step = self.shift[self.hashes(blocks[at - self.block])]
            ends.append(at[step == 0])
            at = at + np.maximum(step, 1)
            live = at < stop
            at, stop = at[live], stop[live]
        end = np.concatenate(ends) if ends else np.empty(0, np.int64)
        keys = self.hashes(blocks[end - self.block])
        low, high = np.searchsorted(self.bucket, keys, "left"), np.searchsorted(self.bucket, keys, "right")
        starts, found = [], []
        for start, a, b in zip((end - self.reach).tolist(), low.tolist(), high.tolist()):
            for number in self.member[a:b].tolist():
                if data.startswith(self.patterns[number], start):
                    starts.append(start)
                    found.append(number)
        return np.array(starts, np.int64), np.array(found, np.int64)


class ItemSearch:
    """Search for the windows of one block of items; short windows get tables of their own,
    since the shortest pattern of a table bounds all of its shifts."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        owners: dict[bytes, set] = defaultdict(set)
        for item, text in items:
            for window in windows(text, width):
                owners[window].add(item)
        classes = defaultdict(list)
        for window in owners:
            classes[min(5, int(math.log2(len(window))))].append(window)
        self.tables = [PatternTable(sorted(c)) for c in classes.values()]
        self.owners = [[sorted(o for o in owners[p] if o is not None) for p in t.patterns] for t in self.tables]

    def __call__(self, texts: pa.Array) -> tuple[list, list, list]:
        """Number of words, positions of hit words and items found, per text."""
        stream = joined_texts(texts, WORDS)
        data = stream.tobytes()
        first = np.flatnonzero((stream[1:] > 32) & (stream[:-1] == 32)) + 1
        bounds = np.searchsorted(first, np.flatnonzero(stream == 10))
        begins = np.concatenate([[0], bounds[:-1]])
        hit = np.zeros(len(first) + 1, dtype=np.int64)
        items: dict[int, set] = defaultdict(set)
        for table, owners in zip(self.tables, self.owners):
            start, number = table.find(data)
            if not len(start):
                continue
            lengths = np.array([len(p) for p in table.patterns])[number]
            low, high = np.searchsorted(first, start), np.searchsorted(first, start + lengths)
            np.add.at(hit, low, 1)
            np.add.at(hit, high, -1)
            for row, which in set(zip(np.searchsorted(bounds, low, "right").tolist(), number.tolist())):
                items[row].update(owners[which])
        marked = np.flatnonzero(np.cumsum(hit)[:-1])
        cuts = np.searchsorted(marked, np.concatenate([begins, bounds[-1:]]))
        places = [marked[a:b] - s if b > a else [] for a, b, s in zip(cuts[:-1], cuts[1:], begins)]
        return (bounds - begins).tolist(), places, [sorted(items[i]) if i in items else [] for i in range(len(texts))]


def find_items(
    df: DataFrame,
    text: str,
    items: DataFrame,
    item_id: str,
    item_text: str,
    width: int = 10,
    keep: list[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (positions) and ``hit_items`` (ids as strings, sorted).

    A word is hit if it lies in an occurrence of ``width`` consecutive item words, or of all
    words of a shorter item. Null texts and items have no words; an item without an id still
    marks words, and equal ids count as one item. The items pass through the driver block by
    block; each block adds to what the earlier ones have found.
    """
    results = ["n_words", "hit_words", "hit_items"]
    fields = [
        StructField("n_words", LongType()),
        StructField("hit_words", ArrayType(LongType())),
        StructField("hit_items", ArrayType(StringType())),
    ]
    source = items.select(column(item_id).cast("string").alias("id"), column(item_text).alias("text"))
    size = source.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = max(1, math.ceil(2 * size / block_bytes)) if size > block_bytes else 1
    place = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    carried = without(df.columns if keep is None else keep, results)
    found = df.select(*[column(c) for c in dict.fromkeys([*carried, text])])
    for number in range(blocks):
        rows = source.where(place == number).distinct().collect()
        search = df.sparkSession.sparkContext.broadcast(ItemSearch([(r["id"], r["text"]) for r in rows], width))
        last = number == blocks - 1
        inner = [f"__{r}" for r in results] if number else []
        found = with_text_results(
            found, text, fields, lambda texts, s=search: list(s.value(texts)),
            keep=[*(carried if last else dict.fromkeys([*carried, text])), *inner],
        )
        if number:
            found = found.withColumns({
                "hit_words": F.array_sort(F.array_union("hit_words", "__hit_words")),
                "hit_items": F.array_sort(F.array_union("hit_items", "__hit_items")),
            }).drop(*inner)
        if not last:
            # Stored, so that a task never holds the tables of two blocks.
            found = materialize(found).withColumnsRenamed({r: f"__{r}" for r in results})
    return found
