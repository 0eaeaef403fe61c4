"""Cut byte passages that earlier documents hold, by prefix-free parsing and suffix sorting.

Documents are parsed into phrases that begin and end where the hash of a few bytes is
smallest nearby. Equal passages are thus cut alike wherever they stand, and each distinct
phrase is sorted once, however often it occurs. Phrases overlap by one byte less than the
passage length, so the sorted suffixes of the phrase dictionary hold every passage whole,
and the parse only has to say which documents each phrase comes from.

Phrases with the same trigger are sorted in one task. A trigger that very many phrases have,
as in a common passage after ever different text, would overload it. Its phrases are taken
apart into single passages, which are spread by their own hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstat.llm.textbatch import column, slices
from sparkstat.session import materialize

TRIGGER = 16
#: Bytes of text per group of triggers, and per group of phrases.
TRIGGER_GROUP, PHRASE_GROUP = 64 << 20, 8 << 20
#: Phrases with a trigger above which they are taken apart into passages.
MOST_PHRASES = 10_000
#: Bytes that are parsed together, so few that their hashes stay near the processor.
PARSED_NEAR = 16_384
#: Documents without an id come after all others.
NO_ID = np.iinfo(np.int64).max
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 3)


def unpack(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def pack_hashes(values: np.ndarray) -> bytes:
    """The lower six bytes of each hash; a chance match only costs a comparison."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def unpack_hashes(data: list[bytes]) -> np.ndarray:
    short = np.frombuffer(b"".join(data), np.uint8).reshape(-1, 6)
    return np.pad(short, ((0, 0), (0, 2))).view("<u8")[:, 0]


def least_hashes(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The first place of the smallest hash among every ``width`` in a row, and that hash.

    A hash covers a word of eight bytes and the next one; ``words`` begin at every byte.
    """
    least = words[:-8] * MIX[0] ^ words[8:] * MIX[1]
    least = (least ^ least >> np.uint64(29)) * MIX[2]
    least ^= least >> np.uint64(32)
    place, span = np.arange(len(least), dtype=np.int32), 1
    while span < width:
        step = min(span, width - span)
        later = least[step:] < least[:-step]
        place = np.where(later, place[step:], place[:-step])
        least = np.minimum(least[step:], least[:-step])
        span += step
    return place, least


class Block:
    """Whole documents that are parsed together: ids, sizes and their bytes on end."""

    def __init__(self, ids: bytes, sizes: bytes, data: bytes, length: int):
        self.ids, self.sizes = unpack(ids, "<i8"), unpack(sizes, "<i8")
        self.ends = np.cumsum(self.sizes)
        self.data = np.frombuffer(zstandard.decompress(data), np.uint8)
        self.length = length
        self._parse()

    def _parse(self) -> None:
        """Phrases by the first and last passage start in them, their trigger and document."""
        width = self.length - TRIGGER + 1
        starts = len(self.data) - self.length + 1
        if starts <= 0:
            self.first = self.last = self.owner = np.empty(0, np.int64)
            self.trigger = np.empty(0, np.uint64)
            return
        words = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        place, trigger = np.empty(starts, np.int32), np.empty(starts, np.uint64)
        for at in range(0, starts, PARSED_NEAR):
            end = min(at + PARSED_NEAR, starts)
            place[at:end], trigger[at:end] = least_hashes(words[at : end + width + 7], width)
            place[at:end] += at
        whole = np.ones(len(self.data), dtype=bool)
        crossing = (self.ends[:, None] - np.arange(1, self.length)).ravel()
        whole[crossing[crossing >= 0]] = False
        at = np.flatnonzero(whole[:starts])
        cut = np.flatnonzero((np.diff(place[at]) != 0) | (np.diff(at) != 1)) + 1
        begins = np.concatenate([[0], cut]) if len(at) else cut
        self.first = at[begins]
        self.last = at[np.append(begins[1:], len(at)) - 1] if len(at) else at
        self.trigger = trigger[self.first] & np.uint64((1 << 48) - 1)
        self.owner = self.ids[np.searchsorted(self.ends, self.first, side="right")]

    def take_apart(self, triggers: np.ndarray) -> np.ndarray:
        """Replace the phrases with these triggers by one phrase per passage; says which those are."""
        apart = np.isin(self.trigger, triggers)
        count = np.where(apart, self.last - self.first + 1, 1)
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        apart, first, last = (np.repeat(x, count) for x in (apart, self.first, self.last))
        self.first = first + step
        self.last = np.where(apart, self.first, last)
        self.trigger, self.owner = np.repeat(self.trigger, count), np.repeat(self.owner, count)
        return apart

    def keys(self, rows: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each phrase: words from its start, then words up to its end."""
        words = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        start, end = self.first[rows], self.last[rows] + self.length
        back = range(8, self.length - TRIGGER + 15, 8)
        # Spread over all bits, or the length could cancel out a difference in the first bytes.
        key = (end - start).astype(np.uint64) * MIX[1]
        for at in [start + i for i in range(0, self.length - 7, 8)] + [end - i for i in back]:
            key = (key ^ words[at]) * MIX[0]
            key ^= key >> np.uint64(31)
        return key


def suffix_order(text: np.ndarray, start: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """The order of suffixes; numbers sort faster, so their first eight bytes go before the rest."""
    order = np.argsort(np.ndarray((len(text) - 7,), ">u8", text, strides=(1,))[start].astype(np.uint64))
    return order[np.argsort(suffixes[order], kind="stable")]


def make_blocks(df: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Store the documents as compressed blocks of about 8 MB, the unit of all later steps."""
    rows = df.select(column(doc_id).cast("long").alias("id"), F.coalesce(column(text).cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, 1):
                texts = part.column(1).cast(pa.binary()).to_pylist()
                sizes = np.array([len(t) for t in texts], "<i8")
                ids = part.column(0).fill_null(NO_ID).to_numpy().astype("<i8")
                yield pa.RecordBatch.from_pylist([{
                    "block": number, "ids": pack(ids), "sizes": pack(sizes),
                    "data": zstandard.compress(b"".join(texts), 3), "n_bytes": int(sizes.sum())}])
                number += 1

    return materialize(rows.mapInArrow(run, "block long, ids binary, sizes binary, data binary, n_bytes long"))


def group_rows(groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group number with the rows that have it."""
    order = np.argsort(groups, kind="stable")
    cuts = np.flatnonzero(np.diff(groups[order])) + 1
    for rows in np.split(order, cuts) if len(order) else []:
        yield int(groups[rows[0]]), rows


def _whole(row: pa.Table, length: int) -> Block:
    return Block(*(row[c][0].as_py() for c in ("ids", "sizes", "data")), length)


def shared_triggers(blocks: DataFrame, length: int, groups: int, most: int) -> DataFrame:
    """The triggers of each block that other blocks have too.

    ``frequent`` holds, once each over all rows, the triggers of more than ``most`` phrases.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["ids"], row["sizes"], row["data"], length)
                found, counts = np.unique(block.trigger, return_counts=True)
                parts = [{"part": part, "block": row["block"], "triggers": pack_hashes(found[rows]),
                          "counts": pack(counts[rows].astype("<u4"))}
                         for part, rows in group_rows((found % np.uint64(groups)).astype(np.int64))]
                if parts:
                    yield pa.RecordBatch.from_pylist(parts)

    def meet(part: pa.Table) -> pa.Table:
        lists = part["triggers"].to_pylist()
        values, which, counts = np.unique(unpack_hashes(lists), return_inverse=True, return_counts=True)
        common = values[counts > 1]
        phrases = np.bincount(which, np.concatenate([unpack(c, "<u4") for c in part["counts"].to_pylist()]))
        frequent = [pack_hashes(values[phrases > most])] + [b""] * (len(lists) - 1)
        own = [unpack_hashes([x]) for x in lists]
        return pa.table({"block": part["block"], "triggers": pa.array(
            [pack_hashes(x[np.isin(x, common, assume_unique=True)]) for x in own], pa.binary()),
            "frequent": pa.array(frequent, pa.binary())})

    sent = blocks.select("block", "ids", "sizes", "data").mapInArrow(send, "part long, block long, triggers binary, counts binary")
    return sent.groupBy("part").applyInArrow(meet, "block long, triggers binary, frequent binary")


def repeated_phrases(blocks: DataFrame, triggers: DataFrame, frequent: Broadcast, length: int, groups: int) -> DataFrame:
    """For the phrases of each block whose trigger another document has: the smallest id of a
    document that holds the passage, for every passage start in the phrase."""

    def send(own: pa.Table, shared: pa.Table) -> pa.Table:
        block = _whole(own, length)
        apart = block.take_apart(frequent.value)
        # Triggers of several documents of this block count as shared as well.
        order = np.lexsort((block.owner, block.trigger))
        trigger, owner = block.trigger[order], block.owner[order]
        local = np.unique(trigger[1:][(trigger[1:] == trigger[:-1]) & (owner[1:] != owner[:-1])])
        known = np.concatenate([local, unpack_hashes(shared["triggers"].to_pylist())])
        rows = np.flatnonzero(np.isin(block.trigger, known))
        keys = block.keys(rows)
        order = np.lexsort((block.owner[rows], keys))
        rows, keys = rows[order], keys[order]
        new = np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.empty(0, bool)
        rows, keys = rows[new], keys[new]
        parts = []
        data = block.data.tobytes()
        spread = np.where(apart[rows], keys, block.trigger[rows])
        for part, some in group_rows((spread // np.uint64(7) % np.uint64(groups)).astype(np.int64)):
            spans = zip(block.first[rows[some]].tolist(), (block.last[rows[some]] + length).tolist())
            parts.append({
                "part": part, "block": own["block"][0].as_py(), "keys": keys[some].tobytes(),
                "docs": pack(block.owner[rows[some]]),
                "sizes": pack((block.last - block.first)[rows[some]].astype("<i8") + length),
                "data": zstandard.compress(b"".join(data[a:b] for a, b in spans), 3)})
        names = {"part": pa.int64(), "block": pa.int64(), "keys": pa.binary(), "docs": pa.binary(),
                 "sizes": pa.binary(), "data": pa.binary()}
        return pa.Table.from_pylist(parts, schema=pa.schema(list(names.items())))

    def sort(part: pa.Table) -> pa.Table:
        rows = part.to_pylist()
        keys = [np.frombuffer(r["keys"], "<u8") for r in rows]
        sizes, docs = (np.concatenate([unpack(r[c], "<i8") for r in rows]) for c in ("sizes", "docs"))
        text = np.frombuffer(b"".join(zstandard.decompress(r["data"]) for r in rows), np.uint8)
        phrases, sample, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        earliest = np.full(len(phrases), NO_ID)
        np.minimum.at(earliest, which, docs)
        offset, count = (np.cumsum(sizes) - sizes)[sample], sizes[sample] - length + 1
        base = np.cumsum(count) - count
        start = np.arange(count.sum()) + np.repeat(offset - base, count)
        # The suffix array of the dictionary, sorted as deep as a passage is long.
        suffixes = np.lib.stride_tricks.sliding_window_view(text, length)[start].view(f"S{length}")[:, 0]
        order = suffix_order(text, start, suffixes)
        ranked = suffixes[order]
        runs = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        least = np.minimum.reduceat(np.repeat(earliest, count)[order], runs)
        holder = np.empty(len(order), np.int64)
        holder[order] = np.repeat(least, np.diff(np.append(runs, len(order))))
        out, at = [], 0
        for own in keys:
            mine = which[at : at + len(own)]
            at += len(own)
            places = np.arange(count[mine].sum()) + np.repeat(base[mine] - (np.cumsum(count[mine]) - count[mine]), count[mine])
            out.append(pack(holder[places]))
        return pa.table({"block": part["block"], "keys": part["keys"], "holders": pa.array(out, pa.binary())})

    sent = blocks.groupBy("block").cogroup(triggers.groupBy("block")).applyInArrow(
        send, "part long, block long, keys binary, docs binary, sizes binary, data binary")
    return sent.groupBy("part").applyInArrow(sort, "block long, keys binary, holders binary")


def cut_passages(blocks: DataFrame, phrases: DataFrame, frequent: Broadcast, length: int) -> DataFrame:
    """Remove all bytes of passages that a document with a smaller id holds."""

    def cut(own: pa.Table, found: pa.Table) -> pa.Table:
        block = _whole(own, length)
        block.take_apart(frequent.value)
        removed = np.zeros(len(block.data) + 1, dtype=np.int32)
        if found.num_rows:
            keys = np.frombuffer(b"".join(found["keys"].to_pylist()), "<u8")
            holders = np.concatenate([unpack(h, "<i8") for h in found["holders"].to_pylist()])
            mine = block.keys(np.arange(len(block.first)))
            order = np.argsort(keys)
            place = np.minimum(np.searchsorted(keys[order], mine), len(keys) - 1)
            rows = np.flatnonzero(keys[order][place] == mine)
            entry, count = order[place[rows]], (block.last - block.first)[rows] + 1
            # A phrase has as many passage starts wherever it stands.
            sizes = np.zeros(len(keys), np.int64)
            sizes[entry] = count
            total = np.cumsum(count) - count
            base = np.cumsum(sizes) - sizes
            step = np.arange(count.sum()) - np.repeat(total, count)
            earlier = holders[np.repeat(base[entry], count) + step] < np.repeat(block.owner[rows], count)
            starts = (np.repeat(block.first[rows], count) + step)[earlier]
            np.add.at(removed, starts, 1)
            np.add.at(removed, starts + length, -1)
        gone = np.cumsum(removed[:-1]) > 0
        kept, out, at = block.data[~gone].tobytes(), [], 0
        begins = gone & ~np.append(False, gone[:-1])
        begins[(block.ends - block.sizes)[block.sizes > 0]] |= gone[(block.ends - block.sizes)[block.sizes > 0]]
        lost, spans = np.append(0, np.cumsum(gone)), np.append(0, np.cumsum(begins))
        for i, size, end in zip(block.ids.tolist(), block.sizes.tolist(), block.ends.tolist()):
            n = int(lost[end] - lost[end - size])
            out.append((None if i == NO_ID else i, kept[at : at + size - n], size, n, int(spans[end] - spans[end - size])))
            at += size - n
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        names = ("id", "kept", "n_bytes", "n_removed", "n_spans")
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    return blocks.groupBy("block").cogroup(phrases.groupBy("block")).applyInArrow(
        cut, "id long, kept binary, n_bytes long, n_removed long, n_spans long")


def drop_repeated_passages(df: DataFrame, doc_id: str, text: str, length: int = 50) -> DataFrame:
    """One row per document: its id, ``kept`` bytes, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte covered by a string of ``length`` bytes that also starts in a document with a
    smaller id is removed, judged on the input texts; strings never cross documents.
    ``n_spans`` counts the maximal removed runs. Null texts are empty; documents without an
    id come after all others, and documents with equal ids don't remove each other's text.
    """
    if length < 2 * TRIGGER + 8:
        raise ValueError("passages are too short for the trigger length")
    blocks = make_blocks(df, doc_id, text)
    size = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    groups = lambda each: max(32, math.ceil(size / each))
    stored = blocks.select("block", "ids", "sizes", "data")
    triggers = materialize(shared_triggers(stored, length, groups(TRIGGER_GROUP), MOST_PHRASES))
    found = triggers.where(F.octet_length("frequent") > 0).select("frequent").toArrow()
    frequent = df.sparkSession.sparkContext.broadcast(unpack_hashes(found["frequent"].to_pylist()))
    phrases = repeated_phrases(stored, triggers.select("block", "triggers"), frequent, length, groups(PHRASE_GROUP))
    return cut_passages(stored, phrases, frequent, length).withColumnRenamed("id", doc_id)
