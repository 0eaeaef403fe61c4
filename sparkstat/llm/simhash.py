"""Near-duplicate documents by SimHash fingerprints, joined on blocks of bits."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from sparkstat.llm.links import Forest, tiled
from sparkstat.llm.textbatch import column, with_text_results
from sparkstat.operators.components import components
from sparkstat.session import materialize

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number.

    ASCII letters count as lower case and words end at ASCII white space. A bit is set if more
    than half of the XXH64 values of the shingles have it. Fewer words than ``shingle`` are
    one shingle; a text without words, or a null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    count = max(1, len(words) - shingle + 1)
    starts = [0, *ends[: count - 1].tolist()]
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    values = np.array([digest(joined[a:b], seed) for a, b in zip(starts, stops)], dtype=">u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, count, 65_536):
        rows = np.unpackbits(values[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1)
        set_bits += rows.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > count).tobytes(), "big")


def close_pairs(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links that join close fingerprints, from rows sorted by block and tile."""
    names = ["left", "right"]
    rest = None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            rows = np.stack([batch.column(i).to_numpy() for i in range(5)], axis=1)
            rest = rows if rest is None else np.concatenate([rest, rows])
        if rest is None or not len(rest):
            continue
        # The last tile may go on in the next batch.
        same = (rest[:, [0, 3, 4]] == rest[-1, [0, 3, 4]]).all(axis=1)
        cut = len(rest) if batch is None else int(np.argmax(same))
        rows, rest = rest[:cut], rest[cut:]
        if len(rows) < 2:
            continue
        forest, at = Forest(len(rows)), np.arange(len(rows))
        prints = rows[:, 1]
        for step in range(1, len(rows)):
            at = at[at + step < len(rows)]
            at = at[(rows[at][:, [0, 3, 4]] == rows[at + step][:, [0, 3, 4]]).all(axis=1)]
            if not len(at):
                break
            near = np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= distance
            # A tile of two parts pairs one with the other; a part's own pairs have their own tile.
            near &= (rows[at, 2] != rows[at + step, 2]) | (rows[at, 3] == rows[at, 4])
            forest.add(at[near], at[near] + step)
        if forest.links:
            a, b = np.array(forest.links).T
            yield pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], names=names)


def linked_fingerprints(prints: DataFrame, name: str, distance: int, blocks: int) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``distance`` bits.

    The bits are split into ``blocks`` blocks. Close fingerprints differ in at most
    ``distance`` of them and so agree in the others: each choice of ``blocks - distance``
    blocks is a join key. Of the links inside a group only those that join it are returned.
    """
    if not 0 <= distance < blocks:
        raise ValueError("there must be more blocks than differing bits")
    bounds = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = []
    for chosen in itertools.combinations(range(blocks), blocks - distance):
        mask = sum(((1 << (bounds[i + 1] - bounds[i])) - 1) << bounds[i] for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    value = F.col(name)
    keys = F.array(*[F.xxhash64(value.bitwiseAND(F.lit(m)), F.lit(i)) for i, m in enumerate(masks)])
    rows = materialize(prints.select(value.alias("print"), F.explode(keys).alias("block")))
    tiles = tiled(rows, "block", "print").select("block", "print", "__part", "__low", "__high")
    ordered = tiles.repartition("block", "__low", "__high").sortWithinPartitions("block", "__low", "__high")
    return ordered.mapInArrow(lambda batches: close_pairs(batches, distance), "left long, right long")


def near_duplicates(
    df: DataFrame, doc_id: str, text: str, shingle: int = 4, distance: int = 4, blocks: int = 6
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest id reachable over links, the own one included. Texts
    without words, nulls too, have fingerprint 0 and are linked like any other. Null ids are
    never a component's id unless it has no other.
    """
    field = StructField("__print", LongType())

    def signed(texts: pa.Array) -> list:
        prints = np.array([fingerprint(t, shingle) for t in texts.to_pylist()], dtype=np.uint64)
        return [pa.array(prints.view(np.int64))]

    own = materialize(with_text_results(df, text, [field], signed, keep=[doc_id]))
    distinct = materialize(own.groupBy("__print").agg(F.min(column(doc_id)).alias("first")))
    groups = components(linked_fingerprints(distinct, "__print", distance, blocks), "left", "right")
    grouped = distinct.join(groups, F.col("__print") == F.col("node"), "left").select(
        F.col("__print").alias("__of"), "first", F.coalesce("component", "__print").alias("component"))
    smallest = materialize(grouped.groupBy("component").agg(F.min("first").alias("component_id")))
    chosen = materialize(grouped.drop("first").join(smallest, "component").select("__of", "component_id"))
    return own.join(chosen, F.col("__print") == F.col("__of")).select(
        column(doc_id), F.lpad(F.lower(F.hex("__print")), 16, "0").alias("fingerprint"), "component_id")
