"""Near-duplicate vectors by spherical-cap filters from a random product code."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstat.llm.links import Forest, tiled
from sparkstat.llm.textbatch import column
from sparkstat.operators.components import components
from sparkstat.session import materialize


class CapFilters:
    """Filter directions from several random product codes.

    Each code has a rotation and two codebooks, and a direction is one word of each. Codewords
    have length sqrt(1/2), so a direction is a unit vector, and its inner product with a
    vector is the sum of two partial products: all directions above the threshold can be
    listed without trying all pairs.
    """

    def __init__(self, width: int, codes: int, words: int, threshold: float, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.words, self.threshold = words, threshold
        self.half = (width + 1) // 2
        self.codes = []
        for _ in range(codes):
            rotation = np.linalg.qr(draw.standard_normal((width, width)))[0]
            books = []
            for size in (self.half, width - self.half):
                book = draw.standard_normal((words, size))
                books.append(book / np.sqrt(2 * np.maximum((book**2).sum(axis=1, keepdims=True), 1e-300)))
            self.codes.append((rotation, books))

    def decode(self, unit: np.ndarray) -> list[np.ndarray]:
        """The directions that each row of ``unit`` exceeds, in ascending order, of every code
        at least the best one."""
        found = [self._decode(unit, i) for i in range(len(self.codes))]
        return [np.concatenate(parts).astype(np.int32) for parts in zip(*found)]

    def _decode(self, unit: np.ndarray, number: int) -> list[np.ndarray]:
        rotation, books = self.codes[number]
        turned = unit @ rotation
        first, second = turned[:, : self.half] @ books[0].T, turned[:, self.half :] @ books[1].T
        order = np.argsort(-second, axis=1, kind="stable")
        found, base = [], number * self.words**2
        for a, b, ranked in zip(first, second, order):
            reach = np.searchsorted(-b[ranked], a - self.threshold, side="right")
            rows = np.flatnonzero(reach)
            if len(rows):
                codes = np.concatenate([i * self.words + ranked[: reach[i]] for i in rows])
            else:
                codes = np.array([a.argmax() * self.words + ranked[0]])
            found.append(np.sort(codes) + base)
        return found


def unit_rows(values: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of unit length, in double precision."""
    rows = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _tile_links(rows: dict[str, np.ndarray | list], code: int, least: float, forest: Forest, base: int) -> np.ndarray:
    """Weights of the partners that each vector of a tile first meets under this filter."""
    vectors, filters, weight = rows["vector"], rows["filters"], rows["copies"]
    part, low, high = rows["part"], rows["low"][0], rows["high"][0]
    size = len(vectors)
    earlier = [f[f < code] for f in filters]
    known = np.unique(np.concatenate(earlier)) if earlier else np.empty(0, np.int64)
    partners = np.zeros(size, dtype=np.int64)
    for at in range(0, size, 1024):
        block = slice(at, min(at + 1024, size))
        near = vectors[block] @ vectors.T >= least
        if low != high:
            near &= part[block, None] != part[None, :]
        near[np.arange(block.stop - at), np.arange(at, block.stop)] = False
        if not near.any():
            continue
        # A pair that shares a smaller filter is counted under that one.
        if len(known):
            active = np.flatnonzero(near.any(axis=0) | np.isin(np.arange(size), at + np.flatnonzero(near.any(axis=1))))
            held = np.zeros((size, len(known)), dtype=np.float32)
            for i in active:
                held[i, np.searchsorted(known, earlier[i])] = 1
            near &= held[block] @ held.T == 0
        partners[block] += near @ weight
        left, right = np.nonzero(near)
        forest.add(base + at + left, base + right)
    return partners


def tile_links(batches: Iterator[pa.RecordBatch], width: int, least: float) -> Iterator[pa.RecordBatch]:
    """Partner counts and joining links from rows sorted by filter and tile."""
    rest: pa.Table | None = None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            piece = pa.Table.from_batches([batch])
            rest = piece if rest is None else pa.concat_tables([rest, piece])
        if rest is None or not rest.num_rows:
            continue
        keys = np.stack([rest.column(c).to_numpy() for c in ("code", "low", "high")], axis=1)
        starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
        cut = rest.num_rows if batch is None else int(starts[-1])
        bounds = np.append(starts[starts < cut], cut)
        table, rest = rest.slice(0, cut).combine_chunks(), rest.slice(cut)
        if not table.num_rows:
            continue
        ids = table.column("key").to_numpy()
        columns = {c: table.column(c).to_numpy() for c in ("copies", "part", "low", "high")}
        vectors = unit_rows(table.column("vector").combine_chunks(), width)
        filters = table.column("filters").combine_chunks()
        flat, offsets = filters.flatten().to_numpy(), filters.offsets.to_numpy() - filters.offsets[0].as_py()
        forest, counts = Forest(len(ids)), np.zeros(len(ids), dtype=np.int64)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a > 1:
                rows = {c: v[a:b] for c, v in columns.items()} | {"vector": vectors[a:b]}
                rows["filters"] = [flat[offsets[i] : offsets[i + 1]] for i in range(a, b)]
                counts[a:b] = _tile_links(rows, int(keys[a, 0]), least, forest, a)
        some = np.flatnonzero(counts)
        pairs = np.array(forest.links, dtype=np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([ids[some], ids[pairs[:, 0]]])),
                pa.array(np.concatenate([counts[some], np.zeros(len(pairs), np.int64)])),
                pa.array([None] * len(some) + ids[pairs[:, 1]].tolist(), pa.int64()),
            ],
            names=["key", "partners", "other"],
        )


def near_duplicate_vectors(
    df: DataFrame, vec_id: str, vector: str, least: float = 0.95, codes: int = 8, words: int = 400,
    spread: float = 4.0,
) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors with a cosine of ``least`` or more, in double precision, are linked if they share a
    filter: a direction with which both have an inner product of at least ``spread`` standard
    deviations of a random one, so a vector has as many filters at any width. Narrow
    vectors need a smaller ``spread`` for the same recall: 4 suits 64 numbers, 3.3 suits 24. ``n_links`` counts the linked other
    vectors, ``component_id`` is the smallest id reachable, and ``kept`` marks the vector with
    that id. Vectors that are null, empty, zero or hold null or non-finite numbers link with
    nothing. Vectors of different widths are never linked.

    Equal vectors are compared once and weighted by their number. Pairs are counted inside the
    tasks, under the first filter they share; only links that join a group leave them.
    """
    values = column(vector)
    size = F.aggregate(values, F.lit(0.0), lambda s, x: F.greatest(s, F.abs(x.cast("double"))))
    fit = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = F.coalesce((F.size(values) > 0) & ~fit & (size > 0), F.lit(False))
    rows = df.select(column(vec_id).alias("id"), F.when(valid, values).alias("vector"))
    own = materialize(rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("vector", F.lit(11)))))
    distinct = materialize(
        own.where("vector is not null").groupBy("key").agg(
            F.min("id").alias("first"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")))
    links = None
    for (width,) in distinct.select(F.size("vector")).distinct().collect():
        found = _links_of_width(distinct.where(F.size("vector") == width), width, least, CapFilters(width, codes, words, spread / width**0.5))
        links = found if links is None else links.union(found)
    if links is None:
        return own.select(F.col("id").alias(vec_id), F.lit(0).cast("long").alias("n_links"),
                          F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = materialize(links)
    partners = links.groupBy(F.col("key").alias("of")).agg(F.sum("partners").alias("partners"))
    groups = components(links.where("other is not null"), "key", "other")
    grouped = (
        distinct.drop("vector").join(partners, F.col("key") == F.col("of"), "left").drop("of")
        .join(groups, F.col("key") == F.col("node"), "left")
        .select("key", "first", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
                F.coalesce("component", "key").alias("component"))
    )
    smallest = materialize(grouped.groupBy("component").agg(F.min("first").alias("component_id")))
    chosen = materialize(grouped.join(smallest, "component").select(F.col("key").alias("of"), "n_links", "component_id"))
    placed = own.join(chosen, F.col("key") == F.col("of"), "left")
    component = F.coalesce("component_id", "id")
    return placed.select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def _links_of_width(distinct: DataFrame, width: int, least: float, filters: CapFilters) -> DataFrame:
    caps = distinct.sparkSession.sparkContext.broadcast(filters)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filters = caps.value.decode(unit_rows(batch.column("vector"), width))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(filters, pa.list_(pa.int32()))], names=[*batch.schema.names, "filters"])

    stored = distinct.schema["vector"].dataType.simpleString()
    schema = f"key long, copies long, vector {stored}, filters array<int>"
    decoded = materialize(distinct.select("key", "copies", "vector").mapInArrow(decode, schema))
    rows = decoded.withColumn("code", F.explode("filters"))
    tiles = tiled(rows, "code", "key").select(
        "key", "copies", "vector", "filters", "code", F.col("__part").alias("part"),
        F.col("__low").alias("low"), F.col("__high").alias("high"))
    ordered = tiles.repartition("code", "low", "high").sortWithinPartitions("code", "low", "high")
    return ordered.mapInArrow(lambda b: tile_links(b, width, least), "key long, partners long, other long")
