"""All-pairs Hamming distances inside groups, tiled so no group lands in one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstat.functions.strings import hamming_distance

TILE = 1024


def _tiled_sides(items: DataFrame, group: str, tile: int):
    """Both join sides keyed by (group, tile_a, tile_b) so each tile pair is its own task."""
    sizes = items.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_t", F.greatest(F.lit(1), F.ceil(F.col("_n") / tile)).cast("int")
    )
    tagged = items.join(sizes.select(group, "_t"), group).withColumn(
        "_my", F.pmod(F.xxhash64(*[c for c in items.columns if c != group]), F.col("_t")).cast("int")
    )
    others = F.explode(F.sequence(F.lit(0), F.col("_t") - 1))
    left = tagged.select("*", others.alias("_other")).select(
        "*", F.col("_my").alias("_ta"), F.col("_other").alias("_tb")
    )
    right = tagged.select("*", others.alias("_other")).select(
        "*", F.col("_other").alias("_ta"), F.col("_my").alias("_tb")
    )
    return left, right


def hamming_pairs(
    items: DataFrame, group: str = "panel", id_col: str = "seq_id", value: str = "value", tile: int = TILE
) -> DataFrame:
    """Distance for every ordered pair (a, b) of items in the same group, a = b included.

    The output has n^2 rows per group by definition. Items are hashed into tiles of about
    ``tile`` rows and the join key is the tile pair, which spreads a hot group over many
    tasks; the replication (number of tiles per side) is negligible against n^2.
    """
    base = items.select(group, id_col, value)
    left, right = _tiled_sides(base, group, tile)
    a = left.select(group, "_ta", "_tb", F.col(id_col).alias(f"{id_col}_a"), F.col(value).alias("_va"))
    b = right.select(group, "_ta", "_tb", F.col(id_col).alias(f"{id_col}_b"), F.col(value).alias("_vb"))
    return a.join(b, [group, "_ta", "_tb"]).select(
        group, f"{id_col}_a", f"{id_col}_b", hamming_distance("_va", "_vb").alias("distance")
    )


def hamming_distance_counts(
    items: DataFrame, group: str = "panel", value: str = "value", tile: int = TILE
) -> DataFrame:
    """Number of ordered pairs at each distance per group, without materialising the pairs.

    Equal strings are collapsed first and pairs of distinct strings are weighted by the
    product of their multiplicities, so the work is quadratic in distinct strings only. Two
    tiles meet once, since a pair is as far apart in either order.
    """
    distinct = items.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    left, right = _tiled_sides(distinct, group, tile)
    sides = [side.select(F.col(group).alias("_g"), "_ta", "_tb", F.lit(i).alias("_side"), F.col(value).alias("_v"), "_c").where("_ta <= _tb")
             for i, side in enumerate((left, right))]
    kind = items.schema[group].dataType.simpleString()

    def count(tile: pa.Table) -> pa.Table:
        strings, sizes, right = tile["_v"].to_pylist(), tile["_c"].to_numpy(), tile["_side"].to_numpy() == 1
        # In order of size, strings that occur equally often are next to each other.
        order = np.lexsort((sizes, right))
        strings, sizes, right = [strings[i] for i in order], sizes[order], right[order]
        pairs = _pair_counts(_distances(strings, right), sizes[~right], sizes[right])
        if tile["_ta"][0] != tile["_tb"][0]:
            pairs *= 2
        found = np.flatnonzero(pairs)
        return pa.table([pa.repeat(tile["_g"][0], len(found)), pa.array(found, pa.int32()), pairs[found]], names=["g", "distance", "pairs"])

    # Tiles are few bytes but much work, so their number of tasks doesn't follow their size.
    spread = sides[0].union(sides[1]).repartition(3 * items.sparkSession.sparkContext.defaultParallelism, "_g", "_ta", "_tb")
    tiles = spread.groupBy("_g", "_ta", "_tb").applyInArrow(count, f"g {kind}, distance int, pairs long")
    return tiles.groupBy(F.col("g").alias(group), "distance").agg(F.sum("pairs").alias("pairs"))


def _distances(strings: list[str], right: np.ndarray) -> np.ndarray:
    """Hamming distance of every left string to every right one, up to the shorter length."""
    lengths = np.array([len(s) for s in strings])
    width = max(1, lengths.max())
    letters = np.array(strings, dtype=f"U{width}").view(np.uint32).reshape(-1, width)
    known, letters = np.unique(letters, return_inverse=True)
    letters = letters.reshape(-1, width).astype(np.min_scalar_type(len(known)))
    total = np.zeros((np.count_nonzero(~right), np.count_nonzero(right)), dtype=np.min_scalar_type(int(width)))
    unlike = np.empty(total.shape, dtype=bool)
    for k in range(width):
        there = lengths > k
        np.not_equal(letters[~right, k][:, None], letters[right, k], out=unlike)
        if not there.all():
            unlike &= there[~right][:, None]
            unlike &= there[right]
        total += unlike.view(np.uint8)
    return total


def _pair_counts(distances: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pairs at each distance, if the strings of both sides occur ``left`` and ``right`` times, in ascending order."""
    pairs = np.zeros(int(distances.max(initial=0)) + 1, dtype=np.int64)
    (rows, tops), (columns, starts) = (np.unique(s, return_index=True) for s in (left, right))
    for a, top, bottom in zip(rows, tops, [*tops[1:], len(left)]):
        for b, start, end in zip(columns, starts, [*starts[1:], len(right)]):
            block = distances[top:bottom, start:end]
            found = np.bincount(block.ravel()) if block.size < len(pairs) * 64 else np.array([np.count_nonzero(block == d) for d in range(len(pairs))])
            pairs[: len(found)] += a * b * found
    return pairs


def group_profile(items: DataFrame, group: str = "panel", value: str = "value") -> DataFrame:
    """Item count and string length range per group."""
    return items.groupBy(group).agg(
        F.count(F.lit(1)).alias("items"),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
    )
