"""Pairs inside blocks of candidates: tiles of large blocks, and links that join them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstat.session import materialize

#: Most items of one candidate block that meet in one task.
TILE_ITEMS = 20_000


def tiled(rows: DataFrame, key: str, item: str, limit: int = TILE_ITEMS) -> DataFrame:
    """Split candidate blocks of more than ``limit`` items into tiles, so that any two items of
    a block still meet in exactly one tile as a pair.

    Adds ``__part``, the part of its block that a row belongs to, and ``__low`` and ``__high``,
    the two parts that meet in the tile. Items of one part are paired in the tile where both
    are that part. Blocks within the limit are one tile.
    """
    large = materialize(rows.groupBy(key).count().where(F.col("count") > limit).select(
        F.col(key).alias("__large"), F.ceil(F.col("count") / F.lit(limit)).cast("int").alias("__parts")))
    parts = F.coalesce("__parts", F.lit(1))
    return (
        rows.join(large, F.col(key) == F.col("__large"), "left")
        .withColumn("__part", F.pmod(F.xxhash64(item, F.lit(3)), parts).cast("int"))
        .withColumn("__other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumns({"__low": F.least("__part", "__other"), "__high": F.greatest("__part", "__other")})
        .drop("__large", "__parts", "__other")
    )


class Forest:
    """Union-find over numbered items that takes arrays of pairs and keeps joining links only."""

    def __init__(self, size: int):
        self.root = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        apart = self.root[left] != self.root[right]
        if not apart.any():
            return
        parent = self.root
        for a, b in zip(left[apart].tolist(), right[apart].tolist()):
            x, y = a, b
            while parent[x] != x:
                x = parent[x]
            while parent[y] != y:
                y = parent[y]
            if x != y:
                parent[max(x, y)] = min(x, y)
                self.links.append((a, b))
        while True:
            above = parent[parent]
            if (above == parent).all():
                break
            parent = above
        self.root = parent
