import numpy as np
from pyspark.sql import functions as F

from sparkstat.operators.components import components
from sparkstat.llm.simhash import linked_fingerprints
from tests.llm.test_simhash import reachable


def test_long_chains_and_hubs(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    hub = spark.range(1000, 1500).select(F.col("id").alias("a"), F.lit(999).cast("long").alias("b"))
    got = components(chain.union(hub), "a", "b").toPandas()
    assert set(got["component"]) == {0, 999} and got["node"].is_unique and len(got) == 800


def test_tiles_lose_no_link(spark, monkeypatch):
    import sparkstat.llm.simhash as simhash

    plain = simhash.tiled
    monkeypatch.setattr(simhash, "tiled", lambda rows, key, item: plain(rows, key, item, limit=7))
    draw = np.random.default_rng(1)
    values = {0}
    for _ in range(400):
        values.add(draw.choice(sorted(values)) ^ sum(1 << int(b) for b in draw.integers(0, 62, draw.integers(1, 8))))
    values = [int(v) for v in values]
    array = np.array(values)
    want = reachable(values, lambda v: array[np.bitwise_count(array ^ v) <= 4].tolist())
    links = linked_fingerprints(spark.createDataFrame([(v,) for v in values], "v long"), "v", 4, 6)
    got = {r["node"]: r["component"] for r in components(links, "left", "right").collect()}
    assert {v: got.get(v, v) for v in values} == want
