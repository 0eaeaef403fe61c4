import math
import zlib

from sparkstat.llm import jobs
from sparkstat.llm.sharding import shard_records, write_shards


def test_every_document_is_placed_once_without_gaps(spark, sf001):
    got = jobs.sharded_documents(spark, sf001).toPandas()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").toPandas().set_index("doc_id")["text"]
    assert sorted(got["doc_id"]) == sorted(docs.index)
    for row in got.itertuples():
        data = (docs[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert set(got["shard"]) == set(range(16))
    moved = got[got["shard"] != got["grown_shard"]]
    assert set(moved["grown_shard"]) == {16}
    assert 0.5 / 17 < len(moved) / len(got) < 2 / 17


def test_weights_set_the_shares(spark):
    ids = spark.range(20_000)
    share = shard_records(ids, "id", [1.0, 3.0]).groupBy("shard").count().toPandas().set_index("shard")["count"] / 20_000
    assert math.isclose(share[1], 0.75, abs_tol=0.02)


def test_odd_rows(odd_rows, no_rows, out_dir):
    got = shard_records(odd_rows, "doc_id", [1.0] * 4)
    assert got.columns == ["doc_id", "text", "lang", "source", "hit_words", "a.b", "shard", "grown_shard", "slot"]
    rows = got.toPandas()
    assert len(rows) == odd_rows.count()
    assert rows[rows["doc_id"] == 11]["shard"].nunique() == 1
    assert shard_records(no_rows, "doc_id", [1.0]).count() == 0
    write_shards(odd_rows, "doc_id", [1.0] * 4, f"{out_dir}/shards")
    assert odd_rows.sparkSession.read.parquet(f"{out_dir}/shards").count() == odd_rows.count()
