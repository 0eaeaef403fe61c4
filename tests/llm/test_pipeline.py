from pyspark.sql import functions as F

import corpus_pipeline
from sparkstat.session import materialize


def test_stages_keep_clean_documents(spark, sf001):
    docs = first = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, materialize(stage(spark, docs, sf001))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == first.columns
        assert 0.5 * before.count() < docs.count() <= before.count()
    assert docs.where("not exact").count() == 0


def test_empty_and_odd_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd).count() == 0
        assert stage(spark, docs, odd).count() > 0


def test_clashing_names_and_repeated_ids(spark, odd):
    text = "one text that is long enough to make a few shingles of four words, more or less"
    rows = [(1, text, 1), (1, text, 2), (2, text, 3), (None, text, 4), (None, "quite another text without any number that names it", 5)]
    docs = spark.createDataFrame([(*r, r[2], "x", r[2]) for r in rows], "doc_id long, text string, hit_items int, __id int, `a.b` string, component_id int")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns and all(r["hit_items"] == r["__id"] == r["component_id"] for r in kept.collect())
        assert kept.count() == (2 if name == "SimHash near-dedup" else 5)


def test_choosing_rows_by_place_shuffles_no_text(spark):
    rows = spark.range(100_000, numPartitions=3).select(F.col("id").cast("string").alias("text"), F.monotonically_increasing_id().alias("place"))
    # Big tables are never broadcast on their own account.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept = corpus_pipeline._at_places(materialize(rows), materialize(rows.where("text % 7 in (0, 3)").select("place")))
        assert {int(r["text"]) for r in kept.collect()} == {i for i in range(100_000) if i % 7 in (0, 3)}
        assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
