"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstat.llm import (
    decontaminate, embeddings, filter_audit, language, lines, passages, quality, scoring, sharding, simhash, tokenise, toxicity,
)
from sparkstat.llm.textbatch import bounded_sample
from sparkstat.session import materialize, read_table


def text_hash(text: Column) -> Column:
    """SHA-256 of the UTF-8 bytes, in lower-case hexadecimal digits."""
    return F.sha2(F.coalesce(text.cast("binary"), F.lit(b"")), 256)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, from which no classifier learns."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def labelled_documents(docs: DataFrame, labels: DataFrame, sample: int = 100_000) -> DataFrame:
    """Documents to learn from, with their quality and toxicity labels.

    About ``sample`` of the labelled documents are taken, all if there are fewer, chosen by a
    hash of their id. The labels are chosen before the join and broadcast, which ``sample``
    bounds, so texts stay where they are.
    """
    marks = labels.select("doc_id", "quality", "toxic").where(~held_out(F.col("doc_id"))).dropDuplicates(["doc_id"])
    chosen = materialize(bounded_sample(marks, "doc_id", sample))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard and position of every document, beside the size and checksum of its text."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    return sharding.shard_records(docs, "doc_id", [1.0] * shards).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and the items found."""
    docs = read_table(spark, data_dir, "documents")
    items = read_table(spark, data_dir, "benchmark")
    found = decontaminate.find_items(docs, "text", items, "item_id", "text", width=10, keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        text_hash(F.array_join("hit_items", ",")).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document and a digest of what line deduplication leaves of it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = lines.drop_repeated_lines(docs, "doc_id", "text")
    return kept.select("doc_id", "n_lines", "n_dropped", text_hash(F.col("text")).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), "doc_id", "text", shingle=4, distance=4)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of every embedding to others of cosine 0.95 or more, and its group."""
    return embeddings.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", least=0.95)


def toxic_documents(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Chance that a document is toxic, with dictionaries trained on labelled documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(labelled_documents(docs, read_table(spark, data_dir, "labels")), "text", "toxic")
    scored = toxicity.score_toxicity(docs, "text", model, keep=["doc_id"])
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text and its source; each language of a source is a path."""
    docs = read_table(spark, data_dir, "documents")
    weights = quality.train(labelled_documents(docs, read_table(spark, data_dir, "labels")), "doc_id", "text", "quality")
    scored = quality.score_quality(docs, "text", "source", "lang", weights, keep=["doc_id"])
    return scored.withColumn("held_out", held_out(F.col("doc_id")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that state one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~held_out(F.col("doc_id"))), "doc_id", "text", "lang")
    found = language.identify_languages(docs, "text", model, farthest=1.0, keep=["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        F.col("language").alias("lang_pred"), F.col("similarity").alias("score"))


def tokenised_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document, and whether decoding them gives back exactly its text."""
    words = tokenise.vocabulary(model_file)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    checked = tokenise.encode_and_check(docs, "text", words, keep=["doc_id"])
    return checked.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), "exact")


def passage_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that lie in 50-byte passages of earlier ones, and a digest of the rest."""
    found = passages.drop_repeated_passages(read_table(spark, data_dir, "documents"), "doc_id", "text", length=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source, in all orders of applying them."""
    return filter_audit.audit_filters(
        read_table(spark, data_dir, "documents"), "doc_id", "text", "source", read_table(spark, data_dir, "labels"),
        good=F.col("quality") == 1, toxic=F.col("toxic") == 1)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under an n-gram model of nine tenths of them."""
    left_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", left_out.alias("held_out"))
    return scoring.score_texts(docs, "text", ~F.col("held_out"), keep=["doc_id", "held_out"])
