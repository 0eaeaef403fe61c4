"""Prepare a document table for language-model training, stage by stage.

Each stage takes all documents that the one before it kept, and its result is stored before
the next one starts, so a lost executor never repeats an earlier stage. All stages but the
last return the columns of ``documents``; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstat.llm import decontaminate, lines, simhash, tokenise, toxicity
from sparkstat.llm.jobs import labelled_documents
from sparkstat.llm.textbatch import column
from sparkstat.session import materialize, read_table


def _packed(docs: DataFrame) -> DataFrame:
    """Text and id, with all other columns in one, so that no name clashes with an operator's own."""
    return docs.select("doc_id", "text", F.struct(*[column(n) for n in docs.columns if n != "text"]).alias("others"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return packed.select(*[F.col("text") if n == "text" else F.col("others").getField(n).alias(n) for n in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose chance of being toxic is 0.3 or more."""
    model = toxicity.train(labelled_documents(docs, read_table(spark, sf_dir, "labels")), "text", "toxic")
    return _unpacked(toxicity.score_toxicity(_packed(docs), "text", model).where("toxicity < 0.3"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line of ten characters or more only in the first document that holds it."""
    kept = _unpacked(lines.drop_repeated_lines(_packed(docs), "doc_id", "text"), docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id.

    Of rows that share this id one stays, and rows without an id come after all others.
    """
    rows = materialize(_packed(docs).withColumn("place", F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(rows.select("place", "text"), "place", "text", shingle=4, distance=4)
    member = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place")
    members = rows.select("doc_id", "place").join(groups.select("place", "component_id"), "place")
    first = members.groupBy("component_id").agg(F.min(member).alias("first")).select("first.place")
    return _unpacked(_at_places(rows, first), docs)


def _at_places(rows: DataFrame, places: DataFrame) -> DataFrame:
    """The rows whose ``place`` is among ``places``.

    Places travel to the rows as one bit each, so that no text is shuffled however many there are.
    """
    bits = materialize(places.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    at = F.bitmap_bit_position("place")
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("bucket", F.bitmap_bucket_number("place")).join(F.broadcast(bits), "bucket")
    return found.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold ten consecutive words of a benchmark item."""
    items = read_table(spark, sf_dir, "benchmark")
    return _unpacked(decontaminate.find_items(_packed(docs), "text", items, "item_id", "text", width=10).where(F.size("hit_words") == 0), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, and whether decoding them gives back exactly the text."""
    return tokenise.encode_and_check(docs, "text", tokenise.vocabulary(), keep=["doc_id", "lang", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
