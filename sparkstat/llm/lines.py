"""Drop lines that other documents repeat, keeping each in the document with the smallest id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkstat.llm.textbatch import column, without
from sparkstat.session import materialize


def text_lines(text: Column) -> Column:
    """The lines of a text as an array; a null is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without white space at its ends, ASCII letters in lower case."""
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def drop_repeated_lines(df: DataFrame, doc_id: str, text: str, min_length: int = 10) -> DataFrame:
    """Replace ``text`` by its kept lines and add ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``min_length`` characters and occurs in two documents or
    more stays only in the one with the smallest id, there as often as it stands. Rows with
    equal ids are one document; a null id comes after all others. A null text is one empty
    line, so its result is an empty text.

    Lines travel as 128-bit hashes. A common line meets its owner in a join that Spark may
    split, and only the positions of dropped lines go back to the documents.
    """
    names = without(df.columns, ["n_lines", "n_dropped"])
    rows = df.select(*[column(n) for n in names])
    # Equal (id, text) rows lose the same lines, so positions per such pair suit them all.
    mark = F.xxhash64(F.coalesce(column(text), F.lit("")), F.lit(7))
    exploded = rows.select(
        column(doc_id).alias("__id"), mark.alias("__mark"), F.posexplode(text_lines(column(text))).alias("__at", "__line")
    ).withColumn("__key", line_key(F.col("__line"))).where(F.char_length("__key") >= min_length)
    lines = exploded.select("__id", "__mark", "__at", F.xxhash64("__key").alias("__a"), F.xxhash64(F.lit(1), "__key").alias("__b"))
    shared = (
        lines.groupBy("__a", "__b")
        .agg(F.min("__id").alias("__owner"), F.max("__id").alias("__last"), F.max(F.col("__id").isNull()).alias("__open"))
        .where((F.col("__owner") != F.col("__last")) | (F.col("__open") & F.col("__owner").isNotNull()))
        .select("__a", "__b", "__owner")
    )
    dropped = (
        lines.join(materialize(shared), ["__a", "__b"])
        .where(~F.col("__id").eqNullSafe(F.col("__owner")))
        .groupBy("__id", "__mark")
        .agg(F.collect_set("__at").alias("__dropped"))
        .withColumnsRenamed({"__id": "__of", "__mark": "__of_mark"})
    )
    joined = rows.withColumn("__mark", mark).join(
        dropped, column(doc_id).eqNullSafe(F.col("__of")) & (F.col("__mark") == F.col("__of_mark")), "left"
    )
    joined = joined.withColumn("__lines", text_lines(column(text)))
    every = F.sequence(F.lit(0), F.size("__lines") - 1)
    left = F.transform(F.array_except(every, "__dropped"), lambda at: F.get("__lines", at))
    kept = F.when(F.col("__dropped").isNull(), F.coalesce(column(text), F.lit(""))).otherwise(F.array_join(left, "\n"))
    return joined.select(
        *[kept.alias(n) if n == text else column(n) for n in names],
        F.size("__lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("__dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
