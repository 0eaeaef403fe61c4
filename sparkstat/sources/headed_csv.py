"""Headed comma-separated files as one typed table, with types inferred from all values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: From narrow to wide. The type of several values is the widest among theirs.
TYPES = ("bigint", "double", "string")
WHOLE = r"^-?(0|[1-9][0-9]*)$"
NUMBER = r"^-?((0|[1-9][0-9]*)(\.[0-9]*)?([eE][+-]?[0-9]+)?|inf|Infinity)$"


def narrowest_type(value: Column) -> Column:
    """Position in ``TYPES`` of the narrowest type that keeps the value; null for a missing one.

    Digits behind a leading zero are text, as in a postal code, and so are whole numbers
    that don't fit 64 bits.
    """
    whole = value.rlike(WHOLE)
    return F.when(whole & value.try_cast("bigint").isNotNull(), 0).when(~whole & value.rlike(NUMBER), 1).when(value.isNotNull(), 2)


def read_headed_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The rows of all files at ``path``, and the type of every column with its number of values.

    One pass over the files infers the types, however the rows are spread over them; the
    returned rows are read typed. All files need the same header. Empty fields are null, and a column
    without any value is text. Quoted fields may hold commas, doubled quotes and line breaks;
    because of the last a file is read by one task, so large tables should come in many files.
    """
    options = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "enforceSchema": False, "mode": "FAILFAST"}
    names = spark.read.options(**options).csv(path).columns
    text = spark.read.options(**options).schema(", ".join(f"`{n}` string" for n in names)).csv(path)
    text = text.select(*[F.when(F.col(f"`{n}`") != "", F.col(f"`{n}`")).alias(n) for n in names])
    found = text.agg(*[F.struct(F.max(narrowest_type(F.col(f"`{n}`"))), F.count(f"`{n}`")) for n in names]).first()
    kinds = [(n, TYPES[2 if widest is None else widest], count) for n, (widest, count) in zip(names, found)]
    rows = text.select(*[F.col(f"`{n}`").cast(kind).alias(n) for n, kind, _ in kinds])
    return rows, spark.createDataFrame(kinds, "column string, type string, n_values long")
