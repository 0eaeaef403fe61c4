"""Run vectorised functions over a text column, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 8 << 20


def column(name: str) -> Column:
    """The column of exactly this name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(columns: list[str], results: list[str]) -> list[str]:
    """``columns`` but for those that a result column of the same name replaces.

    Names that begin with two underscores belong to intermediate columns and are left out too.
    """
    taken = {name.lower() for name in results}
    return [c for c in columns if c.lower() not in taken and not c.startswith("__")]


def map_batches(df: DataFrame, run: Callable, schema: StructType) -> DataFrame:
    """``mapInArrow`` for columns of any name: inside, columns are numbered."""
    inner = StructType([StructField(f"c{i}", f.dataType) for i, f in enumerate(schema.fields)])
    names = [f.name for f in inner.fields]

    def renamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.RecordBatch.from_arrays(columns, names=names) for columns in run(batches))

    return df.toDF(*[f"c{i}" for i in range(len(df.columns))]).mapInArrow(renamed, inner).toDF(*schema.names)


def slices(batch: pa.RecordBatch, index: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice hold at most ``limit`` bytes, or one row."""
    lengths = np.nan_to_num(pc.binary_length(batch.column(index)).to_numpy(zero_copy_only=False).astype(float))
    ends = np.cumsum(lengths)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0.0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def with_text_results(
    df: DataFrame,
    text: str,
    fields: list[StructField],
    results: Callable[[pa.Array], list],
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns computed from whole texts by ``results``, one list or array per field.

    ``keep`` names the input columns to carry along (all by default).
    """
    names = without(df.columns, [f.name for f in fields]) if keep is None else keep
    extra = [] if text in names else [column(text).alias("__text")]
    source = df.select(*[column(n) for n in names], *extra)
    at = names.index(text) if text in names else len(names)
    schema = StructType([source.schema.fields[i] for i in range(len(names))] + fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        for batch in batches:
            for part in slices(batch, at):
                made = results(part.column(at))
                kept = [part.column(i) for i in range(len(names))]
                types = [arrow.field(len(names) + i).type for i in range(len(fields))]
                cells = [x.cast(t) if isinstance(x, pa.Array) else pa.array(x, type=t) for x, t in zip(made, types)]
                yield kept + cells

    return map_batches(source, run, schema)


def joined_texts(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """All texts of a slice as one byte array, mapped through ``table`` byte by byte.

    ``table`` sends what separates words to the space. Every run of spaces becomes one, each
    word has a space on either side, and a newline follows each text (a null has no words).
    """
    values = texts.cast(pa.binary()).to_pylist()
    sizes = np.array([len(v) if v else 0 for v in values], dtype=np.int64)
    joined = np.frombuffer(b" " + b" \n ".join(v or b"" for v in values) + b" \n ", dtype=np.uint8)
    mapped = table[joined]
    mapped[np.cumsum(sizes + 3) - 1] = 10
    blank = mapped == 32
    blank[1:] &= blank[:-1].copy()
    blank[0] = False
    return mapped[~blank]


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, or all of fewer, chosen by a hash of the key: the same on every run."""
    total = df.count()
    if total <= size:
        return df
    place = F.pmod(F.xxhash64(column(key), F.lit(17)), F.lit(1_000_000))
    return df.where(place < round(1_000_000 * size / total))
