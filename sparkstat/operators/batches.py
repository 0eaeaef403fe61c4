"""Feature arrays of grouped rows as matrices, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType


def feature_matrix(values: pa.Array) -> np.ndarray:
    """Equally long arrays as the rows of a matrix."""
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def grouped_rows(df: DataFrame, features: str, group: str | None, *more: str) -> DataFrame:
    """``group`` (0 without one), the features as ``x``, and further columns."""
    return df.select((F.col(group) if group else F.lit(0)).cast("long").alias("group"),
                     F.col(features).cast("array<double>").alias("x"), *more)


def with_result(df: DataFrame, features: str, group: str | None, out: str, compute: Callable[[np.ndarray, np.ndarray], np.ndarray],
                kind: DataType = DoubleType()) -> DataFrame:
    """Add, or replace, a column computed from each batch's groups and features.

    ``compute`` returns a number per row, or a row of numbers if ``kind`` is an array. Rows
    with null features or a NaN result get null.
    """
    names = [n for n in df.columns if n != out]
    source = df.select(*[F.col(f"`{n}`") for n in names], (F.col(group) if group else F.lit(0)).cast("long").alias("_group"),
                       F.col(features).cast("array<double>").alias("_x"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(len(names) + 1).is_valid().to_numpy(zero_copy_only=False)
            some = batch.select([len(names), len(names) + 1]).filter(pa.array(known))
            found = compute(some.column(0).to_numpy(), feature_matrix(some.column(1))) if some.num_rows else np.empty(0)
            if isinstance(kind, ArrayType):
                sizes = np.where(known, found.shape[-1], 0)
                starts = pa.array(np.append(0, np.cumsum(sizes)), pa.int32(), mask=np.append(~known, False))
                column = pa.ListArray.from_arrays(starts, pa.array(found.ravel()))
            else:
                values = np.full(batch.num_rows, np.nan)
                values[known] = found
                column = pa.array(values, mask=np.isnan(values))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], column], names=[*names, out])

    schema = StructType([df.schema[n] for n in names]).add(out, kind)
    return source.mapInArrow(run, schema)
