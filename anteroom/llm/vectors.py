"""Shared helpers for embedding operators: row validation, quantization, and conversion between Arrow and NumPy."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from math import inf, nan
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from anteroom.llm.corpus import corpus_work
from anteroom.session import settings

# A row holding a block of vectors is megabytes in size, and Parquet buffers hundreds or thousands of rows by default.
_BLOCK_SPARK_CONF = {
    "parquet.page.size.row.check.min": "1",
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "spark.sql.files.maxPartitionBytes": "16m",
}


@contextmanager
def block_work(spark: SparkSession) -> Iterator[None]:
    """Enter ``corpus_work`` with Spark settings tuned for steps that store a whole block of vectors in each row."""
    with settings(spark, _BLOCK_SPARK_CONF), corpus_work(spark):
        yield


def filter_finite_embeddings(embeddings: DataFrame) -> DataFrame:
    """Keep rows whose ``embedding`` is non-null and has no null, NaN or infinite component. Empty arrays are kept."""
    # array_contains returns null if the array is null, or if the value is absent and the array contains a null.
    is_integral = isinstance(
        embeddings.select("embedding").schema[0].dataType.elementType, IntegralType
    )
    non_finite_checks = (
        F.array_contains("embedding", value)
        for value in ([nan] if is_integral else [nan, inf, -inf])
    )
    return embeddings.filter(~reduce(or_, non_finite_checks))


def quantize(vector: Column | str, scale: int, offset: int = 0) -> Column:
    """Quantize each component x to the integer ``floor(scale * x) + offset``."""
    return F.transform(
        vector, lambda value: F.floor(value.cast("double") * scale) + offset
    )


def vector_totals(rows: DataFrame, vector_col: str) -> tuple[int, list]:
    """Return the row count and the per-dimension sums, which are exact for integers."""
    vector_with_count = F.concat(F.array(F.lit(1)), vector_col)
    sums = (
        rows.select(F.posexplode(vector_with_count)).groupBy("pos").sum("col").collect()
    )
    count, *totals = [total for _, total in sorted(sums)] or [0]
    return int(count), totals


def as_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width`` (by default, the longest vector's length)."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    max_length = int(lengths.max(initial=0))
    width = max_length if width is None else width
    if max_length > width:
        raise ValueError(
            f"a vector has {max_length} components, but only {width} are expected"
        )
    if len(values) == len(lengths) * width:
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def as_single_row_array(values: pa.Array | np.ndarray) -> pa.Array:
    """Wrap all values in a single-row Arrow list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)
