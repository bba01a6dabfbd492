"""NumPy helpers for hashing a document's words or characters within Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

INT64_LIST = pa.list_(pa.int64())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BLOCK_BUCKETS = 256
_PACKED_COUNTS_SCHEMA = pa.schema({"block": pa.int64(), "counts": pa.binary()})


def hash_pairs(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine the hashes in ``left`` element-wise with ``right`` into well-mixed 64-bit hashes."""
    mixed = left.view(np.uint64) * GOLDEN_GAMMA + np.asarray(right, np.int64).view(
        np.uint64
    )
    mixed = (mixed ^ (mixed >> 30)) * _MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * _MULTIPLIERS[1]
    return (mixed ^ (mixed >> 31)).view(np.int64)


def reduce_windows(
    values: np.ndarray, width: int, combine: Callable = hash_pairs
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, by default to its hash, in about log2(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes to one entry per item, returning each item's group index and zero-based offset in the group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def make_row_udf(func: Callable, return_type: pa.DataType) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each row, passing arrays as zero-copy NumPy views."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*row) for row in zip(*map(_iter_values, columns), strict=True)],
            return_type,
        )

    return F.arrow_udf(process_batch, from_arrow_type(return_type))


def bucket_totals(
    df: DataFrame, bucket_fn: Callable[..., np.ndarray], n_buckets: int
) -> np.ndarray:
    """Count how often ``bucket_fn`` returns each bucket index across all rows of a single-column DataFrame.

    Partial counts are shuffled in packed blocks and summed incrementally, so each task holds, and the driver
    collects, at most ``n_buckets`` counts regardless of the number of tasks.
    """
    n_blocks = ceil(n_buckets / _BLOCK_BUCKETS)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_blocks * _BLOCK_BUCKETS, np.int64)
        for batch in batches:
            for value in _iter_values(batch.column(0)):
                np.add.at(counts, bucket_fn(value), 1)
        yield _pack_counts(counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _pack_counts(_sum_packed_counts(batches, n_blocks))

    schema = from_arrow_schema(_PACKED_COUNTS_SCHEMA)
    merged = (
        df.mapInArrow(count_partition, schema)
        .repartition("block")
        .mapInArrow(merge_counts, schema)
    )
    return _sum_packed_counts(merged.toArrow().to_batches(), n_blocks)[:n_buckets]


def _pack_counts(counts: np.ndarray) -> pa.RecordBatch:
    """Pack each block into the narrowest unsigned integer type that fits its counts, skipping all-zero blocks."""
    blocks = counts.reshape(-1, _BLOCK_BUCKETS)
    block_ids = np.flatnonzero(blocks.any(axis=1))
    packed = [
        block.astype(f"<u{np.min_scalar_type(block.max()).itemsize}").tobytes()
        for block in blocks[block_ids]
    ]
    return pa.record_batch([block_ids, packed], schema=_PACKED_COUNTS_SCHEMA)


def _sum_packed_counts(batches: Iterable[pa.RecordBatch], n_blocks: int) -> np.ndarray:
    totals = np.zeros((n_blocks, _BLOCK_BUCKETS), np.int64)
    for batch in batches:
        for block_id, counts in zip(*map(_iter_values, batch.columns), strict=True):
            totals[block_id] += np.frombuffer(
                counts, f"<u{len(counts) // _BLOCK_BUCKETS}"
            ).astype(np.int64)
    return totals.ravel()


def _iter_values(column: pa.Array) -> Iterable:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    elements = column.values.to_numpy()
    return (elements[start:end] for start, end in pairwise(column.offsets.to_pylist()))
