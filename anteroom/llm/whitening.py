"""Embedding whitening: rotate and scale vectors so that their covariance is the identity matrix.

Centred rows form the blocks of an MLlib ``BlockMatrix`` X. The scatter matrix X^T X is small enough to decompose on
the driver, and the result is X multiplied by the whitening matrix.

MLlib computes each block of a product in one task, so a product with a single block column has little parallelism.
The blocks of X are therefore staggered over several columns, giving a product grid of about one block per partition.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from anteroom.llm.corpus import unpack_rows
from anteroom.llm.vectors import (
    as_matrix,
    as_single_row_array,
    block_work,
    filter_finite_embeddings,
    vector_totals,
)
from anteroom.scale.lineage import materialize_to_disk, new_scratch_path


class WhiteningModel(NamedTuple):
    """A fitted whitening transform: ``mean``, principal ``axes`` as columns, per-axis variances and total variance."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix to apply to centred vectors."""
        return self.axes / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def whiten(
    embeddings: DataFrame,
    components: int | None = None,
    mean: np.ndarray | None = None,
    block_rows: int = 4096,
) -> tuple[DataFrame, WhiteningModel]:
    """Fit a whitening model on all rows. Return the rows, with ``whitened`` replacing ``embedding``, and the model.

    Components are the unit eigenvectors of the population covariance in descending eigenvalue order, optionally limited
    to the first ``components``, each signed so that its largest entry is positive. Zero-variance directions cannot be
    whitened and are dropped, so a single row yields an empty vector. Tied eigenvalues use an arbitrary orthogonal basis
    of their eigenspace. Passing a precomputed ``mean`` saves a pass, and ``block_rows`` does not affect the result.

    Rows with a null vector, or with a null or non-finite element, are dropped. Short and empty vectors are zero-padded.
    Duplicate rows are all counted and returned. Other columns pass through, including nulls, but an existing
    ``whitened`` column is overwritten. Empty input yields no rows and no components.
    """
    if block_rows < 1 or (components is not None and components < 1):
        raise ValueError("components and block_rows must be positive")
    valid_df = filter_finite_embeddings(embeddings)
    if mean is None:
        count, sums = vector_totals(valid_df, "embedding")
        mean = np.array([total / count for total in sums], float)
    scratch_path = new_scratch_path(embeddings.sparkSession)
    with block_work(embeddings.sparkSession):
        blocks = _CentredBlocks(valid_df, mean, block_rows)
        model = _fit_from_covariance(blocks.covariance(), mean, components)
        return materialize_to_disk(blocks.projected(model.matrix), scratch_path), model


def apply_whitening(
    embeddings: DataFrame, model: WhiteningModel, block_rows: int = 4096
) -> DataFrame:
    """Apply a fitted model. Edge cases follow ``whiten``; a vector longer than the fitted dimension is an error."""
    scratch_path = new_scratch_path(embeddings.sparkSession)
    with block_work(embeddings.sparkSession):
        blocks = _CentredBlocks(
            filter_finite_embeddings(embeddings), model.mean, block_rows
        )
        return materialize_to_disk(blocks.projected(model.matrix), scratch_path)


def whitening_report(embeddings: DataFrame, components: int) -> DataFrame:
    """Whiten integer vectors and return validation metrics per ``vec_id`` and 1-based ``component``.

    The metrics are the vector count ``n``; the ``deviation``, which is exactly n squared times the vector's squared
    distance from the mean, or null on 64-bit overflow; the ``whitened`` value; the component's ``explained`` variance
    ratio; and the ``identity_error`` of the whole result. Edge cases follow ``whiten``.

    The deviation overflows 64 bits at a few million rows, so ``wide_deviation`` holds it as a 38-digit decimal.
    """
    valid_df = filter_finite_embeddings(embeddings).select("vec_id", "embedding")
    n, sums = vector_totals(valid_df, "embedding")
    diffs = F.zip_with(
        "embedding",
        F.lit(sums).cast("array<long>"),
        lambda x, total: n * F.nvl(x, F.lit(0)) - total,
    )
    deviations_df = valid_df.withColumn("wide_deviation", _sum_of_squares(diffs))
    whitened_df, model = whiten(
        deviations_df, components, np.array([total / n for total in sums])
    )
    return whitened_df.select("*", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        F.col("wide_deviation").try_cast("long").alias("deviation"),
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(identity_error(whitened_df, len(model.variances))).alias(
            "identity_error"
        ),
        "wide_deviation",
    )


def identity_error(df: DataFrame, components: int) -> float:
    """Return the maximum absolute entry of (covariance - identity) for the leading ``whitened`` components."""
    abs_errors = [
        F.expr(f"abs(covar_pop(whitened[{i}], whitened[{j}]) - {int(i == j)})")
        for i, j in combinations_with_replacement(range(components), 2)
    ]
    return df.agg(F.greatest(F.lit(0.0), *abs_errors)).first()[0] if abs_errors else 0.0


def _sum_of_squares(integers: Column) -> Column:
    """Return the exact sum of squares as a decimal. Decimal arithmetic is slow, so longs are tried first."""

    def try_sum_squares(values: Column, data_type: str) -> Column:
        return F.aggregate(
            values,
            F.lit(0).cast(data_type),
            lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
        )

    decimal_type = "decimal(38, 0)"
    return F.coalesce(
        try_sum_squares(integers, "long").cast(decimal_type),
        try_sum_squares(integers.cast(f"array<{decimal_type}>"), decimal_type),
    )


def _fit_from_covariance(
    covariance: np.ndarray, mean: np.ndarray, components: int | None
) -> WhiteningModel:
    variances, axes = np.linalg.eigh(covariance)
    # Variances below the noise floor are just rounding error from the decomposition or the mean.
    precision = 16 * len(mean) * np.finfo(float).eps
    noise_floor = precision * variances.max(initial=0) + precision**2 * (mean @ mean)
    top_indices = np.flatnonzero(variances > noise_floor)[::-1][:components]
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]]
    return WhiteningModel(
        mean,
        axes[:, top_indices] * signs,
        variances[top_indices],
        float(covariance.trace()),
    )


class _CentredBlocks:
    """Centred vectors stored in indexed blocks alongside their source ``rows``. Packing requires no shuffle."""

    def __init__(self, embeddings: DataFrame, mean: np.ndarray, block_rows: int):
        self._embeddings = embeddings
        self._width = len(mean)
        self._block_rows = block_rows
        packed_df = _pack_blocks(embeddings, mean, block_rows).select(
            F.spark_partition_id().alias("part"),
            F.pmod(F.monotonically_increasing_id(), F.lit(2**33)).alias("ordinal"),
            "rows",
            _dense_matrix_struct(F.size("rows"), self._width, F.col("cells")),
        )
        observation = Observation()
        size_metrics = (
            "max(part) + 1 AS parts",
            "max(ordinal) + 1 AS depth",
            "sum(size(rows)) AS count",
        )
        materialized_df = _materialize_matrices(
            packed_df.observe(observation, *map(F.expr, size_metrics))
        )
        num_partitions, max_blocks, self._count = (
            observation.get[name] or 0 for name in ("parts", "depth", "count")
        )
        self._blocks = materialized_df.withColumn(
            "block", F.expr(f"ordinal * {num_partitions} + part")
        )
        self._height = num_partitions * max_blocks
        self._side = max(1, isqrt(self._blocks.rdd.getNumPartitions()))

    def covariance(self) -> np.ndarray:
        """Return the scatter matrix divided by the row count. Each block of the product is a partial scatter matrix."""
        if not self._count or not self._width:
            return np.zeros((self._width, self._width))
        partials_df = _block_matrix_to_df(
            self._staggered("block")
            .transpose()
            .multiply(self._staggered(f"block DIV {self._side}"))
        )
        scatter = vector_totals(partials_df.select("matrix.values"), "values")[1]
        return np.reshape(scatter, (self._width, self._width)) / self._count

    def projected(self, matrix: np.ndarray) -> DataFrame:
        """Return the source rows with ``whitened`` set to the centred vector multiplied by ``matrix``."""
        if not self._count or not matrix.size:
            passthrough_df = self._embeddings.drop("embedding", "whitened")
            return passthrough_df.withColumn(
                "whitened", F.array().cast("array<double>")
            )
        products_df = _block_matrix_to_df(
            self._staggered("block").multiply(self._diagonal(matrix))
        )
        vectors_sql = f"""transform(sequence(0, matrix.numRows - 1), row ->
            transform(sequence(0, {matrix.shape[1] - 1}), column -> matrix.values[column * matrix.numRows + row]))"""
        joined_df = products_df.selectExpr("block", f"{vectors_sql} AS vectors").join(
            self._blocks.drop("matrix"), "block"
        )
        exploded_df = joined_df.selectExpr(
            "inline(arrays_zip(rows, vectors)) AS (row, vector)"
        )
        return unpack_rows(exploded_df, whitened=F.col("vector"))

    def _staggered(self, column_index_sql: str) -> BlockMatrix:
        indexed_df = self._blocks.selectExpr(
            f"struct(block, ({column_index_sql}) % {self._side})", "matrix"
        )
        return _block_matrix(
            indexed_df, (self._block_rows, self._width), (self._height, self._side)
        )

    def _diagonal(self, matrix: np.ndarray) -> BlockMatrix:
        """Build a block-diagonal matrix with one copy of ``matrix`` per staggered block column."""
        cells_df = self._blocks.sparkSession.createDataFrame(
            pa.table({"cells": as_single_row_array(matrix.ravel("F"))})
        )
        replicated_df = cells_df.withColumn(
            "block", F.expr(f"explode(sequence(0L, {self._side - 1}L))")
        )
        materialized_df = _materialize_matrices(
            replicated_df.select(
                "block",
                _dense_matrix_struct(
                    F.lit(len(matrix)), matrix.shape[1], F.col("cells")
                ),
            )
        )
        indexed_df = materialized_df.selectExpr(
            "struct(block, block AS column)", "matrix"
        )
        return _block_matrix(indexed_df, matrix.shape, (self._side, self._side))


def _pack_blocks(embeddings: DataFrame, mean: np.ndarray, block_rows: int) -> DataFrame:
    """Pack up to ``block_rows`` consecutive ``rows`` per block, with centred vectors as column-major ``cells``."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                chunk = batch.slice(start, block_rows)
                centred = as_matrix(chunk["vector"], len(mean)) - mean
                yield pa.record_batch(
                    {
                        "rows": as_single_row_array(chunk["row"]),
                        "cells": as_single_row_array(centred.ravel("F")),
                    }
                )

    row_struct = F.struct(
        "*", F.lit(None).cast("array<double>").alias("whitened")
    ).dropFields("embedding")
    vector = F.col("embedding").cast("array<double>")
    input_df = embeddings.drop("whitened").select(
        row_struct.alias("row"), vector.alias("vector")
    )
    schema = (
        StructType()
        .add("rows", ArrayType(input_df.schema["row"].dataType))
        .add("cells", ArrayType(DoubleType()))
    )
    return input_df.mapInArrow(pack_batches, schema)


def _dense_matrix_struct(num_rows: Column, num_cols: int, values: Column) -> Column:
    """Build a struct matching MLlib's SQL representation of a dense matrix."""
    fields = F.struct(
        F.lit(1),
        num_rows,
        F.lit(num_cols),
        F.lit(None),
        F.lit(None),
        values,
        F.lit(False),
    )
    return fields.cast(MatrixUDT.sqlType().toNullable()).alias("matrix")


def _materialize_matrices(blocks: DataFrame) -> DataFrame:
    """Materialize ``blocks`` to disk and read the last column back as a ``MatrixUDT`` named ``matrix``."""
    scratch_path = new_scratch_path(blocks.sparkSession)
    schema = StructType(
        materialize_to_disk(blocks, scratch_path).schema.fields[:-1]
    ).add("matrix", MatrixUDT())
    return blocks.sparkSession.read.schema(schema).parquet(scratch_path)


def _block_matrix(
    blocks: DataFrame, block_shape: tuple[int, int], grid_shape: tuple[int, int]
) -> BlockMatrix:
    """Build a matrix from ``((row, column), block)`` rows. The RDD constructor would pickle every cell on each pass."""
    shape = (size * count for size, count in zip(block_shape, grid_shape, strict=True))
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", blocks, *block_shape, *shape), *block_shape
    )


def _block_matrix_to_df(block_matrix: BlockMatrix) -> DataFrame:
    """Return each block as a ``matrix`` struct with its block row index as ``block``, without leaving the JVM."""
    blocks_df = callMLlibFunc(
        "getMatrixBlocks", block_matrix._java_matrix_wrapper._java_model
    )
    return blocks_df.select(
        F.col("_1._1").cast("long").alias("block"), F.unwrap_udt("_2").alias("matrix")
    )
