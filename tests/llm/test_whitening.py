from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import functions as F

from anteroom.llm.whitening import (
    apply_whitening,
    identity_error,
    whiten,
    whitening_report,
)
from tests.support import to_multiset, rows_in, table

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def numbered(spark, vectors: np.ndarray):
    return table(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist())))


def collect_whitened_matrix(df) -> np.ndarray:
    return np.array([row.whitened for row in df.orderBy("vec_id").collect()])


def assert_matches_svd_whitening(actual: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Assert that `actual` matches SVD whitening up to each component's sign, and return the component variances."""
    left_vectors, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    expected = left_vectors[:, : actual.shape[1]] * np.sqrt(len(vectors))
    assert actual == pytest.approx(
        expected * np.sign((actual * expected).sum(axis=0)), abs=1e-6
    )
    return singular_values**2 / len(vectors)


def test_whitens_vectors_with_large_mean_across_multiple_partitions(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 7)) @ rng.normal(size=(7, 7)) + 1e7
    vectors[::3] = vectors[0]
    nonempty_partition_counts = []
    original_multiply = BlockMatrix.multiply

    def multiply_spy(left, right):
        product = original_multiply(left, right)
        nonempty_partition_counts.append(sum(product.blocks.glom().map(bool).collect()))
        return product

    monkeypatch.setattr(BlockMatrix, "multiply", multiply_spy)
    whitened_df, model = whiten(numbered(spark, vectors).repartition(16), block_rows=11)
    assert model.variances == pytest.approx(
        assert_matches_svd_whitening(collect_whitened_matrix(whitened_df), vectors)
    )
    assert (
        model.explained.sum() == pytest.approx(1)
        and identity_error(whitened_df, 7) < 1e-9
    )
    assert len(nonempty_partition_counts) == 2 and (
        min(nonempty_partition_counts) > 1 or spark.sparkContext.defaultParallelism < 4
    )


def test_fitted_model_transforms_unseen_vectors(spark):
    train_vectors, test_vectors = np.random.default_rng(1).normal(size=(2, 40, 5))
    _, model = whiten(numbered(spark, train_vectors), components=2)
    whitened_df = apply_whitening(numbered(spark, test_vectors), model)
    assert collect_whitened_matrix(whitened_df) == pytest.approx(
        (test_vectors - model.mean) @ model.matrix
    )
    assert (
        model.matrix.shape == (5, 2)
        and apply_whitening(table(spark, EMBEDDINGS_SCHEMA, []), model).isEmpty()
    )


def test_drops_invalid_vectors_pads_short_vectors_and_preserves_other_columns(spark):
    valid_rows = [
        (None, [1.0, 0.0]),
        (1, [-1.0]),
        (2, [0.0, 1.0]),
        (2, [0.0, -1.0]),
        (3, []),
        (3, []),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [nan, 1.0]),
        (7, [inf, 1.0]),
        (8, [1.0, 2.0, -inf]),
    ]
    extra_columns = ["whitened", "row", "rows", "block", "matrix", "vector", "a.b"]
    whitened_df, model = whiten(
        table(spark, EMBEDDINGS_SCHEMA, valid_rows + invalid_rows).withColumns(
            dict.fromkeys(extra_columns, F.lit("x"))
        )
    )
    assert whitened_df.columns == ["vec_id", *extra_columns[1:], "whitened"]
    assert rows_in(whitened_df, "vec_id", "matrix") == to_multiset(
        (vec_id, "x") for vec_id, _ in valid_rows
    )
    assert (
        model.variances == pytest.approx([1 / 3, 1 / 3])
        and identity_error(whitened_df, 2) < 1e-12
    )


@pytest.mark.parametrize(
    ("vectors", "rank"),
    [
        ([], 0),
        ([[]], 0),
        ([[0.1, 0.7]] * 3, 0),
        ([[0.1 * n, 0.3 * n, 5.0] for n in range(9)], 1),
    ],
    ids=["no rows", "no dimensions", "one point", "one line"],
)
def test_drops_zero_variance_components(spark, vectors, rank):
    whitened_df, model = whiten(
        table(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors))), components=8
    )
    assert whitened_df.dtypes == [("vec_id", "bigint"), ("whitened", "array<double>")]
    assert [len(row.whitened) for row in whitened_df.collect()] == [rank] * len(vectors)
    assert len(model.explained) == rank and identity_error(whitened_df, rank) < 1e-12


def test_report_matches_numpy_and_exact_integer_arithmetic(spark, data_dir):
    embeddings_table = pq.read_table(
        data_dir / "sf0.01" / "embeddings.parquet"
    ).sort_by("vec_id")
    quantized = (
        np.floor(1024 * np.array(embeddings_table["embedding"].to_pylist())).astype(
            np.int64
        )
        + 100_000
    )
    embeddings_df = table(
        spark,
        "vec_id bigint, embedding array<bigint>",
        [*enumerate(quantized.tolist()), (-1, None), (-2, [None])],
    )
    report = whitening_report(embeddings_df, 8).orderBy("vec_id", "component").toArrow()
    result = {
        name: report[name].to_numpy().reshape(len(quantized), 8)
        for name in report.column_names
    }
    variances = assert_matches_svd_whitening(result["whitened"], quantized)
    assert (result["component"] == np.arange(1, 9)).all() and (
        result["n"] == len(quantized)
    ).all()
    assert (
        result["deviation"].T
        == ((len(quantized) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert result["explained"][-1] == pytest.approx(variances[:8] / variances.sum())
    assert result["identity_error"].max() < 1e-9


def test_deviations_exceeding_int64_remain_exact(spark):
    vectors = [[-(10**15), 7], [1, -3], [10**15 + 1, 12]]
    column_sums = [sum(column) for column in zip(*vectors)]
    expected = [
        sum((3 * x - total) ** 2 for x, total in zip(vector, column_sums))
        for vector in vectors
    ]
    report = whitening_report(
        table(spark, "vec_id bigint, embedding array<bigint>", [*enumerate(vectors)]), 1
    )
    assert rows_in(report, "vec_id", "deviation", "wide_deviation") == to_multiset(
        [(0, None, expected[0]), (1, expected[1], expected[1]), (2, None, expected[2])]
    )
