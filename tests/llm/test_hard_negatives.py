from math import floor, inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from anteroom.llm.hard_negatives import mine_hard_negatives
from anteroom.llm.vertical_scan import ColumnBlock
from tests.support import to_multiset, rows_in, table

EMBEDDINGS_SCHEMA = "vec_id bigint, label string, embedding array<double>"
OUTPUT_COLUMNS = [
    "anchor_id",
    "positive_id",
    "rank",
    "negative_id",
    "positive_score",
    "negative_score",
]


def brute_force_hard_negatives(rows: list[tuple], anchor_ids: set[int]) -> list[tuple]:
    quantized = [
        (vec_id, label, [floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
    ]
    triplets = []
    for anchor_id, anchor_label, query in (
        row for row in quantized if row[0] in anchor_ids
    ):
        scored = [
            (sum(a * b for a, b in zip(query, vector)), n, label)
            for n, label, vector in quantized
            if n != anchor_id
        ]
        ranked = sorted(scored, key=lambda row: (-row[0], row[1]))
        for pos_score, pos_id, _ in [row for row in ranked if row[2] == anchor_label][
            :5
        ]:
            negatives = [
                row
                for row in ranked
                if row[2] != anchor_label
                and 30 * pos_score <= 100 * row[0] <= 90 * pos_score
            ]
            triplets += [
                (anchor_id, pos_id, rank, n, pos_score, score)
                for rank, (score, n, _) in enumerate(negatives[:10], 1)
            ]
    return triplets


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(st.data(), st.integers(0, 9), st.integers(1, 40), st.integers(1, 4))
def test_vertical_scan_matches_brute_force(data, n_dims, n_rows, k):
    columns = data.draw(arrays(np.int64, (n_dims, n_rows), elements=st.integers(-4, 4)))
    query = data.draw(arrays(np.int64, n_dims, elements=st.integers(-30, 30)))
    eligible = data.draw(arrays(bool, n_rows))
    lower_bounds, upper_bounds = data.draw(
        arrays(np.int64, (2, 3), elements=st.integers(-200, 200))
    )
    scores = query @ columns
    ranked = sorted(np.flatnonzero(eligible), key=lambda row: -scores[row])
    expected = [
        (window, row, scores[row])
        for window in range(3)
        for row in [
            row
            for row in ranked
            if lower_bounds[window] <= scores[row] <= upper_bounds[window]
        ][:k]
    ]
    assert (
        list(
            zip(
                *ColumnBlock(columns).best_in_windows(
                    query, eligible, lower_bounds, upper_bounds, k
                )
            )
        )
        == expected
    )


def test_vertical_scan_prunes_most_cells_when_few_query_components_dominate():
    rng = np.random.default_rng(0)
    columns = rng.integers(-100, 100, (64, 5000))
    query = rng.permutation(1 + 4000 // 2 ** np.arange(64).clip(0, 20))
    block = ColumnBlock(columns)
    _, rows, _ = block.best_in_windows(
        query, np.ones(5000, bool), np.array([0]), np.array([300_000]), 10
    )
    scores = query @ columns
    assert (
        sorted(scores[rows]) == sorted(scores[scores <= 300_000])[-10:]
        and block.cells_read < columns.size / 4
    )


@pytest.mark.parametrize("block_rows", [10_000, 37])
def test_triplets_match_brute_force_with_skewed_labels_and_vectors(spark, block_rows):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0.05, 0.2, (400, 12))
    vectors[::3] = vectors[0]
    rows = [
        (n - 20, str(rng.choice([*"aaabcd"])), vector.tolist())
        for n, vector in enumerate(vectors)
    ]
    triplets_df = mine_hard_negatives(
        table(spark, EMBEDDINGS_SCHEMA, rows),
        F.expr("vec_id % 5 = 0"),
        block_rows=block_rows,
    )
    assert triplets_df.columns == OUTPUT_COLUMNS
    assert (
        rows_in(triplets_df)
        == to_multiset(brute_force_hard_negatives(rows, set(range(-20, 400, 5))))
        != to_multiset([])
    )


def test_score_window_bounds_are_inclusive(spark):
    rows = [
        (0, "a", [1.0]),
        (1, "a", [100.0]),
        *((n, "b", [float(n)]) for n in (29, 30, 90, 91)),
    ]
    triplets_df = mine_hard_negatives(
        table(spark, EMBEDDINGS_SCHEMA, rows), F.expr("vec_id = 0"), scale=1
    )
    assert rows_in(triplets_df) == to_multiset(
        [(0, 1, 1, 90, 100, 90), (0, 1, 2, 30, 100, 30)]
    )


def test_ignores_invalid_rows_and_deduplicates_input(spark):
    valid_rows = [
        (0, "a", [1.0, 0.5]),
        (1, "a", [1.0, 1.0, 7.0]),
        (2, "a", [-1.0, -1.0]),
        (3, "a", []),
        (4, "b", [1.0]),
        (5, "b", [0.0, 0.0]),
        (6, "b", [-0.5, -0.5]),
        (7, "alone", [0.5, 0.5]),
    ]
    invalid_vectors = [None, [0.7, None], [0.7, nan], [0.7, inf], [0.7, -inf]]
    invalid_rows = [
        (None, "b", [0.7]),
        (8, None, [0.7]),
        *((9 + n, "b", vector) for n, vector in enumerate(invalid_vectors)),
    ]
    embeddings = table(spark, EMBEDDINGS_SCHEMA, valid_rows * 2 + invalid_rows)
    name_collision_df = embeddings.withColumns(
        dict.fromkeys(
            ["row", "vector", "block", "score", "rank", "is_anchor"], F.lit("x")
        )
    )
    triplets_df = mine_hard_negatives(
        name_collision_df, F.expr("nullif(vec_id, 1) >= 0")
    )
    assert (
        rows_in(triplets_df)
        == to_multiset(brute_force_hard_negatives(valid_rows, set(range(8)) - {1}))
        != to_multiset([])
    )


def test_returns_no_triplets_without_rows_or_anchors(spark):
    for rows in ([], [(1, "a", [1.0])]):
        triplets_df = mine_hard_negatives(
            table(spark, EMBEDDINGS_SCHEMA, rows), F.lit(False)
        )
        assert triplets_df.columns == OUTPUT_COLUMNS and triplets_df.isEmpty()


def test_raises_when_scores_would_lose_precision(spark):
    with pytest.raises(PythonException, match="smaller scale"):
        mine_hard_negatives(
            table(spark, EMBEDDINGS_SCHEMA, [(1, "a", [1e30])]), F.lit(True)
        )
