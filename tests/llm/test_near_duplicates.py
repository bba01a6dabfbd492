from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from anteroom.llm import near_duplicates
from anteroom.llm.arrays import hash_pairs
from anteroom.llm.darts import dart_signature
from anteroom.llm.near_duplicates import drop_near_duplicates, duplicate_classes
from tests.llm.support import assert_preserves_input_columns, documents, generate_text
from tests.support import to_multiset, rows_in


@pytest.mark.parametrize(
    "elements, scale", [(1, 1.0), (5, 0.01), (40, 30.0), (100_000, 1.0)]
)
def test_signature_collision_rate_approximates_weighted_jaccard(elements, scale):
    hashes = hash_pairs(np.arange(elements), 1)
    weights = scale * np.random.default_rng(0).exponential(size=(2, elements))
    signature_a, signature_b = (
        dart_signature(hashes, row_weights, 4096) for row_weights in weights
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    assert np.array_equal(
        dart_signature(hashes[::-1], weights[0, ::-1], 4096), signature_a
    )


def brute_force_clusters(texts: list[str]) -> list[tuple[int, int]]:
    shingles = [
        Counter(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            5 * (shingles[a] & shingles[b]).total()
            >= 4 * (shingles[a] | shingles[b]).total()
        ):
            labels = [
                min(labels[a], labels[b]) if label in (labels[a], labels[b]) else label
                for label in labels
            ]
    return list(enumerate(labels))


def test_duplicate_clusters_match_brute_force(spark, either_path):
    """Generate texts by editing earlier ones so that similarities fall on both sides of the threshold."""
    rng = Random(3)
    texts = [generate_text(n, 90) for n in range(4)] + [
        "la " * 24,
        "la " * 29,
        "la " * 36,
    ]
    while len(texts) < 220:
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = generate_text(
                rng.random(), rng.randint(1, 2)
            )
        texts.append(" ".join(words))
    clusters_df = duplicate_classes(documents(spark, [*enumerate(texts)]))
    assert rows_in(clusters_df, "doc_id", "class_id") == to_multiset(
        brute_force_clusters(texts)
    )


def test_avoids_all_pairs_comparison_for_near_duplicates_and_shared_templates(
    spark, monkeypatch
):
    original = generate_text("original", 100)
    template = generate_text("template", 100)
    pair_counts = []
    original_verified = near_duplicates._verified
    texts = [f"{original} {generate_text(n, 3)}" for n in range(400)] + [
        f"{template} {generate_text(n, 16)}" for n in range(400)
    ]

    def count_and_verify_pairs(pairs, **options):
        pair_counts.append(pairs.distinct().count())
        return original_verified(pairs, **options)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify_pairs)
    clusters_df = duplicate_classes(documents(spark, [*enumerate(texts)]))
    assert rows_in(clusters_df, "class_size") == to_multiset([(400,), (1,)] * 400)
    assert pair_counts[0] < 5 * len(texts) and pair_counts[1] == 0


def test_keeps_one_row_per_cluster_and_handles_edge_cases(spark):
    long_text = generate_text("long", 60_000)
    expected_rows = [
        (3, None),
        (7, "Two words"),
        (None, "alone here"),
        (9, long_text),
        (9, "same id"),
    ]
    duplicate_rows = [
        (4, ""),
        (None, " "),
        (7, "Two words"),
        (8, "two\nWORDS"),
        (None, "two words"),
        (10, f"{long_text} more"),
    ]
    docs = documents(spark, duplicate_rows + expected_rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert rows_in(deduplicated_df, "doc_id", "text") == to_multiset(expected_rows)
    assert_preserves_input_columns(deduplicated_df, docs)


def test_handles_empty_input_and_rejects_too_few_bands(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="more bands"):
        duplicate_classes(documents(spark, []), bands=4)
