from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from anteroom import Site
from anteroom.llm import queries
from anteroom.llm.languages import fit_languages, identify_languages
from tests.llm.support import documents, generate_text_from_alphabet
from tests.support import to_multiset, rows_in

# The second language is written in two scripts.
LANGUAGE_ALPHABETS = [("one", "aeklm"), ("two", "ouprs"), ("two", "оупрс")]


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, generate_text_from_alphabet(n, alphabet, 200), lang)
        for n, (lang, alphabet) in enumerate(LANGUAGE_ALPHABETS * 25)
    ]
    return documents(
        spark,
        [
            *rows,
            *rows[:9],
            (None, "123", "digits"),
            (None, None, "none"),
            (None, "zzz", None),
        ],
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_languages(examples, examples_per_language=40)


def test_identifies_language_of_held_out_documents(spark, data_dir):
    site = Site(spark, data_dir / "sf0.01")
    rows = (
        queries.document_languages(spark, site.folder)
        .join(site.table("documents"), "doc_id")
        .collect()
    )
    assert len(rows) == site.table("documents").count() and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
    assert np.mean([row.rejected for row in rows if row.held_out]) <= 0.05


def test_rejects_unknown_languages_and_handles_edge_cases(spark, model):
    rows = [
        (1, generate_text_from_alphabet("new", "aeklm").upper(), "two"),
        *[(2, generate_text_from_alphabet("new", "оупрс"))] * 2,
        (None, generate_text_from_alphabet("new", "ouprs", 200_000)),
        (3, generate_text_from_alphabet("new", "bcdfghijaa")),
        (4, None),
        (4, ""),
        (4, "12 + 3 🙂"),
    ]
    predictions_df = identify_languages(documents(spark, rows), model)
    assert rows_in(predictions_df, "doc_id", "nearest", "language") == to_multiset(
        [
            (1, "one", "one"),
            *[(2, "two", "two")] * 2,
            (None, "two", "two"),
            (3, "one", "und"),
            *[(4, "und", "und")] * 3,
        ]
    )
    assert set(rows_in(predictions_df.filter("doc_id = 4"), "score")) == {(0.0,)}
    # A single centroid midway between the two scripts would have cosine similarity of at most 0.71 to either.
    assert predictions_df.filter("doc_id IS NULL").first().score > 0.9


def test_model_is_independent_of_row_order(examples, model):
    assert rows_in(
        fit_languages(examples.repartition(5), examples_per_language=40).table
    ) == rows_in(model.table)


def test_handles_empty_input(spark, examples, model):
    assert identify_languages(examples.limit(0), model).isEmpty()
    assert set(
        rows_in(
            identify_languages(examples, fit_languages(examples.limit(0))), "language"
        )
    ) == {("und",)}


def test_scores_match_reference_tf_idf_cosine_similarity(spark):
    train_rows = [
        (n, generate_text_from_alphabet(n, alphabet, 30), alphabet)
        for n, alphabet in enumerate(["abc", "bcd"] * 6)
    ]
    test_rows = [
        (n, generate_text_from_alphabet(n, alphabet, 12))
        for n, alphabet in enumerate(["abc", "bcd", "abcd", "ad"] * 3, 100)
    ]
    ngram_counts = [
        Counter(
            f" {text} "[start : start + size]
            for size in (2, 3)
            for start in range(len(text) + 3 - size)
        )
        for _, text, *_ in train_rows + test_rows
    ]
    tf = np.array(
        [
            [counts[ngram] for ngram in sorted(set().union(*ngram_counts))]
            for counts in ngram_counts
        ]
    )
    idf = 1 + np.log(
        (1 + len(train_rows)) / (1 + (tf[: len(train_rows)] > 0).sum(axis=0))
    )
    vectors = (tf > 0) * (1 + np.log(tf.clip(1))) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centroids = np.array(
        [vectors[lang_idx : len(train_rows) : 2].sum(axis=0) for lang_idx in range(2)]
    )
    similarities = (
        vectors[len(train_rows) :] @ centroids.T / np.linalg.norm(centroids, axis=1)
    )

    model = fit_languages(documents(spark, train_rows), centroids_per_language=1)
    predictions = (
        identify_languages(documents(spark, test_rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.nearest for row in predictions] == [
        model.languages[lang_idx] for lang_idx in similarities.argmax(axis=1)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        similarities.max(axis=1), abs=1e-5
    )


def test_identifies_300_languages_in_multiple_passes_and_breaks_ties_alphabetically(
    spark,
):
    alphabets = {
        f"l{n:03}": "".join(chr(0x4E00 + 3 * (n % 299) + offset) for offset in range(3))
        for n in range(300)
    }
    examples = documents(
        spark,
        [
            (n, generate_text_from_alphabet(0, alphabets[lang]), lang)
            for n, lang in enumerate(alphabets)
        ],
    )
    rows = [
        (n, generate_text_from_alphabet(1, alphabet))
        for n, alphabet in enumerate(alphabets.values())
    ] * 2 + [(None, None)]
    predictions_df = identify_languages(documents(spark, rows), fit_languages(examples))
    assert rows_in(predictions_df, "doc_id", "nearest") == to_multiset(
        [(n, f"l{n % 299:03}") for n in range(300)] * 2 + [(None, "und")]
    )
