from collections import defaultdict
from random import Random

import pytest

from anteroom.llm.repeats import remove_repeats
from tests.llm.support import assert_preserves_input_columns, documents, generate_text
from tests.support import to_multiset, rows_in

ADDED_COLUMNS = ("removed_spans", "n_removed", "longest_repeat")


def get_doc_ids_by_window(
    words_by_doc: dict[int, list[str]], window_size: int
) -> dict[tuple[int, int], set[int]]:
    doc_ids_by_ngram = defaultdict(set)
    doc_ids_by_window = {}
    for doc_id, words in words_by_doc.items():
        for start in range(len(words) - window_size + 1):
            doc_ids_by_window[doc_id, start] = doc_ids_by_ngram[
                tuple(words[start : start + window_size])
            ]
            doc_ids_by_window[doc_id, start].add(doc_id)
    return doc_ids_by_window


@pytest.mark.parametrize(
    "window, either_path",
    [(5, "whole groups"), (12, "split groups")],
    indirect=["either_path"],
)
def test_repeat_removal_matches_sliding_window_reference(spark, window, either_path):
    rng = Random(window)
    source_words = generate_text("source", 150, vocabulary=6).split()
    words_by_doc = {}
    for doc_id in rng.sample(range(-50, 50), 40):
        fragments = (
            source_words[(start := rng.randrange(140)) : start + rng.randrange(30)]
            for _ in range(3)
        )
        combined_words = [
            word for fragment in fragments for word in [*fragment, f"d{doc_id}"]
        ]
        words_by_doc[doc_id] = source_words[:45] if doc_id % 3 == 0 else combined_words
    duplicate_windows = [
        key
        for key, doc_ids in get_doc_ids_by_window(words_by_doc, window).items()
        if min(doc_ids) < key[0]
    ]
    removed_positions = {
        (doc_id, start + offset)
        for doc_id, start in duplicate_windows
        for offset in range(window)
    }
    longest_repeat_by_doc = {
        doc_id: window << level
        for level in range(5)
        for (doc_id, _), doc_ids in get_doc_ids_by_window(
            words_by_doc, window << level
        ).items()
        if len(doc_ids) > 1
    }

    deduplicated_df = remove_repeats(
        documents(
            spark, [(doc_id, " ".join(words)) for doc_id, words in words_by_doc.items()]
        ),
        window,
    )
    assert deduplicated_df.count() == len(words_by_doc)
    for row in deduplicated_df.collect():
        expected_words = [
            word
            for index, word in enumerate(words_by_doc[row.doc_id])
            if (row.doc_id, index) not in removed_positions
        ]
        assert (row.text.split(), row.n_removed) == (
            expected_words,
            len(words_by_doc[row.doc_id]) - len(expected_words),
        )
        assert row.longest_repeat == longest_repeat_by_doc.get(row.doc_id, 0)


def test_preserves_whitespace_and_handles_edge_case_rows(spark):
    passage = generate_text("passage", 50)
    other_passage = generate_text("other", 50)
    long_text = generate_text("long", 100_000)
    truncated = passage.rpartition(" ")[0]
    unchanged = [
        (1, passage),
        (1, passage),
        (None, passage),
        (2, None),
        (3, ""),
        (4, truncated),
        (5, f"{other_passage} {other_passage}"),
    ]
    rows = [
        *unchanged,
        *[(6, f" one\t{passage}\ntwo  three\n")] * 2,
        (7, passage),
        (8, f"{long_text} {passage}"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = remove_repeats(docs)
    assert rows_in(deduplicated_df, "doc_id", "text", "removed_spans") == to_multiset(
        [(*row, []) for row in unchanged]
        + [
            *[(6, " one\ttwo  three\n", [(1, 51)])] * 2,
            (7, "", [(0, 50)]),
            (8, f"{long_text} ", [(100_000, 100_050)]),
        ]
    )
    assert_preserves_input_columns(deduplicated_df, docs, *ADDED_COLUMNS)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
