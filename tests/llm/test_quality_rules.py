import re
from collections import defaultdict
from random import Random

import pytest

from anteroom.llm.quality_rules import apply_quality_rules, quality_report
from tests.llm.support import (
    assert_preserves_input_columns,
    documents,
    generate_text_from_alphabet,
)
from tests.support import to_multiset, rows_in


def body(seed, length: int = 60) -> str:
    return generate_text_from_alphabet(seed, "abcdefghijklmnopqrstuvwxyz", length)


def test_removes_boilerplate_per_host_and_drops_documents_with_insufficient_content(
    spark,
):
    menu = body("menu", 70)
    with_footer = [
        (
            n,
            f"{body(n)}\n\n  {'Posted' if n % 2 else 'POSTED'} on  {n} May",
            "en",
            "blog",
        )
        for n in range(5)
    ]
    other_host_rows = [
        (10 + n, f"{body(10 + n)}\nPosted on 1 May", "en", "shop") for n in range(4)
    ]
    duplicates = [(20 + n, body("copied"), "en", "blog") for n in range(9)]
    mostly_menu = [
        (30 + n, f"{menu}\n{body(30 + n, 68 + n)}", "en", None) for n in range(5)
    ]
    too_short_after_cleaning = [(40, f"{body(40, 49)}\nPosted on 9 May", "en", "blog")]
    docs = documents(
        spark,
        with_footer
        + other_host_rows
        + duplicates
        + mostly_menu
        + too_short_after_cleaning,
    )
    filtered_df = apply_quality_rules(docs, max_line_documents=4)
    expected = [(n, f"{body(n)}\n") for n in range(5)] + [
        (30 + n, body(30 + n, 68 + n)) for n in range(2, 5)
    ]
    expected += [row[:2] for row in other_host_rows + duplicates]
    assert rows_in(filtered_df, "doc_id", "text", "n_chars") == to_multiset(
        (*row, len(row[1])) for row in expected
    )
    assert_preserves_input_columns(filtered_df, docs)
    lenient_report = quality_report(docs, max_line_documents=4, max_line_share=0.9)
    assert lenient_report.filter("doc_id < 30 AND n_removed_words > 0").isEmpty()


@pytest.mark.parametrize("n_others", [0, 5000])
def test_line_frequency_threshold_is_independent_of_host_size(spark, n_others):
    menu = body("menu", 70)
    mostly_menu = [(n, f"{menu}\n{body(n, 30)}") for n in range(21)]
    with_footer = [(n, f"{body(n)}\nShare this post") for n in range(100, 121)]
    at_threshold = [(n, f"{body(n)}\nThanks for reading") for n in range(200, 220)]
    other_rows = [(n, body(n)) for n in range(1000, 1000 + n_others)]
    report = quality_report(
        documents(spark, mostly_menu + with_footer + at_threshold + other_rows)
    )
    assert rows_in(
        report.filter("NOT kept OR n_removed_words > 0"),
        "doc_id",
        "n_removed_words",
        "kept",
    ) == to_multiset(
        [(n, 70, False) for n, _ in mostly_menu]
        + [(n, 3, True) for n, _ in with_footer]
    )


@pytest.mark.parametrize("n_others", [30, 5000])
def test_keeps_first_near_duplicate_with_only_host_boilerplate_removed(spark, n_others):
    article = "\n".join(body(f"paragraph {n}") for n in range(3))
    near_duplicates = [(n or None, f"{article} {body(n, 2)}") for n in range(40)]
    other_rows = [(n, body(n)) for n in range(100, 100 + n_others)]
    docs = documents(
        spark,
        [(n, f"{text}\nShare this post") for n, text in near_duplicates + other_rows],
    )
    assert rows_in(apply_quality_rules(docs), "doc_id", "text") == to_multiset(
        [near_duplicates[1], *other_rows]
    )


def test_exemption_applies_only_to_true_near_duplicates(spark):
    menu_pages = [(n, f"{body('menu', 70)}\n{body(n, 10)}") for n in range(200)]
    near_duplicates = [
        (n, f"{body('article', 70)}\n{body(n, 8)}") for n in range(200, 230)
    ]
    report = quality_report(documents(spark, menu_pages + near_duplicates))
    assert rows_in(
        report.filter("kept OR spared"), "doc_id", "kept", "spared"
    ) == to_multiset([(200, True, True)])


def test_removed_lines_and_kept_flags_match_reference_implementation(spark):
    """Each distinct text has at least 30 words of unique content, so there are no near-duplicates."""
    rng, boilerplate_lines, rows = (
        Random(2),
        [f"{body(f'stock {n}', 3 + n)} page" for n in range(40)],
        [],
    )
    for n in range(300):
        shared_lines = rng.choices(boilerplate_lines, range(1, 41), k=rng.randrange(3))
        lines = [
            rng.choice([line, line.upper(), f"\t{line}  "]) + f" {rng.randrange(99)}"
            for line in shared_lines
        ]
        lines += [body(n, rng.randint(30, 80)), *[" "] * rng.randrange(2)]
        rows.append(
            (
                n,
                "\n".join(rng.sample(lines, len(lines))),
                "en",
                rng.choice(["blog", "shop", None]),
            )
        )
    rows += [(1000 + n, *rows[n % 3][1:]) for n in range(30)]

    def normalize_line(line: str) -> tuple:
        return tuple(re.sub("[0-9]+", "0", line.lower()).split())

    texts_by_host_line = defaultdict(set)
    expected = []
    for _, text, _, host in rows:
        for line in filter(None, map(normalize_line, text.split("\n"))):
            texts_by_host_line[host, line].add(text)
    for doc_id, text, _, host in rows:
        lines, n_words = [*map(normalize_line, text.split("\n"))], len(text.split())
        removed_lines = [
            index
            for index, line in enumerate(lines)
            if len(texts_by_host_line[host, line]) > 3
        ]
        n_removed = sum(len(lines[index]) for index in removed_lines)
        expected.append(
            (
                doc_id,
                removed_lines,
                n_removed,
                2 * n_removed <= n_words and n_words - n_removed >= 50,
            )
        )
    report = quality_report(documents(spark, rows), max_line_documents=3)
    assert rows_in(
        report, "doc_id", "removed_lines", "n_removed_words", "kept"
    ) == to_multiset(expected)
    assert len({(n_removed > 0, is_kept) for *_, n_removed, is_kept in expected}) == 4


def test_quality_metrics_for_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        *[(2, "a b c d\nx#\n \n \nx#\na b c")] * 2,
        (2, "🙂 é"),
    ]
    rows.append((3, "to be or not " * 25_000))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    assert rows_in(quality_report(documents(spark, rows)), *columns) == to_multiset(
        [
            (None, 0, 0, 0, 0, 0, True, False),
            (1, 0, 0, 0, 0, 0, True, False),
            *[(2, 9, 11, 2, 1, 6, True, False)] * 2,
            (2, 2, 2, 0, 0, 0, True, False),
            (3, 100_000, 225_000, 0, 0, 100_000, True, False),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()
