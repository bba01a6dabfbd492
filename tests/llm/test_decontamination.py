from collections import Counter

from pyspark.sql import functions as F

from anteroom.llm.corpus import KEY
from anteroom.llm.decontamination import contamination, drop_contaminated
from anteroom.llm.inverted_index import PositionalIndex, hash_terms
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    assert_preserves_input_columns,
    documents,
    generate_text,
)
from tests.support import to_multiset, rows_in, table


def test_persisted_index_matches_brute_force_for_exact_and_near_matches(
    spark, tmp_path, tiny_limits
):
    texts = {
        doc_id: generate_text(doc_id, 80, vocabulary=9).split() for doc_id in range(12)
    }
    phrases = {
        n: generate_text(f"phrase {n}", 1 + n % 5, vocabulary=10).split()
        for n in range(25)
    }
    term_counts = Counter(word for text in texts.values() for word in text)
    slop = 1
    expected = []
    for phrase_id, phrase in phrases.items():
        anchor = min(range(len(phrase)), key=lambda offset: term_counts[phrase[offset]])
        for doc_id, text in texts.items():
            for start in (
                pos - anchor for pos, word in enumerate(text) if word == phrase[anchor]
            ):
                positions = enumerate(phrase, start)
                if all(
                    word in text[max(pos - slop, 0) : max(pos + slop + 1, 0)]
                    for pos, word in positions
                ):
                    expected.append(
                        (
                            doc_id,
                            phrase_id,
                            start,
                            text[start : start + len(phrase)] == phrase,
                        )
                    )

    PositionalIndex.build(
        documents(spark, [(n, " ".join(text)) for n, text in texts.items()]),
        str(tmp_path / "index"),
    )
    index = PositionalIndex(spark, str(tmp_path / "index"))
    phrases_df = table(
        spark,
        "phrase int, text string",
        [(n, " ".join(phrase)) for n, phrase in phrases.items()],
    )
    matches_df = index.search(
        phrases_df.withColumn("terms", hash_terms("text")), slop
    ).join(index.documents(), KEY)
    assert rows_in(matches_df, "doc_id", "phrase", "start", "exact") == to_multiset(
        expected
    )
    assert {exact for *_, exact in expected} == {True, False}


def test_contamination_uses_inclusive_threshold_and_handles_edge_cases(spark):
    item = generate_text("item", 13)
    benchmark = table(
        spark,
        BENCHMARK_SCHEMA,
        [(9, item), (10, item.upper()), (9, item), (None, "lone"), (3, None)],
    )
    rows = [
        (1, f"{item} {generate_text(1, 247)}"),
        (2, f"{item} {generate_text(2, 248)}"),
        (3, item.replace(" ", " inserted ", 1)),
        (4, f"{generate_text(4, 60_000)} {item}"),
        (5, None),
        (5, ""),
        *[(None, "Lone!")] * 2,
    ]
    report_df = contamination(
        documents(spark, rows), benchmark.withColumn("terms", F.lit(1))
    )
    assert rows_in(
        report_df,
        "doc_id",
        "n_words",
        "n_hit",
        "items",
        "n_near_matches",
        "contaminated",
    ) == to_multiset(
        [
            (1, 260, 13, ["10", "9"], 0, True),
            (2, 261, 13, ["10", "9"], 0, False),
            (3, 14, 0, [], 1, False),
            (4, 60_013, 13, ["10", "9"], 0, False),
            *[(5, 0, 0, [], 0, False)] * 2,
            *[(None, 1, 1, [], 0, True)] * 2,
        ]
    )


def test_drops_only_contaminated_rows_and_handles_empty_input(spark):
    docs = documents(
        spark, [(1, "test item"), (1, "clean"), (1, "clean"), (None, None)]
    )
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, "Test item?")])
    clean_df = drop_contaminated(docs, benchmark)
    assert rows_in(clean_df, "doc_id", "text") == to_multiset(
        [(1, "clean"), (1, "clean"), (None, None)]
    )
    assert_preserves_input_columns(clean_df, docs)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert contamination(docs.limit(0), benchmark).isEmpty()
