"""Test stop word learning. All documents in this module are synthetic."""

from anteroom.llm.stop_words import learn_stop_words
from tests.llm.support import documents, generate_text_from_alphabet


def generate_sentences(seed: int | str) -> str:
    return " ".join(
        f"На {generate_text_from_alphabet(f'{seed} {n}', 'бвгджклмпрст', 3)} и так."
        for n in range(12)
    )


def test_selects_words_with_highest_document_frequency_per_language(spark):
    rows = [
        (1, "B a, c!", "x"),
        (2, "c b a", "x"),
        (3, "c " + "again " * 50_000, "x"),
        *[(None, "Öl", "y")] * 2,
    ]
    edge_case_rows = [
        (4, None, "x"),
        (5, "", "z"),
        (6, "once", "z"),
        *[(7, "nowhere", None)] * 3,
    ]
    assert learn_stop_words(
        documents(spark, rows + edge_case_rows), per_language=2
    ) == {"a", "c", "öl"}
    assert learn_stop_words(documents(spark, [])) == set()
