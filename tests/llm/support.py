"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """row id_hash text_hash _word _bits words position term start end name node bucket address depth host
    line kept spans copies rate label score found value kind owner count contaminated is_representative a.b""".split()


def generate_text(seed: int | str, num_words: int, vocabulary: int = 10**6) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def generate_text_from_alphabet(
    seed: int | str, alphabet: str, num_words: int = 60
) -> str:
    """Generate text in a synthetic language that uses only the characters in ``alphabet``."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build documents from ``(doc_id, text[, lang[, source]])`` tuples, adding columns with conflicting names."""
    records = [
        dict(zip(("doc_id", "text", "lang", "source"), row), n_chars=len(row[1] or ""))
        for row in rows
    ]
    return table(spark, DOCUMENTS_SCHEMA, records).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def assert_preserves_input_columns(
    result: DataFrame, docs: DataFrame, *added_cols: str
) -> None:
    assert (
        result.columns == [*docs.columns, *added_cols]
        and result.dtypes[: len(docs.columns)] == docs.dtypes
    )
    assert {
        row[name] for row in result.collect() for name in CONFLICTING_COLUMN_NAMES
    } <= {"extra"}
