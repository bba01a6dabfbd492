"""Shared helpers for corpus operators: document keys, tokenization, materialization and result joins."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anteroom.scale.lineage import materialize_to_disk, new_scratch_path, scratch_scope
from anteroom.scale.ordered import top_n_per_group
from anteroom.scale.sieve import BloomFilter
from anteroom.scale.skew import broadcast_or_salted_join
from anteroom.session import settings

KEY = ["id_hash", "text_hash"]

_SPARK_CONF = {
    # With long texts, a default-sized batch would use a large share of a Python worker's memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Every step materializes its output, after which its shuffle files only waste disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def document_key(*extra_columns: str) -> list[Column]:
    """Build the non-null ``KEY`` columns, which distinguish documents even when IDs are null or duplicated."""
    return [
        F.xxhash64("doc_id", *extra_columns).alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def words(text: Column | str, pattern: str = r"\S+") -> Column:
    """Tokenize text into words, splitting on ASCII whitespace by default. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def word_hashes(text: Column | str, pattern: str = r"\S+") -> Column:
    """Return a 64-bit hash for each word in the text."""
    return F.transform(words(text, pattern), lambda word: F.xxhash64(word))


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a pseudorandom number in the open interval (0, 1) that is stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2.0**52


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is used inside a higher-order function."""
    return F.transform(F.array(value), func)[0]


@contextmanager
def corpus_work(spark: SparkSession) -> Iterator[None]:
    """Apply Spark settings tuned for long texts, and release the block's scratch tables on exit."""
    with settings(spark, _SPARK_CONF), scratch_scope(spark):
        yield


def stored_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to run eagerly, materialize its result in the shared folder and release intermediates."""

    @wraps(operator)
    def wrapper(docs: DataFrame, *args, **kwargs) -> DataFrame:
        result_path = new_scratch_path(docs.sparkSession)
        with corpus_work(docs.sparkSession):
            return materialize_to_disk(operator(docs, *args, **kwargs), result_path)

    return wrapper


def join_document_results(
    docs: DataFrame, results: DataFrame, extra_key_columns: Sequence[str] = ()
) -> DataFrame:
    """Left join per-document results to ``docs``, packing each original row into the struct column ``row``.

    ``results`` must have at most one row per ``KEY``. A Bloom filter lets documents without results bypass
    the join, so their text is not shuffled.
    """
    keyed_docs = docs.select(
        *document_key(*extra_key_columns), F.struct("*").alias("row")
    )
    candidates, unmatched = BloomFilter(results, KEY).split(keyed_docs)
    return candidates.join(results, KEY, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct. Each result replaces the column of the same name, or is appended if there is none."""
    original_columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            original_columns
            | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )


def refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if that column exists."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def sample_per_label(examples: DataFrame, column: str, size: int) -> DataFrame:
    """Deterministically sample up to ``size`` distinct values of ``column`` for each non-null ``label``."""
    with_random = examples.filter("label IS NOT NULL").select(
        "label", column, deterministic_uniform(column).alias("draw")
    )
    # Prefilter to about twice the sample size so that only those values are shuffled.
    cutoffs = with_random.groupBy("label").agg(
        ((2 * size + 50) / F.approx_count_distinct("draw")).alias("cutoff")
    )
    candidates = (
        broadcast_or_salted_join(with_random, cutoffs, ["label"], "inner", ["draw"])
        .filter("draw <= cutoff")
        .drop("cutoff")
    )
    return materialize_to_disk(
        top_n_per_group(candidates.distinct(), ["label"], ["draw"], size).drop("_rank")
    )
