"""Detect benchmark n-grams in training documents to prevent evaluation data leakage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.llm.corpus import (
    KEY,
    bind,
    stored_result,
    unpack_rows,
    join_document_results,
)
from anteroom.llm.inverted_index import PositionalIndex, hash_terms
from anteroom.scale.lineage import materialize_to_disk, new_scratch_path
from anteroom.scale.skew import broadcast_or_salted_join


@stored_result
def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    slop: int = 2,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Measure each document's n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    Each item is split into n-grams of ``window`` words; a shorter item is used whole. The n-grams are run as phrase
    queries against an inverted index of the documents, which is built unless ``index`` is provided.

    Returns the document key, ``doc_id``, ``n_words``, ``n_hit`` (words covered by an exact match), ``items`` (sorted
    string ids of the items with an exact match), ``n_near_matches`` (inexact matches with words shifted by up to
    ``slop`` positions, e.g. by an insertion) and ``contaminated`` (exact matches cover at least ``min_hit_percent``
    of the words).

    Documents with no words are clean, and items with no words match nothing. Rows sharing an ``item_id`` count as one
    item. Items with a null id contribute to ``n_hit`` but are omitted from ``items``. There is one output row per
    input row, including duplicates and null ids, so empty input gives empty output. Texts are not truncated, and
    other columns are ignored.
    """
    index = index or PositionalIndex.build(docs, new_scratch_path(docs.sparkSession))
    ngrams = materialize_to_disk(_benchmark_ngrams(benchmark, window))
    matches = materialize_to_disk(
        index.search(ngrams.select("phrase", "terms").distinct(), slop)
    )
    exact_matches = matches.filter("exact")

    hit_positions = exact_matches.selectExpr(
        *KEY, "explode(sequence(start, end - 1)) AS position"
    ).distinct()
    matched_items = broadcast_or_salted_join(
        exact_matches, ngrams.select("phrase", "item"), ["phrase"], "inner", KEY
    ).select(*KEY, "item")
    near_matches = matches.filter("NOT exact").select(*KEY, "phrase")
    match_stats = (
        hit_positions.unionByName(matched_items, allowMissingColumns=True)
        .unionByName(near_matches, allowMissingColumns=True)
        .groupBy(KEY)
        .agg(
            F.count("position").alias("n_hit"),
            F.sort_array(F.collect_set("item")).alias("items"),
            F.count("phrase").alias("n_near_matches"),
        )
    )
    return (
        index.documents()
        .join(match_stats, KEY, "left")
        .fillna(0, ["n_hit", "n_near_matches"])
        .withColumn("items", F.coalesce("items", F.array()))
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by ``contamination`` and return the rest unchanged."""
    report = contamination(docs, benchmark, **options)
    contaminated_keys = (
        report.filter("contaminated").select(*KEY, "contaminated").distinct()
    )
    return unpack_rows(
        join_document_results(docs, contaminated_keys).filter("contaminated IS NULL")
    )


def _benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct n-grams of each ``item`` as ``terms``, with their hash as ``phrase``."""

    def build_ngrams(terms):
        starts = F.sequence(F.lit(1), F.greatest(F.size(terms) - window + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.slice(terms, start, window))

    ngrams = F.explode(bind(hash_terms("text"), build_ngrams))
    return (
        benchmark.select(
            F.col("item_id").cast("string").alias("item"), ngrams.alias("terms")
        )
        .filter("size(terms) > 0")
        .withColumn("phrase", F.xxhash64("terms"))
        .distinct()
    )
