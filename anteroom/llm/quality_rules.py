"""Quality rules that filter out short or repetitive documents and remove per-host boilerplate lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anteroom.llm.corpus import (
    KEY,
    bind,
    document_key,
    stored_result,
    unpack_rows,
    refresh_char_counts,
    join_document_results,
    words,
)
from anteroom.scale.lineage import materialize_to_disk
from anteroom.scale.sieve import BloomFilter
from anteroom.scale.skew import HeavyKeys, broadcast_or_salted_join

SYMBOL_PATTERN = "[#*$%&|<>]"

# These match the defaults in ``near_duplicates``.
_SHINGLE_WORDS = 5
_SIMILAR_PERCENT = 80


@stored_result
def quality_report(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_line_documents: int = 20,
    max_line_share: float = 0.0,
    max_removed_percent: int = 50,
) -> DataFrame:
    """Compute quality metrics for each row and decide whether to keep it. Returns the key, ``doc_id`` and:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
      ``n_repeat_words`` (words in trigrams that occur more than once in the text).
    - ``base_failed``: the text has fewer than ``min_words`` words, or more than ``max_repeat_percent`` are repeats.
    - ``removed_lines`` (zero-based indices) and ``n_removed_words``: the text's boilerplate. A line is boilerplate if
      it occurs in more than ``max_line_documents`` documents with the same value in the ``host`` column, regardless of
      host size. If ``max_line_share`` is set, it must also occur in more than that fraction of them. Line comparison
      ignores case, whitespace and numeric values.
    - ``depleted``: boilerplate removal drops more than ``max_removed_percent`` of the words, or leaves too few.
    - ``kept``: neither ``base_failed`` nor ``depleted``.

    Documents with identical text count once, so a duplicated page is not mistaken for boilerplate. Null hosts are
    grouped as one host. Blank lines are never removed. A text without words fails, with all counts 0. Every input row
    gets a result, including duplicates and rows with a null id, and empty input returns no rows. Texts are not
    truncated, and other columns are ignored.

    To avoid dropping every member of a near-duplicate group, each depleted text is compared with the likely source of
    most of its boilerplate. The two are near duplicates if their five-word shingles have a Jaccard similarity of at
    least 0.8. If a line is within the limit when near duplicates count once, the document with the smallest id that
    contains it and is not ``base_failed`` is marked ``spared`` and keeps all such lines.
    """
    texts_df = docs.select(
        *document_key(host), "doc_id", F.xxhash64(host).alias("host"), "text"
    )
    lines_df = materialize_to_disk(_hashed_lines(texts_df))
    frequent_lines_df = _frequent_lines(lines_df, max_line_documents, max_line_share)
    boilerplate_df = materialize_to_disk(
        broadcast_or_salted_join(
            lines_df, frequent_lines_df, ["line", "host"], "inner", KEY
        )
    ).withColumn("page", _page_key())
    base_failed = F.expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    stats_df = materialize_to_disk(_compute_text_stats(texts_df)).withColumn(
        "base_failed", base_failed
    )
    no_exemptions_df = boilerplate_df.withColumn("spared", F.lit(False))
    depleted_df = _with_removal_stats(
        stats_df, no_exemptions_df, min_words, max_removed_percent
    ).filter("depleted")
    exempt_df = _find_exempt_lines(
        boilerplate_df, _find_near_duplicates(texts_df, depleted_df, boilerplate_df)
    ).withColumn("spared", F.lit(True))
    flagged_df = broadcast_or_salted_join(
        boilerplate_df, exempt_df, ["page", "line"], "left", KEY
    ).fillna({"spared": False})
    report_df = _with_removal_stats(
        stats_df.drop("host"), flagged_df, min_words, max_removed_percent
    )
    return report_df.withColumn("kept", F.expr("NOT base_failed AND NOT depleted"))


def apply_quality_rules(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """Return the rows that pass ``quality_report``, with boilerplate lines removed and ``n_chars`` updated."""
    report_df = quality_report(docs, host, **limits)
    changes_df = (
        report_df.filter("NOT kept OR n_removed_words > 0")
        .select(*KEY, "kept", "removed_lines")
        .distinct()
    )

    def strip_boilerplate(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    text = F.when(
        F.col("kept"), bind(F.split("row.text", "\n"), strip_boilerplate)
    ).otherwise(F.col("row.text"))
    return refresh_char_counts(
        unpack_rows(
            join_document_results(docs, changes_df, [host]).filter("kept IS NOT false"),
            text=text,
        )
    )


def _hashed_lines(texts_df: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its ``number``, ``n_words`` and normalized content hash (``line``)."""
    lines_df = texts_df.select(
        *KEY, "host", F.posexplode(F.split("text", "\n")).alias("number", "content")
    )
    normalized_words = words(F.regexp_replace(F.lower("content"), "[0-9]+", "0"))
    return (
        lines_df.filter(F.col("content").rlike(r"\S"))
        .withColumn("words", normalized_words)
        .select(
            *KEY,
            "host",
            "number",
            F.size("words").alias("n_words"),
            F.xxhash64("words").alias("line"),
        )
    )


def _frequent_lines(
    lines_df: DataFrame, max_documents: int, max_share: float
) -> DataFrame:
    """Return lines whose distinct text count exceeds their host's limit, with the difference as ``excess``."""
    n_texts = F.count_distinct("text_hash")
    repeated_df = (
        lines_df.groupBy("line", "host")
        .agg(n_texts.alias("with_line"))
        .filter(F.col("with_line") > max_documents)
    )
    limit = F.lit(max_documents)
    if max_share:
        host_counts_df = lines_df.groupBy("host").agg(n_texts.alias("on_host"))
        repeated_df = broadcast_or_salted_join(
            repeated_df, host_counts_df, ["host"], "inner", ["line"]
        )
        limit = F.greatest(limit, F.floor(max_share * F.col("on_host")))
    return repeated_df.select(
        "line", "host", (F.col("with_line") - limit).alias("excess")
    ).filter("excess > 0")


def _with_removal_stats(
    stats_df: DataFrame, lines_df: DataFrame, min_words: int, max_percent: int
) -> DataFrame:
    """Add per-document removal stats and the ``depleted`` flag, counting only lines that are not ``spared``."""
    removals_df = lines_df.groupBy(KEY).agg(
        F.expr(
            "sort_array(collect_set(IF(spared, NULL, struct(number, n_words)))) AS removed"
        ),
        F.expr("bool_or(spared) AS spared"),
    )
    depleted_condition = f"100 * n_removed_words > {max_percent} * n_words OR n_words - n_removed_words < {min_words}"
    return (
        stats_df.join(removals_df, KEY, "left")
        .withColumn("removed_lines", F.expr("coalesce(removed.number, array())"))
        .withColumn(
            "n_removed_words",
            F.expr("coalesce(aggregate(removed.n_words, 0L, (sum, n) -> sum + n), 0L)"),
        )
        .withColumn(
            "depleted", F.expr(f"n_removed_words > 0 AND ({depleted_condition})")
        )
        .fillna({"spared": False})
        .drop("removed")
    )


def _page_key() -> Column:
    """Return a key shared by all rows with the same host and text."""
    return F.xxhash64("host", "text_hash").alias("page")


def _find_near_duplicates(
    texts_df: DataFrame, depleted_df: DataFrame, boilerplate_df: DataFrame
) -> DataFrame:
    """Return each depleted near-duplicate ``page`` and its original, with their retention priority as ``rank``."""
    rank = F.expr(
        "struct(base_failed, doc_id IS NULL AS unnamed, doc_id, text_hash, id_hash)"
    )
    page_ranks_df = depleted_df.groupBy(_page_key()).agg(F.min(rank).alias("rank"))
    pages_df = materialize_to_disk(
        page_ranks_df.select("*", "rank.id_hash", "rank.text_hash")
    )

    def hash_shingles(tokens: Column) -> Column:
        starts = F.slice(
            tokens, 1, F.greatest(F.size(tokens) - _SHINGLE_WORDS + 1, F.lit(0))
        )
        return F.transform(
            starts,
            lambda _, i: F.xxhash64(
                "host", *(tokens[i + offset] for offset in range(_SHINGLE_WORDS))
            ),
        )

    page_texts_df = (
        BloomFilter(pages_df, KEY)
        .filter(texts_df)
        .dropDuplicates(KEY)
        .join(pages_df, KEY)
    )
    shingles_df = materialize_to_disk(
        page_texts_df.select(
            "page",
            F.array_distinct(bind(words(F.lower("text")), hash_shingles)).alias(
                "shingles"
            ),
        )
    )
    pairs_df = materialize_to_disk(
        _find_originals(pages_df, shingles_df, boilerplate_df)
    )
    original_shingles_df = shingles_df.selectExpr(
        "page AS original", "shingles AS theirs"
    )
    duplicates_df = materialize_to_disk(
        HeavyKeys(pairs_df, ["original"])
        .join(
            pairs_df.join(shingles_df, "page"), original_shingles_df, "inner", ["page"]
        )
        .withColumn("shared", F.size(F.array_intersect("shingles", "theirs")))
        .filter(
            f"{100 + _SIMILAR_PERCENT}L * shared >= {_SIMILAR_PERCENT}L * (size(shingles) + size(theirs))"
        )
        .selectExpr("explode(array(page, original)) AS page")
        .distinct()
    )
    return pages_df.join(duplicates_df, "page").select("page", "rank")


def _find_originals(
    pages_df: DataFrame, shingles_df: DataFrame, boilerplate_df: DataFrame
) -> DataFrame:
    """Map each ``page`` to the ``original`` that contributes the most boilerplate words, excluding self-matches.

    Among the pages that contain a line, the one with the fewest shingles unique to it is treated as the source.
    """
    unique_counts_df = (
        shingles_df.selectExpr("page", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(F.min("page").alias("page"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("page")
        .agg(F.count("*").alias("n_own"))
    )
    priorities_df = pages_df.join(unique_counts_df, "page", "left").selectExpr(
        "page", "struct(coalesce(n_own, 0), rank, page) AS claim"
    )
    page_lines_df = materialize_to_disk(
        boilerplate_df.select("page", "line", "host", "n_words")
        .distinct()
        .join(priorities_df, "page")
    )
    sources_df = page_lines_df.groupBy("line", "host").agg(
        F.min("claim").alias("source")
    )
    return (
        broadcast_or_salted_join(
            page_lines_df, sources_df, ["line", "host"], "inner", ["page"]
        )
        .groupBy("page", "source")
        .agg(F.sum("n_words").alias("taken"))
        .groupBy("page")
        .agg(F.expr("min(struct(-taken, source)).source.page AS original"))
        .filter("page <> original")
    )


def _find_exempt_lines(
    boilerplate_df: DataFrame, duplicates_df: DataFrame
) -> DataFrame:
    """Return (``page``, ``line``) for lines frequent only due to near duplicates, on pages ranked first for any one."""
    page_lines_df = materialize_to_disk(
        boilerplate_df.select("page", "line", "host", "excess")
        .distinct()
        .join(duplicates_df, "page")
    )
    exempt_df = materialize_to_disk(
        page_lines_df.groupBy("line", "host", "excess")
        .agg(
            F.count("*").alias("n_copies"),
            F.min(F.struct("rank", "page")).alias("first"),
        )
        .filter("n_copies > excess AND NOT first.rank.base_failed")
        .select("line", "host", "first.page")
    )
    top_page_lines_df = page_lines_df.join(
        exempt_df.select("page").distinct(), "page", "left_semi"
    )
    return top_page_lines_df.join(
        exempt_df.select("line", "host"), ["line", "host"], "left_semi"
    ).select("page", "line")


def _compute_text_stats(texts_df: DataFrame) -> DataFrame:
    """Compute text statistics within each row. Trigrams are sorted so that duplicates are adjacent."""
    trigrams_expr = """arrays_zip(
        slice(words, 1, n_runs), slice(words, 2, n_runs), slice(words, 3, n_runs), slice(sequence(0, n_runs), 1, n_runs)
    )"""
    tokenized_df = texts_df.select(
        *KEY,
        "doc_id",
        "host",
        words("text").alias("words"),
        F.filter(
            F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(r"\S")
        ).alias("lines"),
        F.coalesce(F.regexp_count("text", F.lit(SYMBOL_PATTERN)), F.lit(0)).alias(
            "n_symbols"
        ),
    ).withColumn("n_runs", F.expr("greatest(size(words) - 2, 0)"))
    return (
        tokenized_df.select(
            *KEY,
            "doc_id",
            "host",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
            F.col("n_symbols").cast("long"),
            (F.size("lines") - F.size(F.array_distinct("lines")))
            .cast("long")
            .alias("n_dup_lines"),
            F.sort_array(F.expr(trigrams_expr)).alias("runs"),
        )
        .select(
            "*",
            _count_repeated_words(F.col("runs")).cast("long").alias("n_repeat_words"),
        )
        .drop("runs")
    )


def _count_repeated_words(trigrams: Column) -> Column:
    """Count the words covered by a repeated trigram, given sorted (word, word, word, start) structs."""

    def has_same_words(left: Column, right: Column) -> Column:
        return (
            (left["2"] == right["2"])
            & (left["1"] == right["1"])
            & (left["0"] == right["0"])
        )

    def get_repeated_positions(trigram: Column, index: Column) -> Column:
        previous = F.get(trigrams, index - 1)
        return F.when(
            has_same_words(trigram, previous),
            F.array(
                *(
                    gram["3"] + offset
                    for gram in (previous, trigram)
                    for offset in range(3)
                )
            ),
        )

    return F.size(
        F.array_distinct(
            F.flatten(F.array_compact(F.transform(trigrams, get_repeated_positions)))
        )
    )
