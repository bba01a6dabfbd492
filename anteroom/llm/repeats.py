"""Deduplicate passages across documents using prefix doubling, keeping the copy in the earliest document.

A window can repeat only if the half-length windows inside it do. Each level therefore checks only the candidates from
the previous level, starting at half the minimum repeat length and stopping when no candidates remain:

1. Each full window is represented by its minimizer, the half-length window inside it with the lowest hash. Adjacent
   windows usually share a minimizer, so the first level, which scans the whole corpus, shuffles about one row per
   13 words.
2. Consecutive full windows with repeated minimizers form segments. Identical segments, as in copied documents, repeat
   in full, so they are deduplicated before being compared with other segments.
3. At each subsequent level, two adjacent repeated windows form a candidate of twice the length.

Windows are compared by their 64-bit hash, stored in the ``name`` column. Segment IDs are in the ``stretch`` column.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anteroom.llm.arrays import INT64_LIST, make_row_udf, reduce_windows
from anteroom.llm.corpus import (
    KEY,
    bind,
    document_key,
    stored_result,
    unpack_rows,
    refresh_char_counts,
    join_document_results,
    word_hashes,
)
from anteroom.operators.tables import union_tables
from anteroom.scale.lineage import (
    materialize_to_disk,
    parked_and_counted,
    new_scratch_path,
    scratch_scope,
)
from anteroom.scale.sieve import BloomFilter
from anteroom.scale.skew import lookup_join

_MINIMIZERS_TYPE = pa.struct(
    {"name": INT64_LIST, "start": INT64_LIST, "end": INT64_LIST}
)
_SEGMENTS_TYPE = pa.list_(pa.struct({"offset": pa.int32(), "names": INT64_LIST}))


@stored_result
def find_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return one row per document that shares ``window`` consecutive words with a document that has a different ID.

    Each row contains the document key, ``spans`` and ``longest_repeat``. The spans are disjoint ranges (``start``,
    exclusive ``end``) of word positions covered by a window that also occurs in a document with a smaller ``doc_id``.
    ``longest_repeat`` is the length of the longest passage shared with any other document, rounded down to ``window``
    times a power of two.

    Words are compared without normalization. Repeats within a document, or between rows with the same ID, do not
    count. Rows with a null ID cannot be ordered and are ignored.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = docs.filter("doc_id IS NOT NULL").select(*document_key(), "doc_id", "text")
    segments, occurrences = _deduplicate_segments(texts, window)
    candidates = segments.selectExpr(
        "stretch", "first_doc", "copied", "posexplode(names) AS (start, name)"
    )

    levels, length, has_candidates = [], window, True
    while has_candidates:
        repeated = lookup_join(
            candidates,
            _find_window_owners(candidates),
            ["name"],
            "inner",
            ["stretch", "start"],
        )
        level = materialize_to_disk(
            repeated.withColumn("borrowed", F.expr("owner < first_doc")).drop("owner")
        )
        levels.append(level.withColumn("length", F.lit(length)))
        candidates, (has_candidates,) = parked_and_counted(
            _double_windows(level.drop("borrowed"), length), "true"
        )
        length *= 2

    # A segment shared by multiple documents repeats at every window length up to its own length.
    doublings = f"length(bin((n_windows + {window - 1}) DIV {window})) - 1"
    full_segments = segments.withColumn(
        "length", F.expr(f"IF(copied, shiftleft({window}, {doublings}), NULL)")
    )
    max_lengths = materialize_to_disk(
        union_tables([*levels, full_segments])
        .groupBy("stretch", "first_doc")
        .agg(F.max("content").alias("content"), F.max("length").alias("length"))
        .dropna(subset="length")
    )
    matched_occurrences = materialize_to_disk(
        lookup_join(occurrences, max_lengths, ["content"], "inner", KEY)
    )
    longest_repeats = matched_occurrences.groupBy(KEY).agg(
        F.max("length").cast("long").alias("longest_repeat")
    )
    spans = _merge_ranges(_removed_ranges(matched_occurrences, levels[0], window))
    return longest_repeats.join(spans, KEY, "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return all rows with the spans from ``find_repeats`` removed from ``text``, preserving the remaining whitespace.

    Adds ``removed_spans``, ``n_removed`` (in words) and ``longest_repeat`` (0 if none), and updates ``n_chars``.
    Fully duplicated texts become empty. Null texts and texts shorter than the window are unchanged. Duplicate rows
    get the same result, other columns pass through, and empty input returns no rows.
    """
    spans = F.coalesce("spans", F.array())

    def remove_spans(tokens: Column) -> Column:
        starts = F.array_prepend("spans.end", 0)
        ends = F.array_append("spans.start", F.size(tokens))
        return F.concat_ws(
            "",
            F.flatten(
                F.zip_with(
                    starts,
                    ends,
                    lambda start, end: F.slice(tokens, start + 1, end - start),
                )
            ),
        )

    cleaned_text = bind(
        F.regexp_extract_all("row.text", F.lit(r"\s*\S+\s*"), 0), remove_spans
    )
    rows = unpack_rows(
        join_document_results(docs, find_repeats(docs, window)),
        text=F.when(F.size(spans) > 0, cleaned_text).otherwise(F.col("row.text")),
        removed_spans=spans,
        n_removed=F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span["end"] - span["start"],
        ),
        longest_repeat=F.coalesce("longest_repeat", F.lit(0)),
    )
    return refresh_char_counts(rows)


def _deduplicate_segments(texts: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Return the distinct segments (with ``stretch``, ``names``, ``first_doc`` and ``copied``) and their occurrences."""
    scratch_path = new_scratch_path(texts.sparkSession)
    with scratch_scope(texts.sparkSession):
        candidates = _find_candidate_segments(texts, window)
        segments = candidates.groupBy("content", "n_windows").agg(
            F.min("doc_id").alias("first_doc"),
            F.expr("min(doc_id) < max(doc_id) AS copied"),
            F.first("names").alias("names"),
        )
        segments_with_ids = materialize_to_disk(
            segments.withColumn("stretch", F.monotonically_increasing_id()),
            f"{scratch_path}/stretches",
        )
        return segments_with_ids, materialize_to_disk(
            candidates.drop("names").distinct(), f"{scratch_path}/occurrences"
        )


@stored_result
def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Find runs of consecutive windows with repeated minimizers.

    Each row has the segment's location, its window hashes (``names``) and their combined hash (``content``).
    """
    minimizers_col = make_row_udf(
        partial(_compute_minimizers, window=window), _MINIMIZERS_TYPE
    )(word_hashes("text"))
    minimizers = materialize_to_disk(
        texts.select(*KEY, "doc_id", minimizers_col.alias("found")).selectExpr(
            *KEY,
            "doc_id",
            "inline(arrays_zip(found.name, found.start, found.end)) AS (name, start, end)",
        )
    )
    owners = _find_window_owners(
        minimizers.selectExpr("name", "doc_id AS first_doc", "false AS copied")
    )
    repeated = lookup_join(
        BloomFilter(owners, ["name"]).filter(minimizers),
        owners,
        ["name"],
        "left_semi",
        [*KEY, "start"],
    )
    ranges = materialize_to_disk(
        repeated.groupBy(KEY).agg(
            F.expr("sort_array(collect_set(struct(start, end))) AS ranges")
        )
    )
    segments_udf = make_row_udf(partial(_build_segments, window=window), _SEGMENTS_TYPE)
    return (
        BloomFilter(ranges, KEY)
        .filter(texts)
        .join(ranges, KEY)
        .select(
            *KEY,
            "doc_id",
            F.inline(segments_udf(word_hashes("text"), "ranges.start", "ranges.end")),
        )
        .withColumns({"content": F.xxhash64("names"), "n_windows": F.size("names")})
    )


def _compute_minimizers(
    words: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each minimizer's hash and the range of start positions of the full windows it represents."""
    half_window = (window + 1) // 2
    min_hashes = reduce_windows(
        reduce_windows(words, half_window), window - half_window + 1, np.minimum
    )
    starts = np.flatnonzero(np.diff(min_hashes, prepend=~min_hashes[:1]))
    return min_hashes[starts], starts, np.append(starts, len(min_hashes))[1:]


def _build_segments(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int
) -> list[tuple[int, np.ndarray]]:
    """Merge adjacent sorted ranges of window starts, and return each segment's offset and window hashes."""
    window_hashes = reduce_windows(words, window)
    has_gap = starts[1:] > ends[:-1]
    merged_ranges = zip(
        starts[np.append(True, has_gap)], ends[np.append(has_gap, True)], strict=True
    )
    return [(start, window_hashes[start:end]) for start, end in merged_ranges]


def _find_window_owners(windows: DataFrame) -> DataFrame:
    """Return each hash (``name``) found in multiple rows and documents, with the smallest document ID as ``owner``."""
    is_repeated = F.expr(
        "count(*) > 1 AND (min(first_doc) < max(first_doc) OR bool_or(copied)) AS repeats"
    )
    hash_stats = windows.groupBy("name").agg(
        F.min("first_doc").alias("owner"), is_repeated
    )
    return materialize_to_disk(hash_stats.filter("repeats").drop("repeats"))


def _double_windows(repeated: DataFrame, length: int) -> DataFrame:
    """Return the double-length windows whose halves both repeat, hashing each from the hashes of its halves."""
    partition_keys = [F.col("stretch"), F.col("start") % length]
    # The leading hash does not change the grouping, but lets the sort skip most full-row comparisons.
    window_spec = Window.partitionBy(F.hash(*partition_keys), *partition_keys).orderBy(
        "start"
    )
    next_is_adjacent = F.lead("start").over(window_spec) == F.col("start") + length
    combined_hash = F.when(
        next_is_adjacent, F.xxhash64("name", F.lead("name").over(window_spec))
    )
    return repeated.withColumn("name", combined_hash).dropna(subset="name")


def _removed_ranges(
    occurrences: DataFrame, windows: DataFrame, window: int
) -> DataFrame:
    """Return the word ranges to remove.

    A segment is removed entirely from all but its first document. In that document, only windows that also occur in
    an even earlier document are removed.
    """
    duplicate_ranges = occurrences.filter("doc_id > first_doc").selectExpr(
        *KEY, "offset AS start", f"offset + n_windows + {window - 1} AS end"
    )
    duplicate_windows = windows.filter("borrowed").select("stretch", "start")
    first_doc_windows = occurrences.filter("doc_id = first_doc").join(
        duplicate_windows, "stretch"
    )
    return duplicate_ranges.unionByName(
        first_doc_windows.selectExpr(
            *KEY, "offset + start AS start", f"offset + start + {window} AS end"
        )
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into sorted ``spans``."""
    window_spec = Window.partitionBy(KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy(*KEY, "span")
        .agg(F.expr("struct(min(start) AS start, max(end) AS end) AS bounds"))
        .groupBy(KEY)
        .agg(F.sort_array(F.collect_list("bounds")).alias("spans"))
    )
