"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character bigrams and trigrams. Training examples
are clustered per language so that different scripts, spellings or registers each get their own centroid.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anteroom.llm.arrays import GOLDEN_GAMMA, bucket_totals, make_row_udf
from anteroom.llm.corpus import (
    KEY,
    corpus_work,
    document_key,
    sample_per_label,
    stored_result,
)
from anteroom.llm.vectors import block_work
from anteroom.scale.lineage import materialize_to_disk, new_scratch_path
from anteroom.scale.skew import lookup_join

UNDETERMINED = "und"

_BUCKET_BITS = 15
_NUM_BUCKETS = 2**_BUCKET_BITS
_CENTROID_BYTES = 4 * _NUM_BUCKETS
_CODE_POINT_BITS = 21
_PREDICTION_TYPE = pa.struct(
    {"nearest": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


class LanguageModel(NamedTuple):
    """A fitted model: sorted languages, per-bucket ``idf``, and a ``table`` of radius and centroids per ``label``."""

    languages: list[str]
    idf: np.ndarray
    table: DataFrame
    centroids_per_language: int


def fit_languages(
    examples: DataFrame,
    examples_per_language: int = 1000,
    centroids_per_language: int = 4,
    coverage: float = 0.95,
    margin: float = 0.5,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring examples with no language or no letters.

    Document frequencies are computed over all examples. Centroids are fitted in one task per language, on a sample of
    at most ``examples_per_language`` distinct texts; the task keeps only their vectors in memory. A language's radius
    is the ``coverage`` quantile of the sample's cosine distances, increased by ``margin`` times the remaining distance
    to 1. There is no limit on the number of languages.
    """
    scratch_path = new_scratch_path(examples.sparkSession)
    valid_df = examples.select(
        F.col("lang").cast("string").alias("label"), "text"
    ).filter(_has_letter())
    with corpus_work(examples.sparkSession):
        # Append a sentinel bucket to every text to get the total document count.
        doc_freqs = bucket_totals(
            valid_df.select(_normalized_text()),
            lambda text: np.append(_term_counts(text)[0], _NUM_BUCKETS),
            _NUM_BUCKETS + 1,
        )
        idf = (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(
            np.float32
        )
        sample_df = sample_per_label(
            valid_df, "text", examples_per_language
        ).withColumn("text", _normalized_text())

        def fit_centroids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vectors = {}
            for row in (row for batch in batches for row in batch.to_pylist()):
                vectors[row["draw"]] = _tfidf_vector(row["text"], idf)
            centroids, similarities = _spherical_k_means(
                [vectors[key] for key in sorted(vectors)], centroids_per_language
            )
            radius = 1 - (1 - margin) * float(np.quantile(similarities, 1 - coverage))
            yield pa.record_batch(
                {
                    "label": [row["label"]],
                    "radius": [radius],
                    "centroids": [centroids.tobytes()],
                }
            )

        centroids_df = sample_df.groupBy("label").applyInArrow(
            fit_centroids, "label string, radius double, centroids binary"
        )
        model_df = materialize_to_disk(centroids_df, scratch_path)
    languages = sorted(label for (label,) in model_df.select("label").collect())
    return LanguageModel(languages, idf, model_df, centroids_per_language)


@stored_result
def identify_languages(
    docs: DataFrame, model: LanguageModel, broadcast_bytes: int = 2**26
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``nearest`` language, and cosine similarity to that centroid as ``score``.

    A text outside the nearest language's radius is flagged as ``rejected`` and its ``language`` is set to ``und``.
    If the text has no letters or the model has no languages, both language columns are ``und`` and the score is 0.
    Ties are broken alphabetically. There is one output row per input row, including duplicates and null ids, so empty
    input produces empty output. Texts are not truncated, and other columns are ignored.

    Each centroid uses 128 KiB. A model larger than ``broadcast_bytes`` is split into shards, with one pass per shard.
    """
    languages_per_pass = max(
        1, broadcast_bytes // (model.centroids_per_language * _CENTROID_BYTES)
    )
    if len(model.languages) <= languages_per_pass:
        predictions_df = _predict_language_subset(docs, model, model.languages)
    else:
        predictions_df = _select_best_predictions(
            [
                materialize_to_disk(_predict_language_subset(docs, model, subset))
                for subset in batched(model.languages, languages_per_pass)
            ]
        )
    language = F.when(F.col("rejected"), UNDETERMINED).otherwise(F.col("nearest"))
    return predictions_df.withColumn("language", language)


def _predict_language_subset(
    docs: DataFrame, model: LanguageModel, languages: Sequence[str]
) -> DataFrame:
    with block_work(docs.sparkSession):
        rows = sorted(
            model.table.filter(F.col("label").isin(list(languages))).collect()
        )
    centroid_rows = [
        row for row in rows for _ in range(len(row.centroids) // _CENTROID_BYTES)
    ]
    centroids = (
        np.frombuffer(b"".join(row.centroids for row in rows), np.float32)
        .reshape(-1, _NUM_BUCKETS)
        .T.copy()
    )
    model_shard = (
        [row.label for row in centroid_rows],
        [row.radius for row in centroid_rows],
        centroids,
        model.idf,
    )
    predict_udf = make_row_udf(
        partial(
            _predict_language, docs.sparkSession.sparkContext.broadcast(model_shard)
        ),
        _PREDICTION_TYPE,
    )
    return docs.select(
        *document_key(), "doc_id", predict_udf(_normalized_text()).alias("found")
    ).select(*KEY, "doc_id", "found.*")


def _select_best_predictions(prediction_dfs: list[DataFrame]) -> DataFrame:
    best_expr = F.expr(
        "min(struct(-score AS distance, nearest, score, rejected)) AS best"
    )
    best_df = reduce(DataFrame.unionByName, prediction_dfs).groupBy(KEY).agg(best_expr)
    # Duplicate documents differ only in file name and row index, so use those to spread skewed keys in the join.
    rows_df = prediction_dfs[0].select(
        *KEY, "doc_id", "_metadata.file_name", "_metadata.row_index"
    )
    joined_df = lookup_join(rows_df, best_df, KEY, "inner", ["file_name", "row_index"])
    return joined_df.select(*KEY, "doc_id", "best.*").drop("distance")


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _normalized_text() -> Column:
    """Return the text as lowercase words, separated and padded by single spaces, or null if it has no letters."""
    padded = F.concat(F.lit(" "), F.lower("text"), F.lit(" "))
    return F.when(_has_letter(), F.regexp_replace(padded, r"[^\p{L}\p{M}]+", " "))


def _term_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash the text's character bigrams and trigrams, and return the non-empty buckets and their counts."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    bigrams = code_points[:-1] << _CODE_POINT_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | code_points[2:]
    buckets = np.concatenate([bigrams, trigrams]) * GOLDEN_GAMMA >> (64 - _BUCKET_BITS)
    counts = np.bincount(buckets.view(np.int64))
    nonempty_buckets = np.flatnonzero(counts > 0)
    return nonempty_buckets, counts[nonempty_buckets]


def _tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse, L2-normalized TF-IDF vector as bucket indices and weights."""
    buckets, counts = _term_counts(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return buckets, weights / np.linalg.norm(weights)


def _predict_language(model: Broadcast, text: str | None) -> tuple[str, float, bool]:
    languages, radii, centroids, idf = model.value
    if text is None or not languages:
        return UNDETERMINED, 0.0, True
    buckets, weights = _tfidf_vector(text, idf)
    similarities = weights @ centroids.take(buckets, axis=0)
    best_idx = similarities.argmax()
    return (
        languages[best_idx],
        min(float(similarities[best_idx]), 1.0),
        bool(1 - similarities[best_idx] > radii[best_idx]),
    )


def _spherical_k_means(
    vectors: list[tuple[np.ndarray, np.ndarray]], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most ``k`` unit-length centroids and each vector's cosine similarity to its nearest centroid.

    The vectors arrive in random order, so clusters are initialized round-robin. Each iteration increases the mean
    similarity until it converges.
    """
    assignments = np.arange(len(vectors)) % k
    prev_mean_similarity = 0.0
    while True:
        sums = np.zeros((k, _NUM_BUCKETS), np.float32)
        for cluster, (buckets, weights) in zip(assignments, vectors, strict=True):
            sums[cluster, buckets] += weights
        sums = sums[np.unique(assignments)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        similarities = np.array(
            [centroids[:, buckets] @ weights for buckets, weights in vectors]
        )
        assignments = similarities.argmax(axis=1)
        max_similarities = similarities.max(axis=1)
        if max_similarities.mean() - prev_mean_similarity < 1e-5:
            return centroids, max_similarities
        prev_mean_similarity = max_similarities.mean()
