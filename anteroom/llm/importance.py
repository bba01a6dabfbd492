"""Select documents similar to a trusted target corpus using importance resampling.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.llm.arrays import bucket_totals, make_row_udf, reduce_windows
from anteroom.llm.corpus import (
    KEY,
    document_key,
    stored_result,
    deterministic_uniform,
    word_hashes,
)
from anteroom.scale.lineage import parked_and_counted
from anteroom.scale.ordered import OrderedGroups


@stored_result
def resample_by_importance(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.75,
    buckets: int = 2**18,
    seed: int = 0,
    prior: float = 10.0,
) -> DataFrame:
    """Sample a fraction ``share`` of the rows without replacement, weighted by similarity to ``target``.

    Fits two generative models over unigrams and bigrams hashed into ``buckets`` buckets: a target model on ``target``
    and a raw model on ``docs``. To avoid overfitting a small target, the target model deviates from the raw model only
    in buckets whose observed or expected count is about ``prior`` or more. Each row gets its key, ``doc_id`` and:

    - ``n_ngrams``, and ``log_weight``, the target-to-raw log-likelihood ratio of its full text.
    - ``rank`` (1-based) by log weight plus Gumbel noise, and ``selected``, true for the top ``round(share * rows)``.

    The noise is derived from a hash of the document and ``seed``, so duplicates get adjacent ranks. Texts with no
    words have null ratios and weights; they rank last and are never selected. If the target has no words, all weights
    are equal and sampling is uniform. Null ids are treated like any other id, texts are not truncated, other columns
    are ignored, and empty input gives empty output.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    if min(buckets, prior) <= 0:
        raise ValueError("buckets and prior must be positive")

    def extract_features(hashes: np.ndarray) -> np.ndarray:
        return np.concatenate([hashes, reduce_windows(hashes, 2)]) % buckets

    target_counts, raw_counts = (
        bucket_totals(df.select(word_hashes("text")), extract_features, buckets)
        for df in (target, docs)
    )
    log_ratios = _log_ratios(target_counts, raw_counts, prior)
    log_weight_udf = make_row_udf(
        lambda hashes: (
            log_ratios[extract_features(hashes)].sum() if len(hashes) else None
        ),
        pa.float64(),
    )
    scored, (n_rows,) = parked_and_counted(
        docs.select(
            *document_key(), "doc_id", word_hashes("text").alias("words")
        ).select(
            *KEY,
            "doc_id",
            F.expr("greatest(2L * size(words) - 1, 0) AS n_ngrams"),
            log_weight_udf("words").alias("log_weight"),
        ),
        "true",
    )
    return _gumbel_top_k(scored, n_rows, round(share * n_rows), seed)


def _log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the log ratio of target to raw probability for each bucket.

    The target model is the raw model multiplied by each bucket's lift and renormalized. The lift is the observed target
    count divided by the count expected under the raw model, with ``prior`` added to both as a pseudocount.
    """
    if not raw_counts.any():
        return np.zeros(len(raw_counts))
    expected_counts = raw_counts / raw_counts.sum() * target_counts.sum()
    lift = (target_counts + prior) / (expected_counts + prior)
    return np.log(lift / np.average(lift, weights=raw_counts))


def _gumbel_top_k(weighted: DataFrame, n_rows: int, k: int, seed: int) -> DataFrame:
    """Rank rows by Gumbel-perturbed log weight and flag the top ``k``, spreading the work across shuffle partitions."""
    rows_per_task = (
        n_rows // int(weighted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        + 1
    )
    noise = -F.log(-F.log(deterministic_uniform(F.lit(f"importance {seed}"), *KEY)))
    sort_key = F.coalesce(
        -(F.col("log_weight") + noise), F.lit(float(np.finfo(float).max))
    )
    perturbed = weighted.withColumns({"corpus": F.lit(0), "lateness": sort_key})
    ranked = (
        OrderedGroups(perturbed, ["corpus"], ["lateness", *KEY], limit=rows_per_task)
        .numbered("rank")
        .rows
    )
    return ranked.drop("corpus", "lateness").withColumn(
        "selected", F.expr(f"rank <= {k} AND n_ngrams > 0")
    )
