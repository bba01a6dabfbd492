from collections import Counter
from itertools import pairwise
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from anteroom import Site
from anteroom.llm.corpus import KEY, deterministic_uniform
from anteroom.llm.importance import resample_by_importance
from anteroom.llm.labelled import get_trusted_documents
from tests.llm.support import documents, generate_text
from tests.support import to_multiset, rows_in


def extract_ngrams(text: str) -> list:
    return [*text.split(), *pairwise(text.split())]


def test_log_weights_match_exact_ngram_count_reference(spark):
    texts = [generate_text(n, 3000 * n, 6) for n in range(1, 6)]
    target_text = generate_text("target", 9000, 3)
    buckets = 50_021
    raw_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    target_counts = Counter(extract_ngrams(target_text))
    raw_probs = {
        ngram: count / raw_counts.total() for ngram, count in raw_counts.items()
    }
    smoothed = {
        ngram: p * (target_counts[ngram] + 10) / (p * target_counts.total() + 10)
        for ngram, p in raw_probs.items()
    }
    target_probs = {
        ngram: mass / sum(smoothed.values()) for ngram, mass in smoothed.items()
    }
    result_df = resample_by_importance(
        documents(spark, [*enumerate(texts)]),
        documents(spark, [(1, target_text)]),
        1,
        buckets,
    )
    for row in result_df.collect():
        assert row.log_weight == pytest.approx(
            sum(
                log(target_probs[g] / raw_probs[g])
                for g in extract_ngrams(texts[row.doc_id])
            )
        )


def test_selection_probability_follows_importance_weights(spark, either_path):
    docs = documents(spark, [(n, "good" if n % 2 else "poor") for n in range(6000)])
    target = documents(spark, [(n, "good" if n % 4 else "poor") for n in range(6000)])
    rows = resample_by_importance(docs, target, share=0.1, buckets=97).collect()
    assert sorted(row.rank for row in rows) == list(range(1, 6001))
    selected_labels = [row.doc_id % 2 for row in rows if row.selected]
    assert len(selected_labels) == 600 and np.mean(selected_labels) == pytest.approx(
        0.74, abs=0.05
    )


def test_excludes_low_quality_held_out_documents(spark, data_dir):
    site = Site(spark, data_dir / "sf0.1")
    docs = site.table("documents")
    labels = site.table("labels")
    result_df = resample_by_importance(
        docs, get_trusted_documents(docs, labels.filter("doc_id % 2 = 0"))
    )
    held_out = result_df.join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    assert np.mean([row.selected for row in held_out if row.quality == 0]) < 0.05
    assert (
        np.mean(
            [row.selected for row in held_out if (row.quality, row.toxic) == (1, 0)]
        )
        > 0.85
    )


def test_rare_words_missing_from_small_target_are_penalized_less_than_common_words(
    spark,
):
    typical_rows = [(n, generate_text(n, 100, 20)) for n in range(100)]
    spam_rows = [(100 + n, "buy now " * 50) for n in range(100)]
    docs = documents(
        spark,
        [
            *typical_rows,
            *spam_rows,
            (200, f"{generate_text('usual', 70, 20)} {generate_text('rare', 30)}"),
        ],
    )
    weights = dict(
        resample_by_importance(docs, documents(spark, typical_rows[:10]))
        .select("doc_id", "log_weight")
        .collect()
    )
    assert weights[100] < 0 < weights[200] < weights[50]


@pytest.mark.parametrize("option", [{"share": 1.1}, {"buckets": 0}, {"prior": 0}])
def test_rejects_invalid_options(spark, option):
    with pytest.raises(ValueError):
        resample_by_importance(documents(spark, []), documents(spark, []), **option)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = documents(
        spark,
        [
            (None, None),
            (1, " "),
            (2, "same"),
            (2, "same"),
            (None, generate_text(1, 100_000)),
        ],
    )
    result_df = resample_by_importance(docs, docs.limit(0), share=1)
    assert rows_in(
        result_df, "doc_id", "n_ngrams", "log_weight", "selected"
    ) == to_multiset(
        [
            (None, 0, None, False),
            (1, 0, None, False),
            *[(2, 1, 0.0, True)] * 2,
            (None, 199_999, 0.0, True),
        ]
    )
    assert rows_in(result_df.filter("n_ngrams = 0"), "rank") == to_multiset(
        [(4,), (5,)]
    )
    assert resample_by_importance(docs.limit(0), docs).isEmpty()


def test_selection_matches_exact_gumbel_top_k(spark):
    docs = documents(
        spark, [(n, generate_text(n, 1 + 7 * n % 600, 30)) for n in range(300)]
    )
    result_df = resample_by_importance(
        docs,
        documents(spark, [(1, generate_text("target", 5000, 29))]),
        share=0.2,
        seed=7,
    )
    rows = result_df.withColumn(
        "draw", deterministic_uniform(F.lit("importance 7"), *KEY)
    ).collect()
    rows.sort(key=lambda row: log(-log(row.draw)) - row.log_weight)
    assert [(row.rank, row.selected) for row in rows] == [
        (rank, rank <= 60) for rank in range(1, 301)
    ]
