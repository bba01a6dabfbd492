"""Exact calibration of spam thresholds and probabilities against moderator verdicts, per content type."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.rules import KEY
from anteroom.scale.lineage import checkpoint_rows
from anteroom.scale.ordered import OrderedGroups, max_agg, sum_agg
from anteroom.scale.skew import get_max_group_rows

# Number of adjacent score ranges merged in each pass after the first.
_FAN_IN = 16


def find_best_thresholds(records: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per type, pick the positive stored score that minimizes errors as a threshold, preferring the highest on ties."""
    score_counts = _count_verdicts_by_score(
        records.withColumn("spam_score", F.expr("nanvl(spam_score, NULL)")), verdicts
    )
    # Nulls sort first, so unscored records fall below every candidate threshold and are never flagged.
    return (
        OrderedGroups(score_counts, ["item_type"], ["spam_score"])
        .before(
            missed=sum_agg("spam_verdicts"), passed=sum_agg("labelled - spam_verdicts")
        )
        .rows.groupBy("item_type")
        .agg(
            F.expr("sum(labelled) AS labelled"),
            F.expr("sum(labelled - spam_verdicts) AS not_spam"),
            F.expr(
                """max(struct(passed - missed, spam_score, passed, missed))
                   FILTER (WHERE spam_score > 0 AND spam_score < double('inf')) AS best"""
            ),
        )
        .where("best IS NOT NULL")
        .selectExpr(
            "item_type",
            "best.spam_score AS spam_threshold",
            "labelled",
            "not_spam - best.passed AS false_alarms",
            "best.missed",
        )
    )


def isotonic_probabilities(records: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Estimate the spam probability per type and finite score using non-decreasing least-squares isotonic regression.

    Adjacent violators can be pooled in any order, so score ranges of bounded size are pooled in parallel.
    Later passes process only the few pools that remain from each range.
    """
    score_counts = _count_verdicts_by_score(
        records.where("abs(spam_score) < double('inf')"), verdicts
    )
    rows_per_range = get_max_group_rows(records.sparkSession)
    max_group_size = (
        score_counts.groupBy("item_type")
        .count()
        .selectExpr("coalesce(max(count), 1)")
        .first()[0]
    )
    numbered = (
        OrderedGroups(score_counts, ["item_type"], ["spam_score"]).numbered().rows
    )
    pools = _pool_adjacent_violators(
        numbered.selectExpr(
            "* EXCEPT (position)", f"(position - 1) DIV {rows_per_range} AS stretch"
        )
    )
    max_range_id = (max_group_size - 1) // rows_per_range
    while max_range_id:
        pools = _pool_adjacent_violators(
            pools.withColumn("stretch", F.expr(f"stretch DIV {_FAN_IN}"))
        )
        max_range_id //= _FAN_IN
    rates = checkpoint_rows(pools).selectExpr(
        "item_type", "spam_score", "spam_verdicts / labelled AS rate"
    )
    with_pool_starts = score_counts.join(rates, ["item_type", "spam_score"], "left")
    return (
        OrderedGroups(
            with_pool_starts, ["item_type"], ["spam_score"], like=score_counts
        )
        .running(spam_probability=max_agg("rate"))
        .rows.drop("rate")
    )


def _count_verdicts_by_score(records: DataFrame, verdicts: DataFrame) -> DataFrame:
    counts = F.expr("count(*) AS labelled"), F.expr(
        "count_if(is_spam) AS spam_verdicts"
    )
    return checkpoint_rows(
        records.join(verdicts, KEY).groupBy("item_type", "spam_score").agg(*counts)
    )


def _pool_adjacent_violators(score_counts: DataFrame) -> DataFrame:
    """Pool adjacent scores in each range until the spam rate strictly increases. Each pool keeps its lowest score."""

    def pool_range(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("spam_score")
        pools = []
        for start, (n_labelled, n_spam) in enumerate(
            zip(pdf.labelled.tolist(), pdf.spam_verdicts.tolist())
        ):
            while pools and pools[-1][2] * n_labelled >= n_spam * pools[-1][1]:
                start, prev_labelled, prev_spam = pools.pop()
                n_labelled = n_labelled + prev_labelled
                n_spam = n_spam + prev_spam
            pools.append((start, n_labelled, n_spam))
        starts, n_labelled, n_spam = map(list, zip(*pools))
        return pdf.iloc[starts].assign(labelled=n_labelled, spam_verdicts=n_spam)

    return score_counts.groupBy("item_type", "stretch").applyInPandas(
        pool_range, score_counts.schema
    )
