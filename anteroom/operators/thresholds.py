"""Simulate threshold changes and evaluate the current thresholds against moderator decisions."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.functions.scores import state_column
from anteroom.functions.times import month_start
from anteroom.rules import KEY

THRESHOLD_FACTORS = (Decimal("0.5"), Decimal("1.0"), Decimal("2.0"))


def compute_change_impact(
    df: DataFrame, types: ContentTypes, factors: Sequence[Decimal] = THRESHOLD_FACTORS
) -> DataFrame:
    """Count visible, appearing, disappearing and version-switching records per type and pair of threshold factors.

    ``df`` is a history, or a flat table if it has no ``version``. All candidate thresholds are evaluated as
    columns of one aggregation, so the table is scanned only once.
    """
    candidates = list(product(factors, repeat=2))
    states = {"now": state_column()} | {
        f"then{index}": state_column(
            spam_threshold=f"spam_threshold * {s_factor}D",
            moderation_threshold=f"moderation_threshold * {m_factor}D",
        )
        for index, (m_factor, s_factor) in enumerate(candidates)
    }
    version_expr = "version" if "version" in df.columns else "1"
    visible_versions = (
        types.attach(df)
        .withColumns(states)
        .selectExpr(
            *KEY,
            *(
                f"IF({name} = 'approved', {version_expr}, NULL) AS {name}"
                for name in states
            ),
        )
    )
    if "version" in df.columns:
        visible_versions = visible_versions.groupBy(KEY).agg(
            *(F.expr(f"max({name}) AS {name}") for name in states)
        )
    count_structs = ", ".join(
        f"""struct({m_factor}BD AS m_factor, {s_factor}BD AS s_factor, count(then{index}) AS visible,
            count_if(now IS NULL AND then{index} IS NOT NULL) AS appearing,
            count_if(now IS NOT NULL AND then{index} IS NULL) AS disappearing,
            count_if(now <> then{index}) AS switching)"""
        for index, (m_factor, s_factor) in enumerate(candidates)
    )
    counts_by_type = visible_versions.groupBy("item_type").agg(
        F.expr(f"array({count_structs}) AS tallies")
    )
    return counts_by_type.selectExpr("item_type", "inline(tallies)")


def spam_verdicts(commands: DataFrame, *extra_keys: str) -> DataFrame:
    """Derive ``is_spam`` per record and ``extra_keys`` from the last spam, ham or approve command, even if rejected."""
    return (
        commands.filter("command IN ('isspam', 'isham', 'approve')")
        .groupBy(*KEY, *extra_keys)
        .agg(F.expr("max_by(command = 'isspam', seq) AS is_spam"))
    )


def compute_spam_accuracy(
    records: DataFrame, verdicts: DataFrame, types: ContentTypes
) -> DataFrame:
    """Compare stored spam states with verdicts: confusion matrix, precision and recall per type and creation month."""
    return (
        types.classify(records)
        .join(verdicts, KEY)
        .groupBy("item_type", month_start("created").alias("created_month"))
        .agg(
            F.expr("count_if(state = 'spam' AND is_spam) AS caught"),
            F.expr("count_if(state <> 'spam' AND is_spam) AS missed"),
            F.expr("count_if(state = 'spam' AND NOT is_spam) AS false_alarms"),
            F.expr("count_if(state <> 'spam' AND NOT is_spam) AS passed"),
        )
        .selectExpr(
            "*",
            "try_divide(caught, caught + false_alarms) AS spam_precision",
            "try_divide(caught, caught + missed) AS spam_recall",
        )
    )
