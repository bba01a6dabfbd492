"""Inter-rater agreement between moderators, used to assess whether their verdicts can serve as labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.operators.tables import union_tables
from anteroom.operators.thresholds import spam_verdicts
from anteroom.rules import KEY

_COUNTS = ("records", "disputed", "spam_verdicts", "ham_verdicts")


def spam_agreement(records: DataFrame, commands: DataFrame) -> DataFrame:
    """Compute Krippendorff's nominal ``alpha`` of moderators' latest verdicts, per ``item_type`` (null for overall).

    Only existing records with verdicts from two or more moderators count; those with mixed verdicts are ``disputed``.
    Alpha is 1 for perfect agreement, 0 for chance agreement, and null if either verdict class never occurs.
    """
    verdict_counts_df = (
        spam_verdicts(commands.filter("moderator_id IS NOT NULL"), "moderator_id")
        .groupBy(KEY)
        .agg(
            F.expr("count_if(is_spam) AS spam"), F.expr("count_if(NOT is_spam) AS ham")
        )
        .filter("spam + ham > 1")
        .join(records.select(KEY), KEY, "left_semi")
    )
    # Records with the same verdict count share a divisor, so their disagreeing pairs are summed as integers first.
    subtotals_df = verdict_counts_df.groupBy(
        "item_type", F.expr("spam + ham - 1 AS others")
    ).agg(
        F.expr("count(*) AS records"),
        F.expr("count_if(spam > 0 AND ham > 0) AS disputed"),
        F.expr("sum(spam) AS spam_verdicts"),
        F.expr("sum(ham) AS ham_verdicts"),
        F.expr("sum(spam * ham) AS pairs"),
    )
    overall_df = records.sparkSession.range(1).selectExpr("string(NULL) AS item_type")
    total_exprs = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNTS)
    disagreement_ratio_sql = "try_divide((spam_verdicts + ham_verdicts - 1) * observed, double(spam_verdicts) * ham_verdicts)"
    return (
        union_tables(
            [
                subtotals_df.withColumn(
                    "item_type", F.expr("explode(array(item_type, NULL))")
                ),
                overall_df,
            ]
        )
        .groupBy("item_type")
        .agg(*total_exprs, F.expr("sum(pairs / others) AS observed"))
        .selectExpr(
            "item_type", *_COUNTS, f"round(1 - {disagreement_ratio_sql}, 9) AS alpha"
        )
    )
