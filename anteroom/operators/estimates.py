"""Sketches and samples for approximate queries over all content."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.operators.states import get_flat_view
from anteroom.rules import KEY, SCORES
from anteroom.scale.ordered import top_n_per_group

# 2**14 registers estimate a distinct count with a standard error of 0.8%.
_HLL_BITS = 14
_QUANTILE_ACCURACY = 10_000

# Number of intermediate tasks that merge per-partition results before the final single-task merge.
_MERGE_PARTITIONS = 64


def distinct_authors(
    records: DataFrame, history: DataFrame, types: ContentTypes
) -> DataFrame:
    """Count contributions and approximate distinct authors per state and month, with a rollup over ``all`` months."""
    columns = ["item_type", "author_id", *SCORES]
    contributions_df = records.selectExpr(*columns, "created AS at").unionByName(
        history.selectExpr(*columns, "last_edited AS at")
    )
    return (
        types.classify(contributions_df)
        .groupBy("state", F.expr("trunc(date(at), 'month') AS month"))
        .agg(
            F.expr("count(*) AS contributions"),
            F.expr(f"hll_sketch_agg(author_id, {_HLL_BITS}) AS sketch"),
        )
        .withColumn(
            "period",
            F.expr(
                "explode(array(coalesce(date_format(month, 'yyyy-MM'), 'unknown'), 'all'))"
            ),
        )
        .groupBy("state", "period")
        .agg(
            F.expr("sum(contributions) AS contributions"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS authors"),
        )
    )


def score_quantiles(
    df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the finite values per type and score, with a rank error of at most 0.01%."""
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        df.unpivot("item_type", list(SCORES), "score_name", "value")
        .filter("abs(value) < double('inf')")
        .groupBy("item_type", "score_name")
        .agg(
            F.expr("count(*) AS scored"),
            F.expr(
                f"percentile_approx(value, array({quantiles_sql}), {_QUANTILE_ACCURACY}) AS score"
            ),
        )
        .withColumn("percent", F.lit(list(percentiles)))
        .selectExpr(
            "item_type", "score_name", "scored", "inline(arrays_zip(percent, score))"
        )
        .select("item_type", "score_name", "percent", "scored", "score")
    )


def top_spam_sources(
    records: DataFrame, types: ContentTypes, min_share: float = 0.005
) -> DataFrame:
    """Return addresses that sent at least ``min_share`` of all spam, and possibly some within 20% of that threshold.

    A frequent-items sketch avoids shuffling all addresses. Its count error is less than 3.5 times the total
    divided by the number of tracked items, which is sized to keep the error below a tenth of ``min_share``.
    """
    max_items_tracked = round(50 / min_share)
    top_k = round(2 / min_share)
    addresses_df = (
        get_flat_view(records, types, "spam")
        .selectExpr("client.address")
        .filter("address <> ''")
    )
    return (
        addresses_df.withColumn(
            "merger", F.expr(f"spark_partition_id() % {_MERGE_PARTITIONS}")
        )
        .groupBy("merger")
        .agg(
            F.expr("count(*) AS spam"),
            F.expr(f"approx_top_k_accumulate(address, {max_items_tracked}) AS sketch"),
        )
        # Unlike a global aggregation, grouping by a constant never has to combine an empty set of sketches.
        .groupBy(F.lit("all"))
        .agg(
            F.expr("sum(spam) AS total_spam"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (address, spam_records)",
            "total_spam",
        )
        .filter(f"spam_records >= {0.9 * min_share}D * total_spam")
    )


def stratified_sample(
    records: DataFrame, types: ContentTypes, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample per type and state, with each record's sampling ``weight``.

    Records with the lowest seeded key hash are selected, so the result is independent of row order.
    """
    strata_cols = ["item_type", "state"]
    hashed_df = types.classify(records).selectExpr(
        *KEY, "state", f"xxhash64({int(seed)}L, item_type, id) AS lot"
    )
    strata_sizes_df = hashed_df.groupBy(strata_cols).agg(
        F.expr("count(*) AS stratum_size")
    )
    salted_df = hashed_df.withColumn("heat", F.expr(f"pmod(lot, {_MERGE_PARTITIONS})"))
    candidates_df = top_n_per_group(
        salted_df, [*strata_cols, "heat"], ["lot", "id"], sample_size
    )
    return (
        top_n_per_group(candidates_df, strata_cols, ["lot", "id"], sample_size)
        .join(strata_sizes_df, strata_cols)
        .selectExpr(
            *KEY,
            "state",
            "stratum_size",
            f"stratum_size / least(stratum_size, {sample_size}) AS weight",
        )
    )
