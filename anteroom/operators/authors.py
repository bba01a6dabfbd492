"""Per-author moderation statistics and spam ring detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.rules import KEY, STATES
from anteroom.scale.graphs import connected_components
from anteroom.scale.lineage import checkpoint_rows
from anteroom.scale.ordered import OrderedGroups, max_agg, sum_agg
from anteroom.scale.skew import lookup_join


def track_records(
    records: DataFrame, history: DataFrame, types: ContentTypes
) -> DataFrame:
    """Summarize each author's flat record and version counts by state, live versions authored, and last activity."""
    versions_df = types.classify(history)
    live_df = (
        versions_df.filter("state = 'approved'")
        .groupBy(KEY)
        .agg(F.expr("max_by(author_id, version) AS author_id"))
    )
    return (
        types.classify(records)
        .selectExpr("author_id", "state", "created AS active")
        .unionByName(
            versions_df.selectExpr("author_id", "state", "last_edited AS active")
        )
        .unionByName(
            live_df.selectExpr("author_id", "true AS is_live"), allowMissingColumns=True
        )
        .filter("author_id IS NOT NULL")
        .groupBy("author_id")
        .agg(
            *(F.expr(f"count_if(state = '{state}') AS {state}") for state in STATES),
            F.expr("count_if(state = 'spam') / count(state) AS spam_share"),
            F.expr("count(is_live) AS live_records"),
            F.expr("max(active) AS last_active"),
        )
    )


def pending_with_author_history(records: DataFrame, types: ContentTypes) -> DataFrame:
    """Return each unapproved record with per-state counts of its author's strictly earlier records."""
    classified_df = types.classify(records).select(
        *KEY, "author_id", "created", "state"
    )
    is_complete_sql = "author_id IS NOT NULL AND created IS NOT NULL"
    # Each unapproved record also emits a probe row, which sorts before all fact rows with the same timestamp.
    is_fact = F.expr(
        "explode(IF(state = 'unapproved', array(false, true), array(true)))"
    )
    state_counts = {
        f"earlier_{state}": sum_agg(f"int(is_fact AND state = '{state}')")
        for state in STATES
    }
    enriched_df = (
        OrderedGroups(
            classified_df.filter(is_complete_sql).withColumn("is_fact", is_fact),
            ["author_id"],
            ["created", "is_fact", *KEY],
        )
        .running(
            **state_counts,
            last_spam_at=max_agg("IF(is_fact AND state = 'spam', created, NULL)"),
        )
        .rows.filter("NOT is_fact")
    )
    incomplete_df = classified_df.filter(
        f"state = 'unapproved' AND NOT ({is_complete_sql})"
    )
    return (
        enriched_df.unionByName(incomplete_df, allowMissingColumns=True)
        .fillna(dict.fromkeys(state_counts, 0))
        .select(*KEY, "author_id", *state_counts, "last_spam_at")
    )


def spam_authors(
    records: DataFrame, types: ContentTypes, min_spam_count: int = 3
) -> DataFrame:
    """Return authors with at least ``min_spam_count`` spam records and a spam rate above 50%."""
    return (
        types.classify(records.filter("author_id IS NOT NULL"))
        .groupBy("author_id")
        .agg(F.expr("count_if(state = 'spam') AS spam"), F.expr("count(*) AS records"))
        .filter(f"spam >= {min_spam_count} AND 2 * spam > records")
    )


def spam_rings(records: DataFrame, types: ContentTypes) -> DataFrame:
    """Assign each author with spam to a ring: the connected component of authors sharing spam source addresses.

    Authors sharing an address are linked to its minimum author ID rather than pairwise, so a hot address
    adds only one edge per author.
    """
    spam_counts_df = checkpoint_rows(
        types.classify(records)
        .filter("state = 'spam' AND author_id IS NOT NULL")
        .groupBy("author_id", F.expr("nullif(client.address, '') AS address"))
        .agg(F.expr("count(*) AS spam"))
    )
    with_address_df = spam_counts_df.filter("address IS NOT NULL")
    min_author_df = with_address_df.groupBy("address").agg(
        F.expr("min(author_id) AS a")
    )
    edges_df = lookup_join(
        with_address_df, min_author_df, ["address"], "inner", ["author_id"]
    ).selectExpr("a", "author_id AS b")
    members_df = checkpoint_rows(
        spam_counts_df.groupBy("author_id")
        .agg(F.expr("sum(spam) AS spam"))
        .join(
            connected_components(edges_df).withColumnRenamed("node", "author_id"),
            "author_id",
            "left",
        )
        .selectExpr("author_id", "spam", "coalesce(component, author_id) AS ring_id")
    )
    rings_df = members_df.groupBy("ring_id").agg(
        F.expr("count(*) AS ring_authors"), F.expr("sum(spam) AS ring_spam")
    )
    return lookup_join(
        members_df, rings_df, ["ring_id"], "inner", ["author_id"]
    ).select("author_id", "ring_id", "ring_authors", "ring_spam")
