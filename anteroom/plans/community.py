"""Moderation queries for authors, topics and reply trees."""

from pyspark.sql import DataFrame, SparkSession

from anteroom.jobs import erasure
from anteroom.jobs.records import store_records
from anteroom.operators import authors, threads
from anteroom.operators.decisions import apply_decision_to_authors, delete_records
from anteroom.operators.tables import align_columns
from anteroom.rules import KEY, SCORES
from anteroom.sources.site import Site


def author_track_record(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize moderation outcomes for each author's submissions and versions."""
    site = Site(spark, folder)
    return authors.track_records(
        site.table("submissions"), site.table("revisions"), site.types
    )


def queue_with_author_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pending submission with counts of its author's earlier submissions by state."""
    site = Site(spark, folder)
    return authors.pending_with_author_history(site.table("submissions"), site.types)


def ban_spam_authors(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Mark all submissions by authors who mostly post spam as spam, write the table, and return the targeted rows."""
    site = Site(spark, folder)
    records = site.table("submissions")
    moderated = apply_decision_to_authors(
        records, authors.spam_authors(records, site.types), site.types, "isspam"
    )
    banned = moderated.filter("targeted").selectExpr(
        *KEY,
        "author_id",
        "old_state",
        *SCORES,
        "old_state <> new_state AS state_changed"
    )
    return store_records(align_columns(moderated, records), output, banned=banned).read(
        "banned"
    )


def erase_accounts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Erase the records, versions and votes of authors who mostly post spam.

    Write the remaining data and return one erasure receipt per account.
    """
    site = Site(spark, folder)
    records, history, votes = map(
        site.table, ("submissions", "revisions", "user_votes")
    )
    spam_accounts = authors.spam_authors(records, site.types).selectExpr(
        "author_id AS user_id"
    )
    details = {name: site.table(name) for name in ("review_details", "listing_details")}
    return erasure.erase_accounts(
        spam_accounts, records, history, details, votes, site.types, output
    ).read("receipts")


def spam_author_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Group spam authors into rings: connected components linked by shared addresses."""
    site = Site(spark, folder)
    return authors.spam_rings(site.table("submissions"), site.types)


def latest_approved_per_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Return each topic's public teaser: its four latest approved submissions and its total approved count."""
    site = Site(spark, folder)
    teasers = threads.get_topic_teasers(site.table("submissions"), site.types)
    return teasers.select(
        "topic_id", "position", *KEY, "created", "title", "approved_total"
    )


def visible_reply_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Return approved submissions whose ancestors are all approved, with their root, depth and tree size."""
    site = Site(spark, folder)
    return threads.get_visible_replies(site.table("submissions"), site.types)


def cascade_delete_replies(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Delete submissions targeted by ``delete`` commands and all their descendants, and return the removed records."""
    site = Site(spark, folder)
    records = site.table("submissions")
    removed = threads.expand_to_descendants(
        records, site.table("commands").filter("command = 'delete'")
    )
    return store_records(
        delete_records(records, removed), output, removed=removed
    ).read("removed")
