"""Queries that read, audit and prune version histories."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anteroom.jobs.retention import prune_history, purge_spam
from anteroom.operators import histories, stages
from anteroom.operators.tables import labelled
from anteroom.rules import KEY, VERSION_KEY
from anteroom.sources.site import Site


def join_subtype_history(spark: SparkSession, folder: str) -> DataFrame:
    """Join every version to its review and listing details on the version key."""
    return _read_versions_with_details(Site(spark, folder)).select(
        *VERSION_KEY,
        "author_id",
        "title",
        "has_review",
        "subject_id",
        "rating",
        "aspects",
        "has_listing",
        "price",
        "place.town",
        "place.district",
    )


def latest_version_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's latest version per filter: any, approved, high-rated non-spam, and low-priced approved."""
    site = Site(spark, folder)
    return stages.get_latest_matching_versions(
        site.types.classify(_read_versions_with_details(site)),
        latest=F.lit(True),
        latest_approved=F.expr("state = 'approved'"),
        latest_well_rated=F.expr("state <> 'spam' AND rating >= 4"),
        latest_cheap=F.expr("state = 'approved' AND price < 100"),
    )


def live_version_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each version's state and the live version as of that point in the history."""
    site = Site(spark, folder)
    return histories.live_timeline(site.table("revisions"), site.types)


def pending_edit_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each record's latest pending draft with its live version."""
    site = Site(spark, folder)
    return histories.pending_changes(site.table("revisions"), site.types)


def live_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ratings per subject from live versions only, so pending edits and spam have no effect."""
    site = Site(spark, folder)
    return histories.live_ratings(
        site.table("revisions"), site.table("review_details"), site.types
    )


def audit_history_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Report version gaps, out-of-order edit timestamps and orphaned rows in dependent tables."""
    site = Site(spark, folder)
    dependent_tables = {
        "review": site.table("review_details"),
        "listing": site.table("listing_details"),
        "stage": site.table("stage_copies"),
        "live": site.table("live_copies"),
    }
    return histories.integrity_findings(site.table("revisions"), dependent_tables)


def prune_superseded_versions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive versions older than the live version and return retained and removed counts per record."""
    site = Site(spark, folder)
    run = prune_history(site.table("revisions"), site.types, output)
    removal_stats = (
        run.read("removed")
        .groupBy(KEY)
        .agg(
            F.expr("count(*) AS versions_removed"),
            F.expr("sum(octet_length(body)) AS bytes_removed"),
        )
    )
    return (
        stages.summarize_versions(run.read("history"), site.types)
        .selectExpr(*KEY, "stage_version", "live_version", "versions AS versions_kept")
        .join(removal_stats, KEY, "left")
        .fillna({"versions_removed": 0, "bytes_removed": 0})
    )


def purge_old_spam(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = datetime(2024, 5, 1),
) -> DataFrame:
    """Delete spam older than ``cutoff`` and return each affected record with its latest remaining version."""
    site = Site(spark, folder)
    run = purge_spam(
        site.table("submissions"), site.table("revisions"), site.types, cutoff, output
    )
    purged_by_source = {
        "submissions": run.read("purged_records").selectExpr(
            "*", "1L AS rows_removed", "0L AS rows_left"
        ),
        "revisions": run.read("purged_histories"),
    }
    return labelled("source", purged_by_source)


def _read_versions_with_details(site: Site) -> DataFrame:
    subtypes = {
        name: stages.Subtype(site.table(f"{name}_details"))
        for name in ("review", "listing")
    }
    return stages.join_subtypes(site.table("revisions"), subtypes)
