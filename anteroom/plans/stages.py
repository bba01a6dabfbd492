"""Queries that build, read and repair the Stage and Live tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anteroom.functions.scores import nan_as_null
from anteroom.jobs import versions
from anteroom.operators import stages
from anteroom.operators.tables import labelled
from anteroom.rules import KEY, SCORES, VERSION_KEY, VIEWS
from anteroom.scale.lineage import checkpoint_rows
from anteroom.sources.outputs import Output, Run
from anteroom.sources.site import Site


def enable_versioning(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Initialize history, Stage and Live with submissions as version 1, and return the rows of all three."""
    site = Site(spark, folder)
    run = versions.start_history(site.table("submissions"), site.types, output)
    return _read_stores(run, "history", *stages.STORES).select(
        "store", *VERSION_KEY, "last_edited", "title", *SCORES
    )


def reconcile_stages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild Stage and Live from the full history and return the rows of both."""
    site = Site(spark, folder)
    run = versions.rebuild_stores(site.table("revisions"), site.types, output)
    return site.types.classify(_read_stores(run, *stages.STORES)).select(
        "store",
        *VERSION_KEY,
        "state",
        "last_edited",
        "author_id",
        "title",
        "body",
        *SCORES,
    )


def reconcile_subtype_stages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish Stage and Live with required review details and optional listing details, and return the joined rows."""
    site = Site(spark, folder)
    subtypes = {
        "review": stages.Subtype(
            site.table("review_details"), ["Review", "VerifiedReview"], required=True
        ),
        "listing": stages.Subtype(site.table("listing_details"), ["Listing"]),
    }
    run = versions.rebuild_subtype_stores(
        site.table("revisions"), subtypes, site.types, output
    )
    joined_by_store = {
        store: stages.join_subtypes(
            run.read(store),
            {name: stages.Subtype(run.read(f"{name}_{store}")) for name in subtypes},
        )
        for store in stages.STORES
    }
    return site.types.classify(labelled("store", joined_by_store)).select(
        "store",
        *VERSION_KEY,
        "state",
        "title",
        "subject_id",
        "rating",
        "aspects",
        "price",
        "place.*",
    )


def reconcile_changed(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    changed: DataFrame | datetime = datetime(2024, 5, 1),
) -> DataFrame:
    """Refresh the stored Stage and Live for changed records only, and return all rows with a ``refreshed`` flag."""
    site = Site(spark, folder)
    run = versions.refresh_stores(
        *_read_history_and_copies(site), site.types, changed, output
    )
    return (
        _read_stores(run, *stages.STORES)
        .join(run.read("changed").withColumn("refreshed", F.lit(True)), KEY, "left")
        .selectExpr(
            "store",
            *VERSION_KEY,
            "title",
            *SCORES,
            "refreshed IS NOT NULL AS refreshed",
        )
    )


def repair_stored_stages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Reconcile the stored Stage and Live with the history and return the repairs applied."""
    site = Site(spark, folder)
    return versions.repair_stores(
        *_read_history_and_copies(site), site.types, output
    ).read("repairs")


def publish_staged_versions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert staged versions approved in the history into Live, and return its rows with their change type."""
    site = Site(spark, folder)
    history, stage, live = _read_history_and_copies(site)
    published = checkpoint_rows(
        stages.publish_versions(
            stages.get_approved_versions(history, site.types), stage, live
        )
    )
    Output(spark, output).publish(live=published.drop("change"))
    return nan_as_null(published).select(*VERSION_KEY, "title", *SCORES, "change")


def read_versioned_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's visible version in each of the five views, from the stored Stage and Live."""
    site = Site(spark, folder)
    columns = [*VERSION_KEY, "created", "title", "spam_score"]
    stage, live = (
        site.table(name).select(columns) for name in ("stage_copies", "live_copies")
    )
    return stages.get_versioned_views(stage, live, site.types, list(VIEWS)).drop(
        "spam_score"
    )


def version_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each stored record has a published version and whether a newer version is pending."""
    site = Site(spark, folder)
    return stages.get_publication_flags(
        site.table("stage_copies"), site.table("live_copies")
    )


def _read_history_and_copies(site: Site) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        site.table("revisions"),
        site.table("stage_copies"),
        site.table("live_copies"),
    )


def _read_stores(run: Run, *store_names: str) -> DataFrame:
    return nan_as_null(
        labelled("store", {name: run.read(name) for name in store_names})
    )
