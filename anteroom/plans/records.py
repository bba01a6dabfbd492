"""Queries that enable moderation on records and read them by state."""

from pyspark.sql import DataFrame, SparkSession

from anteroom.functions.scores import nan_as_null
from anteroom.jobs.records import enable_table, ingest_writes
from anteroom.operators import queues, states
from anteroom.operators.stages import get_live_versions
from anteroom.operators.tables import labelled, union_tables
from anteroom.rules import KEY, SCORES, VIEWS
from anteroom.sources.outputs import Output, PartitionedTable
from anteroom.sources.site import Site


def enable_moderation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Enable moderation on documents, pages and submissions, write the tables, and return each record's state."""
    site = Site(spark, folder)
    output_root = Output(spark, output).folder

    def enable_source(
        name: str, id_column: str, item_type: str | None, content_column: str
    ) -> DataFrame:
        stored_records = enable_table(
            site.table(name), id_column, item_type, f"{output_root}/{name}"
        ).read("records")
        return stored_records.selectExpr(
            *KEY, *SCORES, f"bigint(length({content_column})) AS content_length"
        )

    sources = {
        "documents": enable_source("documents", "doc_id", "document", "text"),
        "pages": enable_source("pages", "page_id", "page", "html"),
        "submissions": enable_source("submissions", "id", None, "body"),
    }
    records = site.types.classify(nan_as_null(labelled("source", sources)))
    return records.select("source", *KEY, *SCORES, "state", "content_length")


def ingest_submission_writes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert valid raw writes into submissions and return every resulting record with its write count."""
    site = Site(spark, folder)
    run = ingest_writes(
        site.table("submissions"), site.table("submission_writes"), output
    )
    records = nan_as_null(run.read("records")).join(run.read("written"), KEY, "left")
    return records.selectExpr(
        *KEY, "created", "title", "body", *SCORES, "coalesce(writes, 0) AS writes"
    )


def publish_approved_content(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the export in ``<output>/published`` with the approved flat records and the live versions."""
    site = Site(spark, folder)
    types = site.types
    approved_records = union_tables(
        [
            states.get_flat_view(
                types.of_kind(site.table("submissions"), "flat"), types
            ),
            get_live_versions(
                types.of_kind(site.table("revisions"), "versioned"), types
            ),
        ]
    )
    # Exclude scores and client addresses because the export is public.
    public_records = approved_records.select(
        *KEY, "version", "created", "author_id", "title", "body"
    )
    export = Output(spark, output)
    export.export("published", PartitionedTable(public_records))
    return export.read("published")


def scan_managed_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return all records of flat and versioned types in one DataFrame, regardless of state."""
    site = Site(spark, folder)
    records = states.get_managed_records(
        [site.table("submissions"), site.table("revisions")], site.types
    )
    return nan_as_null(records).select(
        *KEY, "kind", "version", "created", "author_id", "title", "tags", *SCORES
    )


def classify_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each submission's state and state flags, with the thresholds used to classify it."""
    site = Site(spark, folder)
    return states.with_state_flags(site.table("submissions"), site.types).select(
        *KEY,
        "moderation_threshold",
        "spam_threshold",
        "state",
        "is_approved",
        "is_unapproved",
        "is_spam",
    )


def read_flat_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return the submissions in each of the five views."""
    site = Site(spark, folder)
    view_records = states.get_flat_views(
        site.table("submissions"), site.types, list(VIEWS)
    )
    return nan_as_null(view_records).select("view_name", *KEY, "created", *SCORES)


def lookup_in_state(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the stored record or version in each command's view, deduplicating repeated lookups."""
    site = Site(spark, folder)
    matches = queues.look_up(
        site.table("commands"),
        site.table("submissions"),
        site.table("revisions"),
        site.types,
    )
    return matches.select(*KEY, "expected_state", "version", "author_id", "title")
