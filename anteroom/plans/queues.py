"""Queries that paginate, export and report on the review queues."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anteroom.functions.text import contains_text
from anteroom.functions.times import timestamp_ntz_literal
from anteroom.operators import queues, searches
from anteroom.operators.field_searches import FieldSearch, serve_field_searches
from anteroom.operators.flat_replay import records_after, replay_commands
from anteroom.operators.stages import Subtype, join_subtypes
from anteroom.operators.tables import union_tables
from anteroom.operators.version_replay import command_entries, replay_versions
from anteroom.rules import (
    ALL_TYPES,
    COMMAND_COLUMNS,
    KEY,
    PAGE_SIZE,
    SCORES,
    VERSION_KEY,
)
from anteroom.scale.lineage import checkpoint_rows
from anteroom.sources.outputs import Output, PartitionedTable
from anteroom.sources.site import Site

DEFAULT_FIELD_SEARCHES = (
    FieldSearch(1, "Review", "unapproved", [("rating", "<=", 2)]),
    FieldSearch(
        2, "Review", "approved", [("rating", "=", 5), ("title", "contains", "EL")]
    ),
    FieldSearch(
        3,
        "Listing",
        "approved",
        [("price", ">=", 20), ("price", "<=", 100), ("place.district", "<=", 10)],
    ),
    FieldSearch(4, "Listing", "spam", [("price", ">", 500)]),
    FieldSearch(5, "Comment", "spam", [("client.agent", "=", "formfetch/0.3")]),
    FieldSearch(6, "ForumPost", "unapproved", [("title", "contains", "zax")]),
    FieldSearch(7, "Comment", "approved", [("title", "contains", "_")]),
)


def serve_queue_pages(
    spark: SparkSession, folder: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the requested page for each saved search on a flat type, oldest entry first."""
    site = Site(spark, folder)
    saved_searches = site.types.of_kind(site.table("queue_searches"), "flat")
    entries = queues.flat_entries(site.table("submissions"), site.types)
    pages = searches.get_search_pages(entries, saved_searches, ["title"], page_size)
    return pages.select("search_id", "position", "queue", *KEY, "created", "title")


def serve_versioned_queue_pages(
    spark: SparkSession, folder: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the requested page for each saved search on a versioned type, including the queued version."""
    site = Site(spark, folder)
    saved_searches = site.types.of_kind(site.table("queue_searches"), "versioned")
    entries = queues.versioned_entries(site.table("revisions"), site.types)
    pages = searches.get_search_pages(
        entries, saved_searches, ["version", "title"], page_size, costly_entries=True
    )
    return pages.select("search_id", "position", "queue", *KEY, "version", "title")


def all_types_queue_pages(
    spark: SparkSession, folder: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the requested combined-queue page for each ``All`` search, ignoring author, language and term filters."""
    site = Site(spark, folder)
    saved_searches = (
        site.table("queue_searches")
        .filter(f"item_type = '{ALL_TYPES}'")
        .drop("author_id", "lang", "term")
    )
    pages = searches.get_search_pages(
        _read_queue_entries(site),
        saved_searches,
        ["version"],
        page_size,
        costly_entries=True,
    )
    return pages.select("search_id", "position", "queue", *KEY, "version")


def serve_family_queue_pages(
    spark: SparkSession, folder: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the requested page for each saved search across its type and subtypes, oldest entry first."""
    site = Site(spark, folder)
    pages = searches.get_search_pages(
        _read_queue_entries(site),
        site.table("queue_searches"),
        ["version", "title"],
        page_size,
        order=["created", *KEY],
        families=queues.type_families(site.types),
        costly_entries=True,
    )
    return pages.select(
        "search_id", "position", "queue", *KEY, "version", "created", "title"
    )


def serve_field_search_pages(
    spark: SparkSession,
    folder: str,
    searches: Sequence[FieldSearch] = DEFAULT_FIELD_SEARCHES,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return paginated results for searches on type-specific fields, including review and listing details."""
    site = Site(spark, folder)
    subtypes = {
        name: Subtype(site.table(f"{name}_details")) for name in ("review", "listing")
    }
    versioned_entries = join_subtypes(
        queues.versioned_entries(site.table("revisions"), site.types), subtypes
    )
    entries = union_tables(
        [queues.flat_entries(site.table("submissions"), site.types), versioned_entries]
    )
    output_columns = ["version", "title", "rating", "price"]
    pages = serve_field_searches(entries, searches, output_columns, page_size)
    return pages.select(
        "search_id", "position", "page", "total_pages", *KEY, *output_columns
    )


def queue_page_summary(
    spark: SparkSession, folder: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the match count, page count and previous/next page flags for each saved search."""
    site = Site(spark, folder)
    return searches.summarize_pages(
        _read_queue_entries(site), site.table("queue_searches"), page_size
    )


def search_in_state(
    spark: SparkSession, folder: str, predicate: Column | str | None = None
) -> DataFrame:
    """Filter all queues by ``predicate``, defaulting to entries created since March 2024 with a link or no author."""
    site = Site(spark, folder)
    if predicate is None:
        is_suspicious = contains_text("body", "http://") | F.col("author_id").isNull()
        predicate = (
            F.col("created") >= timestamp_ntz_literal(datetime(2024, 3, 1))
        ) & is_suspicious
    matches = queues.search_queues(
        site.table("submissions"), site.table("revisions"), site.types, predicate
    )
    return matches.select("queue", *KEY, "version", "created", "author_id")


def export_review_queues(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export all three queues in full, partitioned by queue and sorted by entry position."""
    entries = _read_queue_entries(Site(spark, folder)).select(
        "queue", *queues.QUEUE_ORDER, "version", "title"
    )
    numbered = queues.with_positions(entries).select(
        "queue", "position", *KEY, "version", "created", "title"
    )
    return (
        Output(spark, output)
        .publish(queues=PartitionedTable(numbered, "queue", sorted_by="position"))
        .read("queues")
    )


def queue_action_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the available commands and their request paths for each queue entry."""
    actions = queues.with_actions(_read_queue_entries(Site(spark, folder)))
    return actions.select(
        "queue", *KEY, "action_order", "queue_title", "command", "label", "path"
    )


def refresh_queue_pages(
    spark: SparkSession, folder: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the contents of each submission queue page after applying the command log."""
    site = Site(spark, folder)
    before = site.table("submissions").select(*KEY, "created", *SCORES)
    commands = site.table("commands").select(COMMAND_COLUMNS)
    after = checkpoint_rows(
        records_after(before, replay_commands(before, commands, site.types), site.types)
    )
    return searches.refresh_pages(
        site.types.classify(before, "queue"),
        site.types.classify(after, "queue"),
        page_size,
    )


def refresh_versioned_queue_pages(
    spark: SparkSession, folder: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the contents of each queue page for versioned types after applying the command log."""
    site = Site(spark, folder)
    history = site.table("revisions").select(*VERSION_KEY, "created", *SCORES)
    replay = replay_versions(
        history, command_entries(site.table("commands"), site.types), site.types
    )
    before = checkpoint_rows(queues.versioned_entries(history, site.types))
    after = checkpoint_rows(
        queues.versioned_entries(replay.decided_history(), site.types)
    )
    return searches.refresh_pages(before, after, page_size)


def queue_backlog_report(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2024, 6, 1)
) -> DataFrame:
    """Report each queue's size, author count and age, per type and in total.

    Entries created before ``cutoff`` count as overdue.
    """
    site = Site(spark, folder)
    return queues.backlog(_read_queue_entries(site), site.types, cutoff)


def type_family_queue_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the queue sizes for each type, including all of its subtypes."""
    site = Site(spark, folder)
    return queues.family_sizes(_read_queue_entries(site), site.types)


def _read_queue_entries(site: Site) -> DataFrame:
    return queues.queue_entries(
        site.table("submissions"), site.table("revisions"), site.types
    )
