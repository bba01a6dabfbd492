"""Tests for searches and versioned decisions on a small site, using hand-computed expected results."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from anteroom import Site
from anteroom.operators.field_searches import FieldSearch
from anteroom.operators.queues import flat_entries
from anteroom.operators.searches import get_search_pages
from anteroom.plans import edits, queues
from anteroom.session import settings
from anteroom.sources import schemas
from tests.support import make_arrow_table, to_multiset, rows_in, table


def make_record(item_type: str, number: int, created_day: int, **overrides) -> dict:
    return {
        "item_type": item_type,
        "id": number,
        "created": datetime(2024, 1, created_day),
        "moderation_score": 0.0,
    } | overrides


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a small site and return its directory.

    It has five unapproved posts (post 5 is the oldest) and one reply. Page 1 has a live version and a draft;
    page 2 has only a draft.
    """
    approved = {"moderation_score": 1.0}
    tables = {
        "content_types": [
            ("Post", 1, None, "flat", None, None, False),
            ("Reply", 2, "Post", "flat", None, None, False),
            ("Page", 3, None, "versioned", None, None, True),
        ],
        "submissions": [
            *(
                make_record("Post", n, 12 - 2 * n, topic_id=n % 2, title=f"Hello_{n}")
                for n in (1, 2, 3)
            ),
            *(make_record("Post", n, 12 - 2 * n, topic_id=n % 2) for n in (4, 5)),
            make_record("Reply", 1, 3, client={"agent": "bot"}),
        ],
        "revisions": [
            make_record("Page", 1, 1, version=1, title="first", **approved),
            make_record("Page", 1, 1, version=3, title="draft"),
            make_record("Page", 2, 2, version=1, title="new"),
            make_record("Unlisted", 1, 1, version=1),
        ],
        "review_details": [("Page", 1, 1, 9, 5, None), ("Page", 1, 3, 9, 1, None)],
        "commands": [
            {
                "seq": 1,
                "item_type": "Page",
                "id": 1,
                "expected_state": "unapproved",
                "command": "approve",
            },
            {
                "seq": 2,
                "item_type": "Page",
                "id": 1,
                "expected_state": "any",
                "command": "isham",
            },
            {
                "seq": 3,
                "item_type": "Unlisted",
                "id": 1,
                "expected_state": "any",
                "command": "approve",
            },
        ],
        "queue_searches": [
            {"search_id": 1, "item_type": "Post"},
            {"search_id": 2, "item_type": "Reply"},
        ],
    }
    path = tmp_path_factory.mktemp("worked")
    for name, schema in schemas.SITE_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), path / f"{name}.parquet"
        )
    return path


@pytest.mark.parametrize(
    "top_k", [1000, 2, -1], ids=["all early", "some deep", "all deep"]
)
def test_search_paginates_and_filters_on_any_column(spark, folder, top_k):
    site = Site(spark, folder)
    entries = flat_entries(site.table("submissions"), site.types)
    search_rows = [
        (1, 0, None, None),
        (2, 2, None, None),
        (3, 3, None, None),
        (4, 1, 1, None),
        (5, 0, 0, "LLO_"),
    ]
    schema = "search_id bigint, page int, topic_id int, title_term string, item_type string, state string"
    searches = table(spark, schema, [(*search, "Post", None) for search in search_rows])
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": str(top_k)}):
        pages = rows_in(
            get_search_pages(entries, searches, page_size=2),
            "search_id",
            "position",
            "id",
        )
    assert pages == to_multiset([(1, 1, 5), (1, 2, 4), (2, 5, 1), (4, 3, 1), (5, 1, 2)])
    assert get_search_pages(entries, searches.limit(0)).isEmpty()
    with pytest.raises(schemas.SchemaError, match="no column colour"):
        get_search_pages(entries, searches.withColumnRenamed("topic_id", "colour"))


def test_field_searches_match_only_queued_version_and_support_page_selection(
    spark, folder
):
    searches = [
        FieldSearch(1, "Page", "approved", [("rating", "=", 5)]),
        FieldSearch(2, "Page", "unapproved", [("rating", "=", 5)]),
        FieldSearch(3, "Post", "unapproved", [("title", "contains", "O_")], page=1),
        FieldSearch(4, "Reply", "unapproved", [("client.agent", "=", "bot")]),
    ]
    pages = queues.serve_field_search_pages(spark, folder, searches, page_size=2)
    assert rows_in(
        pages, "search_id", "position", "page", "total_pages", "id", "version"
    ) == to_multiset([(1, 1, 0, 1, 1, 1), (3, 3, 1, 2, 1, None), (4, 1, 0, 1, 1, None)])
    with pytest.raises(schemas.SchemaError, match="no field place.street"):
        queues.serve_field_search_pages(
            spark,
            folder,
            [FieldSearch(1, "Page", "spam", [("place.street", "=", "x")])],
        )


def test_type_family_is_paginated_as_single_queue(spark, folder):
    pages = queues.serve_family_queue_pages(spark, folder, page_size=3)
    assert rows_in(pages, "search_id", "position", "item_type", "id") == to_multiset(
        [(1, 1, "Post", 5), (1, 2, "Reply", 1), (1, 3, "Post", 4), (2, 1, "Reply", 1)]
    )


def test_approving_draft_shifts_next_draft_to_previous_page(spark, folder):
    pages = queues.refresh_versioned_queue_pages(spark, folder, page_size=1)
    assert rows_in(pages, "queue", "page", "id", "shown_page", "is_new") == to_multiset(
        [
            ("approved", 0, 1, 0, False),
            ("unapproved", 0, 2, 0, True),
            ("unapproved", 1, 2, 0, False),
        ]
    )


def test_handler_is_notified_of_draft_approval_but_not_score_only_updates(
    spark, folder
):
    calls = edits.notify_versioned_handlers(spark, folder)
    assert rows_in(calls, "seq", "id", "version", "new_state", "title") == to_multiset(
        [(1, 1, 3, "approved", "draft")]
    )


def test_bulk_approval_skips_drafts_of_unregistered_types(spark, folder):
    published = edits.bulk_approve_drafts(spark, folder)
    assert rows_in(published, "item_type", "id", "version", "old_live") == to_multiset(
        [("Page", 1, 3, 1)]
    )
