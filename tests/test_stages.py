from datetime import datetime

import pytest
from pyspark.sql import functions as F

from anteroom.operators import stages
from anteroom.operators.decisions import apply_decision_to_versions
from anteroom.operators.edits import (
    net_updates,
    new_versions,
    patch_versions,
    remove_versions,
)
from anteroom.operators.queues import search_queues
from anteroom.operators.states import get_history_view
from anteroom.sources import schemas
from tests.support import to_multiset, content_types, rows_in, table

SCORES_BY_STATE = {"U": (0.0, 0.0), "A": (0.0, 1.0), "J": (10.0, 0.0), "X": (10.0, 1.0)}

# Version history by record id. Each version is encoded as its number followed by a SCORES_BY_STATE key.
HISTORIES = {
    1: "1U",
    2: "1A",
    3: "1A 2U",
    4: "1A 2J",
    5: "1J",
    6: "1A 2U 3A",
    7: "1J 2U",
    8: "1A 2A 5U",
    9: "1A 2X",
}
EXPECTED_STAGE_VERSIONS = {1: 1, 2: 1, 3: 2, 4: 2, 5: 1, 6: 3, 7: 2, 8: 5, 9: 2}
EXPECTED_LIVE_VERSIONS = {2: 1, 3: 1, 4: 1, 6: 3, 8: 2, 9: 1}


@pytest.fixture(scope="module")
def history(spark):
    """Build a history where lower versions have later edit times, so ordering by timestamp gives wrong results."""
    rows = [
        (
            "Wiki",
            record_id,
            *SCORES_BY_STATE[state_code],
            int(version),
            datetime(2024, 1, 9 - int(version)),
            f"v{version}",
        )
        for record_id, versions in HISTORIES.items()
        for version, state_code in versions.split()
    ]
    return table(
        spark, f"{schemas.HISTORY}, last_edited timestamp_ntz, title string", rows
    )


@pytest.fixture(scope="module")
def types(spark):
    return content_types(spark, Wiki={"kind": "versioned"})


def collect_versions_by_id(df) -> dict[int, int]:
    rows = df.select("id", "version").collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def make_edits_df(spark, *edits: dict):
    rows = [
        {"seq": seq, "ts": datetime(2024, 2, 1), "item_type": "Wiki"} | edit
        for seq, edit in enumerate(edits)
    ]
    return table(spark, schemas.EDITS, rows + rows)


def test_stage_and_live_are_selected_by_version_number(history, types):
    combined = stages.union_stage_and_live(history, types)
    assert (
        collect_versions_by_id(stages.get_stage_versions(history))
        == collect_versions_by_id(combined.filter("store = 'stage'"))
        == EXPECTED_STAGE_VERSIONS
    )
    assert (
        collect_versions_by_id(stages.get_live_versions(history, types))
        == collect_versions_by_id(combined.filter("store = 'live'"))
        == EXPECTED_LIVE_VERSIONS
    )


@pytest.mark.parametrize(
    "view, shown",
    [
        ("approved", EXPECTED_LIVE_VERSIONS),
        ("approved_if_latest", {2: 1, 6: 3}),
        ("unapproved", {1: 1, 3: 2, 7: 2, 8: 5}),
        ("spam", {4: 2, 5: 1, 9: 2}),
        ("any", EXPECTED_STAGE_VERSIONS),
    ],
)
def test_views_overlap_for_records_with_pending_drafts(history, types, view, shown):
    stage = stages.get_stage_versions(history)
    live = stages.get_live_versions(history, types)
    assert (
        collect_versions_by_id(stages.get_versioned_view(stage, live, types, view))
        == shown
    )
    assert collect_versions_by_id(get_history_view(history, types, view)) == shown


def test_versioned_view_defaults_to_live_and_rejects_unknown_views(history, types):
    stage = stages.get_stage_versions(history)
    live = stages.get_live_versions(history, types)
    assert stages.get_versioned_view(stage, live, types) is live
    with pytest.raises(ValueError, match="unknown view"):
        stages.get_versioned_view(stage, live, types, "draft")


def test_queue_search_excludes_superseded_versions(spark, history, types):
    matches = search_queues(
        table(spark, schemas.RECORDS, []), history, types, "title = 'v1' OR id = 6"
    )
    assert rows_in(matches.filter("id >= 6"), "queue", "id", "version") == to_multiset(
        [("approved", 6, 3), ("approved", 9, 1)]
    )
    latest = stages.get_latest_matching_versions(
        history.filter("id >= 6"), version=F.col("title") == "v1"
    )
    assert collect_versions_by_id(latest) == {6: 1, 7: 1, 8: 1, 9: 1}


def test_publish_overwrites_newer_rows_and_skips_unknown_versions(spark, history):
    version_keys = table(
        spark,
        schemas.VERSION_KEYS,
        [("Wiki", 8, 1), ("Wiki", 8, 2), ("Wiki", 6, 7), ("Wiki", 1, 1)],
    )
    published = stages.publish_versions(
        history, version_keys, stages.get_stage_versions(history).filter("id IN (6, 8)")
    )
    assert rows_in(published, "id", "title", "change") == to_multiset(
        [(8, "v2", "replaced"), (6, "v3", "kept"), (1, "v1", "inserted")]
    )


@pytest.mark.parametrize("reset_scores, score", [(False, 1.0), (True, 0.0)])
def test_new_version_inherits_approval_unless_scores_are_reset(
    spark, history, reset_scores, score
):
    edits = make_edits_df(
        spark,
        {"id": 2, "action": "new_version", "set_fields": ["title"], "title": "new"},
        {"id": 2, "action": "new_version", "title": "not named"},
    )
    assert rows_in(
        new_versions(history, edits, reset_scores),
        "version",
        "title",
        "moderation_score",
    ) == to_multiset([(2, "new", score), (3, "new", score)])


def test_update_can_write_null_to_old_version(spark, history, types):
    edits = make_edits_df(
        spark,
        {"id": 8, "action": "update", "version": 2, "set_fields": ["moderation_score"]},
    )
    patched = patch_versions(history, net_updates(edits))
    assert rows_in(patched, "id", "version", "title") == rows_in(
        history, "id", "version", "title"
    )
    assert collect_versions_by_id(
        stages.get_live_versions(patched, types)
    ) == EXPECTED_LIVE_VERSIONS | {8: 1}


def test_stage_and_live_fall_back_after_deletes(spark, history, types):
    edits = make_edits_df(
        spark,
        {"id": 6, "action": "delete_version", "version": 3},
        {"id": 3, "action": "delete_version", "version": 1},
        {"id": 2, "action": "delete_version"},
        {"id": 8, "action": "delete_all"},
    )
    summary = stages.summarize_versions(remove_versions(history, edits), types).filter(
        "id IN (2, 3, 6, 8)"
    )
    assert rows_in(summary, "id", "stage_version", "live_version") == to_multiset(
        [(2, 1, 1), (3, 2, None), (6, 2, 1)]
    )


@pytest.mark.parametrize(
    "record, decision, view, live_version",
    [
        (3, "approve", "unapproved", 2),
        (8, "unapprove", "approved", 1),
        (3, "isspam", "approved", None),
        (4, "isham", "spam", 1),
        (9, "isham", "spam", 2),
        (4, "approve", "unapproved", 1),
    ],
)
def test_decision_applies_to_version_selected_by_view(
    history, types, record, decision, view, live_version
):
    updated = apply_decision_to_versions(
        history, history.filter(F.col("id") == record), types, decision, view
    )
    expected = {
        record_id: version
        for record_id, version in (
            EXPECTED_LIVE_VERSIONS | {record: live_version}
        ).items()
        if version
    }
    assert collect_versions_by_id(stages.get_live_versions(updated, types)) == expected


def test_materialize_stores_preserves_payload_columns_that_collide_with_result_columns(
    history, types
):
    shops = history.selectExpr("*", "'Ohio' AS state", "7 AS store")
    assert rows_in(
        stages.materialize_stores(shops, types)["live"], "state", "store"
    ) == to_multiset([("Ohio", 7)] * len(EXPECTED_LIVE_VERSIONS))
