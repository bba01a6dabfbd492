"""Tests for physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest

from anteroom import ContentTypes, Output, Site
from anteroom.jobs.monthly import MonthlyReplay
from anteroom.operators.queues import flat_entries, versioned_entries
from anteroom.operators.searches import get_search_pages
from anteroom.operators.stages import get_live_versions, get_versioned_view
from anteroom.operators.states import get_flat_view
from anteroom.plans import decisions, queues, scores, stages
from anteroom.session import settings
from anteroom.sources.outputs import Run, PartitionedTable
from tests.support import to_multiset, content_types, rows_in, table


@pytest.fixture
def plan_of(spark, capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield get_plan


@pytest.fixture(scope="module")
def site(spark, data_dir):
    return Site(spark, data_dir / "sf0.001")


def count_operators(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "view, score", [("approved", "moderation_score"), ("spam", "spam_score")]
)
def test_flat_view_pushes_down_filter_without_a_join(site, plan_of, view, score):
    plan = plan_of(
        get_flat_view(site.table("submissions"), site.types, view).select("id")
    )
    assert f"GreaterThanOrEqual({score}" in plan
    assert "Exchange" not in plan and "body" not in plan


def test_filtering_by_kind_prunes_partitions(spark, site, plan_of, tmp_path):
    stored = (
        Output(spark, tmp_path)
        .publish(records=PartitionedTable(site.table("submissions")))
        .read("records")
    )
    assert re.search(
        r"PartitionFilters: \[item_type#\d+ IN",
        plan_of(site.types.of_kind(stored, "flat")),
    )


def test_queues_scan_history_once_and_reduce_it_before_the_shuffle(
    spark, site, plan_of
):
    plan = plan_of(queues.queue_action_paths(spark, site.folder))
    assert (
        count_operators("Scan parquet", plan),
        count_operators("Exchange", plan),
    ) == (2, 1)
    assert "row_number(), 1, Partial" in plan and "body" not in plan


def test_flat_replay_shuffles_each_input_once_without_python_udfs(spark, site, plan_of):
    plan = plan_of(decisions.state_changes(spark, site.folder))
    assert count_operators("Exchange", plan) == 2
    assert not re.search("Python|Arrow|Pandas|body", plan)


def test_threshold_candidates_share_one_scan_per_table(spark, site, plan_of):
    plan = plan_of(scores.threshold_change_impact(spark, site.folder))
    assert count_operators("Scan parquet", plan) == 2 and "Join" not in plan


def test_searches_match_entries_with_an_equi_join(spark, site, plan_of):
    plan = plan_of(queues.queue_page_summary(spark, site.folder))
    assert "BroadcastHashJoin" in plan and not re.search("NestedLoop|Cartesian", plan)


def shuffles_text(plan: str) -> bool:
    return bool(re.search(r"Exchange\nInput .*\blang#", plan))


@pytest.mark.parametrize("inline_limit", [64, 1])
def test_score_filters_push_down_to_version_scans_regardless_of_type_count(
    site, plan_of, inline_limit
):
    types = ContentTypes(site.table("content_types"), inline_limit)
    assert re.search(
        r"GreaterThanOrEqual\(moderation_score,\d",
        plan_of(get_live_versions(site.table("revisions"), types)),
    )
    spam = get_versioned_view(
        site.table("stage_copies"), site.table("live_copies"), types, "spam"
    )
    assert re.search(r"GreaterThanOrEqual\(spam_score,\d", plan_of(spam))


def test_all_five_versioned_views_share_one_join(spark, site, plan_of):
    plan = plan_of(stages.read_versioned_views(spark, site.folder))
    assert (
        count_operators("Scan parquet", plan),
        count_operators("Exchange", plan),
    ) == (2, 2)


def test_search_filters_on_body_before_the_shuffle(spark, site, plan_of):
    assert not re.search(
        r"Exchange\nInput .*\bbody#",
        plan_of(queues.search_in_state(spark, site.folder)),
    )


def test_early_pages_are_limited_before_the_shuffle_and_matches_are_not_materialized(
    site, plan_of
):
    entries = flat_entries(site.table("submissions"), site.types)
    searches = site.table("queue_searches")
    assert "row_number(), 12, Partial" in plan_of(
        get_search_pages(entries, searches.where("page <= 2"))
    )
    assert not re.search(
        r"ExistingRDD\nOutput .*created#|anteroom-",
        plan_of(get_search_pages(entries, searches)),
    )


def test_latest_versions_are_materialized_only_for_deep_pagination(site, plan_of):
    entries = versioned_entries(site.table("revisions"), site.types)
    searches = site.table("queue_searches")
    early_pages_plan = plan_of(
        get_search_pages(entries, searches.where("page <= 2"), costly_entries=True)
    )
    assert (
        early_pages_plan.count("revisions.parquet") == 1
        and "anteroom-" not in early_pages_plan
    )
    assert "revisions.parquet" not in plan_of(
        get_search_pages(entries, searches, costly_entries=True)
    )


def test_monthly_replay_writes_full_records_without_reshuffling_text(
    spark, plan_of, tmp_path, monkeypatch
):
    plans, original_write = [], Run.write

    def capture_plan_and_write(run, **tables):
        if "records" in tables:
            plans.append(plan_of(tables["records"].rows))
        original_write(run, **tables)

    monkeypatch.setattr(Run, "write", capture_plan_and_write)
    notes = table(
        spark,
        "item_type string, id bigint",
        [("Note", note_id) for note_id in range(3)],
    )
    records = notes.selectExpr(
        "*", "0D AS spam_score", "0D AS moderation_score", "string(id) AS lang"
    )
    commands = notes.where("id < 2").selectExpr(
        "*",
        "id AS seq",
        "'any' AS expected_state",
        "'approve' AS command",
        "make_timestamp_ntz(2024, int(id) + 1, 1, 0, 0, 0) AS received_at",
    )
    MonthlyReplay(records, content_types(spark), tmp_path).catch_up(commands)
    assert len(plans) == 2 and not any(map(shuffles_text, plans))
    for run_number in range(2):
        stored = rows_in(
            Output(spark, tmp_path).run(run_number).read("records"),
            "lang",
            "moderation_score",
        )
        assert stored == to_multiset(
            (str(note_id), float(note_id <= run_number)) for note_id in range(3)
        )
