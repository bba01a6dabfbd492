"""Tests for batch job side outputs, failure recovery and idempotent reruns."""

from collections import Counter
from datetime import date
from shutil import copytree

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from anteroom import Output, Site
from anteroom.__main__ import main
from anteroom.functions.scores import nan_as_null
from anteroom.jobs import records as record_jobs
from anteroom.jobs import versions as version_jobs
from anteroom.jobs.endpoint import moderate_requests
from anteroom.jobs.handlers import notify_about_records
from anteroom.jobs.monthly import MonthlyReplay
from anteroom.jobs.retention import prune_history
from anteroom.operators.stages import get_live_versions, get_stage_versions
from anteroom.plans import decisions, get_query_sql
from anteroom.plans import records as record_plans
from anteroom.plans.shared_sql import FLAT_COMMANDS, build_flat_replay_cte
from anteroom.rules import KEY, SCORES, STATES
from anteroom.sources import schemas
from anteroom.sources.files import HadoopFileSystem
from anteroom.streaming.intake import IntakeStream
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    to_multiset,
    rows_in,
    run_sql,
    table,
)


@pytest.fixture(scope="module")
def site(spark, hostile_folder):
    return Site(spark, hostile_folder)


def assert_stores_match_history(history, run, types):
    assert rows_in(nan_as_null(run.read("stage"))) == rows_in(
        nan_as_null(get_stage_versions(history))
    )
    assert rows_in(nan_as_null(run.read("live"))) == rows_in(
        nan_as_null(get_live_versions(history, types))
    )


def test_schema_mismatch_fails_before_writing(site, tmp_path):
    records = site.table("submissions").selectExpr(
        "item_type", "string(id) AS id", "spam_score"
    )
    with pytest.raises(
        schemas.SchemaError,
        match="records: id is string, not bigint; moderation_score is missing",
    ):
        record_jobs.apply_command_log(
            records, site.table("commands"), site.types, tmp_path
        )
    edits = site.table("revision_edits").drop("set_fields")
    with pytest.raises(schemas.SchemaError, match="edits: set_fields is missing"):
        version_jobs.apply_edit_log(
            site.table("revisions"), edits, site.types, tmp_path
        )
    assert not list(tmp_path.iterdir())


def test_every_command_is_applied_or_rejected_and_rerun_is_idempotent(
    spark, site, tmp_path
):
    records = site.table("submissions")
    commands = site.table("commands")
    first_run = record_jobs.apply_command_log(records, commands, site.types, tmp_path)
    applied_count = first_run.read("applied").selectExpr("sum(applied)").first()[0]
    assert (
        applied_count + first_run.read("refused").count()
        == site.types.unversioned(commands).distinct().count()
    )
    assert first_run.read("records").dtypes == records.dtypes
    record_jobs.apply_command_log(records, commands, site.types, tmp_path)
    assert rows_in(Output(spark, tmp_path).read("records")) == rows_in(
        first_run.read("records")
    )


def test_invalid_writes_are_quarantined_with_a_reason(spark, tmp_path):
    # Synthetic input: every line except the first is deliberately malformed.
    reasons = {
        '{"item_type": "Note", "id": -9223372036854775808, "title": " a ", "spam_score": 1e1}': None,
        None: "not_json",
        '{"item_type": "Note", "id": 1': "not_json",
        '{"item_type": "Note", "id": 1}, 0] and more': "not_json",
        "{'item_type': 'Note', 'id': 1}": "not_json",
        '{"item_type": "Note", "id": 1, "spam_score": NaN}': "not_json",
        '[{"item_type": "Note", "id": 1}]': "not_an_object",
        '{"Item_Type": "Note", "id": 1}': "bad_item_type",
        '{"item_type": "Note", "id": 1.0}': "bad_id",
        '{"item_type": "Note", "id": 1, "body": ["a"]}': "bad_body",
        '{"item_type": "Note", "id": 1, "moderation_score": true}': "bad_moderation_score",
    }
    writes = table(
        spark,
        schemas.WRITES,
        [(seq, None, line) for seq, line in enumerate(reasons)] * 2,
    )
    run = record_jobs.ingest_writes(
        table(spark, schemas.WRITABLE_RECORDS, []), writes, tmp_path
    )
    assert rows_in(run.read("quarantine"), "line", "reason") == to_multiset(
        list(reasons.items())[1:]
    )
    assert rows_in(run.read("records"), "id", "title", *SCORES) == to_multiset(
        [(-(2**63), " a ", 10.0, 0.0)]
    )


def test_handlers_receive_full_records_once_after_a_failure(site, tmp_path):
    records = site.table("submissions")
    commands = site.table("commands")
    delivered = []

    def failing_handler(notifications):
        raise ConnectionError

    def notify(command_log, handler):
        return notify_about_records(
            records, command_log, site.types, {"Comment": handler}, tmp_path
        )

    def recording_handler(notifications):
        delivered.extend(notifications.collect())

    notify_about_records(
        records, commands.filter("seq < 500"), site.types, {}, tmp_path
    )
    notify(commands.filter("seq < 1000"), recording_handler)
    with pytest.raises(ConnectionError):
        notify(commands, failing_handler)
    outbox = notify(commands, recording_handler)
    assert outbox.columns == [*records.columns, "seq", "new_state"]
    assert delivered and to_multiset(delivered) == rows_in(
        outbox.filter("item_type = 'Comment'")
    )
    assert set(rows_in(outbox, "seq").values()) == {1}


def test_monthly_replay_resumes_after_failure_and_applies_late_commands_in_order(
    site, hostile_folder, tmp_path, monkeypatch, either_path
):
    records = site.table("submissions")
    commands = site.table("commands")
    MonthlyReplay(records, site.types, tmp_path).catch_up(
        commands, through=date(2024, 3, 1)
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopFileSystem, "rename", lambda *_: 1 / 0)
        MonthlyReplay(records, site.types, tmp_path).catch_up(commands)
    replay = MonthlyReplay(records, site.types, tmp_path)
    assert replay.progress().count() == 2
    replay.catch_up(commands)

    expected = []
    for month in range(2, 6):
        received_sql = f"(FROM {FLAT_COMMANDS} WHERE month(received_at) <= {month})"
        _, remaining = run_sql(
            f"WITH RECURSIVE {build_flat_replay_cte(received_sql)} FROM survivors",
            hostile_folder,
        )
        counts = Counter(row[4] for row in remaining)
        expected.append(
            (
                date(2024, month, 1),
                *(counts[state] for state in STATES),
                records.count() - len(remaining),
            )
        )
    assert rows_in(replay.progress().drop("run_number", "received")) == to_multiset(
        expected
    )
    assert replay.records().dtypes == records.dtypes
    assert rows_in(nan_as_null(replay.records()), *KEY, *SCORES) == to_multiset(
        row[:4] for row in remaining
    )


def test_new_commands_reprocess_their_month_and_later_months(
    spark, site, hostile_folder, tmp_path
):
    commands = site.table("commands")
    replay = MonthlyReplay(site.table("submissions"), site.types, tmp_path)
    replay.catch_up(
        commands.filter("received_at < TIMESTAMP_NTZ '2024-03-10 03:00:00'")
    )
    assert Output(spark, tmp_path).numbers() == [0, 1]
    replay.catch_up(commands)
    replay.catch_up(commands)
    assert rows_in(replay.progress(), "run_number") == to_multiset(
        [(0,), (2,), (3,), (4,)]
    )
    counts = replay.progress().drop("run_number", "received")
    assert_matches_sql(
        counts, get_query_sql(decisions.resume_command_replay), hostile_folder
    )


def test_rerun_removes_withdrawn_records_from_export(
    spark, site, hostile_folder, tmp_path
):
    export_dir = str(tmp_path / "export")
    withdrawn_dir = copytree(hostile_folder, tmp_path / "site")
    all_spam = site.table("submissions").withColumn("spam_score", F.lit(99.0))
    pq.write_table(all_spam.toArrow(), withdrawn_dir / "submissions.parquet")
    initial_count = record_plans.publish_approved_content(
        spark, hostile_folder, export_dir
    ).count()
    republished = record_plans.publish_approved_content(
        spark, withdrawn_dir, export_dir
    )
    assert rows_in(
        spark.read.parquet(f"{export_dir}/published"), *republished.columns
    ) == rows_in(republished)
    assert (
        0
        < spark.read.parquet(export_dir, recursiveFileLookup=True).count()
        == republished.count()
        < initial_count
    )


def test_batch_and_stream_accept_duplicate_keys_in_ignored_json_fields(
    spark, site, tmp_path
):
    line = '{"item_type": "Note", "id": 2, "title": "t", "meta": {"a": 1, "a": 2}, "meta": 3}'
    pq.write_table(
        make_arrow_table(schemas.WRITES, [(1, None, line)]),
        tmp_path / "submission_writes.parquet",
    )
    records = table(spark, schemas.WRITABLE_RECORDS, [])
    writes = table(spark, schemas.WRITES, [(1, None, line)])
    batch = record_jobs.ingest_writes(records, writes, None).read("records")
    stream = IntakeStream(records, site.types, None).catch_up(
        Site(spark, tmp_path).stream("submission_writes")
    )
    assert (
        rows_in(batch, "id", "title")
        == rows_in(stream.records(), "id", "title")
        == to_multiset([(2, "t")])
    )


def test_endpoint_tables_are_consistent_with_outcomes(site, tmp_path):
    records = site.table("submissions")
    history = site.table("revisions")
    run = moderate_requests(
        site.table("request_log"), records, history, site.types, tmp_path
    )
    outcomes = run.read("outcomes")
    assert_stores_match_history(run.read("history"), run, site.types)
    malformed = outcomes.filter("outcome = 'malformed'")
    assert rows_in(run.read("quarantine"), "request_id") == rows_in(
        malformed, "request_id"
    )
    deleted_count = (
        records.count()
        + history.count()
        - run.read("records").count()
        - run.read("history").count()
    )
    assert (
        deleted_count
        == outcomes.filter("outcome = 'applied' AND new_state IS NULL").count()
        > 0
    )
    expected_changes = outcomes.filter(
        "old_state <> new_state AND item_type IN ('Comment', 'Note', 'Wiki', 'Loop')"
    )
    assert rows_in(run.read("state_changes"), "request_id") == rows_in(
        expected_changes, "request_id"
    )


def test_edit_log_keeps_stores_consistent_and_quarantines_invalid_edits(site, tmp_path):
    history = site.table("revisions")
    run = version_jobs.apply_edit_log(
        history, site.table("revision_edits"), site.types, tmp_path
    )
    assert run.read("history").dtypes == history.dtypes
    assert_stores_match_history(run.read("history"), run, site.types)
    assert set(rows_in(run.read("quarantine"), "action", "outcome")) == {
        ("UPDATE", "unknown_action"),
        ("approve", "unknown_action"),
        ("update", "unknown_version"),
        ("delete_version", "unknown_version"),
    }


def test_repair_stores_is_idempotent(site, tmp_path):
    history, stage, live = (
        site.table(name) for name in ("revisions", "stage_copies", "live_copies")
    )
    first_run = version_jobs.repair_stores(history, stage, live, site.types, tmp_path)
    assert_stores_match_history(history, first_run, site.types)
    rerun = version_jobs.repair_stores(
        history, first_run.read("stage"), first_run.read("live"), site.types, tmp_path
    )
    assert not first_run.read("repairs").isEmpty() and rerun.read("repairs").isEmpty()


def test_refreshing_every_key_equals_a_full_rebuild(site, tmp_path):
    history, stage, live = (
        site.table(name) for name in ("revisions", "stage_copies", "live_copies")
    )
    run = version_jobs.refresh_stores(
        history, stage, live, site.types, history.union(stage).union(live), tmp_path
    )
    assert_stores_match_history(history, run, site.types)


def test_pruning_is_lossless_and_reruns_preserve_the_archive(spark, site, tmp_path):
    history = site.table("revisions")
    run = prune_history(history, site.types, tmp_path)
    assert rows_in(get_live_versions(run.read("history"), site.types)) == rows_in(
        get_live_versions(history, site.types)
    )
    assert (
        prune_history(run.read("history"), site.types, tmp_path)
        .read("removed")
        .isEmpty()
    )
    prune_history(history, site.types, tmp_path)
    archive = spark.read.parquet(str(tmp_path / "archive"))
    assert rows_in(run.read("history")) + rows_in(archive, *history.columns) == rows_in(
        history
    )


def test_cli_runs_jobs_and_saves_reports(spark, hostile_folder, tmp_path, capsys):
    main(
        [
            "reconcile_stages",
            str(hostile_folder),
            "--output",
            str(tmp_path / "stores"),
            "--show",
            "1",
        ]
    )
    main(["version_flags", str(hostile_folder), "--save", str(tmp_path / "flags")])
    assert "has_approved_version" in capsys.readouterr().out
    assert not Output(spark, tmp_path / "stores").read("live").isEmpty()
    assert not spark.read.parquet(str(tmp_path / "flags")).isEmpty()


def test_replays_and_repairs_preserve_arbitrary_payload_columns(site, tmp_path):
    payload = {
        "`a.b c`": "map(title IS NULL, array(id))",
        "state": "CAST(id AS decimal(30, 2))",
        "store": "item_type",
    }
    history, stage, records = (
        site.table(name).selectExpr(
            "*", *(f"{expr} AS {column}" for column, expr in payload.items())
        )
        for name in ("revisions", "stage_copies", "submissions")
    )
    commands = site.table("commands")
    edits = site.table("revision_edits").filter("action <> 'new_version'")
    results = [
        (
            records,
            record_jobs.apply_command_log(records, commands, site.types, tmp_path).read(
                "records"
            ),
        ),
        (
            history,
            version_jobs.recover_history(
                history, edits, commands, site.types, tmp_path
            ).read("live"),
        ),
        (
            history,
            version_jobs.repair_stores(
                history, stage, stage, site.types, tmp_path
            ).read("stage"),
        ),
    ]
    for input_df, output_df in results:
        assert output_df.dtypes == input_df.dtypes
        assert (
            to_multiset([])
            < rows_in(output_df, *KEY, *payload)
            <= rows_in(input_df, *KEY, *payload)
        )
