"""Streams fed in several files, with a crash halfway through a batch's writes and one just before its commit."""

import os
from collections import Counter
from datetime import datetime, timedelta
from operator import itemgetter
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from anteroom import Output, Site
from anteroom.functions.scores import nan_as_null
from anteroom.plans import (
    decisions_sql,
    records_sql,
    get_query_sql,
    streams,
    streams_sql,
)
from anteroom.rules import KEY, SCORES
from anteroom.scale.lineage import get_checkpoint_dir
from anteroom.sources import schemas
from anteroom.streaming import base
from anteroom.streaming.commands import CommandStream
from anteroom.streaming.intake import IntakeStream
from anteroom.streaming.monitors import ModeratorSessions, RequestRates
from anteroom.streaming.tables import RANGES_PER_FOLDER, count_committed_batches
from anteroom.streaming.versions import EditStream
from anteroom.streaming.votes import VoteStream
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    to_multiset,
    content_types,
    with_read_counter,
    rows_in,
    run_sql,
    table,
)

NOON = datetime(2024, 1, 1, 12)

# For each query, its streamed tables and the order in which their rows arrive; none means any order.
ARRIVAL_ORDER_BY_STREAM = {
    streams.stream_state_changes: {"commands": ["seq"]},
    streams.stream_late_commands: {"commands": ["received_at", "seq"]},
    streams.stream_reconcile: {"revision_edits": ["seq"]},
    streams.stream_versioned_decisions: {"commands": ["seq"]},
    streams.stream_submission_intake: {"submission_writes": []},
    streams.stream_decision_rates: {"request_log": []},
    streams.stream_moderator_sessions: {"commands": []},
    streams.stream_review_deadlines: {"revision_edits": [], "commands": []},
    streams.stream_spam_bursts: {"submissions": []},
    streams.stream_user_votes: {"user_votes": []},
}


def write_stream_sources(
    source, target, arrivals: dict[str, list[str]], repeats: int = 5, files: int = 3
):
    """Copy a site, with each streamed table as a folder of files. Later files of a log repeat its first rows."""
    target.mkdir()
    for path in source.glob("*.parquet"):
        rows = pq.read_table(path)
        if path.stem not in arrivals:
            pq.write_table(rows, target / path.name)
            continue
        if order := arrivals[path.stem]:
            rows = rows.sort_by([(column, "ascending") for column in order])
        (target / path.name).mkdir()
        for number in range(files):
            share = list(
                range(number * len(rows) // files, (number + 1) * len(rows) // files)
            )
            again = list(range(repeats)) if "received_at" in rows.column_names else []
            file = target / path.name / f"{number}.parquet"
            pq.write_table(rows.take(share + again), file)
            os.utime(file, (path.stat().st_mtime + number,) * 2)
    return target


@pytest.mark.parametrize(
    "query", ARRIVAL_ORDER_BY_STREAM, ids=lambda query: query.__name__
)
def test_batch_boundaries_and_crashes_do_not_change_the_result(
    spark, hostile_folder, tmp_path, monkeypatch, query
):
    folder = write_stream_sources(
        hostile_folder, tmp_path / "site", ARRIVAL_ORDER_BY_STREAM[query]
    )
    output = tmp_path / "output"
    append = Output.append
    write_all = base.side_by_side

    def append_half(target, name, rows, keys, *options):
        is_second = name.endswith("batch=1")
        append(
            target,
            name,
            rows.filter(F.xxhash64(*keys) % 2 == 0) if is_second else rows,
            keys,
            *options,
        )
        if is_second:
            raise OSError("crash")

    def crash_before_the_commit(*writes):
        write_all(*writes)
        raise OSError("crash")

    for crash in [
        (Output, "append", append_half),
        (base, "side_by_side", crash_before_the_commit),
    ]:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(*crash)
            query(spark, folder, output, files_per_batch=1)
    assert_matches_sql(
        query(spark, folder, output, files_per_batch=1),
        get_query_sql(query),
        hostile_folder,
    )
    assert count_committed_batches(Output(spark, output)) == 3
    for written in output.rglob("batch=1"):
        assert set(to_multiset(pq.read_table(written).to_pylist()).values()) <= {1}


def test_a_command_stream_calls_handlers_and_keeps_the_table_current(
    spark, hostile_folder, tmp_path
):
    site = Site(
        spark,
        write_stream_sources(
            hostile_folder, tmp_path / "site", {"commands": ["seq"]}, files=2
        ),
    )
    heard = []

    def listen(calls):
        heard.extend(
            nan_as_null(calls)
            .select("seq", *KEY, "new_state", *SCORES, "author_id", "title")
            .collect()
        )

    handlers = dict.fromkeys(["Comment", "Note", "Loop", "comment"], listen)
    job = CommandStream(
        site.table("submissions"), site.types, tmp_path / "output", ["seq"], handlers
    )
    job.catch_up(site.stream("commands", files_per_batch=1))
    assert to_multiset(heard) == to_multiset(
        run_sql(decisions_sql.NOTIFY_STATE_HANDLERS, hostile_folder)[1]
    )
    survivors = run_sql(decisions_sql.APPLY_COMMANDS, hostile_folder)[1]
    assert rows_in(nan_as_null(job.records()), *KEY, *SCORES) == to_multiset(
        map(itemgetter(0, 1, 2, 3), survivors)
    )


def test_late_commands_are_set_aside_whole(spark, hostile_folder, tmp_path):
    site = Site(spark, hostile_folder)
    job = CommandStream(site.table("submissions"), site.types, tmp_path).catch_up(
        site.stream("commands")
    )
    late = (
        site.table("commands")
        .distinct()
        .join(job.outcomes().filter("outcome = 'late'"), "seq", "left_semi")
    )
    assert rows_in(job.late_commands()) == rows_in(late) != to_multiset([])


def test_writes_in_any_order_give_the_table_that_the_batch_job_gives(
    spark, hostile_folder, tmp_path
):
    site = Site(
        spark,
        write_stream_sources(
            hostile_folder,
            tmp_path / "site",
            {"submission_writes": []},
            repeats=40,
            files=2,
        ),
    )
    job = IntakeStream(site.table("submissions"), site.types, tmp_path / "output")
    job.catch_up(site.stream("submission_writes", files_per_batch=1))
    columns, rows = run_sql(records_sql.INGEST_SUBMISSION_WRITES, hostile_folder)
    assert rows_in(nan_as_null(job.records()), *columns[:-1]) == to_multiset(
        row[:-1] for row in rows
    )
    assert (
        job.quarantine().count() + sum(row[-1] for row in rows)
        == site.table("submission_writes").distinct().count()
    )


def test_every_request_counts_once_when_the_newest_file_arrives_first(
    spark, hostile_folder, tmp_path
):
    folder = write_stream_sources(
        hostile_folder, tmp_path / "site", {"request_log": ["received_at"]}
    )
    for file in (folder / "request_log.parquet").iterdir():
        os.utime(file, (file.stat().st_mtime - 10 * int(file.stem),) * 2)
    job = RequestRates(spark, tmp_path / "output")
    query = job.start(Site(spark, folder).stream("request_log", 1))
    query.awaitTermination()
    assert_matches_sql(job.table(), streams_sql.STREAM_DECISION_RATES, hostile_folder)
    assert all(
        "rocksdbSstFileSize" in state["customMetrics"]
        for state in query.lastProgress["stateOperators"]
    )


def append_stream_file(folder, name: str, rows: list[dict]) -> None:
    (folder / f"{name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(schemas.SITE_TABLES[name], rows),
        folder / f"{name}.parquet" / f"{uuid4()}.parquet",
    )


def test_a_scattered_batch_writes_only_its_rows_and_reads_only_their_ranges(
    spark, tmp_path
):
    types = content_types(spark, Wiki={"kind": "versioned"})
    folder_ids = 1024 * RANGES_PER_FOLDER
    versions = [
        ("Wiki", folder_ids * folder + n, 0.0, 1.0, 1, "old")
        for folder in range(8)
        for n in range(500)
    ]
    job = EditStream(
        table(spark, f"{schemas.HISTORY}, title string", versions),
        types,
        tmp_path / "output",
    )

    def edit(*edits: tuple[int, int, str]) -> None:
        values = {"item_type": "Wiki", "set_fields": ["title"], "ts": NOON}
        rows = [
            {"seq": seq, "id": n, "action": action, "title": f"edit {seq}", **values}
            for seq, n, action in edits
        ]
        append_stream_file(tmp_path, "revision_edits", rows)
        job.catch_up(Site(spark, tmp_path).stream("revision_edits"))

    edit((5, 0, "new_version"))
    # Files of other ranges are spoilt on purpose, so that reading one would fail the batch.
    others = {
        file: file.read_bytes()
        for file in tmp_path.glob("output/*/initial/key_range=[5-7]/*.parquet")
    }
    for file in others:
        file.write_bytes(b"spoilt")
    shared = Path(urlparse(get_checkpoint_dir(spark)).path)
    parked_before = set(shared.glob("anteroom-*"))
    files_before = set(tmp_path.glob("output/**/*.parquet"))
    scattered = [
        (10 + folder, folder_ids * folder, "new_version") for folder in range(1, 5)
    ]
    edit(*scattered, (4, 0, "new_version"), (20, 7, "delete_all"), (21, 8, "update"))

    files = set(tmp_path.glob("output/**/*.parquet"))
    written = Counter()
    for file in files - files_before:
        written[file.relative_to(tmp_path).parts[1]] += pq.read_metadata(file).num_rows
    assert written == dict.fromkeys(["history", "scores", "stage", "live"], 5) | {
        "progress": 6,
        "outcomes": 7,
    }
    assert (
        len(others) == 12
        and files_before <= files
        and set(shared.glob("anteroom-*")) == parked_before
    )

    for file, content in others.items():
        file.write_bytes(content)
    assert rows_in(
        job.outcomes().filter("outcome <> 'applied'"), "seq", "outcome"
    ) == to_multiset([(4, "late"), (21, "unknown_version")])
    edited = [(n, 2, f"edit {seq}") for seq, n, _ in [(5, 0, None), *scattered]]
    assert rows_in(
        job.live().filter("version > 1"), "id", "version", "title"
    ) == to_multiset(edited)
    assert job.live().count() == 3999 and job.history().count() == 4004


def test_a_batch_of_edits_selects_the_scores_of_its_records_once(
    spark, tmp_path, either_path
):
    versions = [("Wiki", 1, 0.0, 1.0, version) for version in range(1, 41)]
    history, reads = with_read_counter(table(spark, schemas.HISTORY, versions))
    job = EditStream(
        history, content_types(spark, Wiki={"kind": "versioned"}), tmp_path / "output"
    )
    edit = {"item_type": "Wiki", "id": 1, "version": 40, "ts": NOON}
    edits = [
        edit | {"seq": 1, "action": "delete_version"},
        edit | {"seq": 2, "action": "update", "version": 3},
    ]
    append_stream_file(tmp_path, "revision_edits", edits)
    job.catch_up(Site(spark, tmp_path).stream("revision_edits"))
    assert rows_in(job.live(), "version") == to_multiset([(39,)])
    # The four initial tables, the records' scores, the changed versions and the uncovered ones.
    assert reads.value <= 7 * len(versions)


def test_only_moved_heads_are_written_whole_despite_null_keys_and_repeated_rows(
    spark, tmp_path
):
    versions = [
        ("Wiki", n, 0.0, 1.0, v, None if n == 2 else f"v{v}")
        for n in (1, 2, 3, 4, 5, None)
        for v in (1, 2)
    ]
    history = table(spark, f"{schemas.HISTORY}, title string", versions + versions[:2])
    job = EditStream(
        history, content_types(spark, Wiki={"kind": "versioned"}), tmp_path / "output"
    )
    edits = [
        {"id": 1, "action": "update", "version": 2, "set_fields": ["moderation_score"]},
        {"id": 2, "action": "delete_version", "version": 2},
        {"id": 3, "action": "delete_all"},
        {"id": 4, "action": "update", "version": 1, "set_fields": ["title"]},
        {"id": 5, "action": "delete_version", "version": 2},
        {"id": 5, "action": "new_version", "set_fields": ["title"], "title": "again"},
        {"id": None, "action": "new_version"},
    ]
    log = [
        {"seq": seq, "item_type": "Wiki", "ts": NOON, **edit}
        for seq, edit in enumerate(edits)
    ]
    for rows in (log * 2, []):
        append_stream_file(tmp_path, "revision_edits", rows)
        job.catch_up(Site(spark, tmp_path).stream("revision_edits"))

    both = [(2, 1, None), (4, 2, "v2"), (5, 2, "again"), (None, 2, "v2")]
    assert rows_in(job.stage(), "id", "version", "title") == to_multiset(
        [(1, 2, "v2"), *both]
    )
    assert rows_in(job.live(), "id", "version", "title") == to_multiset(
        [(1, 1, "v1"), *both]
    )
    for store in ("stage", "live"):
        written = spark.read.parquet(str(tmp_path / "output" / store / "changes"))
        assert set(rows_in(written, "id", "_deleted")) == {
            (1, False),
            (2, False),
            (3, True),
            (5, False),
        }


def test_a_snapshot_holds_plain_tables_as_of_one_batch_and_is_written_once(
    spark, tmp_path
):
    history = table(
        spark,
        schemas.HISTORY,
        [("Wiki", n, 0.0, 1.0, version) for n in (1, 2) for version in (1, 2)],
    )
    job = EditStream(
        history, content_types(spark, Wiki={"kind": "versioned"}), tmp_path / "output"
    )
    snapshots = tmp_path / "snapshots"
    edit = {"item_type": "Wiki", "version": 2, "ts": NOON}
    assert rows_in(
        job.snapshot(snapshots, ["live"]).read("live"), "id", "version"
    ) == to_multiset([(1, 2), (2, 2)])
    with pytest.raises(FileExistsError, match="other tables"):
        job.snapshot(snapshots)

    actions = enumerate(["delete_version", "delete_all"], 1)
    append_stream_file(
        tmp_path,
        "revision_edits",
        [{"seq": n, "id": n, "action": action, **edit} for n, action in actions],
    )
    run = job.catch_up(Site(spark, tmp_path).stream("revision_edits")).snapshot(
        snapshots
    )
    for name in ("history", "stage", "live"):
        assert rows_in(spark.read.parquet(f"{run.folder}/{name}")) == to_multiset(
            [("Wiki", 1, 0.0, 1.0, 1)]
        )
    files = set(snapshots.rglob("*"))
    assert (
        job.snapshot(snapshots).number == run.number == 1
        and set(snapshots.rglob("*")) == files
    )


def test_changed_and_withdrawn_votes_move_a_score_back(spark, tmp_path):
    records = table(
        spark,
        schemas.RECORDS,
        [("Note", 1, 0.0, None), ("Note", 2, 10.0, 0.5), ("Note", 3, 0.0, 0.0)],
    )
    job = VoteStream(records, content_types(spark), tmp_path / "output")

    def tallies_after(*votes: tuple):
        rows = [
            dict(zip(("vote_id", "id", "user_id", "vote"), vote), item_type="Note")
            for vote in votes
        ]
        append_stream_file(tmp_path, "user_votes", rows)
        voted = (
            job.catch_up(Site(spark, tmp_path).stream("user_votes"))
            .tallies()
            .dropna(subset="votes_for")
        )
        return rows_in(
            voted, "id", "votes_for", "votes_against", "moderation_score", "new_state"
        )

    spam = (2, 1, 0, 1.5, "spam")
    first = tallies_after((5, 1, 7, 1), (6, 1, 8, 1), (7, 2, 7, 1), (8, 404, 7, 1))
    assert first == to_multiset([(1, 2, 0, 2.0, "approved"), spam])
    assert tallies_after((9, 1, 7, -1), (10, 1, 8, 0), (1, 2, 7, -1)) == to_multiset(
        [(1, 0, 1, -1.0, "unapproved"), spam]
    )


def test_a_running_stream_picks_up_a_late_file_that_joins_two_sessions(spark, tmp_path):
    (tmp_path / "commands.parquet").mkdir()
    job = ModeratorSessions(spark, tmp_path / "output")
    query = job.start(
        Site(spark, tmp_path).stream("commands"), every="100 milliseconds"
    )

    def sessions_after(*minutes: int):
        rows = [
            {"seq": minute, "moderator_id": 1, "ts": NOON + timedelta(minutes=minute)}
            for minute in minutes
        ]
        pq.write_table(
            make_arrow_table(schemas.SITE_TABLES["commands"], rows), tmp_path / "upload"
        )
        (tmp_path / "upload").rename(
            tmp_path / "commands.parquet" / f"{minutes[0]}.parquet"
        )
        query.processAllAvailable()
        return rows_in(job.table(), "session_start", "sent")

    try:
        assert job.table().isEmpty()
        assert sessions_after(0, 60) == to_multiset(
            [(NOON, 1), (NOON + timedelta(hours=1), 1)]
        )
        assert sessions_after(30) == to_multiset([(NOON, 3)])
    finally:
        query.stop()


def test_a_stream_refuses_an_output_whose_checkpoint_is_lost(
    spark, hostile_folder, tmp_path
):
    (tmp_path / "answers" / "changes" / "batch=0").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="no checkpoint"):
        streams.stream_review_deadlines(spark, hostile_folder, tmp_path)
