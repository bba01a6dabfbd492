"""Tests for monthly replay on small logs: input read counts and handling of late, duplicate and missing rows."""

from datetime import date, datetime

import pytest

from anteroom.jobs.monthly import MonthlyReplay
from anteroom.rules import STATES
from anteroom.sources import schemas
from tests.support import to_multiset, content_types, with_read_counter, rows_in, table

RECORDS_SCHEMA = f"{schemas.RECORDS}, title string"
COMMAND_LOG_SCHEMA = f"{schemas.COMMANDS}, received_at timestamp_ntz"


def received(
    month: int,
    seq: int,
    record_id: int | None,
    command: str,
    view: str = "any",
    item_type: str = "Note",
):
    return seq, item_type, record_id, view, command, datetime(2024, month, 1)


def get_monthly_state_counts(replay: MonthlyReplay) -> dict[int, tuple]:
    return {
        row[0].month: row[1:]
        for row in rows_in(replay.progress(), "run_month", *STATES, "deleted")
    }


def test_additional_months_do_not_rescan_inputs(spark, tmp_path):
    def count_reads(num_months: int) -> tuple[int, int]:
        records, record_reads = with_read_counter(
            table(spark, RECORDS_SCHEMA, [("Note", 1, 0.0, 0.0, "a")])
        )
        log = [received(1 + i % num_months, -i, 1, "approve") for i in range(4)]
        commands, command_reads = with_read_counter(
            table(spark, COMMAND_LOG_SCHEMA, log)
        )
        MonthlyReplay(
            records, content_types(spark), tmp_path / str(num_months)
        ).catch_up(commands)
        return record_reads.value, command_reads.value

    assert count_reads(4) == count_reads(2)


@pytest.mark.parametrize("stop_after", [1, 5])
def test_late_commands_apply_in_order_with_null_keys_and_duplicates(
    spark, tmp_path, either_path, stop_after
):
    notes = [("Note", record_id, 0.0, None, None) for record_id in (1, 1, 2, 3, None)]
    log = [
        received(1, 50, 1, "isspam", "approved"),
        received(1, 51, 2, "delete", "unapproved"),
        received(1, 52, None, "approve"),
        received(1, 53, 404, "approve"),
        *(received(1, seq, 1, "nonsense") for seq in range(100, 140)),
        received(2, 200, 1, "delete", item_type="Wiki"),
        received(3, 10, 1, "isham"),
        received(3, 11, 2, "approve"),
        received(3, 12, None, "delete"),
        received(3, 13, 404, "approve"),
        received(3, 201, 3, "delete"),
        received(5, 14, 1, "approve"),
    ]
    types = content_types(spark, inline_limit=0, Wiki={"kind": "versioned"})
    replay = MonthlyReplay(table(spark, RECORDS_SCHEMA, notes), types, tmp_path)
    replay.catch_up(
        table(spark, COMMAND_LOG_SCHEMA, log * 2), through=date(2024, stop_after, 1)
    )
    replay.catch_up(table(spark, COMMAND_LOG_SCHEMA, log * 2))

    assert get_monthly_state_counts(replay) == {
        1: (0, 4, 0, 1),
        2: (0, 4, 0, 1),
        3: (1, 3, 0, 1),
        5: (1, 1, 2, 1),
    }
    assert set(rows_in(replay.records())) == {
        ("Note", 1, 10.0, 0.0, None),
        ("Note", 2, 0.0, 1.0, None),
        notes[-1],
    }


def test_empty_log_creates_no_run_and_empty_table_has_zero_counts(spark, tmp_path):
    replay = MonthlyReplay(
        table(spark, RECORDS_SCHEMA, []),
        content_types(spark, Wiki={"kind": "versioned"}),
        tmp_path,
    )
    replay.catch_up(table(spark, COMMAND_LOG_SCHEMA, []))
    assert get_monthly_state_counts(replay) == {}
    replay.catch_up(
        table(
            spark,
            COMMAND_LOG_SCHEMA,
            [
                received(1, 1, 1, "approve", item_type="Wiki"),
                received(2, 2, 1, "approve"),
            ],
        )
    )
    assert (
        get_monthly_state_counts(replay) == {1: (0, 0, 0, 0), 2: (0, 0, 0, 0)}
        and replay.records().isEmpty()
    )
