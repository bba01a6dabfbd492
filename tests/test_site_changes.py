"""Tests for threshold migration, account erasure and moderator agreement, using hand-computed expected results."""

import pytest

from anteroom import ContentTypes
from anteroom.jobs.erasure import erase_accounts
from anteroom.jobs.migration import migrate_thresholds
from anteroom.operators.agreement import spam_agreement
from anteroom.rules import SCORES, THRESHOLDS
from anteroom.sources import schemas
from tests.support import to_multiset, content_types, rows_in, table


def test_threshold_migration_preserves_decisions_and_is_idempotent(spark, tmp_path):
    types = content_types(
        spark,
        Note={"kind": "flat"},
        Wiki={"kind": "versioned", "moderation_threshold": 2.0},
    )
    notes = [
        ("Note", 1, 0.0, 1.0, "a"),
        ("Note", 2, 10.0, 0.0, "b"),
        ("Note", 3, 12.0, 3.0, "c"),
    ]
    records = table(
        spark,
        f"{schemas.RECORDS}, title string",
        [*notes, ("Unlisted", 1, float("nan"), 1.0, "d")],
    )
    history = table(
        spark, schemas.HISTORY, [("Wiki", 1, 0.0, 2.0, 1), ("Wiki", 1, 0.0, 3.0, 2)]
    )
    new_thresholds = table(
        spark, schemas.THRESHOLDS, [("Note", 20.0, None), ("Wiki", None, 5.0)] * 2
    )

    run = migrate_thresholds(records, history, types, new_thresholds, tmp_path)
    assert rows_in(run.read("records"), "title", *SCORES) == to_multiset(
        [("a", 0.0, 1.0), ("b", 20.0, 0.0), ("c", 12.0, 3.0), ("d", None, 1.0)]
    )
    assert rows_in(run.read("live")) == to_multiset([("Wiki", 1, 0.0, 5.0, 1)])
    assert rows_in(
        run.read("content_types"), "item_type", "kind", *THRESHOLDS
    ) == to_multiset(
        [
            ("Note", "flat", 20.0, 1.0),
            ("Wiki", "versioned", 10.0, 5.0),
            ("Unlisted", None, 10.0, 1.0),
        ]
    )
    migrated = run.read("records"), run.read("history")
    rerun = migrate_thresholds(
        *migrated, ContentTypes(run.read("content_types")), new_thresholds, tmp_path
    )
    assert [rows_in(rerun.read(name)) for name in ("records", "history")] == [
        *map(rows_in, migrated)
    ]
    with pytest.raises(ValueError, match="more than one row"):
        migrate_thresholds(
            records,
            history,
            types,
            new_thresholds.union(new_thresholds.fillna(7.0)),
            tmp_path,
        )


def test_erasure_removes_all_account_rows_and_live_falls_back(spark, tmp_path):
    author_ddl = "author_id bigint"
    records = table(
        spark,
        f"{schemas.RECORDS}, {author_ddl}",
        [("Note", n, 0.0, 1.0, n or None) for n in (0, 7, 8)],
    )
    versions = [(1, 1, 8), (1, 2, 7), (2, 1, 9), (2, 2, 7), (3, 1, 7), (3, 2, None)]
    history = table(
        spark,
        f"{schemas.HISTORY}, {author_ddl}",
        [("Wiki", n, 0.0, 1.0, *rest) for n, *rest in versions],
    )
    ratings = table(
        spark, schemas.VERSION_KEYS, [("Wiki", 1, 1), ("Wiki", 1, 2), ("Wiki", 1, 3)]
    )
    votes = table(
        spark,
        schemas.VOTES,
        [(1, "Note", 8, 7, 1)] * 2 + [(2, "Note", 7, 8, 1), (3, "Note", 7, None, 1)],
    )
    accounts = table(spark, "user_id int", [(7,), (7,), (9,), (404,), (None,)])

    run = erase_accounts(
        accounts,
        records,
        history,
        {"ratings": ratings},
        votes,
        content_types(spark),
        tmp_path,
    )
    assert rows_in(run.read("receipts")) == to_multiset(
        [(7, 1, 3, 1, 1, 1, 1), (9, 0, 1, 0, 0, 0, 0), (404, *[0] * 6)]
    )
    assert rows_in(run.read("records")) == rows_in(records.filter("id <> 7"))
    assert rows_in(run.read("votes")) == rows_in(votes.filter("vote_id > 1"))
    assert rows_in(run.read("ratings"), "version") == to_multiset([(1,), (3,)])
    for name in ("history", "stage", "live"):
        assert rows_in(run.read(name), "id", "version", "author_id") == to_multiset(
            [(1, 1, 8), (3, 2, None)]
        )


def test_agreement_uses_latest_verdict_per_moderator_and_always_includes_total_row(
    spark,
):
    records = table(spark, schemas.KEYS, [("Note", n) for n in (1, 2, 3)])
    verdicts = [
        (1, 1, "isham"),
        (1, 1, "isspam"),
        (1, 2, "isspam"),
        (2, 1, "approve"),
        (2, 2, "isham"),
        (2, 3, "isspam"),
    ]
    verdicts += [
        (3, 1, "isspam"),
        (3, None, "isham"),
        (3, 2, "delete"),
        (404, 1, "isspam"),
        (404, 2, "isham"),
    ]
    rows = [
        (seq, "Note", record_id, "any", command, moderator_id)
        for seq, (record_id, moderator_id, command) in enumerate(verdicts)
    ]
    commands = table(spark, f"{schemas.COMMANDS}, moderator_id bigint", rows * 2)
    assert rows_in(spam_agreement(records, commands)) == to_multiset(
        (item_type, 2, 1, 3, 2, 0.333333333) for item_type in ("Note", None)
    )
    assert rows_in(spam_agreement(records, commands.limit(0))) == to_multiset(
        [(None, 0, 0, 0, 0, None)]
    )
