import pytest

from anteroom.operators.decisions import apply_decision, delete_records
from anteroom.operators.states import (
    get_flat_view,
    get_flat_views,
    get_managed_records,
    add_moderation_columns,
    with_state_flags,
)
from anteroom.rules import DECISIONS, STATES
from anteroom.sources import schemas
from tests.support import to_multiset, content_types, rows_in, table

NAN = float("nan")
A, U, S = STATES

# Each case: spam score, moderation score, initial state, then the state after approve, unapprove, isspam and isham.
EDGE_CASES = [
    (0.0, 0.0, U, A, U, S, U),
    (0.0, 1.0, A, A, U, S, A),
    (9.99, 1.0, A, A, U, S, A),
    (10.0, 1.0, S, A, S, S, A),
    (10.0, 0.0, S, A, S, S, U),
    (None, 1.0, A, A, U, S, A),
    (None, None, U, A, U, S, U),
    (0.0, 0.99, U, A, U, S, U),
    (25.0, None, S, A, S, S, U),
    (-1.0, 5.0, A, A, U, S, A),
    (NAN, NAN, U, A, U, S, U),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [
        ("Comment", record_id, *case[:2], {"likes": record_id})
        for record_id, case in enumerate(EDGE_CASES)
    ]
    return table(spark, f"{schemas.RECORDS}, `odd.name` map<string, int>", rows)


@pytest.fixture(scope="module", params=[64, 0], ids=["inlined types", "joined types"])
def types(spark, request):
    return content_types(
        spark,
        inline_limit=request.param,
        Comment={"kind": "flat"},
        Post={"kind": "flat", "moderation_threshold": 0.7, "spam_threshold": 0.0},
        Wiki={
            "kind": "versioned",
            "moderation_threshold": NAN,
            "spam_threshold": -1.0,
            "parent_type": "Post",
        },
    )


def test_thresholds_are_inclusive_and_spam_overrides_approval(records, types):
    flagged = with_state_flags(records, types)
    assert rows_in(
        flagged, "id", "state", "is_approved", "is_unapproved", "is_spam"
    ) == to_multiset(
        (record_id, case[2], case[2] == A, case[2] == U, case[2] == S)
        for record_id, case in enumerate(EDGE_CASES)
    )


def test_thresholds_default_independently_and_type_names_are_case_sensitive(
    spark, types
):
    item_types = table(spark, "item_type string", [("Post",), ("post",), ("Wiki",)])
    assert rows_in(types.attach(item_types)) == to_multiset(
        [("Post", 10.0, 0.7), ("post", 10.0, 1.0), ("Wiki", -1.0, 1.0)]
    )
    assert rows_in(types.of_kind(item_types, "flat")) == to_multiset([("Post",)])
    assert rows_in(types.unversioned(item_types)) == to_multiset([("Post",), ("post",)])


@pytest.mark.parametrize(
    "view, states",
    [(A, [A]), ("approved_if_latest", [A]), (U, [U]), (S, [S]), ("any", STATES)],
)
def test_flat_view_filters_records_by_state(records, types, view, states):
    expected = to_multiset(
        (record_id,) for record_id, case in enumerate(EDGE_CASES) if case[2] in states
    )
    assert get_flat_view(records, types, view).columns == records.columns
    assert rows_in(get_flat_view(records, types, view), "id") == expected
    assert rows_in(get_flat_views(records, types, [view]), "id") == expected


def test_flat_view_defaults_to_approved_and_rejects_unknown_views(records, types):
    assert rows_in(get_flat_view(records, types)) == rows_in(
        get_flat_view(records, types, "approved")
    )
    with pytest.raises(ValueError, match="unknown view"):
        get_flat_view(records, types, "Approved")
    with pytest.raises(ValueError, match="unknown view"):
        get_flat_views(records, types, ["any", "pending"])


@pytest.mark.parametrize("column, decision", list(enumerate(DECISIONS, start=3)))
def test_decision_sets_state_preserves_payload_and_is_idempotent(
    records, types, column, decision
):
    applied_once = apply_decision(records, records.unionAll(records), types, decision)
    assert rows_in(applied_once, "id", "new_state", "`odd.name`") == to_multiset(
        (record_id, case[column], {"likes": record_id})
        for record_id, case in enumerate(EDGE_CASES)
    )
    compared_columns = "id", "spam_score", "moderation_score", "new_state"
    assert rows_in(
        apply_decision(applied_once, records, types, decision), *compared_columns
    ) == rows_in(applied_once, *compared_columns)


def test_decisions_ignore_same_id_with_different_item_type(spark, records, types):
    targets = table(
        spark, schemas.KEYS, [("comment", 1), ("Comment", 2), ("Comment", 404)]
    )
    assert rows_in(
        apply_decision(records, targets, types, "isspam").filter("targeted"), "id"
    ) == to_multiset([(2,)])
    assert rows_in(delete_records(records, targets)) == rows_in(
        records.filter("id <> 2")
    )
    with pytest.raises(ValueError, match="unknown decision"):
        apply_decision(records, targets, types, "delete")


def test_add_moderation_columns_adds_missing_columns_and_is_idempotent(spark):
    source = table(
        spark,
        "note_id int, spam_score int, text string",
        [(1, 12, "a"), (2, None, None)],
    )
    applied_once = add_moderation_columns(source, "note_id", "Note")
    assert rows_in(
        applied_once, "item_type", "id", "spam_score", "moderation_score", "text"
    ) == to_multiset([("Note", 1, 12.0, 0.0, "a"), ("Note", 2, None, 0.0, None)])
    applied_twice = add_moderation_columns(applied_once, "note_id", "Note")
    assert applied_twice.dtypes == applied_once.dtypes and rows_in(
        applied_twice
    ) == rows_in(applied_once)


def test_add_moderation_columns_rejects_conflicting_key_columns(spark):
    with pytest.raises(ValueError, match="named id"):
        add_moderation_columns(
            table(spark, "note_id int, id string", [(1, "a")]), "note_id", "Note"
        )
    with pytest.raises(ValueError, match="column named item_type"):
        add_moderation_columns(
            table(spark, "note_id int, item_type string", [(1, "a")]), "note_id", "Note"
        )


def test_get_managed_records_unions_different_schemas_and_skips_unscored_sources(
    spark, types
):
    posts = table(
        spark,
        f"{schemas.RECORDS}, text string",
        [("Post", 1, 0.0, 0.0, "a"), ("Wiki", 9, 0.0, 0.0, "b")],
    )
    pages = table(
        spark, schemas.HISTORY, [("Wiki", 1, 0.0, 0.0, 1), ("Wiki", 1, 0.0, 0.0, 4)]
    )
    unscored = table(spark, f"{schemas.KEYS}, spam_score double", [("Comment", 1, 0.0)])
    assert rows_in(
        get_managed_records([posts, pages, unscored], types),
        "item_type",
        "kind",
        "version",
        "text",
    ) == to_multiset([("Post", "flat", None, "a"), ("Wiki", "versioned", 4, None)])
