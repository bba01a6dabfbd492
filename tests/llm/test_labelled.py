import pytest

from anteroom.llm.labelled import get_trusted_documents
from anteroom.scale.skew import BROADCAST_ROWS_SETTING
from anteroom.session import settings
from tests.llm.support import LABELS_SCHEMA, documents
from tests.support import to_multiset, rows_in, table


@pytest.mark.parametrize("broadcast_rows, shuffled", [("2", False), ("1", True)])
def test_trusted_documents_match_for_broadcast_and_sort_merge_joins(
    spark, capsys, broadcast_rows, shuffled
):
    docs = documents(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, None),
            (3, "c"),
            (4, "d"),
            (5, "e"),
            (6, "f"),
            (None, "g"),
        ],
    )
    labels = table(
        spark,
        LABELS_SCHEMA,
        [
            (1, 1, 0),
            (1, 1, 0),
            (2, 1, 0),
            (3, 1, 0),
            (3, 1, 1),
            (4, 0, 0),
            (5, None, 0),
        ],
    )
    with settings(
        spark,
        {
            BROADCAST_ROWS_SETTING: broadcast_rows,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        trusted_df = get_trusted_documents(docs, labels)
        trusted_df.explain()
        assert rows_in(trusted_df) == to_multiset([(1, "a"), (1, "a"), (2, None)])
    assert ("SortMergeJoin" in capsys.readouterr().out) == shuffled
