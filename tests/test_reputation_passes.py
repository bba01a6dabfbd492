"""Tests for the shuffle and partitioning behavior of iterative reputation learning."""

import re

import pytest

from anteroom.learning import reputation
from anteroom.scale.lineage import parked_and_counted
from anteroom.session import settings


@pytest.fixture
def votes(spark):
    """Return five votes on each of 60 records, plus a vote from every user on one additional record."""
    return spark.range(360).selectExpr(
        "'Note' AS item_type",
        "least(id DIV 5, 60) AS id",
        "IF(id < 300, id * 7 % 59, id - 300) AS user_id",
        "IF(id % 7 < 2, -1, 1) AS vote",
    )


def test_iterations_do_not_shuffle_votes(
    spark, votes, either_path, monkeypatch, capsys
):
    def explain_and_materialize(df, *conditions):
        df.explain("formatted")
        return parked_and_counted(df, *conditions)

    monkeypatch.setattr(reputation, "parked_and_counted", explain_and_materialize)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        reputations = reputation.learn_reputations(votes).collect()
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        re.search(r"\bvote#", columns) for columns in shuffle_inputs
    )
    assert len(reputations) == 60 and sum(row.votes for row in reputations) == 360


def test_reputations_are_independent_of_block_size(votes, monkeypatch, request):
    def compute_reliabilities() -> dict:
        return {
            row.user_id: row.reliability
            for row in reputation.learn_reputations(votes).collect()
        }

    expected = compute_reliabilities()
    request.getfixturevalue("tiny_limits")
    monkeypatch.setattr(reputation, "_BLOCK_VOTES", 20)
    assert compute_reliabilities() == pytest.approx(expected, abs=1e-12)
    assert reputation.learn_reputations(votes.filter("false")).count() == 0
