"""User votes on flat records: 1 is an upvote, -1 is a downvote, and 0 withdraws an earlier vote."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.functions.scores import nan_as_null
from anteroom.operators.tables import align_columns
from anteroom.rules import KEY, SCORES

VOTER_KEY = [*KEY, "user_id"]


def get_latest_votes(votes: DataFrame) -> DataFrame:
    """Return the latest valid vote by ``vote_id`` for each user and record, including withdrawals."""
    return (
        votes.filter("user_id IS NOT NULL AND vote IN (-1, 0, 1)")
        .groupBy(VOTER_KEY)
        .agg(
            F.max("vote_id").alias("vote_id"), F.max_by("vote", "vote_id").alias("vote")
        )
    )


def commands_to_votes(commands: DataFrame) -> DataFrame:
    """Convert commands to moderator votes: 1 for ``approve``, and -1 for ``unapprove``, ``isspam`` or ``delete``."""
    return commands.filter(
        "command IN ('approve', 'unapprove', 'isspam', 'delete')"
    ).selectExpr(
        *KEY,
        "moderator_id AS user_id",
        "seq AS vote_id",
        "IF(command = 'approve', 1, -1) AS vote"
    )


def init_tallies(records: DataFrame, types: ContentTypes) -> DataFrame:
    """Initialize record scores and states for ``update_tallies``. Both vote counts are null until the first vote."""
    return types.classify(
        nan_as_null(records.select(*KEY, *SCORES)), "old_state"
    ).withColumns(
        {
            "new_state": F.col("old_state"),
            "stored_score": F.expr("coalesce(moderation_score, 0D)"),
            "votes_for": F.expr("bigint(NULL)"),
            "votes_against": F.expr("bigint(NULL)"),
        }
    )


def update_tallies(
    tallies: DataFrame, changed_votes: DataFrame, types: ContentTypes
) -> DataFrame:
    """Apply vote changes from ``old_vote`` (null if none) to ``vote`` and return only the affected records' tallies."""
    deltas = changed_votes.groupBy(KEY).agg(
        F.expr("count_if(vote = 1) - count_if(old_vote = 1) AS _for"),
        F.expr("count_if(vote = -1) - count_if(old_vote = -1) AS _against"),
    )
    updated = (
        tallies.join(deltas, KEY)
        .withColumn("votes_for", F.expr("coalesce(votes_for, 0) + _for"))
        .withColumn("votes_against", F.expr("coalesce(votes_against, 0) + _against"))
        .withColumn(
            "moderation_score", F.expr("stored_score + (votes_for - votes_against)")
        )
    )
    return align_columns(types.classify(updated, "new_state"), tallies)
