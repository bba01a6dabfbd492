"""Community moderation: update flat records' scores and states from a stream of user votes."""

from pyspark.sql import DataFrame

from anteroom.content_types import ContentTypes
from anteroom.operators.tables import to_upsert_changes
from anteroom.operators.votes import (
    VOTER_KEY,
    get_latest_votes,
    init_tallies,
    update_tallies,
)
from anteroom.rules import KEY
from anteroom.scale.lineage import materialize_to_disk
from anteroom.scale.skew import broadcast_or_salted_join
from anteroom.sources import schemas
from anteroom.streaming.base import StreamJob, Writes
from anteroom.streaming.tables import ID_RANGE


class VoteStream(StreamJob):
    """Adds each record's active votes to its stored moderation score. Handles out-of-order and duplicate votes.

    Each micro-batch looks up only the previous votes it may replace and updates the counts incrementally, so the
    cost of a vote is independent of how many votes its record already has.
    """

    def __init__(self, records: DataFrame, types: ContentTypes, folder: str | None):
        super().__init__(records.sparkSession, folder)
        schemas.validate_schema(records, schemas.RECORDS, "records")
        self._types = types
        self._tallies = self._stored("tallies", KEY, init_tallies(records, types))
        self._votes = self._stored(
            "votes", VOTER_KEY, schemas.VOTES, f"{ID_RANGE} + user_id DIV 65536"
        )

    def tallies(self) -> DataFrame:
        """Return each record's scores, ``old_state`` and ``new_state``, plus its counts if it has an active vote."""
        return self._tallies.read()

    def _process(self, batch: DataFrame) -> Writes:
        new_votes = materialize_to_disk(get_latest_votes(batch))
        old_votes = broadcast_or_salted_join(
            self._votes.around(new_votes),
            new_votes.select(VOTER_KEY),
            VOTER_KEY,
            "left_semi",
            VOTER_KEY,
        )
        joined = new_votes.join(
            old_votes.selectExpr(*VOTER_KEY, "vote_id AS old_id", "vote AS old_vote"),
            VOTER_KEY,
            "left",
        )
        changed_votes = materialize_to_disk(
            joined.filter("old_id IS NULL OR old_id < vote_id")
        )
        tallies = update_tallies(
            self._tallies.read_records(changed_votes), changed_votes, self._types
        )
        return {
            self._tallies: to_upsert_changes(tallies),
            self._votes: to_upsert_changes(changed_votes),
        }
