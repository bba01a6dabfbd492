"""Reports on record state transitions and moderator activity."""

from pyspark.sql import DataFrame, SparkSession

from anteroom.operators import activity
from anteroom.operators.flat_replay import replay_commands
from anteroom.rules import COMMAND_COLUMNS, KEY
from anteroom.sources.site import Site


def state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity intervals of each submission's states, for point-in-time visibility queries."""
    site = Site(spark, folder)
    records, log, steps = _replay_submissions(site, "ts")
    return activity.state_periods(records, steps, site.types, like=log)


def daily_queue_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Count the submissions entering and leaving each state per day, with the end-of-day balance."""
    site = Site(spark, folder)
    records, _, steps = _replay_submissions(site, "ts")
    return activity.daily_flow(records, steps, site.types)


def time_to_first_decision(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the time from submission to the first effective command, by type and stored state."""
    site = Site(spark, folder)
    return activity.waiting_times(
        site.table("submissions"), site.table("commands"), site.types
    )


def moderator_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize commands on flat records and their outcomes, by moderator and week."""
    _, _, steps = _replay_submissions(Site(spark, folder), "ts", "moderator_id")
    return activity.weekly_scorecards(steps)


def overturned_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return state changes that were reverted by the record's next change, with both moderators."""
    _, log, steps = _replay_submissions(Site(spark, folder), "moderator_id")
    return activity.reverted_changes(steps, like=log).select(
        "seq",
        *KEY,
        "moderator_id",
        "old_state",
        "new_state",
        "undo_seq",
        "undo_moderator_id"
    )


def stale_command_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Return commands sent from a stale page, each with the earlier decision that changed the record's state."""
    _, log, steps = _replay_submissions(Site(spark, folder), "moderator_id")
    return activity.stale_commands(steps, like=log).select(
        "seq", *KEY, "expected_state", "found_state", "cause_seq", "same_moderator"
    )


def _replay_submissions(
    site: Site, *extra_cols: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the submissions, the command log pruned to the required columns, and the replay steps."""
    records = site.table("submissions")
    log = site.table("commands").select(*COMMAND_COLUMNS, *extra_cols)
    return records, log, replay_commands(records, log, site.types)
