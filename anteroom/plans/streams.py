"""Streaming jobs that run until all available files in a site's folder have been processed.

Rerunning a job with the same ``output`` processes only the files that have arrived since the last run.
``files_per_batch`` limits the number of files per micro-batch. Files are processed oldest first.
"""

from pyspark.sql import DataFrame, SparkSession

from anteroom.functions.scores import nan_as_null
from anteroom.jobs.handlers import Handlers
from anteroom.operators.tables import labelled
from anteroom.rules import KEY, SCORES, VERSION_KEY
from anteroom.sources.site import Site
from anteroom.streaming.commands import CommandStream
from anteroom.streaming.deadlines import ReviewDeadlines
from anteroom.streaming.intake import IntakeStream
from anteroom.streaming.monitors import ModeratorSessions, RequestRates, SpamBursts
from anteroom.streaming.versions import EditStream, VersionCommandStream
from anteroom.streaming.votes import VoteStream


def stream_state_changes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    handlers: Handlers | None = None,
) -> DataFrame:
    """Apply commands arriving in ascending ``seq`` order to submissions and return all state changes so far."""
    site = Site(spark, folder)
    job = CommandStream(
        site.table("submissions"),
        site.types,
        output,
        arrival_order=["seq"],
        handlers=handlers,
    )
    return job.catch_up(site.stream("commands", files_per_batch)).state_changes()


def stream_late_commands(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process commands in arrival order, rejecting out-of-order ones as late, and return all outcomes so far."""
    site = Site(spark, folder)
    job = CommandStream(site.table("submissions"), site.types, output)
    return job.catch_up(site.stream("commands", files_per_batch)).outcomes()


def stream_reconcile(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply the edit stream to history, Stage and Live, and return the Stage and Live rows."""
    site = Site(spark, folder)
    job = EditStream(site.table("revisions"), site.types, output)
    job.catch_up(site.stream("revision_edits", files_per_batch))
    stores = labelled("store", {"stage": job.stage(), "live": job.live()})
    return nan_as_null(stores).select("store", *VERSION_KEY, "title", *SCORES)


def stream_versioned_decisions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply the command stream to versioned records and return all live version changes so far."""
    site = Site(spark, folder)
    job = VersionCommandStream(
        site.table("revisions").select(*VERSION_KEY, *SCORES), site.types, output
    )
    return job.catch_up(site.stream("commands", files_per_batch)).live_changes()


def stream_submission_intake(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the stream of raw writes into submissions and return the queue sizes per content type."""
    site = Site(spark, folder)
    job = IntakeStream(site.table("submissions"), site.types, output)
    return job.catch_up(site.stream("submission_writes", files_per_batch)).queue_sizes()


def stream_decision_rates(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return hourly counts of each command and of invalid requests from the raw request stream."""
    job = RequestRates(spark, output)
    return job.catch_up(
        Site(spark, folder).stream("request_log", files_per_batch)
    ).table()


def stream_moderator_sessions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each moderator's commands, closing a session after more than 30 minutes of inactivity."""
    job = ModeratorSessions(spark, output)
    return job.catch_up(Site(spark, folder).stream("commands", files_per_batch)).table()


def stream_review_deadlines(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join each new version to the first command on its record within 24 hours, if any."""
    site = Site(spark, folder)
    streams = site.stream("revision_edits", files_per_batch), site.stream(
        "commands", files_per_batch
    )
    return ReviewDeadlines(spark, output).catch_up(*streams).answers().drop("ts")


def stream_spam_bursts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return the one-hour sliding windows in which an author created three or more spam submissions."""
    site = Site(spark, folder)
    return (
        SpamBursts(spark, site.types, output)
        .catch_up(site.stream("submissions", files_per_batch))
        .table()
    )


def stream_user_votes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Add users' latest votes to moderation scores and return each voted submission with its old and new state."""
    site = Site(spark, folder)
    job = VoteStream(site.table("submissions"), site.types, output).catch_up(
        site.stream("user_votes", files_per_batch)
    )
    voted_records = job.tallies().filter("votes_for IS NOT NULL")
    return voted_records.select(
        *KEY, "votes_for", "votes_against", "moderation_score", "old_state", "new_state"
    )
