"""Apply moderation decisions to flat records in bulk, from an ordered log, or from raw requests."""

from pyspark.sql import DataFrame, SparkSession

from anteroom.functions.scores import nan_as_null
from anteroom.jobs.endpoint import extract_commands, moderate_requests
from anteroom.jobs.handlers import Handlers, notify_about_records
from anteroom.jobs.monthly import MonthlyReplay
from anteroom.jobs.records import apply_command_log, store_records
from anteroom.operators.decisions import apply_decision, delete_records
from anteroom.operators.flat_replay import replay_commands, state_change_steps
from anteroom.operators.tables import union_tables
from anteroom.rules import COMMAND_COLUMNS, KEY, SCORES
from anteroom.sources.site import Site


def bulk_approve(spark: SparkSession, folder: str) -> DataFrame:
    """Approve every submission targeted by an ``approve`` command and clear its spam score."""
    return _apply_bulk_decision(Site(spark, folder), "approve")


def bulk_unapprove(spark: SparkSession, folder: str) -> DataFrame:
    """Revoke approval of every submission targeted by an ``unapprove`` command. Spam status is unchanged."""
    return _apply_bulk_decision(Site(spark, folder), "unapprove")


def bulk_mark_spam(spark: SparkSession, folder: str) -> DataFrame:
    """Mark every submission targeted by an ``isspam`` command as spam and revoke its approval."""
    return _apply_bulk_decision(Site(spark, folder), "isspam")


def bulk_mark_ham(spark: SparkSession, folder: str) -> DataFrame:
    """Clear the spam score of every submission targeted by an ``isham`` command. The moderation score is unchanged."""
    return _apply_bulk_decision(Site(spark, folder), "isham")


def bulk_delete(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the submissions not targeted by any ``delete`` command."""
    site = Site(spark, folder)
    remaining = delete_records(
        site.table("submissions"), site.table("commands").filter("command = 'delete'")
    )
    return (
        store_records(remaining, output)
        .read("records")
        .select(*KEY, "parent_id", "created", "author_id", "title")
    )


def apply_commands(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay the command log on submissions and write the result.

    Return each remaining record's scores, state and number of applied commands.
    """
    site = Site(spark, folder)
    run = apply_command_log(
        site.table("submissions"), site.table("commands"), site.types, output
    )
    records = site.types.classify(nan_as_null(run.read("records"))).join(
        run.read("applied"), KEY, "left"
    )
    return records.selectExpr(*KEY, *SCORES, "state", "coalesce(applied, 0) AS applied")


def command_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each command on a flat record (applied, or why not) and the record's prior state."""
    site = Site(spark, folder)
    log = site.table("commands").select(COMMAND_COLUMNS)
    return replay_commands(site.table("submissions"), log, site.types).select(
        "seq", *KEY, "outcome", "found_state"
    )


def state_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the commands that changed a flat record's state."""
    site = Site(spark, folder)
    steps = replay_commands(
        site.table("submissions"),
        site.table("commands").drop("received_at"),
        site.types,
    )
    return state_change_steps(steps).select(
        "seq", *KEY, "ts", "moderator_id", "command", "old_state", "new_state"
    )


def notify_state_handlers(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    handlers: Handlers | None = None,
) -> DataFrame:
    """Send state change notifications for types that have a handler, and return all calls in the outbox."""
    site = Site(spark, folder)
    outbox = notify_about_records(
        site.table("submissions"),
        site.table("commands"),
        site.types,
        handlers or {},
        output,
    )
    return nan_as_null(outbox).select(
        "seq", *KEY, "new_state", *SCORES, "author_id", "title"
    )


def resume_command_replay(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the stored submissions in monthly increments and return the record counts after each run."""
    site = Site(spark, folder)
    replay = MonthlyReplay(site.table("submissions"), site.types, output)
    replay.catch_up(site.table("commands"))
    return replay.progress().drop("run_number", "received")


def parse_command_paths(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Split the raw request log into command and quarantine tables, and return every request with its status."""
    run = extract_commands(Site(spark, folder).table("request_log"), output)
    accepted = run.read("commands").selectExpr(
        "* EXCEPT (seq)", "seq AS request_id", "'ok' AS status"
    )
    return union_tables([accepted, run.read("quarantine")]).select(
        "request_id", "ts", "moderator_id", "status", *KEY, "expected_state", "command"
    )


def moderate_request_log(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply the raw request log to flat and versioned records, write the results, and return each request's outcome."""
    site = Site(spark, folder)
    tables = (site.table(name) for name in ("request_log", "submissions", "revisions"))
    run = moderate_requests(*tables, site.types, output)
    return run.read("outcomes").select(
        "request_id", "outcome", "old_state", "new_state"
    )


def _apply_bulk_decision(site: Site, decision: str) -> DataFrame:
    targets = site.table("commands").filter(f"command = '{decision}'")
    moderated = apply_decision(site.table("submissions"), targets, site.types, decision)
    return nan_as_null(moderated).select(
        *KEY, "targeted", *SCORES, "old_state", "new_state"
    )
