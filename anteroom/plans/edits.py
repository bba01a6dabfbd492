"""Update version histories from author edits, moderator commands, or both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.functions.scores import nan_as_null
from anteroom.jobs import versions
from anteroom.jobs.handlers import Handlers, notify_about_versions
from anteroom.operators import edits
from anteroom.operators.decisions import apply_decision_to_versions
from anteroom.operators.stages import STORES, summarize_versions
from anteroom.operators.tables import labelled, align_columns
from anteroom.operators.version_replay import command_entries, replay_versions
from anteroom.rules import KEY, SCORES, VERSION_KEY
from anteroom.scale.lineage import checkpoint_rows
from anteroom.sources.outputs import Output, Run
from anteroom.sources.site import Site


def append_versions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    reset_scores: bool = False,
) -> DataFrame:
    """Append the ``new_version`` edits to the history.

    Return each added version, including the state it would have if its scores were reset.
    """
    site = Site(spark, folder)
    history = site.table("revisions")
    added = checkpoint_rows(
        edits.new_versions(history, site.table("revision_edits"), reset_scores)
    )
    Output(spark, output).publish(
        history=history.unionByName(align_columns(added, history))
    )
    return edits.with_reset_state(
        site.types.classify(nan_as_null(added)), site.types
    ).select(
        *VERSION_KEY,
        "seq",
        "author_id",
        "created",
        "last_edited",
        "title",
        "body",
        *SCORES,
        "state",
        "reset_state",
    )


def update_versions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply the ``update`` edits in place and return each targeted version with its old and new state."""
    site = Site(spark, folder)
    history = site.table("revisions")
    updates = edits.net_updates(site.table("revision_edits"))
    Output(spark, output).publish(history=edits.patch_versions(history, updates))
    before = site.types.classify(history, "old_state").join(
        updates.select(*VERSION_KEY, "updates"), VERSION_KEY
    )
    after = site.types.classify(
        nan_as_null(edits.patch_versions(before, updates)), "new_state"
    )
    return after.select(
        *VERSION_KEY,
        "title",
        "body",
        *SCORES,
        "last_edited",
        "updates",
        "old_state",
        "new_state",
    )


def delete_versions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Delete versions and entire histories, and return each affected record with its old and new Stage and Live."""
    site = Site(spark, folder)
    history = site.table("revisions")
    run = versions.store_history(
        edits.remove_versions(history, site.table("revision_edits")), site.types, output
    )
    before = summarize_versions(history, site.types).toDF(
        *KEY, "versions", "old_stage", "old_live"
    )
    after = summarize_versions(run.read("history"), site.types).toDF(
        *KEY, "versions_left", "new_stage", "new_live"
    )
    return (
        before.join(after, KEY, "left")
        .fillna({"versions_left": 0})
        .withColumn("versions_deleted", F.expr("versions - versions_left"))
        .filter("versions_deleted > 0")
        .select(
            *KEY,
            "versions_deleted",
            "versions_left",
            "old_stage",
            "old_live",
            "new_stage",
            "new_live",
        )
    )


def bulk_approve_drafts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Approve the pending draft of each versioned record targeted by ``approve``, and return the new Live versions."""
    site = Site(spark, folder)
    history = site.table("revisions")
    targets = site.types.of_kind(
        site.table("commands").filter("command = 'approve'"), "versioned"
    )
    moderated = apply_decision_to_versions(
        history, targets, site.types, "approve", "unapproved"
    )
    approved = (
        moderated.filter("targeted")
        .join(summarize_versions(history, site.types), KEY)
        .selectExpr(
            *VERSION_KEY, "live_version AS old_live", "author_id", "title", *SCORES
        )
    )
    return versions.store_history(
        align_columns(moderated, history), site.types, output, approved=approved
    ).read("approved")


def apply_revision_edits(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay the full edit log in order, write history, Stage and Live, and return the remaining versions."""
    site = Site(spark, folder)
    run = versions.apply_edit_log(
        site.table("revisions"), site.table("revision_edits"), site.types, output
    )
    return _read_stored_versions(
        run, site.types, "title", "body", *SCORES, "last_edited"
    )


def apply_versioned_commands(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay commands on versioned types, write history, Stage and Live, and return the remaining versions."""
    site = Site(spark, folder)
    run = versions.apply_version_commands(
        site.table("revisions"), site.table("commands"), site.types, output
    )
    return _read_stored_versions(run, site.types, *SCORES, "state")


def replay_edits_and_decisions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay edits and commands interleaved by time, write history, Stage and Live, and return remaining versions."""
    site = Site(spark, folder)
    tables = (site.table(name) for name in ("revisions", "revision_edits", "commands"))
    run = versions.recover_history(*tables, site.types, output)
    return _read_stored_versions(run, site.types, "title", *SCORES, "state")


def versioned_command_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome, target version, state change and resulting Live for each command on a versioned record."""
    site = Site(spark, folder)
    replay = replay_versions(
        site.table("revisions"),
        command_entries(site.table("commands"), site.types),
        site.types,
    )
    steps = replay.steps.withColumnRenamed("new_live", "live_version")
    return steps.select(
        "seq", *KEY, "outcome", "version", "old_state", "new_state", "live_version"
    )


def notify_versioned_handlers(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    handlers: Handlers | None = None,
) -> DataFrame:
    """Notify handlers of versioned types when a decision changes a version's state, and return all outbox calls."""
    site = Site(spark, folder)
    outbox = notify_about_versions(
        site.table("revisions"),
        site.table("commands"),
        site.types,
        handlers or {},
        output,
    )
    return nan_as_null(outbox).select(
        "seq", *VERSION_KEY, "new_state", *SCORES, "author_id", "title"
    )


def _read_stored_versions(run: Run, types: ContentTypes, *columns: str) -> DataFrame:
    """Read a run's history, flagging the versions in its Stage and Live tables with ``is_stage`` and ``is_live``."""
    history = types.classify(nan_as_null(run.read("history"))).select(
        *VERSION_KEY, *columns
    )
    heads = labelled(
        "_store", {store: run.read(store).select(VERSION_KEY) for store in STORES}
    )
    flags = heads.groupBy(VERSION_KEY).agg(
        *(F.expr(f"bool_or(_store = '{store}') AS is_{store}") for store in STORES)
    )
    return history.join(flags, VERSION_KEY, "left").fillna(False)
