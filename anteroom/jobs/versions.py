"""Jobs for versioned records. Within a run, ``history``, ``stage`` and ``live`` are always consistent."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.operators import stages
from anteroom.operators.tables import (
    apply_changes,
    labelled,
    filter_by_record_keys,
    align_columns,
)
from anteroom.operators.version_replay import (
    VersionReplay,
    command_entries,
    edit_entries,
    replay_versions,
)
from anteroom.rules import KEY, SCORES, VERSION_KEY
from anteroom.scale.lineage import materialize_to_disk, releases_scratch
from anteroom.sources import schemas
from anteroom.sources.outputs import Output, Run, PartitionedTable


def store_history(
    history: DataFrame,
    types: ContentTypes,
    folder: str | None,
    **extra_tables: DataFrame | PartitionedTable,
) -> Run:
    """Publish the history and any extra tables, along with Stage and Live derived from the written history."""
    with Output(history.sparkSession, folder).new_run() as run:
        run.write(history=history, **extra_tables)
        run.write_divided(
            stages.get_head_versions(run.read("history"), types),
            "_store",
            stages.STORES,
        )
    return run


def start_history(records: DataFrame, types: ContentTypes, folder: str | None) -> Run:
    """Migrate flat records to versioned moderation, storing each record as version 1."""
    schemas.validate_schema(
        records, f"{schemas.RECORDS}, created timestamp_ntz", "records"
    )
    return store_history(
        records.selectExpr("*", "1L AS version", "created AS last_edited"),
        types,
        folder,
    )


def rebuild_stores(history: DataFrame, types: ContentTypes, folder: str | None) -> Run:
    """Rebuild Stage and Live from the full history, leaving the history unchanged."""
    schemas.validate_schema(history, schemas.HISTORY, "history")
    with Output(history.sparkSession, folder).new_run() as run:
        run.write_divided(
            stages.get_head_versions(history, types), "_store", stages.STORES
        )
    return run


@releases_scratch
def rebuild_subtype_stores(
    history: DataFrame,
    subtypes: Mapping[str, stages.Subtype],
    types: ContentTypes,
    folder: str | None,
) -> Run:
    """Rebuild ``stage`` and ``live``, plus each subtype's ``<name>_stage`` and ``<name>_live`` for the same versions.

    A version is eligible only if it has the subtype rows that its type requires. Head versions are selected using
    only keys and scores, then joined back to fetch their full rows.
    """
    schemas.validate_schema(history, schemas.HISTORY, "history")
    for name, subtype in subtypes.items():
        schemas.validate_schema(subtype.details, schemas.VERSION_KEYS, name)
    required_subtypes = {
        name: subtype._replace(details=subtype.details.select(VERSION_KEY))
        for name, subtype in subtypes.items()
        if subtype.required
    }
    eligible_versions = stages.join_subtypes(
        history.select(*VERSION_KEY, *SCORES), required_subtypes
    )
    head_keys = materialize_to_disk(
        stages.get_head_versions(eligible_versions, types).select(
            *VERSION_KEY, "_store"
        )
    )
    with Output(history.sparkSession, folder).new_run() as run:
        for prefix, df in (
            {"": history}
            | {f"{name}_": subtype.rows for name, subtype in subtypes.items()}
        ).items():
            head_rows = df.join(head_keys, VERSION_KEY).withColumn(
                "_store", F.concat(F.lit(prefix), "_store")
            )
            run.write_divided(
                align_columns(head_rows, df, "_store"),
                "_store",
                [prefix + store for store in stages.STORES],
            )
    return run


@releases_scratch
def refresh_stores(
    history: DataFrame,
    stage: DataFrame,
    live: DataFrame,
    types: ContentTypes,
    changed: DataFrame | datetime,
    folder: str | None,
) -> Run:
    """Incrementally refresh Stage and Live for a DataFrame of keys, or for records changed since a timestamp.

    The refreshed keys are written to ``changed``.
    """
    _validate_history_schemas(history=history, stage=stage, live=live)
    if isinstance(changed, datetime):
        changed = stages.get_keys_changed_since(history, stage, live, changed)
    changed = materialize_to_disk(changed.select(KEY).distinct())
    updates = stages.materialize_stores(filter_by_record_keys(history, changed), types)
    return Output(history.sparkSession, folder).publish(
        stage=stages.refresh_store(stage, updates["stage"], changed),
        live=stages.refresh_store(live, updates["live"], changed),
        changed=changed,
    )


@releases_scratch
def repair_stores(
    history: DataFrame,
    stage: DataFrame,
    live: DataFrame,
    types: ContentTypes,
    folder: str | None,
) -> Run:
    """Merge corrections into drifted Stage and Live tables, and report them in ``repairs``.

    The repaired tables are read back, and the run is published only if they are consistent with the history.
    """
    _validate_history_schemas(history=history, stage=stage, live=live)
    actual = {"stage": stage, "live": live}
    expected = stages.materialize_stores(history, types)
    drift = {
        store: stages.find_drift(expected[store], actual[store]) for store in actual
    }
    repairs = materialize_to_disk(labelled("_store", drift))
    report = repairs.selectExpr(
        "_store AS store", *KEY, "action", "stored_version", "version AS wanted_version"
    )
    repaired = {
        store: apply_changes(actual[store], repairs.filter(f"_store = '{store}'"), KEY)
        for store in actual
    }
    with Output(history.sparkSession, folder).new_run() as run:
        run.write(repairs=report, **repaired)
        remaining_drift = labelled(
            "_store",
            {
                store: stages.find_drift(expected[store], run.read(store))
                for store in actual
            },
        )
        if mismatch_count := remaining_drift.count():
            raise RuntimeError(
                f"{mismatch_count} rows of the repaired tables still differ from the history"
            )
    return run


@releases_scratch
def apply_edit_log(
    history: DataFrame, edits: DataFrame, types: ContentTypes, folder: str | None
) -> Run:
    """Replay author edits. Edits with an unknown action or version are written to ``quarantine``."""
    schemas.validate_schema(history, schemas.HISTORY, "history")
    schemas.validate_schema(edits, schemas.EDITS, "edits")
    replay = replay_versions(history, edit_entries(edits), types).computed()
    return store_history(
        replay.edited_history(),
        types,
        folder,
        quarantine=_get_unapplied_commands(edits, replay),
    )


@releases_scratch
def apply_version_commands(
    history: DataFrame, commands: DataFrame, types: ContentTypes, folder: str | None
) -> Run:
    """Replay moderator commands on versioned types. Unapplied commands are written to ``refused``."""
    schemas.validate_schema(history, schemas.HISTORY, "history")
    schemas.validate_schema(commands, schemas.COMMANDS, "commands")
    replay = replay_versions(
        history, command_entries(commands, types), types
    ).computed()
    return store_history(
        replay.decided_history(),
        types,
        folder,
        refused=_get_unapplied_commands(commands, replay),
    )


@releases_scratch
def recover_history(
    history: DataFrame,
    edits: DataFrame,
    commands: DataFrame,
    types: ContentTypes,
    folder: str | None,
) -> Run:
    """Replay edits and commands in timestamp order. Ties are ordered with edits first, then by ``seq``."""
    schemas.validate_schema(history, schemas.HISTORY, "history")
    schemas.validate_schema(edits, schemas.EDITS, "edits")
    schemas.validate_schema(
        commands, f"{schemas.COMMANDS}, ts timestamp_ntz", "commands"
    )
    entries = (
        edit_entries(edits, "ts")
        .unionByName(command_entries(commands, types, "ts"), allowMissingColumns=True)
        .withColumn("is_command", F.expr("kind = 'command'"))
    )
    replay = replay_versions(
        history, entries, types, order=["ts", "is_command", "seq"]
    ).computed()
    return store_history(replay.edited_history(), types, folder)


def _validate_history_schemas(**tables: DataFrame) -> None:
    for name, table in tables.items():
        schemas.validate_schema(table, schemas.HISTORY, name)


def _get_unapplied_commands(log: DataFrame, replay: VersionReplay) -> DataFrame:
    failures = replay.steps.filter("outcome <> 'applied'").select("seq", "outcome")
    return log.join(failures, "seq").dropDuplicates(["seq"])
