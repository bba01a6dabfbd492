"""Batch version of the decision endpoint: processes raw requests and writes the resulting tables."""

from pyspark.sql import DataFrame

from anteroom.content_types import ContentTypes
from anteroom.jobs.versions import store_history
from anteroom.operators.flat_replay import records_after, replay_commands
from anteroom.operators.requests import MALFORMED_CONDITION, parse_requests
from anteroom.operators.tables import union_tables
from anteroom.operators.version_replay import command_entries, replay_versions
from anteroom.rules import KEY
from anteroom.scale.lineage import materialize_to_disk, releases_scratch
from anteroom.sources import schemas
from anteroom.sources.outputs import Output, Run, PartitionedTable


@releases_scratch
def extract_commands(requests: DataFrame, folder: str | None) -> Run:
    """Write valid requests to ``commands`` and invalid ones, with their raw path, to ``quarantine``."""
    parsed = _parse_unique_requests(requests)
    return Output(requests.sparkSession, folder).publish(
        commands=parsed.filter("status = 'ok'")
        .drop("path", "status")
        .withColumnRenamed("request_id", "seq"),
        quarantine=parsed.filter("status <> 'ok'"),
    )


@releases_scratch
def moderate_requests(
    requests: DataFrame,
    records: DataFrame,
    history: DataFrame,
    types: ContentTypes,
    folder: str | None,
) -> Run:
    """Apply raw requests to flat and versioned records in ascending ``request_id`` order.

    Besides ``records``, ``history``, ``stage`` and ``live``, the run contains per-request ``outcomes``, the
    malformed requests in ``quarantine``, and the ``state_changes`` of types that have a handler.
    """
    schemas.validate_schema(records, schemas.RECORDS, "records")
    schemas.validate_schema(history, schemas.HISTORY, "history")
    parsed = _parse_unique_requests(requests)
    malformed = parsed.filter(MALFORMED_CONDITION).drop(
        *KEY, "expected_state", "command"
    )
    commands = parsed.filter(f"NOT {MALFORMED_CONDITION}").selectExpr(
        "request_id AS seq", *KEY, "expected_state", "command"
    )

    flat_steps = materialize_to_disk(replay_commands(records, commands, types))
    version_replay = replay_versions(
        history, command_entries(commands, types), types
    ).computed()
    applied = flat_steps.filter("outcome = 'applied'").withColumnRenamed(
        "found_state", "old_state"
    )
    outcomes = union_tables(
        [
            version_replay.steps.select(
                "seq", "outcome", *KEY, "version", "old_state", "new_state"
            ),
            applied.select("seq", "outcome", *KEY, "old_state", "new_state"),
            flat_steps.filter("outcome <> 'applied'").select("seq", "outcome", *KEY),
            malformed.selectExpr("request_id AS seq", "'malformed' AS outcome"),
        ]
    ).withColumnRenamed("seq", "request_id")
    changes = types.attach(
        outcomes.filter("old_state <> new_state"), "has_handler"
    ).filter("has_handler")
    return store_history(
        version_replay.decided_history(),
        types,
        folder,
        records=PartitionedTable(records_after(records, flat_steps, types)),
        outcomes=outcomes,
        quarantine=malformed,
        state_changes=changes.drop("has_handler", "outcome"),
    )


def _parse_unique_requests(requests: DataFrame) -> DataFrame:
    schemas.validate_schema(requests, schemas.REQUESTS, "requests")
    return materialize_to_disk(parse_requests(requests.dropDuplicates(["request_id"])))
