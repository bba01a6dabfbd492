"""Notify application handlers of state changes through an outbox that records every call."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.operators.flat_replay import handler_calls, replay_commands
from anteroom.operators.tables import align_columns
from anteroom.operators.version_replay import command_entries, replay_versions
from anteroom.rules import COMMAND_COLUMNS, KEY
from anteroom.scale.lineage import releases_scratch
from anteroom.scale.skew import HeavyKeys
from anteroom.sources import schemas
from anteroom.sources.outputs import Output

# Maps each type to a function that receives its calls: full records, each with its ``new_state`` and the
# command's ``seq``. Calls are passed as a DataFrame so that the handler can process them in parallel.
Handlers = Mapping[str, Callable[[DataFrame], None]]


@releases_scratch
def notify_about_records(
    records: DataFrame,
    commands: DataFrame,
    types: ContentTypes,
    handlers: Handlers,
    folder: str | None,
) -> DataFrame:
    """Append new flat record state changes to ``outbox``, deliver pending calls and return the full outbox."""
    schemas.validate_schema(records, schemas.RECORDS, "records")
    log = schemas.validate_schema(commands, schemas.COMMANDS, "commands").select(
        COMMAND_COLUMNS
    )
    # Other types cannot produce calls. Drop them early to avoid shuffling their text and splitting their skewed logs.
    records, log = (
        align_columns(types.with_handler(types.unversioned(df)), df)
        for df in (records, log)
    )
    heavy_keys = HeavyKeys(log, KEY)
    steps = replay_commands(records, log, types, heavy_keys)
    return _dispatch_via_outbox(
        handler_calls(records, steps, types, like=log, all_small=not heavy_keys),
        handlers,
        folder,
    )


@releases_scratch
def notify_about_versions(
    history: DataFrame,
    commands: DataFrame,
    types: ContentTypes,
    handlers: Handlers,
    folder: str | None,
) -> DataFrame:
    """Like ``notify_about_records``, but for versioned records. Each call contains the version whose state changed."""
    schemas.validate_schema(history, schemas.HISTORY, "history")
    entries = command_entries(
        schemas.validate_schema(commands, schemas.COMMANDS, "commands"), types
    )
    return _dispatch_via_outbox(
        replay_versions(history, entries, types).computed().handler_calls(),
        handlers,
        folder,
    )


def dispatch_calls(calls: DataFrame, handlers: Handlers) -> None:
    """Invoke each handler with the calls for its type."""
    for item_type, handler in handlers.items():
        handler(calls.filter(F.col("item_type") == item_type))


def _dispatch_via_outbox(
    calls: DataFrame, handlers: Handlers, folder: str | None
) -> DataFrame:
    """Append each call to the outbox once, and record it in ``delivered`` after its type's handler returns.

    A handler registered later still receives all earlier calls. Delivery is at-least-once: if the job stops before
    recording a delivery, the call is redelivered. Handlers can deduplicate on ``seq``.
    """
    output = Output(calls.sparkSession, folder)
    output.append("outbox", calls, ["seq"])
    outbox = output.read_all(calls.schema, "outbox")
    if handlers:
        deliverable = outbox.filter(F.col("item_type").isin(list(handlers)))
        pending = deliverable.join(
            output.read_all(calls.select("seq").schema, "delivered"), "seq", "left_anti"
        )
        dispatch_calls(align_columns(pending, calls), handlers)
        output.append("delivered", pending.select("seq"))
    return outbox
