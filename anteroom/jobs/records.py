"""Jobs for flat records. Each writes the resulting table as ``records``, partitioned by type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.operators import flat_replay, intake
from anteroom.operators.states import add_moderation_columns
from anteroom.operators.tables import align_columns
from anteroom.rules import KEY
from anteroom.scale.lineage import materialize_to_disk, releases_scratch
from anteroom.sources import schemas
from anteroom.sources.outputs import Output, Run, PartitionedTable


def store_records(records: DataFrame, folder: str | None, **reports: DataFrame) -> Run:
    """Publish a flat table along with any report tables."""
    return Output(records.sparkSession, folder).publish(
        records=PartitionedTable(records), **reports
    )


def enable_table(
    table: DataFrame, id_column: str, item_type: str | None, folder: str | None
) -> Run:
    """Add moderation columns to a table of any schema and write it with all its existing columns."""
    records = schemas.validate_schema(
        add_moderation_columns(table, id_column, item_type), schemas.RECORDS, "table"
    )
    return store_records(records, folder)


@releases_scratch
def ingest_writes(records: DataFrame, writes: DataFrame, folder: str | None) -> Run:
    """Upsert raw JSON writes. Invalid writes go to ``quarantine``; ``written`` counts valid writes per record."""
    schemas.validate_schema(records, schemas.WRITABLE_RECORDS, "records")
    schemas.validate_schema(writes, schemas.WRITES, "writes")
    parsed = intake.parse_writes(writes)
    return store_records(
        align_columns(
            intake.merge_writes(intake.with_write_lineage(records), parsed), records
        ),
        folder,
        quarantine=intake.invalid_writes(parsed),
        written=parsed.filter("reason IS NULL")
        .groupBy(KEY)
        .agg(F.expr("count(DISTINCT write_id) AS writes")),
    )


@releases_scratch
def apply_command_log(
    records: DataFrame, commands: DataFrame, types: ContentTypes, folder: str | None
) -> Run:
    """Replay commands. Rejected commands go to ``refused``; ``applied`` counts applied commands per record."""
    schemas.validate_schema(records, schemas.RECORDS, "records")
    schemas.validate_schema(commands, schemas.COMMANDS, "commands")
    steps = materialize_to_disk(flat_replay.replay_commands(records, commands, types))
    return store_records(
        flat_replay.records_after(records, steps, types),
        folder,
        refused=align_columns(
            steps.filter("outcome <> 'applied'"), commands, "outcome", "found_state"
        ),
        applied=steps.filter("outcome = 'applied'")
        .groupBy(KEY)
        .agg(F.expr("count(*) AS applied")),
    )
