"""Retention jobs that remove stored content without changing what visitors see."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.functions.text import exact_json
from anteroom.functions.times import timestamp_ntz_literal
from anteroom.jobs.versions import store_history
from anteroom.operators.histories import with_live_version
from anteroom.operators.tables import align_columns
from anteroom.rules import KEY, VERSION_KEY
from anteroom.scale.lineage import releases_scratch
from anteroom.sources import schemas
from anteroom.sources.outputs import Output, Run, PartitionedTable


@releases_scratch
def prune_history(history: DataFrame, types: ContentTypes, folder: str | None) -> Run:
    """Write ``history`` without the versions older than each record's live version, which go to ``removed``.

    Removed versions are also appended to ``<folder>/archive``, which is deduplicated across runs.
    """
    schemas.validate_schema(history, schemas.HISTORY, "history")
    target_table = F.expr("IF(version < live_version, 'removed', 'history')")
    routed_versions = align_columns(
        with_live_version(history, types).withColumn("_shelf", target_table),
        history,
        "_shelf",
    )
    output = Output(history.sparkSession, folder)
    with output.new_run() as run:
        run.write_divided(routed_versions, "_shelf", ["history", "removed"])
        # A deleted and recreated record reuses its version numbers, so deduplicate on a content hash as well.
        removed, archived = (
            df.withColumn("_content", F.xxhash64(exact_json(F.struct("*"))))
            for df in (run.read("removed"), output.read_all(history.schema, "archive"))
        )
        output.append(
            "archive",
            align_columns(
                removed.join(archived, [*VERSION_KEY, "_content"], "left_anti"), history
            ),
        )
    return run


def purge_spam(
    records: DataFrame,
    history: DataFrame,
    types: ContentTypes,
    cutoff: datetime,
    folder: str | None,
) -> Run:
    """Write ``records``, ``history``, ``stage`` and ``live`` without spam older than ``cutoff``.

    Spam with a null timestamp is retained. ``purged_records`` lists the deleted flat records, and
    ``purged_histories`` lists the records that had versions deleted, each with its latest remaining version.
    """
    schemas.validate_schema(
        records, f"{schemas.RECORDS}, created timestamp_ntz", "records"
    )
    schemas.validate_schema(
        history, f"{schemas.HISTORY}, last_edited timestamp_ntz", "history"
    )

    def flag_expired(df: DataFrame, timestamp_col: str) -> DataFrame:
        is_expired_spam = F.expr("_state = 'spam'") & (
            F.col(timestamp_col) < timestamp_ntz_literal(cutoff)
        )
        return types.classify(df, "_state").withColumn(
            "_expired", F.coalesce(is_expired_spam, F.lit(False))
        )

    flagged_records = flag_expired(records, "created")
    flagged_versions = flag_expired(history, "last_edited")
    purge_summary = flagged_versions.groupBy(KEY).agg(
        F.expr("count_if(_expired) AS rows_removed"),
        F.expr("count_if(NOT _expired) AS rows_left"),
        F.expr("max(version) FILTER (WHERE NOT _expired) AS stage_version"),
        F.expr("max_by(_state, version) FILTER (WHERE NOT _expired) AS stage_state"),
    )
    return store_history(
        align_columns(flagged_versions.filter("NOT _expired"), history),
        types,
        folder,
        records=PartitionedTable(
            align_columns(flagged_records.filter("NOT _expired"), records)
        ),
        purged_records=flagged_records.filter("_expired").select(KEY),
        purged_histories=purge_summary.filter("rows_removed > 0"),
    )
