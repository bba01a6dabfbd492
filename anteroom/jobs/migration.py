"""Migrate a site to new thresholds while preserving moderator decisions.

A decision stores the threshold itself as the score. Raising a threshold would therefore undo every approval or
spam decision, so scores exactly equal to an old threshold are updated to the new one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.functions.scores import nan_as_null, state_column
from anteroom.jobs.versions import store_history
from anteroom.operators.stages import get_latest_matching_versions
from anteroom.operators.tables import align_columns, union_tables
from anteroom.rules import KEY, SCORES, THRESHOLDS, VERSION_KEY
from anteroom.scale.lineage import materialize_to_disk, releases_scratch
from anteroom.scale.skew import HeavyKeys
from anteroom.sources import schemas
from anteroom.sources.outputs import Run, PartitionedTable

_REPORT_COLUMNS = [*SCORES, "_old_state AS old_state", "_new_state AS new_state"]


def get_effective_thresholds(types: ContentTypes, *tables: DataFrame) -> DataFrame:
    """Return both thresholds for every type that is configured or appears in one of the tables."""
    return types.attach(
        union_tables(df.select("item_type") for df in (types.table, *tables)).distinct()
    )


@releases_scratch
def migrate_thresholds(
    records: DataFrame,
    history: DataFrame,
    types: ContentTypes,
    thresholds: DataFrame,
    folder: str | None,
) -> Run:
    """Write the migrated ``records``, ``history``, ``stage`` and ``live``, and the new settings as ``content_types``.

    ``thresholds`` must have at most one row per ``item_type``. Missing types and null values keep the old threshold.
    ``record_states`` and ``version_states`` report each row's new scores, and its old and new state and live status.
    The inputs are not modified, so reruns are idempotent.
    """
    schemas.validate_schema(records, schemas.RECORDS, "records")
    schemas.validate_schema(history, schemas.HISTORY, "history")
    schemas.validate_schema(thresholds, schemas.THRESHOLDS, "thresholds")
    thresholds = materialize_to_disk(
        thresholds.select("item_type", *THRESHOLDS).distinct()
    )
    if (
        duplicates := thresholds.groupBy("item_type")
        .count()
        .filter("count > 1")
        .take(1)
    ):
        raise ValueError(
            f"thresholds: {duplicates[0].item_type!r} has more than one row"
        )
    current_thresholds = get_effective_thresholds(types, records, history, thresholds)
    new_types = ContentTypes(
        materialize_to_disk(_build_type_settings(types, current_thresholds, thresholds))
    )

    migrated_records, migrated_versions = (
        _migrate_scores(df, types, new_types) for df in (records, history)
    )
    live_conditions = {
        "was_live": F.col("_old_state") == "approved",
        "is_live": F.col("_new_state") == "approved",
    }
    version_states = (
        HeavyKeys(history, KEY)
        .join(
            migrated_versions.selectExpr(*VERSION_KEY, *_REPORT_COLUMNS),
            get_latest_matching_versions(migrated_versions, **live_conditions),
            "inner",
            ["version"],
        )
        .withColumns(
            {flag: F.col(flag).eqNullSafe(F.col("version")) for flag in live_conditions}
        )
    )
    return store_history(
        align_columns(migrated_versions, history),
        new_types,
        folder,
        records=PartitionedTable(align_columns(migrated_records, records)),
        content_types=new_types.table,
        record_states=migrated_records.withColumns(live_conditions).selectExpr(
            *KEY, *_REPORT_COLUMNS, *live_conditions
        ),
        version_states=version_states,
    )


def _build_type_settings(
    types: ContentTypes, current_thresholds: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Build one settings row per type. Previously unconfigured types get no kind or handler and go last in the menu."""
    overrides = thresholds.selectExpr(
        "item_type", f"struct({', '.join(THRESHOLDS)}) AS _wanted"
    )
    next_menu_order = types.table.selectExpr(
        "coalesce(try_add(max(menu_order), 1), max(menu_order), 0)"
    ).first()[0]
    settings = (
        current_thresholds.join(overrides, "item_type", "left")
        .join(types.table.drop(*THRESHOLDS), "item_type", "left")
        .withColumns({name: F.coalesce(f"_wanted.{name}", name) for name in THRESHOLDS})
        .fillna({"menu_order": next_menu_order, "has_handler": False})
    )
    return align_columns(settings, types.table)


def _migrate_scores(
    df: DataFrame, old_types: ContentTypes, new_types: ContentTypes
) -> DataFrame:
    """Return the rows with migrated scores and added ``_old_state`` and ``_new_state`` columns."""
    old_state_df = old_types.attach(nan_as_null(df)).withColumns(
        {"_old_state": state_column(), "_old": F.struct(*THRESHOLDS)}
    )
    scores = {
        score: F.expr(f"IF({score} = _old.{threshold}, {threshold}, {score})")
        for score, threshold in zip(SCORES, THRESHOLDS)
    }
    return (
        new_types.attach(old_state_df)
        .withColumns(scores)
        .withColumn("_new_state", state_column())
    )
