"""Derive and maintain Stage (each record's latest version) and Live (its latest approved version).

The history is the source of truth. Versions are compared by number only, because old versions are
rewritten in place and their edit times do not reflect their order.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.functions.scores import nan_as_null, state_column
from anteroom.functions.text import exact_json, quoted, sql_list
from anteroom.functions.times import timestamp_ntz_literal
from anteroom.operators.tables import align_columns
from anteroom.rules import DEFAULT_VIEW, KEY, VERSION_KEY, validate_view
from anteroom.scale.lineage import checkpoint_rows
from anteroom.scale.ordered import top_n_per_group

STORES = ("stage", "live")


class Subtype(NamedTuple):
    """A table of extra per-version columns for the given ``item_types`` (default: all), optionally ``required``."""

    details: DataFrame
    item_types: Sequence[str] | None = None
    required: bool = False

    @property
    def applies(self) -> Column:
        return (
            F.lit(True)
            if self.item_types is None
            else F.col("item_type").isin(list(self.item_types))
        )

    @property
    def rows(self) -> DataFrame:
        return self.details.filter(self.applies)


def get_stage_versions(history: DataFrame) -> DataFrame:
    """Return the latest version of each record."""
    return top_n_per_group(history, KEY, [F.desc("version")]).drop("_rank")


def get_approved_versions(history: DataFrame, types: ContentTypes) -> DataFrame:
    """Return the versions classified as approved by their own scores."""
    # Thresholds vary by type, so push the lowest one down to the scan, then filter on the exact state.
    candidates = history.filter(
        F.col("moderation_score") >= types.lowest("moderation_threshold")
    )
    return align_columns(
        types.attach(candidates).filter(state_column() == "approved"), history
    )


def get_live_versions(history: DataFrame, types: ContentTypes) -> DataFrame:
    """Return the latest approved version of each record, omitting records that have none."""
    return get_stage_versions(get_approved_versions(history, types))


def get_head_versions(history: DataFrame, types: ContentTypes) -> DataFrame:
    """Return the Stage and Live rows, labelled by ``_store``, using one scan and one shuffle of the history."""
    stores = F.expr(
        "explode(IF(_state = 'approved', array('stage', 'live'), array('stage')))"
    )
    candidates = align_columns(
        types.classify(history, "_state").withColumn("_store", stores),
        history,
        "_store",
    )
    return top_n_per_group(candidates, ["_store", *KEY], [F.desc("version")]).drop(
        "_rank"
    )


def materialize_stores(history: DataFrame, types: ContentTypes) -> dict[str, DataFrame]:
    """Eagerly compute the ``stage`` and ``live`` tables and return them keyed by name."""
    heads = checkpoint_rows(get_head_versions(history, types))
    return {
        store: align_columns(heads.filter(f"_store = '{store}'"), history)
        for store in STORES
    }


def union_stage_and_live(history: DataFrame, types: ContentTypes) -> DataFrame:
    """Return the union of Stage and Live, with ``store`` and ``state`` columns."""
    return types.classify(
        get_head_versions(history, types).withColumnRenamed("_store", "store")
    )


def get_latest_matching_versions(history: DataFrame, **filters: Column) -> DataFrame:
    """Return each record's highest version number matching each named filter, or null if none matches."""
    version = F.col("version")
    return history.groupBy(KEY).agg(
        *(
            F.max(F.when(condition, version)).alias(name)
            for name, condition in filters.items()
        )
    )


def summarize_versions(history: DataFrame, types: ContentTypes) -> DataFrame:
    """Return each record's number of ``versions``, its ``stage_version`` and its ``live_version``."""
    return (
        types.classify(history)
        .groupBy(KEY)
        .agg(
            F.expr("count(*) AS versions"),
            F.expr("max(version) AS stage_version"),
            F.expr("max(version) FILTER (WHERE state = 'approved') AS live_version"),
        )
    )


def join_subtypes(history: DataFrame, subtypes: Mapping[str, Subtype]) -> DataFrame:
    """Join each subtype's columns on the version key and add a ``has_<name>`` flag.

    Versions missing a subtype row that their type requires are dropped.
    """
    for name, subtype in subtypes.items():
        flag = f"has_{name}"
        history = history.join(
            subtype.rows.withColumn(flag, F.lit(True)), VERSION_KEY, "left"
        ).fillna({flag: False})
        if subtype.required:
            history = history.filter(F.col(flag) | ~subtype.applies)
    return history


def get_versioned_view(
    stage: DataFrame, live: DataFrame, types: ContentTypes, view: str = DEFAULT_VIEW
) -> DataFrame:
    """Return one view of the stored Stage and Live tables.

    Live rows are not reclassified. A Stage row that is ahead of Live is unapproved unless its score classifies
    it as spam, so an old version of a record can be visible while a new one is queued.
    """
    validate_view(view)
    if view == "approved":
        return live
    if view == "any":
        return stage
    live_is_current = F.expr(
        "stage.item_type = live.item_type AND stage.id = live.id AND stage.version <= live.version"
    )
    if view == "approved_if_latest":
        return live.alias("live").join(
            stage.alias("stage"), live_is_current, "left_semi"
        )
    if view == "spam":
        stage = stage.filter(F.col("spam_score") >= types.lowest("spam_threshold"))
    drafts = align_columns(
        types.attach(stage).filter(state_column(moderation_score="NULL") == view), stage
    )
    return drafts.alias("stage").join(live.alias("live"), live_is_current, "left_anti")


def get_versioned_views(
    stage: DataFrame,
    live: DataFrame,
    types: ContentTypes,
    views: Sequence[str] = (DEFAULT_VIEW,),
) -> DataFrame:
    """Compute several views from one join of Stage and Live, with a row per record and matching ``view_name``."""
    for view in views:
        validate_view(view)
    joined = types.attach(_pack_as_struct(stage, "_stage")).join(
        _pack_as_struct(align_columns(live, stage), "_live"), KEY, "full"
    )
    draft_view = F.when(
        F.expr("_stage.version <= _live.version"), "approved_if_latest"
    ).when(F.expr("_stage IS NOT NULL"), state_column("_stage.spam_score", "NULL"))
    return (
        joined.withColumn("view_name", F.expr(f"explode(array({sql_list(views)}))"))
        .withColumn(
            "_row",
            F.expr(
                "IF(view_name IN ('approved', 'approved_if_latest'), _live, _stage)"
            ),
        )
        .filter(
            F.expr("view_name IN ('approved', 'any') AND _row IS NOT NULL")
            | (F.col("view_name") == draft_view)
        )
        .select("view_name", "_row.*")
    )


def get_publication_flags(stage: DataFrame, live: DataFrame) -> DataFrame:
    """Flag whether each record in Stage or Live has a published version, and whether it has a newer unpublished one."""
    staged = stage.selectExpr(*KEY, "version AS stage_version")
    published = live.selectExpr(*KEY, "version AS live_version")
    return staged.join(published, KEY, "full").selectExpr(
        "*",
        "live_version IS NOT NULL AS has_approved_version",
        "coalesce(stage_version > live_version, stage_version IS NOT NULL) AS has_unapproved_version",
    )


def publish_versions(
    history: DataFrame, version_keys: DataFrame, target: DataFrame
) -> DataFrame:
    """Upsert the given versions from the history into a Stage or Live table.

    Each replaces its record's row, even a newer one. If several are given for one record, the highest is used.
    Unknown versions are skipped. ``change`` indicates whether a row was inserted, replaced or kept.
    """
    updates = get_stage_versions(
        history.join(
            version_keys.select(VERSION_KEY).distinct(), VERSION_KEY, "left_semi"
        )
    )
    return (
        _pack_as_struct(target, "_old")
        .join(_pack_as_struct(align_columns(updates, target), "_new"), KEY, "full")
        .selectExpr(
            "coalesce(_new, _old) AS _row",
            "CASE WHEN _new IS NULL THEN 'kept' WHEN _old IS NULL THEN 'inserted' ELSE 'replaced' END AS change",
        )
        .select("_row.*", "change")
    )


def get_keys_changed_since(
    history: DataFrame, stage: DataFrame, live: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the keys of records edited since the cutoff, edited at an unknown time, or deleted from the history."""
    is_recent = F.coalesce(
        F.col("last_edited") >= timestamp_ntz_literal(cutoff), F.lit(True)
    )
    stored_keys = stage.select(KEY).unionByName(live.select(KEY))
    return (
        history.select(*KEY, is_recent.alias("recent"))
        .unionByName(stored_keys, allowMissingColumns=True)
        .groupBy(KEY)
        .agg(F.expr("bool_or(recent) IS NOT FALSE AS changed"))
        .filter("changed")
        .select(KEY)
    )


def refresh_store(
    stored: DataFrame, updates: DataFrame, changed_keys: DataFrame
) -> DataFrame:
    """Replace all rows for ``changed_keys`` in a stored Stage or Live table with ``updates``."""
    return align_columns(
        stored.join(changed_keys, KEY, "left_anti"), stored
    ).unionByName(align_columns(updates, stored))


def find_drift(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the changes needed to reconcile a stored Stage or Live table with the expected one.

    Each change has the expected row, the ``stored_version``, and an ``action``: ``insert``, ``delete``, ``replace``
    (a different version is stored) or ``refresh`` (the same version is stored with different values).
    """
    payload = [
        f"_wanted.{quoted(column)}" for column in stored.columns if column not in KEY
    ]
    # Spark cannot compare maps, so rows that contain one are compared as JSON.
    to_comparable = exact_json if "map<" in stored.schema.simpleString() else F.col
    return (
        _pack_as_struct(nan_as_null(align_columns(expected, stored)), "_wanted")
        .join(_pack_as_struct(nan_as_null(stored), "_stored"), KEY, "full")
        .filter(~to_comparable("_wanted").eqNullSafe(to_comparable("_stored")))
        .selectExpr(
            *KEY,
            *payload,
            "_wanted IS NULL AS _deleted",
            "_stored.version AS stored_version",
            """CASE WHEN _stored IS NULL THEN 'insert'
                    WHEN _wanted IS NULL THEN 'delete'
                    WHEN _stored.version <> _wanted.version THEN 'replace'
                    ELSE 'refresh' END AS action""",
        )
    )


def _pack_as_struct(df: DataFrame, name: str) -> DataFrame:
    return df.selectExpr(*KEY, f"struct(*) AS {name}")
