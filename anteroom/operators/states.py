"""Add moderation scores and states to records, and filter them by view."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.functions.scores import state_column, is_visible_in_view
from anteroom.functions.text import quoted, sql_list
from anteroom.operators.stages import get_live_versions, get_stage_versions
from anteroom.operators.tables import align_columns, union_tables
from anteroom.rules import DEFAULT_VIEW, SCORES, STATES, VIEWS, validate_view


def add_moderation_columns(
    df: DataFrame, id_column: str = "id", item_type: str | None = None
) -> DataFrame:
    """Add the key and both score columns to any table. Idempotent.

    A missing score column defaults to 0 so that the rows await review; an existing one keeps its values.
    If ``item_type`` is omitted, the table must already have an ``item_type`` column.
    """
    if (
        id_column != "id"
        and "id" in df.columns
        and not {"item_type", *SCORES} <= set(df.columns)
    ):
        raise ValueError(
            f"the table has a column named id; rename it before using {id_column} as the id"
        )
    if (
        item_type is not None
        and "item_type" in df.columns
        and not {"id", *SCORES} <= set(df.columns)
    ):
        raise ValueError(
            f"the table has a column named item_type; rename it before using {item_type} as the type"
        )
    new_columns = {"id": F.col(quoted(id_column)).cast("bigint")}
    if item_type is not None:
        new_columns["item_type"] = F.lit(item_type)
    for score in SCORES:
        new_columns[score] = (
            F.col(score).cast("double") if score in df.columns else F.lit(0.0)
        )
    return df.withColumns(new_columns)


def with_state_flags(records: DataFrame, types: ContentTypes) -> DataFrame:
    """Add the applicable thresholds, the ``state`` and one ``is_<state>`` flag per state."""
    classified = types.attach(records).withColumn("state", state_column())
    return classified.withColumns(
        {f"is_{state}": F.expr(f"state = '{state}'") for state in STATES}
    )


def get_flat_view(
    records: DataFrame, types: ContentTypes, view: str = DEFAULT_VIEW
) -> DataFrame:
    """Return the records in the given view, by default those visible to visitors."""
    validate_view(view)
    if view == "any":
        return records
    (state,) = VIEWS[view]
    # Thresholds vary by type, so push the lowest one down to the scan, then filter on the exact state.
    if state == "spam":
        records = records.filter(F.col("spam_score") >= types.lowest("spam_threshold"))
    elif state == "approved":
        records = records.filter(
            F.col("moderation_score") >= types.lowest("moderation_threshold")
        )
    return align_columns(types.attach(records).filter(state_column() == state), records)


def get_flat_views(
    records: DataFrame, types: ContentTypes, views: Sequence[str] = (DEFAULT_VIEW,)
) -> DataFrame:
    """Compute several views in one scan, with a row per record and matching ``view_name``."""
    for view in views:
        validate_view(view)
    return (
        types.classify(records, "_state")
        .withColumn("view_name", F.expr(f"explode(array({sql_list(views)}))"))
        .filter(is_visible_in_view("view_name", "_state"))
        .drop("_state")
    )


def get_history_view(
    history: DataFrame, types: ContentTypes, view: str = DEFAULT_VIEW
) -> DataFrame:
    """Return each record's version in the given view, computed directly from the history."""
    return (
        get_live_versions(history, types)
        if view == "approved"
        else get_flat_view(get_stage_versions(history), types, view)
    )


def get_managed_records(sources: Iterable[DataFrame], types: ContentTypes) -> DataFrame:
    """Union all records of flat and versioned types, regardless of state, and add their ``kind``.

    A source with a ``version`` column is a history and contributes its latest versions. Sources missing a score
    column are not moderated and are skipped. Other missing columns are filled with nulls.
    """
    dfs = []
    for source in sources:
        if set(SCORES) <= set(source.columns):
            kind = "versioned" if "version" in source.columns else "flat"
            df = types.of_kind(source, kind)
            dfs.append(
                (get_stage_versions(df) if kind == "versioned" else df).withColumn(
                    "kind", F.lit(kind)
                )
            )
    if not dfs:
        raise ValueError("no source has both score columns")
    return union_tables(dfs)
