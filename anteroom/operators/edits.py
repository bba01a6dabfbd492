"""Batch edits of a single action type. Unlike a mixed log, these need no replay and parallelize within a record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.functions.scores import state_column
from anteroom.functions.text import quoted
from anteroom.operators.stages import get_stage_versions
from anteroom.operators.tables import filter_by_record_keys, align_columns
from anteroom.rules import EDITABLE_COLUMNS, KEY, SCORES, THRESHOLDS, VERSION_KEY
from anteroom.scale.lineage import materialize_to_disk
from anteroom.scale.ordered import OrderedGroups, max_agg, min_agg, sum_agg
from anteroom.scale.skew import HeavyKeys, lookup_join


def new_versions(
    history: DataFrame, edits: DataFrame, reset_scores: bool = False
) -> DataFrame:
    """Return the history rows added by ``new_version`` edits, each with its edit's ``seq`` and ``set_fields``.

    A new version copies the previous one and overwrites the fields that the edit sets. Scores are copied
    too, so an edit to an approved record goes live unreviewed unless ``reset_scores`` is set.
    """
    edit_log_df = edits.filter("action = 'new_version'")
    latest_writes = {
        f"_{field}": max_agg(_field_write_sql(field)) for field in EDITABLE_COLUMNS
    }
    cumulative_edits_df = (
        OrderedGroups(
            edit_log_df.dropDuplicates(["seq"]),
            KEY,
            ["seq"],
            like=edit_log_df,
            large_totals=True,
        )
        .running(_nth=sum_agg("1"), _first=min_agg("struct(seq, ts)"), **latest_writes)
        .rows
    )
    stage_df = get_stage_versions(
        filter_by_record_keys(history, edit_log_df)
    ).selectExpr(*KEY, "struct(*) AS _stage")

    exprs = {column: f"_stage.{quoted(column)}" for column in history.columns}
    exprs |= {score: f"nvl2(_stage, _stage.{score}, 0D)" for score in SCORES}
    exprs |= {
        field: f"nvl2(_{field}, _{field}.value, {exprs[field]})"
        for field in EDITABLE_COLUMNS
        if field in exprs
    }
    exprs |= {column: column for column in (*KEY, "author_id")}
    exprs |= {
        "version": "coalesce(_stage.version, 0) + _nth",
        "created": "nvl2(_stage, _stage.created, _first.ts)",
        "last_edited": "ts",
    }
    versions_df = (
        HeavyKeys(edit_log_df, KEY)
        .join(cumulative_edits_df, stage_df, "left", ["seq"])
        .selectExpr(
            *(f"{exprs[column]} AS {quoted(column)}" for column in history.columns),
            "seq",
            "set_fields",
        )
    )
    return (
        versions_df.withColumns(
            {score: F.expr(_explicit_score_sql(score)) for score in SCORES}
        )
        if reset_scores
        else versions_df
    )


def with_reset_state(versions: DataFrame, types: ContentTypes) -> DataFrame:
    """Add ``reset_state``, the state each new version would have without its inherited scores."""
    return (
        types.attach(versions)
        .withColumn("reset_state", state_column(*map(_explicit_score_sql, SCORES)))
        .drop(*THRESHOLDS)
    )


def net_updates(edits: DataFrame) -> DataFrame:
    """Compact ``update`` edits to one row per version, with the ``updates`` count and the last write to each field."""
    return materialize_to_disk(
        edits.filter("action = 'update' AND version IS NOT NULL")
        .dropDuplicates(["seq"])
        .groupBy(VERSION_KEY)
        .agg(
            F.expr("count(*) AS updates"),
            F.expr("max(struct(seq, ts AS value)) AS _last_edited"),
            *(
                F.expr(f"max({_field_write_sql(field)}) AS _{field}")
                for field in EDITABLE_COLUMNS
            ),
        )
    )


def patch_versions(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the output of ``net_updates`` to the history. The last write to each field wins, even if it is null."""
    fields = [
        field
        for field in (*EDITABLE_COLUMNS, "last_edited")
        if field in history.columns
    ]
    patched_cols = {
        field: F.expr(f"nvl2(_{field}, _{field}.value, {field})") for field in fields
    }
    joined_df = history.join(updates.drop("updates"), VERSION_KEY, "left")
    return align_columns(joined_df.withColumns(patched_cols), history)


def remove_versions(history: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply ``delete_version`` and ``delete_all`` edits to the history. Remaining versions are not renumbered."""
    version_keys_df = (
        edits.filter("action = 'delete_version'").select(VERSION_KEY).distinct()
    )
    record_keys_df = edits.filter("action = 'delete_all'").select(KEY).distinct()
    # Expand record-level deletes into version keys first, so that the wide rows are joined only once.
    expanded_keys_df = lookup_join(
        history.select(VERSION_KEY), record_keys_df, KEY, "left_semi", ["version"]
    )
    return align_columns(
        history.join(
            materialize_to_disk(version_keys_df.unionByName(expanded_keys_df)),
            VERSION_KEY,
            "left_anti",
        ),
        history,
    )


def _explicit_score_sql(score: str) -> str:
    """Return SQL that evaluates to the score if the version's own edit set it, and to 0 otherwise."""
    return f"IF(array_contains(set_fields, '{score}'), {score}, 0D)"


def _field_write_sql(field: str) -> str:
    """Return SQL for an edit's write to a field, wrapped in a struct to distinguish an explicit null from no write."""
    return f"IF(array_contains(set_fields, '{field}'), struct(seq, {field} AS value), NULL)"
