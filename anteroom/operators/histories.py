"""Reports on version histories."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.operators.stages import summarize_versions
from anteroom.operators.tables import labelled, align_columns
from anteroom.rules import KEY, VERSION_KEY
from anteroom.scale.ordered import OrderedGroups, max_agg, min_agg, sum_agg
from anteroom.scale.skew import lookup_join


def live_timeline(history: DataFrame, types: ContentTypes) -> DataFrame:
    """Return each version's state, the previous state, and the live version and pending count as of that version."""
    versions_df = types.classify(history).select(*VERSION_KEY, "state")
    return (
        OrderedGroups(versions_df, KEY, ["version"])
        .before(older=sum_agg("1"), previous=max_agg("struct(version, state)"))
        .running(live=max_agg("IF(state = 'approved', struct(version, older), NULL)"))
        .rows.selectExpr(
            *VERSION_KEY,
            "state",
            "previous.state AS previous_state",
            "live.version AS live_version",
            "older - coalesce(live.older, -1) AS versions_waiting",
        )
    )


def with_live_version(history: DataFrame, types: ContentTypes) -> DataFrame:
    """Add the record's ``live_version`` to every version, or null if the record has none."""
    live_df = summarize_versions(history, types).select(*KEY, "live_version")
    return align_columns(
        lookup_join(history, live_df, KEY, "left", ["version"]), history, "live_version"
    )


def pending_changes(history: DataFrame, types: ContentTypes) -> DataFrame:
    """Return draft and author counts and the Stage-vs-live diff per record with drafts newer than its live version."""
    draft_counts_df = (
        with_live_version(history, types)
        .filter("version > live_version")
        .groupBy(KEY)
        .agg(
            F.expr("count(*) AS drafts"),
            F.expr("count(DISTINCT author_id) AS draft_authors"),
        )
    )
    latest_sql = "max_by(struct(version, state, title, body), version)"
    latest_df = (
        types.classify(history)
        .groupBy(KEY)
        .agg(
            F.expr(f"{latest_sql} AS stage"),
            F.expr(f"{latest_sql} FILTER (WHERE state = 'approved') AS live"),
        )
    )
    return latest_df.join(draft_counts_df, KEY).selectExpr(
        *KEY,
        "live.version AS live_version",
        "stage.version AS stage_version",
        "stage.state AS stage_state",
        "drafts",
        "draft_authors",
        "stage.title IS DISTINCT FROM live.title AS title_changed",
        "stage.body IS DISTINCT FROM live.body AS body_changed",
        "coalesce(length(stage.body), 0L) - coalesce(length(live.body), 0L) AS length_change",
    )


def live_ratings(
    history: DataFrame, reviews: DataFrame, types: ContentTypes
) -> DataFrame:
    """Aggregate ratings per reviewed subject, using live versions only. Ratings outside 1 to 5 are ignored."""
    live_df = summarize_versions(history, types).withColumnRenamed(
        "live_version", "version"
    )
    return (
        live_df.join(reviews.filter("subject_id IS NOT NULL"), VERSION_KEY)
        .groupBy("subject_id")
        .agg(
            F.expr("count(*) AS reviews"),
            F.expr("count_if(rating BETWEEN 1 AND 5) AS rated"),
            F.expr("avg(IF(rating BETWEEN 1 AND 5, rating, NULL)) AS mean_rating"),
            F.expr("count_if(stage_version > version) AS with_newer_draft"),
        )
    )


def integrity_findings(
    history: DataFrame, dependent_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one ``finding`` per integrity violation of each version.

    ``gap_before`` flags missing version numbers just below it, ``edited_after_newer`` an edit time later than that of
    a higher version, and ``orphan_<name>`` a row of a dependent table whose version is missing from the history.
    """
    findings_sql = """explode(array_compact(array(
        IF(CAST(version AS decimal(20)) - coalesce(lower, 0) > 1, 'gap_before', NULL),
        IF(last_edited > earliest_newer, 'edited_after_newer', NULL)))) AS finding"""
    history_findings_df = (
        OrderedGroups(history.select(*VERSION_KEY, "last_edited"), KEY, ["version"])
        .before(lower=max_agg("version"))
        .after(earliest_newer=min_agg("last_edited"))
        .rows.selectExpr(*VERSION_KEY, findings_sql)
    )
    if not dependent_tables:
        return history_findings_df
    foreign_keys_df = labelled(
        "finding",
        {
            f"orphan_{name}": df.select(VERSION_KEY)
            for name, df in dependent_tables.items()
        },
    )
    return history_findings_df.unionByName(
        foreign_keys_df.join(history, VERSION_KEY, "left_anti")
    )
