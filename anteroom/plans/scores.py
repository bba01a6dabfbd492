"""Exact and approximate (sketch or sample) metrics on scores, verdicts and thresholds, plus threshold migration."""

from pyspark.sql import DataFrame, SparkSession

from anteroom.jobs import migration
from anteroom.operators import agreement, estimates, thresholds
from anteroom.operators.tables import labelled, union_tables
from anteroom.rules import SCORES, THRESHOLDS, VERSION_KEY
from anteroom.sources.site import Site

_SCORED_TABLES = ("submissions", "revisions")


def threshold_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records that would appear, disappear or change live version if thresholds were halved or doubled."""
    site = Site(spark, folder)
    impact_by_source = {
        name: thresholds.compute_change_impact(site.table(name), site.types)
        for name in _SCORED_TABLES
    }
    return labelled("source", impact_by_source)


def migrate_thresholds(
    spark: SparkSession, folder: str, output: str | None = None, factor: float = 2.0
) -> DataFrame:
    """Scale all thresholds by ``factor`` and return each row's old and new state.

    Scores that a moderator decision set to a threshold are scaled with it.
    """
    site = Site(spark, folder)
    records, history = map(site.table, _SCORED_TABLES)
    old_thresholds = migration.get_effective_thresholds(site.types, records, history)
    new_thresholds = old_thresholds.withColumns(
        {name: old_thresholds[name] * factor for name in THRESHOLDS}
    )
    run = migration.migrate_thresholds(
        records, history, site.types, new_thresholds, output
    )
    states = labelled(
        "source",
        {
            "submissions": run.read("record_states"),
            "revisions": run.read("version_states"),
        },
    )
    return states.select(
        "source", *VERSION_KEY, *SCORES, "old_state", "new_state", "was_live", "is_live"
    )


def moderator_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute chance-corrected inter-rater agreement on submissions' spam verdicts, per type and overall."""
    site = Site(spark, folder)
    return agreement.spam_agreement(site.table("submissions"), site.table("commands"))


def spam_threshold_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall of the stored spam scores against moderator verdicts, per type and month."""
    site = Site(spark, folder)
    verdicts = thresholds.spam_verdicts(site.table("commands"))
    return thresholds.compute_spam_accuracy(
        site.table("submissions"), verdicts, site.types
    )


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct author count for each moderation state, per month and overall."""
    site = Site(spark, folder)
    return estimates.distinct_authors(
        site.table("submissions"), site.table("revisions"), site.types
    )


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of both scores per type to guide threshold tuning."""
    return estimates.score_quantiles(
        union_tables(map(Site(spark, folder).table, _SCORED_TABLES))
    )


def approx_top_spam_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Find the client addresses that each account for at least 0.5% of all spam submissions."""
    site = Site(spark, folder)
    return estimates.top_spam_sources(site.table("submissions"), site.types)


def sample_for_spot_checks(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible stratified sample of 50 submissions per type and state for manual score review."""
    site = Site(spark, folder)
    return estimates.stratified_sample(site.table("submissions"), site.types, seed=seed)
