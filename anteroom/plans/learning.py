"""Queries that learn scores, thresholds and reputations from the command log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from anteroom.learning import calibration, classifier, features, reputation
from anteroom.operators.thresholds import spam_verdicts
from anteroom.operators.votes import commands_to_votes
from anteroom.rules import KEY, VERSION_KEY
from anteroom.scale.lineage import checkpoint_rows
from anteroom.sources.outputs import Output
from anteroom.sources.site import Site

TRAINING_CUTOFF = datetime(2024, 5, 1)


def learn_spam_scores(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a spam classifier on labelled submissions created before ``cutoff`` and score every submission."""
    site = Site(spark, folder)
    labels = spam_verdicts(site.table("commands")).withColumnRenamed("is_spam", "label")
    examples = features.submission_tokens(site.table("submissions")).join(
        labels, KEY, "left"
    )
    run = classifier.train_and_score(
        classifier.with_split(examples, "created", cutoff), output
    )
    return run.read("scores").selectExpr(
        *KEY, "split", "label AS is_spam", "probability AS spam_probability"
    )


def learn_approval_odds(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train an approval classifier on drafts edited before ``cutoff`` and score every pending draft."""
    site = Site(spark, folder)
    labels = features.first_draft_verdicts(site.table("commands")).withColumnRenamed(
        "was_approved", "label"
    )
    examples = checkpoint_rows(
        features.draft_tokens(site.table("revisions"), site.types).join(
            labels, KEY, "left"
        )
    )
    run = classifier.train_and_score(
        classifier.with_split(examples, "last_edited", cutoff), output
    )
    return run.read("scores").selectExpr(
        *VERSION_KEY,
        "split",
        "label AS was_approved",
        "probability AS approval_probability"
    )


def learn_spam_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Find the spam threshold per type that minimizes misclassifications against moderator verdicts."""
    site = Site(spark, folder)
    return calibration.find_best_thresholds(
        site.table("submissions"), spam_verdicts(site.table("commands"))
    )


def calibrate_spam_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability of a spam verdict per type and spam score using isotonic regression."""
    site = Site(spark, folder)
    return calibration.isotonic_probabilities(
        site.table("submissions"), spam_verdicts(site.table("commands"))
    )


def learn_user_moderation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save user reputations, treating commands as votes, and return each submission's weighted score."""
    site = Site(spark, folder)
    return _compute_weighted_scores(
        site.table("submissions"), commands_to_votes(site.table("commands")), output
    )


def learn_voter_reputations(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save voter reputations from the vote log and return each submission's weighted score."""
    site = Site(spark, folder)
    return _compute_weighted_scores(
        site.table("submissions"), site.table("user_votes"), output
    )


def _compute_weighted_scores(
    records: DataFrame, vote_log: DataFrame, output: str | None
) -> DataFrame:
    votes = reputation.get_active_votes(records, vote_log)
    reputations = reputation.learn_reputations(votes)
    scores = reputation.weighted_scores(records, votes, reputations)
    return (
        Output(records.sparkSession, output)
        .publish(reputations=reputations, scores=scores)
        .read("scores")
    )
