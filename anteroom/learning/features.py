"""Feature extraction: represent each record as a set of tokens for the models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.functions.scores import state_column
from anteroom.functions.text import words
from anteroom.operators.stages import get_stage_versions
from anteroom.rules import KEY, SCORES, THRESHOLDS, VERSION_KEY
from anteroom.scale.skew import HeavyKeys


def submission_tokens(records: DataFrame) -> DataFrame:
    """Build tokens from each flat record's words, tags, language, client and author. Stored scores are not used."""
    categoricals = {
        "lang": "lang",
        "agent": "client.agent",
        "address": "client.address",
        "author": "author_id",
    }
    tags = F.expr(
        "transform(coalesce(array_compact(tags), array()), tag -> concat('tag=', tag))"
    )
    return records.select(
        *KEY,
        "created",
        F.concat(words("title", "body"), tags, _categorical_tokens(categoricals)).alias(
            "tokens"
        ),
    )


def draft_tokens(history: DataFrame, types: ContentTypes) -> DataFrame:
    """Build tokens for each latest version that is not approved, from its words, scores and author statistics."""
    versions = types.attach(history).withColumn("state", state_column())
    author_stats = versions.groupBy("author_id").agg(
        F.expr("(count_if(state = 'spam') + 0.5D) / (count(*) + 2) AS spam_share"),
        F.expr(
            "(count_if(state = 'approved') + 0.5D) / (count(*) + 2) AS approved_share"
        ),
    )
    pending_versions = get_stage_versions(versions).filter("state <> 'approved'")
    drafts = HeavyKeys(history, ["author_id"]).join(
        pending_versions, author_stats, "left", KEY
    )
    numeric_features = {
        score: f"nanvl({score}, NULL) / {threshold} / 2"
        for score, threshold in zip(SCORES, THRESHOLDS)
    }
    numeric_features |= {
        "author_spam": "spam_share",
        "author_approved": "approved_share",
    }
    tokens = F.concat(
        words("title", "body"),
        _categorical_tokens(
            {
                "state": "state",
                "type": "item_type",
                "lang": "lang",
                "author": "author_id",
            }
        ),
        *(
            _thermometer_tokens(name, value_expr)
            for name, value_expr in numeric_features.items()
        ),
    )
    return drafts.select(*VERSION_KEY, "last_edited", tokens.alias("tokens"))


def first_draft_verdicts(commands: DataFrame) -> DataFrame:
    """Label each record with ``was_approved``, based on the first command that resolved one of its drafts."""
    return (
        commands.filter(
            "command IN ('approve', 'isspam', 'delete') AND expected_state IN ('unapproved', 'spam', 'any')"
        )
        .groupBy(KEY)
        .agg(F.expr("min_by(command = 'approve', seq) AS was_approved"))
    )


def _categorical_tokens(categoricals: dict[str, str]) -> Column:
    tokens = ", ".join(
        f"concat_ws('=', '@{name}', {value_expr})"
        for name, value_expr in categoricals.items()
    )
    return F.expr(f"array({tokens})")


def _thermometer_tokens(name: str, value_expr: str) -> Column:
    """Thermometer-encode a value in [0, 1] in steps of 0.1, so that similar values share most of their tokens."""
    active_bins = f"filter(sequence(0, 10), tenth -> {value_expr} >= tenth / 10)"
    return F.expr(f"transform({active_bins}, tenth -> concat('@{name}>=', tenth))")
