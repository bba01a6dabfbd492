"""Apply a moderation decision to records in bulk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.functions.scores import state_column, score_for_command
from anteroom.operators.states import get_history_view
from anteroom.operators.tables import align_columns
from anteroom.rules import DECISIONS, KEY, SCORES, VERSION_KEY
from anteroom.scale.skew import lookup_join


def apply_decision(
    records: DataFrame, targets: DataFrame, types: ContentTypes, decision: str
) -> DataFrame:
    """Apply ``approve``, ``unapprove``, ``isspam`` or ``isham`` to ``targets`` and return all records.

    Only scores change. The ``targeted``, ``old_state`` and ``new_state`` columns are added to report the outcome.
    Targets may contain duplicates or reference records that do not exist.
    """
    target_keys_df = targets.select(KEY).distinct().withColumn("_chosen", F.lit(True))
    return _rescore(records.join(target_keys_df, KEY, "left"), records, types, decision)


def apply_decision_to_authors(
    records: DataFrame, authors: DataFrame, types: ContentTypes, decision: str
) -> DataFrame:
    """Like ``apply_decision``, but target every record whose ``author_id`` is in ``authors``."""
    target_authors_df = (
        authors.select("author_id").distinct().withColumn("_chosen", F.lit(True))
    )
    return _rescore(
        lookup_join(records, target_authors_df, ["author_id"], "left", KEY),
        records,
        types,
        decision,
    )


def apply_decision_to_versions(
    history: DataFrame,
    targets: DataFrame,
    types: ContentTypes,
    decision: str,
    view: str,
) -> DataFrame:
    """Like ``apply_decision``, but update each targeted record's version that is visible in ``view``, if any.

    This is not always idempotent: a second ``unapprove`` applies to the next older live version.
    """
    versions_df = history.select(*VERSION_KEY, *SCORES)
    visible_df = get_history_view(versions_df, types, view).join(
        targets.select(KEY).distinct(), KEY
    )
    target_keys_df = visible_df.selectExpr(*VERSION_KEY, "true AS _chosen")
    return _rescore(
        history.join(target_keys_df, VERSION_KEY, "left"), history, types, decision
    )


def delete_records(records: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the records whose key is not in ``targets``."""
    return align_columns(
        records.join(targets.select(KEY).distinct(), KEY, "left_anti"), records
    )


def _rescore(
    flagged_records: DataFrame, records: DataFrame, types: ContentTypes, decision: str
) -> DataFrame:
    if decision not in DECISIONS:
        raise ValueError(
            f"unknown decision {decision!r}; choose one of {', '.join(DECISIONS)}"
        )
    command_sql = f"IF(targeted, '{decision}', NULL)"
    rescored_df = (
        types.attach(flagged_records)
        .withColumns(
            {"targeted": F.expr("_chosen IS NOT NULL"), "old_state": state_column()}
        )
        .withColumns(
            {
                score: F.coalesce(score_for_command(score, command_sql), score)
                for score in SCORES
            }
        )
        .withColumn("new_state", state_column())
    )
    return align_columns(rescored_df, records, "targeted", "old_state", "new_state")
