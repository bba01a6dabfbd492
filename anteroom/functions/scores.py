"""Expressions that derive states from scores and scores from decisions.

They read the threshold columns added by ``ContentTypes.attach``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anteroom.functions.text import sql_list
from anteroom.rules import DECISIONS, SCORES, THRESHOLDS, VIEWS, ScoreUpdate


def state_sql(
    spam_score: str = "spam_score",
    moderation_score: str = "moderation_score",
    spam_threshold: str = "spam_threshold",
    moderation_threshold: str = "moderation_threshold",
) -> str:
    """Return SQL that classifies a row as ``spam``, ``approved`` or ``unapproved``.

    Each argument is a column name or SQL expression. Thresholds are inclusive, null and NaN scores never
    meet a threshold, and spam takes precedence over approval.
    """
    return f"""CASE WHEN nanvl({spam_score}, NULL) >= {spam_threshold} THEN 'spam'
                    WHEN nanvl({moderation_score}, NULL) >= {moderation_threshold} THEN 'approved'
                    ELSE 'unapproved' END"""


def state_column(*args: str, **kwargs: str) -> Column:
    """Return ``state_sql`` as a Column."""
    return F.expr(state_sql(*args, **kwargs))


def is_visible_in_view(view: str, state: str) -> Column:
    """Return whether a view shows a flat record in the given state; false if the view or state is unknown."""
    cases = " ".join(
        f"WHEN '{name}' THEN {state} IN ({sql_list(states)})"
        for name, states in VIEWS.items()
    )
    return F.expr(f"(CASE {view} {cases} END) IS TRUE")


def score_for_command(score: str, command: str = "command") -> Column:
    """Return the value a command writes to the given score, or null if it leaves the score unchanged."""
    index = SCORES.index(score)
    values = {
        ScoreUpdate.KEEP: "NULL",
        ScoreUpdate.ZERO: "0D",
        ScoreUpdate.THRESHOLD: THRESHOLDS[index],
    }
    cases = " ".join(
        f"WHEN '{name}' THEN {values[updates[index]]}"
        for name, updates in DECISIONS.items()
    )
    return F.expr(f"CASE {command} {cases} END")


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN scores with null, matching how every rule treats them."""
    score_cols = [score for score in SCORES if score in df.columns]
    return df.withColumns(
        {score: F.expr(f"nanvl({score}, NULL)") for score in score_cols}
    )
