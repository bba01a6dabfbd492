"""Shared moderation definitions: keys, scores, states, views, decisions and edits."""

from enum import Enum

KEY = ["item_type", "id"]
VERSION_KEY = [*KEY, "version"]

SCORES = ("spam_score", "moderation_score")
THRESHOLDS = ("spam_threshold", "moderation_threshold")

# Defaults for content types that do not configure their own thresholds.
DEFAULT_SPAM_THRESHOLD = 10.0
DEFAULT_MODERATION_THRESHOLD = 1.0

STATES = ("approved", "unapproved", "spam")

# Maps each view to the states in which a flat record, or a record's latest version, is visible.
VIEWS = {
    "approved": ("approved",),
    "approved_if_latest": ("approved",),
    "unapproved": ("unapproved",),
    "spam": ("spam",),
    "any": STATES,
}
DEFAULT_VIEW = "approved"


class ScoreUpdate(Enum):
    """The update that a moderation decision applies to a single score."""

    KEEP = "keep"
    ZERO = "zero"
    THRESHOLD = "threshold"


# Maps each decision to its (spam_score, moderation_score) updates.
DECISIONS = {
    "approve": (ScoreUpdate.ZERO, ScoreUpdate.THRESHOLD),
    "unapprove": (ScoreUpdate.KEEP, ScoreUpdate.ZERO),
    "isspam": (ScoreUpdate.THRESHOLD, ScoreUpdate.ZERO),
    "isham": (ScoreUpdate.ZERO, ScoreUpdate.KEEP),
}
COMMANDS = (*DECISIONS, "delete")
COMMAND_COLUMNS = ["seq", *KEY, "expected_state", "command"]

# Columns that an author's write may set.
EDITABLE_COLUMNS = ("title", "body", *SCORES)

PAGE_SIZE = 4
ALL_TYPES = "All"


def validate_view(view: str) -> None:
    """Raise ``ValueError`` for an unknown view name to avoid returning the wrong records."""
    if view not in VIEWS:
        raise ValueError(f"unknown view {view!r}; choose one of {', '.join(VIEWS)}")
