"""State codes and transitions for applying commands to records and versions.

A state code captures everything a command depends on: whether the row exists and which scores meet their thresholds.
There are five single-digit codes. A transition is a string that encodes the effect of a log entry: the digit at index
``i`` is the next state code for code ``i``. Expressions read the threshold columns added by ``ContentTypes.attach``.
"""

from itertools import product

from anteroom.functions.text import sql_list
from anteroom.rules import COMMANDS, DECISIONS, SCORES, THRESHOLDS, VIEWS, ScoreUpdate

# The state code of an existing row is a bitmask, with a bit set for each score that meets its threshold.
SCORE_BITS = (2, 1)
APPROVED = 1
DELETED = 4

_STATE_BY_CODE = ("unapproved", "approved", "spam", "spam")


def state_code_sql(*scores: str) -> str:
    """Return SQL for the state code of two scores. Defaults to the row's score columns."""
    return " + ".join(
        f"IF(nanvl({score}, NULL) >= {threshold}, {bit}, 0)"
        for score, threshold, bit in zip(scores or SCORES, THRESHOLDS, SCORE_BITS)
    )


def decode_state_sql(state_code: str) -> str:
    """Return SQL that maps a state code to its state name, or to null for ``DELETED``."""
    return f"get(array({sql_list(_STATE_BY_CODE)}), {state_code})"


def apply_transition_sql(state_code: str, transition: str = "move") -> str:
    """Return SQL for the state code after applying a transition."""
    return f"int(substr({transition}, {state_code} + 1, 1))"


def command_transition_sql(view: str, command: str) -> str:
    """Return SQL that looks up a command in the transition table. Unknown views and commands map to index 0."""
    views = (None, *VIEWS)
    commands = (None, *COMMANDS)
    transitions = " ".join(
        "".join(
            str(_next_state_code(state_code, *case))
            for state_code in range(DELETED + 1)
        )
        for case in product(range(DELETED), views, commands)
    )
    view = f"coalesce(array_position(array({sql_list(VIEWS)}), {view}), 0)"
    command = f"coalesce(array_position(array({sql_list(COMMANDS)}), {command}), 0)"
    index = f"(({state_code_sql('0D', '0D')}) * {len(views)} + {view}) * {len(commands)} + {command}"
    return f"split('{transitions}', ' ')[int({index})]"


def _next_state_code(
    state_code: int, zero_score_code: int, view: str | None, command: str | None
) -> int:
    """Return the state code after a command.

    ``zero_score_code`` is the state code of two zero scores, which varies because thresholds may be negative.
    """
    if (
        state_code == DELETED
        or command is None
        or _STATE_BY_CODE[state_code] not in VIEWS.get(view, ())
    ):
        return state_code
    if command == "delete":
        return DELETED
    return sum(
        bit
        & {
            ScoreUpdate.KEEP: state_code,
            ScoreUpdate.ZERO: zero_score_code,
            ScoreUpdate.THRESHOLD: bit,
        }[update]
        for bit, update in zip(SCORE_BITS, DECISIONS[command])
    )
