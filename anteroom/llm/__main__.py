"""Run one of the corpus queries from the command line."""

from collections.abc import Sequence

from anteroom import __main__ as command_line
from anteroom.llm import queries
from anteroom.plans import discover_queries


def main(argv: Sequence[str] | None = None) -> None:
    command_line.main(argv, discover_queries(queries), __package__)


if __name__ == "__main__":
    main()
