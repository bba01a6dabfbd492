"""Text expressions and helpers for building SQL expressions."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_list(constants: Iterable[str]) -> str:
    """Format library constants as a list of SQL literals. Nothing is escaped, so do not pass values from data."""
    return ", ".join(f"'{constant}'" for constant in constants)


def quoted(column: str) -> str:
    """Quote a column name with backticks so that Spark treats any special characters literally."""
    return "`" + column.replace("`", "``") + "`"


def fold_ascii_case(text: Column | str) -> Column:
    """Lowercase A to Z and leave other characters unchanged. Pure ASCII text uses the much faster ``lower``."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def contains_text(text: Column | str, term: str) -> Column:
    """Return whether the text contains the literal term, ignoring ASCII case; null for null text."""
    return fold_ascii_case(text).contains(fold_ascii_case(F.lit(term)))


def words(*columns: str) -> Column:
    """Tokenize the given columns into runs of Unicode letters, marks and digits, with ASCII case folded."""
    folded_text = fold_ascii_case(F.concat_ws(" ", *columns))
    return F.regexp_extract_all(folded_text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def exact_json(value: Column | str) -> Column:
    """Serialize a struct to JSON with microsecond rather than millisecond timestamp precision."""
    timestamp_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    return F.to_json(
        value,
        {
            "timestampNTZFormat": timestamp_format,
            "timestampFormat": f"{timestamp_format}XXX",
        },
    )
