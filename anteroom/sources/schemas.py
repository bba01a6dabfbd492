"""Input schema definitions and validation."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Minimum required columns. Any other column is treated as payload and passed through.
KEYS = "item_type string, id bigint"
VERSION_KEYS = f"{KEYS}, version bigint"
RECORDS = f"{KEYS}, spam_score double, moderation_score double"
WRITABLE_RECORDS = f"{RECORDS}, created timestamp_ntz, title string, body string"
HISTORY = f"{RECORDS}, version bigint"

CONTENT_TYPES = """item_type string, menu_order int, parent_type string, kind string,
    moderation_threshold double, spam_threshold double, has_handler boolean"""
THRESHOLDS = "item_type string, spam_threshold double, moderation_threshold double"
SEARCHES = "search_id bigint, item_type string, state string, page int"
COMMANDS = f"seq bigint, {KEYS}, expected_state string, command string"
EDITS = f"""seq bigint, ts timestamp_ntz, {KEYS}, action string, version bigint, author_id bigint,
    set_fields array<string>, title string, body string, spam_score double, moderation_score double"""
WRITES = "write_id bigint, ts timestamp_ntz, line string"
REQUESTS = "request_id bigint, ts timestamp_ntz, moderator_id bigint, path string"
VOTES = f"vote_id bigint, {KEYS}, user_id bigint, vote int"

_CONTENT = (
    "created timestamp_ntz, author_id bigint, lang string, title string, body string"
)
_VERSIONS = f"{HISTORY}, last_edited timestamp_ntz, {_CONTENT}"

# Schemas of a site's tables. Streams are read with exactly these columns.
SITE_TABLES = {
    "content_types": CONTENT_TYPES,
    "submissions": f"""{RECORDS}, {_CONTENT}, topic_id bigint, parent_id bigint, tags array<string>,
        client struct<address: string, agent: string>""",
    "revisions": _VERSIONS,
    "stage_copies": _VERSIONS,
    "live_copies": _VERSIONS,
    "review_details": f"{VERSION_KEYS}, subject_id bigint, rating int, aspects array<string>",
    "listing_details": f"{VERSION_KEYS}, price decimal(12, 2), place struct<town: string, district: int>",
    "queue_searches": f"{SEARCHES}, author_id bigint, lang string, term string",
    "commands": f"{COMMANDS}, ts timestamp_ntz, received_at timestamp_ntz, moderator_id bigint",
    "revision_edits": f"{EDITS}, received_at timestamp_ntz",
    "submission_writes": f"{WRITES}, received_at timestamp_ntz",
    "request_log": f"{REQUESTS}, received_at timestamp_ntz",
    "user_votes": f"{VOTES}, ts timestamp_ntz, received_at timestamp_ntz",
}

_COMPATIBLE_TYPES = (IntegralType, (TimestampNTZType, TimestampType))


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def validate_schema(df: DataFrame, schema: str, table_name: str) -> DataFrame:
    """Return ``df`` if it satisfies ``schema``, or raise ``SchemaError`` listing all missing or mistyped columns."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in _parse_ddl(schema):
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(1)
        .select(F.from_json(F.lit("{}"), schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


@cache
def _parse_ddl(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    return actual.simpleString() == expected.simpleString() or any(
        isinstance(actual, family) and isinstance(expected, family)
        for family in _COMPATIBLE_TYPES
    )
