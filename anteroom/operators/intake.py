"""Validate raw JSON writes of flat records and merge them into a table.

Conflicts are resolved per field by last-write-wins on ``write_id``. Records store the ID of the winning write
for each field, so merging is idempotent and independent of arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.operators.tables import align_columns, union_tables
from anteroom.rules import EDITABLE_COLUMNS, KEY, SCORES
from anteroom.scale.lineage import materialize_to_disk
from anteroom.session import settings

# For each JSON field: its column type and a pattern of the allowed JSON types, using Spark's type names.
_TEXT = "ABSENT|VOID|STRING"
_NUMBER = "ABSENT|VOID|BIGINT|DOUBLE|DECIMAL"
_MEMBERS = {
    "item_type": ("string", "STRING"),
    "id": ("bigint", "BIGINT"),
    "title": ("string", _TEXT),
    "body": ("string", _TEXT),
    "spam_score": ("double", _NUMBER),
    "moderation_score": ("double", _NUMBER),
}

WRITE_LINEAGE_COLUMNS = [
    "inserted_by",
    *(f"{field}_written_by" for field in EDITABLE_COLUMNS),
]


def parse_writes(writes: DataFrame) -> DataFrame:
    """Parse each write into typed columns and the list of fields it ``sets``, or the ``reason`` it is invalid.

    Types are checked strictly: ``"7"`` is not a valid id and ``7`` is not a valid title. Unknown fields are ignored,
    and duplicate JSON keys take the last value. Only invalid writes keep their ``line``. Materialized eagerly.
    """
    with settings(
        writes.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return materialize_to_disk(_parse_and_validate(writes))


def _parse_and_validate(writes: DataFrame) -> DataFrame:
    # The parser stops after the first value. To detect trailing content, wrap the line in an array and
    # append a sentinel that the line cannot forge.
    sentinel = "xxhash64(line)"
    wrapped = writes.withColumn(
        "_json", F.expr(f"try_parse_json(concat('[', line, ',', {sentinel}, ']'))")
    )
    typed = wrapped.selectExpr(
        "write_id",
        "ts",
        "line",
        f"try_variant_get(_json, '$[1]', 'bigint') <=> {sentinel} AS _is_json",
        "schema_of_variant(variant_get(_json, '$[0]')) LIKE 'OBJECT%' AS _is_object",
        *(
            f"try_variant_get(_json, '$[0].{name}', '{dtype}') AS {name}"
            for name, (dtype, _) in _MEMBERS.items()
        ),
        *(
            f"coalesce(schema_of_variant(variant_get(_json, '$[0].{name}')), 'ABSENT') AS _{name}"
            for name in _MEMBERS
        ),
    )
    error_checks = {"not_json": "NOT _is_json", "not_an_object": "NOT _is_object"}
    error_checks |= {
        f"bad_{name}": f"_{name} NOT RLIKE '^({allowed})'"
        for name, (_, allowed) in _MEMBERS.items()
    }
    reason_cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in error_checks.items()
    )
    present_fields = ", ".join(
        f"IF(_{field} <> 'ABSENT', '{field}', NULL)" for field in EDITABLE_COLUMNS
    )
    return typed.withColumn("reason", F.expr(f"CASE {reason_cases} END")).selectExpr(
        "write_id",
        "ts",
        "reason",
        "nvl2(reason, line, NULL) AS line",
        *_MEMBERS,
        f"array_compact(array({present_fields})) AS sets",
    )


def invalid_writes(parsed_writes: DataFrame) -> DataFrame:
    """Return the deduplicated invalid writes to quarantine."""
    return (
        parsed_writes.filter("reason IS NOT NULL")
        .select("write_id", "ts", "reason", "line")
        .distinct()
    )


def with_write_lineage(records: DataFrame) -> DataFrame:
    """Add the write lineage columns required by ``merge_writes``, initialized to null."""
    return records.withColumns(
        dict.fromkeys(WRITE_LINEAGE_COLUMNS, F.expr("bigint(NULL)"))
    )


def merge_writes(records: DataFrame, parsed_writes: DataFrame) -> DataFrame:
    """Upsert the valid writes into records that have write lineage columns.

    New records take ``created`` from their first write, and both scores default to 0.
    """
    last_writes = (
        F.expr(
            f"max(IF(array_contains(sets, '{field}'), struct(write_id, {field} AS value), NULL)) AS _{field}"
        )
        for field in EDITABLE_COLUMNS
    )
    first_write = F.expr("min(struct(write_id, ts)) AS _first")
    patches = (
        parsed_writes.filter("reason IS NULL")
        .groupBy(KEY)
        .agg(first_write, *last_writes)
    )
    is_insert = "_stored IS NULL OR _first.write_id < inserted_by"
    updates = {
        "created": f"IF({is_insert}, _first.ts, created)",
        "inserted_by": f"IF({is_insert}, _first.write_id, inserted_by)",
    }
    for field in EDITABLE_COLUMNS:
        lineage_col = f"{field}_written_by"
        fallback = f"nvl2(_stored, {field}, 0D)" if field in SCORES else field
        updates[field] = (
            f"IF(_{field}.write_id = greatest(_{field}.write_id, {lineage_col}), _{field}.value, {fallback})"
        )
        updates[lineage_col] = f"greatest(_{field}.write_id, {lineage_col})"
    # Unlike a full outer join, a left join plus an anti join avoids shuffling stored rows when there are few writes.
    existing = records.withColumn("_stored", F.lit(True)).join(patches, KEY, "left")
    merged = union_tables([existing, patches.join(records, KEY, "left_anti")])
    return align_columns(
        merged.withColumns({name: F.expr(expr) for name, expr in updates.items()}),
        records,
    )
