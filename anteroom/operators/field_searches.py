"""Paginated review queue searches that filter on any field of a content type."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from anteroom.functions.text import contains_text, quoted
from anteroom.rules import PAGE_SIZE, STATES
from anteroom.scale.lineage import materialize_to_disk
from anteroom.scale.ordered import OrderedGroups
from anteroom.sources.schemas import SchemaError

_OPERATORS = {
    "=": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "contains": contains_text,
}


class FieldSearch(NamedTuple):
    """A search for entries of one type and queue that match all criteria, optionally limited to one 0-based ``page``.

    Each criterion is a field path (such as ``rating`` or ``place.town``), a comparison or ``contains``, and a value.
    ``contains`` matches a literal substring and ignores ASCII case. Nulls never match.
    """

    search_id: int
    item_type: str
    queue: str
    criteria: Sequence[tuple[str, str, Any]] = ()
    page: int | None = None


def serve_field_searches(
    entries: DataFrame,
    searches: Sequence[FieldSearch],
    columns: Sequence[str] = (),
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each search's matches, oldest first, with ``position``, ``page`` and ``total_pages``.

    All searches share a single scan of the entries. ``columns`` lists the entry columns to return besides the key.
    """
    if page_size < 1:
        raise ValueError("a page must hold at least one entry")
    if len({search.search_id for search in searches}) < len(searches):
        raise ValueError("each search needs an id of its own")
    matched_search_ids = F.array(
        *(
            F.when(_build_predicate(search, entries.schema), search.search_id)
            for search in searches
        )
    )
    matches_df = materialize_to_disk(
        entries.filter(
            F.col("item_type").isin([search.item_type for search in searches])
        ).select(
            F.explode(F.array_compact(matched_search_ids.cast("array<bigint>"))).alias(
                "search_id"
            ),
            *map(quoted, dict.fromkeys(["item_type", "id", "created", *columns])),
        )
    )
    # Safe to broadcast: one row per search, so it is no larger than the search list already in the query plan.
    page_counts_df = F.broadcast(
        matches_df.groupBy("search_id").agg(
            F.ceil(F.count("*") / page_size).alias("total_pages")
        )
    )
    page_exclusions = (
        (F.col("search_id") == search.search_id) & (F.col("page") != search.page)
        for search in searches
        if search.page is not None
    )
    return (
        OrderedGroups(matches_df, ["search_id"], ["created", "id"])
        .numbered()
        .rows.withColumn("page", F.expr(f"(position - 1) DIV {page_size}"))
        .filter(~reduce(operator.or_, page_exclusions, F.lit(False)))
        .join(page_counts_df, "search_id")
    )


def _build_predicate(search: FieldSearch, schema: StructType) -> Column:
    if search.queue not in STATES:
        raise ValueError(
            f"unknown queue {search.queue!r}; choose one of {', '.join(STATES)}"
        )
    predicate = (F.col("item_type") == search.item_type) & (
        F.col("queue") == search.queue
    )
    for path, op, value in search.criteria:
        if op not in _OPERATORS:
            raise ValueError(
                f"unknown test {op!r}; choose one of {', '.join(_OPERATORS)}"
            )
        predicate &= _OPERATORS[op](_resolve_field(path, schema), value)
    return predicate


def _resolve_field(path: str, schema: StructType) -> Column:
    field_names = [path] if path in schema.names else path.split(".")
    data_type = schema
    for name in field_names:
        if not isinstance(data_type, StructType) or name not in data_type.names:
            raise SchemaError(f"queue entries have no field {path}")
        data_type = data_type[name].dataType
    return F.col(".".join(map(quoted, field_names)))
