"""Evaluate many saved queue searches in one pass over the queues.

A search has a ``search_id``, an ``item_type`` (or ``All``), a ``state`` and a ``page``. Its other columns are
filters. A column named after an entry column is an equality filter. ``<column>_term`` is a literal substring match on
that column, ignoring ASCII case, and a plain ``term`` searches the body. Null and empty filters are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from anteroom.functions.text import exact_json, fold_ascii_case, quoted
from anteroom.operators.queues import QUEUE_ORDER
from anteroom.operators.tables import union_tables
from anteroom.rules import ALL_TYPES, KEY, PAGE_SIZE
from anteroom.scale.lineage import checkpoint_rows, materialize_to_disk
from anteroom.scale.ordered import OrderedGroups, top_n_per_group
from anteroom.scale.skew import (
    get_max_broadcast_rows,
    broadcast_or_salted_join,
    lookup_join,
)
from anteroom.sources import schemas

# The largest rank limit for which Spark applies the top-k optimization, dropping excess rows before the shuffle.
_TOP_K_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

# A null state selects the unapproved queue; any unknown state selects the spam queue.
_REQUESTED_QUEUE_EXPR = """CASE WHEN state IS NULL THEN 'unapproved'
                       WHEN state IN ('approved', 'unapproved') THEN state ELSE 'spam' END"""


def get_search_pages(
    entries: DataFrame,
    searches: DataFrame,
    columns: Sequence[str] = (),
    page_size: int = PAGE_SIZE,
    order: Sequence[str] = QUEUE_ORDER,
    families: DataFrame | None = None,
    costly_entries: bool = False,
) -> DataFrame:
    """Return the entries on each search's requested page, with their ``position`` among all its matches.

    ``columns`` lists the entry columns to return in addition to the queue and sort columns. With ``families``,
    a search on a type also matches records of its subtypes. Searches that differ only by page share one ranking.
    Early pages use a top-k; deep pages are located by counting rows in slices of the ranking. That takes several
    passes, so set ``costly_entries`` to materialize expensive inputs, such as a history's head versions, only once.
    """
    normalized = _normalize_searches(entries, searches, page_size)
    top_k = int(entries.sparkSession.conf.get(_TOP_K_SETTING))
    normalized = normalized.withColumn("_deep", F.col("page") >= top_k // page_size)
    queries = _deduplicate_searches(normalized, "_deep")
    if families is not None:
        member_type = F.coalesce("member", "_pattern.item_type")
        queries = (
            queries.join(families, F.expr("_pattern.item_type = head"), "left")
            .withColumn(
                "_pattern", F.col("_pattern").withField("item_type", member_type)
            )
            .select(queries.columns)
        )
    queries = checkpoint_rows(queries)
    stats_by_depth = {
        stats["_deep"]: stats
        for stats in queries.groupBy("_deep").agg(*_search_requirement_aggs()).collect()
    }
    stats_by_depth = stats_by_depth or {
        False: queries.agg(*_search_requirement_aggs()).first()
    }
    if costly_entries and True in stats_by_depth:
        term_columns = sorted(
            {
                name
                for stats in stats_by_depth.values()
                for names in stats.searched
                for name in names
            }
        )
        required_columns = [
            *KEY,
            *order,
            *columns,
            *queries.schema["_pattern"].dataType.names,
            *term_columns,
        ]
        entries = materialize_to_disk(
            entries.select(*map(quoted, dict.fromkeys(required_columns)))
        )

    def get_pages(is_deep: bool, stats: Row) -> DataFrame:
        requested = normalized.filter(F.col("_deep") == is_deep).select(
            "search_id", "question", "page"
        )
        matches = _match_entries(
            entries, queries.filter(F.col("_deep") == is_deep), stats
        )
        matches = matches.select("question", "queue", *order, *columns)
        if is_deep:
            return OrderedGroups(matches, ["question"], order).pages(
                requested, page_size
            )
        top_matches = top_n_per_group(
            matches, ["question"], order, (stats.last_page + 1) * page_size
        )
        ranked = top_matches.selectExpr("* EXCEPT (_rank)", "bigint(_rank) AS position")
        return ranked.withColumn(
            "page", F.expr(f"(position - 1) DIV {page_size}")
        ).join(requested, ["question", "page"])

    return union_tables(
        get_pages(is_deep, stats) for is_deep, stats in sorted(stats_by_depth.items())
    ).drop("question", "menu_order")


def summarize_pages(
    entries: DataFrame, searches: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the match count and pagination metadata for each search. Output page numbers are 1-based."""
    normalized = _normalize_searches(entries, searches, page_size)
    queries = _deduplicate_searches(normalized)
    counts = (
        _match_entries(
            entries, queries, queries.agg(*_search_requirement_aggs()).first()
        )
        .groupBy("question")
        .count()
    )
    return (
        normalized.join(counts, "question", "left")
        .selectExpr(
            "search_id", "coalesce(count, 0) AS matches", "page + 1 AS current_page"
        )
        .withColumn(
            "total_pages", F.expr(f"(matches + {page_size - 1}) DIV {page_size}")
        )
        .selectExpr(
            "*",
            "current_page > 1 AS has_prev",
            "current_page < total_pages AS has_next",
        )
    )


def refresh_pages(
    before: DataFrame, after: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Recompute every page of the ``before`` queues from the entries ``after`` moderation decisions.

    Both tables need the key, ``queue`` and ``created``; each type is paginated separately. A page that has
    become empty falls back by exactly one page (``shown_page``). ``is_new`` flags entries that are new to the page.
    """
    queue_keys = ["item_type", "queue"]

    def paginate(entries: DataFrame, page_column: str) -> DataFrame:
        numbered = (
            OrderedGroups(
                entries.select(*queue_keys, "created", "id"),
                queue_keys,
                ["created", "id"],
            )
            .numbered()
            .rows
        )
        return numbered.selectExpr(
            *queue_keys, "id", f"(position - 1) DIV {page_size} AS {page_column}"
        )

    snapshots = before.selectExpr(*queue_keys, "true AS old").unionByName(
        after.selectExpr(*queue_keys, "false AS old")
    )
    page_counts = snapshots.groupBy(queue_keys).agg(
        F.expr(f"(count_if(old) + {page_size - 1}) DIV {page_size} AS old_pages"),
        F.expr(f"(count_if(NOT old) + {page_size - 1}) DIV {page_size} AS new_pages"),
    )
    # An entry appears on its own page and, if that is now the last page, also on the emptied page after it.
    display_pages = F.expr(
        "explode(sequence(shown_page, IF(shown_page + 1 = new_pages, new_pages, shown_page)))"
    )
    previous_entries = paginate(before, "page").withColumn("was_there", F.lit(True))
    return (
        broadcast_or_salted_join(
            paginate(after, "shown_page"), page_counts, queue_keys, "inner", ["id"]
        )
        .withColumn("page", display_pages)
        .filter("page < old_pages")
        .join(previous_entries, [*queue_keys, "page", "id"], "left")
        .selectExpr(
            *queue_keys, "page", "id", "shown_page", "was_there IS NULL AS is_new"
        )
    )


def _normalize_searches(
    entries: DataFrame, searches: DataFrame, page_size: int
) -> DataFrame:
    """Return each search's ``page``, equality filters (``_pattern``), substring filters (``_terms``) and filter hash."""
    if page_size < 1:
        raise ValueError("a page must hold at least one entry")
    schemas.validate_schema(searches, schemas.SEARCHES, "searches")
    equality_filters = [
        F.expr(f"{_REQUESTED_QUEUE_EXPR} AS queue"),
        F.expr(f"nullif(item_type, '{ALL_TYPES}') AS item_type"),
    ]
    terms = []
    for field in searches.drop("search_id", "item_type", "state", "page").schema:
        value = F.col(quoted(field.name))
        value = (
            F.nullif(value, F.lit(""))
            if isinstance(field.dataType, StringType)
            else value
        )
        entry_column = (
            "body" if field.name == "term" else field.name.removesuffix("_term")
        )
        if entry_column not in entries.columns:
            raise schemas.SchemaError(
                f"searches: the queue entries have no column {entry_column}"
            )
        if entry_column == field.name:
            equality_filters.append(
                value.cast(entries.schema[entry_column].dataType).alias(entry_column)
            )
        else:
            terms.append(fold_ascii_case(value).alias(entry_column))
    criteria = F.struct(*equality_filters).alias("_pattern"), F.struct(*terms).alias(
        "_terms"
    )
    normalized = searches.select(
        "search_id", F.expr("greatest(page, 0L) AS page"), *criteria
    )
    return normalized.withColumn(
        "question", F.xxhash64(exact_json(F.struct("_pattern", "_terms")))
    )


def _deduplicate_searches(searches: DataFrame, *extra_keys: str) -> DataFrame:
    return searches.groupBy("question", "_pattern", "_terms", *extra_keys).agg(
        F.max("page").alias("_last_page")
    )


def _search_requirement_aggs() -> list[Column]:
    """Return the aggregates needed to plan a set of queries. A shape is a distinct set of equality filter columns."""
    return [
        F.count("*").alias("questions"),
        F.expr("coalesce(max(_last_page), 0) AS last_page"),
        F.collect_set(_non_null_field_names("_pattern")).alias("shapes"),
        F.collect_set(_non_null_field_names("_terms")).alias("searched"),
    ]


def _non_null_field_names(struct_column: str) -> Column:
    """Return the names of the struct's non-null fields."""
    return F.json_object_keys(F.to_json(struct_column, {"ignoreNullFields": "true"}))


def _match_entries(entries: DataFrame, queries: DataFrame, stats: Row) -> DataFrame:
    """Return one row per entry and matching query.

    To avoid comparing each entry with every search on its queue, build one join key per distinct set of equality
    filter columns and equi-join to the queries on it. Substring filters are evaluated only on the joined rows.
    """
    key_fields = queries.schema["_pattern"].dataType.names

    def build_join_key(filter_columns: Sequence[str]) -> str:
        all_non_null = " AND ".join(
            f"{quoted(name)} IS NOT NULL" for name in filter_columns
        )
        values = ", ".join(
            f"IF({name in filter_columns}, {quoted(name)}, NULL) AS {quoted(name)}"
            for name in key_fields
        )
        return f"IF({all_non_null}, struct({values}), NULL)"

    join_keys = ", ".join(map(build_join_key, sorted(stats.shapes) or [key_fields]))
    term_columns = sorted(set().union(*stats.searched))
    texts = F.struct(
        *(fold_ascii_case(quoted(name)).alias(name) for name in term_columns)
    )
    keyed_entries = entries.withColumn("_texts", texts).withColumn(
        "_pattern", F.expr(f"explode(array({join_keys}))")
    )
    queries = queries.select("question", "_pattern", "_terms")
    if stats.questions <= get_max_broadcast_rows(entries.sparkSession):
        matches = keyed_entries.join(F.broadcast(queries), "_pattern")
    else:
        matches = lookup_join(keyed_entries, queries, ["_pattern"], "inner", KEY)
    for name in term_columns:
        term = F.col("_terms")[name]
        matches = matches.filter(term.isNull() | F.col("_texts")[name].contains(term))
    return matches
