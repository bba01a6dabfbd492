"""Build and query the three review queues for both flat and versioned records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.functions.scores import is_visible_in_view
from anteroom.functions.text import sql_list
from anteroom.functions.times import timestamp_ntz_literal
from anteroom.operators.stages import union_stage_and_live
from anteroom.operators.tables import union_tables
from anteroom.rules import KEY, PAGE_SIZE, STATES, VIEWS
from anteroom.scale.graphs import find_ancestors
from anteroom.scale.lineage import checkpoint_rows
from anteroom.scale.ordered import OrderedGroups

# Sort by type in menu order, then oldest first within each type.
QUEUE_ORDER = ("menu_order", "item_type", "created", "id")

# Moderator UI: queue titles, the commands available in each queue, and command labels.
QUEUE_TITLES = {
    "approved": "Approved",
    "unapproved": "Waiting Moderation",
    "spam": "Spam",
}
OFFERED_COMMANDS = {
    "approved": ("unapprove", "isspam", "delete"),
    "unapproved": ("approve", "isspam", "delete"),
    "spam": ("approve", "isham", "delete"),
}
COMMAND_LABELS = {
    "approve": "Approve",
    "unapprove": "Unapprove",
    "isspam": "Is Spam",
    "isham": "Not Spam",
    "delete": "Delete",
}


def flat_entries(records: DataFrame, types: ContentTypes) -> DataFrame:
    """Return the records of flat types, with each record's state as its ``queue``."""
    return types.attach(
        types.classify(types.of_kind(records, "flat"), "queue"), "menu_order"
    )


def versioned_entries(history: DataFrame, types: ContentTypes) -> DataFrame:
    """Return Live versions and any latest versions that are not approved, with their state as the ``queue``."""
    heads = union_stage_and_live(types.of_kind(history, "versioned"), types)
    queued = heads.filter("store = 'live' OR state <> 'approved'").withColumnRenamed(
        "state", "queue"
    )
    return types.attach(queued.drop("store"), "menu_order")


def queue_entries(
    records: DataFrame, history: DataFrame, types: ContentTypes
) -> DataFrame:
    """Return the entries of all queues for all types. ``version`` is null for flat records."""
    return flat_entries(records, types).unionByName(
        versioned_entries(history, types), allowMissingColumns=True
    )


def search_queues(
    records: DataFrame, history: DataFrame, types: ContentTypes, condition: Column | str
) -> DataFrame:
    """Filter queue entries by an arbitrary condition. Only the queued version can match, never an older one."""
    flat = flat_entries(records, types)
    versions = types.attach(types.classify(history, "queue"), "menu_order")
    predicate = F.expr(condition) if isinstance(condition, str) else condition
    # Evaluate the predicate on every version as if it were queued, so only its boolean result needs to be shuffled.
    flagged = (
        union_tables([versions, flat.limit(0)])
        .withColumn("_passes", predicate)
        .drop("queue")
    )
    queued = versioned_entries(flagged, types).filter("_passes").drop("_passes")
    return (
        union_tables([flat, versions.limit(0)])
        .filter(predicate)
        .unionByName(queued, allowMissingColumns=True)
    )


def with_positions(entries: DataFrame) -> DataFrame:
    """Add each entry's 1-based ``position`` in its queue, without sorting a whole queue in a single task."""
    return (
        OrderedGroups(checkpoint_rows(entries), ["queue"], QUEUE_ORDER)
        .numbered("position")
        .rows
    )


def with_actions(entries: DataFrame) -> DataFrame:
    """Explode each entry into one row per available command, with the request path that executes it."""

    def build_when_clause(queue: str) -> str:
        actions = (
            f"struct({action_order}, '{QUEUE_TITLES[queue]}', '{command}', '{COMMAND_LABELS[command]}')"
            for action_order, command in enumerate(OFFERED_COMMANDS[queue], start=1)
        )
        return f"WHEN '{queue}' THEN array({', '.join(actions)})"

    actions_expr = f"inline(CASE queue {' '.join(map(build_when_clause, STATES))} END) AS (action_order, queue_title, command, label)"
    return entries.selectExpr("*", actions_expr).withColumn(
        "path", F.expr("concat_ws('/', item_type, id, queue, command)")
    )


def look_up(
    lookups: DataFrame, records: DataFrame, history: DataFrame, types: ContentTypes
) -> DataFrame:
    """For each distinct key and ``expected_state``, return the record's row in that view, if any."""
    lookup_keys = (
        lookups.filter(f"expected_state IN ({sql_list(VIEWS)})")
        .select(*KEY, "expected_state")
        .distinct()
    )
    flat = types.classify(types.unversioned(records))
    heads = union_stage_and_live(types.of_kind(history, "versioned"), types)
    return (
        flat.unionByName(heads, allowMissingColumns=True)
        .join(lookup_keys, KEY)
        .filter(is_visible_in_view("expected_state", "state"))
        .filter(
            "store IS NULL OR store = IF(expected_state = 'approved', 'live', 'stage')"
        )
        .drop("store")
    )


def backlog(
    entries: DataFrame,
    types: ContentTypes,
    overdue_cutoff: datetime,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Summarize size, authors and age per type and queue, including empty queues. Total rows have a null type."""
    totals = entries.sparkSession.range(1).selectExpr("string(NULL) AS item_type")
    managed_types = types.table.filter("kind IN ('flat', 'versioned')").select(
        "item_type"
    )
    all_queues = managed_types.unionByName(totals).withColumn(
        "queue", F.expr(f"explode(array({sql_list(STATES)}))")
    )
    rollup_entries = entries.selectExpr(
        "explode(array(item_type, NULL)) AS item_type",
        "queue",
        "id",
        "author_id",
        "created",
    )
    return (
        rollup_entries.unionByName(all_queues, allowMissingColumns=True)
        .groupBy("item_type", "queue")
        .agg(
            F.expr("count(id) AS entries"),
            F.expr(f"(count(id) + {page_size - 1}) DIV {page_size} AS pages"),
            F.expr("count(DISTINCT author_id) AS authors"),
            F.expr("min(created) AS oldest_created"),
            F.count_if(F.col("created") < timestamp_ntz_literal(overdue_cutoff)).alias(
                "overdue"
            ),
        )
    )


def type_families(types: ContentTypes) -> DataFrame:
    """Pair each listed type (``head``) with itself and each of its direct or transitive subtypes (``member``)."""
    pairs = find_ancestors(
        types.table.selectExpr("item_type AS node", "parent_type AS parent")
    )
    return pairs.selectExpr("ancestor AS head", "node AS member")


def family_sizes(entries: DataFrame, types: ContentTypes) -> DataFrame:
    """Count the entries in each queue per listed type, including those of all its subtypes."""
    counts = (F.expr(f"count_if(queue = '{state}') AS {state}") for state in STATES)
    totals = (F.expr(f"coalesce(sum({state}), 0) AS {state}") for state in STATES)
    return (
        type_families(types)
        .join(
            entries.groupBy(F.col("item_type").alias("member")).agg(*counts),
            "member",
            "left",
        )
        .groupBy(F.col("head").alias("item_type"))
        .agg(F.expr("count(*) AS family_types"), *totals)
    )
