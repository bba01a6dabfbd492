"""Query discussion topics, and reply trees within a single type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.content_types import ContentTypes
from anteroom.operators.states import get_flat_view
from anteroom.rules import KEY, PAGE_SIZE
from anteroom.scale.graphs import find_roots
from anteroom.scale.ordered import top_n_per_group
from anteroom.scale.skew import lookup_join


def get_topic_teasers(
    records: DataFrame, types: ContentTypes, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return each topic's latest approved records, with their ``position`` and the topic's ``approved_total``."""
    approved = get_flat_view(records, types).filter("topic_id IS NOT NULL")
    totals = approved.groupBy("topic_id").agg(F.expr("count(*) AS approved_total"))
    latest = top_n_per_group(
        approved, ["topic_id"], [F.desc_nulls_last("created"), *KEY], limit
    )
    return latest.withColumnRenamed("_rank", "position").join(totals, "topic_id")


def get_visible_replies(records: DataFrame, types: ContentTypes) -> DataFrame:
    """Return the records reachable from a root through approved records only, with their root, depth and tree size."""
    nodes = get_flat_view(records, types).selectExpr(
        "item_type", "id AS node", "parent_id AS parent"
    )
    visible = find_roots(nodes, ["item_type"]).selectExpr(
        "item_type", "node AS id", "root AS root_id", "steps AS depth"
    )
    tree_keys = ["item_type", "root_id"]
    tree_sizes = visible.groupBy(tree_keys).agg(F.expr("count(*) AS tree_size"))
    return lookup_join(visible, tree_sizes, tree_keys, "inner", ["id"]).select(
        *KEY, "root_id", "depth", "tree_size"
    )


def expand_to_descendants(records: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the target records and all their descendants, with the nearest target and the ``distance`` to it."""
    flagged = records.join(
        targets.select(KEY).distinct().withColumn("_target", F.lit(True)), KEY, "left"
    )
    # Make the targets the only roots, so records that do not descend from a target are dropped.
    nodes = flagged.filter("_target OR parent_id IS NOT NULL").selectExpr(
        "item_type", "id AS node", "IF(_target, NULL, parent_id) AS parent"
    )
    return find_roots(nodes, ["item_type"]).selectExpr(
        "item_type", "node AS id", "root AS cause_id", "steps AS distance"
    )
