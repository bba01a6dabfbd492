"""Hierarchy traversal and connected components in a logarithmic number of iterations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anteroom.scale.lineage import materialize_to_disk, parked_and_counted
from anteroom.scale.skew import get_max_group_rows, lookup_join


def find_roots(nodes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each ``node`` with its ``root`` (the ancestor with a null ``parent``) and the number of ``steps`` to it.

    Nodes are unique, and parents are resolved, within ``group_cols``. Nodes that lead to a missing parent or
    a cycle are dropped. Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    initial_pointers = nodes.selectExpr(
        *group_cols,
        "node",
        "coalesce(parent, node) AS target",
        "bigint(parent IS NOT NULL) AS steps",
        "parent IS NULL AS done",
    )
    pointers, (newly_resolved_count, pending_count) = parked_and_counted(
        initial_pointers, "done", "NOT done"
    )
    resolved = pointers.filter("done")
    # Depths are contiguous, so if an iteration resolves no nodes, no later iteration will.
    while newly_resolved_count and pending_count:
        pending = pointers.filter("NOT done")
        next_hops = resolved.unionByName(pending).selectExpr(
            *group_cols, "node AS target", "struct(target, steps, done) AS hop"
        )
        next_pointers = _size_aware_join(
            pending,
            pending_count,
            next_hops,
            [*group_cols, "target"],
            "inner",
            ["node"],
        ).selectExpr(
            *group_cols, "node", "hop.target", "steps + hop.steps AS steps", "hop.done"
        )
        pointers, (newly_resolved_count, pending_count) = parked_and_counted(
            next_pointers, "done", "NOT done"
        )
        resolved = resolved.unionByName(pointers.filter("done"))
    return resolved.selectExpr(*group_cols, "node", "target AS root", "steps")


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Return the distinct (``node``, ``ancestor``) pairs reachable via ``parent``, including each node with itself.

    Traversal stops at a missing parent and tolerates cycles. Intended for shallow hierarchies, since
    the result has one row per node and level.
    """
    valid_edges = nodes.join(nodes.selectExpr("node AS parent"), "parent", "left_semi")
    ancestors = nodes.selectExpr("node", "node AS ancestor", "0L AS steps").unionByName(
        valid_edges.selectExpr("node", "parent AS ancestor", "1L AS steps")
    )
    depth, frontier_count = 1, True
    while frontier_count:
        frontier = ancestors.filter(f"steps = {depth}").selectExpr(
            "node AS ancestor", "ancestor AS beyond"
        )
        new_paths = ancestors.join(frontier, "ancestor").selectExpr(
            "node", "beyond AS ancestor", f"steps + {depth} AS steps"
        )
        shortest_paths = (
            ancestors.unionByName(new_paths)
            .groupBy("node", "ancestor")
            .agg(F.expr("min(steps) AS steps"))
        )
        depth *= 2
        ancestors, (frontier_count,) = parked_and_counted(
            shortest_paths, f"steps = {depth}"
        )
    return ancestors.drop("steps")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node of its ``component``.

    ``edges`` holds undirected (``a``, ``b``) pairs. Each iteration attaches every node to its smallest neighbour
    and contracts each resulting tree to its root. Two iterations at least halve the number of nodes with an edge.
    """
    edges, edge_count = _deduplicate_edges(edges)
    max_nodes = 2 * edge_count
    components = None
    while edge_count:
        min_neighbours = (
            edges.selectExpr("explode(array(a, b)) AS node", "a")
            .groupBy("node")
            .agg(F.expr("nullif(min(a), node) AS parent"))
        )
        roots = find_roots(min_neighbours).drop("steps")
        if components is None:
            components = roots.withColumnRenamed("root", "component")
        else:
            components = materialize_to_disk(
                _replace_with_roots(components, max_nodes, "component", roots, "node")
            )
        edges = _replace_with_roots(edges, edge_count, "a", roots, "b").distinct()
        edges, edge_count = _deduplicate_edges(
            _replace_with_roots(edges, edge_count, "b", roots, "a")
        )
    return (
        edges.selectExpr("a AS node", "b AS component")
        if components is None
        else components
    )


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops, normalize edges to ``a < b``, and return the distinct edges and their count."""
    normalized = edges.filter("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    materialized, (count,) = parked_and_counted(normalized.distinct(), "true")
    # Coalesce small edge sets to avoid a task and a file per shuffle partition in every downstream step.
    return (
        materialized.coalesce(1)
        if count <= get_max_group_rows(edges.sparkSession)
        else materialized
    ), count


def _replace_with_roots(
    df: DataFrame, max_rows: int, node_col: str, roots: DataFrame, salt_col: str
) -> DataFrame:
    """Replace the nodes in ``node_col`` with their roots."""
    joined = _size_aware_join(
        df,
        max_rows,
        roots.withColumnRenamed("node", node_col),
        [node_col],
        "left",
        [salt_col],
    )
    return joined.withColumn(node_col, F.coalesce("root", node_col)).drop("root")


def _size_aware_join(
    df: DataFrame,
    max_rows: int,
    lookup: DataFrame,
    join_keys: list[str],
    how: str,
    salt_cols: list[str],
) -> DataFrame:
    """Join to a lookup table, skipping skew detection when ``max_rows`` (an upper bound for ``df``) is small."""
    if max_rows <= get_max_group_rows(df.sparkSession):
        return df.join(lookup, join_keys, how)
    return lookup_join(df, lookup, join_keys, how, salt_cols)
