from collections import defaultdict
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from anteroom.scale.graphs import find_ancestors, connected_components, find_roots
from anteroom.scale.ordered import OrderedGroups, max_agg, min_agg, sum_agg
from anteroom.scale.sieve import BloomFilter
from anteroom.scale.skew import (
    BROADCAST_ROWS_SETTING,
    GROUP_ROWS_SETTING,
    HeavyKeys,
    broadcast_or_salted_join,
    lookup_join,
)
from anteroom.session import settings
from tests.support import to_multiset, rows_in, table

# Make a small job's output partitions reflect how its rows would be distributed on a cluster.
SKEW_CHECK_CONF = {
    GROUP_ROWS_SETTING: "500",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_largest_partition_fraction(df) -> float:
    partition_sizes = (
        df.withColumn("task", F.spark_partition_id()).toPandas().task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.fixture(scope="module")
def groups() -> dict:
    """Return sorted (key, time, serial, value) rows grouped by key. Keys, times and values can be null."""
    rng, by_key = Random(0), defaultdict(list)
    for serial in range(400):
        key = rng.choice(["hot", "hot", None, f'key"{rng.randrange(30)}'])
        time = rng.choice([None, datetime(2024, 1, 1, 0, 0, 0, rng.randrange(5))])
        by_key[key].append((key, time, serial, rng.choice([None, rng.randrange(100)])))
    return {
        key: sorted(rows, key=lambda row: (row[1] or datetime.min, row[2]))
        for key, rows in by_key.items()
    }


@pytest.fixture
def ordered(spark, groups, either_path):
    df = table(
        spark,
        "key string, time timestamp_ntz, serial int, value int",
        sum(groups.values(), []),
    )
    return OrderedGroups(df, ["key"], ["time", "serial"])


def test_running_aggregates_match_python_reference(ordered, groups):
    def get_non_null_values(rows):
        return [row[3] for row in rows if row[3] is not None]

    result = (
        ordered.numbered("position")
        .before(earlier=sum_agg("value"))
        .after(lowest=min_agg("value"))
        .running(last_gap=max_agg("nvl2(value, NULL, position)"))
    )
    assert rows_in(result.rows) == to_multiset(
        (
            *row,
            index + 1,
            sum(get_non_null_values(rows[:index])),
            min(get_non_null_values(rows[index + 1 :]), default=None),
            max((i + 1 for i in range(index + 1) if rows[i][3] is None), default=None),
        )
        for rows in groups.values()
        for index, row in enumerate(rows)
    )


def test_pages_match_slices_of_a_sorted_list(spark, ordered, groups):
    requests = [
        ("hot", page) for page in (0, 1, 1, 17, len(groups["hot"]) // 7, 900)
    ] + [('key"3', 0), ("absent", 0)]
    pages = ordered.pages(table(spark, "key string, page bigint", requests), 7)
    assert rows_in(pages, "page", "position", "serial") == to_multiset(
        (page, index + 1, row[2])
        for key, page in requests
        for index, row in enumerate(groups.get(key, []))
        if index // 7 == page
    )


def test_skewed_group_is_sorted_across_partitions(spark):
    df = spark.range(30_000).selectExpr("IF(id % 10 = 0, id, -1) AS key", "id")
    with settings(spark, SKEW_CHECK_CONF):
        assert (
            get_largest_partition_fraction(
                OrderedGroups(df, ["key"], ["id"]).numbered().rows
            )
            < 0.25
        )


def test_skewed_join_key_is_spread_across_partitions(spark):
    df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 7 END AS key", "id"
    )
    with settings(spark, SKEW_CHECK_CONF):
        lookup = spark.range(30_000).selectExpr("id AS key", "-id AS value")
        assert (
            get_largest_partition_fraction(
                lookup_join(df, lookup, ["key"], "left", ["id"])
            )
            < 0.2
        )


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_rows", ["1000", "1"])
def test_salted_join_matches_unsalted_join(spark, tiny_limits, how, broadcast_rows):
    df = spark.range(300).selectExpr(
        "CASE WHEN id % 4 = 0 THEN id WHEN id % 4 < 3 THEN id % 4 END AS key", "id"
    )
    lookup = table(
        spark,
        "key bigint, value string",
        [(1, "a"), (1, "b"), (8, "c"), (None, "d"), (999, "e")],
    )
    expected = rows_in(df.join(lookup, "key", how))
    with settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        assert rows_in(lookup_join(df, lookup, ["key"], how, ["id"])) == expected
        assert (
            rows_in(broadcast_or_salted_join(df, lookup, ["key"], how, ["id"]))
            == expected
        )


@pytest.mark.parametrize("broadcast_rows", ["1000", "1"])
def test_only_keys_above_the_row_limit_are_treated_as_skewed(
    spark, tiny_limits, broadcast_rows
):
    df = spark.range(130).selectExpr("least(greatest(id, 80), 100) AS key", "id")
    with settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        regular_df, skewed_df = HeavyKeys(df, ["key"]).split(df, ["id"])
    assert (regular_df.count(), skewed_df.count()) == (19, 111)
    assert not HeavyKeys(regular_df, ["key"])


def test_find_roots_resolves_long_chains_and_excludes_cycles_and_orphans(spark):
    chain = [(0, None), *((node, node - 1) for node in range(1, 70))]
    rootless = [
        (100, 101),
        (101, 102),
        (102, 100),
        (103, 102),
        (104, 104),
        (105, 999),
        (106, 105),
    ]
    roots = find_roots(table(spark, "node bigint, parent bigint", chain + rootless))
    assert rows_in(roots) == to_multiset((node, 0, node) for node in range(70))


def test_find_ancestors_deduplicates_in_cycles_and_stops_at_unknown_parents(spark):
    nodes = [*((node, (node + 1) % 5) for node in range(5)), (5, 0), (6, 99), (7, 7)]
    assert rows_in(
        find_ancestors(table(spark, "node int, parent int", nodes))
    ) == to_multiset(
        [
            *((node, ancestor) for node in range(6) for ancestor in range(5)),
            (5, 5),
            (6, 6),
            (7, 7),
        ]
    )


def test_connected_components_of_random_path_and_star_graphs(spark, tiny_limits):
    path = Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 140)),
        (300, 300),
    ]
    assert rows_in(
        connected_components(table(spark, "a bigint, b bigint", edges)),
        "node",
        "component",
    ) == to_multiset(
        [
            *((node, 0) for node in path),
            *((node, 100) for node in [*range(100, 140), 199]),
        ]
    )


def test_lower_row_limit_spreads_small_ranking_across_partitions(spark):
    df = spark.range(400).selectExpr("0 AS everyone", "id")
    with settings(spark, SKEW_CHECK_CONF):
        ranked = OrderedGroups(df, ["everyone"], ["id"], limit=20).numbered().rows
        assert rows_in(ranked, "id", "position") == to_multiset(
            (n, n + 1) for n in range(400)
        )
        assert get_largest_partition_fraction(ranked) < 0.35


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("nullif(id, 0) AS id")
    candidate_df, unmatched_df = BloomFilter(
        df.where("id IS NULL OR id % 4 = 0"), ["id"]
    ).split(df)
    assert unmatched_df.where("id IS NULL OR id % 4 = 0").isEmpty()
    assert (
        candidate_df.count() + unmatched_df.count() == 200_000
        and candidate_df.count() < 50_100
    )
