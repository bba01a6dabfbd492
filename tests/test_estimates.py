"""Test sketch-based estimates and sampling against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from anteroom import Site
from anteroom.operators.estimates import (
    distinct_authors,
    stratified_sample,
    top_spam_sources,
)
from anteroom.plans import scores
from anteroom.plans.shared_sql import FLAT_CTE, HISTORY_CTE
from tests.support import content_types, rows_in, run_sql

CONTRIBUTIONS_SQL = f"""WITH {FLAT_CTE}, {HISTORY_CTE},
contributions AS (SELECT *, created AS made FROM flat UNION ALL BY NAME SELECT *, last_edited AS made FROM history)"""


@pytest.fixture(params=["sample site", "odd rows"])
def folder(request, data_dir, hostile_folder):
    return hostile_folder if request.param == "odd rows" else data_dir / "sf0.01"


def test_approx_distinct_authors_are_within_tolerance(spark, folder):
    _, rows = run_sql(
        f"""{CONTRIBUTIONS_SQL} SELECT state, period, count(*), count(DISTINCT author_id)
        FROM (SELECT *, unnest([coalesce(strftime(made, '%Y-%m'), 'unknown'), 'all']) AS period FROM contributions)
        GROUP BY ALL""",
        folder,
    )
    estimates = sorted(scores.approx_distinct_authors(spark, folder).collect())
    for estimate, exact in zip(estimates, sorted(rows), strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate.authors == pytest.approx(exact[3], rel=0.05, abs=2)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    _, rows = run_sql(
        f"""{CONTRIBUTIONS_SQL} SELECT item_type, name, list(value ORDER BY value)
        FROM (UNPIVOT contributions ON spam_score, moderation_score) WHERE isfinite(value) GROUP BY ALL""",
        folder,
    )
    scores_by_group = {row[:2]: row[2] for row in rows}
    estimates = scores.approx_score_quantiles(spark, folder).collect()
    assert Counter(row[:2] for row in estimates) == dict.fromkeys(scores_by_group, 5)
    for item_type, score_name, percentile, n_scores, score in estimates:
        sorted_scores = scores_by_group[item_type, score_name]
        tolerance = n_scores / 200 + 1
        assert n_scores == len(sorted_scores) and score in sorted_scores
        assert (
            bisect_left(sorted_scores, score) + 1 - tolerance
            <= n_scores * percentile / 100
            <= bisect_right(sorted_scores, score) + tolerance
        )


def test_top_spam_sources_include_heavy_hitters_and_exclude_infrequent_sources(
    spark, folder
):
    sql = f"""WITH {FLAT_CTE} SELECT client.address, count(*)
        FROM flat WHERE state = 'spam' AND client.address <> '' GROUP BY ALL"""
    exact_counts = dict(run_sql(sql, folder)[1])
    total = sum(exact_counts.values())
    top_sources = scores.approx_top_spam_sources(spark, folder).collect()
    assert {
        address for address, count in exact_counts.items() if count >= 0.005 * total
    } <= {row.address for row in top_sources}
    for address, estimate, total_spam in top_sources:
        assert total_spam == total and exact_counts[address] >= 0.004 * total
        assert estimate == pytest.approx(exact_counts[address], abs=total / 1000)


def test_sketches_stay_within_error_bounds_when_capacity_is_exceeded(spark):
    types = content_types(spark)
    records = spark.range(400_000).selectExpr(
        "'Note' AS item_type",
        "id AS author_id",
        "10D AS spam_score",
        "0D AS moderation_score",
        "CAST(NULL AS timestamp_ntz) AS created",
        "created AS last_edited",
        """struct(CASE WHEN id % 200 = 0 THEN 'large' WHEN id % 260 = 1 THEN 'small'
                       WHEN id % 4 = 2 THEN 'dominant' ELSE string(id) END AS address) AS client""",
    )
    estimated_counts = {
        row.address: row.spam_records
        for row in top_spam_sources(records, types).collect()
    }
    assert estimated_counts == pytest.approx(
        {"large": 2_000, "dominant": 100_000}, abs=400
    )
    assert top_spam_sources(records.filter("author_id < 0"), types).collect() == []
    assert distinct_authors(records, records, types).first().authors == pytest.approx(
        400_000, rel=0.03
    )


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark, folder):
    _, rows = run_sql(
        f"WITH {FLAT_CTE} SELECT item_type, state, list(id ORDER BY id) FROM flat GROUP BY ALL",
        folder,
    )
    site = Site(spark, folder)
    sample_df = scores.sample_for_spot_checks(spark, folder)
    sampled_rows = sample_df.collect()
    for item_type, state, ids in rows:
        stratum_sample = [
            row
            for row in sampled_rows
            if (row.item_type, row.state) == (item_type, state)
        ]
        assert (
            len(stratum_sample)
            == len({row.id for row in stratum_sample})
            == min(50, len(ids))
        )
        assert {(row.stratum_size, row.weight) for row in stratum_sample} == {
            (len(ids), len(ids) / len(stratum_sample))
        }
        assert (
            len(ids) < 200
            or 0.3
            < sum(ids.index(row.id) for row in stratum_sample)
            / len(stratum_sample)
            / len(ids)
            < 0.7
        )
    repartitioned_df = site.table("submissions").repartition(5)
    assert rows_in(stratified_sample(repartitioned_df, site.types)) == rows_in(
        sample_df
    )
    first_sample, second_sample = (
        rows_in(stratified_sample(repartitioned_df, site.types, 5, seed))
        for seed in (0, 1)
    )
    assert first_sample != second_sample
