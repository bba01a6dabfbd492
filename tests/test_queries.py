"""Compare each query with its reference SQL, where one exists."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from anteroom.plans import get_all_queries, get_query_sql
from anteroom.session import settings
from tests.support import SMALL_ROW_LIMITS_CONF, assert_matches_sql

QUERIES = get_all_queries()
QUERIES_WITH_REFERENCE_SQL = [
    name for name, query in QUERIES.items() if get_query_sql(query)
]


def compare_selected_queries(spark, site_dir: Path, request) -> dict[str, Future]:
    """Run the SQL comparisons for all selected tests that use this fixture, concurrently since each query is small."""

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, str(site_dir)), get_query_sql(QUERIES[name]), site_dir
        )

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in names}


@pytest.fixture(scope="module")
def on_sample_site(spark, data_dir, request):
    return compare_selected_queries(spark, data_dir / "sf0.01", request)


@pytest.fixture(scope="module")
def on_odd_rows(spark, hostile_folder, request):
    with settings(
        spark,
        SMALL_ROW_LIMITS_CONF | {"spark.sql.session.timeZone": "America/New_York"},
    ):
        return compare_selected_queries(spark, hostile_folder, request)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_sql_on_sample_site(on_sample_site, name):
    on_sample_site[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_sql_on_edge_cases_with_skewed_keys_in_non_utc_time_zone(
    on_odd_rows, name
):
    on_odd_rows[name].result()
