"""Tests that compare queries with their reference SQL and run every query on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rooftop_analytics.queries import plain_sql
from rooftop_analytics.queries.catalog import QUERIES
from tests.builders import write_tables
from tests.comparison import assert_same_rows, run_sql

QUERIES_WITH_SQL = sorted(set(QUERIES).intersection(plain_sql.names()))
QUERIES_WITH_SKEWED_JOINS = [
    "contiguous_roofs",
    "market_concentration",
    "market_rollup",
    "matrix_merge",
    "nearest_site_potential",
    "plane_potential",
    "rooftop_upsert",
    "site_outliers",
    "zip_bounds_ghi",
]


@pytest.fixture(scope="class")
def result_of(request, spark, data_dir):
    """Run the queries for a class's selected tests concurrently, since a single query leaves most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    futures = {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in names
    }
    yield lambda name: futures.pop(name).result()
    pool.shutdown(cancel_futures=True)


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(tmp_path_factory):
        return write_tables(tmp_path_factory.mktemp("empty"))

    @pytest.mark.parametrize("name", sorted(QUERIES))
    def test_result_is_empty(self, result_of, name):
        assert result_of(name).num_rows == 0


@pytest.mark.parametrize("name", QUERIES_WITH_SKEWED_JOINS)
def test_matches_sql_with_broadcasts_disabled(
    spark, awkward_dir, without_broadcasts, name
):
    assert_same_rows(
        QUERIES[name](spark, awkward_dir),
        run_sql(plain_sql.build_statement(name), awkward_dir),
    )
