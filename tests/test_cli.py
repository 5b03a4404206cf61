import re

import pytest

from rooftop_analytics import cli
from rooftop_analytics.queries import estimates
from rooftop_analytics.queries.catalog import QUERIES


@pytest.fixture
def data(data_root):
    return data_root / "sf0.001"


def test_list_command_prints_all_queries(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_query_command_accepts_parameters(spark, data, tmp_path):
    assert (
        cli.main(
            f"query top_zips --data {data} --set k=2 --output {tmp_path}/out".split(),
            spark,
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out").agg({"market_rank": "max"}).first()[0]
        == 2
    )
