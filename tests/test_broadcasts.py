"""Tables that grow with the input are not broadcast just because their files are small."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from shopgrade.definitions import load_definition
from shopgrade.jobs import JOBS
from shopgrade.operators import stretches
from shopgrade.sources.workspace import materialize
from tests.builders import write_tables
from tests.comparison import assert_matches_sql
from tests.examples import SHOP_TABLES


@pytest.fixture
def joins(spark, tmp_path, monkeypatch, capsys):
    """Provide a function that runs a job, validates its output and returns its join strategies.

    Only joins whose physical plan line matches the given pattern are included.
    """
    get_writer = DataFrame.write.fget
    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: df.explain() or get_writer(df))
    )

    def get_join_strategies(job_name, pattern):
        input_dir = write_tables(tmp_path, **SHOP_TABLES)
        result_df = JOBS[job_name](spark, input_dir)
        result_df.explain()
        assert_matches_sql(result_df.toArrow(), load_definition(job_name), input_dir)
        plans = re.sub(r"#\d+L?", "", capsys.readouterr().out)
        return set(re.findall(rf"(\w+Join) .*{pattern}", plans))

    return get_join_strategies


def test_client_ids_are_deduplicated_before_broadcast(spark, capsys):
    requests_df = materialize(
        spark.range(1_000).selectExpr("string(id % 2) AS client_id")
    )
    sums_df = spark.range(3).selectExpr("string(id) AS client_id")
    filtered_df = stretches.filter_to_run_clients(sums_df, requests_df)
    filtered_df.explain()
    assert re.search(
        r"BroadcastExchange.*\n.*Aggregate\(keys=\[client_id", capsys.readouterr().out
    )
    assert sorted(row.client_id for row in filtered_df.collect()) == ["0", "1"]
