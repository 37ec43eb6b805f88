"""Tests that scale-oriented operators match directly computed results."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from shopgrade.operators import skew
from shopgrade.operators.components import connected_components
from shopgrade.operators.weights import fit_marketing_metrics, rebalance_segment_weights
from shopgrade.operators.workbooks import Weight, Workbook
from shopgrade.plans.history.explanations import get_top_shortfall_metrics
from shopgrade.plans.history.standings import find_decline_streaks, rank_clients
from tests.builders import parse_date


def frame(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def make_weights(**weights):
    return tuple(Weight(name, weight, 1) for name, weight in weights.items())


@pytest.mark.parametrize(
    ("configured", "expected"),
    [
        ({"a": 3.0, "b": 1.0}, {"a": 3, "b": 1}),
        ({"a": 3.0, "b": 1.0, "unseen": 5.0}, {"a": 0.75, "b": 0.25}),
        ({"a": 3.0, "b": 1.0, "all": 5.0}, {"a": 0.75, "b": 0.25}),
        ({"a": 1.0, "b": -1.0, "unseen": 5.0}, {"a": 0, "b": 0}),
    ],
)
def test_segment_weights_are_normalized_only_when_a_segment_is_dropped(
    spark, configured, expected
):
    segments_df = frame(
        spark, client_id=["shop"] * 4, partition=["all", "a", "b", "other"]
    )
    rebalanced_df = rebalance_segment_weights(
        segments_df, Workbook(segments=make_weights(**configured)), ["client_id"]
    )
    assert (
        dict(rebalanced_df.select("partition", "segment_weight").dropna().collect())
        == expected
    )


def test_rebalancing_preserves_total_marketing_weight(spark):
    history_df = frame(spark, lifetime_new_customers_subscribers=[0, -2, None])
    rebalanced_df = fit_marketing_metrics(
        history_df, Workbook(metrics=make_weights(mer=3.0, cpa=1.0, cts=4.0))
    )
    actual = [row.metric_weights for row in rebalanced_df.collect()]
    assert actual == [[6, 2, None], [3, 1, 4], [6, 2, None]]


def test_only_large_groups_are_sharded(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 100)
    df = spark.range(3000).selectExpr("id", "if(id < 1000, -1, id % 100) AS owner")
    shard_sizes = Counter(
        map(tuple, skew.with_shard(df, ["owner"], "id").drop("id").collect())
    )
    assert shard_sizes.total() == 3000 and max(shard_sizes.values()) < 150
    assert {shard for owner, shard in shard_sizes if owner != -1} == {0}


def test_salted_aggregates_match_window_aggregates(spark):
    df = spark.range(6000).selectExpr(
        "id % 5000 AS id",
        "if(id < 2000, -1, id % 7) AS owner",
        "nullif(id % 7, 0) * id AS value",
    )
    aggregates = {name: (name, "value") for name in ("min", "max", "sum")}
    salted_df = skew.with_group_aggregates(df, ["owner"], "id", **aggregates)
    expected_df = df.selectExpr(
        "*", *(f"{agg}(value) OVER (PARTITION BY owner) AS {agg}" for agg in aggregates)
    )
    assert Counter(salted_df.select(expected_df.columns).collect()) == Counter(
        expected_df.collect()
    )


def test_bucketed_running_totals_match_direct_computation(spark):
    rng = Random(1)
    values = [rng.choice([0.0, 1.0, rng.gauss(0, 1) ** 9]) for _ in range(300)]
    df = frame(spark, owner=["one"] * 300, value=values)
    result_df = skew.with_running_total(
        df, ["owner"], "value", skew.magnitude_bucket_expr("value"), "1"
    )
    expected = [
        (value, sum(other <= value for other in values), 300) for value in values
    ]
    totals = result_df.select("value", "running_total", "group_total").collect()
    assert sorted(totals) == sorted(expected)


@pytest.mark.parametrize("edges_in_memory", [10, 10_000])
def test_connected_components_of_chain_star_and_pair(spark, configure, edges_in_memory):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    chain = Random(2).sample(range(60), 60)
    edges = [("a", *pair) for pair in zip(chain, chain[1:], strict=False)]
    edges += [("a", leaf, 150) for leaf in range(100, 200)] + [
        ("b", 2**62 + 1, 2**62)
    ] * 2
    clients, nodes, neighbours = zip(*edges, strict=True)
    edges_df = frame(spark, client_id=clients, node=nodes, neighbour=neighbours)
    expected = [(n, 0) for n in range(1, 60)] + [(n, 100) for n in range(101, 200)]
    actual = connected_components(edges_df, edges_in_memory).collect()
    assert sorted(actual) == [*expected, (2**62 + 1, 2**62)]


def test_scores_within_tolerance_share_a_rank(spark):
    scores = {"a": 90, "b": 80 + 6e-10, "c": 80, "d": 80 - 6e-10, "e": 70}
    history_df = frame(spark, client_id=scores, score=scores.values()).selectExpr(
        "*",
        "'revenue' AS tree_name",
        "DATE '2024-01-31' AS as_of",
        "1D AS graded_weight",
    )
    ranks = dict(rank_clients(history_df).select("client_id", "place").collect())
    assert ranks == {"a": 1, "b": 2, "c": 2, "d": 3, "e": 5}


def test_unchanged_score_or_missing_month_ends_decline_streak(spark):
    scores = {1: 20, 2: 19, 3: 18, 4: 18, 5: 17, 6: 16, 8: 15, 9: 14, 10: 13, 11: 12}
    history_df = frame(spark, month=scores, score=scores.values()).selectExpr(
        "score",
        "'revenue' AS tree_name",
        "'shop' AS client_id",
        "last_day(make_date(2024, month, 1)) AS as_of",
    )
    (streak,) = find_decline_streaks(history_df).collect()
    assert streak[2:] == (
        parse_date("2024-09-30"),
        parse_date("2024-11-30"),
        3,
        15,
        12,
        True,
    )


def test_shortfall_ties_are_broken_by_metric_name(spark):
    points = {"d": 50 - 1e-12, "c": 50.0, "b": 50 + 1e-12, "z": None, "a": 100.0}
    df = frame(spark, variable=points, math_eval=points.values()).selectExpr(
        "*", "'shop' AS client_id", "DATE '2024-01-31' AS as_of", "1D AS weight"
    )
    ranked = get_top_shortfall_metrics(df).sort("place").collect()
    assert [row.variable for row in ranked] == ["z", "b", "c"]
