"""Tests that validate the models against reference solutions and holdout data."""

import datetime
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from shopgrade.models import advertising, peers, repeat_purchase
from shopgrade.models.forecast import revenue_forecast
from shopgrade.models.learned_weights import learned_metric_weights
from shopgrade.models.score_drop import train_drop_model, score_drop_warning
from shopgrade.models.season import market_season_index
from shopgrade.plans.history.backfill import month_end_score_backfill
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.outputs import Outputs
from tests.builders import parse_date, workbook, write_tables

QUARTER_DATES = [parse_date("2024-01-01") + datetime.timedelta(n) for n in range(91)]
CHANNELS = ["display", "search", "social"]


def area_under_roc(predictions, label_col):
    positives, negatives = (
        predictions.probability[predictions[label_col] == value].to_numpy()
        for value in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


@pytest.fixture(scope="module")
def campaign(tmp_path_factory):
    """Generate a quarter where search has a strong effect, social a weaker one and display none."""
    rng = np.random.default_rng(5)
    spend = rng.integers(-20, 400, (91, 3))
    customers = (np.sqrt(spend.clip(0)) @ [0, 2, 1.5] + rng.normal(9, 2, 91)).round()
    revenue = rng.lognormal(6, 1, 91).round()
    facts = [
        {
            "order_date": date,
            "new_customers": int(new_customers),
            "order_revenue": amount,
            "marketing_spend": i,
        }
        for i, (date, new_customers, amount) in enumerate(
            zip(QUARTER_DATES, customers, revenue, strict=True), 1
        )
    ]
    spend_rows = [
        {
            "order_date": date,
            "marketing_channel": channel,
            "marketing_spend": spend[i, j],
        }
        for (i, date), (j, channel) in product(
            enumerate(QUARTER_DATES), enumerate(CHANNELS)
        )
    ]
    ignored_facts = [
        {"new_customers": 99},
        *(row | {"client_id": "new"} for row in facts[:29]),
    ]
    ignored_facts += [
        {"client_id": "idle", "order_date": date} for date in QUARTER_DATES
    ]
    ignored_spend = [
        spend_rows[0] | {"marketing_channel": "tiny"},
        spend_rows[0] | {"marketing_channel": None, "marketing_spend": 10**6},
        spend_rows[0] | {"order_date": "2023-01-01", "marketing_spend": 10**6},
        *(row | {"client_id": "new"} for row in spend_rows),
    ]
    input_dir = write_tables(
        tmp_path_factory.mktemp("campaign"),
        marketing_facts=facts + ignored_facts,
        channel_spend=spend_rows + ignored_spend,
    )
    return input_dir, spend.clip(0), customers, revenue


def test_media_mix_matches_ridge_regression(spark, campaign):
    input_dir, spend, customers, _ = campaign
    design_matrix = np.block(
        [[np.sqrt(spend), np.ones((91, 1))], [np.eye(3), np.zeros((3, 1))]]
    )
    *coefficients, intercept = np.linalg.lstsq(
        design_matrix, np.append(customers, [0, 0, 0])
    )[0]
    model = (
        advertising.media_mix_model(spark, input_dir)
        .sort("marketing_channel")
        .toPandas()
    )
    assert list(model.marketing_channel) == CHANNELS
    assert list(model.coefficient) == approx(coefficients)
    assert list(model.intercept) == approx([intercept] * 3)
    assert list(model.attributed_customers) == approx(
        coefficients * np.sqrt(spend).sum(axis=0)
    )


def test_recommended_budget_is_optimal_within_constraints(spark, campaign):
    plan = (
        advertising.budget_reallocation(spark, campaign[0])
        .sort("marketing_channel")
        .toPandas()
    )
    spend = plan.current_spend.to_numpy()
    customers = plan.current_customers.to_numpy()
    assert plan.recommended_spend.sum() == approx(spend.sum())
    assert plan.spend_change[0] == approx(-0.5) and plan.spend_change[1] > 0
    for multipliers in product(np.linspace(0.5, 2, 61), repeat=2):
        last_multiplier = (spend.sum() - spend[:2] @ multipliers) / spend[2]
        if 0.5 <= last_multiplier <= 2:
            assert (
                customers @ np.sqrt([*multipliers, last_multiplier])
                <= plan.expected_customers.sum() + 1e-6
            )


def test_confidence_intervals_match_reference_bootstrap(spark, campaign):
    input_dir, _, _, revenue = campaign
    spend = np.arange(1, 92)
    resamples = np.random.default_rng(6).integers(91, size=(40_000, 91))
    low, high = np.percentile(
        revenue[resamples].sum(axis=1) / spend[resamples].sum(axis=1), [5, 95]
    )
    (row,) = advertising.mer_confidence_intervals(spark, input_dir).collect()
    assert (row.days, row.mer) == (91, approx(revenue.sum() / spend.sum()))
    assert (row.mer_low, row.mer_high) == approx((low, high), abs=0.08 * (high - low))
    assert advertising.mer_confidence_intervals(spark, input_dir).collect() == [row]


def test_season_index_matches_least_squares_fit(spark, awkward):
    fit = market_season_index(spark, awkward).toPandas()
    design_matrix = pd.get_dummies(
        fit[["client_id", "month_start"]].astype(str)
    ).to_numpy(float)
    log_revenue = np.log(fit.daily_revenue.to_numpy())
    residuals = (
        log_revenue - design_matrix @ np.linalg.lstsq(design_matrix, log_revenue)[0]
    )
    assert list(np.log(fit.relative)) == approx(residuals, abs=1e-8)


def test_season_index_is_centred_per_connected_component(spark, tmp_path):
    sales = [
        ("a", 1, 1, 10),
        ("a", 2, 1, 30),
        ("a", 2, 2, 50),
        ("b", 5, 31, 7),
        ("b", 6, 1, -1),
    ]
    facts = [
        {
            "client_id": client,
            "order_date": datetime.date(2024, month, day),
            "order_revenue": amount,
        }
        for client, month, day, amount in sales
    ]
    input_dir = write_tables(tmp_path, revenue_facts=facts)
    fit_df = market_season_index(spark, input_dir).sort("month_start")
    assert [row[2:] for row in fit_df.collect()] == [
        approx((10, 20, 0.5, 1)),
        approx((40, 20, 2, 1)),
        approx((7, 7, 1, 1)),
    ]


def test_season_index_scales_to_thousands_of_months(spark, tmp_path):
    rng = Random(4)
    facts = [
        {
            "client_id": client,
            "order_date": datetime.date(1800 + month // 12, month % 12 + 1, 1),
        }
        | {"order_revenue": rng.randrange(1, 100)}
        for client, months in {"old": range(3000), "young": range(2000, 3600)}.items()
        for month in months
    ]
    fit = market_season_index(
        spark, write_tables(tmp_path, revenue_facts=facts)
    ).toPandas()
    assert len(fit) == len(facts)
    for key in ("client_id", "month_start"):
        assert np.log(fit.relative).groupby(fit[key]).mean().abs().max() < 1e-9
    assert np.log(fit.groupby("month_start").market_index.first()).mean() == approx(
        0, abs=1e-9
    )


def test_forecast_outperforms_baseline(spark, data_dir, output):
    forecasts = (
        revenue_forecast(spark, str(data_dir / "sf0.1"), output).dropna().toPandas()
    )
    forecast_error, baseline_error = (
        (
            abs(forecasts[column] - forecasts.actual.astype(float)) / forecasts.baseline
        ).mean()
        for column in ("forecast", "baseline")
    )
    assert forecast_error < 0.98 * baseline_error
    reported_errors = Outputs(spark, output).table("forecast_errors").read().first()
    assert tuple(reported_errors) == approx(
        (len(forecasts), forecast_error, baseline_error)
    )


def test_forecast_has_no_data_leakage_from_horizon(spark, tmp_path):
    def run_forecast(horizon_scale):
        facts = [
            {
                "order_date": date,
                "order_revenue": (date.weekday() - 1)
                * (horizon_scale if i >= 63 else 1),
            }
            for i, date in enumerate(QUARTER_DATES)
            if i % 10 != 5
        ]
        facts += [
            {"order_revenue": 9},
            *(row | {"client_id": "new"} for row in facts[-30:]),
        ]
        input_dir = write_tables(tmp_path / str(horizon_scale), revenue_facts=facts)
        return revenue_forecast(spark, input_dir).sort("order_date").toPandas()

    unscaled = run_forecast(1)
    scaled = run_forecast(50)
    assert len(unscaled) == 28 and unscaled.actual.isna().sum() == 3
    assert (
        list(unscaled.forecast) == list(scaled.forecast)
        and unscaled.forecast.min() >= 0
    )


def test_peer_groups_are_compact_and_saved_model_reproduces_assignments(
    spark, data_dir, output
):
    clustered_df = peers.client_peer_groups(spark, str(data_dir / "sf0.1"), output)
    clients = clustered_df.toPandas()
    features = clients[list(peers.FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(clients.peer_group).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert len(centroids) == 5 and list(squared_distances.argmin(axis=1)) == list(
        clients.peer_group
    )
    assert (
        squared_distances.min(axis=1).sum()
        < 0.55 * (scaled_features.to_numpy() ** 2).sum()
    )

    model_df = Outputs(spark, output).table("peer_group_model").read()
    assert (
        peers.assign_peer_groups(clustered_df.drop("peer_group"), model_df).collect()
        == clustered_df.collect()
    )


def test_peer_groups_recover_five_distinct_clusters(spark, tmp_path):
    facts = [
        {
            "client_id": f"{cluster}-{n}",
            "marketing_spend": 100 * cluster + n,
            "order_revenue": 1000,
        }
        for cluster, n in product(range(5), range(4))
    ]
    input_dir = write_tables(
        tmp_path, marketing_facts=[*facts, facts[5], {"client_id": "0-idle"}]
    )
    rows = peers.client_peer_groups(spark, input_dir).collect()
    assert len({(row.client_id[0], row.peer_group) for row in rows}) == 5
    assert {row.peer_group for row in rows} == set(range(5))


def test_small_input_gets_one_peer_group_per_distinct_feature_vector(spark, tmp_path):
    spend_by_client = {"a": 5, "twin of a": 5, "b": 9, "idle": None}
    facts = [
        {"client_id": k, "marketing_spend": v, "order_revenue": 10}
        for k, v in spend_by_client.items()
    ]
    clustered_df = peers.client_peer_groups(
        spark, write_tables(tmp_path, marketing_facts=facts)
    )
    group_by_client = dict(clustered_df.select("client_id", "peer_group").collect())
    assert group_by_client == {"idle": 0, "a": 1, "twin of a": 1, "b": 2}


def test_repeat_purchases_are_predicted_for_holdout_customers(
    spark, data_dir, tmp_path, output
):
    input_dir = str(data_dir / "sf0.01")
    predictions = repeat_purchase.repeat_purchase_model(
        spark, input_dir, output
    ).toPandas()
    outputs = Outputs(spark, output)
    reported_metrics = outputs.table("repeat_model_quality").read().first()
    assert reported_metrics.area_under_roc == approx(
        area_under_roc(predictions, "repeated"), abs=1e-3
    )
    assert reported_metrics.area_under_roc > 0.6
    assert predictions.probability.mean() == approx(
        predictions.repeated.mean(), abs=0.05
    )

    second_orders = [
        (1, "2024-03-31T00:00:00", "paid"),
        (2, "2024-03-31T00:00:00.000001", "paid"),
        (3, "2024-01-02", "cancelled"),
        (4, "2024-01-01", None),
    ]
    orders = [
        {"order_id": n, "customer_id": n, "ordered_at": "2024-01-01"}
        for n in range(1, 6)
    ]
    orders += [
        {
            "order_id": 10 + n,
            "customer_id": n,
            "ordered_at": ordered_at,
            "order_status": status,
        }
        for n, ordered_at, status in second_orders
    ]
    versions_df = Inputs(spark, write_tables(tmp_path, shop_orders=orders * 2)).read(
        "shop_orders"
    )
    scored_df = repeat_purchase.score_first_orders(
        repeat_purchase.get_first_orders(versions_df), outputs
    )
    rows = scored_df.sort("customer_id").collect()
    assert [row.repeated for row in rows] == [True, False, False, True, False]
    assert all(0 < row.probability < 1 for row in rows)


def test_score_drops_are_predicted_for_holdout_months(spark, data_dir):
    predictions = score_drop_warning(spark, str(data_dir / "sf0.01")).toPandas()
    assert predictions.as_of.min() == parse_date("2024-06-30")
    assert area_under_roc(predictions, "dropped") > 0.65
    scores = predictions.set_index(["client_id", "as_of"]).score
    for row in predictions.itertuples():
        next_month_key = (row.client_id, (row.as_of + pd.offsets.MonthEnd()).date())
        if next_month_key in scores:
            assert row.dropped == (row.score - scores[next_month_key] > 5.000001)


def test_month_end_revenue_spike_predicts_score_drop(spark, tmp_path):
    rng = Random(9)
    month_ends = pd.date_range("2023-01-01", periods=24, freq="ME").date
    facts = [
        {
            "client_id": client,
            "order_date": month_end - datetime.timedelta(days_before),
            "order_revenue": amount,
        }
        for client, month_end in product("abcdefgh", month_ends)
        for days_before, amount in [(1, 100), (0, rng.choice([50, 150])), (0, None)]
        if (client, month_end.month) != ("a", 9)
    ]
    bands = {"order_revenue": {"-inf": "F", 0: "A"}}
    config_tables = workbook(
        "revenue", {"order_revenue": 1}, {"DoD PD": 1}, variable_scoring=bands
    )
    input_dir = write_tables(
        tmp_path, revenue_facts=[*facts, {"order_revenue": 1}], **config_tables
    )
    predictions = score_drop_warning(spark, input_dir).toPandas()
    # June to November, excluding one client's missing month and the month before it.
    assert len(predictions) == 8 * 6 - 2
    assert area_under_roc(predictions, "dropped") > 0.7


def test_feature_selection_uses_latest_training_months(spark):
    """Quarter ends always predict a drop; zero tenure does so only in the early training months."""
    training_df = spark.range(0, 480, 1, 1).selectExpr(
        "last_day(add_months(DATE'2022-01-01', int(id % 24))) AS as_of",
        "id % 5 AS tenure",
        "id % 3 = 2 OR if(id % 24 < 15, id % 5 = 0, id % 5 = 1) AS dropped",
        *(
            f"0D AS {name}_points"
            for name in "short usual_short long usual_long carried".split()
        ),
        "0D AS volatility",
    )
    model = train_drop_model(training_df, parse_date("2024-01-31")).first()
    assert model.coefficients.keys() == {"luck", "quarter_end", "year_end"}


def test_learned_weights_reproduce_reported_correlation_with_long_term_tab(
    spark, tmp_path
):
    rng = Random(6)
    month_ends = pd.date_range("2022-01-01", periods=30, freq="ME").date
    revenue_by_client = {
        client: [rng.randrange(50, 150) for _ in month_ends] for client in "abcde"
    }
    facts = [
        {"client_id": client, "order_date": month_end, "order_revenue": amount}
        | {
            "marketing_spend": rng.randrange(10, 50),
            "new_customers": rng.randrange(1, 9),
        }
        for client, amounts in revenue_by_client.items()
        for month_end, amount in zip(month_ends, amounts, strict=True)
    ]

    def write_inputs(dir_name, metrics, windows):
        bands = {
            "change_variable_scoring": dict.fromkeys(metrics, {"-inf": "F", 0: "A+"})
        }
        config_tables = workbook(
            "marketing", metrics, windows, long_term={("cpa", "MTD PM"): 3}, **bands
        )
        return write_tables(
            tmp_path / dir_name,
            revenue_facts=facts,
            marketing_facts=facts,
            **config_tables,
        )

    manual_weights_dir = write_inputs(
        "by hand", {"mer": 1, "cpa": 1}, {"MTD PM": 2, "MTD PY": 2}
    )
    proposal = learned_metric_weights(spark, manual_weights_dir).toPandas()
    tab_weights = [
        dict(zip(t.name, t.learned_weight, strict=True))
        for _, t in proposal.groupby("tab")
    ]
    score_rows = month_end_score_backfill(
        spark, write_inputs("pasted", *reversed(tab_weights))
    ).collect()
    score_by_run = {(row.client_id, row.as_of): row.score for row in score_rows}
    score_growth_pairs = []
    for (client, amounts), month in product(revenue_by_client.items(), range(21, 27)):
        next_quarter = sum(amounts[month + 1 : month + 4])
        prior_year = sum(amounts[month - 11 : month - 8])
        score_growth_pairs.append(
            (
                score_by_run[client, month_ends[month]],
                (next_quarter - prior_year) / (next_quarter + prior_year),
            )
        )
    assert proposal.learned_correlation[0] == approx(
        np.corrcoef(score_growth_pairs, rowvar=False)[0, 1]
    )


def test_learned_weights_identify_metric_that_predicts_growth(spark, tmp_path):
    """Each shop's revenue follows its own steady trend, while its discounts are noise."""
    rng = Random(8)
    facts = [
        {
            "client_id": str(trend),
            "order_date": datetime.date(2021 + month // 12, month % 12 + 1, 15),
            "order_revenue": round(1000 * (1 + trend / 1000) ** month),
            "order_discount": rng.randrange(50, 150),
        }
        for trend, month in product(range(-20, 21), range(40))
    ]
    grade_bands = {"-inf": "F", -0.1: "D", 0: "B", 0.1: "A+"}
    weights = {"order_revenue": 0.2, "order_discount": 0.8}
    config_tables = workbook(
        "revenue",
        weights,
        {"MTD PY": 1, "MTD PM": 1},
        variable_scoring=dict.fromkeys(weights, grade_bands),
    )
    input_dir = write_tables(
        tmp_path, revenue_facts=[*facts, {"order_revenue": 1}], **config_tables
    )
    proposal = learned_metric_weights(spark, input_dir).toPandas().set_index("name")

    assert list(proposal.groupby("tab").learned_weight.sum()) == approx([1, 1])
    assert proposal.learned_weight["order_revenue"] > 0.8
    assert (proposal.learned_correlation > proposal.hand_correlation + 0.3).all()
