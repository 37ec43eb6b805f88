"""Test jobs on small datasets against manually calculated results."""

import datetime
from decimal import Decimal
from math import log

import pytest
from pytest import approx

from shopgrade.jobs import JOBS
from tests.builders import combine_workbooks, parse_date, workbook, write_tables
from tests.examples import TODAY, YESTERDAY, make_records, make_request

EARLIER_DATE = "2024-03-13"
JAN, FEB, MAR, APR = (f"2024-0{month}-01" for month in (1, 2, 3, 4))


def make_filtered_request(scorecard, *filters):
    return make_request(
        scorecard, filters=make_records("column_name allowed", *filters)
    )


# One shop with three days of sales, graded day over day. Requests are numbered from 1.
SHOP_TABLES = combine_workbooks(
    workbook(
        "revenue",
        {"order_revenue": 1},
        {"DoD PD": 1},
        {"New One-Off": 0.5, "Returning One-Off": 0.5},
        variable_scoring={"order_revenue": {-0.5: "F", 0: "B", 1: "A+"}},
    ),
    workbook(
        "marketing",
        {"cvr": 0.5, "marketing_spend": 0.5},
        {"DoD PD": 1},
        absolute_variable_scoring={"cvr": {0.1: "A+"}},
        change_variable_scoring={"cvr": {0: "F"}},
    ),
    workbook(
        "revenue",
        {"order_revenue": 2},
        {"DoD PD": 1},
        url="draft",
        variable_scoring={"order_revenue": {"-inf": "C"}},
    ),
) | {
    "revenue_facts": make_records(
        "order_date country storefront customer_type target_type order_revenue loaded_at",
        (EARLIER_DATE, "US", "web", "New", "One-Off", 100, TODAY),
        (YESTERDAY, "US", "web", "New", "One-Off", 40, TODAY),
        (YESTERDAY, "FR", "web", "Returning", "One-Off", 20, TODAY),
        (TODAY, "US", "app", "New", "One-Off", 50, TODAY),
        (TODAY, None, "web", "new", "One-Off", 70, APR),
        (None, "us", "web", None, None, None, TODAY),
    ),
    "marketing_facts": make_records(
        "order_date country marketing_spend",
        (YESTERDAY, "US", 10),
        (TODAY, "US", 30),
        (TODAY, "FR", 5),
        (TODAY, "DE", 0),
        (None, "US", 1),
    ),
    "traffic_daily": make_records(
        "order_date storefront visits total_purchasers",
        (EARLIER_DATE, "web", 9, 9),
        (YESTERDAY, "web", 100, 5),
        (TODAY, "web", 60, 10),
        (TODAY, "app", 40, 10),
    ),
    "channel_spend": make_records(
        "order_date country marketing_channel marketing_spend",
        (YESTERDAY, "US", "search", 10),
        (TODAY, "US", "search", 27),
        (TODAY, "US", "social", 3),
        (TODAY, "US", None, 8),
        (TODAY, "FR", "radio", 5),
    ),
    "run_requests": [
        make_request("revenue", requested_at="2024-03-16"),
        make_request("revenue", requested_at=APR),
        make_request("revenue", input_date=YESTERDAY, requested_at="2024-03-16"),
        make_request("marketing"),
        make_filtered_request(
            "revenue", ("country", ["US", "FR"]), ("country", ["US", "DE", None])
        ),
        make_filtered_request("revenue", ("country", None)),
        make_filtered_request("revenue", ("country", [])),
        make_filtered_request(
            "revenue", ("storefront", ["web"]), ("country", ["FR", "FR"])
        ),
        make_filtered_request("marketing", ("country", ["US"])),
        make_filtered_request("marketing", ("country", ["DE"])),
        make_request("marketing", input_date=YESTERDAY),
    ],
}

ORDERS = make_records(
    "order_id customer_id ordered_at updated_at order_status target_type order_revenue",
    (1, 7, "2024-01-31T23:30", MAR, "paid", "One-Off", 10),
    (1, 7, "2024-01-31T23:30", FEB, "paid", "One-Off", 99),
    (2, 7, FEB, FEB, "paid", "Subscription", 20),
    (3, None, FEB, FEB, "paid", "One-Off", 0),
    (4, None, FEB, FEB, None, "One-Off", 5),
    (5, 7, JAN, JAN, "paid", "One-Off", 50),
    (5, 7, JAN, FEB, "cancelled", "One-Off", 50),
)

COHORTS = make_records(
    "cohort_date activity_month customer_order_number client_type_lifetime"
    " clients_of_cohort revenue marketing_spend",
    (JAN, JAN, 1, "One-Off", 10, 100, 120),
    (JAN, "2024-03-15", 2, "One-Off", 4, 50, None),
    (JAN, "2023-12-01", 4, "One-Off", 1, 999, 0),
    (FEB, FEB, 1, None, 5, 60, 20),
)


def normalize_value(value):
    if isinstance(value, datetime.date):
        return value.isoformat()
    return (
        round(float(value), 9) + 0
        if isinstance(value, Decimal | float | int)
        else value
    )


def assert_rows(actual_df, expected):
    def normalize_rows(rows):
        return sorted(
            ([normalize_value(value) for value in row] for row in rows), key=str
        )

    assert normalize_rows(
        actual_df.selectExpr(*expected[0]).collect()
    ) == normalize_rows(r.values() for r in expected)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **SHOP_TABLES)


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(job_name, **tables):
        return JOBS[job_name](
            spark, write_tables(tmp_path_factory.mktemp(job_name), **tables)
        )

    return run_job


def test_daily_scores_are_zero_for_empty_workbook(run):
    tables = workbook("marketing", {}, {}) | {
        "marketing_facts": [{"order_date": TODAY}]
    }
    expected = make_records("as_of score metric_rows", (TODAY, 0, 0))
    assert_rows(run("daily_marketing_scores", **tables), expected)


def test_rank_ties_are_broken_by_segment_name(run):
    segments = {"b x": 1, "B x": 1, "unseen x": 4, "A x": 2}
    facts = [{"customer_type": name, "target_type": "x"} for name in "bBA"]
    tables = workbook("revenue", {}, {}, segments)
    weights_df = run("fit_segment_weights", **tables, revenue_facts=facts)
    expected = [("B x", 0.25, 1), ("b x", 0.25, 2), ("A x", 0.5, 3)]
    assert_rows(weights_df, make_records("segment weight weight_rank", *expected))


def test_accepts_any_numeric_fact_column_as_metric(run):
    tables = workbook("cohort", {"customer_order_number": 1}, {"YTD PY": 1})
    tables |= {"cohort_monthly": COHORTS, "run_requests": [make_request("cohort")]}
    scorecard_df = run("cohort_scorecard", **tables)
    assert_rows(
        scorecard_df,
        make_records("variable currentvalue", ("customer_order_number", 1 + 2 + 1)),
    )


def test_orders_to_revenue_daily(run):
    expected = make_records(
        "order_date customer_type target_type order_revenue num_orders num_orders_with_revenue",
        ("2024-01-31", "New", "One-Off", 10, 1, 1),
        (FEB, "Returning", "Subscription", 20, 1, 1),
        (FEB, "New", "One-Off", 5, 2, 1),
    )
    assert_rows(run("orders_to_revenue_daily", shop_orders=ORDERS), expected)


def test_orders_to_cohort_monthly(run):
    expected = make_records(
        "cohort_date activity_month customer_order_number client_type_lifetime clients_of_cohort",
        (JAN, JAN, 1, "Subscriber", 1),
        (JAN, FEB, 2, "Subscriber", 1),
        (FEB, FEB, 1, "One-Off", 2),
    )
    assert_rows(run("orders_to_cohort_monthly", shop_orders=ORDERS), expected)


def test_subscriber_churn(run):
    # The 45-day window ending 29 February starts on 16 January. May is incomplete and excluded.
    orders = make_records(
        "order_id customer_id ordered_at target_type order_revenue",
        (1, 1, "2024-01-16", "Subscription", 99),
        (2, 1, "2024-01-16", "Subscription", 10),
        (3, 1, "2024-04-02", "Subscription", 12),
        (4, 2, "2024-01-15T23:59", "Subscription", 20),
        (5, None, FEB, "Subscription", 5),
        (6, 2, "2024-05-30", "One-Off", 5),
    )
    expected = make_records(
        "month_start active started returned lost churn_rate recurring_revenue lost_revenue",
        (JAN, 2, 2, 0, 0, 0, 30, 0),
        (FEB, 1, 0, 0, 1, 0.5, 10, 20),
        (MAR, 0, 0, 0, 1, 1, 0, 10),
        (APR, 1, 0, 1, 0, 0, 12, 0),
    )
    assert_rows(run("subscriber_churn", shop_orders=orders), expected)


def test_fact_reconciliation(run):
    gaps_df = run(
        "fact_reconciliation",
        marketing_facts=make_records(
            "order_date order_revenue marketing_spend new_customers", (JAN, 100, 20, 10)
        ),
        revenue_facts=make_records(
            "order_date order_revenue", (JAN, 95), (FEB, 3), (None, 7)
        ),
        channel_spend=make_records("order_date marketing_spend", ("2024-01-31", 21)),
        cohort_monthly=COHORTS,
    )
    columns = "month_start revenue_gap spend_gap customer_gap agrees"
    assert_rows(
        gaps_df, make_records(columns, (JAN, 5, -1, 0, True), (FEB, -3, 0, -5, False))
    )


def test_feed_gaps(run):
    days = [
        ("a", MAR),
        ("a", "2024-03-04"),
        ("a", "2024-03-04"),
        ("a", None),
        ("b", "2024-03-06"),
    ]
    expected = make_records(
        "feed client_id gap_start gap_end days is_open",
        ("traffic_daily", "a", "2024-03-02", "2024-03-03", 2, False),
        ("traffic_daily", "a", "2024-03-05", "2024-03-06", 2, True),
    )
    assert_rows(
        run("feed_gaps", traffic_daily=make_records("client_id order_date", *days)),
        expected,
    )


def test_cohort_value_curves(run):
    expected = make_records(
        "cohort_date age cohort_size orders cumulative_revenue cumulative_spend ltr ltv",
        (JAN, 0, 10, 10, 100, 120, 10, -2),
        (JAN, 1, 10, 0, 100, 120, 10, -2),
        (JAN, 2, 10, 4, 150, 120, 15, 3),
        (FEB, 0, 5, 5, 60, 20, 12, 8),
        (FEB, 1, 5, 0, 60, 20, 12, 8),
    )
    assert_rows(run("cohort_value_curves", cohort_monthly=COHORTS), expected)


def test_cohort_triangle_projection(run):
    expected = make_records(
        "cohort_date age observed cumulative_revenue ltr",
        (JAN, 2, True, 150, 15),
        (JAN, 24, False, 150, 15),
        (FEB, 2, False, 60 * 150 / 100, 18),
        (FEB, 24, False, 90, 18),
    )
    projection_df = run("cohort_triangle_projection", cohort_monthly=COHORTS)
    assert_rows(projection_df.filter("age = 2 OR age >= 24"), expected)


def test_cohort_payback(run):
    expected = make_records(
        "cohort_date client_type_lifetime cohort_size cost_per_customer payback_age triple_age",
        (JAN, "One-Off", 10, 12, 2, None),
        (FEB, None, 5, 4, 0, 0),
    )
    assert_rows(run("cohort_payback", cohort_monthly=COHORTS), expected)


def test_repeat_order_funnel(run):
    expected = make_records(
        "cohort_date customer_order_number customers reach_rate step_rate",
        (JAN, 1, 10, 1, None),
        (JAN, 2, 4, 0.4, 0.4),
        (JAN, 4, 1, 0.1, 0),
        (FEB, 1, 5, 1, None),
    )
    assert_rows(run("repeat_order_funnel", cohort_monthly=COHORTS), expected)


def test_rolling_marketing_kpis(run):
    march_8 = "2024-03-08"
    columns = "order_date marketing_spend order_revenue new_customers"
    kpis_df = run(
        "rolling_marketing_kpis",
        marketing_facts=make_records(columns, (MAR, 10, 50, 1), (march_8, 30, 30, 0)),
        traffic_daily=make_records(
            "order_date visits total_purchasers", (march_8, 10, 1)
        ),
    )
    expected = make_records(
        "order_date span_days days_present marketing_spend mer cpa cvr",
        (MAR, 7, 1, 10, 5, 10, 0),
        (MAR, 28, 1, 10, 5, 10, 0),
        (march_8, 7, 1, 30, 1, 0, 0.1),
        (march_8, 28, 2, 40, 2, 40, 0.1),
    )
    assert_rows(kpis_df, expected)


def test_peer_benchmarks(run):
    facts = [
        {
            "client_id": client,
            "order_date": MAR,
            "marketing_spend": 10,
            "order_revenue": revenue,
        }
        for client, revenue in zip("abcde", (10, 20, 20, 60, 0), strict=True)
    ]
    expected = make_records(
        "client_id variable value peers p25 p50 p75 share_below",
        ("a", "mer", 1, 4, 1.75, 2, 3, 0),
        ("b", "mer", 2, 4, 1.75, 2, 3, 0.25),
        ("c", "mer", 2, 4, 1.75, 2, 3, 0.25),
        ("d", "mer", 6, 4, 1.75, 2, 3, 0.75),
    )
    assert_rows(run("peer_benchmarks", marketing_facts=facts), expected)


def test_channel_adstock(run):
    spend = make_records(
        "order_date marketing_channel marketing_spend",
        ("2024-03-04", "tv", 80),
        ("2024-03-19", "tv", -5),
        ("2024-03-24", "radio", 60),
    )
    expected = make_records(
        "week_start marketing_channel spend adstock share",
        ("2024-03-04", "tv", 80, 80, 1),
        ("2024-03-18", "tv", 0, 20, 0.25),
        ("2024-03-18", "radio", 60, 60, 0.75),
    )
    assert_rows(run("channel_adstock", channel_spend=spend), expected)


def test_daily_to_date_revenue(run):
    sales = [("2023-02-28", 10), ("2023-03-01", 5), ("2024-02-29", 30), (APR, 15)]
    expected = make_records(
        "order_date mtd qtd ytd mtd_py qtd_py ytd_py ytd_change",
        ("2023-02-28", 10, 10, 10, 0, 0, 0, 1),
        ("2023-03-01", 5, 15, 15, 0, 0, 0, 1),
        ("2024-02-29", 30, 30, 30, 10, 10, 10, 2),
        (APR, 15, 15, 45, 0, 0, 15, 2),
    )
    facts = make_records("order_date order_revenue", *sales)
    assert_rows(run("daily_to_date_revenue", revenue_facts=facts), expected)


def test_revenue_cube(run):
    facts = make_records(
        "order_date country order_revenue num_orders_with_revenue order_discount",
        (MAR, "US", 30, 1, 10),
        (TODAY, None, 10, 4, None),
    )
    expected = make_records(
        "rolled_up country order_revenue aov discount_rate",
        *((level, "US", 30, 30, 0.25) for level in range(4)),
        *((level, None, 10, 2.5, 0) for level in range(4)),
        *((level, None, 40, 8, 0.2) for level in range(4, 8)),
    )
    assert_rows(run("revenue_cube", revenue_facts=facts), expected)


def test_revenue_change_decomposition(run):
    facts = make_records(
        "order_date product_line order_revenue num_orders_with_revenue",
        ("2023-03-09", "tea", 100, 10),
        ("2023-03-09", "cups", 7, 1),
        (TODAY, "tea", 180, 12),
        (TODAY, None, 20, 2),
    )
    expected = make_records(
        "month_start revenue revenue_py volume_effect value_effect range_effect",
        (MAR, 200, 107, 2 * 10, 180 - 12 * 10, 20 - 7),
    )
    assert_rows(run("revenue_change_decomposition", revenue_facts=facts), expected)


def test_contribution_margin(run):
    margins_df = run(
        "contribution_margin",
        revenue_facts=make_records(
            "order_date product_line order_revenue order_shipping_price order_refund total_costs",
            (MAR, "tea", 100, 10, 30, 20),
            (MAR, None, 5, None, None, None),
        ),
        marketing_facts=make_records(
            "order_date product_line marketing_spend",
            (TODAY, "tea", 20),
            (TODAY, None, 1),
            (TODAY, "cups", 4),
        ),
    )
    expected = make_records(
        "product_line net_revenue total_costs marketing_spend margin margin_rate",
        ("tea", 80, 20, 20, 40, 0.5),
        (None, 5, None, 1, None, None),
        ("cups", 0, 0, 4, -4, 0),
    )
    assert_rows(margins_df, expected)


def test_revenue_anomaly_days(run):
    # The seventh Monday's deviation equals the threshold (5x the spread), so it is not flagged.
    facts = [
        {
            "order_date": parse_date(JAN) + datetime.timedelta(weeks=week),
            "order_revenue": revenue,
        }
        for week, revenue in enumerate([10, 12, 10, 12, 10, 12, 16, 1])
    ]
    columns = "order_date revenue history_days typical spread deviation"
    expected = make_records(columns, ("2024-02-19", 1, 7, 12, 2, -5.5))
    assert_rows(run("revenue_anomaly_days", revenue_facts=facts), expected)


def test_spend_elasticity(run):
    facts = make_records(
        "client_id order_date marketing_spend new_customers",
        *(("steady", f"2024-01-{n:02d}", n * n, 3 * n) for n in range(1, 31)),
        *(("one day short", f"2024-01-{n:02d}", n - 1, n) for n in range(1, 31)),
    )
    (fit,) = run("spend_elasticity", marketing_facts=facts).collect()
    assert fit == ("steady", 30, approx(0.5), approx(log(3)), approx(1))
