"""Example data for one shop around 15 March 2024, small enough to verify scores by hand."""

from shopgrade.operators.metrics import COHORT_METRICS
from tests.builders import combine_workbooks, workbook

TODAY, YESTERDAY = "2024-03-15", "2024-03-14"
REVENUE_SCORE = 125.625
MARKETING_SCORE = 43.5
COHORT_SCORE = 9.0


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_request(scorecard: str, **overrides) -> dict:
    return {"tree_name": scorecard, "input_date": TODAY} | overrides


_SALES_BANDS = {-0.2: "D", 0: "B", 0.1: "A", 1: "A+"}

CONFIG_TABLES = combine_workbooks(
    workbook(
        "revenue",
        {"order_revenue": "50%", "order_refund": 0.2, "aov": 0.3},
        {"DoD PD": 1},
        {
            "New One-Off": 0.4,
            "New Subscription": 0.2,
            "Returning One-Off": 0.2,
            "Returning Subscription": 0.2,
        },
        variable_scoring={"order_revenue": _SALES_BANDS, "aov": _SALES_BANDS},
    ),
    workbook(
        "marketing",
        {"mer": 0.4, "cpa": 0.2, "cpm": 0.2, "cts": 0.2},
        {"DoD PD": 0.5, "WoW PW": 0.5},
        long_term={("cpa", "DoD PD"): 1, ("cpa", "YTD PY"): 1},
        absolute_variable_scoring={
            "mer": {0: "F", 3: "B", 4: "A"},
            "cpa": {0: "A", 25: "C"},
        },
        change_variable_scoring={
            "mer": {-1: "F", 0: "B", 0.25: "A+"},
            "cpa": {-1: "A", 0.1: "D"},
            "cpm": {-1: "A", 0.5: "F"},
        },
    ),
    workbook(
        "cohort",
        {name: 0.1 for name in COHORT_METRICS if name.startswith("cohort_")},
        {"recent_trend": 1},
        variable_scoring={"cohort_size": {0.25: "A-"}, "cohort_ltv": {"-inf": "E"}},
    ),
)

FACT_TABLES = {
    "revenue_facts": make_records(
        "order_date country customer_type target_type order_revenue num_orders_with_revenue",
        (TODAY, "US", "New", "One-Off", 120, 2),
        (YESTERDAY, "US", "New", "One-Off", 100, 2),
        (TODAY, "FR", "Returning", "One-Off", 50, 1),
        (YESTERDAY, "FR", "Returning", "Subscription", 80, 1),
        (TODAY, "FR", None, "One-Off", 10, 1),
    ),
    "marketing_facts": make_records(
        "order_date country order_revenue marketing_spend new_customers marketing_impressions",
        (TODAY, "US", 400, 100, 4, 1000),
        (YESTERDAY, "US", 300, 100, 5, 2000),
    ),
    "channel_spend": make_records(
        "order_date country marketing_channel marketing_spend",
        (TODAY, "US", "search", 90),
        (TODAY, "US", "social", 7),
        (TODAY, "US", "email", 3),
        (TODAY, "US", None, 500),
        (YESTERDAY, "US", "search", 75),
        (YESTERDAY, "US", "display", 20),
        (YESTERDAY, "US", "email", 5),
    ),
    "cohort_monthly": make_records(
        "cohort_date activity_month customer_order_number client_type_lifetime"
        " clients_of_cohort revenue marketing_spend",
        ("2024-02-01", "2024-02-01", 1, "Subscriber", 4, 200, 60),
        ("2024-02-01", "2024-02-01", 1, "One-Off", 6, 240, 40),
        ("2024-02-01", "2024-03-01", 2, "Subscriber", 3, 120, 0),
        ("2024-02-01", "2024-04-01", 3, "Subscriber", 2, 90, 0),
        ("2024-01-01", "2024-02-01", 2, "One-Off", 5, 500, 0),
        ("2023-02-01", "2023-02-01", 1, "One-Off", 8, 320, 400),
    ),
}

SHOP_TABLES = {
    **CONFIG_TABLES,
    **FACT_TABLES,
    "run_requests": [
        make_request("revenue"),
        make_request("marketing"),
        make_request("cohort"),
        make_request("revenue", input_date="3/15/2024"),
        make_request("inventory"),
        make_request(
            "marketing", filters=[{"column_name": "country", "allowed": ["FR"]}]
        ),
        make_request(
            "revenue",
            filters=[{"column_name": "country", "allowed": ["FR", "US", "FR"]}],
        ),
    ],
}
