"""Generate small, deterministic input tables with a high proportion of edge cases.

All data is synthetic, including the deliberately malformed values.
"""

import datetime
from decimal import Decimal
from random import Random

from shopgrade.functions.grades import GRADE_POINTS
from shopgrade.operators.calendar import WINDOWS
from shopgrade.operators.metrics import METRICS
from shopgrade.sources.schemas import COLUMNS, MEASURES, MONEY
from tests.builders import combine_workbooks, parse_date, instant, workbook

CLIENTS = ["big", "big", "big", "big", "007", "d'été", "sparse"]
AS_OF_DATES = ["2024-02-29", "2024-03-31", "2023-10-01", "2025-01-02", "2025-03-01"]
DIMENSION_VALUES = {
    "storefront": ["main", "main", "outlet", None],
    "country": ["US", "US", "us", "", "main", None],
    "product_line": ["toys", "toys", 'a "b", c ', "two\nlines", None],
    "customer_type": ["New", "New", "Returning", "Returning", "it's ${odd}\\", None],
    "target_type": ["One-Off", "One-Off", "Subscription", "One-Off ", None],
    "marketing_channel": ["search"] * 4
    + ["social"] * 3
    + ["Search", "vídeo", "", None],
    "client_type_lifetime": ["One-Off", "One-Off", "Subscriber", "subscriber", None],
}
RAW_NUMBER_STRINGS = [
    "$1,234.50",
    "1,5",
    " 7. ",
    "-0.00005",
    "1e3",
    "12.5%",
    "$,",
    "n/a",
    "",
    "1e12",
]
RAW_DATE_STRINGS = [
    "2024-02-29",
    "2/29/2024",
    "feb 29, 2024",
    "2024/3/1",
    "2023-02-29",
    "soon",
    "",
]
MAX_AMOUNT = Decimal("99999999999999.9999")


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    feeds = {
        table_name: _generate_feed_rows(rng, table_name) for table_name in MEASURES
    }
    feeds["revenue_facts"] += [
        {"client_id": "undated", "order_revenue": 5},
        *(
            {"client_id": "cancels", "order_date": "2024-02-29", "order_refund": x}
            for x in (3, -3)
        ),
        *[
            {
                "client_id": "rich",
                "order_date": "2023-01-05",
                "order_revenue": MAX_AMOUNT,
            }
        ]
        * 12,
        {"client_id": "rich", "order_date": "2024-02-28", "order_revenue": "0.0002"},
        {"client_id": "rich", "order_date": "2024-02-29", "order_revenue": "0.0003"},
        {"client_id": "sparse", "order_date": "1970-01-01", "order_revenue": 1},
    ]
    feeds["channel_spend"].append(
        {
            "client_id": "sparse",
            "order_date": "1970-01-01",
            "marketing_channel": "print",
        }
        | {"marketing_spend": 9}
    )
    return {
        **feeds,
        **_generate_config_tables(rng),
        "shop_orders": _generate_orders(rng),
        "spend_sheet": _generate_spend_sheet(rng),
        "run_requests": _generate_requests(rng),
    }


def _random_date(rng: Random) -> datetime.date:
    """Return a date biased to just before an as-of date, in the same or an earlier year."""
    days_back = rng.choice([0, 0, 365, 730]) + rng.randrange(
        rng.choice([9, 9, 70, 150])
    )
    return parse_date(rng.choice(AS_OF_DATES)) - datetime.timedelta(days_back)


def _random_measure(rng: Random, dtype: str) -> object:
    int_value = rng.choice([None, 0, -2, 1, 1, 2, 2, 3, 4, 5, 5, 10, 10, 10, 20, 200])
    if int_value and dtype == MONEY:
        return int_value + Decimal(rng.choice(["0", "0", "0.1", "0.2", "0.9999"]))
    return int_value


def _generate_feed_rows(rng: Random, feed: str) -> list[dict]:
    rows = []
    for _ in range(1500):
        client_id = rng.choice(CLIENTS)
        order_date = _random_date(rng)
        if client_id == "sparse" and rng.random() < 0.97:
            continue
        load_delay = datetime.timedelta(rng.choice([-2, 1, 1, 1, 3, 4, 90]))
        load_delay += datetime.timedelta(seconds=rng.choice([0, 86399]))
        activity_month = order_date.replace(day=rng.choice([1, 1, 1, 1, 15]))
        cohort_date = order_date - datetime.timedelta(
            rng.choice([0, 0, 0, 30, 60, 400, -30])
        )
        row = {
            "client_id": client_id,
            "order_date": order_date,
            "cohort_date": cohort_date.replace(day=1),
            "activity_month": activity_month,
            "customer_order_number": rng.choice([1, 1, 1, 2, 2, 4, 0, None]),
            "loaded_at": instant(order_date.isoformat()) + load_delay,
            **{
                column: rng.choice(values)
                for column, values in DIMENSION_VALUES.items()
            },
            **{
                measure: _random_measure(rng, COLUMNS[feed][measure])
                for measure in MEASURES[feed]
            },
        }
        if client_id == "big" and rng.random() < 0.05:
            row[rng.choice(["order_date", "cohort_date", "activity_month"])] = None
        if client_id == "007":
            row |= {
                "target_type": "One-Off",
                "total_costs": None,
                "new_customers_subscribers": 0,
            }
        rows += [row] * rng.choice([1] * 19 + [3])
    rng.shuffle(rows)
    return rows


def _generate_config_tables(rng: Random) -> dict[str, list[dict]]:
    def generate_weights(names):
        raw_weights = ["10%", "0.05", "$0.30", "2.5%", "0", "-0.01"]
        return {name: rng.choice(raw_weights) for name in names}

    def generate_bands(names, lower_bounds):
        return {
            name: {
                low: rng.choice([*GRADE_POINTS, "E"])
                for low in rng.sample(lower_bounds, count)
            }
            for name in names
            if (count := rng.randrange(len(lower_bounds) + 1))
        }

    def generate_workbook(scorecard, url_prefix, metrics, windows):
        change_bounds = [
            "-inf",
            "-0.9",
            "-0.5",
            "-0.2",
            "0",
            "0.1",
            "0.25",
            "50%",
            "1",
            "inf",
        ]
        return workbook(
            scorecard,
            generate_weights(metrics),
            generate_weights([*windows, "L7D PY"]),
            generate_weights(
                ["New One-Off", "Returning Subscription", "it's ${odd}\\ One-Off"]
            ),
            generate_weights([("mer", "YTD PY"), ("mer", "DoD PD"), ("cpc", "L7D PY")]),
            url=f"{url_prefix}/{scorecard}",
            variable_scoring=generate_bands(metrics, change_bounds),
            change_variable_scoring=generate_bands(metrics, change_bounds),
            absolute_variable_scoring=generate_bands(
                metrics, ["0", "0.5", "1", "2", "$30.00"]
            ),
        )

    workbooks = [workbook("inventory", {}, {})]
    for scorecard, metrics in METRICS.items():
        workbooks += [
            generate_workbook(scorecard, "live", list(metrics), WINDOWS),
            generate_workbook(
                scorecard, "draft", list(metrics)[-3:], ["MTD PY", "recent_trend"]
            ),
            generate_workbook(scorecard, "retired", ["misspelt"], ["MTD PY"]),
        ]
    invalid_config = workbook(
        "cohort",
        {"revenue": "1e9", "cohort_size": "-5%", "cohort_ltv": 1, "": ""},
        {"MTD PY": 1},
        url="faulty",
        variable_scoring={
            "revenue": {"0": "A", "0.0": "B", "-0": "C", "low": "D", "1": "F"}
        },
    )
    valid_row = invalid_config["config_weights"][2]
    invalid_config["config_weights"] += [
        valid_row | {"weight_rank": rank} for rank in ("-2.9", "first", "inf")
    ]
    invalid_config["config_bands"][-1]["high_interval"] = "and up"
    return combine_workbooks(
        *workbooks, invalid_config, workbook("revenue", {}, {}, url="blank")
    )


def _generate_requests(rng: Random) -> list[dict]:
    def generate_filter():
        column = rng.choice(["storefront", "country", "country", "product_line"])
        has_values = rng.random() < 0.9
        allowed = (
            rng.sample(DIMENSION_VALUES[column], 3)
            if has_values
            else rng.choice([None, []])
        )
        return {"column_name": column, "allowed": allowed}

    invalid_filters = [
        [None],
        [{"column_name": None}],
        [{"column_name": "city", "allowed": ["x"]}],
    ]
    rows = [
        {
            "client_id": rng.choice(
                [*CLIENTS, "cancels", "undated", " big", "unknown"]
            ),
            "input_date": rng.choice(AS_OF_DATES * 3 + RAW_DATE_STRINGS),
            "tree_name": rng.choice([*METRICS] * 5 + ["inventory", "Revenue"]),
            "filters": rng.choice(
                [None] * 6
                + [[], rng.choice(invalid_filters)]
                + [[generate_filter() for _ in range(count)] for count in (1, 1, 2, 3)]
            ),
            "requested_at": instant(_random_date(rng).isoformat()),
        }
        for _ in range(150)
    ]
    max_amount_request = {
        "client_id": "rich",
        "input_date": "2024-02-29",
        "tree_name": "revenue",
    }
    return [*rows, *rows[:10], max_amount_request]


def _generate_orders(rng: Random) -> list[dict]:
    rows = []
    for order_id in rng.sample(range(-50, 1000), 400):
        order = {}
        for version in range(rng.choice([1, 1, 2, 3])):
            updates = {
                "client_id": rng.choice(CLIENTS[2:]),
                "customer_id": rng.choice([None, 1, *rng.sample(range(60), 4)]),
                "contact_hash": rng.choice(
                    [None, "", *map(str, rng.sample(range(120), 4))]
                ),
                "ordered_at": instant(
                    f"{_random_date(rng)}T{rng.choice(['00:00', '23:59'])}"
                ),
                "target_type": rng.choice(DIMENSION_VALUES["target_type"]),
                "marketing_channel": rng.choice(DIMENSION_VALUES["marketing_channel"]),
                **{
                    column: _random_measure(rng, dtype)
                    for column, dtype in COLUMNS["shop_orders"].items()
                    if dtype == MONEY or column.startswith("item_")
                },
            }
            order = {
                k: order.get(k, v) if rng.random() < 0.7 else v
                for k, v in updates.items()
            }
            updated_at = instant("2024-12-01") + datetime.timedelta(
                45 * version + rng.randrange(45)
            )
            status = rng.choice(
                ["paid", "paid", "refunded", "cancelled", "Cancelled", None]
            )
            row = order | {
                "order_id": order_id,
                "updated_at": updated_at,
                "order_status": status,
            }
            rows += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_spend_sheet(rng: Random) -> list[dict]:
    return [
        {
            "client_id": rng.choice(["big", "007", "new", ""]),
            "order_date": rng.choice(RAW_DATE_STRINGS),
            "marketing_channel": rng.choice(["search", "Search", "radio", ""]),
            "marketing_spend": rng.choice(RAW_NUMBER_STRINGS),
            "agency_fee": rng.choice(RAW_NUMBER_STRINGS),
            "edited_at": rng.choice(["2024-03-01", "2024-03-02"]),
        }
        for _ in range(200)
    ]
