"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame

from shopgrade.functions import cells
from shopgrade.functions.dates import utc_date

MONEY = "decimal(18,4)"

DIMENSIONS = ("storefront", "country", "product_line")

_FILTERABLE_COLUMNS = {
    "client_id": "string",
    "order_date": "date",
    **dict.fromkeys(DIMENSIONS, "string"),
}

COLUMNS = {
    "revenue_facts": {
        **_FILTERABLE_COLUMNS,
        "customer_type": "string",
        "target_type": "string",
        "order_revenue": MONEY,
        "costs_of_goods": MONEY,
        "total_costs": MONEY,
        "order_outbound_cost": MONEY,
        "order_discount": MONEY,
        "order_refund": MONEY,
        "order_total_shipping_costs": MONEY,
        "order_shipping_price": MONEY,
        "order_refund_shipping_costs": MONEY,
        "item_quantity": "bigint",
        "item_quantity_with_revenue": "bigint",
        "num_orders": "bigint",
        "num_orders_with_revenue": "bigint",
        "loaded_at": "timestamp",
    },
    "marketing_facts": {
        **_FILTERABLE_COLUMNS,
        "order_revenue": MONEY,
        "new_customers_revenue": MONEY,
        "marketing_spend": MONEY,
        "new_customers": "bigint",
        "new_customers_subscribers": "bigint",
        "marketing_clicks": "bigint",
        "marketing_impressions": "bigint",
        "loaded_at": "timestamp",
    },
    "channel_spend": {
        **_FILTERABLE_COLUMNS,
        "marketing_channel": "string",
        "marketing_spend": MONEY,
        "loaded_at": "timestamp",
    },
    "traffic_daily": {
        "client_id": "string",
        "order_date": "date",
        "storefront": "string",
        "visits": "bigint",
        "total_purchasers": "bigint",
        "loaded_at": "timestamp",
    },
    "cohort_monthly": {
        "client_id": "string",
        "cohort_date": "date",
        "activity_month": "date",
        "storefront": "string",
        "customer_order_number": "int",
        "client_type_lifetime": "string",
        "clients_of_cohort": "bigint",
        "revenue": MONEY,
        "marketing_spend": MONEY,
        "loaded_at": "timestamp",
    },
    "shop_orders": {
        "order_id": "bigint",
        "client_id": "string",
        "customer_id": "bigint",
        "contact_hash": "string",
        "ordered_at": "timestamp",
        "updated_at": "timestamp",
        "order_status": "string",
        "target_type": "string",
        "marketing_channel": "string",
        "order_revenue": MONEY,
        "order_discount": MONEY,
        "order_refund": MONEY,
        "item_quantity": "bigint",
        "item_quantity_with_revenue": "bigint",
    },
    "spend_sheet": {
        "row_id": "bigint",
        "client_id": "string",
        "order_date": "string",
        "marketing_channel": "string",
        "marketing_spend": "string",
        "agency_fee": "string",
        "note": "string",
        "edited_at": "timestamp",
    },
    "run_requests": {
        "request_id": "bigint",
        "client_id": "string",
        "input_date": "string",
        "tree_name": "string",
        "filters": "array<struct<column_name:string,allowed:array<string>>>",
        "requested_at": "timestamp",
    },
    "scorecard_routes": {
        "route_id": "bigint",
        "super_agent": "string",
        "url": "string",
    },
    "config_weights": {
        "weight_id": "bigint",
        "url": "string",
        "tab": "string",
        "column_name": "string",
        "date_field": "string",
        "segment": "string",
        "weight": "string",
        "weight_rank": "string",
    },
    "config_bands": {
        "band_id": "bigint",
        "url": "string",
        "tab": "string",
        "column_name": "string",
        "low_interval": "string",
        "high_interval": "string",
        "grade": "string",
    },
}

DAILY_FEEDS = ("revenue_facts", "marketing_facts", "channel_spend", "traffic_daily")
FEEDS = (*DAILY_FEEDS, "cohort_monthly")

MEASURES = {
    feed: tuple(
        name for name, dtype in COLUMNS[feed].items() if dtype in (MONEY, "bigint")
    )
    for feed in FEEDS
}

# Customer segment, such as 'New Subscription'; null if either column is null.
SEGMENT = "concat(customer_type, ' ', target_type)"

# A row is late if it reaches the warehouse more than this many days after its date.
LATE_AFTER_DAYS = 3

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def get_schema_ddl(table_name: str) -> str:
    """Return a table's required columns as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS[table_name].items())


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate a table's required columns and cast them to their declared types.

    Extra columns pass through. Money columns accept any numeric type, and NaN becomes null.
    Date columns accept timestamps or strings, and unparseable values become null.
    """
    actual_types = dict(df.dtypes)
    missing_columns = [name for name in COLUMNS[table_name] if name not in actual_types]
    if missing_columns:
        raise SchemaError(
            f"{table_name} lacks required columns: {', '.join(missing_columns)}"
        )
    cast_exprs = {
        name: f"{_cast_expr(table_name, name, actual_types[name])} AS {name}"
        for name, dtype in COLUMNS[table_name].items()
        if actual_types[name] != dtype
    }
    if not cast_exprs:
        return df
    return df.selectExpr(*(cast_exprs.get(name, f"`{name}`") for name in actual_types))


def _cast_expr(table_name: str, column_name: str, actual_type: str) -> str:
    expected_type = COLUMNS[table_name][column_name]
    if expected_type == MONEY and actual_type in ("float", "double"):
        return f"CAST(nanvl({column_name}, NULL) AS {MONEY})"
    if expected_type == MONEY and actual_type.startswith("decimal"):
        return f"CAST({column_name} AS {MONEY})"
    if expected_type in (MONEY, *_INTEGER_TYPES) and actual_type in _INTEGER_TYPES:
        return f"CAST({column_name} AS {expected_type})"
    if expected_type == "date" and actual_type == "string":
        return cells.date(column_name)
    if expected_type == "date" and actual_type == "timestamp":
        return utc_date(column_name)
    if expected_type == "date" and actual_type == "timestamp_ntz":
        return f"date({column_name})"
    if expected_type == "timestamp" and actual_type == "timestamp_ntz":
        return f"timestamp(concat(string({column_name}), 'Z'))"
    raise SchemaError(
        f"{table_name}.{column_name} is {actual_type} but must be {expected_type}"
    )
