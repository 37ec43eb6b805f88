"""Parse and upsert the spend sheet: manual ad spend entries for offline channels and corrections."""

from pyspark.sql import DataFrame, SparkSession

from shopgrade.functions import cells
from shopgrade.functions.arithmetic import sum_columns
from shopgrade.functions.dates import quarter_of
from shopgrade.functions.expressions import aliased_columns
from shopgrade.operators.merging import compute_fingerprints, latest
from shopgrade.operators.stacking import union_by_name
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.outputs import Load, Outputs
from shopgrade.sources.workspace import materialize

SPEND_KEY = ("client_id", "order_date", "marketing_channel")

# Amounts of this magnitude or greater are rejected as data entry errors.
_AMOUNT_LIMIT = 1e12


def clean_numeric_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse every amount and fee in the sheet as a number, preserving the raw text."""
    sheet_df = Inputs(spark, input_dir).read("spend_sheet")
    unpivoted_df = sheet_df.unpivot(
        "row_id", ["marketing_spend", "agency_fee"], "column_name", "raw_text"
    )
    return unpivoted_df.select(
        "*",
        *aliased_columns(
            kind=cells.classify_number_format("raw_text"),
            number=cells.number("raw_text"),
        ),
    )


def parse_sheet_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse every date in the sheet, preserving the raw text."""
    sheet_df = Inputs(spark, input_dir).read("spend_sheet")
    date_columns = aliased_columns(
        raw_text="order_date", order_date=cells.date("order_date")
    )
    return sheet_df.select("row_id", *date_columns)


def spend_sheet_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily channel spend from the feed and upsert the sheet's latest entries.

    Publishes ``channel_daily``, where ``origin`` marks the rows the sheet inserted or replaced, and
    ``rejected_sheet_rows`` with rejection reasons. Feed rows and sheet entries are committed
    together, only for quarterly partitions in which either has changed. The job is idempotent.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    target = outputs.table("channel_daily", quarter_of("order_date"))
    feed_df = (
        inputs.read("channel_spend")
        .select(*SPEND_KEY, "marketing_spend")
        .dropna(subset=SPEND_KEY)
    )
    entries_df = get_latest_entries(_valid_entries(inputs.read("spend_sheet"), outputs))
    sources_df = union_by_name([feed_df, entries_df]).withColumn(
        "quarter", target.partition_name
    )
    fingerprints = dict(compute_fingerprints(sources_df, "quarter").collect())
    stored_fingerprints = {
        quarter: target.last_load(quarter) for quarter in target.partitions
    }
    changed_partitions = [
        quarter
        for quarter in fingerprints | stored_fingerprints
        if fingerprints.get(quarter) != stored_fingerprints.get(quarter)
    ]
    if changed_partitions or not target.exists:
        partition_filter = target.partition_name.isin(changed_partitions)
        merged_df = apply_spend_overrides(
            feed_df.filter(partition_filter), entries_df.filter(partition_filter)
        )
        target.write(
            merged_df,
            replacing=changed_partitions,
            loads=[Load(*item) for item in fingerprints.items()],
        )
    return target.read()


def validate_entries(sheet_df: DataFrame) -> DataFrame:
    """Add the parsed ``day`` and ``amount`` to each row, and a rejection ``reason`` if invalid."""
    return sheet_df.select(
        "*",
        *aliased_columns(
            day=cells.date("order_date"),
            kind=cells.classify_number_format("marketing_spend"),
            amount=cells.parse_amount("marketing_spend"),
        ),
    ).selectExpr(
        "* EXCEPT (kind)",
        f"""CASE WHEN client_id = '' THEN 'no_client'
                 WHEN marketing_channel = '' THEN 'no_channel'
                 WHEN day IS NULL THEN 'bad_date'
                 WHEN kind NOT IN ('currency', 'plain') THEN 'bad_amount'
                 WHEN abs({cells.number("marketing_spend")}) >= {_AMOUNT_LIMIT}
                      THEN 'amount_too_large' END AS reason""",
    )


def get_latest_entries(entries_df: DataFrame) -> DataFrame:
    """Return the ``amount`` and ``row_id`` of the latest valid entry for each key."""
    parsed_df = entries_df.selectExpr(
        "client_id",
        "day AS order_date",
        "marketing_channel",
        "amount",
        "row_id",
        "edited_at",
    )
    return latest(parsed_df, SPEND_KEY, "struct(edited_at, row_id)").drop("edited_at")


def apply_spend_overrides(feed_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Sum the feed's spend per key and upsert the entries from ``get_latest_entries``."""
    daily_df = feed_df.groupBy(*SPEND_KEY).agg(
        *aliased_columns(**sum_columns(["marketing_spend"]))
    )
    return daily_df.join(entries_df, list(SPEND_KEY), "full").selectExpr(
        *SPEND_KEY,
        "coalesce(amount, marketing_spend) AS marketing_spend",
        """CASE WHEN row_id IS NULL THEN 'feed'
                WHEN marketing_spend IS NULL THEN 'inserted'
                ELSE 'replaced' END AS origin""",
        "row_id",
    )


def _valid_entries(sheet_df: DataFrame, outputs: Outputs) -> DataFrame:
    validated_df = materialize(validate_entries(sheet_df))
    rejected_df = validated_df.filter("reason IS NOT NULL").drop("day", "amount")
    outputs.publish("rejected_sheet_rows", rejected_df)
    return validated_df.filter("reason IS NULL")
