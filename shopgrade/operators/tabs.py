"""Type casting and validation for the manually edited tabs of the configuration workbooks."""

from pyspark.sql import DataFrame

from shopgrade.functions import cells

METRIC_TAB = "variable_rankings"
WINDOW_TAB = "date_fields_rankings"
SEGMENT_TAB = "data_partitions_rankings"
LONG_TERM_TAB = "long_term_weighting"
BAND_TAB = "variable_scoring"
CHANGE_BAND_TAB = "change_variable_scoring"
LEVEL_BAND_TAB = "absolute_variable_scoring"

# A weight or rank of at least this magnitude is treated as a data entry error.
_MAGNITUDE_LIMIT = 1e9


def typed_weights(rows: DataFrame) -> DataFrame:
    """Cast weights and ranks to numbers, with each row's first validation error in ``problem``."""
    parsed_df = rows.selectExpr(
        "weight_id",
        "url",
        "tab",
        "column_name",
        "date_field",
        "segment",
        f"{cells.number('weight')} AS weight",
        f"{cells.number('weight_rank')} AS weight_rank",
    )
    range_checked_df = parsed_df.selectExpr(
        "* EXCEPT (weight, weight_rank)",
        f"if(abs(weight) < {_MAGNITUDE_LIMIT}, weight, NULL) AS weight",
        f"int(if(abs(weight_rank) < {_MAGNITUDE_LIMIT}, weight_rank, NULL)) AS weight_rank",
    )
    key_expr = f"""CASE tab WHEN '{METRIC_TAB}' THEN array(column_name)
                       WHEN '{WINDOW_TAB}' THEN array(date_field)
                       WHEN '{SEGMENT_TAB}' THEN array(segment)
                       ELSE array(column_name, date_field) END"""
    return range_checked_df.selectExpr(
        "*",
        f"""CASE WHEN weight IS NULL THEN 'bad_weight'
                 WHEN weight_rank IS NULL THEN 'bad_rank'
                 WHEN count(*) OVER (PARTITION BY url, tab, {key_expr}) > 1 THEN 'repeated_key'
            END AS problem""",
    )


def typed_bands(rows: DataFrame) -> DataFrame:
    """Parse and validate grade bands as half-open intervals ``[low_interval, next_low)``.

    ``high_interval`` must be numeric but is informational only.
    """
    parsed_df = rows.selectExpr(
        "band_id",
        "url",
        "tab",
        "column_name",
        f"{cells.number('low_interval')} AS low_interval",
        f"{cells.number('high_interval')} AS high_interval",
        "grade",
    )
    partition_clause = "PARTITION BY url, tab, column_name"
    same_bound_window = f"{partition_clause} ORDER BY low_interval RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
    next_bound_df = parsed_df.selectExpr(
        "*",
        f"lead(low_interval) OVER ({partition_clause} ORDER BY low_interval) AS above",
    )
    return next_bound_df.selectExpr(
        "* EXCEPT (grade, above)",
        f"max(if(above > low_interval, above, NULL)) OVER ({same_bound_window}) AS next_low",
        "grade",
        f"""CASE WHEN low_interval IS NULL THEN 'bad_low'
                 WHEN high_interval IS NULL THEN 'bad_high'
                 WHEN count(*) OVER ({same_bound_window}) > 1 THEN 'repeated_bound'
            END AS problem""",
    )
