"""Diff two versions of a table that has no primary key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shopgrade.operators.skew import with_running_total
from shopgrade.operators.stacking import union_with_label

_IDS_PER_STRETCH = 1 << 16


def match_rows(
    old: DataFrame, new: DataFrame, match_cols: Sequence[str], row_id: str
) -> DataFrame:
    """Match rows one-to-one on ``match_cols`` and label each with its ``change`` type.

    A matched pair yields its old row as 'kept'; unmatched rows are 'removed' or 'added'. Among
    duplicates, the lowest IDs are matched first. IDs must be unique integers and ``match_cols``
    must be non-null. Duplicates are numbered in ID range buckets, so large groups do not cause skew.
    """
    combined_df = union_with_label("change", {"removed": old, "added": new})
    bucket_expr = f"{row_id} div {_IDS_PER_STRETCH}"
    numbered_df = with_running_total(
        combined_df, [*match_cols, "change"], row_id, bucket_expr, "1"
    )
    match_count_expr = (
        f"count(*) OVER (PARTITION BY {', '.join(match_cols)}, running_total)"
    )
    return (
        numbered_df.selectExpr("*", f"{match_count_expr} = 2 AS is_paired")
        .filter("change = 'removed' OR NOT is_paired")
        .selectExpr(*old.columns, "if(is_paired, 'kept', change) AS change")
    )
