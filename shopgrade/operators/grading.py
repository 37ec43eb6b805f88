"""Grade metric rows against their bands and aggregate them into scores."""

from pyspark.sql import DataFrame

from shopgrade.functions.expressions import nested_literal, aliased_columns
from shopgrade.functions.grades import GRADE_POINTS
from shopgrade.operators.workbooks import Workbook

# A drop to zero is treated as missing data: the row is excluded and its weight is not reassigned.
DROPPED_TO_ZERO = "currentvalue = 0 AND comparison_value != 0"

_GRADE_BANDS_TYPE = (
    "struct<lows: array<double>, letters: array<string>, points: array<double>>"
)


def with_grade(
    df: DataFrame,
    workbook: Workbook,
    tab: str,
    value_col: str,
    grade_col: str = "grade",
) -> DataFrame:
    """Add the letter grade for ``value_col``, and its points as ``<grade_col>_points``.

    Both are null below the metric's lowest band; points are also null for an unknown letter. Each
    metric's bands are padded to the same length and concatenated into a literal, so a binary
    search finds the band in a few comparisons without a join.
    """
    bands_by_metric = [
        workbook.bands.get((tab, name), ()) for name in workbook.formulas
    ]
    depth = max(map(len, bands_by_metric), default=0).bit_length()
    empty_band = (None, None)
    padded_bands = []
    for bands in bands_by_metric:
        padded_bands += [empty_band, *bands] + [empty_band] * (
            2**depth - 1 - len(bands)
        )
    band_lookup = {
        "lows": [lower_bound for lower_bound, _ in padded_bands],
        "letters": [letter for _, letter in padded_bands],
        "points": [GRADE_POINTS.get(letter) for _, letter in padded_bands],
    }
    # Each step determines one index bit. Bitwise OR is far cheaper than overflow-checked addition.
    search_exprs = {f"rung_{depth}": f"shiftleft(metric_no, {depth})"}
    for level in reversed(range(depth)):
        current_idx = f"rung_{level + 1}"
        probe_idx = f"rung_{level + 1} | {2**level}"
        search_exprs[f"rung_{level}"] = (
            f"if(get(ladder.lows, {probe_idx}) <= {value_col}, {probe_idx}, {current_idx})"
        )
    return (
        df.withColumn("ladder", nested_literal(band_lookup, _GRADE_BANDS_TYPE))
        .select("*", *aliased_columns(**search_exprs))
        .selectExpr(
            f"* EXCEPT (ladder, {', '.join(search_exprs)})",
            f"get(ladder.letters, rung_0) AS {grade_col}",
            f"get(ladder.points, rung_0) AS {grade_col}_points",
        )
    )


def exclude_dropped_to_zero(df: DataFrame) -> DataFrame:
    """Exclude metrics that dropped to zero from scoring. Rows that are 0 in both ranges are kept."""
    return df.filter(f"NOT ({DROPPED_TO_ZERO})")


def score_runs(runs: DataFrame, detail_df: DataFrame, **agg_exprs: str) -> DataFrame:
    """Compute ``score``, ``detail_rows`` and any extra aggregates for each run.

    The score is the sum of weighted points and is not normalized by the total weight. All
    aggregates are 0 for a run without detail rows.
    """
    agg_exprs = {"score": "sum(math_eval)", "detail_rows": "count(*)"} | agg_exprs
    scores_df = detail_df.groupBy(*runs.columns).agg(*aliased_columns(**agg_exprs))
    return runs.join(scores_df, runs.columns, "left").fillna(0, list(agg_exprs))
