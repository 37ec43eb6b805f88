"""Input fingerprints for detecting stale stored scores.

A score depends on its workbook, the facts within its date ranges, and a few *traits* of the
client's full history that are used to fit weights: the segments observed, and the measures with a
non-zero lifetime total. A run's fingerprint covers only these inputs, so a new row invalidates
only the runs whose ranges overlap its month, unless it changes a trait.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgrade.functions.arithmetic import cast_money
from shopgrade.functions.dates import month_number
from shopgrade.functions.expressions import nested_literal, aliased_columns, record
from shopgrade.operators.calendar import with_ranges
from shopgrade.operators.merging import compute_fingerprints, row_hash_expr
from shopgrade.operators.metrics import SCORECARDS
from shopgrade.operators.postings import Counters, sum_counters, encode_measures
from shopgrade.operators.stacking import union_by_name, union_with_label
from shopgrade.operators.weights import SUBSCRIBER_MEASURE, get_additive_measures
from shopgrade.operators.workbooks import Workbook
from shopgrade.plans.scoring import FEEDS_BY_SCORECARD, RUN_KEY, ScoringPlanner
from shopgrade.sources.schemas import MEASURES, SEGMENT
from shopgrade.sources.workspace import materialize

# Per-feed columns that affect a score besides the workbook's sums. The date column must be first.
_GRADING_COLUMNS = {
    "revenue_facts": ("order_date", "customer_type", "target_type"),
    "marketing_facts": ("order_date", SUBSCRIBER_MEASURE),
    "channel_spend": ("order_date", "marketing_channel", "marketing_spend"),
    "traffic_daily": ("order_date",),
    "cohort_monthly": (
        *(
            "activity_month",
            "cohort_date",
            "customer_order_number",
            "client_type_lifetime",
        ),
        *MEASURES["cohort_monthly"],
    ),
}
_SCORECARD_CLIENT_KEY = ["tree_name", "client_id"]


def compute_monthly_fingerprints(scoring: ScoringPlanner) -> DataFrame:
    """Return one row per scorecard, ``feed``, client, month end and segment, in one scan per feed.

    Each row has a ``fingerprint`` of the relevant facts and their contributions to ``traits``.
    """
    facts_by_feed = scoring.inputs.read_all(_GRADING_COLUMNS)
    feed_fingerprints = (
        _fingerprint_feed_by_month(
            feed, facts_by_feed[feed], scoring.workbook(name)
        ).withColumn("tree_name", F.lit(name))
        for name, feeds in FEEDS_BY_SCORECARD.items()
        for feed in feeds
    )
    return materialize(union_by_name(feed_fingerprints))


def with_fingerprint(
    scoring: ScoringPlanner, runs: DataFrame, monthly_fingerprints: DataFrame
) -> DataFrame:
    """Add a ``fingerprint`` column covering every input that the run's score depends on."""
    workbooks = {name: scoring.workbook(name) for name in SCORECARDS}
    digests = nested_literal(
        {name: w.digest for name, w in workbooks.items()}, "map<string, string>"
    )
    dates = runs.select("as_of").distinct()
    ranges = union_with_label(
        "tree_name",
        {name: with_ranges(dates, w.windows) for name, w in workbooks.items()},
    )
    month_offsets = (
        f"explode(sequence(0, {month_number('high')} - {month_number('low')})) AS step"
    )
    covered_months = (
        ranges.selectExpr("*", month_offsets)
        .groupBy("tree_name", "as_of")
        .agg(
            *aliased_columns(month_ends="collect_set(last_day(add_months(low, step)))")
        )
    )
    covered_fingerprints = "filter(months, m -> array_contains(month_ends, m.as_of))"
    fingerprint = F.xxhash64(
        digests[F.col("tree_name")], "traits", F.expr(covered_fingerprints)
    )
    return (
        runs.join(covered_months, ["tree_name", "as_of"], "left")
        .join(
            _aggregate_client_histories(monthly_fingerprints).hint("merge"),
            _SCORECARD_CLIENT_KEY,
            "left",
        )
        .select(*runs.columns, fingerprint.alias("fingerprint"))
    )


def _fingerprint_feed_by_month(
    feed: str, facts: DataFrame, workbook: Workbook
) -> DataFrame:
    hash_columns = sorted(
        {*_GRADING_COLUMNS[feed], *workbook.sums}.intersection(facts.columns)
    )
    trait_measures = {
        "revenue_facts": get_additive_measures(workbook),
        "marketing_facts": [SUBSCRIBER_MEASURE],
    }.get(feed, [])
    hashed = facts.select(
        "client_id",
        *hash_columns,
        *aliased_columns(fact_hash=row_hash_expr(hash_columns)),
    ).select(
        "*",
        *aliased_columns(hash_high="fact_hash >> 32", hash_low="fact_hash << 32 >> 32"),
    )
    keys = {
        "client_id": "client_id",
        "as_of": f"last_day({_GRADING_COLUMNS[feed][0]})",
        "segment": SEGMENT if feed == "revenue_facts" else "string(NULL)",
    }
    key_exprs = [f"{expr} AS {name}" for name, expr in keys.items()]
    monthly_totals = sum_counters(
        encode_measures(hashed, key_exprs, ["hash_high", "hash_low", *trait_measures]),
        *keys,
    )
    exact_total = Counters(monthly_totals).exact
    traits = [
        record(trait=f"'{name}'", amount=cast_money(exact_total(name)))
        for name in trait_measures
    ]
    traits.append(
        record(
            trait="'segment ' || segment", amount=cast_money("int(isnotnull(segment))")
        )
    )
    return monthly_totals.selectExpr(
        f"'{feed}' AS feed",
        *keys,
        f"xxhash64('{feed}', {exact_total('hash_high')}, {exact_total('hash_low')}) AS fingerprint",
        f"array({', '.join(traits)}) AS traits",
    )


def _aggregate_client_histories(monthly_fingerprints: DataFrame) -> DataFrame:
    """Aggregate ``months`` (at most one entry per month) and ``traits`` by scorecard and client."""
    by_client = monthly_fingerprints.repartition(*_SCORECARD_CLIENT_KEY)
    client_months = (
        compute_fingerprints(by_client.select(*RUN_KEY, "fingerprint"), *RUN_KEY)
        .groupBy(*_SCORECARD_CLIENT_KEY)
        .agg(
            *aliased_columns(
                months="sort_array(collect_list(struct(as_of, fingerprint)))"
            )
        )
    )
    nonzero_traits = (
        by_client.selectExpr(*_SCORECARD_CLIENT_KEY, "inline(traits)")
        .groupBy(*_SCORECARD_CLIENT_KEY, "trait")
        .agg(*aliased_columns(is_held="sum(amount) != 0"))
        .filter("is_held")
    )
    traits = compute_fingerprints(
        nonzero_traits, *_SCORECARD_CLIENT_KEY
    ).withColumnRenamed("fingerprint", "traits")
    return client_months.join(traits, _SCORECARD_CLIENT_KEY, "left")
