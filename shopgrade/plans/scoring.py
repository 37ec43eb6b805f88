"""Query plans for the revenue, marketing and cohort scorecards over one input directory."""

from collections import ChainMap
from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from shopgrade.operators import cohort, marketing, revenue
from shopgrade.operators.calendar import BOUND_COLUMNS, with_windows
from shopgrade.operators.grading import exclude_dropped_to_zero
from shopgrade.operators.ledger import PrefixSumTable
from shopgrade.operators.metrics import SCORECARDS
from shopgrade.operators.postings import sum_counters
from shopgrade.operators.routing import UNFILTERED, route_requests
from shopgrade.operators.stacking import union_by_name, union_with_label
from shopgrade.operators.stretches import (
    are_few,
    compact_daily_counters,
    filter_to_run_clients,
    aggregate_for_runs,
)
from shopgrade.operators.workbooks import Configuration, Workbook
from shopgrade.session import run_concurrently
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.workspace import materialize

RUN_KEY = ("tree_name", "client_id", "as_of")

OPERATORS = {"revenue": revenue, "marketing": marketing, "cohort": cohort}

# Input feeds for each scorecard. The primary feed is listed first.
FEEDS_BY_SCORECARD = {
    "revenue": ("revenue_facts",),
    "marketing": ("marketing_facts", "channel_spend", "traffic_daily"),
    "cohort": ("cohort_monthly",),
}

# Builds a DataFrame from a scorecard's name and its runs.
ScorecardBuilder = Callable[[str, DataFrame], DataFrame]


class ScoringPlanner:
    """Builds scorecard plans for any set of runs. A run is a client and an ``as_of`` date."""

    def __init__(self, inputs: Inputs, configuration: Configuration | None = None):
        self.inputs = inputs
        self.configuration = configuration or self._load_configuration()
        self._few_runs: list[DataFrame] = []

    @classmethod
    def open(cls, spark: SparkSession, input_dir: str) -> Self:
        """Create a planner for an input directory, loading and validating its configuration."""
        return cls(Inputs(spark, input_dir))

    def narrowed(self, feed_filter: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a planner with the same configuration and ``feed_filter`` applied to each feed."""
        return type(self)(replace(self.inputs, narrow=feed_filter), self.configuration)

    def workbook(self, scorecard: str) -> Workbook:
        """Return the scorecard's live workbook."""
        return self.configuration.live(scorecard)

    @cached_property
    def requests(self) -> DataFrame:
        """All requests, each with its date, workbook and status."""
        return route_requests(self.inputs.read("run_requests"), self.configuration)

    @cached_property
    def requested(self) -> DataFrame:
        """The distinct runs of accepted, unfiltered requests, materialized and counted once."""
        runs_df = materialize(
            self.requests.filter(UNFILTERED).select(*RUN_KEY).distinct()
        )
        if are_few(runs_df):
            self._few_runs = [
                filter_runs_by_scorecard(runs_df, name) for name in SCORECARDS
            ]
        return runs_df

    def runs(self, scorecard: str) -> DataFrame:
        """Return the requested runs for one scorecard."""
        return filter_runs_by_scorecard(self.requested, scorecard)

    def calendar(self, scorecard: str, runs_df: DataFrame) -> DataFrame:
        """Return the date windows that each run is graded on."""
        windows_df = with_windows(runs_df, self.workbook(scorecard).windows)
        return windows_df.select(*runs_df.columns, "date_field", *BOUND_COLUMNS)

    def history(
        self, scorecard: str, runs_df: DataFrame, *workbooks: Workbook
    ) -> PrefixSumTable | DataFrame:
        """Pre-aggregate the facts that ``grade`` needs for these runs' clients and workbooks."""
        facts_df = self.inputs.read(FEEDS_BY_SCORECARD[scorecard][0])
        measures = sorted({name for workbook in workbooks for name in workbook.sums})
        windows = ChainMap(*(workbook.windows for workbook in workbooks))
        if scorecard == "revenue":
            daily_df = self._sum_for(
                revenue.encode_revenue_facts(facts_df, measures),
                runs_df,
                windows,
                "segment",
            )
            return revenue.build_revenue_prefix_sums(daily_df, runs_df)
        if scorecard == "marketing":
            daily_df = filter_to_run_clients(
                sum_counters(
                    marketing.encode_marketing_facts(facts_df, measures),
                    *marketing.DAILY_KEY,
                ),
                runs_df,
            )
            daily_df = marketing.with_traffic(
                daily_df, self.inputs.read("traffic_daily")
            )
            return PrefixSumTable.build(
                compact_daily_counters(
                    daily_df, runs_df, windows, self._known_few(runs_df)
                )
            )
        return filter_to_run_clients(
            cohort.aggregate_cohort_spans(facts_df, measures), runs_df
        )

    def spend_mix(self, runs_df: DataFrame, workbook: Workbook) -> DataFrame:
        """Compute the channel spend mix for marketing runs."""
        spend_df = marketing.encode_channel_spend(self.inputs.read("channel_spend"))
        daily_df = self._sum_for(
            spend_df, runs_df, workbook.windows, "marketing_channel"
        )
        return marketing.spend_mix(daily_df, runs_df, workbook)

    def graded(self, scorecard: str, runs_df: DataFrame) -> DataFrame:
        """Return all rows of a scorecard, including metrics that dropped to zero."""
        workbook = self.workbook(scorecard)
        tasks = [partial(self._grade, scorecard, runs_df, workbook)]
        if scorecard == "marketing":
            tasks.append(partial(self.spend_mix, runs_df, workbook))
        return union_by_name(run_concurrently(tasks))

    def detail(self, scorecard: str, runs_df: DataFrame) -> DataFrame:
        """Return the scorecard rows to publish, excluding metrics that dropped to zero."""
        return exclude_dropped_to_zero(self.graded(scorecard, runs_df))

    def metrics(
        self,
        scorecard: str,
        runs_df: DataFrame,
        workbook_override: Workbook | None = None,
    ) -> DataFrame:
        """Return the detail rows needed for scoring, omitting the zero-weight spend mix."""
        return exclude_dropped_to_zero(
            self._grade(
                scorecard, runs_df, workbook_override or self.workbook(scorecard)
            )
        )

    def summarize(
        self,
        build_summary: ScorecardBuilder,
        runs_df: DataFrame | None = None,
        scorecards: Collection[str] = SCORECARDS,
    ) -> DataFrame:
        """Compute a summary of each scorecard's runs, defaulting to the requested runs.

        The scorecards run as separate jobs because a single combined plan is slow to re-optimize.
        """
        runs_df = self.requested if runs_df is None else runs_df
        return build_per_scorecard(
            runs_df, lambda name, df: materialize(build_summary(name, df)), scorecards
        )

    def recent_cohorts(self, runs_df: DataFrame) -> DataFrame:
        """Return the recent cohorts of the clients in ``runs_df``."""
        return filter_to_run_clients(
            cohort.recent_cohorts(self.inputs.read("cohort_monthly")), runs_df
        )

    def _sum_for(
        self,
        encoded_df: DataFrame,
        runs_df: DataFrame,
        windows: Mapping[str, float],
        series_column: str,
    ) -> DataFrame:
        return aggregate_for_runs(
            encoded_df, runs_df, windows, series_column, self._known_few(runs_df)
        )

    def _known_few(self, runs_df: DataFrame) -> bool:
        return any(map(runs_df.sameSemantics, self._few_runs))

    def _grade(
        self, scorecard: str, runs_df: DataFrame, workbook: Workbook
    ) -> DataFrame:
        return OPERATORS[scorecard].grade(
            self.history(scorecard, runs_df, workbook), runs_df, workbook
        )

    def _load_configuration(self) -> Configuration:
        tables = self.inputs.read_all(
            ["scorecard_routes", "config_weights", "config_bands"]
        )
        return Configuration(*tables.values(), self._extra_measures)

    def _extra_measures(self, scorecard: str) -> list[str]:
        feed = FEEDS_BY_SCORECARD[scorecard][0]
        try:
            schema = self.inputs.read(feed).schema
        except FileNotFoundError:
            return []
        numeric_columns = (
            field.name for field in schema if isinstance(field.dataType, NumericType)
        )
        return [name for name in numeric_columns if name.isidentifier()]


def filter_runs_by_scorecard(runs_df: DataFrame, scorecard: str) -> DataFrame:
    """Filter runs to one scorecard and drop the ``tree_name`` column."""
    return runs_df.filter(f"tree_name = '{scorecard}'").drop("tree_name")


def build_per_scorecard(
    runs_df: DataFrame,
    build: ScorecardBuilder,
    scorecards: Collection[str] = SCORECARDS,
) -> DataFrame:
    """Call ``build`` on each scorecard's runs concurrently and union the results."""
    results = run_concurrently(
        partial(build, name, filter_runs_by_scorecard(runs_df, name))
        for name in scorecards
    )
    return union_with_label("tree_name", dict(zip(scorecards, results, strict=True)))
