"""Workbooks: the metrics, windows, weights and bands that configure a scorecard.

Configuration is entered manually and does not grow with the data. The workbooks that a job uses are
filtered and validated in Spark, checked for size and collected to the driver. This lets a plan
read only the measures it needs and inline weights as literals instead of joining them to every row.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shopgrade.operators import tabs
from shopgrade.operators.calendar import WINDOWS
from shopgrade.operators.metrics import (
    METRICS,
    SCORECARDS,
    Metric,
    build_additive_metrics,
    get_required_sums,
)
from shopgrade.session import run_concurrently

# Per-table row limit for the workbooks in use, which bounds the size of a plan's literals.
MAX_CONFIGURATION_ROWS = 200_000


class Weight(NamedTuple):
    """The configured weight and rank of a metric or segment."""

    name: str
    weight: float
    rank: int


class GradeBand(NamedTuple):
    """The grade assigned to metric values from ``low`` up to the next band."""

    low: float
    grade: str


@dataclass(frozen=True)
class Workbook:
    """A scorecard's settings. An invalid workbook lists ``problems`` instead and grades nothing.

    Metrics and segments are sorted by rank, then by name. Bands are sorted in ascending order per
    tab and metric.
    """

    url: str | None = None
    problems: tuple[str, ...] = ()
    metrics: tuple[Weight, ...] = ()
    formulas: Mapping[str, Metric] = field(default_factory=dict)
    windows: Mapping[str, float] = field(default_factory=dict)
    segments: tuple[Weight, ...] = ()
    long_term: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    bands: Mapping[tuple[str, str], Sequence[GradeBand]] = field(default_factory=dict)

    @property
    def sums(self) -> list[str]:
        """The sums required to compute the workbook's metrics."""
        return get_required_sums(self.formulas.values())

    @property
    def digest(self) -> str:
        """A SHA-256 hash of the settings, independent of row order."""
        bands = sorted(self.bands.items())
        settings = [self.metrics, self.windows, self.segments, self.long_term, bands]
        return sha256(json.dumps(settings, sort_keys=True).encode()).hexdigest()


class Configuration:
    """Scorecard routes and the workbooks they reference.

    ``extra_measures`` returns a scorecard's numeric fact columns. It is called only when
    a workbook lists a metric that is not built in.
    """

    def __init__(
        self,
        routes: DataFrame,
        weights: DataFrame,
        bands: DataFrame,
        extra_measures: Callable[[str], Sequence[str]] = lambda scorecard: (),
    ):
        # These manually maintained tables are too small to justify a shuffle.
        self._routes, self._weights, self._bands = (
            df.coalesce(1) for df in (routes, weights, bands)
        )
        self._extra_measures = extra_measures
        first_routes_df = self._routes.groupBy("super_agent").agg(
            F.min_by("url", "route_id")
        )
        self.live_urls: dict[str, str] = dict(_collect_rows(first_routes_df))
        live_routes = [
            (name, self.live_urls[name])
            for name in SCORECARDS
            if name in self.live_urls
        ]
        self._live = dict(zip(dict(live_routes), self._open(live_routes), strict=True))

    def live(self, scorecard: str) -> Workbook:
        """Return the workbook referenced by the scorecard's first route."""
        return self._live.get(scorecard, Workbook(problems=("no_route",)))

    def trials(self, scorecard: str) -> list[Workbook]:
        """Return the scorecard's non-live workbooks: drafts and retired versions."""
        return [workbook for name, workbook in self._trials if name == scorecard]

    @cached_property
    def _trials(self) -> list[tuple[str, Workbook]]:
        routes_df = self._routes.filter(f"super_agent IN {SCORECARDS}").select(
            "super_agent", "url"
        )
        trial_routes = sorted(
            set(_collect_rows(routes_df.distinct())) - self.live_urls.items()
        )
        return [
            (name, workbook)
            for (name, _), workbook in zip(
                trial_routes, self._open(trial_routes), strict=True
            )
        ]

    def _open(self, routes: Sequence[tuple[str, str]]) -> list[Workbook]:
        url_filter = F.col("url").isin([url for _, url in routes])
        weights, bands = run_concurrently(
            [
                lambda: _collect_rows(
                    tabs.typed_weights(self._weights.filter(url_filter))
                ),
                lambda: _collect_rows(tabs.typed_bands(self._bands.filter(url_filter))),
            ]
        )
        return [
            self._workbook(scorecard, url, weights, bands) for scorecard, url in routes
        ]

    def _workbook(
        self, scorecard: str, url: str, weights: list[Row], bands: list[Row]
    ) -> Workbook:
        weights, bands = (
            [row for row in rows if row.url == url] for rows in (weights, bands)
        )
        configured_metrics = {
            row.column_name for row in weights if row.tab == tabs.METRIC_TAB
        }
        known_metrics = METRICS[scorecard]
        if configured_metrics - known_metrics.keys():
            known_metrics = (
                build_additive_metrics(self._extra_measures(scorecard)) | known_metrics
            )

        errors = {row.problem for row in weights + bands if row.problem}
        if configured_metrics - known_metrics.keys():
            errors.add("unknown_metric")
        if errors:
            return Workbook(url, tuple(sorted(errors)))

        metrics = _parse_ranked_weights(weights, tabs.METRIC_TAB, "column_name")
        windows = _parse_ranked_weights(weights, tabs.WINDOW_TAB, "date_field")
        long_term: dict[str, dict[str, float]] = {}
        for row in weights:
            if row.tab == tabs.LONG_TERM_TAB:
                long_term.setdefault(row.column_name, {})[row.date_field] = row.weight
        bands_by_key: dict[tuple[str, str], list[GradeBand]] = {}
        for row in sorted(bands, key=lambda row: row.low_interval):
            band = GradeBand(row.low_interval, row.grade)
            bands_by_key.setdefault((row.tab, row.column_name), []).append(band)
        return Workbook(
            url=url,
            metrics=metrics,
            formulas={metric.name: known_metrics[metric.name] for metric in metrics},
            windows={
                window.name: window.weight
                for window in windows
                if window.name in WINDOWS
            },
            segments=_parse_ranked_weights(weights, tabs.SEGMENT_TAB, "segment"),
            long_term=long_term,
            bands=bands_by_key,
        )


def _collect_rows(table: DataFrame) -> list[Row]:
    rows = table.take(MAX_CONFIGURATION_ROWS + 1)
    if len(rows) > MAX_CONFIGURATION_ROWS:
        raise ValueError(
            f"the configuration in use has more than {MAX_CONFIGURATION_ROWS} rows"
        )
    return rows


def _parse_ranked_weights(
    rows: Sequence[Row], tab: str, key: str
) -> tuple[Weight, ...]:
    weights = (
        Weight(row[key], row.weight, row.weight_rank) for row in rows if row.tab == tab
    )
    return tuple(sorted(weights, key=lambda weight: (weight.rank, weight.name)))
