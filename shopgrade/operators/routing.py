"""Validate scorecard requests and route them to their workbooks."""

from pyspark.sql import DataFrame

from shopgrade.functions import cells
from shopgrade.functions.expressions import nested_literal
from shopgrade.operators.metrics import SCORECARDS
from shopgrade.operators.workbooks import Configuration
from shopgrade.sources.schemas import DIMENSIONS

ACCEPTED = "status = 'accepted'"
REJECTED = "status != 'accepted'"
UNFILTERED = f"{ACCEPTED} AND NOT filtered"
FILTERED = f"{ACCEPTED} AND filtered"


def route_requests(requests: DataFrame, configuration: Configuration) -> DataFrame:
    """Add ``as_of``, ``url``, ``filtered`` and ``status`` to each request, without a shuffle.

    Cohort facts have no dimensions, so filters on a cohort request are ignored.
    """
    routes = {
        name: {"url": url, "problem": _get_route_error(configuration, name)}
        for name, url in configuration.live_urls.items()
    }
    is_valid_dimension = f"coalesce(entry.column_name IN {DIMENSIONS}, false)"
    return (
        requests.withColumn(
            "routes",
            nested_literal(routes, "map<string, struct<url: string, problem: string>>"),
        )
        .selectExpr(
            "* EXCEPT (routes)",
            f"{cells.date('input_date')} AS as_of",
            "routes[tree_name] AS route",
            "coalesce(size(filters) > 0, false) AND tree_name != 'cohort' AS filtered",
        )
        .selectExpr(
            "* EXCEPT (route)",
            "route.url AS url",
            f"""CASE WHEN route IS NULL THEN 'no_route'
                     WHEN route.problem IS NOT NULL THEN route.problem
                     WHEN filtered AND NOT forall(filters, entry -> {is_valid_dimension})
                          THEN 'bad_filter'
                     WHEN as_of IS NULL THEN 'bad_date'
                     ELSE 'accepted' END AS status""",
        )
    )


def _get_route_error(configuration: Configuration, scorecard: str) -> str | None:
    if scorecard not in SCORECARDS:
        return "unknown_tree"
    return "bad_config" if configuration.live(scorecard).problems else None
