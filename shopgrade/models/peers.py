"""Cluster clients into peer groups by their marketing economics."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from shopgrade.functions.arithmetic import total
from shopgrade.functions.expressions import aliased_columns, create_small_table
from shopgrade.operators.metrics import MARKETING_METRICS, Metric
from shopgrade.session import run_concurrently
from shopgrade.sources.inputs import Inputs
from shopgrade.sources.outputs import Outputs
from shopgrade.sources.workspace import materialize

NUM_PEER_GROUPS = 5
FEATURES = {
    name: MARKETING_METRICS[name] for name in ("marketing_spend_ratio", "cpa", "cts")
} | {"new_revenue_share": Metric("{new_customers_revenue}", "{order_revenue}")}

# k-means only finds a local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 4

_MODEL_SCHEMA = (
    "features array<string>, scales array<double>, means array<array<double>>"
)


def client_peer_groups(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster clients into five peer groups using k-means on standardized marketing features.

    Publishes the scale factors and centroids as ``peer_group_model`` for ``assign_peer_groups``.
    """
    client_features = materialize(
        client_economics(Inputs(spark, input_dir).read("marketing_facts"))
    )
    inverse_stddev = "if(min({0}) < max({0}), 1 / stddev_pop({0}), 0D)"
    scales = list(
        client_features.selectExpr(*map(inverse_stddev.format, FEATURES)).first()
    )
    params = {
        "features": list(FEATURES),
        "scales": scales,
        "means": _fit_cluster_centers(client_features, scales),
    }
    model = create_small_table(spark, [params], _MODEL_SCHEMA)
    return assign_peer_groups(
        client_features, Outputs(spark, output_dir).publish("peer_group_model", model)
    )


def client_economics(facts: DataFrame) -> DataFrame:
    """Compute each client's features over its full marketing history."""
    features = {name: metric.value(total) for name, metric in FEATURES.items()}
    return facts.groupBy("client_id").agg(*aliased_columns(**features))


def assign_peer_groups(client_features: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each client the ``peer_group`` of the nearest centroid in a stored model."""
    params = model.first()
    scaled_features = _scaled_feature_exprs(params.scales)
    distances = ", ".join(
        " + ".join(
            f"pow({x} - ({coord!r}D), 2)"
            for x, coord in zip(scaled_features, centroid, strict=True)
        )
        for centroid in params.means
    )
    return client_features.selectExpr(
        "*", f"array({distances or '0D'}) AS distances"
    ).selectExpr(
        "* EXCEPT (distances)",
        "int(array_position(distances, array_min(distances)) - 1) AS peer_group",
    )


def _scaled_feature_exprs(scales: Sequence[float]) -> list[str]:
    return [
        f"{name} * {scale!r}D" for name, scale in zip(FEATURES, scales, strict=True)
    ]


def _fit_cluster_centers(
    client_features: DataFrame, scales: Sequence[float]
) -> list[list[float]]:
    points = client_features.selectExpr(
        f"array({', '.join(_scaled_feature_exprs(scales))}) AS point"
    )
    distinct_points = points.distinct().take(NUM_PEER_GROUPS + 1)
    if len(distinct_points) <= NUM_PEER_GROUPS:
        return sorted(row.point for row in distinct_points)

    vectors = points.select(array_to_vector("point").alias("features"))
    estimators = [
        KMeans(k=NUM_PEER_GROUPS, seed=n, initSteps=NUM_PEER_GROUPS, maxIter=100)
        for n in range(_NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        partial(estimator.fit, vectors) for estimator in estimators
    )
    best_model = min(
        models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost)
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())
