"""Connected components of a graph with no edges between clients.

Each task first contracts its local edges, which resolves every client that fits in a single task.
Larger clients span several tasks and converge through alternating large-star and small-star steps
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Paths shrink geometrically,
the edge count never grows, and a node's neighbours never have to be collected in one task.
"""

from functools import partial

from pyspark.sql import DataFrame

from shopgrade.functions import kernels
from shopgrade.functions.expressions import aliased_columns
from shopgrade.operators.skew import with_group_aggregates
from shopgrade.sources.workspace import materialize

MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(
    edges: DataFrame, max_edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each node with its ``component``, the minimum node ID it is connected to.

    ``edges`` has the columns ``client_id``, ``node`` and ``neighbour``. Node IDs must be unique
    across clients. The root (minimum node) of each component is omitted from the result.
    """
    # Materialize because range partitioning reads its input twice, first to sample it.
    partitioned_edges = materialize(
        edges.where("node != neighbour")
    ).repartitionByRange("client_id", "node")
    contracted_edges = materialize(
        partitioned_edges.sortWithinPartitions("client_id").mapInPandas(
            partial(kernels.contract_edges, max_edges_in_memory),
            "client_id string, high long, low long",
        )
    )
    converged_edges = contracted_edges.select("high", "low")
    if not _find_unconverged_nodes(contracted_edges, "client_id").isEmpty():
        pending_clients = materialize(
            _find_unconverged_nodes(contracted_edges, "client_id")
            .select("client_id")
            .distinct()
        )
        converged_edges, pending_edges = (
            contracted_edges.join(pending_clients, "client_id", how).select(
                "high", "low"
            )
            for how in ("left_anti", "left_semi")
        )
        while not _find_unconverged_nodes(pending_edges).isEmpty():
            pending_edges = materialize(
                _small_star(materialize(_large_star(pending_edges)))
            )
        converged_edges = converged_edges.unionByName(pending_edges)
    return converged_edges.selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, other)"
    )
    edges_with_min = with_group_aggregates(
        symmetric_edges, ["node"], "other", lowest=("min", "least(node, other)")
    )
    return edges_with_min.where("other > node").selectExpr(
        "other AS high", "lowest AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = with_group_aggregates(
        edges, ["high"], "low", lowest=("min", "low")
    )
    return edges_with_min.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _find_unconverged_nodes(edges: DataFrame, *keys: str) -> DataFrame:
    """Return nodes with an outgoing edge and a degree above 1. A converged graph has none."""
    endpoints = edges.selectExpr(
        *keys, "posexplode(array(low, high)) AS (points, node)"
    )
    degrees = endpoints.groupBy(*keys, "node").agg(
        *aliased_columns(pointing="max(points)", links="count(*)")
    )
    return degrees.where("pointing = 1 AND links > 1")
