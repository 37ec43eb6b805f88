"""NumPy kernels that run on executors, on rows that Spark has aggregated and partitioned."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

RESAMPLES = 2_000
RIDGE_PENALTY = 1.0

# Budgets are based on the latest quarter, and may at most halve or double a channel's spend.
BUDGET_DAYS = 91
LEAST_SCALE, GREATEST_SCALE = 0.5, 2.0


def contract_edges(
    limit: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Contract each chunk of about ``limit`` edges into star graphs, preserving connectivity."""
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _to_star_edges(pd.concat(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pd.concat(buffer))


def _to_star_edges(edges: pd.DataFrame) -> pd.DataFrame:
    endpoints = edges[["node", "neighbour"]].to_numpy().ravel()
    nodes, first_seen, node_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (
        (left := roots[node_indices[::2]]) != (right := roots[node_indices[1::2]])
    ).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    client_ids = edges["client_id"].to_numpy()[first_seen // 2]
    star_edges = pd.DataFrame(
        {"client_id": client_ids, "high": nodes, "low": nodes[roots]}
    )
    return star_edges[star_edges["high"] != star_edges["low"]]


def summed_cells(
    array_of: Callable[[pd.DataFrame], np.ndarray], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Sum ``array_of`` over a partition's batches and yield the non-zero cells by flat index."""
    totals = np.ravel(sum((array_of(batch) for batch in batches if len(batch)), 0.0))
    cells = np.flatnonzero(totals)
    yield pd.DataFrame({"cell": cells, "value": totals[cells]})


def second_moments(cells: int, examples: pd.DataFrame) -> np.ndarray:
    """Compute the Gram matrix of (cell points..., outcome, 1) over a batch of examples."""
    counts = examples["cells"].map(len).to_numpy()
    row_indices = np.repeat(np.arange(len(examples)), counts)
    matrix = np.zeros((len(examples), cells + 2))
    np.add.at(
        matrix,
        (row_indices, np.concatenate(examples["cells"].array)),
        np.concatenate(examples["points"].array),
    )
    matrix[:, -2], matrix[:, -1] = examples["outcome"], 1
    return matrix.T @ matrix


def bootstrap_ratios(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each row's daily revenue and spend with a bootstrap interval for their ratio.

    The bounds are the 5th and 95th percentiles. Resampling depends only on the number of days,
    which makes them reproducible.
    """
    for batch in batches:
        for days, group in batch.groupby("days"):
            sample_indices = np.random.default_rng(days).integers(
                days, size=(days, RESAMPLES)
            )
            weights = np.zeros((days, RESAMPLES))
            np.add.at(weights, (sample_indices, np.arange(RESAMPLES)), 1)
            revenue, spend = (
                np.stack(group[name].array) for name in ("revenue", "spend")
            )
            low, high = np.percentile(
                (revenue @ weights) / (spend @ weights), [5, 95], axis=1
            )
            yield group.drop(columns=["revenue", "spend"]).assign(
                mer_low=low, mer_high=high
            )


def channel_effects(days: pd.DataFrame) -> pd.DataFrame:
    """Fit a ridge regression of one client's daily new customers on sqrt(spend) per channel."""
    customers = days.groupby("days_ago")["new_customers"].first()
    spend = (
        days.dropna(subset="marketing_channel")
        .pivot(index="days_ago", columns="marketing_channel", values="spend")
        .reindex(customers.index)
        .fillna(0)
    )
    x = np.sqrt(spend.to_numpy(float))
    y = customers.to_numpy(float)
    x_centred = x - x.mean(axis=0)
    penalised_gram = x_centred.T @ x_centred + RIDGE_PENALTY * np.eye(x.shape[1])
    coefficients = np.linalg.solve(penalised_gram, x_centred.T @ (y - y.mean()))
    is_recent = customers.index < BUDGET_DAYS
    return pd.DataFrame(
        {
            "client_id": days["client_id"].iloc[0],
            "marketing_channel": spend.columns,
            "intercept": y.mean() - x.mean(axis=0) @ coefficients,
            "coefficient": coefficients,
            "attributed_customers": coefficients * x.sum(axis=0),
            "current_spend": spend.to_numpy(float)[is_recent].sum(axis=0),
            "current_customers": coefficients.clip(0) * x[is_recent].sum(axis=0),
        }
    )


def best_budget(days: pd.DataFrame) -> pd.DataFrame:
    """Add the ``scale`` per channel that maximizes one client's new customers at equal total spend.

    With square-root returns, marginal returns are equal across channels when each scale is
    proportional to the channel's squared yield. Bisection finds the factor that uses the full budget.
    """
    channels = channel_effects(days).query("current_spend > 0")
    spend = channels["current_spend"].to_numpy()
    squared_yields = (channels["current_customers"].to_numpy() / spend).clip(1e-15) ** 2
    low, high = -200.0, 200.0
    for _ in range(60):
        mid = (low + high) / 2
        scales = (squared_yields * 2**mid).clip(LEAST_SCALE, GREATEST_SCALE)
        low, high = (low, mid) if scales @ spend > spend.sum() else (mid, high)
    return channels.assign(scale=scales)
