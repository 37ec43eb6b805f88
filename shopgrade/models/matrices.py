"""Aggregate a large DataFrame into a small matrix of sums."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shopgrade.functions import kernels
from shopgrade.functions.expressions import aliased_columns


def sum_over_rows(
    df: DataFrame,
    batch_to_array: Callable[[pd.DataFrame], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Compute a fixed-shape array per batch on the executors and return the element-wise sum."""
    partial_sums = df.mapInPandas(
        partial(kernels.summed_cells, batch_to_array), "cell long, value double"
    )
    cell_sums = (
        partial_sums.groupBy("cell").agg(*aliased_columns(value="sum(value)")).toArrow()
    )
    result = np.zeros(shape)
    result.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return result
