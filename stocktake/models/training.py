"""Helpers for reproducible model training."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 20_000

# Predictions are rounded to this many decimals, much coarser than the floating-point error of parallel sums.
DECIMALS = 6


def repartition_deterministically(
    df: DataFrame, unique_key: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort ``row_count`` rows by ``unique_key``, independently of the cluster and file layout.

    MLlib seeds its random number generator per partition and sums in row order.
    """
    num_partitions = max(1, math.ceil(row_count / ROWS_PER_PARTITION))
    return df.repartition(num_partitions, *unique_key).sortWithinPartitions(*unique_key)
