"""Feature assembly and deterministic partitioning for reproducible model training."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

# Minimum number of daily returns for a fund to be included in training or prediction.
MIN_RETURNS = 30

_ROWS_PER_TASK = 200_000
_MIN_TASKS = 4


def assemble_features(features: Iterable[Column | str]) -> Column:
    """Assemble numeric columns into the ``features`` vector expected by Spark ML estimators."""
    return array_to_vector(array(*features).cast("array<double>")).alias("features")


def repartition_deterministically(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition and sort each partition by ``key``, independently of cluster configuration."""
    num_partitions = max(_MIN_TASKS, math.ceil(row_count / _ROWS_PER_TASK))
    return df.repartition(num_partitions, key).sortWithinPartitions(key)
