"""Vectorised money-weighted returns for cash flow schedules, computed in an Arrow UDF."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from fundlake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Annual growth factors outside this range indicate bad price data and are not reported.
GROWTH_RANGE = (0.01, 100.0)

_TOLERANCE = 1e-13


def growth_factor(amounts: Column, years_held: Column, final_value: Column) -> Column:
    """Solve ``sum(amounts * g ** years_held) == final_value`` for the annual growth factor ``g``.

    The arrays must be non-empty, with positive amounts and non-negative holding periods. Returns
    null unless there is exactly one solution in ``GROWTH_RANGE``.
    """
    return arrow_udf(_solve_growth_factors, "double")(amounts, years_held, final_value)


def _solve_growth_factors(
    amounts: pa.Array, years_held: pa.Array, final_value: pa.Array
) -> pa.Array:
    """Run Newton's method on ``log(value)`` as a function of ``log(g)``, vectorised over a batch.

    The function is increasing and convex, so iterates from the upper bound decrease monotonically
    to the root. A schedule has converged when its residual is within tolerance or floating-point
    rounding prevents further progress.
    """
    lengths = amounts.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    years = years_held.flatten().to_numpy()
    log_amounts = np.log(amounts.flatten().to_numpy())
    log_target = np.log(final_value.to_numpy())

    def residual_and_slope(log_growth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        log_values = log_amounts + years * np.repeat(log_growth, lengths)
        log_max = np.maximum.reduceat(log_values, offsets)
        values = np.exp(log_values - np.repeat(log_max, lengths))
        total = np.add.reduceat(values, offsets)
        return (
            log_max + np.log(total) - log_target,
            np.add.reduceat(values * years, offsets) / total,
        )

    lower, upper = (np.full(len(lengths), np.log(bound)) for bound in GROWTH_RANGE)
    has_duration = np.maximum.reduceat(years, offsets) > 0
    solvable = (
        has_duration
        & (residual_and_slope(lower)[0] <= 0)
        & (residual_and_slope(upper)[0] >= 0)
    )
    log_growth, active = upper, solvable
    while active.any():
        residual, slope = residual_and_slope(log_growth)
        step = np.divide(
            residual, slope, out=np.zeros_like(residual), where=active & (slope > 0)
        )
        next_estimate = np.maximum(log_growth - step, lower)
        log_growth, active = next_estimate, (residual > _TOLERANCE) & (
            next_estimate < log_growth
        )
    return pa.array(np.exp(log_growth), mask=~solvable)
