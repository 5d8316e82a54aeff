"""Statistics that Spark lacks or defines differently, implemented as native column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    atan2,
    ceil,
    collect_list,
    cos,
    count,
    floor,
    get,
    kurtosis,
    least,
    lit,
    sequence,
    sin,
    size,
    skewness,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from fundlake.settings import TIE_DECIMALS


def round_for_ranking(value: Column | str) -> Column:
    """Round ``value`` to the precision used for ranking and tie detection."""
    return F.round(value, TIE_DECIMALS)


def relative_change(value: Column, previous: Column) -> Column:
    """Return ``value / previous - 1``, or null if ``previous`` is null or 0."""
    return try_divide(value, previous) - 1


def has_distinct_values(value: Column) -> Column:
    """Aggregate: check whether values differ. Unlike variance, this has no floating-point error."""
    return F.min(value) < F.max(value)


def sample_skewness(value: Column) -> Column:
    """Aggregate: bias-corrected skewness (G1); null for constant or fewer than three values."""
    n = count(value).cast("double")
    return when(
        (n >= 3) & has_distinct_values(value),
        skewness(value) * sqrt(n * (n - 1)) / (n - 2),
    )


def sample_excess_kurtosis(value: Column) -> Column:
    """Aggregate: bias-corrected excess kurtosis (G2); null for constant or under four values."""
    n = count(value).cast("double")
    corrected = ((n + 1) * kurtosis(value) + 6) * (n - 1) / ((n - 2) * (n - 3))
    return when((n >= 4) & has_distinct_values(value), corrected)


def collect_sorted(value: Column | str) -> Column:
    """Aggregate: collect values in ascending order. Use only with at most one row per day."""
    return sort_array(collect_list(value))


def collect_ordered_by_date(column: str) -> Column:
    """Aggregate: collect values in ``date`` order, keeping nulls. Use only with one row per day."""
    return sort_array(collect_list(struct("date", column)))[column]


def quantile(sorted_values: Column, q: float) -> Column:
    """Return the linearly interpolated value at position ``q * (n - 1)`` of an ascending array."""
    position = (size(sorted_values) - 1) * q
    lower = get(sorted_values, floor(position).cast("int"))
    upper = get(sorted_values, ceil(position).cast("int"))
    return lower + (upper - lower) * (position - floor(position))


def lower_tail_mean(values: Column, threshold: Column) -> Column:
    """Average the array values at or below ``threshold``, capped at it against rounding error."""
    tail = F.filter(values, lambda x: x <= threshold)
    total = aggregate(tail, lit(0.0), lambda acc, x: acc + x)
    return least(try_divide(total, size(tail)), threshold)


def t_angle(estimate: Column, standard_error: Column, dof: Column) -> Column:
    """Return ``atan(|t| / sqrt(dof))``, a t-statistic transform that is finite for perfect fits."""
    is_defined = (estimate != 0) | (standard_error != 0)
    return when(is_defined, atan2(F.abs(estimate), standard_error * sqrt(dof)))


def t_test_p_value(angle: Column, dof: Column) -> Column:
    """Return the two-sided t-test p-value for a :func:`t_angle` and integer degrees of freedom.

    Evaluates the finite series from Abramowitz and Stegun 26.7.3-4 in Horner form. The absolute
    error is about 1e-14, so very small p-values are not meaningful.
    """
    parity = dof % 2
    sine, cosine = sin(angle), cos(angle)
    last_term = floor(dof / 2) - 1
    series = when(last_term < 1, last_term + 1.0).otherwise(
        aggregate(
            sequence(2 * last_term + parity, 2 + parity, lit(-2)),
            lit(1.0),
            lambda acc, k: 1 + acc * (1 - sine * sine) * (k - 1) / k,
        )
    )
    central_probability = when(parity == 0, sine * series).otherwise(
        (angle + sine * cosine * series) * (2 / math.pi)
    )
    return 1 - central_probability
