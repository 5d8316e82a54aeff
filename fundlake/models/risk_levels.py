"""Nearest-centroid classification of fund risk levels from price volatility."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    nullif,
    sqrt,
    struct,
    try_divide,
    when,
)

from fundlake.functions.labels import RISK_LEVELS
from fundlake.functions.statistics import quantile, collect_sorted
from fundlake.models.training import MIN_RETURNS
from fundlake.operators.dimensions import join_fund_attributes
from fundlake.runtime import checkpoint

# Quantiles of absolute daily returns. Unlike standard deviation, robust to decimal-point errors.
_FEATURES = {
    "small_move": 0.25,
    "typical_move": 0.5,
    "large_move": 0.75,
    "extreme_move": 0.9,
}


def predict_risk_levels(returns: DataFrame, funds: DataFrame) -> DataFrame:
    """Return each fund's ``stated_level`` (null if unrecognised) and ``predicted_level``.

    The prediction is the level with the nearest centroid. Each fund is excluded from its own
    level's centroid (leave-one-out), so a mismatch suggests that the stated level may be wrong.
    """
    stated_level = when(col("risk_level").isin(*RISK_LEVELS), col("risk_level"))
    features = checkpoint(
        join_fund_attributes(
            _build_volatility_features(returns), funds, "risk_level"
        ).withColumn("stated_level", stated_level)
    )
    level_totals = (
        features.filter("stated_level IS NOT NULL")
        .groupBy("stated_level")
        .agg(
            count("*").alias("funds"), *(F.sum(name).alias(name) for name in _FEATURES)
        )
        .collect()
    )
    nearest_level = (
        array_min(array(*map(_distance_to_centroid, level_totals)))["level"]
        if level_totals
        else lit(None)
    )
    return features.select(
        "amfi_code",
        "stated_level",
        nearest_level.cast("string").alias("predicted_level"),
    )


def _build_volatility_features(returns: DataFrame) -> DataFrame:
    """Build per-fund features, scaled to integers so that leave-one-out subtraction is exact."""
    abs_return = nullif(F.abs("daily_return"), lit(0.0))

    def build_feature(probability: float) -> Column:
        clipped_quantile = least(
            coalesce(quantile(col("moves"), probability), lit(0.0)), lit(1.0)
        )
        return floor(sqrt(clipped_quantile) * 1e6)

    return (
        returns.groupBy("amfi_code")
        .agg(count("*").alias("returns"), collect_sorted(abs_return).alias("moves"))
        .filter(col("returns") >= MIN_RETURNS)
        .select(
            "amfi_code",
            *(
                build_feature(probability).alias(name)
                for name, probability in _FEATURES.items()
            ),
        )
    )


def _distance_to_centroid(level: Row) -> Column:
    """Compute the squared distance to the level's leave-one-out centroid.

    Returns a ``(distance, level)`` struct, or null if the level has no other funds.
    """
    is_member = col("stated_level").eqNullSafe(level.stated_level).cast("bigint")
    peer_count = level.funds - is_member
    distance = sum(
        F.pow(
            col(name) - try_divide(level[name] - is_member * col(name), peer_count), 2
        )
        for name in _FEATURES
    )
    labelled_distance = struct(
        distance.alias("distance"), lit(level.stated_level).alias("level")
    )
    return when(peer_count > 0, labelled_distance)
