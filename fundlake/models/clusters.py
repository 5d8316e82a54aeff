"""Cluster funds into peer groups by historical return and risk."""

from __future__ import annotations

import sys

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    least,
    lit,
    stddev_pop,
    stddev_samp,
    when,
)

from fundlake.functions.statistics import has_distinct_values
from fundlake.models.training import (
    MIN_RETURNS,
    assemble_features,
    repartition_deterministically,
)
from fundlake.runtime import checkpoint
from fundlake.settings import DEFAULT_CONVENTIONS, AnnualisationConventions

FEATURE_COLUMNS = ("annual_return", "volatility", "max_drawdown")


def cluster_funds_by_risk(
    panel_df: DataFrame,
    num_clusters: int = 5,
    conventions: AnnualisationConventions = DEFAULT_CONVENTIONS,
    seed: int = 0,
) -> DataFrame:
    """Return each fund's ``FEATURE_COLUMNS`` and k-means ``cluster``, fitted on their z-scores."""
    metrics_df = checkpoint(
        panel_df.groupBy("amfi_code")
        .agg(
            count("daily_return").alias("returns"),
            (avg("daily_return") * conventions.periods_per_year).alias("annual_return"),
            (stddev_samp("daily_return") * conventions.volatility_scale).alias(
                "volatility"
            ),
            F.min("drawdown").alias("max_drawdown"),
        )
        .filter(col("returns") >= MIN_RETURNS)
        .drop("returns")
    )
    max_abs_exprs = (F.max(F.abs(_clamp_to_finite(name))) for name in FEATURE_COLUMNS)
    fund_count, *max_abs_values = metrics_df.agg(count("*"), *max_abs_exprs).first()
    if fund_count == 0:
        return metrics_df.withColumn("cluster", lit(0))
    # Scale each feature by its maximum absolute value so that squaring cannot overflow.
    scaled_features = [
        _clamp_to_finite(name) / (max_abs or 1.0)
        for name, max_abs in zip(FEATURE_COLUMNS, max_abs_values)
    ]
    feature_stats = metrics_df.agg(*map(_mean_and_stddev, scaled_features)).first()
    standardised = (
        coalesce((value - mean) / stddev, lit(0.0))
        for value, (mean, stddev) in zip(scaled_features, feature_stats)
    )
    features_df = metrics_df.select("*", assemble_features(standardised))
    # The block solver fails when there are fewer distinct funds than clusters.
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=200,
        tol=1e-9,
        solver="row",
        predictionCol="cluster",
    )
    model = kmeans.fit(
        repartition_deterministically(features_df, "amfi_code", fund_count)
    )
    return model.transform(features_df).drop("features")


def _mean_and_stddev(value: Column) -> Column:
    """Aggregate to ``[mean, stddev]``. The standard deviation is null for a constant feature."""
    return array(avg(value), when(has_distinct_values(value), stddev_pop(value)))


def _clamp_to_finite(column_name: str) -> Column:
    """Replace values that overflowed to positive infinity or NaN with the largest finite double."""
    return least(column_name, lit(sys.float_info.max))
