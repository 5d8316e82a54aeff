"""Per-fund growth, return distribution and risk-adjusted return metrics.

Each group of metrics is a list of aggregate expressions over the daily panel, so a job can compute
any combination of them in a single pass instead of joining one result per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    inline,
    least,
    lit,
    median,
    stddev_samp,
    struct,
    try_divide,
    when,
    width_bucket,
)

from fundlake.functions.statistics import (
    sample_excess_kurtosis,
    sample_skewness,
    has_distinct_values,
)
from fundlake.operators.benchmarks import index_return_column, with_index_returns
from fundlake.settings import (
    DEFAULT_CONVENTIONS,
    TRACKED_INDICES,
    AnnualisationConventions,
)

HORIZONS = (1, 3, 5)

# Maps each return summary column to its aggregate function.
SUMMARY_AGGREGATES = {
    "observations": count,
    "mean_return": avg,
    "std_return": stddev_samp,
    "min_return": F.min,
    "max_return": F.max,
}
DISTRIBUTION_COLUMNS = (
    "observations",
    "mean_return",
    "median_return",
    "std_return",
    "min_return",
    "max_return",
    "skewness",
    "excess_kurtosis",
)


def cagr_aggregates(horizons: Sequence[int] = HORIZONS) -> list[Column]:
    """Build ``cagr_<years>y`` aggregates: compound annual growth up to each fund's last date.

    A history shorter than the horizon is still annualised over the full horizon.
    """
    if min(horizons) <= 0:
        raise ValueError(
            f"Horizons must be positive numbers of years, got {list(horizons)}"
        )
    aggregates = []
    for years in horizons:
        start_nav = f"min_by(nav, date) FILTER (WHERE date >= add_months(last_date, {-12 * years}))"
        cagr = f"pow(max_by(nav, date) / {start_nav}, 1 / {years}) - 1"
        aggregates.append(expr(f"{cagr} AS cagr_{years}y"))
    return aggregates


def summary_aggregates() -> list[Column]:
    """Build count, mean, sample standard deviation, min and max aggregates of daily returns."""
    return [
        agg_func("daily_return").alias(name)
        for name, agg_func in SUMMARY_AGGREGATES.items()
    ]


def distribution_aggregates() -> list[Column]:
    """Build exact median, skewness and excess kurtosis aggregates of daily returns."""
    returns = col("daily_return")
    return [
        median(returns).alias("median_return"),
        sample_skewness(returns).alias("skewness"),
        sample_excess_kurtosis(returns).alias("excess_kurtosis"),
    ]


def ratio_aggregates(
    conventions: AnnualisationConventions = DEFAULT_CONVENTIONS,
) -> list[Column]:
    """Build ``sharpe_ratio`` and ``sortino_ratio`` aggregates; null unless volatility is positive.

    The Sortino ratio uses the standard deviation of the negative returns about their own mean.
    """
    returns = col("daily_return")
    excess_return = (
        avg(returns) * conventions.periods_per_year - conventions.risk_free_rate
    )

    def compute_ratio(values: Column) -> Column:
        volatility = stddev_samp(values) * conventions.volatility_scale
        return when(has_distinct_values(values), try_divide(excess_return, volatility))

    return [
        compute_ratio(returns).alias("sharpe_ratio"),
        compute_ratio(when(returns < 0, returns)).alias("sortino_ratio"),
    ]


def tracking_error_aggregates(
    indices: Sequence[str] = TRACKED_INDICES,
    conventions: AnnualisationConventions = DEFAULT_CONVENTIONS,
) -> list[Column]:
    """Build ``tracking_error_<index>`` aggregates: annualised volatility of active returns."""
    return [
        (
            stddev_samp(col("daily_return") - col(index_return_column(index)))
            * conventions.volatility_scale
        ).alias(f"tracking_error_{index.lower()}")
        for index in indices
    ]


def compound_growth(panel: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Compute each fund's CAGR, as a fraction, over the given horizons in years."""
    return panel.groupBy("amfi_code").agg(*cagr_aggregates(horizons))


def sharpe_sortino(
    returns: DataFrame, conventions: AnnualisationConventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Compute each fund's annualised Sharpe and Sortino ratios."""
    return returns.groupBy("amfi_code").agg(*ratio_aggregates(conventions))


def tracking_error(
    returns: DataFrame,
    index_closes: DataFrame,
    indices: Sequence[str] = TRACKED_INDICES,
    conventions: AnnualisationConventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Compute each fund's tracking error per index; null with fewer than two common dates."""
    joined = with_index_returns(returns, index_closes, indices)
    return joined.groupBy("amfi_code").agg(
        *tracking_error_aggregates(indices, conventions)
    )


def return_summary(returns: DataFrame) -> DataFrame:
    """Compute summary statistics of each fund's returns as a sanity check on its prices."""
    return returns.groupBy("amfi_code").agg(*summary_aggregates())


def return_distribution(returns: DataFrame) -> DataFrame:
    """Compute the :func:`return_summary` metrics plus exact median, skewness and excess kurtosis."""
    metrics = returns.groupBy("amfi_code").agg(
        *summary_aggregates(), *distribution_aggregates()
    )
    return metrics.select("amfi_code", *DISTRIBUTION_COLUMNS)


def return_histogram(returns: DataFrame, bins: int = 50) -> DataFrame:
    """Count each fund's returns in equal-width bins numbered from 1, omitting empty bins.

    Bins span the fund's range of returns, and only the last includes its upper edge. A fund with a
    single distinct value has only bin 1.
    """
    if bins < 1:
        raise ValueError(f"bins must be positive, got {bins}")
    fund_window = Window.partitionBy("amfi_code")
    min_return = col("lowest")
    max_return = col("highest")
    bin_number = col("bin")
    bucket = coalesce(
        width_bucket("daily_return", min_return, max_return, lit(bins)), lit(1)
    )

    def get_bin_edge(edge_index: Column) -> Column:
        edge = min_return + edge_index * (max_return - min_return) / bins
        return when(edge_index == bins, max_return).otherwise(edge)

    return (
        returns.withColumn("lowest", F.min("daily_return").over(fund_window))
        .withColumn("highest", F.max("daily_return").over(fund_window))
        .withColumn("bin", least(bucket, lit(bins)).cast("int"))
        .groupBy("amfi_code", min_return, max_return, bin_number)
        .agg(count("*").alias("observations"))
        .select(
            "amfi_code",
            "bin",
            get_bin_edge(bin_number - 1).alias("bin_lower"),
            get_bin_edge(bin_number).alias("bin_upper"),
            "observations",
        )
    )


def reconcile_returns(panel: DataFrame, reported: DataFrame) -> DataFrame:
    """Compare reported and computed annual returns, in percent, for every fund and horizon.

    ``full_history`` distinguishes a real discrepancy from a history shorter than the horizon.
    """
    computed = panel.groupBy("amfi_code").agg(
        *cagr_aggregates(),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )

    def build_comparison(years: int) -> Column:
        reported_pct = col(f"return_{years}y")
        computed_pct = col(f"cagr_{years}y") * 100
        has_full_history = col("first_date") <= add_months("last_date", -12 * years)
        return struct(
            lit(years).alias("years"),
            reported_pct.alias("reported_pct"),
            computed_pct.alias("computed_pct"),
            (reported_pct - computed_pct).alias("gap_pct"),
            has_full_history.eqNullSafe(True).alias("full_history"),
        )

    return computed.join(reported, "amfi_code", "full").select(
        "amfi_code", inline(array(*map(build_comparison, HORIZONS)))
    )
