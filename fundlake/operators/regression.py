"""Ordinary least squares (OLS) regression of fund returns on benchmark returns.

No risk-free rate is subtracted. The fit and its significance tests are derived from sufficient
statistics: counts, means and centred sums. Rows missing either return are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_format,
    explode,
    expr,
    lit,
    sequence,
    trunc,
    when,
)

from fundlake.functions.statistics import t_angle, t_test_p_value
from fundlake.settings import DEFAULT_CONVENTIONS, AnnualisationConventions

MIN_PAIRS = 3

# P-values below this threshold are reported as 0.
MIN_P_VALUE = 1e-6


def regression_aggregates() -> list[Column]:
    """Return the aggregates :func:`with_ols_fit` needs to regress fund (y) on benchmark (x)."""
    x = "if(daily_return IS NULL, NULL, benchmark_return)"
    y = "if(benchmark_return IS NULL, NULL, daily_return)"
    agg_exprs = [f"count({y}) AS pairs", f"covar_pop({x}, {y}) * count({y}) AS sxy"]
    for axis, value in (("x", x), ("y", y)):
        agg_exprs += [
            f"avg({value}) AS mean_{axis}",
            f"var_pop({value}) * count({y}) AS s{axis}{axis}",
            f"min({value}) AS min_{axis}",
            f"max({value}) AS max_{axis}",
        ]
    return [expr(expression) for expression in agg_exprs]


def with_ols_fit(
    stats: DataFrame, conventions: AnnualisationConventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Add ``beta``, daily ``intercept``, annualised ``alpha``, ``r_value`` and ``r_squared``.

    All are null if there are too few return pairs or the benchmark return is constant. A fund with
    constant returns has a beta of 0 and a null correlation.
    """
    is_solvable = f"pairs >= {MIN_PAIRS} AND min_x < max_x"
    correlation = "greatest(-1, least(1, try_divide(sxy, sqrt(sxx) * sqrt(syy))))"
    return stats.selectExpr(
        "*",
        f"CASE WHEN {is_solvable} THEN if(min_y < max_y, try_divide(sxy, sxx), 0) END AS beta",
        f"CASE WHEN {is_solvable} AND min_y < max_y THEN {correlation} END AS r_value",
    ).selectExpr(
        "*",
        "mean_y - beta * mean_x AS intercept",
        f"(mean_y - beta * mean_x) * {conventions.periods_per_year} AS alpha",
        "r_value * r_value AS r_squared",
    )


def with_significance(fits: DataFrame) -> DataFrame:
    """Add the slope's ``stderr`` and two-sided t-test p-values for the slope and intercept."""
    residual_sum_squares = "if(min_y < max_y, greatest(syy - beta * sxy, 0), 0)"
    slope_stderr = f"sqrt(try_divide({residual_sum_squares}, (pairs - 2) * sxx))"
    intercept_stderr = expr("stderr * sqrt(try_divide(sxx, pairs) + mean_x * mean_x)")
    return (
        fits.selectExpr("*", f"if(beta IS NULL, NULL, {slope_stderr}) AS stderr")
        .transform(_with_t_test, "slope_pval", col("beta"), col("stderr"))
        .transform(_with_t_test, "intercept_pval", col("intercept"), intercept_stderr)
    )


def alpha_beta(
    paired_returns: DataFrame,
    conventions: AnnualisationConventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return alpha, beta and R-squared for each fund with at least ``MIN_PAIRS`` return pairs."""
    fits = _fit_funds(paired_returns, conventions)
    return fits.select("amfi_code", "pairs", "alpha", "beta", "r_squared")


def regression_inference(
    paired_returns: DataFrame,
    conventions: AnnualisationConventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Test whether alpha and beta differ from zero for each fund with enough return pairs."""
    return inference_report(with_significance(_fit_funds(paired_returns, conventions)))


def inference_report(fits: DataFrame) -> DataFrame:
    """Select the report columns from :func:`with_significance` for funds with enough return pairs."""
    return fits.filter(col("pairs") >= MIN_PAIRS).select(
        "amfi_code",
        "alpha",
        "beta",
        "r_value",
        "stderr",
        "slope_pval",
        "intercept_pval",
    )


def rolling_alpha_beta(
    paired_returns: DataFrame,
    months: int = 12,
    conventions: AnnualisationConventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return alpha and beta over a trailing window of ``months`` calendar months.

    A window ends at each month that has a return pair. Daily rows are pre-aggregated by month
    once, so each window only merges a few monthly aggregates.
    """
    if months < 1:
        raise ValueError(f"months must be positive, got {months}")
    monthly_stats = paired_returns.groupBy(
        "amfi_code", trunc("date", "month").alias("month")
    ).agg(*regression_aggregates())
    window_stats = (
        monthly_stats.withColumn("age", explode(sequence(lit(0), lit(months - 1))))
        .groupBy("amfi_code", add_months("month", "age").alias("month"))
        .agg(F.min("age").alias("youngest"), *_merge_regression_aggregates())
        .filter((col("youngest") == 0) & (col("pairs") >= MIN_PAIRS))
    )
    return with_ols_fit(window_stats, conventions).select(
        "amfi_code",
        date_format("month", "yyyy-MM").alias("month"),
        "pairs",
        "alpha",
        "beta",
    )


def _with_t_test(
    fits: DataFrame, name: str, estimate: Column, error: Column
) -> DataFrame:
    """Add the two-sided p-value of ``estimate``, where fund and benchmark returns both vary."""
    degrees_of_freedom = col("pairs") - 2
    p_value = col(name)
    angle = when(
        col("r_value").isNotNull(), t_angle(estimate, error, degrees_of_freedom)
    )
    return (
        fits.withColumn("angle", angle)
        .withColumn(name, t_test_p_value(col("angle"), degrees_of_freedom))
        .withColumn(name, when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value))
        .drop("angle")
    )


def _fit_funds(
    paired_returns: DataFrame, conventions: AnnualisationConventions
) -> DataFrame:
    stats = paired_returns.groupBy("amfi_code").agg(*regression_aggregates())
    return with_ols_fit(stats.filter(col("pairs") >= MIN_PAIRS), conventions)


def _merge_regression_aggregates() -> list[Column]:
    """Return aggregates that merge partial :func:`regression_aggregates` results.

    Each merged centred sum is the within-group term plus the between-group term.
    """

    def weighted_mean(axis: str) -> str:
        return f"try_divide(sum(pairs * mean_{axis}), sum(pairs))"

    def centred_sum(a: str, b: str) -> str:
        between_groups = f"sum(pairs * mean_{a} * mean_{b}) - sum(pairs) * {weighted_mean(a)} * {weighted_mean(b)}"
        return f"sum(s{a}{b}) + ({between_groups}) AS s{a}{b}"

    agg_exprs = [
        "sum(pairs) AS pairs",
        centred_sum("x", "x"),
        centred_sum("y", "y"),
        centred_sum("x", "y"),
    ]
    for axis in "xy":
        agg_exprs += [
            f"{weighted_mean(axis)} AS mean_{axis}",
            f"min(min_{axis}) AS min_{axis}",
            f"max(max_{axis}) AS max_{axis}",
        ]
    return [expr(expression) for expression in agg_exprs]
