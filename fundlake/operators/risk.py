"""Drawdown, tail risk, rolling Sharpe ratios and price projections."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    log1p,
    max_by,
    percentile_approx,
    pmod,
    sequence,
    size,
    sqrt,
    stddev_samp,
    try_divide,
    unix_date,
    var_pop,
    var_samp,
    when,
    year,
)

from fundlake.functions.statistics import (
    lower_tail_mean,
    quantile,
    relative_change,
    collect_sorted,
)
from fundlake.operators.dimensions import join_fund_attributes, with_fund_label
from fundlake.operators.panel import cumulative_window
from fundlake.settings import DEFAULT_CONVENTIONS, AnnualisationConventions


def drawdown_aggregates() -> list[Column]:
    """Return aggregates for a fund's maximum drawdown, its peak date and its first trough date."""
    max_drawdown_filter = "FILTER (WHERE drawdown = worst_drawdown)"
    return [
        expr("min(drawdown) AS max_drawdown"),
        expr(f"min(peak_date) {max_drawdown_filter} AS max_drawdown_start_date"),
        expr(f"min(date) {max_drawdown_filter} AS max_drawdown_end_date"),
    ]


def max_drawdown(panel: DataFrame) -> DataFrame:
    """Return each fund's maximum drawdown with its start and end dates.

    A fund with no drawdown gets 0, with its first date as both start and end.
    """
    return panel.groupBy("amfi_code").agg(*drawdown_aggregates())


def yearly_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute partial aggregates per fund and year for :func:`drawdown_status` to merge."""
    fund_year_window = Window.partitionBy("amfi_code", "year").orderBy("date")
    return (
        prices.withColumn("year", year("date"))
        .withColumn(
            "drawdown",
            relative_change(
                col("nav"), F.max("nav").over(cumulative_window(fund_year_window))
            ),
        )
        .groupBy("amfi_code", "year")
        .agg(
            count("*").alias("price_count"),
            F.max("date").alias("last_date"),
            max_by("nav", "date").alias("last_nav"),
            F.max("nav").alias("peak_nav"),
            F.min("nav").alias("lowest_nav"),
            F.min("drawdown").alias("max_drawdown"),
        )
    )


def drawdown_status(yearly_stats: DataFrame) -> DataFrame:
    """Return each fund's latest NAV, peak NAV, and current and maximum drawdown.

    A drawdown either lies within one year or runs from a prior year's peak to that year's low.
    """
    fund_window = Window.partitionBy("amfi_code").orderBy("year")
    prior_years_window = fund_window.rowsBetween(Window.unboundedPreceding, -1)
    cross_year_drawdown = relative_change(
        col("lowest_nav"), F.max("peak_nav").over(prior_years_window)
    )
    last_nav = max_by("last_nav", "year")
    return (
        yearly_stats.withColumn(
            "max_drawdown", least("max_drawdown", cross_year_drawdown)
        )
        .groupBy("amfi_code")
        .agg(
            F.sum("price_count").alias("price_count"),
            F.max("last_date").alias("last_date"),
            last_nav.alias("last_nav"),
            F.max("peak_nav").alias("peak_nav"),
            relative_change(last_nav, F.max("peak_nav")).alias("current_drawdown"),
            F.min("max_drawdown").alias("max_drawdown"),
        )
    )


def with_tail_risk(
    df: DataFrame, sorted_returns_col: str, confidence: int = 95
) -> DataFrame:
    """Replace an ascending array of returns with its value at risk (VaR) and conditional VaR.

    Both are signed, so a loss is negative. ``confidence`` is in percent.
    """
    var_col = f"historical_var_{confidence}"
    return (
        df.withColumn(
            var_col, quantile(col(sorted_returns_col), _tail_probability(confidence))
        )
        .withColumn(
            f"cvar_{confidence}", lower_tail_mean(col(sorted_returns_col), col(var_col))
        )
        .drop(sorted_returns_col)
    )


def tail_risk(returns: DataFrame, confidence: int = 95) -> DataFrame:
    """Return each fund's exact historical VaR and conditional VaR."""
    sorted_returns = returns.groupBy("amfi_code").agg(
        collect_sorted("daily_return").alias("ascending")
    )
    return with_tail_risk(sorted_returns, "ascending", confidence)


def tail_risk_report(
    returns: DataFrame, funds: DataFrame, confidence: int = 95
) -> DataFrame:
    """Return :func:`tail_risk` and the fund name for each fund in ``funds``."""
    risk_metrics = tail_risk(returns, confidence)
    enriched = join_fund_attributes(risk_metrics, funds, "fund_name", how="inner")
    return enriched.select("amfi_code", "fund_name", *risk_metrics.columns[1:])


def var_backtest(returns: DataFrame, confidence: int = 95) -> DataFrame:
    """Count the daily returns that breach the previous year's VaR, per fund and year."""
    fund_window = Window.partitionBy("amfi_code").orderBy("year")
    yearly_var = quantile(col("ascending"), _tail_probability(confidence))
    is_consecutive_year = lag("year").over(fund_window) == col("year") - 1
    prior_var_col = f"prior_var_{confidence}"
    breaches = F.filter("ascending", lambda value: value < col(prior_var_col))
    return (
        returns.groupBy("amfi_code", year("date").alias("year"))
        .agg(collect_sorted("daily_return").alias("ascending"))
        .withColumn(
            prior_var_col, when(is_consecutive_year, lag(yearly_var).over(fund_window))
        )
        .filter(col(prior_var_col).isNotNull())
        .select(
            "amfi_code",
            "year",
            prior_var_col,
            size("ascending").cast("bigint").alias("observations"),
            size(breaches).cast("bigint").alias("breaches"),
        )
        .withColumn("breach_rate", col("breaches") / col("observations"))
    )


def category_value_at_risk(
    returns: DataFrame, funds: DataFrame, confidence: int = 95, accuracy: int = 5000
) -> DataFrame:
    """Estimate VaR over the pooled returns of each category and year.

    Group size grows with the number of funds, so the quantile comes from a mergeable sketch with a
    relative rank error of at most ``1 / accuracy``.
    """
    approx_var = percentile_approx(
        "daily_return", _tail_probability(confidence), accuracy
    )
    return (
        with_fund_label(returns, funds, "category")
        .groupBy("category", year("date").alias("year"))
        .agg(count("*").alias("observations"), approx_var.alias(f"var_{confidence}"))
    )


def rolling_sharpe(
    returns: DataFrame,
    days: int = 90,
    conventions: AnnualisationConventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Compute the annualised Sharpe ratio over the last ``days`` returns, with no risk-free rate.

    The ratio is null until the window is full, and when its variance is zero. ``returns`` must
    have no gaps in the calendar.

    Spark would re-aggregate a sliding frame for every row. Instead, the calendar is split into
    blocks of ``days``, so each frame is a suffix of one block plus a prefix of the next, and both
    are running aggregates. Values are never subtracted from a running total, so a price jump
    causes no floating-point error in later windows.
    """
    if days < 2:
        raise ValueError(f"days must be at least 2, got {days}")
    block_window = Window.partitionBy("amfi_code", "block")
    block_moments = (
        returns.withColumn("block", floor(unix_date("date") / days))
        .withColumns(_running_moments("rest", block_window.orderBy(desc("date"))))
        .withColumns(_running_moments("new", block_window.orderBy("date")))
    )
    fund_window = Window.partitionBy("amfi_code").orderBy("block", "date")
    spans_two_blocks = pmod(unix_date("date"), days) < days - 1
    frame_moments = block_moments.withColumns(
        {
            f"old_{moment}": when(
                spans_two_blocks, lag(f"rest_{moment}", days - 1).over(fund_window)
            ).otherwise(0)
            for moment in ("count", "mean", "variance")
        }
    )
    mean = expr(f"(old_count * old_mean + new_count * new_mean) / {days}")
    sum_squares = expr(
        "old_count * old_variance + new_count * new_variance"
        f" + old_count * new_count * pow(old_mean - new_mean, 2) / {days}"
    )
    sharpe_ratio = (
        try_divide(mean, sqrt(sum_squares / (days - 1))) * conventions.volatility_scale
    )
    is_full_frame = col("old_count") + col("new_count") == days
    return frame_moments.select(
        "amfi_code", "date", when(is_full_frame, sharpe_ratio).alias("sharpe_ratio")
    )


def projection_bands(
    panel: DataFrame, steps: int = 1260, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Project each fund's price at steps 0 to ``steps - 1``, with one column per percentile.

    Prices follow a geometric Brownian motion. Its volatility is the standard deviation of the
    fund's log returns, and its drift is their mean minus half their variance. The percentiles have
    a closed form, so no paths are simulated and the result is deterministic. Funds with fewer than
    two returns are excluded.
    """
    if steps < 1:
        raise ValueError(f"steps must be positive, got {steps}")
    log_return = log1p("daily_return")
    step = col("step")
    model_params = (
        panel.groupBy("amfi_code")
        .agg(
            max_by("nav", "date").alias("last_nav"),
            stddev_samp(log_return).alias("sigma"),
            (avg(log_return) - var_samp(log_return) / 2).alias("drift"),
        )
        .filter("sigma IS NOT NULL")
    )

    def project_price(percentile: int) -> Column:
        diffusion = NormalDist().inv_cdf(percentile / 100) * col("sigma") * sqrt(step)
        price = col("last_nav") * exp(step * col("drift") + diffusion)
        return price.alias(f"p{percentile:02d}")

    projected = model_params.withColumn(
        "step", explode(sequence(lit(0), lit(steps - 1)))
    )
    return projected.select("amfi_code", "step", *map(project_price, percentiles))


def _running_moments(prefix: str, window: WindowSpec) -> dict[str, Column]:
    frame = cumulative_window(window)
    value = col("daily_return")
    variance = var_pop(value).over(frame)
    # Averaging identical values can introduce rounding error, which would look like variance.
    mean = when(variance == 0, value).otherwise(avg(value).over(frame))
    return {
        f"{prefix}_count": count(value).over(frame),
        f"{prefix}_mean": mean,
        f"{prefix}_variance": variance,
    }


def _tail_probability(confidence: int) -> float:
    if not 0 < confidence < 100:
        raise ValueError(
            f"confidence must be a percentage between 0 and 100, got {confidence}"
        )
    return (100 - confidence) / 100
