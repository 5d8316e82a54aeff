"""Backtest the scorecard by comparing point-in-time scores with forward returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    covar_pop,
    inline,
    lead,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from fundlake.functions.statistics import relative_change, round_for_ranking
from fundlake.operators import benchmarks, panel, regression, scoring
from fundlake.operators.ranking import average_ranks
from fundlake.runtime import checkpoint, persisted
from fundlake.settings import (
    DEFAULT_CONVENTIONS,
    DEFAULT_WEIGHTS,
    PREFERRED_BENCHMARKS,
    AnnualisationConventions,
    ScoreWeights,
)

_KEY = ["as_of", "amfi_code"]

# Aggregates of daily fund rows and of (index return x, fund return y) pairs, defined as
# name -> (aggregate function, SQL expression). Each is applied per year, then across years.
_FUND_AGGREGATES = {
    "first_date": (F.min, "date"),
    "last_date": (F.max, "date"),
    "max_drawdown": (F.min, "drawdown"),
    "days": (F.sum, "int(daily_return IS NOT NULL)"),
    "total": (F.sum, "daily_return"),
    "squares": (F.sum, "daily_return * daily_return"),
    "lowest": (F.min, "daily_return"),
    "highest": (F.max, "daily_return"),
}
_PAIR_AGGREGATES = {
    "pairs": (F.sum, "int({x} IS NOT NULL)"),
    "x": (F.sum, "{x}"),
    "y": (F.sum, "{y}"),
    "xx": (F.sum, "{x} * {x}"),
    "xy": (F.sum, "{x} * {y}"),
    "yy": (F.sum, "{y} * {y}"),
    "min_x": (F.min, "{x}"),
    "max_x": (F.max, "{x}"),
    "min_y": (F.min, "{y}"),
    "max_y": (F.max, "{y}"),
}


def backtest_scorecard(
    prices: DataFrame,
    closes: DataFrame,
    expenses: DataFrame,
    conventions: AnnualisationConventions = DEFAULT_CONVENTIONS,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
    preferred: Sequence[str] = PREFERRED_BENCHMARKS,
) -> DataFrame:
    """Return each fund's score at each past year end ``as_of`` and its next-year forward return.

    Scores use only prices and closes up to ``as_of``. ``rank_correlation`` is the Spearman
    correlation of that year's scores and forward returns, or null if either is constant. Daily rows
    are aggregated once by year, so the query plan does not grow with the number of years.
    """
    closes = checkpoint(closes)
    # Repartition by fund once so that the steps below reuse the same shuffle.
    with persisted(prices.repartition("amfi_code")) as prices:
        year_ends = _year_ends(prices, closes, preferred)
        metrics = _point_in_time_metrics(
            prices, closes, year_ends, preferred, conventions
        )
        metrics = metrics.join(expenses, "amfi_code", "left").select(
            *_KEY, *scoring.RANKED_METRICS
        )
        scores = scoring.with_scores(metrics, weights, within=["as_of"])
        scores = scores.filter("composite_score IS NOT NULL").select(
            *_KEY, "composite_score", "composite_rank"
        )
        outcomes = checkpoint(scores.join(_forward_returns(prices), _KEY, "left"))
    # Safe to broadcast: one correlation per year.
    return outcomes.join(broadcast(_rank_correlations(outcomes)), "as_of", "left")


def _year_ends(
    prices: DataFrame, closes: DataFrame, preferred: Sequence[str]
) -> Column:
    """Build an array of ``(as_of, choice)`` structs, one per year end to backtest.

    ``choice`` is the benchmark's position in ``preferred``. A year must have both a price and a
    benchmark close. The year of the latest price is excluded.
    """
    price_years = sorted(
        year for (year,) in prices.select(F.year("date")).distinct().collect()
    )
    benchmark_closes = closes.filter(col("index_name").isin(*preferred))
    benchmark_years = (
        benchmark_closes.select(F.year("date"), "index_name").distinct().collect()
    )
    year_ends = (
        struct(
            lit(f"{year:04d}-12-31"),
            lit(
                min(
                    preferred.index(name)
                    for close_year, name in benchmark_years
                    if close_year <= year
                )
            ),
        )
        for year in price_years[:-1]
        if year in dict(benchmark_years)
    )
    return array(*year_ends).cast("array<struct<as_of: date, choice: int>>")


def _point_in_time_metrics(
    prices: DataFrame,
    closes: DataFrame,
    year_ends: Column,
    preferred: Sequence[str],
    conventions: AnnualisationConventions,
) -> DataFrame:
    """Compute each fund's CAGR, Sharpe ratio, alpha and maximum drawdown as of each year end."""
    totals = _running_totals(prices, closes, preferred).select("*", inline(year_ends))
    totals = totals.filter(
        "as_of >= last_date AND (next_year IS NULL OR year(as_of) < next_year)"
    )
    regression_stats = totals.withColumns(
        {
            name: array(*(f"{name}{i}" for i in range(len(preferred))))[col("choice")]
            for name in _PAIR_AGGREGATES
        }
    ).selectExpr(
        "*",
        "try_divide(x, pairs) AS mean_x",
        "try_divide(y, pairs) AS mean_y",
        "xx - x * mean_x AS sxx",
        "xy - x * mean_y AS sxy",
        "yy - y * mean_y AS syy",
        "greatest(first_date, add_months(last_date, -36)) AS date",
    )
    mean = try_divide("total", "days")
    stddev = sqrt(try_divide(col("squares") - col("total") * mean, col("days") - 1))
    excess_return = mean * conventions.periods_per_year - conventions.risk_free_rate
    sharpe_ratio = try_divide(excess_return, stddev * conventions.volatility_scale)
    # Force a sort-merge join: Spark's size estimate omits filled rows and may trigger a broadcast.
    with_start_nav = regression_stats.join(
        panel.forward_fill_prices(prices).hint("merge"), ["amfi_code", "date"]
    )
    return regression.with_ols_fit(with_start_nav, conventions).withColumns(
        {
            "cagr_3y": F.pow(col("last_nav") / col("nav"), 1 / 3) - 1,
            "sharpe_ratio": when(col("lowest") < col("highest"), sharpe_ratio),
        }
    )


def _running_totals(
    prices: DataFrame, closes: DataFrame, preferred: Sequence[str]
) -> DataFrame:
    """Compute each fund's cumulative aggregates up to the last price of each year with prices.

    A forward-filled day depends on a later price, so it counts towards that price's year to avoid
    look-ahead bias. Pair aggregates are suffixed with the index's position in ``preferred``.
    """
    aggregates = dict(_FUND_AGGREGATES)
    for i, index_col in enumerate(map(benchmarks.index_return_column, preferred)):
        x = f"nvl2(daily_return, `{index_col}`, NULL)"
        y = f"nvl2(`{index_col}`, daily_return, NULL)"
        for name, (agg_func, expr) in _PAIR_AGGREGATES.items():
            aggregates[f"{name}{i}"] = agg_func, expr.format(x=x, y=y)
    yearly = (
        benchmarks.with_index_returns(panel.daily_panel(prices), closes, preferred)
        .groupBy("amfi_code", F.year("known_on").alias("year"))
        .agg(
            max_by("nav", "date").alias("last_nav"),
            *(
                agg_func(F.expr(expr)).alias(name)
                for name, (agg_func, expr) in aggregates.items()
            ),
        )
    )
    year_window = Window.partitionBy("amfi_code").orderBy("year")
    return yearly.withColumn("next_year", lead("year").over(year_window)).withColumns(
        {
            name: agg_func(name).over(panel.cumulative_window(year_window))
            for name, (agg_func, _) in aggregates.items()
        }
    )


def _forward_returns(prices: DataFrame) -> DataFrame:
    """Compute the return from each year end to the fund's last date in the next year, if any."""
    year_ends = (
        panel.forward_fill_prices(prices)
        .groupBy("amfi_code", F.year("date").alias("year"))
        .agg(F.max("date").alias("as_of"), max_by("nav", "date").alias("nav"))
    )
    next_nav = lead("nav").over(Window.partitionBy("amfi_code").orderBy("year"))
    return year_ends.select(
        *_KEY, relative_change(next_nav, col("nav")).alias("forward_return")
    )


def _rank_correlations(outcomes: DataFrame) -> DataFrame:
    rank_columns = {"x": col("composite_score"), "y": col("forward_return")}
    ranks = average_ranks(
        outcomes.dropna(subset="forward_return"), "amfi_code", rank_columns, ["as_of"]
    )
    correlation = try_divide(covar_pop("x", "y"), sqrt(var_pop("x") * var_pop("y")))
    return ranks.groupBy("as_of").agg(
        round_for_ranking(correlation).alias("rank_correlation")
    )
