"""Per-fund metrics, composite scores and top-fund reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from fundlake.functions.statistics import round_for_ranking
from fundlake.operators import benchmarks, performance, regression, risk
from fundlake.operators.dimensions import ATTRIBUTE_SOURCES, join_fund_attributes
from fundlake.operators.frames import lookup
from fundlake.operators.ranking import average_ranks, with_average_rank
from fundlake.runtime import checkpoint
from fundlake.settings import (
    DEFAULT_CONVENTIONS,
    DEFAULT_WEIGHTS,
    PREFERRED_BENCHMARKS,
    TRACKED_INDICES,
    AnnualisationConventions,
    ScoreWeights,
)

METRIC_COLUMNS = (
    "amfi_code",
    "cagr_1y",
    "cagr_3y",
    "cagr_5y",
    "sharpe_ratio",
    "sortino_ratio",
    "alpha",
    "beta",
    "r_squared",
    "max_drawdown",
    "max_drawdown_start_date",
    "max_drawdown_end_date",
    "expense_ratio",
)
RANKED_METRICS = ("cagr_3y", "sharpe_ratio", "alpha", "expense_ratio", "max_drawdown")
SCORE_COLUMNS = (
    "return_3y_rank",
    "sharpe_rank",
    "alpha_rank",
    "expense_ratio_rank",
    "max_drawdown_rank",
    "weighted_rank_sum",
    "composite_score",
    "composite_rank",
)
SCORECARD_COLUMNS = (*METRIC_COLUMNS, *ATTRIBUTE_SOURCES, *SCORE_COLUMNS)


def fund_figures(
    panel: DataFrame,
    benchmark: DataFrame,
    expenses: DataFrame,
    conventions: AnnualisationConventions = DEFAULT_CONVENTIONS,
    more_figures: Sequence[Column] = (),
) -> DataFrame:
    """Compute CAGR, return, ratio, regression, drawdown and expense metrics, one row per fund.

    The panel is aggregated once, reusing its existing partitioning. In addition to
    ``METRIC_COLUMNS``, the result has ``last_date``, the return summary, the regression aggregates
    and the aggregates in ``more_figures``. Column pruning skips any that the caller does not select.
    """
    stats = (
        benchmarks.join_benchmark_returns(panel, benchmark, "left")
        .groupBy("amfi_code")
        .agg(
            *performance.cagr_aggregates(),
            *performance.summary_aggregates(),
            *performance.ratio_aggregates(conventions),
            *regression.regression_aggregates(),
            *risk.drawdown_aggregates(),
            *more_figures,
            F.max("date").alias("last_date"),
        )
    )
    return regression.with_ols_fit(stats, conventions).join(
        expenses, "amfi_code", "left"
    )


def with_scores(
    figures: DataFrame,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
    within: Sequence[str] = (),
    more_ranks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``SCORE_COLUMNS`` and ``peer_count``, over all funds or ``within`` peer groups.

    The weighted sum of five ranks is scaled from 0 (last on every metric) to 100 (first on every
    metric). A fund with a missing metric has a null score but still counts as a peer; a fund
    without peers scores 100. ``more_ranks`` are also computed but do not affect the score.

    Ranking scans its input several times, so ``figures`` is eagerly checkpointed. It shuffles only
    the fund code and the ranked metrics; the other columns are joined back at the end.
    """
    criteria = {
        "return_3y_rank": (-col("cagr_3y"), weights.return_3y),
        "sharpe_rank": (-col("sharpe_ratio"), weights.sharpe),
        "alpha_rank": (-col("alpha"), weights.alpha),
        "expense_ratio_rank": (col("expense_ratio"), weights.expense_ratio),
        "max_drawdown_rank": (F.abs("max_drawdown"), weights.max_drawdown),
    }
    rank_exprs = {name: value for name, (value, _) in criteria.items()} | dict(
        more_ranks or {}
    )
    rank_sum = sum(col(name) * weight for name, (_, weight) in criteria.items())
    peer_count = col("peer_count")
    score = when(peer_count == 1, 100.0).otherwise(
        try_divide(100 * (peer_count - rank_sum), peer_count - 1)
    )

    figures = checkpoint(figures)
    scores = checkpoint(
        average_ranks(figures, "amfi_code", rank_exprs, within)
        .transform(_with_peer_count, figures, within)
        .withColumns({"weighted_rank_sum": rank_sum, "composite_score": score})
    )
    scores = with_average_rank(
        scores, "composite_rank", -col("composite_score"), within
    )
    return figures.join(scores, ["amfi_code", *within])


def scorecard_sort_order() -> list[Column]:
    """Return the scorecard sort keys: score descending with nulls last, then fund code."""
    return [round_for_ranking("composite_score").desc_nulls_last(), col("amfi_code")]


def get_top_funds(scorecard: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` funds of a scorecard, with a 1-based ``position``."""
    fund_struct = struct("amfi_code", "fund_name", "composite_score", "composite_rank")
    score = round_for_ranking("composite_score")
    sorted_funds = sort_array(
        collect_list(struct(score.isNull(), -score, fund_struct.alias("fund")))
    )
    return (
        scorecard.orderBy(*scorecard_sort_order())
        .limit(count)
        .agg(sorted_funds["fund"].alias("funds"))
        .select(posexplode("funds").alias("index", "fund"))
        .selectExpr("index + 1 AS position", "fund.*")
    )


def alpha_beta_report(
    returns: DataFrame,
    closes: DataFrame,
    funds: DataFrame,
    conventions: AnnualisationConventions = DEFAULT_CONVENTIONS,
    preferred_benchmarks: Sequence[str] = PREFERRED_BENCHMARKS,
) -> DataFrame:
    """Return the OLS fit, ratios, tracking errors and attributes of funds with enough return pairs."""
    benchmark = benchmarks.benchmark_returns(closes, preferred_benchmarks)
    paired_returns = benchmarks.join_benchmark_returns(returns, benchmark, "left")
    stats = (
        benchmarks.with_index_returns(paired_returns, closes)
        .groupBy("amfi_code")
        .agg(
            *regression.regression_aggregates(),
            *performance.ratio_aggregates(conventions),
            *performance.tracking_error_aggregates(TRACKED_INDICES, conventions),
        )
        .filter(col("pairs") >= regression.MIN_PAIRS)
    )
    metrics = regression.with_ols_fit(stats, conventions).select(
        "amfi_code",
        "alpha",
        "beta",
        "r_squared",
        "sharpe_ratio",
        "sortino_ratio",
        stats.colRegex("`tracking_error_.*`"),
    )
    return join_fund_attributes(metrics, funds)


def _with_peer_count(
    rows: DataFrame, figures: DataFrame, within: Sequence[str]
) -> DataFrame:
    peer_counts = figures.groupBy(*within).agg(F.count("*").alias("peer_count"))
    if within:
        return lookup(rows, peer_counts, list(within))
    return rows.withColumn("peer_count", peer_counts.scalar())
