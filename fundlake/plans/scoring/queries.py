"""Benchmark regressions and scorecards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundlake.jobs import scorecard
from fundlake.jobs.inputs import Inputs
from fundlake.operators import backtest, benchmarks, performance, regression, scoring
from fundlake.operators.dimensions import join_fund_attributes, with_fund_label
from fundlake.runtime import scratch_dir
from fundlake.settings import PREFERRED_BENCHMARKS


def benchmark_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market index's return between consecutive trading dates."""
    return benchmarks.index_returns(Inputs(spark, data_dir).closes())


def benchmark_aligned_returns(
    spark: SparkSession, data_dir: str, preferred: Sequence[str] = PREFERRED_BENCHMARKS
) -> DataFrame:
    """Join fund returns to the first available preferred index's returns; raise if none exists."""
    inputs = Inputs(spark, data_dir)
    index_name = benchmarks.require_benchmark(inputs.closes(), preferred)
    return _returns_with_benchmark(inputs, [index_name]).selectExpr(
        "amfi_code",
        "date",
        "index_name",
        "daily_return AS fund_return",
        "benchmark_return",
    )


def alpha_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's alpha, beta and goodness of fit against the benchmark."""
    return regression.alpha_beta(_returns_with_benchmark(Inputs(spark, data_dir)))


def regression_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each fund's alpha and beta differ significantly from zero."""
    return regression.regression_inference(
        _returns_with_benchmark(Inputs(spark, data_dir))
    )


def rolling_alpha_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing twelve-month alpha and beta for each fund and month."""
    return regression.rolling_alpha_beta(
        _returns_with_benchmark(Inputs(spark, data_dir))
    )


def tracking_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's tracking error against the two tracked indices."""
    inputs = Inputs(spark, data_dir)
    return performance.tracking_error(inputs.returns(), inputs.closes())


def alpha_beta_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each fund's regression results with its ratios, tracking errors and attributes."""
    return scorecard.publish_alpha_beta(
        spark, data_dir, scratch_dir(spark, "alpha-beta")
    )


def fund_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fund with growth, ratio, regression, drawdown and expense metrics."""
    return _compute_metrics(Inputs(spark, data_dir))


def fund_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each fund's metrics, five ranks and composite score."""
    return scorecard.publish_scorecard(spark, data_dir, scratch_dir(spark, "scorecard"))


def top_scored_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten funds by composite score."""
    inputs = Inputs(spark, data_dir)
    metrics = join_fund_attributes(
        _compute_metrics(inputs), inputs.funds(), "fund_name"
    )
    return scoring.get_top_funds(scoring.with_scores(metrics))


def category_peer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank each fund within its sub-category."""
    inputs = Inputs(spark, data_dir)
    metrics = with_fund_label(
        _compute_metrics(inputs), inputs.funds("sub_category"), "sub_category"
    )
    return scoring.with_scores(metrics, within=["sub_category"]).select(
        "amfi_code",
        "sub_category",
        "peer_count",
        "weighted_rank_sum",
        "composite_score",
        "composite_rank",
    )


def scorecard_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each fund's year-end scores against its return in the following year."""
    inputs = Inputs(spark, data_dir)
    return backtest.backtest_scorecard(
        inputs.prices(), inputs.closes(), inputs.expense_ratios()
    )


def benchmark_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish three-year series for the top five funds and both indices, each rebased to 100."""
    return scorecard.publish_comparison(
        spark, data_dir, scratch_dir(spark, "comparison")
    )


def performance_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full performance study and return each fund's ratios, ranks and score."""
    return scorecard.run_performance_study(spark, data_dir, scratch_dir(spark, "study"))


def _compute_metrics(inputs: Inputs) -> DataFrame:
    return scorecard.compute_fund_metrics(inputs).select(*scoring.METRIC_COLUMNS)


def _returns_with_benchmark(
    inputs: Inputs, preferred: Sequence[str] = PREFERRED_BENCHMARKS
) -> DataFrame:
    benchmark = benchmarks.benchmark_returns(inputs.closes(), preferred)
    return benchmarks.join_benchmark_returns(inputs.returns(), benchmark)
