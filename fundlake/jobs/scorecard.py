"""Jobs that publish the fund scorecard and related performance reports from the raw inputs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from fundlake.jobs.inputs import Inputs
from fundlake.operators import benchmarks, comparison, performance, regression, scoring
from fundlake.operators.dimensions import join_fund_attributes
from fundlake.runtime import checkpoint
from fundlake.settings import (
    DEFAULT_CONVENTIONS,
    DEFAULT_WEIGHTS,
    PREFERRED_BENCHMARKS,
    AnnualisationConventions,
    ScoreWeights,
)
from fundlake.sources.results import ResultFolder
from fundlake.sources.schemas import (
    BENCHMARK_INDICES,
    FUND_MASTER,
    NAV_HISTORY,
    SCHEME_PERFORMANCE,
)

COMPARISON_FUND_COUNT = 5


def compute_fund_metrics(
    inputs: Inputs,
    conventions: AnnualisationConventions = DEFAULT_CONVENTIONS,
    preferred: Sequence[str] = PREFERRED_BENCHMARKS,
) -> DataFrame:
    """Compute metrics for every fund, using expense ratios from the performance dataset."""
    benchmark = benchmarks.benchmark_returns(inputs.closes(), preferred)
    return scoring.fund_figures(
        inputs.panel(), benchmark, inputs.expense_ratios(), conventions
    )


def publish_scorecard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    conventions: AnnualisationConventions = DEFAULT_CONVENTIONS,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
    preferred: Sequence[str] = PREFERRED_BENCHMARKS,
    prices_dir: str | None = None,
) -> DataFrame:
    """Score every fund and return the scorecard.

    Writes three CSVs: ``fund_scorecard`` (highest score first), ``top_funds`` (the top ten) and
    ``return_summary`` (for validating the underlying prices).
    """
    inputs = Inputs(spark, input_dir, prices_dir)
    inputs.require(NAV_HISTORY, FUND_MASTER, SCHEME_PERFORMANCE, BENCHMARK_INDICES)
    index_name = benchmarks.require_benchmark(inputs.closes(), preferred)
    scored_funds = checkpoint(
        _score_funds(
            compute_fund_metrics(inputs, conventions, [index_name]), inputs, weights
        )
    )
    scorecard = scored_funds.select(*scoring.SCORECARD_COLUMNS)
    ResultFolder(spark, output_dir).publish(
        {
            "fund_scorecard": scorecard.orderBy(*scoring.scorecard_sort_order()),
            "top_funds": scoring.get_top_funds(scorecard),
            "return_summary": _select_funds_with_returns(
                scored_funds, performance.SUMMARY_AGGREGATES
            ),
        }
    )
    return scorecard


def publish_alpha_beta(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    conventions: AnnualisationConventions = DEFAULT_CONVENTIONS,
    preferred: Sequence[str] = PREFERRED_BENCHMARKS,
) -> DataFrame:
    """Write the regression report to the ``alpha_beta`` CSV, highest alpha first, and return it."""
    inputs = Inputs(spark, input_dir)
    inputs.require(NAV_HISTORY, FUND_MASTER, BENCHMARK_INDICES)
    closes = inputs.closes()
    index_name = benchmarks.require_benchmark(closes, preferred)
    report = checkpoint(
        scoring.alpha_beta_report(
            inputs.returns(), closes, inputs.funds(), conventions, [index_name]
        )
    )
    sorted_report = report.orderBy(desc("alpha"), desc("beta"), "amfi_code")
    ResultFolder(spark, output_dir).publish({"alpha_beta": sorted_report})
    return report


def publish_comparison(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    conventions: AnnualisationConventions = DEFAULT_CONVENTIONS,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Write and return ``benchmark_comparison``: the top funds and the indices, rebased to 100."""
    inputs = Inputs(spark, input_dir)
    inputs.require(NAV_HISTORY, FUND_MASTER, SCHEME_PERFORMANCE, BENCHMARK_INDICES)
    scored_funds = checkpoint(
        _score_funds(compute_fund_metrics(inputs, conventions), inputs, weights)
    )
    comparison_df = _compare_top_funds(scored_funds, inputs)
    return ResultFolder(spark, output_dir).save_table(
        "benchmark_comparison", comparison_df
    )


def run_performance_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    conventions: AnnualisationConventions = DEFAULT_CONVENTIONS,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Run the full performance analysis, scoring with expense ratios from the fund master.

    Writes ``return_distribution``, ``fund_scorecard``, ``regression_tests`` and
    ``benchmark_comparison`` as CSV, and returns each fund's ratios, ranks and score.
    """
    inputs = Inputs(spark, input_dir)
    results = ResultFolder(spark, output_dir)
    inputs.require(NAV_HISTORY, FUND_MASTER, BENCHMARK_INDICES)
    metrics = scoring.fund_figures(
        inputs.panel(),
        benchmarks.benchmark_returns(inputs.closes()),
        inputs.expense_ratios(FUND_MASTER),
        conventions,
        more_figures=performance.distribution_aggregates(),
    )
    scored_funds = checkpoint(
        _score_funds(metrics, inputs, weights, sortino_rank=-col("sortino_ratio"))
    )
    significance_df = regression.with_significance(scored_funds)
    scorecard = scored_funds.select(*scoring.SCORECARD_COLUMNS)
    results.publish(
        {
            "return_distribution": _select_funds_with_returns(
                scored_funds, performance.DISTRIBUTION_COLUMNS
            ),
            "fund_scorecard": scorecard.orderBy(*scoring.scorecard_sort_order()),
            "regression_tests": regression.inference_report(significance_df),
            "benchmark_comparison": _compare_top_funds(scored_funds, inputs),
        }
    )
    return significance_df.select(
        "amfi_code",
        "sharpe_ratio",
        "sortino_ratio",
        "sharpe_rank",
        "sortino_rank",
        "slope_pval",
        "expense_ratio",
        "composite_score",
        "composite_rank",
    )


def _score_funds(
    metrics: DataFrame, inputs: Inputs, weights: ScoreWeights, **extra_ranks: Column
) -> DataFrame:
    """Add ranks, scores and fund attributes. Attributes are null for funds not in the fund master."""
    return scoring.with_scores(
        join_fund_attributes(metrics, inputs.funds()), weights, more_ranks=extra_ranks
    )


def _select_funds_with_returns(metrics: DataFrame, columns: Iterable[str]) -> DataFrame:
    return metrics.filter("observations > 0").select("amfi_code", *columns)


def _compare_top_funds(scored_funds: DataFrame, inputs: Inputs) -> DataFrame:
    """Compare the top funds with the indices, up to the latest price date across all funds."""
    ranked_funds = scored_funds.orderBy(*scoring.scorecard_sort_order()).select(
        "amfi_code", "fund_name"
    )
    (end_date,) = scored_funds.agg(F.max("last_date")).first()
    names_by_code = dict(ranked_funds.take(COMPARISON_FUND_COUNT))
    return comparison.rebased_comparison(
        inputs.prices(), inputs.closes(), names_by_code, end_date
    )
