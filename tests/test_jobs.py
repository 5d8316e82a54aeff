"""Tests for job outputs, precondition checks and the command-line interface."""

import datetime as dt
import json
from types import SimpleNamespace

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pytest import approx

from fundlake import cli, runtime
from fundlake.errors import FundlakeError, MissingBenchmarkError, MissingOutputError
from fundlake.jobs import advice, scorecard, warehouse_load, weekly
from fundlake.settings import AnnualisationConventions, ScoreWeights
from fundlake.sources.results import ResultFolder
from tests.comparing import run_named_sql, tuples
from tests.market import build_market


def read_csv_output(folder):
    """Read a CSV output folder, concatenating its part files in filename order."""
    parts = [pd.read_csv(part) for part in sorted(folder.glob("part-*"))]
    return pd.concat([part.astype(object) for part in parts])


def write_market_with_empty_table(empty_table_name, folder):
    for name, table in build_market().items():
        pq.write_table(
            table[:0] if name == empty_table_name else table, folder / f"{name}.parquet"
        )


def test_scorecard_is_sorted_by_rank_and_overwrites_previous_output(
    spark, market_dir, tmp_path
):
    (tmp_path / "fund_scorecard").mkdir()
    (tmp_path / "fund_scorecard" / "part-old.csv").write_text("amfi_code\n-1\n")
    (tmp_path / "notes.txt").write_text("not a result")
    scorecard.publish_scorecard(spark, market_dir, str(tmp_path))

    expected = run_named_sql("fund_scorecard", market_dir).to_pandas()
    ranked_codes = list(expected.sort_values(["composite_rank", "amfi_code"]).amfi_code)
    assert list(read_csv_output(tmp_path / "fund_scorecard").columns) == list(
        expected.columns
    )
    assert list(read_csv_output(tmp_path / "fund_scorecard").amfi_code) == ranked_codes
    assert list(read_csv_output(tmp_path / "top_funds").amfi_code) == ranked_codes[:10]
    summary = run_named_sql("return_summary", market_dir)
    assert read_csv_output(tmp_path / "return_summary").shape == summary.shape
    assert (tmp_path / "notes.txt").exists()


def test_regression_report_is_sorted_by_descending_alpha(spark, market_dir, tmp_path):
    report_df = scorecard.publish_alpha_beta(spark, market_dir, str(tmp_path))
    saved = read_csv_output(tmp_path / "alpha_beta")
    assert len(saved) == report_df.count() and saved.alpha.is_monotonic_decreasing


def test_performance_study_writes_all_four_outputs(spark, market_dir, tmp_path):
    scorecard.run_performance_study(spark, market_dir, str(tmp_path))
    query_by_output = {
        "return_distribution": "return_distribution",
        "fund_scorecard": "fund_scorecard",
        "regression_tests": "regression_inference",
    }
    for name, query_name in query_by_output.items():
        assert (
            read_csv_output(tmp_path / name).shape
            == run_named_sql(query_name, market_dir).shape
        )
    assert read_csv_output(tmp_path / "benchmark_comparison").series_id.nunique() == 7


def test_comparison_is_empty_without_prices(spark, tmp_path):
    write_market_with_empty_table("nav_history", tmp_path)
    assert scorecard.publish_comparison(
        spark, str(tmp_path), str(tmp_path / "out")
    ).isEmpty()


@pytest.mark.parametrize(
    "job", [scorecard.publish_scorecard, scorecard.publish_alpha_beta]
)
def test_missing_benchmark_raises_before_writing_output(spark, tmp_path, job):
    write_market_with_empty_table("benchmark_indices", tmp_path)
    with pytest.raises(MissingBenchmarkError):
        job(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_optimizer_cli_accepts_keywords_and_points(spark, market_dir, tmp_path):
    options = [
        "--fund-keyword",
        "large cap",
        "--fund-keyword",
        "liquid|bond",
        "--points",
        "7",
    ]
    assert cli.main(["optimize", market_dir, str(tmp_path), *options]) == 0
    frontier = read_csv_output(tmp_path / advice.FRONTIER_OUTPUT)
    (summary,) = read_csv_output(tmp_path / advice.SUMMARY_OUTPUT).itertuples()
    assert sorted(frontier.point) == list(range(1, 8))
    assert [sum(json.loads(weights)) for weights in frontier.weights] == approx([1] * 7)
    assert json.loads(summary.amfi_codes) == [1, 2, 8, 12, 13]
    assert summary.lowest_frontier_volatility == frontier.volatility.min()
    allocation = read_csv_output(tmp_path / advice.ALLOCATION_OUTPUT).sort_values(
        "amfi_code"
    )
    assert list(allocation.weight) == approx(json.loads(summary.weights))
    assert allocation.fund_name.iloc[0] == "North Large Cap (Regular)"


def test_weekly_run_can_skip_optimizer_and_summary(spark, market_dir, tmp_path):
    folders = (market_dir, str(tmp_path / "warehouse"), str(tmp_path / "out"))
    skipped_run_df = weekly.run_weekly(
        spark, *folders, skip_optimizer=True, skip_summary=True
    )
    assert tuples(skipped_run_df) == [(0, None, None, 0, 0, None)]

    warehouse_load.load_tables(spark, *folders[:2], ["dim_fund", "fact_nav"])
    (headline,) = weekly.run_weekly(spark, *folders, skip_optimizer=True).collect()
    summary = pd.read_parquet(tmp_path / "out" / weekly.SUMMARY_OUTPUT)
    assert (headline.fund_count, headline.portfolios_solved) == (len(summary), 0)
    assert summary.avg_daily_return.is_monotonic_decreasing
    with pytest.raises(MissingOutputError, match=advice.FRONTIER_OUTPUT):
        ResultFolder(spark, folders[2]).require(
            weekly.HEADLINE_OUTPUT, advice.FRONTIER_OUTPUT
        )


def test_cli_runs_query_and_reports_errors(spark, market_dir, tmp_path, caplog):
    assert cli.main(["query", "ytd_flows", market_dir, "--save-in", str(tmp_path)]) == 0
    assert pq.read_table(tmp_path / "ytd_flows").num_rows == 1
    assert cli.main(["sql", str(tmp_path), "SELECT 1"]) == 1
    assert "No finished warehouse" in caplog.text


def test_cli_options_are_parsed_into_job_arguments():
    parse = cli.build_parser().parse_args
    args = parse("scorecard in out --conventions 0.05,365 --weights 1,0,0,0,0".split())
    assert vars(args) == {
        "job": scorecard.publish_scorecard,
        "input_dir": "in",
        "output_dir": "out",
        "conventions": AnnualisationConventions(0.05, 365),
        "weights": ScoreWeights(1, 0, 0, 0, 0),
    }
    assert parse("reports in out --as-of 2026-01-31".split()).as_of == dt.date(
        2026, 1, 31
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(FundlakeError, match="spark.checkpoint.dir"):
        runtime.scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "run")


def test_scratch_dir_is_under_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/0a1b"
    )
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    fake_spark = SimpleNamespace(sparkContext=context, conf=conf)
    assert runtime.scratch_dir(fake_spark, "run").startswith(
        "hdfs:///shared/fundlake/run-"
    )
