"""Tests for the physical plan properties that the library relies on at scale."""

import datetime as dt
import re

import pytest

from fundlake.jobs.inputs import Inputs
from fundlake.models import recommendations
from fundlake.operators import cleaning, comparison, dimensions, flows, positions
from fundlake.plans.registry import all_queries

# Queries that build a single lazy plan, so explain() shows all of their work.
PRICE_QUERIES = (
    "daily_returns",
    "drawdown_series",
    "fund_metrics",
    "monthly_avg_nav",
    "nav_moving_average",
    "nav_projection_bands",
    "regression_inference",
    "return_distribution",
    "return_histogram",
    "rolling_alpha_beta",
    "rolling_sharpe",
    "tracking_error",
    "var_backtest",
)
OTHER_QUERIES = (
    "approx_active_investors",
    "category_allocation",
    "constraint_violations",
    "equity_aum_share",
    "flatten_nav_payloads",
    "fund_monthly_flows",
    "investor_positions",
    "recommend_funds",
    "sip_cohorts",
    "sip_yoy_growth",
)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.fixture
def query(spark, market_dir):
    return lambda name: all_queries()[name](spark, market_dir)


@pytest.mark.parametrize("name", PRICE_QUERIES + OTHER_QUERIES)
def test_plan_has_no_python_udfs_or_nested_loop_joins(plan_of, query, name):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", plan_of(query(name))
    )


@pytest.mark.parametrize("name", PRICE_QUERIES)
def test_prices_are_shuffled_once_to_deduplicate_and_once_by_fund(plan_of, query, name):
    plan_above_scan = plan_of(query(name)).partition(
        "FileScan parquet [line_no,amfi_code,date"
    )[0]
    assert re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan_above_scan) == [
        "amfi_code",
        "amfi_code, date",
    ]


@pytest.mark.parametrize(
    "name", ["daily_returns", "sip_continuity", "sip_cohorts", "sip_cohort_retention"]
)
def test_hot_keys_are_partially_aggregated_before_first_shuffle(plan_of, query, name):
    assert "partial_" in plan_of(query(name)).rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "name", ["sip_yoy_growth", "sip_cohorts", "investor_positions"]
)
def test_transactions_are_scanned_once(plan_of, query, name):
    assert (
        len(re.findall(r"FileScan parquet \[\S*amount_inr", plan_of(query(name)))) == 1
    )


def test_scan_prunes_columns_and_pushes_down_not_null_filter(plan_of, query):
    plan = plan_of(query("transactions_by_state"), "formatted")
    assert "PushedFilters: [IsNotNull(amfi_code)]" in plan
    assert (
        "struct<transaction_date:string,amfi_code:bigint,amount_inr:string,state:string>"
        in plan
    )


def test_comparison_pushes_down_fund_filter(spark, market_dir, plan_of):
    inputs = Inputs(spark, market_dir)
    fund_names = {3: "A", 5: None}
    end_date = dt.date(2026, 1, 1)
    comparison_df = comparison.rebased_comparison(
        inputs.prices(), inputs.closes(), fund_names, end_date
    )
    assert "In(amfi_code, [3,5])" in plan_of(comparison_df, "formatted")


def test_trends_filter_funds_before_first_shuffle(plan_of, query):
    plan_above_scan = plan_of(query("nav_trends")).partition(
        "FileScan parquet [line_no,amfi_code,date"
    )[0]
    assert "LeftSemi" in plan_above_scan.rpartition("Exchange")[2]


def test_creating_inputs_sets_required_session_config(spark, market_dir):
    session = spark.newSession()
    Inputs(session, market_dir)
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_text_is_parsed_once(plan_of, query):
    assert plan_of(query("clean_nav_prices")).count("regexp_extract(") == 2
    assert (
        plan_of(query("flatten_nav_payloads"), "formatted").count('concat({"body":')
        == 1
    )


def test_windows_for_unused_panel_columns_are_pruned(plan_of, query):
    assert plan_of(query("sharpe_sortino")).count("windowspecdefinition") == 2


@pytest.fixture(scope="module")
def skewed(spark):
    """Return raw rows where a third share one fund and date, with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
    return session.range(0, 90_000, numPartitions=3).selectExpr(
        "id AS line_no",
        "if(id % 3 = 0, 0, id % 1000) AS amfi_code",
        "CAST(id AS string) AS investor_id",
        *(
            f"concat('2025-01-0', 1 + id % 3) AS {name}"
            for name in ("date", "transaction_date")
        ),
        *(f"CAST(id + 1 AS string) AS {name}" for name in ("nav", "amount_inr")),
        *(f"'SIP' AS {name}" for name in ("transaction_type", "state", "kyc_status")),
    )


def count_skew_joins(plan_of, df):
    """Execute the DataFrame and count the joins in which AQE split a skewed partition."""
    checksum_df = df.selectExpr("max(xxhash64(*))")
    checksum_df.collect()
    return plan_of(checksum_df).count("skew=true")


def test_uses_skew_join_when_dimension_is_too_large_to_broadcast(plan_of, skewed):
    funds = dimensions.build_dim_fund(skewed.withColumnRenamed("nav", "category"))
    totals = flows.daily_category_flows(cleaning.clean_transactions(skewed), funds)
    assert count_skew_joins(plan_of, totals) == 1


def test_transaction_pricing_uses_skew_joins_for_hot_fund_and_date(plan_of, skewed):
    transactions = cleaning.clean_transactions(skewed)
    prices = cleaning.clean_prices(skewed)
    assert (
        count_skew_joins(plan_of, positions.investor_positions(transactions, prices))
        == 2
    )


def test_rejection_audit_uses_skew_join_for_duplicate_prices(plan_of, skewed):
    assert count_skew_joins(plan_of, cleaning.rejected_prices(skewed)) == 1


def test_recommendations_use_skew_join_for_popular_fund(plan_of, skewed):
    transactions = cleaning.clean_transactions(skewed)
    co_purchases = transactions.where("investor_id IN ('1', '3')").replace(
        {"1": "both", "3": "both"}
    )
    funds = skewed.sparkSession.range(1000).toDF("amfi_code")
    recommendations_df = recommendations.recommend_from_purchases(
        transactions.union(co_purchases), funds, dt.date.max
    )
    assert count_skew_joins(plan_of, recommendations_df) >= 1
