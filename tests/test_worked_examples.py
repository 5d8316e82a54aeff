"""Small test cases with expected values calculated by hand, independently of the reference SQL."""

import datetime as dt
import math

import pytest
from pyspark.sql.functions import lit

from fundlake.models import clusters
from fundlake.operators import (
    assets,
    backtest,
    benchmarks,
    catalog,
    cleaning,
    comparison,
    constraints,
    dimensions,
    flows,
    frames,
    investors,
    panel,
    payloads,
    performance,
    positions,
    price_reports,
    reconciliation,
    regression,
    risk,
    scoring,
)
from fundlake.settings import AnnualisationConventions
from fundlake.sources import schemas
from tests.comparing import close_to, tuples
from tests.market import build_payload_body

# Four periods per year and a zero risk-free rate simplify the hand calculations.
QUARTERLY_CONVENTIONS = AnnualisationConventions(risk_free_rate=0.0, periods_per_year=4)
TRANSACTIONS_SCHEMA = (
    "investor_id string, amfi_code long, transaction_date date, transaction_type string, "
    "amount double, state string"
)


def day(day_number):
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return dt.date(2023, 12, 31) + dt.timedelta(day_number)


def assert_rows_close(df, *expected):
    assert tuples(df) == [close_to(row, abs=1e-9, rel=1e-6) for row in expected]


@pytest.fixture
def series(frame):
    """Return a factory for (key, date, value) DataFrames.

    Each key maps to a list of daily values starting on day 1, or a dict keyed by day number.
    """

    def build_series(values, schema="amfi_code long, date date, nav double"):
        daily_values = {
            key: v if isinstance(v, dict) else dict(enumerate(v, 1))
            for key, v in values.items()
        }
        return frame(
            [
                (key, day(n), float(v))
                for key in values
                for n, v in daily_values[key].items()
            ],
            schema,
        )

    return build_series


@pytest.fixture
def closes(series):
    return lambda **values: series(
        values, "index_name string, date date, close_value double"
    )


@pytest.fixture
def funds(frame):
    rows = [(1, "A", "H1", "Equity", "High"), (2, "B", "H2", "equity hybrid", "High")]
    rows += [(3, "A", "H2", "Debt", "Moderate")]
    return frame(
        rows,
        "amfi_code long, fund_name string, fund_house string, category string, risk_level string",
    )


def test_sortino_uses_stddev_of_negative_returns_about_their_mean(series):
    returns_df = panel.daily_returns(series({1: [100, 90, 63, 126]}))
    assert_rows_close(
        performance.return_summary(returns_df), (1, 3, 0.2, 0.7, -0.3, 1.0)
    )
    assert_rows_close(
        performance.sharpe_sortino(returns_df, QUARTERLY_CONVENTIONS),
        (1, 0.8 / 1.4, 2.828427),
    )


def test_regression_with_residuals_and_tracking_error(series, closes, funds):
    # The index returns -10%, 0 and 10%, and the fund -10%, 10% and 60%.
    returns_df = panel.daily_returns(series({1: [100, 90, 99, 158.4]}))
    index_df = closes(NIFTY50=[100, 90, 90, 99])
    joined_df = benchmarks.join_benchmark_returns(
        returns_df, benchmarks.benchmark_returns(index_df)
    )
    assert_rows_close(
        joined_df.select("daily_return", "benchmark_return"),
        (-0.1, -0.1),
        (0.1, 0),
        (0.6, 0.1),
    )
    # With one degree of freedom, the t-distribution is the Cauchy distribution.
    slope_p, intercept_p = (
        1 - 2 * math.atan(t) / math.pi for t in (3.5 / 0.75**0.5, 0.2 / 0.005**0.5)
    )
    inference_df = regression.regression_inference(joined_df, QUARTERLY_CONVENTIONS)
    assert_rows_close(
        inference_df, (1, 0.8, 3.5, 0.9707253, 0.8660254, slope_p, intercept_p)
    )
    assert_rows_close(
        regression.rolling_alpha_beta(joined_df, conventions=QUARTERLY_CONVENTIONS),
        (1, "2024-01", 3, 0.8, 3.5),
    )
    assert_rows_close(
        performance.tracking_error(
            returns_df, index_df, conventions=QUARTERLY_CONVENTIONS
        ),
        (1, 0.5291503, None),
    )
    assert_rows_close(
        scoring.alpha_beta_report(returns_df, index_df, funds, QUARTERLY_CONVENTIONS),
        (
            1,
            0.8,
            3.5,
            49 / 52,
            1.1094004,
            None,
            0.5291503,
            None,
            "A",
            "H1",
            "Equity",
            "High",
        ),
    )


def test_fund_metrics_and_return_reconciliation_with_short_history(
    frame, series, closes
):
    daily_df = panel.daily_panel(series({1: [100, 50, 800]}))
    reported_rows = [
        {"line_no": 2, "amfi_code": 1, "expense_ratio_pct": "1", "return_1yr_pct": "5"},
        {
            "line_no": 1,
            "amfi_code": 1,
            "expense_ratio_pct": "9",
            "return_1yr_pct": "650",
        },
    ]
    reported_df = frame(reported_rows, schemas.SCHEME_PERFORMANCE)
    benchmark_df = benchmarks.benchmark_returns(closes())
    metrics_df = scoring.fund_figures(
        daily_df, benchmark_df, cleaning.expense_ratios(reported_df)
    )
    metric_columns = (
        "cagr_1y",
        "cagr_3y",
        "alpha",
        "max_drawdown",
        "max_drawdown_end_date",
        "expense_ratio",
    )
    assert_rows_close(metrics_df.select(*metric_columns), (7, 1, None, -0.5, day(2), 9))
    reconciled_df = performance.reconcile_returns(
        daily_df, cleaning.reported_returns(reported_df)
    )
    assert_rows_close(
        reconciled_df.filter("years < 5"),
        (1, 1, 650, 700, -50, False),
        (1, 3, None, 100, None, False),
    )


def test_series_are_rebased_before_filtering_to_common_dates(series, closes):
    prices_df = series({1: [10, 20, 30]})
    index_df = closes(NIFTY50={2: 400, 3: 500})
    assert_rows_close(
        comparison.rebased_comparison(prices_df, index_df, {1: "A"}, day(3)),
        ("1", day(2), "A", 200),
        ("1", day(3), "A", 300),
        ("NIFTY50", day(2), "NIFTY50", 100),
        ("NIFTY50", day(3), "NIFTY50", 125),
    )


def test_var_breaches_use_previous_year_threshold(series):
    returns_df = series(
        {1: {-1: -0.2, 0: 0.2, 1: -0.19, 2: -0.17}},
        "amfi_code long, date date, daily_return double",
    )
    assert_rows_close(risk.var_backtest(returns_df), (1, 2024, -0.18, 2, 1, 0.5))


def test_price_reports(series, funds):
    prices_df = series(
        {1: {30: 10, 31: 20, 32: 10}, 2: {30: 100, 31: 110, 32: 132}, 9: {32: 5}}
    )
    monthly_df = price_reports.monthly_average_nav(prices_df, funds).drop("fund_name")
    assert_rows_close(
        monthly_df,
        (1, "2024-01", 15),
        (1, "2024-02", 10),
        (2, "2024-01", 105),
        (2, "2024-02", 132),
    )
    assert_rows_close(
        price_reports.top_volatile_funds(prices_df, funds, 1, more_days_than=2),
        (2, "B", 13.366625),
    )
    assert_rows_close(
        price_reports.top_volatile_funds(prices_df, funds, 1, more_days_than=3)
    )
    trends_df = price_reports.nav_trends(
        prices_df, catalog.FundFilter(categories=["Equity"]).apply(funds)
    )
    assert_rows_close(
        price_reports.nav_summary(trends_df), ("A", 10, 20, 40 / 3, 5.773503)
    )
    weekly_df = price_reports.weekly_summary(prices_df, funds, day(31))
    assert_rows_close(
        weekly_df,
        (1, "A", 25, 106.066017, -50, 100, 1, 2),
        (2, "B", 15, 7.071068, 10, 20, 0, 2),
    )
    assert_rows_close(price_reports.weekly_headline(weekly_df), (2, 25, "B"))
    pivoted_df = frames.pivot_wide(
        prices_df, "date", "amfi_code", "nav", {9: "nine", 4: "four"}
    )
    assert_rows_close(pivoted_df, (day(32), 5, None))


def test_positions_flows_and_cohorts(frame, series):
    prices_df = series({1: {1: 10, 3: 20, 32: 25}})
    rows = [
        ("a", 1, day(2), "SIP", 100.0, "Goa"),
        ("a", 1, day(32), "Redemption", 50.0, None),
    ]
    rows += [("a", 1, day(0), "SIP", 30.0, "Goa"), ("b", 2, day(0), "SIP", 20.0, None)]
    transactions_df = frame(rows, TRANSACTIONS_SCHEMA)
    assert_rows_close(
        positions.investor_positions(transactions_df, prices_df),
        ("a", 1, 100, 50, 8, 200, 1),
        ("b", 2, 0, 0, 0, None, 1),
    )
    assert_rows_close(
        flows.transactions_by_state(transactions_df), (None, 2, 70), ("Goa", 2, 130)
    )
    monthly_df = flows.fund_monthly_flows(transactions_df, prices_df).filter(
        "month >= '2024'"
    )
    assert_rows_close(
        monthly_df,
        (1, "2024-01", 100, 0, 0, 100, 1, None),
        (1, "2024-02", 0, 0, 50, -50, 1, 0.25),
    )
    assert_rows_close(investors.sip_cohorts(transactions_df), (2023, 50, 150, 1))
    assert_rows_close(
        investors.cohort_retention(transactions_df),
        (2023, 2023, 2, 2, 1, 50),
        (2023, 2024, 2, 1, 0.5, 100),
    )


def test_redemptions_use_fifo_and_are_capped_at_units_held(frame, series):
    prices_df = series({1: [5, 10, 20, 40, 40, 50, 25]})
    cash_flows = [
        (1, -50),
        (2, 100),
        (3, 200),
        (3, -100),
        (4, -400),
        (5, -999),
        (6, -10),
        (7, 100),
        (7, -25),
        (9, -5),
    ]
    rows = [
        ("a", 1, day(n), "SIP" if amount > 0 else "Redemption", float(abs(amount)))
        for n, amount in cash_flows
    ]
    assert_rows_close(
        positions.realised_gains(frame(rows, TRANSACTIONS_SCHEMA), prices_df).drop(
            "investor_id", "amfi_code"
        ),
        (day(1), 50, 0, 0, 0, 0),
        (day(3), 100, 5, 100, 50, 50),
        (day(4), 400, 10, 400, 5 * 10 + 5 * 20, 250),
        (day(5), 999, 5, 200, 100, 100),
        (day(6), 10, 0, 0, 0, 0),
        (day(7), 25, 1, 25, 25, 0),
    )


def test_fund_house_aum_is_attributed_to_each_of_its_funds(frame, funds):
    snapshots = [("2024-01-01", "H1", None, "30"), ("2024-01-01", "H2", None, "10")]
    snapshots += [
        ("2024-01-06", "H2", None, "20"),
        ("2024-01-06", "H1", None, "NA"),
        ("bad", "H1", None, "9"),
    ]
    aum_df = dimensions.build_fact_aum(
        frame(snapshots, schemas.AUM_BY_FUND_HOUSE), funds
    )
    assert_rows_close(
        aum_df,
        (1, day(1), 30),
        (2, day(1), 10),
        (2, day(6), 20),
        (3, day(1), 10),
        (3, day(6), 20),
    )
    assert_rows_close(assets.top_funds_by_aum(aum_df, funds), ("A", 60), ("B", 30))
    assert_rows_close(
        assets.aum_share(aum_df, funds).select("amfi_code", "weight_percentage"),
        (1, 75),
        (2, 25),
        (2, 100),
    )
    assert_rows_close(
        assets.aum_concentration(aum_df, funds), (day(1), 0.625), (day(6), 1)
    )


def test_dim_date_covers_forward_filled_prices_transactions_and_raw_snapshots(
    frame, series
):
    snapshots_df = frame([("2024-01-06", None, None, "NA")], schemas.AUM_BY_FUND_HOUSE)
    assert_rows_close(
        dimensions.build_dim_date(
            series({1: {0: 1, 2: 1}}),
            frame([("a", 1, day(2))], TRANSACTIONS_SCHEMA),
            snapshots_df,
        ),
        (day(0), 31, 12, 2023, 4, 1),
        (day(1), 1, 1, 2024, 1, 0),
        (day(2), 2, 1, 2024, 1, 0),
        (day(6), 6, 1, 2024, 1, 1),
    )


def test_sector_weights_are_normalised_by_total_valid_weight(frame):
    holdings = [
        ("x", "IT", 30.0),
        ("x", "IT", 30.0),
        ("y", "IT", 30.0),
        ("z", None, 20.0),
        ("w", "Oil", -5.0),
    ]
    rows = [
        (1, symbol, None, sector, weight, None, None, "2024-01-01")
        for symbol, sector, weight in holdings
    ]
    assert_rows_close(
        assets.sector_concentration(frame(rows, schemas.PORTFOLIO_HOLDINGS)),
        (1, day(1), 2, 0.625, "IT", 0.75),
    )


def test_fund_screening_facets_and_recommendations(frame, funds):
    expense_ratios_df = frame(
        [(1, 0.99), (2, 1.0), (9, 0.5)], "amfi_code long, expense_ratio double"
    )
    assert_rows_close(catalog.low_cost_funds(expense_ratios_df, funds), (1, "A", 0.99))
    assert_rows_close(
        catalog.fund_facets(funds).filter("facet = 'fund_name'"),
        ("fund_name", "A", 2),
        ("fund_name", "B", 1),
    )
    requests_df = frame(
        [(1, "a", " HIGH "), (2, "b", "reckless"), (3, "c", "low")],
        schemas.ADVICE_REQUESTS,
    )
    recommendations_df = catalog.recommend_by_risk_appetite(requests_df, funds).select(
        "request_id", "position", "amfi_code"
    )
    assert_rows_close(recommendations_df, (1, 1, 1), (1, 2, 2), (2, 1, 3))


def test_counts_constraint_violations_in_raw_data(frame):
    violations_df = constraints.count_raw_violations(
        frame([(1, 7, None, "A"), (2, 7), (3, None, None, "B")], schemas.FUND_MASTER),
        frame(
            [(1, None, "2024-02-30", "-1"), (2, 8, "2024-01-01", "1")],
            schemas.NAV_HISTORY,
        ),
        frame(
            [("a", None, 7, "sip"), ("a", None, 7, None)], schemas.INVESTOR_TRANSACTIONS
        ),
        frame([(1, 7)], schemas.SCHEME_PERFORMANCE),
    )
    violated_rules = [
        "code_not_null",
        "code_unique",
        "date_not_null",
        "fund_exists",
        "name_not_null",
        "type_allowed",
    ]
    assert_rows_close(
        violations_df.filter("violations > 0").drop("dataset"),
        *((rule, 1) for rule in violated_rules)
    )


def test_fetch_outcomes(frame):
    valid_body = build_payload_body(("01-01-2024", "1"))
    fetched_at = dt.datetime(2024, 1, 1, 12, tzinfo=dt.UTC)
    responses = [
        (1, 200, valid_body),
        (2, 200, valid_body),
        (2, 200, valid_body),
        (3, 500, valid_body),
        (4, 200, "<html>"),
    ]
    rows = [
        (fetch_id, 7, "", fetched_at, status, body)
        for fetch_id, status, body in responses
    ]
    assert_rows_close(
        payloads.summarise_fetches(frame(rows, schemas.NAV_PAYLOADS)),
        (7, 4, 2, 1, 1, 2),
    )


def test_only_file_prices_outside_fetched_date_range_count_as_lost(series):
    fetched_df = series({1: {2: 10, 4: 15, 5: 9}, 2: [1]}).withColumn(
        "fetch_id", lit(8)
    )
    daily_outcomes_df = reconciliation.compare_sources(
        fetched_df, series({1: [9, 10, 11, 12], 3: [1]})
    )
    assert_rows_close(
        reconciliation.summarise_outcomes(daily_outcomes_df),
        (1, 8, 1, 1, 1, 2, 1, 0.25),
        (2, 8, 0, 0, 1, 0, 0, None),
    )


def test_backtest_scores_have_no_lookahead_bias(frame, series, closes):
    december_navs = {
        1: [1, 2, 5, 9],
        2: [9, 8, 10, 11],
        3: [9, 7, 8, 8],
        4: [9, 5, 4, 1],
    }
    january_navs = {1: {5: 9.9}, 2: {5: 14.3}, 3: {5: 9.6}, 4: {}}
    prices_df = series(
        {
            code: dict(enumerate(navs, -4)) | january_navs[code]
            for code, navs in december_navs.items()
        }
    )
    index_df = closes(
        NIFTY50=dict(enumerate([100, 101, 99.99, 99.99], -4)), NIFTY100=[1, 2]
    )
    expense_ratios_df = frame(
        [(code, float(code)) for code in december_navs],
        "amfi_code long, expense_ratio double",
    )
    assert_rows_close(
        backtest.backtest_scorecard(prices_df, index_df, expense_ratios_df),
        (day(0), 1, 100, 1, 0.1, -0.5),
        (day(0), 2, 200 / 3, 2, 0.3, -0.5),
        (day(0), 3, 100 / 3, 3, 0.2, -0.5),
        (day(0), 4, 0, 4, None, -0.5),
    )
    assert_rows_close(
        backtest.backtest_scorecard(prices_df, closes(), expense_ratios_df)
    )


@pytest.mark.parametrize("absurd", [1e120, 1e308])
def test_outlier_fund_is_assigned_to_separate_cluster(series, absurd):
    navs = {code: [100 + (n * code) % 7 for n in range(400)] for code in range(1, 6)}
    navs[5][-1] = absurd
    cluster_by_fund = dict(
        tuples(
            clusters.cluster_funds_by_risk(panel.daily_panel(series(navs)), 2),
            "amfi_code",
            "cluster",
        )
    )
    assert (
        cluster_by_fund[1]
        == cluster_by_fund[2]
        == cluster_by_fund[3]
        == cluster_by_fund[4]
        != cluster_by_fund[5]
    )
