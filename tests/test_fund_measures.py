"""Tests for return, risk and regression metrics against hand-calculated values."""

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from fundlake.errors import MissingBenchmarkError
from fundlake.functions.statistics import t_angle, t_test_p_value
from fundlake.operators import (
    benchmarks,
    panel,
    performance,
    price_repair,
    regression,
    risk,
)
from fundlake.settings import AnnualisationConventions
from tests.comparing import assert_same_rows, tuples, values

PRICES_SCHEMA = "amfi_code long, date date, nav double"
RETURNS_SCHEMA = "amfi_code long, date date, daily_return double"
CLOSES_SCHEMA = "index_name string, date date, close_value double"


def january_date(day):
    return dt.date(2024, 1, 1) + dt.timedelta(day - 1)


@pytest.fixture
def prices(frame):
    nav_by_day = {4: 100.0, 5: 110.0, 8: 99.0, 9: 121.0}
    rows = [(1, january_date(day), nav) for day, nav in nav_by_day.items()]
    return frame(rows, PRICES_SCHEMA)


@pytest.fixture
def returns_of(frame):
    return lambda series: frame(
        [(1, january_date(n), r) for n, r in enumerate(series, 1)], RETURNS_SCHEMA
    )


def test_forward_fill_covers_weekends_and_is_idempotent(prices):
    filled = panel.forward_fill_prices(prices)
    assert values(filled, "nav") == [100, 110, 110, 110, 99, 121]
    assert_same_rows(panel.forward_fill_prices(filled), filled)
    assert_same_rows(panel.drawdown_series(filled), panel.drawdown_series(prices))


def test_forward_filled_days_have_zero_return(prices):
    assert values(panel.daily_returns(prices), "daily_return") == approx(
        [0.1, 0, 0, -0.1, 2 / 9]
    )


def test_moving_average_starts_with_partial_windows(prices):
    averages = panel.moving_average(panel.forward_fill_prices(prices), days=2)
    assert values(averages, "ma_2") == [100, 105, 110, 110, 104.5, 110]


def test_cagr_annualises_short_history_over_full_horizon(prices):
    (growth,) = tuples(performance.compound_growth(panel.daily_panel(prices)))
    assert growth == approx((1, 0.21, 0.065602, 0.038860), abs=1e-6)


def test_sharpe_sortino_uses_annualisation_conventions(prices):
    returns = panel.daily_returns(prices)
    assert tuples(performance.sharpe_sortino(returns)) == [(1, approx(5.750941), None)]
    unannualised = performance.sharpe_sortino(
        returns, AnnualisationConventions(risk_free_rate=0, periods_per_year=1)
    )
    assert values(unannualised, "sharpe_ratio") == approx(
        [0.044444 / 0.121969], rel=1e-4
    )


def test_tail_risk_interpolates(prices):
    returns = panel.daily_returns(prices)
    assert tuples(risk.tail_risk(returns)) == [approx((1, -0.08, -0.1))]
    assert tuples(risk.tail_risk(returns, confidence=75)) == [approx((1, 0, -0.1 / 3))]


def test_drawdown_starts_on_last_day_at_peak(prices):
    max_drawdown = risk.max_drawdown(panel.daily_panel(prices))
    assert tuples(max_drawdown) == [(1, approx(-0.1), january_date(7), january_date(8))]


def test_first_of_two_equal_drawdowns_is_reported(frame):
    rows = [
        (1, january_date(day), nav)
        for day, nav in enumerate([8.0, 4.0, 4.0, 16.0, 8.0], 1)
    ]
    max_drawdown = risk.max_drawdown(panel.daily_panel(frame(rows, PRICES_SCHEMA)))
    assert tuples(max_drawdown) == [(1, -0.5, january_date(1), january_date(2))]


def test_anomaly_detection_distinguishes_decimal_slips_splits_and_gaps(frame):
    nav_by_day = {1: 10.0, 2: 100.0, 3: 10.5, 4: 1.05, 5: 1.1, 36: 1.2}
    rows = [(1, january_date(day), nav) for day, nav in nav_by_day.items()]
    assert tuples(
        price_repair.detect_price_anomalies(frame(rows, PRICES_SCHEMA)),
        "date",
        "anomaly",
    ) == [
        (january_date(2), "slip"),
        (january_date(4), "split"),
        (january_date(36), "gap"),
    ]


def test_repeated_decimal_slip_is_detected_and_final_jump_is_unconfirmed(frame):
    navs_by_fund = {1: [10, 10, 100, 10, 100, 10, 10], 2: [10, 10, 100]}
    rows = [
        (code, january_date(day), float(nav))
        for code in navs_by_fund
        for day, nav in enumerate(navs_by_fund[code], 1)
    ]
    anomalies = price_repair.detect_price_anomalies(frame(rows, PRICES_SCHEMA))
    assert tuples(anomalies, "amfi_code", "date", "anomaly") == [
        (1, january_date(3), "slip"),
        (1, january_date(5), "slip"),
        (2, january_date(3), "unconfirmed"),
    ]


def test_skewness_and_kurtosis_are_bias_corrected(returns_of):
    distribution = performance.return_distribution(
        returns_of([1.0, 2.0, 4.0, 8.0, 20.0])
    )
    assert tuples(distribution, "median_return", "skewness", "excess_kurtosis") == [
        approx((4, 1.640639, 2.6125))
    ]


def test_only_last_histogram_bin_includes_upper_edge(returns_of):
    histogram = performance.return_histogram(returns_of([0.0, 1.0, 3.0, 4.0]), bins=4)
    assert tuples(histogram) == [(1, 1, 0, 1, 1), (1, 2, 1, 2, 1), (1, 4, 3, 4, 2)]


@pytest.mark.parametrize("days", [2, 5])
def test_rolling_sharpe_is_numerically_stable_after_outlier(returns_of, days):
    series = [1e-5, 3e-5, 1e6, *(1e-5 * (n % 3) for n in range(12)), *[0.1] * 11, 0.2]
    windows = [series[max(end - days, 0) : end] for end in range(1, len(series) + 1)]
    expected = [
        (
            approx(
                statistics.mean(window) / statistics.stdev(window) * math.sqrt(252),
                rel=1e-12,
            )
            if len(window) == days and len(set(window)) > 1
            else None
        )
        for window in windows
    ]
    assert (
        values(risk.rolling_sharpe(returns_of(series), days), "sharpe_ratio")
        == expected
    )


def test_regression_handles_perfect_fit_constant_series_and_too_few_observations(frame):
    returns = (0.01, -0.02, 0.03)
    rows = [(1, 0.001 + 2 * b, b) for b in returns] + [(2, 0.1, b) for b in returns]
    rows += [(3, r, 0.1) for r in returns] + [(4, b, b) for b in returns[:2]]
    paired_returns = frame(
        rows, "amfi_code long, daily_return double, benchmark_return double"
    )
    assert tuples(regression.regression_inference(paired_returns)) == [
        approx((1, 0.252, 2, 1, 0, 0, 0), abs=1e-7),
        (2, approx(25.2), 0, None, 0, None, None),
        (3, None, None, None, None, None, None),
    ]


def test_t_test_p_value_matches_published_critical_values(frame):
    # Two-sided 5% critical values of Student's t, keyed by degrees of freedom.
    critical_values = {
        1: 12.706205,
        2: 4.302653,
        3: 3.182446,
        4: 2.776445,
        9: 2.262157,
        1000: 1.962339,
    }
    df = frame(list(critical_values.items()), "degrees long, t double")
    angle = t_angle(-col("t"), lit(1.0), col("degrees"))
    p_values = df.withColumn("p", t_test_p_value(angle, col("degrees")))
    assert values(p_values, "p") == approx([0.05] * len(critical_values), abs=1e-7)


def test_index_return_is_zero_on_gaps_and_omitted_after_zero_close(frame):
    rows = [
        ("A", january_date(day), close)
        for day, close in {2: 10.0, 4: 0.0, 5: 3.0}.items()
    ]
    rows += [("B", january_date(day), 1.0) for day in (1, 3, 6)]
    returns = benchmarks.index_returns(frame(rows, CLOSES_SCHEMA), ["A"])
    assert tuples(returns) == [
        ("A", january_date(3), 0),
        ("A", january_date(4), -1),
        ("A", january_date(6), 0),
    ]


def test_first_available_benchmark_is_used(frame):
    rows = [
        (name, january_date(day), 1.0) for name in ("NIFTY50", "X") for day in (1, 2)
    ]
    closes = frame(rows, CLOSES_SCHEMA)
    assert values(benchmarks.benchmark_returns(closes), "index_name") == ["NIFTY50"]
    assert benchmarks.require_benchmark(closes, ["Y", "X", "NIFTY50"]) == "X"
    assert benchmarks.benchmark_returns(closes, ["Y", "Z"]).isEmpty()
    with pytest.raises(MissingBenchmarkError, match="Y, Z"):
        benchmarks.require_benchmark(closes, ["Y", "Z"])


@pytest.mark.parametrize(
    ("operator", "nonsense"),
    [
        (performance.compound_growth, {"horizons": [0]}),
        (performance.return_histogram, {"bins": 0}),
        (panel.moving_average, {"days": 0}),
        (risk.rolling_sharpe, {"days": 1}),
        (risk.tail_risk, {"confidence": 100}),
        (risk.projection_bands, {"steps": 0}),
    ],
)
def test_invalid_parameters_raise_value_error(prices, operator, nonsense):
    with pytest.raises(ValueError):
        operator(panel.daily_panel(prices), **nonsense)
