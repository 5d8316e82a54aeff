"""Tests for edge cases in investor, flow and asset reports."""

import datetime as dt

import pytest
from pytest import approx

from fundlake.operators import assets, catalog, flows, investors
from tests.comparing import run_named_sql, tuples, values

AS_OF = dt.date(2026, 3, 31)
FUNDS_SCHEMA = "amfi_code long, fund_name string, category string, risk_level string"


@pytest.fixture
def sips(frame):
    """Return a factory that builds SIP transactions from ``(investor, days before AS_OF, amount)``."""
    return lambda payments: frame(
        [
            (investor, AS_OF - dt.timedelta(age), 1, "SIP", amount)
            for investor, age, amount in payments
        ],
        "investor_id string, transaction_date date, amfi_code long, transaction_type string, "
        "amount double",
    )


def test_lapse_requires_three_payments_and_45_inactive_days(sips):
    payment_ages = {
        "lapsed": (45, 75, 105),
        "recent": (44, 75, 105),
        "casual": (90, 120),
    }
    payments = sips(
        [
            (investor, age, 1.0)
            for investor in payment_ages
            for age in payment_ages[investor]
        ]
    )
    assert values(investors.find_lapsed_investors(payments, AS_OF), "investor_id") == [
        "lapsed"
    ]


def test_continuity_requires_six_payments_and_allows_35_day_gap(sips):
    schedules = {"steady": (6, 35), "slow": (6, 36), "new": (5, 60)}
    payments = sips(
        [
            (investor, n * gap, 1.0)
            for investor, (count, gap) in schedules.items()
            for n in range(count)
        ]
    )
    assert tuples(investors.sip_continuity(payments)) == [
        ("slow", 36, "at-risk"),
        ("steady", 35, "active"),
    ]


def test_yoy_growth_is_null_after_missing_year(sips):
    payments = sips([("a", 3 * 365, 100.0), ("a", 2 * 365, 150.0), ("a", 0, 300.0)])
    assert values(flows.sip_yoy_growth(payments), "yoy_growth") == [None, 0.5, None]


def test_ytd_flows_are_null_only_without_transactions(sips):
    payments = sips([("a", 90, 1.0), ("a", 89, 10.0), ("a", -5, 100.0)])
    assert tuples(flows.ytd_flows(payments, AS_OF)) == [(110, 0)]
    assert tuples(flows.ytd_flows(payments, dt.date(2027, 1, 1))) == [(None, None)]


def test_allocation_weights_use_all_dates_or_latest_snapshot(frame):
    snapshots = [(1, dt.date(2025, 3, 31), 100.0), (1, AS_OF, 300.0)]
    aum = frame(snapshots, "amfi_code long, date date, total_aum double")
    funds = frame([(1, "A", "Equity", "Low")], FUNDS_SCHEMA)
    assert tuples(assets.category_allocation(aum, funds)) == [("Equity", 300, 0.75, 1)]


def test_fund_filter_requires_all_criteria_and_empty_list_matches_nothing(frame):
    rows = [
        (1, "A", "Equity", "Low"),
        (2, "B", "Equity", "Low"),
        (3, "A", "Debt", "Low"),
    ]
    funds = frame(rows, FUNDS_SCHEMA)
    assert values(catalog.FundFilter().apply(funds), "amfi_code") == [1, 2, 3]
    assert values(
        catalog.FundFilter(["Equity"], ["Low"], ["A"]).apply(funds), "amfi_code"
    ) == [1]
    assert catalog.FundFilter(names=[]).apply(funds).isEmpty()


def bisect_growth_rate(amounts, years, target_value):
    def future_value(growth):
        return (amounts * growth**years).sum()

    low, high = 0.01, 100.0
    if not (years.any() and future_value(low) <= target_value <= future_value(high)):
        return None
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if future_value(mid) < target_value else (low, mid)
    return low


@pytest.mark.answers("sip_money_weighted_return")
@pytest.mark.parametrize("tables", ["market", "sf0.001"])
def test_money_weighted_return_matches_bisection_reference(answer, data_dirs, tables):
    prices = run_named_sql("daily_prices", data_dirs[tables]).to_pandas(
        date_as_object=False
    )
    payments = run_named_sql("sips", data_dirs[tables]).to_pandas(date_as_object=False)
    priced_payments = payments.rename(columns={"transaction_date": "date"}).merge(
        prices
    )
    latest_prices = prices.sort_values("date").groupby("amfi_code").last()
    expected = {}
    for (investor, code), sip in priced_payments.groupby(["investor_id", "amfi_code"]):
        current_value = (sip.amount / sip.nav).sum() * latest_prices.nav[code]
        years = (latest_prices.date[code] - sip.date).dt.days.to_numpy() / 365
        growth = bisect_growth_rate(sip.amount.to_numpy(), years, current_value)
        metrics = (len(sip), sip.amount.sum(), current_value, growth)
        expected[investor, code] = [
            metric and approx(metric, rel=1e-9) for metric in metrics
        ]

    rows = [
        list(row.values())
        for row in answer("sip_money_weighted_return", tables).to_pylist()
    ]
    assert {(investor, code): metrics for investor, code, *metrics in rows} == expected
    assert len(rows) == len(expected)
