"""Tests that sketch estimates and approximate similarity search stay close to exact results."""

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pytest import approx

from fundlake.operators import panel, similarity
from tests.comparing import run_named_sql

DATASET_NAMES = ["market", "sf0.01"]


@pytest.mark.answers("approx_column_cardinality")
@pytest.mark.parametrize("tables", DATASET_NAMES)
def test_column_cardinality(answer, data_dirs, tables):
    expected = {}
    for dataset in ("nav_history", "investor_transactions", "portfolio_holdings"):
        table = pq.read_table(f"{data_dirs[tables]}/{dataset}.parquet")
        for name in table.column_names:
            distinct_count = approx(
                pc.count_distinct(table[name]).as_py(), rel=0.05, abs=2
            )
            expected[dataset, name] = [pc.count(table[name]).as_py(), distinct_count]
    rows = [
        row.values() for row in answer("approx_column_cardinality", tables).to_pylist()
    ]
    assert {(dataset, name): counts for dataset, name, *counts in rows} == expected


@pytest.mark.answers("approx_active_investors")
@pytest.mark.parametrize("tables", DATASET_NAMES)
def test_active_investors(answer, data_dirs, tables):
    transactions = query_with_fund_attribute(
        data_dirs[tables], "clean_transactions", "fund_house"
    )
    months = transactions.transaction_date.dt.strftime("%Y-%m")
    periods = pd.concat(
        [transactions.assign(period=months), transactions.assign(period="all")]
    )
    exact = periods.groupby(["fund_house", "period"]).investor_id.agg(
        ["size", "nunique"]
    )
    result = answer("approx_active_investors", tables).to_pandas()
    result = result.set_index(["fund_house", "period"]).sort_index()
    assert result.transactions_count.to_dict() == exact["size"].to_dict()
    assert list(result.active_investors) == approx(
        list(exact["nunique"]), rel=0.05, abs=2
    )


@pytest.mark.answers("approx_category_var")
@pytest.mark.parametrize("tables", DATASET_NAMES)
def test_category_value_at_risk(answer, data_dirs, tables):
    returns = query_with_fund_attribute(data_dirs[tables], "daily_returns", "category")
    groups = returns.groupby(["category", returns.date.dt.year]).daily_return
    rows = answer("approx_category_var", tables).to_pylist()
    assert len(rows) == groups.ngroups
    for row in rows:
        group = groups.get_group((row["category"], row["year"]))
        assert row["observations"] == len(group)
        assert group.min() <= row["var_95"] <= group.max()
        assert (group < row["var_95"]).sum() <= 0.051 * len(group) + 1
        assert (group <= row["var_95"]).sum() >= 0.049 * len(group) - 1


@pytest.mark.answers("approx_correlated_funds")
@pytest.mark.parametrize("tables", ["market", "sf0.1"])
def test_correlated_funds(answer, data_dirs, tables):
    returns = run_named_sql("daily_returns", data_dirs[tables]).to_pandas()
    recent = returns[returns.date > returns.date.max() - dt.timedelta(365)]
    wide = recent.pivot(
        index="date", columns="amfi_code", values="daily_return"
    ).dropna(axis=1)
    assert_close_peers(
        answer("approx_correlated_funds", tables), wide.loc[:, wide.nunique() > 1]
    )


@pytest.mark.parametrize("funds", [3, 150])
def test_correlated_funds_with_duplicate_return_series(frame, funds):
    rng = np.random.default_rng(1)
    returns = rng.normal(0, 0.01, (funds, 2)) @ rng.normal(size=(2, 21))
    returns += rng.normal(0, 0.003, returns.shape)
    returns[: funds // 3] = returns[-1]
    prices = [
        (code, dt.date(2025, 1, 1 + day), nav)
        for (code, day), nav in np.ndenumerate(np.cumprod(1 + returns, axis=1))
    ]
    daily_df = panel.daily_panel(frame(prices, "amfi_code long, date date, nav double"))
    peers = similarity.find_correlated_funds(daily_df, days=20, shard_size=16).toArrow()
    assert_close_peers(peers, pd.DataFrame(returns[:, 1:].T))


def test_correlated_funds_maintain_recall_with_independent_returns(spark):
    returns = pd.DataFrame(np.random.default_rng(2).normal(0, 0.01, (60, 1600)))
    daily_df = returns.melt(
        var_name="amfi_code", value_name="daily_return", ignore_index=False
    )
    daily_df = spark.createDataFrame(
        pa.Table.from_pandas(daily_df.reset_index())
    ).selectExpr(
        "*",
        "date_from_unix_date(index) AS date",
        "date_from_unix_date(59) AS last_date",
    )
    assert_close_peers(
        similarity.find_correlated_funds(daily_df, days=60).toArrow(), returns
    )


def query_with_fund_attribute(data_dir, statement_name, attribute):
    """Run a named SQL statement, left join dim_fund and fill nulls in ``attribute`` with "Unknown"."""
    df = run_named_sql(statement_name, data_dir).to_pandas(date_as_object=False)
    funds = run_named_sql("build_dim_fund", data_dir).to_pandas()
    return df.merge(funds, how="left").fillna({attribute: "Unknown"})


def assert_close_peers(result, eligible_returns):
    correlations = eligible_returns.corr()
    peers_by_fund = result.to_pandas().sort_values("position").groupby("amfi_code")
    assert set(peers_by_fund.groups) == set(correlations)
    within_tolerance = []
    for code, peers in peers_by_fund:
        exact_correlations = correlations[code].drop(code)
        assert list(peers.position) == list(
            range(1, min(5, len(exact_correlations)) + 1)
        )
        assert peers.peer_code.is_unique and peers.correlation.is_monotonic_decreasing
        assert list(peers.correlation) == approx(
            list(exact_correlations[peers.peer_code])
        )
        within_tolerance += list(
            peers.correlation >= exact_correlations.nlargest(5).min() - 0.005
        )
    assert np.mean(within_tolerance) >= 0.95
