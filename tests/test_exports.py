"""Tests for dashboard lookups, wide CSV exports, realised gains and the backtest against plain Python."""

import csv
import io
from collections import deque

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pytest import approx

from fundlake import cli
from fundlake.jobs import advice, dashboard, warehouse_load
from fundlake.plans.scoring.queries import scorecard_backtest
from tests.comparing import assert_same_rows, close_to, run_named_sql, tuples
from tests.market import ONE_PRICE, TWO_PRICES, UNLISTED


def test_trends_by_filter_match_trend_by_code(spark, market_dir, tmp_path, capsys):
    warehouse_dir = str(tmp_path)
    assert cli.main(["trends", warehouse_dir]) == 1
    warehouse_load.load_tables(
        spark, market_dir, warehouse_dir, ["dim_fund", "fact_nav"]
    )
    filtered_df = dashboard.fund_trends(spark, warehouse_dir, names=["Old Timer"])
    assert_same_rows(
        filtered_df.select("date", "nav", "ma_30"),
        dashboard.fund_trend(spark, warehouse_dir, 25),
    )
    assert dashboard.fund_trends(spark, warehouse_dir, categories=[]).isEmpty()
    sort_keys = [
        (row.fund_name, row.date)
        for row in dashboard.fund_trends(spark, warehouse_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)
    assert cli.main(["trends", warehouse_dir, "--name", "Old Timer"]) == 0
    assert "Old Timer" in capsys.readouterr().out
    assert cli.main(["trend", warehouse_dir, str(UNLISTED)]) == 0
    assert "|2025-" in capsys.readouterr().out


def test_returns_matrix_has_one_column_per_requested_fund_with_returns(
    spark, market_dir, tmp_path
):
    fund_args = [f"--fund={code}" for code in (TWO_PRICES, 3, 3, ONE_PRICE, 999)]
    assert cli.main(["returns-matrix", market_dir, str(tmp_path), *fund_args]) == 0
    actual = pd.concat(
        map(pd.read_csv, sorted((tmp_path / "returns_matrix").glob("part-*")))
    )
    returns = run_named_sql("daily_returns", market_dir).to_pandas()
    expected = returns.pivot(index="date", columns="amfi_code")["daily_return"][
        [3, TWO_PRICES]
    ].dropna(how="all")
    assert list(actual.columns) == ["date", "3", str(TWO_PRICES)]
    assert list(actual.pop("date")) == list(map(str, expected.index))
    assert actual.to_numpy() == approx(expected.to_numpy(), nan_ok=True)


@pytest.mark.answers("portfolio_optimizer_run")
def test_weight_csv_exports_match_optimiser_portfolios(
    spark, answer, market_dir, tmp_path, capsys
):
    weight_rows = tuples(advice.publish_weight_sheets(spark, market_dir, str(tmp_path)))
    fund_names = dict(
        zip(
            *run_named_sql("build_dim_fund", market_dir)
            .select([0, 1])
            .to_pydict()
            .values()
        )
    )
    expected = []
    for request in answer("portfolio_optimizer_run").sort_by("request_id").to_pylist():
        csv_texts = advice.read_request_csvs(
            spark, str(tmp_path), request["request_id"]
        )
        if request["status"] != "ok":
            assert csv_texts == {}
            continue
        (header, *frontier_points), (summary_header, (metric, *max_sharpe_row)) = (
            csv.reader(io.StringIO(text)) for text in csv_texts.values()
        )
        fund_columns, weights = zip(
            *sorted(zip(map(fund_names.get, request["amfi_codes"]), request["weights"]))
        )
        assert header == ["target_return", "volatility", "sharpe_ratio", *fund_columns]
        assert summary_header == ["metric", "portfolio_return", *header[1:]]
        assert (metric, len(frontier_points)) == ("max_sharpe", 50)
        assert [*map(float, max_sharpe_row[2:])] == approx(
            [request["sharpe_ratio"], *weights]
        )
        for point, record in enumerate([max_sharpe_row, *frontier_points]):
            for position, (name, weight) in enumerate(zip(fund_columns, record[3:]), 1):
                expected.append(
                    (
                        request["request_id"],
                        point,
                        position,
                        name,
                        *map(float, [weight, *record[:3]]),
                    )
                )
    assert weight_rows == expected and any(
        "\n" in name and '"' in name for _, _, _, name, *_ in weight_rows
    )
    assert cli.main(["show-sheets", str(tmp_path), str(weight_rows[0][0])]) == 0
    assert capsys.readouterr().out.startswith("target_return,")


@pytest.mark.answers("investor_realised_gains")
@pytest.mark.parametrize("tables", ["market", "sf0.01"])
def test_realised_gains_match_fifo_reference(answer, data_dirs, tables):
    prices = run_named_sql("daily_prices", data_dirs[tables]).to_pandas()
    transactions = (
        run_named_sql("clean_transactions", data_dirs[tables])
        .to_pandas()
        .dropna(subset="investor_id")
    )
    transactions = transactions.assign(
        date=transactions.transaction_date,
        selling=transactions.transaction_type == "Redemption",
    ).merge(prices)
    lot_queues, expected = {}, []
    daily_totals = transactions.groupby(
        ["investor_id", "amfi_code", "date", "selling", "nav"]
    ).amount.sum()
    for (investor, code, date, is_sale, nav), amount in daily_totals.items():
        lots = lot_queues.setdefault((investor, code), deque())
        remaining = amount / nav
        cost = 0.0
        if not is_sale:
            lots.append((remaining, nav))
            continue
        while lots and remaining > 0:
            units, price = lots.popleft()
            if units > remaining:
                lots.appendleft((units - remaining, price))
            cost = cost + min(units, remaining) * price
            remaining = max(remaining - units, 0)
        units_sold = amount / nav - remaining
        expected.append(
            (
                investor,
                code,
                date,
                amount,
                units_sold,
                units_sold * nav,
                cost,
                units_sold * nav - cost,
            )
        )
    actual = sorted(
        tuple(row.values())
        for row in answer("investor_realised_gains", tables).to_pylist()
    )
    assert expected and actual == [
        close_to(row, rel=1e-9, abs=0.005) for row in expected
    ]


def test_backtest_scores_match_point_in_time_scorecard(spark, data_dirs, tmp_path):
    backtest = scorecard_backtest(spark, data_dirs["sf0.01"]).toPandas()
    for name in (
        "nav_history",
        "benchmark_indices",
        "scheme_performance",
        "fund_master",
    ):
        table = pq.read_table(f"{data_dirs['sf0.01']}/{name}.parquet")
        if "date" in table.column_names:
            table = table.filter(
                [(text or "").strip() < "2024" for text in table["date"].to_pylist()]
            )
        pq.write_table(table, tmp_path / f"{name}.parquet")
    score_columns = ["amfi_code", "composite_score", "composite_rank"]
    expected = (
        run_named_sql("fund_scorecard", tmp_path)
        .to_pandas()[score_columns]
        .dropna()
        .sort_values("amfi_code")
    )
    assert sorted({as_of.year for as_of in backtest.as_of}) == list(range(2020, 2026))
    snapshot = backtest[backtest.as_of.astype(str) == "2023-12-31"].sort_values(
        "amfi_code"
    )
    assert snapshot[score_columns].to_numpy() == approx(expected.to_numpy())
    ranks = snapshot[["composite_score", "forward_return"]].dropna().round(10).rank()
    assert list(snapshot.rank_correlation.unique()) == approx([ranks.corr().iloc[0, 1]])
