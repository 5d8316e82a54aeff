"""Look-through stock exposure of investors' fund positions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, isnull, struct, try_divide

from fundlake.functions.parsing import is_finite_positive, parse_date
from fundlake.functions.statistics import TIE_DECIMALS, round_for_ranking
from fundlake.operators.frames import lookup
from fundlake.operators.positions import MIN_UNITS
from fundlake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Portfolio shares that differ by more than this cannot tie after rounding.
_TIE_MARGIN = 2 * 10.0**-TIE_DECIMALS
_TOP_STOCKS_SCHEMA = (
    "investor_id string, total double, stock_symbol string, value double, "
    "stock_count bigint, stock_value double, overlap_value double"
)


def get_latest_holdings(holdings: DataFrame) -> DataFrame:
    """``(amfi_code, stock_symbol, weight_pct)`` on each fund's last date with a usable holding.

    Raw rows that are equal in every column count once, and other repeats of a stock add up.
    """
    weights = (
        holdings.where(is_finite_positive(col("weight_pct")))
        .distinct()
        .groupBy(
            "amfi_code", "stock_symbol", parse_date(col("portfolio_date")).alias("date")
        )
        .agg(F.sum("weight_pct").alias("weight_pct"))
        .dropna()
    )
    with_latest_date = weights.selectExpr(
        "*", "max(date) OVER (PARTITION BY amfi_code) AS latest"
    )
    return with_latest_date.where("date = latest").drop("date", "latest")


def stock_exposure(positions: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute stock exposure, fund overlap and the top stock for each investor who holds units.

    ``overlap_value`` is the exposure to stocks held by two or more of the investor's funds. Weights
    are not normalised, and ``top_share`` is a fraction of ``portfolio_value``, which includes funds
    without holdings data.

    Each position is shuffled by investor as a single row with an array of its fund's holdings.
    Tasks aggregate batch by batch, so even a pooled account needs at most one row of state per
    listed stock.
    """
    holding = struct("stock_symbol", "weight_pct")
    portfolios = holdings.groupBy("amfi_code").agg(
        collect_list(holding).alias("stakes")
    )
    open_positions = lookup(
        positions.where(col("units") >= MIN_UNITS), portfolios, "amfi_code", "left"
    )
    null_holding = (
        "named_struct('stock_symbol', string(NULL), 'weight_pct', double(NULL))"
    )
    candidates = (
        open_positions.selectExpr(
            "investor_id",
            "current_value",
            f"coalesce(stakes, array({null_holding})) AS stakes",
            "sum(current_value) OVER (PARTITION BY investor_id) AS total",
        )
        .sortWithinPartitions("investor_id")
        .mapInArrow(_top_stock_candidates, _TOP_STOCKS_SCHEMA)
        .withColumn("share", try_divide("value", "total"))
    )
    top_stock = F.min(
        struct(
            isnull("stock_symbol"), -round_for_ranking("share"), "stock_symbol", "share"
        )
    )
    return candidates.groupBy("investor_id").agg(
        F.max("total").alias("portfolio_value"),
        F.max("stock_count").alias("stock_count"),
        expr("coalesce(max(stock_value), 0) AS stock_value"),
        expr("coalesce(max(overlap_value), 0) AS overlap_value"),
        top_stock["stock_symbol"].alias("top_stock"),
        top_stock["share"].alias("top_share"),
    )


def _top_stock_candidates(
    positions: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the stocks that could rank first after rounding, with their investor's totals."""
    for stocks in _aggregate_stocks_by_investor(positions):
        share = pa.array(_shares(stocks), from_pandas=True)
        overlap = pc.if_else(pc.greater(stocks["funds"], 1), stocks["value"], None)
        aggregations = {
            "stock_symbol": "count",
            "value": "sum",
            "overlap": "sum",
            "share": "max",
        }
        totals = (
            stocks.append_column("overlap", overlap)
            .append_column("share", share)
            .group_by("investor_id", use_threads=False)
            .aggregate(list(aggregations.items()))
        )
        totals = totals.take(pc.index_in(stocks["investor_id"], totals["investor_id"]))
        is_below_cutoff = pc.less(
            share, pc.subtract(totals["share_max"], _TIE_MARGIN)
        ).fill_null(False)
        yield from (
            stocks.drop_columns("funds")
            .append_column("stock_count", totals["stock_symbol_count"])
            .append_column("stock_value", totals["value_sum"])
            .append_column("overlap_value", totals["overlap_sum"])
            .filter(pc.invert(is_below_cutoff))
            .to_batches()
        )


def _aggregate_stocks_by_investor(
    positions: Iterator[pa.RecordBatch],
) -> Iterator[pa.Table]:
    """Sum ``value`` and count ``funds`` per investor and stock.

    An investor is never split across output tables. Input must be sorted by investor, so that only
    the last investor in a batch can continue into the next one.
    """
    group_keys = ["investor_id", "total", "stock_symbol"]
    pending = []
    for batch in positions:
        holdings = batch["stakes"].flatten()
        exploded = batch.drop_columns("stakes").take(
            pc.list_parent_indices(batch["stakes"])
        )
        value = pc.divide(
            pc.multiply(exploded["current_value"], holdings.field("weight_pct")), 100.0
        )
        exposures = pa.table(
            [
                exploded["investor_id"],
                exploded["total"],
                holdings.field("stock_symbol"),
                value,
            ],
            [*group_keys, "value"],
        ).append_column("funds", pa.repeat(1, len(exploded)))
        stocks = (
            pa.concat_tables([*pending, exposures])
            .group_by(group_keys, use_threads=False)
            .aggregate([("value", "sum"), ("funds", "sum")])
            .select([*group_keys, "value_sum", "funds_sum"])
            .rename_columns(exposures.column_names)
        )
        is_last_investor = pc.is_in(stocks["investor_id"], batch["investor_id"][-1:])
        pending = [stocks.filter(is_last_investor)]
        yield stocks.filter(pc.invert(is_last_investor))
    yield from pending


def _shares(stocks: pa.Table) -> np.ndarray:
    with np.errstate(all="ignore"):
        return stocks["value"].to_numpy() / stocks["total"].to_numpy()
