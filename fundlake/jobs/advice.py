"""Jobs that write efficient frontiers and maximum-Sharpe portfolios for requests and universes.

Joins on requests and fund names use sort-merge hints. Spark estimates their size from the
compressed files and would otherwise broadcast them, collecting them on the driver for every join.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    when,
)

from fundlake.jobs.inputs import Inputs
from fundlake.operators import cleaning, optimizer, selection, sheets
from fundlake.operators.dimensions import join_fund_attributes
from fundlake.operators.frames import lookup
from fundlake.operators.selection import UNDECIDED
from fundlake.runtime import checkpoint
from fundlake.settings import DEFAULT_CONVENTIONS, AnnualisationConventions
from fundlake.sources.results import ResultFolder
from fundlake.sources.schemas import (
    ADVICE_REQUESTS,
    FUND_MASTER,
    FUND_UNIVERSES,
    NAV_HISTORY,
)

log = logging.getLogger(__name__)

FRONTIER_OUTPUT = "efficient_frontier"
SUMMARY_OUTPUT = "efficient_frontier_summary"
ALLOCATION_OUTPUT = "max_sharpe_allocation"
SHEETS_OUTPUT = "weight_sheets"

# Fund name keywords for the standard large-cap portfolio, in priority order.
DEFAULT_KEYWORDS = (
    "HDFC Top 100",
    "SBI Bluechip",
    "ICICI Bluechip",
    "Nippon Large Cap",
    "Axis Bluechip",
    "Kotak Bluechip",
)


def run_portfolio_optimizer(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    keywords: Sequence[str] | None = None,
    points: int = optimizer.FRONTIER_POINTS,
    conventions: AnnualisationConventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Optimise a portfolio for every advice request with keywords, and return the summary.

    If ``keywords`` is given (e.g. ``DEFAULT_KEYWORDS``), it is used as the only request, with id 0.
    Writes all frontier points, the summary and its weights by fund name as CSV. A request that
    cannot be solved, or whose fund selection is ``undecided``, is flagged in ``status`` and does
    not affect other requests.
    """
    inputs = Inputs(spark, input_dir)
    requests = _build_requests(inputs, keywords)
    selections = _select_funds(inputs, requests)
    assignments, portfolios = _optimise_universes(
        inputs, selections, points, conventions
    )
    frontiers = optimizer.frontier(portfolios)
    min_volatility = frontiers.groupBy("universe_id").agg(
        F.min("volatility").alias("lowest")
    )
    max_sharpe = optimizer.max_sharpe(portfolios, assignments).join(
        min_volatility.hint("merge"), "universe_id", "left"
    )
    summary = checkpoint(
        requests.select("request_id")
        .join(
            _join_results_to_requests(assignments, max_sharpe).hint("merge"),
            "request_id",
            "left",
        )
        .join(selections.drop("funds").hint("merge"), "request_id", "left")
        .withColumn("status", when(col(UNDECIDED), UNDECIDED).otherwise(col("status")))
        .fillna({"status": "insufficient_data"})
        .withColumn(
            "lowest_frontier_volatility", expr("if(status = 'ok', lowest, NULL)")
        )
        .drop("lowest", UNDECIDED)
    )
    funds = inputs.funds().hint("merge")
    allocation = join_fund_attributes(
        optimizer.allocations(summary, "request_id"), funds
    )
    ResultFolder(spark, output_dir).publish(
        {
            FRONTIER_OUTPUT: _join_results_to_requests(assignments, frontiers),
            SUMMARY_OUTPUT: summary,
            ALLOCATION_OUTPUT: allocation.select(
                "request_id", "amfi_code", "fund_name", "weight"
            ),
        }
    )
    return summary


def publish_weight_sheets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    keywords: Sequence[str] | None = None,
    points: int = optimizer.FRONTIER_POINTS,
    conventions: AnnualisationConventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Save each solved request's frontier and best portfolio as CSV, with weights by fund name.

    The columns differ per request. To avoid writing two small files per request, the sheets are
    stored as rows of a single ``weight_sheets`` table, sorted by ``request_id`` for
    :func:`read_request_csvs`. Returns the parsed sheet cells.
    """
    inputs = Inputs(spark, input_dir)
    selections = _select_funds(inputs, _build_requests(inputs, keywords))
    assignments, portfolios = _optimise_universes(
        inputs, selections, points, conventions
    )
    solved = optimizer.max_sharpe(portfolios, assignments).filter("status = 'ok'")
    funds = inputs.funds().hint("merge")
    universe_sheets = sheets.weight_sheets(
        portfolios.join(solved, "universe_id", "left_semi"), funds
    )
    request_sheets = _join_results_to_requests(assignments, checkpoint(universe_sheets))
    saved_sheets = ResultFolder(spark, output_dir).save_table(
        SHEETS_OUTPUT, request_sheets.orderBy("request_id")
    )
    return sheets.parse_sheet_cells(saved_sheets, "request_id")


def read_request_csvs(
    spark: SparkSession, output_dir: str, request_id: int
) -> dict[str, str]:
    """Read a request's ``frontier`` and ``summary`` as CSV strings; empty if it was not solved."""
    results = ResultFolder(spark, output_dir)
    results.require(SHEETS_OUTPUT)
    sheets_df = spark.read.parquet(results.location(SHEETS_OUTPUT))
    return dict(
        sorted(
            sheets_df.filter(col("request_id") == request_id)
            .select("sheet", "csv")
            .collect()
        )
    )


def publish_frontiers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    points: int = optimizer.FRONTIER_POINTS,
    conventions: AnnualisationConventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Save and return ``universe_frontiers``, the efficient frontier of every listed universe.

    Universes with insufficient data are written to ``unsolved_universes``.
    """
    inputs = Inputs(spark, input_dir)
    results = ResultFolder(spark, output_dir)
    inputs.require(FUND_UNIVERSES, NAV_HISTORY)
    universes = inputs.read(FUND_UNIVERSES)
    portfolios = optimizer.optimal_portfolios(
        universes, inputs.prices(), points, conventions
    )
    frontiers = results.save_table("universe_frontiers", optimizer.frontier(portfolios))
    unsolved = universes.select("universe_id").subtract(frontiers.select("universe_id"))
    if count := results.save_table("unsolved_universes", unsolved).count():
        log.warning(
            "%d universes have too little data for a frontier; see %s",
            count,
            output_dir,
        )
    return frontiers


def _build_requests(inputs: Inputs, keywords: Sequence[str] | None) -> DataFrame:
    if keywords is None:
        return inputs.read(ADVICE_REQUESTS).filter("fund_keywords IS NOT NULL")
    keywords_col = lit(list(keywords)).cast("array<string>")
    return (
        inputs.spark.range(1)
        .toDF("request_id")
        .withColumn("fund_keywords", keywords_col)
    )


def _join_results_to_requests(assignments: DataFrame, results: DataFrame) -> DataFrame:
    """Join each universe's results to every request assigned to that universe."""
    return lookup(assignments.hint("merge"), results, "universe_id").drop("universe_id")


def _select_funds(inputs: Inputs, requests: DataFrame) -> DataFrame:
    """Return the sorted ``funds`` and ``undecided`` flag for each request with selected funds."""
    inputs.require(FUND_MASTER, NAV_HISTORY)
    selected_funds = selection.select_universes(
        requests,
        inputs.read(FUND_MASTER),
        cleaning.valid_prices(inputs.read(NAV_HISTORY)),
    )
    return checkpoint(
        selected_funds.groupBy("request_id").agg(
            sort_array(collect_list("amfi_code")).alias("funds"),
            bool_or(col("source") == UNDECIDED).alias(UNDECIDED),
        )
    )


def _optimise_universes(
    inputs: Inputs,
    selections: DataFrame,
    points: int,
    conventions: AnnualisationConventions,
) -> tuple[DataFrame, DataFrame]:
    """Return the request-to-universe mapping and the optimal portfolios of each universe.

    Undecided requests are excluded. Requests with the same funds share a ``universe_id``, their
    lowest ``request_id``, so each distinct fund set is solved once and gives identical results.
    """
    resolved = selections.filter(~col(UNDECIDED)).drop(UNDECIDED)
    universe_ids = resolved.groupBy("funds").agg(
        F.min("request_id").alias("universe_id")
    )
    assignments = checkpoint(lookup(resolved.hint("merge"), universe_ids, "funds"))
    universes = assignments.filter("request_id = universe_id").select(
        "universe_id", explode("funds").alias("amfi_code")
    )
    portfolios = optimizer.optimal_portfolios(
        universes, inputs.prices(), points, conventions
    )
    return assignments.drop("funds"), checkpoint(portfolios)
