"""Wide-format spreadsheet outputs: returns and portfolio weights with one column per fund."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    flatten,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from fundlake.functions.csv_text import QUOTED_VALUE, quoted, unquoted
from fundlake.operators.dimensions import with_fund_label
from fundlake.operators.optimizer import MAX_SHARPE_POINT, allocations
from fundlake.operators.ranking import with_row_numbers

FRONTIER_SHEET = "frontier"
SUMMARY_SHEET = "summary"

# Headers for the columns that precede the weights in each sheet.
_SHEET_HEADERS = {
    FRONTIER_SHEET: "target_return,volatility,sharpe_ratio",
    SUMMARY_SHEET: "metric,portfolio_return,volatility,sharpe_ratio",
}
_METRIC_COLUMNS = ("portfolio_return", "volatility", "sharpe_ratio")


def returns_matrix(returns: DataFrame, fund_codes: DataFrame) -> DataFrame:
    """Pivot ``returns`` into one array per ``date``, in ascending order of fund code.

    ``fund_codes`` must be distinct. Missing returns are null, and ``fund_count`` is the number of
    populated cells. Only populated cells are shuffled.
    """
    positions = with_row_numbers(fund_codes, "column", lit(0.0), "amfi_code", [])
    cells = sort_array(collect_list(struct("column", "daily_return")))
    by_date = (
        returns.join(positions, "amfi_code").groupBy("date").agg(cells.alias("cells"))
    )

    def null_array(length: Column) -> Column:
        return array_repeat(lit(None).cast("double"), length.cast("int"))

    def left_pad_cell(cell: Column, index: Column) -> Column:
        prev_position = coalesce(get("cells", index - 1)["column"], lit(0))
        return array_append(
            null_array(cell["column"] - prev_position - 1), cell["daily_return"]
        )

    trailing_nulls = null_array(col("width") - element_at("cells", -1)["column"])
    return by_date.withColumn("width", fund_codes.agg(count("*")).scalar()).select(
        "date",
        size("cells").cast("bigint").alias("fund_count"),
        concat(flatten(transform("cells", left_pad_cell)), trailing_nulls).alias(
            "returns"
        ),
    )


def weight_sheets(portfolios: DataFrame, funds: DataFrame) -> DataFrame:
    """Render each universe's efficient frontier and maximum-Sharpe portfolio as CSV text.

    Returns ``(universe_id, sheet, csv)``. The metric columns are followed by one weight column per
    fund, labelled and sorted by fund name.
    """
    weights = with_fund_label(
        allocations(portfolios, "universe_id", "point", *_METRIC_COLUMNS),
        funds,
        "fund_name",
    )
    records = weights.groupBy("universe_id", "point", *_METRIC_COLUMNS).agg(
        sort_array(collect_list(struct("fund_name", "amfi_code", "weight"))).alias(
            "cells"
        )
    )
    is_summary = col("point") == MAX_SHARPE_POINT
    values = concat(array(*_METRIC_COLUMNS), "cells.weight").cast("array<string>")
    csv_line = concat_ws(",", when(is_summary, "max_sharpe"), values)
    header_prefix = when(is_summary, _SHEET_HEADERS[SUMMARY_SHEET]).otherwise(
        _SHEET_HEADERS[FRONTIER_SHEET]
    )
    lines = records.select(
        "universe_id",
        when(is_summary, SUMMARY_SHEET).otherwise(FRONTIER_SHEET).alias("sheet"),
        concat_ws(",", header_prefix, transform("cells.fund_name", quoted)).alias(
            "header"
        ),
        struct("point", csv_line.alias("text")).alias("line"),
    )
    body = sort_array(collect_list("line"))["text"]
    sheets = lines.groupBy("universe_id", "sheet", "header").agg(body.alias("body"))
    return sheets.select(
        "universe_id", "sheet", concat_ws("\n", "header", "body").alias("csv")
    )


def parse_sheet_cells(sheets: DataFrame, key: str) -> DataFrame:
    """Parse :func:`weight_sheets` output into one row per ``key``, record and weight column."""
    # Fund names are always quoted and nothing else is, so the header ends at the last quote.
    fund_names = transform(regexp_extract_all("csv", lit(QUOTED_VALUE)), unquoted)
    lines = split(substring_index("csv", '"\n', -1), "\n")
    records = sheets.select(
        key, "sheet", fund_names.alias("names"), lines.alias("lines")
    ).select(key, "sheet", "names", posexplode("lines").alias("index", "line"))
    is_summary = col("sheet") == SUMMARY_SHEET
    values = array_remove(split("line", ","), "max_sharpe").cast("array<double>")
    cells = records.select(
        key,
        when(is_summary, MAX_SHARPE_POINT).otherwise(col("index") + 1).alias("point"),
        values.alias("numbers"),
        posexplode("names").alias("index", "fund_name"),
    )
    return cells.selectExpr(
        key,
        "point",
        "index + 1 AS position",
        "fund_name",
        f"numbers[index + {len(_METRIC_COLUMNS)}] AS weight",
        "numbers[0] AS annual_return",
        "numbers[1] AS volatility",
        "numbers[2] AS sharpe_ratio",
    )
