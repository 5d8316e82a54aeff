"""Schemas of the raw datasets.

A column's type is a Spark type, or ``DATE_TEXT`` / ``NUMBER_TEXT`` for strings that are parsed and
validated during cleaning. ``line_no`` is a row's position in its source file; deduplication keeps
the row with the lowest ``line_no`` for each key.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

DATE_TEXT = "date text"
NUMBER_TEXT = "number text"

# The type of ``line_no`` for rows ingested incrementally from multiple files.
FILE_AND_LINE_TYPE = "struct<file: string, line: bigint>"


@dataclass(frozen=True)
class Dataset:
    """A raw dataset definition. ``number`` is its file name prefix, if it is delivered as CSV."""

    name: str
    number: int | None
    columns: Mapping[str, str]

    @property
    def csv_name(self) -> str:
        """The dataset's CSV file name, including its numeric prefix."""
        return f"{self.number:02d}_{self.name}.csv"

    @property
    def raw_schema(self) -> str:
        """DDL schema of the raw dataset, with date and number text typed as strings."""
        return ", ".join(
            f"{name} {'string' if column_type in (DATE_TEXT, NUMBER_TEXT) else column_type}"
            for name, column_type in self.columns.items()
        )


FUND_MASTER = Dataset(
    "fund_master",
    1,
    {
        "line_no": "bigint",
        "amfi_code": "bigint",
        "fund_house": "string",
        "scheme_name": "string",
        "category": "string",
        "sub_category": "string",
        "plan": "string",
        "launch_date": DATE_TEXT,
        "benchmark": "string",
        "expense_ratio_pct": NUMBER_TEXT,
        "exit_load_pct": "double",
        "min_sip_amount": "bigint",
        "min_lumpsum_amount": "bigint",
        "fund_manager": "string",
        "risk_category": "string",
        "sebi_category_code": "string",
    },
)
NAV_HISTORY = Dataset(
    "nav_history",
    2,
    {"line_no": "bigint", "amfi_code": "bigint", "date": DATE_TEXT, "nav": NUMBER_TEXT},
)
AUM_BY_FUND_HOUSE = Dataset(
    "aum_by_fund_house",
    3,
    {
        "date": DATE_TEXT,
        "fund_house": "string",
        "aum_lakh_crore": "double",
        "aum_crore": NUMBER_TEXT,
        "num_schemes": "int",
    },
)
MONTHLY_SIP_INFLOWS = Dataset(
    "monthly_sip_inflows",
    4,
    {
        "month": "string",
        "sip_inflow_crore": "double",
        "active_sip_accounts_crore": "double",
        "new_sip_accounts_lakh": "double",
        "sip_aum_lakh_crore": "double",
        "yoy_growth_pct": "double",
    },
)
CATEGORY_INFLOWS = Dataset(
    "category_inflows",
    5,
    {"month": "string", "category": "string", "net_inflow_crore": "double"},
)
INDUSTRY_FOLIO_COUNT = Dataset(
    "industry_folio_count",
    6,
    {
        "month": "string",
        "total_folios_crore": "double",
        "equity_folios_crore": "double",
        "debt_folios_crore": "double",
        "hybrid_folios_crore": "double",
        "others_folios_crore": "double",
    },
)
SCHEME_PERFORMANCE = Dataset(
    "scheme_performance",
    7,
    {
        "line_no": "bigint",
        "amfi_code": "bigint",
        "scheme_name": "string",
        "fund_house": "string",
        "category": "string",
        "plan": "string",
        "return_1yr_pct": NUMBER_TEXT,
        "return_3yr_pct": NUMBER_TEXT,
        "return_5yr_pct": NUMBER_TEXT,
        "benchmark_3yr_pct": "double",
        "alpha": "double",
        "beta": "double",
        "sharpe_ratio": "double",
        "sortino_ratio": "double",
        "std_dev_ann_pct": "double",
        "max_drawdown_pct": "double",
        "aum_crore": "double",
        "expense_ratio_pct": NUMBER_TEXT,
        "morningstar_rating": "int",
        "risk_grade": "string",
    },
)
INVESTOR_TRANSACTIONS = Dataset(
    "investor_transactions",
    8,
    {
        "investor_id": "string",
        "transaction_date": DATE_TEXT,
        "amfi_code": "bigint",
        "transaction_type": "string",
        "amount_inr": NUMBER_TEXT,
        "state": "string",
        "kyc_status": "string",
    },
)
PORTFOLIO_HOLDINGS = Dataset(
    "portfolio_holdings",
    9,
    {
        "amfi_code": "bigint",
        "stock_symbol": "string",
        "stock_name": "string",
        "sector": "string",
        "weight_pct": "double",
        "market_value_cr": "double",
        "current_price_inr": "double",
        "portfolio_date": DATE_TEXT,
    },
)
BENCHMARK_INDICES = Dataset(
    "benchmark_indices",
    10,
    {"date": DATE_TEXT, "index_name": "string", "close_value": NUMBER_TEXT},
)
NAV_PAYLOADS = Dataset(
    "nav_payloads",
    None,
    {
        "fetch_id": "bigint",
        "scheme_code": "bigint",
        "scheme_name": "string",
        "fetched_at": "timestamp",
        "status_code": "int",
        "body": "string",
    },
)
# Flattened rows of fetched histories. Dates use the price service's format, dd-MM-yyyy.
FETCHED_HISTORIES = Dataset(
    "fetched_histories",
    None,
    {
        "line_no": "bigint",
        "date": "string",
        "nav": NUMBER_TEXT,
        "scheme_code": "bigint",
        "scheme_name": "string",
    },
)
ADVICE_REQUESTS = Dataset(
    "advice_requests",
    None,
    {
        "request_id": "bigint",
        "investor_id": "string",
        "risk_appetite": "string",
        "fund_keywords": "array<string>",
    },
)
FUND_UNIVERSES = Dataset(
    "fund_universes",
    None,
    {"universe_id": "bigint", "amfi_code": "bigint", "weight": "double"},
)

# The datasets of a CSV delivery. No analysis needs the optional ones, so they may be missing.
CSV_DATASETS = (
    FUND_MASTER,
    NAV_HISTORY,
    AUM_BY_FUND_HOUSE,
    MONTHLY_SIP_INFLOWS,
    CATEGORY_INFLOWS,
    INDUSTRY_FOLIO_COUNT,
    SCHEME_PERFORMANCE,
    INVESTOR_TRANSACTIONS,
    PORTFOLIO_HOLDINGS,
    BENCHMARK_INDICES,
)
OPTIONAL_DATASETS = (CATEGORY_INFLOWS,)
