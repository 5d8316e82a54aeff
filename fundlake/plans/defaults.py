"""Default parameters for the built-in queries.

Dates are fixed so that results are reproducible; the jobs default to today instead.
"""

import datetime as dt

from fundlake.operators.catalog import FundFilter

# The end of the reported financial year, and the end of its first half.
AS_OF = dt.date(2026, 3, 31)
TRAINING_CUTOFF = dt.date(2025, 9, 30)

MAINSTREAM_FUNDS = FundFilter(
    categories=("Equity", "Debt"), risk_levels=("Low", "Moderate", "High")
)
MAIN_CATEGORIES = ("Equity", "Debt", "Hybrid")
