"""Market conventions and scoring weights shared by all analyses."""

from __future__ import annotations

import math
from dataclasses import dataclass

# Default label for attributes missing from the fund master.
UNKNOWN = "Unknown"

# Regression benchmarks in priority order, and the indices used for tracking error.
PREFERRED_BENCHMARKS = ("NIFTY100", "NIFTY50")
TRACKED_INDICES = ("NIFTY50", "NIFTY100")

# Metrics equal to this many decimal places tie, so floating-point noise never affects ranking.
TIE_DECIMALS = 10


@dataclass(frozen=True)
class AnnualisationConventions:
    """Parameters for annualising daily returns."""

    risk_free_rate: float = 0.065
    periods_per_year: int = 252

    def __post_init__(self) -> None:
        if self.periods_per_year <= 0:
            raise ValueError(
                f"periods_per_year must be positive, got {self.periods_per_year}"
            )

    @property
    def volatility_scale(self) -> float:
        """Multiplier that annualises a daily standard deviation."""
        return math.sqrt(self.periods_per_year)


@dataclass(frozen=True)
class ScoreWeights:
    """Weight of each ranked metric in a fund's composite score."""

    return_3y: float = 0.30
    sharpe: float = 0.25
    alpha: float = 0.20
    expense_ratio: float = 0.15
    max_drawdown: float = 0.10


DEFAULT_CONVENTIONS = AnnualisationConventions()
DEFAULT_WEIGHTS = ScoreWeights()
