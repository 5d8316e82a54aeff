"""Brute-force reference for portfolio optimisation that enumerates every subset of funds."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np

RISK_FREE_RATE = 0.065


def compute_annual_return_and_volatility(
    returns: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute annualised return and volatility for each row of weights from daily returns."""
    daily_returns = np.asarray(weights) @ returns
    return daily_returns.mean(axis=-1) * 252, daily_returns.std(
        axis=-1, ddof=1
    ) * np.sqrt(252)


def compute_min_volatilities(returns: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the minimum volatility of a long-only portfolio for each annual target return."""
    min_vols = np.full(len(targets), np.inf)
    for subset in _iter_asset_subsets(returns):
        constraints = np.array([np.ones(len(subset)), subset.mean(axis=1) * 252])
        weights, feasible = _solve_min_variance_weights(
            subset, constraints, np.array([np.ones_like(targets), targets])
        )
        min_vols = np.where(
            feasible,
            np.minimum(
                min_vols, compute_annual_return_and_volatility(subset, weights)[1]
            ),
            min_vols,
        )
    return min_vols


def best_sharpe_ratio(returns: np.ndarray) -> float:
    """Return the maximum Sharpe ratio: infinity if unbounded, 0 if no fund has volatility."""
    means, volatilities = compute_annual_return_and_volatility(
        returns, np.eye(len(returns))
    )
    is_risky = volatilities >= 1e-8
    if not is_risky.any():
        return 0.0
    ratios = list((means[is_risky] - RISK_FREE_RATE) / volatilities[is_risky])
    for subset in _iter_asset_subsets(returns):
        excess_returns = subset.mean(axis=1) * 252 - RISK_FREE_RATE
        (weights,), (feasible,) = _solve_min_variance_weights(
            subset, excess_returns[None, :], np.ones((1, 1))
        )
        if feasible:
            mean, volatility = compute_annual_return_and_volatility(
                subset, weights / weights.sum()
            )
            ratios.append(
                (mean - RISK_FREE_RATE) / volatility if volatility >= 1e-8 else np.inf
            )
    return max(ratios)


def _iter_asset_subsets(returns: np.ndarray) -> Iterator[np.ndarray]:
    for size in range(1, len(returns) + 1):
        yield from map(np.array, combinations(returns, size))


def _solve_min_variance_weights(
    returns: np.ndarray, constraints: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return minimum-variance weights (shorts allowed) and long-only feasibility per target."""
    covariance = np.atleast_2d(np.cov(returns)) * 252
    kkt_matrix = np.block(
        [[covariance, constraints.T], [constraints, np.zeros((len(constraints),) * 2)]]
    )
    rhs = np.vstack([np.zeros((len(returns), targets.shape[1])), targets])
    solution = np.zeros_like(rhs)
    for _ in range(2):
        solution += np.linalg.lstsq(kkt_matrix, rhs - kkt_matrix @ solution)[0]
    weights = solution[: len(returns)]
    meets_constraints = np.isclose(
        constraints @ weights, targets, rtol=1e-11, atol=1e-11
    ).all(axis=0)
    return weights.T, meets_constraints & (weights.min(axis=0) > -1e-11)
