"""A linear positive-unlabelled (PU) classifier trained with the non-negative risk estimator.

Based on Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). No
negative labels are needed: the loss on negatives is estimated as the loss on unlabelled examples
minus the prior-weighted contribution of positives, and is clamped at zero.

Identical examples are aggregated and stay in Spark. In each step, every task sums the loss and its
gradient over its partition, and only the total is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fundlake.llm.batches import lengths_to_offsets, offsets_to_parent_indices
from fundlake.runtime import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

RPROP_STEPS = 16

_EXAMPLES_PER_TASK = 500_000
_GROUPS = ("positives", "unlabelled")
# L1 penalty: each unit of weight costs as much as this many misclassified examples.
_WEIGHT_PENALTY = 0.1
# Initial and maximum Rprop step sizes, and their factors when the gradient keeps or changes sign.
_FIRST_STRIDE, _LONGEST_STRIDE = 0.5, 1.0
_ONWARDS, _BACK = 1.2, 0.5


def fit(
    examples_df: DataFrame, num_features: int, prior: float
) -> tuple[float, np.ndarray]:
    """Fit the classifier and return its bias and ``num_features`` non-negative weights.

    ``features`` holds an example's feature indices, one per occurrence. Each example is either
    ``positive`` or unlabelled, and both groups must be non-empty. ``prior`` is the fraction of
    unlabelled examples that are positive.
    """
    count_exprs = (
        "count_if(positive) AS positives",
        "count_if(NOT positive) AS unlabelled",
    )
    cases = checkpoint(examples_df.groupBy("features").agg(*map(expr, count_exprs)))
    distinct_count, *group_counts = cases.agg(count("*"), *map(F.sum, _GROUPS)).first()
    cases = cases.coalesce(math.ceil(distinct_count / _EXAMPLES_PER_TASK))
    return minimise_risk(
        partial(summed_terms, cases), np.array(group_counts), num_features, prior
    )


def predict_probabilities(
    features: pa.ListArray, bias: float, weights: np.ndarray
) -> np.ndarray:
    """Return the positive-class probability for each list of feature indices."""
    row_indices = offsets_to_parent_indices(
        lengths_to_offsets(features.value_lengths().to_numpy())
    )
    log_odds = bias + np.bincount(
        row_indices, weights[features.flatten().to_numpy()], len(features)
    )
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def compute_risk_terms(cases: pa.RecordBatch, parameters: np.ndarray) -> np.ndarray:
    """Return one row per group: the gradient of its summed probabilities, followed by that sum.

    The last element of ``parameters`` is the bias.
    """
    features, rows = cases["features"], []
    probabilities = predict_probabilities(features, parameters[-1], parameters[:-1])
    for counts in (cases[group].to_numpy() for group in _GROUPS):
        logit_grads = counts * probabilities * (1 - probabilities)
        occurrence_grads = np.repeat(logit_grads, features.value_lengths().to_numpy())
        gradient = np.bincount(
            features.flatten().to_numpy(), occurrence_grads, len(parameters) - 1
        )
        rows.append(np.append(gradient, [logit_grads.sum(), counts @ probabilities]))
    return np.array(rows)


def summed_terms(cases: DataFrame, parameters: np.ndarray) -> np.ndarray:
    """Sum the results of ``compute_risk_terms`` across all partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (compute_risk_terms(batch, parameters) for batch in batches),
            np.zeros((2, num_terms)),
        )
        indices = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch([indices, *sums[:, indices]], ["place", *_GROUPS])

    num_terms = len(parameters) + 1
    partial_sums_df = cases.mapInArrow(
        sum_partition, "place long, positives double, unlabelled double"
    )
    indices, *sums = partial_sums_df.groupBy("place").sum(*_GROUPS).toArrow().columns
    total = np.zeros((2, num_terms))
    total[:, indices.to_numpy()] = [column.to_numpy() for column in sums]
    return total


def risk_and_gradient(
    term_sums: np.ndarray, group_counts: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Compute the non-negative sigmoid-loss risk and its gradient from the summed risk terms."""
    positive, unlabelled = term_sums / group_counts[:, None]
    true_positives = prior * positive
    false_positives = unlabelled - prior * positive
    risk_terms = false_positives * (false_positives[-1] > 0) - true_positives
    return prior + risk_terms[-1], risk_terms[:-1]


def minimise_risk(
    compute_terms: Callable[[np.ndarray], np.ndarray],
    group_counts: np.ndarray,
    num_features: int,
    prior: float,
) -> tuple[float, np.ndarray]:
    """Return the best bias and weights found in ``RPROP_STEPS`` steps of resilient propagation.

    Rprop uses only the sign of the gradient, so rare features are learned as fast as common ones.
    """
    parameters = np.append(np.zeros(num_features), math.log(prior / (1 - prior)))
    l1_penalties = np.append(
        np.full(num_features, _WEIGHT_PENALTY / group_counts[1]), 0
    )
    step_sizes = np.full(num_features + 1, _FIRST_STRIDE)
    direction = np.zeros(num_features + 1)
    history = []
    for _ in range(RPROP_STEPS):
        risk, gradient = risk_and_gradient(
            compute_terms(parameters), group_counts, prior
        )
        history.append((risk + l1_penalties @ parameters, parameters))
        descent_direction = -np.sign(gradient + l1_penalties)
        sign_agreement = descent_direction * direction
        step_sizes *= np.select(
            [sign_agreement > 0, sign_agreement < 0], [_ONWARDS, _BACK], 1
        )
        direction = descent_direction * (sign_agreement >= 0)
        parameters = parameters + direction * np.minimum(
            step_sizes, _LONGEST_STRIDE, out=step_sizes
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    _, best_parameters = min(history, key=lambda entry: entry[0])
    return float(best_parameters[-1]), best_parameters[:-1]
