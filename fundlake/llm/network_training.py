"""Data-parallel training of a window network on every token of a corpus.

Passages are hash-partitioned into fixed-size shards, so the result is independent of file layout
and cluster size. In each round, every shard runs Adagrad from the shared weights and optimiser
state, and emits updates for the parameter rows it touched. Spark averages each row's updates,
weighted by the squared gradients that each shard accumulated for that row.

The number of shards doubles each round. Updates are therefore merged often early on, when the
network changes quickly, and a corpus of any size needs at most a few dozen rounds.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col

from fundlake.llm.batches import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges_to_indices,
)
from fundlake.llm.window_network import WindowNetwork, rowwise_dot
from fundlake.runtime import (
    scratch_dir,
    register_pickle_by_value,
    repartition_for_parallelism,
)

register_pickle_by_value(__name__)

PASSAGE_TOKENS = 1024


class TrainingSchedule(NamedTuple):
    """Training settings. A shard has about ``shard_tokens`` tokens in ``steps`` equal batches."""

    shard_tokens: int = 1 << 20
    steps: int = 128
    step_size: float = 0.25
    seed: int = 0


class ContextWindows(NamedTuple):
    """Token sequences with ``reach`` context or padding tokens on each side.

    ``places`` holds the positions of the target tokens in ``padded``.
    """

    padded: np.ndarray
    places: np.ndarray
    reach: int

    @classmethod
    def of_texts(
        cls, tokens: np.ndarray, offsets: np.ndarray, network: WindowNetwork
    ) -> ContextWindows:
        """Build context windows from the concatenated tokens of whole texts."""
        radius, pad_id = network.shape.reach, network.edge
        positions = np.arange(len(tokens)) + radius * (
            offsets_to_parent_indices(offsets) + 1
        )
        padded = np.full(
            len(tokens) + radius * len(offsets), pad_id, np.min_scalar_type(pad_id)
        )
        padded[positions] = tokens
        return cls(padded, positions, radius)

    @classmethod
    def of_passages(cls, passages: pa.Array, network: WindowNetwork) -> ContextWindows:
        """Rebuild context windows from the output of the ``passages`` method."""
        data, offsets = get_bytes_and_offsets(passages)
        padded = data.view(np.min_scalar_type(network.edge))
        radius = network.shape.reach
        offsets = offsets // padded.itemsize
        return cls(
            padded,
            ranges_to_indices(offsets[:-1] + radius, np.diff(offsets) - 2 * radius),
            radius,
        )

    def examples(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the contexts and target tokens at the given positions."""
        context_shifts = [
            shift for shift in range(-self.reach, self.reach + 1) if shift
        ]
        contexts = np.stack(
            [self.padded[positions + shift] for shift in context_shifts],
            1,
            dtype=np.intp,
        )
        return contexts, self.padded[positions].astype(np.intp)

    def passages(self, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Split texts into passages with context. Return source text indices and the passages."""
        passage_offsets = lengths_to_offsets(-(-np.diff(offsets) // PASSAGE_TOKENS))
        text_idx = offsets_to_parent_indices(passage_offsets)
        starts = (
            offsets[text_idx]
            + (np.arange(len(text_idx)) - passage_offsets[text_idx]) * PASSAGE_TOKENS
        )
        lengths = (
            np.minimum(offsets[text_idx + 1] - starts, PASSAGE_TOKENS) + 2 * self.reach
        )
        tokens = self.padded[
            ranges_to_indices(self.places[starts] - self.reach, lengths)
        ]
        return text_idx, to_binary_array(tokens, lengths_to_offsets(lengths))


def fit(
    network: WindowNetwork,
    passages: DataFrame,
    num_tokens: int,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> WindowNetwork:
    """Train the network for one epoch over the ``num_tokens`` targets in the ``passage`` column.

    The ``luck`` column is a hash that determines each row's shard. Passages are first written to
    the shared scratch directory, partitioned by round, so each round reads only its own partition.
    """
    num_shards = math.ceil(num_tokens / schedule.shard_tokens)
    if not num_shards:
        return network
    num_rounds = (num_shards + 1).bit_length() - 1
    sharded = passages.selectExpr(
        "passage",
        f"pmod(luck, {num_shards}) AS shard",
        f"least(length(bin(shard + 1)), {num_rounds}) - 1 AS round",
    )
    staging_dir = scratch_dir(passages.sparkSession, "passages")
    sharded.write.parquet(staging_dir, partitionBy="round")
    sharded = passages.sparkSession.read.schema(sharded.schema).parquet(staging_dir)
    accumulator = np.full(len(network.parameters), 0.01, np.float32)
    for round_idx in range(num_rounds):
        network, accumulator = _train_round(
            sharded.filter(col("round") == round_idx), network, accumulator, schedule
        )
    return network


def run_adagrad(
    network: WindowNetwork,
    accumulator: np.ndarray,
    windows: ContextWindows,
    schedule: TrainingSchedule,
) -> tuple[np.ndarray, np.ndarray]:
    """Run row-wise Adagrad over the windows, starting from the squared-gradient ``accumulator``.

    Returns the parameter delta and the squared gradients accumulated during this run.
    """
    local_network = network.with_parameters(network.parameters.copy())
    sq_grad_sum = np.zeros_like(accumulator)
    positions = np.random.default_rng(schedule.seed).permutation(windows.places)
    for batch in np.array_split(positions, min(schedule.steps, len(positions))):
        grad = local_network.gradient(*windows.examples(batch))
        sq_grad_sum += rowwise_dot(grad, grad) / grad.shape[1]
        grad *= (schedule.step_size / np.sqrt(accumulator + sq_grad_sum))[:, None]
        local_network.parameters -= grad
    return local_network.parameters - network.parameters, sq_grad_sum


def _train_round(
    passages: DataFrame,
    network: WindowNetwork,
    accumulator: np.ndarray,
    schedule: TrainingSchedule,
) -> tuple[WindowNetwork, np.ndarray]:
    """Run one training round and return the updated network and Adagrad accumulator.

    Each row's accumulator grows by the mean of its shards' squared-gradient sums, because the
    averaged update is about as large as a single shard's.
    """
    width = network.shape.width

    def train_shard(shard: pa.Table) -> pa.Table:
        windows = ContextWindows.of_passages(
            shard["passage"].combine_chunks().sort(), network
        )
        delta, sq_grad_sum = run_adagrad(network, accumulator, windows, schedule)
        rows = np.flatnonzero(sq_grad_sum)
        row_deltas = to_list_array(
            delta[rows].ravel(), np.arange(len(rows) + 1) * width
        )
        return pa.table(
            {
                "row": rows,
                "evidence": sq_grad_sum[rows].astype(float),
                "change": row_deltas,
            }
        )

    weight = col("evidence")
    weighted_means = (
        F.sum(weight * col("change")[i]) / F.sum(weight) for i in range(width)
    )
    merged = (
        repartition_for_parallelism(passages, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "row long, evidence double, change array<float>")
        .groupBy("row")
        .agg(avg(weight).alias("evidence"), array(*weighted_means).alias("change"))
        .toArrow()
    )
    parameters = network.parameters.copy()
    new_accumulator = accumulator.copy()
    rows = merged["row"].to_numpy()
    parameters[rows] += (
        merged["change"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    )
    new_accumulator[rows] += merged["evidence"].to_numpy()
    return network.with_parameters(parameters), new_accumulator
