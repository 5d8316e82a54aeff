"""Exact top-k inner-product search on a bit-sliced index.

Each index block holds one bitmap per dimension and bit position, with one bit per row. A query is
scored against all rows at once by adding these slices with AND, OR and XOR. The top rows are then
selected by scanning the sum from the most significant slice to the least.

The index is checkpointed in size-bounded partitions and never shuffled again. Queries are broadcast
in size-bounded batches, so the work per task does not grow with either input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    format_string,
    lit,
    octet_length,
    pmod,
    raise_error,
    size,
    transform,
    when,
)

from fundlake.operators.frames import top_per_group
from fundlake.runtime import checkpoint, scratch_dir, register_pickle_by_value

register_pickle_by_value(__name__)

_INDEX_SCHEMA = "ids array<long>, floors array<long>, depth int, slices binary"
# ``excess`` is 1 if the score is above the int64 range and -1 if it is below.
_MATCH_SCHEMA = "query_id long, vec_id long, score long, excess long"
# Queries are scored in vectorized groups whose combined bitmap has about this many 64-bit words.
_WORDS_PER_STEP = 1024
_INT64_LIMIT = 2.0**63


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and each ``embedding`` as an integer ``vector`` of ``floor(scale * x)``.

    Rows are dropped if their id or vector is null, or if a component is null or not finite. A
    component that overflows int64 after scaling raises an error. Other columns are ignored.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    overflow_error = raise_error(
        format_string("A component of %s exceeds 64 bits", "vec_id")
    )
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    vector = transform(
        scaled,
        lambda x: when((x >= -_INT64_LIMIT) & (x < _INT64_LIMIT), floor(x)).otherwise(
            overflow_error
        ),
    )
    valid_embeddings = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    return valid_embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))


def build_index(vectors: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Build a persistable bit-sliced index from the output of ``quantise``, without a shuffle.

    Each block stores its ``ids`` in ascending order and the minimum of each dimension in
    ``floors``. ``slices`` has ``depth`` bitmaps per dimension, encoding the deltas from that
    minimum. Shorter vectors are zero-padded, duplicates are kept, and empty input yields no blocks.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                yield _build_index_block(
                    batch.slice(start, block_rows).sort_by("vec_id")
                )

    return vectors.select("vec_id", "vector").mapInArrow(build_blocks, _INDEX_SCHEMA)


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    lane_bytes: int = 8 << 20,
    wave_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the top ``k`` matches by inner product for each query.

    ``queries`` is the output of ``quantise``. The result has ``query_id``, ``rank``, ``vec_id`` and
    ``score``. Each task searches an index partition of about ``lane_bytes`` for a query batch
    (wave) of about ``wave_bytes``. Each wave's results are written to the shared scratch directory.

    Ties are broken by ascending ``vec_id``, and rows with the query's own id are excluded. Shorter
    vectors are zero-padded. Duplicate index rows are separate matches; queries are deduplicated by
    id, keeping the greatest vector. If either input is empty, so is the result. Scores of any
    magnitude are compared exactly, but a returned score that overflows int64 raises an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = index.sparkSession
    output_dir = scratch_dir(index.sparkSession, "matches")
    queries = queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    queries, num_waves = _checkpoint_and_count_partitions(
        queries, 8 * (1 + size("vector")), wave_bytes
    )
    index, num_partitions = _checkpoint_and_count_partitions(
        index, octet_length("slices") + 8 * size("ids"), lane_bytes
    )
    index = checkpoint(
        index.repartition(max(num_partitions, spark.sparkContext.defaultParallelism))
    )
    overflow_error = raise_error(
        format_string("A top score of %s exceeds 64 bits", "query_id")
    )
    for wave in range(num_waves):
        query_table = queries.filter(
            pmod(F.hash("vec_id"), lit(num_waves)) == wave
        ).toArrow()
        broadcast_queries = spark.sparkContext.broadcast(query_table.combine_chunks())
        candidates = index.mapInArrow(
            partial(_search_partition, broadcast_queries, k), _MATCH_SCHEMA
        )
        order_by = [desc("excess"), desc("score"), "vec_id"]
        top_matches = top_per_group(candidates, ["query_id"], order_by, k).select(
            "query_id",
            col("position").alias("rank"),
            "vec_id",
            when(col("excess") == 0, col("score"))
            .otherwise(overflow_error)
            .alias("score"),
        )
        top_matches.write.parquet(output_dir, mode="append")
        broadcast_queries.destroy()
    return spark.read.schema(top_matches.schema).parquet(output_dir)


def _checkpoint_and_count_partitions(
    df: DataFrame, row_bytes: Column, partition_bytes: int
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with the number of ``partition_bytes`` partitions needed."""
    df = checkpoint(df)
    return df, math.ceil((df.agg(F.sum(row_bytes)).first()[0] or 1) / partition_bytes)


def _to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width`` columns."""
    lengths = vectors.value_lengths().to_numpy()
    padded = np.zeros((len(vectors), max(lengths.max(), width or 1)), np.int64)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return padded[:, :width]


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    packed = np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def _build_index_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    values = _to_matrix(batch["vector"]).T
    minimums = values.min(axis=1)
    deltas = (values - minimums[:, None]).astype(np.uint64)
    depth = max(int(deltas.max()).bit_length(), 1)
    slices = np.stack([_pack_bits((deltas >> bit) & 1 == 1) for bit in range(depth)])
    return pa.record_batch(
        {
            "ids": [batch["vec_id"].to_numpy()],
            "floors": [minimums],
            "depth": pa.array([depth], pa.int32()),
            "slices": [slices.tobytes()],
        }
    )


def _search_partition(
    wave: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (row for batch in batches for row in batch.to_struct_array()):
        ids = block["ids"].values.to_numpy()
        minimums = block["floors"].values.to_numpy()
        depth = block["depth"].as_py()
        slices = np.frombuffer(block["slices"].as_py(), "<u8").reshape(
            depth, len(minimums), -1
        )
        addends = np.concatenate(
            [slices, ~slices, np.zeros_like(slices[:, :1])], axis=1
        )
        queries_per_step = max(1, _WORDS_PER_STEP // slices.shape[-1])
        for query_batch in filter(len, wave.value.to_batches(queries_per_step)):
            query_ids = query_batch["vec_id"].to_numpy()
            weights = _to_matrix(query_batch["vector"], len(minimums))
            sums = _weighted_sums(addends, weights)
            query, row = _select_top_k(sums, _pack_bits(ids != query_ids[:, None]), k)
            # Fall back to arbitrary-precision Python integers if int64 could overflow.
            score_bounds = np.abs(weights.astype(float)) @ (
                np.abs(minimums.astype(float)) + 2.0**depth
            )
            dtype = (
                np.int64
                if max(score_bounds.max(), 2.0**depth) < _INT64_LIMIT / 4
                else object
            )
            # Sums are relative to each dimension's minimum, or its upper bound for negative weights.
            baselines = minimums.astype(dtype) + (weights < 0).astype(dtype) * (
                (1 << depth) - 1
            )
            score_offsets = (weights.astype(dtype) * baselines).sum(axis=1)
            scores = _decode_sums(sums, query, row, dtype) + score_offsets[query]
            clipped_scores = scores.clip(-(1 << 63), (1 << 63) - 1)
            yield pa.record_batch(
                {
                    "query_id": query_ids[query],
                    "vec_id": ids[row],
                    "score": clipped_scores.astype(np.int64),
                    "excess": np.sign(scores - clipped_scores).astype(np.int64),
                }
            )


def _ripple_carry_add(
    left: list[np.ndarray], right: list[np.ndarray]
) -> list[np.ndarray]:
    """Add two bit-sliced numbers, each ordered least significant slice first."""
    if len(left) < len(right):
        left, right = right, left
    total, carry = [], np.zeros_like(left[0])
    for bit, left_slice in enumerate(left):
        partial_sum = left_slice ^ right[bit] if bit < len(right) else left_slice
        total.append(partial_sum ^ carry)
        carry &= partial_sum
        if bit < len(right):
            carry |= left_slice & right[bit]
    return [*total, carry] if carry.any() else total


def _weighted_sums(addends: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Sum each row's components times the absolute weights, as bit slices of shape (query, word).

    ``addends`` holds the components, then their complements for negative weights, then zero. For
    each weight bit, the components with that bit set in their weight are summed pairwise. The
    per-bit sums are combined using Horner's rule.
    """
    num_dims = weights.shape[1]
    zero_index = addends.shape[1] - 1
    magnitudes = np.abs(weights).astype(np.uint64)
    addend_indices = np.arange(num_dims) + num_dims * (weights < 0)
    zero_slice = np.zeros((len(weights), addends.shape[-1]), np.uint64)
    total = [zero_slice]
    for bit in reversed(range(int(magnitudes.max()).bit_length())):
        has_bit = (magnitudes >> bit) & 1 == 1
        terms = np.sort(np.where(has_bit, addend_indices, zero_index), axis=1)[
            :, : has_bit.sum(axis=1).max()
        ]
        pending = [plane[terms.T] for plane in addends]
        total = [zero_slice, *total]
        while count := len(pending[0]):
            if count % 2:
                total = _ripple_carry_add(total, [plane[-1] for plane in pending])
            half = count // 2
            pending = _ripple_carry_add(
                [p[:half] for p in pending], [p[half : 2 * half] for p in pending]
            )
    return total


def _select_top_k(
    sums: list[np.ndarray], eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's ``k`` highest sums.

    Rows still tied after the last slice have exactly the cutoff score. They fill the remaining
    slots in row order, which is ascending id order.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for plane in reversed(sums):
        candidates = selected | (tied & plane)
        within_limit = np.bitwise_count(candidates).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_limit, candidates, selected)
        tied = tied & np.where(within_limit, ~plane, plane)
    selected = _unpack_bits(selected)
    tied = _unpack_bits(tied)
    remaining_slots = k - selected.sum(axis=1, keepdims=True)
    return np.nonzero(
        selected | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))
    )


def _decode_sums(
    sums: list[np.ndarray],
    query_indices: np.ndarray,
    row_indices: np.ndarray,
    dtype: type,
) -> np.ndarray:
    """Decode the bit-sliced sums at the given query and row indices into a ``dtype`` array."""
    word_indices = row_indices // 64
    shifts = (row_indices % 64).astype(np.uint64)
    values = np.zeros(len(row_indices), dtype)
    for plane in reversed(sums):
        values = 2 * values + (
            (plane[query_indices, word_indices] >> shifts) & 1
        ).astype(dtype)
    return values
