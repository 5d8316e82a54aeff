"""Pack document pieces into training sequences using best-two-fit bin packing.

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then
swapped for the two unpacked pieces that best fill the free space, for as long as the gap shrinks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from fundlake.llm.batches import lengths_to_offsets, offsets_to_parent_indices
from fundlake.operators.frames import join_lookup
from fundlake.runtime import checkpoint, checkpoint_counting, register_pickle_by_value

register_pickle_by_value(__name__)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, shard_pieces: int = 30_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Rows are randomly partitioned into shards of about ``shard_pieces`` rows, each a representative
    sample of the lengths, and packed in parallel. A task loads one shard with all its columns, so
    use smaller shards if wide rows cause memory pressure. Sequences are contiguous from offset 0.

    Every row is packed, including duplicates; pieces of equal length are taken in input order.
    Other columns are preserved, but existing ``sequence_id`` and ``offset`` values are replaced. A
    length that is null or outside 1 to ``capacity`` raises an error. Empty input returns no rows.
    """
    payload = pieces.drop("sequence_id", "offset")
    # Checkpoint so that the generated row ids are stable across task retries.
    indexed, num_pieces = checkpoint_counting(
        payload.select(
            struct("*").alias("piece"), monotonically_increasing_id().alias("number")
        )
    )
    num_shards = max(1, math.ceil(num_pieces / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        rows = shard.sort_by("number")["piece"].combine_chunks()
        bin_ids, offsets = best_two_fit(
            rows.field("length").fill_null(0).to_numpy(), capacity
        )
        sequence_ids = bin_ids * num_shards + shard["shard"][0].as_py()
        return pa.table({"piece": rows, "sequence_id": sequence_ids, "offset": offsets})

    zero = lit(0).cast("long")
    output_schema = indexed.select(
        "piece", zero.alias("sequence_id"), zero.alias("offset")
    ).schema
    sharded = indexed.withColumn("shard", pmod(xxhash64("number"), lit(num_shards)))
    packed = sharded.groupBy("shard").applyInArrow(pack_shard, output_schema)
    return packed.select("piece.*", "sequence_id", "offset")


def pack_pieces_with_tokens(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Run ``pack_pieces`` on rows that include tokens, shuffling only the lengths into shards."""
    payload = pieces.drop("sequence_id", "offset").select(struct("*").alias("piece"))
    indexed = checkpoint(payload.withColumn("number", monotonically_increasing_id()))
    assignments = pack_pieces(indexed.select("number", "piece.length"), capacity).drop(
        "length"
    )
    return join_lookup(indexed, assignments, "number", "inner").select(
        "piece.*", *assignments.columns[1:]
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed ``tokenize_and_split`` pieces into one row per sequence for a data loader.

    Returns ``sequence_id``, ``length`` and the concatenated ``ids``, plus each piece's document and
    start position in ``doc_ids`` and ``offsets`` for building attention masks. Null and duplicate
    document ids are kept, other columns are ignored, and empty input returns no rows.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return grouped.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin index and its offset within that bin."""
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    bins = list(_generate_bins(np.bincount(lengths, minlength=capacity + 1), capacity))
    slot_lengths = np.concatenate(bins)
    bin_offsets = lengths_to_offsets(np.array([len(bin_items) for bin_items in bins]))
    slot_to_bin = offsets_to_parent_indices(bin_offsets)
    slot_offsets = lengths_to_offsets(slot_lengths)
    piece_to_slot = np.empty(len(lengths), np.int64)
    piece_to_slot[np.argsort(lengths, kind="stable")] = np.argsort(
        slot_lengths, kind="stable"
    )
    bin_ids = slot_to_bin[piece_to_slot]
    return bin_ids, slot_offsets[piece_to_slot] - slot_offsets[bin_offsets[bin_ids]]


def _generate_bins(length_counts: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Yield the piece lengths in each bin, decrementing ``length_counts`` until none remain."""
    while bin_items := _fill_greedily(length_counts, capacity):
        swapped_out = Counter()
        while (gap := capacity - sum(bin_items)) and (
            pair := _find_best_pair(length_counts, bin_items[-1], gap)
        ):
            swapped_out[bin_items[-1]] += 1
            length_counts[bin_items.pop()] += 1
            np.subtract.at(length_counts, pair, 1)
            bin_items = sorted(bin_items + pair, reverse=True)
        # The same bin would be built again while enough pieces remain, including those swapped out.
        required = Counter(bin_items)
        repeats = max(
            0,
            min(
                (length_counts[n] - swapped_out[n]) // count
                for n, count in required.items()
            ),
        )
        for length, count in required.items():
            length_counts[length] -= repeats * count
        yield from [bin_items] * (1 + repeats)


def _fill_greedily(length_counts: np.ndarray, free_space: int) -> list[int]:
    """Fill a bin with the pieces that fit, longest first, removing them from ``length_counts``."""
    bin_items = []
    while len(candidate_lengths := np.flatnonzero(length_counts[: free_space + 1])):
        length = int(candidate_lengths[-1])
        count = min(int(length_counts[length]), free_space // length)
        length_counts[length] -= count
        free_space -= count * length
        bin_items += [length] * count
    return bin_items


def _find_best_pair(length_counts: np.ndarray, shortest: int, gap: int) -> list[int]:
    """Return the two available lengths that best fill ``shortest + gap``.

    Returns an empty list if no pair that fits sums to more than ``shortest``. Ties go to the most
    balanced pair, which saves short pieces for later gaps.
    """
    free_space = shortest + gap
    lengths = np.flatnonzero(length_counts[:free_space])
    partner_idx = np.searchsorted(lengths, free_space - lengths, side="right") - 1
    is_available = partner_idx >= np.arange(len(lengths)) + (length_counts[lengths] < 2)
    totals = np.where(is_available, lengths + lengths[partner_idx], 0)
    if totals.max(initial=0) <= shortest:
        return []
    best_idx = np.flatnonzero(totals == totals.max())[-1]
    return [int(lengths[partner_idx[best_idx]]), int(lengths[best_idx])]
