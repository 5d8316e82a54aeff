"""Find all pairs of 64-bit codes within a Hamming distance using multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
Codes are split into segments, each with its own hash table. Two nearby codes must be within a
smaller radius in at least one segment, so each code probes a small Hamming ball around its value in
every table, then verifies the full distance of each candidate.

If a bucket holds more codes than there are allowed variations of the remaining bits, those
variations are enumerated too. This bounds the work per code regardless of skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, coalesce, col, explode, expr, when

from fundlake.llm.corpus import long_array_literal
from fundlake.operators.frames import prepare_lookup

CODE_BITS = 64

_BUCKET_KEYS = ["mask", "key"]


class _Segment(NamedTuple):
    """A subset of a code's bit positions and the Hamming radius to probe within it."""

    bits: Sequence[int]
    radius: int

    @property
    def mask(self) -> int:
        return _bitmask(self.bits)

    @property
    def other_bits(self) -> list[int]:
        return [bit for bit in range(CODE_BITS) if bit not in self.bits]


def find_close_pairs(
    codes: DataFrame,
    max_distance: int = 2,
    num_segments: int = 2,
    skew_threshold: int | None = None,
) -> DataFrame:
    """Find all unique pairs of distinct ``code`` values differing in at most ``max_distance`` bits.

    Returns ``node``, ``target`` and their ``distance``. ``codes`` is scanned several times. Buckets
    with more than ``skew_threshold`` codes are searched by enumeration, which yields the same pairs.
    By default, enumeration is used whenever it takes fewer steps.
    """
    if max_distance < 0 or not 1 <= num_segments <= CODE_BITS:
        raise ValueError(
            f"The distance must not be negative, and segments from 1 to {CODE_BITS}"
        )
    segments = _build_segments(max_distance, num_segments)
    if skew_threshold is None:
        skew_threshold = sum(
            math.comb(len(segments[0].other_bits), n) for n in range(max_distance + 1)
        )
    entries = codes.select(
        "code", explode(long_array_literal(s.mask for s in segments)).alias("mask")
    )
    entries = entries.selectExpr("*", "code & mask AS key")
    buckets = entries.groupBy(*_BUCKET_KEYS).agg(
        (F.count("*") > skew_threshold).alias("crowded")
    )
    skewed_buckets, has_skew = prepare_lookup(buckets.filter("crowded"))
    index = entries.join(skewed_buckets, _BUCKET_KEYS, "left").selectExpr(
        *_BUCKET_KEYS, "if(crowded, code & ~mask, 0) AS rest", "code AS target"
    )

    flips = _select_by_segment(
        segments, [_hamming_ball(s.bits, s.radius) for s in segments]
    )
    # Probe only equal or lower keys to avoid matching two buckets in both directions.
    probes = entries.withColumn("flip", explode(flips)).filter("(key ^ flip) <= key")
    probes = probes.withColumn("key", expr("key ^ flip")).join(
        skewed_buckets, _BUCKET_KEYS, "left"
    )
    extra_flips = long_array_literal([0])
    if has_skew:
        hamming_balls = [
            array(*_remaining_hamming_balls(segment, max_distance))
            for segment in segments
        ]
        remaining_ball = _select_by_segment(segments, hamming_balls)[bit_count("flip")]
        extra_flips = when(col("crowded"), remaining_ball).otherwise(extra_flips)
    probes = probes.withColumn("further", explode(extra_flips)).selectExpr(
        *_BUCKET_KEYS,
        "if(crowded, (code ^ further) & ~mask, 0) AS rest",
        "code AS node",
    )

    differing_bits = col("node").bitwiseXOR(col("target"))
    first_matching_mask = coalesce(
        *(
            when(bit_count(differing_bits.bitwiseAND(s.mask)) <= s.radius, s.mask)
            for s in segments
        )
    )
    is_canonical_pair = (first_matching_mask == col("mask")) & expr(
        "(node & mask) != key OR node > target"
    )
    return (
        probes.join(index, [*_BUCKET_KEYS, "rest"])
        .filter((bit_count(differing_bits) <= max_distance) & is_canonical_pair)
        .select("node", "target", bit_count(differing_bits).alias("distance"))
    )


def _build_segments(max_distance: int, count: int) -> list[_Segment]:
    """Build segments with radii such that any pair within ``max_distance`` matches at least one."""
    return [
        _Segment(
            range(CODE_BITS * n // count, CODE_BITS * (n + 1) // count),
            (max_distance - n) // count,
        )
        for n in range(min(count, max_distance + 1))
    ]


def _select_by_segment(
    segments: Sequence[_Segment], values: Sequence[Column]
) -> Column:
    return coalesce(*(when(col("mask") == s.mask, v) for s, v in zip(segments, values)))


def _remaining_hamming_balls(segment: _Segment, max_distance: int) -> list[Column]:
    """Return a Hamming ball over the remaining bits for each distance within the segment."""
    return [
        _hamming_ball(segment.other_bits, max_distance - num_flips)
        for num_flips in range(segment.radius + 1)
    ]


def _hamming_ball(bits: Sequence[int], radius: int) -> Column:
    """Return an array of all bitmasks with at most ``radius`` of the given bits set."""
    return long_array_literal(
        _bitmask(subset) for n in range(radius + 1) for subset in combinations(bits, n)
    )


def _bitmask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == CODE_BITS - 1 else 1 << bit for bit in bits)
