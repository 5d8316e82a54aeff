"""Homomorphic fingerprints of texts as multisets of paragraphs, using only built-in functions.

Each paragraph (a non-empty line) is hashed to a vector of ``LANES`` integers. A fingerprint is the
element-wise sum of these vectors modulo 2^32. It is therefore order-independent, counts duplicate
paragraphs, and can be updated incrementally on insert or delete without the rest of the text.

Vector entries are signed 16-bit integers. Two different multisets collide in a lane with a
probability of at most 2^-16. Sums rarely overflow, so the angle between two fingerprints also
estimates their paragraph overlap. The hash detects accidental changes, not deliberate tampering.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    lower,
    lpad,
    md5,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

LANES = 128
_LANE_BITS = 32
_ENTRY_BITS = 16


def fingerprint(text: Column | str) -> Column:
    """Compute a text's fingerprint as an array of lanes, all zero for null or empty text.

    The result depends only on the full text, so equal texts of any length get equal fingerprints.
    """
    lines = split(coalesce(text, lit("")), r"[\r\n]+")
    digests = transform(array_remove(lines, ""), lambda line: unhex(md5(line)))

    def sum_lane(hashes: Column, lane: Column) -> Column:
        def add_entry(acc: Column, digest: Column) -> Column:
            return acc + shiftright(xxhash64(lane, digest), 64 - _ENTRY_BITS)

        return aggregate(hashes, lit(0).cast("long"), add_entry, _wrapped)

    lanes = sequence(lit(0), lit(LANES - 1))
    return _evaluate_once(
        digests, lambda hashes: transform(lanes, lambda lane: sum_lane(hashes, lane))
    )


def insert(existing: Column | str, text: Column | str) -> Column:
    """Add the paragraphs of ``text`` to a fingerprint. A null fingerprint stays null."""
    return zip_with(
        existing, fingerprint(text), lambda current, added: _wrapped(current + added)
    )


def delete(existing: Column | str, text: Column | str) -> Column:
    """Remove the paragraphs of ``text`` from a fingerprint. This is the inverse of ``insert``."""
    return zip_with(
        existing,
        fingerprint(text),
        lambda current, removed: _wrapped(current - removed),
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, and exactly 1 if they are equal.

    Estimates the cosine similarity of the texts' paragraph counts, with a standard error of at most
    ``LANES ** -0.5``. Returns 0 if exactly one text is empty or either fingerprint is null.
    """

    def cosine_similarity(pair: Column) -> Column:
        left, right = pair[0], pair[1]
        cosine = try_divide(
            _dot_product(left, right),
            sqrt(_dot_product(left, left) * _dot_product(right, right)),
        )
        return when(left == right, 1.0).otherwise(
            least(greatest(cosine, lit(0.0)), lit(1.0))
        )

    return _evaluate_once(
        array(transform(first, _to_signed), transform(second, _to_signed)),
        cosine_similarity,
    )


def to_hex(lanes: Column | str) -> Column:
    """Format a fingerprint as a string of eight lowercase hexadecimal digits per lane."""
    hex_lanes = transform(lanes, lambda lane: lpad(F.hex(lane), _LANE_BITS // 4, "0"))
    return lower(array_join(hex_lanes, ""))


def fingerprint_groups(docs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the ``fingerprint`` of all paragraphs in ``text``, per group or for the whole table.

    Reordering rows, or merging or splitting them at line breaks, does not change the result. Sums
    use map-side partial aggregation, so group size does not matter. Null keys form their own group,
    duplicate rows all count, and an empty table without keys returns the zero vector.
    """
    fingerprints = docs.select(
        struct(*keys).alias("key"), fingerprint("text").alias("lanes")
    )
    lane_values = fingerprints.select("key", posexplode("lanes").alias("lane", "value"))
    group_cols = ["key"] if keys else []
    modular_sum = F.sum(col("value").cast("decimal(28)")) % (1 << _LANE_BITS)
    lane_sums = lane_values.groupBy(*group_cols, "lane").agg(
        modular_sum.cast("long").alias("value")
    )
    lanes = sort_array(collect_list(struct("lane", "value")))["value"]
    zero_vector = array_repeat(lit(0).cast("long"), LANES)
    group_fingerprints = lane_sums.groupBy(*group_cols).agg(
        when(size(lanes) > 0, lanes).otherwise(zero_vector).alias("fingerprint")
    )
    return (
        group_fingerprints.select("key.*", "fingerprint")
        if keys
        else group_fingerprints
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; Spark would recompute it inside a lambda."""
    return transform(array(value), func)[0]


def _wrapped(value: Column) -> Column:
    return value.bitwiseAND((1 << _LANE_BITS) - 1)


def _to_signed(lane: Column) -> Column:
    return shiftright(shiftleft(lane, 64 - _LANE_BITS), 64 - _LANE_BITS).cast("double")


def _dot_product(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)
