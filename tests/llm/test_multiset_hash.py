"""Tests for the algebraic properties of paragraph-level multiset fingerprints."""

import hashlib
import struct

import pytest
import xxhash
from pyspark.sql.functions import concat_ws

from fundlake.llm import multiset_hash
from fundlake.llm.multiset_hash import LANES, fingerprint, fingerprint_similarity
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_DOCS

PAIRS_SCHEMA = "first string, second string"


def reference_fingerprint(text):
    digests = [
        hashlib.md5(line.encode()).digest() for line in (text or "").split("\n") if line
    ]
    seeds = [
        xxhash.xxh64_intdigest(struct.pack("<i", lane), 42) for lane in range(LANES)
    ]
    return [
        sum(struct.unpack_from(">h", xxhash.xxh64_digest(d, seed))[0] for d in digests)
        % 2**32
        for seed in seeds
    ]


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprint_matches_reference_on_edge_cases(cluttered):
    docs = [*EDGE_CASE_DOCS, (7, lines(range(2000)))]
    actual = (
        cluttered(docs, DOCS_SCHEMA)
        .select(multiset_hash.to_hex(fingerprint("text")))
        .collect()
    )
    assert actual == [
        ("".join(f"{lane:08x}" for lane in reference_fingerprint(text)),)
        for _, text in docs
    ]


def test_fingerprint_ignores_order_but_counts_duplicates(frame):
    rows = [
        ("a\nb\nc", "c\r\n\na\nb\n"),
        (None, ""),
        ("a\nb", "a\nb\nb"),
        ("a\nb", "ab"),
        ("a\n" * 65_536, ""),
    ]
    comparison_df = frame(rows, PAIRS_SCHEMA).select(
        fingerprint("first") == fingerprint("second")
    )
    assert [is_equal for (is_equal,) in comparison_df.collect()] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_incremental_insert_and_delete_match_full_recompute(frame):
    combined_hash = fingerprint(concat_ws("\n", "first", "second"))
    first_hash = fingerprint("first")
    comparison_df = frame(
        [("a\nb", "b\nc"), ("a", None), ("", "a")], PAIRS_SCHEMA
    ).select(
        multiset_hash.insert(first_hash, "second") == combined_hash,
        multiset_hash.delete(combined_hash, "second") == first_hash,
    )
    assert comparison_df.collect() == [(True, True)] * 3


def test_similarity_approximates_paragraph_overlap(frame):
    rows = [
        (lines(range(100)), lines(range(shift, shift + 100)))
        for shift in (0, 10, 50, 100)
    ]
    similarity_df = frame([*rows, ("", None), ("", "a")], PAIRS_SCHEMA).select(
        fingerprint_similarity(fingerprint("first"), fingerprint("second"))
    )
    identical, *estimates, both_empty, one_empty = (
        value for (value,) in similarity_df.collect()
    )
    assert (identical, both_empty, one_empty) == (1, 1, 0)
    assert estimates == pytest.approx([0.9, 0.5, 0], abs=0.2)


def test_group_fingerprint_sums_document_fingerprints(cluttered):
    docs_df = cluttered(
        [(1, "a\nb"), (1, "c"), (1, "c"), (None, "d"), (2, None)], DOCS_SCHEMA
    )
    expected_by_id = {
        1: reference_fingerprint("c\nb\nc\na"),
        None: reference_fingerprint("d"),
        2: [0] * LANES,
    }
    assert (
        dict(multiset_hash.fingerprint_groups(docs_df, ["doc_id"]).collect())
        == expected_by_id
    )
    assert multiset_hash.fingerprint_groups(docs_df).first()[
        0
    ] == reference_fingerprint("a\nb\nc\nc\nd")
    assert multiset_hash.fingerprint_groups(docs_df.limit(0)).first()[0] == [0] * LANES
