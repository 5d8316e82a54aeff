"""Test SimHash and multi-index Hamming search against reference and brute-force results."""

import random
from itertools import combinations

import pytest
import xxhash

from fundlake.llm import simhash
from fundlake.llm.hamming_search import find_close_pairs
from tests.comparing import tuples
from tests.llm.test_near_duplicates import reference_connected_components
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_DOCS, prose, generate_words

UINT64_MASK = 2**64 - 1


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def plain_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = [
        b" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1)) if tokens
    ]
    hash_bits = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    majority_bits = [
        "01"[2 * column.count("1") > len(shingles)] for column in zip(*hash_bits)
    ]
    return to_signed_int64(int("".join(["0", *majority_bits]), 2))


def hamming_distance(left, right):
    return ((left ^ right) & UINT64_MASK).bit_count()


def test_fingerprints_match_reference_implementation(frame):
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        " One\vTWO ",
        "a b c d",
        "É é\N{NO-BREAK SPACE}x\x1cy z",
    ]
    texts += [
        "one",
        "a a a a a b",
        "\0 \N{GRINNING FACE}",
        prose(30_000),
        *map(prose, range(9)),
    ]
    actual = (
        frame(list(enumerate(texts)), DOCS_SCHEMA)
        .select(simhash.fingerprint())
        .collect()
    )
    assert [fingerprint for (fingerprint,) in actual] == [
        *map(plain_fingerprint, texts)
    ]


@pytest.mark.parametrize(
    ("distance", "segments", "crowd"),
    [(2, 2, None), (2, 2, 3), (3, 5, None), (1, 1, 0)],
)
def test_finds_each_close_pair_exactly_once(frame, distance, segments, crowd):
    rng = random.Random(0)
    bits = [0, 1, 12, 13, 30, 31, 32, 33, 50, 51, 62, 63]
    codes = {
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(5)))
        )
        for centre in (0, UINT64_MASK, rng.getrandbits(64))
        for _ in range(150)
    }
    # These codes share half their bits, creating a bucket too large for pairwise comparison.
    codes |= {rng.getrandbits(14) << 34 for _ in range(700)}
    pairs = (
        (*pair, hamming_distance(*pair)) for pair in combinations(sorted(codes), 2)
    )
    pairs_df = find_close_pairs(
        frame([(code,) for code in codes], "code long"), distance, segments, crowd
    )
    pairs_df = pairs_df.selectExpr(
        "least(node, target) a", "greatest(node, target) b", "distance"
    )
    assert tuples(pairs_df) == [pair for pair in pairs if pair[2] <= distance]


def test_components_match_brute_force(frame):
    texts = [
        " ".join(generate_words(900, "drift")[start : start + 600])
        for start in range(0, 300, 3)
    ]
    texts += [prose(50, n % 30) for n in range(50)]
    docs = dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in docs.items()}
    edges = [
        (a, b)
        for a, b in combinations(docs, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = reference_connected_components(docs, edges)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[component_ids[doc_id]]) > 2
        for doc_id in docs
    )
    components_df = simhash.duplicate_components(frame(list(docs.items()), DOCS_SCHEMA))
    assert tuples(components_df) == [
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id in sorted(docs)
    ]


def test_deduplicates_edge_case_docs(cluttered):
    docs_df = cluttered(
        [*EDGE_CASE_DOCS, (7, f"{EDGE_CASE_DOCS[-1][1]} more"), (None, "")], DOCS_SCHEMA
    )
    assert tuples(simhash.duplicate_components(docs_df).drop("fingerprint")) == [
        (None, None),
        (None, 1),
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
        (5, 5),
        (6, 6),
        (7, 6),
    ]
    deduplicated_df = simhash.drop_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert tuples(deduplicated_df.select("doc_id")) == [
        (n,) for n in (None, None, 1, 3, 4, 5, 6)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=len)
def test_handles_empty_input_and_null_text(frame, rows):
    assert tuples(simhash.duplicate_components(frame(rows, DOCS_SCHEMA))) == [
        (1, 0, 1)
    ] * len(rows)
