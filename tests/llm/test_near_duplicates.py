"""Tests for ProbMinHash, candidate verification and duplicate classes against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fundlake.llm import near_duplicates
from fundlake.llm.components import connected_components
from fundlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_duplicates,
    duplicate_classes,
)
from fundlake.llm.probminhash import (
    ShingleCounts,
    SimilarityVerifier,
    hash_shingles,
    compute_signatures,
)
from fundlake.operators import frames
from tests.comparing import tuples, values
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    VERY_LONG_TEXT,
    prose,
    generate_words,
)


def similarity(first, second, size=5):
    """Compute the probability Jaccard similarity of two texts directly from its definition."""
    x, y = (
        Counter(
            tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
        )
        for words in (first.lower().split(), second.lower().split())
    )
    x, y = (np.array([counts[shingle] for shingle in x | y]) for counts in (x, y))
    shared_indices = (x * y > 0).nonzero()[0][:, None]
    return (
        1 / np.maximum(x / x[shared_indices], y / y[shared_indices]).sum(axis=1)
    ).sum()


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[endpoint] for endpoint in edge)
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


@pytest.mark.parametrize(
    "pair",
    [("a b c d", "c d e f"), ("a " * 9 + "b", "a " + "b " * 9), ("a b", "a a b b")],
)
def test_signature_collision_rate_matches_weighted_similarity(pair):
    first, second = compute_signatures(
        ShingleCounts.of(hash_shingles(pa.array(pair), 1)), 8192
    )
    assert (first == second).mean() == pytest.approx(
        similarity(*pair, size=1), abs=0.025
    )


def test_signatures_are_independent_of_batching():
    texts = pa.array(["", prose(3), prose(40), prose(4000)])
    batched = compute_signatures(ShingleCounts.of(hash_shingles(texts, 5)), 252)
    unbatched = [
        compute_signatures(ShingleCounts.of(hash_shingles(texts[i : i + 1], 5)), 252)[0]
        for i in range(4)
    ]
    assert np.array_equal(batched, unbatched)


def test_verification_is_exact_at_threshold_boundary():
    rng, candidates = random.Random(0), np.array([1])
    for _ in range(100):
        pair = [
            "a " + " ".join(rng.choices("abcdefg", k=rng.randint(0, 15)))
            for _ in range(2)
        ]
        verifier = SimilarityVerifier(
            ShingleCounts.of(hash_shingles(pa.array(pair), 1))
        )
        expected = similarity(*pair, size=1)
        assert verifier.similar(0, candidates, expected, candidates) == {
            1: pytest.approx(expected)
        }
        assert verifier.similar(0, candidates, expected + 1e-6, candidates) == {}


@pytest.fixture(scope="module")
def families():
    """Return documents near the similarity threshold and their expected class IDs.

    Comparing only against the first document in each bucket would miss some edges.
    """
    rng, texts = random.Random(1), []
    for seed in range(3):
        for _ in range(25):
            words = generate_words(90, seed)
            for position in rng.sample(range(90), rng.randint(1, 3)):
                words[position] = f"typo{rng.random()}"
            texts.append(" ".join(words))
    texts += [
        " ".join(generate_words(300, "chain")[start : start + 100])
        for start in range(0, 160, 8)
    ]
    texts += [f"{prose(60, 'boilerplate')} {prose(12, n)}" for n in range(15)]
    texts += [texts[3].upper(), texts[3].replace(" ", "\n"), texts[-1] + " too"]
    texts += [f"{prose(60, 'header')} {prose(n, n)}" for n in range(40)]
    docs = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    edges = [
        (a, b)
        for a, b in combinations(docs, 2)
        if similarity(docs[a], docs[b]) > 0.8 - 1e-9
    ]
    return docs, reference_connected_components(docs, edges)


def test_classes_match_all_pairs_reference_and_partners_meet_threshold(frame, families):
    docs, expected = families
    assert 10 < len(set(expected.values())) < len(docs) - 30
    rows = duplicate_classes(frame(list(docs.items()), DOCS_SCHEMA)).collect()
    assert {row.doc_id: row.class_id for row in rows} == expected
    for row in rows:
        if row.partner is None:
            assert (row.class_id, row.links) == (row.doc_id, 0)
        else:
            assert row.similarity == pytest.approx(
                similarity(docs[row.doc_id], docs[row.partner])
            )
            assert row.similarity > 0.8 - 1e-9


def test_small_tiles_without_broadcast_produce_same_components(
    frame, families, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    docs, expected = families
    small_tile_config = SimilarityConfig(block_bytes=2500, block_rows=3)
    result = near_duplicates.find_duplicates(
        frame(list(docs.items()), DOCS_SCHEMA), small_tile_config
    )
    members, edges = map(tuples, result)
    assert {doc_id: class_id for doc_id, _, class_id in members} == expected
    assert (
        reference_connected_components(docs, [row[:2] for row in members + edges])
        == expected
    )


def test_row_limit_bounds_tile_size_for_short_texts(spark):
    members_df = spark.range(3000).selectExpr(
        "id AS doc_id", "id AS class_id", "7 AS bucket", "8 AS size", "false AS loner"
    )
    tile_counts_df = (
        near_duplicates._build_tiles(members_df, SimilarityConfig())
        .groupBy("low", "high")
        .count()
    )
    assert max(values(tile_counts_df, "count")) < 2.5 * SimilarityConfig().block_rows


def test_large_duplicate_group_forms_one_class_when_min_id_is_not_a_duplicate(frame):
    shared_text = prose(100, "popular")
    rows = [(0, f"{shared_text} {prose(30, 'stranger')}")] + [
        (n, f"{shared_text} {n % 900}") for n in range(1, 3000)
    ]
    assert tuples(
        duplicate_classes(frame(rows, DOCS_SCHEMA)).groupBy("class_id").count()
    ) == [(0, 1), (1, 2999)]


def test_skips_tile_search_for_texts_sharing_only_a_passage(frame, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("a tile was searched")

    monkeypatch.setattr(near_duplicates, "_links_in_tile", fail_if_called)
    rows = [
        (n, f"{prose(60, 'passage')} {n} {n}a {n}b {n}c {n}d {n}e {n}f {n}g")
        for n in range(500)
    ]
    assert (
        duplicate_classes(frame(rows, DOCS_SCHEMA)).filter("class_id = doc_id").count()
        == 500
    )


def test_handles_edge_case_rows(cluttered):
    rows = [
        *EDGE_CASE_DOCS,
        (7, f"{VERY_LONG_TEXT} more"),
        (8, "la mi"),
        (9, "LA  mi"),
        (10, "la"),
    ]
    docs_df = cluttered(rows, DOCS_SCHEMA)
    class_ids = values(duplicate_classes(docs_df), "class_id")
    assert class_ids == [None, 1, 1, 1, 4, 5, 5, 6, 6, 8, 8, 10]
    deduplicated_df = drop_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert tuples(deduplicated_df.select("doc_id", "class_id")) == [
        (n, "extra") for n in (None, 1, 4, 5, 6, 8, 10)
    ]


def test_handles_empty_input(frame):
    assert drop_duplicates(frame([], DOCS_SCHEMA)).isEmpty()


def test_connected_components_match_reference_on_long_path_and_random_graph(frame):
    rng = random.Random(3)
    path = rng.sample(range(1000, 1100), 100)
    edges = [
        *zip(path, path[1:]),
        (7, 7),
        *((rng.randrange(300), rng.randrange(300)) for _ in range(200)),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(frame(edges, "node long, target long"))
    assert tuples(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
