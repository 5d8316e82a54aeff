"""Test bit-sliced top-k search against a brute-force inner product search."""

import math
import random

import pytest
from pyspark.errors import PySparkException

from fundlake.llm import bit_sliced
from tests.comparing import tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def search(embeddings_df, k, **options):
    vectors_df = bit_sliced.quantise(embeddings_df)
    index = bit_sliced.build_index(vectors_df, block_rows=70)
    return tuples(
        bit_sliced.search_top_k(
            index, vectors_df.filter("vec_id % 10 = 0"), k, **options
        )
    )


def brute_force_top_k(rows, k):
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows
    ]
    for query_id, query_vector in sorted(dict(vectors).items()):
        if query_id % 10 == 0:
            candidates = sorted(
                (-sum(x * y for x, y in zip(query_vector, v)), vec_id)
                for vec_id, v in vectors
                if vec_id != query_id
            )
            yield from (
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1)
            )


@pytest.mark.parametrize(
    "reach", [1 / 700, 0.6, 700_000], ids=["ties", "usual", "huge"]
)
def test_search_matches_brute_force_across_blocks(frame, reach):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.uniform(-reach, reach) for _ in range(9)])
        for vec_id in rng.sample(range(-200, 200), 400)
    ]
    actual = search(frame(rows, EMBEDDINGS_SCHEMA), 7, lane_bytes=1000, wave_bytes=1500)
    assert actual == list(brute_force_top_k(rows, 7))


def test_large_vectors_raise_only_on_component_or_returned_score_overflow(frame):
    rows = [(0, [1.0, 0.0]), (1, [4e6, 0.0]), (2, [0.5, 0.0]), (100, [0.0, 4e6])]
    actual = search(frame(rows, EMBEDDINGS_SCHEMA), 10)
    assert len(actual) == 6 and actual == list(brute_force_top_k(rows, 10))
    rows += [(3, [-(2.0**53), -4e6, -(2.0**53)]), (4, [-1.0, 0.0, 2.0**52])]
    assert search(frame(rows, EMBEDDINGS_SCHEMA), 4) == list(brute_force_top_k(rows, 4))
    with pytest.raises(PySparkException, match="top score of .* exceeds 64 bits"):
        search(frame(rows, EMBEDDINGS_SCHEMA), 5)
    with pytest.raises(PySparkException, match="component of 30 exceeds 64 bits"):
        search(frame([(30, [1e30, 1.0])], EMBEDDINGS_SCHEMA), 1)


def test_search_handles_edge_cases_and_skips_invalid_rows(cluttered):
    valid_rows = [
        (0, [0.0, 0.0]),
        (10, [1.0, -1.0]),
        (10, [1.0, -1.0]),
        (20, []),
        (1, [2.0]),
        (2, [1.0, 1.0, 5.0]),
    ]
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [
        *valid_rows,
        (None, [9.0, 0.0]),
        *((30, vector) for vector in invalid_vectors),
    ]
    assert search(cluttered(rows, EMBEDDINGS_SCHEMA), 10) == list(
        brute_force_top_k(valid_rows, 10)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_search_returns_empty_without_candidates_or_queries(frame, rows):
    assert search(frame(rows, EMBEDDINGS_SCHEMA), 3) == []
