"""Tests for importance resampling against a pure-Python reference implementation."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from fundlake.llm import importance, queries
from fundlake.llm.corpus import add_global_position
from fundlake.llm.importance import SamplingConfig, FeatureConfig
from tests.comparing import assert_same_rows, run_sql, tuples
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_DOCS, SYLLABLES, prose


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def hash_ngrams(text, feature_config):
    words = tokenize(text)
    return [
        zlib.crc32(b" ".join(words[start : start + length])) % feature_config.buckets
        for length in range(feature_config.shortest, feature_config.longest + 1)
        for start in range(len(words) - length + 1)
    ]


def reference_ranking(docs, target_docs, feature_config, sampling_config):
    doc_buckets = [hash_ngrams(text, feature_config) for _, text in docs]
    source_counts = Counter(bucket for buckets in doc_buckets for bucket in buckets)
    target_counts = Counter(
        bucket
        for _, text in target_docs
        for bucket in hash_ngrams(text, feature_config)
    )
    source_total = source_counts.total() + feature_config.buckets
    target_total = target_counts.total() + feature_config.buckets
    rows = []
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    for (doc_id, _), buckets in zip(docs, doc_buckets):
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        digest = hashlib.sha256(
            f"{sampling_config.seed}:{'' if doc_id is None else doc_id}".encode()
        )
        uniform = (int(digest.hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        rows.append([doc_id, len(buckets), weight, score, None])
    eligible_rows = [
        row
        for row, (_, text) in zip(rows, docs)
        if len(tokenize(text)) >= sampling_config.least_words
    ]
    eligible_rows.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(
        eligible_rows[: len(eligible_rows) * sampling_config.percent // 100], 1
    ):
        row[4] = rank
    return Counter(map(tuple, rows))


@pytest.mark.parametrize(
    ("features", "draw"),
    [
        (FeatureConfig(), SamplingConfig()),
        (FeatureConfig(2, 3, 997), SamplingConfig(100, 2, 7)),
    ],
)
def test_weights_and_ranks_match_reference_on_edge_cases(cluttered, features, draw):
    docs = [(n, prose(n % 40, n, [*SYLLABLES][n % 3])) for n in range(10, 200)]
    docs += [
        *EDGE_CASE_DOCS,
        (7, "A_b-ÉÑ\N{NO-BREAK SPACE}c[d]\x7fe`"),
        (8, f"a{' ' * 50_000}b c"),
    ]
    target_docs = [(n, prose(30, -n, "north").upper()) for n in range(20)] + [
        (None, None),
        (1, ""),
    ]
    input_dfs = cluttered(docs, DOCS_SCHEMA), cluttered(target_docs, DOCS_SCHEMA)
    ranked_df = importance.rank_documents(*input_dfs, features, draw)
    assert Counter(tuples(ranked_df)) == reference_ranking(
        docs, target_docs, features, draw
    )


def test_resample_favours_target_distribution_and_preserves_columns(frame, cluttered):
    docs_df = cluttered(
        [(n, prose(60, n, [*SYLLABLES][n % 3])) for n in range(600)], DOCS_SCHEMA
    )
    sampled_df = importance.resample(
        docs_df, frame([(0, prose(20_000, "target", "north"))], DOCS_SCHEMA)
    )
    language_counts = Counter(row.doc_id % 3 for row in sampled_df.collect())
    assert (
        sampled_df.columns == docs_df.columns
        and language_counts.total() == 60
        and language_counts[0] > 50
    )


def test_handles_empty_source_or_target(frame):
    docs = [(1, "la la mi"), (2, None)]
    assert importance.rank_documents(
        frame([], DOCS_SCHEMA), frame(docs, DOCS_SCHEMA)
    ).isEmpty()
    ranked_df = importance.rank_documents(
        frame(docs, DOCS_SCHEMA), frame([], DOCS_SCHEMA)
    )
    assert Counter(tuples(ranked_df)) == reference_ranking(
        docs, [], FeatureConfig(), SamplingConfig()
    )


def test_global_positions_are_contiguous_and_skewed_keys_span_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    indexed_df, row_count = add_global_position(
        session.range(0, 900, 1, 6).selectExpr("least(id, 99) AS key"), "key"
    )
    assert row_count == 900 and tuples(indexed_df) == [
        (min(n, 99), n) for n in range(900)
    ]
    assert (
        indexed_df.filter("key = 99")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 3
    )


def test_importance_sample_matches_reference_sql(spark, data_dirs):
    expected = run_sql(queries.IMPORTANCE_SAMPLE_SQL, data_dirs["sf0.001"])
    assert_same_rows(queries.importance_sample(spark, data_dirs["sf0.001"]), expected)
