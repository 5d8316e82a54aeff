"""Importance resampling to select documents that resemble a target corpus.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Both
corpora are reduced to histograms of hashed word n-grams. Each bucket gets the log ratio of its
target and source probabilities, and a document's weight is the mean log ratio of its features.
Gumbel top-k selection then samples without replacement in proportion to the exponentiated weights.

Texts are tokenized once. Only their histograms are retained, and only scores are shuffled.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    desc,
    floor,
    inline,
    lit,
    log,
    sha2,
    substring,
    when,
    zip_with,
)
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from fundlake.llm.batches import apply_text_udf
from fundlake.llm.corpus import long_array_literal, add_global_position
from fundlake.operators.frames import column, join_lookup
from fundlake.runtime import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

# Word characters are digits, lowercase letters and all non-ASCII characters.
WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
# Fixed-point scale: log ratios, weights and scores are integers in units of 1 / PARTS nats.
PARTS = 1000

# The tokenizer needs about 100x a text's size in memory, so chunk long texts at word boundaries.
_TEXT_CHUNK_PATTERN = re.compile(rf".{{1,20000}}{WORD_CHARACTER}*", re.DOTALL)
_PROFILE_SCHEMA = "n_words long, n_features long, buckets array<int>, times array<int>"


class FeatureConfig(NamedTuple):
    """Space-joined n-grams of ``shortest`` to ``longest`` words, hashed into buckets by CRC-32."""

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000


class SamplingConfig(NamedTuple):
    """Sample ``percent`` of the documents with at least ``least_words`` words, rounded down."""

    percent: int = 10
    least_words: int = 20
    seed: int = 2024


def rank_documents(
    docs: DataFrame,
    target: DataFrame,
    feature_config: FeatureConfig = FeatureConfig(),
    sampling_config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` per row of ``docs``.

    Sampled rows are ranked from 1 by descending score, with ties broken by ascending id, nulls
    last. All other rows have a null rank. The noise depends only on the seed and the id, and a null
    id is hashed as an empty string. The full ``text`` of every row in both tables is used,
    including duplicates.

    Null or empty text has no features and a weight of 0. An empty target is treated as a uniform
    distribution. Other columns are ignored, and empty input returns no rows.
    """
    if (
        not 1 <= feature_config.shortest <= feature_config.longest
        or feature_config.buckets < 1
    ):
        raise ValueError(f"{feature_config} describes no features")
    source_profiles = docs.select(
        col("doc_id").cast("long"), profile("text", feature_config).alias("profile")
    )
    source_profiles = checkpoint(source_profiles.select("doc_id", "profile.*"))
    target_profiles = target.select(
        profile("text", feature_config).alias("profile")
    ).select("profile.*")
    log_ratios = long_array_literal(
        compute_bucket_log_ratios(
            *(
                _count_by_bucket(p, feature_config.buckets)
                for p in (source_profiles, target_profiles)
            )
        )
    )

    terms = zip_with(
        "buckets", "times", lambda bucket, count: log_ratios[bucket] * count
    )
    total = aggregate(terms, lit(0).cast("long"), lambda acc, term: acc + term)
    floored_mean = (
        "if(n_features = 0, 0, (total - pmod(total, n_features)) DIV n_features)"
    )
    scored = checkpoint(
        source_profiles.withColumn("total", total)
        .selectExpr("doc_id", "n_words", "n_features", f"{floored_mean} AS weight")
        .withColumn("score", col("weight") + _gumbel_noise(sampling_config.seed))
    )
    is_eligible = col("n_words") >= sampling_config.least_words
    ranked, n_eligible = add_global_position(
        scored.filter(is_eligible), desc("score"), asc_nulls_last("doc_id")
    )
    rank = when(
        col("position") < n_eligible * sampling_config.percent // 100,
        col("position") + 1,
    )
    return (
        ranked.withColumn("rank", rank)
        .unionByName(scored.filter(~is_eligible), allowMissingColumns=True)
        .select("doc_id", "n_features", "weight", "score", "rank")
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    feature_config: FeatureConfig = FeatureConfig(),
    sampling_config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the rows whose ``doc_id`` is sampled by ``rank_documents``, preserving all columns.

    Rows with the same id are kept or dropped together. Rows with a null id are dropped.
    """
    sampled = rank_documents(docs, target, feature_config, sampling_config).filter(
        "rank IS NOT NULL"
    )
    sampled_docs = join_lookup(docs, sampled.select("doc_id"), "doc_id", "semi")
    return sampled_docs.select(*map(column, docs.columns))


def profile(
    text: Column | str, feature_config: FeatureConfig = FeatureConfig()
) -> Column:
    """Compute a text's ``n_words``, ``n_features`` and sparse histogram (``buckets``, ``times``)."""

    def profile_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Split(Regex(f"{WORD_CHARACTER}+"), "removed", invert=True)
        for texts in batches:
            lowercased = pc.ascii_lower(texts).to_pylist()
            word_counts, histograms = zip(
                *(_count(text, tokenizer, feature_config) for text in lowercased)
            )
            columns = {
                "n_words": pa.array(word_counts, pa.int64()),
                "n_features": pa.array(map(Counter.total, histograms), pa.int64()),
                "buckets": pa.array([[*h] for h in histograms], pa.list_(pa.int32())),
                "times": pa.array(
                    [[*h.values()] for h in histograms], pa.list_(pa.int32())
                ),
            }
            yield pa.StructArray.from_arrays(columns.values(), list(columns))

    return apply_text_udf(profile_batches, text, _PROFILE_SCHEMA)


def compute_bucket_log_ratios(
    source_counts: list[int], target_counts: list[int]
) -> list[int]:
    """Return each bucket's target/source log ratio, scaled and floored, with add-one smoothing."""
    source_total, target_total = (
        sum(counts) + len(counts) for counts in (source_counts, target_counts)
    )
    return [
        math.floor(
            PARTS * math.log((t + 1.0) * source_total / ((s + 1.0) * target_total))
        )
        for s, t in zip(source_counts, target_counts)
    ]


def _count(
    text: str, tokenizer: Split, feature_config: FeatureConfig
) -> tuple[int, Counter]:
    """Return a text's word count and n-gram histogram, using sliding windows over word offsets."""
    histogram, offsets, n_words = Counter(), [], 0
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        # Carry over the previous chunk's last words to count n-grams that span the boundary.
        offsets = offsets[max(len(offsets) - feature_config.longest + 1, 0) :]
        overlap, chunk_start = len(offsets), chunk.start()
        offsets += [
            (chunk_start + a, chunk_start + b)
            for _, (a, b) in tokenizer.pre_tokenize_str(chunk[0])
        ]
        n_words += len(offsets) - overlap
        words = [text[start:end].encode() for start, end in offsets]
        for n in range(feature_config.shortest, feature_config.longest + 1):
            first_index = max(overlap - n + 1, 0)
            ngrams = map(b" ".join, zip(*(words[first_index + i :] for i in range(n))))
            histogram.update(
                [
                    checksum % feature_config.buckets
                    for checksum in map(zlib.crc32, ngrams)
                ]
            )
    return n_words, histogram


def _count_by_bucket(profiles: DataFrame, n_buckets: int) -> list[int]:
    bucket_counts = profiles.select(inline(arrays_zip("buckets", "times")))
    totals = dict(bucket_counts.groupBy("buckets").sum("times").collect())
    return [totals.get(bucket, 0) for bucket in range(n_buckets)]


def _gumbel_noise(seed: int) -> Column:
    """Derive floored Gumbel noise from a SHA-256's first 32 bits, so retries are deterministic."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return floor(-PARTS * log(-log(uniform)))
