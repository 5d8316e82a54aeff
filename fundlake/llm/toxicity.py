"""A toxicity classifier trained on confirmed toxic texts and unlabelled texts.

A feature (``cue``) is the 64-bit hash of a word or word prefix. Each word in a text maps to its
most significant feature, and each occurrence adds a non-negative weight. Most words match no
feature, so length does not dilute an insult, and non-toxic padding cannot lower a score.

Every unlabelled text is tokenised twice. The first pass counts document frequencies of the features
shared by toxic texts, for feature selection. The second encodes each text as a list of selected
features, and ``unlabelled_risk`` fits the weights without collecting these lists to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    expr,
    lit,
    log,
    rint,
    when,
    xxhash64,
)

from fundlake.llm import unlabelled_risk
from fundlake.llm.batches import (
    NON_ALPHANUMERIC_PATTERN,
    apply_text_udf,
    to_list_array,
    get_bytes_and_offsets,
    split_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    sanitize_text,
    hash_byte_ranges,
    ranges_to_indices,
    split_words,
)
from fundlake.operators.frames import join_lookup, lookup
from fundlake.runtime import checkpoint, checkpoint_counting, register_pickle_by_value

register_pickle_by_value(__name__)

MAX_TOXIC_SAMPLES = 20_000

# Prefix lengths, in characters, used as features. 0 means the whole word.
_FORMS = np.array([0, 3, 4, 5, 6, 7])
# Minimum document frequency in toxic texts, and minimum likelihood-ratio (G-test) statistic.
_MIN_DOC_FREQUENCY = 2
_MIN_TEST_STATISTIC = 12.0
# On its own, a feature must also multiply the odds of toxicity by this factor.
_MIN_ODDS_RATIO = 4.0
# Tasks count only features that share a hash slot with a toxic one, to avoid shuffling the rest.
_HASH_SLOTS = 1 << 24


class ToxicityModel(NamedTuple):
    """Baseline log-odds, feature hashes (``cues``, most significant first) and their weights."""

    bias: float
    cues: np.ndarray
    weights: np.ndarray


def train(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    most_toxic: int = MAX_TOXIC_SAMPLES,
) -> ToxicityModel:
    """Fit a model on both ``text`` columns; ``prior`` is the toxic fraction of ``unlabelled_df``.

    Training uses all unlabelled texts and the ``most_toxic`` distinct toxic texts with the lowest
    hashes. Null texts are treated as empty, duplicates count once, and other columns are ignored.
    If either input is empty or no feature is significant, the model always predicts the prior.
    """
    toxic_df = _add_text_digest(toxic_df)
    unlabelled_df = _add_text_digest(unlabelled_df)
    sample_df = _sample_by_digest(
        toxic_df, toxic_df.select("digest").distinct(), most_toxic
    )
    return _fit(sample_df, unlabelled_df, unlabelled_df.select("digest"), prior)


def train_from_labels(
    docs_df: DataFrame, labels_df: DataFrame, most_toxic: int = MAX_TOXIC_SAMPLES
) -> ToxicityModel:
    """Train with the documents labelled ``toxic`` as positives and all documents as unlabelled.

    The remaining labels are only used to estimate the prior, with duplicates counted once as in
    ``train``. Null labels are skipped, and a text with conflicting labels is treated as toxic.
    """
    texts_df = _add_text_digest(docs_df, "doc_id")
    digests_df = checkpoint(texts_df.drop("text"))
    doc_labels_df = (
        labels_df.groupBy("doc_id")
        .agg(bool_or(col("toxic") == 1).alias("toxic"))
        .dropna()
    )
    labelled_df = (
        lookup(digests_df, doc_labels_df, "doc_id")
        .groupBy("digest")
        .agg(F.max("toxic").alias("toxic"))
    )
    labelled_df, toxic_count = checkpoint_counting(labelled_df, col("toxic"))
    sample_df = _sample_by_digest(
        texts_df, labelled_df.filter("toxic").select("digest"), most_toxic
    )
    return _fit(
        sample_df, texts_df, digests_df, (toxic_count + 0.1) / (labelled_df.count() + 1)
    )


def score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return each full text's probability of being toxic. Null and empty texts score lowest."""

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in _lookup_text_features(batches, model.cues):
            yield pa.array(
                unlabelled_risk.predict_probabilities(
                    features, model.bias, model.weights
                )
            )

    return apply_text_udf(score_batches, text, "double")


def filter_non_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, preserving all columns.

    Duplicate rows are kept or dropped together, and empty input gives an empty result.
    """
    return docs_df.filter(score(model) < threshold)


def _add_text_digest(docs_df: DataFrame, *extra_columns: str) -> DataFrame:
    texts_df = docs_df.select(*extra_columns, sanitize_text("text").alias("text"))
    return texts_df.withColumn("digest", xxhash64("text"))


def _sample_by_digest(
    texts_df: DataFrame, digests_df: DataFrame, sample_size: int
) -> DataFrame:
    """Return the distinct texts with the lowest digests. ``sample_size`` bounds the broadcast."""
    sampled_digests_df = broadcast(digests_df.orderBy("digest").limit(sample_size))
    return (
        texts_df.select("digest", "text")
        .join(sampled_digests_df, "digest", "semi")
        .distinct()
    )


def _fit(
    toxic_df: DataFrame, unlabelled_df: DataFrame, digests_df: DataFrame, prior: float
) -> ToxicityModel:
    """Select features and fit their weights.

    ``toxic_df`` must be deduplicated, and ``digests_df`` must have one row per unlabelled row.
    """
    if not 0 < prior < 1:
        raise ValueError("The class prior must lie strictly between 0 and 1")
    toxic_df, toxic_count = checkpoint_counting(toxic_df)
    digest_counts_df, unlabelled_count = checkpoint_counting(
        digests_df.groupBy("digest").count()
    )
    baseline_model = ToxicityModel(
        math.log(prior / (1 - prior)), np.zeros(0, np.int64), np.zeros(0)
    )
    if not toxic_count or not unlabelled_count:
        return baseline_model

    toxic_freq_df = _count_feature_documents(
        toxic_df.withColumn("count", lit(1)), "toxic", np.full(_HASH_SLOTS // 64, -1)
    )
    toxic_freq_df = checkpoint(toxic_freq_df.filter(col("toxic") >= _MIN_DOC_FREQUENCY))
    with_counts_df = join_lookup(
        unlabelled_df, digest_counts_df.filter("count > 1"), "digest", "left"
    )
    unlabelled_freq_df = _count_feature_documents(
        with_counts_df.fillna(1, "count"), "other", _build_slot_bitmap(toxic_freq_df)
    )
    feature_hashes = _select_significant_features(
        toxic_freq_df.join(unlabelled_freq_df, "cue", "left").fillna(0),
        toxic_count,
        unlabelled_count,
        prior,
    )
    if not len(feature_hashes):
        return baseline_model

    features = apply_text_udf(
        lambda batches: _lookup_text_features(batches, feature_hashes),
        "text",
        "array<int>",
    )
    positive_examples_df, unlabelled_examples_df = (
        df.select(
            "digest", lit(df is toxic_df).alias("positive"), features.alias("features")
        )
        for df in (toxic_df, unlabelled_df)
    )
    bias, weights = unlabelled_risk.fit(
        positive_examples_df.union(unlabelled_examples_df.distinct()),
        len(feature_hashes),
        prior,
    )
    return ToxicityModel(bias, feature_hashes, weights)


def _extract_word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of feature hashes and each word's offsets into it."""
    data, offsets = get_bytes_and_offsets(words)
    # Every UTF-8 byte starts a character, except continuation bytes (10xxxxxx).
    is_char_start = data >> 6 != 2
    char_starts = np.flatnonzero(np.append(is_char_start, True))
    word_char_offsets = lengths_to_offsets(is_char_start)[offsets]
    word_idx, form_idx = np.nonzero(np.diff(word_char_offsets)[:, None] >= _FORMS)
    ends = np.where(
        form_idx,
        char_starts[word_char_offsets[word_idx] + _FORMS[form_idx]],
        offsets[word_idx + 1],
    )
    hashes = (
        hash_byte_ranges(data, offsets[word_idx], ends - offsets[word_idx]) + form_idx
    )
    return hashes, np.flatnonzero(np.append(form_idx == 0, True))


def _lookup_text_features(
    batches: Iterator[pa.Array], feature_hashes: np.ndarray
) -> Iterator[pa.Array]:
    """Encode each text as sorted indices into ``feature_hashes``, the lowest per matching word."""
    for texts in batches:
        words = split_words(texts, NON_ALPHANUMERIC_PATTERN)
        hashes, offsets = _extract_word_features(words.vocabulary)
        indices = (
            pc.index_in(hashes, pa.array(feature_hashes))
            .fill_null(len(feature_hashes))
            .to_numpy()
        )
        best_indices = np.minimum.reduceat(indices, offsets[:-1])[words.codes]
        is_matched = best_indices < len(feature_hashes)
        sorted_indices = best_indices[is_matched][
            np.lexsort(
                [
                    best_indices[is_matched],
                    offsets_to_parent_indices(words.offsets)[is_matched],
                ]
            )
        ]
        yield to_list_array(
            sorted_indices, lengths_to_offsets(is_matched)[words.offsets]
        )


def _count_feature_documents(
    texts_df: DataFrame, output_column: str, slot_bitmap: np.ndarray
) -> DataFrame:
    """Count the distinct texts containing each feature whose slot is set in ``slot_bitmap``.

    Each duplicate of a text is weighted by ``1 / count``, which avoids a deduplication shuffle.
    """
    broadcast_bitmap = texts_df.sparkSession.sparkContext.broadcast(slot_bitmap)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"], NON_ALPHANUMERIC_PATTERN)
            hashes, offsets = _extract_word_features(words.vocabulary)
            is_candidate = (
                broadcast_bitmap.value[(hashes & _HASH_SLOTS - 1) >> 6] >> (hashes & 63)
                & 1
                == 1
            )
            encoded = pc.dictionary_encode(hashes[is_candidate])
            offsets = lengths_to_offsets(is_candidate)[offsets]
            features_per_word = np.diff(offsets)[words.codes]
            feature_codes = encoded.indices.to_numpy()[
                ranges_to_indices(offsets[words.codes], features_per_word)
            ]
            pairs = np.sort(
                np.repeat(offsets_to_parent_indices(words.offsets), features_per_word)
                << 32
                | feature_codes
            )
            pairs = pairs[np.diff(pairs, prepend=-1) > 0]
            weighted_counts = np.bincount(
                pairs & 0xFFFFFFFF, (1 / batch["count"].to_numpy())[pairs >> 32]
            )
            yield pa.record_batch(
                {"cue": encoded.dictionary, "texts": weighted_counts.astype(float)}
            )

    partial_counts_df = texts_df.select("text", "count").mapInArrow(
        count_partition, "cue long, texts double"
    )
    return partial_counts_df.groupBy("cue").agg(
        rint(F.sum("texts")).alias(output_column)
    )


def _build_slot_bitmap(features_df: DataFrame) -> np.ndarray:
    """Build a bitmap of ``_HASH_SLOTS`` bits, with the bit for each feature's slot set."""
    grouped = features_df.groupBy(expr(f"pmod(cue, {_HASH_SLOTS}) DIV 64 AS word"))
    bitmasks = grouped.agg(
        expr("bit_or(shiftleft(1L, int(cue & 63))) AS bits")
    ).toArrow()
    bitmap = np.zeros(_HASH_SLOTS // 64, np.int64)
    bitmap[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bitmap


def _select_significant_features(
    doc_freq_df: DataFrame, toxic_count: int, unlabelled_count: int, prior: float
) -> np.ndarray:
    """Return the features significantly over-represented in toxic texts, most significant first.

    All candidates come from the toxic sample, so their number does not grow with the corpus.
    """
    toxic_freq = col("toxic")
    unlabelled_freq = col("other")
    pooled_rate = (toxic_freq + unlabelled_freq) / (toxic_count + unlabelled_count)

    def g_test_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    g_statistic = sum(
        g_test_term(observed, pooled_rate * total)
        + g_test_term(total - observed, (1 - pooled_rate) * total)
        for observed, total in (
            (toxic_freq, toxic_count),
            (unlabelled_freq, unlabelled_count),
        )
    )
    toxic_rate = toxic_freq / toxic_count
    non_toxic_rate = (unlabelled_freq / unlabelled_count - prior * toxic_rate) / (
        1 - prior
    )
    is_significant = (toxic_rate > _MIN_ODDS_RATIO * non_toxic_rate) & (
        g_statistic >= _MIN_TEST_STATISTIC
    )
    selected = (
        doc_freq_df.filter(is_significant)
        .select("cue", g_statistic.alias("evidence"))
        .toArrow()
    )
    return selected.sort_by([("evidence", "descending"), ("cue", "ascending")])[
        "cue"
    ].to_numpy()
