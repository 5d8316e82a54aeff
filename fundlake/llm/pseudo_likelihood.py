"""Scores documents by masked pseudo-likelihood under a network trained on the corpus itself.

Each token is masked in turn and predicted from its left and right context. A document's score is
the sum of these log-probabilities (Salazar et al., "Masked Language Model Scoring", 2020).

Tokens are lower-cased, whitespace-delimited words identified by a 64-bit hash. The network predicts
frequent words directly and all others as a single rare-token class. That class's probability is
split by relative frequency, using a table of all word counts that stays in Spark. Words unseen in
the corpus share one pseudocount, weighted by a byte-level spelling model, so that gibberish does
not score well just because it is unknown.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    desc,
    exp,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    rint,
    try_divide,
    when,
)

from fundlake.llm.batches import (
    TokenizedTexts,
    apply_text_udf,
    to_list_array,
    get_bytes_and_offsets,
    split_batches,
    offsets_to_parent_indices,
    split_words,
    hash_words,
)
from fundlake.llm.corpus import select_id_and_text
from fundlake.llm.network_training import TrainingSchedule, ContextWindows, fit
from fundlake.llm.window_network import NetworkConfig, WindowNetwork
from fundlake.runtime import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

_COUNTING_SLICE_BYTES = 8 << 20
_SCORING_BATCH_SIZE = 4096
# A passage with more copies than this under one id in a batch is salted with its row id hash.
_TOLERATED_COPIES = 4
# End-of-word symbol, numbered after the 256 byte values.
_END_OF_WORD = 256
# Scores are summed as integer multiples of this unit so the result is independent of shuffle order.
_SCORE_UNIT = 2.0**-24
_SCORED_SCHEMA = "tokens long, in_context double, key array<long>, times array<int>, spelled array<float>"


class TrainingConfig(NamedTuple):
    """Training settings. The last of the ``vocabulary_size`` tokens represents all rare words."""

    vocabulary_size: int = 16_384
    shape: NetworkConfig = NetworkConfig()
    schedule: TrainingSchedule = TrainingSchedule()


class MaskedLanguageModel(NamedTuple):
    """A trained network with its ``frequent`` word hashes and per-byte log-probabilities.

    ``counts`` holds the frequency (``uses``) of every corpus word by hash (``key``). ``rare_uses``
    is the total frequency of words outside ``frequent``, plus one pseudocount for unseen words.
    """

    frequent: np.ndarray
    network: WindowNetwork
    spelling: np.ndarray
    counts: DataFrame
    rare_uses: int


def train(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedLanguageModel:
    """Train a masked model on every token in ``text``. Only the fixed-size network is collected.

    Null and empty texts contribute nothing, duplicates count each time, and columns other than
    ``doc_id`` and ``text`` are ignored. The model is independent of partitioning unless duplicate
    rows share an id. With empty input, every token is rare and the byte distribution is uniform.
    """
    texts = select_id_and_text(docs)
    word_counts, symbol_counts = _count(texts)
    num_tokens = int(symbol_counts[_END_OF_WORD])
    top_words = _get_most_frequent_words(word_counts, config.vocabulary_size - 1)
    keys = top_words["key"].to_numpy()
    frequencies = top_words["uses"].to_numpy()
    rare_count = num_tokens - int(frequencies.sum()) + 1
    network = WindowNetwork.from_counts(
        config.shape, np.append(frequencies, rare_count), config.schedule.seed
    )
    network = fit(
        network, _build_passages(texts, keys, network), num_tokens, config.schedule
    )
    symbol_log_probs = np.log((symbol_counts + 1) / (symbol_counts + 1).sum())
    return MaskedLanguageModel(keys, network, symbol_log_probs, word_counts, rare_count)


def score_documents(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Compute the pseudo-log-likelihood and pseudo-perplexity of each document.

    Returns ``doc_id``, ``tokens``, ``log_likelihood``, ``mean_log_likelihood`` and
    ``pseudo_perplexity``. The last two are null if there are no tokens and finite otherwise.

    Rows with null or duplicate ids are scored normally, and each text must fit in one worker's
    memory. Other columns are ignored, and empty input returns no rows. Inference runs eagerly and
    its output is checkpointed.
    """
    context_scores = docs.select("doc_id", _score_texts(model).alias("judged"))
    # Checkpoint so that both sides of the join see the same generated row ids.
    context_scores = checkpoint(
        context_scores.select(
            monotonically_increasing_id().alias("row"), "doc_id", "judged.*"
        )
    )
    total = col("in_context") + coalesce("among_rare", lit(0.0))
    scored = context_scores.join(
        _score_rare_words(context_scores, model), "row", "left"
    )
    mean = try_divide("log_likelihood", "tokens")
    perplexity = when(mean.isNotNull(), least(exp(-mean), lit(sys.float_info.max)))
    return scored.select("doc_id", "tokens", total.alias("log_likelihood")).withColumns(
        {"mean_log_likelihood": mean, "pseudo_perplexity": perplexity}
    )


def _count(texts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Count word frequencies by ``key``, and byte and end-of-word frequencies over all tokens."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _COUNTING_SLICE_BYTES):
            words = split_words(batch["text"])
            word_counts, (content, offsets) = np.bincount(
                words.codes
            ), get_bytes_and_offsets(words.vocabulary)
            symbol_counts = np.bincount(
                content, np.repeat(word_counts, np.diff(offsets)), _END_OF_WORD
            )
            symbol_counts = np.append(symbol_counts.astype(np.int64), word_counts.sum())
            yield pa.record_batch(
                {
                    "is_word": np.repeat(
                        [True, False], [len(word_counts), len(symbol_counts)]
                    ),
                    "key": np.append(
                        hash_words(words.vocabulary), np.arange(len(symbol_counts))
                    ),
                    "uses": np.append(word_counts, symbol_counts),
                }
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "is_word boolean, key long, uses long"
    )
    totals = checkpoint(
        partial_counts.groupBy("is_word", "key").agg(F.sum("uses").alias("uses"))
    )
    symbol_counts = np.zeros(_END_OF_WORD + 1, np.int64)
    for _, symbol, count in totals.filter("NOT is_word").collect():
        symbol_counts[symbol] = count
    return totals.filter("is_word").drop("is_word"), symbol_counts


def _get_most_frequent_words(word_counts: DataFrame, size: int) -> pa.Table:
    """Return the ``size`` most frequent words.

    The frequency cutoff is computed first, since a plain limit would send ``size`` words from
    every partition to a single task.
    """
    histogram = (
        word_counts.groupBy("uses").count().orderBy(desc("uses")).limit(size).toArrow()
    )
    cutoffs = histogram["uses"].to_numpy()[
        histogram["count"].to_numpy().cumsum() >= size
    ]
    candidates = word_counts.filter(col("uses") >= int(cutoffs.max(initial=0)))
    return candidates.orderBy(desc("uses"), "key").limit(size).toArrow()


def _build_passages(
    texts: DataFrame, frequent_keys: np.ndarray, network: WindowNetwork
) -> DataFrame:
    """Split texts into passages of token ids, with a shuffle key (``luck``) to spread duplicates."""

    def split_into_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            tokens = _lookup_token_ids(hash_words(words.vocabulary), frequent_keys)[
                words.codes
            ]
            windows = ContextWindows.of_texts(tokens, words.offsets, network)
            text_idx, passages = windows.passages(words.offsets)
            shuffle_keys = hash_words(passages) ^ batch["id_hash"].to_numpy()[text_idx]
            shuffle_keys += np.arange(len(text_idx)) - np.searchsorted(
                text_idx, text_idx
            )
            _, inverse, key_counts = np.unique(
                shuffle_keys, return_inverse=True, return_counts=True
            )
            shuffle_keys ^= batch["row_hash"].to_numpy()[text_idx] * (
                key_counts[inverse] > _TOLERATED_COPIES
            )
            yield pa.record_batch({"luck": shuffle_keys, "passage": passages})

    hashed = texts.selectExpr(
        "text",
        "xxhash64(doc_id) AS id_hash",
        "xxhash64(monotonically_increasing_id()) AS row_hash",
    )
    return hashed.mapInArrow(split_into_passages, "luck long, passage binary")


def _lookup_token_ids(keys: np.ndarray, frequent_keys: np.ndarray) -> np.ndarray:
    return (
        pc.index_in(keys, pa.array(frequent_keys))
        .fill_null(len(frequent_keys))
        .to_numpy()
    )


def _score_texts(model: MaskedLanguageModel) -> Column:
    """Return a struct of each text's token count, total network log-probability and rare words."""
    frequent_keys = model.frequent
    network = model.network
    symbol_log_probs = model.spelling

    def score_batches(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_batches:
            words = split_words(texts)
            keys = hash_words(words.vocabulary)
            tokens = _lookup_token_ids(keys, frequent_keys)[words.codes]
            windows = ContextWindows.of_texts(tokens, words.offsets, network)
            scores = np.empty(len(tokens))
            for start in range(0, len(tokens), _SCORING_BATCH_SIZE):
                batch = slice(start, start + _SCORING_BATCH_SIZE)
                scores[batch] = network.log_probabilities(
                    *windows.examples(windows.places[batch])
                )
            rare_codes, rare_counts, offsets = _count_selected_words(
                words, tokens == len(frequent_keys)
            )
            columns = {
                "tokens": np.diff(words.offsets),
                "in_context": np.bincount(
                    offsets_to_parent_indices(words.offsets), scores, len(texts)
                ).astype(float),
                "key": to_list_array(keys[rare_codes], offsets),
                "times": to_list_array(rare_counts.astype(np.int32), offsets),
                "spelled": to_list_array(
                    _spelled(words.vocabulary, symbol_log_probs)[rare_codes], offsets
                ),
            }
            yield pa.StructArray.from_arrays(columns.values(), list(columns))

    return apply_text_udf(score_batches, "text", _SCORED_SCHEMA)


def _count_selected_words(
    words: TokenizedTexts, is_selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word codes of each text's selected tokens, their counts and offsets."""
    pairs = (
        offsets_to_parent_indices(words.offsets)[is_selected] << 32
        | words.codes[is_selected]
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return (
        pairs & 0xFFFFFFFF,
        counts,
        np.searchsorted(pairs >> 32, np.arange(len(words.offsets))),
    )


def _spelled(words: pa.Array, symbol_log_probs: np.ndarray) -> np.ndarray:
    """Return each word's byte-level log-probability, including the end-of-word symbol."""
    content, offsets = get_bytes_and_offsets(words)
    sums = np.add.reduceat(symbol_log_probs[content], offsets[:-1])
    return (sums + symbol_log_probs[_END_OF_WORD]).astype(np.float32)


def _score_rare_words(
    context_scores: DataFrame, model: MaskedLanguageModel
) -> DataFrame:
    """Sum word log-probabilities within the rare-token class for each ``row`` with rare words.

    The join has no hot keys, since the most frequent words are in the network's vocabulary.
    """
    rare_words = context_scores.select(
        "row", inline(arrays_zip("key", "times", "spelled"))
    )
    log_count = coalesce(log("uses"), "spelled")
    scaled_log_prob = rint((log_count - math.log(model.rare_uses)) / _SCORE_UNIT).cast(
        "long"
    )
    return (
        rare_words.join(model.counts, "key", "left")
        .groupBy("row")
        .agg((F.sum(scaled_log_prob * col("times")) * _SCORE_UNIT).alias("among_rare"))
    )
