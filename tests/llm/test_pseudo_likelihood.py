"""Tests for window network numerics and pseudo-likelihood training on a synthetic grammar."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from fundlake.llm import pseudo_likelihood
from fundlake.llm.batches import hash_words
from fundlake.llm.corpus import in_fold, read_table
from fundlake.llm.network_training import TrainingSchedule, ContextWindows
from fundlake.llm.pseudo_likelihood import TrainingConfig
from fundlake.llm.window_network import NetworkConfig, WindowNetwork
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_DOCS

MODEL_SHAPE = NetworkConfig(reach=1, width=4, branches=3)
TOKEN_COUNTS = np.array([900, 100, 50, 9, 8, 8, 5, 3, 2, 1, 40])


def generate_word_pairs(seed, num_pairs=40):
    """Generate a text of random word pairs in which each word determines the other."""
    return " ".join(
        f"open{n} close{n}" for n in random.Random(seed).choices(range(12), k=num_pairs)
    )


@pytest.fixture
def network():
    untrained = WindowNetwork.from_counts(MODEL_SHAPE, TOKEN_COUNTS, seed=0)
    noise = np.random.default_rng(1).normal(0, 0.5, untrained.parameters.shape)
    return untrained.with_parameters(untrained.parameters + noise)


@pytest.fixture(scope="module")
def model(cluttered):
    docs_df = cluttered(
        [(n, generate_word_pairs(n)) for n in range(300)] + [(None, None), (-1, "")],
        DOCS_SCHEMA,
    )
    return pseudo_likelihood.train(docs_df)


def collect_scores(docs_df, model):
    return pseudo_likelihood.score_documents(docs_df, model).orderBy("doc_id").collect()


def in_context(words, model):
    """Return the sum of the network's per-word log-probabilities and the out-of-vocabulary words."""
    id_by_hash = {
        word_hash: token_id for token_id, word_hash in enumerate(model.frequent)
    }
    token_ids = [
        id_by_hash.get(word_hash, len(id_by_hash))
        for word_hash in hash_words(pa.array(words))
    ]
    padded = np.pad(token_ids, 2, constant_values=model.network.edge)
    log_likelihood = sum(
        float(
            model.network.log_probabilities(np.delete(window, 2)[None], window[2:3])[0]
        )
        for window in np.lib.stride_tricks.sliding_window_view(padded, 5)
    )
    return log_likelihood, [
        word for word, token_id in zip(words, token_ids) if token_id == len(id_by_hash)
    ]


def test_probabilities_sum_to_one_and_start_at_unigram_frequencies(network):
    batch = np.tile([3, 11], (11, 1)), np.arange(11)
    assert np.exp(network.log_probabilities(*batch)).sum() == pytest.approx(1)
    initial_log_probs = WindowNetwork.from_counts(
        MODEL_SHAPE, TOKEN_COUNTS, seed=0
    ).log_probabilities(*batch)
    assert np.exp(initial_log_probs) == pytest.approx(
        TOKEN_COUNTS / TOKEN_COUNTS.sum(), rel=1e-5
    )


def test_gradient_matches_finite_differences(network):
    batch = np.array([[0, 11], [4, 4], [2, 7], [4, 0]]), np.array([9, 0, 10, 9])
    gradient = network.gradient(*batch)
    for derivative, perturbation in zip(gradient.flat, 1e-5 * np.eye(gradient.size)):
        log_prob_plus, log_prob_minus = (
            network.with_parameters(network.parameters + step.reshape(gradient.shape))
            .log_probabilities(*batch)
            .sum()
            for step in (perturbation, -perturbation)
        )
        assert derivative == pytest.approx(
            (log_prob_minus - log_prob_plus) / 2e-5, abs=1e-4
        )


def test_word_hashes_are_distinct_and_position_independent():
    words = ["a", "a\0", "\0a", "\0", "\0" * 9, "ab" * 4, "ab" * 8, "12345678abcdefgh"]
    words += ["abcdefgh12345678", *map(str, range(10**9, 10**9 + 50_000))]
    hashes = hash_words(pa.array(words))
    assert len(set(hashes)) == len(words) and [*hash_words(pa.array(words[::-1]))] == [
        *hashes[::-1]
    ]


def test_splitting_into_passages_preserves_context_windows(network):
    offsets = np.array([0, 0, 1, 1025, 4000, 4000])
    original = ContextWindows.of_texts(
        np.random.default_rng(0).integers(11, size=4000), offsets, network
    )
    text_indices, passages = original.passages(offsets)
    rebuilt = ContextWindows.of_passages(passages, network)
    assert text_indices.tolist() == [1, 2, 3, 3, 3]
    assert all(
        map(
            np.array_equal,
            original.examples(original.places),
            rebuilt.examples(rebuilt.places),
        )
    )


def test_predicts_held_out_text_from_bidirectional_context(frame, model):
    text = generate_word_pairs("unseen")
    shuffled_text = " ".join(random.Random(0).sample(text.split(), 80))
    original_row, shuffled_row = collect_scores(
        frame([(1, text), (2, shuffled_text)], DOCS_SCHEMA), model
    )
    # A unidirectional model has 12 candidates at every other word, giving a perplexity of sqrt(12).
    assert original_row.pseudo_perplexity < 1.3 < math.sqrt(12)
    assert shuffled_row.pseudo_perplexity > 24


def test_each_token_is_a_target_once_and_duplicates_do_not_skew_shards(
    spark, frame, monkeypatch
):
    target_count = spark.sparkContext.accumulator(0)
    schedule = TrainingSchedule(shard_tokens=6000, steps=1)

    class CountingNetwork(WindowNetwork):
        def gradient(self, contexts, targets):
            target_count.add(len(targets) * (len(targets) < 2 * schedule.shard_tokens))
            return super().gradient(contexts, targets)

    monkeypatch.setattr(pseudo_likelihood, "WindowNetwork", CountingNetwork)
    docs_df = frame(
        [(n, generate_word_pairs(n)) for n in [*range(300), *[0] * 300]], DOCS_SCHEMA
    )
    pseudo_likelihood.train(docs_df, TrainingConfig(schedule=schedule))
    assert target_count.value == 600 * 80


def test_training_is_partition_invariant_and_sharding_retains_most_likelihood_gain(
    spark, data_dirs
):
    docs_df = read_table(spark, data_dirs["sf0.01"], "documents")
    train_df = docs_df.filter(~in_fold(0, 10))
    test_df = docs_df.filter(in_fold(0, 10))
    base_model, repartitioned_model = (
        pseudo_likelihood.train(train_df.repartition(n)) for n in (1, 16)
    )
    assert np.array_equal(
        base_model.network.parameters, repartitioned_model.network.parameters
    )

    sharded_model = pseudo_likelihood.train(
        train_df, TrainingConfig(schedule=TrainingSchedule(shard_tokens=22_000))
    )
    unigram_params = np.zeros_like(base_model.network.parameters)
    unigram_params[-len(base_model.network.tree.biases) :, -1] = (
        base_model.network.tree.biases
    )
    unigram_score, base_score, sharded_score = (
        pseudo_likelihood.score_documents(test_df, base_model._replace(network=network))
        .selectExpr("sum(log_likelihood) / sum(tokens)")
        .first()[0]
        for network in (
            base_model.network.with_parameters(unigram_params),
            base_model.network,
            sharded_model.network,
        )
    )
    assert sharded_score - unigram_score > 0.8 * (base_score - unigram_score) > 0.5


def test_score_sums_masked_token_log_probabilities(frame, model):
    texts = ["Open3 close3 zé open5", "close1", generate_word_pairs("long", 2500)]
    for text, row in zip(
        texts, collect_scores(frame(list(enumerate(texts)), DOCS_SCHEMA), model)
    ):
        words = text.lower().split()
        expected, oov_words = in_context(words, model)
        expected += sum(
            model.spelling[[*word.encode(), 256]].sum() for word in oov_words
        )
        assert (row.tokens, row.log_likelihood) == (
            len(words),
            pytest.approx(expected, rel=1e-3),
        )


def test_out_of_vocabulary_words_back_off_to_unigram_counts(frame):
    # "tsenil" and "nélsit" are gibberish made up for the test.
    word_counts = {"listen": 23, "tsenil": 1, "x" * 200: 5}
    corpus = [
        (1, "the of " * 50),
        *((2, f"{word} " * count) for word, count in word_counts.items()),
    ]
    small_model = pseudo_likelihood.train(
        frame(corpus, DOCS_SCHEMA), TrainingConfig(vocabulary_size=3)
    )
    pairs = [(word, word) for word in word_counts] + [("listen", "nélsit")] * 2
    rows = collect_scores(
        frame([(n, f"the {a} of {b}") for n, (a, b) in enumerate(pairs)], DOCS_SCHEMA),
        small_model,
    )
    assert rows[0].log_likelihood - rows[1].log_likelihood == pytest.approx(
        2 * math.log(23)
    )

    network_score, _ = in_context(["the", "listen", "of", "listen"], small_model)
    log_probs = {word: math.log(count / 30) for word, count in word_counts.items()}
    log_probs["nélsit"] = (
        math.log(1 / 30) + small_model.spelling[[*"nélsit".encode(), 256]].sum()
    )
    assert [row.log_likelihood for row in rows] == pytest.approx(
        [network_score + log_probs[a] + log_probs[b] for a, b in pairs], rel=1e-5
    )


def test_handles_edge_case_rows(cluttered, model):
    null_id_row, *rows = collect_scores(cluttered(EDGE_CASE_DOCS, DOCS_SCHEMA), model)
    assert [tuple(row) for row in rows[:3]] == [
        (n, 0, 0.0, None, None) for n in (1, 2, 3)
    ]
    assert [(row.doc_id, row.tokens) for row in [null_id_row, *rows[3:]]] == [
        (None, 30),
        (4, 4),
        (5, 30),
        (5, 30),
        (6, 250_000),
    ]
    assert all(-math.inf < row.log_likelihood < 0 for row in [null_id_row, *rows[3:]])


def test_handles_empty_input(frame):
    untrained = pseudo_likelihood.train(frame([], DOCS_SCHEMA))
    assert collect_scores(frame([], DOCS_SCHEMA), untrained) == []
    (row,) = collect_scores(frame([(1, "abc")], DOCS_SCHEMA), untrained)
    assert row.log_likelihood == pytest.approx(-4 * math.log(257))
