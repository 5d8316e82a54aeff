"""Tests for tokenization, splitting and best-two-fit packing against reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundlake.llm import packing, token_pieces
from fundlake.llm.corpus import resolve_tokenizer_path
from fundlake.llm.queries import BYTE_TOKENIZER_FILE
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_DOCS, prose

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\x85",
    "\x1f",
]
FRAGMENTS += ["the", "é", "'s", "'", "12", ".", "梦", "<|endoftext|>", "<"]


def decode_token_ids(buffer):
    return np.frombuffer(buffer, token_pieces.TOKEN_DTYPE).tolist()


def reference_best_two_fit(lengths, capacity):
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(remaining.pop(remaining.index(length)))
        while candidate_pairs := [
            p
            for p in combinations(remaining, 2)
            if current_bin[-1] < sum(p) <= capacity - sum(current_bin[:-1])
        ]:
            best_pair = [
                remaining.pop(remaining.index(length))
                for length in max(candidate_pairs, key=lambda p: (sum(p), min(p)))
            ]
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            current_bin = sorted(current_bin + best_pair, reverse=True)
        bins.append(current_bin)
    return bins


def pack_into_bins(lengths, capacity):
    bin_ids, _ = packing.best_two_fit(np.array(lengths), capacity)
    return [
        sorted(np.array(lengths)[bin_ids == n].tolist(), reverse=True)
        for n in range(bin_ids.max() + 1)
    ]


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert pack_into_bins([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]


def test_best_two_fit_matches_reference():
    rng = random.Random(0)
    for _ in range(200):
        lengths = [
            rng.randint(1, rng.choice([12, 20, 40])) + 3
            for _ in range(rng.randint(1, 50))
        ]
        assert pack_into_bins(lengths, 43) == reference_best_two_fit(lengths, 43)


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.best_two_fit(np.array([3, 11]), 10)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_tokenizer_on_mixed_whitespace(frame, name):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(5000)]
    pieces_df = token_pieces.tokenize_and_split(
        frame(list(enumerate(texts)), DOCS_SCHEMA), resolve_tokenizer_path(name)
    )
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]
    assert [decode_token_ids(row.ids) for row in pieces_df.collect()] == expected


def test_splits_only_oversized_documents_with_remainder_first(frame):
    docs_df = frame(
        [(token_count, " a" * (token_count - 1)) for token_count in (1, 4, 5, 8, 10)],
        DOCS_SCHEMA,
    )
    pieces_df = token_pieces.tokenize_and_split(
        docs_df, resolve_tokenizer_path(BYTE_TOKENIZER_FILE), capacity=4
    )
    assert pieces_df.drop("ids").collect() == [
        *[
            (1, 0, 0, 1),
            (4, 0, 0, 4),
            (5, 0, 0, 1),
            (5, 1, 1, 4),
            (8, 0, 0, 4),
            (8, 1, 4, 4),
        ],
        *[(10, 0, 0, 2), (10, 1, 2, 4), (10, 2, 6, 4)],
    ]


def test_sharded_packing_preserves_edge_case_rows_and_fills_sequences(cluttered):
    docs = EDGE_CASE_DOCS + [(100 + n, prose(n % 170, n)) for n in range(900)]
    pieces_df = token_pieces.tokenize_and_split(
        cluttered(docs, DOCS_SCHEMA), resolve_tokenizer_path(BYTE_TOKENIZER_FILE), 512
    )
    packed_df = packing.pack_pieces(pieces_df, 512, shard_pieces=800)
    sequences = {
        row.sequence_id: decode_token_ids(row.ids)
        for row in packing.assemble_sequences(packed_df).collect()
    }
    rows = packed_df.collect()
    assert sum(row.piece == 0 for row in rows) == len(docs)
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length]
        == decode_token_ids(row.ids)
        for row in rows
    )
    total_tokens = sum(row.length for row in rows)
    assert sum(map(len, sequences.values())) == total_tokens
    assert max(map(len, sequences.values())) == 512
    assert len(sequences) <= total_tokens / 512 + 5


def test_packing_preserves_extra_columns(cluttered):
    pieces_df = cluttered([(None,), (None,)], "doc_id long").selectExpr(
        "* EXCEPT (length)", "3 AS length"
    )
    packed_df = packing.pack_pieces(pieces_df, 6).select(
        "piece", "shard", "sequence_id", "offset"
    )
    assert packed_df.collect() == [("extra", "extra", 0, 0), ("extra", "extra", 0, 3)]


def test_handles_empty_input_and_null_text(frame):
    def tokenize_and_pack(rows):
        return packing.pack_pieces(
            token_pieces.tokenize_and_split(
                frame(rows, DOCS_SCHEMA), resolve_tokenizer_path(BYTE_TOKENIZER_FILE)
            )
        )

    assert tokenize_and_pack([]).isEmpty()
    assert tokenize_and_pack([(1, None)]).collect() == [(1, 0, 0, 1, bytes(4), 0, 0)]
