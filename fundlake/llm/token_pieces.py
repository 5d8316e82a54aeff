"""Tokenizes documents and splits those that exceed the training sequence length."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from fundlake.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    iter_chunked_windows,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from fundlake.llm.corpus import select_id_and_text
from fundlake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

TOKEN_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_CHUNKS_PER_LINE = 100


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split into pieces of up to ``capacity``.

    Only documents over ``capacity`` tokens are split, and every piece after the first is full.
    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (token ids packed as little-endian uint32). ``tokenizer_path`` is a ``tokenizers``
    JSON file, which is broadcast to the executors.

    A null or empty text yields only the EOS token. Rows with null or duplicate ids are processed
    normally, and each text must fit in one worker's memory. Other columns are ignored, and empty
    input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_broadcast.value)
        for chunks, window in iter_chunked_windows(batches, encoder.find_cuts):
            encoded = encoder.encode(chunks)
            for batch, texts in window:
                ids, starts = get_bytes_and_offsets(encoded.take(texts.codes))
                offsets = starts[texts.offsets] // TOKEN_DTYPE.itemsize
                ids_with_eos = np.insert(
                    ids.view(TOKEN_DTYPE), offsets[1:], eos_token_id
                )
                yield _build_piece_batch(
                    batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity
                )

    return select_id_and_text(docs).mapInArrow(tokenize_partition, _PIECE_SCHEMA)


class ChunkEncoder:
    """Tokenizes text in chunks so that each distinct word is encoded only once.

    The ids match those from tokenizing the full text. A byte-level tokenizer never merges across
    the space before a word, so texts can be split there. For any other tokenizer, each text is a
    single chunk.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)

    def find_cuts(self, content: np.ndarray) -> np.ndarray:
        """Return a mask of bytes before which a text can be split without changing its tokens."""
        return _find_word_starts(content) & (self._token_bytes is not None)

    def encode(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk, packed as bytes.

        Chunks are concatenated into lines at safe split points, which avoids most tokenizer calls.
        """
        content, offsets = get_bytes_and_offsets(chunks)
        can_concat = self.find_cuts(content)[offsets[:-1]] & (np.diff(offsets) > 1)
        can_concat[::_CHUNKS_PER_LINE] = False
        lines = to_binary_array(content, offsets[np.append(~can_concat, True)]).view(
            pa.string()
        )
        ids, token_offsets = array("I"), [0]
        for line in lines.to_pylist():
            ids.extend(
                self._tokenizer.encode_batch_fast([line], add_special_tokens=False)[
                    0
                ].ids
            )
            token_offsets.append(len(ids))
        ids = np.array(ids, TOKEN_DTYPE)
        if self._token_bytes is not None:
            token_offsets = np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), offsets
            )
        return to_binary_array(ids, np.array(token_offsets))


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length by id, or None unless the tokenizer is plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    if (
        tokenizer.normalizer is not None
        or not (isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex)
        or pre_tokenizer.add_prefix_space
        or not (
            isinstance(model, BPE) and vocabulary.keys() >= set(ByteLevel.alphabet())
        )
        or (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        or any(
            " " in token.content or token.lstrip or token.rstrip
            for token in added_tokens.values()
        )
    ):
        return None
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    byte_lengths[[*vocabulary.values()]] = [*map(len, vocabulary)]
    byte_lengths[[*added_tokens]] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return byte_lengths


def _find_word_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask of spaces that follow a visible ASCII character or precede an ASCII letter.

    Other bytes may be part of Unicode whitespace, which can merge with an adjacent space.
    """
    is_safe = np.zeros(len(content), bool)
    is_safe[1:] = (content[:-1] > ord(" ")) & (content[:-1] <= ord("~"))
    lowercased = content[1:] | 0x20
    is_safe[:-1] |= (lowercased >= ord("a")) & (lowercased <= ord("z"))
    return is_safe & (content == ord(" "))


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    piece_offsets = lengths_to_offsets(piece_counts)
    doc_idx = offsets_to_parent_indices(piece_offsets)
    piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": to_binary_array(token_ids, lengths_to_offsets(length)),
        }
    )
