"""N-best encoding and decoding with a SentencePiece vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_replace,
    when,
)
from sentencepiece import SentencePieceProcessor

from fundlake.llm.batches import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    iter_chunked_windows,
    lengths_to_offsets,
)
from fundlake.llm.corpus import select_id_and_text
from fundlake.llm.piece_lattice import Segmenter, Trie
from fundlake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# The symbol that represents a space in SentencePiece model files.
_SPACE_MARK = "▁"
# Log-probabilities are summed as integer multiples of this unit.
_SCORE_UNIT = 2.0**-20
_SEGMENTATION_SCHEMA = (
    "doc_id long, rank int, score double, ids array<int>, round_trip boolean"
)


class Vocabulary(NamedTuple):
    """Each piece's bytes and log-probability, indexed by id, plus the 256 byte-fallback ids."""

    spellings: list[bytes]
    scores: list[float]
    byte_ids: list[int]


def load_vocabulary(model_path: str) -> Vocabulary:
    """Load the vocabulary of a lossless model: one with byte fallback and no input normalisation.

    A unigram model's scores are log-probabilities. A BPE model only ranks its merges, so its piece
    probabilities are derived from vocabulary rank using Zipf's law.
    """
    model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
    ids = range(len(model))
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    probe = " A  ﬁ\n"
    preserves_text = model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
    if not preserves_text or not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{model_path} lacks byte fallback or normalises its input")

    def get_piece_bytes(piece_id: int) -> bytes:
        is_special = (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        )
        return (
            b""
            if is_special
            else model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
        )

    piece_bytes = list(map(get_piece_bytes, ids))
    scores = np.array([model.get_score(i) for i in ids])
    if np.array_equal(scores, scores.round()):
        zipf_weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    for byte, piece_id in enumerate(byte_ids):
        piece_bytes[piece_id], scores[piece_id] = bytes([byte]), scores.min()
    return Vocabulary(piece_bytes, scores.tolist(), byte_ids)


def encode_n_best(docs: DataFrame, vocabulary: Vocabulary, n: int = 4) -> DataFrame:
    """Find the ``n`` most likely segmentations of each full ``text``, or all if there are fewer.

    Returns ``doc_id``, a 1-based ``rank``, the total log-probability ``score``, the piece ``ids``
    and ``round_trip`` (whether the ids decode to the text). As in SentencePiece, each text is
    prefixed with a space, and out-of-vocabulary characters fall back to bytes.

    A null or empty text has one segmentation with no ids. Tie-breaking depends only on the text.
    Rows with null or duplicate ids are encoded normally, other columns are ignored, and empty
    input returns no rows.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tuple(_trie(vocabulary)), vocabulary.spellings)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(*vocab_broadcast.value[0])
        piece_bytes = pa.array(vocab_broadcast.value[1], pa.binary())
        for words, window in iter_chunked_windows(batches, trie.find_cuts):
            segmenter = Segmenter(words, trie)
            for batch, texts in window:
                yield _build_segmentation_batch(
                    batch, segmenter.n_best(texts, n), piece_bytes
                )

    prefixed_text = when(col("text") == "", "").otherwise(concat(lit(" "), "text"))
    return (
        select_id_and_text(docs)
        .withColumn("text", prefixed_text)
        .mapInArrow(encode_partition, _SEGMENTATION_SCHEMA)
    )


def decode(
    spark: SparkSession, vocabulary: Vocabulary, ids: Column | str = "ids"
) -> Column:
    """Decode an array of piece ids to text.

    A null array decodes to an empty string. Control pieces and null or unknown ids are skipped,
    and invalid UTF-8 sequences are replaced with U+FFFD.
    """
    vocab_broadcast = spark.sparkContext.broadcast(vocabulary.spellings)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece_bytes = pa.array(vocab_broadcast.value, pa.binary())
        for id_lists in batches:
            yield _spell(id_lists, piece_bytes)

    valid_ids = F.filter(
        ids, lambda piece_id: piece_id.between(0, len(vocabulary.spellings) - 1)
    )
    text = make_valid_utf8(
        arrow_udf(decode_batches, "binary")(valid_ids).cast("string")
    )
    return regexp_replace(text, r"\A ", "")


def _trie(vocabulary: Vocabulary) -> Trie:
    byte_ids = set(vocabulary.byte_ids)
    pieces = {
        text: i
        for i, text in enumerate(vocabulary.spellings)
        if text and i not in byte_ids
    }
    scores = np.round(np.array(vocabulary.scores) / _SCORE_UNIT).astype(np.int64)
    return Trie.of(pieces, vocabulary.byte_ids, scores)


def _build_segmentation_batch(
    docs: pa.RecordBatch,
    segmentations: Iterator[list[tuple[int, np.ndarray]]],
    piece_bytes: pa.Array,
) -> pa.RecordBatch:
    ranked = (
        (row, rank, *path)
        for row, paths in enumerate(segmentations)
        for rank, path in enumerate(paths, 1)
    )
    rows, ranks, scores, paths = zip(*ranked)
    docs = docs.take([*rows])
    ids = to_list_array(
        np.concatenate(paths), lengths_to_offsets(np.array([*map(len, paths)]))
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "rank": pa.array(ranks, pa.int32()),
            "score": np.array(scores) * _SCORE_UNIT,
            "ids": ids,
            "round_trip": pc.equal(
                _spell(ids, piece_bytes), docs["text"].cast(pa.binary())
            ),
        }
    )


def _spell(ids: pa.ListArray, piece_bytes: pa.Array) -> pa.Array:
    content, starts = get_bytes_and_offsets(piece_bytes.take(ids.flatten()))
    return to_binary_array(
        content, starts[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
    )
