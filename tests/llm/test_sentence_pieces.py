"""Tests for n-best segmentation against exhaustive search, and for lossless round trips."""

import base64
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from fundlake.llm import sentence_pieces
from fundlake.llm.corpus import resolve_tokenizer_path
from fundlake.llm.queries import SENTENCEPIECE_MODEL_FILE
from fundlake.llm.sentence_pieces import Vocabulary
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_DOCS

# Scores are multiples of 0.25 to produce many ties. "c" and "ü" have no single-character piece.
PIECE_SCORES = {
    " ": -2,
    "a": -1,
    "b": -1.5,
    "é": -1,
    " a": -2.75,
    "ab": -2.5,
    "ba": -2,
    "aa": -2,
    "  ": -3,
}
PIECE_SCORES |= {" ab": -3, "abab": -4.25, "ca": -3, "bü": -1, "éa": -2.25, "b a": -3.5}
BYTE_SCORE = -6
SMALL_VOCABULARY = Vocabulary(
    [bytes([byte]) for byte in range(256)] + [piece.encode() for piece in PIECE_SCORES],
    [BYTE_SCORE] * 256 + list(PIECE_SCORES.values()),
    list(range(256)),
)


def all_segmentations(text):
    if not text:
        yield ()
        return
    prefixes = [
        (piece, (piece_id,))
        for piece_id, piece in enumerate(PIECE_SCORES, 256)
        if text.startswith(piece)
    ]
    if text[0] not in PIECE_SCORES:
        prefixes.append((text[0], tuple(text[0].encode())))
    for piece, ids in prefixes:
        yield from (
            ids + suffix_ids for suffix_ids in all_segmentations(text[len(piece) :])
        )


@pytest.fixture(scope="module")
def vocabulary():
    return sentence_pieces.load_vocabulary(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


@pytest.mark.parametrize("n", [1, 3, 40])
def test_n_best_matches_exhaustive_search(frame, n):
    rng = random.Random(n)
    texts = [
        "".join(rng.choices("aaabb  céü", k=rng.randint(1, 16))) for _ in range(300)
    ]
    rows = sentence_pieces.encode_n_best(
        frame(list(enumerate(texts)), DOCS_SCHEMA), SMALL_VOCABULARY, n
    ).collect()
    for doc_id, text in enumerate(texts):
        scores = {
            ids: sum(SMALL_VOCABULARY.scores[i] for i in ids)
            for ids in all_segmentations(f" {text}")
        }
        doc_rows = [row for row in rows if row.doc_id == doc_id]
        assert [(row.rank, row.score) for row in doc_rows] == [
            *enumerate(sorted(scores.values())[::-1][:n], 1)
        ]
        assert [scores.pop(tuple(row.ids)) for row in doc_rows] == [
            row.score for row in doc_rows
        ]


def test_encode_and_decode_interoperate_with_sentencepiece(spark, frame, vocabulary):
    model = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    texts = [
        "Hello  world,\n\tagain ",
        " naïve 梦 \N{PHOENICIAN LETTER ALF}",
        "<s> <0x41>",
    ]
    for row in sentence_pieces.encode_n_best(
        frame(list(enumerate(texts)), DOCS_SCHEMA), vocabulary
    ).collect():
        assert model.decode(row.ids) == texts[row.doc_id]
        if row.rank == 1:
            assert (
                row.score
                > sum(vocabulary.scores[i] for i in model.encode(texts[row.doc_id]))
                - 1e-3
            )
    encoded_rows = [(model.encode(text),) for text in texts] + [
        (None,),
        ([1, None, -5, 10**6, 2],),
        ([258],),
    ]
    decoded_df = frame(encoded_rows, "ids array<int>").select(
        sentence_pieces.decode(spark, vocabulary)
    )
    assert [text for (text,) in decoded_df.collect()] == [
        *texts,
        "",
        "",
        "\N{REPLACEMENT CHARACTER}",
    ]


def test_n_best_matches_sentencepiece_for_unigram_model(frame, vocabulary, tmp_path):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model_proto = model_pb2.ModelProto.FromString(
        Path(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).read_bytes()
    )
    model_proto.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece, score in zip(model_proto.pieces, vocabulary.scores):
        piece.score = score
    (tmp_path / "unigram.model").write_bytes(model_proto.SerializeToString())
    model = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    unigram_vocabulary = sentence_pieces.load_vocabulary(
        str(tmp_path / "unigram.model")
    )

    text = "Unbelievably, the naïve lattice  searches backwards.\n"
    rows = sentence_pieces.encode_n_best(
        frame([(1, text)], DOCS_SCHEMA), unigram_vocabulary, 10
    ).collect()
    assert [row.ids for row in rows] == model.nbest_encode_as_ids(text, 10)


def test_round_trip_preserves_edge_case_rows(spark, cluttered, vocabulary):
    docs = [*EDGE_CASE_DOCS, (7, "a\N{LOWER ONE EIGHTH BLOCK}mark"), (8, "ab" * 4000)]
    encoded_df = sentence_pieces.encode_n_best(
        cluttered(docs, DOCS_SCHEMA), vocabulary, 2
    )
    rows = encoded_df.select(
        "doc_id", sentence_pieces.decode(spark, vocabulary), "round_trip"
    ).collect()
    assert rows == [
        (doc_id, text or "", True)
        for doc_id, text in docs
        for _ in range(2 if text else 1)
    ]


def test_fully_segments_long_texts_without_spaces(frame, vocabulary):
    rng = random.Random(0)
    ideographs = "".join(chr(rng.randrange(0x4E00, 0x5200)) for _ in range(400_000))
    # Few ideographs have more than one segmentation, so add a pair that is also a single piece.
    docs = [
        (1, f"一个{ideographs}一个"),
        (2, base64.b64encode(rng.randbytes(900_000)).decode()),
    ]
    encoded_df = sentence_pieces.encode_n_best(frame(docs, DOCS_SCHEMA), vocabulary, 3)
    rows = encoded_df.selectExpr("round_trip", "xxhash64(ids) AS path").collect()
    assert all(row.round_trip for row in rows) and len({row.path for row in rows}) == 6


def test_handles_empty_input_and_null_text(frame):
    assert sentence_pieces.encode_n_best(
        frame([], DOCS_SCHEMA), SMALL_VOCABULARY
    ).isEmpty()
    assert sentence_pieces.encode_n_best(
        frame([(1, None)], DOCS_SCHEMA), SMALL_VOCABULARY
    ).collect() == [(1, 1, 0, [], True)]
