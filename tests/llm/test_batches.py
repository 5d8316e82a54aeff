"""Test the vectorised text helpers against pure-Python equivalents."""

from itertools import pairwise

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from fundlake.llm import batches

TEXTS_STRATEGY = st.lists(
    st.text("aB é,1\n\t\N{NO-BREAK SPACE}\N{EM DASH}Ж"), min_size=1
)


def unpack(words):
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    return [flat_words[start:end] for start, end in pairwise(words.offsets)]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY)
def test_split_words_matches_python_reference(texts):
    sliced = pa.array(["skipped", *texts])[1:]
    assert unpack(batches.split_words(sliced)) == [
        text.lower().split() for text in texts
    ]
    alphabetic_words = [regex.findall(r"\p{L}+", text.lower()) for text in texts]
    assert (
        unpack(batches.split_words(sliced, batches.NON_LETTER_PATTERN))
        == alphabetic_words
    )


def test_split_batches_preserves_rows():
    texts = ["x" * size for size in (0, 5000, 1, 1, 900, 900, 0)]
    slices = list(batches.split_batches([pa.record_batch({"text": texts})], 1000))
    assert len(slices) > 2
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts


def test_chunked_windows_share_vocabulary_and_preserve_text(monkeypatch):
    monkeypatch.setattr(batches, "_WINDOW_BYTES", 30)
    texts = ["a b b", "", " b c", "é  a", "d"]
    record_batches = [pa.record_batch({"text": [text, text]}) for text in texts]
    window_iter = batches.iter_chunked_windows(
        record_batches, lambda content: content == ord(" ")
    )
    windows = [(chunks, list(parts)) for chunks, parts in window_iter]
    assert 1 < len(windows) < len(texts)
    assert all(len(chunks) == len(chunks.unique()) for chunks, _ in windows)
    reconstructed = [
        "".join(text)
        for _, parts in windows
        for _, words in parts
        for text in unpack(words)
    ]
    assert reconstructed[::2] == texts
