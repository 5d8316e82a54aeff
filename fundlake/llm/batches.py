"""Arrow and NumPy helpers for processing text within a task in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from fundlake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

WHITESPACE_PATTERN = r"[\s\pZ\x{85}]+"
NON_LETTER_PATTERN = r"[^\pL\pM]+"
NON_ALPHANUMERIC_PATTERN = r"[^\pL\pM\pN]+"

SLICE_BYTES = 1 << 20
# Added to each row's text size so that slices of very short texts also have a bounded row count.
_ROW_OVERHEAD_BYTES = 256
_WINDOW_BYTES = 12 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Arrow: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def apply_text_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    text: Column | str,
    return_type: str,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of sanitized text, producing one value per row."""

    def apply_to_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            texts[row_slice]
            for texts in arrays
            for row_slice in slice_by_bytes(texts, SLICE_BYTES)
        )
        _release_memory()

    return arrow_udf(apply_to_slices, return_type)(sanitize_text(text))


def slice_by_bytes(texts: pa.Array, size: int) -> list[slice]:
    """Return consecutive row slices of about ``size`` bytes each."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, dtype=np.int64
    )
    bounds = [
        0,
        *(np.flatnonzero(np.diff(cumulative_bytes // size)) + 1).tolist(),
        len(texts),
    ]
    return [slice(start, end) for start, end in pairwise(bounds) if start < end]


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes of ``text`` each."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], size):
            yield batch[row_slice]
    _release_memory()


def split_words(
    texts: pa.Array, separator_pattern: str = WHITESPACE_PATTERN
) -> TokenizedTexts:
    """Split texts into lowercase words on ``separator_pattern``, which must match ASCII whitespace.

    The regex split and lowercasing run only once per distinct whitespace-delimited token.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = tokens.flatten().dictionary_encode()
    subtokens = pc.split_pattern_regex(
        pc.utf8_lower(encoded_tokens.dictionary), separator_pattern
    )
    is_nonempty = pc.binary_length(subtokens.flatten()).to_numpy() > 0
    words = subtokens.flatten().filter(is_nonempty).dictionary_encode()
    word_offsets = lengths_to_offsets(is_nonempty)[subtokens.offsets.to_numpy()]
    token_codes = encoded_tokens.indices.to_numpy()
    word_counts = np.diff(word_offsets)[token_codes]
    codes = words.indices.to_numpy()[
        ranges_to_indices(word_offsets[token_codes], word_counts)
    ]
    return TokenizedTexts(
        words.dictionary,
        codes,
        lengths_to_offsets(word_counts)[tokens.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    data, offsets = get_bytes_and_offsets(words)
    return hash_byte_ranges(data, offsets[:-1], np.diff(offsets))


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte range to 64 bits by summing position-dependent hashes of its 8-byte blocks."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    offsets = lengths_to_offsets((lengths + 7) >> 3)
    parent_indices = offsets_to_parent_indices(offsets)
    byte_offsets = (np.arange(len(parent_indices)) - offsets[parent_indices]) << 3
    bytes_left = lengths[parent_indices] - byte_offsets
    blocks = uint64_view[starts[parent_indices] + byte_offsets] << (
        np.maximum(8 - bytes_left, 0) << 3
    ).view(np.uint64)
    prefix_sums = lengths_to_offsets(
        mix64(mix64(blocks) + bytes_left.view(np.uint64) * GOLDEN_RATIO_64).view(
            np.int64
        )
    )
    return np.diff(prefix_sums[offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: each start position, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element, given the list ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges_to_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand ranges into a single concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at element offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunked_windows(
    batches: Iterable[pa.RecordBatch],
    find_boundaries: Callable[[np.ndarray], np.ndarray],
) -> Iterator[tuple[pa.Array, list[tuple[pa.RecordBatch, TokenizedTexts]]]]:
    """Chunk texts and group consecutive batches into windows that share one vocabulary.

    This lets callers process each distinct chunk once per window. ``find_boundaries`` returns a
    mask of the bytes that start a chunk. Yields each window's vocabulary and a list of its batches
    paired with their encoded texts. The list is cleared before the next window is read.
    """
    window, window_bytes = [], 0
    for batch in split_batches(batches):
        window.append((batch, chunk_texts(batch["text"], find_boundaries)))
        window_bytes += batch.nbytes
        if window_bytes >= _WINDOW_BYTES:
            yield _unify_vocabularies(window)
            window.clear()
            window_bytes = 0
    if window:
        yield _unify_vocabularies(window)


def chunk_texts(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> TokenizedTexts:
    """Split texts losslessly into chunks that start at the bytes marked by ``find_boundaries``."""
    data, offsets = get_bytes_and_offsets(texts)
    starts = np.append(find_boundaries(data), True)
    starts[offsets] = True
    starts = np.flatnonzero(starts)
    chunks = to_binary_array(data, starts).view(pa.string()).dictionary_encode()
    return TokenizedTexts(
        chunks.dictionary, chunks.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def _unify_vocabularies(
    window: list[tuple[pa.RecordBatch, TokenizedTexts]],
) -> tuple[pa.Array, list[tuple[pa.RecordBatch, TokenizedTexts]]]:
    _release_memory()
    vocabularies = pa.concat_arrays([tokens.vocabulary for _, tokens in window])
    # The system allocator releases old hash tables immediately after a resize.
    unified = pc.dictionary_encode(vocabularies, memory_pool=pa.system_memory_pool())
    code_mapping = unified.indices.to_numpy()
    for i, (batch, tokens) in enumerate(window):
        window[i] = batch, TokenizedTexts(
            unified.dictionary, code_mapping[tokens.codes], tokens.offsets
        )
        code_mapping = code_mapping[len(tokens.vocabulary) :]
    _release_memory()
    return unified.dictionary, window


def _release_memory() -> None:
    """Release unused memory to the OS.

    Workers are reused, and Arrow and NumPy would otherwise each retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
