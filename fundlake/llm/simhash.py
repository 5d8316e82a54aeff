"""Near-duplicate detection with SimHash (Charikar, 2002).

Each fingerprint bit is a majority vote over the text's shingle hashes, so texts that share nearly
all their shingles have a small Hamming distance. Texts are read once and never shuffled.
Fingerprints are deduplicated before the search, and joins involve only 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from fundlake.llm.batches import (
    apply_text_udf,
    get_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges_to_indices,
)
from fundlake.llm.components import connected_components, deduplicate_by_component
from fundlake.llm.hamming_search import find_close_pairs
from fundlake.operators.frames import lookup
from fundlake.runtime import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


class SimHashConfig(NamedTuple):
    """Fingerprint settings and the maximum Hamming ``distance`` between near duplicates.

    The number of ``segments`` affects only performance: each segment should have roughly as many
    possible values as there are texts, or more.
    """

    distance: int = 2
    shingle_words: int = 3
    seed: int = 42
    segments: int = 2


def fingerprint(
    text: Column | str = "text", closeness: SimHashConfig = SimHashConfig()
) -> Column:
    """Compute the SimHash of each full text as a signed 64-bit integer.

    Texts are split on ASCII whitespace, and A-Z is lower-cased. Each shingle of ``shingle_words``
    words (or all words, if there are fewer) is joined with spaces and hashed with XXH64. A bit is
    set if it is set in more than half of these hashes, counting duplicates. A null or blank text
    returns 0.
    """

    def compute_fingerprints(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_batches:
            yield pa.array(_majority_vote_bits(*_hash_shingles(texts, closeness)))

    return apply_text_udf(compute_fingerprints, text, "long")


def duplicate_components(
    docs: DataFrame, closeness: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in the component.

    Edges connect fingerprints within the configured Hamming distance. Null, empty and blank texts
    are matched normally. Rows with null ids also connect other rows, and a component containing
    only such rows has a null id. Rows with duplicate ids are each matched on their own text. Each
    text must fit in one worker's memory. Other columns are ignored, and empty input returns no
    rows.
    """
    fingerprints = checkpoint(
        docs.select(
            col("doc_id").cast("long"), fingerprint("text", closeness).alias("code")
        )
    )
    unique_codes = checkpoint(
        fingerprints.groupBy("code").agg(F.min("doc_id").alias("doc_id"))
    )
    roots = connected_components(
        find_close_pairs(unique_codes, closeness.distance, closeness.segments)
    )
    codes_with_roots = unique_codes.join(roots.toDF("code", "root"), "code", "left")
    codes_with_roots = codes_with_roots.withColumn("root", coalesce("root", "code"))
    component_ids = codes_with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    labels = lookup(codes_with_roots, component_ids, "root").select(
        "code", "component_id"
    )
    return lookup(fingerprints, labels, "code").selectExpr(
        "doc_id", "code fingerprint", "component_id"
    )


def drop_duplicates(
    docs: DataFrame, closeness: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Deduplicate by keeping the row with the minimum id in each of the ``duplicate_components``.

    All columns are preserved. If several rows share that id, one is kept. Rows with null ids are
    always kept.
    """
    return deduplicate_by_component(
        docs, duplicate_components(docs, closeness).select("doc_id", "component_id")
    )


def _hash_shingles(
    texts: pa.Array, closeness: SimHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes and the shingle count of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_nonempty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    word_offsets = lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()]
    # Append a space to every word so that each shingle is a contiguous slice of the buffer.
    buffer, starts = get_bytes_and_offsets(
        pc.binary_join_element_wise(tokens.flatten().filter(is_nonempty), "", " ")
    )
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(
        word_counts - closeness.shingle_words + 1, word_counts > 0
    )
    first_word_idx = ranges_to_indices(word_offsets[:-1], shingle_counts)
    ends = (
        starts[
            first_word_idx
            + np.repeat(
                np.minimum(word_counts, closeness.shingle_words), shingle_counts
            )
        ]
        - 1
    )
    content = buffer.tobytes()
    seed = closeness.seed
    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(content[start:end], seed)
        for start, end in zip(starts[first_word_idx].data, ends.data)
    )
    return np.fromiter(hashes, "<u8", len(first_word_idx)), shingle_counts


def _majority_vote_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, using one histogram per byte position."""
    bin_offsets = 256 * offsets_to_parent_indices(lengths_to_offsets(counts))
    majority = np.empty((len(counts), 8), np.uint8)
    for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histograms = np.bincount(
            bin_offsets + values, minlength=256 * len(counts)
        ).reshape(-1, 256)
        has_majority = 2 * (histograms @ _BYTE_TO_BITS) > counts[:, None]
        majority[:, byte_idx] = np.packbits(has_majority, bitorder="little")
    return majority.view("<i8").ravel()
