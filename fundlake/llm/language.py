"""Compression-based language identification.

Each language has a raw-content Zstandard dictionary. A document is normalised to lowercase words,
compressed with every dictionary, and assigned the language that gives the smallest output.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    create_map,
    explode_outer,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sqrt,
    xxhash64,
)

from fundlake.llm.batches import (
    NON_LETTER_PATTERN,
    apply_text_udf,
    to_list_array,
    sanitize_text,
    split_words,
)
from fundlake.llm.corpus import hash_to_unit_interval
from fundlake.operators.frames import top_per_group
from fundlake.runtime import (
    checkpoint,
    register_pickle_by_value,
    repartition_for_parallelism,
)

register_pickle_by_value(__name__)

UNDETERMINED = "und"
# Higher label cardinality suggests the wrong column was used. Also bounds the broadcast size.
MAX_LANGUAGES = 500

# Match up to 160 characters ending at a word boundary. Longer words are split.
_SEGMENT_PATTERN = r"\S.{0,159}(?= |$)|\S{160}"
# Approximate compressed size of a three-word phrase.
_PHRASE_BYTES = 8
# Compress in frames, since a long text's own history soon outweighs any dictionary.
_FRAME_BYTES = 4096
# Zstandard stores a frame uncompressed unless it saves enough bytes. Padding ensures that it does.
_PADDING = b" " * 64
_COMPRESSION_LEVEL = 6
_PREDICTION_SCHEMA = "lang string, score double, margin double, rejected boolean"


def train_dictionaries(
    docs: DataFrame, texts_per_language: int = 1000, segments_per_language: int = 1000
) -> dict[str, bytes]:
    """Build a dictionary of ``text`` segments for each ``lang``, most frequent language first.

    For each language, the ``texts_per_language`` distinct texts with the lowest hashes are fully
    split into segments, of which ``segments_per_language`` are sampled. A text's contribution grows
    with the square root of its length, so long texts do not dominate the sample.

    Rows with a null language or no letters are skipped, and texts and segments are deduplicated.
    Empty input returns no dictionaries. Other columns are ignored.
    """
    labelled = docs.select("lang", sanitize_text("text").alias("text")).dropna()
    labelled = labelled.withColumn("digest", xxhash64("text"))
    key_cols = ["lang", "digest"]
    digest_counts = checkpoint(
        labelled.filter(col("text").rlike(r"\p{L}")).groupBy(*key_cols).count()
    )
    lang_counts = digest_counts.groupBy("lang").agg(F.sum("count"), count("*"))
    lang_counts = lang_counts.limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values"
        )
    if not lang_counts:
        return {}
    # Prefilter by hash: a few times the sample size covers the lowest hashes at any corpus size.
    n_candidates = 4 * texts_per_language + 50
    sampling_rates = create_map(
        *(lit(x) for lang, _, n in lang_counts for x in (lang, n_candidates / n))
    )
    candidates = digest_counts.filter(
        col("digest") / 2.0**64 + 0.5 <= sampling_rates[col("lang")]
    )
    sampled_keys = broadcast(
        top_per_group(candidates, ["lang"], ["digest"], texts_per_language)
    )
    words = regexp_replace("text", r"[^\p{L}\p{M}]+", " ")
    segments = (
        repartition_for_parallelism(
            labelled.join(sampled_keys, key_cols, "semi").distinct(), "digest"
        )
        .select(
            "lang",
            regexp_extract_all(words, lit(_SEGMENT_PATTERN), 0).alias("segments"),
        )
        .select("lang", size("segments").alias("siblings"), "segments")
        .select("lang", "siblings", explode_outer("segments").alias("text"))
        .groupBy("lang", "text")
        .agg((hash_to_unit_interval("text") * sqrt(F.max("siblings"))).alias("turn"))
    )
    sample = top_per_group(segments, ["lang"], ["turn", "text"], segments_per_language)
    sample = sample.toArrow().sort_by("position")
    segments_by_lang = {
        lang: [] for lang, *_ in sorted(lang_counts, key=lambda row: (-row[1], row[0]))
    }
    for lang, segment in zip(
        sample["lang"].to_pylist(), _normalise_texts(sample["text"].combine_chunks())
    ):
        segments_by_lang[lang].append(segment)
    return _drop_foreign_segments(
        {
            lang: lang_segments
            for lang, lang_segments in segments_by_lang.items()
            if lang_segments
        }
    )


def predict_language(
    spark: SparkSession,
    dictionaries: Mapping[str, bytes],
    text: Column | str = "text",
    least_margin: float = 0.01,
) -> Column:
    """Classify each full text, returning a struct of ``lang``, ``score``, ``margin``, ``rejected``.

    ``margin`` is the fraction of bytes the best dictionary saves over the second best, and the
    prediction is ``rejected`` if that is below ``least_margin``. ``score`` is the best language's
    probability for one average phrase, treating code lengths as negative log-likelihoods, so
    mixed-language texts score lower regardless of length. Ties resolve to the first language in
    order, with a margin of 0. With only one language, the margin is 1. If the text is null or has
    no letters, or there are no dictionaries, the result is ``und``, scores 0 and is rejected.
    """
    broadcast_dicts = spark.sparkContext.broadcast(dict(dictionaries))

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = np.array([*broadcast_dicts.value, UNDETERMINED])
        compressors = [
            _build_compressor(content) for content in broadcast_dicts.value.values()
        ]
        for texts in batches:
            is_scorable = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(
                compressors
            )
            best_index = np.full(len(texts), len(compressors))
            score, margin = np.zeros((2, len(texts)))
            if is_scorable.any():
                sizes = _compressed_sizes(
                    _normalise_texts(texts.filter(is_scorable)), compressors
                )
                best_index[is_scorable], score[is_scorable], margin[is_scorable] = (
                    _select_best_language(sizes)
                )
            is_rejected = ~is_scorable | (margin < least_margin)
            yield pa.StructArray.from_arrays(
                [languages[best_index], score, margin, is_rejected],
                ["lang", "score", "margin", "rejected"],
            )

    return apply_text_udf(predict_batches, text, _PREDICTION_SCHEMA)


def filter_identified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], least_margin: float = 0.01
) -> DataFrame:
    """Return the rows whose ``text`` is not rejected by ``predict_language``, with all columns.

    Duplicate rows are kept or dropped together. Empty input returns no rows.
    """
    return docs.filter(
        ~predict_language(docs.sparkSession, dictionaries, "text", least_margin)[
            "rejected"
        ]
    )


def _drop_foreign_segments(
    segments_by_lang: dict[str, list[bytes]],
) -> dict[str, bytes]:
    """Concatenate each language's segments, dropping those misclassified in 2-fold cross-validation.

    A quotation or licence in another language would otherwise bias every text that contains it.
    """
    valid_segments: dict[str, list[bytes]] = {lang: [] for lang in segments_by_lang}
    for fold in (0, 1):
        compressors = [
            _build_compressor(b" ".join(segments[1 - fold :: 2] or segments))
            for segments in segments_by_lang.values()
        ]
        for lang_index, (lang, segments) in enumerate(segments_by_lang.items()):
            if held_out := segments[fold::2]:
                sizes = _compressed_sizes(held_out, compressors)
                valid_segments[lang] += compress(
                    held_out, sizes[:, lang_index] == sizes.min(axis=1)
                )
    return {
        lang: b" ".join(valid_segments[lang] or segments)
        for lang, segments in segments_by_lang.items()
    }


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Normalise each text to lowercase words separated by single spaces."""
    words = split_words(texts, NON_LETTER_PATTERN)
    word_lists = to_list_array(
        words.vocabulary.cast(pa.binary()).take(words.codes), words.offsets
    )
    return pc.binary_join(word_lists, b" ").to_pylist()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_FRAME_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_sizes(
    texts: list[bytes], compressors: list[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return compressed sizes in bytes, with one row per text and one column per compressor."""
    row_indices, frames = zip(
        *(
            (row_index, text[start : start + _FRAME_BYTES] + _PADDING)
            for row_index, text in enumerate(texts)
            for start in range(0, max(len(text), 1), _FRAME_BYTES)
        )
    )
    return np.column_stack(
        [
            np.bincount(
                row_indices, [len(compressor.compress(frame)) for frame in frames]
            )
            for compressor in compressors
        ]
    )


def _select_best_language(
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the column index of each row's smallest size, with its probability and margin."""
    sorted_sizes = np.sort(sizes, axis=1)
    second_best = sorted_sizes[:, 1] if sizes.shape[1] > 1 else np.inf
    likelihoods = np.exp2(8 * _PHRASE_BYTES * (1 - sorted_sizes / sorted_sizes[:, :1]))
    return (
        sizes.argmin(axis=1),
        1 / likelihoods.sum(axis=1),
        1 - sorted_sizes[:, 0] / second_best,
    )
