"""Near-duplicate document detection using ProbMinHash, LSH banding and exact verification.

Texts whose signatures match on a whole band share a bucket. Duplicate classes are the connected
components of all within-bucket pairs that meet the threshold, found without enumerating the pairs:

1. Exact duplicates are collapsed to one representative.
2. Each bucket member is compared with the bucket's representative, its first member in a global
   random order. This resolves near-duplicate groups of any size in linear time.
3. Only buckets that still contain multiple classes are searched for cross-class links, in tiles of
   bounded size. Texts with too many unique shingles cannot match each other, which avoids
   comparing the many texts that only share a passage.

Steps exchange the candidates' raw text, which is half the size of its shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from fundlake.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    split_batches,
    offsets_to_parent_indices,
)
from fundlake.llm.components import connected_components, deduplicate_by_component
from fundlake.llm.corpus import select_id_and_text
from fundlake.llm.probminhash import (
    TOLERANCE,
    ShingleCounts,
    SimilarityVerifier,
    hash_shingles,
    compute_signatures,
)
from fundlake.operators.frames import join_lookup, lookup
from fundlake.runtime import (
    checkpoint,
    checkpoint_counting,
    register_pickle_by_value,
    repartition_for_parallelism,
)

register_pickle_by_value(__name__)

_LINK_SCHEMA = "node long, target long, similarity double"
_TILE_KEYS = ["bucket", "low", "high"]


class SimilarityConfig(NamedTuple):
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the default bands, the false negative rate is 2 in 10,000 for a pair at the threshold and
    1 in a million at 0.85. A tile is a pair of blocks, each limited to roughly ``block_bytes`` of
    shingles or ``block_rows`` texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    band_size: int = 7
    block_bytes: int = 2 << 20
    block_rows: int = 256


class DuplicateSearchResult(NamedTuple):
    """Class assignments and verified links from a duplicate search.

    ``members`` holds each row's ``doc_id``, its exact-duplicate representative (``original``) and
    its ``class_id``. ``links`` holds verified pairs of originals (``node``, ``target``) with their
    ``similarity``. The links span each class, so any membership can be traced through them.
    """

    members: DataFrame
    links: DataFrame


def find_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DuplicateSearchResult:
    """Find near-duplicate classes, each labelled with its minimum id, and their verified links.

    Two texts are linked if the probability Jaccard similarity of their count-weighted word shingles
    meets the threshold. Case and whitespace are ignored. A text shorter than one shingle matches
    only texts with the same words, and all null, empty and blank texts form one class. Each text is
    loaded in full on a single worker, however long it is.

    Rows with a null id are excluded from matching and get a null class. Duplicate rows get the same
    class. Different texts with the same id are treated as versions of one document and may share a
    class. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    signatures = checkpoint(_compute_signatures(texts, similarity))
    originals = checkpoint(
        signatures.dropna()
        .groupBy("digest", "size", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    members = checkpoint(_assign_lsh_buckets(originals, similarity))
    candidate_texts = join_lookup(
        texts, members.select("doc_id").distinct(), "doc_id", "semi"
    )
    candidate_texts = checkpoint(candidate_texts.distinct())
    links = checkpoint(
        _link_to_bucket_representative(members, candidate_texts, similarity)
    )
    components = connected_components(links)
    labelled = _assign_class_id(originals, components, "doc_id")

    members = _assign_class_id(members, components, "doc_id")
    unresolved, num_unresolved = checkpoint_counting(
        _filter_multi_class_buckets(members)
    )
    if num_unresolved:
        cross_links = checkpoint(
            _find_cross_class_links(unresolved, candidate_texts, originals, similarity)
        )
        merged = connected_components(
            cross_links.selectExpr("own AS node", "other AS target")
        )
        labelled = _assign_class_id(labelled, merged, "class_id")
        links = links.unionByName(cross_links.drop("own", "other"))

    labels = labelled.selectExpr("digest", "doc_id AS original", "class_id")
    doc_digests = signatures.withColumn("digest", expr("nvl2(doc_id, digest, NULL)"))
    assignments = lookup(doc_digests, labels, "digest", "left")
    return DuplicateSearchResult(
        assignments.select("doc_id", "original", "class_id"), links
    )


def duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and best match from ``find_duplicates``.

    For an exact duplicate, ``partner`` is its original and ``similarity`` is 1. For an original, it
    is the most similar verified match, if any. ``links`` is the number of verified matches.
    """
    members, links = find_duplicates(docs, similarity)
    symmetric_links = links.selectExpr(
        "*", "stack(2, node, target, target, node) AS (doc_id, partner)"
    )
    closest = F.max(struct("similarity", "partner")).alias("closest")
    link_stats = symmetric_links.groupBy("doc_id").agg(
        closest, count("*").alias("links")
    )
    exact_match = expr("named_struct('similarity', 1d, 'partner', original)")
    best_match = when(col("doc_id") != col("original"), exact_match).otherwise(
        col("closest")
    )
    return lookup(members, link_stats, "doc_id", "left").select(
        "doc_id",
        "class_id",
        best_match["partner"].alias("partner"),
        best_match["similarity"].alias("similarity"),
        zeroifnull("links").alias("links"),
    )


def drop_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each ``find_duplicates`` class, with all its columns.

    If several rows share that id, only one is kept. All rows with a null id are kept.
    """
    return deduplicate_by_component(
        docs, find_duplicates(docs, similarity).members.drop("original")
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the ``digest``, byte ``size`` and ``signature`` of each row's shingles."""
    signature_length = similarity.bands * similarity.band_size

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles = hash_shingles(batch["text"], similarity.shingle_words)
            signatures = compute_signatures(
                ShingleCounts.of(shingles), signature_length
            )
            shingle_bytes = shingles.to_pylist()
            columns = {
                "doc_id": batch["doc_id"],
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_bytes), pa.binary()
                ),
                "size": pa.array(map(len, shingle_bytes), pa.int32()),
                "signature": to_binary_array(
                    signatures.ravel(), np.arange(len(batch) + 1) * signature_length
                ),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        hash_batches, "doc_id long, digest binary, size int, signature binary"
    )


def _assign_lsh_buckets(
    originals: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign texts to LSH buckets, dropping singleton buckets.

    Returns ``bucket``, ``doc_id``, ``size`` and the id of the bucket's representative (``first``).
    A bucket id modulo the number of bands is its band index.
    """
    num_bands = similarity.bands
    band_size = similarity.band_size
    band = col("band")
    band_hash = shiftrightunsigned(
        xxhash64(substring("signature", band * band_size + 1, band_size)), 2
    )
    entries = originals.withColumn(
        "band", explode(sequence(lit(0), lit(num_bands - 1)))
    )
    entries = entries.select(
        (band_hash - band_hash % num_bands + band).alias("bucket"), "doc_id", "size"
    )
    representative = min_by("doc_id", F.hash("doc_id"))
    buckets = entries.groupBy("bucket").agg(
        representative.alias("first"), count("*").alias("n")
    )
    shared_buckets = buckets.filter("n > 1").drop("n")
    return join_lookup(entries, shared_buckets, "bucket", "inner")


def _link_to_bucket_representative(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified links between bucket members and their bucket's representative.

    Pairs arrive sorted by representative, and adaptive query execution splits skewed partitions.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            targets = batch["first_text"].dictionary_encode()
            matches = {}
            all_texts = pa.concat_arrays([batch["text"], targets.dictionary])
            verifier = SimilarityVerifier(
                ShingleCounts.of(hash_shingles(all_texts, similarity.shingle_words))
            )
            for target_idx in range(len(targets.dictionary)):
                candidates = np.flatnonzero(targets.indices.to_numpy() == target_idx)
                matches |= verifier.similar(
                    len(batch) + target_idx,
                    candidates,
                    similarity.threshold,
                    candidates,
                )
            links = batch.select(["node", "target"]).take(pa.array(matches, pa.int64()))
            yield links.append_column(
                "similarity", pa.array(matches.values(), pa.float64())
            )

    pairs = members.select(col("doc_id").alias("node"), col("first").alias("target"))
    pairs = pairs.filter(col("node") != col("target")).distinct()
    pairs = join_lookup(texts.toDF("node", "text"), pairs, "node", "inner")
    representatives = join_lookup(
        texts, members.selectExpr("first AS doc_id").distinct(), "doc_id", "semi"
    )
    pairs = pairs.join(
        representatives.toDF("target", "first_text").hint("merge"), "target"
    )
    return pairs.mapInArrow(verify_pairs, _LINK_SCHEMA)


def _find_cross_class_links(
    members: DataFrame,
    texts: DataFrame,
    originals: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find verified links between a bucket's members in different classes (``own``, ``other``)."""

    def search_tile(tile: pa.Table) -> pa.Table:
        return _links_in_tile(tile, similarity)

    texts = join_lookup(texts, members.select("doc_id").distinct(), "doc_id", "semi")
    candidates = checkpoint(_prune_and_flag_isolated(members, texts, similarity))
    # If an id has multiple texts, its signatures cannot be matched back to them, so use null.
    unique_signature = expr("if(count(*) = 1, max(signature), NULL) AS signature")
    signatures = originals.groupBy("doc_id").agg(unique_signature)
    tiles = _build_tiles(candidates, similarity).join(
        texts.join(signatures, "doc_id"), "doc_id"
    )
    grouped = repartition_for_parallelism(tiles, *_TILE_KEYS).groupBy(*_TILE_KEYS)
    return grouped.applyInArrow(search_tile, f"{_LINK_SCHEMA}, own long, other long")


def _assign_class_id(df: DataFrame, components: DataFrame, key: str) -> DataFrame:
    """Set ``class_id`` to the connected component of column ``key``, defaulting to its value."""
    joined = df.join(components.toDF(key, "least"), key, "left")
    return joined.withColumn("class_id", coalesce("least", key)).drop("least")


def _filter_multi_class_buckets(members: DataFrame) -> DataFrame:
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("class_id") < F.max("class_id")).alias("mixed")
    )
    return lookup(members.drop("first"), bucket_flags.filter("mixed"), "bucket", "semi")


def _prune_and_flag_isolated(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that cannot match any text, and flag isolated members in ``loner``.

    Isolated members cannot match each other. If two texts share fractions ``a`` and ``b`` of their
    shingle weight with any other text, their similarity is at most ``1 / (1 / a + 1 / b - 1)``.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_counts = ShingleCounts.of(
                hash_shingles(batch["text"], similarity.shingle_words)
            )
            keys, first_idx, doc_freqs = np.unique(
                shingle_counts.keys, return_index=True, return_counts=True
            )
            columns = (
                batch.drop_columns("text")
                .take(offsets_to_parent_indices(shingle_counts.offsets)[first_idx])
                .columns
            )
            columns += [
                shingle_counts.shares()[first_idx],
                keys.view(np.int64),
                doc_freqs,
            ]
            yield pa.record_batch(columns, ["doc_id", "version", "share", "key", "n"])

    threshold = similarity.threshold
    texts = texts.select("doc_id", F.hash("text").alias("version"), "text")
    unique_weights = (
        texts.mapInArrow(
            explode_shingles, "doc_id long, version int, share double, key long, n long"
        )
        .groupBy("key")
        .agg(
            F.sum("n").alias("n"),
            *(F.min(c).alias(c) for c in ("doc_id", "version", "share")),
        )
        .filter("n = 1")
        .groupBy("doc_id", "version")
        .agg(F.sum("share").alias("own"))
    )
    shared_weights = (
        texts.drop("text")
        .join(unique_weights, ["doc_id", "version"], "left")
        .groupBy("doc_id")
    )
    shared_weights = shared_weights.agg(
        expr(f"1 - min(coalesce(own, 0)) + {TOLERANCE} AS common")
    )
    candidates = members.join(
        shared_weights.filter(col("common") >= threshold), "doc_id"
    )
    return candidates.withColumn(
        "loner", col("common") < 2 * threshold / (1 + threshold)
    )


def _build_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Partition multi-class buckets into blocks and pair the blocks into tiles.

    When a bucket needs multiple blocks, its isolated members get dedicated blocks that are not
    compared with each other, as does the largest remaining class. A large group of duplicates, or
    of texts sharing one passage, is therefore only compared with its buckets' few other members.
    """
    is_isolated = col("loner")
    block_bytes = similarity.block_bytes
    # Tile cost is quadratic in the number of texts, so apply a minimum size to cap rows per block.
    size = greatest("size", lit(block_bytes // similarity.block_rows))
    class_sizes = members.groupBy("bucket", "class_id").agg(
        F.sum(size).alias("total"),
        F.sum(when(is_isolated, 0).otherwise(size)).alias("sociable"),
    )
    bucket_stats = class_sizes.groupBy("bucket").agg(
        count("*").alias("classes"),
        F.sum("total").alias("total"),
        F.sum("sociable").alias("sociable"),
        F.max(struct("sociable", "class_id")).alias("largest"),
    )
    candidates = lookup(
        members, bucket_stats.filter("classes > 1 AND sociable > 0"), "bucket"
    )

    def count_blocks(group_bytes: Column, small_bucket_default: int) -> Column:
        num_blocks = ceil(group_bytes / block_bytes)
        return when(col("total") > block_bytes, num_blocks).otherwise(
            small_bucket_default
        )

    # Blocks are numbered in this order: largest class, other classes, isolated members.
    largest_class_blocks = count_blocks(col("largest.sociable"), 0)
    other_blocks = count_blocks(col("sociable") - col("largest.sociable"), 1)
    isolated_blocks = count_blocks(col("total") - col("sociable"), 0)
    last_block = largest_class_blocks + other_blocks + isolated_blocks - 1
    doc_hash = xxhash64("doc_id")
    in_isolated_block = is_isolated & (isolated_blocks > 0)
    in_largest_class = (largest_class_blocks > 0) & (
        col("class_id") == col("largest.class_id")
    )
    block = (
        when(in_isolated_block, last_block - pmod(doc_hash, isolated_blocks))
        .when(in_largest_class, pmod(doc_hash, largest_class_blocks))
        .otherwise(largest_class_blocks + pmod(doc_hash, other_blocks))
    )
    partner_blocks = (
        when(in_isolated_block, sequence(lit(0), last_block - isolated_blocks))
        .when(in_largest_class, sequence(largest_class_blocks, last_block))
        .otherwise(sequence(lit(0), last_block))
    )
    exploded = candidates.withColumn("block", block).withColumn(
        "partner", explode(partner_blocks)
    )
    return exploded.select(
        "bucket",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
        "block",
        "doc_id",
        "class_id",
    )


def _links_in_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Find enough links to connect all classes with similar texts in this tile's pair of blocks.

    A pair that shares multiple buckets is only compared in the bucket of its first matching band.
    """
    band = tile["bucket"][0].as_py() % similarity.bands
    block_ids = tile["block"].to_numpy()
    class_ids = tile["class_id"].to_numpy().copy()
    is_single_block = tile["low"][0] == tile["high"][0]
    missing_signature = np.asarray(tile["signature"].is_null())
    signatures = tile["signature"].fill_null(
        bytes(similarity.bands * similarity.band_size)
    )
    bands = get_bytes_and_offsets(signatures.combine_chunks())[0].view(
        f"S{similarity.band_size}"
    )
    earlier_bands = bands.reshape(len(tile), -1)[:, :band]
    doc_ids = tile["doc_id"].to_numpy()
    labels, class_sizes = np.unique(class_ids, return_counts=True)
    unvisited = np.ones(len(tile), bool)
    verifier = None
    links = []
    similarities = []
    for row in np.flatnonzero(class_ids != labels[class_sizes.argmax()]):
        unvisited[row] = False
        candidates = np.flatnonzero(
            unvisited
            & (class_ids != class_ids[row])
            & ((block_ids != block_ids[row]) | is_single_block)
        )
        shares_earlier_band = (earlier_bands[candidates] == earlier_bands[row]).any(
            axis=1
        ) & ~missing_signature[row]
        if len(candidates := candidates[~shares_earlier_band]):
            if verifier is None:
                shingles = hash_shingles(
                    tile["text"].combine_chunks(), similarity.shingle_words
                )
                verifier = SimilarityVerifier(ShingleCounts.of(shingles))
            matches = verifier.similar(
                row, candidates, similarity.threshold, class_ids[candidates]
            )
            similarities += matches.values()
            for other in matches:
                links.append(
                    (doc_ids[row], doc_ids[other], class_ids[row], class_ids[other])
                )
                class_ids[class_ids == class_ids[other]] = class_ids[row]
    node, target, own, other = np.array(links, np.int64).reshape(-1, 4).T
    columns = [node, target, np.array(similarities, float), own, other]
    return pa.table(columns, ["node", "target", "similarity", "own", "other"])
