"""Predefined corpus queries, each taking a SparkSession and a corpus directory."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, greatest, lower, lpad, regexp_extract

from fundlake.llm import (
    bit_sliced,
    host_reputation,
    importance,
    language,
    near_duplicates,
    packing,
    pseudo_likelihood,
    sentence_pieces,
    simhash,
    token_pieces,
    toxicity,
)
from fundlake.llm.corpus import in_fold, read_table, resolve_tokenizer_path
from fundlake.llm.host_reputation import (
    ALLOW,
    BLOCK,
    COMPOUND_SUFFIXES,
    UrlRule,
    read_suffixes,
)
from fundlake.operators.frames import lookup

SEQUENCE_TOKENS = 2048
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
CRAWL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# Equivalent DuckDB query that finds the same matches by brute force.
TOP_INNER_PRODUCTS_SQL = (
    Path(__file__).with_name("top_inner_products.sql").read_text("utf-8")
)
# Equivalent DuckDB query that samples the same documents from a table of all their words.
IMPORTANCE_SAMPLE_SQL = (
    Path(__file__).with_name("importance_sample.sql").read_text("utf-8")
)


def pseudo_likelihood_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = read_table(spark, sf_dir, "documents")
    return pseudo_likelihood.score_documents(docs, pseudo_likelihood.train(docs))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(0, 5)
    labels = read_table(spark, sf_dir, "labels")
    model = toxicity.train_from_labels(docs.filter(~held_out), labels.filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), toxicity.score(model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's minimum id among exact and near duplicates, and a verified match."""
    return near_duplicates.duplicate_classes(read_table(spark, sf_dir, "documents"))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents from dictionary training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = language.predict_language(
        spark, language.train_dictionaries(docs.filter(~held_out))
    )
    classified = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    )
    return classified.select("doc_id", "held_out", "verdict.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def url_verdicts(
    spark: SparkSession, sf_dir: str, suffix_list_path: str | None = None
) -> DataFrame:
    """Allow or block each page's URL using the crawl rules, falling back to host reputation.

    A page is labelled if its path ends in the id of a labelled document. Its outcome is bad if
    that document is toxic or low quality. ``suffix_list_path`` points to a copy of the Public
    Suffix List; without it, only the most common multi-label suffixes are recognised.
    """
    pages = read_table(spark, sf_dir, "pages")
    path_id = regexp_extract(
        host_reputation.url_path("url"), r"/([0-9]+)(\.html?|/)?$", 1
    )
    url_doc_ids = pages.select("url", path_id.try_cast("long").alias("doc_id"))
    is_bad = greatest(col("toxic") == 1, col("quality") == 0)
    labels = (
        read_table(spark, sf_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
    )
    suffixes = (
        read_suffixes(spark, suffix_list_path)
        if suffix_list_path
        else COMPOUND_SUFFIXES
    )
    outcomes = lookup(url_doc_ids, labels, "doc_id")
    return host_reputation.classify_urls(
        pages, outcomes, CRAWL_RULES, compound_suffixes=suffixes
    )


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 10 matches by inner product for each embedding whose id is a multiple of 100."""
    vectors = bit_sliced.quantise(read_table(spark, sf_dir, "embeddings"))
    queries = vectors.filter(col("vec_id") % 100 == 0)
    return bit_sliced.search_top_k(bit_sliced.build_index(vectors), queries)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_plan(read_table(spark, sf_dir, "documents"))


def best_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the four most likely SentencePiece segmentations of each document."""
    vocabulary = sentence_pieces.load_vocabulary(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    return sentence_pieces.encode_n_best(
        read_table(spark, sf_dir, "documents"), vocabulary
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Edges connect fingerprints within a Hamming distance of 2.
    """
    components = simhash.duplicate_components(read_table(spark, sf_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight documents by similarity to the benchmark texts and rank a 10% importance sample."""
    docs = read_table(spark, sf_dir, "documents")
    target = read_table(spark, sf_dir, "benchmark")
    return importance.rank_documents(docs, target)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize, split and pack documents, replacing each piece's token ids with a checksum."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir)
    pieces = token_pieces.tokenize_and_split(docs, tokenizer_path, SEQUENCE_TOKENS)
    piece_metadata = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(piece_metadata, SEQUENCE_TOKENS)


def packed_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Like ``packing_plan``, but each piece also keeps its token ``ids``."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir)
    pieces = token_pieces.tokenize_and_split(docs, tokenizer_path, SEQUENCE_TOKENS)
    packed = packing.pack_pieces_with_tokens(pieces, SEQUENCE_TOKENS)
    return packed.withColumn("ids_crc32", crc32("ids"))
