"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory, whose
``documents`` and ``labels`` tables train the two filters. All stages but the last preserve whole
rows, including extra columns. Every stage processes the full text without truncation, and returns
an empty DataFrame for empty input.

Usage: ``python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from fundlake.llm import language, near_duplicates, packing, toxicity
from fundlake.llm.corpus import read_table
from fundlake.llm.queries import packed_tokens
from fundlake.runtime import build_session, scratch_dir
from fundlake.sources import files


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are unambiguously identified as one known language.

    Drops texts that are null, empty, contain no letters or tie between two languages. Duplicate
    rows are all kept or all dropped, and nulls in other columns have no effect.
    """
    dictionaries = language.train_dictionaries(read_table(spark, sf_dir, "documents"))
    return language.filter_identified(docs, dictionaries)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of 0.5 or higher.

    Null and empty texts are treated as having no toxicity features. Duplicate rows are all kept or
    all dropped, and nulls in other columns have no effect. Without toxic labels nothing is dropped.
    """
    corpus = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    return toxicity.filter_non_toxic(docs, toxicity.train_from_labels(corpus, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the row with the lowest id in each group.

    Null, empty and blank texts form a single group. Identical rows are reduced to one. Rows with a
    null id cannot be distinguished and are all kept.
    """
    return near_duplicates.drop_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    A null or empty text yields only the end token. Rows with null or duplicate ids are each packed.
    """
    return packed_tokens(docs)


STAGES = [
    ("language_id", identify_language),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet under the stage name.

    Outputs go under ``out_dir``, by default a new directory in the shared checkpoint directory.
    Returns the packed chunks, which are also assembled and written as ``sequences`` for use by a
    data loader.
    """
    out_dir = out_dir or scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = files.join(out_dir, name)
        stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    packing.assemble_sequences(docs).write.parquet(files.join(out_dir, "sequences"))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("corpus_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("out_dir", help="gets one new sub-folder per stage")
    arguments = parser.parse_args()
    run(
        build_session("corpus-pipeline"), arguments.corpus_dir, arguments.out_dir
    ).show()
