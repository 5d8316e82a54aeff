"""Corpus readers and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    split,
    xxhash64,
)

from fundlake.llm.batches import sanitize_text
from fundlake.runtime import checkpoint, tune_session
from fundlake.sources import files

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return tune_session(spark).read.parquet(files.join(corpus_dir, f"{name}.parquet"))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid column name collisions."""
    return docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % num_folds`` equals ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def hash_to_unit_interval(text: Column | str) -> Column:
    """Hash text to a value in [0, 1), so that sampling is deterministic across retries."""
    return shiftrightunsigned(xxhash64(text), 11) / float(1 << 53)


def add_global_position(
    df: DataFrame, *order_by: Column | str
) -> tuple[DataFrame, int]:
    """Add a zero-based global ``position`` in sort order, and return the result and its row count.

    Range partitions are sorted in parallel, and only their row counts are collected. Ties are
    broken by source partition id, so heavily duplicated keys are still spread across partitions.
    """
    sorted_df = df.withColumn("position", spark_partition_id()).orderBy(
        *order_by, "position"
    )
    sorted_df = checkpoint(
        sorted_df.withColumn("position", monotonically_increasing_id())
    )
    partition = shiftright("position", _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition).count().collect())
    offsets = []
    total_rows = 0
    for partition_id in range(max(row_counts, default=0) + 1):
        offsets.append(total_rows - (partition_id << _ROW_BITS))
        total_rows += row_counts.get(partition_id, 0)
    return (
        sorted_df.withColumn(
            "position", col("position") + long_array_literal(offsets)[partition]
        ),
        total_rows,
    )


def long_array_literal(values: Iterable[int]) -> Column:
    """Build a constant ``array<long>`` with a single ``lit`` call. ``values`` must not be empty."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")
