"""Generic DataFrame utilities shared by the other operators."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from fundlake.runtime import checkpoint_counting

# Maximum row count for broadcasting a narrow table, equivalent to tens of megabytes.
BROADCAST_ROWS = 500_000

# Target row count per task, small enough to sort or aggregate narrow rows without spilling.
ROWS_PER_TASK = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_labels(
    dfs_by_name: Mapping[str, DataFrame], label: str = "dataset"
) -> DataFrame:
    """Union DataFrames with the same columns, prepending a ``label`` column with each one's name."""
    return union_all(
        df.select(lit(name).alias(label), "*") for name, df in dfs_by_name.items()
    )


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    escaped = name.replace("`", "``")
    return col(f"`{escaped}`")


def first_existing_column(rows: DataFrame, *names: str) -> Column:
    """Return the first named column present in ``rows``, or a null string column if none is."""
    name = next((name for name in names if name in rows.columns), None)
    return col(name) if name else lit(None).cast("string")


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns and block predicate pushdown for later filters on them.

    Spark pushes a filter below a projection by inlining the expressions it references, which would
    parse every value twice. Filters are not pushed through a generator, so a single-row generator
    is used as a barrier.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(dict(columns)).select(
        *(f"`{name}`" for name in other_cols), inline(array(struct(*columns)))
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str = "line_no"
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row. ``order_by`` must be unique within a key.

    Uses an aggregate instead of a window, so partial aggregation reduces a heavily duplicated key
    to one row per task before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(
        *(min_by(name, order_by).alias(name) for name in value_cols)
    )


def in_bounded_tasks(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Hash-partition an estimated ``count`` rows, targeting at most ``ROWS_PER_TASK`` per task.

    Spark sizes partitions by compressed bytes, which underestimates highly repetitive data.
    """
    if count <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(math.ceil(count / ROWS_PER_TASK), parallelism), *keys)


def split_by_line_number(rows: DataFrame, parts: int) -> list[DataFrame]:
    """Split rows into contiguous, non-overlapping ``line_no`` ranges of equal width."""
    if parts < 1:
        raise ValueError(f"parts must be positive, got {parts}")
    min_line, max_line = (
        line or 0 for line in rows.agg(F.min("line_no"), F.max("line_no")).first()
    )
    bounds = [
        min_line + (max_line - min_line + 1) * i // parts for i in range(parts + 1)
    ]
    return [
        rows.filter(col("line_no").between(start, end - 1))
        for start, end in pairwise(bounds)
    ]


def lookup(
    rows: DataFrame, table: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a table that was aggregated by the join key.

    Adaptive query execution (AQE) splits skewed partitions only if both sides read directly from a
    shuffle, which an aggregated table does not. The rebalance hint adds that shuffle and exposes
    the table's actual size, so it is broadcast if and only if it is small.
    """
    return rows.join(table.hint("rebalance"), on, how)


def join_lookup(
    rows: DataFrame, lookup_table: DataFrame, on: str | list[str], how: str
) -> DataFrame:
    """Join a large DataFrame to a narrow lookup table, broadcasting the table if it is small.

    By default, Spark starts shuffling the large side before it knows the size of the other, so the
    lookup table is counted first. Above ``BROADCAST_ROWS`` this uses a sort-merge join, and AQE
    handles skewed keys.
    """
    return rows.join(prepare_lookup(lookup_table)[0], on, how)


def prepare_lookup(lookup_table: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a lookup table and return it with a join hint, along with its row count.

    Use this instead of :func:`join_lookup` to reuse the table across several joins.
    """
    lookup_table, row_count = checkpoint_counting(lookup_table)
    return (
        lookup_table.hint("broadcast" if row_count <= BROADCAST_ROWS else "merge"),
        row_count,
    )


def top_per_group(
    rows: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based row number in ``position``.

    Spark applies the limit within each task before the shuffle, so group size does not matter.
    """
    position = row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(col("position") <= count)


def pivot_wide(
    rows: DataFrame, index: str, key: str, value: str, columns: Mapping[object, str]
) -> DataFrame:
    """Pivot to one row per ``index``, with the mean ``value`` for each key in ``columns``.

    ``columns`` maps keys to output column names. Listing the keys explicitly bounds the output
    width. Rows whose pivoted values would all be null are omitted.
    """
    filtered = rows.filter(col(key).isin(*columns) & col(value).isNotNull())
    return filtered.groupBy(index).agg(
        *(
            avg(when(col(key) == pivot_value, col(value))).alias(name)
            for pivot_value, name in columns.items()
        )
    )
