"""Exact distributed ranking that avoids a single-partition sort.

Values are split into narrow range buckets that are ranked in parallel. A row's rank is its rank
within its bucket plus the row count of all lower buckets, so only the bucket counts are shuffled
to a single partition.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    least,
    lit,
    log1p,
    posexplode,
    row_number,
    shiftright,
    signum,
    when,
)

from fundlake.functions.statistics import round_for_ranking
from fundlake.settings import TIE_DECIMALS

# Buckets per factor of e. Each has a relative width of about 0.4%; 400,000 cover all doubles.
_BUCKETS_PER_LOG_UNIT = 256
# Tied rows are partitioned by tie-breaker range, with at most 2 ** 16 rows per range.
_TIE_RANGE_BITS = 16


def with_average_rank(
    df: DataFrame, output_col: str, value: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based ascending rank of ``value``. Negate ``value`` to rank in descending order.

    Ties get their average rank, and null values get a null rank. Ranks are partitioned by the
    ``within`` columns, which must be non-null. ``df`` is scanned several times, so it should be
    cheap to read, e.g. checkpointed.
    """
    keyed = df.withColumn("ranked_value", round_for_ranking(value))
    ranks = _count_ties(
        keyed.dropna(subset="ranked_value"), within, ["ranked_value"]
    ).selectExpr(*within, "ranked_value", f"before + (tied + 1) / 2 AS {output_col}")
    return keyed.join(ranks, [*within, "ranked_value"], "left").select(
        *df.columns, output_col
    )


def average_ranks(
    df: DataFrame,
    key: str,
    rank_exprs: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Return ``within``, ``key`` and a :func:`with_average_rank` column per ``rank_exprs`` entry.

    ``key`` must be unique within each group.
    """
    unpivoted = df.select(
        *within, key, posexplode(array(*rank_exprs.values())).alias("measure", "value")
    )
    return (
        with_average_rank(unpivoted, "rank", col("value"), [*within, "measure"])
        .groupBy(*within, key)
        .agg(
            *(
                F.max(when(col("measure") == index, col("rank"))).alias(name)
                for index, name in enumerate(rank_exprs)
            )
        )
    )


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    value: Column,
    tie_breaker: str,
    within: Sequence[str],
) -> DataFrame:
    """Add 1-based row numbers per group, in ascending order of ``value``, then ``tie_breaker``.

    ``value`` must be non-null, and ``tie_breaker`` must be a unique integer column.
    """
    sort_keys = {
        "ranked_value": value,
        "tie_range": shiftright(tie_breaker, _TIE_RANGE_BITS),
    }
    keyed = df.withColumns(sort_keys)
    partition_cols = [*within, *sort_keys]
    return (
        keyed.withColumn(
            output_col,
            row_number().over(Window.partitionBy(*partition_cols).orderBy(tie_breaker)),
        )
        .join(_count_ties(keyed, within, list(sort_keys)), partition_cols)
        .select(*df.columns, (col("before") + col(output_col)).alias(output_col))
    )


def _count_ties(
    df: DataFrame, within: Sequence[str], sort_cols: Sequence[str]
) -> DataFrame:
    """Count the rows equal to (``tied``) and preceding (``before``) each distinct sort key.

    Ties are aggregated first, so a very frequent value does not cause skew.
    """
    tie_counts = (
        df.groupBy(*within, *sort_cols)
        .agg(count("*").alias("tied"))
        .withColumn("band", _range_bucket(col(sort_cols[0])))
    )
    buckets = tie_counts.groupBy(*within, "band").agg(F.sum("tied").alias("size"))
    bucket_offset = F.sum("size").over(
        Window.partitionBy(*within).orderBy("band")
    ) - col("size")
    running_count = F.sum("tied").over(
        Window.partitionBy(*within, "band").orderBy(*sort_cols)
    )
    return (
        tie_counts.withColumn("up_to_here", running_count)
        .join(
            buckets.select(*within, "band", bucket_offset.alias("lower_bands")),
            [*within, "band"],
        )
        .selectExpr(
            *within, *sort_cols, "tied", "lower_bands + up_to_here - tied AS before"
        )
    )


def _range_bucket(value: Column) -> Column:
    """Return a bucket ID that is non-decreasing in ``value``, so range bounds need no sampling."""
    magnitude = log1p(least(F.abs(value) * 10.0**TIE_DECIMALS, lit(sys.float_info.max)))
    return (signum(value) * magnitude * _BUCKETS_PER_LOG_UNIT).cast("int")
