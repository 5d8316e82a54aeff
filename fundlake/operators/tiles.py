"""Pairwise comparison of two DataFrames by group, in tasks of bounded size.

Both sides of a group are split into shards, and each pair of left and right shards forms one tile.
A callback compares each tile in memory and returns only the rows it needs, so candidate pairs are
never materialised as rows and large groups are spread across tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fundlake.runtime import repartition_for_parallelism


def group_sizes(left: DataFrame, right: DataFrame, group: str) -> DataFrame:
    """Return ``(group, left_rows, right_rows)`` for groups present on both sides."""
    left_sizes = left.groupBy(group).agg(count("*").alias("left_rows"))
    return left_sizes.join(
        right.groupBy(group).agg(count("*").alias("right_rows")), group
    )


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    group: str,
    keys: tuple[str, str],
    shard_size: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to every tile. Either side of a tile may be empty.

    Both DataFrames must include their group's ``left_rows`` and ``right_rows``. ``keys`` names the
    column that identifies a row on each side, and shards hold ``shard_size`` rows on average.
    """
    tile_keys = [group, "left_shard", "right_shard"]

    def assign_tiles(df: DataFrame, key: str, side: str, other_side: str) -> DataFrame:
        n_shards, n_other_shards = (
            ceil(col(f"{s}_rows") / shard_size) for s in (side, other_side)
        )
        sharded = df.select(
            *(col(name).alias(name) for name in df.columns),
            pmod(xxhash64(key), n_shards).alias(f"{side}_shard"),
            explode(sequence(lit(0), n_other_shards - 1)).alias(f"{other_side}_shard"),
        )
        return repartition_for_parallelism(sharded, *tile_keys)

    left_tiles = assign_tiles(left, keys[0], "left", "right").groupBy(*tile_keys)
    right_tiles = assign_tiles(right, keys[1], "right", "left").groupBy(*tile_keys)
    return left_tiles.cogroup(right_tiles).applyInArrow(compare, schema)
