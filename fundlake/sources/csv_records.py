"""Reassemble CSV records whose quoted values span multiple lines.

Spark's built-in reader processes such a file in a single task, because a split cannot tell whether
it starts inside a quoted value. This module splits the file with a regular text scan and resolves
the quote state with a running count:

1. Each line preserves, toggles or sets the quote state (inside or outside a quoted value).
2. Each split is aggregated to one row with the net effect of its lines. A window over a file's
   splits then gives the initial state of each split.
3. A window within each split gives the state after every line, and hence the record boundaries.

The last step preserves the scan's partitioning, so a larger file means more tasks, not larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    assert_true,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from fundlake.functions.csv_text import (
    split_on_carriage_returns,
    opens_quoted_value,
    stays_in_quoted_value,
)
from fundlake.runtime import checkpoint

# An unclosed quote would turn the rest of the file into one record. Fail beyond this size, before
# a task has to hold the whole record in memory.
LONGEST_RECORD_BYTES = 256 << 20

_SPLIT_KEY = ["task", "file", "split"]
# monotonically_increasing_id() stores the row index within a partition in these low bits.
_ROW_IN_TASK_MASK = 2**33 - 1


def position_in_file() -> Column:
    """Return a row position that increases monotonically within each file of a text or CSV scan."""
    # A split has fewer rows than bytes, so its positions never reach the next split's offset.
    row_in_task = monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)
    return col("_metadata.file_block_start") + row_in_task


def is_blank(line: Column) -> Column:
    """Check whether a line has only spaces and control characters, and so cannot start a record."""
    return (line < "!") & ~line.rlike(r"[^\x00- ]")


def extract_records(text_df: DataFrame) -> DataFrame:
    """Return the ``file``, starting ``line`` and ``text`` of each record, excluding headers.

    ``text_df`` must be read with LF as the only line separator, to preserve carriage returns in
    values. Blank lines between records are skipped. An unclosed quoted value ends at end of file.
    """
    text = col("value")
    # Checkpointing also pins the split boundaries, which otherwise depend on the executor count.
    lines = checkpoint(
        text_df.select(
            spark_partition_id().alias("task"),
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            position_in_file().alias("line"),
            text.alias("text"),
            opens_quoted_value(text).alias("opens"),
            stays_in_quoted_value(text).alias("stays"),
        ).selectExpr(
            "* EXCEPT (opens, stays)",
            "int(opens AND NOT stays) AS flips",
            "if(opens = stays, int(opens), NULL) AS sets",
        )
    )
    num_partitions = max(lines.rdd.getNumPartitions(), 1)
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line")
    lines_with_state = (
        lines.repartitionById(num_partitions, "task")
        .join(broadcast(_split_start_states(lines)), _SPLIT_KEY)
        .withColumn("flipped", F.sum("flips").over(_cumulative_window(split_window)))
        .withColumn(
            "after", _quote_state(col("sets") - col("flipped"), "entered", split_window)
        )
        .withColumn("before", coalesce(lag("after").over(split_window), "entered"))
    )
    is_single_line = (col("before") == 0) & (col("after") == 0)
    merged = _merge_multiline_records(
        lines_with_state.filter(~is_single_line), split_window, num_partitions
    )
    return (
        merged.unionByName(
            lines_with_state.filter(is_single_line).select(*merged.columns)
        )
        .select(
            "*",
            posexplode(split_on_carriage_returns(col("text"))).alias(
                "further", "record"
            ),
        )
        .filter(~is_blank(col("record")) & expr("line + further > header"))
        .selectExpr("file", "line + further AS line", "record AS text")
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _quote_state(offset: Column, initial: Column | str, window: WindowSpec) -> Column:
    """Return 1 inside a quoted value and 0 outside.

    The state is the parity of the running count ``flipped`` plus the last non-null ``offset``,
    or plus ``initial`` if there is none.
    """
    last_offset = last(offset, ignorenulls=True).over(_cumulative_window(window))
    return pmod(col("flipped") + coalesce(last_offset, initial), lit(2))


def _split_start_states(lines: DataFrame) -> DataFrame:
    """Return each split's initial quote state (``entered``) and its file's ``header`` position."""
    reset_line = when(col("sets").isNotNull(), col("line"))
    split_transitions = lines.groupBy(*_SPLIT_KEY).agg(
        F.min(when(~is_blank(col("text")), col("line"))).alias("first_line"),
        F.max(reset_line).alias("set_at"),
        max_by("sets", reset_line).alias("sets"),
        collect_list(when(col("flips") == 1, col("line"))).alias("flips"),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    flips_since_reset = size(F.filter("flips", lambda line: line > col("set_at")))
    parity_offset = col("sets") + flips_since_reset - col("flipped")
    return (
        split_transitions.withColumn(
            "flipped", F.sum(size("flips")).over(_cumulative_window(file_window))
        )
        .withColumn("left", _quote_state(parity_offset, lit(0), file_window))
        .select(
            *_SPLIT_KEY,
            lag("left", default=0).over(file_window).alias("entered"),
            F.min("first_line").over(_cumulative_window(file_window)).alias("header"),
        )
    )


def _merge_multiline_records(
    lines: DataFrame, split_window: WindowSpec, num_partitions: int
) -> DataFrame:
    """Concatenate the lines of multiline records, first within each split and then across splits.

    Only partial records at split boundaries need to be co-located with others from the same file.
    """
    text = array_join(sort_array(collect_list(struct("line", "text")))["text"], "\n")
    start_line = last(when(col("before") == 0, col("line")), True).over(
        _cumulative_window(split_window)
    )
    partial_records = (
        lines.withColumn("start", start_line)
        .groupBy(*_SPLIT_KEY, "header", "start")
        .agg(
            F.min("line").alias("line"),
            text.alias("text"),
            F.min("after").alias("open"),
        )
    )
    shuffle_keys = ["file", "own_start"]
    cross_split_window = _cumulative_window(
        Window.partitionBy(*shuffle_keys).orderBy("line")
    )
    cumulative_bytes = F.sum(octet_length("text")).over(
        _cumulative_window(Window.partitionBy(*shuffle_keys, "start").orderBy("line"))
    )
    error_message = concat(lit("A quoted value seems never to be closed in "), "file")
    return (
        partial_records.withColumn("own_start", when(col("open") == 0, col("start")))
        .repartition(num_partitions, *shuffle_keys)
        .withColumn("start", last("start", ignorenulls=True).over(cross_split_window))
        .withColumn("length", cumulative_bytes)
        .filter(
            assert_true(col("length") <= LONGEST_RECORD_BYTES, error_message).isNull()
        )
        .groupBy(*shuffle_keys, "header", "start")
        .agg(text.alias("text"))
        .selectExpr("file", "header", "start AS line", "text")
    )
