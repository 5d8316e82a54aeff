"""Data quality profiling for raw tables: missing values, duplicates, cardinality, key coverage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    expr,
    hll_sketch_estimate,
    inline,
    isnan,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    unix_date,
    when,
)

from fundlake.functions.sketches import distinct_sketch
from fundlake.operators.frames import union_all

# Placeholder strings that source exports use for missing values.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")

# Column name substrings that identify the fund code column.
KEY_NAME_PARTS = ("amfi", "scheme_code")

# Distinct counts computed on the fund master, as output alias -> source column.
MASTER_COUNTS = {
    "fund_houses": "fund_house",
    "categories": "category",
    "sub_categories": "sub_category",
}


def profile_missing_values(raw_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` columns by missing count, with total and duplicate row counts.

    Duplicate detection normalises all missing values to null and ignores ``line_no``.
    """
    dtypes = raw_df.drop("line_no").dtypes
    column_names = [name for name, _ in dtypes]
    distinct_rows = raw_df.groupBy(
        *(_null_if_missing(raw_df[name], dtype).alias(name) for name, dtype in dtypes)
    ).agg(F.count("*").alias("_copies"))

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("_copies"))), lit(0))

    sorted_missing_counts = sort_array(
        array(
            *(
                struct(
                    (-count_rows_where(col(f"`{name}`").isNull())).alias("negated"),
                    lit(index).alias("place"),
                    lit(name).alias("name"),
                )
                for index, name in enumerate(column_names)
            )
        )
    )
    totals = distinct_rows.agg(
        F.slice(sorted_missing_counts, 1, top_n).alias("columns"),
        count_rows_where(lit(True)).alias("row_count"),
        F.count("*").alias("distinct_rows"),
    )
    return totals.select(
        "*", posexplode("columns").alias("index", "column")
    ).selectExpr(
        "column.name AS column_name",
        "index + 1 AS position",
        "-column.negated AS missing_count",
        "row_count",
        "row_count - distinct_rows AS duplicate_rows",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count, null count and exact distinct count.

    All columns are unpivoted and counted in one shuffle, partitioned by column and value.
    """
    cells = array(*(_to_variant_struct(df[name], dtype) for name, dtype in df.dtypes))
    unpivoted = df.select(posexplode(cells).alias("place", "cell")).select(
        "place", "cell.*"
    )
    is_null = expr("whole IS NULL AND real IS NULL AND text IS NULL")
    counts = (
        unpivoted.groupBy("place", "whole", "real", "text")
        .count()
        .groupBy("place")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
        )
    )
    # Aggregate the counts into one row first, so an empty table still yields a row per column.
    counts_by_index = map_from_entries(
        collect_list(struct("place", struct(*counts.columns)))
    )
    schema_fields = lit([list(field) for field in df.dtypes])
    return (
        counts.agg(counts_by_index.alias("counts"))
        .select("counts", posexplode(schema_fields).alias("place", "column"))
        .selectExpr(
            "column[0] AS column_name",
            "column[1] AS data_type",
            *(
                f"coalesce(counts[place].{name}, 0) AS {name}"
                for name in ("row_count", "null_count", "distinct_count")
            ),
        )
    )


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's non-null and approximate distinct counts, in one scan with no sort."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            F.count(df[name]).alias("non_null_count"),
            hll_sketch_estimate(distinct_sketch(name)).alias("approx_distinct"),
        )
        for name in df.columns
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def count_distinct_values(
    df: DataFrame, columns_by_alias: Mapping[str, str]
) -> DataFrame:
    """Return one row with a distinct non-null count for each entry of ``columns_by_alias``.

    A missing column falls back to the first column whose name contains the requested name. If
    there is none, the count is null.
    """
    agg_exprs = []
    for alias, requested_col in columns_by_alias.items():
        resolved_col = (
            requested_col
            if requested_col in df.columns
            else _find_column(df, requested_col)
        )
        count = (
            count_distinct(df[resolved_col])
            if resolved_col
            else lit(None).cast("bigint")
        )
        agg_exprs.append(count.alias(alias))
    return df.agg(*agg_exprs)


def check_key_coverage(
    master: DataFrame, history: DataFrame, sample_size: int = 5
) -> DataFrame:
    """Check that every fund code in ``master`` appears in ``history``.

    Returns one row with the result, code counts and a sample of missing codes. If either table has
    no recognisable code column, the check is skipped and all fields are null.
    """
    master_key, history_key = (
        _find_column(df, *KEY_NAME_PARTS) for df in (master, history)
    )
    if not (master_key and history_key):
        return master.sparkSession.createDataFrame(
            [(None,) * 5],
            "master_codes bigint, history_codes bigint, missing_codes bigint, "
            "sample_missing array<bigint>, passed boolean",
        )
    tagged_codes = union_all(
        df.select(
            df[key].try_cast("bigint").alias("code"), lit(is_master).alias("listed")
        )
        for df, key, is_master in (
            (master, master_key, True),
            (history, history_key, False),
        )
    )
    codes = (
        tagged_codes.filter("code IS NOT NULL")
        .groupBy("code")
        .agg(bool_or("listed").alias("listed"), bool_or(~col("listed")).alias("priced"))
    )
    first_missing_codes = (
        codes.filter("listed AND NOT priced").orderBy("code").limit(sample_size)
    )
    sample = first_missing_codes.agg(sort_array(collect_list("code")))
    return codes.agg(
        count_if("listed").alias("master_codes"),
        count_if("priced").alias("history_codes"),
        count_if(~col("priced")).alias("missing_codes"),
    ).withColumns(
        {"sample_missing": sample.scalar(), "passed": col("missing_codes") == 0}
    )


def validate_master(master: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row with the ``MASTER_COUNTS`` and the :func:`check_key_coverage` result."""
    counts = count_distinct_values(master, MASTER_COUNTS).select(struct("*"))
    coverage = check_key_coverage(master, history)
    return coverage.withColumn("counts", counts.scalar()).select(
        "counts.*", *coverage.columns
    )


def _find_column(df: DataFrame, *substrings: str) -> str | None:
    return next(
        (name for name in df.columns if any(s in name.lower() for s in substrings)),
        None,
    )


def _null_if_missing(value: Column, dtype: str) -> Column:
    if dtype == "string":
        return when(~value.isin(*MISSING_TOKENS), value)
    return when(~isnan(value), value) if dtype in ("double", "float") else value


def _to_variant_struct(value: Column, dtype: str) -> Column:
    """Wrap any value in a common struct type, avoiding the cost of casting numbers to strings."""
    field_types = {"whole": "bigint", "real": "double", "text": "string"}
    if dtype == "date":
        value, dtype = unix_date(value), "int"
    target_field = {"int": "whole", "bigint": "whole", "double": "real"}.get(
        dtype, "text"
    )
    return struct(
        *(
            (value if field == target_field else lit(None))
            .cast(field_type)
            .alias(field)
            for field, field_type in field_types.items()
        )
    )
