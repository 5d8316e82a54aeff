"""Data quality checks for uniqueness, not-null, allowed-value and foreign-key constraints.

Violations are counted rather than rejected: Parquet has no constraints, and one bad row should not
fail a load. Every check returns ``(rule, violations)`` rows, with 0 for a rule that passes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from fundlake.functions.labels import TRANSACTION_TYPES
from fundlake.functions.parsing import parse_date, parse_number
from fundlake.operators.frames import lookup, union_with_labels


@dataclass(frozen=True)
class ForeignKey:
    """The non-null values of ``column`` must exist in the single column of ``parent``."""

    column: str
    parent: DataFrame


def count_nulls(column: Column | str) -> Column:
    """Return an aggregate that counts null values."""
    return count_if(isnull(column))


def unique(column: str) -> Column:
    """Return an aggregate that counts non-null duplicates, excluding first occurrences."""
    return count(column) - count_distinct(column)


def count_invalid_types() -> Column:
    """Return an aggregate that counts rows with a non-null, unrecognised transaction type."""
    return count_if(~col("transaction_type").isin(*TRANSACTION_TYPES))


def count_violations(
    table: DataFrame, *extra_aggs: Column, **rules: Column | ForeignKey
) -> DataFrame:
    """Count violations of all named rules in one scan, adding ``extra_aggs`` to each result row."""
    violation_counts = []
    for name, rule in rules.items():
        if isinstance(rule, ForeignKey):
            parent_keys = rule.parent.toDF(name).distinct()
            table = lookup(table, parent_keys, col(rule.column) == col(name), "left")
            violation_counts.append((count(rule.column) - count(name)).alias(name))
        else:
            violation_counts.append(rule.alias(name))
    summary = table.agg(*extra_aggs, *violation_counts)
    return summary.unpivot(
        summary.columns[: len(extra_aggs)], list(rules), "rule", "violations"
    )


def count_raw_violations(
    master: DataFrame,
    nav_history: DataFrame,
    transactions: DataFrame,
    performance: DataFrame,
) -> DataFrame:
    """Count the raw rows that would violate each warehouse rule if loaded without cleaning."""
    fund_exists = ForeignKey("amfi_code", master.select("amfi_code"))
    return union_with_labels(
        {
            "fund_master": count_violations(
                master,
                code_not_null=count_nulls("amfi_code"),
                code_unique=unique("amfi_code"),
                name_not_null=count_nulls("scheme_name"),
            ),
            "nav_history": count_violations(
                nav_history,
                date_not_null=count_nulls(parse_date(col("date"))),
                nav_not_null=count_nulls(parse_number(col("nav"))),
                fund_exists=fund_exists,
            ),
            "investor_transactions": count_violations(
                transactions,
                type_allowed=count_invalid_types(),
                fund_exists=fund_exists,
            ),
            "scheme_performance": count_violations(
                performance, fund_exists=fund_exists
            ),
        }
    )


def audit_warehouse(
    tables: Mapping[str, DataFrame], measures: Mapping[str, str]
) -> DataFrame:
    """Return ``(table_name, rule, violations)`` for every rule on the six warehouse tables.

    The same scans compute each table's ``row_count`` and ``measure_total``, the sum of the column
    named in ``measures``.
    """
    fund_exists = ForeignKey("amfi_code", tables["dim_fund"].select("amfi_code"))
    dates = tables["dim_date"].select("date_id")
    rules = {
        "dim_fund": {
            "code_not_null": count_nulls("amfi_code"),
            "code_unique": unique("amfi_code"),
            "name_not_null": count_nulls("fund_name"),
        },
        "dim_date": {
            "date_not_null": count_nulls("date_id"),
            "date_unique": unique("date_id"),
        },
        "fact_nav": {
            "date_not_null": count_nulls("date"),
            "nav_not_null": count_nulls("nav"),
            "fund_exists": fund_exists,
            "date_exists": ForeignKey("date", dates),
        },
        "fact_transactions": {
            "type_allowed": count_invalid_types(),
            "fund_exists": fund_exists,
            "date_exists": ForeignKey("transaction_date", dates),
        },
        "fact_performance": {"fund_exists": fund_exists},
        "fact_aum": {
            "fund_exists": fund_exists,
            "date_exists": ForeignKey("date", dates),
        },
    }

    def audit_table(name: str) -> DataFrame:
        measure_total = (
            F.sum(measures.get(name, lit(None))).cast("double").alias("measure_total")
        )
        return count_violations(
            tables[name], count("*").alias("row_count"), measure_total, **rules[name]
        )

    return union_with_labels({name: audit_table(name) for name in rules}, "table_name")
