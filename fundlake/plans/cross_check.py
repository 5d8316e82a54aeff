"""Assemble the DuckDB reference statements stored alongside the queries.

A statement references raw tables and other statements by name. It may call the ``parse_date``,
``parse_number`` and ``strip`` macros on a column.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_STRIP_SQL = r"regexp_replace({0}, '^[\s\v\x{{85}}\pZ]+|[\s\v\x{{85}}\pZ]+$', '', 'g')"
_MACROS = {
    "strip": _STRIP_SQL,
    "parse_date": (
        rf"CASE WHEN regexp_full_match({_STRIP_SQL}, '\d\d\d\d-\d\d-\d\d') AND {_STRIP_SQL} >= '0001'"
        rf" THEN try_cast({_STRIP_SQL} AS DATE) END"
    ),
    "parse_number": (
        rf"CASE WHEN regexp_full_match({_STRIP_SQL}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
        rf" AND isfinite(try_cast({_STRIP_SQL} AS DOUBLE)) THEN try_cast({_STRIP_SQL} AS DOUBLE) END"
    ),
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\((\w+)\)")
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _load_statements()


def statement(name: str) -> str:
    """Return the named statement as self-contained SQL, with its dependencies as CTEs."""
    return assemble_sql(f"SELECT * FROM {name}")


def assemble_sql(sql: str) -> str:
    """Make ``sql`` self-contained by expanding macros and adding its dependencies as CTEs."""
    ctes = [
        f"{dep} AS (\n{_load_statements()[dep]})" for dep in _resolve_dependencies(sql)
    ]
    cte_sql = ",\n".join([*ctes, f"result AS (\n{_expand_macros(sql)})"])
    return f"WITH {cte_sql}\nSELECT * FROM result"


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/*.sql")
    return {
        path.stem: _expand_macros(path.read_text(encoding="utf-8")) for path in paths
    }


def _expand_macros(sql: str) -> str:
    return _MACRO_CALL_PATTERN.sub(
        lambda match: _MACROS[match[1]].format(match[2]), sql
    )


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of all statements that ``sql`` depends on, in topological order."""
    direct_deps = filter(has_statement, _TABLE_NAME_PATTERN.findall(sql))
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(_load_statements()[name]), name]
        )
    )
