"""Column expressions for RFC 4180 CSV quoting and type inference."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    rtrim,
    when,
    zeroifnull,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
# Group 1 captures the content between the quotes.
QUOTED_VALUE = rf'"({_QUOTED_TEXT})"'
# A quote is only special at the start of a field; elsewhere, as in 5" disk, it is a literal.
_VALUE = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\r]*+'
_REMAINING_VALUES = rf"(?:[,\r]{_VALUE})*+\z"

# Inferable types, narrowest first, each mapped to the types it can be widened to.
_WIDER_TYPES = {
    "int": ("bigint", "double"),
    "bigint": ("double",),
    "double": (),
    "date": ("timestamp",),
    "timestamp": (),
    "boolean": (),
}
_DOUBLE = r"\A(?:\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|Infinity)\s*+|-?Inf)\z"
_DATE = r"\d{4}-\d\d-\d\d"


def quoted(text: Column) -> Column:
    """Quote a string as a single CSV field, escaping embedded quotes."""
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))


def unquoted(content: Column) -> Column:
    """Unescape the doubled quotes in content captured by ``QUOTED_VALUE``."""
    return replace(content, lit('""'), lit('"'))


def opens_quoted_value(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & ~line.rlike(rf"\A{_VALUE}{_REMAINING_VALUES}")


def stays_in_quoted_value(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field also ends inside one."""
    return ~line.contains('"') | ~line.rlike(
        rf'\A{_QUOTED_TEXT}"[^,\r]*+{_REMAINING_VALUES}'
    )


def split_on_carriage_returns(text: Column) -> Column:
    """Split text into records, using only carriage returns outside quoted fields as delimiters."""
    trimmed = rtrim(text, lit("\r"))
    records = regexp_extract_all(text, lit(rf"(?!\r|\z){_VALUE}(?:,{_VALUE})*+"), 0)
    return when(trimmed.contains("\r"), records).otherwise(array(trimmed))


def infer_column_type(value: Column) -> Column:
    """Aggregate: infer the narrowest type that fits all values.

    Falls back to ``string`` if no type fits or there are no values. Each value maps to a bitmask of
    compatible types, so partial aggregates merge with a bitwise AND. Checks on length and first
    character limit which regexes are evaluated, usually to one or none.
    """
    bits = {name: 1 << i for i, name in enumerate(_WIDER_TYPES)}
    masks = {
        name: bits[name] + sum(map(bits.get, wider))
        for name, wider in _WIDER_TYPES.items()
    }

    def mask_if_castable(name: str) -> Column:
        return when(value.try_cast(name).isNotNull(), masks[name])

    integer_mask = coalesce(
        mask_if_castable("int"), mask_if_castable("bigint"), lit(masks["double"])
    )
    length = octet_length(value)
    # Whitespace, signs, the decimal point and digits all sort before the colon.
    maybe_numeric = (value < ":") | value.startswith("NaN") | value.startswith("Inf")
    is_date = (length == 10) & maybe_numeric & value.rlike(rf"\A{_DATE}\z")
    is_timestamp = (
        (length == 19) & maybe_numeric & value.rlike(rf"\A{_DATE}[T ][\d:]{{8}}\z")
    )
    common_mask = bit_and(
        when(is_date, zeroifnull(mask_if_castable("date")))
        .when(is_timestamp, zeroifnull(mask_if_castable("timestamp")))
        .when(
            maybe_numeric & ~value.contains(".") & value.rlike(r"\A[+-]?\d++\z"),
            integer_mask,
        )
        .when(maybe_numeric & value.rlike(_DOUBLE), masks["double"])
        .when(length.isin(4, 5) & value.rlike(r"\A(?i:true|false)\z"), masks["boolean"])
        .when(value != "", 0)
    )
    candidate_types = (
        when(common_mask.bitwiseAND(bit) > 0, name) for name, bit in bits.items()
    )
    return coalesce(*candidate_types, lit("string"))
