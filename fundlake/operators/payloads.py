"""Parse price service responses: JSON payloads that each hold one scheme's full price history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    exists,
    from_json,
    get,
    lit,
    max_by,
    posexplode,
    sha2,
    size,
    struct,
    when,
)

from fundlake.functions.parsing import parse_day_first_date, parse_number
from fundlake.operators.frames import first_per_key, with_columns_no_pushdown

_ENVELOPE_SCHEMA = "body array<struct<data: array<struct<date: string, nav: string>>, seal: string>>, error string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Replace ``body`` with its parsed ``history`` and a ``problem`` code, null if it is valid.

    A payload is valid if the request succeeded and the body is a well-formed JSON object whose
    ``data`` is a non-empty array of objects.
    """
    # Spark ignores trailing content after the first JSON value. To detect it, require a sentinel
    # directly after the body. The sentinel is the body's own hash, so the body cannot spoof it.
    body_hash = sha2("body", 256)
    envelope = concat(
        lit('{"body":['), "body", lit(',{"seal":"'), body_hash, lit('"}]}')
    )
    parsed = with_columns_no_pushdown(
        payloads,
        {
            "body": from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
            "seal": body_hash,
        },
    )
    history = get("body.body", 0)["data"]
    hash_matches = get("body.body", 1)["seal"].eqNullSafe(col("seal"))
    is_malformed = col("body.error").isNotNull() | ~hash_matches
    failure_reason = (
        when(~col("status_code").eqNullSafe(200), "request_failed")
        .when(
            is_malformed | exists(history, lambda entry: entry.isNull()),
            "unreadable_body",
        )
        .when(history.isNull() | (size(history) == 0), "no_data")
    )
    return parsed.withColumns({"history": history, "problem": failure_reason}).drop(
        "body", "seal"
    )


def fetch_order_key() -> Column:
    """Return a sort key that orders payloads by fetch time, breaking ties by fetch ID."""
    return struct("fetched_at", "fetch_id")


def get_latest_valid_payloads(parsed: DataFrame) -> DataFrame:
    """Return the latest valid payload for each scheme."""
    return newest(parsed.filter("problem IS NULL"))


def newest(valid_payloads: DataFrame) -> DataFrame:
    """Return the latest payload for each scheme."""
    payload = struct("fetch_id", "scheme_name", "fetched_at", "history")
    return (
        valid_payloads.groupBy("scheme_code")
        .agg(max_by(payload, fetch_order_key()).alias("newest"))
        .select("scheme_code", "newest.*")
    )


def explode_history(valid_payloads: DataFrame) -> DataFrame:
    """Explode ``history`` into rows with a 1-based ``position``, leaving values as raw strings."""
    exploded = valid_payloads.select(
        "fetch_id",
        "scheme_code",
        "scheme_name",
        posexplode("history").alias("index", "day"),
    )
    return exploded.selectExpr(
        "fetch_id",
        "index + 1 AS position",
        "scheme_code",
        "scheme_name",
        "day.date",
        "day.nav",
    )


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate payloads by ``fetch_id`` and return the history rows of the valid ones."""
    parsed = parse_payloads(payloads.dropDuplicates(["fetch_id"]))
    return explode_history(parsed.filter("problem IS NULL"))


def summarise_fetches(payloads: DataFrame) -> DataFrame:
    """Return each scheme's fetch counts by outcome and the ID of its latest valid fetch."""
    failure_reason = col("problem")
    return (
        parse_payloads(payloads.dropDuplicates(["fetch_id"]))
        .groupBy("scheme_code")
        .agg(
            count("*").alias("fetches"),
            count_if(failure_reason.isNull()).alias("usable"),
            count_if(failure_reason == "request_failed").alias("failed_requests"),
            count_if(failure_reason != "request_failed").alias("bad_bodies"),
            max_by("fetch_id", when(failure_reason.isNull(), fetch_order_key())).alias(
                "current_fetch_id"
            ),
        )
    )


def fetched_prices(histories: DataFrame, *keys: str) -> DataFrame:
    """Clean :func:`history_rows` into ``(amfi_code, date, nav)``.

    There must be one history per scheme, or per scheme and further ``keys``, which are then kept.
    """
    typed = with_columns_no_pushdown(
        histories.selectExpr(
            "scheme_code AS amfi_code", *keys, "position", "date", "nav"
        ),
        {"date": parse_day_first_date(col("date")), "nav": parse_number(col("nav"))},
    )
    valid = typed.filter("amfi_code IS NOT NULL AND date IS NOT NULL AND nav > 0")
    return first_per_key(valid, ["amfi_code", *keys, "date"], "position").drop(
        "position"
    )
