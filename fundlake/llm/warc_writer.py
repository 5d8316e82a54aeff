"""Write web pages as WARC 1.1 records, deduplicating large payloads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    when,
)

from fundlake.operators.frames import join_lookup

_CRLF = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_page_records(
    pages_df: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Build one ``record`` per page (``page_id``, ``url``, ``html``), dated ``captured_at``.

    The payload is the UTF-8 encoded HTML. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the one with the largest ID becomes a response and the others become
    revisits that refer to it. The ID is stored in the ``Page-ID`` header.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Line breaks, tabs
    and spaces in URLs are percent-encoded. Null IDs sort lowest. Rows that tie for the largest ID
    are all responses. Other columns are ignored, and empty input gives an empty result.
    """
    payload = coalesce("html", lit(""))
    payloads_df = pages_df.select(
        "page_id",
        _escape_url(coalesce("url", lit("about:blank"))).alias("url"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    duplicates_df = (
        payloads_df.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    return join_lookup(payloads_df, duplicates_df, "digest", "left").select(
        _format_record(warc_date).alias("record")
    )


def write_gzip_streams(records_df: DataFrame, output_dir: str) -> None:
    """Write records to a new directory, one gzip stream per partition, using fast compression.

    These files are not splittable or seekable; use ``warc.normalise_archives`` to convert them.
    """
    options = {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "lineSep": 2 * _CRLF,
    }
    records_df.select("record").write.options(**options).format("text").save(output_dir)


def _format_record(warc_date: str) -> Column:
    """Format a WARC record without its two trailing CRLFs."""
    original_id = col("original_id")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(col("page_id"))
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": octet_length("payload"),
        },
    )
    body = when(is_revisit, "").otherwise(col("payload"))
    warc_header = _format_header_block(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id(col("page_id")),
            "WARC-Date": lit(warc_date),
            "WARC-Target-URI": col("url"),
            "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
            "WARC-Refers-To": when(is_revisit, _record_id(original_id)),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "Page-ID": col("page_id"),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_header) + octet_length(body),
        },
    )
    return concat(warc_header, http_header, body)


def _format_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block with its trailing blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(_CRLF, lit(first_line), *lines, lit(_CRLF))


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID from the page ID and payload digest, stable across task retries."""
    hex_digest = md5(concat_ws(":", page_id.cast("string"), "digest"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_url(url: Column) -> Column:
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return url
