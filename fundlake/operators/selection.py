"""Portfolio fund selection by matching keywords against fund names."""

from __future__ import annotations

import logging

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from fundlake.functions.keywords import NameMatcher, name_trigrams, required_trigrams
from fundlake.operators.cleaning import deduplicate_listings
from fundlake.operators.dimensions import resolve_attribute
from fundlake.operators.frames import first_per_key, lookup, top_per_group
from fundlake.operators.tiles import compare_in_tiles
from fundlake.runtime import checkpoint, checkpoint_counting, register_pickle_by_value

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

UNIVERSE_SIZE = 5
UNDECIDED = "undecided"


def select_universes(
    requests: DataFrame,
    master: DataFrame,
    valid_prices: DataFrame,
    size: int = UNIVERSE_SIZE,
) -> DataFrame:
    """Select up to ``size`` funds for each request with a keyword list, numbered by ``position``.

    Name matches come first, ordered by keyword and then by master file order. Remaining positions
    fall back to the funds that appear first in the price file. Candidates are deduplicated by
    name, keeping the first in the master.

    If a position depends on a keyword match that timed out, the request's list is truncated there
    and ends with a row that has a null fund and ``source`` set to ``undecided``.
    """
    candidates = checkpoint(_get_candidate_funds(master))
    keyword_requests = requests.filter("fund_keywords IS NOT NULL")
    keywords = keyword_requests.select(
        "request_id", posexplode("fund_keywords").alias("choice", "keyword")
    )
    matches = first_matches(keywords, candidates, size)
    matched_funds = _shuffle_join(keywords, matches, "keyword").selectExpr(
        "request_id",
        "amfi_code",
        "fund_name",
        "false AS fallback",
        "choice",
        "place",
        UNDECIDED,
    )
    fallback_funds = (
        keyword_requests.withColumn(
            "top_ups", _first_priced_candidates(candidates, valid_prices, size).scalar()
        )
        .select("request_id", inline("top_ups"))
        .withColumns({"fallback": lit(True), "choice": lit(0), UNDECIDED: lit(False)})
    )
    request_candidates = (
        matched_funds.unionByName(fallback_funds)
        .groupBy("request_id", "amfi_code", "fund_name", UNDECIDED)
        .agg(F.min(struct("fallback", "choice", "place")).alias("priority"))
    )
    source = when(col(UNDECIDED), UNDECIDED).when(col("priority.fallback"), "fallback")
    preceding_window = (
        Window.partitionBy("request_id").orderBy("priority").rowsBetween(-size, -1)
    )
    return (
        top_per_group(request_candidates, ["request_id"], ["priority"], size)
        .withColumns(
            {
                "source": source.otherwise("keyword"),
                "doubts": count_if(UNDECIDED).over(preceding_window),
            }
        )
        .filter("doubts = 0")
        .select("request_id", "position", "amfi_code", "fund_name", "source")
    )


def first_matches(
    keywords: DataFrame, candidates: DataFrame, count: int, shard_size: int = 2000
) -> DataFrame:
    """Return the first ``count`` matching candidates by ``place`` for each distinct ``keyword``.

    A trigram inverted index avoids comparing every keyword with every name. Each alternative of a
    keyword uses its rarest required trigram as a blocking key and is only compared with names that
    contain it. No matches are lost, because an alternative with no required trigram uses a
    catch-all key that covers all names.

    If a keyword times out on a name, a warning is logged and an ``undecided`` row with a null fund
    is emitted at that name's ``place``. Matches after that row may be missing.
    """
    postings = candidates.withColumn(
        "trigram", explode(name_trigrams(col("fund_name")))
    )
    names_per_trigram = postings.groupBy("trigram").agg(
        F.count("*").alias("right_rows")
    )
    alternatives = arrow_udf(_required_trigrams, "array<array<string>>")("keyword")
    blocking_keys = checkpoint(
        keywords.select("keyword")
        .dropna()
        .distinct()
        .select(
            "keyword", posexplode_outer(alternatives).alias("alternative", "trigrams")
        )
        .withColumn("trigram", explode("trigrams"))
        .transform(_shuffle_join, names_per_trigram, "trigram", "left")
        .groupBy("keyword", "alternative")
        .agg(F.min(struct("right_rows", "trigram")).alias("rarest"))
        .select("keyword", "rarest.*")
        .filter("right_rows IS NOT NULL")
    )
    block_sizes = blocking_keys.groupBy("trigram", "right_rows").agg(
        F.count("*").alias("left_rows")
    )
    matches = compare_in_tiles(
        _shuffle_join(blocking_keys.drop("right_rows"), block_sizes, "trigram"),
        _shuffle_join(postings, block_sizes, "trigram"),
        "trigram",
        ("keyword", "amfi_code"),
        shard_size,
        lambda left, right: _match_tile(left, right, count),
        "amfi_code bigint, fund_name string, place bigint, keyword string, undecided boolean",
    )
    matches, timeout_count = checkpoint_counting(matches, col(UNDECIDED))
    if timeout_count:
        slow_keywords = matches.filter(UNDECIDED).select("keyword").distinct().take(10)
        log.warning(
            "Some keywords were too slow to decide, among them %s",
            [k for (k,) in slow_keywords],
        )
    sort_cols = ["place", UNDECIDED]
    return top_per_group(matches.distinct(), ["keyword"], sort_cols, count).drop(
        "position"
    )


def _shuffle_join(
    exploded: DataFrame, table: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join with a sort-merge hint so that neither side is broadcast.

    Spark's size estimate ignores the rows added by an explode, so it would otherwise collect all
    name trigrams or all request keywords on the driver for a broadcast.
    """
    return lookup(exploded.hint("merge"), table, on, how)


def _get_candidate_funds(master: DataFrame) -> DataFrame:
    funds = deduplicate_listings(
        master, resolve_attribute(master, "fund_name"), col("line_no").alias("place")
    )
    return first_per_key(funds, ["fund_name"], "place")


def _first_priced_candidates(
    candidates: DataFrame, valid_prices: DataFrame, count: int
) -> DataFrame:
    """Return one row with an array of the first ``count`` candidates to appear in the price file."""
    first_lines = valid_prices.groupBy("amfi_code").agg(F.min("line_no").alias("place"))
    priced_candidates = candidates.drop("place").join(
        first_lines.hint("merge"), "amfi_code"
    )
    first_candidates = priced_candidates.orderBy("place").limit(count)
    return first_candidates.agg(collect_list(struct("amfi_code", "fund_name", "place")))


def _required_trigrams(keywords: pa.Array) -> pa.Array:
    trigrams = [required_trigrams(keyword) for keyword in keywords.to_pylist()]
    return pa.array(trigrams, pa.list_(pa.list_(pa.string())))


def _match_tile(keywords: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    """Return each keyword's first ``count`` matches, plus a row with a null fund on timeout."""
    candidates = candidates.sort_by("place")
    matcher = NameMatcher(candidates["fund_name"].to_pylist())
    indices, matched_keywords, timed_out = [], [], []
    for keyword in keywords["keyword"].to_pylist():
        result = matcher.first_matches(keyword, count)
        for index in (
            result.places
            if result.undecided is None
            else [*result.places, result.undecided]
        ):
            indices.append(index)
            matched_keywords.append(keyword)
            timed_out.append(index == result.undecided)
    indices = pa.array(indices, pa.int64())
    timed_out = pa.array(timed_out, pa.bool_())
    funds = candidates.take(pc.if_else(timed_out, None, indices))
    return pa.table(
        {
            "amfi_code": funds["amfi_code"],
            "fund_name": funds["fund_name"],
            "place": candidates["place"].take(indices),
            "keyword": pa.array(matched_keywords, pa.string()),
            UNDECIDED: timed_out,
        }
    )
