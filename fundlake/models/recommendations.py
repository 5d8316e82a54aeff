"""Item-to-item fund recommendations based on investors' purchase sequences.

Two funds count as a co-purchase when an investor bought them consecutively. The number of pairs is
linear in an investor's holdings, whereas pairing all holdings would be quadratic. Recommendations
are seeded from the investor's least popular holding, the strongest signal of their preferences.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lag, min_by, struct

from fundlake.functions.labels import REDEMPTION, is_transaction_type
from fundlake.operators.frames import lookup, top_per_group, union_all
from fundlake.operators.ranking import with_row_numbers
from fundlake.runtime import checkpoint

# Total weight of the popularity prior, in co-purchases, split across funds by buyer count.
PRIOR_LINKS = 20

# Every investor joins to the top of the popularity ranking, so salt the join key to avoid skew.
_POPULAR_SALT_BUCKETS = 64


def recommend_from_purchases(
    transactions: DataFrame, funds: DataFrame, cutoff: dt.date, top_n: int = 3
) -> DataFrame:
    """Recommend the ``top_n`` listed funds that each investor had not bought by ``cutoff``.

    Returns ``(investor_id, position, amfi_code, score)``. The score is the fund's co-purchase count
    with the investor's least popular holding plus its popularity prior. For an investor with ``n``
    holdings, only the first ``n + top_n`` entries of the co-purchase and popularity rankings can
    qualify, so limiting candidates to those still gives the exact result.
    """
    holdings = checkpoint(_first_purchases(transactions, funds, cutoff))
    prior = count("*") * (PRIOR_LINKS / max(holdings.count(), 1))
    popularity = checkpoint(holdings.groupBy("amfi_code").agg(prior.alias("prior")))
    investors = (
        lookup(holdings, popularity, "amfi_code")
        .groupBy("investor_id")
        .agg(
            min_by("amfi_code", struct("prior", "amfi_code")).alias("rarest"),
            (count("*") + top_n).alias("depth"),
        )
    )
    related = lookup(_count_copurchases(holdings), popularity, "amfi_code").selectExpr(
        "origin AS rarest", "amfi_code", "links + prior AS score"
    )
    related = with_row_numbers(
        checkpoint(related), "place", -col("score"), "amfi_code", ["rarest"]
    )
    popular = with_row_numbers(
        popularity.toDF("amfi_code", "score"), "place", -col("score"), "amfi_code", []
    )
    popular = popular.withColumn(
        "copy", expr(f"explode(sequence(0, {_POPULAR_SALT_BUCKETS - 1}))")
    )
    candidate_keys = investors.selectExpr(
        "*",
        f"pmod(hash(investor_id), {_POPULAR_SALT_BUCKETS}) AS copy",
        "explode(sequence(1, depth)) AS place",
    )
    candidate_dfs = (
        lookup(candidate_keys, related, ["rarest", "place"]),
        lookup(candidate_keys, popular, ["copy", "place"]),
    )
    candidates = (
        union_all(
            df.select("investor_id", "amfi_code", "score") for df in candidate_dfs
        )
        .groupBy("investor_id", "amfi_code")
        .agg(F.max("score").alias("score"))
        .join(holdings, ["investor_id", "amfi_code"], "left_anti")
    )
    recommendations = top_per_group(
        candidates, ["investor_id"], [desc("score"), "amfi_code"], top_n
    )
    return recommendations.select("investor_id", "position", "amfi_code", "score")


def _first_purchases(
    transactions: DataFrame, funds: DataFrame, cutoff: dt.date
) -> DataFrame:
    is_eligible_purchase = ~is_transaction_type(REDEMPTION) & (
        col("transaction_date") <= cutoff
    )
    return (
        transactions.filter(is_eligible_purchase & col("investor_id").isNotNull())
        .groupBy("investor_id", "amfi_code")
        .agg(F.min("transaction_date").alias("first_date"))
        .transform(lookup, funds.select("amfi_code"), "amfi_code")
    )


def _count_copurchases(holdings: DataFrame) -> DataFrame:
    """Return ``(origin, amfi_code, links)``, counting consecutive purchases in either order."""
    previous_fund = lag("amfi_code").over(
        Window.partitionBy("investor_id").orderBy("first_date", "amfi_code")
    )
    return (
        holdings.withColumn("previous", previous_fund)
        .filter("previous IS NOT NULL")
        .selectExpr(
            "stack(2, previous, amfi_code, amfi_code, previous) AS (origin, amfi_code)"
        )
        .groupBy("origin", "amfi_code")
        .agg(count("*").alias("links"))
    )
