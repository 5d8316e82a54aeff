"""Tests for ranking and composite scores."""

import random

import pandas as pd
from pyspark.sql.functions import col
from pytest import approx

from fundlake.operators import ranking, scoring
from fundlake.settings import ScoreWeights
from tests.comparing import tuples, values

METRICS_SCHEMA = (
    "amfi_code long, peers string, cagr_3y double, sharpe_ratio double, alpha double, "
    "expense_ratio double, max_drawdown double"
)


def generate_edge_case_values(count):
    """Generate floats with ties, signed zeros, near-equal values and extreme magnitudes."""
    rng = random.Random(3)
    edge_cases = [
        0.0,
        -0.0,
        1.0,
        1.0000001,
        -1.0,
        1e-10,
        -1e-10,
        1e15,
        -1e15,
        float("inf"),
    ]
    return [
        rng.choice([rng.choice(edge_cases), round(rng.gauss(0, 9), 3)])
        for _ in range(count)
    ]


def test_ties_get_average_rank_and_nulls_are_unranked(frame):
    df = frame(
        list(enumerate([3.0, 3 + 1e-13, 1.0, None, 5.0])), "id long, value double"
    )
    ranked_df = ranking.average_ranks(
        df, "id", {"up": col("value"), "down": -col("value")}
    )
    assert tuples(ranked_df, "up", "down") == [
        (2.5, 2.5),
        (2.5, 2.5),
        (1, 4),
        (None, None),
        (4, 1),
    ]


def test_bucketed_ranks_and_row_numbers_match_pandas(frame):
    pandas_df = pd.DataFrame(
        {
            "id": range(-300_000, 300_000, 1000),
            "team": [*"aab"] * 200,
            "x": generate_edge_case_values(600),
        }
    )
    df = frame(
        list(pandas_df.itertuples(index=False)), "id long, team string, x double"
    )
    by_team = pandas_df.groupby("team").x
    ranked_df = ranking.with_average_rank(df, "rank", col("x"), ["team"])
    assert values(ranked_df, "rank") == by_team.rank().tolist()
    numbered_df = ranking.with_row_numbers(df, "place", col("x"), "id", ["team"])
    assert values(numbered_df, "place") == by_team.rank(method="first").tolist()


def test_scores_within_peer_groups(frame):
    metrics_df = frame(
        [
            (1, "a", 0.3, 2.0, 0.1, 0.5, -0.1),
            (2, "a", 0.2, 1.0, 0.2, 1.0, -0.3),
            (3, "a", 0.1, None, 0.0, 2.0, -0.2),
            (4, "alone", 0.1, None, None, None, 0.0),
        ],
        METRICS_SCHEMA,
    )
    scored_df = scoring.with_scores(metrics_df, within=["peers"])
    columns = ("peer_count", "weighted_rank_sum", "composite_score", "composite_rank")
    assert tuples(scored_df, *columns) == [
        approx((3, 1.2, 90, 1)),
        approx((3, 1.9, 55, 2)),
        (3, None, None, None),
        (1, None, 100, 1),
    ]


def test_score_weights_determine_ranking(frame):
    metrics_df = frame(
        [(1, "", 0.3, 2.0, 0.1, 0.5, -0.1), (2, "", 0.2, 1.0, 0.2, 1.0, -0.3)],
        METRICS_SCHEMA,
    )
    only_alpha = ScoreWeights(
        return_3y=0, sharpe=0, alpha=1, expense_ratio=0, max_drawdown=0
    )
    assert values(scoring.with_scores(metrics_df, only_alpha), "composite_score") == [
        0,
        100,
    ]


def test_top_funds_break_ties_by_code_and_sort_null_scores_last(frame):
    scores = {1: None, 2: None, 3: 50.0, 4: 50 + 1e-13, 5: 80.0}
    scorecard_df = frame(
        [(code, "name", score, 1.0) for code, score in scores.items()],
        "amfi_code long, fund_name string, composite_score double, composite_rank double",
    )
    assert values(scoring.get_top_funds(scorecard_df, 4), "amfi_code") == [5, 3, 4, 1]
