"""Tests that models beat simple baselines on held-out data and have no look-ahead bias."""

import datetime as dt
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from pytest import approx

from fundlake.functions.labels import RISK_LEVELS
from fundlake.jobs.inputs import Inputs
from fundlake.models import clusters, lapses, recommendations, risk_levels
from fundlake.plans.defaults import AS_OF, TRAINING_CUTOFF
from tests.comparing import assert_same_rows, run_named_sql, values


def get_eligible_funds(data_dir):
    summary = run_named_sql("return_summary", data_dir).to_pandas()
    return summary[summary.observations >= 30].set_index("amfi_code").sort_index()


@pytest.mark.answers("fund_risk_clusters")
@pytest.mark.parametrize("tables", ["market", "sf0.01"])
def test_cluster_inertia_is_no_worse_than_volatility_quintiles(
    answer, data_dirs, tables
):
    funds = (
        answer("fund_risk_clusters", tables)
        .to_pandas()
        .set_index("amfi_code")
        .sort_index()
    )
    summary = get_eligible_funds(data_dirs[tables])
    drawdowns = (
        run_named_sql("max_drawdown", data_dirs[tables])
        .to_pandas()
        .set_index("amfi_code")
    )
    assert list(funds.index) == list(summary.index)
    assert list(funds.annual_return) == approx(list(summary.mean_return * 252))
    assert list(funds.volatility) == approx(list(summary.std_return * np.sqrt(252)))
    assert list(funds.max_drawdown) == approx(list(drawdowns.max_drawdown[funds.index]))

    features = funds.drop(columns="cluster")
    points = (features - features.mean()) / features.std()

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(funds.cluster).mean()
    nearest = points.apply(
        lambda point: ((centroids - point) ** 2).sum(axis=1).idxmin(), axis=1
    )
    assert set(funds.cluster) == set(range(5))
    assert (nearest == funds.cluster).all()
    quintiles = pd.qcut(funds.volatility.rank(method="first"), 5, labels=False)
    assert compute_inertia(funds.cluster) <= compute_inertia(quintiles)


@pytest.mark.answers("fund_risk_clusters")
def test_clusters_are_independent_of_partitioning(spark, answer, market_dir):
    daily_df = Inputs(spark, market_dir).panel().repartition(3, "amfi_code")
    assert_same_rows(
        clusters.cluster_funds_by_risk(daily_df), answer("fund_risk_clusters")
    )


def test_funds_with_identical_features_share_cluster_in_small_dataset(frame):
    scales = [0.0, 0.0, 0.01]
    rows = [
        (code, scale * day, -scale)
        for code, scale in enumerate(scales)
        for day in range(30)
    ]
    daily_df = frame(rows, "amfi_code long, daily_return double, drawdown double")
    first, second, third = values(clusters.cluster_funds_by_risk(daily_df), "cluster")
    assert first == second != third


@pytest.mark.answers("risk_level_prediction", "sf0.01")
def test_risk_level_prediction_beats_majority_class_baseline(answer, data_dirs):
    funds = answer("risk_level_prediction", "sf0.01").to_pandas()
    assert sorted(funds.amfi_code) == list(
        get_eligible_funds(data_dirs["sf0.01"]).index
    )
    assert funds.predicted_level.isin(RISK_LEVELS).all()
    labelled = funds.dropna()
    accuracy = (labelled.stated_level == labelled.predicted_level).mean()
    assert accuracy >= labelled.stated_level.value_counts(normalize=True).max() + 0.1


@pytest.mark.parametrize(
    ("labels", "predictions"),
    [
        (["Low", "Low", "High", "high"], ["Low", "Low", "Low", "High"]),
        (["Low", None, None, "Unknown"], [None, "Low", "Low", "Low"]),
        (["Unknown"] * 4, [None] * 4),
    ],
)
def test_risk_level_prediction_has_no_label_leakage(frame, labels, predictions):
    scales = [0.0, 0.0001, 0.01, 0.011]
    returns = [
        (code, scale * (-1) ** day)
        for code, scale in enumerate(scales)
        for day in range(30)
    ]
    predicted_df = risk_levels.predict_risk_levels(
        frame(returns, "amfi_code long, daily_return double"),
        frame(list(enumerate(labels)), "amfi_code long, risk_level string"),
    )
    assert values(predicted_df, "predicted_level") == predictions


@pytest.mark.answers("sip_lapse_prediction")
@pytest.mark.parametrize("tables", ["market", "sf0.01"])
def test_lapse_prediction_covers_active_investors(answer, data_dirs, tables):
    sips = run_named_sql("sips", data_dirs[tables]).to_pandas()

    def get_payment_status(as_of):
        dates = (
            sips[sips.transaction_date <= as_of].groupby("investor_id").transaction_date
        )
        return dates.size(), dates.max() <= as_of - dt.timedelta(45)

    payment_counts, is_lapsed = get_payment_status(TRAINING_CUTOFF)
    active_investors = payment_counts.index[(payment_counts >= 3) & ~is_lapsed]
    predictions = (
        answer("sip_lapse_prediction", tables).to_pandas().set_index("investor_id")
    )
    assert (
        predictions.lapsed.to_dict()
        == get_payment_status(AS_OF)[1][active_investors].to_dict()
    )
    assert predictions.lapse_probability.between(0, 1).all()


@pytest.mark.answers("sip_lapse_prediction", "sf0.01")
def test_lapse_prediction_meets_auc_threshold(answer):
    predictions = answer("sip_lapse_prediction", "sf0.01").to_pandas()
    ranks = predictions.lapse_probability.rank()[predictions.lapsed]
    roc_auc = (ranks.mean() - (len(ranks) + 1) / 2) / (~predictions.lapsed).sum()
    assert roc_auc >= 0.7


@pytest.mark.answers("sip_lapse_prediction", "sf0.01")
def test_lapse_probability_ignores_transactions_after_cutoff(spark, answer, data_dirs):
    transactions_df = Inputs(spark, data_dirs["sf0.01"]).transactions()
    training_df = transactions_df.where(col("transaction_date") <= TRAINING_CUTOFF)
    assert_same_rows(
        lapses.predict_lapses(training_df, TRAINING_CUTOFF, AS_OF).drop("lapsed"),
        answer("sip_lapse_prediction", "sf0.01").drop_columns("lapsed"),
    )


def split_first_purchases(data_dir):
    """Split each investor's first purchases of listed funds into train and test at the cutoff."""
    txns = run_named_sql("clean_transactions", data_dir).to_pandas(date_as_object=False)
    listed_codes = run_named_sql("build_dim_fund", data_dir)["amfi_code"].to_pylist()
    purchases = txns[
        (txns.transaction_type != "Redemption") & txns.amfi_code.isin(listed_codes)
    ]
    first_purchases = purchases.groupby(
        ["investor_id", "amfi_code"], as_index=False
    ).transaction_date.min()
    first_purchases = first_purchases.sort_values(["transaction_date", "amfi_code"])
    is_train = first_purchases.transaction_date <= pd.Timestamp(TRAINING_CUTOFF)
    splits = (first_purchases[is_train], first_purchases[~is_train])
    return [split.groupby("investor_id").amfi_code.agg(list) for split in splits]


def get_recommendations_by_investor(result):
    return (
        result.to_pandas()
        .sort_values("position")
        .groupby("investor_id")
        .amfi_code.agg(list)
    )


@pytest.mark.answers("personalised_fund_recommendations")
@pytest.mark.parametrize("tables", ["market", "sf0.01"])
def test_recommendations_match_brute_force_scoring(answer, data_dirs, tables):
    baskets, _ = split_first_purchases(data_dirs[tables])
    buyer_counts = baskets.explode().value_counts()
    prior = (
        buyer_counts * (recommendations.PRIOR_LINKS / buyer_counts.sum())
    ).to_dict()
    pair_counts = Counter(
        frozenset(pair) for basket in baskets for pair in pairwise(basket)
    )
    expected = {}
    for investor, basket in baskets.items():
        _, rarest = min((prior[code], code) for code in basket)
        candidates = prior.keys() - basket
        if scores := sorted(
            (-pair_counts[frozenset((rarest, c))] - prior[c], c) for c in candidates
        ):
            expected[investor] = [code for _, code in scores[:3]]
    assert (
        get_recommendations_by_investor(
            answer("personalised_fund_recommendations", tables)
        ).to_dict()
        == expected
    )


@pytest.mark.answers("personalised_fund_recommendations", "sf0.1")
def test_recommendations_beat_popularity_baseline(answer, data_dirs):
    baskets, holdout = split_first_purchases(data_dirs["sf0.1"])
    popular = list(baskets.explode().value_counts().index)
    recommended = get_recommendations_by_investor(
        answer("personalised_fund_recommendations", "sf0.1")
    )
    hits = baseline_hits = 0
    for investor, purchases in holdout[holdout.index.isin(baskets.index)].items():
        hits += not set(purchases).isdisjoint(recommended[investor])
        held = set(baskets[investor])
        baseline_hits += not set(purchases).isdisjoint(
            [c for c in popular if c not in held][:3]
        )
    assert hits > 1.5 * baseline_hits
