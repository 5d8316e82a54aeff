"""Fund similarity, clustering, predictions and personalised recommendations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fundlake.jobs.inputs import Inputs
from fundlake.models import clusters, lapses, recommendations, risk_levels
from fundlake.operators import similarity
from fundlake.plans.defaults import AS_OF, TRAINING_CUTOFF


def approx_correlated_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fund's five most correlated peers over the last year by approximate search."""
    return similarity.find_correlated_funds(Inputs(spark, data_dir).panel())


def fund_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster funds into five peer groups by return, volatility and drawdown."""
    return clusters.cluster_funds_by_risk(Inputs(spark, data_dir).panel())


def risk_level_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each fund's risk level from its prices and return it with the stated level."""
    inputs = Inputs(spark, data_dir)
    return risk_levels.predict_risk_levels(inputs.returns(), inputs.funds())


def sip_lapse_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = TRAINING_CUTOFF,
    outcome_date: dt.date = AS_OF,
) -> DataFrame:
    """Return the lapse probability and actual outcome for each investor active at the cutoff."""
    return lapses.predict_lapses(
        Inputs(spark, data_dir).transactions(), cutoff, outcome_date
    )


def personalised_fund_recommendations(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend three funds per investor, excluding those they had bought by the cutoff."""
    inputs = Inputs(spark, data_dir)
    return recommendations.recommend_from_purchases(
        inputs.transactions(), inputs.funds(), cutoff
    )
