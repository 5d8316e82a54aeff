"""Predict which active investors are about to stop their recurring (SIP) payments."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    expr,
    greatest,
    lit,
    rint,
    when,
)

from fundlake.models.training import assemble_features, repartition_deterministically
from fundlake.operators.investors import DEFAULT_RULES, SipRules, filter_identified_sips
from fundlake.runtime import checkpoint

_DAYS_PER_MONTH = 365.25 / 12

# Point-in-time investor features, as SQL expressions over the snapshot columns.
_FEATURES = (
    "idle_days",
    "CAST(idle_days > 31 AS int)",
    "ln(sips)",
    "log1p(tenure_days)",
    "log1p(sips_in_quarter)",
    "log1p(sips_in_half_year)",
    "log1p(paying_plans)",
    "ln((missed_months + 0.5) / (missed_months + sips + 5))",
)

# Round the fitted coefficients, as non-deterministic task order affects their last digits.
_COEFFICIENT_DECIMALS = 6


def predict_lapses(
    transactions_df: DataFrame,
    cutoff: dt.date,
    outcome_date: dt.date,
    rules: SipRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict whether regular investors active at ``cutoff`` will be lapsed on ``outcome_date``.

    A logistic regression is trained on a snapshot from one horizon earlier, whose labels were
    known by ``cutoff``. Later transactions are only used for ``lapsed``, the actual outcome against
    which ``lapse_probability`` can be evaluated.
    """
    horizon = outcome_date - cutoff
    if horizon.days <= 0:
        raise ValueError("outcome_date must be after cutoff")
    snapshots_df = checkpoint(
        _build_snapshots(
            filter_identified_sips(transactions_df),
            [cutoff - horizon, cutoff],
            horizon.days,
            rules,
        )
    )
    probability = _fit_lapse_model(snapshots_df.filter(col("day") < cutoff))
    return snapshots_df.filter(col("day") == cutoff).select(
        "investor_id", "lapsed", probability.alias("lapse_probability")
    )


def _build_snapshots(
    sips_df: DataFrame,
    snapshot_dates: list[dt.date],
    horizon_days: int,
    rules: SipRules,
) -> DataFrame:
    """Snapshot active investors on each date, labelled with the outcome ``horizon_days`` later."""
    age_days = datediff("day", "transaction_date")
    observed_age_days = when(age_days >= 0, age_days)
    plans_df = (
        sips_df.withColumn("day", explode(lit(snapshot_dates)))
        .filter(age_days >= -horizon_days)
        .groupBy("day", "investor_id", "amfi_code")
        .agg(
            count(observed_age_days).alias("sips"),
            F.min(observed_age_days).alias("idle_days"),
            F.max(observed_age_days).alias("tenure_days"),
            count_if(observed_age_days < 91).alias("sips_in_quarter"),
            count_if(observed_age_days < 182).alias("sips_in_half_year"),
            F.min(age_days + horizon_days).alias("idle_days_later"),
        )
    )
    months_due = rint((col("tenure_days") - col("idle_days")) / _DAYS_PER_MONTH) + 1
    return (
        plans_df.groupBy("day", "investor_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("sips", "sips_in_quarter", "sips_in_half_year")
            ),
            F.min("idle_days").alias("idle_days"),
            F.max("tenure_days").alias("tenure_days"),
            count_if(col("idle_days") <= 31).alias("paying_plans"),
            F.sum(greatest(months_due - col("sips"), lit(0))).alias("missed_months"),
            (F.min("idle_days_later") >= rules.lapse_days).alias("lapsed"),
        )
        .filter(
            (col("sips") >= rules.lapse_min_sips)
            & (col("idle_days") < rules.lapse_days)
        )
    )


def _fit_lapse_model(history_df: DataFrame) -> Column:
    """Fit a logistic regression and return the lapse probability as a column expression.

    Falls back to the smoothed base rate if the training data has fewer than two classes.
    """
    investor_count, lapse_count = history_df.agg(count("*"), count_if("lapsed")).first()
    if lapse_count in (0, investor_count):
        return lit((lapse_count + 1) / (investor_count + 2))
    features = [expr(feature) for feature in _FEATURES]
    training_df = repartition_deterministically(
        history_df, "investor_id", investor_count
    ).select(assemble_features(features), col("lapsed").cast("double").alias("label"))
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(training_df)
    intercept = round(model.intercept, _COEFFICIENT_DECIMALS)
    coefficients = model.coefficients.toArray().round(_COEFFICIENT_DECIMALS).tolist()
    log_odds = intercept + sum(
        feature * coef for feature, coef in zip(features, coefficients)
    )
    return 1 / (1 + exp(-log_odds))
