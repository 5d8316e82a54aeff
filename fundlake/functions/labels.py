"""Allowed values for categorical columns, and expressions that normalise free text to them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fundlake.functions.parsing import padded

# Allowed values for transaction type, KYC status and fund risk level.
SIP, LUMPSUM, REDEMPTION = TRANSACTION_TYPES = ("SIP", "Lumpsum", "Redemption")
KYC_STATUSES = ("Verified", "Pending", "Failed")
RISK_LEVELS = ("Low", "Moderate", "Moderately High", "High", "Very High")


def normalize_transaction_type(text: Column) -> Column:
    """Match SIP or Redemption, ignoring case and padding; other values and nulls become Lumpsum."""
    return (
        when(text.isin(*TRANSACTION_TYPES), text)
        .when(text.rlike(padded("(?i:sip)")), SIP)
        .when(text.rlike(padded("(?i:redemption|redeem)")), REDEMPTION)
        .otherwise(LUMPSUM)
    )


def normalize_kyc_status(text: Column) -> Column:
    """Match a known KYC status case-sensitively, ignoring padding; other values become Pending."""
    return (
        when(text.isin(*KYC_STATUSES), text)
        .when(text.rlike(padded("Verified")), "Verified")
        .when(text.rlike(padded("Failed")), "Failed")
        .otherwise("Pending")
    )


def normalize_risk_appetite(text: Column) -> Column:
    """Match Low or High, ignoring case and padding; other values become Moderate."""
    return (
        when(text.rlike(padded("(?i:low)")), "Low")
        .when(text.rlike(padded("(?i:high)")), "High")
        .otherwise("Moderate")
    )


def is_transaction_type(*types: str) -> Column:
    """Check whether a cleaned transaction has one of the given types."""
    return col("transaction_type").isin(*types)


def sum_amount_for_types(*types: str) -> Column:
    """Aggregate: sum ``amount`` for the given transaction types, or 0 if the group has none."""
    return F.sum(when(is_transaction_type(*types), col("amount")).otherwise(0.0))


def totals_by_type() -> list[Column]:
    """Return the ``sip_amount``, ``lumpsum_amount`` and ``redemption_amount`` aggregates."""
    return [
        sum_amount_for_types(txn_type).alias(f"{txn_type.lower()}_amount")
        for txn_type in TRANSACTION_TYPES
    ]
