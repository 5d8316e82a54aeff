"""Detect and correct decimal-point errors and unit splits in published prices.

There is at most one price per fund and day, so window partitions are bounded by the date range.
All windows share one shuffle by fund.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    datediff,
    desc,
    lag,
    last,
    lead,
    lit,
    product,
    shiftright,
    size,
    sort_array,
    when,
)

from fundlake.operators.panel import date_window

SLIP = "slip"
SPLIT = "split"
UNCONFIRMED = "unconfirmed"
GAP = "gap"
# A change by more than this factor between consecutive prices is not a plausible market move.
JUMP_THRESHOLD = 1.5
GAP_DAYS = 30

# Number of prices on each side of the current row in the centred rolling median.
_MEDIAN_HALF_WINDOW = 5


def detect_price_anomalies(
    prices: DataFrame, jump_factor: float = JUMP_THRESHOLD, gap_days: int = GAP_DAYS
) -> DataFrame:
    """Return anomalous prices that should be reviewed before relying on a fund's metrics.

    A ``slip`` is an isolated outlier, such as a decimal-point error, more than ``jump_factor``
    times higher or lower than both adjacent prices and the rolling median. ``ratio`` compares a
    price with the last non-slip price. Any other price with a ratio that extreme is a unit
    ``split``, or ``unconfirmed`` if there is no later price to distinguish the two. A price more
    than ``gap_days`` after the previous one is a ``gap``.
    """
    anomalies = _flag_anomalies(prices, jump_factor, gap_days).filter(
        "anomaly IS NOT NULL"
    )
    return anomalies.select(
        "amfi_code",
        "date",
        "anomaly",
        "nav",
        "previous_nav",
        "ratio",
        "days_since_previous",
    )


def repair_prices(prices: DataFrame, jump_factor: float = JUMP_THRESHOLD) -> DataFrame:
    """Add an ``adjusted_nav`` whose return is 0 on the date of each slip and split.

    A price is ``rescaled`` by its ``split_factor``, the product of the ratios of all later splits,
    so a fund's last price is always ``kept``. A slip is ``replaced`` by the last non-slip price.
    """
    following_window = Window.partitionBy("amfi_code").orderBy(desc("date"))
    following_window = following_window.rowsBetween(Window.unboundedPreceding, -1)
    anomaly = col("anomaly")
    split_product = product(when(anomaly == SPLIT, col("ratio"))).over(following_window)
    split_factor = coalesce(split_product, lit(1.0))
    corrected_nav = when(anomaly == SLIP, col("level")).otherwise(col("nav"))
    action = when(anomaly == SLIP, "replaced").when(
        split_product.isNotNull(), "rescaled"
    )
    return _flag_anomalies(prices, jump_factor, GAP_DAYS).select(
        "amfi_code",
        "date",
        "nav",
        split_factor.alias("split_factor"),
        (corrected_nav * split_factor).alias("adjusted_nav"),
        action.otherwise("kept").alias("action"),
    )


def _flag_anomalies(prices: DataFrame, jump_factor: float, gap_days: int) -> DataFrame:
    """Add the :func:`detect_price_anomalies` columns and ``level``, the last non-slip price."""
    nav = col("nav")
    fund_window = date_window()
    half_width = _MEDIAN_HALF_WINDOW
    window_navs = array(
        *(
            lead(nav, offset).over(fund_window)
            for offset in range(-half_width, half_width + 1)
        )
    )
    previous_nav = col("around")[half_width - 1]
    next_nav = col("around")[half_width + 1]
    sorted_navs = sort_array(array_compact("around"))
    median_nav = sorted_navs[shiftright(size(sorted_navs) - 1, 1)]
    is_spike = (
        (nav > previous_nav * jump_factor)
        & (nav > next_nav * jump_factor)
        & (nav > median_nav * jump_factor)
    )
    is_dip = (
        (nav * jump_factor < previous_nav)
        & (nav * jump_factor < next_nav)
        & (nav * jump_factor < median_nav)
    )
    is_outlier = col(SLIP)
    last_valid_nav = col("level")
    preceding_window = fund_window.rowsBetween(Window.unboundedPreceding, -1)
    is_jump = (nav > last_valid_nav * jump_factor) | (
        last_valid_nav > nav * jump_factor
    )
    anomaly = (
        when(is_outlier, SLIP)
        .when(is_jump, when(next_nav.isNull(), UNCONFIRMED).otherwise(SPLIT))
        .when(col("days_since_previous") > gap_days, GAP)
    )
    return (
        prices.withColumn("around", window_navs)
        .withColumn(SLIP, (is_spike | is_dip).eqNullSafe(True))
        .withColumns(
            {
                "level": last(when(~is_outlier, nav), ignorenulls=True).over(
                    preceding_window
                ),
                "days_since_previous": datediff("date", lag("date").over(fund_window)),
            }
        )
        .withColumns(
            {
                "anomaly": anomaly,
                "previous_nav": previous_nav,
                "ratio": nav / last_valid_nav,
            }
        )
    )
