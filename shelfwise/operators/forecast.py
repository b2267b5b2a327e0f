"""Daily revenue forecast per store from a weekday profile of recent weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAIN_END = dt.date(2026, 5, 31)
HORIZON_START = dt.date(2026, 6, 1)
HORIZON_END = dt.date(2026, 6, 30)
# After so many weeks a day counts half.  The median of many weeks is far less
# noisy than repeating one week, and recent weeks say more than old ones.
HALF_LIFE_WEEKS = 3


def daily_store_revenue(fact: DataFrame, end: dt.date) -> DataFrame:
    """Revenue per store and calendar day up to ``end``, zero on days without
    sales, from each store's first sales day."""
    day = fact.where(f"sale_date <= DATE'{end.isoformat()}'").groupBy("store_id", "sale_date") \
        .agg(F.sum("total_amount").alias("revenue"))
    span = day.groupBy("store_id").agg(F.min("sale_date").alias("_first"))
    calendar = span.selectExpr("store_id", f"explode(sequence(_first, DATE'{end.isoformat()}')) AS sale_date")
    return calendar.join(day, ["store_id", "sale_date"], "left") \
        .selectExpr("store_id", "sale_date", "CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue")


def forecast_store_daily_revenue(fact: DataFrame, train_end: dt.date = TRAIN_END,
                                 start: dt.date = HORIZON_START, end: dt.date = HORIZON_END,
                                 half_life: float = HALF_LIFE_WEEKS) -> DataFrame:
    """Forecast each store's revenue for every day from ``start`` to ``end``.

    For each store and weekday the forecast is the weighted median revenue of
    that weekday over all training data (days without sales count as zero);
    medians minimise absolute error, and a day's weight halves every
    ``half_life`` weeks.  Only data up to ``train_end`` is read.
    """
    history = daily_store_revenue(fact, train_end)
    weight = F.expr(f"bigint(1 + 1000000 * pow(0.5, datediff(DATE'{train_end.isoformat()}', sale_date) / 7 / {half_life}))")
    profile = history.groupBy("store_id", F.dayofweek("sale_date").alias("_dow")).agg(
        F.percentile("revenue", 0.5, weight).alias("_median"))
    # Every store with sales up to the end of training gets a forecast.
    stores = history.select("store_id").distinct()
    horizon = stores.selectExpr(
        "store_id", f"explode(sequence(DATE'{start.isoformat()}', DATE'{end.isoformat()}')) AS forecast_date")
    return horizon.join(profile, (horizon.store_id == profile.store_id)
                        & (F.dayofweek(horizon.forecast_date) == profile._dow), "left") \
        .select(horizon.store_id, "forecast_date",
                F.greatest(F.coalesce(F.col("_median"), F.lit(0.0)), F.lit(0.0)).alias("forecast_revenue"))


def seasonal_naive(fact: DataFrame, train_end: dt.date = TRAIN_END, start: dt.date = HORIZON_START,
                   end: dt.date = HORIZON_END) -> DataFrame:
    """The benchmark forecast: each store's revenue on the same weekday of the
    last training week."""
    last = daily_store_revenue(fact, train_end).where(f"sale_date > date_sub(DATE'{train_end.isoformat()}', 7)")
    stores = last.select("store_id").distinct()
    horizon = stores.selectExpr(
        "store_id", f"explode(sequence(DATE'{start.isoformat()}', DATE'{end.isoformat()}')) AS forecast_date")
    return horizon.join(last, (horizon.store_id == last.store_id)
                        & (F.dayofweek(horizon.forecast_date) == F.dayofweek(last.sale_date)), "left") \
        .select(horizon.store_id, "forecast_date", F.coalesce("revenue", F.lit(0.0)).alias("forecast_revenue"))
