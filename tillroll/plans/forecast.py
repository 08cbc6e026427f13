"""Forecasting and anomaly detection on the revenue series.

The heavy work is the usual aggregation of sales lines to one row per month
or day. The models then run on those few hundred rows with Spark aggregates
and windows that are bounded by the calendar, so nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, month_start, months_between_starts
from tillroll.plans.sales import MONEY, sales_orders
from tillroll.plans.validation import AS_OF, DATA_START
from tillroll.tables import RetailTables

Z_95 = 1.96


def _sales_in(m: RetailTables, start: dt.date, as_of: dt.date) -> DataFrame:
    """Dated sales orders of the period; dates outside it are mistyped or made for tests."""
    return sales_orders(m.order_headers, m.order_items, dated=True) \
        .filter(F.col("order_date").between(F.lit(start), F.lit(as_of)))


def monthly_revenue_forecast(m: RetailTables, horizon: int = 6,
                             start: dt.date = DATA_START, as_of: dt.date = AS_OF) -> DataFrame:
    """Gross revenue for the next `horizon` months with 95% intervals.

    Model: a linear trend over the month index times a seasonal index per
    calendar month (the mean ratio of actual to trend for that month), with
    intervals from the spread of the fitted residuals. All months
    with sales from `start` to `as_of` count.
    """
    hist = _sales_in(m, start, as_of).groupBy(month_start("order_date").alias("month")) \
        .agg(F.sum("revenue").cast("double").alias("revenue"))
    everything = Window.partitionBy()
    t = months_between_starts("month", F.min("month").over(everything)).cast("double")
    hist = hist.withColumn("t", t)
    n, st, sy = F.count(F.lit(1)).over(everything), F.sum("t").over(everything), F.sum("revenue").over(everything)
    stt = F.sum(F.col("t") * F.col("t")).over(everything)
    sty = F.sum(F.col("t") * F.col("revenue")).over(everything)
    slope = (n * sty - st * sy) / F.nullif(n * stt - st * st, F.lit(0.0))
    fitted = (hist.withColumn("slope", F.coalesce(slope, F.lit(0.0)))
              .withColumn("intercept", (sy - F.col("slope") * st) / n))
    fitted = fitted.withColumn("trend", F.col("intercept") + F.col("slope") * F.col("t"))
    by_month = Window.partitionBy(F.month("month"))
    fitted = fitted.withColumn("season", F.avg(F.col("revenue") / F.nullif(F.col("trend"), F.lit(0.0)))
                               .over(by_month))
    fitted = fitted.withColumn("resid", F.col("revenue") - F.col("trend") * F.coalesce("season", F.lit(1.0)))
    model = fitted.agg(F.first("slope").alias("slope"), F.first("intercept").alias("intercept"),
                       F.max("t").alias("last_t"), F.max("month").alias("last_month"),
                       F.coalesce(F.stddev_samp("resid"), F.lit(0.0)).alias("sigma"))
    seasons = (fitted.groupBy(F.month("month").alias("calendar_month"))
               .agg(F.first("season").alias("season")))
    ahead = (model.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
             .withColumn("forecast_month", F.add_months("last_month", F.col("step")))
             .withColumn("calendar_month", F.month("forecast_month")))
    out = ahead.join(seasons, "calendar_month", "left")
    value = ((F.col("intercept") + F.col("slope") * (F.col("last_t") + F.col("step")))
             * F.coalesce("season", F.lit(1.0)))
    return (out.select(month_label("forecast_month").alias("forecast_month"), "step",
                       F.round(value, 2).alias("forecast_revenue"),
                       F.round(value - Z_95 * F.col("sigma"), 2).alias("lower_95"),
                       F.round(value + Z_95 * F.col("sigma"), 2).alias("upper_95"))
            .orderBy("step"))


def daily_revenue_anomalies(m: RetailTables, weeks: int = 8, min_weeks: int = 4,
                            threshold: float = 3.0,
                            start: dt.date = DATA_START, as_of: dt.date = AS_OF) -> DataFrame:
    """Days whose revenue departs from the same weekday's recent level, with a score.

    Expected revenue is the mean of the same weekday over the previous `weeks` weeks, times how
    that weekday moved at the same time of the year before, once that year is known. The score is
    the deviation in standard deviations of those weeks, taken as 5% of the expected revenue at
    least, so a departure from a perfectly even past is seen too. A day is an anomaly when |score|
    exceeds `threshold` and at least `min_weeks` earlier weeks are known. Days without sales count
    as 0. The calendar runs from the first to the last sale between `start` and `as_of`.
    """
    daily = _sales_in(m, start, as_of).groupBy("order_date").agg(F.sum("revenue").cast(MONEY).alias("gross_revenue"))
    calendar = (daily.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
                .filter(F.col("first").isNotNull())
                .select(F.explode(F.sequence("first", "last")).alias("order_date")))
    filled = (calendar.join(daily, "order_date", "left")
              .withColumn("gross_revenue", F.coalesce("gross_revenue", F.lit(0).cast(MONEY)))
              .withColumn("weekday", F.date_format("order_date", "E")))
    weekday = Window.partitionBy("weekday").orderBy("order_date")
    w = weekday.rowsBetween(-weeks, -1)
    rev = F.col("gross_revenue").cast("double")
    # The same weekday around this week of last year, against the weeks before that.
    then = F.avg(rev).over(weekday.rowsBetween(-54, -50))
    before = F.when(F.count(rev).over(weekday.rowsBetween(-52 - weeks, -53)) == weeks,
                    F.avg(rev).over(weekday.rowsBetween(-52 - weeks, -53)))
    season = F.coalesce(then / F.nullif(before, F.lit(0.0)), F.lit(1.0))
    scored = (filled.withColumn("expected_revenue", F.avg(rev).over(w) * season)
              .withColumn("_spread", F.greatest(F.stddev_samp(rev).over(w), F.abs("expected_revenue") * 0.05, F.lit(0.01)))
              .withColumn("_history", F.count(rev).over(w)))
    z = (rev - F.col("expected_revenue")) / F.col("_spread")
    flagged = (scored.withColumn("z_score", F.round(z, 3))
               .withColumn("is_anomaly", F.coalesce((F.abs(z) > threshold)
                                                    & (F.col("_history") >= min_weeks), F.lit(False))))
    direction = F.when(F.col("is_anomaly") & (z > 0), "spike").when(F.col("is_anomaly"), "drop")
    return (flagged.select("order_date", "weekday", "gross_revenue",
                           F.round("expected_revenue", 2).alias("expected_revenue"), "z_score",
                           "is_anomaly", direction.alias("direction"))
            .orderBy("order_date"))
