"""Forecast daily credit usage per warehouse.

Usage has weekly seasonality, and one runaway statement can triple a day's total. The forecast is
therefore the warehouse's historical median, computed separately for weekdays and weekends. The
median minimizes absolute error and is robust to such outliers.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailkeep.functions.measures import total
from trailkeep.plans.schedule import QUARTER, TimeRange
from trailkeep.reports.credits import get_latest_metering
from trailkeep.sources.capture import LogReader, open_logs

_SATURDAY = 5


def forecast_credits(
    hourly_usage: DataFrame, train_start: date, start: date, end: date
) -> DataFrame:
    """Forecast daily credits for `[start, end)`, training on `[train_start, start)`.

    Every warehouse metered in the training period gets one row per forecast day, which also has its
    actual credits. A day without metering records counts as 0.
    """
    if not train_start < start < end:
        raise ValueError(
            "there must be at least one day to learn from and one to forecast"
        )
    day = F.col("usage_day")
    daily_usage = (
        hourly_usage.groupBy("warehouse_id", F.to_date("start_time").alias("usage_day"))
        .agg(total("credits_used").alias("credits"))
        .filter((day >= train_start) & (day < end))
    )
    warehouses = daily_usage.filter(day < start).select("warehouse_id").distinct()
    date_spine = warehouses.withColumn("usage_day", _explode_dates(train_start, end))
    credits = F.coalesce("credits", F.lit(0.0))
    # Each window partition has one row per calendar day, regardless of warehouse usage.
    day_type_window = Window.partitionBy("warehouse_id", F.weekday(day) >= _SATURDAY)
    median_credits = F.median(F.when(day < start, credits)).over(day_type_window)
    return (
        date_spine.join(daily_usage, ["warehouse_id", "usage_day"], "left")
        .select(
            "warehouse_id",
            "usage_day",
            credits.alias("actual_credits"),
            F.greatest(median_credits, F.lit(0.0)).alias("forecast_credits"),
        )
        .filter(day >= start)
    )


def _explode_dates(start: date, end: date) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(end - timedelta(days=1))))


def warehouse_credit_forecast(
    spark: SparkSession, data: str | LogReader, period: TimeRange = QUARTER
) -> DataFrame:
    """Forecast the last month of the period from the months before it."""
    hourly_usage = get_latest_metering(
        open_logs(spark, data).history("warehouse_metering_history")
    )
    bounds = period.start, period.last_month_start, period.end
    return forecast_credits(hourly_usage, *(bound.date() for bound in bounds))
