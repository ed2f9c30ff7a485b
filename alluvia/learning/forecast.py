"""Forecast daily revenue from a linear trend and weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alluvia.analytics.sales import build_daily_series
from alluvia.functions.numbers import sum_money, null_to_zero


def revenue_forecast(
    orders: DataFrame, start_date: date, end_date: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast revenue per region from a least-squares linear trend with per-weekday intercepts.

    The fit has a closed form: the slope comes from regressing revenue on time after centring both
    within each weekday, and each weekday's line passes through its mean time and mean revenue.
    """
    weekday_window = Window.partitionBy("region", "weekday")
    region_window = Window.partitionBy("region")
    centred_time = F.col("time") - F.col("mean_time")
    centred_revenue = F.col("value") - F.col("mean_revenue")
    slope = F.try_divide(
        F.sum(centred_time * centred_revenue).over(region_window),
        F.sum(centred_time * centred_time).over(region_window),
    )
    fitted = (
        build_daily_series(orders, sum_money("totalamount"), start_date, end_date)
        .withColumn("time", F.datediff("order_date", F.lit(end_date)))
        .withColumn("weekday", F.pmod("time", F.lit(7)))
        .withColumn("mean_time", F.avg("time").over(weekday_window))
        .withColumn("mean_revenue", F.avg("value").over(weekday_window))
        .withColumn("slope", null_to_zero(slope))
        .withColumn(
            "fit_rmse",
            F.sqrt(
                F.avg((centred_revenue - F.col("slope") * centred_time) ** 2).over(
                    region_window
                )
            ),
        )
    )
    # Extrapolate each weekday's line from its row in the last observed week.
    weekly_offsets = F.explode(F.sequence("time", F.lit(horizon_days), F.lit(7)))
    future_days = (
        fitted.filter("time > -7").withColumn("time", weekly_offsets).filter("time > 0")
    )
    return future_days.select(
        "region",
        F.date_add(F.lit(end_date), F.col("time")).alias("forecast_date"),
        (F.col("mean_revenue") + F.col("slope") * centred_time).alias(
            "forecast_revenue"
        ),
        "fit_rmse",
    )
