"""Forecast each client's average time per URL for the next day.

The daily series of a client is its engagement measure computed within
each UTC day (mean first-to-last span per URL that day). The forecast is an
exponentially weighted mean of the days observed so far, which is a plain
weighted aggregation: weight ``(1 - alpha) ** (last_day - day)``. ``alpha``
is chosen on held-out data: every candidate forecasts the last observed day
from the days before it, and the one with the smallest mean absolute error
wins. The naive last-value forecast is reported beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logslice.operators.sessions import floor_div

SECONDS_PER_DAY = 86_400
ALPHAS = (0.2, 0.35, 0.5, 0.65, 0.8, 1.0)


@dataclass
class ForecastQuality:
    alpha: float
    mae: float
    naive_mae: float
    clients: int


def daily_engagement(hits: DataFrame) -> DataFrame:
    """``ip, day, avg_time_sec`` with the per-URL spans measured inside each UTC day."""
    day = floor_div(F.col("ts_sec"), SECONDS_PER_DAY)
    spans = hits.groupBy("ip", "url", day.alias("day")).agg((F.max("ts_sec") - F.min("ts_sec")).alias("span"))
    return spans.groupBy("ip", "day").agg((F.sum("span") / F.count(F.lit(1))).alias("avg_time_sec"))


def _as_date(day_number) -> F.Column:
    return F.date_from_unix_date(day_number.cast("int"))


def _ewm(series: DataFrame, alpha: float) -> DataFrame:
    """Weighted mean per client of ``avg_time_sec`` with weights decaying from its last day."""
    last = series.groupBy("ip").agg(F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days"))
    w = F.pow(F.lit(1.0 - alpha), F.col("last_day") - F.col("day")) if alpha < 1.0 else F.when(
        F.col("day") == F.col("last_day"), 1.0).otherwise(0.0)
    joined = series.join(last, "ip").withColumn("w", w)
    return joined.groupBy("ip", "last_day", "days").agg(
        (F.sum(F.col("w") * F.col("avg_time_sec")) / F.sum("w")).alias("forecast")
    )


def engagement_forecast(hits: DataFrame) -> tuple[DataFrame, ForecastQuality]:
    """``ip, days_observed, last_day, forecast_day, forecast_avg_time_sec`` per client."""
    series = daily_engagement(hits).persist()
    final_day = series.agg(F.max("day")).first()[0]
    if final_day is None:
        empty = series.sparkSession.createDataFrame(
            [], "ip string, days_observed bigint, last_day date, forecast_day date, forecast_avg_time_sec double")
        return empty, ForecastQuality(1.0, float("nan"), float("nan"), 0)

    def error(alpha: float, day: int) -> tuple[float, int]:
        """Mean absolute error of forecasts for ``day`` from the days before it, and over how many clients."""
        truth = series.where(F.col("day") == day).select("ip", F.col("avg_time_sec").alias("actual"))
        row = _ewm(series.where(F.col("day") < day), alpha).join(truth, "ip").agg(
            F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"), F.count(F.lit(1)).alias("n")).first()
        return (row["mae"] if row["mae"] is not None else float("inf")), row["n"]

    # The weights are chosen on the last day but one, so the last day judges them fairly.
    best = min(ALPHAS, key=lambda a: (error(a, final_day - 1)[0], a))
    mae, clients = error(best, final_day)
    quality = ForecastQuality(best, mae, error(1.0, final_day)[0], clients)
    print(f"held-out last day: alpha {best}, MAE {quality.mae:.1f}s vs last-value MAE {quality.naive_mae:.1f}s "
          f"over {quality.clients} clients")
    out = _ewm(series, best)
    return out.select(
        "ip", F.col("days").alias("days_observed"), _as_date(F.col("last_day")).alias("last_day"),
        _as_date(F.lit(final_day + 1)).alias("forecast_day"),
        F.round("forecast", 3).alias("forecast_avg_time_sec"),
    ), quality
