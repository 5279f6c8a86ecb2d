"""How the servers behind the load balancers do, from the balancers' log lines."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logslice.operators.ingest import PARSE_LINES_SQL, parse_lines

#: Positions of the tokens of a log line that tell of its backend.
BACKEND_TOKENS = {"lb_name": 1, "backend": 3, "seconds": 5, "status": 7}


def backend_health(lines: DataFrame) -> DataFrame:
    """``hour_sec, lb_name, backend, requests, server_errors, p95_sec`` per UTC hour, balancer and backend.

    ``p95_sec`` is the smallest response time that at least 95 % of the times
    do not exceed, or null where no request has a time. Requests that no
    backend answered stand under ``-``. Equal times are counted before they
    are put in order, so a busy backend moves few rows.
    """
    parsed = parse_lines(lines, keep=(), extra_tokens=BACKEND_TOKENS).where(F.col("reason").isNull())
    row = ("hour_sec", "lb_name", "backend")
    counts = parsed.groupBy(
        (F.floor(F.col("ts_sec") / 3600) * 3600).cast("long").alias("hour_sec"), "lb_name", "backend",
        F.when(F.col("seconds").rlike(r"^[0-9]+(\.[0-9]+)?$"), F.col("seconds").cast("double")).alias("seconds"),
    ).agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").rlike("^5[0-9]{2}$")).alias("server_errors"))
    timed = F.when(F.col("seconds").isNotNull(), F.col("requests"))
    all_times = Window.partitionBy(*row)
    up_to_here = all_times.orderBy("seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    enough = 100 * F.sum(timed).over(up_to_here) >= 95 * F.sum(timed).over(all_times)
    return counts.withColumn("enough", enough).groupBy(*row).agg(
        F.sum("requests").alias("requests"), F.sum("server_errors").alias("server_errors"),
        F.min(F.when(F.col("enough"), F.col("seconds"))).alias("p95_sec"),
    )


def periods(values: np.ndarray, shortest: int = 12) -> list[int]:
    """Where the periods of a series begin, each of at least ``shortest`` values.

    The cost of a cut series is the squared distance of all values from their
    period's mean, and for each cut three times the noise times the logarithm
    of the number of values. The noise is half the mean squared difference of
    neighbours. Of equal costs the fewest cuts win, then the earliest.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    rounding = 1e-12 * (values**2).sum()
    values = values - values.mean()
    total, squares = np.concatenate([[0], np.cumsum(values)]), np.concatenate([[0], np.cumsum(values**2)])
    fee = 3 * (np.diff(values) ** 2).mean() / 2 * np.log(n)
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = -fee  # the last period has no cut after it
    for start in range(n - shortest, -1, -1):
        end = np.arange(start + shortest, n + 1)
        all_costs = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start) + fee + cost[end]
        more = cuts[end] + (end < n)
        best = np.flatnonzero(all_costs <= all_costs.min() + rounding)
        best = best[more[best] == more[best].min()][0]
        cost[start], following[start], cuts[start] = all_costs[best], end[best], more[best]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def backend_shifts(lines: DataFrame) -> DataFrame:
    """``backend, period, from_hour_sec, to_hour_sec, level_sec``: when a backend became lastingly slower or faster.

    Each hour of a backend is reduced to its median response time, so a series
    has one value an hour, however many requests there are. ``periods`` cuts
    it; a steady backend has one period, and ``level_sec`` is the mean of its
    values.
    """
    parsed = parse_lines(lines, keep=(), extra_tokens=BACKEND_TOKENS).where("reason is null and backend <> '-'")
    timed = parsed.where(F.col("seconds").rlike(r"^[0-9]+(\.[0-9]+)?$"))
    hour = (F.floor(F.col("ts_sec") / 3600) * 3600).cast("long")
    counts = timed.groupBy("backend", hour.alias("hour_sec"), F.col("seconds").cast("double").alias("seconds")).agg(F.count(F.lit(1)).alias("n"))
    in_hour = Window.partitionBy("backend", "hour_sec")
    up_to_here = F.sum("n").over(in_hour.orderBy("seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    half = counts.withColumn("half", 2 * up_to_here >= F.sum("n").over(in_hour)).where("half")
    values = half.groupBy("backend", "hour_sec").agg(F.min("seconds").alias("seconds"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour_sec")
        starts = periods(rows["seconds"].to_numpy())
        parts = [rows.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(rows)])]
        return pd.DataFrame({
            "backend": rows["backend"].iloc[0], "period": range(1, len(parts) + 1), "from_hour_sec": [p["hour_sec"].iloc[0] for p in parts],
            "to_hour_sec": [p["hour_sec"].iloc[-1] for p in parts], "level_sec": [p["seconds"].mean() for p in parts],
        })

    return values.groupBy("backend").applyInPandas(cut, "backend string, period int, from_hour_sec long, to_hour_sec long, level_sec double")


# An independent DuckDB statement of the report, over ``log_lines``.
BACKEND_HEALTH_SQL = rf"""
WITH lines AS (
  SELECT ts_sec // 3600 * 3600 AS hour_sec, regexp_extract_all(value, '"[^"]*"|\S+') AS t
  FROM ({PARSE_LINES_SQL}) WHERE reason IS NULL
),
typed AS (
  SELECT hour_sec, t[2] AS lb_name, t[4] AS backend, regexp_full_match(t[8], '5[0-9][0-9]') AS failed,
         CASE WHEN regexp_full_match(t[6], '[0-9]+(\.[0-9]+)?') THEN t[6]::DOUBLE END AS seconds
  FROM lines
),
ranked AS (
  SELECT *, count(seconds) OVER (PARTITION BY hour_sec, lb_name, backend) AS n,
         count(seconds) OVER (PARTITION BY hour_sec, lb_name, backend ORDER BY seconds) AS up_to_here
  FROM typed
)
SELECT hour_sec, lb_name, backend, count(*) AS requests, count(*) FILTER (failed) AS server_errors,
       min(seconds) FILTER (up_to_here * 100 >= n * 95) AS p95_sec
FROM ranked GROUP BY hour_sec, lb_name, backend
"""
