"""Approximate reports for logs too large for exact distinct counts or exact quantiles.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``): each
task keeps a fixed-size sketch per group and only sketches cross the
shuffle, instead of every distinct (group, value) pair. Quantiles use
``percentile_approx`` (a Greenwald-Khanna summary per task), whose answers
are always values of the population.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logslice.operators import metrics as M
from logslice.operators.sessions import session_label

# Log2 of a sketch's registers. Small groups are counted exactly, large ones
# with a relative standard deviation of about 1.3 %.
SKETCH_BITS = 12

# percentile_approx accuracy: the rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def _estimate(col: str) -> F.Column:
    return F.greatest(F.lit(1), F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_BITS))).cast("long")


def approx_unique_urls_per_session(sessions: DataFrame) -> DataFrame:
    """``session, unique_urls`` with the distinct count estimated."""
    agg = sessions.groupBy("session_id").agg(_estimate("url").alias("unique_urls"))
    return agg.select(session_label(F.col("session_id")).alias("session"), "unique_urls")


def approx_unique_urls_per_session_ip(sessions: DataFrame) -> DataFrame:
    """``session, ip, unique_urls`` with the distinct count estimated."""
    agg = sessions.groupBy("session_id", "ip").agg(_estimate("url").alias("unique_urls"))
    return agg.select(session_label(F.col("session_id")).alias("session"), "ip", "unique_urls")


def approx_clients_per_session(sessions: DataFrame) -> DataFrame:
    """``session, clients``: estimated distinct clients per session."""
    agg = sessions.groupBy("session_id").agg(_estimate("ip").alias("clients"))
    return agg.select(session_label(F.col("session_id")).alias("session"), "clients")


def approx_span_quantiles(hits: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """``p50_sec, p90_sec, p99_sec`` of the per-client-and-URL spans, zeros included."""
    spans = M.time_spent_per_ip_url(hits)
    q = spans.agg(F.percentile_approx("span_sec", list(quantiles), QUANTILE_ACCURACY).alias("q"))
    names = [f"p{round(p * 100)}_sec" for p in quantiles]
    return q.select(*[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(names)])
