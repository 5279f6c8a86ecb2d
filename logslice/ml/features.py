"""Per-client behaviour features from raw access-log lines.

Every feature is an aggregate over a client's valid lines, built from two
levels of grouping (client and hour, then client), so even a crawler that
sends a tenth of all lines is combined inside each task before the shuffle.
Reviews or labels are never used here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logslice.operators.ingest import parse_lines

# User agents of scripts, libraries and declared crawlers.
AUTOMATION_AGENT = r"(?i)bot|crawl|spider|slurp|curl|wget|python|go-http|java/|scrapy|headless|libwww|httpclient"

# Of these, crawlers that say so, and tools and libraries that people write scripts with.
CRAWLER_AGENT = r"(?i)bot|crawl|spider|slurp"
TOOL_AGENT = r"(?i)curl|wget|python|go-http|java/|scrapy|headless|libwww|httpclient"

# Pages a shopper reaches but a crawler rarely does.
SHOPPER_PATH = r"(?i)/(cart|checkout|account|login|basket|order)"

FEATURES = [
    "log_hits", "url_ratio", "share_4xx", "share_5xx", "share_robots", "share_head", "share_post",
    "share_automation_agent", "agents", "log_active_hours", "active_days", "hits_per_hour",
    "hour_cv", "night_share", "hours_of_day", "minute_ratio", "log_span_per_hit", "share_shopper",
    "share_query", "share_bare_request",
]

# Features of crawl runs and kinds of agents, computed beside FEATURES (the clusters use them).
RUN_FEATURES = ["burst_share", "log_mean_run", "share_crawler_agent", "share_tool_agent"]

# Hits in one minute from which the minute counts as a burst.
BURST_HITS = 3


def line_fields(lines: DataFrame) -> DataFrame:
    """Valid lines with the fields behaviour features need.

    ``ip, ts_sec, url, method, status, bytes_sent, agent``; each line is
    tokenized once.
    """
    parsed = parse_lines(lines, keep=(), extra_tokens={"_req": 11, "status": 7, "bytes_sent": 10, "_agent": 12})
    return parsed.where(F.col("reason").isNull()).select(
        "ip", "ts_sec", "url",
        F.upper(F.regexp_extract(F.col("_req"), r'^"(\S+)', 1)).alias("method"),
        "status", "bytes_sent",
        F.coalesce(F.col("_agent"), F.lit("")).alias("agent"),
    )


def _share(cond) -> F.Column:
    """Fraction of a group's rows for which ``cond`` holds."""
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def client_features(fields: DataFrame) -> DataFrame:
    """One row per client: ``ip`` and the columns in ``FEATURES`` and ``RUN_FEATURES`` (no nulls)."""
    hour = F.floor(F.col("ts_sec") / 3600)
    per_hour = fields.groupBy("ip", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    hourly = per_hour.groupBy("ip").agg(
        F.count(F.lit(1)).alias("active_hours"),
        F.avg("n").alias("hits_per_hour"),
        (F.stddev_pop("n") / F.avg("n")).alias("hour_cv"),
        F.count_distinct(F.pmod(F.col("hour"), F.lit(24))).alias("hours_of_day"),
        F.count_distinct(F.floor(F.col("hour") / 24)).alias("active_days"),
    )
    status = F.col("status")
    per_ip = fields.groupBy("ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("url").alias("urls"),
        _share(status.startswith("4")).alias("share_4xx"),
        _share(status.startswith("5")).alias("share_5xx"),
        _share(F.col("url").rlike(r"(?i)robots\.txt|sitemap")).alias("share_robots"),
        _share(F.col("method") == "HEAD").alias("share_head"),
        _share(F.col("method") == "POST").alias("share_post"),
        _share(F.col("agent").rlike(AUTOMATION_AGENT)).alias("share_automation_agent"),
        _share(F.col("agent").rlike(CRAWLER_AGENT)).alias("share_crawler_agent"),
        _share(F.col("agent").rlike(TOOL_AGENT) & ~F.col("agent").rlike(CRAWLER_AGENT)).alias("share_tool_agent"),
        F.count_distinct("agent").alias("agents"),
        _share(F.pmod(F.floor(F.col("ts_sec") / 3600), F.lit(24)) < 6).alias("night_share"),
        F.count_distinct(F.floor(F.col("ts_sec") / 60)).alias("minutes"),
        (F.max("ts_sec") - F.min("ts_sec")).alias("span"),
        _share(F.col("url").rlike(SHOPPER_PATH)).alias("share_shopper"),
        _share(F.col("url").contains("?")).alias("share_query"),
        _share(F.col("url").startswith('"')).alias("share_bare_request"),
    )
    # Crawl runs: per-minute counts, then runs of consecutive active minutes.
    # A client has at most one row per minute here, so even the busiest
    # client is bounded by the minutes in the period, not by its hits.
    per_minute = fields.groupBy("ip", F.floor(F.col("ts_sec") / 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("n")
    )
    order = Window.partitionBy("ip").orderBy("minute")
    starts = per_minute.withColumn(
        "run", F.sum(F.when(F.col("minute") - F.lag("minute").over(order) == 1, 0).otherwise(1)).over(order)
    )
    runs = starts.groupBy("ip", "run").agg(F.count(F.lit(1)).alias("length"))
    bursts = per_minute.groupBy("ip").agg(_share(F.col("n") >= BURST_HITS).alias("burst_share")).join(
        runs.groupBy("ip").agg(F.log1p(F.avg("length")).alias("log_mean_run")), "ip"
    )
    joined = per_ip.join(hourly, "ip").join(bursts, "ip")
    out = joined.select(
        "ip",
        F.log1p("hits").alias("log_hits"),
        (F.col("urls") / F.col("hits")).alias("url_ratio"),
        "share_4xx", "share_5xx", "share_robots", "share_head", "share_post", "share_automation_agent",
        F.col("agents").cast("double").alias("agents"),
        F.log1p("active_hours").alias("log_active_hours"),
        F.col("active_days").cast("double").alias("active_days"),
        "hits_per_hour",
        F.coalesce(F.col("hour_cv"), F.lit(0.0)).alias("hour_cv"),
        "night_share",
        F.col("hours_of_day").cast("double").alias("hours_of_day"),
        (F.col("minutes") / F.col("hits")).alias("minute_ratio"),
        F.log1p(F.col("span") / F.col("hits")).alias("log_span_per_hit"),
        "share_shopper", "share_query", "share_bare_request", "burst_share", "log_mean_run",
        "share_crawler_agent", "share_tool_agent",
    )
    # Rounding keeps features identical whatever order partial sums ran in.
    return out.fillna(0.0).select("ip", *[F.round(c, 9).alias(c) for c in FEATURES + RUN_FEATURES])


# Clients per partition of a model's input, laid out independently of input order.
CANONICAL_PARTITION_ROWS = 200_000


def canonical_layout(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Hash-partition by ``ip`` and sort inside partitions.

    Model fitting samples and initialises per partition, so a fixed layout
    makes the result independent of the input's row order and partitioning.
    """
    n = rows if rows is not None else df.count()
    parts = max(1, -(-n // CANONICAL_PARTITION_ROWS))
    return df.repartition(parts, "ip").sortWithinPartitions("ip")
