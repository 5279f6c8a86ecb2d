"""Checks on delivered log objects and on the reports built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logslice.operators import metrics as M
from logslice.operators.ingest import FILTER_VALID_HITS_SQL, PARSE_LINES_SQL, parse_lines
from logslice.operators.sessions import sessionize_sql


def distinct_objects(log_files: DataFrame) -> DataFrame:
    """The delivery manifest with a row listed twice kept once (one row per ``file_key``).

    Copies of a manifest row are identical, so any row of a key represents it;
    ``min`` over the struct picks one deterministically.
    """
    cols = [c for c in log_files.columns if c != "file_key"]
    first = log_files.groupBy("file_key").agg(F.min(F.struct(*cols)).alias("r"))
    return first.select("file_key", *[F.col(f"r.{c}").alias(c) for c in cols])


def _digest(text: str) -> Column:
    """A SHA-256 digest that stands for a long text where rows are only compared; null stays null."""
    return F.unhex(F.sha2(text, 256))


def ingest_audit_per_file(log_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Per delivered object: lines, valid, invalid, late, and the valid time range.

    ``late`` counts valid lines timed before the object's window start in the
    manifest (null when the object is not listed). Lines meet the manifest
    without their text and are then aggregated by object alone.
    """
    parsed = parse_lines(log_lines, keep=("file_key",)).select(
        "file_key", "ts_sec", F.col("reason").isNull().alias("ok")
    )
    manifest = distinct_objects(log_files).select(
        "file_key", F.unix_seconds(F.col("window_start")).alias("window_start_sec")
    )
    return parsed.join(manifest, "file_key", "left").groupBy("file_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("ok").alias("valid"),
        F.count_if(~F.col("ok")).alias("invalid"),
        F.when(
            F.max("window_start_sec").isNotNull(), F.count_if(F.col("ok") & (F.col("ts_sec") < F.col("window_start_sec")))
        ).alias("late"),
        F.min("ts_sec").alias("min_ts_sec"),
        F.max("ts_sec").alias("max_ts_sec"),
    )


def redelivered_objects(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Log windows delivered more than once, and whether the copies carry the same lines.

    One row per ``(lb_name, node_ip, window_start)`` with two or more distinct
    objects. ``same_lines`` is exact: every distinct ``(line_no, value)`` of
    the group must occur in all of its objects (and all objects are empty or
    none is). Lines are shuffled as digests, so the work does not depend on
    their length.
    """
    objects = distinct_objects(log_files)
    groups = objects.groupBy("lb_name", "node_ip", "window_start").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"),
    ).where(F.col("copies") >= 2)
    members = objects.join(groups.select("lb_name", "node_ip", "window_start", "copies"),
                           ["lb_name", "node_ip", "window_start"])
    pairs = log_lines.select("file_key", "line_no", _digest("value").alias("value")).join(
        members.select("file_key", "lb_name", "node_ip", "window_start", "copies"), "file_key"
    ).distinct()
    per_pair = pairs.groupBy("lb_name", "node_ip", "window_start", "line_no", "value").agg(
        F.count(F.lit(1)).alias("holders"), F.first("copies").alias("copies")
    )
    per_group = per_pair.groupBy("lb_name", "node_ip", "window_start").agg(
        F.min(F.col("holders") == F.col("copies")).alias("all_shared")
    )
    return groups.join(per_group, ["lb_name", "node_ip", "window_start"], "left").select(
        "lb_name", "node_ip", "window_start", F.col("copies").cast("long"),
        "first_delivered", "last_delivered",
        F.coalesce(F.col("all_shared"), F.lit(True)).alias("same_lines"),
    )


def deduplicated_hits(log_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Valid hits with stored copies and redelivered copies removed.

    A row stored twice (same ``file_key`` and ``line_no``) counts once. Lines
    of objects that cover the same log window (same balancer, node and window
    start in the manifest) count once per ``(line_no, value)``, credited to
    the earliest delivered object that holds them. Lines of objects missing
    from the manifest are kept under their own key. Output:
    ``file_key, line_no, ip, ts_sec, url``.
    """
    objects = distinct_objects(log_files)
    window = ["lb_name", "node_ip", "window_start"]
    groups = objects.groupBy(*window).agg(F.min("file_key").alias("_group"), F.count(F.lit(1)).alias("n")).where("n > 1")
    redelivered = objects.join(groups, window).select("file_key", "delivered_at", "_group")
    hits = parse_lines(log_lines, keep=("file_key", "line_no", "value")).where("reason is null")
    hits = hits.select("file_key", "line_no", "ip", "ts_sec", "url", _digest("value").alias("_digest"))
    # Only lines of redelivered objects are told apart by their text, and only their rows name the object twice.
    again = F.col("_group").isNotNull()
    keyed = hits.join(redelivered, "file_key", "left").select(
        F.coalesce("_group", "file_key").alias("_object"), "line_no", F.when(again, F.col("_digest")).alias("_text"),
        "delivered_at", F.when(again, F.col("file_key")).alias("file_key"), "ip", "ts_sec", "url",
    )
    first = keyed.groupBy("_object", "line_no", "_text").agg(
        F.min(F.struct("delivered_at", "file_key", "ip", "ts_sec", "url")).alias("_first")
    )
    return first.select(F.coalesce("_first.file_key", "_object").alias("file_key"), "line_no", "_first.ip", "_first.ts_sec", "_first.url")


def reconcile_session_hits(hits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per client: valid lines vs. hits summed over the session report.

    ``matches`` is true when the page-hits-per-session report accounts for
    every valid line of the client.
    """
    lines = hits.groupBy("ip").agg(F.count(F.lit(1)).alias("line_count"))
    report = M.hits_per_session_ip(sessions).groupBy("ip").agg(
        F.sum("hits").cast("long").alias("session_hits"), F.count(F.lit(1)).alias("sessions")
    )
    joined = lines.join(report, "ip", "full")
    return joined.select(
        "ip",
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("session_hits", F.lit(0)).cast("long").alias("session_hits"),
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        (F.coalesce("line_count", F.lit(0)) == F.coalesce("session_hits", F.lit(0))).alias("matches"),
    )


# ---------------------------------------------------------------- DuckDB statements
# Independent statements of the audits, used to check the Spark plans.

INGEST_AUDIT_PER_FILE_SQL = f"""
WITH p AS ({PARSE_LINES_SQL}),
m AS (SELECT file_key, min(epoch_us(window_start) // 1000000) AS ws FROM log_files GROUP BY file_key)
SELECT p.file_key, count(*) AS lines, count(p.ts_sec) AS valid, count(*) - count(p.ts_sec) AS invalid,
       CASE WHEN max(m.ws) IS NULL THEN NULL ELSE count(CASE WHEN p.ts_sec < m.ws THEN 1 END) END AS late,
       min(p.ts_sec) AS min_ts_sec, max(p.ts_sec) AS max_ts_sec
FROM p LEFT JOIN m ON p.file_key = m.file_key GROUP BY p.file_key
"""

REDELIVERED_OBJECTS_SQL = """
WITH o AS (SELECT DISTINCT file_key, lb_name, node_ip, window_start, delivered_at FROM log_files),
g AS (SELECT lb_name, node_ip, window_start, count(*) AS copies,
             min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered
      FROM o GROUP BY lb_name, node_ip, window_start HAVING count(*) >= 2),
mem AS (SELECT o.file_key, g.lb_name, g.node_ip, g.window_start, g.copies
        FROM o JOIN g ON o.lb_name = g.lb_name AND o.node_ip = g.node_ip AND o.window_start = g.window_start),
pairs AS (SELECT DISTINCT mem.lb_name, mem.node_ip, mem.window_start, mem.copies, mem.file_key, l.line_no, l.value
          FROM mem JOIN log_lines l ON l.file_key = mem.file_key),
pp AS (SELECT lb_name, node_ip, window_start, line_no, value, count(*) AS holders, min(copies) AS copies
       FROM pairs GROUP BY lb_name, node_ip, window_start, line_no, value),
sg AS (SELECT lb_name, node_ip, window_start, bool_and(holders = copies) AS same
       FROM pp GROUP BY lb_name, node_ip, window_start)
SELECT g.lb_name, g.node_ip, g.window_start, g.copies, g.first_delivered, g.last_delivered,
       coalesce(sg.same, true) AS same_lines
FROM g LEFT JOIN sg ON g.lb_name = sg.lb_name AND g.node_ip = sg.node_ip AND g.window_start = sg.window_start
"""

DEDUPLICATED_HITS_SQL = f"""
WITH o AS (SELECT DISTINCT file_key, lb_name, node_ip, window_start, delivered_at FROM log_files),
l AS (SELECT file_key, line_no, any_value(value) AS value FROM log_lines GROUP BY file_key, line_no),
k AS (SELECT l.file_key, l.line_no, l.value, o.delivered_at,
             CASE WHEN o.file_key IS NULL THEN l.file_key ELSE o.lb_name END AS w1,
             o.node_ip AS w2, o.window_start AS w3
      FROM l LEFT JOIN o ON l.file_key = o.file_key),
kept AS (SELECT arg_min(file_key, (delivered_at, file_key)) AS file_key, line_no, value
         FROM k GROUP BY w1, w2, w3, line_no, value),
log_lines_kept AS (SELECT * FROM kept)
SELECT file_key, line_no, ip, ts_sec, url
FROM ({PARSE_LINES_SQL.replace("FROM log_lines", "FROM log_lines_kept")})
WHERE reason IS NULL
"""

RECONCILE_SESSION_HITS_SQL = f"""
WITH s AS ({sessionize_sql(FILTER_VALID_HITS_SQL, 300)}),
r AS (SELECT ip, sum(hits)::BIGINT AS session_hits, count(*) AS sessions
      FROM (SELECT session, ip, count(*) AS hits FROM s GROUP BY session, ip) GROUP BY ip),
l AS (SELECT ip, count(*) AS line_count FROM ({FILTER_VALID_HITS_SQL}) GROUP BY ip)
SELECT l.ip, l.line_count, r.session_hits, r.sessions, l.line_count = r.session_hits AS matches
FROM l JOIN r ON l.ip = r.ip
"""
