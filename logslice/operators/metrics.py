"""Per-session and per-client reports over hits and sessionized hits.

Inputs are DataFrames of hits ``ip, ts_sec, url`` or of sessionized hits
(hits plus ``session_id, session, anchor_sec`` from ``sessionize``). Every
report is a declarative aggregation, so Catalyst plans a partial
(map-side) aggregate before each shuffle: a hot client or a busy session is
combined inside each task before it crosses the network. Reports group on
the numeric ``session_id`` and attach the ``Session_n`` text afterwards,
which keeps the shuffle keys small.

URLs and client addresses compare as exact strings (binary order, no case
or encoding folding); repeated rows count as separate hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logslice.operators.sessions import WEB_HITS_SQL, sessionize_sql, session_label


def usable_hits(hits: DataFrame) -> DataFrame:
    """Hits whose ip and url are both present; repeated rows are kept."""
    return hits.where(F.col("ip").isNotNull() & F.col("url").isNotNull()).select("ip", "ts_sec", "url")


def _most_hits_then_smallest_url() -> F.Column:
    """Aggregate picking the row with the most ``hits``, ties to the smallest ``url``.

    The minimum of ``(-hits, url)`` orders by hits descending, then URL in
    binary order, so the winner does not depend on row order.
    """
    return F.min(F.struct((-F.col("hits")).alias("neg_hits"), F.col("url").alias("url")))


def _with_session_text(df: DataFrame) -> DataFrame:
    return df.withColumn("session", session_label(F.col("session_id")))


# ---------------------------------------------------------------- session reports


def hits_per_session_ip(sessions: DataFrame) -> DataFrame:
    """``session, ip, hits``: page hits per session and client."""
    agg = sessions.groupBy("session_id", "ip").agg(F.count(F.lit(1)).alias("hits"))
    return _with_session_text(agg).select("session", "ip", "hits")


def unique_urls_per_session(sessions: DataFrame) -> DataFrame:
    """``session, unique_urls``: exact distinct URLs per session over all clients."""
    agg = sessions.groupBy("session_id").agg(F.count_distinct("url").alias("unique_urls"))
    return _with_session_text(agg).select("session", "unique_urls")


def unique_urls_per_session_ip(sessions: DataFrame) -> DataFrame:
    """``session, ip, unique_urls``: exact distinct URLs per session and client."""
    agg = sessions.groupBy("session_id", "ip").agg(F.count_distinct("url").alias("unique_urls"))
    return _with_session_text(agg).select("session", "ip", "unique_urls")


def session_url_hits(sessions: DataFrame) -> DataFrame:
    """``session, ip, url, hits``: the finest session report.

    Summing over url gives ``hits_per_session_ip``; counting its rows per
    session and ip gives ``unique_urls_per_session_ip``.
    """
    agg = sessions.groupBy("session_id", "ip", "url").agg(F.count(F.lit(1)).alias("hits"))
    return _with_session_text(agg).select("session", "ip", "url", "hits")


def session_url_spans(sessions: DataFrame) -> DataFrame:
    """``session, ip, url, hits, first_sec, last_sec``: one aggregate from which all session and client reports follow."""
    agg = sessions.groupBy("session_id", "ip", "url").agg(
        F.count(F.lit(1)).alias("hits"), F.min("ts_sec").alias("first_sec"), F.max("ts_sec").alias("last_sec")
    )
    return _with_session_text(agg).select("session", "ip", "url", "hits", "first_sec", "last_sec")


def avg_time_of_spans(spans: DataFrame) -> DataFrame:
    """``ip, avg_time_sec`` as ``avg_time_per_ip`` gives it, from the rows of ``session_url_spans``."""
    per_url = spans.groupBy("ip", "url").agg((F.max("last_sec") - F.min("first_sec")).alias("span_sec"))
    return per_url.groupBy("ip").agg(F.expr("sum(span_sec) div count(1)").alias("avg_time_sec"))


def time_in_session_per_ip(sessions: DataFrame) -> DataFrame:
    """``session, ip, first_sec, last_sec, span_sec, hits`` per session and client."""
    agg = sessions.groupBy("session_id", "ip").agg(
        F.min("ts_sec").alias("first_sec"),
        F.max("ts_sec").alias("last_sec"),
        F.count(F.lit(1)).alias("hits"),
    )
    return _with_session_text(agg).select(
        "session", "ip", "first_sec", "last_sec",
        (F.col("last_sec") - F.col("first_sec")).alias("span_sec"), "hits",
    )


def avg_session_span_per_ip(sessions: DataFrame) -> DataFrame:
    """``ip, sessions, avg_span_sec``: mean per-session active span, rounded down."""
    per_session = sessions.groupBy("session_id", "ip").agg(
        (F.max("ts_sec") - F.min("ts_sec")).alias("span_sec")
    )
    return per_session.groupBy("ip").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.expr("sum(span_sec) div count(1)").alias("avg_span_sec"),
    )


def session_summary(sessions: DataFrame) -> DataFrame:
    """One row per session: bounds, hits, distinct clients and distinct URLs.

    Hits are first counted by session, client and URL, so they are read and
    shuffled once, and the two distinct counts work on those fewer rows.
    """
    counts = sessions.groupBy("session_id", "ip", "url").agg(
        F.min("anchor_sec").alias("anchor_sec"), F.max("ts_sec").alias("last_sec"), F.count(F.lit(1)).alias("hits")
    )
    summary = counts.groupBy("session_id").agg(
        F.min("anchor_sec").alias("anchor_sec"),
        F.max("last_sec").alias("last_sec"),
        F.sum("hits").alias("hits"),
        F.count_distinct("ip").alias("clients"),
        F.count_distinct("url").alias("unique_urls"),
    )
    return _with_session_text(summary).select(
        "session_id", "session", "anchor_sec", "last_sec", "hits", "clients", "unique_urls"
    )


def new_clients_per_session(sessions: DataFrame) -> DataFrame:
    """``session, clients, new_clients``: clients seen, and those seen for the first time."""
    pairs = sessions.select("session_id", "ip").distinct()
    first = pairs.groupBy("ip").agg(F.min("session_id").alias("session_id"))
    new = first.groupBy("session_id").agg(F.count(F.lit(1)).alias("new_clients"))
    seen = pairs.groupBy("session_id").agg(F.count(F.lit(1)).alias("clients"))
    joined = seen.join(new, "session_id", "left").fillna(0, subset=["new_clients"])
    return _with_session_text(joined).select("session", "clients", "new_clients")


def top_url_per_session(sessions: DataFrame) -> DataFrame:
    """``session, url, hits``: each session's most requested URL (ties: smallest URL)."""
    counts = sessions.groupBy("session_id", "url").agg(F.count(F.lit(1)).alias("hits"))
    best = counts.groupBy("session_id").agg(_most_hits_then_smallest_url().alias("b"))
    return _with_session_text(best).select(
        "session", F.col("b.url").alias("url"), (-F.col("b.neg_hits")).alias("hits")
    )


def top_clients_per_session(sessions: DataFrame, k: int = 10) -> DataFrame:
    """``session, rank, ip, hits``: the k busiest clients of each session.

    ``row_number() <= k`` lets Spark insert a per-task group limit before the
    shuffle, so only k rows per session and task move.
    """
    counts = sessions.groupBy("session_id", "ip").agg(F.count(F.lit(1)).alias("hits"))
    w = Window.partitionBy("session_id").orderBy(F.desc("hits"), F.asc("ip"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return _with_session_text(ranked).select("session", F.col("rank").cast("int"), "ip", "hits")


# ---------------------------------------------------------------- client reports


def time_spent_per_ip_url(hits: DataFrame) -> DataFrame:
    """``ip, url, span_sec``: last minus first hit per client and URL, whole input."""
    return hits.groupBy("ip", "url").agg((F.max("ts_sec") - F.min("ts_sec")).alias("span_sec"))


def avg_time_per_ip(hits: DataFrame) -> DataFrame:
    """``ip, avg_time_sec``: mean of a client's per-URL spans, zero spans included, rounded down."""
    spans = time_spent_per_ip_url(hits)
    return spans.groupBy("ip").agg(
        F.expr("sum(span_sec) div count(1)").alias("avg_time_sec")
    )


def hits_per_ip_url(hits: DataFrame) -> DataFrame:
    """``ip, url, hits``: hits per client and URL over the whole input."""
    return hits.groupBy("ip", "url").agg(F.count(F.lit(1)).alias("hits"))


def top_url_from_counts(counts: DataFrame, key: str = "ip") -> DataFrame:
    """Most-hit URL per ``key`` from ``key, url, hits`` rows; ties go to the smallest URL."""
    best = counts.groupBy(key).agg(_most_hits_then_smallest_url().alias("b"))
    return best.select(key, F.col("b.url").alias("url"), (-F.col("b.neg_hits")).alias("hits"))


def top_url_per_ip(hits: DataFrame) -> DataFrame:
    """``ip, url, hits``: each client's most-hit URL, whole URL kept, ties to the smallest URL."""
    return top_url_from_counts(hits_per_ip_url(hits))


def rank_top(df: DataFrame, value_col: str, k: int = 10, key: str = "ip") -> DataFrame:
    """First ``k`` rows by ``value_col`` descending then ``key`` ascending, with ``rank``.

    ``orderBy().limit()`` plans as a bounded top-k per task
    (``TakeOrderedAndProject``); only k rows reach the final ranking step.
    """
    top = df.orderBy(F.desc(value_col), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc(value_col), F.asc(key))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def most_engaged_ips(hits: DataFrame, k: int = 10) -> DataFrame:
    """``rank, ip, avg_time_sec``: the k clients with the largest ``avg_time_per_ip``."""
    return rank_top(avg_time_per_ip(hits), "avg_time_sec", k).select("rank", "ip", "avg_time_sec")


def engaged_clients_with_top_url(hits: DataFrame, k: int = 10) -> DataFrame:
    """The k most engaged clients, each with its most-hit URL and that URL's hits.

    Time and favourite URL follow from one aggregate by client and URL, so the hits are read once.
    """
    per_url = hits.groupBy("ip", "url").agg(
        F.count(F.lit(1)).alias("hits"), (F.max("ts_sec") - F.min("ts_sec")).alias("span_sec")
    )
    per_ip = per_url.groupBy("ip").agg(
        F.expr("sum(span_sec) div count(1)").alias("avg_time_sec"), _most_hits_then_smallest_url().alias("b")
    )
    return rank_top(per_ip, "avg_time_sec", k).select(
        "rank", "ip", "avg_time_sec", F.col("b.url").alias("top_url"), (-F.col("b.neg_hits")).alias("top_url_hits")
    ).orderBy("rank")


def client_profile(sessions: DataFrame) -> DataFrame:
    """One row per client: hits, sessions, distinct URLs, engagement and favourite URL.

    All five measures derive from one per-(client, URL) aggregate plus one
    per-(client, session) aggregate, so the sessionized hits are shuffled
    twice and everything after that works on the aggregates.
    """
    per_url = sessions.groupBy("ip", "url").agg(
        F.count(F.lit(1)).alias("hits"),
        (F.max("ts_sec") - F.min("ts_sec")).alias("span_sec"),
    )
    per_ip = per_url.groupBy("ip").agg(
        F.sum("hits").alias("hits"),
        F.count(F.lit(1)).alias("unique_urls"),
        F.expr("sum(span_sec) div count(1)").alias("avg_time_sec"),
        _most_hits_then_smallest_url().alias("b"),
    )
    per_session = sessions.select("ip", "session_id").distinct().groupBy("ip").agg(
        F.count(F.lit(1)).alias("sessions")
    )
    return per_ip.join(per_session, "ip").select(
        "ip", "hits", "sessions", "unique_urls", "avg_time_sec",
        F.col("b.url").alias("top_url"), (-F.col("b.neg_hits")).alias("top_url_hits"),
    )


# ---------------------------------------------------------------- DuckDB statements
# Independent statements of the reports, used to check the Spark plans. Each
# builder takes the SQL of its input: hits ``ip, ts_sec, url`` or sessionized
# hits (hits plus ``session_id, session, anchor_sec``).


def hits_per_session_ip_sql(s: str) -> str:
    return f"SELECT session, ip, count(*) AS hits FROM ({s}) GROUP BY session, ip"


def unique_urls_per_session_sql(s: str) -> str:
    return f"SELECT session, count(DISTINCT url) AS unique_urls FROM ({s}) GROUP BY session"


def unique_urls_per_session_ip_sql(s: str) -> str:
    return f"SELECT session, ip, count(DISTINCT url) AS unique_urls FROM ({s}) GROUP BY session, ip"


def time_spent_per_ip_url_sql(h: str) -> str:
    return f"SELECT ip, url, max(ts_sec) - min(ts_sec) AS span_sec FROM ({h}) GROUP BY ip, url"


def avg_time_per_ip_sql(h: str) -> str:
    return (f"SELECT ip, (sum(span_sec) // count(*))::BIGINT AS avg_time_sec "
            f"FROM ({time_spent_per_ip_url_sql(h)}) GROUP BY ip")


def hits_per_ip_url_sql(h: str) -> str:
    return f"SELECT ip, url, count(*) AS hits FROM ({h}) GROUP BY ip, url"


def top_url_per_ip_sql(h: str) -> str:
    return f"""
SELECT ip, url, hits FROM (
  SELECT ip, url, hits, row_number() OVER (PARTITION BY ip ORDER BY hits DESC, url ASC) AS r
  FROM ({hits_per_ip_url_sql(h)})
) WHERE r = 1
"""


def most_engaged_ips_sql(h: str, k: int = 10) -> str:
    return f"""
SELECT (row_number() OVER (ORDER BY avg_time_sec DESC, ip ASC))::INT AS rank, ip, avg_time_sec
FROM ({avg_time_per_ip_sql(h)}) ORDER BY avg_time_sec DESC, ip ASC LIMIT {int(k)}
"""


_S = sessionize_sql(WEB_HITS_SQL, 300)
_H = WEB_HITS_SQL

HITS_PER_SESSION_IP_SQL = hits_per_session_ip_sql(_S)
UNIQUE_URLS_PER_SESSION_SQL = unique_urls_per_session_sql(_S)
UNIQUE_URLS_PER_SESSION_IP_SQL = unique_urls_per_session_ip_sql(_S)
TIME_SPENT_PER_IP_URL_SQL = time_spent_per_ip_url_sql(_H)
AVG_TIME_PER_IP_SQL = avg_time_per_ip_sql(_H)
HITS_PER_IP_URL_SQL = hits_per_ip_url_sql(_H)
TOP_URL_PER_IP_SQL = top_url_per_ip_sql(_H)
MOST_ENGAGED_IPS_SQL = most_engaged_ips_sql(_H)

SESSION_URL_HITS_SQL = f"SELECT session, ip, url, count(*) AS hits FROM ({_S}) GROUP BY session, ip, url"

TIME_IN_SESSION_PER_IP_SQL = f"""
SELECT session, ip, min(ts_sec) AS first_sec, max(ts_sec) AS last_sec,
       max(ts_sec) - min(ts_sec) AS span_sec, count(*) AS hits
FROM ({_S}) GROUP BY session, ip
"""

AVG_SESSION_SPAN_PER_IP_SQL = f"""
SELECT ip, count(*) AS sessions, (sum(span) // count(*))::BIGINT AS avg_span_sec
FROM (SELECT session, ip, max(ts_sec) - min(ts_sec) AS span FROM ({_S}) GROUP BY session, ip)
GROUP BY ip
"""

SESSION_SUMMARY_SQL = f"""
SELECT session_id, session, min(anchor_sec) AS anchor_sec, max(ts_sec) AS last_sec, count(*) AS hits,
       count(DISTINCT ip) AS clients, count(DISTINCT url) AS unique_urls
FROM ({_S}) GROUP BY session_id, session
"""

NEW_CLIENTS_PER_SESSION_SQL = f"""
WITH s AS ({_S}),
firsts AS (SELECT ip, min(session_id) AS first_id FROM s GROUP BY ip)
SELECT s.session, count(DISTINCT s.ip) AS clients,
       count(DISTINCT CASE WHEN f.first_id = s.session_id THEN s.ip END) AS new_clients
FROM s JOIN firsts f USING (ip) GROUP BY s.session
"""

TOP_URL_PER_SESSION_SQL = f"""
SELECT session, url, hits FROM (
  SELECT session, url, hits, row_number() OVER (PARTITION BY session ORDER BY hits DESC, url ASC) AS r
  FROM (SELECT session, url, count(*) AS hits FROM ({_S}) GROUP BY session, url)
) WHERE r = 1
"""

TOP_CLIENTS_PER_SESSION_SQL = f"""
SELECT session, rank::INT AS rank, ip, hits FROM (
  SELECT session, ip, hits, row_number() OVER (PARTITION BY session ORDER BY hits DESC, ip ASC) AS rank
  FROM (SELECT session, ip, count(*) AS hits FROM ({_S}) GROUP BY session, ip)
) WHERE rank <= 10
"""

ENGAGED_CLIENTS_WITH_TOP_URL_SQL = f"""
SELECT m.rank, m.ip, m.avg_time_sec, t.url AS top_url, t.hits AS top_url_hits
FROM ({MOST_ENGAGED_IPS_SQL}) m JOIN ({TOP_URL_PER_IP_SQL}) t USING (ip)
"""

CLIENT_PROFILE_SQL = f"""
WITH s AS ({_S}),
per_url AS (SELECT ip, url, count(*) AS hits, max(ts_sec) - min(ts_sec) AS span FROM s GROUP BY ip, url),
per_ip AS (SELECT ip, sum(hits)::BIGINT AS hits, count(*) AS unique_urls,
                  (sum(span) // count(*))::BIGINT AS avg_time_sec FROM per_url GROUP BY ip),
fav AS (SELECT ip, url AS top_url, hits AS top_url_hits FROM (
          SELECT ip, url, hits, row_number() OVER (PARTITION BY ip ORDER BY hits DESC, url ASC) AS r
          FROM per_url) WHERE r = 1),
ses AS (SELECT ip, count(DISTINCT session_id) AS sessions FROM s GROUP BY ip)
SELECT ip, hits, sessions, unique_urls, avg_time_sec, top_url, top_url_hits
FROM per_ip JOIN ses USING (ip) JOIN fav USING (ip)
"""

WRITE_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY session, ip) AS n, '(' || session || ',' || ip || ',' || hits || ')' AS line
FROM ({HITS_PER_SESSION_IP_SQL})
"""

FIRST_LAST_PER_IP_URL_SQL = f"""
SELECT ip, url, min(ts_sec) AS first_sec, max(ts_sec) AS last_sec, max(ts_sec) - min(ts_sec) AS span_sec
FROM ({_H}) GROUP BY ip, url
"""
