from __future__ import annotations

import pytest

from logslice.operators import approx as A
from logslice.operators import ingest as I
from logslice.operators import metrics as M
from logslice.operators import sessions as S
from tests import golden as G
from tests.conftest import assert_same_rows, duck


@pytest.fixture(scope="module")
def golden(spark):
    lines = spark.createDataFrame([(v,) for v in G.LINES], "value string")
    hits = I.filter_valid_hits(lines)
    return hits, S.sessionize(hits, 5)


def rowset(df):
    return {tuple(r) for r in df.collect()}


def test_golden_session_reports(golden):
    hits, sessions = golden
    assert rowset(M.hits_per_session_ip(sessions)) == G.HITS_PER_SESSION_IP
    assert rowset(M.unique_urls_per_session(sessions)) == G.UNIQUE_URLS_PER_SESSION
    assert rowset(M.unique_urls_per_session_ip(sessions)) == G.UNIQUE_URLS_PER_SESSION_IP


def test_golden_client_reports(golden):
    hits, _ = golden
    assert rowset(M.time_spent_per_ip_url(hits)) == G.TIME_SPENT
    assert rowset(M.avg_time_per_ip(hits)) == G.AVG_TIME
    assert rowset(M.hits_per_ip_url(hits)) == G.HITS_PER_IP_URL
    assert rowset(M.top_url_per_ip(hits)) == G.TOP_URL
    assert [r.ip for r in M.most_engaged_ips(hits).orderBy("rank").collect()] == G.MOST_ENGAGED


def test_top_url_tie_goes_to_smallest(spark):
    # Hits made up for the test.
    hits = spark.createDataFrame(
        [("192.0.2.1", 1, "/b"), ("192.0.2.1", 2, "/b"), ("192.0.2.1", 3, "/a"), ("192.0.2.1", 4, "/a")],
        "ip string, ts_sec bigint, url string",
    )
    assert rowset(M.top_url_per_ip(hits)) == {("192.0.2.1", "/a", 2)}


def test_most_engaged_tie_by_ip(spark):
    hits = spark.createDataFrame([(f"192.0.2.{i}", 1, "/a") for i in range(1, 13)], "ip string, ts_sec bigint, url string")
    ips = [r.ip for r in M.most_engaged_ips(hits).orderBy("rank").collect()]
    assert len(ips) == 10 and "192.0.2.8" not in ips and "192.0.2.9" not in ips


def test_report_laws(golden):
    hits, sessions = golden
    per_ip = {}
    for r in M.hits_per_session_ip(sessions).collect():
        per_ip[r.ip] = per_ip.get(r.ip, 0) + r.hits
    lines = {r.ip: r["count"] for r in hits.groupBy("ip").count().collect()}
    assert per_ip == lines
    finest = M.session_url_hits(sessions).groupBy("session", "ip").sum("hits").collect()
    assert {(r[0], r[1], r[2]) for r in finest} == G.HITS_PER_SESSION_IP


CHECKS = [
    (M.hits_per_session_ip, M.HITS_PER_SESSION_IP_SQL, True),
    (M.unique_urls_per_session, M.UNIQUE_URLS_PER_SESSION_SQL, True),
    (M.unique_urls_per_session_ip, M.UNIQUE_URLS_PER_SESSION_IP_SQL, True),
    (M.session_url_hits, M.SESSION_URL_HITS_SQL, True),
    (M.time_in_session_per_ip, M.TIME_IN_SESSION_PER_IP_SQL, True),
    (M.avg_session_span_per_ip, M.AVG_SESSION_SPAN_PER_IP_SQL, True),
    (M.session_summary, M.SESSION_SUMMARY_SQL, True),
    (M.new_clients_per_session, M.NEW_CLIENTS_PER_SESSION_SQL, True),
    (M.top_url_per_session, M.TOP_URL_PER_SESSION_SQL, True),
    (M.top_clients_per_session, M.TOP_CLIENTS_PER_SESSION_SQL, True),
    (M.client_profile, M.CLIENT_PROFILE_SQL, True),
    (M.time_spent_per_ip_url, M.TIME_SPENT_PER_IP_URL_SQL, False),
    (M.avg_time_per_ip, M.AVG_TIME_PER_IP_SQL, False),
    (M.hits_per_ip_url, M.HITS_PER_IP_URL_SQL, False),
    (M.top_url_per_ip, M.TOP_URL_PER_IP_SQL, False),
    (M.most_engaged_ips, M.MOST_ENGAGED_IPS_SQL, False),
    (M.engaged_clients_with_top_url, M.ENGAGED_CLIENTS_WITH_TOP_URL_SQL, False),
]


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_reports_match_duckdb(spark, request, which):
    tables = request.getfixturevalue(which)
    hits = M.usable_hits(spark.read.parquet(f"{tables}/web_hits.parquet"))
    sessions = S.sessionize(hits, 5).cache()
    con = duck(tables)
    for fn, sql, on_sessions in CHECKS:
        assert_same_rows(fn(sessions if on_sessions else hits), con, sql)
    sessions.unpersist()


def test_approx_reports_within_bounds(spark, sf001):
    hits = M.usable_hits(spark.read.parquet(f"{sf001}/web_hits.parquet"))
    sessions = S.sessionize(hits, 5).cache()
    pairs = [
        (A.approx_unique_urls_per_session(sessions), M.unique_urls_per_session(sessions), ["session"]),
        (A.approx_unique_urls_per_session_ip(sessions), M.unique_urls_per_session_ip(sessions), ["session", "ip"]),
    ]
    for est, exact, keys in pairs:
        e = {tuple(r[k] for k in keys): r[-1] for r in est.collect()}
        x = {tuple(r[k] for k in keys): r[-1] for r in exact.collect()}
        assert e.keys() == x.keys()
        assert all(abs(e[k] - x[k]) <= max(1, 0.1 * x[k]) and e[k] >= 1 for k in x)
    clients = {r.session: r.clients for r in A.approx_clients_per_session(sessions).collect()}
    exact = {}
    for r in M.hits_per_session_ip(sessions).collect():
        exact[r.session] = exact.get(r.session, 0) + 1
    assert clients.keys() == exact.keys()
    assert all(abs(clients[k] - exact[k]) <= max(1, 0.1 * exact[k]) for k in exact)
    sessions.unpersist()


def test_span_quantiles_rank_error(spark, sf001):
    hits = M.usable_hits(spark.read.parquet(f"{sf001}/web_hits.parquet"))
    spans = sorted(r.span_sec for r in M.time_spent_per_ip_url(hits).collect())
    row = A.approx_span_quantiles(hits).first()
    n = len(spans)
    for q, v in ((0.5, row.p50_sec), (0.9, row.p90_sec), (0.99, row.p99_sec)):
        below = sum(1 for s in spans if s < v) / n
        at_or_below = sum(1 for s in spans if s <= v) / n
        assert v in spans and below <= q + 0.01 and at_or_below >= q - 0.01


def test_estimated_distinct_counts_of_small_groups(spark):
    # Made-up groups of 10 to 30 different values, where a coarse sketch is easily one off too many.
    rows = spark.range(4000).selectExpr("id session_id", "explode(sequence(1, cast(10 + id % 21 as int))) v")
    rows = rows.selectExpr("session_id", "'10.0.0.1' ip", "concat('https://www.example.com/', session_id, '/', v) url")
    got = A.approx_unique_urls_per_session(rows)
    wrong = got.selectExpr("unique_urls n", "10 + cast(substring(session, 9) as int) % 21 exact")
    assert wrong.where("abs(n - exact) > greatest(1, 0.1 * exact)").isEmpty()
