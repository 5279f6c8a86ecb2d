from __future__ import annotations

import glob
import gzip
import os

import pytest

from logslice.operators import audit as AU
from logslice.operators import ingest as I
from logslice.operators import sessions as S
from logslice.plans import jobs as J
from logslice.sinks.reports import read_report_lines, write_report
from logslice.sources.access_log import read_access_log
from tests import golden as G
from tests.conftest import assert_same_rows, duck


def write_golden_logs(folder: str) -> None:
    """The golden log as two objects in nested folders: one gzip, one plain with odd lines."""
    os.makedirs(f"{folder}/2015/07/22", exist_ok=True)
    with gzip.open(f"{folder}/2015/07/22/a.log.gz", "wt", encoding="utf-8", newline="") as f:
        f.write("\n".join(G.LINES[:6]) + "\n")
    # Made-up damaged lines: empty, blank, a header and a lone dash.
    odd = ["", "   ", "#Version: 1.0", "-"]
    with open(f"{folder}/2015/07/22/b.log", "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(G.LINES[6:] + odd) + "\n")


def report_lines(folder: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(f"{folder}/part-*")):
        with open(part, encoding="utf-8") as f:
            out.extend(f.read().splitlines())
    return out


def test_read_access_log_plain_and_gzip(spark, tmp_dir):
    write_golden_logs(f"{tmp_dir}/logs")
    values = sorted(r.value for r in read_access_log(spark, f"{tmp_dir}/logs").collect())
    assert values == sorted(G.LINES + ["", "   ", "#Version: 1.0", "-"])


def test_carriage_return_kept(spark, tmp_dir):
    with open(f"{tmp_dir}/x.log", "w", newline="") as f:
        f.write(G.LINES[0] + "\r\n" + G.LINES[1] + "\n")
    values = sorted(r.value for r in read_access_log(spark, f"{tmp_dir}/x.log").collect())
    assert values == sorted([G.LINES[0] + "\r", G.LINES[1]])


def test_write_report_format_order_and_overwrite(spark, tmp_dir):
    df = spark.createDataFrame(
        [(f"Session_{i}", "192.0.2.1", i) for i in range(1, 12)], "session string, ip string, hits bigint"
    )
    path = f"{tmp_dir}/report"
    write_report(df.repartition(4), path, sort_by=("session", "ip"))
    lines = report_lines(path)
    assert lines[:4] == ["(Session_1,192.0.2.1,1)", "(Session_10,192.0.2.1,10)",
                         "(Session_11,192.0.2.1,11)", "(Session_2,192.0.2.1,2)"]
    back = read_report_lines(spark, path).orderBy("n").collect()
    assert [r.line for r in back] == lines and [r.n for r in back] == list(range(1, 12))
    with pytest.raises(Exception):
        write_report(df, path)
    write_report(df.limit(2), path, sort_by=("session",), mode="overwrite")
    assert len(report_lines(path)) == 2


def test_run_log_reports_on_golden_log(spark, tmp_dir, capsys):
    write_golden_logs(f"{tmp_dir}/logs")
    out = f"{tmp_dir}/out"
    top = J.run_log_reports(spark, f"{tmp_dir}/logs", out, 5)
    assert [r.ip for r in top.orderBy("rank").collect()] == G.MOST_ENGAGED
    assert report_lines(f"{out}/{J.PAGE_HITS_DIR}") == G.REPORT_LINES
    assert report_lines(f"{out}/{J.UNIQUE_URLS_DIR}") == [
        "(Session_1,2)", "(Session_2,3)", "(Session_3,1)", "(Session_4,1)"
    ]
    assert sorted(report_lines(f"{out}/{J.AVG_TIME_DIR}")) == sorted(
        f"({ip},{avg})" for ip, avg in G.AVG_TIME
    )
    printed = capsys.readouterr().out
    assert "invalid lines dropped: 4" in printed
    # A rerun replaces the folders with the same content.
    J.run_log_reports(spark, f"{tmp_dir}/logs", out, 5)
    assert report_lines(f"{out}/{J.PAGE_HITS_DIR}") == G.REPORT_LINES


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_single_report_jobs(spark, request, which, tmp_dir):
    tables = request.getfixturevalue(which)
    lines, con = spark.read.parquet(f"{tables}/log_lines.parquet"), duck(tables)
    cached = len(spark.sparkContext._jsc.getPersistentRDDs())
    sessions = J.session_reports_job(spark, lines, tmp_dir)
    engagement = J.engagement_report_job(spark, lines, tmp_dir)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= cached
    assert_same_rows(sessions, con, J.SESSION_REPORTS_JOB_SQL)
    assert_same_rows(engagement, con, J.ENGAGEMENT_REPORT_JOB_SQL)
    assert_same_rows(J.top_url_job(spark, lines), con, J.TOP_URL_JOB_SQL)
    page = sessions.where(f"report = '{J.PAGE_HITS_DIR}'").orderBy("session", "ip").collect()
    assert report_lines(f"{tmp_dir}/{J.PAGE_HITS_DIR}") == [f"({r.session},{r.ip},{r.value})" for r in page]


def test_command_line_usage():
    assert J.main([]) == 1
    assert J.main(["only-input"]) == 1
    assert J.main(["a", "b", "5", "extra"]) == 1


def test_ingest_log_lines_one_pass(spark, tmp_dir, odd):
    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    hits = J.ingest_log_lines(spark, lines, f"{tmp_dir}/ingest")
    quarantine = J.read_quarantine(spark, f"{tmp_dir}/ingest")
    assert hits.count() + quarantine.count() == lines.count()
    con = duck(odd)
    assert_same_rows(hits, con, J.INGEST_LOG_LINES_SQL)
    assert_same_rows(quarantine, con, I.QUARANTINE_INVALID_LINES_SQL)


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_audits_match_duckdb(spark, request, which):
    tables = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{tables}/log_lines.parquet")
    files = spark.read.parquet(f"{tables}/log_files.parquet")
    con = duck(tables)
    assert_same_rows(AU.ingest_audit_per_file(lines, files), con, AU.INGEST_AUDIT_PER_FILE_SQL)
    assert_same_rows(AU.redelivered_objects(files, lines), con, AU.REDELIVERED_OBJECTS_SQL)
    assert_same_rows(AU.deduplicated_hits(lines, files), con, AU.DEDUPLICATED_HITS_SQL)
    hits = I.filter_valid_hits(lines)
    rec = AU.reconcile_session_hits(hits, S.sessionize(hits, 5))
    assert rec.where("NOT matches").count() == 0
    assert_same_rows(rec, con, AU.RECONCILE_SESSION_HITS_SQL)


def test_redelivered_detects_different_lines(spark):
    # A manifest and lines made up for the test: one window delivered twice with
    # equal lines (and a manifest row listed twice), one with different lines.
    files = spark.createDataFrame(
        [("k1", "web", "10.0.0.1", 1, 2), ("k2", "web", "10.0.0.1", 1, 3), ("k2", "web", "10.0.0.1", 1, 3),
         ("k3", "web", "10.0.0.2", 1, 2), ("k4", "web", "10.0.0.2", 1, 5)],
        "file_key string, lb_name string, node_ip string, window_start bigint, delivered_at bigint",
    )
    lines = spark.createDataFrame(
        [("k1", 1, "x"), ("k2", 1, "x"), ("k2", 1, "x"), ("k3", 1, "x"), ("k4", 1, "y")],
        "file_key string, line_no bigint, value string",
    )
    rows = {(r.node_ip, r.copies, r.same_lines) for r in AU.redelivered_objects(files, lines).collect()}
    assert rows == {("10.0.0.1", 2, True), ("10.0.0.2", 2, False)}


def test_read_log_objects_numbers_lines_per_object(spark, tmp_dir):
    from logslice.sources.access_log import read_log_objects

    write_golden_logs(f"{tmp_dir}/logs")
    rows = read_log_objects(spark, f"{tmp_dir}/logs").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_key.rsplit("/", 1)[-1], []).append((r.line_no, r.value))
    assert sorted(by_file["a.log.gz"]) == list(enumerate(G.LINES[:6], start=1))
    assert sorted(by_file["b.log"]) == list(enumerate(G.LINES[6:] + ["", "   ", "#Version: 1.0", "-"], start=1))


def test_numbering_survives_split_files(spark, tmp_dir):
    from logslice.sources.access_log import number_lines

    # A plain file large enough to be read in several splits.
    lines = [f"line {i:06d} " + "x" * 80 for i in range(20000)]
    with open(f"{tmp_dir}/big.log", "w") as f:
        f.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        text = spark.read.option("lineSep", "\n").text(f"{tmp_dir}/big.log")
        assert text.rdd.getNumPartitions() > 1
        got = sorted((r.line_no, r.value) for r in number_lines(text).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == list(enumerate(lines, start=1))


def test_lines_are_compared_by_digest(spark, odd):
    files, lines = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("log_files", "log_lines"))
    for rows in (AU.redelivered_objects(files, lines), AU.deduplicated_hits(lines, files)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        # Lines lose their text before they meet the manifest.
        assert plan.index("sha2(") > plan.index("Join")
