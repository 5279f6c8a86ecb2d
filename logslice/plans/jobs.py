"""Batch jobs from raw log lines to stored tables and report folders.

Each job parses the lines once, keeps the parsed hits for the several
reports that read them (``persist`` to memory and disk: a lost executor's
blocks are recomputed from the lines), and writes its outputs with Spark's
file commit protocol, so a rerun after a stop replaces earlier output
instead of adding to it.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logslice.operators import metrics as M
from logslice.operators.ingest import FILTER_VALID_HITS_SQL, INGESTED_HITS_SQL, parse_lines
from logslice.operators.metrics import (
    avg_time_per_ip_sql,
    hits_per_session_ip_sql,
    most_engaged_ips_sql,
    top_url_per_ip_sql,
    unique_urls_per_session_ip_sql,
    unique_urls_per_session_sql,
)
from logslice.operators.sessions import sessionize_sql, sessionize_with_chain
from logslice.operators.visits import visits_per_ip
from logslice.plans.storage import checkpointed
from logslice.sinks.reports import write_report
from logslice.sources.access_log import read_access_log

PAGE_HITS_DIR = "pageHitByIpPerSession"
UNIQUE_URLS_DIR = "uniqueURLHitPerSession"
UNIQUE_URLS_IP_DIR = "uniqueURLHitPerSessionPerIP"
AVG_TIME_DIR = "avgSessionTimePerIp"
VISITS_DIR = "sessionizeByIp"

USAGE = (
    "Usage: run_log_reports <input-file-or-dir> <output-dir> [session-window-minutes]\n"
    "  Reads access-log lines (plain or gzip), writes the four report folders\n"
    "  under <output-dir> and prints the ten most engaged clients."
)


@dataclass
class LineCounts:
    valid: int
    invalid: int


def _lines_of(spark: SparkSession, lines: DataFrame | str) -> DataFrame:
    return read_access_log(spark, lines) if isinstance(lines, str) else lines


def parsed_hits(lines: DataFrame) -> DataFrame:
    """Parsed lines reduced to ``ip, ts_sec, url, reason``, persisted for reuse."""
    return parse_lines(lines, keep=()).select("ip", "ts_sec", "url", "reason").persist(
        StorageLevel.MEMORY_AND_DISK
    )


def count_lines(parsed: DataFrame) -> LineCounts:
    row = parsed.agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("invalid"),
    ).first()
    return LineCounts(int(row["valid"]), int(row["invalid"]))


def valid_hits(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("ip", "ts_sec", "url")


def _out(output_dir: str, name: str) -> str:
    return f"{output_dir.rstrip('/')}/{name}"


def _write_session_reports(urls: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write and return the three session reports, from rows that are unique by session, client and URL."""
    page = urls.groupBy("session", "ip").agg(F.sum("hits").alias("hits"))
    uniq = urls.groupBy("session").agg(F.count_distinct("url").alias("unique_urls"))
    uniq_ip = urls.groupBy("session", "ip").agg(F.count(F.lit(1)).alias("unique_urls"))
    write_report(page, _out(output_dir, PAGE_HITS_DIR), sort_by=("session", "ip"), mode="overwrite")
    write_report(uniq, _out(output_dir, UNIQUE_URLS_DIR), sort_by=("session",), mode="overwrite")
    write_report(uniq_ip, _out(output_dir, UNIQUE_URLS_IP_DIR), sort_by=("session", "ip"), mode="overwrite")
    return page, uniq, uniq_ip


def run_log_reports(spark: SparkSession, lines: DataFrame | str, output_dir: str, window_minutes: int = 5,
                    k: int = 10, show: bool = True) -> DataFrame:
    """Logs to the four report folders and the k most engaged clients.

    Writes ``pageHitByIpPerSession`` ``(session,ip,hits)``,
    ``uniqueURLHitPerSession`` ``(session,unique_urls)`` and
    ``uniqueURLHitPerSessionPerIP`` ``(session,ip,unique_urls)``, each sorted by
    session text then ip text, and ``avgSessionTimePerIp``
    ``(ip,avg_time_sec)`` unsorted; prints the number of dropped lines and the
    top k; returns the top k as ``rank, ip, avg_time_sec``. Existing folders
    are replaced.
    """
    parsed = parsed_hits(_lines_of(spark, lines))
    counts = count_lines(parsed)
    print(f"valid lines: {counts.valid}, invalid lines dropped: {counts.invalid}")
    hits = valid_hits(parsed)
    sessions, chain = sessionize_with_chain(hits, window_minutes)
    # One row for each session, client and URL feeds all reports.
    spans = M.session_url_spans(sessions).persist(StorageLevel.MEMORY_AND_DISK)
    _write_session_reports(spans, output_dir)
    avg = M.avg_time_of_spans(spans).persist(StorageLevel.MEMORY_AND_DISK)
    write_report(avg, _out(output_dir, AVG_TIME_DIR), mode="overwrite")
    top = M.rank_top(avg, "avg_time_sec", k).select("rank", "ip", "avg_time_sec")
    top_rows = top.collect()
    if show:
        print(f"top {k} most engaged clients:")
        for r in top_rows:
            print(f"{r['rank']:>3}  {r['ip']}  {r['avg_time_sec']}")
    spans.unpersist()
    avg.unpersist()
    chain.release()
    parsed.unpersist()
    schema = T.StructType([
        T.StructField("rank", T.IntegerType()), T.StructField("ip", T.StringType()),
        T.StructField("avg_time_sec", T.LongType()),
    ])
    return spark.createDataFrame([tuple(r) for r in top_rows], schema)


def session_reports_job(spark: SparkSession, lines: DataFrame | str, output_dir: str,
                        window_minutes: int = 5) -> DataFrame:
    """Logs to the three per-session report folders; returns them as one table.

    Returned columns ``report, session, ip, value``; the
    ``uniqueURLHitPerSession`` rows have a null ip. Each report is also
    written, sorted by session text then ip text.
    """
    parsed = parsed_hits(_lines_of(spark, lines))
    counts = count_lines(parsed)
    print(f"valid lines: {counts.valid}, invalid lines dropped: {counts.invalid}")
    sessions, chain = sessionize_with_chain(valid_hits(parsed), window_minutes)
    # One row for each session, client and URL feeds all three reports.
    urls = checkpointed(M.session_url_hits(sessions))
    chain.release()
    parsed.unpersist()
    page, uniq, uniq_ip = _write_session_reports(urls, output_dir)
    return (
        page.select(F.lit(PAGE_HITS_DIR).alias("report"), "session", "ip", F.col("hits").alias("value"))
        .unionByName(uniq.select(F.lit(UNIQUE_URLS_DIR).alias("report"), "session",
                                 F.lit(None).cast("string").alias("ip"), F.col("unique_urls").alias("value")))
        .unionByName(uniq_ip.select(F.lit(UNIQUE_URLS_IP_DIR).alias("report"), "session", "ip",
                                    F.col("unique_urls").alias("value")))
    )


def engagement_report_job(spark: SparkSession, lines: DataFrame | str, output_dir: str, k: int = 10) -> DataFrame:
    """Logs to ``avgSessionTimePerIp`` and the printed top k; returns ``ip, avg_time_sec``."""
    parsed = parsed_hits(_lines_of(spark, lines))
    counts = count_lines(parsed)
    print(f"valid lines: {counts.valid}, invalid lines dropped: {counts.invalid}")
    avg = checkpointed(M.avg_time_per_ip(valid_hits(parsed)))
    parsed.unpersist()
    write_report(avg, _out(output_dir, AVG_TIME_DIR), mode="overwrite")
    print(f"top {k} most engaged clients:")
    M.rank_top(avg, "avg_time_sec", k).select("rank", "ip", "avg_time_sec").show(k, truncate=False)
    return avg


def top_url_job(spark: SparkSession, lines: DataFrame | str) -> DataFrame:
    """Logs to each client's most-hit URL: ``ip, url, hits`` (ties to the smallest URL)."""
    parsed = parse_lines(_lines_of(spark, lines), keep=())
    return M.top_url_per_ip(valid_hits(parsed))


def visit_report_job(spark: SparkSession, lines: DataFrame | str, output_dir: str, limit_minutes: int = 5) -> DataFrame:
    """Logs to each client's own visits, ended by ``limit_minutes`` without a hit.

    Writes ``sessionizeByIp`` ``(ip,visit_no,start_sec,end_sec,duration_sec,hits,unique_urls)``,
    unsorted, and returns the same rows.
    """
    hits = valid_hits(parse_lines(_lines_of(spark, lines), keep=()))
    visits = checkpointed(visits_per_ip(hits, limit_minutes))
    write_report(visits, _out(output_dir, VISITS_DIR), mode="overwrite")
    return visits


# ---------------------------------------------------------------- stored tables

HIT_COLUMNS = ("file_key", "line_no", "ip", "ts_sec", "url")
QUARANTINE_COLUMNS = ("file_key", "line_no", "value", "reason")
OUTCOME = "outcome"
OUTCOME_HIT = "hit"
OUTCOME_QUARANTINE = "quarantine"


def parse_for_ingest(lines: DataFrame) -> DataFrame:
    """Lines parsed into the union of the hits and quarantine rows, tagged by ``outcome``.

    The line text is kept only for quarantined rows.
    """
    parsed = parse_lines(lines, keep=("file_key", "line_no", "value"))
    bad = F.col("reason").isNotNull()
    return parsed.select(
        "file_key", "line_no", "ip", "ts_sec", "url",
        F.when(bad, F.col("value")).alias("value"), "reason",
        F.when(bad, F.lit(OUTCOME_QUARANTINE)).otherwise(F.lit(OUTCOME_HIT)).alias(OUTCOME),
    )


def write_ingested(parsed: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write hits and quarantine in one pass, as ``outcome=hit`` and ``outcome=quarantine``."""
    parsed.write.mode(mode).partitionBy(OUTCOME).parquet(path)


def read_ingested_hits(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    paths = [path] if isinstance(path, str) else list(path)
    return _read_outcome(spark, paths, OUTCOME_HIT, HIT_COLUMNS)


def read_quarantine(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    paths = [path] if isinstance(path, str) else list(path)
    return _read_outcome(spark, paths, OUTCOME_QUARANTINE, QUARANTINE_COLUMNS)


_INGEST_SCHEMA = T.StructType([
    T.StructField("file_key", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("ip", T.StringType()), T.StructField("ts_sec", T.LongType()),
    T.StructField("url", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def _read_outcome(spark: SparkSession, paths: list[str], outcome: str, cols: Sequence[str]) -> DataFrame:
    from logslice.plans.storage import path_exists

    found = [f"{p.rstrip('/')}/{OUTCOME}={outcome}" for p in paths]
    found = [p for p in found if path_exists(spark, p)]
    if not found:
        return spark.createDataFrame([], _INGEST_SCHEMA).select(*cols)
    return spark.read.schema(_INGEST_SCHEMA).parquet(*found).select(*cols)


def ingest_log_lines(spark: SparkSession, lines: DataFrame, output_dir: str) -> DataFrame:
    """Store valid lines as a typed hits table and invalid ones in a quarantine.

    One scan and parse feeds both outputs (a single partitioned write).
    Prints the valid and invalid counts; returns the hits table read back:
    ``file_key, line_no, ip, ts_sec, url``.
    """
    write_ingested(parse_for_ingest(lines), output_dir)
    counts = (
        spark.read.parquet(output_dir).groupBy(OUTCOME).count().collect()
    )
    by = {r[OUTCOME]: r["count"] for r in counts}
    print(f"valid lines: {by.get(OUTCOME_HIT, 0)}, quarantined lines: {by.get(OUTCOME_QUARANTINE, 0)}")
    return read_ingested_hits(spark, output_dir)


def write_validated_hits(lines: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Store ``ip, ts_sec, url`` of every line, or fail at the first invalid line and store nothing.

    Validation runs inside the writing job, so a failure aborts that job and
    Spark's commit protocol publishes no data file.
    """
    from logslice.operators.ingest import validate_log_lines_strict

    validate_log_lines_strict(lines).write.mode(mode).parquet(path)
    return lines.sparkSession.read.parquet(path)


def write_sessionized_hits(hits: DataFrame, path: str, window_minutes: int = 5) -> DataFrame:
    """Sessionize hits and store them (replacing an earlier table); returns the table read back."""
    sessions, chain = sessionize_with_chain(M.usable_hits(hits), window_minutes)
    sessions.write.mode("overwrite").parquet(path)
    chain.release()
    return hits.sparkSession.read.parquet(path)


def main(argv: Sequence[str] | None = None) -> int:
    """Command line: ``run_log_reports <input> <output> [minutes]``."""
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) < 2 or len(args) > 3:
        print(USAGE)
        return 1
    try:
        minutes = int(args[2]) if len(args) == 3 else 5
    except ValueError:
        print(USAGE)
        return 1
    spark = SparkSession.builder.appName("run_log_reports").getOrCreate()
    run_log_reports(spark, args[0], args[1], minutes)
    return 0


if __name__ == "__main__":
    sys.exit(main())


# ---------------------------------------------------------------- DuckDB statements
# Independent statements of the jobs' returned rows over ``log_lines`` (W = 300).

_LOG_SESSIONS_SQL = sessionize_sql(FILTER_VALID_HITS_SQL, 300)

SESSION_REPORTS_JOB_SQL = f"""
SELECT 'pageHitByIpPerSession' AS report, session, ip, hits AS value FROM ({hits_per_session_ip_sql(_LOG_SESSIONS_SQL)})
UNION ALL
SELECT 'uniqueURLHitPerSession', session, NULL, unique_urls FROM ({unique_urls_per_session_sql(_LOG_SESSIONS_SQL)})
UNION ALL
SELECT 'uniqueURLHitPerSessionPerIP', session, ip, unique_urls FROM ({unique_urls_per_session_ip_sql(_LOG_SESSIONS_SQL)})
"""

RUN_LOG_REPORTS_SQL = most_engaged_ips_sql(FILTER_VALID_HITS_SQL)
ENGAGEMENT_REPORT_JOB_SQL = avg_time_per_ip_sql(FILTER_VALID_HITS_SQL)
TOP_URL_JOB_SQL = top_url_per_ip_sql(FILTER_VALID_HITS_SQL)
INGEST_LOG_LINES_SQL = INGESTED_HITS_SQL

INGEST_NEW_LOG_FILES_SQL = (
    f"SELECT * FROM ({INGESTED_HITS_SQL}) WHERE file_key IN (SELECT file_key FROM log_files)"
)
