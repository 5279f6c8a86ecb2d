"""Streaming versions of the reports: hits or raw lines in, current reports out.

Every job takes a streaming DataFrame (any source: files landing in a
folder, Kafka, ...), a root folder for its state and outputs, and an
optional checkpoint folder (default ``<root>/_checkpoint``). With
``available_now=True`` the job processes everything available and returns
the published result; otherwise it keeps running and the query is returned.
Restarting with the same root and checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.operators import metrics as M
from logslice.operators.ingest import parse_lines
from logslice.operators.visits import DEFAULT_LIMIT_MINUTES, live_visits
from logslice.plans import jobs as J
from logslice.plans.storage import list_dirs
from logslice.sinks.reports import write_report
from logslice.streaming.rollup import PER_CLIENT_URL, PER_SECOND, HitRollupStream, expand_hits
from logslice.streaming.session_stream import SessionReportStream

# ---------------------------------------------------------------- reports over rollups


def client_url_of(per_second: DataFrame) -> DataFrame:
    """A per-second rollup reduced to the per-client-and-URL rollup."""
    return per_second.groupBy("ip", "url").agg(
        F.sum("n").cast("long").alias("n"), F.min("ts_sec").alias("first_sec"), F.max("ts_sec").alias("last_sec")
    )


def time_spent_of(client_url: DataFrame) -> DataFrame:
    return client_url.select("ip", "url", (F.col("last_sec") - F.col("first_sec")).alias("span_sec"))


def avg_time_of(client_url: DataFrame) -> DataFrame:
    return time_spent_of(client_url).groupBy("ip").agg(
        F.expr("sum(span_sec) div count(1)").alias("avg_time_sec")
    )


def top_url_of(client_url: DataFrame) -> DataFrame:
    return M.top_url_from_counts(client_url.select("ip", "url", F.col("n").alias("hits")))


def most_engaged_of(client_url: DataFrame, k: int = 10, averages: DataFrame | None = None) -> DataFrame:
    """The top k by average time; ``averages`` is ``avg_time_of`` the same rows, where it is stored already."""
    averages = avg_time_of(client_url) if averages is None else averages
    return M.rank_top(averages, "avg_time_sec", k).select("rank", "ip", "avg_time_sec")


# ---------------------------------------------------------------- hit streams


def _checkpoint(root: str, checkpoint: str | None) -> str:
    return checkpoint or f"{root.rstrip('/')}/_checkpoint"


def _run_report_stream(spark: SparkSession, hits_stream: DataFrame, root: str, kind: str, build,
                       checkpoint: str | None, available_now: bool, publish_every: int = 0):
    """Keep a rollup of the stream; the report is ``build`` over the folded rollup.

    By default nothing is rewritten per micro-batch (each batch only writes its
    partial rollup) and the returned report is a view computed on read, so it
    is always current. With ``publish_every=n`` the report is also stored as a
    table under ``<root>/result`` every n-th batch and when the run ends.
    """
    out = f"{root.rstrip('/')}/result"

    def publish(session: SparkSession, rollup: DataFrame) -> None:
        build(rollup).write.mode("overwrite").parquet(out)

    job = HitRollupStream(spark, root, kind, publish if publish_every else None, max(1, publish_every))
    query = job.run(hits_stream, _checkpoint(root, checkpoint), available_now)
    if not available_now:
        return query
    if publish_every:
        job.finish()
        return spark.read.parquet(out)
    return build(job.rollup())


_LABELLED_SCHEMA = (
    "ts_sec bigint, ip string, url string, n bigint, session_id bigint, session string, anchor_sec bigint"
)


def _hits_per_session_ip_rows(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("session_id", "session", "ip").agg(F.sum("n").cast("long").alias("hits"))


def _unique_urls_per_session_rows(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("session_id", "session").agg(F.count_distinct("url").alias("unique_urls"))


def _unique_urls_per_session_ip_rows(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("session_id", "session", "ip").agg(F.count_distinct("url").alias("unique_urls"))


def _sessionized_rows(labelled: DataFrame) -> DataFrame:
    return expand_hits(labelled).select("ip", "ts_sec", "url", "session_id", "session", "anchor_sec")


def _session_summary_rows(labelled: DataFrame) -> DataFrame:
    per_client = labelled.groupBy("session_id", "session", "ip").agg(
        F.min("anchor_sec").alias("anchor_sec"), F.max("ts_sec").alias("last_sec"),
        F.sum("n").cast("long").alias("hits"),
    )
    base = per_client.groupBy("session_id", "session").agg(
        F.min("anchor_sec").alias("anchor_sec"), F.max("last_sec").alias("last_sec"),
        F.sum("hits").cast("long").alias("hits"), F.count(F.lit(1)).alias("clients"),
    )
    urls = labelled.groupBy("session_id").agg(F.count_distinct("url").alias("unique_urls"))
    return base.join(urls, "session_id")


def _run_session_stream(spark: SparkSession, hits_stream: DataFrame, root: str, build, columns: list[str],
                        checkpoint: str | None, window_minutes: int, available_now: bool):
    job = SessionReportStream(spark, root, {"result": build}, window_minutes)
    query = job.run(hits_stream, _checkpoint(root, checkpoint), available_now)
    if not available_now:
        return query
    current = job.report("result")
    if current is None:
        current = build(spark.createDataFrame([], _LABELLED_SCHEMA))
    return current.select(*columns)


def stream_sessionize(spark: SparkSession, hits_stream: DataFrame, root: str, checkpoint: str | None = None,
                      window_minutes: int = 5, available_now: bool = True):
    """Stored labelled hits that always equal ``sessionize`` over all hits seen so far."""
    return _run_session_stream(spark, hits_stream, root, _sessionized_rows,
                               ["ip", "ts_sec", "url", "session_id", "session", "anchor_sec"],
                               checkpoint, window_minutes, available_now)


def stream_hits_per_session_ip(spark: SparkSession, hits_stream: DataFrame, root: str,
                               checkpoint: str | None = None, window_minutes: int = 5,
                               available_now: bool = True):
    return _run_session_stream(spark, hits_stream, root, _hits_per_session_ip_rows, ["session", "ip", "hits"],
                               checkpoint, window_minutes, available_now)


def stream_unique_urls_per_session(spark: SparkSession, hits_stream: DataFrame, root: str,
                                   checkpoint: str | None = None, window_minutes: int = 5,
                                   available_now: bool = True):
    return _run_session_stream(spark, hits_stream, root, _unique_urls_per_session_rows,
                               ["session", "unique_urls"], checkpoint, window_minutes, available_now)


def stream_unique_urls_per_session_ip(spark: SparkSession, hits_stream: DataFrame, root: str,
                                      checkpoint: str | None = None, window_minutes: int = 5,
                                      available_now: bool = True):
    return _run_session_stream(spark, hits_stream, root, _unique_urls_per_session_ip_rows,
                               ["session", "ip", "unique_urls"], checkpoint, window_minutes, available_now)


def stream_session_summary(spark: SparkSession, hits_stream: DataFrame, root: str,
                           checkpoint: str | None = None, window_minutes: int = 5, available_now: bool = True):
    """One line per session (bounds, hits, clients, distinct URLs) kept current on a stream."""
    return _run_session_stream(spark, hits_stream, root, _session_summary_rows,
                               ["session_id", "session", "anchor_sec", "last_sec", "hits", "clients", "unique_urls"],
                               checkpoint, window_minutes, available_now)


def stream_time_spent_per_ip_url(spark: SparkSession, hits_stream: DataFrame, root: str,
                                 checkpoint: str | None = None, available_now: bool = True,
                                 publish_every: int = 0):
    return _run_report_stream(spark, hits_stream, root, PER_CLIENT_URL, time_spent_of, checkpoint,
                              available_now, publish_every)


def stream_avg_time_per_ip(spark: SparkSession, hits_stream: DataFrame, root: str,
                           checkpoint: str | None = None, available_now: bool = True, publish_every: int = 0):
    return _run_report_stream(spark, hits_stream, root, PER_CLIENT_URL, avg_time_of, checkpoint,
                              available_now, publish_every)


def stream_top_url_per_ip(spark: SparkSession, hits_stream: DataFrame, root: str,
                          checkpoint: str | None = None, available_now: bool = True, publish_every: int = 0):
    return _run_report_stream(spark, hits_stream, root, PER_CLIENT_URL, top_url_of, checkpoint,
                              available_now, publish_every)


def stream_most_engaged_ips(spark: SparkSession, hits_stream: DataFrame, root: str,
                            checkpoint: str | None = None, k: int = 10, available_now: bool = True,
                            publish_every: int = 0):
    def top(rollup: DataFrame) -> DataFrame:
        return most_engaged_of(rollup, k)

    return _run_report_stream(spark, hits_stream, root, PER_CLIENT_URL, top, checkpoint, available_now,
                              publish_every)


def stream_visit_report(spark: SparkSession, lines_stream: DataFrame, root: str, checkpoint: str | None = None,
                        limit_minutes: int = DEFAULT_LIMIT_MINUTES, available_now: bool = True, publish_every: int = 0):
    """Each client's own visits on arriving log lines, and which of them are still open.

    A late line can lengthen a visit, start one or join two, however old it
    is, so hits are kept by second and the visits follow from them.
    """
    hits = J.valid_hits(parse_lines(lines_stream, keep=()))

    def visits(per_second: DataFrame) -> DataFrame:
        return live_visits(per_second, limit_minutes)

    return _run_report_stream(spark, hits, root, PER_SECOND, visits, checkpoint, available_now, publish_every)


# ---------------------------------------------------------------- raw line streams


class _IngestSink:
    """foreachBatch sink: parse a batch of lines once, write hits and quarantine for that batch id."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        J.write_ingested(J.parse_for_ingest(batch), f"{self.root}/batch_id={batch_id}")

    def batches(self, spark: SparkSession) -> list[str]:
        return [f"{self.root}/{d}" for d in list_dirs(spark, self.root) if d.startswith("batch_id=")]


def _start(stream: DataFrame, sink, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_ingest_log_lines(spark: SparkSession, lines_stream: DataFrame, root: str,
                            checkpoint: str | None = None, available_now: bool = True):
    """Append each batch's valid lines to the hits table and invalid ones to the quarantine.

    Returns the hits table ``file_key, line_no, ip, ts_sec, url``; the
    quarantine is ``read_quarantine`` of the same batch folders.
    """
    sink = _IngestSink(f"{root.rstrip('/')}/tables")
    query = _start(lines_stream, sink, _checkpoint(root, checkpoint), available_now)
    if not available_now:
        return query
    return J.read_ingested_hits(spark, sink.batches(spark))


def stream_quarantine_invalid_lines(spark: SparkSession, lines_stream: DataFrame, root: str,
                                    checkpoint: str | None = None, available_now: bool = True):
    """Divert each batch's unreadable lines, with their reason, into the quarantine table."""
    sink = _IngestSink(f"{root.rstrip('/')}/tables")
    query = _start(lines_stream, sink, _checkpoint(root, checkpoint), available_now)
    if not available_now:
        return query
    return J.read_quarantine(spark, sink.batches(spark))


class _LogReportStream(SessionReportStream):
    """Raw lines in: each batch is parsed, invalid lines counted, valid hits rolled up.

    The three session reports are kept incrementally as tables; the
    per-client engagement comes from a per-(client, URL) rollup; after each
    batch the four report folders and the top k are rewritten from those.
    """

    def __init__(self, spark: SparkSession, root: str, window_minutes: int, k: int, publish_every: int = 1):
        self.publish_every = max(1, publish_every)
        super().__init__(spark, root, {
            J.PAGE_HITS_DIR: _hits_per_session_ip_rows,
            J.UNIQUE_URLS_DIR: _unique_urls_per_session_rows,
            J.UNIQUE_URLS_IP_DIR: _unique_urls_per_session_ip_rows,
        }, window_minutes)
        self.k = k
        self.clients = HitRollupStream(spark, f"{self.root}/clients", PER_CLIENT_URL)
        self._parsed: DataFrame | None = None
        self.published = False  # whether the folders and the top k have all batches so far

    def prepare(self, batch: DataFrame, batch_id: int) -> DataFrame:
        if self._parsed is not None:
            self._parsed.unpersist()
        parsed = parse_lines(batch, keep=()).select("ip", "ts_sec", "url", "reason").persist()
        self._parsed = parsed
        parsed.where(F.col("reason").isNotNull()).groupBy().count().withColumnRenamed("count", "invalid").write.mode(
            "overwrite").parquet(f"{self.root}/invalid/batch_id={batch_id}")
        hits = parsed.where(F.col("reason").isNull()).select("ip", "ts_sec", "url")
        self.clients.process_batch(hits, batch_id)
        return hits

    def after_refresh(self, batch_id: int) -> None:
        self.published = batch_id < 0 or batch_id % self.publish_every == 0
        if not self.published:
            return
        reports = f"{self.root}/reports_text"
        for name, cols, keys in (
            (J.PAGE_HITS_DIR, ["session", "ip", "hits"], ("session", "ip")),
            (J.UNIQUE_URLS_DIR, ["session", "unique_urls"], ("session",)),
            (J.UNIQUE_URLS_IP_DIR, ["session", "ip", "unique_urls"], ("session", "ip")),
        ):
            rows = self.report(name)
            if rows is not None:
                write_report(rows.select(*cols), f"{reports}/{name}", sort_by=keys, mode="overwrite")
        client_url = self.clients.rollup()
        # One row a client is stored, so that only this step folds the clients' rollup.
        avg_time_of(client_url).write.mode("overwrite").parquet(f"{self.root}/averages")
        averages = self.spark.read.parquet(f"{self.root}/averages")
        write_report(averages, f"{reports}/{J.AVG_TIME_DIR}", mode="overwrite")
        most_engaged_of(client_url, self.k, averages).write.mode("overwrite").parquet(f"{self.root}/top")

    def invalid_lines(self) -> int:
        if not list_dirs(self.spark, f"{self.root}/invalid"):
            return 0
        row = self.spark.read.parquet(f"{self.root}/invalid").agg(F.sum("invalid")).first()
        return int(row[0] or 0)


def stream_log_reports(spark: SparkSession, lines_stream: DataFrame, root: str, checkpoint: str | None = None,
                       window_minutes: int = 5, k: int = 10, available_now: bool = True, publish_every: int = 1):
    """The whole report job on arriving lines: four report folders and the top k kept current.

    Report folders are written under ``<root>/reports_text`` exactly as
    ``run_log_reports`` writes them for all lines seen; the top k is kept as
    a table ``<root>/top``. The session report tables are refreshed after
    every batch; the text folders and the top k are rewritten every
    ``publish_every`` batches and when an ``available_now`` run ends.
    """
    base = root.rstrip("/")
    job = _LogReportStream(spark, base, window_minutes, k, publish_every)
    query = job.run(lines_stream, _checkpoint(root, checkpoint), available_now)
    if not available_now:
        return query
    if not job.published:
        job.after_refresh(-1)
    print(f"invalid lines dropped: {job.invalid_lines()}")
    return spark.read.parquet(f"{base}/top")
