"""Every report and job, run over a folder of stored tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs
(``<tables_dir>/<name>.parquet``) and returns a DataFrame. Functions that
write files put them in a fresh folder under the cluster's checkpoint
folder (``spark.checkpoint.dir``), which every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.operators import approx as A
from logslice.operators import audit as AU
from logslice.operators import backends as B
from logslice.operators import ingest as I
from logslice.operators import metrics as M
from logslice.operators import pages as P
from logslice.operators import sessions as S
from logslice.operators import traffic as T
from logslice.operators import visits as V
from logslice.plans import jobs as J
from logslice.plans.storage import checkpoint_dir
from logslice.sinks.reports import read_report_lines, write_report
from logslice.sources.access_log import read_hits, read_log_lines

DEFAULT_WINDOW_MINUTES = 5
#: Where a purchase leads through the shop.
SHOP_FUNNEL = ("/category/", "/product/", "/compare", "/cart")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def output_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/logslice-out/{name}-{uuid.uuid4().hex}"


def web_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_hits(spark, f"{tables_dir.rstrip('/')}/web_hits.parquet")


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log_lines(spark, f"{tables_dir.rstrip('/')}/log_lines.parquet")


def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sessionize(web_hits(spark, tables_dir), DEFAULT_WINDOW_MINUTES)


# ------------------------------------------------------------ sessions of web hits


def sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sessions(spark, tables_dir).select("ip", "ts_sec", "url", "session_id", "session", "anchor_sec")


def session_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.session_anchors(web_hits(spark, tables_dir), DEFAULT_WINDOW_MINUTES)


def hits_per_session_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.hits_per_session_ip(_sessions(spark, tables_dir))


def unique_urls_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.unique_urls_per_session(_sessions(spark, tables_dir))


def unique_urls_per_session_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.unique_urls_per_session_ip(_sessions(spark, tables_dir))


def session_url_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.session_url_hits(_sessions(spark, tables_dir))


def time_in_session_per_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.time_in_session_per_ip(_sessions(spark, tables_dir))


def avg_session_span_per_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.avg_session_span_per_ip(_sessions(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.session_summary(_sessions(spark, tables_dir))


def new_clients_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.new_clients_per_session(_sessions(spark, tables_dir))


def top_url_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.top_url_per_session(_sessions(spark, tables_dir))


def top_clients_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.top_clients_per_session(_sessions(spark, tables_dir))


def client_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.client_profile(_sessions(spark, tables_dir))


def session_count_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.session_count_by_window(web_hits(spark, tables_dir))


def approx_unique_urls_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_unique_urls_per_session(_sessions(spark, tables_dir))


def approx_unique_urls_per_session_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_unique_urls_per_session_ip(_sessions(spark, tables_dir))


def approx_clients_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_clients_per_session(_sessions(spark, tables_dir))


# ------------------------------------------------------------ client reports of web hits


def time_spent_per_ip_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.time_spent_per_ip_url(web_hits(spark, tables_dir))


def avg_time_per_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.avg_time_per_ip(web_hits(spark, tables_dir))


def hits_per_ip_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.hits_per_ip_url(web_hits(spark, tables_dir))


def top_url_per_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.top_url_per_ip(web_hits(spark, tables_dir))


def most_engaged_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.most_engaged_ips(web_hits(spark, tables_dir))


def engaged_clients_with_top_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.engaged_clients_with_top_url(web_hits(spark, tables_dir))


def approx_span_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_span_quantiles(web_hits(spark, tables_dir))


def client_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.client_retention(web_hits(spark, tables_dir))


# ------------------------------------------------------------ stored outputs of web hits


def write_report_of_session_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write hits per session and client as a sorted report folder and read it back."""
    path = output_folder(spark, "pageHitByIpPerSession")
    write_report(hits_per_session_ip(spark, tables_dir), path, sort_by=("session", "ip"))
    return read_report_lines(spark, path)


def write_sessionized_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = output_folder(spark, "sessionized_hits")
    return J.write_sessionized_hits(web_hits(spark, tables_dir), path, DEFAULT_WINDOW_MINUTES).select(
        "ip", "ts_sec", "url", "session_id", "session", "anchor_sec"
    )


# ------------------------------------------------------------ raw log lines


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.parse_access_log(log_lines(spark, tables_dir))


def filter_valid_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.filter_valid_hits(log_lines(spark, tables_dir))


def quarantine_invalid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.quarantine_invalid_lines(log_lines(spark, tables_dir))


def validate_log_lines_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and store every line's hit; fails quoting a bad line, storing nothing."""
    return J.write_validated_hits(log_lines(spark, tables_dir), output_folder(spark, "validated"))


def ingest_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.ingest_log_lines(spark, log_lines(spark, tables_dir), output_folder(spark, "ingested"))


def ingest_audit_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.ingest_audit_per_file(log_lines(spark, tables_dir), table(spark, tables_dir, "log_files"))


def redelivered_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.redelivered_objects(table(spark, tables_dir, "log_files"), log_lines(spark, tables_dir))


def deduplicated_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.deduplicated_hits(log_lines(spark, tables_dir), table(spark, tables_dir, "log_files"))


def reconcile_session_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = I.filter_valid_hits(log_lines(spark, tables_dir))
    return AU.reconcile_session_hits(hits, S.sessionize(hits, DEFAULT_WINDOW_MINUTES))


def run_log_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.run_log_reports(spark, log_lines(spark, tables_dir), output_folder(spark, "reports"),
                             DEFAULT_WINDOW_MINUTES)


def session_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.session_reports_job(spark, log_lines(spark, tables_dir), output_folder(spark, "reports"),
                                 DEFAULT_WINDOW_MINUTES)


def engagement_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.engagement_report_job(spark, log_lines(spark, tables_dir), output_folder(spark, "reports"))


def top_url_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.top_url_job(spark, log_lines(spark, tables_dir))


def visit_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.visit_report_job(spark, log_lines(spark, tables_dir), output_folder(spark, "reports"))


def page_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.page_moves(I.filter_valid_hits(log_lines(spark, tables_dir)))


def backend_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.backend_health(log_lines(spark, tables_dir))


# ------------------------------------------------------------ runs that keep state

# Stop time of the first of the two runs of ``resume_sessionize_after_stop``:
# 2025-06-05 00:00 UTC.
RESUME_CUTOFF_SEC = 1_749_081_600

# Number of consecutive slices ``upsert_time_spent_per_ip_url`` merges.
UPSERT_SLICES = 4


def resume_sessionize_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label hits before a stop, store labels and chain state, then resume on later hits."""
    from logslice.plans.incremental import SessionLabelStore

    store = SessionLabelStore(spark, output_folder(spark, "session-labels"), DEFAULT_WINDOW_MINUTES)
    hits = web_hits(spark, tables_dir)
    store.label(hits.where(F.col("ts_sec") < RESUME_CUTOFF_SEC))
    # A later run, started after the stop, sees only the newer hits plus the stored state.
    store.label(hits.where(F.col("ts_sec") >= RESUME_CUTOFF_SEC))
    return store.table()


def upsert_hits_per_session_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    from logslice.plans import incremental

    return incremental.upsert_hits_per_session_ip(
        spark, web_hits(spark, tables_dir), output_folder(spark, "hits-per-session-ip"), "web_hits", DEFAULT_WINDOW_MINUTES
    )


def upsert_time_spent_per_ip_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    from logslice.plans import incremental

    raw = table(spark, tables_dir, "web_hits")
    slices = incremental.row_slices(raw, UPSERT_SLICES)
    return incremental.upsert_time_spent_per_ip_url(spark, slices, output_folder(spark, "time-spent"))


def ingest_new_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the manifest's objects run by run, one run per delivery day, until all are in."""
    from logslice.plans import incremental

    files = table(spark, tables_dir, "log_files")
    lines = log_lines(spark, tables_dir)
    root = output_folder(spark, "ingest")
    day = F.floor(F.unix_seconds("delivered_at") / 86_400).cast("long")
    days = [r[0] for r in files.select(day.alias("d")).distinct().orderBy("d").collect()]
    for d in days:
        # The last microsecond of the UTC day, whatever the session time zone.
        cutoff = F.timestamp_micros(F.lit((d + 1) * 86_400 * 1_000_000 - 1))
        incremental.ingest_new_log_files(spark, files, lines, root, delivered_by=cutoff)
    incremental.ingest_new_log_files(spark, files, lines, root)
    return incremental.ingested_hits(spark, root)


# ------------------------------------------------------------ clients, pages and servers


def rate_limit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients with more than 6 hits in any 60 seconds."""
    return T.clients_over_limit(log_lines(spark, tables_dir))


def busy_networks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.busy_networks(I.filter_valid_hits(log_lines(spark, tables_dir)))


def backend_shifts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.backend_shifts(log_lines(spark, tables_dir))


def frequent_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.frequent_paths(I.filter_valid_hits(log_lines(spark, tables_dir)))


def page_importance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.page_importance(I.filter_valid_hits(log_lines(spark, tables_dir)))


def active_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.active_clients(web_hits(spark, tables_dir))


def url_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.url_templates(table(spark, tables_dir, "web_hits"))


def page_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many visits get from a category over a product and its comparison to the cart."""
    return V.page_funnel(web_hits(spark, tables_dir), SHOP_FUNNEL)


# ------------------------------------------------------------ learning from clients


def bot_client_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every client of the log lines as bot or not, trained on reviewed clients."""
    from logslice.ml.bots import bot_client_classifier as classify

    result, _ = classify(log_lines(spark, tables_dir), table(spark, tables_dir, "client_reviews"))
    return result


def client_behaviour_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from logslice.ml.clusters import client_behaviour_clusters as clusters

    return clusters(log_lines(spark, tables_dir))


def engagement_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    from logslice.ml.forecast import engagement_forecast as forecast

    result, _ = forecast(web_hits(spark, tables_dir))
    return result


def next_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    from logslice.ml.suggestions import next_pages as suggest

    return suggest(web_hits(spark, tables_dir))
