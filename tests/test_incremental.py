from __future__ import annotations

import os

from pyspark.sql import functions as F

from logslice.operators import metrics as M
from logslice.operators import sessions as S
from logslice.plans import incremental as INC
from logslice.plans import jobs as J
from tests.conftest import assert_same_rows, bag, duck


def test_session_store_resumes_numbering(spark, tmp_dir, sf001):
    hits = M.usable_hits(spark.read.parquet(f"{sf001}/web_hits.parquet"))
    store = INC.SessionLabelStore(spark, f"{tmp_dir}/labels", 5)
    cut = 1_749_081_600
    store.label(hits.where(F.col("ts_sec") < cut))
    first = bag(store.table().collect())
    store.label(hits.where(F.col("ts_sec") >= cut))
    whole = S.sessionize(hits, 5).select("ip", "ts_sec", "url", "session_id", "session", "anchor_sec")
    assert bag(store.table().collect()) == bag(whole.collect())
    # The first run's labels were not rewritten.
    assert not (first - bag(store.table().collect()))


def test_upsert_hits_per_session_ip_matches_batch(spark, tmp_dir, odd):
    hits = spark.read.parquet(f"{odd}/web_hits.parquet")
    got = INC.upsert_hits_per_session_ip(spark, hits, f"{tmp_dir}/t", "all")
    assert_same_rows(got, duck(odd), M.HITS_PER_SESSION_IP_SQL)


def test_session_hits_take_late_rows_and_ignore_repeats(spark, tmp_dir, sf001):
    hits = spark.read.parquet(f"{sf001}/web_hits.parquet")
    late = F.pmod(F.xxhash64("ip", "ts_sec"), F.lit(50)) == 0
    first_half, cut = hits.where(~late), 1_749_081_600
    root = f"{tmp_dir}/t"
    INC.upsert_hits_per_session_ip(spark, first_half.where(F.col("ts_sec") < cut), root, "first")
    INC.upsert_hits_per_session_ip(spark, first_half.where(F.col("ts_sec") >= cut), root, "second")
    got = INC.upsert_hits_per_session_ip(spark, hits.where(late), root, "late")
    assert_same_rows(got, duck(sf001), M.HITS_PER_SESSION_IP_SQL)
    before = bag(got.collect())
    again = INC.upsert_hits_per_session_ip(spark, hits.where(late), root, "late")
    assert bag(again.collect()) == before


def test_equal_hits_of_two_batches_both_count(spark, tmp_dir):
    def merge(batch, *rows):
        hits = spark.createDataFrame(list(rows), "ip string, ts_sec bigint, url string")
        return {tuple(r) for r in INC.upsert_hits_per_session_ip(spark, hits, tmp_dir, batch).collect()}

    assert merge("1", ("a", 1000, "/x")) == {("Session_1", "a", 1)}
    assert merge("2", ("a", 1000, "/y")) == {("Session_1", "a", 2)}
    assert merge("2", ("a", 1000, "/y")) == {("Session_1", "a", 2)}
    # The hit of the second day begins its own session, until a late hit opens one that holds both.
    assert merge("3", ("b", 86_450, "/x")) == {("Session_1", "a", 2), ("Session_2", "b", 1)}
    assert merge("4", ("c", 86_390, "/x")) == {("Session_1", "a", 2), ("Session_2", "b", 1), ("Session_2", "c", 1)}


def test_first_and_last_hits_add_up_over_calls(spark, tmp_dir, odd):
    hits = spark.read.parquet(f"{odd}/web_hits.parquet")
    slices = INC.row_slices(hits, 3)
    for part in slices:
        got = INC.upsert_time_spent_per_ip_url(spark, [part], f"{tmp_dir}/t")
    assert_same_rows(got, duck(odd), M.FIRST_LAST_PER_IP_URL_SQL)


def test_keyed_table_redo_after_stop(spark, tmp_dir, sf001):
    hits = spark.read.parquet(f"{sf001}/web_hits.parquet")
    slices = INC.row_slices(hits, 3)
    root = f"{tmp_dir}/t"
    INC.upsert_time_spent_per_ip_url(spark, slices[:2], root)
    # A stop after batch 3 was staged and marked prepared but before it was published:
    table = INC.KeyedTable(spark, root, ["ip", "url"], "bucket", INC._min_max)
    rows = M.usable_hits(slices[2]).groupBy("ip", "url").agg(
        F.min("ts_sec").alias("first_sec"), F.max("ts_sec").alias("last_sec")
    ).withColumn("bucket", F.pmod(F.xxhash64("ip", "url"), F.lit(16)).cast("int"))
    stage = f"{root}/_stage/00000003"
    table.combine(table.read().unionByName(rows)).write.mode("overwrite").parquet(stage)
    os.makedirs(f"{root}/_batches", exist_ok=True)
    with open(f"{root}/_batches/00000003.prepared", "w") as f:
        f.write("{}")
    got = INC.upsert_time_spent_per_ip_url(spark, slices, root)
    assert_same_rows(got, duck(sf001), M.FIRST_LAST_PER_IP_URL_SQL)
    # Rerunning every batch changes nothing.
    before = bag(got.collect())
    again = INC.upsert_time_spent_per_ip_url(spark, slices, root)
    assert bag(again.collect()) == before


def test_ingest_new_log_files_exactly_once(spark, tmp_dir, odd):
    files = spark.read.parquet(f"{odd}/log_files.parquet")
    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    root = f"{tmp_dir}/ingest"
    assert INC.ingest_new_log_files(spark, files, lines, root, max_objects=10) == 10
    # A run that stopped after writing its data but before its commit marker:
    dangling = f"{root}/hits/run=00000002"
    J.write_ingested(J.parse_for_ingest(lines.limit(50)), dangling)
    while INC.ingest_new_log_files(spark, files, lines, root, max_objects=40):
        pass
    con = duck(odd)
    sql = f"SELECT * FROM ({J.INGEST_LOG_LINES_SQL}) WHERE file_key IN (SELECT file_key FROM log_files)"
    assert_same_rows(INC.ingested_hits(spark, root), con, sql)
    assert INC.ingest_new_log_files(spark, files, lines, root) == 0


def test_sessionized_table_is_replaced_on_rerun(spark, tmp_dir, odd):
    hits = spark.read.parquet(f"{odd}/web_hits.parquet")
    first = J.write_sessionized_hits(hits, f"{tmp_dir}/s", 5).count()
    again = J.write_sessionized_hits(hits, f"{tmp_dir}/s", 5)
    assert again.count() == first == M.usable_hits(hits).count()
    assert_same_rows(again.select("ip", "ts_sec", "url", "session_id", "session", "anchor_sec"),
                     duck(odd), S.SESSIONIZE_SQL)
