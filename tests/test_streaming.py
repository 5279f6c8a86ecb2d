from __future__ import annotations

import os
import random
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logslice.operators import ingest as I
from logslice.operators import metrics as M
from logslice.operators import sessions as S
from logslice.streaming import jobs as SJ
from logslice.streaming import session_stream
from tests import golden as G
from tests.conftest import bag

HIT_SCHEMA = "ip string, ts_sec bigint, url string"


def made_up_hits(n=3000, seed=3):
    """Hits made up for the test: out of time order, some hours late, some sent twice, some nulls."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        t = 1_700_000_000 + rnd.randrange(0, 2 * 86400)
        rows.append((f"10.0.{rnd.randrange(3)}.{rnd.randrange(40)}", t, f"/p/{rnd.randrange(50)}"))
    rows += [(ip, t - 4 * 3600, u) for ip, t, u in rows[:200]]
    rows += rows[300:330]
    rows += [(None, 1_700_000_100, "/x"), ("10.9.9.9", 1_700_000_200, None)]
    rnd.shuffle(rows)
    return rows


def land_chunks(folder, rows, chunks, first=0):
    os.makedirs(folder, exist_ok=True)
    size = -(-len(rows) // chunks)
    base = time.time()
    for i in range(chunks):
        part = rows[i * size:(i + 1) * size]
        table = pa.table({
            "ip": pa.array([r[0] for r in part], pa.string()),
            "ts_sec": pa.array([r[1] for r in part], pa.int64()),
            "url": pa.array([r[2] for r in part], pa.string()),
        })
        path = f"{folder}/chunk-{first + i:04d}.parquet"
        pq.write_table(table, path)
        os.utime(path, (base + first + i, base + first + i))


def hit_stream(spark, folder):
    return spark.readStream.schema(HIT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_stream_reports_equal_batch_after_restart(spark, tmp_dir):
    rows = made_up_hits()
    src = f"{tmp_dir}/src"
    half = len(rows) // 2
    land_chunks(src, rows[:half], 3)
    SJ.stream_hits_per_session_ip(spark, hit_stream(spark, src), f"{tmp_dir}/job")
    land_chunks(src, rows[half:], 3, first=3)
    got = SJ.stream_hits_per_session_ip(spark, hit_stream(spark, src), f"{tmp_dir}/job")
    hits = M.usable_hits(spark.createDataFrame(rows, HIT_SCHEMA))
    assert bag(got.collect()) == bag(M.hits_per_session_ip(S.sessionize(hits, 5)).collect())


@pytest.mark.parametrize("stop_before", ["reports/result", "anchors", "end"])
def test_stream_survives_a_stop_inside_a_batch(spark, tmp_dir, monkeypatch, stop_before):
    rows = made_up_hits(seed=8)
    src = f"{tmp_dir}/src"
    land_chunks(src, rows, 4)
    original = session_stream.SessionReportStream._replace
    anchors_written, failed = [], []

    def flaky(self, rows_, begins, path):
        # Stop the third batch before its report is written, before its anchors are, or after both.
        third = len(anchors_written) == 2 and not failed
        if third and path.endswith(stop_before):
            failed.append(path)
            raise RuntimeError("stopped in the middle of a batch")
        original(self, rows_, begins, path)
        if path.endswith("anchors"):
            anchors_written.append(path)
            if third and stop_before == "end":
                failed.append(path)
                raise RuntimeError("stopped at the end of a batch")

    monkeypatch.setattr(session_stream.SessionReportStream, "_replace", flaky)
    with pytest.raises(Exception):
        SJ.stream_sessionize(spark, hit_stream(spark, src), f"{tmp_dir}/job")
    assert failed
    got = SJ.stream_sessionize(spark, hit_stream(spark, src), f"{tmp_dir}/job")
    hits = M.usable_hits(spark.createDataFrame(rows, HIT_SCHEMA))
    want = S.sessionize(hits, 5).select("ip", "ts_sec", "url", "session_id", "session", "anchor_sec")
    assert bag(got.collect()) == bag(want.collect())


def test_batches_in_time_order_write_only_open_and_new_sessions(spark, tmp_dir):
    # Sessions of five minutes; the second batch goes on within the last session of the first.
    rows = [("10.0.0.1", 1_700_000_000 + 200 * i, f"/{i % 3}") for i in range(40)]
    src = f"{tmp_dir}/src"

    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for top in ("reports", "anchors")
                for d, _, names in os.walk(f"{tmp_dir}/job/{top}") for f in names if f.endswith(".parquet")}

    land_chunks(src, rows[:19], 1)
    first = SJ.stream_hits_per_session_ip(spark, hit_stream(spark, src), f"{tmp_dir}/job").count()
    before = files()
    land_chunks(src, rows[19:], 1, first=1)
    got = SJ.stream_hits_per_session_ip(spark, hit_stream(spark, src), f"{tmp_dir}/job")
    after = files()
    hits = spark.createDataFrame(rows, HIT_SCHEMA)
    assert bag(got.collect()) == bag(M.hits_per_session_ip(S.sessionize(hits, 5)).collect())
    gone = {f.split("_part=")[1].split("/")[0] for f in before if after.get(f) != before[f]}
    assert gone == {str(first)}
    new = spark.read.parquet(*(f for f in after if f not in before and "/reports/" in f))
    assert new.selectExpr("min(session_id)").first()[0] == first


def test_late_hits_renumber_later_sessions(spark, tmp_dir):
    # In-order hits first, then a late hit that opens a new session early on.
    early = [("10.0.0.1", 1_700_000_000 + 400 * i, "/a") for i in range(20)]
    late = [("10.0.0.2", 1_700_000_000 + 310, "/b")]
    src = f"{tmp_dir}/src"
    land_chunks(src, early, 2)
    SJ.stream_hits_per_session_ip(spark, hit_stream(spark, src), f"{tmp_dir}/job")
    land_chunks(src, late, 1, first=2)
    got = SJ.stream_hits_per_session_ip(spark, hit_stream(spark, src), f"{tmp_dir}/job")
    hits = spark.createDataFrame(early + late, HIT_SCHEMA)
    assert bag(got.collect()) == bag(M.hits_per_session_ip(S.sessionize(hits, 5)).collect())


def test_stream_client_reports(spark, tmp_dir):
    rows = made_up_hits(seed=4)
    src = f"{tmp_dir}/src"
    land_chunks(src, rows, 3)
    hits = M.usable_hits(spark.createDataFrame(rows, HIT_SCHEMA))
    got = SJ.stream_top_url_per_ip(spark, hit_stream(spark, src), f"{tmp_dir}/a")
    assert bag(got.collect()) == bag(M.top_url_per_ip(hits).collect())
    got = SJ.stream_most_engaged_ips(spark, hit_stream(spark, src), f"{tmp_dir}/b")
    assert bag(got.collect()) == bag(M.most_engaged_ips(hits).collect())


def test_stream_ingest_lines(spark, tmp_dir):
    src = f"{tmp_dir}/src"
    os.makedirs(src)
    # Made-up damaged lines beside the golden ones.
    values = G.LINES + ["", "a b c", G.LINES[0].replace("2015-07-22T09", "2015-07-32T09")] + G.LINES[:2]
    for i in range(3):
        part = values[i::3]
        pq.write_table(pa.table({
            "file_key": pa.array(["k"] * len(part), pa.string()),
            "line_no": pa.array(list(range(len(part))), pa.int64()),
            "value": pa.array(part, pa.string()),
        }), f"{src}/c{i}.parquet")
    stream = spark.readStream.schema("file_key string, line_no bigint, value string").option(
        "maxFilesPerTrigger", 1).parquet(src)
    hits = SJ.stream_ingest_log_lines(spark, stream, f"{tmp_dir}/job")
    assert hits.count() == 12
    stream = spark.readStream.schema("file_key string, line_no bigint, value string").option(
        "maxFilesPerTrigger", 1).parquet(src)
    quarantine = SJ.stream_quarantine_invalid_lines(spark, stream, f"{tmp_dir}/job2")
    assert sorted(r.reason for r in quarantine.collect()) == ["bad_timestamp", "too_few_tokens", "too_few_tokens"]
    lines = spark.createDataFrame([(v,) for v in values], "value string")
    assert hits.count() == I.filter_valid_hits(lines).count()


@pytest.mark.parametrize("publish_every", [1, 2])
def test_stream_log_reports_folders_equal_batch_job(spark, tmp_dir, publish_every):
    import glob

    from logslice.plans import jobs as J

    def folder_lines(folder):
        out = []
        for part in sorted(glob.glob(f"{folder}/part-*")):
            with open(part, encoding="utf-8") as f:
                out.extend(f.read().splitlines())
        return out

    # The golden lines, repeated with shifted days so sessions span several batches, plus junk.
    values = []
    for d in range(3):
        values += [v.replace("2015-07-22", f"2015-07-2{2 + d}") for v in G.LINES]
    values += ["", "a b c"]
    src = f"{tmp_dir}/src"
    os.makedirs(src)
    for i in range(3):
        part = values[i::3]
        path = f"{src}/c{i}.parquet"
        pq.write_table(pa.table({"value": pa.array(part, pa.string())}), path)
        os.utime(path, (time.time() + i, time.time() + i))
    stream = spark.readStream.schema("value string").option("maxFilesPerTrigger", 1).parquet(src)
    top = SJ.stream_log_reports(spark, stream, f"{tmp_dir}/job", publish_every=publish_every)
    batch_top = J.run_log_reports(spark, spark.createDataFrame([(v,) for v in values], "value string"),
                                  f"{tmp_dir}/batch")
    assert sorted(map(tuple, top.collect())) == sorted(map(tuple, batch_top.collect()))
    for name in (J.PAGE_HITS_DIR, J.UNIQUE_URLS_DIR, J.UNIQUE_URLS_IP_DIR):
        assert folder_lines(f"{tmp_dir}/job/reports_text/{name}") == folder_lines(f"{tmp_dir}/batch/{name}")
    assert sorted(folder_lines(f"{tmp_dir}/job/reports_text/{J.AVG_TIME_DIR}")) == sorted(
        folder_lines(f"{tmp_dir}/batch/{J.AVG_TIME_DIR}"))


def test_stream_report_stored_every_n_batches(spark, tmp_dir):
    rows = made_up_hits(seed=12)
    src = f"{tmp_dir}/src"
    land_chunks(src, rows, 4)
    got = SJ.stream_avg_time_per_ip(spark, hit_stream(spark, src), f"{tmp_dir}/job", publish_every=2)
    hits = M.usable_hits(spark.createDataFrame(rows, HIT_SCHEMA))
    assert bag(got.collect()) == bag(M.avg_time_per_ip(hits).collect())
    assert os.path.isdir(f"{tmp_dir}/job/result")


def test_compaction_and_empty_batches(spark, tmp_dir, monkeypatch):
    from logslice.streaming import rollup

    monkeypatch.setattr(rollup, "COMPACT_EVERY", 2)
    rows = made_up_hits(n=1500, seed=21)
    src = f"{tmp_dir}/src"
    land_chunks(src, rows, 5)
    # A made-up batch whose only rows lack an address, so its rollup is empty.
    land_chunks(src, [(None, 1_700_000_500, "/x")], 1, first=5)
    job = session_stream.SessionReportStream(
        spark, f"{tmp_dir}/job", {"result": SJ._hits_per_session_ip_rows}, 5, compact_every=2)
    job.run(hit_stream(spark, src), f"{tmp_dir}/job/_checkpoint")
    assert os.path.isdir(f"{tmp_dir}/job/rollup/_base")
    hits = M.usable_hits(spark.createDataFrame(rows, HIT_SCHEMA))
    got = job.report("result").select("session", "ip", "hits")
    assert bag(got.collect()) == bag(M.hits_per_session_ip(S.sessionize(hits, 5)).collect())


def test_compaction_writes_only_days_with_new_rows(spark, tmp_dir):
    from logslice.streaming.rollup import PER_SECOND, RollupStore, partial_rollup

    store = RollupStore(spark, f"{tmp_dir}/rollup", PER_SECOND, by_day=True, compact_every=2)
    days = [[0, 1], [1], [2], [2, 4], [4], [5, 1]]
    rows = [[("10.0.0.1", 86_400 * d + i, "/a") for d in batch for i in (5, 5, batch_id)] for batch_id, batch in enumerate(days)]
    for batch_id, batch in enumerate(rows):
        store.write(partial_rollup(spark.createDataFrame(batch, HIT_SCHEMA), PER_SECOND), batch_id)
    # Bases follow batches 2 and 4; batch 5 is still apart.
    assert sorted(os.listdir(f"{tmp_dir}/rollup/_base")) == ["upto=2", "upto=4"]
    assert [d for d in sorted(os.listdir(f"{tmp_dir}/rollup/_base/upto=4")) if d.startswith("day=")] == ["day=2", "day=4"]
    everything = spark.createDataFrame([r for batch in rows for r in batch], HIT_SCHEMA)
    assert bag(store.read().collect()) == bag(partial_rollup(everything, PER_SECOND).collect())
    late = partial_rollup(everything.where("ts_sec >= 2 * 86400 + 3"), PER_SECOND)
    assert bag(store.read(since_sec=2 * 86_400 + 3).collect()) == bag(late.collect())


def line_stream(spark, folder, parts):
    """Files of made-up log lines, one for each micro-batch."""
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts):
        path = f"{folder}/c{i}.parquet"
        pq.write_table(pa.table({"value": pa.array(part, pa.string())}), path)
        os.utime(path, (time.time() + i, time.time() + i))
    return spark.readStream.schema("value string").option("maxFilesPerTrigger", 1).parquet(folder)


def test_log_reports_are_published_once_a_batch(spark, tmp_dir, monkeypatch):
    written = []
    original = SJ.write_report

    def counted(rows, path, **how):
        written.append(os.path.basename(path))
        original(rows, path, **how)

    monkeypatch.setattr(SJ, "write_report", counted)
    # The last batch has only damaged lines, made up for the test.
    stream = line_stream(spark, f"{tmp_dir}/src", [G.LINES, ["", "a b c"]])
    first = SJ.stream_log_reports(spark, stream, f"{tmp_dir}/job").collect()
    assert len(written) == 8 and len(set(written)) == 4
    # A run without new lines still leaves all folders complete.
    assert SJ.stream_log_reports(spark, line_stream(spark, f"{tmp_dir}/src", []), f"{tmp_dir}/job").collect() == first
    assert len(written) == 12


def test_log_reports_without_any_valid_line(spark, tmp_dir):
    # Damaged lines, made up for the test.
    stream = line_stream(spark, f"{tmp_dir}/src", [["", None, "a b c"]])
    assert SJ.stream_log_reports(spark, stream, f"{tmp_dir}/job").collect() == []
