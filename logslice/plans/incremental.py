"""Jobs that run repeatedly over arriving data and keep durable state between runs.

State lives in folders on shared storage. A run first writes its data, then
a small commit marker; readers and later runs only trust committed runs, so
a run stopped at any moment is simply redone (its half-written folder is
overwritten) and nothing is lost or counted twice.

* ``SessionLabelStore``: session labels continued across runs, numbering
  resuming from the stored chain state.
* ``KeyedTable``: a table keyed by some columns, into which batches are
  merged; only the partitions a batch touches are rewritten, through a
  two-phase publish (stage, mark prepared, overwrite partitions, mark
  committed) that can be redone after a stop.
* ``ingest_new_log_files``: delivered log objects ingested in delivery order,
  each exactly once, with a ledger of ingested objects.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.operators import metrics as M
from logslice.operators.audit import distinct_objects
from logslice.operators.sessions import SessionChain, SessionState, floor_div, window_seconds
from logslice.plans import jobs as J
from logslice.plans.storage import checkpointed, list_dirs, path_exists, read_marker, write_marker

SECONDS_PER_DAY = 86_400


def _committed_runs(spark: SparkSession, markers: str, suffix: str = ".committed") -> list[int]:
    fs_dirs = _list_files(spark, markers)
    return sorted(int(n[: -len(suffix)]) for n in fs_dirs if n.endswith(suffix))


def _list_files(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile())


# ---------------------------------------------------------------- session labels across runs


class SessionLabelStore:
    """Session labels of hits that arrive run after run, equal to one uninterrupted run.

    Each run labels only its new hits, continuing the anchor chain from the
    state the previous run stored (its last anchor and session id); a
    session open at the stop keeps its label. Earlier labels are never
    rewritten. New hits must not be older than the stored last anchor.
    """

    def __init__(self, spark: SparkSession, root: str, window_minutes: int = 5):
        self.spark = spark
        self.root = root.rstrip("/")
        self.window_minutes = window_minutes

    def _marker(self, run: int) -> str:
        return f"{self.root}/_runs/{run:08d}.committed"

    def runs(self) -> list[int]:
        return _committed_runs(self.spark, f"{self.root}/_runs")

    def state(self) -> SessionState | None:
        runs = self.runs()
        if not runs:
            return None
        data = json.loads(read_marker(self.spark, self._marker(runs[-1])) or "{}")
        if data.get("last_anchor") is None:
            return None
        return SessionState(int(data["last_anchor"]), int(data["last_session_id"]))

    def label(self, hits: DataFrame) -> DataFrame:
        """Label ``hits`` as the next run, store them, commit; returns the run's rows."""
        state = self.state()
        runs = self.runs()
        run = (runs[-1] + 1) if runs else 1
        hits = M.usable_hits(hits)
        if state is not None:
            if not hits.where(F.col("ts_sec") < state.last_anchor).isEmpty():
                raise ValueError("hits older than the stored last anchor cannot be appended")
        chain = SessionChain(hits, window_seconds(self.window_minutes), state)
        labelled = chain.label(hits)
        path = f"{self.root}/run={run:08d}"
        labelled.write.mode("overwrite").parquet(path)
        new_state = chain.state or state
        payload = {"last_anchor": None, "last_session_id": None}
        if new_state is not None:
            payload = {"last_anchor": new_state.last_anchor, "last_session_id": new_state.last_session_id}
        write_marker(self.spark, self._marker(run), json.dumps(payload))
        chain.release()
        return self.spark.read.parquet(path)

    def table(self) -> DataFrame:
        """All committed labels: ``ip, ts_sec, url, session_id, session, anchor_sec``."""
        paths = [f"{self.root}/run={r:08d}" for r in self.runs()]
        cols = ["ip", "ts_sec", "url", "session_id", "session", "anchor_sec"]
        if not paths:
            return self.spark.createDataFrame(
                [], "ip string, ts_sec bigint, url string, session_id bigint, session string, anchor_sec bigint"
            )
        return self.spark.read.parquet(*paths).select(*cols)


# ---------------------------------------------------------------- keyed tables


class KeyedTable:
    """A Parquet table with one row per key, merged batch by batch.

    Rows are stored partitioned by ``part_col``. ``merge`` takes the batch's
    rows (same columns), reads only the stored partitions the batch touches
    (partition pruning), combines old and new rows per key with ``combine``
    and publishes the affected partitions. Publishing is two-phase so a
    merge stopped at any point can be redone with the same batch id:

    1. the merged partitions are written to ``_stage/<batch>`` and a
       ``.prepared`` marker is written;
    2. the staged rows overwrite their partitions in the table
       (dynamic partition overwrite), then a ``.committed`` marker is written.

    A batch with a committed marker is skipped; one that is only prepared
    is published again from its staged rows.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], part_col: str,
                 combine: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.part_col = part_col
        self.combine = combine

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    def _marker(self, batch: int, kind: str) -> str:
        return f"{self.root}/_batches/{batch:08d}.{kind}"

    def committed(self) -> list[int]:
        return _committed_runs(self.spark, f"{self.root}/_batches")

    def next_batch(self) -> int:
        """The number after the last batch; one that was prepared but not published is published first."""
        batch = max(self.committed(), default=0) + 1
        if path_exists(self.spark, self._marker(batch, "prepared")):
            self._publish(batch)
            batch += 1
        return batch

    def is_committed(self, batch: int) -> bool:
        return path_exists(self.spark, self._marker(batch, "committed"))

    def read(self) -> DataFrame | None:
        if not list_dirs(self.spark, self.data_path):
            return None
        return self.spark.read.parquet(self.data_path)

    def merge(self, batch: int, rows: DataFrame) -> None:
        if self.is_committed(batch):
            return
        stage = f"{self.root}/_stage/{batch:08d}"
        if not path_exists(self.spark, self._marker(batch, "prepared")):
            current = self.read()
            if current is not None:
                # One value per touched partition (days or hash buckets), so the
                # list is small; filtering on it prunes the read to those folders.
                touched = [r[0] for r in rows.select(self.part_col).distinct().collect()]
                old = current.where(F.col(self.part_col).isin(touched)).select(*rows.columns)
                both = old.unionByName(rows)
            else:
                both = rows
            self.combine(both).write.mode("overwrite").parquet(stage)
            write_marker(self.spark, self._marker(batch, "prepared"), "{}")
        self._publish(batch)

    def _publish(self, batch: int) -> None:
        staged = self.spark.read.parquet(f"{self.root}/_stage/{batch:08d}")
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.part_col)
            .parquet(self.data_path)
        )
        write_marker(self.spark, self._marker(batch, "committed"), "{}")


def upsert_hits_per_session_ip(spark: SparkSession, hits: DataFrame, root: str, batch: str, window_minutes: int = 5) -> DataFrame:
    """Merge a batch of hits into a keyed (session, ip) hit-count table, one UTC day at a time.

    ``hits`` holds rows in any order and ``batch`` names them. A batch is
    applied once: running it again with the same rows and name, such as after
    a stop, changes nothing, while equal rows in two batches both count.

    ``<root>/hits`` keeps the hits per client and second by day and batch,
    ``<root>/sessions`` the counts by the day a session began. Each day's merge
    counts again from the last session that began no later than its first new
    hit, as a late hit can move the sessions after it, and replaces the days
    from there on. Returns the table after the last day: ``session, ip, hits``.
    """
    usable = M.usable_hits(hits)
    day = floor_div(F.col("ts_sec"), SECONDS_PER_DAY).cast("int")
    firsts = usable.groupBy(day.alias("day")).agg(F.min("ts_sec").alias("first")).orderBy("day").collect()
    for new in firsts:
        rows = usable.where(day == new["day"]).groupBy("ip", "ts_sec").agg(F.count(F.lit(1)).alias("n"))
        _replace_partitions(rows.withColumn("day", day).withColumn("batch", F.lit(batch)), f"{root}/hits", ["day", "batch"])
        _count_again(spark, root, new["day"], new["first"], window_minutes)
    return _session_hits(spark, root).where("ip is not null").select("session", "ip", "hits")


def _replace_partitions(rows: DataFrame, path: str, keys: list[str]) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def _session_hits(spark: SparkSession, root: str) -> DataFrame:
    schema = "session_id bigint, session string, anchor_sec bigint, ip string, hits bigint, day int"
    path = f"{root}/sessions"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _count_again(spark: SparkSession, root: str, day: int, first: int, window_minutes: int) -> None:
    """Replace the counts of all sessions that a hit at second ``first`` can change."""
    known = _session_hits(spark, root)
    days = sorted((int(d.removeprefix("day=")) for d in list_dirs(spark, f"{root}/sessions") if d.startswith("day=")), reverse=True)
    last = None
    for earlier in (d for d in days if d <= day):  # mostly the first one has it
        begun = known.where((F.col("day") == earlier) & (F.col("anchor_sec") <= first))
        last = begun.agg(F.max(F.struct("anchor_sec", "session_id")).alias("s")).first()["s"]
        if last is not None:
            break
    hits = spark.read.schema("ip string, ts_sec bigint, n bigint, day int, batch string").parquet(f"{root}/hits")
    state, from_day, kept = None, day, known.limit(0)
    if last is not None:
        # The open session is counted again as a whole, so the chain goes on from its first hit.
        state, from_day = SessionState(last["anchor_sec"], last["session_id"]), last["anchor_sec"] // SECONDS_PER_DAY
        hits = hits.where((F.col("day") >= from_day) & (F.col("ts_sec") >= last["anchor_sec"]))
        kept = known.where((F.col("day") == from_day) & (F.col("anchor_sec") < last["anchor_sec"]))
    chain = SessionChain(hits, window_seconds(window_minutes), state)
    counts = chain.label(hits).groupBy("session_id", "session", "anchor_sec", "ip").agg(F.sum("n").alias("hits"))
    counts = counts.withColumn("day", floor_div(F.col("anchor_sec"), SECONDS_PER_DAY).cast("int"))
    # A row without a client stands for each day, so that a day on which no session begins any more is replaced too.
    blank = spark.createDataFrame([(d,) for d in days if d >= from_day], "day int").select(
        *(F.col("day") if f.name == "day" else F.lit(None).cast(f.dataType).alias(f.name) for f in known.schema)
    )
    _replace_partitions(checkpointed(counts.unionByName(kept).unionByName(blank)), f"{root}/sessions", ["day"])
    chain.release()


def _min_max(df: DataFrame) -> DataFrame:
    return df.groupBy("ip", "url").agg(
        F.min("first_sec").alias("first_sec"), F.max("last_sec").alias("last_sec"),
        F.first("bucket").alias("bucket"),
    )


def upsert_time_spent_per_ip_url(spark: SparkSession, batches: Sequence[DataFrame], root: str,
                                 buckets: int = 16) -> DataFrame:
    """Merge batches of hits into a keyed (ip, url) table of first and last hit times.

    Every call adds its batches to what earlier calls merged; merging a batch
    again changes nothing, as first and last times stay the same. Rows are
    hash-partitioned by key into ``buckets`` partitions; a batch rewrites only
    the buckets its keys fall in. Returns
    ``ip, url, first_sec, last_sec, span_sec``; the spans equal
    ``time_spent_per_ip_url`` over all batches whatever their sizes.
    """
    table = KeyedTable(spark, root, ["ip", "url"], "bucket", _min_max)
    for i, batch in enumerate(batches, start=table.next_batch()):
        rows = M.usable_hits(batch).groupBy("ip", "url").agg(
            F.min("ts_sec").alias("first_sec"), F.max("ts_sec").alias("last_sec")
        ).withColumn("bucket", F.pmod(F.xxhash64("ip", "url"), F.lit(buckets)).cast("int"))
        table.merge(i, rows)
    current = table.read()
    if current is None:
        return spark.createDataFrame([], "ip string, url string, first_sec bigint, last_sec bigint, span_sec bigint")
    return current.select("ip", "url", "first_sec", "last_sec",
                          (F.col("last_sec") - F.col("first_sec")).alias("span_sec"))


def row_slices(df: DataFrame, count: int) -> list[DataFrame]:
    """Split a stored table into ``count`` consecutive slices in stored row order.

    The order is the file and row position inside each Parquet file
    (``_metadata``), so no shuffle or sort is needed.
    """
    with_pos = df.select("*", F.col("_metadata.file_name").alias("_f"), F.col("_metadata.row_index").alias("_r"))
    files = sorted(r["_f"] for r in with_pos.select("_f").distinct().collect())
    sizes = {r["_f"]: r["n"] for r in with_pos.groupBy("_f").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    per = max(1, -(-total // max(1, count)))
    offsets, acc = [], 0
    for f in files:
        offsets.append((f, acc))
        acc += sizes[f]
    off = df.sparkSession.createDataFrame(offsets, "_f string, _off bigint")
    ordered = with_pos.join(F.broadcast(off), "_f").withColumn("_g", F.col("_off") + F.col("_r"))
    cols = df.columns
    return [ordered.where((F.col("_g") >= i * per) & (F.col("_g") < (i + 1) * per)).select(*cols)
            for i in range(-(-total // per) if total else 0)]


# ---------------------------------------------------------------- log objects


def ingested_keys(spark: SparkSession, root: str) -> DataFrame:
    runs = _committed_runs(spark, f"{root.rstrip('/')}/_runs")
    paths = [f"{root.rstrip('/')}/ledger/run={r:08d}" for r in runs]
    if not paths:
        return spark.createDataFrame([], "file_key string")
    return spark.read.parquet(*paths).select("file_key")


def ingest_new_log_files(spark: SparkSession, log_files: DataFrame, log_lines: DataFrame, root: str,
                         delivered_by=None, max_objects: int | None = None) -> int:
    """One ingest run: objects of the manifest not yet ingested, in delivery order.

    A manifest row listed twice is one object; a redelivered object has its
    own key and is ingested too. The run appends the objects' valid lines to
    ``<root>/hits`` and invalid ones to the quarantine (``run=<n>`` folders),
    then records the objects in ``<root>/ledger`` and writes the run's commit
    marker. Only committed runs count, so a run stopped before its marker
    is redone by the next run (same run number, folders overwritten).
    Returns the number of objects ingested.
    """
    base = root.rstrip("/")
    runs = _committed_runs(spark, f"{base}/_runs")
    run = (runs[-1] + 1) if runs else 1
    objects = distinct_objects(log_files).select("file_key", "delivered_at")
    if delivered_by is not None:
        limit = delivered_by if hasattr(delivered_by, "_jc") else F.lit(delivered_by)
        objects = objects.where(F.col("delivered_at") <= limit)
    new = objects.join(ingested_keys(spark, base), "file_key", "left_anti").orderBy("delivered_at", "file_key")
    if max_objects:
        # Bounds the size of one run; the remaining objects go to the next runs.
        new = new.limit(max_objects)
    ledger = f"{base}/ledger/run={run:08d}"
    new.write.mode("overwrite").parquet(ledger)
    chosen = spark.read.parquet(ledger)
    n = chosen.count()
    if n == 0:
        return 0
    lines = log_lines.join(F.broadcast(chosen.select("file_key")) if n <= 100_000 else chosen.select("file_key"),
                           "file_key", "left_semi")
    J.write_ingested(J.parse_for_ingest(lines), f"{base}/hits/run={run:08d}")
    write_marker(spark, f"{base}/_runs/{run:08d}.committed", json.dumps({"objects": n}))
    return n


def ingested_hits(spark: SparkSession, root: str) -> DataFrame:
    """The hits table of all committed runs: ``file_key, line_no, ip, ts_sec, url``."""
    runs = _committed_runs(spark, f"{root.rstrip('/')}/_runs")
    return J.read_ingested_hits(spark, [f"{root.rstrip('/')}/hits/run={r:08d}" for r in runs])


def ingested_quarantine(spark: SparkSession, root: str) -> DataFrame:
    runs = _committed_runs(spark, f"{root.rstrip('/')}/_runs")
    return J.read_quarantine(spark, [f"{root.rstrip('/')}/hits/run={r:08d}" for r in runs])
