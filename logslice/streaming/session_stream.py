"""Session-keyed reports kept current on a stream, recomputing only what a batch can change.

Adding hits never moves an anchor that lies before the new hits: if the
earliest new second is ``m`` and ``a_j`` is the last anchor at or before
``m``, anchors ``a_1 .. a_(j-1)`` and sessions ``1 .. j-1`` are unchanged.
Session ``j`` gains hits, and a new second after ``a_j + W`` can start a new
anchor and renumber every later session. Also, adding seconds never lowers
the number of sessions, because each new anchor is at or before the old one
of the same number.

So each micro-batch:

1. writes its per-second rollup, partitioned by UTC day (``rollup/batch_id=<id>/day=<d>``);
2. finds ``a_j`` from the stored anchor table (one small row per session);
3. folds only the rollup rows at or after ``a_j`` (pruned by day), continues the
   chain from ``a_(j-1)``, and relabels those rows;
4. replaces the partitions that hold sessions ``j`` and later, in each report and
   then in the anchor table.

A partition holds a run of sessions and is named for the first of them. The
newest session always has a partition of its own, as it is the one that hits
in time order still change: such a batch writes that session and new ones,
and no closed session. A late hit rewrites the partitions from its session on.
Nothing that is written is also read, and anchors come last, so a batch that
was stopped anywhere is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.operators.sessions import SessionChain, SessionState, floor_div, window_seconds
from logslice.plans.storage import list_dirs
from logslice.streaming.rollup import COMPACT_EVERY, PER_SECOND, RollupStore, partial_rollup

#: Most sessions in one partition, so that a late hit has a bounded run to repeat.
SESSIONS_PER_PART = 512

ReportBuilder = Callable[[DataFrame], DataFrame]


class SessionReportStream:
    """A hits stream kept as session-keyed report tables, refreshed incrementally.

    ``reports`` maps a report name to a builder from labelled rollup rows
    (``ts_sec, ip, url, n, session_id, session, anchor_sec``) to report rows
    that carry ``session_id``. Report ``name`` is stored under
    ``<root>/reports/<name>`` partitioned by ``_part``; ``report(name)`` reads
    it without the helper columns.
    """

    def __init__(self, spark: SparkSession, root: str, reports: dict[str, ReportBuilder],
                 window_minutes: int = 5, compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.reports = reports
        self.w = window_seconds(window_minutes)
        self.store = RollupStore(spark, self.rollup_path, PER_SECOND, by_day=True, compact_every=compact_every)

    # ------------------------------------------------------------ storage

    @property
    def rollup_path(self) -> str:
        return f"{self.root}/rollup"

    def report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    @property
    def anchors_path(self) -> str:
        return f"{self.root}/anchors"

    def anchors(self) -> DataFrame | None:
        """``session_id, anchor_sec`` of every session so far, or None before any batch."""
        return self._read(self.anchors_path)

    def _read(self, path: str) -> DataFrame | None:
        return self.spark.read.parquet(path).drop("_part") if list_dirs(self.spark, path) else None

    def report(self, name: str) -> DataFrame | None:
        """The current rows of report ``name`` (with ``session_id``), or None before any batch."""
        return self._read(self.report_path(name))

    # ------------------------------------------------------------ hooks

    def prepare(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The hits ``ip, ts_sec, url`` of a micro-batch (raw-line streams parse here)."""
        return batch

    def after_refresh(self, batch_id: int) -> None:
        """Called once the reports include the batch (derived outputs are written here)."""

    # ------------------------------------------------------------ one micro-batch

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.store.write(partial_rollup(self.prepare(batch, batch_id), PER_SECOND), batch_id)
        earliest = self.store.earliest_second(batch_id)
        if earliest is not None:
            self._refresh(earliest)
        self.after_refresh(batch_id)

    def _start_point(self, earliest: int, parts: list[int]) -> tuple[SessionState | None, int | None, int]:
        """The first session to write again, with the state before it and its first second.

        It begins the partition that holds the last session at or before ``earliest``.
        """
        anchors = self.anchors()
        if anchors is None:
            return None, None, 1
        reached = anchors.where(F.col("anchor_sec") <= earliest).agg(F.max("session_id")).first()[0]
        first = max((p for p in parts if reached is not None and p <= reached), default=1)
        if first <= 1:
            return None, None, 1
        seconds = dict(anchors.where(F.col("session_id").isin(first - 1, first)).collect())
        return SessionState(seconds[first - 1], first - 1), seconds[first], first

    def _refresh(self, earliest: int) -> None:
        parts = sorted(int(d.split("=")[1]) for d in list_dirs(self.spark, self.anchors_path) if "=" in d)
        state, start, first = self._start_point(earliest, parts)
        rollup = self.store.read(since_sec=start)
        chain = SessionChain(rollup, self.w, state)
        labelled = chain.label(rollup)
        # Sessions never get fewer, so every partition from the first on gets rows and is replaced.
        begins = F.lit(sorted({first, *(p for p in parts if p > first), chain.count}))
        for name, build in self.reports.items():
            self._replace(build(labelled), begins, self.report_path(name))
        self._replace(chain.anchors.where(F.col("session_id") >= first), begins, self.anchors_path)
        chain.release()

    def _replace(self, rows: DataFrame, begins: F.Column, path: str) -> None:
        """Write rows of sessions in place of the partitions that they belong to."""
        session = F.col("session_id")
        begin = F.array_max(F.filter(begins, lambda b: b <= session)).cast("long")
        part = begin + floor_div(session - begin, SESSIONS_PER_PART).cast("long") * SESSIONS_PER_PART
        rows = rows.withColumn("_part", part).hint("rebalance", F.col("_part"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_part").parquet(path)

    def run(self, hits_stream: DataFrame, checkpoint: str, available_now: bool = True,
            processing_time: str | None = None):
        """Start the streaming query; with ``available_now`` process what is there and stop."""
        writer = hits_stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query
