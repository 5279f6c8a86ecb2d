"""Structured Streaming jobs that keep reports current while hits arrive.

Hits may arrive out of time order, hours late or twice, and a late hit can
start a new session anchor and shift every later session label. So a stream
cannot keep session-keyed counters. Instead each micro-batch is reduced to
a rollup that does not depend on sessions, and every report is a batch
operator over the folded rollup:

* ``per_second``: ``(ts_sec, ip, url) -> n`` hits. Exact for every session
  report and for re-labelling every hit (each row stands for ``n`` equal
  hits), and never larger than the hits themselves.
* ``per_client_url``: ``(ip, url) -> n, first_sec, last_sec``. Enough for
  time spent, engagement and favourite URLs, and much smaller.

Each micro-batch writes its partial rollup to ``<root>/rollup/batch_id=<id>``
with overwrite. Spark's checkpoint replays a batch that was not committed
with exactly the same input rows and id, so a stop at any point followed by a
restart neither loses nor double-counts a row. After a batch the reports
are republished from the fold of all partials.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.plans.storage import list_dirs, path_exists, write_marker

PER_SECOND = "per_second"
PER_CLIENT_URL = "per_client_url"

_EMPTY = {
    PER_SECOND: "ts_sec bigint, ip string, url string, n bigint",
    PER_CLIENT_URL: "ip string, url string, n bigint, first_sec bigint, last_sec bigint",
}


def partial_rollup(hits: DataFrame, kind: str) -> DataFrame:
    """One micro-batch of hits reduced to its rollup rows."""
    usable = hits.where(F.col("ip").isNotNull() & F.col("url").isNotNull() & F.col("ts_sec").isNotNull())
    if kind == PER_SECOND:
        return usable.groupBy("ts_sec", "ip", "url").agg(F.count(F.lit(1)).alias("n"))
    if kind == PER_CLIENT_URL:
        return usable.groupBy("ip", "url").agg(
            F.count(F.lit(1)).alias("n"), F.min("ts_sec").alias("first_sec"), F.max("ts_sec").alias("last_sec")
        )
    raise ValueError(f"unknown rollup kind {kind!r}")


def fold_rollup(partials: DataFrame, kind: str) -> DataFrame:
    """Partials of many batches combined into one row per key."""
    if kind == PER_SECOND:
        return partials.groupBy("ts_sec", "ip", "url").agg(F.sum("n").cast("long").alias("n"))
    return partials.groupBy("ip", "url").agg(
        F.sum("n").cast("long").alias("n"), F.min("first_sec").alias("first_sec"),
        F.max("last_sec").alias("last_sec"),
    )


def expand_hits(per_second: DataFrame) -> DataFrame:
    """Back from a per-second rollup to one row per hit (``n`` copies of each row, ``n`` dropped)."""
    cols = [c for c in per_second.columns if c != "n"]
    return per_second.select(
        *cols, F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))).alias("_one")
    ).drop("_one")


Publisher = Callable[[SparkSession, DataFrame], None]

SECONDS_PER_DAY = 86_400

# Batches between two compactions of a stream's rollup.
COMPACT_EVERY = 64


class RollupStore:
    """Per-batch partial rollups plus a periodically compacted base.

    Batch ``n`` writes ``<root>/batch_id=n`` with overwrite, so a replayed
    batch replaces its own partial. Every ``compact_every`` batches the newest
    base and the partials after it are folded into ``<root>/_base/upto=n``,
    which a marker commits. A read folds the newest committed base with only
    the partials after it, so it touches at most ``compact_every`` batch
    folders however long the stream has run. With ``by_day`` the rows are
    also partitioned by UTC day, so reads from a given second onward prune
    whole days, and a compaction writes only the days that got rows since the
    last one: each day counts as it stands in the newest base that has it.
    """

    def __init__(self, spark: SparkSession, root: str, kind: str, by_day: bool = False,
                 compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.kind = kind
        self.by_day = by_day
        self.compact_every = max(1, compact_every)
        self.columns = [c.split()[0] for c in _EMPTY[kind].split(", ")]
        # An explicit schema: a batch with no rows leaves a folder without data files.
        self.schema = _EMPTY[kind] + (", day bigint" if by_day else "")

    def _with_day(self, df: DataFrame) -> DataFrame:
        return df.withColumn("day", F.floor(F.col("ts_sec") / F.lit(SECONDS_PER_DAY)).cast("long"))

    def _write(self, df: DataFrame, path: str) -> None:
        writer = (self._with_day(df) if self.by_day else df).write.mode("overwrite")
        (writer.partitionBy("day") if self.by_day else writer).parquet(path)

    def write(self, partial: DataFrame, batch_id: int) -> None:
        self._write(partial.select(*self.columns), f"{self.root}/batch_id={batch_id}")
        if batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)

    def _bases(self) -> list[int]:
        """Batches up to which bases were committed, oldest first."""
        names = [n for n in _files(self.spark, f"{self.root}/_base_commits") if n.endswith(".committed")]
        return sorted(int(n.split(".")[0]) for n in names)

    def _base_days(self, bases: list[int]) -> dict[int, str]:
        """Where the newest rows of each day are among the bases."""
        return {int(d.split("=")[1]): f"{self.root}/_base/upto={n}/{d}"
                for n in bases for d in list_dirs(self.spark, f"{self.root}/_base/upto={n}") if d.startswith("day=")}

    def _read_base(self, bases: list[int], day_from: int | None, days: list[int] | None) -> DataFrame | None:
        if not self.by_day:
            return self._read_paths([f"{self.root}/_base/upto={bases[-1]}"], None)
        paths = [p for day, p in self._base_days(bases).items()
                 if (day_from is None or day >= day_from) and (days is None or day in days)]
        # A day's folder is read alone, so its rows come without the day, which ``ts_sec`` tells.
        return self.spark.read.schema(_EMPTY[self.kind]).parquet(*paths) if paths else None

    def _batches_after(self, upto: int | None, through: int | None = None) -> list[str]:
        out = []
        for name in list_dirs(self.spark, self.root):
            if not name.startswith("batch_id="):
                continue
            n = int(name.split("=", 1)[1])
            if (upto is None or n > upto) and (through is None or n <= through):
                out.append(f"{self.root}/{name}")
        return out

    def _read_paths(self, paths: list[str], day_from: int | None) -> DataFrame | None:
        if not paths:
            return None
        if self.by_day:
            # Each folder is its own day-partitioned root, so read them one by one.
            frames = [self.spark.read.schema(self.schema).parquet(p) for p in paths]
            if day_from is not None:
                frames = [f.where(F.col("day") >= day_from) for f in frames]
            df = frames[0]
            for f in frames[1:]:
                df = df.unionByName(f)
        else:
            df = self.spark.read.schema(self.schema).parquet(*paths)
        return df.select(*self.columns)

    def read(self, since_sec: int | None = None, through: int | None = None, days: list[int] | None = None) -> DataFrame:
        """The folded rollup (of batches up to ``through``), optionally of seconds ``>= since_sec``.

        ``days`` names all days that the batches after the last base have, where only these are wanted.
        """
        day_from = None if since_sec is None else since_sec // SECONDS_PER_DAY
        bases = [n for n in self._bases() if through is None or n <= through]
        upto = bases[-1] if bases else None
        parts = [self._read_base(bases, day_from, days)] if bases else []
        parts.append(self._read_paths(self._batches_after(upto, through), day_from))
        parts = [p for p in parts if p is not None]
        if not parts:
            return self.spark.createDataFrame([], _EMPTY[self.kind])
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        if since_sec is not None:
            rows = rows.where(F.col("ts_sec") >= since_sec)
        return fold_rollup(rows, self.kind)

    def earliest_second(self, batch_id: int) -> int | None:
        """The smallest ``ts_sec`` written by batch ``batch_id`` (None when it had no rows)."""
        row = self._read_paths([f"{self.root}/batch_id={batch_id}"], None).agg(F.min("ts_sec")).first()
        return None if row[0] is None else int(row[0])

    def compact(self, batch_id: int) -> None:
        marker = f"{self.root}/_base_commits/{batch_id:012d}.committed"
        if path_exists(self.spark, marker):
            return
        days = None
        if self.by_day:
            fresh = self._batches_after(max(self._bases(), default=None), batch_id)
            days = sorted({int(d.split("=")[1]) for p in fresh for d in list_dirs(self.spark, p) if d.startswith("day=")})
        self._write(self.read(through=batch_id, days=days), f"{self.root}/_base/upto={batch_id}")
        write_marker(self.spark, marker, "{}")


def _files(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile())


class HitRollupStream:
    """A stream of hits kept as a rollup, with reports republished after each batch.

    ``publish(spark, rollup)`` receives the folded rollup and writes whatever
    the job keeps current (tables or report folders). ``publish_every``
    republishes every n-th batch only; ``finish()`` publishes once more.
    """

    def __init__(self, spark: SparkSession, root: str, kind: str, publish: Publisher | None = None,
                 publish_every: int = 1, compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.kind = kind
        self.publish = publish
        self.publish_every = max(1, publish_every)
        self.store = RollupStore(spark, f"{self.root}/rollup", kind, by_day=kind == PER_SECOND, compact_every=compact_every)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.store.write(partial_rollup(batch, self.kind), batch_id)
        if self.publish is not None and batch_id % self.publish_every == 0:
            self.publish(self.spark, self.rollup())

    def rollup(self) -> DataFrame:
        return self.store.read()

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

    def finish(self) -> None:
        if self.publish is not None:
            self.publish(self.spark, self.rollup())
