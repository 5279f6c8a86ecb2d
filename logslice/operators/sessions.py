"""Global, first-hit-anchored time sessions.

A session is a time slice shared by all clients. With ``W`` the window in
seconds, anchor 1 is the earliest hit; anchor n+1 is the earliest hit strictly
more than ``W`` seconds after anchor n. Session n covers the closed range
``[anchor_n, anchor_n + W]`` and ids run 1, 2, ... without gaps.

Each anchor depends on the previous one, so neither ``window`` nor
``session_window`` expresses the rule and a running ``lag``/sum cannot either.
The chain only depends on the set of distinct seconds, which is bounded by
86,400 per day whatever the traffic. The computation is:

1. Reduce hits to distinct seconds (a partial aggregation; the shuffle carries
   at most one row per second per task) and persist them.
2. Cut the time line into blocks of ``B = max(1 day, 16 (W + 1))`` seconds
   (at most 8 days) and summarise each block in parallel (``applyInPandas``;
   a group is at most one block of seconds). A chain from earlier blocks can only enter a block within
   its first ``W`` seconds, so for every possible entry second the block
   records how many anchors it would produce and its last anchor (run-length
   encoded, so usually a handful of rows per block).
3. Stitch the block summaries in time order: on the driver (one small row per
   block run, never per hit or per second), or, for very large summaries, by
   first composing groups of consecutive blocks in parallel.
4. Emit the anchors of every block in parallel from its entry threshold.
5. Label hits with an equi-join on ``bucket = ts div (W + 1)``: a session
   touches at most two buckets, so each hit meets at most two candidate
   anchors and the range filter keeps exactly one. The anchor table is
   broadcast only when the stitched session count proves it small; otherwise
   the join is a shuffle join on the bucket, whose hot buckets AQE splits.
"""

from __future__ import annotations

import bisect
import sys
import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logslice.functions.shipping import ship_by_value

# The block functions run in Python workers; ship them with the task so the
# package need not be installed on executors.
ship_by_value(sys.modules[__name__])

SECONDS_PER_DAY = 86_400
SESSION_PREFIX = "Session_"

# Threshold bounds of the pass-through piece of a block, and the last anchor
# of a piece that produces none.
PASS_HI = 2**62
NO_ANCHOR = -1

# Block summaries up to this many rows are stitched on the driver; above it,
# groups of GROUP_BLOCKS consecutive blocks are composed in parallel first.
DRIVER_STITCH_MAX_ROWS = 200_000
GROUP_BLOCKS = 32

# Anchor tables up to this many sessions are broadcast to the labelling join
# (each anchor is at most two 24-byte rows after bucket expansion, so about
# 24 MB at the limit; a year of 5-minute sessions is about 105,000).
BROADCAST_MAX_SESSIONS = 500_000

_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("block", T.LongType()),
        T.StructField("lo", T.LongType()),
        T.StructField("hi", T.LongType()),
        T.StructField("anchors", T.LongType()),
        T.StructField("last_anchor", T.LongType()),
    ]
)
_ANCHOR_SCHEMA = T.StructType(
    [T.StructField("session_id", T.LongType()), T.StructField("anchor_sec", T.LongType())]
)


@dataclass(frozen=True)
class SessionState:
    """Where a chain of sessions stopped: its last anchor and last session id.

    Passing it to ``session_anchors``/``sessionize`` continues the numbering
    on later hits exactly as one uninterrupted run would.
    """

    last_anchor: int
    last_session_id: int


def window_seconds(window_minutes: int) -> int:
    if window_minutes < 0:
        raise ValueError("window_minutes must be zero or positive")
    return 60 * int(window_minutes)


# Longest block: keeps one applyInPandas group at most 8 days of seconds
# whatever the window; a chain may then cross a block without an anchor.
MAX_BLOCK_SECONDS = 8 * SECONDS_PER_DAY


def block_seconds(window_sec: int) -> int:
    """Block length: a day, or 16 windows when that is longer, at most 8 days."""
    return min(max(SECONDS_PER_DAY, 16 * (window_sec + 1)), MAX_BLOCK_SECONDS)


def floor_div(col: Column, divisor: int) -> Column:
    """Exact floor division of a BIGINT column by a positive integer.

    ``col - pmod(col, d)`` is an exact multiple of ``d``, so the division
    is exact in double precision for any epoch-second value.
    """
    return ((col - F.pmod(col, F.lit(divisor))) / F.lit(divisor)).cast("long")


def session_label(session_id: Column) -> Column:
    return F.concat(F.lit(SESSION_PREFIX), session_id.cast("string"))


def _next_pointers(t: np.ndarray, w: int) -> np.ndarray:
    return np.searchsorted(t, t + w, side="right")


def _chain_outcomes(t: np.ndarray, w: int) -> tuple[np.ndarray, np.ndarray]:
    """For every second ``t[i]`` taken as an anchor: anchors from it to the block end, and the last one.

    The next anchor after ``t[i]`` is the first second above ``t[i] + w``.
    Pointer jumping follows all chains at once: after round r each element
    knows the 2**r-th element ahead on its chain, how many anchors lie
    before it and the last of them, so ``log2(n)`` vectorized rounds suffice.
    """
    n = len(t)
    jump = np.append(_next_pointers(t, w), n)
    count = np.append(np.ones(n, dtype=np.int64), 0)
    last = np.append(np.arange(n, dtype=np.int64), -1)
    while True:
        ahead = jump[:n]
        if np.all(ahead == n):
            break
        moving = ahead != n
        count[:n] = count[:n] + count[ahead]
        last[:n] = np.where(moving, last[ahead], last[:n])
        jump[:n] = jump[ahead]
    return count[:n], t[last[:n]]


def _summarize_block(pdf: pd.DataFrame, w: int, b: int, enter_after: int | None) -> pd.DataFrame:
    """Chain outcomes of one block for every possible entry second.

    Row i of the candidates is the block's first anchor when the incoming
    threshold lies in ``[t[i-1], t[i])``; for it we store the number of anchors
    the block then produces and its last anchor. Equal outcomes of consecutive
    candidates are merged into runs ``[lo, hi]``.
    """
    t = np.unique(pdf["ts_sec"].to_numpy(dtype=np.int64))
    block = int(pdf["block"].iloc[0])
    n = len(t)
    cnt, last = _chain_outcomes(t, w)
    # Highest threshold with which an earlier chain can enter this block.
    reach = block * b + w - 1
    if enter_after is not None:
        reach = max(reach, enter_after)
    k = int(np.searchsorted(t, reach, side="right"))
    m = min(k, n - 1) + 1
    c_cnt = cnt[:m]
    c_last = last[:m]
    change = np.ones(m, dtype=bool)
    change[1:] = (c_cnt[1:] != c_cnt[:-1]) | (c_last[1:] != c_last[:-1])
    starts = np.flatnonzero(change)
    ends = np.r_[starts[1:] - 1, m - 1]
    lo, hi = t[starts], t[ends]
    anchors, last_anchor = c_cnt[starts], c_last[starts]
    if k >= n:
        # Every second lies within reach: a chain entering at or after the last
        # one passes through the block without an anchor.
        lo = np.r_[lo, t[n - 1] + 1]
        hi = np.r_[hi, PASS_HI]
        anchors = np.r_[anchors, 0]
        last_anchor = np.r_[last_anchor, NO_ANCHOR]
    return pd.DataFrame(
        {
            "block": np.full(len(lo), block, dtype=np.int64),
            "lo": lo.astype(np.int64),
            "hi": hi.astype(np.int64),
            "anchors": anchors.astype(np.int64),
            "last_anchor": last_anchor.astype(np.int64),
        }
    )


# Piece functions. A block (or a group of consecutive blocks) maps the
# threshold a chain enters with (previous anchor + W, or None before the
# first anchor) to how many anchors it produces and its last anchor. The map
# is a sorted list of pieces ``(hi, anchors, last)``: a piece applies to
# thresholds below ``hi`` and at or above the previous piece's ``hi``; a piece
# with no anchors passes the threshold through unchanged.

Piece = tuple[int, int, int]


def _pieces(rows) -> list[Piece]:
    return [(int(r[0]), int(r[1]), int(r[2])) for r in sorted(rows)]


def _apply(pieces: list[Piece], threshold: int | None) -> tuple[int, int]:
    """``(anchors, last anchor or NO_ANCHOR)`` for a chain entering with ``threshold``."""
    if threshold is None:
        _, a, last = pieces[0]
        return a, last
    pos = bisect.bisect_right([p[0] for p in pieces], threshold)
    if pos == len(pieces):
        return 0, NO_ANCHOR
    _, a, last = pieces[pos]
    return a, last


def _compose(first: list[Piece], then: list[Piece], w: int) -> list[Piece]:
    """The piece function of ``first`` followed by ``then``."""
    out: list[Piece] = []
    lo = None
    for hi, a, last in first:
        if a > 0:
            a2, last2 = _apply(then, last + w)
            out.append((hi, a + a2, last2 if a2 > 0 else last))
        else:
            covered = lo
            for hi2, a2, last2 in then:
                if covered is not None and hi2 <= covered:
                    continue
                out.append((min(hi2, hi), a2, last2))
                covered = min(hi2, hi)
                if hi2 >= hi:
                    break
            if covered is None or covered < hi:
                # Beyond the last piece of ``then`` a threshold passes through.
                out.append((hi, 0, NO_ANCHOR))
        lo = hi
    merged: list[Piece] = []
    for piece in out:
        if merged and merged[-1][1:] == piece[1:]:
            merged[-1] = piece
        else:
            merged.append(piece)
    return merged


def _walk(functions: list[tuple[int, list[Piece]]], w: int, threshold: int | None, offset: int):
    """Evaluate consecutive piece functions from an entry; yields ``(key, entry, offset, anchors, last)``."""
    for key, pieces in functions:
        a, last = _apply(pieces, threshold)
        yield key, threshold, offset, a, last
        if a > 0:
            offset += a
            threshold = last + w


def _emit_anchors(pdf: pd.DataFrame, w: int, entries: dict[int, tuple[int | None, int]]) -> pd.DataFrame:
    block = int(pdf["block"].iloc[0])
    if block not in entries:
        empty = pd.Series([], dtype=np.int64)
        return pd.DataFrame({"session_id": empty, "anchor_sec": empty})
    threshold, offset = entries[block]
    t = np.unique(pdf["ts_sec"].to_numpy(dtype=np.int64))
    n = len(t)
    nxt = _next_pointers(t, w).tolist()
    tl = t.tolist()
    i = 0 if threshold is None else int(np.searchsorted(t, threshold, side="right"))
    ids: list[int] = []
    anchors: list[int] = []
    sid = offset
    while i < n:
        sid += 1
        ids.append(sid)
        anchors.append(tl[i])
        i = nxt[i]
    return pd.DataFrame(
        {"session_id": np.asarray(ids, dtype=np.int64), "anchor_sec": np.asarray(anchors, dtype=np.int64)}
    )


def _stitch(
    summaries: list, w: int, state: SessionState | None
) -> tuple[dict[int, tuple[int | None, int]], int, int | None]:
    """Walk block summaries in time order; return entry (threshold, offset) per block with anchors."""
    by_block: dict[int, list] = {}
    for row in summaries:
        by_block.setdefault(int(row["block"]), []).append((row["hi"], row["anchors"], row["last_anchor"]))
    functions = [(block, _pieces(rows)) for block, rows in sorted(by_block.items())]
    threshold = None if state is None else state.last_anchor + w
    offset = 0 if state is None else state.last_session_id
    last_anchor = None if state is None else state.last_anchor
    entries: dict[int, tuple[int | None, int]] = {}
    for block, entry, off, a, last in _walk(functions, w, threshold, offset):
        if a > 0:
            entries[block] = (entry, off)
            offset = off + a
            last_anchor = last
    return entries, offset, last_anchor


_GROUP_SCHEMA = T.StructType(
    [
        T.StructField("grp", T.LongType()),
        T.StructField("hi", T.LongType()),
        T.StructField("anchors", T.LongType()),
        T.StructField("last_anchor", T.LongType()),
    ]
)
_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("block", T.LongType()),
        T.StructField("has_threshold", T.BooleanType()),
        T.StructField("threshold", T.LongType()),
        T.StructField("offset", T.LongType()),
    ]
)


def _block_functions(pdf: pd.DataFrame) -> list[tuple[int, list[Piece]]]:
    rows = pdf.sort_values(["block", "hi"])
    out: list[tuple[int, list[Piece]]] = []
    for block, part in rows.groupby("block", sort=True):
        out.append((int(block), _pieces(zip(part["hi"], part["anchors"], part["last_anchor"]))))
    return out


def _compose_group(pdf: pd.DataFrame, w: int) -> pd.DataFrame:
    """One group of consecutive blocks composed into a single piece function."""
    functions = _block_functions(pdf)
    composed = functions[0][1]
    for _, pieces in functions[1:]:
        composed = _compose(composed, pieces, w)
    grp = int(pdf["grp"].iloc[0])
    return pd.DataFrame(
        {
            "grp": np.full(len(composed), grp, dtype=np.int64),
            "hi": np.asarray([p[0] for p in composed], dtype=np.int64),
            "anchors": np.asarray([p[1] for p in composed], dtype=np.int64),
            "last_anchor": np.asarray([p[2] for p in composed], dtype=np.int64),
        }
    )


def _group_entries(pdf: pd.DataFrame, w: int, starts: dict[int, tuple[int | None, int]]) -> pd.DataFrame:
    """Entry threshold and session offset of every block with anchors in one group."""
    grp = int(pdf["grp"].iloc[0])
    rows = []
    if grp in starts:
        threshold, offset = starts[grp]
        for block, entry, off, a, _ in _walk(_block_functions(pdf), w, threshold, offset):
            if a > 0:
                rows.append((block, entry is not None, -1 if entry is None else entry, off))
    return pd.DataFrame(rows, columns=["block", "has_threshold", "threshold", "offset"]).astype(
        {"block": np.int64, "has_threshold": bool, "threshold": np.int64, "offset": np.int64}
    )


def _stitch_in_groups(summaries: DataFrame, w: int, state: SessionState | None):
    """Two-level stitch for very long or dense time lines.

    Groups of ``GROUP_BLOCKS`` consecutive blocks are composed in parallel
    into one piece function each; the driver walks the groups (one function
    per group instead of one per block); a second parallel pass walks the
    blocks of each group from its entry. Only one row per block with
    anchors comes back to the driver.
    """
    grouped = summaries.withColumn("grp", F.floor(F.col("block") / GROUP_BLOCKS).cast("long"))

    def compose(pdf: pd.DataFrame) -> pd.DataFrame:
        return _compose_group(pdf, w)

    composed = grouped.groupBy("grp").applyInPandas(compose, schema=_GROUP_SCHEMA).collect()
    by_group: dict[int, list] = {}
    for r in composed:
        by_group.setdefault(int(r["grp"]), []).append((r["hi"], r["anchors"], r["last_anchor"]))
    functions = [(g, _pieces(rows)) for g, rows in sorted(by_group.items())]
    threshold = None if state is None else state.last_anchor + w
    offset = 0 if state is None else state.last_session_id
    last_anchor = None if state is None else state.last_anchor
    starts: dict[int, tuple[int | None, int]] = {}
    for g, entry, off, a, last in _walk(functions, w, threshold, offset):
        if a > 0:
            starts[g] = (entry, off)
            offset = off + a
            last_anchor = last

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        return _group_entries(pdf, w, starts)

    block_rows = grouped.groupBy("grp").applyInPandas(walk, schema=_ENTRY_SCHEMA).collect()
    entries = {
        int(r["block"]): (int(r["threshold"]) if r["has_threshold"] else None, int(r["offset"]))
        for r in block_rows
    }
    return entries, offset, last_anchor


# DuckDB statements of the session chain, used to check the parallel
# computation: a recursive walk over the distinct seconds, one step per
# session, then an as-of join of every hit to the last anchor at or before it.
WEB_HITS_SQL = "SELECT ip, ts_sec, url FROM web_hits WHERE ip IS NOT NULL AND url IS NOT NULL"


def sessionize_sql(hits_sql: str, window_sec: int) -> str:
    return f"""
WITH RECURSIVE hits AS ({hits_sql}),
secs AS (SELECT DISTINCT ts_sec FROM hits),
anchors(session_id, anchor_sec) AS (
  SELECT 1::BIGINT, min(ts_sec) FROM secs
  UNION ALL
  SELECT session_id + 1, (SELECT min(ts_sec) FROM secs WHERE ts_sec > anchor_sec + {int(window_sec)})
  FROM anchors WHERE anchor_sec IS NOT NULL
)
SELECT h.ip, h.ts_sec, h.url, a.session_id, 'Session_' || a.session_id AS session, a.anchor_sec
FROM hits h ASOF JOIN (SELECT * FROM anchors WHERE anchor_sec IS NOT NULL) a ON h.ts_sec >= a.anchor_sec
"""


SESSIONIZE_SQL = sessionize_sql(WEB_HITS_SQL, 300)

SESSION_ANCHORS_SQL = f"""
SELECT DISTINCT session_id, session, anchor_sec FROM ({SESSIONIZE_SQL})
"""

SESSION_COUNT_BY_WINDOW_SQL = " UNION ALL ".join(
    f"""(SELECT {m}::INT AS window_minutes, count(*)::BIGINT AS sessions, max(hits)::BIGINT AS max_session_hits
       FROM (SELECT session_id, count(*) AS hits FROM ({sessionize_sql(WEB_HITS_SQL, 60 * m)}) GROUP BY session_id))"""
    for m in (0, 1, 5, 30, 60, 1440)
)


class SessionChain:
    """The anchors of a set of hit seconds for one window.

    ``anchors`` is a DataFrame ``session_id, anchor_sec`` computed in parallel;
    ``count`` (number of sessions, including any continued from ``state``)
    and ``state`` (to continue later) are known on the driver after
    construction, which runs one small Spark job.
    """

    def __init__(self, seconds: DataFrame, window_sec: int, state: SessionState | None = None,
                 ts_col: str = "ts_sec"):
        if window_sec < 0:
            raise ValueError("window must be zero or positive")
        self.window_sec = w = int(window_sec)
        self.prior = state
        b = block_seconds(w)
        enter_after = None if state is None else state.last_anchor + w
        # The instance tag makes this cached plan unique: Spark matches cached
        # data by plan, and a chain built later over the same folder after new
        # files arrived must not pick up these seconds.
        cached = (
            seconds.select(F.col(ts_col).cast("long").alias("ts_sec"))
            .where(F.col("ts_sec").isNotNull())
            .distinct()
            .withColumn("block", floor_div(F.col("ts_sec"), b))
            .withColumn("_chain", F.lit(uuid.uuid4().hex))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        self._seconds = cached
        secs = cached.select("ts_sec", "block")

        def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
            return _summarize_block(pdf, w, b, enter_after)

        summaries = secs.groupBy("block").applyInPandas(summarize, schema=_SUMMARY_SCHEMA).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        # Decide where to stitch from the (cached) summary size; every row is used either way.
        if summaries.count() <= DRIVER_STITCH_MAX_ROWS:
            entries, total, last_anchor = _stitch(summaries.collect(), w, state)
        else:
            entries, total, last_anchor = _stitch_in_groups(summaries, w, state)
        summaries.unpersist()
        self.count = total
        self.state = None if last_anchor is None else SessionState(last_anchor, total)

        def emit(pdf: pd.DataFrame) -> pd.DataFrame:
            return _emit_anchors(pdf, w, entries)

        spark = seconds.sparkSession
        new_anchors = secs.groupBy("block").applyInPandas(emit, schema=_ANCHOR_SCHEMA)
        if state is not None:
            prior = spark.createDataFrame([(state.last_session_id, state.last_anchor)], _ANCHOR_SCHEMA)
            new_anchors = prior.unionByName(new_anchors)
        self.anchors = new_anchors

    def release(self) -> None:
        """Drop the cached distinct seconds (the anchors are recomputed if used again).

        Release before the hits' source changes: Spark matches cached data by
        plan, so a later chain over the same folder with new files would
        otherwise reuse these seconds.
        """
        self._seconds.unpersist()

    def bucketed_anchors(self) -> DataFrame:
        """Anchors keyed by every ``ts div (W + 1)`` bucket their session touches."""
        width = self.window_sec + 1
        first = floor_div(F.col("anchor_sec"), width)
        last = floor_div(F.col("anchor_sec") + F.lit(self.window_sec), width)
        return self.anchors.select(
            F.explode(F.sequence(first, last)).alias("_bucket"), "session_id", "anchor_sec"
        )

    def label(self, df: DataFrame, ts_col: str = "ts_sec") -> DataFrame:
        """``df`` plus ``session_id, session, anchor_sec`` for each row's second.

        Every row whose second belongs to the chain gets exactly one session.
        """
        width = self.window_sec + 1
        anchors = self.bucketed_anchors()
        if self.count <= BROADCAST_MAX_SESSIONS:
            anchors = F.broadcast(anchors)
        keyed = df.withColumn("_bucket", floor_div(F.col(ts_col), width))
        joined = keyed.join(anchors, "_bucket").where(
            F.col(ts_col).between(F.col("anchor_sec"), F.col("anchor_sec") + F.lit(self.window_sec))
        )
        return joined.select(
            *[F.col(c) for c in df.columns],
            F.col("session_id"),
            session_label(F.col("session_id")).alias("session"),
            F.col("anchor_sec"),
        )


def session_anchors(hits: DataFrame, window_minutes: int = 5, state: SessionState | None = None) -> DataFrame:
    """The anchor chain alone: ``session_id, session, anchor_sec``."""
    chain = SessionChain(hits, window_seconds(window_minutes), state)
    return chain.anchors.select(
        "session_id", session_label(F.col("session_id")).alias("session"), "anchor_sec"
    )


def sessionize(hits: DataFrame, window_minutes: int = 5, state: SessionState | None = None,
               ts_col: str = "ts_sec") -> DataFrame:
    """Label every hit with its global session.

    Output: the input columns plus ``session_id BIGINT, session STRING,
    anchor_sec BIGINT``; one row per input row with a non-null time. Row order,
    partitioning and ties do not affect the labels. With ``state`` the chain
    continues a previous run: hits up to ``last_anchor + W`` join the open
    session and numbering resumes after ``last_session_id``.
    """
    chain = SessionChain(hits, window_seconds(window_minutes), state, ts_col=ts_col)
    return chain.label(hits, ts_col=ts_col)


def sessionize_with_chain(hits: DataFrame, window_minutes: int = 5, state: SessionState | None = None,
                          ts_col: str = "ts_sec") -> tuple[DataFrame, SessionChain]:
    """``sessionize`` that also returns the chain (session count and end state)."""
    chain = SessionChain(hits, window_seconds(window_minutes), state, ts_col=ts_col)
    return chain.label(hits, ts_col=ts_col), chain


# Windows (minutes) compared by ``session_count_by_window``.
WINDOW_CHOICES = (0, 1, 5, 30, 60, 1440)


def session_count_by_window(hits: DataFrame, windows: tuple[int, ...] = WINDOW_CHOICES) -> DataFrame:
    """``window_minutes, sessions, max_session_hits`` for each candidate window.

    Hits are first reduced to per-second counts (at most one row per second),
    and every window's chain and labels are computed on that small table.
    """
    per_sec = (
        hits.groupBy(F.col("ts_sec").cast("long").alias("ts_sec"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("ts_sec").isNotNull())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    parts = []
    for minutes in windows:
        chain = SessionChain(per_sec, window_seconds(minutes))
        per_session = chain.label(per_sec).groupBy("session_id").agg(F.sum("n").alias("hits"))
        parts.append(
            per_session.agg(F.max("hits").cast("long").alias("max_session_hits")).select(
                F.lit(minutes).cast("int").alias("window_minutes"),
                F.lit(chain.count).cast("long").alias("sessions"),
                "max_session_hits",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("sessions") > 0)
