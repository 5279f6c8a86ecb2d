from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from logslice.operators import metrics as M
from logslice.operators import sessions as S
from tests.conftest import assert_same_rows, duck


def hits_at(spark, seconds, ip="192.0.2.1"):
    return spark.createDataFrame([(ip, int(t), "/u") for t in seconds], "ip string, ts_sec bigint, url string")


def ids(spark, seconds, minutes):
    out = S.sessionize(hits_at(spark, seconds), minutes).orderBy("ts_sec", "session_id").collect()
    return [r.session_id for r in out]


@pytest.mark.parametrize(
    "seconds,minutes,expected",
    [
        ([100, 300, 400, 401, 650, 701, 702, 2000], 5, [1, 1, 1, 2, 2, 2, 3, 4]),
        ([86399, 86400, 86699, 259200, 259500, 259501], 5, [1, 1, 1, 2, 2, 3]),
        ([5, 5, 6], 0, [1, 1, 2]),
        ([], 5, []),
    ],
)
def test_boundaries(spark, seconds, minutes, expected):
    assert ids(spark, seconds, minutes) == expected


def test_gap_free_month(spark):
    dense = spark.range(0, 30 * 86400).select(
        F.lit("a").alias("ip"), F.col("id").alias("ts_sec"), F.lit("u").alias("url")
    )
    chain = S.SessionChain(dense, 300)
    assert chain.count == 8612
    labelled = chain.label(dense)
    assert labelled.where(F.col("session_id") != F.floor(F.col("ts_sec") / 301) + 1).count() == 0


def test_labels_and_session_text(spark):
    rows = S.sessionize(hits_at(spark, [10, 20, 400]), 5).orderBy("ts_sec").collect()
    assert [(r.session, r.anchor_sec) for r in rows] == [("Session_1", 10), ("Session_1", 10), ("Session_2", 400)]


def test_negative_window_rejected(spark):
    with pytest.raises(ValueError):
        S.sessionize(hits_at(spark, [1]), -1)


def test_invariants_on_random_input(spark):
    rnd = random.Random(7)
    seconds = sorted(rnd.sample(range(0, 3 * 86400), 3000)) + [rnd.randrange(0, 3 * 86400) for _ in range(500)]
    rnd.shuffle(seconds)
    df = spark.createDataFrame(
        [(f"10.0.0.{rnd.randrange(20)}", t, f"/p{rnd.randrange(30)}") for t in seconds],
        "ip string, ts_sec bigint, url string",
    ).repartition(5)
    labelled = S.sessionize(df, 5).collect()
    assert len(labelled) == len(seconds)
    anchors = sorted({(r.session_id, r.anchor_sec) for r in labelled})
    assert [a[0] for a in anchors] == list(range(1, len(anchors) + 1))
    assert all(b[1] - a[1] > 300 for a, b in zip(anchors, anchors[1:]))
    assert all(r.anchor_sec <= r.ts_sec <= r.anchor_sec + 300 for r in labelled)
    # Row order and partitioning do not matter.
    again = S.sessionize(df.repartition(1).orderBy(F.rand(3)), 5).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, labelled))


def test_block_length_does_not_matter(spark, monkeypatch):
    rnd = random.Random(11)
    seconds = [rnd.randrange(0, 5 * 86400) for _ in range(4000)]
    df = hits_at(spark, seconds)
    base = sorted(map(tuple, S.sessionize(df, 30).collect()))
    monkeypatch.setattr(S, "block_seconds", lambda w: 5000)
    small_blocks = sorted(map(tuple, S.sessionize(df, 30).collect()))
    assert small_blocks == base


def test_resume_from_state_equals_one_run(spark):
    rnd = random.Random(5)
    seconds = [rnd.randrange(0, 2 * 86400) for _ in range(3000)]
    df = hits_at(spark, seconds)
    whole = sorted(map(tuple, S.sessionize(df, 5).collect()))
    cut = 86400 + 123
    first, chain = S.sessionize_with_chain(df.where(F.col("ts_sec") < cut), 5)
    rest = S.sessionize(df.where(F.col("ts_sec") >= cut), 5, state=chain.state)
    both = sorted(map(tuple, first.unionByName(rest).collect()))
    assert both == whole


def test_shuffle_join_path_gives_same_labels(spark, monkeypatch):
    rnd = random.Random(9)
    df = hits_at(spark, [rnd.randrange(0, 86400) for _ in range(2000)])
    base = sorted(map(tuple, S.sessionize(df, 1).collect()))
    monkeypatch.setattr(S, "BROADCAST_MAX_SESSIONS", 0)
    assert sorted(map(tuple, S.sessionize(df, 1).collect())) == base


def test_window_choices(spark):
    df = hits_at(spark, [100, 300, 400, 401, 650, 701, 702, 2000, 2000])
    rows = {r.window_minutes: (r.sessions, r.max_session_hits) for r in S.session_count_by_window(df).collect()}
    assert rows[5] == (4, 3) and rows[0] == (8, 2) and rows[1440] == (1, 9)


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_sessionize_matches_duckdb(spark, request, which):
    tables = request.getfixturevalue(which)
    hits = M.usable_hits(spark.read.parquet(f"{tables}/web_hits.parquet"))
    con = duck(tables)
    assert_same_rows(S.sessionize(hits, 5).select("ip", "ts_sec", "url", "session_id", "session", "anchor_sec"),
                     con, S.SESSIONIZE_SQL)
    assert_same_rows(S.session_anchors(hits, 5), con, S.SESSION_ANCHORS_SQL)


def test_chain_outcomes_match_step_by_step_walk():
    import numpy as np

    rnd = random.Random(1)
    for _ in range(200):
        w = rnd.choice([0, 1, 5, 60, 300])
        t = np.unique(np.array([rnd.randrange(0, 5000) for _ in range(rnd.randrange(1, 300))], dtype=np.int64))
        count, last = S._chain_outcomes(t, w)
        for i in range(len(t)):
            j, n, a = i, 0, None
            while j < len(t):
                n, a = n + 1, t[j]
                j = int(np.searchsorted(t, t[j] + w, side="right"))
            assert count[i] == n and last[i] == a


@pytest.mark.parametrize("minutes", [0, 1, 5, 30])
def test_grouped_stitch_equals_driver_stitch(spark, monkeypatch, minutes):
    rnd = random.Random(minutes + 3)
    # Sparse stretches (blocks a chain passes through without an anchor) and dense ones.
    seconds = [rnd.randrange(0, 40_000) for _ in range(300)]
    seconds += list(range(50_000, 53_000, 7)) + [60_000 + 3 * i for i in range(2000)]
    df = hits_at(spark, seconds)
    cut = 52_000
    monkeypatch.setattr(S, "block_seconds", lambda w: max(1500, 2 * (w + 1)))
    base = sorted(map(tuple, S.sessionize(df, minutes).collect()))
    first, chain = S.sessionize_with_chain(df.where(F.col("ts_sec") < cut), minutes)
    resumed = sorted(map(tuple, first.unionByName(
        S.sessionize(df.where(F.col("ts_sec") >= cut), minutes, state=chain.state)).collect()))
    monkeypatch.setattr(S, "DRIVER_STITCH_MAX_ROWS", 0)
    monkeypatch.setattr(S, "GROUP_BLOCKS", 3)
    assert sorted(map(tuple, S.sessionize(df, minutes).collect())) == base
    first, chain = S.sessionize_with_chain(df.where(F.col("ts_sec") < cut), minutes)
    again = sorted(map(tuple, first.unionByName(
        S.sessionize(df.where(F.col("ts_sec") >= cut), minutes, state=chain.state)).collect()))
    assert again == resumed == base


def test_piece_composition_matches_sequential_walk():
    rnd = random.Random(4)
    w = 10
    for _ in range(200):
        def fn():
            his = sorted(rnd.sample(range(1, 200), rnd.randrange(1, 5)))
            pieces = [(h, rnd.randrange(0, 3), rnd.randrange(0, 300)) for h in his]
            pieces = [(h, a, last if a else S.NO_ANCHOR) for h, a, last in pieces]
            if rnd.random() < 0.5:
                pieces.append((S.PASS_HI, 0, S.NO_ANCHOR))
            return pieces

        f, g = fn(), fn()
        composed = S._compose(f, g, w)
        for t in [None] + list(range(-5, 210)):
            if t is not None and t >= f[-1][0]:
                continue
            a1, l1 = S._apply(f, t)
            t2 = l1 + w if a1 > 0 else t
            a2, l2 = S._apply(g, t2)
            want = (a1 + a2, l2 if a2 > 0 else l1)
            assert S._apply(composed, t) == want


@pytest.mark.parametrize("grouped", [False, True])
def test_blocks_shorter_than_the_window(spark, monkeypatch, grouped):
    rnd = random.Random(17)
    seconds = [rnd.randrange(0, 30_000) for _ in range(400)] + list(range(40_000, 46_000, 11))
    df = hits_at(spark, seconds)
    base = sorted(map(tuple, S.sessionize(df, 30).collect()))
    monkeypatch.setattr(S, "block_seconds", lambda w: 700)
    if grouped:
        monkeypatch.setattr(S, "DRIVER_STITCH_MAX_ROWS", 0)
        monkeypatch.setattr(S, "GROUP_BLOCKS", 4)
    assert sorted(map(tuple, S.sessionize(df, 30).collect())) == base
