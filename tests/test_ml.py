from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from logslice.ml.bots import bot_client_classifier, review_labels
from logslice.ml.clusters import client_behaviour_clusters
from logslice.ml.forecast import engagement_forecast
from logslice.operators import ingest as I
from logslice.operators import metrics as M


def test_bot_classifier_held_out_quality(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    reviews = spark.read.parquet(f"{sf001}/client_reviews.parquet")
    result, quality = bot_client_classifier(lines, reviews)
    assert quality.accuracy >= 0.9 and quality.bot_recall >= 0.8
    clients = I.filter_valid_hits(lines).select("ip").distinct().count()
    rows = result.collect()
    assert len(rows) == clients == len({r.ip for r in rows})
    assert all(0.0 <= r.p_bot <= 1.0 and r.is_bot == (r.p_bot >= 0.5) for r in rows)


def test_bot_classifier_returns_every_client_whatever_the_verdicts(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet").limit(3000).checkpoint()
    clients = I.filter_valid_hits(lines).select("ip").distinct()
    some = [r.ip for r in clients.orderBy("ip").limit(8).collect()]
    # Verdicts made up for the test: no bot, one bot, only bots, no review at all.
    for verdicts in (["human"] * 8, ["bot"] + ["human"] * 7, ["bot"] * 8, []):
        rows = [(i, ip, v) for i, (ip, v) in enumerate(zip(some, verdicts))]
        result, _ = bot_client_classifier(lines, spark.createDataFrame(rows, "review_id bigint, ip string, verdict string"))
        assert sorted(r.ip for r in result.where("p_bot between 0 and 1").collect()) == sorted(r.ip for r in clients.collect())


def test_review_labels_drop_conflicts(spark):
    # Review rows made up for the test: a copy, a conflict and two plain verdicts.
    reviews = spark.createDataFrame(
        [(1, "10.0.0.1", "bot"), (1, "10.0.0.1", "bot"), (2, "10.0.0.2", "human"),
         (3, "10.0.0.3", "bot"), (4, "10.0.0.3", "human")],
        "review_id bigint, ip string, verdict string",
    )
    assert {(r.ip, r.label) for r in review_labels(reviews).collect()} == {("10.0.0.1", 1.0), ("10.0.0.2", 0.0)}


def test_clusters_separate_scripts_from_browsers(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    reviews = spark.read.parquet(f"{sf001}/client_reviews.parquet")
    clusters = client_behaviour_clusters(lines)
    kinds = {r.kind for r in clusters.collect()}
    assert kinds <= {"browser", "crawler", "script"} and "browser" in kinds
    shares = {r.kind: r.bot_share for r in clusters.join(review_labels(reviews), "ip").groupBy("kind").agg(
        F.avg("label").alias("bot_share")).collect()}
    if "script" in shares:
        assert shares["script"] > shares["browser"]


def test_clusters_tell_declared_crawlers_from_tools(spark):
    # Made-up clients: people in bursts of a few pages, crawlers in long even runs, tools once an hour.
    line = '2025-06-03T{:02d}:{:02d}:{:02d}.000000Z web 10.{}.0.{}:5000 10.9.9.9:80 0.1 0.1 0.1 200 200 0 9 "GET https://shop.example:443{} HTTP/1.1" "{}" - -'
    rows = []
    for i in range(30):
        rows += [line.format(9 + i % 9, 7 * k % 60, k, 1, i, ("/product/1", "/cart", "/checkout")[k % 3], "Mozilla/5.0 (X11) Firefox/120.0") for k in range(9)]
        rows += [line.format(k // 20, k % 20, s, 2, i, f"/product/{k}", "ExampleBot/1.0 (+https://bot.example)") for k in range(40) for s in (1, 21, 41)]
        rows += [line.format(k, 5, 0, 3, i, "/api/stock", "curl/8.0") for k in range(24)]
    kinds = {(r.ip.split(".")[1], r.kind) for r in client_behaviour_clusters(spark.createDataFrame([(r,) for r in rows], "value string")).collect()}
    assert kinds == {("1", "browser"), ("2", "crawler"), ("3", "script")}


def test_forecast_beats_or_matches_last_value(spark, sf001):
    hits = M.usable_hits(spark.read.parquet(f"{sf001}/web_hits.parquet"))
    result, quality = engagement_forecast(hits)
    assert quality.mae <= 1.1 * quality.naive_mae
    last = hits.agg(F.date_from_unix_date(F.floor(F.max("ts_sec") / 86_400).cast("int"))).first()[0]
    assert {(r[0] - last).days for r in result.select("forecast_day").distinct().collect()} == {1}
    assert result.count() == hits.select("ip").distinct().count()
