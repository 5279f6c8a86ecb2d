"""Connected components of a graph given as links, by repeated star contraction.

Every round joins each node's neighbours to the smallest of them, first over
larger neighbours and then over smaller ones, until every node is linked
straight to the smallest node it can reach. The number of rounds grows with
the logarithm of the longest chain, and only pairs of ids are shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logslice.plans.storage import checkpoint_dir


def settled(rows: DataFrame) -> DataFrame:
    """The rows, stored in the shared checkpoint folder so that lost executors cost no recomputation."""
    checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def small(rows: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Rows of ids marked for broadcast if there are few enough of them; others are left to a shuffle join."""
    return F.broadcast(rows) if rows.limit(most_rows + 1).count() <= most_rows else rows


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id that occurs in ``links`` (two columns of ids, in any order).

    ``component`` is the smallest id that can be reached. Links of an id to
    itself, repeated links and links with a null are harmless.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    ids = links.where(a.isNotNull() & b.isNotNull()).select(a.alias("a"), b.alias("b"))
    stars = settled(ids.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = settled(smaller.unionAll(least.select("a", F.col("m").alias("b"))).distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    alone = ids.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return alone.join(stars.withColumnRenamed("a", "id"), "id", "left").select("id", F.coalesce("b", "id").alias("component"))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once as a Parquet table in the shared checkpoint folder and read back from there."""
    path = f"{checkpoint_dir(rows.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
