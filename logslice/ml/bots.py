"""Learn from reviewed clients which clients are bots, and score every client.

Labels come from manual reviews: verdict ``bot`` is positive, repeated
review rows count once, and a client with both verdicts is left out.
Features (``logslice.ml.features``) never look at reviews. A random forest
from Spark ML is trained with the two classes weighted equally.

Reviewed clients get held-out predictions: they are split into five folds
by a fixed hash of the address, and each fold is scored by a model trained
on the other four. Every other client is scored by a model trained on all
reviewed clients. Held-out accuracy and bot recall are reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logslice.ml.features import FEATURES, canonical_layout, client_features, line_fields

FOLDS = 5
SEED = 17


@dataclass
class HeldOutQuality:
    reviewed: int
    accuracy: float
    bot_recall: float


def review_labels(reviews: DataFrame) -> DataFrame:
    """``ip, label``: 1.0 for bots, 0.0 for humans; conflicting clients dropped."""
    distinct = reviews.dropDuplicates(["review_id"]).select("ip", "verdict").distinct()
    per_ip = distinct.groupBy("ip").agg(
        F.count_distinct("verdict").alias("verdicts"), F.max((F.col("verdict") == "bot").cast("double")).alias("label")
    )
    return per_ip.where(F.col("verdicts") == 1).select("ip", "label")


def _model(train: DataFrame):
    positives = train.where(F.col("label") == 1.0).count()
    total = train.count()
    pos_weight = (total - positives) / positives if positives else 1.0
    weighted = canonical_layout(
        train.withColumn("w", F.when(F.col("label") == 1.0, F.lit(pos_weight)).otherwise(F.lit(1.0))), total
    )
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", weightCol="w", numTrees=150, maxDepth=6,
        minInstancesPerNode=2, seed=SEED,
    )
    return forest.fit(weighted)


def _score(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``p_bot`` learned from ``train``; where it knows one verdict only, or none, everyone gets that (or 0)."""
    labels = [r[0] for r in train.select("label").distinct().collect()]
    if len(labels) < 2:
        return rows.withColumn("p_bot", F.lit(labels[0] if labels else 0.0))
    return _model(train).transform(rows).withColumn("p_bot", vector_to_array("probability")[1])


def bot_client_classifier(lines: DataFrame, reviews: DataFrame) -> tuple[DataFrame, HeldOutQuality]:
    """``ip, p_bot, is_bot`` for every client with valid lines, and the held-out quality."""
    feats = client_features(line_fields(lines))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(feats).select("ip", "features")
    assembled = assembled.persist()
    labelled = assembled.join(review_labels(reviews), "ip").withColumn(
        "fold", F.pmod(F.xxhash64("ip"), F.lit(FOLDS)).cast("int")
    ).persist()
    held_out = None
    for k in range(FOLDS):
        train = labelled.where(F.col("fold") != k)
        test = labelled.where(F.col("fold") == k)
        if test.isEmpty():
            continue
        part = _score(train, test).select("ip", "label", "p_bot")
        held_out = part if held_out is None else held_out.unionByName(part)
    unreviewed = assembled.join(labelled.select("ip"), "ip", "left_anti")
    full = _score(labelled, unreviewed).select("ip", "p_bot")
    if held_out is None:
        scored = full
        quality = HeldOutQuality(0, float("nan"), float("nan"))
    else:
        held_out = held_out.persist()
        q = held_out.agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(((F.col("p_bot") >= 0.5) == (F.col("label") == 1.0)).cast("double")).alias("acc"),
            F.avg(F.when(F.col("label") == 1.0, (F.col("p_bot") >= 0.5).cast("double"))).alias("recall"),
        ).first()
        quality = HeldOutQuality(int(q["n"]), float(q["acc"] or 0.0), float("nan") if q["recall"] is None else float(q["recall"]))
        scored = full.unionByName(held_out.select("ip", "p_bot"))
    print(f"held-out over {quality.reviewed} reviewed clients: accuracy {quality.accuracy:.3f}, "
          f"bot recall {quality.bot_recall:.3f}")
    result = scored.select(
        "ip", F.col("p_bot").cast("double").alias("p_bot"), (F.col("p_bot") >= 0.5).alias("is_bot")
    )
    return result, quality
