"""Group clients into behaviour clusters from their hit patterns, without labels.

Clustering uses the behaviour features that separate automated from human
traffic (the share of active minutes with a burst of hits, user agents of
declared crawlers and of tools, visits to shopper pages) with Spark ML's k-means (k = 3
by default). All are shares from 0 to 1 and are taken as they are: scaled by
their spread, a single odd client would make a cluster of its own. Each cluster is named from its centre:
the one with the most tool agents is ``script``, of the others the one with
the most declared crawlers, or else the most bursts, is ``crawler``, and the
rest are ``browser``.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logslice.ml.features import canonical_layout, client_features, line_fields

SEED = 23

# Share of active minutes with a burst of hits (crawl runs), agents of declared
# crawlers and of tools, and visits to shopper pages: the traits that set
# crawlers, scripts and browsers apart.
CLUSTER_FEATURES = ["burst_share", "share_crawler_agent", "share_tool_agent", "share_shopper"]


def client_behaviour_clusters(lines: DataFrame, k: int = 3) -> DataFrame:
    """``ip, cluster, kind, hits, hours_of_day, share_automation_agent`` for every client."""
    feats = client_features(line_fields(lines)).withColumn("log_rate", F.log1p("hits_per_hour")).persist()
    n = feats.count()
    layout = canonical_layout(feats, n)
    assembled = VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw").transform(layout)
    model = KMeans(k=min(k, max(1, n)), seed=SEED, maxIter=50, initSteps=10, featuresCol="raw",
                   predictionCol="cluster").fit(assembled)
    clustered = model.transform(assembled).select(
        "ip", "cluster", F.round(F.expm1("log_hits")).cast("long").alias("hits"),
        F.col("hours_of_day").cast("int").alias("hours_of_day"), "share_automation_agent",
        "burst_share", "share_crawler_agent", "share_tool_agent",
    )
    profile = clustered.groupBy("cluster").agg(
        F.avg("share_tool_agent").alias("tool"), F.avg("share_crawler_agent").alias("crawler"), F.avg("burst_share").alias("burst"),
    ).collect()
    names = _name_clusters(profile)
    mapping = F.create_map(*[x for c, name in names.items() for x in (F.lit(c), F.lit(name))])
    return clustered.select(
        "ip", F.col("cluster").cast("int").alias("cluster"), mapping[F.col("cluster")].alias("kind"),
        "hits", "hours_of_day", "share_automation_agent",
    )


def _name_clusters(profile: list) -> dict[int, str]:
    """Name cluster centres: one row per cluster, at most k rows, on the driver."""
    rows = sorted(profile, key=lambda r: r["cluster"])
    names = {r["cluster"]: "browser" for r in rows}
    if len(rows) < 2:
        return names
    script = max(rows, key=lambda r: r["tool"])
    names[script["cluster"]] = "script"
    rest = [r for r in rows if r["cluster"] != script["cluster"]]
    if len(rest) >= 2:
        crawler = max(rest, key=lambda r: (round(r["crawler"], 2), r["burst"]))
        names[crawler["cluster"]] = "crawler"
    return names
