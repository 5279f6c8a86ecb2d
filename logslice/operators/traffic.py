"""Who causes the traffic: clients over a request limit, and networks that hold much of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logslice.operators.ingest import FILTER_VALID_HITS_SQL, PARSE_LINES_SQL, parse_lines
from logslice.operators.metrics import usable_hits
from logslice.plans.storage import checkpointed

HOUR = 3600


def clients_over_limit(lines: DataFrame, limit: int = 6, seconds: int = 60) -> DataFrame:
    """``ip, hits, over_hits, peak_hits, first_over_sec`` of clients with more than ``limit`` hits in ``seconds`` seconds.

    Lines with the same text count once, so stored or delivered copies put
    nobody over the limit. Hits are counted by second before they are put in
    order, and in order only within an hour: each hour also gets the last
    seconds of the one before, so even a client that never stops is spread
    over many tasks. ``seconds`` is at most an hour.
    """
    valid = parse_lines(lines, keep=("value",)).where("reason is null")
    different = valid.select("ip", "ts_sec", F.unhex(F.md5("value")).alias("line")).distinct()
    per_second = different.groupBy("ip", "ts_sec").agg(F.count(F.lit(1)).alias("n"))
    hour = F.floor(F.col("ts_sec") / HOUR)
    needed = F.array_distinct(F.array(hour, F.floor((F.col("ts_sec") + seconds - 1) / HOUR)))
    rows = per_second.select("ip", "ts_sec", "n", hour.alias("own"), F.explode(needed).alias("hour"))
    recent = Window.partitionBy("ip", "hour").orderBy("ts_sec").rangeBetween(1 - seconds, 0)
    counted = rows.withColumn("recent", F.sum("n").over(recent)).where("own = hour")
    over = F.col("recent") > limit
    return counted.groupBy("ip").agg(
        F.sum("n").alias("hits"), F.sum(F.when(over, F.col("n"))).alias("over_hits"), F.max("recent").alias("peak_hits"),
        F.min(F.when(over, F.col("ts_sec"))).alias("first_over_sec"),
    ).where("over_hits > 0")


def busy_networks(hits: DataFrame, percent: int = 1) -> DataFrame:
    """``network, bits, hits, rest_hits``: single addresses and networks of 24, 16 and 8 bits that hold much of the traffic.

    A network is reported if the hits from its addresses that no smaller
    reported network holds are at least ``percent`` percent of all hits.
    Clients that are not IPv4 addresses count only in the total.
    """
    per_client = checkpointed(usable_hits(hits).groupBy("ip").agg(F.count(F.lit(1)).alias("hits")))
    total = per_client.agg(F.sum("hits")).first()[0] or 0
    part = F.split("ip", r"\.")
    number = sum((F.element_at(part, i + 1).cast("long") * 256 ** (3 - i) for i in range(4)), F.lit(0).cast("long"))
    octet = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    whole = F.when(F.col("ip").rlike(rf"\A{octet}(\.{octet}){{3}}\z"), number)
    level = per_client.select(whole.alias("network"), "hits").where("network is not null").groupBy("network").agg(F.sum("hits").alias("hits"))
    level = level.withColumn("rest_hits", F.col("hits"))
    busy, found = 100 * F.col("rest_hits") >= percent * F.lit(total), []
    for bits in (32, 24, 16, 8):
        found.append(level.where(busy).withColumn("bits", F.lit(bits)))
        above = F.floor(F.col("network") / 256).alias("network")
        rest = F.sum(F.when(busy, F.lit(0)).otherwise(F.col("rest_hits"))).alias("rest_hits")
        level = level.groupBy(above).agg(F.sum("hits").alias("hits"), rest)
    rows = found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3])
    lowest = F.expr("shiftleft(network, 32 - bits)")
    octets = [F.shiftright(lowest, 24 - 8 * i).bitwiseAND(F.lit(255)).cast("string") for i in range(4)]
    return rows.select(F.concat(F.concat_ws(".", *octets), F.lit("/"), "bits").alias("network"), "bits", "hits", "rest_hits")


# ---------------------------------------------------------------- DuckDB statements
# Independent statements of both reports with their default limits, over ``log_lines``.

CLIENTS_OVER_LIMIT_SQL = f"""
WITH hits AS (SELECT DISTINCT value, ip, ts_sec FROM ({PARSE_LINES_SQL}) WHERE reason IS NULL),
counted AS (
  SELECT ip, ts_sec, count(*) OVER (PARTITION BY ip ORDER BY ts_sec RANGE BETWEEN 59 PRECEDING AND CURRENT ROW) AS recent FROM hits
)
SELECT ip, count(*) AS hits, count(*) FILTER (recent > 6) AS over_hits, max(recent) AS peak_hits,
       min(ts_sec) FILTER (recent > 6) AS first_over_sec
FROM counted GROUP BY ip HAVING max(recent) > 6
"""


def _level_sql(bits: int) -> str:
    """The networks of one level, made of what the level below left over."""
    below = bits + 8
    return f"""
l{bits} AS (
  SELECT network // 256 AS network, sum(hits) AS hits, sum(CASE WHEN rest_hits * 100 >= n THEN 0 ELSE rest_hits END) AS rest_hits
  FROM l{below}, total GROUP BY network // 256
)"""


BUSY_NETWORKS_SQL = f"""
WITH hits AS (SELECT ip FROM ({FILTER_VALID_HITS_SQL})),
total AS (SELECT count(*) AS n FROM hits),
addresses AS (SELECT string_split(ip, '.') AS p FROM hits WHERE regexp_full_match(ip, '[0-9]+[.][0-9]+[.][0-9]+[.][0-9]+')),
l32 AS (
  SELECT ((p[1]::BIGINT * 256 + p[2]::BIGINT) * 256 + p[3]::BIGINT) * 256 + p[4]::BIGINT AS network, count(*) AS hits, count(*) AS rest_hits
  FROM addresses WHERE greatest(p[1]::BIGINT, p[2]::BIGINT, p[3]::BIGINT, p[4]::BIGINT) <= 255 GROUP BY 1
),{_level_sql(24)},{_level_sql(16)},{_level_sql(8)},
levels AS (
  SELECT 32 AS bits, * FROM l32 UNION ALL SELECT 24, * FROM l24 UNION ALL SELECT 16, * FROM l16 UNION ALL SELECT 8, * FROM l8
),
lowest AS (SELECT *, network * (1::BIGINT << (32 - bits)) AS a FROM levels, total WHERE rest_hits * 100 >= n)
SELECT concat(a >> 24, '.', a >> 16 & 255, '.', a >> 8 & 255, '.', a & 255, '/', bits) AS network, bits,
       hits::BIGINT AS hits, rest_hits::BIGINT AS rest_hits
FROM lowest
"""
