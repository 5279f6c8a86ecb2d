"""Readers for access logs and the tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: File splits whose offsets are broadcast, about 100 bytes each; a split holds up to 128 MB.
MOST_SPLITS_BROADCAST = 200_000


def read_access_log(spark: SparkSession, path: str | list[str], recursive: bool = True,
                    partitions: int | None = None) -> DataFrame:
    """Read log objects as text, one row per line: ``value STRING``.

    Plain and gzip objects are read alike (the codec follows the file
    extension). Lines split on ``\\n`` only, so a trailing carriage return,
    tabs, quotes and empty lines stay exactly as stored. ``recursive`` walks
    nested date folders. Gzip objects cannot be split, so one object is one
    task; pass ``partitions`` to spread a few large objects before parsing.
    """
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    lines = reader.text(path)
    if partitions:
        lines = lines.repartition(partitions)
    return lines


def read_access_log_with_source(spark: SparkSession, path: str | list[str], recursive: bool = True) -> DataFrame:
    """Like ``read_access_log`` plus ``source_file``: the object each line came from."""
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.text(path).select("value", F.col("_metadata.file_path").alias("source_file"))


def number_lines(text: DataFrame, by_file: bool = True) -> DataFrame:
    """Number the lines of a text read: ``file_key, line_no, value``.

    With ``by_file`` each object's lines are numbered from 1 and ``file_key``
    is the object's path; otherwise lines are numbered 1..n across all files
    in file-name order. Inside one file split the rows arrive in file order
    and take consecutive positions, so each split is numbered where it is read;
    the driver adds up one row per split to get offsets. Lines are not shuffled.
    """
    spark = text.sparkSession
    raw = text.select(
        "value",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    ).where(~F.col("_name").startswith(".") & ~F.col("_name").startswith("_"))
    splits = raw.groupBy("_path", "_name", "_block").agg(F.min("_pos").alias("_first"), F.max("_pos").alias("_last")).collect()
    order = sorted(splits, key=lambda r: (r["_path"] if by_file else r["_name"], r["_path"], r["_block"]))
    offsets, total, current = [], 0, None
    for r in order:
        if by_file and r["_path"] != current:
            total, current = 0, r["_path"]
        offsets.append((r["_path"], r["_block"], total + 1 - r["_first"]))
        total += r["_last"] - r["_first"] + 1
    if not offsets:
        return spark.createDataFrame([], "file_key string, line_no bigint, value string")
    shift = spark.createDataFrame(offsets, "_path string, _block bigint, _shift bigint")
    if len(offsets) <= MOST_SPLITS_BROADCAST:
        shift = F.broadcast(shift)
    return raw.join(shift, ["_path", "_block"]).select(
        F.col("_path").alias("file_key"), (F.col("_shift") + F.col("_pos")).alias("line_no"), "value"
    )


def read_log_objects(spark: SparkSession, path: str | list[str], recursive: bool = True) -> DataFrame:
    """Raw log objects read as the ``log_lines`` table: ``file_key, line_no, value``.

    ``file_key`` is the object's path and ``line_no`` the 1-based line
    position inside it, so the typed-hit and quarantine tables written from
    these rows keep each line's source position.
    """
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return number_lines(reader.text(path))


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """A stored table of delivered lines: ``file_key, line_no, value``."""
    return spark.read.parquet(path).select("file_key", "line_no", "value")


def read_hits(spark: SparkSession, path: str) -> DataFrame:
    """A stored hits table ``ip, ts_sec, url``, keeping rows whose ip and url are present."""
    hits = spark.read.parquet(path).select("ip", "ts_sec", "url")
    return hits.where(F.col("ip").isNotNull() & F.col("url").isNotNull())
