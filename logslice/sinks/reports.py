"""Report files: folders of ``(a,b,c)`` text lines, optionally in key order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def report_line(cols: Sequence[str]) -> Column:
    """``'(' + a + ',' + b + ... + ')'`` with no quoting or escaping."""
    parts = [F.col(c).cast("string") for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")")).alias("value")


def write_report(df: DataFrame, path: str, sort_by: Sequence[str] = (), mode: str = "errorifexists",
                 columns: Sequence[str] | None = None) -> None:
    """Write ``df`` as a folder of report lines.

    With ``sort_by``, rows are globally sorted by those columns in binary
    string order (a range exchange, then a sort inside each range), so the
    part files taken by name hold the lines in order; ``Session_10`` sorts
    before ``Session_2`` as text. Writing into an existing folder fails
    unless ``mode="overwrite"``; Spark's commit protocol publishes the folder
    only when the whole job succeeds.
    """
    cols = list(columns or df.columns)
    out = df.orderBy(*[F.col(c).asc() for c in sort_by]) if sort_by else df
    out.select(report_line(cols)).write.mode(mode).text(path)


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """A report folder read back: ``n BIGINT, line STRING``, n = 1-based position.

    Lines are ordered by part-file name and then by position inside the file
    (see ``logslice.sources.access_log.number_lines``).
    """
    from logslice.sources.access_log import number_lines

    raw = spark.read.option("lineSep", "\n").text(path)
    numbered = number_lines(raw, by_file=False)
    return numbered.select(F.col("line_no").alias("n"), F.col("value").alias("line"))
