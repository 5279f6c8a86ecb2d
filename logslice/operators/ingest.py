"""From raw log lines to typed hits.

``parse_access_log`` turns every line into ``ip, ts_sec, ts_text, url`` (null
for lines that cannot be read), ``filter_valid_hits`` keeps the usable ones,
``quarantine_invalid_lines`` lists the others with a reason, and
``validate_log_lines_strict`` fails the whole job at the first unreadable line.

All of it is a single projection over the lines: one scan, no shuffle. The
line is tokenized once; the token array is produced through a one-element
``explode`` so that a filter placed after the parse cannot be pushed below it
and re-run the tokenizer regex once per referenced field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logslice.functions import parsing as P

_TOKENS = "_tokens"

# DuckDB statement of the line parser over a ``log_lines`` table, used as an
# independent check of the Spark parser (RE2 and Java agree on these patterns
# for the white space that occurs in access logs: space, tab, CR, LF).
PARSE_LINES_SQL = r"""
SELECT file_key, line_no, value,
       CASE WHEN ts IS NOT NULL THEN split_part(toks[3], ':', 1) END AS ip,
       epoch_us(ts) // 1000000 AS ts_sec,
       strftime(ts, '%Y-%m-%dT%H:%M:%S') AS ts_text,
       CASE WHEN ts IS NULL THEN NULL
            WHEN regexp_matches(toks[12], '(?is)^"(?:GET|PUT)(.*)HTTP/1\.1"$')
            THEN trim(regexp_extract(toks[12], '(?is)^"(?:GET|PUT)(.*)HTTP/1\.1"$', 1))
            ELSE toks[12] END AS url,
       CASE WHEN len(toks) < 12 THEN 'too_few_tokens'
            WHEN ts IS NULL THEN 'bad_timestamp' END AS reason
FROM (
  SELECT *, CASE WHEN len(toks) >= 12
                  AND regexp_full_match(substr(toks[1], 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(substr(toks[1], 1, 19), '%Y-%m-%dT%H:%M:%S') END AS ts
  FROM (SELECT file_key, line_no, value, regexp_extract_all(value, '"[^"]*"|\S+') AS toks FROM log_lines)
)
"""

PARSE_ACCESS_LOG_SQL = f"SELECT value, ip, ts_sec, ts_text, url FROM ({PARSE_LINES_SQL})"

FILTER_VALID_HITS_SQL = f"SELECT ip, ts_sec, url FROM ({PARSE_LINES_SQL}) WHERE reason IS NULL"

QUARANTINE_INVALID_LINES_SQL = (
    f"SELECT file_key, line_no, value, reason FROM ({PARSE_LINES_SQL}) WHERE reason IS NOT NULL"
)

INGESTED_HITS_SQL = (
    f"SELECT file_key, line_no, ip, ts_sec, url FROM ({PARSE_LINES_SQL}) WHERE reason IS NULL"
)


def spread_lines(lines: DataFrame) -> DataFrame:
    """Spread lines over all cores when the input has fewer splits than cores.

    Tokenizing is the costly step of every job, and an input of a few gzip
    objects (which cannot be split) or one large file with few row groups
    would leave most cores idle. A large input already has many splits and
    is left alone, so no shuffle of raw text is added at scale.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.isStreaming or lines.rdd.getNumPartitions() >= cores:
        return lines
    return lines.repartition(cores)


def _with_tokens(lines: DataFrame, value_col: str) -> DataFrame:
    # explode(array(x)) yields x once; as a Generate it is a barrier to
    # predicate pushdown, so the regex stays evaluated once per line.
    return lines.select("*", F.explode(F.array(P.tokens(value_col))).alias(_TOKENS))


def parse_lines(lines: DataFrame, keep: Sequence[str] = ("value",), value_col: str = "value",
                extra_tokens: dict[str, int] | None = None) -> DataFrame:
    """Parse ``value_col`` and keep the ``keep`` columns beside the result.

    Output: ``keep`` columns, then ``ip, ts_sec, ts_text, url, reason``.
    ``reason`` is null for a valid line, else ``too_few_tokens`` or
    ``bad_timestamp``; the four hit fields are null exactly when it is set.

    ``extra_tokens`` maps output names to token positions to carry raw
    tokens as well (null when the line is shorter).

    Three projections: tokens (once, behind the ``explode`` barrier), then the
    raw fields with the time parsed once, then the validity-gated outputs.
    Catalyst keeps the middle projection because its parsed time is not a
    cheap expression and is used several times.
    """
    cols = list(dict.fromkeys([*keep, value_col]))
    toks = F.col(_TOKENS)
    fields = _with_tokens(spread_lines(lines.select(*cols)), value_col).select(
        *cols,
        F.size(toks).alias("_n"),
        P.token(toks, 0).alias("_t0"),
        P.token(toks, 2).alias("_t2"),
        P.token(toks, 11).alias("_t11"),
        P.epoch_seconds(P.token(toks, 0)).alias("_ts"),
        *[P.token(toks, i).alias(name) for name, i in (extra_tokens or {}).items()],
    )
    enough = F.col("_n") >= P.MIN_TOKENS
    valid = enough & F.col("_ts").isNotNull()
    reason = F.when(~enough, F.lit(P.REASON_TOO_FEW_TOKENS)).when(
        F.col("_ts").isNull(), F.lit(P.REASON_BAD_TIMESTAMP)
    )
    return fields.select(
        *keep,
        F.when(valid, P.client_ip(F.col("_t2"))).alias("ip"),
        F.when(valid, F.col("_ts")).alias("ts_sec"),
        F.when(valid, P.time_text(F.col("_t0"))).alias("ts_text"),
        F.when(valid, P.request_url(F.col("_t11"))).alias("url"),
        reason.alias("reason"),
        *(extra_tokens or {}).keys(),
    )


def parse_access_log(lines: DataFrame) -> DataFrame:
    """One row per line: ``value, ip, ts_sec, ts_text, url``.

    A line is valid when it has at least 12 tokens and the first 19
    characters of token 0 are a real ``yyyy-MM-ddTHH:mm:ss`` UTC time.
    Invalid lines keep their value and have null in the other four columns.
    """
    return parse_lines(lines, keep=("value",)).drop("reason")


def filter_valid_hits(parsed_or_lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Usable hits ``ip, ts_sec, url``; every valid line is one hit.

    Accepts raw lines (a ``value`` column) or the output of ``parse_lines``.
    ``on_error="drop"`` discards unreadable lines; ``on_error="fail"`` raises
    at the first one, quoting it (see ``validate_log_lines_strict``).
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    parsed = parsed_or_lines if "reason" in parsed_or_lines.columns else parse_lines(parsed_or_lines)
    if on_error == "fail":
        return validate_log_lines_strict(parsed)
    return parsed.where(F.col("reason").isNull()).select("ip", "ts_sec", "url")


def quarantine_invalid_lines(lines: DataFrame, keep: Sequence[str] = ("file_key", "line_no")) -> DataFrame:
    """Every unreadable line with the reason: ``*keep, value, reason``.

    The value is carried unchanged (no trimming or re-encoding) so the line
    can be inspected or replayed.
    """
    parsed = parse_lines(lines, keep=(*keep, "value"))
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "value", "reason")


def validate_log_lines_strict(lines_or_parsed: DataFrame) -> DataFrame:
    """Hits ``ip, ts_sec, url`` of every line, or an error at an invalid line.

    The check is part of the plan (``raise_error`` inside the projection),
    so no extra pass is made; the first task that meets an invalid line fails
    the job with a message that quotes that line. A writer fed from this
    DataFrame commits nothing when it fails, since Spark's file commit
    protocol only publishes output of a job that succeeded.
    """
    if "reason" in lines_or_parsed.columns:
        parsed = lines_or_parsed
    else:
        parsed = parse_lines(lines_or_parsed, keep=("value",))
    message = F.concat(
        F.lit("invalid access-log line ("), F.col("reason"), F.lit("): "), F.col("value")
    )
    checked = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message))
    return parsed.where(checked).select("ip", "ts_sec", "url")
