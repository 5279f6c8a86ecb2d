from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logslice.operators import ingest as I
from tests.conftest import assert_same_rows, duck
from tests.golden import LINES


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def parse_one(spark, value):
    return I.parse_access_log(lines_df(spark, [value])).first()


def test_golden_lines_parse(spark):
    rows = I.parse_access_log(lines_df(spark, LINES)).collect()
    assert [r.ts_sec for r in rows[:4]] == [1437555600, 1437555610, 1437555720, 1437555900]
    assert rows[0].ip == "192.0.2.1" and rows[0].url == "http://example.com/a"
    assert rows[0].ts_text == "2015-07-22T09:00:00"
    assert rows[3].url == "http://example.com/b"  # lower-case put and protocol
    assert rows[5].url == '"POST http://example.com/a HTTP/1.1"'
    assert rows[6].url == '"GET http://example.com/a HTTP/1.0"'
    assert rows[8].url == "http://example.com/c?x=1,2"


def _with_first(token_line: str) -> str:
    parts = LINES[0].split(" ", 1)
    return token_line + " " + parts[1]


# Damaged lines made up for the test.
@pytest.mark.parametrize(
    "value",
    ["", "   ", "a b c", "-", "#Version: 1.0"],
)
def test_too_few_tokens_are_invalid(spark, value):
    q = I.quarantine_invalid_lines(
        spark.createDataFrame([("k", 1, value)], "file_key string, line_no bigint, value string")
    ).collect()
    assert len(q) == 1 and q[0].reason == "too_few_tokens" and q[0].value == value


# Corrupted time tokens made up for the test.
@pytest.mark.parametrize(
    "stamp",
    ["yesterday", "2015-07-32T09:00:00Z", "2015-13-01T09:00:00Z", "2015-06-31T09:00:00Z",
     "2015-7-2T9:00:00Z", "1437555600", "2015-07-22T24:00:00Z", "2015-07-22"],
)
def test_bad_timestamps_are_invalid(spark, stamp):
    row = parse_one(spark, _with_first(stamp))
    assert row.ts_sec is None and row.ip is None and row.url is None and row.ts_text is None
    q = I.quarantine_invalid_lines(
        spark.createDataFrame([("k", 1, _with_first(stamp))], "file_key string, line_no bigint, value string")
    ).first()
    assert q.reason == "bad_timestamp"


def test_offset_and_missing_zone_are_ignored(spark):
    assert parse_one(spark, _with_first("2015-07-22T09:00:00+05:30")).ts_sec == 1437555600
    assert parse_one(spark, _with_first("2015-07-22T09:00:00.5")).ts_sec == 1437555600


def test_ipv6_client_keeps_first_group(spark):
    value = LINES[0].replace("192.0.2.1:5001", "2001:db8::1:5001")
    assert parse_one(spark, value).ip == "2001"


def test_failed_request_and_empty_quotes(spark):
    value = LINES[0].replace('"GET http://example.com/a HTTP/1.1"', '"- - - "')
    assert parse_one(spark, value).url == '"- - - "'
    value = LINES[0].replace('"GET http://example.com/a HTTP/1.1"', '""')
    assert parse_one(spark, value).url == '""'


def test_tabs_and_carriage_return(spark):
    value = LINES[0].replace(" ", "\t", 2) + "\r"
    row = parse_one(spark, value)
    assert row.ts_sec == 1437555600 and row.url == "http://example.com/a" and row.value == value


def test_url_is_trimmed_and_case_insensitive(spark):
    value = LINES[0].replace('"GET http://example.com/a HTTP/1.1"', '"gEt   /x?q=a b   hTTp/1.1"')
    assert parse_one(spark, value).url == "/x?q=a b"


def test_strict_validation_fails_quoting_the_line(spark):
    bad = "a b c"
    df = I.validate_log_lines_strict(lines_df(spark, LINES + [bad]))
    with pytest.raises(Exception) as err:
        df.collect()
    assert "a b c" in str(err.value)
    assert I.validate_log_lines_strict(lines_df(spark, LINES)).count() == len(LINES)


def test_strict_write_stores_nothing_on_failure(spark, tmp_dir):
    import glob

    from logslice.plans.jobs import write_validated_hits

    path = f"{tmp_dir}/validated"
    with pytest.raises(Exception) as err:
        write_validated_hits(lines_df(spark, LINES + ["a b c"]), path)
    assert "a b c" in str(err.value)
    assert not glob.glob(f"{path}/**/*.parquet", recursive=True)
    assert write_validated_hits(lines_df(spark, LINES), f"{tmp_dir}/ok").count() == len(LINES)


def test_filter_valid_hits_keeps_repeats(spark):
    hits = I.filter_valid_hits(lines_df(spark, LINES + LINES[:2] + ["junk"]))
    assert hits.count() == 12


def test_tokenizer_runs_once_in_plan(spark):
    df = I.filter_valid_hits(lines_df(spark, LINES)).where(F.col("url").isNotNull())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_parse_matches_duckdb(spark, request, which):
    tables = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{tables}/log_lines.parquet")
    con = duck(tables)
    assert_same_rows(I.parse_access_log(lines), con, I.PARSE_ACCESS_LOG_SQL)
    assert_same_rows(I.quarantine_invalid_lines(lines), con, I.QUARANTINE_INVALID_LINES_SQL)
