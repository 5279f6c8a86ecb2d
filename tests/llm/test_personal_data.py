"""Personal data in made-up texts; all names, numbers and keys are invented."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from logslice.llm.personal_data import exact_spans, luhn, masked, personal_data, train_detector
from logslice.llm.queries import personal_data_of_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def possible(kind, value):
    number = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else None,
        "card": 16 <= len(number) <= 19 and luhn(number),
        "phone": 8 <= len(number) <= 15,
    }[kind]


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if possible(k, m.group())]


def test_exact_spans_equal_the_patterns():
    rng = random.Random(31)
    pool = ["a", "b.", "_", "@", "@", ".", "-", " ", "+", "1", "25", "(", ")", "4111 1111 1111 1111", "+1 (555) 010-9999", "10.2.3.4", "é", "x@y.org"]
    for _ in range(20_000):
        text = "".join(rng.choices(pool, k=rng.randint(1, 14)))
        assert [(s.kind, s.start, s.end) for s in exact_spans(text) if s.exact] == plain_spans(text), text


def test_long_texts_take_few_steps():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "a@" * 300_000, "1.2." * 300_000, "+1 " * 300_000, "1 " * 500_000):
        assert all(s.end <= len(text) for s in exact_spans(text))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(32)
    texts = [None, "", "no data at all"]
    for i in range(400):
        key = "".join(rng.choice("abcdef") + rng.choice("0123456789") for _ in range(20))
        texts += [f"write to user{i}@example.com or call +1 (555) 010-{i:04d}", f'the token = "{key}" of host 93.184.{i % 200}.7',
                  f"order 12345678901{i:05d} is version 1.2.300.{i} of {i}", f"pay with card 4111 1111 1111 1111, call (212) 555-0{i % 900 + 100}"]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_votes_teach_what_no_exact_pattern_covers(spark, docs):
    found = docs.withColumn("spans", personal_data(F.col("text"), train_detector(docs)))
    for r in found.withColumn("masked", masked(F.col("text"), F.col("spans"))).collect():
        text = r.text or ""
        assert {(s.kind, s.start, s.end) for s in r.spans if s.exact} == set(plain_spans(text))
        kinds = [s.kind for s in r.spans]
        if "token" in text:
            assert kinds == ["ip", "secret"] and "<secret>" in r.masked and "<ip>" in r.masked
        elif "card" in text:
            assert kinds == ["card", "phone"] and r.masked == "pay with card <card>, call <phone>"
        elif "order" in text or not text:
            assert "secret" not in kinds and "phone" not in kinds
        assert (r.masked == r.text) == (not kinds)


def test_no_spans_to_learn_from(spark, docs):
    for rows in (docs.limit(0), docs.where("doc_id = 2")):
        assert [r.s for r in rows.select(personal_data(F.col("text"), train_detector(rows)).alias("s")).collect()] == [[]] * rows.count()


def test_digest_of_stored_documents(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    for r in personal_data_of_documents(spark, odd).collect():
        spans = plain_spans(texts[r.doc_id])
        joined = [":".join(map(str, s)) for s in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert set(joined) <= set(r.spans.split(",")) | ({""} if not joined else set())
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in PATTERNS]
