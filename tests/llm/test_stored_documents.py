"""Reports over stored documents, odd rows included, against plain calculations of their columns."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

import pytest

from logslice.llm import queries

WORD = re.compile("[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return {r.doc_id: r for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def odd_dir():
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def test_targets_and_sizes_of_the_mix(spark, texts, odd_dir):
    sizes, whole = collections.Counter(), 0
    for r in texts.values():
        sizes[r.source] += len(WORD.findall(r.text or ""))
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight, target, whole = {s: i % 3 + 1 for i, s in enumerate(names)}, {}, sum(sizes.values())
    while True:  # a source that would exceed three times its size stops there, and the rest is shared anew
        free = [s for s in names if s not in target]
        left, total = whole - sum(target.values()), sum(weight[s] for s in free)
        full = [s for s in free if left * weight[s] / total > 3 * sizes[s]]
        if not full:
            target |= {s: left * weight[s] / total for s in free}
            break
        target |= {s: 3 * sizes[s] for s in full}
    taken = collections.Counter()
    for r in queries.mix_of_documents(spark, odd_dir).collect():
        source = texts[r.doc_id].source
        assert (r.size, r.source_size) == (len(WORD.findall(texts[r.doc_id].text or "")), sizes[source])
        assert r.target == pytest.approx(target[source]) and 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in names)


def test_measures_of_quality(spark, texts, odd_dir):
    for r in queries.quality_of_documents(spark, odd_dir).collect():
        text = texts[r.doc_id].text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = collections.defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i : i + 8])].append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
        expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_base_scores_of_the_language_model(spark, texts, odd_dir):
    tokens = {k: [*WORD.findall(lowered(r.text)), None] for k, r in texts.items()}
    held_out = {k: zlib.crc32(str(k).encode()) % 5 == 1 for k in texts}
    counts = collections.Counter(t for k, found in tokens.items() if not held_out[k] for t in found)
    n, v = sum(counts.values()), len(counts)
    for r in queries.language_model_scores_of_documents(spark, odd_dir).collect():
        found = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[r.doc_id], len(found), n)
        assert r.n_known == sum(counts[t] > 0 for t in found)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in found))


def test_digest_of_contaminating_items(spark, texts, odd_dir):
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = collections.defaultdict(set)
    for item in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect():
        words = word.findall(lowered(item.text))
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i : i + n])].add(item.item_id)
    lengths = {len(w) for w in windows}
    for r in queries.contamination_of_documents(spark, odd_dir).collect():
        words, hit, items = word.findall(lowered(texts[r.doc_id].text)), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if found := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(map(str, items - {None}))).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.items_sha256, r.contaminated) == (len(words), len(hit), digest, bool(hit))


def test_bytes_and_limit_of_token_counts(spark, texts, odd_dir):
    for r in queries.token_counts_of_documents(spark, odd_dir).collect():
        assert r.n_bytes == len((texts[r.doc_id].text or "").encode()) and r.over_limit == (r.n_tokens > 1024)
