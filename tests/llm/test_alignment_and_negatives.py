"""Token alignment and hard negatives against direct calculations over small rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logslice.llm import hard_negatives
from logslice.llm.components import stored
from logslice.llm.hard_negatives import cells_by_bound, mine_hard_negatives
from logslice.llm.queries import hard_negatives_of_embeddings, token_alignment_of_documents
from logslice.llm.token_alignment import align_tokens, byte_level_values, linked_ids, weigh_links

ODD_TEXTS = [None, "", " ", "a", "\n\n\tx", "été 你好 \U0001f642", "it's we'll", "▁ changed", "<|endoftext|> <s> <0x41>", "the the the", "a" * 3000,
             " " * 60_000 + "far", "nul \x00 inside"]


@pytest.fixture(scope="module")
def libraries():
    tokenizers, pieces = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, pieces.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def spelled(libraries, text):
    """Ids and bytes of the tokens of both libraries; none if a tokenizer changes the text."""
    a, b = libraries
    value, out = byte_level_values(), []
    ids = a.encode(" " + text, add_special_tokens=False).ids
    out.append([(i, bytes(value[c] for c in a.id_to_token(i))) for i in ids])
    out.append([(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)])
    return out if text and all(b"".join(x for _, x in side) == (" " + text).encode() for side in out) else [[], []]


def aligned(a, b):
    """Groups and links, token by token."""
    groups, links, i, j, ahead = [], [], 0, 0, 0
    while i < len(a):
        if not ahead and (not links or closed):
            groups.append(([a[i][0]], [b[j][0]]))
            ahead = len(a[i][1]) - len(b[j][1])
        links.append((a[i][0], b[j][0]))
        closed = ahead == 0
        if closed:
            i, j = i + 1, j + 1
        elif ahead < 0:
            i += 1
            ahead += len(a[i][1])
            groups[-1][0].append(a[i][0])
        else:
            j += 1
            ahead -= len(b[j][1])
            groups[-1][1].append(b[j][0])
    return groups, links


def expected_alignment(libraries, texts):
    found = {}
    for key, text in texts.items():
        a, b = spelled(libraries, text or "")
        found[key] = (len(a), len(b), *aligned(a, b))
    documents = collections.Counter(link for *_, links in found.values() for link in set(links))
    most = collections.defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    out = {}
    for key, (n_a, n_b, groups, links) in found.items():
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        best = sum(documents[x] == most[x[0]] for x in links)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        out[key] = n_a, n_b, len(groups), len(links), best, sum(documents[x] for x in links), digest
    return out


def test_alignment_equals_a_walk_over_the_tokens(spark, libraries, tmp_dir):
    rng = random.Random(21)
    pool = ["the", " and", "ing", "é", "ß", "你", "\n", "  ", "12", ".", "'s", "x"]
    texts = dict(enumerate([*ODD_TEXTS, *("".join(rng.choices(pool, k=rng.randint(1, 60))) for _ in range(200))]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs.repartition(3).write.parquet(f"{tmp_dir}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment_of_documents(spark, tmp_dir).collect()}
    assert got == expected_alignment(libraries, texts)


def test_alignment_of_no_and_of_repeated_rows(spark, libraries):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, None)], "block long, text string")
    for rows, n in ((docs, 3), (docs.limit(0), 0)):
        tokens = stored(align_tokens(rows).select(F.col("block").alias("key"), "tokens.*"), "test")
        weighed = weigh_links(tokens, linked_ids(tokens)).collect()
        assert len(weighed) == n and all(r.count_sum == 2 * r.n_best for r in weighed)


def mined(rows, positives=5, negatives=10):
    """Hard negatives by comparing each anchor with all rows."""
    rows = {k: (label, np.array(v)) for k, label, v in rows}
    out = []
    for key in (k for k in rows if k % 10 == 0):
        score = {k: float(v @ rows[key][1]) for k, (_, v) in rows.items()}
        order = sorted(score, key=lambda k: (-score[k], k))
        for p in [k for k in order if k != key and rows[k][0] == rows[key][0]][:positives]:
            window = [k for k in order if rows[k][0] != rows[key][0] and 30 * score[p] <= 100 * score[k] <= 90 * score[p]]
            out += [(key, p, i + 1, k, score[p], score[k]) for i, k in enumerate(window[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("cell_rows, part_rows", [(1024, 65_536), (8, 5)])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, cell_rows, part_rows):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(hard_negatives, "PART_ROWS", part_rows)
    rng = np.random.default_rng(22)
    centres = rng.integers(-40, 40, (6, 8))
    points = centres[rng.integers(0, 6, 600)] + rng.integers(-6, 7, (600, 8))
    points[:200] = points[0]  # a third of all rows are equal
    rows = [(i, int(rng.integers(0, 3)), p.astype(float).tolist()) for i, p in enumerate(points)]
    none = [(1000, None, [1.0] * 8), (1010, 1, None), (1020, 1, [None] * 8), (1030, 1, [float("nan")] * 8), (None, 1, [1.0] * 8)]
    table = spark.createDataFrame([*rows, *rows[:50], *none], "vec_id long, label int, embedding array<double>").withColumn("cell", F.lit("x"))
    got = sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    assert got == mined(rows)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_few_partners_and_short_vectors(spark):
    rows = [(0, 1, [2.0, 1.0]), (1, 1, [2.0]), (2, 2, [1.0, 1.0, 5.0]), (3, 2, []), (10, 3, [1.0])]
    got = mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), F.col("vec_id") % 10 == 0)
    assert list(map(tuple, got.collect())) == [(0, 1, 1, 2, 4.0, 3.0), (0, 1, 2, 10, 4.0, 2.0)]


def test_cells_come_in_the_order_of_their_bounds():
    a, b = np.array([3.0, 1.0, 3.0]), np.array([0.5, 2.0])
    sums = [s for s, _, _ in cells_by_bound(a, b)]
    assert sums == sorted((x + y for x in a for y in b), reverse=True)
    assert {(i, j) for _, i, j in cells_by_bound(a, b)} == {(i, j) for i in range(3) for j in range(2)}


def test_stored_vectors_with_odd_rows(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    known = [r for r in rows if r.label is not None and r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    anchors = {r.vec_id for r in known if r.vec_id % 100 == 0}
    found = hard_negatives_of_embeddings(spark, odd).collect()
    assert {r.anchor_id for r in found} == anchors
    assert all(30 * r.positive_score <= 100 * r.negative_score <= 90 * r.positive_score for r in found)
