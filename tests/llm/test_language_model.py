"""Scores of the language model against a direct calculation, and on texts it has not seen."""

from __future__ import annotations

import collections
import math
import random

import pytest
from pyspark.sql import functions as F

from logslice.llm import language_model
from logslice.llm.language_model import discounts, score_texts, train_model


def direct_scores(training, texts):
    """Interpolated modified Kneser-Ney of order three, straight from its definition."""

    def grams(text):
        words = [None, None, *text.lower().split(), "</s>"]
        return list(zip(words, words[1:], words[2:]))

    triples = collections.Counter(g for t in training for g in grams(t))
    pairs = collections.Counter(g[1:] for g in triples)
    singles = collections.Counter(p[1:] for p in pairs)
    levels = [triples, pairs, singles]
    found = [discounts([sum(c == i for c in level.values()) for i in (1, 2, 3, 4)]) for level in levels]

    def probability(gram):
        if not gram:
            return 1 / (len(singles) + 1)
        level, by_count = levels[3 - len(gram)], found[3 - len(gram)]
        after = [c for g, c in level.items() if g[:-1] == gram[:-1]]
        lower = probability(gram[1:])
        if not after:
            return lower
        count = level[gram]
        saved = sum(by_count[min(c, 3) - 1] for c in after)
        return ((count - by_count[min(count, 3) - 1] if count else 0) + saved * lower) / sum(after)

    return [sum(math.log10(probability(g)) for g in grams(t)) for t in texts]


@pytest.mark.parametrize("shard_bytes", [300, 1 << 25])
def test_scores_equal_a_direct_calculation(spark, monkeypatch, shard_bytes):
    # Made-up texts over few words, so that triples repeat; the last ones hold words not in the training texts.
    monkeypatch.setattr(language_model, "SHARD_BYTES", shard_bytes)
    rng = random.Random(3)
    words = ["the", "The", "cat", "dog", "sat", "on", "mat", "é", "ran"]
    training = [" ".join(rng.choices(words, k=rng.randint(0, 12))) for _ in range(120)] + ["on and on"] * 300
    texts = [*training[:20], "", "the bird sat on the mat", "bird bird", "the the the the the"]
    model = train_model(spark.createDataFrame([(t,) for t in training], "text string"))
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r.id: r.score for r in rows.select("id", score_texts(F.col("text"), model)["score"].alias("score")).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(direct_scores(training, texts))
