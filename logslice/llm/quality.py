"""Quality rules as weak supervision: noisy votes, learned accuracies, one posterior.

Each rule looks at one measure of a text and votes good, bad or not at all.
No rule decides alone: expectation-maximisation learns from the votes of the
whole corpus how often each rule votes which way on good and on bad texts,
and a text is kept when its posterior probability of being good is high
enough. Texts with the same votes have the same posterior, so the model is
fitted on counts of vote patterns (at most three to the number of rules).

A null text counts as an empty one. Rows are judged one by one, so repeated
rows get equal verdicts, and other columns are never touched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logslice.llm.words import (ALPHANUMERIC, NOT_SPACE, SpanHasher, Texts, complete_windows, find_lines, find_words, mix, owners,
                                text_blocks, window_hashes)

REPEAT_WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", "n_echoes")

#: Name, measure, bad from this share on, good up to this share. Between the two a rule abstains.
RULES = (
    ("symbols per word", lambda m: (m["n_symbols"], m["n_words"]), 0.10, 0.03),
    ("punctuation among characters", lambda m: (m["n_marks"], m["word_chars"]), 0.12, 0.07),
    ("capitals among characters", lambda m: (m["n_capitals"], m["word_chars"]), 0.30, 0.10),
    ("words in repeated passages", lambda m: (m["n_repeat_words"], m["n_words"]), 0.30, 0.05),
    ("words that echo the one before", lambda m: (m["n_echoes"], m["n_words"]), 0.15, 0.03),
    ("repeated lines", lambda m: (m["n_dup_lines"], m["n_lines"]), 0.50, 0.20),
)

_BYTES = np.arange(256, dtype=np.uint8)
_SYMBOL = np.isin(_BYTES, np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITAL = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_MARK = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~ALPHANUMERIC & ~_CAPITAL


def measure_texts(texts: Texts, hasher: SpanHasher) -> dict[str, np.ndarray]:
    """The measures of each text of a block."""
    data, offsets = texts.data, texts.offsets
    words = find_words(texts, NOT_SPACE, hasher)
    n_texts = len(offsets) - 1

    def count(found: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(found), offsets))

    def total(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[words.bounds])

    lines = find_lines(texts)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    starts, ends, line_text = lines.starts[filled], lines.ends[filled], lines.text[filled]
    repeats = np.ones(len(starts), bool)
    repeats[np.unique(_keyed(hasher(data, starts, ends), line_text), return_index=True)[1]] = False
    echo = np.zeros(len(words.starts), bool)
    echo[1:] = words.hashes[1:] == words.hashes[:-1]
    echo[words.bounds[:-1][words.bounds[:-1] < len(echo)]] = False
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": total(words.ends - words.starts) - count((data & 0xC0) == 0x80),
        "n_symbols": count(_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_text[repeats], minlength=n_texts),
        "n_repeat_words": total(_in_repeated_windows(words)),
        "n_lines": np.bincount(line_text, minlength=n_texts),
        "n_capitals": count(_CAPITAL[data]),
        "n_marks": count(_MARK[data]),
        "n_echoes": total(echo),
    }


def _keyed(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    return mix(hashes + text.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def _in_repeated_windows(words) -> np.ndarray:
    """Which words lie in a window of ``REPEAT_WINDOW`` words that its text has twice or more."""
    first = complete_windows(words.bounds, REPEAT_WINDOW)
    keys = _keyed(window_hashes(words.hashes, REPEAT_WINDOW)[first], owners(words.bounds)[first])
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    change = np.zeros(len(words.starts) + 1, np.int64)
    if len(twice):
        at = first[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
        change[at] += 1
        change[at + REPEAT_WINDOW] -= 1
    return np.cumsum(change[:-1]) > 0


def text_measures(text: Column) -> Column:
    """A struct of ``MEASURES`` (long) for a text column."""

    @F.arrow_udf(", ".join(f"{m} long" for m in MEASURES))
    def measure(column: pa.Array) -> pa.Array:
        hasher = SpanHasher()
        blocks = [measure_texts(texts, hasher) for texts in text_blocks(column)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.empty(0, np.int64), *(b[m] for b in blocks)]).astype(np.int64)) for m in MEASURES], MEASURES
        )

    return measure.asNondeterministic()(text)  # so that a filter on the result does not measure twice


def votes(measures: Column) -> Column:
    """One character a rule: ``b`` bad, ``g`` good, ``-`` no vote (also where there is nothing to measure)."""
    marks = []
    for _, share, bad, good in RULES:
        part, whole = share(measures)
        marks.append(F.when(whole <= 0, "-").when(part >= bad * whole, "b").when(part <= good * whole, "g").otherwise("-"))
    return F.concat(*marks)


def fit_posterior(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Posterior probability of a good text for each vote pattern, by expectation-maximisation.

    ``patterns`` holds how many texts have each pattern. The starting belief
    is that one text in ten is bad, that a rule votes bad on a third of the
    bad texts and on one in a hundred good ones; it keeps the weight of a
    tenth of the corpus, at every size, which holds the two classes in place.
    """
    if not patterns:
        return {}
    names = list(patterns)
    weight = np.array([patterns[p] for p in names], float)
    weight /= weight.sum()
    vote = np.array([["gb-".index(x) for x in p] for p in names])
    seen = np.eye(3)[vote]  # pattern, rule, vote
    believed = np.array([[0.79, 0.01, 0.20], [0.45, 0.35, 0.20]])  # class (good, bad), vote
    share = np.array([0.9, 0.1])
    rates = np.repeat(believed[:, None, :], vote.shape[1], axis=1)
    prior, anchor = share, 0.1
    for _ in range(rounds):
        log = np.log(prior) + np.einsum("prv,crv->pc", seen, np.log(rates))
        posterior = np.exp(log - log.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
        mass = weight[:, None] * posterior
        rates = np.einsum("pc,prv->crv", mass, seen) + anchor * share[:, None, None] * believed[:, None, :]
        rates /= rates.sum(axis=2, keepdims=True)
        prior = (mass.sum(axis=0) + anchor * share) / (1 + anchor)
    return dict(zip(names, posterior[:, 0].tolist()))


def judge_quality(docs: DataFrame, text: str = "text", keep_from: float = 0.5) -> DataFrame:
    """Every row with one more column ``quality``.

    It is a struct of the ``MEASURES``, the ``votes``, the posterior
    probability ``p_good`` and ``kept`` (``p_good`` is at least ``keep_from``).
    A column already named ``quality`` is replaced.
    """
    measured = docs.withColumn("quality", text_measures(F.col(text)))
    pattern = votes(F.col("quality"))
    counts = measured.groupBy(pattern.alias("votes")).count().collect()  # at most 3 ** len(RULES) rows
    posterior = fit_posterior({r["votes"]: r["count"] for r in counts})
    p_good = F.lit(None).cast("double")
    if posterior:
        p_good = F.create_map(*(F.lit(x) for pair in posterior.items() for x in pair))[F.col("quality.votes")]
    measured = measured.withColumn("quality", F.col("quality").withField("votes", pattern))
    return measured.withColumn(
        "quality", F.col("quality").withField("p_good", p_good).withField("kept", p_good >= keep_from)
    )
