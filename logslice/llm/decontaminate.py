"""Passages that documents share with benchmark items, found by winnowing.

Of the k-gram hashes in every sliding window only the smallest is kept, for
items and documents alike. Two texts that share ``span`` consecutive words
share a whole window, so they keep the same hash there: looking up the kept
hashes finds every shared span, and each hit is then extended word by word
to its full length. An item shorter than ``span`` is looked up as one whole.

Words are runs of digits, letters and characters beyond ASCII, compared
without regard to the case of A-Z. Null and empty texts have no words. Items
are read in blocks of bounded size, each broadcast in turn, so the benchmark
may be of any size; documents are never shuffled for one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logslice.llm.words import (ALPHANUMERIC, LOWER, SpanHasher, Texts, complete_windows, extend_matches, find_words,
                                text_blocks, window_hashes, winnow)

GRAM = 5
SPAN = 10
#: Words of benchmark items that one broadcast holds at most (one longer item still fits): about 50 MB.
BLOCK_WORDS = 2_000_000

HITS = "n_words long, spans array<struct<first long, last long>>, items array<string>"


class ItemIndex(NamedTuple):
    """Running sums over the words of benchmark items, and the places of their kept hashes."""

    names: list[str | None]
    sums: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray
    places: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def _lower_words(texts: Texts, hasher: SpanHasher):
    return find_words(Texts(texts.first, LOWER[texts.data], texts.offsets), ALPHANUMERIC, hasher)


def index_items(names: list[str | None], texts: list[str | None]) -> ItemIndex:
    hasher = SpanHasher()
    hashes, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for block in text_blocks(pa.array(texts, pa.large_string())):
        words = _lower_words(block, hasher)
        hashes.append(words.hashes)
        sizes.append(np.diff(words.bounds))
    hashes = np.concatenate(hashes)
    bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    places, keys = winnow(hashes, bounds, GRAM, SPAN)
    order = np.argsort(keys, kind="stable")
    short = {}
    for size in range(1, SPAN):
        items = np.flatnonzero(np.diff(bounds) == size)
        if len(items):
            whole = window_hashes(hashes, size)[bounds[items]]
            by_hash = np.argsort(whole, kind="stable")
            short[size] = whole[by_hash], items[by_hash]
    return ItemIndex(names, hasher.running_sums(hashes), bounds, keys[order], places[order], short)


def _pairs(keys: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in ``found``, in sorted ``keys``) of all equal values."""
    low, high = np.searchsorted(keys, found, "left"), np.searchsorted(keys, found, "right")
    counts = high - low
    left = np.repeat(np.arange(len(found)), counts)
    return left, np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts) + low[left]


def shared_spans(hashes: np.ndarray, bounds: np.ndarray, index: ItemIndex, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, word after the last, and item of every shared span in the words of a block of texts."""
    at, keys = winnow(hashes, bounds, GRAM, SPAN)
    left, right = _pairs(index.keys, keys)
    here, there = at[left], index.places[right]
    text = np.searchsorted(bounds, here, "right") - 1
    item = np.searchsorted(index.bounds, there, "right") - 1
    first, last, _ = extend_matches(hasher, hasher.running_sums(hashes), index.sums, here, there, GRAM,
                                    (bounds[text], bounds[text + 1]), (index.bounds[item], index.bounds[item + 1]))
    long_enough = last - first >= SPAN
    found = [(first[long_enough], last[long_enough], item[long_enough])]
    for size, (whole, items) in index.short.items():
        starts = complete_windows(bounds, size)
        left, right = _pairs(whole, window_hashes(hashes, size)[starts])
        found.append((starts[left], starts[left] + size, items[right]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _hits(index: Broadcast, text: Column) -> Column:
    @F.arrow_udf(HITS)
    def hits(column: pa.Array) -> pa.Array:
        hasher, rows = SpanHasher(), []
        for texts in text_blocks(column):
            words = _lower_words(texts, hasher)
            first, last, item = shared_spans(words.hashes, words.bounds, index.value, hasher)
            found: dict[int, tuple[set, set]] = {}
            for a, b, name, t in zip(first.tolist(), last.tolist(), item.tolist(),
                                     (np.searchsorted(words.bounds, first, "right") - 1).tolist()):
                spans, names = found.setdefault(t, (set(), set()))
                spans.add((a - int(words.bounds[t]), b - int(words.bounds[t]) - 1))
                names.add(index.value.names[name])
            for t, n in enumerate(np.diff(words.bounds).tolist()):
                spans, names = found.get(t, ((), ()))
                rows.append((n, [{"first": a, "last": b} for a, b in sorted(spans)], sorted(names - {None}) if names else []))
        kinds = pa.int64(), pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])), pa.list_(pa.string())
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["n_words", "spans", "items"]
        )

    return hits.asNondeterministic()(text)


def _blocks(items: DataFrame, block_words: int) -> Iterator[ItemIndex]:
    names, texts, size = [], [], 0
    for name, text in items.toLocalIterator():
        words = 1 + len(text or "") // 2
        if size and size + words > block_words:
            yield index_items(names, texts)
            names, texts, size = [], [], 0
        names.append(name)
        texts.append(text)
        size += words
    yield index_items(names, texts)


def _covered(spans: Column) -> Column:
    """How many words lie in one or more of the spans, which are sorted."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("last"))
    return F.aggregate(
        spans, start,
        lambda done, s: F.struct(
            (done["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(s["first"] - 1, done["last"]))).alias("n"),
            F.greatest(done["last"], s["last"]).alias("last"),
        ),
        lambda done: done["n"],
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every document row with one more column ``leaks``.

    It is a struct: ``n_words``, ``n_hit`` (words inside shared spans),
    ``spans`` (first and last word of each, from 0) and ``items`` (ids of the
    items found, sorted as strings; an item without id is found but not
    named). A column already named ``leaks`` is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string"), F.col(item_text))
    indexes = [spark.sparkContext.broadcast(x) for x in _blocks(items, block_words)]
    if len(indexes) == 1:
        found = docs.withColumn("leaks", _hits(indexes[0], F.col(text)))
    else:
        # What a text shares depends on the text alone, so the blocks' results meet under its digest.
        digest = F.md5(F.coalesce(F.col(text), F.lit("")))
        parts = [docs.select(digest.alias("digest"), _hits(x, F.col(text)).alias("hits")) for x in indexes]
        merged = parts[0]
        for part in parts[1:]:
            merged = merged.unionAll(part)
        merged = merged.groupBy("digest").agg(
            F.max("hits.n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("hits.spans")))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("hits.items")))).alias("items"),
        )
        merged = merged.select(F.col("digest").alias("leaks_digest"), F.struct("n_words", "spans", "items").alias("leaks"))
        found = docs.drop("leaks").join(merged, digest == F.col("leaks_digest"), "left").drop("leaks_digest")
    return found.withColumn("leaks", F.col("leaks").withField("n_hit", _covered(F.col("leaks.spans"))))
