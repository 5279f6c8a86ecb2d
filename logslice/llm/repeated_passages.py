"""Passages that repeat within or across documents, by a sparse suffix array.

Only suffixes that start at a minimiser are kept: the smallest hash of
``GRAM`` words in every run of ``SPREAD`` words. Equal passages have their
minimisers at equal places, so every passage of ``min_words`` words has one
near its start, from which at least ``min_words - (SPREAD - GRAM)`` words
are still inside. Suffixes that share these words with no other are dropped.

The others are sorted by these words, then by all words that a passage with
their minimiser can reach to the left and right. Neighbours that agree on all
of them repeat each other as far as that goes, so from then on one of them
stands for all. Those few that differ just before or after are compared
passage by passage. Matches that continue each other are joined, and where a
document's partner changes within a passage, the match is extended left and
right, word by word, to its full length.

A document that is copied a thousand times costs each copy one row for a
suffix; texts are compared only where a match breaks off beside another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logslice.llm.components import stored
from logslice.llm.words import NOT_SPACE, SpanHasher, extend_matches, find_words, text_blocks, window_hashes, winnow

GRAM, SPREAD = 12, 37
MIN_WORDS = 50
#: Pairs of documents whose words a task holds at a time.
PAIRS_AT_ONCE = 128


def _lists(counts: list[np.ndarray], columns: dict[str, pa.Array]) -> pa.Array:
    bounds = np.cumsum(np.concatenate([np.zeros(1, int), *counts]))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def _joined(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    values = np.concatenate(parts) if parts else np.empty(0, np.int64)
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values, kind)


def _suffixes(text: Column, min_words: int) -> Column:
    """Suffixes with the hash of their first words, and of all words from ``at`` to ``last`` that passages with them can have."""
    reach = SPREAD - GRAM
    compared = min_words - reach

    @F.arrow_udf("array<struct<before int, at int, last int, key long, around long>>")
    def suffixes(column: pa.Array) -> pa.Array:
        hasher, counts, found = SpanHasher(), [], [[] for _ in range(5)]
        for texts in text_blocks(column):
            words = find_words(texts, NOT_SPACE, hasher)
            at, _ = winnow(words.hashes, words.bounds, GRAM, SPREAD)
            text = np.searchsorted(words.bounds, at, "right") - 1
            whole = at + compared <= words.bounds[text + 1]
            at, text = at[whole], text[whole]
            first = np.maximum(at - reach, words.bounds[text])
            end = np.minimum(at + min_words, words.bounds[text + 1])
            counts.append(np.bincount(text, minlength=len(texts.offsets) - 1))
            sums = hasher.running_sums(words.hashes)
            key = window_hashes(words.hashes, compared)[at] if len(at) else np.empty(0, np.uint64)
            around = hasher.between(sums, first, end) + (at - first).astype(np.uint64)
            for column_, values in zip(found, (at - first, first - words.bounds[text], end - 1 - words.bounds[text], key, around)):
                column_.append(values)
        kinds = {"before": pa.int32(), "at": pa.int32(), "last": pa.int32(), "key": pa.int64(), "around": pa.int64()}
        return _lists(counts, {name: _joined(v, k) for v, (name, k) in zip(found, kinds.items())})

    return suffixes.asNondeterministic()(text)


def _runs_around(text: Column, suffixes: Column, min_words: int) -> Column:
    """Every run of ``min_words`` words whose start can have one of ``suffixes`` as its minimiser."""

    @F.arrow_udf("array<struct<at int, key long>>")
    def runs(column: pa.Array, places: pa.Array) -> pa.Array:
        hasher, counts, starts, keys = SpanHasher(), [], [], []
        for texts in text_blocks(column):
            words = find_words(texts, NOT_SPACE, hasher)
            part = places[texts.first : texts.first + len(texts.offsets) - 1]
            text = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy(zero_copy_only=False))
            last = part.flatten().to_numpy(zero_copy_only=False) + words.bounds[text]
            at = (last[:, None] - np.arange(SPREAD - GRAM + 1)).ravel()
            text = np.repeat(text, SPREAD - GRAM + 1)
            at = np.unique(at[(at >= words.bounds[text]) & (at + min_words <= words.bounds[text + 1])])
            text = np.searchsorted(words.bounds, at, "right") - 1
            counts.append(np.bincount(text, minlength=len(part)))
            starts.append(at - words.bounds[text])
            keys.append(window_hashes(words.hashes, min_words)[at] if len(at) else np.empty(0, np.uint64))
        return _lists(counts, {"at": _joined(starts, pa.int32()), "key": _joined(keys, pa.int64())})

    return runs.asNondeterministic()(text, suffixes)


def _matched(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``id, at, last, other, there``: rows with equal ``keys``, each with the first of its equals, that one with the last."""
    place = F.struct("id", "at")
    equals = rows.groupBy(*keys).agg(F.min(place).alias("one"), F.max(place).alias("two")).where("one <> two")
    paired = rows.join(equals, keys)
    other = F.when(place == F.col("one"), F.col("two")).otherwise(F.col("one"))
    return paired.select("id", "at", "last", other["id"].alias("other"), other["at"].alias("there"))


def _continued(matches: Column) -> Column:
    """Matches of a document with the same other document, joined where they overlap.

    ``places`` has one pair of places for each shift between the two. ``cut`` is whether a span meets one with another
    document: that other document may go on agreeing where its partner was a different one.
    """

    def join(rows: list[dict]) -> list[dict]:
        out: list[dict] = []
        for m in sorted(rows, key=lambda m: (m["other"], m["at"], m["there"])):
            if not out or out[-1]["other"] != m["other"] or m["at"] > out[-1]["last"]:
                out.append({"first": m["at"], "last": m["last"], "other": m["other"], "places": {}, "cut": False})
            out[-1]["last"] = max(out[-1]["last"], m["last"])
            out[-1]["places"].setdefault(m["there"] - m["at"], m["at"])
        out.sort(key=lambda s: s["first"])
        furthest = None  # the span so far that goes on longest
        for span in out:
            span["places"] = [{"at": at, "there": at + shift} for shift, at in span["places"].items()]
            if furthest and span["first"] <= furthest["last"] + 1:
                span["cut"] = furthest["cut"] = True
            if furthest is None or span["last"] > furthest["last"]:
                furthest = span
        return out

    place = pa.struct([("at", pa.int32()), ("there", pa.int32())])
    kinds = [("first", pa.int32()), ("last", pa.int32()), ("other", pa.int64()), ("places", pa.list_(place)), ("cut", pa.bool_())]

    @F.arrow_udf("array<struct<first int, last int, other long, places array<struct<at int, there int>>, cut boolean>>")
    def continued(column: pa.Array) -> pa.Array:
        return pa.array([join(rows) for rows in column.to_pylist()], pa.list_(pa.struct(kinds)))

    return continued.asNondeterministic()(matches)


def _grown(text: Column, other: Column, matches: Column, min_words: int) -> Column:
    """Spans of ``text`` (first and last word), as far as ``other`` has them too, from places where both agree on ``min_words`` words."""

    @F.arrow_udf("array<struct<first int, last int>>")
    def extend(texts: pa.Array, others: pa.Array, pairs: pa.Array) -> pa.Array:
        hasher, out = SpanHasher(), []
        for i in range(0, len(texts), PAIRS_AT_ONCE):
            left, right = (next(text_blocks(x[i : i + PAIRS_AT_ONCE], 1 << 62)) for x in (texts, others))
            left, right = (find_words(x, NOT_SPACE, hasher) for x in (left, right))
            part = pairs[i : i + PAIRS_AT_ONCE]
            row = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy(zero_copy_only=False))
            places = part.flatten()
            here, there = (places.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("at", "there"))
            here, there = here + left.bounds[row], there + right.bounds[row]
            # Rows with equal keys can have different texts: only places where these two agree are extended.
            inside = (here + min_words <= left.bounds[row + 1]) & (there + min_words <= right.bounds[row + 1])
            here, there, row = here[inside], there[inside], row[inside]
            ours, theirs = hasher.running_sums(left.hashes), hasher.running_sums(right.hashes)
            equal = hasher.between(ours, here, here + min_words) == hasher.between(theirs, there, there + min_words)
            here, there, row = here[equal], there[equal], row[equal]
            limits = [(x.bounds[row], x.bounds[row + 1]) for x in (left, right)]
            run = extend_matches(hasher, ours, theirs, here, there, min_words, *limits)
            spans: list[list[dict]] = [[] for _ in range(len(part))]
            first, last = run.first - left.bounds[row], run.last - left.bounds[row] - 1
            order = np.lexsort((first, row))
            for r, a, b in zip(row[order].tolist(), first[order].tolist(), last[order].tolist()):
                if spans[r] and a <= spans[r][-1]["last"]:
                    spans[r][-1]["last"] = max(b, spans[r][-1]["last"])
                else:
                    spans[r].append({"first": a, "last": b})
            out += spans
        return pa.array(out, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))

    return extend.asNondeterministic()(text, other, matches)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``(key, first, last, other)``: words of a document, from 0, that also stand in ``other`` or elsewhere in itself.

    Words end at white space. Together the spans hold every word of every run
    of ``min_words`` words that occurs twice or more, and no others. A span is
    as long as the two documents agree, at least ``min_words`` words. Those that
    overlap are joined, except where the other document is a different one.
    ``key`` holds integers. Rows with equal keys count as one document; rows
    with a null key or text have no passages.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    suffixes = texts.select("id", F.explode(_suffixes(F.col("text"), min_words)).alias("s")).select("id", "s.*")
    suffixes = stored(suffixes, "suffixes")
    # Suffixes that agree on all words around them, by one of them.
    alike = suffixes.groupBy("key", "around").agg(F.min(F.struct("id", "at", "before")).alias("one"))
    differ = alike.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    places = alike.join(differ, "key").groupBy("one.id").agg(F.collect_set(F.col("one.at") + F.col("one.before")).alias("places"))
    runs = texts.join(places, "id").select("id", F.explode(_runs_around(F.col("text"), F.col("places"), min_words)).alias("r"))
    runs = stored(runs.select("id", "r.at", (F.col("r.at") + min_words - 1).alias("last"), "r.key"), "runs")
    long_enough = suffixes.where(F.col("last") - F.col("at") + 1 >= min_words)
    matches = _matched(long_enough, ["key", "around"]).unionAll(_matched(runs, ["key"]))
    match = F.struct("at", "last", "other", "there")
    spans = matches.groupBy("id").agg(F.collect_set(match).alias("matches"))
    spans = stored(spans.select("id", F.explode(_continued(F.col("matches"))).alias("s")).select("id", "s.*"), "passages")
    # Where the partner changes within a passage, both are compared word by word.
    pairs = spans.where("cut").groupBy("id", "other").agg(F.flatten(F.collect_list("places")).alias("places"))
    ends = pairs.select(F.explode(F.array("id", "other")).alias("id")).distinct()
    compared = texts.join(ends, "id", "left_semi")
    both = pairs.join(compared, "id").join(compared.select(F.col("id").alias("other"), F.col("text").alias("other_text")), "other")
    grown = both.select("id", F.explode(_grown(F.col("text"), F.col("other_text"), F.col("places"), min_words)).alias("s"), "other")
    found = spans.where("not cut").select("id", "first", "last", "other").unionAll(grown.select("id", "s.first", "s.last", "other"))
    return found.withColumnRenamed("id", key).distinct()
