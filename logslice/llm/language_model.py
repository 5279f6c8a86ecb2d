"""An interpolated modified Kneser-Ney model of word triples, counted by Spark and read as sorted hash arrays.

First the words are counted, by the 64-bit hash of each, and numbered. Then
tasks count the triples of their texts and send them packed, one row for each
shard, so that most triples take a few bytes in the shuffle. A shard holds
whole contexts (two words) and is merged as its rows arrive. What it finds
about pairs goes on to shards of pairs, and from there to shards of words, so
no task holds all that follows a frequent word. Every shard is stored in the
shared folder as sorted arrays. To score a text, workers map these files into
memory and look its triples up, so no worker loads the model as a whole.

The model grows with the corpus: nothing is pruned. It takes up to four
billion different words.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logslice.llm.words import LOWER, MULTIPLIER, NOT_SPACE, SpanHasher, Texts, find_words, mix, text_blocks
from logslice.plans.storage import checkpoint_dir

#: Hash of the mark after the last word of a text.
END = np.uint64(0xE2D0FF1A77B4C3A5)
#: Numbers of the mark before the first word and of a word that was not counted; counted words have those between.
START, UNKNOWN = 0, 0xFFFFFFFF
#: Text that one shard stands for, about.
SHARD_BYTES = 16 << 20
#: Rows gathered before equal ones are added up.
FOLD = 1 << 21
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


class Model(NamedTuple):
    """Where the arrays are, the number of each shard's first word, and sums and discounts of the whole corpus.

    Discounts are those of triples, of pairs and of single words.
    """

    folder: str
    shards: int
    first_ids: np.ndarray
    n_tokens: int
    n_words: int
    n_pairs: int = 0
    discounts: tuple[tuple[float, float, float], ...] = ()
    word_backoff: float = 0.0


def token_hashes(texts: Texts, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of each text, its end included, and where each text begins.

    Words end at white space and are compared without regard to the case of A-Z.
    """
    words = find_words(Texts(texts.first, LOWER[texts.data], texts.offsets), NOT_SPACE, hasher)
    tokens = np.insert(words.hashes, words.bounds[1:], END)
    return tokens, words.bounds + np.arange(len(words.bounds))


def contexts_of(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The numbers of the two tokens before each one, as one number."""
    before = np.concatenate([[START], ids[:-1]]).astype(np.uint64)
    before[bounds[:-1]] = START
    earlier = np.concatenate([[START], before[:-1]]).astype(np.uint64)
    earlier[bounds[:-1]] = START
    return (earlier << _HALF) | before


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> _HALF) * np.uint64(shards)) >> _HALF


def _added_up(columns: list[np.ndarray], keys: int) -> list[np.ndarray]:
    """Rows sorted by their first ``keys`` columns; those with equal keys become one with the sums of the others."""
    if not len(columns[0]):
        return columns
    order = np.lexsort(columns[:keys][::-1])
    columns = [c[order] for c in columns]
    first = np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns[:keys]], axis=0)]))
    return [c[first] for c in columns[:keys]] + [np.add.reduceat(c, first) for c in columns[keys:]]


def _packed(columns: list[np.ndarray]) -> bytes:
    """Columns of 64-bit numbers, the first one sorted, in few bytes."""
    steps = [np.diff(columns[0], prepend=np.uint64(0)), *columns[1:]]
    planes = b"".join(c.astype(np.uint64).view(np.uint8).reshape(len(c), 8).T.tobytes() for c in steps)
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes, width: int) -> list[np.ndarray]:
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), np.uint8)
    columns = [np.ascontiguousarray(c.T).view(np.uint64).ravel() for c in planes.reshape(width, 8, -1)]
    return [np.cumsum(columns[0], dtype=np.uint64), *columns[1:]]


_ROWS = "kind string, shard int, data binary"


def _batch(rows: list[tuple[str, int, bytes]]) -> pa.RecordBatch:
    kinds = pa.string(), pa.int32(), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], ["kind", "shard", "data"])


def _dealt(columns: list[np.ndarray], hashes: np.ndarray, shards: int) -> pa.RecordBatch:
    """One packed row for each shard that gets any of the rows, which keep their order."""
    shard = _shard_of(hashes, shards)
    order = np.argsort(shard, kind="stable")
    bounds = np.searchsorted(shard[order], np.arange(shards + 1))
    parts = ((i, order[bounds[i] : bounds[i + 1]]) for i in np.flatnonzero(np.diff(bounds)).tolist())
    return _batch([("counts", i, _packed([c[part] for c in columns])) for i, part in parts])


class Gathered:
    """Counted rows, added up whenever many have come together."""

    def __init__(self, width: int, keys: int) -> None:
        self.keys, self.limit = keys, FOLD
        self.parts = [[np.empty(0, np.uint64)] * width]
        self.size = 0

    def add(self, columns: list[np.ndarray]) -> None:
        self.parts.append(columns)
        self.size += len(columns[0])
        if self.size > self.limit:
            self.limit = FOLD + 2 * len(self.total()[0])

    def total(self) -> list[np.ndarray]:
        if len(self.parts) > 1:
            self.parts = [_added_up([np.concatenate(c) for c in zip(*self.parts)], self.keys)]
            self.size = len(self.parts[0][0])
        return self.parts[0]


def _received(batches: Iterator[pa.RecordBatch], width: int, keys: int) -> tuple[int, list[np.ndarray], list[tuple]]:
    """The number of a shard, its counts, and the rows of sums that only pass through."""
    rows, sums, shard = Gathered(width, keys), [], 0
    for batch in batches:
        for kind, shard, data in zip(*(c.to_pylist() for c in batch.columns)):
            if kind == "counts":
                rows.add(_unpacked(data, width))
            elif kind == "sums":
                sums.append((kind, shard, data))
    return shard, rows.total(), sums


def _sums(level: int, counts: np.ndarray) -> bytes:
    """How many entries of a level have counts of one to four, and how many there are."""
    out = np.zeros((3, 5), np.int64)
    out[level] = [*(np.count_nonzero(counts == i) for i in (1, 2, 3, 4)), np.count_nonzero(counts)]
    return out.tobytes()


def _followers(counts: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """For each context, which begins at ``first``: its total, and how many followers have counts of one, two and more."""
    if not len(first):
        return [np.empty(0, np.uint64)] * 4
    return [np.add.reduceat(c.astype(np.uint64), first) for c in (counts, counts == 1, counts == 2, counts > 2)]


def _in_bytes(counts: np.ndarray) -> list[np.ndarray]:
    """Counts as one byte each, with the places and values of those that need more."""
    many = np.flatnonzero(counts >= 255)
    return [np.minimum(counts, 255).astype(np.uint8), many, counts[many]]


def _counts_at(at: np.ndarray, low: np.ndarray, many: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = low[at].astype(np.float64)
    more = np.flatnonzero(out == 255)
    if len(more):
        out[more] = values[np.searchsorted(many, at[more])]
    return out


def _places(stored: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in a sorted array, and whether it is there."""
    if not len(stored):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(stored, keys), len(stored) - 1)
    return at, stored[at] == keys


def _places_between(stored: np.ndarray, start: np.ndarray, end: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The first place from ``start`` to ``end``, a sorted stretch for each key, that holds no less than the key."""
    start, end = start.copy(), end.copy()
    left = np.flatnonzero(start < end)
    while len(left):
        middle = (start[left] + end[left]) // 2
        less = stored[middle] < keys[left]
        start[left[less]], end[left[~less]] = middle[less] + 1, middle[~less]
        left = left[start[left] < end[left]]
    return start


def _write(folder: str, name: str, arrays: list[np.ndarray]) -> None:
    """Store arrays of whole numbers, all but the first in as few bytes as they need.

    A task that runs again stores the same.
    """
    store, path = fs.FileSystem.from_uri(folder)
    own = f"{path}/.{name}-{uuid.uuid4().hex}"
    arrays = [arrays[0], *(a.astype(np.min_scalar_type(int(a.max(initial=0)))) for a in arrays[1:])]
    with store.open_output_stream(own) as out:
        out.write(np.array([len(arrays), *(n for a in arrays for n in (a.itemsize, len(a)))], np.int64).tobytes())
        for a in arrays:
            out.write(a.tobytes() + bytes(-a.nbytes % 8))
    store.move(own, f"{path}/{name}")


def _read(folder: str, name: str) -> list[np.ndarray]:
    """The arrays of a file, mapped into memory; a file in a remote store is fetched once for each task."""
    store, path = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        data = np.memmap(f"{path}/{name}", np.uint8, "r")
    else:
        import tempfile

        with tempfile.TemporaryFile() as copy, store.open_input_stream(f"{path}/{name}") as source:
            while block := source.read(1 << 24):
                copy.write(block)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    data = data.view(np.ndarray)
    at = 8 + 16 * int(data[:8].view(np.int64)[0])
    arrays = []
    for size, length in data[8:at].view(np.int64).reshape(-1, 2).tolist():
        arrays.append(data[at : at + size * length].view(f"u{size}"))
        at += size * length + -size * length % 8
    return arrays


class Files:
    """The stored arrays of a model, each file mapped when first needed."""

    def __init__(self, model: Model) -> None:
        self.model, self.files = model, {}

    def arrays(self, name: str, shard: int) -> list[np.ndarray]:
        if (name, shard) not in self.files:
            self.files[name, shard] = _read(self.model.folder, f"{name}-{shard}")
        return self.files[name, shard]

    def shards(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each shard that holds any of the hashes, and which, in their order."""
        shard = _shard_of(hashes, self.model.shards)
        order = np.argsort(shard, kind="stable")
        bounds = np.searchsorted(shard[order], np.arange(self.model.shards + 1))
        for i in np.flatnonzero(np.diff(bounds)).tolist():
            yield i, order[bounds[i] : bounds[i + 1]]

    def number(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and counts of words, given their sorted hashes."""
        ids, counts = np.full(len(hashes), UNKNOWN, np.uint64), np.zeros(len(hashes))
        for i, part in self.shards(hashes):
            words, stored = self.arrays("words", i)
            at, found = _places(words, hashes[part])
            ids[part[found]], counts[part[found]] = self.model.first_ids[i] + at[found].astype(np.uint64), stored[at[found]]
        return ids, counts

    def links(self, ids: np.ndarray) -> np.ndarray:
        """For words by number: the total, ones, twos and more of what follows them, and how many words they follow."""
        out = np.zeros((5, len(ids)))
        for i, part in self.shards(mix(ids)):
            words, *columns = self.arrays("links", i)
            at, found = _places(words, ids[part])
            out[:, part[found]] = [c[at[found]] for c in columns]
        return out

    def pairs(self, pairs: np.ndarray) -> np.ndarray:
        """How many different words stand before each pair."""
        out = np.zeros(len(pairs))
        for i, part in self.shards(mix(pairs)):
            contexts, (last, *counts) = self.arrays("contexts", i)[0], self.arrays("pairs", i)
            at, found = _places(contexts, pairs[part])
            beyond, ending = _places(last, pairs[part])
            at = np.where(found, at, len(contexts) + beyond)
            out[part[found | ending]] = _counts_at(at[found | ending], *counts)
        return out

    def triples(self, contexts: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each word stands after its context, and the total, ones, twos and more of all that follow it."""
        together, followers = np.zeros(len(ids)), np.zeros((4, len(ids)))
        for i, part in self.shards(mix(contexts)):
            stored, starts, figures, *columns = self.arrays("contexts", i)
            at, found = _places(stored, contexts[part])
            at, part = at[found], part[found]
            followers[:, part] = [c[figures[at]] for c in columns]
            words, *counts = self.arrays("triples", i)
            start = starts[at].astype(np.int64)
            end = start + followers[1:, part].sum(axis=0).astype(np.int64)
            place = _places_between(words, start, end, ids[part])
            same = np.flatnonzero(place < end)
            same = same[words[place[same]] == ids[part[same]]]
            together[part[same]] = _counts_at(place[same], *counts)
        return together, followers


def discounts(counts: np.ndarray) -> tuple[float, float, float]:
    """Discounts for counts of one, two and more, from how many entries have counts one to four."""
    one, two, three, four = (float(max(1, c)) for c in counts)
    y = one / (one + 2 * two)
    found = 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three
    return tuple(min(max(d, 0.1), i + 0.9) for i, d in enumerate(found))


def train_model(docs: DataFrame, text: str = "text") -> Model:
    """Count the texts of ``docs`` (a null counts as an empty one) and store the model in the shared folder."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = int(size // SHARD_BYTES) + 1
    folder = f"{checkpoint_dir(spark).rstrip('/')}/language-model-{uuid.uuid4().hex}"
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)

    def count_words(batches):
        hasher, words = SpanHasher(), Gathered(2, 1)
        for batch in batches:
            for texts in text_blocks(batch.column(0)):
                found, counts = np.unique(token_hashes(texts, hasher)[0], return_counts=True)
                words.add([found, counts.astype(np.uint64)])
        words = words.total()
        yield _dealt(words, words[0], shards)

    def merge_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, (words, counts), _ = _received(batches, 2, 1)
        _write(folder, f"words-{shard}", [words, counts])
        yield _batch([("sums", shard, np.array([len(words), counts.sum()], np.int64).tobytes())])

    # Every shard gets a row, so that every file exists.
    empty = spark.range(shards).select(F.lit("none").alias("kind"), F.col("id").cast("int").alias("shard"), F.lit(b"").alias("data"))
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))

    def merged(rows: DataFrame, merge) -> DataFrame:
        return rows.unionAll(empty).groupBy("shard").applyInArrow(merge, _ROWS)

    by_shard = merged(texts.mapInArrow(count_words, _ROWS), merge_words).orderBy("shard").collect()  # a small row for each shard
    sizes = np.array([np.frombuffer(bytes(r["data"]), np.int64) for r in by_shard])
    n_words, n_tokens = sizes.sum(axis=0).tolist()
    if n_words >= UNKNOWN - 1:
        raise ValueError(f"{n_words} different words are more than the model can number")
    first_ids = (1 + np.cumsum(sizes[:, 0]) - sizes[:, 0]).astype(np.uint64)
    model = Model(folder, shards, first_ids, n_tokens, n_words)

    def count_triples(batches):
        hasher, files, triples = SpanHasher(), Files(model), Gathered(3, 2)
        for batch in batches:
            for texts in text_blocks(batch.column(0)):
                tokens, bounds = token_hashes(texts, hasher)
                words, at = np.unique(tokens, return_inverse=True)
                ids = files.number(words)[0][at]
                triples.add([contexts_of(ids, bounds), ids, np.ones(len(ids), np.uint64)])
                if triples.size > FOLD // 2 and len(triples.total()[0]) > FOLD // 2:
                    yield _dealt(triples.total(), mix(triples.total()[0]), shards)
                    triples = Gathered(3, 2)
        yield _dealt(triples.total(), mix(triples.total()[0]), shards)

    def merge_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, (contexts, words, counts), _ = _received(batches, 3, 2)
        _write(folder, f"triples-{shard}", [words.astype(np.uint32), *_in_bytes(counts)])
        found, first = np.unique(contexts, return_index=True)
        followers = _followers(counts, first)
        # Most contexts have the same few figures, so these are stored once.
        mark = np.zeros(len(found), np.uint64)
        for column in followers:
            mark = mark * np.uint64(MULTIPLIER) + column
        _, example, figures = np.unique(mark, return_index=True, return_inverse=True)
        _write(folder, f"contexts-{shard}", [found, first, figures, *(c[example] for c in followers)])
        yield _batch([("sums", shard, _sums(0, counts))])
        pairs, before = np.unique(((contexts & _LOW) << _HALF) | words, return_counts=True)
        yield _dealt([pairs, before], mix(pairs), shards)

    def merge_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, (pairs, counts), sums = _received(batches, 2, 1)
        # A pair is a context too unless it ends a text, so its count stands where the context does.
        contexts = _read(folder, f"contexts-{shard}")[0]
        at, found = _places(contexts, pairs)
        placed = np.zeros(len(contexts), np.uint64)
        placed[at[found]] = counts[found]
        _write(folder, f"pairs-{shard}", [pairs[~found], *_in_bytes(np.concatenate([placed, counts[~found]]))])
        yield _batch([*sums, ("sums", shard, _sums(1, counts))])
        words, first = np.unique(pairs >> _HALF, return_index=True)
        followed, before = np.unique(pairs & _LOW, return_counts=True)
        rows = Gathered(6, 1)
        rows.add([words, *_followers(counts, first), np.zeros(len(words), np.uint64)])
        rows.add([followed, *[np.zeros(len(followed), np.uint64)] * 4, before.astype(np.uint64)])
        yield _dealt(rows.total(), mix(rows.total()[0]), shards)

    def merge_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, links, sums = _received(batches, 6, 1)
        _write(folder, f"links-{shard}", links)
        yield _batch([*sums, ("sums", shard, _sums(2, links[-1]))])

    links = merged(merged(merged(texts.mapInArrow(count_triples, _ROWS), merge_triples), merge_pairs), merge_links)
    levels = np.zeros((3, 5), np.int64)
    for row in links.toLocalIterator():  # three small rows for each shard
        levels += np.frombuffer(bytes(row["data"]), np.int64).reshape(3, 5)
    found = tuple(discounts(level[:4]) for level in levels)
    one, two, _, _, n = levels[2].tolist()
    n_pairs = int(levels[1, 4])
    backoff = (found[2][0] * one + found[2][1] * two + found[2][2] * (n - one - two)) / max(1, n_pairs)
    return model._replace(n_pairs=n_pairs, discounts=found, word_backoff=backoff)


def _discount(counts: np.ndarray, by_count: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *by_count])[np.minimum(counts, 3).astype(np.int64)]


def _interpolated(count: np.ndarray, followers: np.ndarray, by_count: tuple[float, float, float], lower: np.ndarray) -> np.ndarray:
    """Probability of a word after its context, given that after the shorter context."""
    total, saved = followers[0], np.array(by_count) @ followers[1:]
    chance = (np.maximum(count - _discount(count, by_count), 0) + saved * lower) / np.maximum(total, 1)
    return np.where(total > 0, chance, lower)


class Scorer:
    """Looks the tokens of texts up in a model."""

    def __init__(self, model: Model) -> None:
        self.model, self.files, self.hasher = model, Files(model), SpanHasher()

    def score(self, texts: Texts) -> list[np.ndarray]:
        """For each text: tokens, known tokens, log10 probability by word counts alone, and by the model."""
        m, files = self.model, self.files
        tokens, bounds = token_hashes(texts, self.hasher)
        words, word_at = np.unique(tokens, return_inverse=True)
        ids, count = files.number(words)
        base = np.log10((count + 0.5) / (m.n_tokens + 0.5 * (m.n_words + 1)))
        ids = ids[word_at]
        contexts = contexts_of(ids, bounds)
        _, first, triple_at = np.unique(mix(mix(contexts) + ids), return_index=True, return_inverse=True)
        contexts, ids = contexts[first], ids[first]

        single, at = np.unique(np.concatenate([ids, contexts & _LOW]), return_inverse=True)
        links = files.links(single)
        before, followers = links[4, at[: len(ids)]], links[:4, at[len(ids) :]]
        alone = np.maximum(before - _discount(before, m.discounts[2]), 0) / max(1, m.n_pairs) + m.word_backoff / (m.n_words + 1)
        pairs, at = np.unique(((contexts & _LOW) << _HALF) | ids, return_inverse=True)
        after_one = _interpolated(files.pairs(pairs)[at], followers, m.discounts[1], alone)
        chance = np.log10(_interpolated(*files.triples(contexts, ids), m.discounts[0], after_one))
        starts = bounds[:-1]
        return [np.diff(bounds), np.add.reduceat((count > 0)[word_at].astype(np.int64), starts),
                np.add.reduceat(base[word_at], starts), np.add.reduceat(chance[triple_at], starts)]


def score_texts(text: Column, model: Model) -> Column:
    """A struct ``(n_tokens, n_known, base_score, score)``: log10 probabilities of the whole text and its end.

    ``base_score`` knows how often each word occurs, ``score`` is the model's.
    A null text is scored as an empty one.
    """
    names = ["n_tokens", "n_known", "base_score", "score"]
    scorers: list[Scorer] = []  # one for each task

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def score(column: pa.Array) -> pa.Array:
        if not scorers:
            scorers.append(Scorer(model))
        parts = [scorers[0].score(texts) for texts in text_blocks(column)]
        kinds = pa.int64(), pa.int64(), pa.float64(), pa.float64()
        return pa.StructArray.from_arrays([pa.array(np.concatenate([p[i] for p in parts] or [[]]), k) for i, k in enumerate(kinds)], names)

    return score.asNondeterministic()(text)
