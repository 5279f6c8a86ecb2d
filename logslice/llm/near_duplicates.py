"""Near-duplicate documents by min-max hashing, confirmed on their full shingle sets.

A document is the set of its distinct word shingles. Each permutation of the
hash space gives two signature values, the smallest and the largest image of
the set, so half as many hash evaluations are needed as with minima alone.
Values are banded; documents that share a band are candidates, and a
candidate becomes a link only if the full sets are similar enough.

Groups may hold a large part of the corpus, so pairs within a group are never
listed. Equal sets count once. In each band every document is compared with
one pivot; links to pivots join almost all of a group. What is left over in
small bands is compared pair by pair. What is left over in large ones is
compared with those documents of its bands that share a rare shingle with it:
similar sets share one of their rarest shingles, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logslice.llm.components import connected_components, settled, small
from logslice.llm.words import LOWER, NOT_SPACE, SpanHasher, Texts, find_words, text_blocks, window_hashes

#: 50 bands of 6 values miss a link of similarity 0.8 once in four million.
BANDS, BAND_VALUES = 50, 6
PERMUTATIONS = BANDS * BAND_VALUES // 2
#: Bands with more documents than this are not compared pair by pair.
SMALL_BAND = 16
#: Documents whose shingles tell which ones are common, and the most shingles that are known to be so.
#: They only decide how many pairs are compared, not which links are found.
SAMPLE_DOCUMENTS, COMMON_SHINGLES = 20_000, 500_000
#: Bits of the outline of a set, in words of 64.
OUTLINE_WORDS = 16

_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    Words end at white space and are compared without regard to the case of
    A-Z. A text with fewer than ``size`` words has one shingle, all of it;
    a text without words, or null, has none.
    """
    hasher = SpanHasher()
    for texts in text_blocks(column):
        words = find_words(Texts(texts.first, LOWER[texts.data], texts.offsets), NOT_SPACE, hasher)
        for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            n = min(size, last - first)
            yield np.unique(window_hashes(words.hashes[first:last], n)) if n else np.empty(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest image of the set under each permutation."""
    low, high = np.full(PERMUTATIONS, np.iinfo(np.uint64).max), np.zeros(PERMUTATIONS, np.uint64)
    for i in range(0, len(shingles), 1024):
        images = _FACTORS[:, None] * shingles[None, i : i + 1024]
        np.minimum(low, images.min(axis=1), out=low)
        np.maximum(high, images.max(axis=1), out=high)
    return np.concatenate([low, high])


def _signed(text: Column, size: int) -> Column:
    @F.arrow_udf("n_shingles long, digest binary, bands array<long>")
    def sign(column: pa.Array) -> pa.Array:
        import hashlib

        number = np.arange(BANDS, dtype=np.uint64)[:, None]
        counts, digests, bands = [], [], []
        for shingles in shingle_sets(column, size):
            counts.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            values = np.concatenate([number, signature(shingles).reshape(BANDS, BAND_VALUES)], axis=1)
            bands.append(window_hashes(values.ravel(), BAND_VALUES + 1)[:: BAND_VALUES + 1].view(np.int64))
        values = pa.array(np.concatenate(bands) if bands else np.empty(0, np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
             pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1) * BANDS, pa.int32()), values)],
            ["n_shingles", "digest", "bands"],
        )

    return sign.asNondeterministic()(text)


def _packed(text: Column, size: int) -> Column:
    @F.arrow_udf("binary")
    def pack(column: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for s in shingle_sets(column, size)], pa.binary())

    return pack.asNondeterministic()(text)


def _alike(left: Column, right: Column, percent: int) -> Column:
    @F.arrow_udf("boolean")
    def alike(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(lefts, rights):
            a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            out.append(similar(_common(a, b), len(a), len(b), percent))
        return pa.array(out, pa.bool_())

    return alike.asNondeterministic()(left, right)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    both = np.sort(np.concatenate([a, b]))
    return int(np.count_nonzero(both[1:] == both[:-1]))


def similar(common, n: int, m, percent: int):
    """Whether two sets of ``n`` and ``m`` values share at least ``percent`` of their union."""
    return 100 * common >= percent * (n + m - common)


def rarest(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, rarest first, as many as a similar set cannot lack.

    ``common`` has the sorted shingles that are known to be common, ``counts``
    how common each is. All sets are put in one order, so the first shingle
    that two similar sets share is among the rarest of both.
    """
    known = np.zeros(len(shingles), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        known = np.where(common[at] == shingles, counts[at], 0)
    return shingles[np.argsort(known, kind="stable")[: len(shingles) * (100 - percent) // 100 + 1]]


def outline(shingles: np.ndarray) -> np.ndarray:
    """For each of the bits, whether an odd number of the shingles falls on it.

    Two sets differ in at least as many shingles as their outlines differ in bits.
    """
    bits = OUTLINE_WORDS * 64
    at = (_FACTORS[0] * shingles >> np.uint64(32)) % np.uint64(bits)
    return np.packbits(np.bincount(at.astype(np.int64), minlength=bits) % 2 == 1).view(np.int64)


def _rarest(text: Column, size: int, common: Broadcast, percent: int) -> Column:
    @F.arrow_udf("n long, outline array<long>, rare array<long>")
    def pick(column: pa.Array) -> pa.Array:
        sets = list(shingle_sets(column, size))
        rare = [rarest(s, *common.value, percent).view(np.int64) for s in sets]
        lists = [pa.array(x, pa.list_(pa.int64())) for x in (map(outline, sets), rare)]
        return pa.StructArray.from_arrays([pa.array(map(len, sets), pa.int64()), *lists], ["n", "outline", "rare"])

    return pick.asNondeterministic()(text)


def _shingles(text: Column, size: int) -> Column:
    @F.arrow_udf("array<long>")
    def shingles(column: pa.Array) -> pa.Array:
        return pa.array([s.view(np.int64) for s in shingle_sets(column, size)], pa.list_(pa.int64()))

    return shingles.asNondeterministic()(text)


def _common_shingles(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles of a sample of texts, sorted, and in how many of the texts each is."""
    sample = texts.orderBy(F.xxhash64("id")).select("id").limit(SAMPLE_DOCUMENTS)
    found = texts.join(F.broadcast(sample), "id", "left_semi").select(F.explode(_shingles(F.col("text"), size)).alias("shingle"))
    found = found.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES)
    table = found.toArrow()
    shingles, counts = (table[c].to_numpy() for c in ("shingle", "n"))
    order = np.argsort(shingles.view(np.uint64))
    return shingles.view(np.uint64)[order], counts[order]


def _sharing_rare(texts: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of documents ``(a, b)`` that share a rare shingle and may be similar; one of them is apart.

    ``members`` has ``(id, component, apart)``; documents of one component are not paired.
    """
    near = settled(texts.join(small(members.select("id")), "id", "left_semi"))
    common = texts.sparkSession.sparkContext.broadcast(_common_shingles(near, size))
    rare = near.select("id", _rarest(F.col("text"), size, common, percent).alias("r")).join(members, "id")
    bits = [f"bits{k}" for k in range(OUTLINE_WORDS)]
    outlines = [F.col("r.outline")[k].alias(c) for k, c in enumerate(bits)]
    rare = settled(rare.select("id", "component", "apart", "r.n", *outlines, F.posexplode("r.rare").alias("at", "shingle")))

    # The largest component at a shingle does not look for partners there, the others find it.
    held = rare.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle")
    held = held.agg(F.count("*").alias("components"), F.max(F.struct("n", "component")).alias("top")).where("components > 1")
    left = rare.join(held.select("shingle", F.when(F.col("top.n") > 1, F.col("top.component")).alias("main")), "shingle")
    left = left.where("main is null or component <> main").select(
        "shingle", "main", F.col("id").alias("a"), F.col("component").alias("c"), F.col("apart").alias("alone"),
        F.col("n").alias("m"), F.col("at").alias("i"), *(F.col(c).alias(f"{c}_a") for c in bits),
    )
    wanted = (F.col("c") != F.col("component")) & (F.col("alone") | (F.col("apart") & (F.col("component") == F.col("main"))))
    # Where two sets share their first shingle, neither has any of the other's earlier ones.
    most = F.least(F.col("m") - F.col("i"), F.col("n") - F.col("at"))
    wanted &= similar(most, F.col("m"), F.col("n"), percent)
    # Two sets have (m + n - what differs) / 2 shingles in common.
    differ = sum(F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(c))) for c in bits)
    wanted &= (100 + percent) * differ <= (100 - percent) * (F.col("m") + F.col("n"))
    pairs = left.join(rare, "shingle").where(wanted)
    return pairs.select("a", F.col("id").alias("b"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5,
                          percent: int = 80, small_band: int = SMALL_BAND) -> DataFrame:
    """``(key, n_shingles, component_id)`` for every row of ``docs``.

    Rows are linked when their sets share at least ``percent`` % of their
    union; ``component_id`` is the smallest key that links lead to. Rows with
    equal keys count as one document, linked through any of their texts. A row with a null key stays alone, with
    a null ``component_id``; so does, under its own key, a text without words.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    signed = settled(texts.select("id", _signed(F.col("text"), shingle).alias("s")).select("id", "s.*"))
    copies = signed.where("id is not null and n_shingles > 0")
    sets = settled(copies.groupBy("digest").agg(F.min(F.struct("id", "n_shingles", "bands")).alias("s")).select("digest", "s.*"))
    banded = sets.select("id", F.explode("bands").alias("band"))
    order = F.struct(F.xxhash64("id").alias("h"), F.col("id"))
    bands = banded.groupBy("band").agg(F.count("*").alias("n"), F.min(order)["id"].alias("pivot")).where("n > 1")
    shared = settled(banded.join(bands, "band"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = settled(pairs.distinct())
        ends = settled(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        packed = settled(texts.join(small(ends), "id", "left_semi").select("id", _packed(F.col("text"), shingle).alias("set")))
        joined = pairs.join(packed.select(F.col("id").alias("a"), F.col("set").alias("x")), "a")
        joined = joined.join(packed.select(F.col("id").alias("b"), F.col("set").alias("y")), "b")
        return settled(joined.where(_alike(F.col("x"), F.col("y"), percent)).select("a", "b"))

    links = confirmed(shared.where("id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")))
    joined = connected_components(links)

    def component(column: str) -> DataFrame:
        return joined.select(F.col("id").alias(column), F.col("component").alias(f"{column}_component"))

    apart = shared.join(component("id"), "id", "left").join(component("pivot"), "pivot", "left")
    apart = apart.withColumn("id_component", F.coalesce("id_component", "id"))
    apart = settled(apart.withColumn("apart", F.col("id_component") != F.coalesce("pivot_component", "pivot")))

    # Everything apart from its pivot, against the other documents of a small band.
    few = apart.where(F.col("n") <= small_band)
    pairs = few.where("apart").select("band", F.col("id").alias("a"), F.col("id_component").alias("c"))
    pairs = pairs.join(few.where("id <> pivot").select("band", F.col("id").alias("b"), "id_component"), "band")
    found = [links, confirmed(pairs.where("c <> id_component").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))]

    # And against those that share a rare shingle where the band is large.
    many = apart.where(F.col("n") > small_band)
    many = many.join(many.where("apart").select("band").distinct(), "band", "left_semi")
    members = settled(many.groupBy("id").agg(F.first("id_component").alias("component"), F.max("apart").alias("apart")))
    pairs = _sharing_rare(texts, members, shingle, percent)
    found.append(confirmed(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    everything = found[0]
    for more in found[1:]:
        everything = everything.unionAll(more)

    # Equal sets are linked with the one that stood for them.
    same = copies.select("id", "digest").join(sets.select("digest", F.col("id").alias("first")), "digest")
    groups = connected_components(everything.unionAll(same.select("id", "first")))
    out = signed.join(groups, "id", "left")
    return out.select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5,
                         percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest key; rows with a null key all stay.

    Of rows with equal keys all stay or none.
    """
    groups = near_duplicate_groups(docs, key, text, shingle, percent)
    gone = groups.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(gone, key, "left_anti").select(*docs.columns)
