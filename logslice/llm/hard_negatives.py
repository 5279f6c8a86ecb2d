"""Hard negatives for contrastive training, found exactly with an inverted multi-index.

A hard negative resembles an anchor almost as much as one of its positives,
but has another label. Each half of the vectors has its own codebook, and a
pair of codewords names a cell. For an anchor, the inner product with any
member of a cell is at most the sum of two bounds, one for each half: the
product with the codeword, plus the half's length times the codeword's radius.

The index is a Parquet table with one folder for each cell, split further
where a cell is large. Tasks take blocks of anchors and read cells in the order
of their bounds, which a heap over the two sorted lists gives. They stop when
no cell left can change a result, so results equal those of a full search
however well the codebooks fit.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logslice.plans.storage import checkpoint_dir

#: Vectors that the codebooks are learned from, chosen by the hash of their key. The index holds all vectors.
SAMPLE = 8192
#: Members that a cell has on average, until there are ``MOST_CODES`` squared cells.
CELL_ROWS, MOST_CODES = 1024, 64
#: Rows in one folder of a cell, anchors that are searched together, and scores computed at a time.
PART_ROWS, BLOCK_ANCHORS, SCORES = 65_536, 1024, 1 << 21
#: Bytes of the index that a task keeps after reading them.
HELD_BYTES = 64 << 20
#: Relative room for rounding in the bounds.
ROOM = 1e-9

RESULT = "anchor long, positive long, rank int, negative long, positive_score double, negative_score double"


class Index(NamedTuple):
    """Where the vectors are, the codebooks of both halves, each codeword's radius, and the parts of each cell."""

    folder: str
    width: int
    codes: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    parts: dict[tuple[int, int], int]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as the rows of a matrix; short vectors end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def fit_codebook(points: np.ndarray, size: int, steps: int = 8) -> np.ndarray:
    """Codewords of some points by k-means, starting from points spread over the sample."""
    codes = points[np.linspace(0, len(points) - 1, size).astype(int)]
    for _ in range(steps):
        nearest = nearest_code(points, codes)
        members = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(codes)
        np.add.at(sums, nearest, points)
        codes = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], codes)
    return codes


def nearest_code(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return ((codes**2).sum(axis=1) - 2 * points @ codes.T).argmin(axis=1)


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Every pair of an entry of ``first`` and one of ``second``, from the largest sum to the smallest."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap = [(-(first[a[0]] + second[b[0]]), 0, 0)]
    while heap:
        total, i, j = heapq.heappop(heap)
        yield -total, int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-(first[a[i]] + second[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(first[a[i + 1]] + second[b[0]]), i + 1, 0))


class Best:
    """The ``k`` best ``(score, key)`` found so far for each of ``n`` searches; equal scores go by the smaller key."""

    def __init__(self, n: int, k: int) -> None:
        self.n, self.k = n, k
        self.search, self.score, self.key = np.empty(0, int), np.empty(0), np.empty(0, np.int64)
        self.least = np.full(n, -np.inf)  # what a score must reach to matter

    def add(self, search: np.ndarray, score: np.ndarray, key: np.ndarray) -> None:
        search, score, key = (np.concatenate(x) for x in ((self.search, search), (self.score, score), (self.key, key)))
        order = np.lexsort((key, -score, search))
        search, score, key = search[order], score[order], key[order]
        new = np.ones(len(search), bool)  # a repeated row counts once
        new[1:] = (search[1:] != search[:-1]) | (key[1:] != key[:-1]) | (score[1:] != score[:-1])
        search, score, key = search[new], score[new], key[new]
        rank = np.arange(len(search)) - np.searchsorted(search, search)
        kept = rank < self.k
        self.search, self.score, self.key = search[kept], score[kept], key[kept]
        last = rank == self.k - 1
        self.least[search[last]] = score[last]


class Searcher:
    """Searches the stored cells for blocks of anchors."""

    def __init__(self, index: Index) -> None:
        self.index = index
        self.store, self.path = fs.FileSystem.from_uri(index.folder)
        self.held: dict[tuple[int, int, int], tuple] = {}
        self.held_bytes = 0

    def read(self, i: int, j: int, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys, labels and vectors of a part of a cell."""
        if (i, j, part) in self.held:
            return self.held[i, j, part]
        folder = f"{self.path}/first={i}/second={j}/part={part}"
        # A part that no key's hash fell into has no folder.
        found = self.store.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        files = sorted(f.path for f in found if f.path.endswith(".parquet"))
        if not files:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, self.index.width))
        rows = pa.concat_tables(pq.ParquetFile(self.store.open_input_file(f)).read(use_threads=False) for f in files)
        found = rows["key"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"].combine_chunks(), self.index.width)
        if self.held_bytes + found[2].nbytes <= HELD_BYTES:
            self.held[i, j, part] = found
            self.held_bytes += found[2].nbytes
        return found

    def scores(self, anchors: np.ndarray, needed, most: np.ndarray) -> Iterator[tuple]:
        """``(anchors' places, keys, labels, scores)`` for all rows that may lie between ``needed()`` and ``most``."""
        half = self.index.width // 2
        middle, reach = [], []
        for part, codes, radii in zip((anchors[:, :half], anchors[:, half:]), self.index.codes, self.index.radii):
            middle.append(part @ codes.T)
            reach.append(np.sqrt((part**2).sum(axis=1))[:, None] * radii + ROOM * (1 + np.abs(middle[-1])))
        upper = [m + r for m, r in zip(middle, reach)]
        lower = [m - r for m, r in zip(middle, reach)]
        for bound, i, j in cells_by_bound(*(u.max(axis=0) for u in upper)):
            least = needed()
            if bound < least.min():
                return
            who = np.flatnonzero((upper[0][:, i] + upper[1][:, j] >= least) & (lower[0][:, i] + lower[1][:, j] <= most))
            if not len(who):
                continue
            for part in range(self.index.parts.get((i, j), 0)):
                keys, labels, vectors = self.read(i, j, part)
                step = max(1, SCORES // len(who))
                for k in range(0, len(keys), step):
                    yield who, keys[k : k + step], labels[k : k + step], anchors[who] @ vectors[k : k + step].T

    def mine(self, keys: np.ndarray, labels: np.ndarray, anchors: np.ndarray, positives: int, negatives: int, low: int, high: int) -> list[np.ndarray]:
        """The result's columns for a block of anchors."""
        n = len(keys)
        near = Best(n, positives)
        for who, others, of, score in self.scores(anchors, lambda: near.least, np.full(n, np.inf)):
            fits = (of == labels[who, None]) & (others != keys[who, None]) & (score >= near.least[who, None])
            a, b = np.nonzero(fits)
            near.add(who[a], score[a, b], others[b])
        # One search for each positive, in the window that its score gives.
        search, wanted = near.search, near.score
        hard = Best(len(search), negatives)
        bounds = np.searchsorted(search, np.arange(n + 1))
        has = np.flatnonzero(np.diff(bounds))
        if not len(has):
            return [np.empty(0)] * 6
        anchor_of = np.searchsorted(has, search)

        def needed() -> np.ndarray:
            return np.minimum.reduceat(np.maximum(hard.least, low * wanted / 100 - ROOM * (1 + np.abs(wanted))), bounds[has])

        most = np.maximum.reduceat(high * wanted / 100, bounds[has]) + ROOM * (1 + np.abs(wanted).max())
        for who, others, of, score in self.scores(anchors[has], needed, most):
            place = np.full(len(has), -1)
            place[who] = np.arange(len(who))
            other = of != labels[has[who], None]
            searches = np.flatnonzero(place[anchor_of] >= 0)
            ranks = searches - bounds[search[searches]]
            for rank in range(positives):  # of each anchor one search at a time
                now = searches[ranks == rank]
                s = score[place[anchor_of[now]]]
                fits = (100 * s >= low * wanted[now, None]) & (100 * s <= high * wanted[now, None]) & (s >= hard.least[now, None])
                a, b = np.nonzero(fits & other[place[anchor_of[now]]])
                hard.add(now[a], s[a, b], others[b])
        rank = np.arange(len(hard.search)) - np.searchsorted(hard.search, hard.search) + 1
        of = hard.search
        return [keys[search[of]], near.key[of], rank, hard.key, wanted[of], hard.score]


def build_index(rows: DataFrame) -> Index:
    """Store ``key, label, vector`` by cells in the shared folder; the codebooks come from ``SAMPLE`` rows."""
    spark = rows.sparkSession
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(2, width)
    half, size = width // 2, int(min(MOST_CODES, max(1, (n / CELL_ROWS) ** 0.5)))
    sample = rows.select("vector").orderBy(F.xxhash64("key"), "key").limit(SAMPLE).toArrow()["vector"].combine_chunks()
    points = matrix(sample, width) if n else np.zeros((1, width))
    codes = fit_codebook(points[:, :half], size), fit_codebook(points[:, half:], size)

    @F.arrow_udf("first int, second int, first_radius double, second_radius double")
    def cell(column: pa.Array) -> pa.Array:
        vectors = matrix(column, width)
        out = []
        for part, book in zip((vectors[:, :half], vectors[:, half:]), codes):
            code = nearest_code(part, book)
            out.append((code.astype(np.int32), np.sqrt(((part - book[code]) ** 2).sum(axis=1))))
        return pa.StructArray.from_arrays([pa.array(out[k][i]) for i in (0, 1) for k in (0, 1)], ["first", "second", "first_radius", "second_radius"])

    placed = rows.withColumn("cell", cell("vector")).select("key", "label", "vector", "cell.*")
    # At most MOST_CODES squared rows.
    cells = placed.groupBy("first", "second").agg(F.count("*").alias("n"), F.max("first_radius").alias("a"), F.max("second_radius").alias("b")).collect()
    radii = np.zeros(size), np.zeros(size)
    for c in cells:
        radii[0][c["first"]] = max(radii[0][c["first"]], c["a"])
        radii[1][c["second"]] = max(radii[1][c["second"]], c["b"])
    parts = {(c["first"], c["second"]): -(-c["n"] // PART_ROWS) for c in cells}
    split = [F.when((F.col("first") == i) & (F.col("second") == j), F.pmod(F.xxhash64("key"), F.lit(p))) for (i, j), p in parts.items() if p > 1]
    folder = f"{checkpoint_dir(spark).rstrip('/')}/vectors-{uuid.uuid4().hex}"
    placed = placed.select("key", "label", "vector", "first", "second", F.coalesce(*split, F.lit(0)).cast("int").alias("part"))
    place = ["first", "second", "part"]
    placed.repartition(*place).write.partitionBy(*place).parquet(folder)
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    return Index(folder, width, codes, radii, parts)


def mine_hard_negatives(vectors: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                        positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its closest ``positives``, the best ``negatives`` of other labels.

    ``anchor`` says which rows are anchors. Positives have the anchor's label.
    The score of a negative lies between ``low`` and ``high`` percent of the
    positive's score. Scores are inner products, ranked from the largest;
    equal ones go by the smaller key. Keys and labels are integers.

    Rows without a key, label or vector, or with a component that is null or
    not finite, take no part. Short vectors are taken to end in zeros. A
    repeated row counts once, and a row with an anchor's own key is never its
    positive.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    known = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite)
    columns = [F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector")]
    index = build_index(known.select(*columns))
    anchors = known.where(anchor).select(*columns).dropDuplicates(["key"])
    n = anchors.count()
    blocks = max(1, min(-(-n // 64), max(vectors.sparkSession.sparkContext.defaultParallelism, -(-n // BLOCK_ANCHORS))))

    def mine(batches):
        searcher = Searcher(index)
        names, kinds = zip(*((f.split()[0], f.split()[1]) for f in RESULT.split(", ")))
        types = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64()}
        for batch in batches:
            for i in range(0, len(batch), BLOCK_ANCHORS):
                part = batch.slice(i, BLOCK_ANCHORS)
                found = searcher.mine(part["key"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"], index.width), positives, negatives, low, high)
                yield pa.RecordBatch.from_arrays([pa.array(c).cast(types[k]) for c, k in zip(found, kinds)], list(names))

    return anchors.repartition(blocks, "key").mapInArrow(mine, RESULT)
