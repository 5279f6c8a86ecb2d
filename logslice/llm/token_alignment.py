"""Which tokens of two tokenizers stand for the same text.

Both tokenizers cut the same bytes. Where tokens of both end at the same byte,
the text is cut into groups: the smallest runs of tokens that spell the same.
Within a group, two tokens are linked if their bytes overlap. How many
documents link two tokens tells which token of one vocabulary is the best
counterpart of a token of the other, as needed to move embeddings or
probabilities from one model to another.

A batch of texts is aligned as Arrow tables, not text by text. Tokens are
flattened to one column and their byte lengths summed up, so the place where
a token ends is a number that names both its document and its end there. An
outer hash join on these ends has one row for every link. Links are counted
once for each block of documents before Spark adds them up, so a pair that
stands in all documents is one row for each block.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logslice.llm.words import text_blocks

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Text that is tokenized at a time, and text whose links are counted together.
CHUNK_BYTES, BLOCK_BYTES = 1 << 20, 8 << 20

#: How byte-level tokenizers cut a text into words before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that the fast encoder can't take in one run.
LONG_SPACE, LONG = re.compile(r"\s{50000}"), 50_000

ALIGNMENT = "block long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"
_IDS = pa.list_(pa.int32())
_TYPES = {"block": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups": pa.string(),
          "pairs": pa.list_(pa.int64()), "times": _IDS}


def byte_level_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves; the other bytes, in order, are U+0100 and on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Tokenizes texts with a byte-level tokenizer (A) and a piece tokenizer (B) and aligns the tokens."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_tokenizer)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_tokenizer)
        value, n_a, n_b = byte_level_values(), self.a.get_vocab_size(), self.b.get_piece_size()
        special = self.a.get_added_tokens_decoder()
        entries = [b"" if i in special else bytes(value[c] for c in self.a.id_to_token(i)) for i in range(n_a)]
        self.a_bytes = pa.array(entries, pa.large_binary())
        # Ids are in the order of merges, so they also serve the faster encoder as ranks.
        ranks = {e: i for i, e in enumerate(entries) if i not in special}
        self.fast = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        pieces = [self.b.id_to_piece(i) for i in range(n_b)]
        self.b_bytes = pa.array([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                 for i, p in enumerate(pieces)], pa.large_binary())
        # Every id as text after nothing, a comma, a bar or a semicolon.
        self.n_ids = max(n_a, n_b)
        self.names = pa.array([f"{mark}{i}" for mark in ("", ",", "|", ";") for i in range(self.n_ids)], pa.large_string())

    def byte_level(self, text: str) -> list[int]:
        if len(text) > LONG and LONG_SPACE.search(text):
            return self.a.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def tokenize(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """Lists of ids by both tokenizers; both are empty unless both spell a space and the text."""
        a = [self.byte_level(" " + t) for t in texts]
        b = self.b.encode(texts, num_threads=1)
        same = [t != "" for t in texts]
        for ids, spelled in ((a, self.a_bytes), (b, self.b_bytes)):
            lists = pa.array(ids, _IDS)
            tokens = spelled.take(lists.flatten())
            ends = np.frombuffer(tokens.buffers()[1], np.int64)[lists.offsets.to_numpy()].tolist()
            data = memoryview(tokens.buffers()[2] or b"").cast("B")
            same = [s and data[i:j] == b" " + t.encode() for s, i, j, t in zip(same, ends, ends[1:], texts)]
        return tuple(pa.array([i if s else [] for i, s in zip(ids, same)], _IDS) for ids in (a, b))

    def align(self, texts: list[str]) -> pa.Table:
        """For each text its number of tokens and groups, the groups as text, and its different links with their number."""
        a, b = self.tokenize(texts)
        ids_a, ids_b = a.flatten(), b.flatten()
        ends_a, ends_b = (pc.cumulative_sum(pc.binary_length(v.take(i))) for v, i in ((self.a_bytes, ids_a), (self.b_bytes, ids_b)))
        left = pa.table({"end": ends_a, "a": ids_a, "text": pc.list_parent_indices(a)})
        right = pa.table({"end": ends_b, "b": ids_b})
        links = left.join(right, "end", join_type="full outer", use_threads=False).sort_by("end")
        shared = links.filter(pc.and_(pc.is_valid(links["a"]), pc.is_valid(links["b"])))
        # Bytes up to an end of one tokenizer's token belong to the other's next token; a text's last end is shared.
        of_a, of_b, text = (pc.fill_null_backward(links[c].combine_chunks()) for c in ("a", "b", "text"))
        pair = pc.bit_wise_or(pc.shift_left(of_a.cast(pa.int64()), 32), of_b.cast(pa.int64()))
        counted = pa.table({"text": text, "pair": pair}).group_by(["text", "pair"], use_threads=False).aggregate([([], "count_all")])
        counted = counted.sort_by([("text", "ascending"), ("pair", "ascending")]).combine_chunks()
        of_text = np.searchsorted(counted["text"].to_numpy(), np.arange(len(texts) + 1))
        n_a, n_b = np.diff(a.offsets.to_numpy()), np.diff(b.offsets.to_numpy())
        groups = self._written(ids_a, ids_b, ends_a, ends_b, shared["end"].to_numpy(), np.concatenate([[0], np.cumsum(n_a + n_b)]))
        return pa.table({
            "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(shared["text"].to_numpy(), minlength=len(texts)), "groups": groups,
            "pairs": pa.ListArray.from_arrays(of_text.astype(np.int32), counted["pair"].combine_chunks()),
            "times": pa.ListArray.from_arrays(of_text.astype(np.int32), counted["count_all"].combine_chunks().cast(pa.int32())),
        })

    def _written(self, ids_a: pa.Array, ids_b: pa.Array, ends_a: pa.Array, ends_b: pa.Array, shared: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        # Tokens by group, those of A first.
        place = np.concatenate([2 * np.searchsorted(shared, ends_a.to_numpy()), 2 * np.searchsorted(shared, ends_b.to_numpy()) + 1])
        order = np.argsort(place, kind="stable")
        place, ids = place[order], np.concatenate([ids_a.to_numpy(), ids_b.to_numpy()])[order]
        mark = np.where(place % 2 == 1, 2, 3)
        mark[1:][place[1:] == place[:-1]] = 1
        mark[bounds[:-1][bounds[:-1] < bounds[1:]]] = 0
        names = self.names.take(pa.array(mark * self.n_ids + ids))
        ends = np.frombuffer(names.buffers()[1], np.int64)[bounds]
        return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(ends), names.buffers()[2]).cast(pa.string())


def align_tokens(docs: DataFrame, text: str = "text", tokenizers: str | None = None, into: str = "tokens") -> DataFrame:
    """Every row with one more column ``into``: a struct with the aligned tokens of its text.

    ``n_a`` and ``n_b`` are the numbers of tokens, ``n_groups`` of groups, and
    ``groups`` lists them (``a1,a2|b1;a3|b2,b3``, ids of A before the bar).
    ``pairs`` are the different linked ids (``a * 2**32 + b``), ``times`` how
    often each is linked, and ``block`` names the documents counted together.

    ``tokenizers`` is the folder with the two tokenizer files, by default the
    one that ``TOKENIZER_DIR`` names. The byte-level one must number its
    tokens in the order of its merges, as such files do. A null or empty text
    has no tokens, nor has one that a tokenizer changes, so that its tokens
    spell something else. ``into`` must be a new name.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as a, open(os.path.join(folder, PIECE_TOKENIZER), "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def aligned(batches):
        aligner, seen = Aligner(*files.value), 0
        for batch in batches:
            column = batch[text]
            for texts in text_blocks(column, CHUNK_BYTES):
                n = len(texts.offsets) - 1
                rows = aligner.align(column.slice(texts.first, n).fill_null("").to_pylist())
                block = (TaskContext.get().partitionId() << 32) + seen // BLOCK_BYTES
                rows = rows.append_column("block", pa.array([block] * n, pa.int64())).combine_chunks()
                found = pa.StructArray.from_arrays([rows[c].combine_chunks().cast(t) for c, t in _TYPES.items()], list(_TYPES))
                yield pa.RecordBatch.from_arrays([*batch.slice(texts.first, n).columns, found], [*batch.schema.names, into])
                seen += len(texts.data)

    return docs.mapInArrow(aligned, T.StructType([*docs.schema.fields, T.StructField(into, T.StructType.fromDDL(ALIGNMENT))]))


def linked_ids(aligned: DataFrame) -> DataFrame:
    """``block, pair, documents``: in how many documents of a block two ids are linked.

    ``aligned`` must be a stored table with the columns of ``align_tokens``, as the blocks of
    documents are known only once they have been written.
    """

    def count(batches):
        for batch in batches:
            block, pairs = batch.column("block"), batch.column("pairs")
            links = pa.table({"block": block.take(pc.list_parent_indices(pairs)), "pair": pairs.flatten()})
            found = links.group_by(["block", "pair"], use_threads=False).aggregate([([], "count_all")])
            yield from found.rename_columns(["block", "pair", "documents"]).to_batches()

    return aligned.select("block", "pairs").mapInArrow(count, "block long, pair long, documents long")


def vocabulary_links(linked: DataFrame) -> DataFrame:
    """``pair, documents, best``: how many documents link two ids, and whether that is the most for the id of A."""
    total = linked.groupBy("pair").agg(F.sum("documents").alias("documents"))
    # An id has at most as many partners as the other vocabulary has ids.
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    return total.withColumn("best", F.col("documents") == most)


def weigh_links(aligned: DataFrame, linked: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best, count_sum`` in place of ``pairs, times``.

    ``n_best`` counts a document's links whose ids are linked by as many
    documents as any other pair with the same id of A; ``count_sum`` adds up
    these numbers of documents over all its links. Every block is joined with
    the counts of its own pairs alone.
    """
    counts = linked.select("block", "pair").join(vocabulary_links(linked), "pair")
    kept = [f for f in aligned.schema.fields if f.name not in ("pairs", "times")]
    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def weigh(documents: pa.Table, counts: pa.Table) -> pa.Table:
        pairs, times = documents["pairs"].combine_chunks(), documents["times"].combine_chunks()
        links = pa.table({"row": pc.list_parent_indices(pairs), "pair": pairs.flatten(), "times": times.flatten().cast(pa.int64())})
        found = links.join(counts.select(["pair", "documents", "best"]), "pair", join_type="inner", use_threads=False)
        row, times = found["row"].to_numpy(), found["times"].to_numpy()
        out = documents.select([f.name for f in kept])
        for name, weight in (("n_best", found["best"].cast(pa.int64())), ("count_sum", found["documents"])):
            sums = np.zeros(len(documents), np.int64)
            np.add.at(sums, row, times * weight.to_numpy())
            out = out.append_column(name, pa.array(sums))
        return out

    return aligned.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(weigh, schema)
