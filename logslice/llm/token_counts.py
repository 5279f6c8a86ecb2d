"""Token counts of a byte-level BPE tokenizer, by a finite-state transducer compiled from its file.

The state of the transducer after some bytes of a word holds every way in
which a token could still be growing there: the bytes read of it, the token
before it, and how many tokens came before. A transition reads one byte and
emits by how much the number of tokens changes; it may take back tokens that
a longer one replaces. The sum over a word is exactly the number of tokens
that merging by rank gives. States are compiled when a text first needs them.

Words, as the tokenizer splits a text, all start in the same state. So a text
is counted in chunks of whole words, whose state maps compose by adding their
counts, in any order. Words beyond ``CHUNK`` bytes are cut into chunks that
pass their state on.

Reading a table of this size costs memory once for each Python worker; it and
the counts of known words are dropped when they outgrow fixed bounds.
"""

from __future__ import annotations

import json
import os
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKENIZER = "byte_bpe_50k.json"
CHUNK = 64
#: Transitions and known words that a worker keeps at most.
MOST_TRANSITIONS, MOST_WORDS = 600_000, 300_000

#: How a byte-level tokenizer splits a text into words.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Merges(NamedTuple):
    """What a tokenizer file says: bytes of each token, rank of each pair, special texts.

    ``parts`` has the left and right token and the rank of every merged token.
    """

    tokens: dict[int, bytes]
    ranks: dict[tuple[int, int], int]
    parts: dict[int, tuple[int, int, int]]
    special: list[str]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: printable Latin-1 for itself, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def read_merges(text: str) -> Merges:
    """Parse a tokenizer file (JSON) with a byte-level BPE model."""
    file = json.loads(text)
    model, letters = file["model"], _byte_letters()
    if model["type"] != "BPE" or file["pre_tokenizer"]["type"] != "ByteLevel" or file["normalizer"] is not None:
        raise ValueError("only byte-level BPE tokenizers without a normalizer are supported")
    special = [t["content"] for t in file["added_tokens"]]
    ids = model["vocab"]
    ranks, parts = {}, {}
    for rank, merge in enumerate(model["merges"]):
        left, right = merge if isinstance(merge, list) else merge.split(" ")
        ranks[ids[left], ids[right]] = rank
        parts[ids[left + right]] = ids[left], ids[right], rank
    tokens = {i: bytes(letters[c] for c in t) for t, i in ids.items() if t not in special}
    return Merges(tokens, ranks, parts, special)


class TokenCounter:
    """The transducer, compiled state by state."""

    def __init__(self, merges: Merges) -> None:
        self.merges = merges
        self.children: list[dict[int, int]] = [{}]
        self.token = [-1]
        for token, data in merges.tokens.items():
            node = 0
            for byte in data:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token.append(-1)
                node = self.children[node][byte]
            self.token[node] = token
        self.borders: dict[tuple[int, int], bool] = {}
        self.split = regex.compile(WORD)
        self.special = regex.compile("|".join(map(regex.escape, merges.special)) or r"(?!)")
        self._clear()

    def _clear(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.numbers = [start], {start: 0}
        self.transitions: dict[int, tuple[int, int]] = {}
        self.words: dict[str, int] = {}

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are what merging by rank leaves of their bytes.

        The merges that built both tokens are undone from the last; at no time
        may the tokens at the border have been the next pair to merge.
        """
        known = self.borders.get((left, right))
        if known is not None:
            return known
        a, b, before = left, right, len(self.merges.parts)
        while True:
            if self.merges.ranks.get((a, b), before) < before:
                apart = False
                break
            rank_a, rank_b = (self.merges.parts[t][2] if t in self.merges.parts else -1 for t in (a, b))
            if rank_a > rank_b:
                a, before = self.merges.parts[a][1], rank_a
            elif rank_b < 0:
                apart = True
                break
            else:
                b, before = self.merges.parts[b][0], rank_b + 1
        self.borders[left, right] = apart
        return apart

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        growing, last, count = [], None, 0
        for node, before, n in self.states[state]:
            child = self.children[node].get(byte)
            if child is None:
                continue
            token = self.token[child]
            if token >= 0 and last is None and (before < 0 or self.stays_apart(before, token)):
                last, count = token, n + 1
            if self.children[child]:
                growing.append((child, before, n))
        new = (*((node, before, n - count) for node, before, n in growing), (0, last, 0))
        number = self.numbers.setdefault(new, len(self.states))
        if number == len(self.states):
            self.states.append(new)
        self.transitions[state << 8 | byte] = number, count
        return number, count

    def chunk(self, state: int, data: bytes) -> tuple[int, int]:
        """The state after ``data`` and the tokens it adds."""
        total, known = 0, self.transitions
        for byte in data:
            state, count = known.get(state << 8 | byte) or self._compile(state, byte)
            total += count
        return state, total

    def word(self, word: str) -> int:
        data, state, total = word.encode("utf-8", "surrogatepass"), 0, 0
        for i in range(0, len(data), CHUNK):
            state, count = self.chunk(state, data[i : i + CHUNK])
            total += count
        if len(self.transitions) > MOST_TRANSITIONS or len(self.words) >= MOST_WORDS:
            self._clear()
        self.words[word] = total
        return total

    def text(self, text: str) -> int:
        """Tokens of a text; a special text inside it counts as one."""
        total, at = 0, 0
        for found in self.special.finditer(text):
            total += 1 + self._plain(text[at : found.start()])
            at = found.end()
        return total + self._plain(text[at:])

    def _plain(self, text: str) -> int:
        total = 0
        for word in self.split.findall(text):
            count = self.words.get(word)
            total += self.word(word) if count is None else count
        return total


def count_tokens(docs: DataFrame, text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Every row with one more column ``n_tokens``; a null text has none.

    ``tokenizer`` is the path of a tokenizer file that the driver can read,
    by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names. A
    column already named ``n_tokens`` is replaced.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.withColumn("n_tokens", _counted(source, F.col(text)))


def _counted(source, text: Column) -> Column:
    counters: list[TokenCounter] = []  # one for each task

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        if not counters:
            counters.append(TokenCounter(read_merges(source.value)))
        return pa.array([counters[0].text(t.as_py() or "") for t in column], pa.int64())

    return count.asNondeterministic()(text)
