"""Words, lines and windows of many texts at once, found with numpy on their UTF-8 bytes.

A column of texts arrives in tasks as one Arrow buffer. The functions here
work on that buffer directly: a table of 256 entries says which bytes belong
to a word, and every word gets a 64-bit hash from one running sum, so no
Python object is made for a word. Two spans with equal bytes always have
equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MULTIPLIER = 0x9E3779B97F4A7C15
#: Bytes hashed at a time; bounds the memory of a very long text.
BLOCK = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
#: Bytes of words that end at white space (space and U+0009 to U+000D).
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes of words made of digits, lower-case a-z and everything beyond ASCII.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
#: Lower-cases A-Z and leaves all other bytes.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)


class Texts(NamedTuple):
    """Consecutive rows of a text column: their bytes and the offset of each row."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Start, end and hash of every word, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[Texts]:
    """Cut a text column into runs of rows of about ``max_bytes`` (a longer text is a run of its own).

    A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    row = 0
    while row < n:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        last = min(last, n)
        yield Texts(row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


def characters(texts: Texts) -> Texts:
    """The same rows with one number for each character instead of each byte; ASCII keeps its numbers.

    The bytes of a longer character are packed into its number.
    """
    data = texts.data
    if not len(data) or data.max() < 0x80:
        return texts
    begins = np.concatenate([(data & 0xC0) != 0x80, np.ones(3, bool)])
    at = np.flatnonzero(begins[:-3])
    out = data[at].astype(np.uint32)
    long = np.flatnonzero(out >= 0xC0)
    for j in (1, 2, 3):
        long = long[~begins[at[long] + j]]
        out[long] |= data[at[long] + j].astype(np.uint32) << np.uint32(8 * j)
    return Texts(texts.first, out, np.concatenate([[0], np.cumsum(begins[:-3])])[texts.offsets])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class SpanHasher:
    """Hashes of sorted, non-overlapping spans of a buffer of bytes or code points."""

    def __init__(self) -> None:
        self.power = self.inverse = np.ones(1, np.uint64)

    def grow(self, n: int) -> None:
        """Prepare for buffers of ``n`` values."""
        if len(self.power) < n:
            size = max(n, BLOCK + (BLOCK >> 2))
            steps = np.full(size, MULTIPLIER, np.uint64)
            steps[0] = 1
            self.power = np.multiply.accumulate(steps)
            steps[1:] = pow(MULTIPLIER, -1, 1 << 64)
            self.inverse = np.multiply.accumulate(steps)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = np.empty(len(starts), np.uint64)
        i = 0
        while i < len(starts):
            j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK, side="right")))
            low = int(starts[i])
            sums = self.running_sums(data[low : int(ends[j - 1])])
            out[i:j] = self.between(sums, starts[i:j] - low, ends[i:j] - low)
            i = j
        return out

    def running_sums(self, data: np.ndarray) -> np.ndarray:
        self.grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.power[: len(data)], out=sums[1:])
        return sums

    def between(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any spans, overlapping ones too, from ``running_sums``."""
        return mix((sums[ends] - sums[starts]) * self.inverse[starts])


def find_words(texts: Texts, member: np.ndarray, hasher: SpanHasher) -> Words:
    """Maximal runs of ``member`` bytes within each text."""
    data, offsets = texts.data, texts.offsets
    inside = member[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    begins[filled] = inside[filled]
    closing = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    finishes[closing] = inside[closing]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(starts, ends, hasher(data, starts, ends), np.searchsorted(starts, offsets))


class Lines(NamedTuple):
    """Start and end of every line, the index of its text, and its number within the text, from 0."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    number: np.ndarray


def find_lines(texts: Texts) -> Lines:
    """Lines of each text, cut at newlines; an empty text has one empty line."""
    newlines = np.flatnonzero(texts.data == 0x0A)
    counts = np.diff(np.searchsorted(newlines, texts.offsets)) + 1
    starts = np.sort(np.concatenate([texts.offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([newlines, texts.offsets[1:]]))
    number = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
    return Lines(starts, ends, np.repeat(np.arange(len(counts)), counts), number)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; one value per start that has enough words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for j in range(1, size):
        out *= np.uint64(MULTIPLIER)
        out += hashes[j : j + n]
    return mix(out)


def owners(bounds: np.ndarray) -> np.ndarray:
    """The text each word belongs to, as an index."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def complete_windows(bounds: np.ndarray, size: int) -> np.ndarray:
    """Starts of the windows of ``size`` words that lie within one text."""
    n = max(0, int(bounds[-1]) - size + 1)
    room = np.repeat(bounds[1:], np.diff(bounds))[:n]
    return np.flatnonzero(np.arange(n) + size <= room)


class Run(NamedTuple):
    """Where equal words of two sequences begin and end in the first one, and how far apart the sequences are."""

    first: np.ndarray
    last: np.ndarray
    shift: np.ndarray


def extend_matches(hasher: SpanHasher, left: np.ndarray, right: np.ndarray, here: np.ndarray, there: np.ndarray, length: int,
                   left_limits: tuple[np.ndarray, np.ndarray], right_limits: tuple[np.ndarray, np.ndarray]) -> Run:
    """Extend matches of ``length`` words at ``here`` in one sequence and ``there`` in another as far as words agree.

    ``left`` and ``right`` are the running sums of the sequences' hashes. The
    limits are the first word, and the word after the last, of the texts that
    each match lies in. How far words agree is found by halving, so a long
    match takes few steps.
    """
    hasher.grow(max(len(left), len(right)))

    def agree(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
        return hasher.between(left, a, a + n) == hasher.between(right, b, b + n)

    def longest(most: np.ndarray, agrees) -> np.ndarray:
        low, high = np.zeros_like(most), most
        while (low < high).any():
            middle = (low + high + 1) // 2
            yes = agrees(middle)
            low, high = np.where(yes, middle, low), np.where(yes, high, middle - 1)
        return low

    before = longest(np.minimum(here - left_limits[0], there - right_limits[0]), lambda n: agree(here - n, there - n, n))
    end, other = here + length, there + length
    after = longest(np.minimum(left_limits[1] - end, right_limits[1] - other), lambda n: agree(end, other, n))
    return Run(here - before, end + after, there - here)


def winnow(hashes: np.ndarray, bounds: np.ndarray, gram: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the runs of ``gram`` words that are smallest in some ``span`` words of their text."""
    grams = window_hashes(hashes, gram)
    windows = complete_windows(bounds, span)
    if not len(windows):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    smallest = np.lib.stride_tricks.sliding_window_view(grams, span - gram + 1)
    at = np.unique(windows + smallest.argmin(axis=1)[windows])
    return at, grams[at]
