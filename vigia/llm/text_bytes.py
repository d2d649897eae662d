"""Whole columns of text as folded byte arrays, for vectorised n-gram work inside Arrow tasks.

A text becomes its UTF-8 bytes with Latin capitals (A-Z and those of Latin-1)
lower-cased and every ASCII byte that is no letter or digit turned into a space;
bytes of other characters stay.  Texts of
a batch lie one after the other with a space between them, so word-bound n-grams
never reach into a neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = 32
#: Bytes that one slice of a batch holds at most, a single longer text apart: n-gram work takes some hundred bytes for each.
SLICE_BYTES = 1 << 18

_FOLD = np.full(256, SPACE, dtype=np.uint8)
_FOLD[0x80:] = np.arange(0x80, 0x100)
for _first, _last in (("0", "9"), ("a", "z")):
    _FOLD[ord(_first) : ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1)
_FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


@dataclass
class TextSlice:
    """Rows ``first`` to ``last`` (exclusive) of a batch; ``starts`` has one entry more than rows.

    Row r holds ``data[starts[r - first]:starts[r - first + 1]]``, its closing space included.
    """

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """The row within the slice that each byte position belongs to."""
        return np.searchsorted(self.starts, positions, side="right") - 1


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the bounds of its rows; a null is an empty text."""
    if pa.types.is_large_string(texts.type):
        kind = np.int64
    else:
        kind = np.int32
    if texts.null_count:
        texts = texts.fill_null("")
    _, bounds, data = texts.buffers()
    if len(texts) == 0 or bounds is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(bounds, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), bounds


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Folded texts of a batch, in slices of about ``limit`` bytes, so working memory stays bounded."""
    data, bounds = raw_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        starts = bounds[first : last + 1] - bounds[first] + np.arange(last - first + 1)
        folded = np.full(int(starts[-1]), SPACE, np.uint8)
        kept = np.ones(len(folded), bool)
        kept[starts[1:] - 1] = False
        folded[kept] = _FOLD[data[bounds[first] : bounds[last]]]
        capitals = np.flatnonzero(folded[:-1] == 0xC3) + 1
        capitals = capitals[(folded[capitals] < 0x9F) & (folded[capitals] != 0x97)]
        folded[capitals] += 0x20
        yield TextSlice(first, last, folded, starts)
        first = last


def endings(piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """For every position its last 8 bytes as a number, and how many bytes back the last space lies.

    The position's own byte is the lowest; one before the slice counts as a space.
    """
    size = len(piece.data)
    padded = np.concatenate((np.full(7, SPACE, np.uint8), piece.data))
    codes = np.ndarray(size, ">u8", padded, strides=(1,)).astype(np.uint64)
    at = np.arange(size, dtype=np.int32)
    spaces = np.maximum.accumulate(np.where(piece.data == SPACE, at, np.int32(-1)))
    return codes, at - np.concatenate((np.full(1, -1, np.int32), spaces[:-1]))


def words(piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word, a run of bytes other than space."""
    letter = np.concatenate(([False], piece.data != SPACE, [False]))
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    return edges[::2], edges[1::2]


def words_and_characters(piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Like ``words``, but a character of a script without spaces (Chinese, Japanese, Thai and others) is a word."""
    starts, ends = words(piece)
    data = np.concatenate((piece.data, np.full(3, SPACE, np.uint8)))
    lead = (data[:-3] >= 0xE3) & (data[:-3] <= 0xE9)
    southern = np.flatnonzero(data[:-3] == 0xE0)
    lead[southern[(data[southern + 1] >= 0xB8) & (data[southern + 1] <= 0xBB)]] = True
    lead = np.flatnonzero(lead)
    if not len(lead):
        return starts, ends
    after = lead + 3
    begins = np.unique(np.concatenate((starts, lead, after[data[after] != SPACE])))
    run = ends[np.searchsorted(starts, begins, side="right") - 1]
    return begins, np.minimum(np.append(begins[1:], len(piece.data)), run)


_PLACES = 64
_WEIGHTS = np.random.default_rng(20240229).integers(0, 2**63, _PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly (the finishing step of a common integer hash)."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def word_hashes(piece: TextSlice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    places = np.flatnonzero(piece.data != SPACE)
    within = places - np.repeat(starts, lengths)
    # later blocks of an overlong word are told apart by a multiplier of their own
    weights = _WEIGHTS[within % _PLACES] * (2 * (within // _PLACES) + 1).astype(np.uint64)
    terms = (piece.data[places].astype(np.uint64) + np.uint64(1)) * weights
    sums = np.add.reduceat(terms, np.concatenate(([0], np.cumsum(lengths)[:-1])))
    return mix(sums + lengths.astype(np.uint64))


class Tally:
    """Counts per integer key; ``full`` says when a task should hand its counts on.

    Once ``limit`` counts have gathered they are merged; if half as many are left, the tally is full.
    """

    def __init__(self, limit: int = 1 << 19):
        self.limit, self.pending, self.parts, self.full = limit, 0, [], False

    def add(self, keys: np.ndarray) -> None:
        found = np.unique(keys, return_counts=True)
        self.parts.append(found)
        self.pending += len(found[0])
        if self.pending > self.limit:
            self.parts = [self._merged()]
            self.pending = len(self.parts[0][0])
            self.full = self.pending > self.limit // 2

    def _merged(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([k for k, _ in self.parts])
        counts = np.concatenate([n for _, n in self.parts])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        return keys[first], np.add.reduceat(counts, first)

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """All counts so far; the tally is empty afterwards."""
        if not self.parts:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        merged = self._merged()
        self.parts, self.pending, self.full = [], 0, False
        return merged
