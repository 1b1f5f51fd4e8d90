"""Whole batches of texts as numpy arrays: words, their hashes and repeated windows.

A batch of texts is one array of UTF-8 bytes with a start and an end per text.  Words are
runs of bytes other than space and the control characters 9 to 13; since those are ASCII, a
word never splits a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes handled at a time; the largest temporary arrays have eight bytes for each.
CHUNK = 1 << 21

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True

_rng = np.random.Generator(np.random.PCG64(20240607))
BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of an odd base modulo 2**64, and their inverses."""
    if len(_POWERS.get("up", ())) <= n:
        inverse = pow(_BASE, -1, 2**64)
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its n + 1 offsets; null texts are empty."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def groups(offsets: np.ndarray, limit: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``limit`` bytes each; a longer text is a range of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


@dataclass
class Words:
    """Words of a batch: byte range, 64-bit hash and number of their text."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    text: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Every word of every text.  Texts are cut apart even where no space lies between."""
    starts, ends, codes = [], [], []
    at = 0
    while at < len(data):
        stop = min(at + CHUNK, len(data))
        if stop < len(data):  # end the slice at a space or a text's end, so no word is cut
            spaces = np.flatnonzero(SPACE[data[at:stop]])
            cut = offsets[np.searchsorted(offsets, stop, "right") - 1]
            stop = max(at + int(spaces[-1]) + 1 if len(spaces) else 0, int(cut))
            if stop <= at:
                later = np.flatnonzero(SPACE[data[at:]])
                end = offsets[np.searchsorted(offsets, at, "right")]
                stop = min(at + int(later[0]) + 1 if len(later) else len(data), int(end))
        piece = data[at:stop]
        inside = np.zeros(len(piece) + 2, np.int8)
        inside[1:-1] = ~SPACE[piece]
        edge = np.diff(inside)
        opens, closes = edge[:-1] == 1, edge[1:] == -1
        cuts = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, stop)] - at
        cuts = cuts[np.diff(cuts, prepend=-1) > 0]
        cuts = cuts[inside[cuts + 1].astype(bool) & inside[cuts].astype(bool)]
        opens[cuts], closes[cuts - 1] = True, True
        first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        up, down = powers(max(CHUNK, len(piece)))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(BYTE_CODE[piece] * up[:len(piece)], out=sums[1:])
        codes.append(mixed((sums[last] - sums[first]) * down[first]))
        starts.append(first + at)
        ends.append(last + at)
        at = stop
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    start = join(starts, np.int64)
    return Words(start, join(ends, np.int64), join(codes, np.uint64),
                 np.searchsorted(offsets, start, "right") - 1)


def windows(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of n words within one text, and the number of their first word."""
    count = len(w.code) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    code = w.code[:count].copy()
    for k in range(1, n):
        code *= np.uint64(0xD6E8FEB86659FD93)
        code += w.code[k:k + count]
    first = np.flatnonzero(w.text[:count] == w.text[n - 1:])
    return mixed(code[first]), first


def repeated(code: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which hashes occur more than once within their text."""
    own = mixed(code + mixed(text.astype(np.uint64)))
    ranked = np.sort(own)
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    if not len(twice):
        return np.zeros(len(own), bool)
    return twice[np.minimum(np.searchsorted(twice, own), len(twice) - 1)] == own


def covered(first: np.ndarray, length: int, count: int) -> np.ndarray:
    """Which of ``count`` items lie in a window of ``length`` items starting at ``first``."""
    change = np.zeros(count + 1, np.int32)
    np.add.at(change, first, 1)
    np.add.at(change, first + length, -1)
    return np.cumsum(change[:-1]) > 0


def per_text(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of one value per byte over each text."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
