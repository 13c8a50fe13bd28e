"""Vectorised polynomial hashes and word splitting over joined UTF-8 texts."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np

#: Multiplier of the polynomial hash: odd, so that it has an inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15

#: Bytes of text that are split into words or hashed at once.
PIECE = 1 << 19

#: Longer ranges of words get a digest: modulo 2^64, some texts of 1,024 bytes have equal
#: polynomial hashes with every multiplier.
LONGEST_HASHED = 512

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base**i`` modulo 2^64 for ``i < count``."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        factors = np.full(max(count, 1 << 16), base % (1 << 64), dtype=np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
        if count > 4 * PIECE:  # an outsized text; keep only the usual size for later
            del _powers[base]
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class RangeHash:
    """Hashes of any ranges of a sequence, from one pass over it.

    Equal ranges have equal hashes wherever they start.
    """

    def __init__(self, symbols: np.ndarray, base: int = BASE):
        terms = (symbols.astype(np.uint64) + np.uint64(1)) * powers(base, len(symbols))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        self._shifts = powers(pow(base, -1, 1 << 64), len(symbols) + 1)

    def raw(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self._sums[stop] - self._sums[start]) * self._shifts[start]

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        length = (np.asarray(stop) - np.asarray(start)).astype(np.uint64)
        return mix(self.raw(start, stop) + mix(length))


def _word_hashes(part: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of words of ``part``, of any length."""
    hashes = RangeHash(part).of(starts, ends)
    for i in np.flatnonzero(ends - starts > LONGEST_HASHED):
        digest = blake2b(part[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = np.frombuffer(digest, np.uint64)[0]
    return hashes


def separators(pattern_bytes: bytes) -> np.ndarray:
    """A table that is true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(pattern_bytes, dtype=np.uint8)] = True
    return table


#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE = separators(b" \t\n\x0b\x0c\r")

#: All of ASCII but digits and small letters.
NOT_ALPHANUMERIC = separators(bytes(c for c in range(128) if not chr(c).isdigit() and not chr(c).islower()))


def word_bounds(blob: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of ``blob``; ``between`` marks separator bytes."""
    inside = np.zeros(len(blob) + 2, dtype=np.int8)
    inside[1:-1] = ~between[blob]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def pieces(blob: np.ndarray, between: np.ndarray, size: int = PIECE) -> Iterator[tuple[int, int]]:
    """Ranges of about ``size`` bytes that cut ``blob`` at separators only."""
    start = 0
    while start < len(blob):
        stop = min(start + size, len(blob))
        while stop < len(blob):
            found = np.flatnonzero(between[blob[stop:stop + 4096]])
            if len(found):
                stop += int(found[0]) + 1
                break
            stop = min(stop + 4096, len(blob))
        yield start, stop
        start = stop


def words(blob: np.ndarray, between: np.ndarray,
          joints: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start offsets, end offsets and 64-bit hashes of all words of ``blob``.

    With ``joints``, words are also cut between a byte of the first table and
    one of the second.
    """
    starts, ends, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for low, high in pieces(blob, between):
        part = blob[low:high]
        begin, end = word_bounds(part, between)
        if joints:
            cuts = np.flatnonzero(joints[0][part[:-1]] & joints[1][part[1:]]) + 1
            begin, end = np.sort(np.concatenate([begin, cuts])), np.sort(np.concatenate([end, cuts]))
        hashes.append(_word_hashes(part, begin, end))
        starts.append(begin + low)
        ends.append(end + low)
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)


def range_hashes(blob: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of rising ranges that do not overlap, a piece of ``blob`` at a time."""
    found, low = [np.zeros(0, np.uint64)], 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + PIECE, side="right")))
        base = starts[low]
        found.append(_word_hashes(blob[base:ends[high - 1]], starts[low:high] - base, ends[low:high] - base))
        low = high
    return np.concatenate(found)
