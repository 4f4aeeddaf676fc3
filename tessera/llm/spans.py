"""Whole Arrow columns of text as flat byte arrays: finding and hashing words with NumPy.

A task works through a batch in slices of a few megabytes, so memory doesn't
depend on how many rows a batch has. Words are the runs of bytes other than
ASCII white space; a word's identity is a 64-bit hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE = 4 << 20
STEP = 0x9E3779B97F4A7C15  # odd, so that its powers can be inverted modulo 2 ** 64
LONG = 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_rng = np.random.default_rng(20260101)
EXACT = _rng.integers(1, 2 ** 63, 256, dtype=np.uint64)
FOLDED = EXACT.copy()
FOLDED[65:91] = FOLDED[97:123]  # A-Z count as a-z
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """STEP ** k and STEP ** -k modulo 2 ** 64, for k below ``n``."""
    if len(_powers["up"]) < n:
        size = max(n, 1 << 20)
        for name, base in (("up", STEP), ("down", pow(STEP, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def slices(column: pa.Array, most: int = SLICE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows (from, to) with their joined UTF-8 bytes and offsets; a null is empty, a longer text comes alone."""
    column = column.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(ends, ends[row] + most, "right")) - 1)
        yield row, to, data[ends[row]:ends[to]], ends[row:to + 1] - ends[row]
        row = to


def find_words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of words before it (one more entry than texts).

    ``gaps`` says of each byte whether it stands between words.
    """
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~gaps[data]
    start, end = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    start[inner] = word[inner + 1]
    end[inner - 1] = word[inner]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = EXACT) -> np.ndarray:
    """A 64-bit hash of each span of bytes (ordered, not overlapping), equal for equal bytes.

    A sum of powers modulo 2 ** 64 is fast, but long spans with a regular
    pattern can share one. Spans above LONG bytes get a cryptographic hash.
    """
    out, k = np.empty(len(starts), np.uint64), 0
    while k < len(starts):
        to = max(k + 1, int(np.searchsorted(ends, starts[k] + (1 << 20), "right")))
        a, b = starts[k], ends[to - 1]
        up, down = powers(b - a + 1)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(table[data[a:b]] * up[:-1], out=sums[1:])
        s, e = starts[k:to] - a, ends[k:to] - a
        out[k:to] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        k = to
    out = mix(out)
    for k in np.flatnonzero(ends - starts > LONG).tolist():
        raw = data[starts[k]:ends[k]].tobytes()
        out[k] = int.from_bytes(hashlib.blake2b(raw.lower() if table is FOLDED else raw, digest_size=8).digest(), "little")
    return out


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each range, joined."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
