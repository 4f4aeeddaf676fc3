"""Ascending integers in near-minimal space, each of which can be read alone.

Elias-Fano: of n integers below u, the low log2(u / n) bits are stored as they
are, the high bits as a string of n ones with a zero wherever the high part
goes up by one. Every 256th one's position is kept too, as 32 bits, so reading
the k-th integer needs a look at a short stretch of that string.
"""

from __future__ import annotations

import numpy as np

STEP = 256
HEADER = 5  # 64-bit fields: integers, smallest value, low bits each, bytes of low bits, bytes of high bits


class EliasFano:
    """``pack`` makes the bytes, the constructor reads them; ``size`` is how many there are."""

    def __init__(self, raw: bytes, at: int = 0):
        self.n, self.least, self.width, low, high = np.frombuffer(raw, "<i8", HEADER, at).tolist()
        at += 8 * HEADER
        self.low = np.frombuffer(raw, np.uint8, low, at)
        self.high = np.frombuffer(raw, np.uint8, high, at + low)
        self.samples = np.frombuffer(raw, "<u4", -(-self.n // STEP), at + low + high)
        self.size = 8 * HEADER + low + high + 4 * len(self.samples)

    @staticmethod
    def pack(values: np.ndarray) -> bytes:
        """``values`` ascend (equal ones may follow each other) and span less than 2 ** 63; there are under 2 ** 30."""
        n, least = len(values), int(values[0]) if len(values) else 0
        rest = values.astype(np.int64) - least
        width = max(0, (int(rest[-1]) // n).bit_length() - 1) if n else 0
        low = np.concatenate([np.packbits((rest[k:k + 65536, None] >> np.arange(width) & 1).astype(np.uint8), bitorder="little")
                              for k in range(0, n, 65536)] or [np.zeros(0, np.uint8)])
        ones = (rest >> width) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        high = np.packbits(bits, bitorder="little")
        return np.array([n, least, width, len(low), len(high)], "<i8").tobytes() + low.tobytes() + high.tobytes() + ones[::STEP].astype("<u4").tobytes()

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, k: int) -> int:
        """The k-th integer, from 0."""
        if not 0 <= k < self.n:
            raise IndexError(k)
        at = int(self.samples[k // STEP])
        to = int(self.samples[k // STEP + 1]) if k // STEP + 1 < len(self.samples) else 8 * len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[at // 8:to // 8 + 1], bitorder="little")[at % 8:])
        first = k * self.width
        low = int.from_bytes(self.low[first // 8:(first + self.width + 7) // 8].tobytes(), "little") >> first % 8 & (1 << self.width) - 1
        return self.least + ((at + int(ones[k % STEP]) - k) << self.width | low)

    def values(self) -> np.ndarray:
        """All integers."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n] - np.arange(self.n)
        bits = np.unpackbits(self.low, count=self.n * self.width, bitorder="little").reshape(self.n, self.width)
        low = np.zeros(self.n, np.int64)
        for k in range(self.width):
            low |= bits[:, k].astype(np.int64) << k
        return self.least + (high << self.width | low)
