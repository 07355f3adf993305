"""A compressed full-text index over short sequences of numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class BitRank:
    """Bits in 64-bit words with a count every 64, so that ranks take one look at each."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.r_[bits, np.zeros(128 - len(bits) % 64, bool)], bitorder="little")
        self.words = packed[: len(packed) // 8 * 8].view("<u8")
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)].astype(np.int32)

    def ones(self, ends: np.ndarray) -> np.ndarray:
        """How many of the first ``ends`` bits are set."""
        word = ends >> 6
        mask = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask).astype(np.int64)


class FMIndex:
    """Burrows-Wheeler transform of ``sequences`` in a wavelet tree of one bit row per level.

    ``numbers`` holds all sequences one after the other, ``sizes`` their lengths, each under
    ``longest``. Each sequence ends in a symbol of its own order, so no match crosses an end.
    """

    def __init__(self, numbers: np.ndarray, sizes: np.ndarray, longest: int = 32):
        ends = np.cumsum(sizes)
        values, symbols = np.unique(numbers, return_inverse=True)
        self.starts = ends - sizes + np.arange(len(sizes))
        text = np.zeros(len(numbers) + len(sizes), np.int64)
        self.sequence = np.repeat(np.arange(len(sizes)), sizes + 1)
        inside = np.ones(len(text), bool)
        inside[self.starts + sizes] = False
        text[inside] = symbols + 1
        self.text, levels = text, max(1, int(len(values)).bit_length())
        self.order = self._suffixes(text, inside, longest)

        last = text[self.order - 1]
        self.first = np.r_[0, np.cumsum(np.bincount(text, minlength=len(values) + 1))]
        self.levels = []
        for level in range(levels - 1, -1, -1):
            bit = (last >> level & 1).astype(bool)
            self.levels.append((level, BitRank(bit), int(len(bit) - bit.sum())))
            last = np.r_[last[~bit], last[bit]]
        self.base = self._descend(np.arange(len(values) + 1), np.zeros(len(values) + 1, np.int64))

    @staticmethod
    def _suffixes(text: np.ndarray, inside: np.ndarray, longest: int) -> np.ndarray:
        """Suffix order by doubling the length that ranks compare."""
        rank = text + (~inside).sum()
        rank[~inside] = np.arange((~inside).sum())
        step, order = 1, np.argsort(rank, kind="stable")
        while step < longest:
            ahead = np.r_[rank[step:], np.zeros(min(step, len(rank)), np.int64)][: len(rank)]
            key = rank * (int(rank.max()) + 1) + ahead
            order = np.argsort(key, kind="stable")
            found = key[order]
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.r_[0, found[1:] != found[:-1]])
            step *= 2
        return order

    def _descend(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        for level, bits, zeros in self.levels:
            ones = bits.ones(ends)
            ends = np.where(symbols >> level & 1, zeros + ones, ends - ones)
        return ends

    def intervals(self, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: the suffixes that begin with the ``length`` symbols of the text from ``at``."""
        low, high = np.zeros(len(at), np.int64), np.full(len(at), len(self.text), np.int64)
        for step in range(length - 1, -1, -1):
            symbols = self.text[at + step]
            begin = self.first[symbols] - self.base[symbols]
            low, high = begin + self._descend(symbols, low), begin + self._descend(symbols, high)
        return low, high
