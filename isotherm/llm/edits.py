"""Edit distance of many pairs of lines at once, banded and bit-parallel."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Characters that are compared at a time.
CHUNK = 4_000_000


@lru_cache(maxsize=100_000)
def segment_probes(length: int, shortest: int, edits: int) -> list[tuple[int, int, int, bool]]:
    """(seed, start, end, home): the substrings under which a line of ``length`` characters is looked up.

    Two lines within ``edits`` edits share one of the ``edits + 1`` even segments of the shorter
    line. The longer one only has to look near the segment's place: edits before it shift it by no
    more than the segments before it allow, and the same holds for the edits after it. ``seed``
    names the shorter line's length and the segment; home entries are the line's own segments.
    """
    found, parts = [], edits + 1
    for extra in range(min(edits, length - shortest) + 1):
        ends = np.linspace(0, length - extra, parts + 1).astype(int)
        for part, (start, end) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
            after = parts - 1 - part
            first = max(0, start - part, start + extra - after)
            last = min(length - (end - start), start + part, start + extra + after)
            for at in range(first, last + 1):
                found.append(((length - extra) * parts + part, int(at), int(at + end - start), extra == 0 and at == start))
    return found


class Lines:
    """Lines as one array of code points."""

    def __init__(self, lines: list[str]):
        self.sizes = np.array([len(line) for line in lines], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass") + bytes(4), "<u4")

    def _padded(self, lines: np.ndarray, before: int, width: int) -> np.ndarray:
        """The lines as rows, from ``before`` places ahead of their start, zeros after their end."""
        at = np.arange(-before, width)[None, :]
        inside = (at >= 0) & (at < self.sizes[lines][:, None])
        return np.where(inside, self.codes[np.where(inside, self.starts[lines][:, None] + at, 0)], 0)

    def within(self, left: np.ndarray, right: np.ndarray, edits: int) -> np.ndarray:
        """Whether each pair of lines is at most ``edits`` insertions, deletions or changes apart."""
        short = np.where(self.sizes[left] <= self.sizes[right], left, right)
        long = left + right - short
        near = np.zeros(len(left), bool)
        todo = np.flatnonzero(self.sizes[long] - self.sizes[short] <= edits)
        todo = todo[np.argsort(self.sizes[long[todo]], kind="stable")]
        while len(todo):
            widest = int(self.sizes[long[todo[min(len(todo), 4096) - 1]]])
            now = todo[: max(1, min(4096, CHUNK // (widest + 1)))]
            near[now] = self._chunk_within(short[now], long[now], edits)
            todo = todo[len(now) :]
        return near

    def _chunk_within(self, short: np.ndarray, long: np.ndarray, edits: int) -> np.ndarray:
        """One state per number of edits holds a bit for each diagonal that the pair can be on.

        All pairs advance by one character of the long line at a time. Zeros after both ends match
        each other, which leaves the distance as it is.
        """
        width = int(self.sizes[long].max())
        a, b = self._padded(short, edits, width + edits), self._padded(long, 0, width)
        match = np.zeros((width, len(short)), np.uint8)
        for diagonal in range(2 * edits + 1):
            match |= ((a[:, diagonal : diagonal + width] == b).T).astype(np.uint8) << np.uint8(diagonal)
        one, states = np.uint8(1), [np.full(len(short), 1 << edits, np.uint8)]
        for _ in range(edits):
            states.append(states[-1] | (states[-1] << one))
        for column, same in enumerate(match):
            new = [states[0] & same]
            for state, fewer in zip(states[1:], states[:-1], strict=True):
                new.append((state & same) | fewer | (fewer >> one) | (new[-1] << one))
            states = new
            if column % 64 == 63 and not states[-1].any():
                break
        end = (self.sizes[short] - self.sizes[long] + edits).astype(np.uint8)
        return (states[-1] >> end) & one == 1
