"""Which fixed-length windows of symbols may occur twice, found without moving the texts.

All windows of a text fall into short runs: consecutive windows that share their minimizer, the
``gram`` of least hash inside the window. Equal windows have equal minimizers at equal offsets, so
they can only meet within one anchor (the minimizer's hash), and a run holds no window twice. A run
is some ten times rarer than its windows, so runs, not windows, are what Spark shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_U = np.uint64
_LOW = _U((1 << 24) - 1)
_SPACE = b"\t\n\v\f\r "
#: Symbols handled at a time: the arrays stay in the processor's cache. Longer texts go in overlapping parts.
CHUNK = 1 << 17


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def sliding_min(v: np.ndarray, w: int) -> np.ndarray:
    """Minimum of every ``w`` consecutive values, by doubling."""
    size = 1
    while size * 2 <= w:
        v = np.minimum(v[:-size], v[size:])
        size *= 2
    return np.minimum(v[: len(v) - (w - size)], v[w - size :]) if w > size else v


class Roller:
    """Hashes of substrings from running sums of ``value * base**position`` modulo 2**64."""

    def __init__(self, longest: int = 2 * CHUNK, base: int = 0x9E3779B97F4A7C15):
        self.base = base
        self._reach(longest)
        self.byte = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=_U)

    def _reach(self, longest: int) -> None:
        self.up = self._powers(self.base, longest)
        self.down = self._powers(pow(self.base, -1, 1 << 64), longest)

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, dtype=_U)
        out[0] = 1
        return np.cumprod(out, dtype=_U)

    def sums(self, values: np.ndarray) -> np.ndarray:
        if len(values) >= len(self.up):
            self._reach(2 * len(values))
        out = np.zeros(len(values) + 1, dtype=_U)
        np.cumsum(values * self.up[: len(values)], out=out[1:])
        return out

    def between(self, sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the symbols from ``first`` up to ``last``, the same wherever they stand."""
        return mix((sums[last] - sums[first]) * self.down[first])

    def grams(self, sums: np.ndarray, k: int) -> np.ndarray:
        return mix((sums[k:] - sums[:-k]) * self.down[: len(sums) - k])

    def words(self, text: bytes) -> np.ndarray:
        """Hash of every word of ``text``; white space is U+0020 and U+0009 to U+000D."""
        found = [np.zeros(0, dtype=_U)]
        at = 0
        while at < len(text):
            end = at + CHUNK
            while end < len(text) and text[end] not in _SPACE:
                end += 1
            data = np.frombuffer(text[at:end], dtype=np.uint8)
            gap = np.concatenate([[True], (data == 32) | ((data >= 9) & (data <= 13)), [True]])
            edges = np.flatnonzero(gap[1:] != gap[:-1])
            found.append(self.between(self.sums(self.byte[data]), edges[::2], edges[1::2]))
            at = end
        return np.concatenate(found)

    def runs(self, values: np.ndarray, starts: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
        """Runs of several texts laid end to end; text i has symbols ``starts[i]`` up to ``starts[i + 1]``.

        Returns text number, first window (from the text's start), number of windows, anchor, and the
        hash of all symbols that the run's windows cover.
        """
        n = len(values) - window + 1
        if n < 1:
            none = np.zeros(0, dtype=np.int64)
            return none, none, none, none, none
        sums = self.sums(values)
        grams = self.grams(sums, gram)
        least = sliding_min((grams & ~_LOW) | np.arange(len(grams), dtype=_U), window - gram + 1)
        begins = starts[:-1]
        first = np.union1d(np.flatnonzero(least[1:] != least[:-1]) + 1, np.append(begins[begins < n], 0))
        text = np.searchsorted(starts, first, side="right") - 1
        last = np.minimum(np.append(first[1:], n), starts[np.minimum(text + 1, len(starts) - 1)] - window + 1)
        keep = last > first
        first, last, text = first[keep], last[keep], text[keep]
        anchor = grams[(least[first] & _LOW).astype(np.int64)]
        content = self.between(sums, first, last - 1 + window)
        return text, first - starts[text], last - first, anchor.view(np.int64), content.view(np.int64)


def parts(lengths: list[int], window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Group texts into lots of about ``CHUNK`` symbols: lists of (text, from, to).

    A longer text goes in parts that overlap by one symbol less than a window: each window is in one part.
    """
    lot: list[tuple[int, int, int]] = []
    held = 0
    for i, n in enumerate(lengths):
        if n < window:
            continue
        for at in range(0, n - window + 1, CHUNK):
            end = min(n, at + CHUNK + window - 1)
            if held and held + end - at > CHUNK:
                yield lot
                lot, held = [], 0
            lot.append((i, at, end))
            held += end - at
    if lot:
        yield lot
