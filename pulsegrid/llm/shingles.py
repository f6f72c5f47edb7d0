"""Vectorised word and shingle hashing for code that runs inside Python tasks.

Words are runs of bytes other than the space and the controls 9 to 13, with
A-Z lower-cased. A document's shingles are its distinct windows of ``width``
words; a shorter text with at least one word is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SEPARATORS = b" \t\n\v\f\r"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_GAP = np.isin(np.arange(256), np.frombuffer(SEPARATORS, np.uint8))
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# Texts are hashed in groups of about this many bytes to bound memory.
GROUP_BYTES = 1 << 19


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


_CODES = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * GROUP_BYTES)
            up = np.full(size, _BASE, np.uint64)
            down = np.full(size, _BASE_INVERSE, np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        return self.up, self.down


_POWERS = _Powers()


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions and 64-bit hashes of the words of ``data``."""
    letters = np.frombuffer(data.translate(_LOWER), np.uint8)
    gap = np.ones(len(letters) + 2, bool)
    gap[1:-1] = _IS_GAP[letters]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[0::2], edges[1::2]
    up, down = _POWERS.get(len(letters) + 1)
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(_CODES[letters] * up[: len(letters)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def text_groups(texts: list[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts in groups of bounded size, each with its first index."""
    first, group, size = 0, [], 0
    for text in texts:
        group.append(text or b"")
        size += len(group[-1])
        if size >= GROUP_BYTES:
            yield first, group
            first, group, size = first + len(group), [], 0
    if group:
        yield first, group


def shingle_sets(texts: list[bytes | None], width: int = 5) -> Iterator[np.ndarray]:
    """For each text its distinct shingle hashes in ascending order."""
    weights = mix(np.arange(1001, 1001 + width, dtype=np.uint64)) | np.uint64(1)
    for _, group in text_groups(texts):
        starts, words = word_hashes(b" ".join(group))
        begins = np.cumsum([0] + [len(t) + 1 for t in group])
        cuts = np.searchsorted(starts, begins)
        count = max(0, len(words) - width + 1)
        windows = np.zeros(count, np.uint64)
        for k in range(width):
            windows += words[k : k + count] * weights[k]
        windows = mix(windows)
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if high - low >= width:
                yield np.unique(windows[low : high - width + 1])
            elif high > low:
                short = np.sum(words[low:high] * weights[: high - low], dtype=np.uint64)
                yield mix(np.array([short + np.uint64(high - low)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
