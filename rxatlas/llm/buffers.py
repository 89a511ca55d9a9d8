"""Rolling hashes over the UTF-8 bytes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 21  # bytes hashed together; bounds the memory of a task

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse, as many as the longest block needed so far."""

    up = down = np.zeros(0, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes with their bits spread evenly."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Rolling:
    """Hashes of any substring of a block from one running sum."""

    def __init__(self, data: np.ndarray):
        if len(_Powers.up) <= len(data):
            length = max(len(data), min(2 * len(_Powers.up), BLOCK)) + 1
            _Powers.up, _Powers.down = _powers(_BASE, length), _powers(pow(_BASE, -1, 1 << 64), length)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _Powers.up[: len(data)], out=self.sums[1:])

    def at(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of each [start, stop)."""
        return mixed((self.sums[stop] - self.sums[start]) * _Powers.down[start])

    def every(self, length: int) -> np.ndarray:
        """Hash of every substring of ``length`` bytes."""
        n = max(len(self.sums) - length, 0)
        return mixed((self.sums[length:] - self.sums[:n]) * _Powers.down[:n])


def blocks(texts: list[bytes], overlap: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to blocks of at most ``BLOCK`` bytes.

    Yields the bytes and for each segment its text's index, its start in the
    text and its start in the block (with the end of the last added).  Longer
    texts are cut into segments that share ``overlap`` bytes.
    """
    parts: list[tuple[int, int, bytes]] = []
    size = 0

    def joined():
        starts = np.cumsum([0, *(len(p[2]) for p in parts)])
        return np.frombuffer(b"".join(p[2] for p in parts), np.uint8), np.array([p[0] for p in parts]), np.array([p[1] for p in parts]), starts

    for i, text in enumerate(texts):
        for at in range(0, max(len(text) - overlap, 1), BLOCK - overlap):
            part = text[at : at + BLOCK]
            if parts and size + len(part) > BLOCK:
                yield joined()
                parts, size = [], 0
            parts.append((i, at, part))
            size += len(part)
    if parts:
        yield joined()
