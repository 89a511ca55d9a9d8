"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rxatlas.llm.buffers import Rolling, mixed

WORDS = 4
BLOCK = 1 << 19  # bytes of short texts that are hashed together
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _ordered(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Hashes whose first byte falls with the length of the shingle.

    Sorted, long shingles come first.  Those are the least likely to be shared
    by chance, which makes short lists of first shingles selective.
    """
    return hashes >> np.uint64(8) | (255 - np.minimum(letters, 255)).astype(np.uint64) << np.uint64(56)


def _block_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    places = mixed(np.arange(1, width + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    space = _SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, stop = edge[::2], edge[1::2]
    words = Rolling(data).at(start, stop)
    ends = np.cumsum([len(t) + 1 for t in texts])
    last = np.searchsorted(start, ends + 1).tolist()
    runs = max(len(words) - width + 1, 0)
    long_ = np.cumsum(np.concatenate([[0], stop - start]))
    every = sum((words[i : runs + i] * places[i] for i in range(width)), np.zeros(runs, np.uint64))
    all_ = _ordered(mixed(every), long_[width:] - long_[: len(long_) - width] if runs else long_[:0])
    first = 0
    for end in last:
        n = end - first
        if n >= width:
            yield np.unique(all_[first : end - width + 1])
        elif n:  # fewer words: the whole sequence is the one shingle
            yield _ordered(mixed((words[first:end] * places[:n]).sum(keepdims=True) + np.uint64(n)), np.zeros(1, np.int64))
        else:
            yield all_[:0]
        first = end


def shingle_sets(texts: list[str | None], width: int = WORDS) -> Iterator[np.ndarray]:
    """The distinct shingles of ``width`` words of each text, sorted.

    Words are separated by ASCII white space and compare with A-Z in lower
    case.  A text with fewer words has its whole sequence as one shingle; null
    and blank texts have none.
    """
    some: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode().lower()
        if some and size + len(raw) > BLOCK:
            yield from _block_sets(some, width)
            some, size = [], 0
        some.append(raw)
        size += len(raw) + 1
    if some:
        yield from _block_sets(some, width)
