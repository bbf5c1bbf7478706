"""Hashes of the words of many texts at once, and of runs of consecutive words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

CHUNK_BYTES = 2_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@cache
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word in the bytes of some texts."""
    codes = np.frombuffer(data, np.uint8)
    word = np.concatenate([[False], IS_WORD[codes], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(21, len(codes).bit_length())
    # A word is a polynomial in its bytes; running sums give all of them at once.
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * _powers(int(BASE), size)[:len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(int(INVERSE), size)[starts]), starts


def word_hashes(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text the 64-bit hashes of its words; none for a NULL text."""
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        chunk.append((text or "").encode())
        size += len(chunk[-1]) + 1
        if size >= CHUNK_BYTES:
            yield from _by_text(chunk)
            chunk, size = [], 0
    yield from _by_text(chunk)


def _by_text(chunk: list[bytes]) -> list[np.ndarray]:
    if not chunk:
        return []
    hashes, starts = _hash_words(b"\n".join(chunk))
    return np.split(hashes, np.searchsorted(starts, np.cumsum([len(t) + 1 for t in chunk[:-1]])))


def runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; shorter texts have none."""
    count = len(words) - width + 1
    if count <= 0:
        return words[:0]
    value = words[:count].copy()
    for i in range(1, width):
        value = value * BASE + words[i:i + count]
    return mixed(value)
