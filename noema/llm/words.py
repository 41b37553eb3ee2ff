"""Words of whole texts as bytes, their hashes, and hashes of every run of k words."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

# Odd multiplier of the rolling hash, which works modulo 2**64.
BASE = 0x9E3779B97F4A7C15


class WordHashes(dict):
    """64-bit hashes of words, remembered for the words met first."""

    def __init__(self, room: int = 300_000):
        super().__init__()
        self.room = room

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.room:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def run_hashes(hashes: np.ndarray, lengths: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every run of ``k`` words that stays inside one text.

    ``hashes`` holds the word hashes of several texts in a row, ``lengths`` their numbers of
    words. Returns, for each run, its hash, the index of its text, and its first word's
    position in ``hashes``. Differences of prefix sums give all runs at once.
    """
    lengths = np.asarray(lengths, np.int64)
    count = np.maximum(lengths - k + 1, 0)
    text = np.repeat(np.arange(len(lengths)), count)
    if not len(text):
        return np.empty(0, np.uint64), text, text
    size = 1 << int(len(hashes)).bit_length()
    up, down = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * down[: len(hashes)], out=total[1:])
    start = np.arange(len(text)) + np.repeat(np.cumsum(lengths) - lengths - np.cumsum(count) + count, count)
    return mix((total[start + k] - total[start]) * up[start]), text, start


def covered(starts: np.ndarray, k: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a run of ``k`` words beginning at one of ``starts``."""
    edge = np.zeros(size + 1, np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + k, size), -1)
    return np.cumsum(edge[:-1]) > 0
