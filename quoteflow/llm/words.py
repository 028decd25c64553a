"""Words of a text as numbers, for the jobs that run inside tasks.

A word is a maximal run of bytes other than the six ASCII white-space
characters, which is what ``bytes.split`` returns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

REMEMBERED = 500_000


class WordHashes(dict):
    """64-bit hash of each word, remembered for at most ``REMEMBERED`` words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for every run of ``size`` word hashes, in text order."""
    n = len(words) - size + 1
    if n <= 0:
        return words[:0]
    out = words[:n].copy()
    for k in range(1, size):
        out ^= out >> np.uint64(29)
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += words[k : k + n]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = 4_000_000) -> Iterator[tuple[int, int, list[bytes]]]:
    """``(first row, end row, texts)`` of slices of about ``size`` bytes; a null text is empty.

    Memory in a task then follows the slice, or the longest single text.
    """
    texts = batch.column(column)
    start, held, room = 0, [], 0
    for row in range(batch.num_rows):
        text = texts[row].as_py() or b""
        held.append(text)
        room += len(text)
        if room >= size:
            yield start, row + 1, held
            start, held, room = row + 1, [], 0
    if held:
        yield start, batch.num_rows, held
