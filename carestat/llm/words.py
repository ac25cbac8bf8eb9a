"""Words of whole texts inside Python tasks: splitting, 64-bit hashes and shingles.

A word is a run of bytes other than the six ASCII white-space characters; only A-Z are
lower-cased. Working on UTF-8 bytes gives exactly that and skips decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Distinct words whose hashes a task remembers; the memory is emptied when it is full.
REMEMBERED = 300_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_FINAL = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


class WordHashes(dict):
    """Maps a word (bytes) to its 64-bit hash, remembering the words it has seen."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: bytes | None) -> np.ndarray:
        """Hashes of the lower-cased words of a text, in order."""
        words = text.lower().split() if text else []
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values."""
    values = (values ^ (values >> _HALF)) * _FINAL
    return values ^ (values >> _HALF)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; a shorter text is one run, an empty one none."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    count = len(hashes) - size + 1
    mixed = hashes[:count]
    for i in range(1, size):
        mixed = scramble(mixed) * _STEP + hashes[i : i + count]
    return scramble(mixed)


def texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes | None]:
    """The texts of a batch as UTF-8 bytes, one at a time."""
    return (value.as_py() for value in batch.column(column).cast(pa.binary()))
