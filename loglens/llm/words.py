"""Words of texts as 64-bit hashes in numpy arrays, for code that runs in tasks."""

from __future__ import annotations

import numpy as np
import xxhash

_WORDS_KEPT = 500_000


class WordHashes(dict):
    """64-bit hash of each word, remembered for words seen before."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _WORDS_KEPT:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def hashed_words(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Hashes of a text's words in order, A-Z in lower case. Words are runs of characters other
    than the six ASCII white-space characters."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(hashes.__getitem__, found), "u8", len(found))


def first_of_each(ordered: np.ndarray) -> np.ndarray:
    """Positions in sorted values where a new value begins."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)])


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and how often each occurs."""
    ordered = np.sort(values)
    first = first_of_each(ordered)
    return ordered[first], np.diff(first, append=len(ordered))


def placed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and each value's place among them."""
    order = np.argsort(values)
    ordered = values[order]
    first = first_of_each(ordered)
    places = np.empty(len(values), "u4")
    places[order] = np.repeat(np.arange(len(first), dtype="u4"), np.diff(first, append=len(ordered)))
    return ordered[first], places
