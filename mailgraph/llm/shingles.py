"""Word shingles of whole texts as sets of 64-bit hashes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

from mailgraph.llm.memo import Memo

MEMO_BYTES = 64 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case and every other character as it is."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def runs(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` codes; fewer codes are one run, none have none."""
    size = min(size, len(codes))
    if not size:
        return codes
    n = len(codes) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = total * _FACTOR + codes[i : i + n]
    return mix(total)


class Shingler:
    """Hashes runs of ``size`` words and remembers the hashes of common words."""

    def __init__(self, size: int = 5):
        self.size = size
        self.hashes = Memo(xxhash.xxh64_intdigest, MEMO_BYTES)

    def codes(self, tokens: list[bytes]) -> np.ndarray:
        """A hash for each word."""
        return np.fromiter(map(self.hashes.__getitem__, tokens), np.uint64, len(tokens))

    def sequence(self, tokens: list[bytes]) -> np.ndarray:
        """The shingles in order. Fewer words than a shingle has are one shingle, no words none."""
        return runs(self.codes(tokens), self.size)

    def distinct(self, text: str | None) -> np.ndarray:
        """The text's set of shingles, sorted."""
        return np.unique(self.sequence(words(text)))


@lru_cache(maxsize=2)
def shingler(size: int = 5) -> Shingler:
    """One shingler for each worker process, so what it remembers serves all its tasks."""
    return Shingler(size)
