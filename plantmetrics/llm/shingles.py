"""Word shingles of a text as sorted 64-bit hashes, computed over whole byte arrays."""

from __future__ import annotations

import numpy as np

# Odd 64-bit base of the polynomial hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


class _Powers:
    """Powers of the base and of its inverse, grown to the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def run_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` neighbouring words, in order."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    # One more separator than words, so run i spans ends[i] .. ends[i + size].
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(data == 32)
    up, down = _powers.to(len(data))
    # sums[j] hashes data[:j + 1]; a difference times the inverse power hashes the run alone.
    sums = np.add.accumulate((data.astype(np.uint64) + np.uint64(1)) * up)
    runs = (sums[ends[size:]] - sums[ends[:-size]]) * down[ends[:-size]]
    runs ^= runs >> np.uint64(32)
    runs *= _MIX
    runs ^= runs >> np.uint64(29)
    return runs


def shingle_hashes(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``size`` words.

    Words are separated by ASCII white space and A-Z count as a-z.  A text of
    fewer words has one shingle, the whole sequence; a text without words has
    none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.unique(run_hashes(words, min(size, len(words)))) if words else np.empty(0, np.uint64)
