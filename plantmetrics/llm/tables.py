"""Tables of a fixed size that all tasks fill together: each task fills its own, then equal pieces are merged."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Entries in one piece.
PIECE = 1 << 16
PIECES = "piece int, entries binary"


def in_slices(frames: Iterator[pd.DataFrame], rows: int = 1_000) -> Iterator[pd.DataFrame]:
    """The same rows, few at a time, so that what is derived from them never fills a task's memory."""
    for frame in frames:
        for at in range(0, len(frame), rows):
            yield frame.iloc[at:at + rows]


def merged(pieces: DataFrame, start: Callable[[], np.ndarray], add: Callable[[np.ndarray, bytes], None],
           finish: Callable[[np.ndarray], np.ndarray]) -> dict[int, bytes]:
    """Merge all rows (``piece``, ``entries``) of each piece: ``start`` empty, ``add`` each, then ``finish``.

    The result reaches the driver, so its size must not depend on the data.
    """

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, table = None, None
        for frame in frames:
            for piece, entries in zip(frame["piece"], frame["entries"]):
                if piece != current:
                    if current is not None:
                        yield pd.DataFrame({"piece": [current], "entries": [finish(table).tobytes()]})
                    current, table = piece, start()
                add(table, entries)
        if current is not None:
            yield pd.DataFrame({"piece": [current], "entries": [finish(table).tobytes()]})

    # Sorted, so that a task holds one piece at a time, however many it gets.
    found = pieces.repartition("piece").sortWithinPartitions("piece").mapInPandas(merge, PIECES)
    return {row["piece"]: bytes(row["entries"]) for row in found.collect()}


def bucket_counts(hashes: DataFrame, size: int, of: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
    """How many of the hashes that ``of`` finds in the rows fall into each of ``size`` buckets.

    For ranking only: a bucket counts at most 255 from each task and 65,535 in all.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(size, np.int32)
        for frame in in_slices(frames):
            np.add.at(table, (of(frame) % np.uint64(size)).astype(np.int64), 1)
        if table.any():
            parts = np.minimum(table, 255).astype(np.uint8).reshape(-1, PIECE)
            yield pd.DataFrame({"piece": range(len(parts)), "entries": [part.tobytes() for part in parts]})

    def add(table: np.ndarray, entries: bytes) -> None:
        table += np.frombuffer(entries, np.uint8)

    found = merged(hashes.mapInPandas(count, PIECES), lambda: np.zeros(PIECE, np.int64), add, lambda t: np.minimum(t, 65_535).astype(np.uint16))
    out = np.zeros(size, np.uint16)
    for piece, counts in found.items():
        out[piece * PIECE:(piece + 1) * PIECE] = np.frombuffer(counts, np.uint16)
    return out


def _packed(places: np.ndarray) -> bytes:
    """Ascending numbers as gaps, all low bytes first, which compresses to little more than a byte each."""
    return np.diff(places, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(entries: bytes) -> np.ndarray:
    gaps = np.frombuffer(entries, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
    return np.cumsum(gaps, dtype=np.int64)


def bucket_repeats(hashes: DataFrame, size: int, of: Callable[[pd.DataFrame], np.ndarray], at_once: int = 1 << 22) -> np.ndarray:
    """One bit for each of ``size`` buckets, set where two or more of the hashes fall into it.

    A task passes its hashes on whenever it holds ``at_once`` of them, so its memory doesn't grow with its rows.
    """
    width = 8 * PIECE

    def pieces(held: list[np.ndarray]) -> pd.DataFrame:
        buckets = np.sort(np.concatenate(held))
        # Two of a kind say as much as more of them.
        keep = np.ones(len(buckets), bool)
        keep[2:] = buckets[2:] != buckets[:-2]
        buckets = buckets[keep]
        ends = np.searchsorted(buckets, np.arange(0, size + 1, width, dtype=np.int64))
        places = buckets % np.uint32(width)
        found = [(piece, _packed(places[a:b])) for piece, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
        return pd.DataFrame(found, columns=["piece", "entries"])

    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for frame in in_slices(frames):
            held.append((of(frame) % np.uint64(size)).astype(np.uint32))
            n += len(held[-1])
            if n >= at_once:
                yield pieces(held)
                held, n = [], 0
        if n:
            yield pieces(held)

    def add(table: np.ndarray, entries: bytes) -> None:
        places = _unpacked(entries)
        once, twice = table
        twice[places[once[places]]] = True
        twice[places[1:][places[1:] == places[:-1]]] = True
        once[places] = True

    found = merged(hashes.mapInPandas(mark, PIECES), lambda: np.zeros((2, width), bool), add, lambda t: np.packbits(t[1]))
    out = np.zeros(size // 8, np.uint8)
    for piece, bits in found.items():
        out[piece * PIECE:(piece + 1) * PIECE] = np.frombuffer(bits, np.uint8)
    return out


def is_repeated(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bucket of each hash is marked in ``bits``."""
    bucket = hashes % np.uint64(8 * len(bits))
    return (bits[(bucket >> np.uint64(3)).astype(np.int64)] >> (np.uint8(7) - (bucket & np.uint64(7)).astype(np.uint8))) & 1 == 1
