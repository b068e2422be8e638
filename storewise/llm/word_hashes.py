"""64-bit hashes of all words of many texts at once."""

from __future__ import annotations

import numpy as np

#: Bytes that separate words: space and ASCII tab to carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
#: A random number for each byte at each of 64 places; a word's hash is their sum.
_PLACES = np.random.default_rng(20).integers(0, 2**64, (64, 256), np.uint64)


def lower_bytes(text: str | None) -> bytes:
    """UTF-8 with A-Z in lower case; null as empty."""
    return (text or "").encode("utf-8", "replace").lower()


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Hash, text number, start and end of every word, and the joined bytes that these refer to."""
    joined = b"\n".join([*texts, b""])
    codes = np.frombuffer(joined, np.uint8)
    inside = ~_SPACE[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    length = ends - starts
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts, ends, joined
    first = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(first, length)
    values = _PLACES.reshape(-1)[(place & 63) << 8 | codes[inside]]
    if length.max() > 64:  # bytes 64 places apart must not be exchangeable
        values = values * (2 * (place >> 6) + 1).astype(np.uint64)
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    return np.add.reduceat(values, first), owner, starts, ends, joined


def earlier_copies(elements: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How many equal elements of the same text stand before each element."""
    apart = elements ^ (owner.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(apart, kind="stable")
    ordered = apart[order]
    start = np.maximum.accumulate(np.where(np.diff(ordered, prepend=~ordered[:1]) != 0, np.arange(len(order)), 0))
    copies = np.empty(len(order), np.int64)
    copies[order] = np.arange(len(order)) - start
    return copies
