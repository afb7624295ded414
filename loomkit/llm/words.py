"""Words of many texts at once, as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def byte_set(chars: bytes) -> np.ndarray:
    """A table that tells for each byte whether it is one of ``chars``."""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


WHITE = byte_set(b" \t\n\x0b\f\r")
# What a byte adds to the hash of its word, by its place in the word; capitals count as small letters.
_ADDED = np.random.default_rng(7).integers(0, 2**64, (64, 256), dtype=np.uint64)
_ADDED[:, ord("A") : ord("Z") + 1] = _ADDED[:, ord("a") : ord("z") + 1]


class Words(NamedTuple):
    """The words of several texts end to end. ``first`` has each text's first word, and the total."""

    first: np.ndarray
    hashes: np.ndarray
    raw: np.ndarray
    starts: np.ndarray  # of each word's first and last counted byte in ``raw``
    lasts: np.ndarray
    counted: np.ndarray  # bytes per word

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def read_words(texts: Sequence[str | None], counted: np.ndarray = ~WHITE) -> Words:
    """Words between white space, hashed over their ``counted`` bytes; words without any are left out."""
    parts = [(text or "").encode("utf-8", "replace") for text in texts]
    raw = np.frombuffer(b" ".join([b"", *parts, b""]), dtype=np.uint8)
    inside = ~WHITE[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    kept = counted[raw]
    total = np.cumsum(kept)
    sizes = total[ends - 1] - total[starts - 1]
    starts, sizes = starts[sizes > 0], sizes[sizes > 0]
    at = np.flatnonzero(kept)
    offsets = np.cumsum(sizes) - sizes
    place = np.arange(len(at)) - np.repeat(offsets, sizes)
    added = _ADDED[place & 63, raw[at]]
    if len(sizes) and sizes.max() > 64:
        added *= (2 * (place >> 6) + 1).astype(np.uint64)
    hashes = np.add.reduceat(added, offsets) if len(offsets) else np.empty(0, np.uint64)
    text_starts = np.cumsum([1, *[len(part) + 1 for part in parts]])
    return Words(np.searchsorted(starts, text_starts), hashes, raw, at[offsets], at[offsets + sizes - 1], sizes)


def mix(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One hash per row over columns of hashes."""
    total = np.uint64(0)
    for column in columns:
        total = (total ^ column) * _FACTOR
        total ^= total >> np.uint64(32)
    return total


def portions(texts: Sequence[str | None], size: int = 1_000_000) -> Iterator[slice]:
    """Slices of whole ``texts`` of about ``size`` characters, or one longer text, to bound memory."""
    start = held = 0
    for at, text in enumerate(texts):
        if at > start and held + len(text or "") > size:
            yield slice(start, at)
            start, held = at, 0
        held += len(text or "")
    if start < len(texts):
        yield slice(start, len(texts))
