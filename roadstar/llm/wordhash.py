"""64-bit hashes of the words of a text and of runs of words, computed with array operations."""

from __future__ import annotations

import numpy as np

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse
SEGMENT = 1 << 17


class _Powers:
    """Powers of ``BASE`` and of its inverse modulo 2**64, as many as asked for."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << n.bit_length()
            for name, factor in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                factors = np.full(size, factor, np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))
        return self.up[:n], self.down[:n]


POWERS = _Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Weighted sums that ``span_hashes`` takes differences of."""
    up, _ = POWERS.upto(len(values) + 1)
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[: len(values)], dtype=np.uint64)))


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the values in each span [start, end); it depends on nothing outside the span."""
    _, down = POWERS.upto(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of UTF-8 bytes begin and end; ASCII white space separates them."""
    edges = np.diff(np.concatenate(([True], SPACES[data], [True])).astype(np.int8))
    return np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and where it begins.

    Long texts are worked through in segments that end between words, so memory
    stays within a small multiple of the text.
    """
    hashes, places, at = [], [], 0
    while at < len(text):
        end = min(at + SEGMENT, len(text))
        while end < len(text) and not SPACES[text[end]]:
            end += 1
        data = np.frombuffer(text, np.uint8, end - at, at)
        starts, ends = word_bounds(data)
        hashes.append(span_hashes(prefix_sums(data.astype(np.uint64) + np.uint64(1)), starts, ends))
        places.append(starts + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(places)
