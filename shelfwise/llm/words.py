"""Words and word shingles of whole texts, for code that runs inside tasks.

A word is a run of characters other than space and the ASCII controls 9 to 13;
``A`` to ``Z`` are lower-cased.  ``bytes.split`` and ``bytes.lower`` do exactly
that on UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

PIECE_BYTES = 1 << 18
_TABLE_SIZE = 5 * PIECE_BYTES
_BASE = 0x9E3779B97F4A7C15
BLANKS = b" \t\n\r\x0b\x0c"


def word_pieces(text: str | None, overlap: int = 0,
                piece_bytes: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The text's words in bounded lists that together cover all of it.

    Every list after the first starts with the ``overlap`` words before it, so
    windows of ``overlap + 1`` words are each seen exactly once.  Only a text
    of fewer words than that yields a shorter list; one without words none.
    """
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    words: list[bytes] = []
    start, fresh = 0, False
    while start < len(data):
        end = start + piece_bytes
        while end < len(data) and data[end] not in BLANKS:
            end += 1
        new = data[start:end].split()
        words, start, fresh = words + new, end, fresh or bool(new)
        if fresh and (len(words) > overlap or start >= len(data)):
            yield words
            words, fresh = words[len(words) - overlap:] if overlap else [], False


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(_TABLE_SIZE, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def hash_of(window: bytes) -> int:
    """The hash that ``Windows`` computes for all its windows at once."""
    value = 0
    for code in reversed(window):
        value = (value * _BASE + code) % (1 << 64)
    return int(mixed(np.array([value], np.uint64))[0])


class Windows:
    """Every run of ``width`` words in a list of at least that many: hashes, and text on demand."""

    def __init__(self, words: list[bytes], width: int = 1):
        self.joined = b" ".join(words)
        codes = np.frombuffer(self.joined + b" ", np.uint8)
        ends = np.flatnonzero(codes == 32)
        self.starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends) - width + 1]
        self.ends = ends[width - 1:]
        if len(codes) > _TABLE_SIZE:
            self.hashes = np.fromiter(map(hash_of, map(self.text, range(len(self.ends)))), np.uint64, len(self.ends))
            return
        power, inverse = _powers()
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * power[:len(codes)], out=sums[1:])
        self.hashes = mixed((sums[self.ends] - sums[self.starts]) * inverse[self.starts])

    def text(self, i: int) -> bytes:
        return self.joined[self.starts[i]:self.ends[i]]
