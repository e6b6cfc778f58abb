"""Texts as numbers of their words, in blocks that fit into a task's memory.

A word starts at a blank that follows another character and reaches to the next
such blank, so the words of a text joined are the text.  Tokenizers that attach
blanks to what follows them never form a token across such a place, and equal
words have equal tokens wherever they stand.  A block lists its distinct words
once, the most frequent first, and holds each text as packed word numbers.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_CHARS = 1 << 25
PIECE_CHARS = 1 << 18
CHUNK = 1 << 18
LEVEL = 9
_CUT = re.compile(r"(?<=\S)(?= \s*\S)")
_SIZE = 8


def words_of(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[list[str]]:
    """The words of a text, in lists of bounded length."""
    start = 0
    while start < len(text):
        cut = _CUT.search(text, start + piece_chars)
        end = cut.start() if cut else len(text)
        yield _CUT.split(text[start:end])
        start = end


def packed(numbers: np.ndarray) -> bytes:
    """Small numbers below 2**28 in few bytes: seven bits each, the highest bit set before more."""
    out = []
    for start in range(0, len(numbers), CHUNK):
        some = numbers[start:start + CHUNK].astype(np.uint32)
        parts = np.stack([some >> np.uint32(7 * i) for i in range(4)], axis=1)
        more = np.pad(parts[:, 1:] > 0, ((0, 0), (0, 1)))
        used = np.pad(more[:, :-1], ((0, 0), (1, 0)), constant_values=True)
        out.append(((parts & np.uint32(127)) | (more * np.uint32(128))).astype(np.uint8)[used].tobytes())
    return b"".join(out)


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that :func:`packed` was given."""
    out, start = [np.zeros(0, np.int32)], 0
    while start < len(data):
        end = min(start + CHUNK, len(data))
        while data[end - 1] > 127:
            end += 1
        codes = np.frombuffer(data, np.uint8, end - start, start).astype(np.int32)
        starts = np.flatnonzero(np.append(True, codes[:-1] < 128))
        place = np.arange(len(codes), dtype=np.int32) - np.repeat(starts, np.diff(starts, append=len(codes))).astype(np.int32)
        out.append(np.add.reduceat((codes & 127) << (7 * place), starts).astype(np.int32))
        start = end
    return np.concatenate(out)


def squeezed(data: bytes) -> bytes:
    """Compressed bytes behind their size."""
    return len(data).to_bytes(_SIZE, "little") + pa.Codec("zstd", LEVEL).compress(data, asbytes=True)


def unsqueezed(data: bytes) -> bytes:
    size = int.from_bytes(data[:_SIZE], "little")
    return pa.decompress(data[_SIZE:], decompressed_size=size, codec="zstd", asbytes=True) if size else b""


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with these starts and lengths, one behind the other."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class WordBlock:
    """Texts and their distinct words."""

    def __init__(self) -> None:
        self._codes: defaultdict[str, int] = defaultdict()
        self._codes.default_factory = self._codes.__len__
        self._texts: list[np.ndarray] = []
        self.rows: list[object] = []
        self.chars = 0

    def add(self, row: object, text: str, whole: bool = False) -> None:
        """Add a text, as a single word if it is to stay ``whole``."""
        parts = [np.fromiter(map(self._codes.__getitem__, words), np.uint32, len(words))
                 for words in ([[text]] if whole and text else words_of(text))]
        self._texts.append(np.concatenate(parts) if parts else np.zeros(0, np.uint32))
        self.rows.append(row)
        self.chars += len(text)

    def finish(self, route: Callable[[str], int] = len) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Distinct words by falling frequency, how often each occurs, and all texts' sizes and words as numbers.

        Among equally frequent words those of a ``route`` stand together in
        alphabetical order, which makes them short when compressed.
        """
        sizes = np.array([len(text) for text in self._texts], np.int64)
        codes = np.concatenate(self._texts)
        self._texts.clear()
        words = sorted(self._codes)
        code = np.fromiter(map(self._codes.__getitem__, words), np.int64, len(words))
        self._codes.clear()
        counts = np.bincount(codes, minlength=len(words))[code]
        order = np.lexsort((np.fromiter(map(route, words), np.int64, len(words)), -counts))
        rank = np.empty(len(order), np.int32)
        rank[code[order]] = np.arange(len(order), dtype=np.int32)
        return [words[i] for i in order], counts[order], sizes, rank[codes]


def word_blocks(rows: Iterator[tuple[object, str]], block_chars: int = BLOCK_CHARS,
                whole: bool = False) -> Iterator[WordBlock]:
    """Blocks of about ``block_chars`` characters; a longer text has one of its own."""
    block = WordBlock()
    for row, text in rows:
        if block.rows and block.chars + len(text) > block_chars:
            yield block
            block = WordBlock()
        block.add(row, text, whole)
    if block.rows:
        yield block
