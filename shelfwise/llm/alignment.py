"""Align the tokens that two tokenizers make of the same texts.

Tokenizer A is a byte-level BPE, B a sentence-piece model.  Places where tokens of
both end cut a text into groups; tokens of a group whose bytes overlap are linked.
A pair of ids is the better a translation, the more links hold it corpus-wide.

Most groups are one token on either side with the same bytes.  For those, an array
from A's ids to B's ids of equal bytes is computed beforehand, and they are counted
in vectors as long as the vocabulary.  Only the other links' pairs are shuffled.

Tokens of neither tokenizer cross from a word to the next (see :mod:`word_blocks`),
so each block of texts encodes and aligns every distinct word once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import column, stored
from shelfwise.llm.word_blocks import packed, squeezed, unpacked, unsqueezed, word_blocks

BLOCK_CHARS = 14_000_000
PART_ROWS = 256
BATCH_WORDS = 4096
_SHIFT = np.int64(32)
_FIELDS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


@dataclass(frozen=True)
class Pair:
    """Two tokenizers by the contents of their files: A's JSON, B's model."""

    a: str
    b: bytes

    @classmethod
    def read(cls, a_path: str, b_path: str) -> Pair:
        with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
            return cls(a.read(), b.read())

    def __reduce__(self):
        return Pair, (self.a, self.b)

    @cached_property
    def _a(self):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        found = Tokenizer.from_str(self.a)
        found.encode_special_tokens = True
        return found

    @cached_property
    def _b(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.b)

    @cached_property
    def a_bytes(self) -> list[bytes]:
        """Bytes of A's tokens.  Its alphabet writes visible Latin-1 characters as themselves, other bytes from 256 on."""
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [code for code in range(256) if code not in shown]
        code = {chr(c): c for c in shown} | {chr(256 + i): c for i, c in enumerate(hidden)}
        vocabulary = json.loads(self.a)["model"]["vocab"]
        out = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            out[number] = bytes(code[c] for c in token) if all(c in code for c in token) else token.encode()
        return out

    @cached_property
    def b_bytes(self) -> list[bytes]:
        """Bytes of B's pieces, with their blank sign as a blank."""
        pieces = [(self._b.id_to_piece(i), self._b.is_byte(i)) for i in range(self._b.get_piece_size())]
        return [bytes([int(piece[3:5], 16)]) if byte else piece.replace("▁", " ").encode() for piece, byte in pieces]

    @cached_property
    def crosses_words(self) -> bool:
        """Whether a piece of B goes on behind a blank, so that texts can't be encoded by word."""
        return any(b" " in piece.strip(b" ") or piece.rstrip(b" ") != piece and piece.strip(b" ") for piece in self.b_bytes)

    @cached_property
    def same(self) -> np.ndarray:
        """For each id of A the id of B with equal bytes, or -1."""
        found = {piece: number for number, piece in reversed([*enumerate(self.b_bytes)])}
        return np.array([found.get(token, -1) for token in self.a_bytes], np.int64)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A's and B's ids of words that begin with a blank, and how many each word has.

        A word has none where either tokenizer changes its bytes.
        """
        parts = []
        for i in range(0, len(words), BATCH_WORDS):
            some, ids_a, ids_b = words[i:i + BATCH_WORDS], [], []
            for word, a, b in zip(some, self._a.encode_batch_fast(some, add_special_tokens=False),
                                  self._b.encode([w[1:] for w in some], num_threads=1), strict=True):
                a = a.ids
                fits = word.encode() == b"".join([self.a_bytes[t] for t in a]) == b"".join([self.b_bytes[t] for t in b])
                ids_a.append(a if fits else [])
                ids_b.append(b if fits else [])
            parts.append((*_flat(ids_a), *_flat(ids_b)))
        return tuple(map(np.concatenate, zip(*parts, strict=True))) if parts else (np.zeros(0, np.int64),) * 4


@lru_cache(maxsize=1)
def _loaded(a: str, b: bytes) -> Pair:
    return Pair(a, b)


class Links:
    """Groups and links of words, given one behind the other by their ids."""

    def __init__(self, pair: Pair, a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray):
        length_a, length_b = _lengths(pair)
        ends_a, ends_b = np.cumsum(length_a[a]), np.cumsum(length_b[b])
        self.common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        ends = np.union1d(ends_a, ends_b)
        self.a, self.b = a[np.searchsorted(ends_a, ends)], b[np.searchsorted(ends_b, ends)]
        word_ends = np.concatenate([[0], ends_a])[np.cumsum(a_sizes)]
        self.per_word = np.diff(np.searchsorted(ends, word_ends, side="right"), prepend=0)
        self.groups_per_word = np.diff(np.searchsorted(self.common, word_ends, side="right"), prepend=0)
        self.a_group, self.b_group = np.searchsorted(self.common, ends_a), np.searchsorted(self.common, ends_b)
        group = np.searchsorted(self.common, ends)
        alone = np.bincount(group, minlength=len(self.common)) == 1
        self.regular = alone[group] & (pair.same[self.a] == self.b)
        self.pairs = (self.a << _SHIFT) | self.b


@lru_cache(maxsize=1)
def _lengths(pair: Pair) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.array([len(t) for t in table], np.int64) for table in (pair.a_bytes, pair.b_bytes))


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter((i for some in lists for i in some), np.int64, int(sizes.sum())), sizes


def _pack(numbers: np.ndarray) -> bytes:
    return squeezed(packed(numbers))


def _numbers(data: pa.Scalar) -> np.ndarray:
    return unpacked(unsqueezed(data.as_py()))


def _align(batches: Iterator[pa.RecordBatch], pair: Pair) -> Iterator[pa.RecordBatch]:
    """A row for every block: its texts, its words' ids and the counts of its links."""
    base = TaskContext.get().partitionId() << 32
    pair, kind = _loaded(pair.a, pair.b), pa.null()

    def rows() -> Iterator[tuple[object, str]]:
        nonlocal kind
        for batch in batches:
            kind = batch.column(0).type
            for row, text in zip(*batch.columns, strict=True):
                text = text.as_py()
                yield row.as_py(), " " + text if text else ""

    for number, block in enumerate(word_blocks(rows(), BLOCK_CHARS, pair.crosses_words), base):
        words, counts, sizes, texts = block.finish()
        a, a_sizes, b, b_sizes = pair.encode(words)
        links = Links(pair, a, b, a_sizes, b_sizes)
        weight = np.repeat(counts, links.per_word)
        regular = np.bincount(links.a[links.regular], weights=weight[links.regular], minlength=len(pair.same)).astype(np.int64)
        others, at = np.unique(links.pairs[~links.regular], return_inverse=True)
        n = np.bincount(at, weights=weight[~links.regular], minlength=len(others)).astype(np.int64)
        row = {"block": ([number], pa.int64()), "keys": ([block.rows], pa.list_(kind)),
               "sizes": ([_pack(sizes)], pa.binary()),
               "numbers": ([_pack(texts)], pa.binary()),
               "a": ([_pack(a)], pa.binary()), "b": ([_pack(b)], pa.binary()),
               "a_sizes": ([_pack(a_sizes)], pa.binary()), "b_sizes": ([_pack(b_sizes)], pa.binary()),
               "regular": ([regular], pa.list_(pa.int64())), "pairs": ([others], pa.list_(pa.int64())),
               "pair_counts": ([n], pa.list_(pa.int64()))}
        yield pa.RecordBatch.from_arrays([pa.array(*x) for x in row.values()], names=[*row])


def _sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the vectors of a task and give their non-zero places."""
    total: np.ndarray | None = None
    for batch in batches:
        for row in batch.column(0):
            some = row.values.to_numpy()
            total = some + (0 if total is None else total)
    if total is not None:
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["a", "n"])


def _group_texts(links: Links, a: np.ndarray, b: np.ndarray) -> list[str]:
    """Every word's groups as text, such as ``7,9|4;3|5``."""
    out, word_ends = [], np.cumsum(links.groups_per_word)
    for i in range(0, len(word_ends), BATCH_WORDS):
        ends = word_ends[i:i + BATCH_WORDS].tolist()
        first = int(word_ends[i - 1]) if i else 0
        sides = []
        for ids, group in ((a, links.a_group), (b, links.b_group)):
            tokens = slice(*np.searchsorted(group, [first, ends[-1]]))
            side = [""] * (ends[-1] - first)
            for number, at in zip(ids[tokens].tolist(), (group[tokens] - first).tolist(), strict=True):
                side[at] = f"{side[at]},{number}" if side[at] else str(number)
            sides.append(side)
        groups = [f"{x}|{y}" for x, y in zip(*sides, strict=True)]
        out += [";".join(groups[j - first:k - first]) for j, k in zip([first, *ends[:-1]], ends, strict=True)]
    return out


def _measure(blocks: pa.Table, counts: pa.Table, pair: Pair, regular: np.ndarray, best: np.ndarray) -> pa.Table:
    """Groups and link counts of a block's texts."""
    pair = _loaded(pair.a, pair.b)
    row = {name: blocks[name][0] for name in blocks.column_names}
    a, b, a_sizes, b_sizes = (_numbers(row[name]) for name in ("a", "b", "a_sizes", "b_sizes"))
    links = Links(pair, a, b, a_sizes, b_sizes)
    n = regular[links.a]
    codes, totals = (counts[name].to_numpy() for name in ("pair", "n"))
    order = np.argsort(codes)
    others = ~links.regular
    n[others] = totals[order][np.searchsorted(codes[order], links.pairs[others])]

    def by_word(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[np.cumsum(links.per_word)], prepend=0)

    values = np.stack([a_sizes, b_sizes, links.groups_per_word, links.per_word, by_word(n == best[links.b]), by_word(n)], axis=1)
    groups, changed = _group_texts(links, a, b), a_sizes == 0
    ends = np.cumsum(_numbers(row["sizes"])).tolist()
    words, sums, out = _numbers(row["numbers"]), np.zeros((len(ends), len(_FIELDS)), np.int64), []
    for i in range(0, len(ends), PART_ROWS):
        part = [""] * len(ends[i:i + PART_ROWS])
        for j in range(len(part)):
            some = words[ends[i + j - 1] if i + j else 0:ends[i + j]]
            if len(some) and not changed[some].any():
                sums[i + j] = values[some].sum(axis=0)
                part[j] = ";".join([groups[w] for w in some.tolist()])
        out.append(pa.array(part, pa.string()))
    return pa.table([row["keys"].values, *sums.T, pa.chunked_array(out)], names=["key", *_FIELDS, "groups"])


def align_tokens(docs: DataFrame, pair: Pair, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups and links of every text, with its links' corpus-wide counts.

    ``groups`` lists them in order as ``a-ids|b-ids``, divided by semicolons.
    ``n_best`` counts links that occur as often as any with their id of B,
    ``count_sum`` adds up all links' counts.  B puts a blank before the text, so A
    is given one too.  Null and empty texts, and those whose bytes a tokenizer
    changes, have no groups and zeros.  Every row has a result, also with a null
    or repeated key; other columns don't matter.
    """
    kind = docs.schema[key].dataType.simpleString()
    blocks = stored(docs.select(column(key), column(text).cast("string")).mapInArrow(
        lambda batches: _align(batches, pair),
        f"block long, keys array<{kind}>, sizes binary, numbers binary, a binary, b binary, a_sizes binary, "
        "b_sizes binary, regular array<long>, pairs array<long>, pair_counts array<long>"), "aligned")
    same = pair.same
    regular = np.zeros(len(same), np.int64)
    for a, n in blocks.select("regular").mapInArrow(_sum_vectors, "a long, n long").groupBy("a").agg(F.sum("n")).collect():
        regular[a] = n
    used = np.flatnonzero(regular)
    once = docs.sparkSession.createDataFrame(
        pa.table({"pair": (used << _SHIFT) | same[used], "n": regular[used]}), "pair long, n long")
    asked = blocks.select("block", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("pair_counts").alias("n"))))
    totals = stored(asked.select("pair", "n").unionByName(once).groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    best = np.zeros(len(pair.b_bytes), np.int64)
    for b, n in totals.groupBy(F.col("pair").bitwiseAND((1 << 32) - 1).alias("b")).agg(F.max("n")).collect():
        best[b] = n
    # A pair of equal bytes can also be linked within irregular groups.
    for a, n in totals.join(F.broadcast(once.select("pair")), "pair").select(F.shiftright("pair", 32), "n").collect():
        regular[a] = n
    found = asked.select(F.col("block").alias("of"), "pair").join(totals, "pair")
    texts = blocks.drop("regular", "pairs", "pair_counts")
    return texts.groupBy("block").cogroup(found.groupBy("of")).applyInArrow(
        lambda left, right: _measure(left, right, pair, regular, best),
        f"key {kind}, {', '.join(f'{name} long' for name in _FIELDS)}, groups string").withColumnRenamed("key", key)
