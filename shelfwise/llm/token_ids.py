"""Byte-level BPE encoding of whole texts, and decoding.

Texts are divided into words (see :mod:`word_blocks`).  Blocks of texts list their
distinct words, which are dealt out over the cluster by hash, so that each word
is encoded in one place and, as a rule, once.  Its ids go back to the blocks that
asked for it, where the texts are put together again by position.  However often
a word occurs, it travels once per block.

Ids are stored as unsigned 32-bit numbers, little-endian, as training readers
map them.  Decoding joins them with the vocabulary's table of token bytes.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfwise.llm.storage import column, stored
from shelfwise.llm.word_blocks import gathered, packed, squeezed, unpacked, unsqueezed, word_blocks

#: What a token may cover: a contraction's end, letters, digits or other characters behind at most one blank, or blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_WORDS = 1 << 19
PIECE_WORDS = 1 << 17
PART_ROWS = 256
_BREAK = b"\xff"  # occurs in no UTF-8 text


def read_ranks(path: str) -> bytes:
    """The file of a vocabulary: a line per token with its bytes in base64 and its id."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _tokens(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(number) for token, number in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, split: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=_tokens(ranks), special_tokens={})


@lru_cache(maxsize=2)
def _token_table(ranks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens, and by id where each begins and how many it has; none for unknown ids."""
    numbers = _tokens(ranks)
    lengths = np.zeros(max(numbers.values()) + 1, np.int32)
    lengths[[*numbers.values()]] = [*map(len, numbers)]
    table = np.frombuffer(b"".join(sorted(numbers, key=numbers.get)), np.uint8)
    return table, (np.cumsum(lengths) - lengths).astype(np.int32), lengths


class _WordIds(dict):
    """Ids of words, encoded when first asked for."""

    def __init__(self, ranks: bytes, split: str):
        super().__init__()
        self._encode = _encoding(ranks, split).encode_ordinary

    def __missing__(self, word: bytes) -> bytes:
        self[word] = ids = array("I", self._encode(word.decode())).tobytes()
        return ids


def _numbers(data: bytes) -> np.ndarray:
    return unpacked(unsqueezed(data))


def _pack(numbers: np.ndarray) -> bytes:
    return squeezed(packed(numbers))


def _divide(batches: Iterator[pa.RecordBatch], routes: int) -> Iterator[pa.RecordBatch]:
    """For every block a row with its texts, and a row for each route with distinct words."""
    base = TaskContext.get().partitionId() << 32
    kind = pa.null()

    def rows() -> Iterator[tuple[object, str]]:
        nonlocal kind
        for batch in batches:
            kind = batch.column(0).type
            for row, text in zip(*batch.columns, strict=True):
                yield row.as_py(), text.as_py() or ""

    for number, block in enumerate(word_blocks(rows()), base):
        words, _, sizes, texts = block.finish(lambda word: crc32(word.encode()) % routes)
        coded = [word.encode() for word in words]
        del words
        route = np.fromiter((crc32(word) % routes for word in coded), np.int64, len(coded))
        order = np.argsort(route, kind="stable")
        used, starts = np.unique(route[order], return_index=True)
        parts = np.split(order, starts[1:]) if len(order) else []
        out = [(number, None, block.rows, _pack(sizes), _pack(texts), None)]
        out += [(number, int(r), None, None, _pack(np.diff(part, prepend=0)), squeezed(_BREAK.join(coded[i] for i in part)))
                for r, part in zip(used, parts, strict=True)]
        del coded, texts, order, route, parts
        kinds = [pa.int64(), pa.int32(), pa.list_(kind), pa.binary(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                                         names=["block", "route", "keys", "sizes", "numbers", "words"])
        # The worker stays for later tasks; what it holds on to would count against them.
        del out
        pa.default_memory_pool().release_unused()


def _encode(batches: Iterator[pa.RecordBatch], ranks: bytes, split: str) -> Iterator[pa.RecordBatch]:
    """Replace the words of each row by their ids and how many each has."""
    known = _WordIds(ranks, split)
    for batch in batches:
        ids, sizes = [], []
        for words in batch.column("words"):
            found = [known[word] for word in unsqueezed(words.as_py()).split(_BREAK)]
            ids.append(_pack(np.frombuffer(b"".join(found), "<u4")))
            sizes.append(_pack(np.array([len(i) // 4 for i in found])))
            if len(known) > KNOWN_WORDS:
                known.clear()
        yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("numbers"), pa.array(sizes, pa.binary()),
                                          pa.array(ids, pa.binary())], names=["block", "numbers", "sizes", "ids"])


def _assemble(texts: pa.Table, found: pa.Table) -> pa.Table:
    """The ids of a block's texts, from those of its words."""
    numbers = [np.cumsum(_numbers(row.as_py())) for row in found["numbers"]]
    lengths, starts = (np.zeros(sum(map(len, numbers)), np.int64) for _ in range(2))
    parts, at = [np.zeros(0, "<u4")], 0
    for places, sizes, ids in zip(numbers, found["sizes"], found["ids"], strict=True):
        lengths[places] = sizes = _numbers(sizes.as_py())
        starts[places] = at + np.cumsum(sizes) - sizes
        parts.append(_numbers(ids.as_py()).astype("<u4"))
        at += len(parts[-1])
    values = np.concatenate(parts)
    keys, counts, out = [], [], []
    for some, sizes, words in zip(texts["keys"], texts["sizes"], texts["numbers"], strict=True):
        words, ends = _numbers(words.as_py()), np.cumsum(_numbers(sizes.as_py()))
        spans = [*zip([0, *ends[:-1]], ends, strict=True)]
        for i in range(0, len(spans), PART_ROWS):
            part = [b"".join(gathered(values, starts[w], lengths[w]).tobytes() for j in range(a, b, PIECE_WORDS)
                             for w in [words[j:min(j + PIECE_WORDS, b)]]) for a, b in spans[i:i + PART_ROWS]]
            counts += [len(ids) // 4 for ids in part]
            out.append(pa.array(part, pa.binary()))
        keys.append(some.values)
    return pa.table([pa.chunked_array(keys), pa.array(counts, pa.int64()), pa.chunked_array(out)],
                    names=["key", "n_tokens", "ids"])


def encode_texts(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text", split: str = SPLIT) -> DataFrame:
    """``(key, n_tokens, ids)`` for every row of ``docs``, without special tokens.

    ``ranks`` comes from :func:`read_ranks`.  Null and empty texts have no ids.
    Rows with a null or repeated key have a result each; other columns don't matter.
    """
    routes = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[key].dataType.simpleString()
    blocks = stored(docs.select(column(key), column(text).cast("string")).mapInArrow(
        lambda batches: _divide(batches, routes),
        f"block long, route int, keys array<{kind}>, sizes binary, numbers binary, words binary"), "word-blocks")
    found = blocks.where("route is not null").select("route", "block", "numbers", "words").repartition("route") \
        .mapInArrow(lambda batches: _encode(batches, ranks, split), "block long, numbers binary, sizes binary, ids binary")
    texts = blocks.where("route is null").select("block", "keys", "sizes", "numbers")
    return texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        _assemble, f"key {kind}, n_tokens long, ids binary").withColumnRenamed("key", key)


def decode_ids(rows: DataFrame, ranks: bytes, ids: str = "ids", decoded_as: str = "decoded") -> DataFrame:
    """``rows`` with the bytes that the tokens in ``ids`` stand for; null where ``ids`` is.

    An id outside the vocabulary raises an error.
    """
    at = rows.columns.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, starts, lengths = _token_table(ranks)
        for batch in (batch.slice(i, PART_ROWS) for batch in batches for i in range(0, len(batch), PART_ROWS)):
            out = []
            for row in batch.column(at):
                data = np.frombuffer(row.as_py() or b"", "<u4")
                if len(data) and (data.max() >= len(lengths) or not lengths[data].all()):
                    raise ValueError("an id isn't in the vocabulary")
                parts = [data[i:i + PIECE_WORDS] for i in range(0, len(data), PIECE_WORDS)]
                out.append(b"".join(gathered(table, starts[p], lengths[p]).tobytes() for p in parts) if row.is_valid else None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())],
                                             names=[*batch.schema.names, decoded_as])

    return rows.mapInArrow(decode, T.StructType([*rows.schema.fields, T.StructField(decoded_as, T.BinaryType())]))
