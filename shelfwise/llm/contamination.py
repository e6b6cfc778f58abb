"""Find test items inside training documents.

An item is contained in a document that holds at least ``LEAST_SHARE`` of the item's
distinct five-word shingles.  Items are partitioned by size.  Each partition
keeps the smallest MinHash values of every item, just as many that a document
without any of them must lack too large a share: of ``n`` shingles, a containing
document misses at most ``(1 - LEAST_SHARE) * n``, so one value more is enough.
The search therefore misses nothing, however long the document.  Documents that
hit a kept value are checked for the item's shingles themselves.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import column, stored
from shelfwise.llm.words import Windows, hash_of

SHINGLE_WORDS = 5
LEAST_SHARE = 0.8
BLOCK_BYTES = 16 << 20
PIECE_CHARS = 1 << 17
_FILTER_BITS = 20
# ASCII letters and digits stay, as do the bytes of other characters; the rest are blanks.
_WORD_BYTES = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))


def shingle_pieces(text: str | None) -> Iterator[Windows]:
    """All shingles of a text, in pieces of bounded size; none with fewer than five words."""
    words: list[bytes] = []
    start, text = 0, text or ""
    while start < len(text):
        end = start + PIECE_CHARS
        while end < len(text) and (text[end].isalnum() or text[end] > "\x7f"):
            end += 1
        new = text[start:end].lower().encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
        words, start = words + new, end
        if len(words) >= SHINGLE_WORDS and new:
            yield Windows(words, SHINGLE_WORDS)
            words = words[-SHINGLE_WORDS + 1:]


class Sketches:
    """Kept MinHash values of items, partitioned by size, and the items' shingles."""

    def __init__(self, items: list[tuple[object, str | None]], least_share: float):
        self.least_share, self.items = least_share, []
        kept: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for item, text in items:
            found = {s.text(i) for s in shingle_pieces(text) for i in range(len(s.starts))}
            if not found:
                continue
            size = len(found).bit_length()
            most = min(len(found), math.floor((1 - least_share) * (1 << size) + 1e-9) + 1)
            for value in sorted(hash_of(x) for x in found)[:most]:
                kept[size][value].append(len(self.items))
            self.items.append((item, found, np.sort(np.array([hash_of(x) for x in found], np.uint64))))
        self.partitions = []
        for size, values in sorted(kept.items()):
            ordered = np.array(sorted(values), np.uint64)
            present = np.zeros(1 << _FILTER_BITS, bool)
            present[(ordered >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
            self.partitions.append((math.ceil(least_share * (1 << (size - 1))), ordered, present,
                                    [values[int(v)] for v in ordered]))

    def search(self, text: str | None) -> list[tuple[object, float]]:
        """Items of which the text holds a large enough share, with that share."""
        candidates: set[int] = set()
        for piece in shingle_pieces(text):
            places = (piece.hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)
            for least, ordered, present, owners in self.partitions:
                if least > len(text or ""):
                    break
                maybe = piece.hashes[present[places]]
                at = np.minimum(np.searchsorted(ordered, maybe), len(ordered) - 1)
                for hit in np.unique(at[ordered[at] == maybe]):
                    candidates.update(owners[hit])
        return list(self._verified(text, candidates)) if candidates else []

    def _verified(self, text: str | None, candidates: set[int]) -> Iterator[tuple[object, float]]:
        held: dict[int, set[bytes]] = defaultdict(set)
        for piece in shingle_pieces(text):
            for i in candidates:
                _, shingles, hashes = self.items[i]
                at = np.minimum(np.searchsorted(hashes, piece.hashes), len(hashes) - 1)
                held[i].update(x for k in np.flatnonzero(hashes[at] == piece.hashes)
                               if (x := piece.text(k)) in shingles)
        for i in sorted(candidates):
            share = len(held[i]) / len(self.items[i][1])
            if share >= self.least_share:
                yield self.items[i][0], share


def contained_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                    item: str = "item_id", item_text: str = "text",
                    least_share: float = LEAST_SHARE) -> DataFrame:
    """``(key, item, containment)`` for every document and each item that it contains.

    Letter case and ASCII punctuation don't matter.  Items with fewer than five
    words, null or empty ones match nothing, since chance would.  Repeated
    documents and items match like any other.  Items are read in blocks of
    about ``BLOCK_BYTES`` of text, and each block is sent to the tasks once.
    """
    spark = docs.sparkSession
    source = docs.select(column(key).alias(key), column(text).cast("string").alias("text"))
    wanted = items.select(column(item).alias("item"), column(item_text).cast("string").alias("text"))
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    kinds = [df.schema[0].dataType for df in (source, wanted)]
    schema = f"`{key}` {kinds[0].simpleString()}, `{item}` {kinds[1].simpleString()}, containment double"

    def one(block: int) -> DataFrame:
        part = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        sketches = spark.sparkContext.broadcast(
            Sketches([(r["item"], r["text"]) for r in part.collect()], least_share))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(batch.column(0)[i].as_py(), *hit) for i, value in enumerate(batch.column(1))
                         for hit in sketches.value.search(value.as_py())]
                columns = list(zip(*found, strict=True)) or [[], [], []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], batch.schema.types[0]),
                     pa.array(columns[1], pa.int64() if kinds[1].simpleString() == "bigint" else None),
                     pa.array(columns[2], pa.float64())], [key, item, "containment"])

        return source.mapInArrow(search, schema)

    return reduce(DataFrame.unionByName, map(one, range(blocks)))


def decontaminate(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  **options: str) -> DataFrame:
    """The documents that contain no item, with all their columns.

    A document without a key can't be named in a match and stays.
    """
    found = stored(contained_items(docs, items, key, text, **options)
                   .select(F.col(key).alias("_contaminated")).distinct(), "contaminated")
    return docs.join(found, column(key) == F.col("_contaminated"), "left_anti")
