"""Near-duplicate documents by SimHash fingerprints.

Each text becomes 64 bits: a bit is set when over half of its word shingles'
XXH64 hashes have it set.  Texts link when their fingerprints differ in few
bits.  Such pairs are found by the pigeonhole rule: with the bits cut into
``max_bits + SPARE_BLOCKS`` blocks, two linked fingerprints agree on at least
``SPARE_BLOCKS`` of them, so they meet under one choice of that many blocks.

Equal fingerprints are merged before the search, a block bucket of any size is
cut into cells of bounded size, and a cell yields only the links that its
members need to hang together, so groups of copies don't multiply.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import components
from shelfwise.llm.storage import column, stored
from shelfwise.llm.words import word_pieces

SPARE_BLOCKS = 3
CELL_ROWS = 4096
_LOW_BITS = np.uint64(0x0101010101010101)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set, lowest bit first."""
    lanes = (hashes >> np.arange(8, dtype=np.uint64)[:, None]) & _LOW_BITS
    # A byte lane counts to 255 before it would spill into the next one.
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=1)
    return sums.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64).T.reshape(64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The text's SimHash as an unsigned integer; 0 without words.

    A text of fewer words than a shingle counts as one shingle.
    """
    counts, total = np.zeros(64, np.int64), 0
    for words in word_pieces(text, shingle_words - 1):
        joined = b" ".join(words)
        ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
        starts = [0, *(end + 1 for end in ends)]
        last = ends[shingle_words - 1:] or ends[-1:]
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42)
                              for a, b in zip(starts, last, strict=False)), np.uint64, len(last))
        counts += _bit_counts(hashes)
        total += len(last)
    bits = np.packbits(2 * counts > total, bitorder="little")
    return int(bits.view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``(key, fp)``: the fingerprint of every document as a signed long."""
    source = docs.select(column(key).alias("key"), column(text).cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]),
                                np.uint64, batch.num_rows).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(marks)], ["key", "fp"])

    return source.mapInArrow(score, f"key {source.schema['key'].dataType.simpleString()}, fp long")


def _masks(max_bits: int) -> list[int]:
    """Bit masks, as signed longs, of every choice of ``SPARE_BLOCKS`` blocks."""
    blocks = np.array_split(np.arange(64), max_bits + SPARE_BLOCKS)
    masks = [sum(1 << int(i) for block in chosen for i in block)
             for chosen in combinations(blocks, SPARE_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _spanning_links(cell: np.ndarray, marks: np.ndarray, max_bits: int):
    """Links of at most ``max_bits`` bits that connect what such links connect in each cell.

    Compares every pair within a cell, one distance between rows at a time.
    """
    root = np.arange(len(cell))
    rows = root[:-1]
    for step in range(1, len(cell)):
        rows = rows[rows + step < len(cell)]
        rows = rows[cell[rows] == cell[rows + step]]
        if not len(rows):
            return
        near = rows[np.bitwise_count(marks[rows] ^ marks[rows + step]) <= max_bits]
        near = near[root[near] != root[near + step]]
        if len(near):
            yield marks[near], marks[near + step]
            low, high = np.minimum(root[near], root[near + step]), np.maximum(root[near], root[near + step])
            root[high] = low
            while (root[root] != root).any():
                root = root[root]


def links(marks: DataFrame, max_bits: int = 3, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``fp``, enough to connect all near pairs."""
    rows = marks.select("fp", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(mask)))
        for i, mask in enumerate(_masks(max_bits))])).alias("bucket"))
    large = (rows.groupBy("bucket").count().where(F.col("count") > cell_rows)
             .select("bucket", F.ceil(F.col("count") / cell_rows).cast("int").alias("parts")))
    # A large bucket is cut into parts; each pair of parts makes a cell.
    part = F.pmod(F.xxhash64("fp", "bucket"), F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(-1)))
                      .otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = (rows.join(large, "bucket", "left")
             .select("fp", "bucket", part.alias("part"), other.alias("other"))
             .select("fp", F.when(F.col("other") < 0, F.col("bucket")).otherwise(
                 F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")))
                 .alias("cell")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.empty(0, np.int64), np.empty(0, np.int64))
        for batch in _then_end(batches):
            if batch is not None:
                cell = np.concatenate([held[0], batch["cell"].to_numpy()])
                fp = np.concatenate([held[1], batch["fp"].to_numpy()])
                whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
                held = cell[whole:], fp[whole:]
                cell, fp = cell[:whole], fp[:whole]
            else:
                cell, fp = held
            for a, b in _spanning_links(cell, fp, max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(compare, "a long, b long"))


def _then_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(key, fp, component)`` for every document.

    ``component`` is the smallest key that linked fingerprints lead to, the
    document's own included.  Texts without words have fingerprint 0 and link
    like any other; repeated rows are kept and share their component; rows
    with a null key count as members but never name a component (it is null
    where no member has a key).  An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, key, text, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min("key").alias("first")), "distinct")
    roots = components(links(distinct, max_bits))
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left") \
        .select("fp", "first", F.coalesce("root", "fp").alias("root"))
    first = rooted.groupBy("root").agg(F.min("first").alias("component"))
    named = stored(rooted.join(first, "root").select("fp", "component"), "components")
    return marked.join(named, "fp").select(F.col("key").alias(key), "fp", "component")
