"""Mine phrases whose words occur together more often than apart.

Every word of a text starts a suffix of up to ``LONGEST`` words that ends with its
piece of text.  Suffixes are sorted and counted in blocks, and dealt out over the
cluster in the order of their leading words.  Each task then sorts pointers to its
suffixes with multikey quicksort: it divides them in three by one word, smaller,
equal and larger, and goes on with the next word among the equal ones.  The size of
an equal part is how often the words so far occur; a part below the least count is
abandoned.  Only a phrase at the border of two tasks can be divided between them;
its parts are kept whatever their size, and added up afterwards.

A very frequent word spreads over as many tasks as its suffixes need.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import column, stored
from shelfwise.llm.word_blocks import packed, squeezed, unpacked, unsqueezed

LONGEST = 4
LEAST_COUNT = 30
COVERED_PERCENT = 80
SCALE = 2_000_000
BLOCK_WORDS = (1 << 21) - 1
CHUNK_BYTES = 1 << 20
SAMPLES = 20
_END = b"\xff"  # occurs in no UTF-8 text
_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _END * 10)
_WINDOW = 512
_CODE_BITS = 21
_LOW_CODE = np.uint64((1 << _CODE_BITS) - 1)
_HALF = np.uint64(32)
_LOW_HALF = np.uint64((1 << 32) - 1)


def _spaced(data: bytes) -> bytes:
    """Lower case, and a mark of its own wherever a piece of text ends."""
    return data.lower().translate(_ENDS).replace(_END, b" " + _END + b" ")


def word_chunks(data: bytes, chunk_bytes: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """The words and piece ends of a text, in lists of bounded length."""
    start = 0
    while start < len(data):
        end = min(start + chunk_bytes, len(data))
        while end < len(data) and data[end] not in b" \t":
            end += 1
        yield _spaced(data[start:end]).split()
        start = end


class SuffixBlock:
    """Words of texts in several languages, and their sorted suffixes."""

    def __init__(self) -> None:
        new = count(1).__next__
        self._known: defaultdict[bytes, defaultdict[bytes, int]] = defaultdict(lambda: defaultdict(new, {_END: 0}))
        self._codes: list[np.ndarray] = []
        self.size = 0

    def add(self, lang: bytes, words: list[bytes]) -> None:
        self._codes.append(np.fromiter(map(self._known[lang].__getitem__, words), np.int64, len(words)))
        self.size += len(words)

    def finish(self, unfinished: int = 0) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Sorted words with their language, the distinct suffixes' keys in order, and their counts.

        The last ``unfinished`` words start no suffix.
        """
        named = sorted((lang + b"\t" + word, code) for lang, words in self._known.items()
                       for word, code in words.items() if code)
        rank = np.zeros(len(named) + 1, np.uint64)
        rank[[code for _, code in named]] = np.arange(1, len(named) + 1, dtype=np.uint64)
        words = rank[np.concatenate([*self._codes, np.zeros(LONGEST - 1, np.int64)])]
        places = [words[:self.size - unfinished]]
        for i in range(1, LONGEST):
            places.append(np.where(places[-1] > 0, words[i:][:len(places[0])], np.uint64(0)))
        used = places[0] > 0
        first, second, third, fourth = (place[used] for place in places)
        self.pairs, pair = np.unique(first << _HALF | second, return_inverse=True)
        keys, counts = np.unique(_key(pair.astype(np.uint64), third, fourth), return_counts=True)
        return [word for word, _ in named], keys, counts

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The words of suffixes by their keys, a row for each place; 0 behind the last."""
        pair = self.pairs[keys >> np.uint64(2 * _CODE_BITS)]
        return np.stack([pair >> _HALF, pair & _LOW_HALF, keys >> np.uint64(_CODE_BITS) & _LOW_CODE, keys & _LOW_CODE])

    def border(self, words: list[bytes], suffix: tuple[bytes, ...]) -> int:
        """The least key that a suffix from ``suffix`` on can have."""
        codes = [0] * LONGEST
        for i, word in enumerate(suffix):
            at = bisect_left(words, word)
            codes[i] = at + 1
            if at == len(words) or words[at] != word:
                break
        head = (codes[0] << 32) + codes[1]
        pair = int(np.searchsorted(self.pairs, np.uint64(head)))
        known = pair < len(self.pairs) and int(self.pairs[pair]) == head
        return _key(pair, *codes[2:]) if known else _key(pair, 0, 0)


def _key(pair, third, fourth):
    """Suffixes as numbers in their order.  ``pair`` has 22 bits, the others 21."""
    if isinstance(pair, int):
        return (pair << 2 * _CODE_BITS) + (third << _CODE_BITS) + fourth
    return (pair << np.uint64(2 * _CODE_BITS)) + (third << np.uint64(_CODE_BITS)) + fourth


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, str]]:
    for batch in batches:
        for lang, text in zip(*batch.columns, strict=True):
            yield lang.as_py().encode(), text.as_py()


def _sample(batches: Iterator[pa.RecordBatch], step: int) -> Iterator[pa.RecordBatch]:
    """A suffix from every ``step`` characters."""
    found, at = [], step // 2
    for lang, text in _texts(batches):
        while at < len(text):
            words = _spaced(text[at:at + _WINDOW].encode()).split()[1:LONGEST + 1]
            words = words[:words.index(_END)] if _END in words else words
            if words:
                found.append([lang + b"\t" + word for word in words])
            at += step
        at -= len(text)
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.binary()))], names=["suffix"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[SuffixBlock, int]]:
    """Blocks of bounded size, each with how many of its last words the next one begins with."""
    block = SuffixBlock()
    for lang, text in _texts(batches):
        tail: list[bytes] = []
        for words in word_chunks(text.encode()):
            if block.size + len(words) + 1 > BLOCK_WORDS:
                yield block, len(tail)
                block = SuffixBlock()
                block.add(lang, tail)
            block.add(lang, words)
            tail = (tail + words)[1 - LONGEST:]
        block.add(lang, [_END])
    yield block, 0


def _deal(batches: Iterator[pa.RecordBatch], borders: list[tuple[bytes, ...]]) -> Iterator[pa.RecordBatch]:
    """The suffixes of each block in a row per route, with the words they need."""
    for block, unfinished in _blocks(batches):
        words, keys, counts = block.finish(unfinished)
        cuts = np.searchsorted(keys, np.array([block.border(words, b) for b in borders], np.uint64))
        out = []
        for route, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(keys)], strict=True)):
            if start < end:
                codes = block.places(keys[start:end])
                used, local = np.unique(np.append(codes, np.uint64(0)), return_inverse=True)
                out.append((route, squeezed(_END.join(words[int(i) - 1] for i in used[1:])),
                            squeezed(packed(local[:-1])), squeezed(packed(counts[start:end]))))
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int32(), *[pa.binary()] * 3], strict=True)],
                names=["route", "words", "codes", "counts"])


def equal_parts(places: np.ndarray, sizes: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey quicksort of pointers: ``(pointer, words, size)`` of every part equal in its first words.

    ``places`` has a row of codes for each place, 0 behind a suffix's end.
    """
    todo = [(np.arange(places.shape[1]), 0)]
    while todo:
        pointers, at = todo.pop()
        size = sizes[pointers]
        if size.sum() < least:
            continue
        codes = places[at][pointers]
        pivot = codes[len(codes) // 2]
        equal = codes == pivot
        if pivot and (total := int(size[equal].sum())) >= least:
            part = pointers[equal]
            yield int(part[0]), at + 1, total
            if at + 1 < len(places):
                todo.append((part, at + 1))
        if not equal.all():
            todo += [(pointers[codes < pivot], at), (pointers[codes > pivot], at)]


def _count(rows: pa.Table, least: int) -> pa.Table:
    """Frequent phrases of a route, parts of those at its borders, and its words by language."""
    vocabularies = [unsqueezed(row.as_py()).split(_END) for row in rows["words"]]
    coded = pa.chunked_array([pa.array(v, pa.binary()) for v in vocabularies]).combine_chunks().dictionary_encode()
    words, numbers = coded.dictionary, coded.indices.to_numpy() + 1
    parts, sizes, ends, start = [], [], [], 0
    for vocabulary, codes, n in zip(vocabularies, rows["codes"], rows["counts"], strict=True):
        local = unpacked(unsqueezed(codes.as_py())).reshape(LONGEST, -1)
        parts.append(np.concatenate([[0], numbers[start:start + len(vocabulary)]])[local].astype(np.int32))
        sizes.append(unpacked(unsqueezed(n.as_py())))
        start += len(vocabulary)
        ends += [(tuple(vocabulary[c - 1] for c in local[:, i] if c), tuple(parts[-1][:, i])) for i in (0, -1)]
    places, size = np.concatenate(parts, axis=1), np.concatenate(sizes)
    found: dict[tuple[int, ...], int] = {}
    for _, edge in (min(ends), max(ends)):
        inside = np.ones(len(size), bool)
        for i, code in enumerate(edge):
            if not code:
                break
            inside &= places[i] == code
            found[edge[:i + 1]] = int(size[inside].sum())
    for pointer, length, n in equal_parts(places, size, least):
        found[tuple(places[:length, pointer].tolist())] = n
    by_word = np.bincount(places[0], weights=size, minlength=len(words) + 1).astype(np.int64)
    totals: defaultdict[bytes, int] = defaultdict(int)
    for code in np.flatnonzero(by_word).tolist():
        totals[words[code - 1].as_py().rpartition(b"\t")[0]] += int(by_word[code])
    out = [(lang, None, 0, n) for lang, n in totals.items()]
    for codes, n in found.items():
        named = [words[code - 1].as_py().rpartition(b"\t") for code in codes]
        out.append((named[0][0], b" ".join(word for *_, word in named), len(codes), n))
    kinds = [pa.binary(), pa.binary(), pa.int32(), pa.int64()]
    return pa.table([pa.array(c, k).cast(pa.string() if k == pa.binary() else k)
                     for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=["lang", "phrase", "size", "n"])


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, phrase, size, n)``: how often phrases of up to ``LONGEST`` words occur, if ``least`` times or more.

    A row without a phrase holds each language's number of words.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(column(lang).cast("string"), F.lit("und")).alias("lang"),
                        column(text).cast("string").alias("text")).where("text is not null")
    routes = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    step = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // (routes * SAMPLES) + 1
    samples = sorted(tuple(map(bytes, row[0])) for row in
                     texts.mapInArrow(lambda b: _sample(b, step), "suffix array<binary>").collect())
    borders = samples[SAMPLES::SAMPLES]
    dealt = texts.mapInArrow(lambda b: _deal(b, borders), "route int, words binary, codes binary, counts binary")
    counted = dealt.groupBy("route").applyInArrow(
        lambda rows: _count(rows, least), "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def collocations(docs: DataFrame, top: int = 2000, least: int = LEAST_COUNT, covered: int = COVERED_PERCENT,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of several words, by how firmly their words stick together.

    A phrase of ``a`` occurrences, cut into parts of ``l`` and ``r``, scores
    ``SCALE * a / (l + r)`` at its weakest cut.  It goes if ``covered`` percent of it
    lie within one longer phrase.  Null texts have no words; texts without a language
    count as ``und``; repeated rows count each.
    """
    counts = stored(count_phrases(docs, least, text, lang), "phrases")
    known = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("f"))
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))

    def run(start, size):
        return F.array_join(F.slice("words", start, size), " ")

    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "size", "words",
                          F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", run(F.lit(1), F.col("k")).alias("first"),
                       run(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    left, right = (known.toDF("lang", side, n) for side, n in (("first", "l"), ("rest", "r")))
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]) \
        .withColumn("score", F.expr(f"cast(a as decimal(20, 0)) * {SCALE} div (l + r)")) \
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    inner = phrases.where("size > 2").select(
        "lang", "n", "size", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
    inner = inner.select("lang", "n", "words", "k", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)).alias("i")) \
        .select("lang", run(F.col("i"), F.col("k")).alias("phrase"), "n") \
        .groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left") \
        .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Ranked within parts first, so that no task gets all phrases of a language.
    some = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    best = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")) \
        .where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", F.col("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
