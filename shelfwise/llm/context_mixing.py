"""Score texts with a byte-wise context-mixing language model.

A text is read as its lower-cased words with one blank between them and an end
mark.  Each byte is predicted bit by bit.  For every context length in ``ORDERS``
a hashed slot holds how often the next bit was 0 and 1 after that context; the
slots' predictions are combined in the logistic domain with weights that are
chosen by how much evidence the longest contexts have, and an adaptive map
corrects what the combination gets wrong on average.

What it learns comes from the whole training text.  Spark counts its byte
sequences and words; weights and map are then fitted online over those counts,
each task on its share, and averaged.  While fitting, an occurrence is left out
of its own slots, so that the weights suit unseen text.  Scoring changes nothing
in the model: equal texts have equal scores, wherever they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import column, stored
from shelfwise.llm.words import Windows, mixed, word_pieces

ORDERS = (1, 2, 3, 4, 5)
SLOT_BITS = 22
HEAD_WORDS = 1 << 17
ROUNDS = 2
PRIOR = 0.1
TASK_CODES = 1 << 18
GROUP_BYTES = 1 << 21
_LONGEST = max(ORDERS)
_EVIDENCE = (1, 3, 10, 40, 200)
_GATES = (len(_EVIDENCE) + 1) ** 2
_STEPS, _REACH = 24, 12.0
_KNOWN_BITS = 21


def byte_codes(words: list[bytes], before: bytes, last: bool) -> tuple[np.ndarray, bytes]:
    """Each byte with the ``_LONGEST`` bytes before it, the byte itself on top; and the new end."""
    text = b" ".join(words) + (b"\n" if last else b" ")
    data = np.frombuffer(before.rjust(7, b"\0")[-7:] + text, np.uint8)
    codes = np.ndarray(len(text), "<u8", data, strides=(1,)) >> np.uint64(8 * (7 - _LONGEST))
    return codes, text[-7:].rjust(7, b"\0")


@dataclass
class Model:
    """Slot counts, mixing weights and the adaptive map."""

    counts: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.full((_GATES, len(ORDERS)), 1.6 / len(ORDERS)))
    refined: np.ndarray | None = None
    _known: tuple[np.ndarray, np.ndarray] | None = None

    def _inputs(self, codes: np.ndarray, bit: int, own: float):
        """Bit, stretched predictions and gate of each code; ``own`` occurrences are left out."""
        byte = codes >> np.uint64(8 * _LONGEST)
        node = (np.uint64(1) << np.uint64(7 - bit)) | (byte >> np.uint64(bit + 1))
        seen = ((byte >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)
        inputs, gate = np.empty((len(codes), len(ORDERS)), np.float32), np.zeros(len(codes), np.int64)
        for i, order in enumerate(ORDERS):
            n = self.counts[slots(codes, order, node)].astype(np.float32)
            if own:
                n[np.arange(len(n)), seen] = np.maximum(n[np.arange(len(n)), seen] - own, 0)
            inputs[:, i] = np.log((n[:, 1] + PRIOR) / (n[:, 0] + PRIOR))
            if order > _LONGEST - 2:
                gate = gate * (len(_EVIDENCE) + 1) + np.searchsorted(_EVIDENCE, n.sum(axis=1), side="right")
        return seen, node.astype(np.int64), inputs, gate

    def _cell(self, node: np.ndarray, margin: np.ndarray) -> np.ndarray:
        step = np.rint((np.clip(margin, -_REACH, _REACH) + _REACH) * (_STEPS / (2 * _REACH))).astype(np.int64)
        return node * (_STEPS + 1) + step

    def _margin(self, inputs: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.clip((inputs * self.weights[gate]).sum(axis=1), -_REACH, _REACH)

    def fit_weights(self, codes: np.ndarray, times: np.ndarray, rate: float = 0.05, batch: int = 2048) -> None:
        """One online pass over byte codes that occur ``times`` each."""
        for start in range(0, len(codes), batch):
            part, w = codes[start:start + batch], times[start:start + batch]
            for bit in range(7, -1, -1):
                seen, _, inputs, gate = self._inputs(part, bit, 1.0)
                miss = (seen - 1 / (1 + np.exp(-self._margin(inputs, gate)))) * w
                total = np.bincount(gate, w, _GATES) + 1
                for i in range(len(ORDERS)):
                    self.weights[:, i] += rate * np.bincount(gate, miss * inputs[:, i], _GATES) / total

    def outcomes(self, codes: np.ndarray, times: np.ndarray) -> np.ndarray:
        """For each cell of the adaptive map: how often the bit was 0 and 1."""
        out = np.zeros((2, 256 * (_STEPS + 1)))
        for start in range(0, len(codes), 1 << 16):
            part, n = codes[start:start + (1 << 16)], times[start:start + (1 << 16)]
            for bit in range(7, -1, -1):
                seen, node, inputs, gate = self._inputs(part, bit, 1.0)
                cell = self._cell(node, self._margin(inputs, gate))
                for value in (0, 1):
                    out[value] += np.bincount(cell, n * (seen == value), out.shape[1])
        return out

    def refine(self, outcomes: np.ndarray) -> None:
        """Set the adaptive map; a cell with few outcomes stays near the prediction it stands for."""
        at = np.tile(np.arange(_STEPS + 1) * (2 * _REACH / _STEPS) - _REACH, 256)
        p = 1 / (1 + np.exp(-at))
        self.refined = (outcomes[1] + 20 * p) / (outcomes.sum(axis=0) + 20)

    def _log10(self, codes: np.ndarray) -> np.ndarray:
        total = np.zeros(len(codes))
        for start in range(0, len(codes), 1 << 15):
            part = codes[start:start + (1 << 15)]
            for bit in range(7, -1, -1):
                seen, node, inputs, gate = self._inputs(part, bit, 0.0)
                margin = self._margin(inputs, gate)
                p = (1 / (1 + np.exp(-margin)) + self.refined[self._cell(node, margin)]) / 2
                total[start:start + len(part)] += np.log10(np.where(seen == 1, p, 1 - p))
        return total

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Log10 probability of each coded byte.  Codes met before are looked up, not computed again."""
        if self._known is None:
            self._known = np.zeros(1 << _KNOWN_BITS, np.uint64), np.zeros(1 << _KNOWN_BITS, np.float32)
        keys, values = self._known
        place = _place(codes)
        out = values[place]
        missing = np.flatnonzero(keys[place] != codes)
        if len(missing):
            new = np.unique(codes[missing])
            found = self._log10(new).astype(np.float32)
            out[missing] = found[np.searchsorted(new, codes[missing])]
            place, once = np.unique(_place(new), return_index=True)
            keys[place], values[place] = new[once], found[once]
        return out


def _place(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _KNOWN_BITS)).view(np.int64)


def slots(codes: np.ndarray, order: int, node: np.ndarray) -> np.ndarray:
    """Slot of the bits seen so far after the last ``order`` bytes."""
    context = (codes >> np.uint64(8 * (_LONGEST - order))) & np.uint64((1 << 8 * order) - 1)
    return (mixed((context << np.uint64(8)) + node + np.uint64(order << 56))
            >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def _slot_counts(codes: np.ndarray, times: np.ndarray) -> np.ndarray:
    out = np.zeros(2 << SLOT_BITS)
    byte = codes >> np.uint64(8 * _LONGEST)
    for bit in range(8):
        node = (np.uint64(1) << np.uint64(7 - bit)) | (byte >> np.uint64(bit + 1))
        seen = ((byte >> np.uint64(bit)) & np.uint64(1)).view(np.int64)
        for order in ORDERS:
            np.add.at(out, 2 * slots(codes, order, node) + seen, times)
    return out


def _coded(text: str | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Byte codes and word hashes of a text, piece by piece."""
    before, held = b"", []
    for words in word_pieces(text):
        if held:
            codes, before = byte_codes(held, before, False)
            yield codes, Windows(held).hashes
        held = words
    yield byte_codes(held, before, True)[0], Windows(held).hashes if held else np.empty(0, np.uint64)


def _groups(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]]:
    """Pieces of texts in groups of bounded size: the texts' places, their byte codes and word hashes."""
    at, codes, hashes, size = [], [], [], 0
    for i, value in enumerate(texts):
        for found, words in _coded(value.as_py()):
            at.append(i)
            codes.append(found)
            hashes.append(words)
            size += len(found)
            if size >= GROUP_BYTES:
                yield np.array(at), codes, hashes
                at, codes, hashes, size = [], [], [], 0
    if at:
        yield np.array(at), codes, hashes


def _gathered(docs: DataFrame) -> DataFrame:
    """``(kind, code, n)``: every byte code (0) and word (1) of ``text`` with its number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, *found in _groups(batch["text"]):
                for kind, arrays in enumerate(found):
                    code, n = np.unique(np.concatenate(arrays), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(n), kind, np.int8)), pa.array(code.view(np.int64)), pa.array(n)],
                        ["kind", "code", "n"])

    return (docs.select("text").mapInArrow(count, "kind byte, code long, n long")
            .groupBy("kind", "code").agg(F.sum("n").alias("n")))


def _summed(rows: DataFrame, work, size: int) -> np.ndarray:
    """The sum over all tasks of the arrays that ``work(codes, times)`` returns, added up by Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["code"].to_numpy().view(np.uint64), b["n"].to_numpy()) for b in batches]
        if parts:
            out = work(*map(np.concatenate, zip(*parts, strict=True))).ravel()
            some = np.flatnonzero(out)
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(out[some])], ["at", "n"])

    found = rows.select("code", "n").mapInArrow(run, "at int, n double").groupBy("at").agg(
        F.sum("n").cast("float").alias("n")).toArrow()
    total = np.zeros(size, np.float32)
    total[found["at"].to_numpy()] = found["n"].to_numpy()
    return total


def train(codes: DataFrame) -> Model:
    """Fit the model to ``(code, n)``, the byte codes of all training text."""
    send = codes.sparkSession.sparkContext.broadcast
    codes = stored(codes.repartition(max(1, codes.count() // TASK_CODES)), "codes")
    counts = _summed(codes, _slot_counts, 2 << SLOT_BITS).reshape(-1, 2)
    shared = send(counts)
    model = Model(counts)
    for _ in range(ROUNDS):
        def work(found: np.ndarray, times: np.ndarray, weights: np.ndarray = model.weights) -> np.ndarray:
            own = Model(shared.value, weights.copy())
            order = np.argsort(mixed(found))
            own.fit_weights(found[order], times[order])
            return np.append(own.weights.ravel() * times.sum(), times.sum())
        total = _summed(codes, work, _GATES * len(ORDERS) + 1).astype(np.float64)
        if total[-1]:
            model.weights = (total[:-1] / total[-1]).reshape(model.weights.shape)
    weights = model.weights
    model.refine(_summed(codes, lambda found, times: Model(shared.value, weights).outcomes(found, times),
                         2 * 256 * (_STEPS + 1)).reshape(2, -1))
    return model


def score_texts(docs: DataFrame, learn_from: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``.

    Learns from rows for which ``learn_from`` is true.  ``score`` is the model's log10
    probability of the text, ``base_score`` that of a smoothed word-frequency
    model, in which every text has one end token more than words.  A null text
    counts as empty.  Repeated rows are scored alike and kept.  Without training
    rows, all counts are 0.

    The most frequent words' counts are sent to all tasks; the others are joined,
    so no word gathers more rows than its rank allows.
    """
    send = docs.sparkSession.sparkContext.broadcast
    rows = docs.select(column(key).alias("key"), column(text).cast("string").alias("text"),
                       F.coalesce(learn_from, F.lit(False)).alias("learn"))
    gathered = stored(_gathered(rows.where("learn")), "counts")
    words = gathered.where("kind = 1")
    texts = rows.where("learn").count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + texts, distinct + (texts > 0)
    scale = total + 0.5 * (distinct + 1)
    head = words.orderBy(F.desc("n"), "code").limit(HEAD_WORDS).select("code", "n").toArrow()
    codes = head["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    head_words = send((codes[order], head["n"].to_numpy()[order]))
    model = send(train(gathered.where("kind = 0")))
    end_score = float(np.log10((texts + 0.5) / scale))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = head_words.value
        logs = np.log10((times + 0.5) / scale)
        for batch in batches:
            for at, codes, hashes in _groups(batch["text"]):
                lengths, sizes = np.array([*map(len, codes)]), np.array([*map(len, hashes)])
                texts_of = np.repeat(np.arange(len(at)), sizes)
                found = np.concatenate(hashes)
                place = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
                hit = known[place] == found if len(known) else np.zeros(len(found), bool)
                bits = model.value.log10(np.concatenate(codes)).astype(np.float64)
                rare, owner = found[~hit].view(np.int64), texts_of[~hit]
                ends = np.searchsorted(owner, np.arange(len(at) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(at)), batch["row"].take(pa.array(at)), pa.array(sizes),
                     pa.array(np.bincount(texts_of[hit], minlength=len(at))),
                     pa.array(np.bincount(texts_of[hit], logs[place[hit]], len(at)).astype(float)),
                     pa.array(np.add.reduceat(bits, np.cumsum(lengths) - lengths)), pa.array(lengths),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(rare))],
                    ["key", "row", "words", "known", "base", "score", "bytes", "rare"])

    kind = rows.schema["key"].dataType.simpleString()
    # A long text comes back in several pieces, which its row number holds together.
    scored = stored(rows.select("key", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(
        score, f"key {kind}, row long, words long, known long, base double, score double, bytes long, "
               "rare array<long>"), "scored")
    counted = F.coalesce("n", F.lit(0))
    rare = (scored.select("row", F.explode("rare").alias("word"))
            .join(words.select("code", "n"), F.col("word") == F.col("code"), "left")
            .select(F.lit(None).cast(kind).alias("key"), "row", F.lit(0).cast("long").alias("words"),
                    (counted > 0).cast("long").alias("known"),
                    F.log10((counted + 0.5) / F.lit(scale)).alias("base"),
                    F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("bytes")))
    sums = scored.drop("rare").unionByName(rare).groupBy("row").agg(
        F.max("key").alias("key"), *[F.sum(c).alias(c) for c in ("words", "known", "base", "score", "bytes")])
    return sums.select(
        F.col("key").alias(key), (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + int(texts > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.lit(end_score)).alias("base_score"), "score",
        (-F.col("score") / float(np.log10(2)) / F.col("bytes")).alias("bits_per_byte"))
