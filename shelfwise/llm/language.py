"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is bound
into one vector by multiplying the letters' vectors, each rotated by its place;
a text is the sum of its runs, and a language the sum of its training texts.
The language whose vector has the largest cosine with the text's wins.

Sums are over whole numbers, so a profile doesn't depend on how the texts were
dealt out to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.storage import column

DIMENSIONS = 1024
UNKNOWN = "und"
PIECE_CHARS = 1 << 20
GROUP_TEXTS, GROUP_RUNS = 256, 1 << 19
BLOCK_RUNS = 4096
_CHAR_BITS = 21


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_runs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of three letters, packed into longs, and how often each occurs.

    Letters are lower-cased; anything else between them counts as one gap, also
    before and after the text.
    """
    ids, counts = [], []
    carried = np.zeros(1, np.int64)
    text = text or ""
    for start in range(0, len(text), PIECE_CHARS):
        piece = text[start:start + PIECE_CHARS].lower().encode("utf-32-le", "surrogatepass")
        chars = np.frombuffer(piece, np.uint32).astype(np.int64)
        chars[~_is_letter()[chars]] = 0
        end = [0] if start + PIECE_CHARS >= len(text) else []
        chars = np.concatenate([carried, chars, end]).astype(np.int64)
        chars = chars[np.concatenate([[True], (chars[1:] != 0) | (chars[:-1] != 0)])]
        carried = chars[-2:]
        runs = (chars[:-2] << 2 * _CHAR_BITS) | (chars[1:-1] << _CHAR_BITS) | chars[2:]
        found, n = np.unique(runs, return_counts=True)
        ids.append(found)
        counts.append(n)
    if not ids:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(ids), np.concatenate(counts)


@lru_cache(maxsize=1 << 14)
def _letter_vector(letter: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng([letter, dimensions]).integers(0, 2, dimensions, np.int8) * 2 - 1


def _run_vectors(ids: np.ndarray, dimensions: int) -> np.ndarray:
    """Each run's letters, rotated by their place and multiplied."""
    out = np.ones((len(ids), dimensions), np.int8)
    for place in range(3):
        letters, at = np.unique((ids >> place * _CHAR_BITS) & ((1 << _CHAR_BITS) - 1),
                                return_inverse=True)
        out *= np.stack([np.roll(_letter_vector(int(x), dimensions), place) for x in letters])[at]
    return out


def bundle(rows: list[tuple[np.ndarray, np.ndarray]], dimensions: int = DIMENSIONS) -> np.ndarray:
    """One vector per row of ``(runs, counts)``: the sum of its runs' vectors."""
    out = np.zeros((len(rows), dimensions), np.float32)
    if not rows:
        return out
    of = np.repeat(np.arange(len(rows)), [len(ids) for ids, _ in rows])
    ids = np.concatenate([ids for ids, _ in rows])
    counts = np.concatenate([n for _, n in rows])
    distinct = np.unique(ids)
    place = np.searchsorted(distinct, ids)
    order = np.argsort(place // BLOCK_RUNS, kind="stable")
    bounds = np.searchsorted(place[order] // BLOCK_RUNS, np.arange(len(distinct) // BLOCK_RUNS + 2))
    for block, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if a == b:
            continue
        at, part = order[a:b], distinct[block * BLOCK_RUNS:(block + 1) * BLOCK_RUNS]
        table = np.bincount(of[at] * len(part) + place[at] - block * BLOCK_RUNS,
                            weights=counts[at], minlength=len(rows) * len(part))
        out += table.reshape(len(rows), len(part)).astype(np.float32) \
            @ _run_vectors(part, dimensions).astype(np.float32)
    return out


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang",
                   dimensions: int = DIMENSIONS, most_languages: int = 2000) -> dict[str, np.ndarray]:
    """A vector for each value of ``lang``, from all rows where it isn't null.

    Tasks count letter runs by language; the vectors are summed by Spark.  Only
    the finished profiles reach the driver; more than ``most_languages`` of
    them raise an error.
    """
    source = docs.select(column(lang).cast("string").alias("lang"),
                         column(text).cast("string").alias("text")).where("lang is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for group in _groups(batch["text"]):
                runs: dict[str, list] = {}
                for i, found in group:
                    runs.setdefault(batch["lang"][i].as_py(), []).append(found)
                merged = [tuple(map(np.concatenate, zip(*x, strict=True))) for x in runs.values()]
                for name, vector in zip(runs, bundle(merged, dimensions), strict=True):
                    sums[name] = sums.get(name, 0) + vector.astype(np.int64)
        for name, vector in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * dimensions), pa.array(np.arange(dimensions, dtype=np.int32)),
                 pa.array(vector)], ["lang", "place", "value"])

    summed = (source.mapInArrow(count, "lang string, place int, value long")
              .groupBy("lang", "place").agg(F.sum("value").alias("value")))
    found = summed.limit(most_languages * dimensions + 1).toPandas()
    if len(found) > most_languages * dimensions:
        raise ValueError(f"more than {most_languages} languages in column {lang}")
    return {str(name): part.sort_values("place")["value"].to_numpy(np.float64)
            for name, part in sorted(found.groupby("lang"))}


def _groups(texts: pa.Array) -> Iterator[list[tuple[int, tuple[np.ndarray, np.ndarray]]]]:
    """Texts' letter runs, in groups of bounded size."""
    group, runs = [], 0
    for i, value in enumerate(texts):
        found = letter_runs(value.as_py())
        group.append((i, found))
        runs += len(found[0])
        if len(group) >= GROUP_TEXTS or runs >= GROUP_RUNS:
            yield group
            group, runs = [], 0
    if group:
        yield group


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text",
             lang_as: str = "lang_pred", score_as: str = "score") -> DataFrame:
    """Add the most similar language and its cosine (0 at least) to every row.

    A null text, or one without a letter, gets ``und`` and 0, as does every text
    when there are no profiles.  Equal cosines go to the first name in code
    point order.  Repeated rows and other columns pass unchanged; a column that
    has the name of an output is replaced.
    """
    names = sorted(profiles)
    dimensions = len(profiles[names[0]]) if names else DIMENSIONS
    table = np.array([profiles[n] / max(np.linalg.norm(profiles[n]), 1e-9) for n in names],
                     np.float32).reshape(len(names), dimensions)
    kept = docs.select(*[column(c) for c in docs.columns if c not in (lang_as, score_as)])
    schema = T.StructType([*kept.schema, T.StructField(lang_as, T.StringType()),
                           T.StructField(score_as, T.DoubleType())])
    at = kept.columns.index(text)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            for group in _groups(batch.column(at)) if names else ():
                rows = [(i, found) for i, found in group if (found[0] != 0).any()]
                vectors = bundle([found for _, found in rows], dimensions)
                length = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
                cosine = (vectors @ table.T) / length[:, None]
                where = [i for i, _ in rows]
                if where:
                    best[where] = np.array(names, object)[cosine.argmax(axis=1)]
                    score[where] = np.clip(cosine.max(axis=1), 0, 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(best, pa.string()), pa.array(score)],
                [*batch.schema.names, lang_as, score_as])

    return kept.mapInArrow(compare, schema)
