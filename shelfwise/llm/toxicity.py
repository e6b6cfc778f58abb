"""Toxicity scores from a linear classifier on character n-grams.

Each text is the set of its hashed character n-grams.  A feature's value is its
naive Bayes log-count ratio: the log of how much more often toxic training
texts hold it than the others.  Logistic regression then weighs the features.

The ratios cover every labelled text.  The regression is fitted on at most
``fit_rows`` labelled texts, chosen by a hash of their keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.storage import column, stored
from shelfwise.llm.words import word_pieces

FEATURE_BITS = 18
SIZES = (3, 4, 5)
PRIOR = 4.0
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def features(text: str | None) -> np.ndarray:
    """Sorted numbers of the hashed character n-grams that the text holds.

    Letters ``A`` to ``Z`` are lower-cased and blanks between words count as
    one space, also before the first word and after the last.
    """
    seen = np.zeros(1 << FEATURE_BITS, bool)
    before = b""
    for words in word_pieces(text):
        joined = before + b" " + b" ".join(words) + b" "
        codes = np.frombuffer(joined, np.uint8).astype(np.uint64)
        packed = codes.copy()
        for size in range(2, max(SIZES) + 1):
            packed = (packed[:-1] << np.uint64(8)) | codes[size - 1:]
            if size in SIZES:
                mixed = (packed + np.uint64(size << 56)) * _MULTIPLIER
                seen[(mixed >> np.uint64(64 - FEATURE_BITS)).view(np.int64)] = True
        before = joined[-max(SIZES):-1]
    return np.flatnonzero(seen).astype(np.int32)


def log_count_ratios(labelled: DataFrame, prior: float = PRIOR) -> np.ndarray:
    """Each feature's log-count ratio over all rows of ``(text, toxic)``.

    ``prior`` texts of the average kind are added to every count, so a feature
    seen in few texts stays near 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, (1 << FEATURE_BITS) + 1), np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                own = held[int(toxic.as_py())]
                own[features(text.as_py())] += 1
                own[-1] += 1
        some = np.flatnonzero(held.any(axis=0)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[0][some]), pa.array(held[1][some])],
                                         ["feature", "clean", "toxic"])

    found = (labelled.select("text", "toxic").mapInArrow(count, "feature int, clean long, toxic long")
             .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .toPandas())
    counts = np.zeros((2, (1 << FEATURE_BITS) + 1))
    counts[:, found["feature"]] = found["clean"], found["toxic"]
    texts = counts[:, -1:]
    share = texts / max(texts.sum(), 1)
    rates = (counts[:, :-1] + prior * share) / np.maximum(texts + prior * share, 1e-9)
    return (np.log(np.maximum(rates[1], 1e-12)) - np.log(np.maximum(rates[0], 1e-12))) \
        if texts.all() else np.zeros(1 << FEATURE_BITS)


def fit(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, passes: int = 5,
        rate: float = 0.2, penalty: float = 1e-6) -> tuple[np.ndarray, float]:
    """Logistic regression by adaptive gradient steps; both classes weigh the same."""
    weights, bias = np.zeros(len(ratios)), 0.0
    squares, bias_square = np.full(len(ratios), 1e-6), 1e-6
    weight_of = len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))
    weight_of = np.sqrt(weight_of)
    random = np.random.default_rng(0)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            at = rows[i]
            value = ratios[at]
            margin = weights[at] @ value + bias
            slope = weight_of[labels[i]] * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[i])
            step = slope * value + penalty * weights[at]
            squares[at] += step * step
            weights[at] -= rate * step / np.sqrt(squares[at])
            bias_square += slope * slope
            bias -= rate * slope / np.sqrt(bias_square)
    return weights * ratios, bias


def train(labelled: DataFrame, fit_rows: int = 6000) -> tuple[np.ndarray, float]:
    """Feature weights and bias from ``(key, text, toxic)``.

    ``fit_rows`` bounds the texts of the regression, which one task fits.  Rows
    with a null label are left out; a null text has no feature.  With one class
    or none, every text scores that class's share.
    """
    rows = stored(labelled.where("toxic is not null").select(
        "key", "text", (F.col("toxic") != 0).cast("int").alias("toxic")), "labelled")
    ratios = log_count_ratios(rows)
    total, toxic = rows.agg(F.count("*"), F.sum("toxic")).first()
    if not total or toxic in (0, total):
        return np.zeros(1 << FEATURE_BITS), 6.0 if total and toxic else -6.0
    share = min(1.0, 0.9 * fit_rows / total)
    sample = rows.where(F.pmod(F.xxhash64("key", F.lit(7)), F.lit(1 << 20)) < int(share * (1 << 20)))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, labels = [], []
        for batch in batches:
            found += [features(x.as_py()) for x in batch["text"]]
            labels += batch["toxic"].to_pylist()
        weights, bias = fit(found, np.array(labels, np.int64), ratios) if found \
            else (np.zeros(len(ratios)), 0.0)
        yield pa.RecordBatch.from_arrays(
            [pa.array([weights.astype(np.float32).tobytes()]), pa.array([bias])], ["weights", "bias"])

    fitted = (sample.repartition(1).sortWithinPartitions("key").select("text", "toxic")
              .mapInArrow(learn, "weights binary, bias double").first())
    return np.frombuffer(fitted["weights"], np.float32), fitted["bias"]


def score(docs: DataFrame, weights: np.ndarray, bias: float, text: str = "text",
          score_as: str = "score") -> DataFrame:
    """Add the probability that a row's text is toxic; empty and null texts get one too.

    Other columns and repeated rows pass unchanged; a column named like the
    output is replaced.
    """
    kept = docs.select(*[column(c) for c in docs.columns if c != score_as])
    at = kept.columns.index(text)
    model = docs.sparkSession.sparkContext.broadcast(np.asarray(weights, np.float32))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.fromiter((model.value[features(x.as_py())].sum(dtype=np.float64) + bias
                                   for x in batch.column(at)), np.float64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))))],
                [*batch.schema.names, score_as])

    return kept.mapInArrow(weigh, T.StructType([*kept.schema, T.StructField(score_as, T.DoubleType())]))
