"""What a model loses when one of its inputs is missing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import scoring as S


def withheld_inputs(rows: DataFrame, models: list[S.TreeModel], label: str = "label") -> DataFrame:
    """Per model and input: how many predictions change, and the accuracy lost, when it is read as null.

    ``rows`` are read once.  Each task walks only the trees that split on the
    withheld input again and returns counts, one row per model, input and batch.
    Without rows the accuracies are null.
    """
    spark = rows.sparkSession
    inputs = spark.createDataFrame([(m.model_id, i, f) for m in models for i, f in enumerate(m.features)],
                                   "model_id int, position int, feature string")
    if not models:
        return _rates(inputs.select("*", *[F.lit(None).cast("long").alias(c) for c in ("rows", "changed", "right", "right_without")]))
    parts = [(m.model_id, m.base_margin, len(m.features), S.model_arrays(m), _trees_by_input(m)) for m in models]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            truth = batch.column(0).to_numpy(zero_copy_only=False) == 1
            found = []
            for scaled, (model_id, base, width, arrays, trees_of) in zip(batch.columns[1:], parts, strict=True):
                values = scaled.flatten().to_numpy(zero_copy_only=False).reshape(len(truth), width)
                walk = S.make_walker(arrays)
                leaves = walk(values)
                whole = base + leaves.sum(axis=1) > 0
                for position, trees in enumerate(trees_of):
                    without = whole
                    if len(trees):
                        kept, blank = leaves.copy(), values.copy()
                        blank[:, position] = np.nan
                        kept[:, trees] = walk(blank, trees)
                        without = base + kept.sum(axis=1) > 0
                    found.append((model_id, position, len(truth), int((without != whole).sum()),
                                  int((whole == truth).sum()), int((without == truth).sum())))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), _COUNTS.types)], schema=_COUNTS)

    scaled = [F.array(*S.scaled_columns(m, S.column_reader(rows))).alias(f"m{i}") for i, m in enumerate(models)]
    counts = rows.select(F.col(label).cast("int").alias("label"), *scaled).mapInArrow(
        count, "model_id int, position int, rows long, changed long, right long, right_without long")
    totals = counts.groupBy("model_id", "position").agg(*[F.sum(c).alias(c) for c in ("rows", "changed", "right", "right_without")])
    return _rates(inputs.join(totals, ["model_id", "position"], "left"))


_COUNTS = pa.schema([("model_id", pa.int32()), ("position", pa.int32()), ("rows", pa.int64()), ("changed", pa.int64()),
                     ("right", pa.int64()), ("right_without", pa.int64())])


def _rates(counts: DataFrame) -> DataFrame:
    return counts.select("model_id", "position", "feature", F.coalesce("rows", F.lit(0)).alias("rows"),
                         F.coalesce("changed", F.lit(0)).alias("changed"),
                         (F.col("right_without") / F.col("rows")).alias("accuracy_without"),
                         ((F.col("right") - F.col("right_without")) / F.col("rows")).alias("loss"))


def _trees_by_input(model: S.TreeModel) -> list[np.ndarray]:
    """For each input, the trees that split on it; a tree's nodes follow its root."""
    tree = np.searchsorted(model.roots, np.arange(model.n_nodes), side="right") - 1
    return [np.unique(tree[model.feat == i]) for i in range(len(model.features))]
