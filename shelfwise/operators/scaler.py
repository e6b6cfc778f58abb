"""Standardisation: centre and scale every feature by the population deviation.

``fit`` is one aggregation pass (mean, population deviation and non-null
count per column, all partial aggregates); ``transform`` is column arithmetic.
A column with zero or undefined deviation gets scale 1.  Nulls stay null.

:class:`Standardiser` wraps the same logic as a ``pyspark.ml`` Estimator so
it can sit in a ``Pipeline`` and be refitted inside every cross-validation
fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: position, feature, mean, scale, rows (non-null cells)."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"),
                 F.count(x).alias(f"n{i}")]
    one = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(i).cast("int").alias("position"), F.lit(c).alias("feature"),
                 F.col(f"m{i}").alias("mean"),
                 F.when((F.col(f"s{i}").isNull()) | (F.col(f"s{i}") == 0), F.lit(1.0))
                 .otherwise(F.col(f"s{i}")).alias("scale"),
                 F.col(f"n{i}").alias("rows"))
        for i, c in enumerate(columns)])
    return one.select(F.inline(entries))


def scaled(column: str, mean: float | None, scale: float) -> F.Column:
    m = 0.0 if mean is None else float(mean)
    return (F.col(column).cast("double") - F.lit(m)) / F.lit(float(scale))


class _StandardiserParams(HasInputCols, HasOutputCol):
    fillMissing = Param(Params._dummy(), "fillMissing",
                        "value put in the assembled vector for a missing input "
                        "(0.0 is the training mean after scaling)",
                        typeConverter=TypeConverters.toFloat)


class Standardiser(Estimator, _StandardiserParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fit means and population deviations; emits a dense vector of scaled inputs."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCol="features", fillMissing=0.0):
        super().__init__()
        self._setDefault(outputCol="features", fillMissing=0.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "StandardiserModel":
        cols = self.getInputCols()
        stats = fit_statistics(dataset, cols).orderBy("position").collect()
        model = StandardiserModel(inputCols=cols, outputCol=self.getOutputCol(),
                                  fillMissing=self.getOrDefault(self.fillMissing))
        model.means = [r["mean"] for r in stats]
        model.scales = [r["scale"] for r in stats]
        return self._copyValues(model)


class StandardiserModel(Model, _StandardiserParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies fitted statistics with column arithmetic, then assembles a vector."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCol="features", fillMissing=0.0):
        super().__init__()
        self._setDefault(outputCol="features", fillMissing=0.0)
        self._set(**self._input_kwargs)
        self.means: list[float | None] = []
        self.scales: list[float] = []

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from pyspark.ml.functions import array_to_vector
        fill = float(self.getOrDefault(self.fillMissing))
        values = [F.coalesce(scaled(c, m, s), F.lit(fill))
                  for c, m, s in zip(self.getInputCols(), self.means, self.scales)]
        return dataset.withColumn(self.getOutputCol(), array_to_vector(F.array(*values)))
