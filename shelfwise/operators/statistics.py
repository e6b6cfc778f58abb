"""Statistics as column expressions and distributed aggregates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import shared_dir

_TERMS = 120


def chi_square_tail(x: Column) -> Column:
    """Probability that a chi-square variable with one degree of freedom exceeds ``x``.

    That is the complementary error function of the root of ``x / 2``.  Below 2 it is
    one minus a series of positive terms; above, a continued fraction, which loses no
    digits however small the result is.
    """
    half = x.cast("double") / 2
    z = F.sqrt(half)
    scale = F.exp(-half) / math.sqrt(math.pi)
    start = F.struct(z.alias("term"), z.alias("total"))

    def add(state: Column, n: Column) -> Column:
        term = state["term"] * 2 * half / (2 * n + 1)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    steps = F.sequence(F.lit(1), F.lit(_TERMS))
    series = F.aggregate(steps, start, add, lambda state: state["total"])
    fraction = F.aggregate(steps, z, lambda below, n: z + (_TERMS + 1 - n) / F.lit(2.0) / below)
    return F.when(z < 2, 1 - 2 * scale * series).otherwise(scale / fraction)


def ranking_areas(scored: DataFrame, by: str, score: str = "score", label: str = "label") -> DataFrame:
    """Area under the ROC curve per group: ``(by, rows, positives, auc)``.

    Rows are first counted per distinct score.  How many lie below a score comes
    from running counts within ranges of scores and the sums of the ranges before,
    so no task sorts a whole group.  Equal scores count half.  ``auc`` is null where
    all labels are equal.
    """
    spark = scored.sparkSession
    path = shared_dir(spark, "score-counts")
    scored.groupBy(by, score).agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")) \
        .repartitionByRange(by, score).withColumn("part", F.spark_partition_id()).write.parquet(path)
    counts = spark.read.parquet(path)
    earlier = Window.partitionBy(by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy(by, "part").agg(F.sum("neg").alias("n")).select(
        by, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    lower = Window.partitionBy(by, "part").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("lower", F.coalesce(F.sum("neg").over(lower), F.lit(0))).join(parts, [by, "part"])
    # Twice the number of pairs won, to stay with whole numbers.
    won = F.col("pos").cast("decimal(18,0)") * (2 * (F.col("before") + F.col("lower")) + F.col("neg")).cast("decimal(19,0)")
    return ranked.groupBy(by).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("rows"), F.sum("pos").alias("positives"), F.sum(won).alias("won")).select(
        by, "rows", "positives",
        F.try_divide(F.col("won").cast("double"), 2.0 * F.col("positives") * (F.col("rows") - F.col("positives"))).alias("auc"))
