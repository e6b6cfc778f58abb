"""Quality reports for binary classifiers: all sums over a confusion matrix.

The rows are aggregated once into the four confusion cells (partial
aggregation, so any number of rows costs one small shuffle); every metric is
then arithmetic over that tiny table.  0/0 gives 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["class", "precision", "recall", "f1", "support"]


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_matrix(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction", classes=(0, 1)) -> DataFrame:
    """Rows per (label, prediction) cell, including empty cells of ``classes``."""
    counts = scored.groupBy(F.col(label).cast("int").alias("label"),
                            F.col(prediction).cast("int").alias("prediction")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    spark = scored.sparkSession
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes],
                                 "label int, prediction int")
    return grid.join(counts, ["label", "prediction"], "full") \
        .select("label", "prediction", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def class_report(scored: DataFrame, label: str = "label",
                 prediction: str = "prediction", group: list[str] | None = None) -> DataFrame:
    """Per-class precision, recall, f1 and support; classes seen in labels or predictions."""
    group = group or []
    cells = scored.groupBy(*group, F.col(label).cast("int").alias("_y"),
                           F.col(prediction).cast("int").alias("_p")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    # A cell counts for its label and for its prediction.
    none = F.lit(0).cast("long")
    right = F.when(F.col("_y") == F.col("_p"), F.col("_n")).otherwise(none)
    roles = F.array(
        F.struct(F.col("_y").alias("_c"), F.col("_n").alias("support"), right.alias("_tp"), none.alias("_predicted")),
        F.struct(F.col("_p").alias("_c"), none.alias("support"), none.alias("_tp"), F.col("_n").alias("_predicted")))
    sums = cells.select(*group, F.inline(roles)).groupBy(*group, "_c").agg(
        *[F.sum(c).alias(c) for c in ("support", "_tp", "_predicted")])
    out = sums.select(*group, F.col("_c").cast("string").alias("class"),
                      _ratio(F.col("_tp"), F.col("_predicted")).alias("precision"),
                      _ratio(F.col("_tp"), F.col("support")).alias("recall"), "support")
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1).select(*group, *REPORT_COLUMNS)


def _summary_row(name: str, p: str, r: str, f: str):
    return F.struct(F.lit(name).alias("class"), F.col(p).alias("precision"),
                    F.col(r).alias("recall"), F.col(f).alias("f1"))


def _right_rows():
    """Rows whose prediction is right, from the classes' recall and support."""
    return F.sum(F.round(F.col("recall") * F.col("support")))


def overall_report(per_class: DataFrame, group: list[str] | None = None) -> DataFrame:
    """'accuracy', 'macro avg' and 'weighted avg' rows from a per-class report."""
    keys = group or []
    # With a constant key, a report without classes has no summary rows.
    both = per_class.withColumn("_all", F.lit(0)).groupBy(*keys, "_all").agg(
        F.sum("support").alias("_rows"), _right_rows().alias("_ok"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        _ratio(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        _ratio(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        _ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"))
    rows = F.array(
        F.struct(F.lit("accuracy").alias("class"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"),
                 _ratio(F.col("_ok"), F.col("_rows")).alias("f1")),
        _summary_row("macro avg", "mp", "mr", "mf"),
        _summary_row("weighted avg", "wp", "wr", "wf"))
    return both.select(*keys, F.inline(rows), F.col("_rows").cast("long").alias("support")) \
        .select(*keys, *REPORT_COLUMNS)


def full_report(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                group: list[str] | None = None) -> DataFrame:
    """Per-class rows followed by the three summary rows, as one table."""
    per_class = class_report(scored, label, prediction, group)
    return per_class.unionByName(overall_report(per_class, group))


def log_loss(scored: DataFrame, label: str = "label", probability: str = "probability",
             eps: float = 1e-15, group: list[str] | None = None) -> DataFrame:
    """Mean logistic loss of class-1 probabilities clipped to ``[eps, 1 - eps]``."""
    group = group or []
    p = F.least(F.greatest(F.col(probability), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return scored.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), F.avg(loss).alias("log_loss"))


def summary_metrics(scored: DataFrame, group: list[str], label: str = "label",
                    prediction: str = "prediction") -> DataFrame:
    """rows, accuracy, macro f1 and support-weighted f1 per group."""
    per_class = class_report(scored, label, prediction, group)
    return per_class.groupBy(*group).agg(
        F.sum("support").alias("rows"), _ratio(_right_rows(), F.sum("support")).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
        _ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("weighted_f1"))

