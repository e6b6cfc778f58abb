"""Batch jobs over the training tables and stored models: cleaning, folds,
scaling statistics, scoring and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import messages as M
from shelfwise.operators import evaluation as E
from shelfwise.operators import folds as FO
from shelfwise.operators import model_check as MC
from shelfwise.operators import scaler as SC
from shelfwise.operators import scoring as S
from shelfwise.operators.importance import withheld_inputs
from shelfwise.operators.statistics import ranking_areas
from shelfwise.plans import serving as SV
from shelfwise.session import shared_dir
from shelfwise.sources import training as TR
from shelfwise.sources.tables import read_table


def _model_tables(spark: SparkSession, base: str):
    return (read_table(spark, base, "models"), read_table(spark, base, "model_inputs"),
            read_table(spark, base, "tree_nodes"))


def scored_rows(rows: DataFrame, model: S.TreeModel) -> DataFrame:
    return S.score(rows, model, S.column_reader(rows))


def scored_test_set(spark: SparkSession, base: str, model_id: int) -> DataFrame:
    model = SV.load_stored_model(spark, base, model_id)
    return scored_rows(TR.labelled_split(spark, base, "test").rows, model)


# ---------------------------------------------------------------- queries


def load_labelled_training_set(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Training feature rows with their unambiguous label.

    Writes them and the three quarantines under ``out_dir`` (by default a fresh
    shared folder) and returns the labelled rows.
    """
    paths = write_labelled_training_set(spark, base, out_dir or shared_dir(spark, "training-set"))
    return spark.read.parquet(paths["rows"])


def write_labelled_training_set(spark: SparkSession, base: str, out_dir: str,
                                split: str = "train") -> dict[str, str]:
    """Write the cleaned rows and the three quarantines of one split.

    ``unlabelled`` holds feature rows whose id has no unambiguous label,
    ``orphan_labels`` labels without any feature row and ``conflicting`` the
    ids that carry both labels.
    """
    cleaned = TR.labelled_split(spark, base, split)
    outputs = {"rows": cleaned.rows, "unlabelled": cleaned.unlabelled_features,
               "orphan_labels": cleaned.orphan_labels, "conflicting": cleaned.conflicting_ids}
    paths = {}
    for name, df in outputs.items():
        paths[name] = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def check_model_tables(spark: SparkSession, base: str) -> DataFrame:
    """Every structural problem of the stored model tables, one row each."""
    return MC.check_model_tables(*_model_tables(spark, base))


def model_summary(spark: SparkSession, base: str) -> DataFrame:
    """Trees, nodes, leaves, depth and inputs of every sound stored model."""
    return MC.model_summary(*_model_tables(spark, base))


def score_feature_table(spark: SparkSession, base: str, model_id: int = 1, absent: str = "null") -> DataFrame:
    """Margin, probability and 0/1 label for every held-out feature row."""
    model = SV.load_stored_model(spark, base, model_id)
    rows = read_table(spark, base, "x_test")
    return S.score(rows, model, S.column_reader(rows, absent)).select("idx", "margin", "probability", "prediction")


def read_labels(predictions: DataFrame, text: str = "text") -> DataFrame:
    """``predictions`` with ``value``: a scorer's label text read as an integer, and 0 where it isn't one."""
    return predictions.withColumn("value", M.coerce_label(F.col(text)))


def class_report(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Per-class precision, recall, f1 and support on the cleaned held-out rows."""
    return E.class_report(scored_test_set(spark, base, model_id))


def overall_report(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Accuracy, macro and support-weighted averages on the cleaned held-out rows."""
    return E.overall_report(E.class_report(scored_test_set(spark, base, model_id)))


def confusion_matrix(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Held-out rows by true and predicted label, all four cells."""
    return E.confusion_matrix(scored_test_set(spark, base, model_id))


def log_loss(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Mean logistic loss of the model's class-1 probabilities on held-out rows."""
    return E.log_loss(scored_test_set(spark, base, model_id)) \
        .select(F.lit(model_id).cast("int").alias("model_id"), "rows", "log_loss")


def evaluation_report(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Full classification report (classes plus summary rows) for one stored model."""
    report = E.full_report(scored_test_set(spark, base, model_id))
    return report.select(F.lit(model_id).cast("int").alias("model_id"), *E.REPORT_COLUMNS)


def evaluate_and_report(spark: SparkSession, base: str, model_id: int = 1,
                        out_path: str | None = None) -> DataFrame:
    """Validate the model, score held-out rows and write the report.

    The model check raises before any row is scored; the report is written
    with ``mode("overwrite")`` to ``out_path`` (a fresh folder under the
    checkpoint root when omitted).
    """
    report = evaluation_report(spark, base, model_id)
    out_path = out_path or shared_dir(spark, "evaluation-report")
    report.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def _sound_models(spark: SparkSession, base: str) -> list[S.TreeModel]:
    models, inputs, nodes = _model_tables(spark, base)
    sound = MC.sound_models(models, MC.check_model_tables(models, inputs, nodes))
    ids = [r.model_id for r in sound.select("model_id").orderBy("model_id").collect()]
    return [S.load_model(models, inputs, nodes, i, validated=True) for i in ids]


def _scored_by_all(spark: SparkSession, base: str) -> DataFrame:
    """Held-out rows with the margin of every sound stored model, from one pass over the rows."""
    test = TR.labelled_split(spark, base, "test").rows
    found = F.array(*[F.struct(F.lit(m.model_id).alias("model_id"), S.margin_column(m, S.column_reader(test)).alias("margin"))
                      for m in _sound_models(spark, base)]) \
        .cast("array<struct<model_id:int,margin:double>>")
    return test.select("label", F.inline(found))


def ranking_quality(spark: SparkSession, base: str) -> DataFrame:
    """How well each sound stored model ranks held-out shoppers, whatever the cut-off.

    Margins that agree to nine decimals are equal.
    """
    scored = _scored_by_all(spark, base).withColumn("score", F.round("margin", 9))
    return ranking_areas(scored, "model_id")


def input_importance(spark: SparkSession, base: str) -> DataFrame:
    """The held-out accuracy that each sound stored model loses when one of its inputs is missing."""
    return withheld_inputs(TR.labelled_split(spark, base, "test").rows, _sound_models(spark, base))


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    """Held-out accuracy and f1 of every sound stored model, side by side.

    All models score a row in the same pass over the test set.
    """
    models = _model_tables(spark, base)[0]
    scored = _scored_by_all(spark, base).select(
        "label", "model_id", (F.col("margin") > 0).cast("int").alias("prediction"))
    metrics = E.summary_metrics(scored, ["model_id"])
    return metrics.join(models.select("model_id", "kind"), "model_id").select(
        "model_id", "kind", "rows", "accuracy", "macro_f1", "weighted_f1")


def standardise_features(spark: SparkSession, base: str) -> DataFrame:
    """Scaler statistics of every feature column over the cleaned training rows."""
    rows = TR.labelled_split(spark, base, "train").rows
    cols = [c for c in TR.feature_columns(rows) if c != TR.LABEL]
    return SC.fit_statistics(rows, cols)


def training_folds(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    rows = TR.labelled_split(spark, base, "train").rows
    order = [TR.KEY] + [c for c in TR.feature_columns(rows) if c != TR.LABEL]
    return FO.assign_folds(rows, TR.LABEL, order, k)


def assign_cv_folds(spark: SparkSession, base: str) -> DataFrame:
    """Three stratified, contiguous folds of the cleaned training rows."""
    return training_folds(spark, base).select("label", "rank", "idx", "fold")


def kfold_accuracy_fixed_model(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """A stored model's accuracy on each training fold and overall (fold null)."""
    model = SV.load_stored_model(spark, base, model_id)
    scored = scored_rows(training_folds(spark, base), model)
    return scored.rollup("fold").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("correct")) \
        .withColumn("accuracy", F.col("correct") / F.col("rows"))


def label_balance(spark: SparkSession, base: str) -> DataFrame:
    """Class shares of the cleaned training and test sets and the majority share."""
    parts = [TR.labelled_split(spark, base, split).rows
             .groupBy(F.lit(split).alias("split"), "label").agg(F.count(F.lit(1)).alias("rows"))
             for split in ("train", "test")]
    counts = parts[0].unionByName(parts[1])
    totals = counts.groupBy("split").agg(F.sum("rows").alias("_total"),
                                         F.max("rows").alias("_top"))
    return counts.join(totals, "split").select(
        "split", "label", "rows", (F.col("rows") / F.col("_total")).alias("share"),
        (F.col("_top") / F.col("_total")).alias("majority"))


def train_test_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Customer ids present in both the training and held-out feature tables."""
    train = read_table(spark, base, "x_train").groupBy("idx").agg(
        F.count(F.lit(1)).alias("train_rows"))
    test = read_table(spark, base, "x_test").groupBy("idx").agg(
        F.count(F.lit(1)).alias("test_rows"))
    return train.join(test, "idx")


def feature_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Blank cells per column of the raw training and held-out feature tables."""
    parts = []
    for name in ("x_train", "x_test"):
        df = read_table(spark, base, name)
        cols = df.columns
        totals = df.agg(F.count(F.lit(1)).alias("rows"),
                        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                     F.col(f"n{i}").cast("long").alias("nulls"))
                            for i, c in enumerate(cols)])
        parts.append(totals.select(F.lit(name).alias("table_name"), "rows", F.inline(entries)))
    out = parts[0].unionByName(parts[1])
    return out.select("table_name", "column_name", "rows", "nulls",
                      (F.col("nulls") / F.col("rows")).alias("share"))


def feature_drift_train_vs_live(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Each model input's training mean against its mean in live feature maps."""
    rows = TR.labelled_split(spark, base, "train").rows
    train_cols = set(TR.feature_columns(rows)) - {TR.LABEL}
    inputs = [(p, f) for p, f in SV.model_input_list(spark, base, model_id) if f in train_cols]
    train = rows.agg(*[F.struct(F.avg(F.col(f).cast("double")).alias("m"),
                                F.stddev_pop(F.col(f).cast("double")).alias("s")).alias(f"t{i}")
                       for i, (_p, f) in enumerate(inputs)])
    live_maps = SV.with_features(SV.paired_records(spark, base))
    live = live_maps.agg(*[F.struct(
        F.avg(F.try_element_at("features", F.lit(f)).cast("double")).alias("m"),
        F.count(F.try_element_at("features", F.lit(f))).alias("n")).alias(f"l{i}")
        for i, (_p, f) in enumerate(inputs)])
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"t{i}.m").alias("train_mean"),
                                 F.col(f"t{i}.s").alias("train_sd"),
                                 F.col(f"l{i}.m").alias("live_mean"),
                                 F.col(f"l{i}.n").alias("live_rows"))
                        for i, (_p, f) in enumerate(inputs)])
    both = train.withColumn("_k", F.lit(0)).join(live.withColumn("_k", F.lit(0)), "_k")
    out = both.select(F.inline(entries))
    shift = F.when((F.col("train_sd") != 0) & (F.col("live_rows") > 0),
                   (F.col("live_mean") - F.col("train_mean")) / F.col("train_sd"))
    return out.withColumn("shift", shift)
