"""Model training: scaler plus tree ensembles, grid search, reports and export.

Every fit standardises its inputs on its own training rows.  The forest is a
``pyspark.ml`` Pipeline of :class:`Standardiser` and MLlib's learner, which
doesn't accept missing cells: they become the scaled mean (0), and the exported
tables route a missing input the way 0 is routed.

Boosted trees are fitted by :mod:`operators.boosting` on all training rows, which
stay in Spark.  Folds are the stratified contiguous folds of
:mod:`operators.folds`; a grid search grows the fits of all candidates and folds
together.

Every job takes ``fmt``, the format of the training tables: ``parquet`` or ``csv``.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from datetime import datetime, timezone

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import boosting as B
from shelfwise.operators import evaluation as E
from shelfwise.operators import model_check as MC
from shelfwise.operators import scoring as S
from shelfwise.operators.folds import assign_folds
from shelfwise.operators.scaler import Standardiser
from shelfwise.session import shared_dir
from shelfwise.sources import training as TR

SEED = 42

# The tuning grid: trees, depth and learning rate,
# with row and column sampling fixed at 0.8.
GRID = {"trees": [100, 200], "depth": [4, 6], "rate": [0.05, 0.1]}
SAMPLING = 0.8
BEST = {"trees": 200, "depth": 6, "rate": 0.1}


@dataclass(frozen=True)
class Candidate:
    """One grid setting; ``number`` is its position in the grid order."""

    number: int
    trees: int
    depth: int
    rate: float


def expand_grid(grid: dict | None = None) -> list[Candidate]:
    """Candidates in a fixed order: rate slowest, then depth, then trees."""
    grid = grid or GRID
    out = []
    for i, (rate, depth, trees) in enumerate(itertools.product(grid["rate"], grid["depth"],
                                                               grid["trees"])):
        out.append(Candidate(i, trees, depth, rate))
    return out


def feature_names(rows: DataFrame) -> list[str]:
    return [c for c in TR.feature_columns(rows) if c != TR.LABEL]


def fit_table(rows: DataFrame, features: list[str]) -> tuple[DataFrame, list[str]]:
    """Inputs, label, fold (0 without any) and row hash for :func:`boosting.fit_rows`, and the inputs' names."""
    fold = F.col("fold") if "fold" in rows.columns else F.lit(0)
    names = [f"x{i}" for i in range(len(features))]
    values = [F.col(f"`{c}`").cast("double") for c in features]
    return rows.select(*[F.when(~F.isnan(v), v).alias(n) for v, n in zip(values, names, strict=True)],
                       F.col(TR.LABEL).cast("int").alias("label"), fold.cast("int").alias("fold"),
                       F.xxhash64(*[F.col(f"`{c}`") for c in (TR.KEY, *features, TR.LABEL)]).alias("mark")), names


def fit_boosted(rows: DataFrame, trees: int, depth: int, rate: float) -> tuple[B.BoostedTrees, list[str]]:
    """Scaler and boosted trees on all labelled ``rows``."""
    features = feature_names(rows)
    settings = B.BoostingSettings(trees, depth, rate, SAMPLING, SEED)
    return B.fit_rows(*fit_table(rows, features), [B.Fit(settings)])[0][0], features


def forest_pipeline(features: list[str], trees: int = 100, depth: int = 8,
                    seed: int = SEED) -> Pipeline:
    rf = RandomForestClassifier(labelCol=TR.LABEL, featuresCol="features", numTrees=trees,
                                maxDepth=depth, featureSubsetStrategy="sqrt", seed=seed)
    return Pipeline(stages=[Standardiser(inputCols=features, outputCol="features"), rf])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """idx, label, prediction and class-1 probability (prediction = probability > 0.5)."""
    out = model.transform(rows)
    p1 = vector_to_array(F.col("probability"))[1]
    return out.select("idx", F.col(TR.LABEL).cast("int").alias("label"),
                      (p1 > 0.5).cast("int").alias("prediction"), p1.alias("probability"))


def accuracy(predictions: DataFrame) -> float:
    row = predictions.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()
    return float(row[0] or 0.0)


def training_rows(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    return TR.labelled_split(spark, base, "train", fmt).rows


def test_rows(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    return TR.labelled_split(spark, base, "test", fmt).rows


def cross_validate(rows: DataFrame, candidates: list[Candidate], k: int = 3) -> DataFrame:
    """Mean held-fold accuracy per candidate over ``k`` folds.

    A fit with fewer trees is the start of one with more, so candidates that
    differ only in their number of trees are read off the same fit.
    """
    features = feature_names(rows)
    folded = assign_folds(rows, TR.LABEL, [TR.KEY] + features, k).drop("rank", "n")
    most: dict[tuple[int, float], int] = {}
    for c in candidates:
        most[c.depth, c.rate] = max(c.trees, most.get((c.depth, c.rate), 0))
    fits = [B.Fit(B.BoostingSettings(trees, depth, rate, SAMPLING, SEED), held)
            for (depth, rate), trees in most.items() for held in range(k)]
    _, reports = B.fit_rows(*fit_table(folded, features), fits, {c.trees for c in candidates})
    starts = {setting: k * i for i, setting in enumerate(most)}
    return rows.sparkSession.createDataFrame(
        [(c.number, c.trees, c.depth, c.rate, float(reports[c.trees][at:at + k].mean()))
         for c in candidates for at in [starts[c.depth, c.rate]]],
        "candidate int, trees int, depth int, rate double, accuracy double")


def mark_best(scores: DataFrame) -> DataFrame:
    """``best`` is true for the highest accuracy, lowest candidate number among ties."""
    top = scores.orderBy(F.desc("accuracy"), F.asc("candidate")).limit(1) \
        .select("candidate", F.lit(True).alias("best"))
    return scores.join(top, "candidate", "left").select(
        "candidate", "trees", "depth", "rate", "accuracy",
        F.coalesce("best", F.lit(False)).alias("best"))


# ---------------------------------------------------------------- model tables


def _saved_nodes(spark: SparkSession, tree_model, name: str) -> DataFrame:
    path = shared_dir(spark, name)
    tree_model.write().overwrite().save(path)
    return spark.read.parquet(f"{path}/data")


def export_boosted(spark: SparkSession, model: B.BoostedTrees, features: list[str], model_id: int,
                   params: dict[str, str]) -> dict[str, DataFrame]:
    """Model tables (models, model_inputs, tree_nodes) of a fitted scaler and boosted trees."""
    nodes = pd.DataFrame({
        "model_id": model_id, "tree": model.tree, "node": model.node, "feature": model.feature,
        "threshold": model.threshold, "left_child": model.left, "right_child": model.right,
        "missing_left": model.missing_left.astype(bool), "leaf": model.leaf})
    is_split, names = F.col("feature") >= 0, F.array(*map(F.lit, features))
    table = spark.createDataFrame(nodes, "model_id int, tree int, node int, feature int, threshold double, "
                                         "left_child int, right_child int, missing_left boolean, leaf double")
    table = table.select("model_id", "tree", "node", *[F.when(is_split, value).alias(name) for name, value in (
        ("feature", F.get(names, F.col("feature"))), ("threshold", F.col("threshold")),
        ("left_child", F.col("left_child")), ("right_child", F.col("right_child")),
        ("missing_left", F.col("missing_left")))], F.when(~is_split, F.col("leaf")).alias("leaf"))
    return {"models": _models_table(spark, model_id, "boosted", "<", 0.0, params),
            "model_inputs": _inputs_table(spark, model_id, features, model.means, model.scales),
            "tree_nodes": table}


def _inputs_table(spark: SparkSession, model_id: int, features, means, scales) -> DataFrame:
    return spark.createDataFrame(
        [(model_id, i, f, float(m if m is not None else 0.0), float(s))
         for i, (f, m, s) in enumerate(zip(features, means, scales))],
        "model_id int, position int, feature string, mean double, scale double")


def _models_table(spark: SparkSession, model_id: int, kind: str, comparison: str, base_margin: float,
                  params: dict[str, str]) -> DataFrame:
    return spark.createDataFrame(
        [(model_id, kind, comparison, base_margin, params, datetime.now(timezone.utc).replace(tzinfo=None))],
        "model_id int, kind string, comparison string, base_margin double, "
        "params map<string,string>, trained_ts timestamp")


def export_forest(spark: SparkSession, model: PipelineModel, model_id: int,
                  params: dict[str, str]) -> dict[str, DataFrame]:
    """Model tables of a fitted scaler and random forest.

    Leaves are the leaf's class-1 share divided by the number of trees, with
    base margin -0.5.  Thresholds are in scaled units; comparison is ``<=`` as
    in MLlib; a missing input goes where the scaled mean (0) goes.
    """
    scaler, ensemble = model.stages[0], model.stages[1]
    features = scaler.getInputCols()
    raw = _saved_nodes(spark, ensemble, "forest-model")
    names = F.array(*[F.lit(f) for f in features])
    n = F.col("nodeData")
    is_split = n["leftChild"] >= 0
    threshold = n["split"]["leftCategoriesOrThreshold"][0]
    stats = n["impurityStats"]
    share = stats[1] / F.aggregate(stats, F.lit(0.0), lambda acc, x: acc + x)
    leaf = share / F.lit(float(len(ensemble.trees)))
    nodes = raw.select(
        F.lit(model_id).cast("int").alias("model_id"), F.col("treeID").cast("int").alias("tree"),
        n["id"].cast("int").alias("node"),
        F.when(is_split, F.element_at(names, n["split"]["featureIndex"] + 1)).alias("feature"),
        F.when(is_split, threshold).cast("double").alias("threshold"),
        F.when(is_split, n["leftChild"]).cast("int").alias("left_child"),
        F.when(is_split, n["rightChild"]).cast("int").alias("right_child"),
        F.when(is_split, threshold >= 0).alias("missing_left"),
        F.when(~is_split, leaf).cast("double").alias("leaf"))
    return {"models": _models_table(spark, model_id, "forest", "<=", -0.5, params),
            "model_inputs": _inputs_table(spark, model_id, features, scaler.means, scaler.scales),
            "tree_nodes": nodes}


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def read_tables(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(p) for name, p in paths.items()}


def checked_model(tables: dict[str, DataFrame], model_id: int) -> S.TreeModel:
    """The scorer's model from exported tables, once they pass the table checks."""
    problems = MC.check_model_tables(tables["models"], tables["model_inputs"],
                                     tables["tree_nodes"]).limit(5).collect()
    if problems:
        raise S.ModelError(f"exported model fails its checks: {problems}")
    return S.load_model(tables["models"], tables["model_inputs"], tables["tree_nodes"], model_id)


def verify_boosted(tables: dict[str, DataFrame], model_id: int, fitted: B.BoostedTrees, rows: DataFrame,
                   features: list[str], tolerance: float = 1e-9) -> S.TreeModel:
    """Check exported tables and that they score ``rows`` as the fitted trees do."""
    model = checked_model(tables, model_id)
    own = F.pandas_udf(lambda x: pd.Series(B.margins_of(fitted, x.to_numpy(np.float64, na_value=np.nan))), "double")
    both = S.score(rows, model, S.column_reader(rows)).withColumn(
        "_own", own(F.struct(*[F.col(f"`{c}`").cast("double").alias(f"x{i}") for i, c in enumerate(features)])))
    if both.where(F.abs(F.col("margin") - F.col("_own")) > tolerance).limit(1).count():
        raise S.ModelError("exported tables do not score as the fitted model")
    return model


def verify_forest(tables: dict[str, DataFrame], model_id: int, fitted: PipelineModel,
                  rows: DataFrame, tolerance: float = 1e-9) -> S.TreeModel:
    """Check exported tables and that they score ``rows`` as the fitted forest does."""
    model = checked_model(tables, model_id)
    fitted_out = fitted.transform(rows).select(
        *rows.columns, vector_to_array(F.col("probability"))[1].alias("_p_model"))
    both = S.score(fitted_out, model, S.column_reader(rows))
    mismatch = both.where(
        (F.abs(F.col("probability") - F.col("_p_model")) > tolerance)
        | (F.col("prediction") != (F.col("_p_model") > 0.5).cast("int"))).limit(1).count()
    if mismatch:
        raise S.ModelError("exported tables do not score as the fitted model")
    return model


def score_labelled(model: S.TreeModel, rows: DataFrame) -> DataFrame:
    """idx, label, prediction and class-1 probability of labelled rows."""
    return S.score(rows, model, S.column_reader(rows)).select(
        "idx", F.col(TR.LABEL).cast("int").alias("label"), "prediction", "probability")


# ---------------------------------------------------------------- queries


def fit_boosted_trees(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Scaler plus boosted trees with the chosen best settings; held-out predictions."""
    fitted, features = fit_boosted(training_rows(spark, base, fmt), **BEST)
    return score_labelled(checked_model(export_boosted(spark, fitted, features, 101, {}), 101),
                          test_rows(spark, base, fmt))


def fit_random_forest(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Random-forest baseline on the scaled features; held-out predictions."""
    train = training_rows(spark, base, fmt)
    model = forest_pipeline(feature_names(train)).fit(train)
    return predict(model, test_rows(spark, base, fmt))


def cross_validated_search(spark: SparkSession, base: str, out_path: str | None = None,
                           fmt: str = "parquet") -> DataFrame:
    """Mean 3-fold accuracy of each of the eight boosted-tree settings and the best one."""
    scores = mark_best(cross_validate(training_rows(spark, base, fmt), expand_grid()))
    out_path = out_path or shared_dir(spark, "search")
    scores.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def _fit_and_report(train: DataFrame, test: DataFrame, trees: int, depth: int, rate: float, out_dir: str,
                    model_id: int) -> DataFrame:
    """Fit boosted trees; write their settings, checked model tables and held-out report, which is returned."""
    spark = train.sparkSession
    params = {"n_estimators": str(trees), "max_depth": str(depth), "learning_rate": str(rate),
              "subsample": str(SAMPLING), "colsample_bytree": str(SAMPLING)}
    spark.createDataFrame([(k, v) for k, v in params.items()], "param string, value string") \
        .write.mode("overwrite").parquet(f"{out_dir}/best_params")
    fitted, features = fit_boosted(train, trees, depth, rate)
    paths = write_tables(export_boosted(spark, fitted, features, model_id, params), f"{out_dir}/model")
    model = verify_boosted(read_tables(spark, paths), model_id, fitted, test, features)
    E.full_report(score_labelled(model, test)).write.mode("overwrite").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


def train_from_csv(spark: SparkSession, folder: str, out_dir: str | None = None, model_id: int = 101,
                   settings: dict | None = None) -> DataFrame:
    """Train on the delivered CSV files in ``folder`` alone and return the held-out report.

    Reads ``x_train.csv``, ``y_train.csv``, ``x_test.csv`` and ``y_test.csv``, each with
    a header.  ``settings`` holds ``trees``, ``depth`` and ``rate`` where they differ
    from ``BEST``.  Writes as :func:`train_and_export_boosted` does, without a search.
    """
    return _fit_and_report(training_rows(spark, folder, "csv"), test_rows(spark, folder, "csv"),
                           **BEST | (settings or {}), out_dir=out_dir or shared_dir(spark, "boosted-csv"), model_id=model_id)


def train_and_export_boosted(spark: SparkSession, base: str, out_dir: str | None = None,
                             model_id: int = 101, fmt: str = "parquet") -> DataFrame:
    """Grid search, refit of the best setting, held-out report and exported model tables.

    Writes (overwriting) the score table, the best parameters, the report and
    the model tables under ``out_dir`` (a fresh folder under the checkpoint
    root when omitted) and returns the report.
    """
    out_dir = out_dir or shared_dir(spark, "boosted")
    train = training_rows(spark, base, fmt)
    scores = mark_best(cross_validate(train, expand_grid()))
    scores.write.mode("overwrite").parquet(f"{out_dir}/search")
    best = spark.read.parquet(f"{out_dir}/search").where("best").first()
    return _fit_and_report(train, test_rows(spark, base, fmt), best.trees, best.depth, best.rate, out_dir, model_id)


def train_random_forest_baseline(spark: SparkSession, base: str, out_dir: str | None = None,
                                 model_id: int = 102, fmt: str = "parquet") -> DataFrame:
    """Forest baseline: held-out report plus exported forest tables (base margin -0.5)."""
    out_dir = out_dir or shared_dir(spark, "forest")
    train = training_rows(spark, base, fmt)
    fitted = forest_pipeline(feature_names(train)).fit(train)
    test = test_rows(spark, base, fmt)
    report = E.full_report(predict(fitted, test))
    report.write.mode("overwrite").parquet(f"{out_dir}/report")
    params = {"n_estimators": "100", "max_depth": "8", "max_features": "sqrt"}
    paths = write_tables(export_forest(spark, fitted, model_id, params),
                         f"{out_dir}/model")
    verify_forest(read_tables(spark, paths), model_id, fitted, test)
    return spark.read.parquet(f"{out_dir}/report")


def export_model_tables(spark: SparkSession, base: str, model_id: int = 101, fmt: str = "parquet") -> DataFrame:
    """Fit the best boosted setting and return its exported, verified node table."""
    train = training_rows(spark, base, fmt)
    fitted, features = fit_boosted(train, **BEST)
    params = {k: str(v) for k, v in BEST.items()}
    paths = write_tables(export_boosted(spark, fitted, features, model_id, params), shared_dir(spark, "export"))
    tables = read_tables(spark, paths)
    verify_boosted(tables, model_id, fitted, test_rows(spark, base, fmt), features)
    return tables["tree_nodes"]
