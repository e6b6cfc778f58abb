"""Scaler statistics, fold assignment, experiment sizing and reports on small inputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import evaluation as E
from shelfwise.operators import experiment as X
from shelfwise.operators.folds import assign_folds
from shelfwise.operators.scaler import Standardiser, fit_statistics
from shelfwise.sources import training as TR


def test_scaler_population_deviation(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5), (None, None)], "a int, b int")
    stats = {r.feature: r for r in fit_statistics(df, ["a", "b"]).collect()}
    assert stats["a"].mean == 2 and stats["a"].scale == pytest.approx(math.sqrt(2 / 3))
    assert stats["b"].scale == 1.0 and stats["a"].rows == 3
    model = Standardiser(inputCols=["a", "b"], outputCol="v").fit(df)
    got = [list(r.v) for r in model.transform(df.where(F.col("a").isNotNull())).collect()]
    assert got[0][0] == pytest.approx(-1.2247, abs=1e-4) and got[1] == [0.0, 0.0]


def test_folds_are_contiguous_and_balanced(spark):
    rows = [(i, i % 2, i * 7 % 5) for i in range(1, 101)] + [(5, 1, 9), (5, 1, 8)]
    df = spark.createDataFrame(rows, "idx long, label int, x int")
    got = assign_folds(df, "label", ["idx", "x"], 3, partitions=7).collect()
    for label in (0, 1):
        mine = sorted((r.rank, r.idx, r.x, r.fold) for r in got if r.label == label)
        n = len(mine)
        assert [m[0] for m in mine] == list(range(1, n + 1))
        expected = sorted((r[0], r[2]) for r in rows if r[1] == label)
        assert [(m[1], m[2]) for m in mine] == expected
        assert [m[3] for m in mine] == [math.floor((k - 1) * 3 / n) for k in range(1, n + 1)]


def test_line_up_sets_aside_ambiguous_rows(spark):
    x = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (2, 20), (3, 30), (4, None)],
                              "idx long, f int")
    y = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (2, 1), (4, 0), (9, 1)],
                              "idx long, label int")
    out = TR.line_up(x, y)
    assert sorted(tuple(r) for r in out.rows.collect()) == [(1, 10, 1), (1, 11, 1), (4, None, 0)]
    assert sorted(r.idx for r in out.conflicting_ids.collect()) == [2]
    assert sorted(r.idx for r in out.orphan_labels.collect()) == [9]
    assert sorted(r.idx for r in out.unlabelled_features.collect()) == [2, 3]


def test_labels_must_be_binary(spark):
    x = spark.createDataFrame([(1, 10)], "idx long, f int")
    y = spark.createDataFrame([(1, 2)], "idx long, label int")
    with pytest.raises(ValueError):
        TR.line_up(x, y)


def test_sample_size_of_the_design():
    assert X.required_per_arm(15.0) == pytest.approx(5677.859, abs=1e-3)
    assert X.DESIGN_SAMPLE_SIZE == 5678


def test_report_zero_division_and_averages(spark):
    scored = spark.createDataFrame([(0, 0), (0, 0), (1, 0)], "label int, prediction int")
    report = {r["class"]: r for r in E.full_report(scored).collect()}
    assert report["1"].precision == 0.0 and report["1"].f1 == 0.0 and report["1"].support == 1
    assert report["0"].precision == pytest.approx(2 / 3) and report["0"].recall == 1.0
    assert report["accuracy"].f1 == pytest.approx(2 / 3) and report["accuracy"].support == 3
    assert report["macro avg"].f1 == pytest.approx((0.8 + 0.0) / 2)
    assert report["weighted avg"].f1 == pytest.approx(0.8 * 2 / 3)
    cells = {(r.label, r.prediction): r.rows for r in E.confusion_matrix(scored).collect()}
    assert cells == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 0}


def test_written_training_set_and_quarantines(spark, tiny_dir, tmp_path):
    from shelfwise.plans import evaluation
    paths = evaluation.write_labelled_training_set(spark, tiny_dir, str(tmp_path / "train"))
    rows = spark.read.parquet(paths["rows"])
    unlabelled = spark.read.parquet(paths["unlabelled"])
    raw = spark.read.parquet(f"{tiny_dir}/x_train.parquet").distinct()
    assert rows.count() + unlabelled.count() == raw.count()
    conflicting = spark.read.parquet(paths["conflicting"])
    assert rows.join(conflicting, "idx").count() == 0


def test_csv_inputs_clean_like_parquet(spark, tiny_dir, tmp_path):
    x = spark.read.parquet(f"{tiny_dir}/x_train.parquet")
    y = spark.read.parquet(f"{tiny_dir}/y_train.parquet")
    x.coalesce(1).write.option("header", "true").csv(str(tmp_path / "x"))
    y.coalesce(1).write.option("header", "true").csv(str(tmp_path / "y"))
    from_csv = TR.labelled_csv(spark, str(tmp_path / "x"), str(tmp_path / "y"), x.schema).rows
    from_parquet = TR.line_up(x, y).rows
    assert sorted(map(tuple, from_csv.collect()), key=str) == \
        sorted(map(tuple, from_parquet.collect()), key=str)


def test_training_reads_csv_folders(spark, tiny_dir, tmp_path):
    from shelfwise.plans import training
    for name in ("x_train", "y_train", "x_test", "y_test"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").write.option("header", "true").csv(f"{tmp_path}/{name}.csv")
    got = training.fit_boosted_trees(spark, str(tmp_path), fmt="csv")
    want = training.fit_boosted_trees(spark, tiny_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
