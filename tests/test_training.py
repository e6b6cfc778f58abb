"""Training mechanics on the smallest tables: export parity, checks and the grid search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shelfwise.operators import boosting
from shelfwise.operators import model_check as MC
from shelfwise.operators import scoring as S
from shelfwise.plans import training as TRN


def test_boosted_export_scores_like_the_fitted_model(spark, tiny_dir):
    train = TRN.training_rows(spark, tiny_dir)
    test = TRN.test_rows(spark, tiny_dir)
    fitted, features = TRN.fit_boosted(train, 6, 3, 0.1)
    tables = TRN.export_boosted(spark, fitted, features, 7, {"n_estimators": "6"})
    assert MC.check_model_tables(tables["models"], tables["model_inputs"],
                                 tables["tree_nodes"]).count() == 0
    model = TRN.verify_boosted(tables, 7, fitted, test, features)
    assert model.kind == "boosted" and model.comparison == "<"
    assert tables["tree_nodes"].select("tree").distinct().count() == 6


def test_forest_export_has_negative_half_base(spark, tiny_dir):
    train = TRN.training_rows(spark, tiny_dir)
    fitted = TRN.forest_pipeline(TRN.feature_names(train), trees=5, depth=4).fit(train)
    tables = TRN.export_forest(spark, fitted, 8, {})
    model = TRN.verify_forest(tables, 8, fitted, TRN.test_rows(spark, tiny_dir))
    assert model.base_margin == -0.5
    scored = S.score(TRN.test_rows(spark, tiny_dir), model,
                     S.column_reader(TRN.test_rows(spark, tiny_dir)))
    bounds = scored.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_grid_search_marks_one_best(spark, tiny_dir):
    candidates = TRN.expand_grid({"trees": [2, 4], "depth": [2], "rate": [0.1]})
    scores = TRN.mark_best(TRN.cross_validate(TRN.training_rows(spark, tiny_dir), candidates))
    rows = scores.collect()
    assert sorted(r.candidate for r in rows) == [0, 1]
    assert sum(r.best for r in rows) == 1
    best = max(rows, key=lambda r: (r.accuracy, -r.candidate))
    assert best.best and all(0.0 <= r.accuracy <= 1.0 for r in rows)


def test_grid_order_matches_the_tuning_plan():
    grid = TRN.expand_grid()
    assert len(grid) == 8
    assert [(c.trees, c.depth, c.rate) for c in grid[:3]] == [(100, 4, 0.05), (200, 4, 0.05),
                                                               (100, 6, 0.05)]


def test_boosted_model_reaches_its_floor_on_held_out_rows(spark, small_dir):
    assert TRN.accuracy(TRN.fit_boosted_trees(spark, small_dir)) >= 0.65


def test_search_report_reaches_its_floors(spark, small_dir):
    report = {r["class"]: r["f1"] for r in TRN.train_and_export_boosted(spark, small_dir).collect()}
    assert report["accuracy"] >= 0.68 and min(report["0"], report["1"]) >= 0.6


def test_missing_values_follow_the_side_that_gains():
    values = np.array([[0.0], [1.0], [np.nan]] * 40)
    labels = np.array([0, 1, 1] * 40)
    model = boosting.fit(values, labels, boosting.BoostingSettings(20, 2, 0.3, 1.0))
    assert ((boosting.margins_of(model, values) > 0) == (labels == 1)).all()
    assert np.allclose(boosting.margins_of(model, values), model.margins)


def test_scaler_statistics_come_from_training_rows_only(spark, tiny_dir):
    train = TRN.training_rows(spark, tiny_dir)
    fitted, features = TRN.fit_boosted(train, 2, 2, 0.1)
    expected = train.agg(F.avg("age")).first()[0]
    assert np.isclose(fitted.means[features.index("age")], expected)


def test_all_rows_count_in_a_fit_however_they_are_partitioned(spark):
    rows = spark.range(250_000).select(
        F.col("id").alias("idx"), (F.col("id") % 1009).cast("double").alias("age"),
        F.when(F.col("id") % 7 > 0, F.col("id") % 5).cast("double").alias("visits"),
        (F.col("id") % 1009 + 300 * (F.col("id") % 5) > 1100).cast("int").alias(TRN.TR.LABEL))
    one, features = TRN.fit_boosted(rows, 3, 3, 0.3)
    assert np.isclose(one.means[features.index("age")], rows.agg(F.avg("age")).first()[0], rtol=1e-12)
    other, _ = TRN.fit_boosted(rows.repartition(7, "visits"), 3, 3, 0.3)
    assert np.array_equal(one.leaf, other.leaf) and np.array_equal(one.feature, other.feature)


def test_fits_in_tasks_of_their_own_equal_fits_grown_together(spark, tiny_dir, monkeypatch):
    train, grid = TRN.training_rows(spark, tiny_dir), TRN.expand_grid({"trees": [1, 3], "depth": [2], "rate": [0.1]})
    alone, scores = TRN.fit_boosted(train, 3, 3, 0.1)[0], TRN.cross_validate(train, grid).collect()
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 40)
    together = TRN.fit_boosted(train, 3, 3, 0.1)[0]
    assert np.array_equal(alone.leaf, together.leaf) and np.array_equal(alone.feature, together.feature)
    assert TRN.cross_validate(train, grid).collect() == scores


def test_a_level_has_as_many_tasks_as_can_run_however_many_rows(spark, tiny_dir, monkeypatch):
    grow, seen = boosting.grow, []
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 10)
    monkeypatch.setattr(boosting, "grow", lambda rows, *rest: seen.append(rows.blocks.getNumPartitions()) or grow(rows, *rest))
    TRN.fit_boosted(TRN.training_rows(spark, tiny_dir), 2, 2, 0.1)
    assert seen == [spark.sparkContext.defaultParallelism]


def test_trees_without_any_rows_are_single_leaves():
    binning = boosting.Binning(np.zeros(2), np.ones(2), [np.array([0.5])] * 2)
    fits = [boosting.Fit(boosting.BoostingSettings(3, 2))]
    model = boosting.grow(boosting.LocalRows([]), fits, {boosting.NO_FOLD: binning})[0][0]
    assert model.leaf.tolist() == [0, 0, 0] and model.feature.tolist() == [-1, -1, -1]


def test_inputs_with_few_values_are_summed_by_one_shared_code():
    random = np.random.default_rng(1)
    widths = np.array([3, 65, 4, 3, 7, 5, 66, 3])
    bins = np.array([random.integers(0, w, 500) for w in widths], np.uint8)
    packed = boosting.PackedBins.of_bins(bins, widths)
    assert len(packed.codes) < len(widths) / 2 + 1
    layout = boosting.Layout.of_columns(np.array([0, 1, 3, 4, 6]), widths - 2)
    rows, node = np.arange(0, 500, 2), random.integers(0, 3, 250)
    sums = packed.sums(layout, 3, node, rows, [np.ones(250), rows * 1.0])
    for order, weight in enumerate((np.ones(250), rows * 1.0)):
        for n in range(3):
            expected = [np.bincount(bins[c, rows][node == n], weight[node == n], widths[c]) for c in layout.columns]
            assert np.array_equal(sums[order, n], np.concatenate([*expected, [weight[node == n].sum()]]))
    assert np.array_equal(packed.goes_left(4, 2, True, rows), bins[4, rows] <= 3)
    assert np.array_equal(packed.goes_left(4, 2, False, rows), (bins[4, rows] <= 3) & (bins[4, rows] > 0))


def test_large_sums_are_added_up_by_the_executors_with_the_same_trees(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 10)
    train = TRN.training_rows(spark, tiny_dir)
    few = TRN.fit_boosted(train, 2, 2, 0.1)[0]
    monkeypatch.setattr(boosting, "FEW_NUMBERS", 0)
    assert np.array_equal(few.leaf, TRN.fit_boosted(train, 2, 2, 0.1)[0].leaf)


def test_somewhat_more_than_a_block_of_rows_is_fitted_in_tasks_of_their_own(spark, tiny_dir, monkeypatch):
    train = TRN.training_rows(spark, tiny_dir)
    spread = []
    monkeypatch.setattr(boosting, "BLOCK_ROWS", train.count() * 3 // 4)
    monkeypatch.setattr(boosting, "SparkRows", lambda *blocks: spread.append(blocks))
    assert len(TRN.fit_boosted(train, 2, 2, 0.1)[0].leaf) and not spread


def test_fits_of_a_search_grow_by_fold_and_share_the_cores(spark, tiny_dir, monkeypatch):
    grow, seen = boosting.grow, []
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 10)
    monkeypatch.setattr(boosting, "grow", lambda rows, fits, *rest: seen.append(
        ({fit.held for fit in fits}, rows.blocks.getNumPartitions())) or grow(rows, fits, *rest))
    TRN.cross_validate(TRN.training_rows(spark, tiny_dir), TRN.expand_grid({"trees": [2], "depth": [1, 2], "rate": [0.1]}))
    share = -(-spark.sparkContext.defaultParallelism // 3)
    assert sorted(seen, key=str) == [({0}, share), ({1}, share), ({2}, share)]


def test_scaling_leaves_out_the_held_fold_and_missing_values(spark):
    rows = [(fold, 1e9 + 3 * i if i % 4 else None, None if fold else float(i), 7.0) for i in range(90) for fold in (i % 3,)]
    table = spark.createDataFrame(rows, "fold int, x0 double, x1 double, x2 double").repartition(5)
    for held, binning in boosting.binnings_of(table, ["x0", "x1", "x2"], [boosting.NO_FOLD, 0, 1]).items():
        for i in range(3):
            known = np.array([row[1 + i] for row in rows if row[0] != held and row[1 + i] is not None])
            assert np.isclose(binning.means[i], known.mean() if len(known) else 0, rtol=1e-12)
            assert np.isclose(binning.scales[i], (known.std() if len(known) else 0) or 1, rtol=1e-9)
