"""Model tables: checks, the two scorers, and a fixed hand-made model."""

from __future__ import annotations

import numpy as np
import pytest

from shelfwise.operators import model_check as MC
from shelfwise.operators import scoring as S

NODE_SCHEMA = ("model_id int, tree int, node int, feature string, threshold double, "
               "left_child int, right_child int, missing_left boolean, leaf double")

# An invented two-tree model: go left when value < threshold; label 1 when the
# leaves sum above 0.  Tree 1 sends a missing cat42 right but a zero left.
TWO_TREES = [
    (1, 0, 0, "cat17", 1.5, 1, 2, True, None),
    (1, 0, 1, "age", 39.5, 3, 4, False, None),
    (1, 0, 2, None, None, None, None, None, 0.75),
    (1, 0, 3, None, None, None, None, None, 0.25),
    (1, 0, 4, None, None, None, None, None, -0.5),
    (1, 1, 0, "cat42", 0.5, 1, 2, False, None),
    (1, 1, 1, None, None, None, None, None, -0.375),
    (1, 1, 2, None, None, None, None, None, 0.125),
]


def tables(spark, nodes=TWO_TREES, comparison="<"):
    models = spark.createDataFrame([(1, "boosted", comparison, 0.0, None, None)],
                                   "model_id int, kind string, comparison string, "
                                   "base_margin double, params map<string,string>, "
                                   "trained_ts timestamp")
    inputs = spark.createDataFrame(
        [(1, 0, "age", 0.0, 1.0), (1, 1, "cat17", 0.0, 1.0), (1, 2, "cat42", 0.0, 1.0)],
        "model_id int, position int, feature string, mean double, scale double")
    return models, inputs, spark.createDataFrame(nodes, NODE_SCHEMA)


ROWS = [
    # idx, age, cat17, cat42 -> expected margin
    (1, 30, 0, 0, 0.25 - 0.375),
    (2, 45, 0, 1, -0.5 + 0.125),
    (3, 45, 2, None, 0.75 + 0.125),
    (4, None, None, 0, -0.5 - 0.375),
    (5, None, 1, None, -0.5 + 0.125),
]


@pytest.mark.parametrize("method", ["expression", "vectorized"])
def test_fixed_model_scores(spark, method):
    model = S.load_model(*tables(spark), 1)
    rows = spark.createDataFrame([r[:4] for r in ROWS], "idx long, age int, cat17 int, cat42 int")
    got = {r.idx: r for r in S.score(rows, model, S.column_reader(rows), method).collect()}
    for idx, *_rest, margin in ROWS:
        assert got[idx].margin == pytest.approx(margin)
        assert got[idx].prediction == int(margin > 0)


def test_missing_is_not_zero(spark):
    model = S.load_model(*tables(spark), 1)
    rows = spark.createDataFrame([(1, 45, 2, None), (2, 45, 2, 0)],
                                 "idx long, age int, cat17 int, cat42 int")
    got = {r.idx: r.margin for r in S.score(rows, model, S.column_reader(rows)).collect()}
    assert got[1] != got[2]


def test_checks_find_every_problem(spark):
    broken = TWO_TREES + [
        (1, 0, 2, None, None, None, None, None, 0.75),          # listed twice
        (1, 2, 0, "cat99", 1.0, 1, 7, True, None),              # unknown input, dangling child
        (1, 2, 1, "age", None, 3, 4, True, None),               # split without threshold
        (1, 3, 1, None, None, None, None, None, None),          # no root, empty node
    ]
    problems = {tuple(r) for r in MC.check_model_tables(*tables(spark, broken)).collect()}
    assert (1, 0, 2, "duplicate_node") in problems
    assert (1, 2, 0, "unknown_feature") in problems
    assert (1, 2, 0, "dangling_child") in problems
    assert (1, 2, 1, "bad_split") in problems
    assert (1, 2, 1, "dangling_child") in problems
    assert (1, 3, 1, "bad_leaf") in problems
    assert (1, 3, None, "no_root") in problems
    with pytest.raises(S.ModelError):
        S.load_model(*tables(spark, broken), 1)


def test_sound_model_has_no_problems_and_summary(spark):
    assert MC.check_model_tables(*tables(spark)).count() == 0
    summary = MC.model_summary(*tables(spark)).collect()[0]
    assert (summary.trees, summary.nodes, summary.leaves, summary.max_depth,
            summary.inputs, summary.used_inputs) == (2, 8, 5, 2, 3, 3)


def test_bad_comparison(spark):
    problems = MC.check_model_tables(*tables(spark, comparison=">")).collect()
    assert [(r.model_id, r.tree, r.node, r.problem) for r in problems] == [
        (1, None, None, "bad_comparison")]


def test_compare_models_agrees_with_single_model_reports(spark, small_dir):
    from shelfwise.plans import evaluation
    compared = {r.model_id: r for r in evaluation.compare_models(spark, small_dir).collect()}
    problems = {r.model_id for r in evaluation.check_model_tables(spark, small_dir).collect()}
    assert set(compared).isdisjoint(problems) and compared
    for model_id, row in compared.items():
        overall = {r["class"]: r for r in evaluation.overall_report(spark, small_dir, model_id).collect()}
        assert row.accuracy == pytest.approx(overall["accuracy"].f1)
        assert row.macro_f1 == pytest.approx(overall["macro avg"].f1)
        assert row.weighted_f1 == pytest.approx(overall["weighted avg"].f1)
        assert row.rows == overall["accuracy"].support


def test_both_scorers_agree_on_a_stored_model(spark, small_dir):
    from shelfwise.sources.tables import read_table
    tables = [read_table(spark, small_dir, n) for n in ("models", "model_inputs", "tree_nodes")]
    model = S.load_model(*tables, 3)
    rows = read_table(spark, small_dir, "x_test")
    a = S.score(rows, model, S.column_reader(rows), "expression").select("idx", "margin")
    b = S.score(rows, model, S.column_reader(rows), "vectorized").select("idx", "margin")
    left = sorted((r.idx, round(r.margin, 9)) for r in a.collect())
    right = sorted((r.idx, round(r.margin, 9)) for r in b.collect())
    assert left == right and len(left) == rows.count()


def test_absent_inputs_are_null_zero_or_an_error(spark):
    model = S.load_model(*tables(spark), 1)
    rows = spark.sql("select map('age', 30, 'cat17', 0) features")
    margin = {how: rows.select(S.margin_column(model, S.map_reader("features", how)).alias("m"))
              for how in ("null", "zero", "error")}
    assert margin["null"].first().m == 0.25 + 0.125
    assert margin["zero"].first().m == 0.25 - 0.375
    with pytest.raises(Exception, match="input cat42 has no value"):
        margin["error"].collect()
    with pytest.raises(ValueError):
        S.map_reader("features", "blank")("age")


def test_scores_do_not_depend_on_how_many_rows_are_walked_at_once():
    model = S.build_model(1, "boosted", "<", 0.0, [("age", 0.0, 1.0), ("cat17", 0.0, 1.0), ("cat42", 0.0, 1.0)],
                          [node[1:] for node in TWO_TREES])
    values = np.array([[np.nan if x is None else x for x in row[1:4]] for row in ROWS * 200], float)
    few = S.make_walker(S.model_arrays(model), 7)(values)
    assert few.sum(axis=1).tolist() == S.walk_trees(model, values).tolist() == [row[4] for row in ROWS * 200]
