"""Validation and description of stored tree models.

A model is three tables: ``models`` (one row per model: kind, comparison,
base margin), ``model_inputs`` (input order, scaling) and ``tree_nodes``
(split and leaf nodes).  Every check is a relational query over those tables,
so a model with millions of nodes is validated by the cluster, not the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import require_checkpoint_dir

# Problem codes: per node, per tree (node null) and per model (tree and node null).
NODE_PROBLEMS = ("duplicate_node", "dangling_child", "unknown_feature", "bad_split", "bad_leaf")
TREE_PROBLEMS = ("no_root",)
MODEL_PROBLEMS = ("bad_comparison", "no_inputs", "no_trees")


def _rows(df: DataFrame, problem: str, tree: bool = True, node: bool = True) -> DataFrame:
    return df.select(
        F.col("model_id").cast("int"),
        (F.col("tree") if tree else F.lit(None)).cast("int").alias("tree"),
        (F.col("node") if node else F.lit(None)).cast("int").alias("node"),
        F.lit(problem).alias("problem"))


def check_model_tables(models: DataFrame, inputs: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per problem found; a sound model has none.

    Node problems are keyed ``(model_id, tree, node)``, ``no_root`` by
    ``(model_id, tree)`` and model problems by ``model_id`` alone.
    """
    n = nodes.select("model_id", "tree", "node", "feature", "threshold", "left_child",
                     "right_child", "missing_left", "leaf")
    duplicate = (n.groupBy("model_id", "tree", "node").count()
                 .where(F.col("count") > 1))
    present = n.select("model_id", "tree", F.col("node").alias("child")).distinct()
    children = n.select("model_id", "tree", "node",
                        F.explode(F.array("left_child", "right_child")).alias("child")) \
        .where(F.col("child").isNotNull())
    dangling = children.join(present, ["model_id", "tree", "child"], "left_anti")
    declared = inputs.select("model_id", "feature").distinct()
    unknown = n.where(F.col("feature").isNotNull()) \
        .join(declared, ["model_id", "feature"], "left_anti")
    bad_split = n.where(F.col("feature").isNotNull() & (
        F.col("threshold").isNull() | F.col("left_child").isNull()
        | F.col("right_child").isNull() | F.col("missing_left").isNull()))
    bad_leaf = n.where((F.col("feature").isNull() & F.col("leaf").isNull())
                       | (F.col("feature").isNotNull() & F.col("leaf").isNotNull()))
    no_root = n.groupBy("model_id", "tree") \
        .agg(F.max(F.when(F.col("node") == 0, 1).otherwise(0)).alias("has_root")) \
        .where(F.col("has_root") == 0)
    bad_comparison = models.where(~F.coalesce(F.col("comparison").isin("<", "<="), F.lit(False)))
    ids = models.select("model_id")
    no_inputs = ids.join(inputs.select("model_id").distinct(), "model_id", "left_anti")
    no_trees = ids.join(n.select("model_id").distinct(), "model_id", "left_anti")

    parts = [
        _rows(duplicate, "duplicate_node"),
        _rows(dangling, "dangling_child"),
        _rows(unknown, "unknown_feature"),
        _rows(bad_split, "bad_split"),
        _rows(bad_leaf, "bad_leaf"),
        _rows(no_root, "no_root", node=False),
        _rows(bad_comparison, "bad_comparison", tree=False, node=False),
        _rows(no_inputs, "no_inputs", tree=False, node=False),
        _rows(no_trees, "no_trees", tree=False, node=False),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def sound_models(models: DataFrame, problems: DataFrame) -> DataFrame:
    """Models without any problem row."""
    return models.join(problems.select("model_id").distinct(), "model_id", "left_anti")


def node_depths(nodes: DataFrame) -> DataFrame:
    """Depth (edges from node 0) of every node reachable from its tree's root.

    Level-by-level expansion with joins: each level is one join of the
    frontier with the child edges, so it scales with the node table and never
    collects a tree.  A walk longer than the largest tree has nodes means that
    a tree loops back on itself, which raises an error.
    """
    edges = nodes.select("model_id", "tree", F.col("node").alias("parent"),
                         F.explode(F.array("left_child", "right_child")).alias("node")) \
        .where(F.col("node").isNotNull()).distinct()
    frontier = nodes.where(F.col("node") == 0).select("model_id", "tree", "node") \
        .distinct().withColumn("depth", F.lit(0))
    levels = [frontier]
    require_checkpoint_dir(nodes.sparkSession)
    largest = nodes.groupBy("model_id", "tree").count().agg(F.max("count")).first()[0] or 0
    for depth in count(1):
        frontier = frontier.select("model_id", "tree", F.col("node").alias("parent")) \
            .join(edges, ["model_id", "tree", "parent"]) \
            .select("model_id", "tree", "node", F.lit(depth).alias("depth"))
        frontier = frontier.checkpoint()
        if frontier.isEmpty():
            break
        if depth > largest:
            raise ValueError("a tree's nodes form a loop")
        levels.append(frontier)
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out.groupBy("model_id", "tree", "node").agg(F.min("depth").alias("depth"))


def model_summary(models: DataFrame, inputs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Trees, nodes, leaves, depth and inputs of every sound model."""
    problems = check_model_tables(models, inputs, nodes)
    ok = sound_models(models, problems).select("model_id", "kind")
    ok_nodes = nodes.join(ok.select("model_id"), "model_id", "left_semi")
    depth_of_leaves = node_depths(ok_nodes).join(
        ok_nodes.where(F.col("leaf").isNotNull()).select("model_id", "tree", "node"),
        ["model_id", "tree", "node"], "left_semi")
    shape = nodes.groupBy("model_id").agg(
        F.countDistinct("tree").alias("trees"),
        F.count(F.lit(1)).alias("nodes"),
        F.count("leaf").alias("leaves"),
        F.countDistinct("feature").alias("used_inputs"))
    n_inputs = inputs.groupBy("model_id").agg(F.count(F.lit(1)).alias("inputs"))
    depth = depth_of_leaves.groupBy("model_id").agg(F.max("depth").cast("int").alias("max_depth"))
    return ok.join(shape, "model_id").join(n_inputs, "model_id", "left") \
        .join(depth, "model_id", "left") \
        .select(F.col("model_id").cast("int"), "kind", "trees", "nodes", "leaves",
                F.coalesce("max_depth", F.lit(0)).cast(T.IntegerType()).alias("max_depth"),
                F.coalesce("inputs", F.lit(0)).cast("long").alias("inputs"), "used_inputs")
