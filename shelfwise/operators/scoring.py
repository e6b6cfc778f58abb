"""Tree-ensemble scoring from model tables.

A stored model is validated relationally (:mod:`model_check`), then its node
table - a fixed artifact whose size is checked against ``max_nodes`` - is
loaded once on the driver and shipped with the task closure.  Rows are never
collected: inputs are scaled with column arithmetic, and the trees are walked
either

* by a vectorised NumPy walk inside an Arrow-batched ``pandas_udf``, the default
  for models of every size, or
* on request, as nested ``CASE WHEN`` expressions, which suit tiny models only.

Routing at a split: go left when the scaled input is null and
``missing_left`` is true, or when it is non-null and compares as the model's
``comparison`` says (``<`` or ``<=``) with the threshold.  The margin is
``base_margin`` plus one leaf per tree; the label is 1 when the margin exceeds 0.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.model_check import check_model_tables

MAX_MODEL_NODES = 2_000_000


class ModelError(ValueError):
    """A stored model failed validation or is too large to ship to tasks."""


@dataclass
class TreeModel:
    model_id: int
    kind: str
    comparison: str
    base_margin: float
    features: list[str]
    means: np.ndarray
    scales: np.ndarray
    roots: np.ndarray
    feat: np.ndarray
    thr: np.ndarray
    left: np.ndarray
    right: np.ndarray
    miss_left: np.ndarray
    leaf: np.ndarray
    depth: int

    @property
    def n_nodes(self) -> int:
        return int(self.feat.shape[0])


def load_model(models: DataFrame, inputs: DataFrame, nodes: DataFrame, model_id: int,
               max_nodes: int = MAX_MODEL_NODES, validated: bool = False) -> TreeModel:
    """Validate model ``model_id`` and load its tables for scoring.

    Fails when ``check_model_tables`` reports any problem for the model or
    when the node count exceeds ``max_nodes``.  ``validated=True`` skips the
    check for callers that have just run it over the same tables.
    """
    models, inputs, nodes = (t.where(F.col("model_id") == model_id) for t in (models, inputs, nodes))
    problems = [] if validated else check_model_tables(models, inputs, nodes).limit(20).collect()
    if problems:
        raise ModelError(f"model {model_id} failed validation: "
                         + ", ".join(f"{r.problem}@{r.tree}/{r.node}" for r in problems))
    meta = models.collect()
    if len(meta) != 1:
        raise ModelError(f"model {model_id} is not in the models table exactly once")
    meta = meta[0]
    # The node table is a fixed artifact; read at most one row past the limit.
    node_rows = nodes.select(
        "tree", "node", "feature", "threshold", "left_child", "right_child", "missing_left",
        "leaf").limit(max_nodes + 1).collect()
    if len(node_rows) > max_nodes:
        raise ModelError(f"model {model_id} has more than {max_nodes} nodes")
    in_rows = inputs.select(
        "position", "feature", "mean", "scale").distinct().orderBy("position") \
        .limit(max_nodes + 1).collect()
    if len(in_rows) > max_nodes:
        raise ModelError(f"model {model_id} declares more than {max_nodes} inputs")
    return build_model(model_id, meta.kind, meta.comparison, meta.base_margin,
                       [(r.feature, r.mean, r.scale) for r in in_rows],
                       [tuple(r) for r in node_rows])


def build_model(model_id: int, kind: str, comparison: str, base_margin: float,
                inputs: list[tuple[str, float, float]], node_rows: list[tuple]) -> TreeModel:
    """Pack validated node rows into flat arrays (one slot per node)."""
    features = [f for f, _, _ in inputs]
    position = {f: i for i, f in enumerate(features)}
    node_rows = sorted(node_rows, key=lambda r: (r[0], r[1]))
    index = {(r[0], r[1]): i for i, r in enumerate(node_rows)}
    n = len(node_rows)
    feat = np.full(n, -1, dtype=np.int64)
    thr = np.zeros(n)
    left = np.arange(n, dtype=np.int64)
    right = np.arange(n, dtype=np.int64)
    miss_left = np.zeros(n, dtype=bool)
    leaf = np.zeros(n)
    for i, (tree, _node, f, t, lc, rc, ml, lv) in enumerate(node_rows):
        if f is None:
            leaf[i] = lv
            continue
        feat[i] = position[f]
        thr[i] = t
        left[i] = index[(tree, lc)]
        right[i] = index[(tree, rc)]
        miss_left[i] = bool(ml)
    trees = sorted({r[0] for r in node_rows})
    roots = np.array([index[(t, 0)] for t in trees], dtype=np.int64)
    depth = _depth(roots, feat, left, right, n)
    return TreeModel(model_id, kind, comparison, float(base_margin), features,
                     np.array([m for _, m, _ in inputs], dtype=float),
                     np.array([s for _, _, s in inputs], dtype=float),
                     roots, feat, thr, left, right, miss_left, leaf, depth)


def _depth(roots: np.ndarray, feat: np.ndarray, left: np.ndarray, right: np.ndarray,
           n: int) -> int:
    frontier = roots.copy()
    depth = 0
    while True:
        split = frontier[feat[frontier] >= 0]
        if split.size == 0:
            return depth
        frontier = np.concatenate([left[split], right[split]])
        depth += 1
        if depth > n:
            raise ModelError("tree structure has a cycle")


def model_arrays(model: TreeModel) -> dict:
    """The model as plain NumPy arrays, the only state shipped to tasks."""
    return {"roots": model.roots, "feat": model.feat, "thr": model.thr, "left": model.left,
            "right": model.right, "miss_left": model.miss_left, "leaf": model.leaf,
            "depth": model.depth, "strict": model.comparison == "<"}


def make_walker(arrays: dict, rows_at_once: int = 256):
    """A self-contained tree walker over ``arrays``; few ``rows_at_once`` stay in the processor's cache.

    It is built as a closure of plain NumPy data so Spark pickles it by value:
    executors need NumPy, not this package.
    """
    roots, leaf = arrays["roots"], arrays["leaf"]
    depth, strict = arrays["depth"], arrays["strict"]
    # The way right and the way left of every node; a leaf leads to itself.
    ways = np.stack([arrays["right"], arrays["left"]], axis=1).ravel()
    feat, miss_left = np.maximum(arrays["feat"], 0), arrays["miss_left"]
    # What is missing must also pass thresholds that no number is below.
    thr = np.where(miss_left & ~(arrays["thr"] > -np.inf), np.finfo(float).min, arrays["thr"])

    def leaves(scaled, trees=slice(None)):
        """The leaf that each row reaches in each of ``trees``."""
        import numpy as np
        starts, inputs = roots[trees], scaled.shape[1]
        # NaN compares as false and goes right; a second copy of the inputs sends it left.
        column = feat + inputs * miss_left
        reached = np.empty((len(scaled), len(starts)))
        for at in range(0, len(scaled), rows_at_once):
            part = scaled[at:at + rows_at_once]
            both = np.concatenate([part, np.where(np.isnan(part), -np.inf, part)], axis=1)
            row = np.arange(len(part))[:, None] * (2 * inputs)
            node = np.broadcast_to(starts, (len(part), len(starts)))
            for _ in range(depth):
                x, limit = both.take(column.take(node) + row), thr.take(node)
                node = ways.take(2 * node + (x < limit if strict else x <= limit))
            reached[at:at + rows_at_once] = leaf.take(node)
        return reached

    return leaves


def walk_trees(model: TreeModel, scaled: np.ndarray) -> np.ndarray:
    """Sum of reached leaves per row for an ``(n, inputs)`` array (NaN = missing)."""
    return make_walker(model_arrays(model))(scaled).sum(axis=1)


def scaled_columns(model: TreeModel, value_of: Callable[[str], Column]) -> list[Column]:
    return [((value_of(f).cast("double") - F.lit(float(m))) / F.lit(float(s))).alias(f"_s{i}")
            for i, (f, m, s) in enumerate(zip(model.features, model.means, model.scales))]


def _tree_expression(model: TreeModel, scaled: list[Column], node: int) -> Column:
    if model.feat[node] < 0:
        return F.lit(float(model.leaf[node]))
    s = scaled[int(model.feat[node])]
    thr = F.lit(float(model.thr[node]))
    cmp = s < thr if model.comparison == "<" else s <= thr
    go_left = F.when(s.isNull(), F.lit(bool(model.miss_left[node]))).otherwise(cmp)
    return F.when(go_left, _tree_expression(model, scaled, int(model.left[node]))) \
        .otherwise(_tree_expression(model, scaled, int(model.right[node])))


def margin_udf(model: TreeModel):
    """Arrow-batched margin function over a struct of scaled inputs."""
    base = model.base_margin
    walk = make_walker(model_arrays(model))

    def margin(scaled: pd.DataFrame) -> pd.Series:
        import numpy as np
        import pandas as pd
        arr = scaled.to_numpy(dtype=np.float64, na_value=np.nan)
        return pd.Series(base + walk(arr).sum(axis=1))

    return F.pandas_udf(margin, T.DoubleType())


def margin_column(model: TreeModel, value_of: Callable[[str], Column],
                  method: str = "vectorized") -> Column:
    """The model's margin for each row, reading input ``f`` as ``value_of(f)``."""
    scaled = scaled_columns(model, value_of)
    if method == "expression":
        total = F.lit(model.base_margin)
        for root in model.roots:
            total = total + _tree_expression(model, [c for c in scaled], int(root))
        return total
    if method == "vectorized":
        return margin_udf(model)(F.struct(*scaled))
    raise ValueError(f"unknown scoring method {method!r}")


def probability(model: TreeModel, margin: Column) -> Column:
    """Class-1 probability: logistic margin for boosted trees, vote share for forests."""
    if model.kind == "forest":
        return margin - F.lit(model.base_margin)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def score(df: DataFrame, model: TreeModel, value_of: Callable[[str], Column],
          method: str = "vectorized") -> DataFrame:
    """Append ``margin``, ``probability`` and ``prediction`` columns."""
    out = df.withColumn("margin", margin_column(model, value_of, method))
    return out.withColumn("probability", probability(model, F.col("margin"))) \
        .withColumn("prediction", (F.col("margin") > 0).cast("int"))


def read_absent(value: Column, name: str, absent: str) -> Column:
    """What an input without a value counts as.

    ``null`` leaves the way to the trees' missing branches, ``zero`` reads 0
    and ``error`` fails the job with the input's name.
    """
    value = value.cast("double")
    if absent == "null":
        return value
    if absent == "zero":
        return F.coalesce(value, F.lit(0.0))
    if absent == "error":
        return F.coalesce(value, F.raise_error(F.lit(f"input {name} has no value")).cast("double"))
    raise ValueError(f"absent inputs are read as null, zero or error, not {absent!r}")


def column_reader(df: DataFrame, absent: str = "null") -> Callable[[str], Column]:
    """Read an input from a same-named column; see ``read_absent`` for nulls and missing columns."""
    names = set(df.columns)
    return lambda f: read_absent(F.col(f) if f in names else F.lit(None), f, absent)


def map_reader(features: str = "features", absent: str = "null") -> Callable[[str], Column]:
    """Read an input from a feature map by exact key; see ``read_absent`` for absent keys."""
    return lambda f: read_absent(F.try_element_at(F.col(features), F.lit(f)), f, absent)
