"""Training inputs: feature tables, label tables and their cleaning.

Feature tables hold ``idx`` plus any number of feature columns, in file
order; nothing here names a feature.  Label tables hold ``idx`` and a binary
``label``.  Parquet and CSV (with header) are both accepted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import read_table

KEY = "idx"
LABEL = "label"


def read_csv_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A CSV with a header; types are inferred when no schema is given."""
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def feature_columns(features: DataFrame, key: str = KEY) -> list[str]:
    """Every column but the key, in file order."""
    return [c for c in features.columns if c != key]


@dataclass
class LabelledSet:
    """Cleaned rows plus the rows set aside while lining up features and labels."""

    rows: DataFrame
    unlabelled_features: DataFrame
    orphan_labels: DataFrame
    conflicting_ids: DataFrame


def check_inputs(features: DataFrame, labels: DataFrame, key: str = KEY,
                 label: str = LABEL) -> None:
    """Fail early when a key or label column is missing or a label is not 0/1."""
    if key not in features.columns:
        raise ValueError(f"feature table has no {key!r} column")
    for col in (key, label):
        if col not in labels.columns:
            raise ValueError(f"label table has no {col!r} column")
    bad = labels.where(F.col(label).isNull() | ~F.col(label).isin(0, 1)).limit(1).count()
    if bad:
        raise ValueError("label table holds labels other than 0 and 1")


def line_up(features: DataFrame, labels: DataFrame, key: str = KEY, label: str = LABEL,
            check: bool = True) -> LabelledSet:
    """Attach labels to feature rows by customer id.

    Identical label rows count once and an id carrying both labels is
    conflicting and gets none.  Identical feature rows count once; distinct
    rows sharing an id (sessions) are all kept.  The join is a sort-merge
    join on ``idx`` whose label side has one row per id, so a very active id
    only weighs on the feature side, where AQE's skew-join split applies.
    """
    if check:
        check_inputs(features, labels, key, label)
    per_id = labels.select(key, label).groupBy(key).agg(
        F.min(label).alias("_lo"), F.max(label).alias("_hi"))
    clean = per_id.where(F.col("_lo") == F.col("_hi")) \
        .select(key, F.col("_lo").cast("int").alias(label))
    conflicting = per_id.where(F.col("_lo") != F.col("_hi")).select(key)
    rows = features.dropDuplicates()
    labelled = rows.join(clean, key)
    unlabelled = rows.join(clean, key, "left_anti")
    orphans = labels.select(key, label).dropDuplicates() \
        .join(features.select(key).distinct(), key, "left_anti")
    return LabelledSet(labelled.select(*features.columns, label), unlabelled, orphans, conflicting)


def labelled_split(spark: SparkSession, base: str, split: str = "train", fmt: str = "parquet") -> LabelledSet:
    """Clean ``x_<split>`` / ``y_<split>`` from the table folder, stored as ``parquet`` or ``csv``."""
    if fmt == "csv":
        return labelled_csv(spark, *[f"{base.rstrip('/')}/{side}_{split}.csv" for side in "xy"])
    if fmt != "parquet":
        raise ValueError(f"training tables are parquet or csv, not {fmt!r}")
    return line_up(read_table(spark, base, f"x_{split}"), read_table(spark, base, f"y_{split}"))


def labelled_csv(spark: SparkSession, features_path: str, labels_path: str,
                 feature_schema=None) -> LabelledSet:
    """Clean a feature CSV and a label CSV (both with a header row).

    Feature types are inferred unless a schema is given; labels are read as
    ``idx BIGINT, label INT`` and any other label column is ignored.
    """
    features = read_csv_table(spark, features_path, feature_schema)
    labels = read_csv_table(spark, labels_path)
    for path, found, wanted in ((features_path, features, {KEY}), (labels_path, labels, {KEY, LABEL})):
        if missing := wanted - set(found.columns):
            raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    labels = labels.select(
        F.col(KEY).cast("bigint").alias(KEY), F.col(LABEL).cast("int").alias(LABEL))
    return line_up(features.withColumn(KEY, F.col(KEY).cast("bigint")), labels)
