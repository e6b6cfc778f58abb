"""Table readers.

Tables are Parquet files named ``<name>.parquet`` under a base folder.  Readers
return lazy DataFrames; Catalyst prunes unread columns and pushes filters into
the Parquet scan, so callers select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Envelope of an archived topic record; the payload stays raw text.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

MODELS_SCHEMA = T.StructType([
    T.StructField("model_id", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("comparison", T.StringType()),
    T.StructField("base_margin", T.DoubleType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("trained_ts", T.TimestampType()),
])

MODEL_INPUTS_SCHEMA = T.StructType([
    T.StructField("model_id", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
])

TREE_NODES_SCHEMA = T.StructType([
    T.StructField("model_id", T.IntegerType()),
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left_child", T.IntegerType()),
    T.StructField("right_child", T.IntegerType()),
    T.StructField("missing_left", T.BooleanType()),
    T.StructField("leaf", T.DoubleType()),
])

EXPOSURES_SCHEMA = T.StructType([
    T.StructField("exposure_id", T.LongType()),
    T.StructField("token", T.StringType()),
    T.StructField("uuid", T.LongType()),
    T.StructField("arm", T.StringType()),
    T.StructField("exposed_ts", T.TimestampType()),
])

PURCHASES_SCHEMA = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("uuid", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("category", T.StringType()),
    T.StructField("ingested_ts", T.TimestampType()),
])

FIXED_SCHEMAS = {
    "profile_messages": ENVELOPE_SCHEMA,
    "history_messages": ENVELOPE_SCHEMA,
    "models": MODELS_SCHEMA,
    "model_inputs": MODEL_INPUTS_SCHEMA,
    "tree_nodes": TREE_NODES_SCHEMA,
    "exposures": EXPOSURES_SCHEMA,
    "purchases": PURCHASES_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base``.

    Tables with a fixed layout are read with that schema so a drifted file
    fails loudly instead of changing types downstream; open-ended tables such
    as the feature tables keep their own schema.
    """
    reader = spark.read
    schema = FIXED_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))
