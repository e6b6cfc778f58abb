"""The pairing rule on Structured Streaming.

Both topics are unioned into one keyed stream and grouped by a hash of ``uuid``; an
``applyInPandasWithState`` function holds, per shopper, the one record that
can be waiting (the rule never leaves both slots full).  Within a micro-batch
a shopper's records are sorted into arrival order before the walk, so the
result does not depend on where micro-batches are cut as long as each
shopper's records arrive in order.  There is no watermark and no timeout: a
record may wait for the whole life of the stream, as the live job intends.

Most shoppers have few records in a micro-batch, and a call per shopper would cost
more than the pairing, so each call handles a group of shoppers.  It gets, keeps and
returns each record as one JSON text, which is written and parsed in the JVM.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

RECORD_FIELDS = [
    T.StructField("side", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("man", T.IntegerType()),
    T.StructField("woman", T.IntegerType()),
    T.StructField("products_json", T.StringType()),
]

PACKED_FIELDS = [T.StructField("uuid", T.LongType()), *[
    T.StructField("broker_us", T.LongType()) if f.name == "broker_ts" else f for f in RECORD_FIELDS]]

# Groups of shoppers.  A checkpoint fixes their number.
GROUPS = 1 << 12

# The group's waiting records, one per line.
STATE_SCHEMA = T.StructType([T.StructField("record", T.StringType())])

PAIR_SCHEMA = T.StructType([
    T.StructField("uuid", T.LongType()),
    T.StructField("first", T.StringType()),
    T.StructField("second", T.StringType()),
])

ORDER = ["broker_us", "side", "kafka_partition", "kafka_offset"]


def keyed_records(log: DataFrame) -> DataFrame:
    """Arrival-log rows with a column per record field."""
    return log.select("uuid", "side", "kafka_partition", "kafka_offset", "broker_ts",
                      "age", "man", "woman", F.to_json("products").alias("products_json"))


def packed(records: DataFrame) -> DataFrame:
    """``uuid``, and all fields as one text without line breaks."""
    fields = records.withColumn("broker_us", F.unix_micros("broker_ts"))
    return fields.select("uuid", F.to_json(F.struct(*[f.name for f in PACKED_FIELDS])).alias("record"))


def unpacked(record: Column) -> Column:
    """The fields of a packed record, with ``broker_us`` for its time."""
    return F.from_json(record, T.StructType(PACKED_FIELDS))


def _pair_function():
    """The state function of a group of shoppers."""
    order = ["uuid", *ORDER]

    def pair_group(_key, chunks, state):
        import pandas as pd
        arrived = [(*map(json.loads(text).get, order), text) for chunk in chunks for text in chunk["record"]]
        waiting, pairs = {}, []
        for text in state.get[0].split("\n") if state.exists else ():
            record = json.loads(text)
            waiting[record["uuid"]] = record["side"], text
        for uuid, _, side, _, _, text in sorted(arrived):
            if uuid in waiting and waiting[uuid][0] != side:
                pairs.append((uuid, waiting.pop(uuid)[1], text))
            else:
                waiting[uuid] = side, text
        if waiting:
            state.update(("\n".join(text for _, text in waiting.values()),))
        elif state.exists:
            state.remove()
        if pairs:
            yield pd.DataFrame(pairs, columns=["uuid", "first", "second"])

    return pair_group


def pair_stream(log: DataFrame, carried: DataFrame | None = None) -> DataFrame:
    """Streaming pairs with the batch pair columns plus payloads (``products_json``).

    ``carried`` is a stream of another job's waiting records (:func:`carried_stream`),
    which must arrive before or with the first records of ``log``.
    """
    records = keyed_records(log)
    if carried is not None:
        records = records.unionByName(carried)
    group = F.pmod(F.xxhash64("uuid"), F.lit(GROUPS)).cast("int")
    pairs = packed(records).withColumn("shoppers", group).groupBy("shoppers").applyInPandasWithState(
        _pair_function(), PAIR_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    # A generator's result isn't parsed again for every column that uses it.
    pairs = pairs.select("uuid", F.inline(F.array(F.struct(unpacked(F.col("first")).alias("a"), unpacked(F.col("second")).alias("b")))))
    second_is_profile = F.col("b.side") == "D"
    sides = pairs.select("uuid", F.when(second_is_profile, F.col("b")).otherwise(F.col("a")).alias("p"),
                         F.when(second_is_profile, F.col("a")).otherwise(F.col("b")).alias("h"),
                         F.timestamp_micros("b.broker_us").alias("paired_ts"), F.timestamp_micros("a.broker_us").alias("first_ts"))
    return sides.select("uuid", F.col("p.kafka_partition").alias("p_partition"), F.col("p.kafka_offset").alias("p_offset"),
                        F.col("h.kafka_partition").alias("h_partition"), F.col("h.kafka_offset").alias("h_offset"),
                        "paired_ts", "first_ts", "p.age", "p.man", "p.woman", "h.products_json")


def with_products(pairs: DataFrame) -> DataFrame:
    """Re-parse the carried product counts into a map column."""
    counts = T.MapType(T.StringType(), T.IntegerType())
    return pairs.withColumn("products", F.from_json("products_json", counts)).drop("products_json")


def waiting_records(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The records that a stopped pairing job still holds, read from its checkpoint.

    One row per shopper with a record that waits for a partner: what the job would
    go on with after a restart.
    """
    operators = spark.read.format("state-metadata").load(checkpoint)
    found = operators.where(F.lower("operatorName").contains("pandaswithstate")).select("operatorId").distinct().collect()
    if len(found) != 1:
        raise ValueError(f"{checkpoint} isn't the checkpoint of a pairing job")
    state = spark.read.format("statestore").option("operatorId", found[0].operatorId).load(checkpoint)
    texts = state.where("value.groupState is not null").select(F.explode(F.split("value.groupState.record", "\n")).alias("text"))
    held = texts.select(unpacked(F.col("text")).alias("r"))
    return held.select("r.uuid", *[F.timestamp_micros("r.broker_us").alias(f.name) if f.name == "broker_ts" else f"r.{f.name}"
                                   for f in RECORD_FIELDS])


def carried_stream(spark: SparkSession, path: str) -> DataFrame:
    """Waiting records that were written to ``path``, as a stream for :func:`pair_stream`."""
    return spark.readStream.schema(T.StructType([T.StructField("uuid", T.LongType()), *RECORD_FIELDS])).parquet(path)
