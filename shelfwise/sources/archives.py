"""Topic archives: replay removal and strict decoding of both topics.

An archive row is ``(kafka_partition, kafka_offset, broker_ts, value)``.  The
archiver can replay a record (an identical row twice); producer retries are
separate records at new offsets and are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import messages as M
from shelfwise.sources.tables import read_table

COORDS = ["kafka_partition", "kafka_offset"]

TOPICS = {"profile": "profile_messages", "history": "history_messages"}


def distinct_records(archive: DataFrame) -> DataFrame:
    """One row per ``(kafka_partition, kafka_offset)``.

    Rows sharing coordinates are identical replays, so a plain ``distinct``
    is exact; it plans as a hash aggregate with map-side partial dedup (a
    keep-one-per-coordinates aggregate would need a sort-based plan because
    it buffers the text payload).  Rows with equal coordinates hash together,
    and coordinates are near-unique, so the shuffle cannot skew.
    """
    return archive.select("kafka_partition", "kafka_offset", "broker_ts", "value").distinct()


def read_archive(spark: SparkSession, base: str, topic: str) -> DataFrame:
    return read_table(spark, base, TOPICS[topic])


def typed_records(parsed: DataFrame, topic: str) -> DataFrame:
    """A topic's columns from parsed records: coordinates, ``broker_ts``, payload fields and ``valid``."""
    def field(name: str):
        return F.when(F.col("valid"), F.col("_p")[name])
    payload = [field(name).alias(name) for name in M.PROFILE_FIELDS] if topic == "profile" else [
        field("uuid").alias("uuid"),
        F.when(F.col("valid"), F.coalesce(F.col("_p")["products"], M.empty_counts())).alias("products")]
    return parsed.select(*COORDS, "broker_ts", *payload, "valid")


def decode_profiles(records: DataFrame) -> DataFrame:
    """Decode demographic records: coordinates, broker_ts, uuid, age, man, woman, valid."""
    return typed_records(M.with_parsed(records, "profile"), "profile")


def decode_histories(records: DataFrame) -> DataFrame:
    """Decode history records: coordinates, broker_ts, uuid, products, valid."""
    return typed_records(M.with_parsed(records, "history"), "history")


def decoded_topic(records: DataFrame, topic: str) -> DataFrame:
    return decode_profiles(records) if topic == "profile" else decode_histories(records)


def tagged_records(spark: SparkSession, base: str) -> DataFrame:
    """Distinct records of both topics with their raw value and a topic tag."""
    parts = [distinct_records(read_archive(spark, base, topic))
             .select(F.lit(topic).alias("topic"), *COORDS, "broker_ts", "value")
             for topic in TOPICS]
    return parts[0].unionByName(parts[1])


def decoded_flags(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct record of both topics with its decode outcome.

    Columns: topic, kafka_partition, kafka_offset, broker_ts, uuid (null when
    invalid), valid, value (raw text).  Each topic is decoded with its own
    schema and the two results are unioned, so no payload is parsed twice.
    """
    parts = []
    for topic in TOPICS:
        records = distinct_records(read_archive(spark, base, topic))
        parts.append(M.with_parsed(records, topic).select(
            F.lit(topic).alias("topic"), *COORDS, "broker_ts",
            F.when(F.col("valid"), F.col("_p")["uuid"]).alias("uuid"), "valid", "value"))
    return parts[0].unionByName(parts[1])
