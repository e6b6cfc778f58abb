"""Streaming readers for the two topics and the purchase log.

``fmt="kafka"`` reads a live topic (values only, newest offsets first, as
the live job does); any file format reads archived records with the fixed
envelope schema, which is how the jobs are replayed and tested offline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import ENVELOPE_SCHEMA, PURCHASES_SCHEMA


def topic_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Envelope rows ``(kafka_partition, kafka_offset, broker_ts, value)`` of one topic.

    For Kafka, ``source`` is the topic name and ``options`` must carry
    ``kafka.bootstrap.servers``; otherwise ``source`` is a folder of files.
    """
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("startingOffsets", "latest")
        raw = spark.readStream.format("kafka").option("subscribe", source).options(**options).load()
        return raw.select(F.col("partition").alias("kafka_partition"),
                          F.col("offset").alias("kafka_offset"),
                          F.col("timestamp").alias("broker_ts"),
                          F.col("value").cast("string").alias("value"))
    return spark.readStream.format(fmt).schema(ENVELOPE_SCHEMA).options(**options).load(source)


def purchase_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> DataFrame:
    return spark.readStream.format(fmt).schema(PURCHASES_SCHEMA) \
        .options(**dict(options or {})).load(source)
