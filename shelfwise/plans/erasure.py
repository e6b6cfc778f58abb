"""Erase shoppers who asked to be forgotten from every stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import messages as M
from shelfwise.session import shared_dir
from shelfwise.sources.archives import COORDS, TOPICS
from shelfwise.sources.tables import table_path

KEYED = {"x_train": "idx", "y_train": "idx", "x_test": "idx", "y_test": "idx", "exposures": "uuid", "purchases": "uuid"}


def messages_about(archive: DataFrame, topic: str, requests: DataFrame) -> DataFrame:
    """Coordinates of the records that belong to, or may tell of, a requested shopper.

    A record that decodes belongs to its ``uuid``.  Of one that doesn't, every whole
    run of digits is looked up, with its minus sign if it has one and without.
    """
    parsed = M.with_parsed(archive.where("value is not null"), topic)
    numbers = F.array_union(F.regexp_extract_all("value", F.lit("-?[0-9]+"), F.lit(0)),
                            F.regexp_extract_all("value", F.lit("[0-9]+"), F.lit(0)))
    ids = F.when(F.col("valid"), F.array(F.col("_p")["uuid"].cast("string"))).otherwise(numbers)
    named = parsed.select(*COORDS, F.explode(ids).alias("id"))
    return named.join(requests.select(F.col("uuid").cast("string").alias("id")), "id", "left_semi").select(*COORDS).distinct()


def erase_shoppers(spark: SparkSession, base: str, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write all eight tables without the rows of the shoppers in ``requests.uuid``; count what went.

    Stored tables stay as they are: the result lies under ``out_dir``, by default a
    fresh shared folder, with the same names, columns and repeated rows.
    """
    out_dir = out_dir or shared_dir(spark, "erased")
    requests = requests.select("uuid").where("uuid is not null").distinct()
    counts = []
    for name in [*TOPICS.values(), *KEYED]:
        table = spark.read.parquet(table_path(base, name))
        if name in KEYED:
            kept = table.join(requests, table[KEYED[name]] == requests["uuid"], "left_anti")
        else:
            topic = next(topic for topic, archive in TOPICS.items() if archive == name)
            kept = table.join(messages_about(table, topic, requests), COORDS, "left_anti").select(*table.columns)
        kept.write.mode("overwrite").parquet(table_path(out_dir, name))
        rows = table.count()
        counts.append((name, rows, rows - spark.read.parquet(table_path(out_dir, name)).count()))
    return spark.createDataFrame(counts, "table_name string, rows long, erased long")
