"""Load deliveries of the topic archives, each record once, whatever is delivered again.

What is loaded is remembered as ranges of consecutive offsets per topic and
partition, so a day's load costs what the day brings, not what came before.

A delivery's tables lie in folders named after its number and are written with
overwrite; a marker is written last.  Repeating a committed delivery does
nothing, and one that died before its marker is simply loaded again.
"""

from __future__ import annotations

from datetime import date
from multiprocessing.pool import ThreadPool

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import messages as M
from shelfwise.session import require_checkpoint_dir
from shelfwise.sources import archives as A

PARTITION = ["topic", "kafka_partition"]
BLOCK_BITS = 10
RANGES = "day date, topic string, kafka_partition int, first_offset long, last_offset long"


def unseen(records: DataFrame, known: DataFrame) -> DataFrame:
    """``records`` whose offset lies in none of the ``known`` ranges.

    Offsets are compared within blocks of 1,024, of which only those that the
    records span are looked at.  So a busy partition is spread over tasks, and a
    record meets at most 512 ranges.
    """
    block = F.shiftright("kafka_offset", BLOCK_BITS)
    spans = records.groupBy(*PARTITION).agg(F.min(block).alias("lo"), F.max(block).alias("hi"))
    first = F.greatest(F.shiftright("first_offset", BLOCK_BITS), "lo")
    last = F.least(F.shiftright("last_offset", BLOCK_BITS), "hi")
    blocks = known.join(spans, PARTITION).where(first <= last).select(
        *PARTITION, "first_offset", "last_offset", F.explode(F.sequence(first, last)).alias("block"))
    loaded = blocks.groupBy(*PARTITION, "block").agg(F.collect_list(F.struct("first_offset", "last_offset")).alias("loaded"))
    seen = F.exists("loaded", lambda r: F.col("kafka_offset").between(r["first_offset"], r["last_offset"]))
    return records.withColumn("block", block).join(loaded, [*PARTITION, "block"], "left") \
        .where(~F.coalesce(seen, F.lit(False))).select(*records.columns)


def joined_ranges(records: DataFrame, known: DataFrame) -> DataFrame:
    """The longest runs of consecutive offsets in ``records`` and ``known`` together.

    Runs are found within blocks of offsets first, so only a block's few runs
    meet the other ranges of their partition.
    """
    inside = Window.partitionBy(*PARTITION, "block").orderBy("kafka_offset")
    runs = records.select(*PARTITION, "kafka_offset", F.shiftright("kafka_offset", BLOCK_BITS).alias("block")).distinct() \
        .withColumn("run", F.col("kafka_offset") - F.row_number().over(inside)).groupBy(*PARTITION, "block", "run") \
        .agg(F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset")).drop("block", "run")
    order = Window.partitionBy(*PARTITION).orderBy("first_offset")
    before = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first_offset") > before + 1, F.lit(True)).cast("int")
    return runs.unionByName(known.select(*runs.columns)).withColumn("starts", starts) \
        .withColumn("range", F.sum("starts").over(order)).groupBy(*PARTITION, "range") \
        .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).drop("range")


def _committed(spark: SparkSession, root: str, number: int) -> bool:
    try:
        return spark.read.parquet(f"{root}/_commits/delivery={number}").count() == 1
    except AnalysisException:
        return False


def load_delivery(spark: SparkSession, profiles: DataFrame, histories: DataFrame, root: str, number: int, day: date) -> bool:
    """Append a delivery's new records to the tables under ``root``; False when it was loaded before.

    Deliveries are numbered from 0 and loaded in order.  Valid records go to
    ``profiles`` and ``histories``, the others to ``quarantine``; both kinds count as
    loaded.  ``ranges`` holds what is loaded after each delivery.
    """
    if _committed(spark, root, number):
        return False
    if number and not _committed(spark, root, number - 1):
        raise ValueError(f"delivery {number - 1} isn't loaded yet")
    known = spark.read.schema(RANGES).parquet(f"{root}/ranges/delivery={number - 1}") if number else spark.createDataFrame([], RANGES)
    require_checkpoint_dir(spark)

    def new_records(topic: str, rows: DataFrame) -> DataFrame:
        records = A.distinct_records(rows).select(F.lit(topic).alias("topic"), "*")
        return M.with_parsed(unseen(records, known), topic).checkpoint()

    # The jobs of a step don't depend on each other; a day's are too small to fill a cluster one by one.
    with ThreadPool(4) as pool:
        parsed = dict(zip(A.TOPICS, pool.starmap(new_records, zip(A.TOPICS, (profiles, histories))), strict=True))
        _write_delivery(pool, parsed, known, root, number, day)
    spark.range(1, numPartitions=1).write.mode("overwrite").parquet(f"{root}/_commits/delivery={number}")
    return True


def _write_delivery(pool: ThreadPool, parsed: dict[str, DataFrame], known: DataFrame, root: str, number: int, day: date) -> None:
    places = [rows.select(*PARTITION, "kafka_offset") for rows in parsed.values()]
    bad = [rows.where("not valid").select("topic", *A.COORDS, "broker_ts", "value") for rows in parsed.values()]
    tables = {"profiles": A.typed_records(parsed["profile"], "profile").where("valid"),
              "histories": A.typed_records(parsed["history"], "history").where("valid"),
              "quarantine": bad[0].unionByName(bad[1]),
              "ranges": joined_ranges(places[0].unionByName(places[1]), known).select(F.lit(day).alias("day"), "*")}
    pool.starmap(lambda name, rows: rows.write.mode("overwrite").parquet(f"{root}/{name}/delivery={number}"), tables.items())


def loaded(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table's rows from all committed deliveries."""
    commits = spark.read.parquet(f"{root}/_commits").select("delivery").distinct()
    return spark.read.parquet(f"{root}/{table}").join(F.broadcast(commits), "delivery", "left_semi").drop("delivery")
