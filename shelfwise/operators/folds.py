"""Stratified, contiguous cross-validation folds without a per-label window.

Within each label, rows are ranked by a total sort key and fold
``floor((rank - 1) * k / n)`` is assigned, so folds are contiguous and within
one row of equal size per label.  A window partitioned by a binary label would
run in two tasks, so the rank is computed as a distributed prefix count:

1. range-partition by ``(label, sort key)`` - Spark samples the key range, so
   even a very frequent ``idx`` is split across partitions by its other
   columns - and sort inside each partition;
2. count rows per ``(partition, label)`` - a table of at most
   ``partitions x labels`` rows;
3. turn those counts into per-partition offsets with a window over that tiny
   table and broadcast it back (its size is bounded by the partition count).

The row's position inside its partition comes from
``monotonically_increasing_id``, whose low 33 bits count rows per partition.
The placed rows are checkpointed, because a second range shuffle may draw its
boundaries elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import require_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, group: str, order: Sequence[str],
                partitions: int | None = None) -> DataFrame:
    """Add ``rank`` (1-based within ``group`` by ``order``, nulls first) and ``n``."""
    keys = [F.col(group).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    n_parts = partitions or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    placed = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys) \
        .withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
    # Positions and counts must come from one placement of the rows.
    require_checkpoint_dir(df.sparkSession)
    placed = placed.checkpoint()
    counts = placed.groupBy("_pid", group).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"))
    in_group = Window.partitionBy(group).orderBy("_pid")
    offsets = counts.select(
        "_pid", group, "_first",
        F.coalesce(F.sum("_cnt").over(in_group.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(group)).alias("n"))
    ranked = placed.join(F.broadcast(offsets), ["_pid", group])
    return ranked.withColumn("rank", (F.col("_offset") + F.col("_pos") - F.col("_first") + 1)
                             .cast("long")) \
        .drop("_pid", "_pos", "_first", "_offset")


def assign_folds(df: DataFrame, label: str, order: Sequence[str], k: int = 3,
                 partitions: int | None = None) -> DataFrame:
    """Add ``rank``, ``n`` and ``fold`` (0-based, contiguous within each label)."""
    ranked = global_rank(df, label, order, partitions)
    return ranked.withColumn(
        "fold", F.floor((F.col("rank") - 1) * F.lit(k) / F.col("n")).cast("int"))
