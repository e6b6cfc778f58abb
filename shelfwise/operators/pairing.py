"""The pairing rule of the live job, as a set-based Spark operator.

For each key, in arrival order, with one slot per side:

1. a record overwrites its side's slot;
2. if the other slot is full, the two slot records form a pair and both slots
   are emptied;
3. otherwise the record waits.

After any record at most one slot is full, so a record pairs exactly when its
side differs from the previous record's and that previous record did not pair.
Within a maximal alternating run (a run starts at the key's first record and
at every record repeating the previous record's side) the 2nd, 4th, ... records
pair with their predecessors.  Hence, with ``rn`` the record's 1-based position
and ``start`` the position of the latest run start at or before it:

    pairs      ⇔  (rn - start) is odd           (partner = previous record)
    overwritten⇔  not paired and the next record has the same side
    pending    ⇔  last record of the key and not paired

Skew.  One shopper can own a large share of all records.  A window partitioned
by key alone would put that shopper in one task, so the log is cut into
``(key, chunk)`` groups where ``chunk`` is a time bucket of the first order
column.  Each group is ranked locally; a one-row-per-chunk summary (row count,
first/last side, last record, latest local run start) is scanned per key to
carry positions and run starts across chunk boundaries, then joined back.
The summary of a key has one row per non-empty bucket, so even a hot key's
summary stays small while its records are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_SECONDS = 3600


@dataclass(frozen=True)
class LogSpec:
    """Column roles of an arrival log.

    ``order`` must be a total order per key whose first column is a timestamp;
    ``carry`` columns are copied from a record's predecessor (``prev_<name>``)
    so a pair can be built without joining back to the records.
    """

    key: str = "uuid"
    side: str = "side"
    order: tuple[str, ...] = ("broker_ts", "side", "kafka_partition", "kafka_offset")
    carry: tuple[str, ...] = ()
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS


def _chunk(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def walk(log: DataFrame, spec: LogSpec = LogSpec()) -> DataFrame:
    """Annotate every record with the outcome of the pairing rule.

    Adds: ``rn`` (1-based position within its key), ``paired`` (this record
    completes a pair with its predecessor), ``prev_<c>`` for each carried
    column and for the side (the predecessor's values), ``next_side``,
    ``is_last`` (last record of its key), ``overwritten`` and ``pending``.
    """
    key, side = spec.key, spec.side
    carry = [side, *[c for c in spec.carry if c != side]]
    order = list(dict.fromkeys([*spec.order, side]))
    payload = [c for c in log.columns if c != key]
    # Both the row-level pass and the per-chunk summary read exactly these
    # columns, so Spark computes the shuffle below them once and reuses it.
    rows = log.select(
        key, *order,
        F.struct(*[F.col(c).alias(c) for c in payload]).alias("_rec"),
        _chunk(F.col(spec.order[0]), spec.chunk_seconds).alias("_chunk"))
    # Keys and chunks are never null here; saying so keeps the join's inferred
    # null filters identical on both sides, so the shuffle is shared.
    rows = rows.where(F.col(key).isNotNull() & F.col("_chunk").isNotNull())

    local = Window.partitionBy(key, "_chunk").orderBy(*order)
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = local.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    side_col = F.col(side)
    rows = rows.select(
        "*",
        F.row_number().over(local).alias("_lrn"),
        F.lag("_rec").over(local).alias("_lprev"),
        F.lead(side_col).over(local).alias("_lnext_side"),
        F.count(F.lit(1)).over(whole).alias("_n"),
        F.first(side_col).over(whole).alias("_first_side"),
        F.last("_rec").over(whole).alias("_last"),
    )
    # A run starts where a record repeats its predecessor's side (inside the chunk).
    rows = rows.withColumn(
        "_lstart",
        F.max(F.when(F.col("_lprev")[side] == side_col, F.col("_lrn"))).over(running))
    rows = rows.withColumn("_lmax_start", F.max("_lstart").over(whole))

    summary = rows.where(F.col("_lrn") == 1).select(
        key, "_chunk", "_n", "_first_side", "_last", "_lmax_start")
    per_key = Window.partitionBy(key).orderBy("_chunk")
    before = per_key.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        key, "_chunk", "_n", "_first_side", "_lmax_start",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.lag("_last").over(per_key).alias("_prev_last"),
        F.lead("_first_side").over(per_key).alias("_next_first_side"),
        F.lead("_chunk").over(per_key).isNull().alias("_last_chunk"),
    )
    # The chunk's first record starts a run when it is the key's first record
    # or repeats the side of the previous chunk's last record.
    first_start = F.when(
        F.col("_prev_last").isNull() | (F.col("_prev_last")[side] == F.col("_first_side")),
        F.col("_offset") + 1)
    summary = summary.withColumn(
        "_chunk_start", F.greatest(first_start, F.col("_lmax_start") + F.col("_offset")))
    summary = summary.withColumn("_first_start", first_start).withColumn(
        "_carry_start", F.max("_chunk_start").over(before))

    joined = rows.drop("_n", "_first_side", "_last", "_lmax_start").join(summary, [key, "_chunk"])
    rn = (F.col("_lrn") + F.col("_offset")).alias("rn")
    start = F.greatest(F.col("_carry_start"), F.col("_first_start"),
                       F.col("_lstart") + F.col("_offset"))
    paired = ((F.col("_lrn") + F.col("_offset") - start) % 2 == 1)
    next_side = F.when(F.col("_lrn") == F.col("_n"), F.col("_next_first_side")) \
        .otherwise(F.col("_lnext_side"))
    is_last = F.col("_last_chunk") & (F.col("_lrn") == F.col("_n"))
    previous = F.when(F.col("_lrn") == 1, F.col("_prev_last")).otherwise(F.col("_lprev"))
    out = joined.select(
        key, *[F.col("_rec")[c].alias(c) for c in payload], rn, paired.alias("paired"),
        *[previous[c].alias(f"prev_{c}") for c in carry],
        next_side.alias("next_side"), is_last.alias("is_last"))
    return out.select(
        *log.columns, *[c for c in out.columns if c not in log.columns],
        ((~F.col("paired")) & F.coalesce(F.col("next_side") == F.col(side), F.lit(False)))
        .alias("overwritten"),
        ((~F.col("paired")) & F.col("is_last")).alias("pending"),
    )


def pairs(walked: DataFrame, spec: LogSpec, first_side: str,
          columns: Sequence[str]) -> DataFrame:
    """Completed pairs, one row per pairing record, oriented by ``first_side``.

    For every name in ``columns`` the result has ``a_<name>`` (the record of
    side ``first_side``) and ``b_<name>`` (the other record), taken from the
    pairing record or its carried predecessor.  ``paired_ts``-style values of
    the completing record stay available as the plain columns.
    """
    done = walked.where(F.col("paired"))
    is_a = F.col(spec.side) == F.lit(first_side)
    cols = []
    for name in columns:
        cols.append(F.when(is_a, F.col(name)).otherwise(F.col(f"prev_{name}")).alias(f"a_{name}"))
        cols.append(F.when(is_a, F.col(f"prev_{name}")).otherwise(F.col(name)).alias(f"b_{name}"))
    return done.select("*", *cols)
