"""Mix sources to target weights without sorting documents.

Every document has a fixed 64-bit hash.  To take a given number of words from a
source, the hashes are read as digits: a histogram of words by source and first
digit shows in which bucket the budget runs out, and only that bucket is
counted again by the next digit.  What remains is one threshold per source, and
taking documents is a filter.  A larger budget has a higher threshold, so the
selections are nested.  Budgets above a source's size take whole passes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import column, stored

WORD = r"[^\x20\x09-\x0D]+"
DIGIT_BITS = 12
DIGITS = 3


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_sizes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   source: str = "source") -> DataFrame:
    """``(key, source, size, hash)`` per document; equal keys have equal hashes."""
    return docs.select(column(key).alias("key"), column(source).cast("string").alias("source"),
                       word_count(column(text)).alias("size"),
                       F.xxhash64(column(key)).alias("hash"))


def share_budget(sources: DataFrame, budget: float, most_passes: float = 2.0) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)``: the budget shared by weight.

    No target exceeds ``most_passes`` times its source's size; what that cuts
    off goes to the others by weight.  Each pass fixes the sources at their
    limit and needs three sums, so the table itself stays distributed.
    """
    most = F.col("source_size") * F.lit(float(most_passes))
    level = 0.0
    while True:
        full = most <= F.col("weight") * F.lit(level)
        spent, weight = sources.agg(F.sum(F.when(full, most).otherwise(0.0)),
                                    F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not weight:
            return sources.withColumn("target", most)
        higher = (budget - spent) / weight
        if higher <= level:
            return sources.withColumn("target", F.least(most, F.col("weight") * F.lit(level)))
        level = higher


def _digit(place: int) -> Column:
    """The ``place``-th digit of the hash, from the top."""
    return F.shiftrightunsigned("hash", 64 - DIGIT_BITS * (place + 1)) \
        .bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source of ``(source, source_size, target)``: whole passes and the hash prefix below which
    a document is taken once more.

    The last bucket goes in when that brings the source nearer to its target.
    """
    left = F.col("target") - F.col("passes") * F.col("source_size")
    found = (targets.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(
        F.col("target") / F.col("source_size"))).otherwise(0).cast("long"))
        .select("source", "source_size", "target", "passes", left.alias("left"),
                F.lit(0).cast("long").alias("prefix")))
    for place in range(DIGITS):
        inside = F.shiftrightunsigned("hash", 64 - DIGIT_BITS * place) if place else F.lit(0)
        edge = found.select(F.col("source").alias("s"), "prefix", "left")
        counted = (sizes.withColumn("inside", inside.cast("long"))
                   .join(edge, F.col("source").eqNullSafe(F.col("s"))
                         & (F.col("inside") == F.col("prefix")))
                   .groupBy("s", "left", _digit(place).alias("digit")).agg(F.sum("size").alias("n")))
        below = Window.partitionBy("s").orderBy("digit")
        run = (counted.withColumn("upto", F.sum("n").over(below))
               .withColumn("last", F.lead("digit").over(below).isNull()))
        # The bucket in which the budget runs out; the last one if it never does.
        cut = (run.where((F.col("upto") > F.col("left")) | F.col("last"))
               .groupBy("s").agg(F.min(F.struct("digit", "n", "upto")).alias("cut")))
        found = stored(found.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "source_size", "target", "passes",
            (F.col("left") - F.coalesce(F.col("cut.upto") - F.col("cut.n"), F.lit(0))).alias("left"),
            (F.col("prefix") * (1 << DIGIT_BITS) + F.coalesce("cut.digit", F.lit(0))).alias("prefix"),
            F.coalesce("cut.n", F.lit(0)).alias("edge")), "thresholds")
    nearer = (F.col("left") > 0) & (2 * F.col("left") >= F.col("edge"))
    return found.select("source", "source_size", "target", "passes",
                        (F.col("prefix") + F.when(nearer, 1).otherwise(0)).alias("threshold"))


def take(sizes: DataFrame, limits: DataFrame) -> DataFrame:
    """``(key, size, source_size, target, copies)`` for every document of ``sizes``."""
    prefix = F.shiftrightunsigned("hash", 64 - DIGIT_BITS * DIGITS)
    named = limits.withColumnRenamed("source", "s")
    return sizes.join(named, F.col("source").eqNullSafe(F.col("s"))).select(
        "key", "size", "source_size", "target",
        (F.col("passes") + F.when(prefix < F.col("threshold"), 1).otherwise(0)).alias("copies"))


def rank_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Give the sources, in code point order with null last, the ``weights`` over and over."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.array(*map(F.lit, weights))[(place % len(weights)).cast("int")]
                              .cast("double"))


def plan_mix(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), budget_share: float = 1.5,
             most_passes: float = 2.0) -> DataFrame:
    """Passes and thresholds of every source for a mix of ``budget_share`` times all words."""
    sources = stored(rank_weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights),
                     "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    return thresholds(sizes, share_budget(sources, budget_share * total, most_passes))


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                    **options: float) -> DataFrame:
    """The documents that the mix takes, with all their columns and ``copies``.

    A null source is a source of its own.  Documents without words take no
    budget: they follow their hash like any other.  Rows that repeat a key are
    taken or left together.  An empty table gives an empty result.
    """
    limits = plan_mix(stored(document_sizes(docs, key, text, source), "sizes"), **options) \
        .select(F.struct("source", "source_size", "target", "passes", "threshold").alias("_mix"))
    prefix = F.shiftrightunsigned(F.xxhash64(column(key)), 64 - DIGIT_BITS * DIGITS)
    copies = F.col("_mix.passes") + F.when(prefix < F.col("_mix.threshold"), 1).otherwise(0)
    return (docs.join(limits, column(source).cast("string").eqNullSafe(F.col("_mix.source")))
            .where(copies > 0)
            .select(*[column(c) for c in docs.columns if c != "copies"], copies.alias("copies")))
