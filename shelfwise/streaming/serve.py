"""The live decision service and the other streaming jobs.

``decisions`` builds the streaming plan: deduplicate records where the source
can repeat them (an archive can, across micro-batches; a broker's offsets are
unique, so pass ``replays=False`` there and no state is kept for it), decode strictly, pair per shopper with
keyed state, assemble the feature map, score it with a validated broadcast
model and encode the outgoing message.  ``start_*`` functions attach sinks
and checkpoints; a restarted query resumes from its checkpoint with its
offsets, deduplication state and waiting records intact.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions import messages as M
from shelfwise.operators import experiment as X
from shelfwise.operators import scoring as S
from shelfwise.plans import serving as SV
from shelfwise.sources import archives as A
from shelfwise.streaming import pairing as SP

# State partitions of a new checkpoint for each core.  Every micro-batch writes files for
# each of them, which takes longer than the records when there are many.
STATE_PARTITIONS_PER_CORE = 2


@dataclass
class SinkSpec:
    """Where a streaming query writes: format, path (or topic) and checkpoint."""

    path: str
    checkpoint: str
    fmt: str = "parquet"
    options: dict[str, str] | None = None


def deduplicated(records: DataFrame, replays: bool = True) -> DataFrame:
    """Drop archive replays across micro-batches (state keyed by coordinates)."""
    return records.dropDuplicates(A.COORDS) if replays else records


def pairs(profiles: DataFrame, histories: DataFrame, replays: bool = True, carried: DataFrame | None = None) -> DataFrame:
    """Streaming pairs of valid records (batch pair columns plus payload)."""
    p = A.decode_profiles(deduplicated(profiles, replays))
    h = A.decode_histories(deduplicated(histories, replays))
    return SP.with_products(SP.pair_stream(SV.arrival_log_from(p, h), carried))


def decisions(profiles: DataFrame, histories: DataFrame, model: S.TreeModel,
              token: str | None, replays: bool = True, absent: str = "null", carried: DataFrame | None = None) -> DataFrame:
    """Streaming decisions: uuid, coordinates of both records, value, token, message."""
    featured = SV.with_features(pairs(profiles, histories, replays, carried))
    return SV.decide(featured, model, token, absent=absent).select(*SV.DECISION_COLUMNS, "h_partition", "h_offset")


def quarantine_stream(profiles: DataFrame, histories: DataFrame, replays: bool = True) -> DataFrame:
    """Streaming invalid records of both topics with their raw value."""
    parts = []
    for topic, records in (("profile", profiles), ("history", histories)):
        # State holds only what is bad, since that is filtered first.
        bad = M.with_parsed(records, topic).where("not valid").drop("_p", "valid")
        parts.append(deduplicated(bad, replays).select(F.lit(topic).alias("topic"), *A.COORDS, "broker_ts", "value"))
    return parts[0].unionByName(parts[1])


def record_flags(profiles: DataFrame, histories: DataFrame) -> DataFrame:
    """Streaming ingest summary: topic, coordinates, broker_ts, uuid, valid."""
    parts = []
    for topic, records in (("profile", profiles), ("history", histories)):
        parts.append(M.with_parsed(deduplicated(records), topic).select(
            F.lit(topic).alias("topic"), *A.COORDS, "broker_ts",
            F.when(F.col("valid"), F.col("_p")["uuid"]).alias("uuid"), "valid"))
    return parts[0].unionByName(parts[1])


@contextmanager
def divided_state(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Queries that start in this block divide the state of a new checkpoint into ``partitions``, for good.

    By default there are a few for each core, and no more than the session's shuffle partitions.
    """
    conf, key = spark.conf, "spark.sql.shuffle.partitions"
    before = conf.get(key)
    few = STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    conf.set(key, str(min(int(before), few) if partitions is None else partitions))
    try:
        yield
    finally:
        conf.set(key, before)


def start_query(df: DataFrame, sink: SinkSpec, available_now: bool, name: str | None = None,
                state_partitions: int | None = None) -> StreamingQuery:
    """Start a query; see :func:`divided_state` for ``state_partitions``."""
    writer = df.writeStream.format(sink.fmt).outputMode("append") \
        .option("checkpointLocation", sink.checkpoint).options(**dict(sink.options or {}))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with divided_state(df.sparkSession, state_partitions):
        if sink.fmt == "kafka":
            return writer.option("topic", sink.path).start()
        return writer.start(sink.path)


def kafka_message(df: DataFrame) -> DataFrame:
    """Only the message text, as the Kafka sink's ``value`` (no key)."""
    return df.select(F.col("message").alias("value"))


def start_decisions(profiles: DataFrame, histories: DataFrame, model: S.TreeModel,
                    token: str | None, out: SinkSpec, quarantine_out: SinkSpec | None = None,
                    available_now: bool = False, replays: bool = True,
                    absent: str = "null", carried: DataFrame | None = None,
                    state_partitions: int | None = None) -> list[StreamingQuery]:
    """Start the decision query (and the quarantine query when a sink is given).

    The model must already be validated (see :func:`scoring.load_model`).  A job
    that takes over from another (:func:`hand_over`) passes its ``carried`` records
    at every start.
    """
    plan = decisions(profiles, histories, model, token, replays, absent, carried)
    if out.fmt == "kafka":
        plan = kafka_message(plan)
    queries = [start_query(plan, out, available_now, state_partitions=state_partitions)]
    if quarantine_out is not None:
        queries.append(start_query(quarantine_stream(profiles, histories, replays), quarantine_out,
                                   available_now))
    return queries


def hand_over(spark: SparkSession, checkpoint: str, path: str) -> DataFrame:
    """Write the records that a stopped job still holds to ``path``, for a job with a new checkpoint.

    A checkpoint fixes the number of its state partitions, so a job that has
    outgrown them must move.  Returns the records; the new job reads them as
    ``pairing.carried_stream(spark, path)``.
    """
    SP.waiting_records(spark, checkpoint).write.parquet(path)
    return spark.read.parquet(path)


def outcome_of_carried(carried: DataFrame, decisions: DataFrame) -> DataFrame:
    """Carried records with the decision of the pair each forms; null where it is overwritten or still waits."""
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"{p}_partition").alias("kafka_partition"),
                               F.col(f"{p}_offset").alias("kafka_offset")) for side, p in (("D", "p"), ("H", "h"))])
    used = decisions.select("uuid", "value", F.inline(sides))
    return carried.join(used, ["uuid", "side", *A.COORDS], "left").select("uuid", "side", *A.COORDS, "broker_ts", "value")


def start_pairs(profiles: DataFrame, histories: DataFrame, out: SinkSpec,
                available_now: bool = False) -> StreamingQuery:
    plan = pairs(profiles, histories).select(
        "uuid", "p_partition", "p_offset", "h_partition", "h_offset", "paired_ts")
    return start_query(plan, out, available_now)


def start_ingest(profiles: DataFrame, histories: DataFrame, out: SinkSpec,
                 quarantine_out: SinkSpec, available_now: bool = False) -> list[StreamingQuery]:
    """Decode both topics as they arrive; invalid records go to the quarantine sink."""
    return [start_query(record_flags(profiles, histories), out, available_now),
            start_query(quarantine_stream(profiles, histories), quarantine_out, available_now)]


def score_maps(maps: DataFrame, model: S.TreeModel) -> DataFrame:
    """Score a stream of assembled feature maps; keeps only the decision."""
    scored = maps.withColumn("margin", S.margin_column(model, S.map_reader("features")))
    return scored.select("uuid", "p_partition", "p_offset", "margin",
                         (F.col("margin") > 0).cast("int").alias("value"))


def live_spend(purchases: DataFrame, exposures: DataFrame) -> DataFrame:
    """Running spend per experiment arm over a purchase stream.

    Purchases are deduplicated by ``purchase_id`` across micro-batches, joined
    to the static table of kept shoppers (stream-static join, no state) and
    summed per token and arm; late purchases still count because the filter is
    on purchase time against first exposure, not on arrival.
    """
    shoppers = X.kept_shoppers(exposures)
    paid = purchases.dropDuplicates(["purchase_id"]).where(F.col("amount").isNotNull())
    after = paid.select("uuid", "ts", "amount").join(
        shoppers.select("token", "uuid", "arm", "first_exposed_ts"), "uuid") \
        .where(F.col("ts") >= F.col("first_exposed_ts"))
    return after.groupBy("token", "arm").agg(F.sum("amount").alias("spend"))


def start_live_spend(purchases: DataFrame, exposures: DataFrame, out_path: str, checkpoint: str,
                     available_now: bool = False) -> StreamingQuery:
    """Keep the current per-arm spend in ``out_path``, rewritten by each micro-batch.

    Each batch overwrites the table with the complete aggregate, so a
    replayed batch writes the same content (idempotent sink).
    """
    plan = live_spend(purchases, exposures)

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = plan.writeStream.outputMode("complete").foreachBatch(publish) \
        .option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with divided_state(purchases.sparkSession):
        return writer.start()


def final_live_spend(spark: SparkSession, exposures: DataFrame, out_path: str) -> DataFrame:
    """Kept shoppers per arm joined with the spend the stream has published."""
    counts = X.kept_shoppers(exposures).groupBy("token", "arm").agg(
        F.count(F.lit(1)).alias("shoppers"))
    spend = spark.read.parquet(out_path)
    return counts.join(spend, ["token", "arm"], "left").select(
        "token", "arm", "shoppers",
        F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(28,2)").alias("spend"))
