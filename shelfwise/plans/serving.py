"""Batch form of the decision service: decode, pair, assemble, score, publish.

Every function takes the folder holding the tables and returns a lazy
DataFrame.  The pairing walk carries each record's payload to its successor,
so a pair's demographics and counts come out of the same shuffle that orders
the records: no join back to the decoded topics is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import features as FT
from shelfwise.functions import messages as M
from shelfwise.functions.time import utc_day
from shelfwise.operators import pairing as P
from shelfwise.operators import scoring as S
from shelfwise.session import require_checkpoint_dir, shared_dir
from shelfwise.sources import archives as A
from shelfwise.sources.tables import read_table

PAYLOAD = ("kafka_partition", "kafka_offset", "broker_ts", "age", "man", "woman", "products")
ARRIVAL_ORDER = ("broker_ts", "side", "kafka_partition", "kafka_offset")


def decoded_profiles(spark: SparkSession, base: str) -> DataFrame:
    return A.decode_profiles(A.distinct_records(A.read_archive(spark, base, "profile")))


def decoded_histories(spark: SparkSession, base: str) -> DataFrame:
    return A.decode_histories(A.distinct_records(A.read_archive(spark, base, "history")))


def arrival_log_from(profiles: DataFrame, histories: DataFrame) -> DataFrame:
    """Valid records of both topics as one log: side ``D`` (profile) or ``H`` (history)."""
    counts = T.MapType(T.StringType(), T.IntegerType())
    d = profiles.where("valid").select(
        "uuid", F.lit("D").alias("side"), *A.COORDS, "broker_ts", "age", "man", "woman",
        F.lit(None).cast(counts).alias("products"))
    h = histories.where("valid").select(
        "uuid", F.lit("H").alias("side"), *A.COORDS, "broker_ts",
        *[F.lit(None).cast("int").alias(c) for c in ("age", "man", "woman")], "products")
    return d.unionByName(h)


def arrival_log(spark: SparkSession, base: str) -> DataFrame:
    return arrival_log_from(decoded_profiles(spark, base), decoded_histories(spark, base))


def log_spec(chunk_seconds: int = P.DEFAULT_CHUNK_SECONDS) -> P.LogSpec:
    return P.LogSpec(key="uuid", side="side", order=ARRIVAL_ORDER, carry=PAYLOAD,
                     chunk_seconds=chunk_seconds)


def walked_log(spark: SparkSession, base: str,
               chunk_seconds: int = P.DEFAULT_CHUNK_SECONDS) -> DataFrame:
    return P.walk(arrival_log(spark, base), log_spec(chunk_seconds))


def pairs_from_walk(walked: DataFrame, spec: P.LogSpec) -> DataFrame:
    """One row per pair: coordinates of both records, payloads and ``paired_ts``."""
    oriented = P.pairs(walked, spec, "D", list(PAYLOAD))
    return oriented.select(
        "uuid",
        F.col("a_kafka_partition").alias("p_partition"), F.col("a_kafka_offset").alias("p_offset"),
        F.col("b_kafka_partition").alias("h_partition"), F.col("b_kafka_offset").alias("h_offset"),
        F.col("broker_ts").alias("paired_ts"),
        F.least("a_broker_ts", "b_broker_ts").alias("first_ts"),
        F.col("a_age").alias("age"), F.col("a_man").alias("man"), F.col("a_woman").alias("woman"),
        F.col("b_products").alias("products"),
        F.col("rn"))


def paired_records(spark: SparkSession, base: str,
                   chunk_seconds: int = P.DEFAULT_CHUNK_SECONDS) -> DataFrame:
    return pairs_from_walk(walked_log(spark, base, chunk_seconds), log_spec(chunk_seconds))


def with_features(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("features", FT.assemble(F.col("age"), F.col("man"), F.col("woman"),
                                                    F.col("products")))


def load_stored_model(spark: SparkSession, base: str, model_id: int) -> S.TreeModel:
    return S.load_model(read_table(spark, base, "models"), read_table(spark, base, "model_inputs"),
                        read_table(spark, base, "tree_nodes"), model_id)


def decide(featured: DataFrame, model: S.TreeModel, token: str | None,
           method: str = "vectorized", absent: str = "null") -> DataFrame:
    """Score assembled feature maps and encode the outgoing decision messages."""
    scored = featured.withColumn("margin", S.margin_column(model, S.map_reader("features", absent), method))
    token_col = F.lit(token).cast("string")
    return scored.select(
        "*", (F.col("margin") > 0).cast("int").alias("value"), token_col.alias("token")
    ).withColumn("message", M.decision_message(F.col("uuid"), F.col("value"), F.col("token")))


DECISION_COLUMNS = ["uuid", "p_partition", "p_offset", "value", "token", "message"]


# ---------------------------------------------------------------- queries


def decode_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct demographic record decoded strictly, with a validity flag."""
    return decoded_profiles(spark, base)


def decode_histories(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct purchase-history record decoded strictly, with a validity flag."""
    return decoded_histories(spark, base)


def dedupe_message_archive(spark: SparkSession, base: str) -> DataFrame:
    """Both archives without replayed rows; producer retries stay distinct records."""
    return A.tagged_records(spark, base)


def quarantine_bad_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct record that fails strict decoding, with its raw text."""
    return A.decoded_flags(spark, base).where(~F.col("valid")).select(
        "topic", *A.COORDS, "broker_ts", "value")


def ingest_summary(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct record of both topics with its uuid (when valid) and validity."""
    return A.decoded_flags(spark, base).select("topic", *A.COORDS, "broker_ts", "uuid", "valid")


def order_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Valid records of both topics in arrival order, ranked per shopper."""
    return walked_log(spark, base).select(
        "uuid", "side", *A.COORDS, "broker_ts", F.col("rn").cast("long").alias("rank"))


def pair_profiles_histories(spark: SparkSession, base: str) -> DataFrame:
    """Pairs made by the live job's rule: newest record wins, each used at most once."""
    return paired_records(spark, base).select(
        "uuid", "p_partition", "p_offset", "h_partition", "h_offset", "paired_ts")


def pending_unmatched(spark: SparkSession, base: str) -> DataFrame:
    """The record each shopper still has waiting for a partner after all arrivals."""
    return walked_log(spark, base).where("pending").select(
        "uuid", "side", *A.COORDS, "broker_ts")


def overwritten_records(spark: SparkSession, base: str) -> DataFrame:
    """Records discarded because a newer record of the same side replaced them."""
    return walked_log(spark, base).where("overwritten").groupBy("uuid", "side") \
        .agg(F.count(F.lit(1)).alias("lost"))


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    """One feature map per pair: demographics merged with purchase counts."""
    return with_features(paired_records(spark, base)).select(
        "uuid", "p_partition", "p_offset", "features")


def model_input_list(spark: SparkSession, base: str, model_id: int,
                     max_inputs: int = 100_000) -> list[tuple[int, str]]:
    """The model's ``(position, feature)`` list; bounded metadata, checked before use."""
    inputs = read_table(spark, base, "model_inputs").where(F.col("model_id") == model_id) \
        .select("position", "feature").distinct()
    rows = inputs.orderBy("position").limit(max_inputs + 1).collect()
    if len(rows) > max_inputs:
        raise ValueError(f"model {model_id} declares more than {max_inputs} inputs")
    return [(r.position, r.feature) for r in rows]


def align_model_inputs(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Each feature map laid out in the model's input order; absent inputs are null."""
    inputs = model_input_list(spark, base, model_id)
    featured = with_features(paired_records(spark, base))
    return featured.select("uuid", "p_partition", "p_offset",
                           F.explode(FT.input_entries(F.col("features"), inputs)).alias("e")) \
        .select("uuid", "p_partition", "p_offset", "e.position", "e.feature", "e.value")


def serve_decisions_backfill(spark: SparkSession, base: str, model_id: int = 1, token: str | None = None,
                             out_dir: str | None = None, absent: str = "null") -> DataFrame:
    """Rerun the live job over the stored archives and return its decisions.

    Writes the decisions, the records still waiting and the quarantine under
    ``out_dir`` (by default a fresh shared folder).
    """
    paths = write_backfill(spark, base, out_dir or shared_dir(spark, "backfill"), model_id, token, absent)
    return spark.read.parquet(paths["decisions"])


def backfilled_decisions(spark: SparkSession, base: str, model_id: int = 1,
                         token: str | None = None) -> DataFrame:
    """The live job's decisions recomputed over the stored archives, written nowhere."""
    model = load_stored_model(spark, base, model_id)
    return decide(with_features(paired_records(spark, base)), model, token) \
        .select(*DECISION_COLUMNS)


def encode_decisions(spark: SparkSession, base: str, model_id: int = 1,
                     token: str | None = None) -> DataFrame:
    """The outgoing JSON message of every decision."""
    return backfilled_decisions(spark, base, model_id, token) \
        .select("p_partition", "p_offset", "message")


def latest_decision_per_user(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Each shopper's current decision: the one of their most recent pair.

    Pairs are ranked by the position of their completing record, which orders
    them by ``paired_ts`` and breaks ties by arrival.  The latest pair is
    picked first with ``max_by`` (a partial, map-side aggregate, so a very
    active shopper costs no single task) and only that pair is scored.
    """
    model = load_stored_model(spark, base, model_id)
    latest = paired_records(spark, base).groupBy("uuid").agg(
        F.max_by(F.struct("paired_ts", "age", "man", "woman", "products"), "rn").alias("last"),
        F.count(F.lit(1)).alias("pairs"))
    featured = with_features(latest.select("uuid", "pairs", "last.*"))
    return decide(featured, model, None).select("uuid", "value", "paired_ts", "pairs")


def decision_rate_by_segment(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Share of decisions equal to 1 by age decade and gender flags of the profile."""
    model = load_stored_model(spark, base, model_id)
    decided = decide(with_features(paired_records(spark, base)), model, None)
    return decided.groupBy(
        FT.age_band(F.col("age")).alias("age_band"), FT.gender(F.col("man"), F.col("woman")).alias("gender")
    ).agg(F.count(F.lit(1)).alias("decisions"), F.sum("value").cast("long").alias("shown")) \
        .withColumn("rate", F.col("shown") / F.col("decisions"))


def pair_wait_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of how long a pair's first record waited."""
    wait = (F.unix_micros("paired_ts") - F.unix_micros("first_ts")) / F.lit(1e6)
    q = F.percentile_approx(wait, [0.5, 0.9, 0.99], accuracy)
    return paired_records(spark, base).agg(F.count(F.lit(1)).alias("pairs"), q.alias("q")) \
        .select("pairs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))


def missing_input_rate(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """How often live feature maps lack each model input (one aggregation pass)."""
    inputs = model_input_list(spark, base, model_id)
    featured = with_features(paired_records(spark, base))
    aggs = [F.count(F.lit(1)).alias("pairs")] + [
        F.sum(F.when(~F.map_contains_key("features", F.lit(name)), 1).otherwise(0))
        .alias(f"m{i}") for i, (_pos, name) in enumerate(inputs)]
    totals = featured.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(pos).cast("int").alias("position"), F.lit(name).alias("feature"),
                              F.coalesce(F.col(f"m{i}"), F.lit(0)).cast("long").alias("missing"))
                     for i, (pos, name) in enumerate(inputs)])
    return totals.select("pairs", F.inline(rows)).select(
        "position", "feature", "pairs", "missing",
        F.when(F.col("pairs") > 0, F.col("missing") / F.col("pairs")).alias("rate"))


def _valid_history_entries(spark: SparkSession, base: str) -> DataFrame:
    return decoded_histories(spark, base).where("valid").select(
        "uuid", F.explode("products").alias("category", "n"))


def category_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Categories in live histories by records, distinct shoppers and purchases."""
    return _valid_history_entries(spark, base).groupBy("category").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("uuid").alias("users"),
        F.sum("n").cast("long").alias("purchases"))


def unknown_categories(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Categories received in live histories that the serving model has no input for."""
    known = read_table(spark, base, "model_inputs").where(F.col("model_id") == model_id) \
        .select(F.col("feature").alias("category")).distinct()
    return _valid_history_entries(spark, base).join(known, "category", "left_anti") \
        .groupBy("category").agg(F.count(F.lit(1)).alias("records"),
                                 F.countDistinct("uuid").alias("users"))


def approx_distinct_users_per_topic(spark: SparkSession, base: str,
                                    lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct shoppers with valid messages per topic and day.

    A DataSketches HLL sketch per group: exact while a group is small (the
    sketch keeps a list of hashes), about 0.4% relative standard error at
    ``lg_config_k=16`` once large, and mergeable for rollups over days.
    """
    flags = A.decoded_flags(spark, base).where("valid")
    return flags.groupBy("topic", utc_day(F.col("broker_ts")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("uuid", lg_config_k)).alias("users"))


# ---------------------------------------------------------------- jobs that write


def write_backfill(spark: SparkSession, base: str, out_dir: str, model_id: int = 1,
                   token: str | None = None, absent: str = "null") -> dict[str, str]:
    """Recompute the live job over the archives and write its three tables.

    The model is validated first (the job fails, writing nothing, on any
    problem).  The walk is checkpointed to the shared checkpoint folder so
    decisions and pending records are cut from one computation.
    """
    require_checkpoint_dir(spark)
    model = load_stored_model(spark, base, model_id)
    walked = walked_log(spark, base).checkpoint()
    spec = log_spec()
    decisions = decide(with_features(pairs_from_walk(walked, spec)), model, token, absent=absent) \
        .select(*DECISION_COLUMNS)
    paths = {name: f"{out_dir}/{name}" for name in ("decisions", "pending", "quarantine")}
    decisions.write.mode("overwrite").parquet(paths["decisions"])
    walked.where("pending").select("uuid", "side", *A.COORDS, "broker_ts") \
        .write.mode("overwrite").parquet(paths["pending"])
    quarantine_bad_messages(spark, base).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def write_ingest(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Land both archives as typed tables plus a quarantine; returns the record summary.

    Records are read with the fixed envelope schema, replays removed, and each
    topic decoded once; the decoded rows are checkpointed so the three writes
    and the summary share one pass over the archives.
    """
    require_checkpoint_dir(spark)
    profiles = decoded_profiles(spark, base).checkpoint()
    histories = decoded_histories(spark, base).checkpoint()
    profiles.where("valid").write.mode("overwrite").parquet(f"{out_dir}/profiles")
    histories.where("valid").write.mode("overwrite").parquet(f"{out_dir}/histories")
    quarantine_bad_messages(spark, base).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    summary = profiles.select(F.lit("profile").alias("topic"), *A.COORDS, "broker_ts", "uuid",
                              "valid").unionByName(
        histories.select(F.lit("history").alias("topic"), *A.COORDS, "broker_ts", "uuid", "valid"))
    return summary


def ingest_message_archives(spark: SparkSession, base: str, out_dir: str | None = None
                            ) -> DataFrame:
    """Land both archives (typed tables plus quarantine) and return the record summary."""
    return write_ingest(spark, base, out_dir or shared_dir(spark, "ingest"))


# ---------------------------------------------------------------- operational reports


def retry_duplicate_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of topic records that repeat an earlier record's payload (producer retries).

    Per topic and day of ``broker_ts``: all distinct records, those whose value an
    earlier record of the topic has already brought, and their share.  Records
    without a value count, but repeat nothing.  Records are counted per value and
    day first, so a value that is sent over and over becomes one row a day; the
    earliest of its records lies on its first day.
    """
    counts = A.tagged_records(spark, base).groupBy("topic", "value", utc_day(F.col("broker_ts")).alias("day")) \
        .agg(F.count("*").alias("n"))
    first_day = F.min("day").over(Window.partitionBy("topic", "value"))
    repeats = F.when(F.length("value") > 0, F.col("n") - (F.col("day") == first_day).cast("int")).otherwise(0)
    return counts.withColumn("repeats", repeats).groupBy("topic", "day").agg(
        F.sum("n").alias("records"), F.sum("repeats").cast("long").alias("retries")
    ).withColumn("rate", F.col("retries") / F.col("records"))


def pending_age_profile(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """How long records still waiting for a partner have waited, per side.

    Age is measured in hours up to the newest record of either archive.
    """
    pending = pending_unmatched(spark, base)
    newest = A.tagged_records(spark, base).agg(F.max("broker_ts").alias("_now")) \
        .withColumn("_k", F.lit(0))
    aged = pending.withColumn("_k", F.lit(0)).join(newest, "_k").select(
        "side", ((F.unix_micros("_now") - F.unix_micros("broker_ts")) / F.lit(3.6e9)).alias("hours"))
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return aged.groupBy("side").agg(F.count(F.lit(1)).alias("pending"), q.alias("q"),
                                    F.max("hours").alias("max_hours")) \
        .select("side", "pending", F.col("q")[0].alias("p50_hours"),
                F.col("q")[1].alias("p90_hours"), "max_hours")


def decisions_per_day(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Decisions published per day (of the pairing record) and the share that shows."""
    model = load_stored_model(spark, base, model_id)
    decided = decide(with_features(paired_records(spark, base)), model, None)
    return decided.groupBy(utc_day(F.col("paired_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("decisions"), F.sum("value").cast("long").alias("shown")
    ).withColumn("rate", F.col("shown") / F.col("decisions"))


def feature_map_width(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Keys per assembled feature map, per day: mean, median, 90th percentile and max."""
    width = F.size("features")
    maps = with_features(paired_records(spark, base))
    q = F.percentile_approx(width, [0.5, 0.9], accuracy)
    return maps.groupBy(utc_day(F.col("paired_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(width).alias("mean_keys"), q.alias("q"),
        F.max(width).alias("max_keys")
    ).select("day", "pairs", "mean_keys", F.col("q")[0].alias("p50_keys"),
             F.col("q")[1].alias("p90_keys"), "max_keys")


def score_drift_by_day(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Mean margin and shown share of the serving model per day of pairing.

    The model's output can move (new categories, shifted demographics)
    before any outcome is known; a daily series of its margin shows it.
    """
    model = load_stored_model(spark, base, model_id)
    decided = decide(with_features(paired_records(spark, base)), model, None)
    return decided.groupBy(utc_day(F.col("paired_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("decisions"), F.avg("margin").alias("mean_margin"),
        F.stddev_samp("margin").alias("sd_margin"), F.avg("value").alias("shown_share"))
