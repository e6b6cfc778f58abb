"""Decisions under other settings: another model, other rules for absent inputs, repaired messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import messages as M
from shelfwise.functions import repairs as R
from shelfwise.operators import pairing as P
from shelfwise.operators import scoring as S
from shelfwise.plans import serving as SV
from shelfwise.session import shared_dir
from shelfwise.sources import archives as A
from shelfwise.sources.tables import read_table


def _value(featured_by: S.TreeModel, absent: str = "null") -> Column:
    return (S.margin_column(featured_by, S.map_reader("features", absent)) > 0).cast("int")


def switch_serving_model(spark: SparkSession, base: str, old_model: int = 1, new_model: int = 2,
                         token: str | None = None, out_path: str | None = None) -> DataFrame:
    """Rescore every shopper's latest pair with a new model and publish the decisions that change.

    Both models are validated first; the job fails and writes nothing if either has
    a problem.
    """
    old, new = (SV.load_stored_model(spark, base, i) for i in (old_model, new_model))
    latest = SV.paired_records(spark, base).groupBy("uuid").agg(
        F.max_by(F.struct("age", "man", "woman", "products"), "rn").alias("last")).select("uuid", "last.*")
    both = SV.with_features(latest).select("uuid", _value(old).alias("old_value"), _value(new).alias("new_value"))
    changed = both.where("old_value <> new_value").withColumn(
        "message", M.decision_message(F.col("uuid"), F.col("new_value"), F.lit(token).cast("string")))
    out_path = out_path or shared_dir(spark, "switched-decisions")
    changed.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def decisions_by_absent_rule(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Every pair's decision with absent model inputs read as missing and as zero, and how many are absent."""
    model = SV.load_stored_model(spark, base, model_id)
    absent = reduce(Column.__add__, [(~F.map_contains_key("features", F.lit(name))).cast("int") for name in model.features], F.lit(0))
    return SV.with_features(SV.paired_records(spark, base)).select(
        "uuid", "p_partition", "p_offset", absent.alias("absent"), _value(model).alias("value_null"), _value(model, "zero").alias("value_zero"))


def decide_all_shoppers(spark: SparkSession, base: str, model_id: int = 1, token: str | None = None,
                        out_path: str | None = None) -> DataFrame:
    """Decide for every shopper with a profile, from their last one and the purchase log.

    Purchases are counted per shopper and category before they meet the profiles.
    The model is validated first; decisions go to ``out_path``, by default a fresh
    shared folder.
    """
    model = SV.load_stored_model(spark, base, model_id)
    last = SV.decoded_profiles(spark, base).where("valid").groupBy("uuid").agg(F.max_by(
        F.struct(F.col("kafka_partition").alias("p_partition"), F.col("kafka_offset").alias("p_offset"), "age", "man", "woman"),
        F.struct("broker_ts", "kafka_partition", "kafka_offset")).alias("last"))
    counts = read_table(spark, base, "purchases").where("amount > 0 and category is not null") \
        .select("purchase_id", "uuid", "category").distinct().groupBy("uuid", "category").agg(F.count("*").cast("int").alias("n")) \
        .groupBy("uuid").agg(F.map_from_entries(F.collect_list(F.struct("category", "n"))).alias("products"))
    rows = last.join(counts, "uuid", "left").select("uuid", "last.*", F.coalesce("products", M.empty_counts()).alias("products"))
    decided = SV.decide(SV.with_features(rows), model, token).select(
        "uuid", "p_partition", "p_offset", F.size("products").alias("categories"), "value", "message")
    out_path = out_path or shared_dir(spark, "all-decisions")
    decided.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def _decisions(profiles: DataFrame, histories: DataFrame, model: S.TreeModel, name: str) -> DataFrame:
    spec = SV.log_spec()
    pairs = SV.pairs_from_walk(P.walk(SV.arrival_log_from(profiles, histories), spec), spec)
    return SV.with_features(pairs).select("uuid", "p_partition", "p_offset", _value(model).alias(name))


def reprocess_quarantine(spark: SparkSession, base: str, model_id: int = 1, out_dir: str | None = None) -> DataFrame:
    """Repair quarantined messages, pair again, and list the decisions that this changes.

    Writes the repaired records of each topic as typed rows, and the rest of the
    quarantine with its raw text, under ``out_dir`` (by default a fresh shared
    folder).  Only shoppers with a repaired record are paired again: pairing never
    looks across shoppers.
    """
    model = SV.load_stored_model(spark, base, model_id)
    out_dir = out_dir or shared_dir(spark, "reprocessed")
    valid, repaired, rest = {}, {}, []
    for topic in A.TOPICS:
        parsed = M.with_parsed(A.distinct_records(A.read_archive(spark, base, topic)), topic)
        path = shared_dir(spark, f"{topic}-parsed")
        parsed.select(*A.COORDS, "broker_ts", "_p", "valid", F.when(~F.col("valid"), F.col("value")).alias("value")).write.parquet(path)
        parsed = spark.read.parquet(path)
        valid[topic] = A.typed_records(parsed.where("valid"), topic)
        checked = R.with_repairs(parsed.where("not valid").select(*A.COORDS, "broker_ts", "value"), topic)
        checked.where("valid").drop("value").write.mode("overwrite").parquet(f"{out_dir}/{topic}")
        repaired[topic] = spark.read.parquet(f"{out_dir}/{topic}")
        rest.append(checked.where("not valid").select(F.lit(topic).alias("topic"), *A.COORDS, "broker_ts", "value"))
    reduce(DataFrame.unionByName, rest).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    concerned = reduce(DataFrame.unionByName, [r.select("uuid") for r in repaired.values()]).distinct()
    before = {topic: rows.join(concerned, "uuid", "left_semi") for topic, rows in valid.items()}
    after = {topic: rows.unionByName(repaired[topic]) for topic, rows in before.items()}
    old = _decisions(before["profile"], before["history"], model, "old_value")
    new = _decisions(after["profile"], after["history"], model, "new_value")
    return old.join(new, ["uuid", "p_partition", "p_offset"], "full").where(~F.col("old_value").eqNullSafe(F.col("new_value")))
