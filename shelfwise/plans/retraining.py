"""Training rows from live data: what was served, and whether the shopper then bought."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import features as FT
from shelfwise.functions.time import utc_day
from shelfwise.operators import evaluation as E
from shelfwise.plans import serving as SV
from shelfwise.plans import training as TP
from shelfwise.session import shared_dir
from shelfwise.sources.tables import read_table

MICROS_PER_DAY = 86_400_000_000


def bought_within(moments: DataFrame, purchases: DataFrame, key: str, at: str, days: int) -> DataFrame:
    """``moments`` with ``bought``: whether a purchase follows ``at`` within ``days`` days, the last moment included.

    Time is cut into periods of ``days`` days.  What follows a moment in time lies
    in the rest of its own period or at the start of the next one, so the last
    purchase of a period and the first of the next decide.  Purchases are reduced
    to those two before they meet the moments: no row is multiplied, and a very
    active shopper has few rows.  ``purchases`` holds ``key`` and ``ts``.
    """
    length = days * MICROS_PER_DAY
    ts, now = F.unix_micros("ts"), F.unix_micros(at)
    bought = purchases.select(F.col(key).alias("_key"), ts.alias("_ts"), F.floor(ts / F.lit(length)).alias("_own"))
    sides = bought.select("_key", F.explode(F.array(
        F.struct(F.col("_own").alias("_period"), F.col("_ts").alias("_last"), F.lit(None).cast("long").alias("_first")),
        F.struct((F.col("_own") - 1).alias("_period"), F.lit(None).cast("long").alias("_last"), F.col("_ts").alias("_first")),
    )).alias("_side")).select("_key", "_side.*")
    known = sides.groupBy("_key", "_period").agg(F.max("_last").alias("_last"), F.min("_first").alias("_first"))
    joined = moments.join(known, (F.col(key) == F.col("_key")) & (F.floor(now / F.lit(length)) == F.col("_period")), "left")
    found = (F.col("_last") > now) | (F.col("_first") <= now + F.lit(length))
    return joined.withColumn("bought", F.coalesce(found, F.lit(False))).drop("_key", "_period", "_last", "_first")


def labelled_pairs(spark: SparkSession, base: str, category: str = "cat50", days: int = 14) -> DataFrame:
    """Every pair whose outcome is known, with ``paired_ts``, its feature map and whether the category was bought."""
    purchases = read_table(spark, base, "purchases")
    last: datetime | None = purchases.agg(F.max("ts")).first()[0]
    pairs = SV.with_features(SV.paired_records(spark, base))
    pairs = pairs.where(F.col("paired_ts") <= F.lit(last - timedelta(days=days)) if last else F.lit(False))
    wanted = purchases.where((F.col("category") == category) & (F.col("amount") > 0)).select("uuid", "ts")
    return bought_within(pairs, wanted, "uuid", "paired_ts", days)


def _training_columns(columns: list[str]) -> list[Column]:
    """``idx``, the features as training files hold them, and the label of labelled pairs."""
    return [F.col("uuid").alias("idx"), *[F.coalesce(FT.lookup(F.col("features"), c), F.lit(0)).cast("int").alias(c) for c in columns],
            F.col("bought").cast("int").alias("label")]


def build_retraining_set(spark: SparkSession, base: str, category: str = "cat50", days: int = 14,
                         out_path: str | None = None) -> DataFrame:
    """The next training table: each pair's features as served, labelled by what the shopper then bought.

    Has the feature columns of ``x_train``; a category that a shopper never bought
    is 0, as in training files.  Writes the table to ``out_path``, by default a
    fresh shared folder, and returns it.
    """
    columns = [c for c in read_table(spark, base, "x_train").columns if c != "idx"]
    rows = labelled_pairs(spark, base, category, days).select(
        "p_partition", "p_offset", *_training_columns(columns))
    out_path = out_path or shared_dir(spark, "retraining-set")
    rows.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def live_decision_quality(spark: SparkSession, base: str, model_id: int = 1, category: str = "cat50", days: int = 14) -> DataFrame:
    """Week by week, whether shoppers who were shown the category bought it, and others didn't.

    Counts every pair whose outcome is known.  ``week`` is a Monday.
    """
    decided = SV.decide(labelled_pairs(spark, base, category, days), SV.load_stored_model(spark, base, model_id), None)
    shown = F.col("value") == 1
    weeks = decided.groupBy(F.trunc(utc_day(F.col("paired_ts")), "week").alias("week")).agg(
        F.count("*").alias("pairs"), F.count_if(shown).alias("shown"), F.count_if("bought").alias("bought"),
        F.count_if(shown & F.col("bought")).alias("hits"), F.count_if(shown == F.col("bought")).alias("right"))

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) == 0, 0.0).otherwise(F.col(part) / F.nullif(whole, F.lit(0)))

    return weeks.select("week", "pairs", "shown", "bought", "hits", share("hits", "shown").alias("precision"),
                        share("hits", "bought").alias("recall"), share("right", "pairs").alias("accuracy"))


def retrain_and_promote(spark: SparkSession, base: str, cut: datetime = datetime(2026, 4, 1), model_id: int = 1, new_id: int = 101,
                        category: str = "cat50", days: int = 14, out_dir: str | None = None) -> DataFrame:
    """Train on outcomes known by ``cut`` and compare with the serving model on later pairs.

    Writes under ``out_dir`` the new model's tables (``new/model``), the tables to
    serve from now on (``serving/model``) and the ``comparison``, which is returned.  The
    new model is promoted only when more of its decisions came true.  Without
    training rows there is none, and its figures are null.
    """
    out_dir = out_dir or shared_dir(spark, "promotion")
    serving_model = SV.load_stored_model(spark, base, model_id)
    columns = [c for c in read_table(spark, base, "x_train").columns if c != "idx"]
    decided = SV.decide(labelled_pairs(spark, base, category, days), serving_model, None)
    known = F.col("paired_ts") + F.make_dt_interval(F.lit(days)) <= F.lit(cut)
    part = F.when(known, "train").when(F.col("paired_ts") >= F.lit(cut), "held")
    decided.select(part.alias("_part"), F.col("value").alias("_served"), *_training_columns(columns)).where("_part is not null") \
        .write.mode("overwrite").partitionBy("_part").parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    train, held = (rows.where(F.col("_part") == name).drop("_part", "_served") for name in ("train", "held"))
    right = rows.where("_part = 'held'").agg(F.count("*").alias("n"), F.sum("label").alias("bought"),
                                             F.avg((F.col("_served") == F.col("label")).cast("double")).alias("accuracy")).first()
    trained, loss, accuracy = train.count(), None, None
    if trained:
        fitted, features = TP.fit_boosted(train, **TP.BEST)
        paths = TP.write_tables(TP.export_boosted(spark, fitted, features, new_id, {k: str(v) for k, v in TP.BEST.items()}), f"{out_dir}/new/model")
        model = TP.verify_boosted(TP.read_tables(spark, paths), new_id, fitted, held, features)
        loss = E.log_loss(TP.score_labelled(model, train)).first().log_loss
        accuracy = TP.accuracy(TP.score_labelled(model, held)) if right.n else None
    promoted = accuracy is not None and accuracy > right.accuracy
    chosen = TP.read_tables(spark, paths) if promoted else {
        name: read_table(spark, base, name).where(F.col("model_id") == model_id) for name in ("models", "model_inputs", "tree_nodes")}
    TP.write_tables(chosen, f"{out_dir}/serving/model")
    counts = (trained, right.n, right.bought or 0)
    spark.createDataFrame([("serving", *counts, None, right.accuracy, False), ("new", *counts, loss, accuracy, promoted)],
                          "model string, train_rows long, held_rows long, bought long, train_log_loss double, accuracy double, promoted boolean") \
        .write.mode("overwrite").parquet(f"{out_dir}/comparison")
    return spark.read.parquet(f"{out_dir}/comparison")
