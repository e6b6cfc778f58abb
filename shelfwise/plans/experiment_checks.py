"""Closer looks at A/B experiments: who responds, is assignment sound, does spend last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import features as FT
from shelfwise.operators import experiment as X
from shelfwise.operators.statistics import chi_square_tail
from shelfwise.plans import serving as SV
from shelfwise.sources.tables import read_table


def latest_profiles(shoppers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each shopper's last valid profile up to their first exposure in an experiment.

    Records and shoppers meet in one shuffle by ``uuid``; only the latest record
    stays, before anything else is shuffled.  Of records with equal times the one
    that arrived last counts.
    """
    arrival = F.struct("broker_ts", "kafka_partition", "kafka_offset")
    return profiles.where("valid").join(shoppers.select("token", "uuid", "first_exposed_ts"), "uuid") \
        .where(F.col("broker_ts") <= F.col("first_exposed_ts")) \
        .groupBy("token", "uuid").agg(F.max_by(F.struct("age", "man", "woman"), arrival).alias("profile"))


def uplift_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Which age and gender groups spend more in the treatment arm, by their profile at first exposure."""
    exposures, purchases = read_table(spark, base, "exposures"), read_table(spark, base, "purchases")
    outcomes = X.spend_per_shopper(exposures, purchases)
    known = latest_profiles(X.kept_shoppers(exposures), SV.decoded_profiles(spark, base))
    rows = outcomes.join(known, ["token", "uuid"], "left")
    gender = F.when(F.col("profile").isNull(), "unknown").otherwise(FT.gender(F.col("profile.man"), F.col("profile.woman")))
    rows = rows.select("token", "arm", "spend", FT.age_band(F.col("profile.age")).alias("age_band"), gender.alias("gender"))
    return X.verdict(X.arm_statistics(rows, "token", "age_band", "gender"), X.DESIGN_SAMPLE_SIZE).select(
        "token", "age_band", "gender", "n_control", "n_treatment", "mean_control", "mean_treatment", "uplift", "z")


def arm_balance_check(spark: SparkSession, base: str, treatment_share: float = 0.5) -> DataFrame:
    """Whether shoppers were dealt to the arms as planned, by a chi-square test per experiment."""
    if not 0 < treatment_share < 1:
        raise ValueError("treatment_share must lie between 0 and 1")
    exposures = read_table(spark, base, "exposures")
    kept = X.kept_shoppers(exposures).groupBy("token").agg(
        *[F.count_if(F.col("arm") == arm).alias(f"n_{arm}") for arm in X.ARMS])
    rows = exposures.select("token").distinct().join(kept, "token", "left").fillna(0, ["n_control", "n_treatment"])
    total = F.col("n_control") + F.col("n_treatment")

    def deviation(arm: str, share: float):
        expected = total * F.lit(share)
        return F.try_divide((F.col(f"n_{arm}") - expected) ** 2, expected)

    rows = rows.withColumn("chi2", deviation("control", 1 - treatment_share) + deviation("treatment", treatment_share))
    return rows.select("token", "n_control", "n_treatment", *[F.try_divide(F.col(f"n_{arm}"), total).alias(f"share_{arm}") for arm in X.ARMS],
                       "chi2", chi_square_tail(F.col("chi2")).alias("p_value"))


def refund_rate_by_arm(spark: SparkSession, base: str) -> DataFrame:
    """The share of spend that came back as refunds after first exposure, per experiment arm."""
    shoppers = X.kept_shoppers(read_table(spark, base, "exposures"))
    paid, _ = X.split_purchases(read_table(spark, base, "purchases"))
    after = X.purchases_since(shoppers, paid.select("uuid", "ts", "amount", "purchase_id")).groupBy("token", "arm").agg(
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("paid"),
        F.sum(F.when(F.col("amount") < 0, -F.col("amount"))).alias("refunded"))
    rows = shoppers.groupBy("token", "arm").agg(F.count("*").alias("shoppers")).join(after, ["token", "arm"], "left").select(
        "token", "arm", "shoppers", *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in ("paid", "refunded")])
    paid_, refunded = F.col("paid").cast("double"), F.col("refunded").cast("double")
    return rows.select("*", F.try_divide(refunded, paid_).alias("refund_rate"), (paid_ / F.col("shoppers")).alias("mean_paid"),
                       ((F.col("paid") - F.col("refunded")).cast("double") / F.col("shoppers")).alias("mean_net"))
