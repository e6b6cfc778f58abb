"""A/B experiment analysis: exposure cleaning, per-shopper outcomes, sizing and
the one-sided z-test verdict.

Arms are normalised (trimmed, lower-cased) and anything but ``control`` and
``treatment`` is dropped.  A shopper seen in both arms of an experiment is
contaminated and left out of it.  Spend is summed over deduplicated purchases
made at or after the shopper's first exposure.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARMS = ("control", "treatment")

# Design constants of the experiment plan: effect size 0.7 and spend
# deviation 15, at one-sided alpha 0.05 and power 0.8.
DESIGN_TAU = 0.7
DESIGN_SIGMA = 15.0
DESIGN_ALPHA = 0.05
DESIGN_POWER = 0.8


def z_alpha(alpha: float = DESIGN_ALPHA) -> float:
    """One-sided normal quantile for significance ``alpha``."""
    return NormalDist().inv_cdf(1.0 - alpha)


def z_beta(power: float = DESIGN_POWER) -> float:
    return NormalDist().inv_cdf(power)


def required_per_arm(sigma: float, tau: float = DESIGN_TAU, alpha: float = DESIGN_ALPHA,
                     power: float = DESIGN_POWER) -> float:
    """Shoppers per arm: ``2 sigma^2 (z_a + z_b)^2 / tau^2`` (not rounded)."""
    return 2.0 * sigma ** 2 * (z_alpha(alpha) + z_beta(power)) ** 2 / tau ** 2


DESIGN_SAMPLE_SIZE = math.ceil(required_per_arm(DESIGN_SIGMA))


def clean_exposures(exposures: DataFrame) -> DataFrame:
    """Distinct exposures with a normalised, known arm.

    Rows sharing an ``exposure_id`` are identical redeliveries, so a hash
    ``distinct`` (with map-side partial dedup) is exact.
    """
    arm = F.lower(F.trim(F.col("arm")))
    return exposures.select("exposure_id", "token", "uuid", "arm", "exposed_ts").distinct() \
        .withColumn("arm", arm).where(F.col("arm").isin(*ARMS))


def dedupe_purchases(purchases: DataFrame) -> DataFrame:
    """One row per purchase_id: redeliveries are identical copies, so ``distinct`` is exact."""
    return purchases.select("purchase_id", "uuid", "ts", "amount", "category",
                            "ingested_ts").distinct()


def split_purchases(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(purchases with an amount, purchases without one) after deduplication."""
    unique = dedupe_purchases(purchases)
    return unique.where(F.col("amount").isNotNull()), unique.where(F.col("amount").isNull())


def arm_membership(exposures: DataFrame) -> DataFrame:
    """Per token and shopper: arms seen, exposure counts per arm and first exposure."""
    counts = clean_exposures(exposures).groupBy("token", "uuid").agg(
        F.count_if(F.col("arm") == "control").alias("control_exposures"),
        F.count_if(F.col("arm") == "treatment").alias("treatment_exposures"),
        F.min("exposed_ts").alias("first_exposed_ts"))
    # The arm is derived from the counts so the aggregate keeps fixed-width
    # buffers and plans as a hash aggregate.
    arm = F.when(F.col("treatment_exposures") == 0, F.lit("control")) \
        .when(F.col("control_exposures") == 0, F.lit("treatment"))
    return counts.withColumn("arm", arm)


def contaminated(exposures: DataFrame) -> DataFrame:
    """Shoppers exposed to both arms of one experiment."""
    return arm_membership(exposures).where(
        (F.col("control_exposures") > 0) & (F.col("treatment_exposures") > 0)
    ).select("token", "uuid", F.col("control_exposures").cast("long"),
             F.col("treatment_exposures").cast("long"))


def kept_shoppers(exposures: DataFrame) -> DataFrame:
    """Shoppers exposed to exactly one arm, with their first exposure."""
    return arm_membership(exposures).where(
        (F.col("control_exposures") == 0) | (F.col("treatment_exposures") == 0)
    ).select("token", "uuid", "arm", "first_exposed_ts")


def purchases_since(shoppers: DataFrame, paid: DataFrame, salts: int = 8) -> DataFrame:
    """Purchases of each shopper of ``(token, uuid, first_exposed_ts)`` since that time.

    A very active account's purchases are spread over ``salts`` tasks by
    purchase id, and every shopper row stands ready in each.  What groups by
    shopper afterwards adds up in those tasks first.
    """
    salted = paid.withColumn("salt", F.pmod(F.xxhash64("purchase_id"), F.lit(salts)).cast("int"))
    ready = shoppers.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(ready, ["uuid", "salt"]).where(F.col("ts") >= F.col("first_exposed_ts"))


def spend_per_shopper(exposures: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per kept shopper: spend since first exposure and purchases counted."""
    shoppers = kept_shoppers(exposures)
    paid, _ = split_purchases(purchases)
    after = purchases_since(shoppers.select("token", "uuid", "first_exposed_ts"),
                            paid.select("uuid", "ts", "amount", "purchase_id"))
    totals = after.groupBy("token", "uuid").agg(
        F.sum("amount").alias("_spend"), F.count(F.lit(1)).alias("_purchases"))
    return shoppers.join(totals, ["token", "uuid"], "left").select(
        "token", "uuid", "arm", "first_exposed_ts",
        F.coalesce(F.col("_spend"), F.lit(0)).cast("decimal(22,2)").alias("spend"),
        F.coalesce(F.col("_purchases"), F.lit(0)).cast("long").alias("purchases"))


def arm_statistics(outcomes: DataFrame, *by: str) -> DataFrame:
    """Shoppers, mean and sample variance of spend in each arm, per token or per columns ``by``."""
    spend = F.col("spend").cast("double")
    stats = outcomes.groupBy(*(by or ("token",))).agg(*[
        agg.alias(f"{name}_{arm}")
        for arm in ARMS
        for name, agg in (("n", F.count_if(F.col("arm") == arm)),
                          ("mean", F.avg(F.when(F.col("arm") == arm, spend))),
                          ("var", F.var_samp(F.when(F.col("arm") == arm, spend))))])
    return stats


def verdict(stats: DataFrame, sample_size: int, alpha: float = DESIGN_ALPHA) -> DataFrame:
    """Add uplift, z (null when an arm has fewer than 2 shoppers) and success."""
    za = z_alpha(alpha)
    uplift = F.col("mean_treatment") - F.col("mean_control")
    se = F.sqrt(F.col("var_treatment") / F.col("n_treatment")
                + F.col("var_control") / F.col("n_control"))
    enough = (F.col("n_control") >= 2) & (F.col("n_treatment") >= 2)
    z = F.when(enough, F.try_divide(uplift, se))
    out = stats.withColumn("uplift", uplift).withColumn("z", z)
    success = F.when((F.col("z") > F.lit(za)) & (F.col("n_control") >= sample_size)
                     & (F.col("n_treatment") >= sample_size), 1).otherwise(0)
    return out.withColumn("success", success.cast("int"))


def sample_size(outcomes: DataFrame, tau: float = DESIGN_TAU, alpha: float = DESIGN_ALPHA,
                power: float = DESIGN_POWER) -> DataFrame:
    """Per token with 2+ control shoppers: control spend deviation and shoppers needed."""
    factor = 2.0 * (z_alpha(alpha) + z_beta(power)) ** 2 / tau ** 2
    control = outcomes.where(F.col("arm") == "control").groupBy("token").agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp(F.col("spend").cast("double")).alias("sigma"))
    n_exact = F.lit(factor) * F.col("sigma") * F.col("sigma")
    return control.where(F.col("_n") >= 2).select(
        "token", "sigma", n_exact.alias("n_exact"), F.ceil(n_exact).cast("long").alias("sample_size"))
