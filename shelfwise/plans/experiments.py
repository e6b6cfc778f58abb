"""Batch jobs over the A/B exposure and purchase logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import experiment as X
from shelfwise.session import shared_dir
from shelfwise.sources.tables import read_table


def _logs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "exposures"), read_table(spark, base, "purchases")


def clean_purchases(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One row per purchase with an amount; refunds and late rows kept.

    Writes the clean table and the quarantine of lines without an amount under
    ``out_dir`` (by default a fresh shared folder) and returns the clean table.
    """
    paths = write_clean_purchases(spark, base, out_dir or shared_dir(spark, "purchases"))
    return spark.read.parquet(paths["purchases"])


def purchases_without_amount(spark: SparkSession, base: str) -> DataFrame:
    """The quarantined side of :func:`clean_purchases`."""
    return X.split_purchases(read_table(spark, base, "purchases"))[1]


def write_clean_purchases(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Write the clean purchase table and the quarantine of amount-less lines."""
    kept, quarantined = X.split_purchases(read_table(spark, base, "purchases"))
    paths = {"purchases": f"{out_dir}/purchases", "quarantine": f"{out_dir}/quarantine"}
    kept.write.mode("overwrite").parquet(paths["purchases"])
    quarantined.write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def spend_per_exposed_user(spark: SparkSession, base: str) -> DataFrame:
    """Per experiment and kept shopper: arm, first exposure and spend since then."""
    return X.spend_per_shopper(*_logs(spark, base))


def arm_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Shoppers exposed to both arms of an experiment, with exposures per arm."""
    return X.contaminated(read_table(spark, base, "exposures"))


def sample_size_per_arm(spark: SparkSession, base: str, tau: float = X.DESIGN_TAU,
                        alpha: float = X.DESIGN_ALPHA, power: float = X.DESIGN_POWER) -> DataFrame:
    """Shoppers per arm each experiment needs, from its own control-spend deviation."""
    return X.sample_size(X.spend_per_shopper(*_logs(spark, base)), tau, alpha, power)


def _per_token(spark: SparkSession, base: str) -> DataFrame:
    exposures, purchases = _logs(spark, base)
    stats = X.arm_statistics(X.spend_per_shopper(exposures, purchases))
    tokens = exposures.select("token").distinct()
    filled = tokens.join(stats, "token", "left")
    return filled.fillna(0, subset=["n_control", "n_treatment"])


def experiment_verdict(spark: SparkSession, base: str,
                       sample_size: int = X.DESIGN_SAMPLE_SIZE) -> DataFrame:
    """Per experiment: did treatment beat control on spend (one-sided z-test at 5%)?"""
    out = X.verdict(_per_token(spark, base), sample_size)
    return out.select("token", F.col("n_control").cast("long"), F.col("n_treatment").cast("long"),
                      "uplift", "z", "success")


def experiment_readout(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Shoppers and mean spend per arm, uplift, z, required size and verdict per experiment."""
    required = X.DESIGN_SAMPLE_SIZE
    out = X.verdict(_per_token(spark, base), required).select(
        "token", F.col("n_control").cast("long"), F.col("n_treatment").cast("long"),
        "mean_control", "mean_treatment", "uplift", "z",
        F.lit(required).cast("long").alias("required_n"), "success")
    out_path = out_path or shared_dir(spark, "experiment-readout")
    out.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def spend_quantiles_by_arm(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of shopper spend per arm."""
    outcomes = X.spend_per_shopper(*_logs(spark, base))
    q = F.percentile_approx(F.col("spend").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return outcomes.groupBy("token", "arm").agg(F.count(F.lit(1)).alias("shoppers"), q.alias("q")) \
        .select("token", "arm", "shoppers", F.col("q")[0].alias("p50"),
                F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_exposed(spark: SparkSession, base: str, lg_config_k: int = 16) -> DataFrame:
    """Exposures (exact) and estimated distinct shoppers per experiment and arm.

    Shoppers are counted with a DataSketches HLL sketch (exact for small
    groups, about 0.4% relative standard error at ``lg_config_k=16``).
    """
    exposures = read_table(spark, base, "exposures").withColumn(
        "arm", F.lower(F.trim(F.col("arm")))).where(F.col("arm").isin(*X.ARMS))
    return exposures.groupBy("token", "arm").agg(
        F.countDistinct("exposure_id").alias("exposures"),
        F.hll_sketch_estimate(F.hll_sketch_agg("uuid", lg_config_k)).alias("shoppers"))


def decisions_by_experiment_arm(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Share of kept shoppers per experiment arm whose current decision shows the category.

    Each shopper's current decision is the one of their latest pair; shoppers
    with no pair yet count in ``shoppers`` but not in ``decided``.
    """
    from shelfwise.plans.serving import latest_decision_per_user
    kept = X.kept_shoppers(read_table(spark, base, "exposures"))
    latest = latest_decision_per_user(spark, base, model_id).select("uuid", "value")
    joined = kept.join(latest, "uuid", "left")
    return joined.groupBy("token", "arm").agg(
        F.count(F.lit(1)).alias("shoppers"),
        F.count("value").alias("decided"),
        F.count_if(F.col("value") == 1).alias("shown")
    ).withColumn("rate", F.when(F.col("decided") > 0, F.col("shown") / F.col("decided")))


def exposure_to_purchase_lag(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Hours from a kept shopper's first exposure to their first purchase after it.

    Per experiment and arm: shoppers, how many bought at all, and the median
    and 90th percentile of the lag among buyers, to judge how long an
    experiment must run before spend is comparable.
    """
    exposures, purchases = _logs(spark, base)
    shoppers = X.kept_shoppers(exposures)
    paid, _ = X.split_purchases(purchases)
    first_buy = X.purchases_since(shoppers.select("token", "uuid", "first_exposed_ts"),
                                  paid.select("uuid", "ts", "purchase_id")) \
        .groupBy("token", "uuid").agg(F.min("ts").alias("first_purchase_ts"))
    lag_hours = (F.unix_micros("first_purchase_ts") - F.unix_micros("first_exposed_ts")) / F.lit(3.6e9)
    joined = shoppers.join(first_buy, ["token", "uuid"], "left") \
        .withColumn("lag_hours", lag_hours)
    q = F.percentile_approx("lag_hours", [0.5, 0.9], accuracy)
    return joined.groupBy("token", "arm").agg(
        F.count(F.lit(1)).alias("shoppers"), F.count("lag_hours").alias("buyers"), q.alias("q")
    ).select("token", "arm", "shoppers", "buyers", F.col("q")[0].alias("p50_hours"),
             F.col("q")[1].alias("p90_hours"))


def late_purchase_share(spark: SparkSession, base: str, late_hours: float = 24.0) -> DataFrame:
    """Per purchase day: distinct purchases and the share that arrived late.

    A purchase is late when ``ingested_ts`` is more than ``late_hours`` after
    ``ts``; the share tells how long a live spend readout must wait.
    """
    from shelfwise.functions.time import utc_day
    unique = X.dedupe_purchases(read_table(spark, base, "purchases"))
    delay = (F.unix_micros("ingested_ts") - F.unix_micros("ts")) / F.lit(3.6e9)
    return unique.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"), F.count_if(delay > late_hours).alias("late")
    ).withColumn("late_share", F.col("late") / F.col("purchases"))
