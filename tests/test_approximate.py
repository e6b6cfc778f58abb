"""Estimating queries against exact answers computed the slow way."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from shelfwise.operators import experiment as X
from shelfwise.plans import experiments, serving
from shelfwise.sources import archives as A
from shelfwise.sources.tables import read_table


def test_distinct_users_per_topic_within_two_percent(spark, small_dir):
    approx = serving.approx_distinct_users_per_topic(spark, small_dir)
    exact = A.decoded_flags(spark, small_dir).where("valid").groupBy(
        "topic", F.to_date("broker_ts").alias("day")).agg(F.countDistinct("uuid").alias("exact"))
    joined = approx.join(exact, ["topic", "day"], "full").collect()
    assert joined and all(r.users is not None and r.exact is not None for r in joined)
    assert all(abs(r.users - r.exact) <= 0.02 * r.exact for r in joined)


def test_distinct_exposed_within_two_percent(spark, small_dir):
    approx = {(r.token, r.arm): r for r in
              experiments.approx_distinct_exposed(spark, small_dir).collect()}
    clean = read_table(spark, small_dir, "exposures").withColumn(
        "arm", F.lower(F.trim("arm"))).where(F.col("arm").isin(*X.ARMS))
    for r in clean.groupBy("token", "arm").agg(F.countDistinct("uuid").alias("u"),
                                               F.countDistinct("exposure_id").alias("e")).collect():
        got = approx[(r.token, r.arm)]
        assert got.exposures == r.e and abs(got.shoppers - r.u) <= 0.02 * r.u


def _rank_ok(values, q, p, tolerance):
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, q), bisect.bisect_right(values, q)
    target = p * n
    return lo - tolerance * n <= target <= hi + tolerance * n


def test_spend_quantiles_rank_within_one_percent(spark, small_dir):
    outcomes = experiments.spend_per_exposed_user(spark, small_dir).collect()
    groups = {}
    for r in outcomes:
        groups.setdefault((r.token, r.arm), []).append(float(r.spend))
    for r in experiments.spend_quantiles_by_arm(spark, small_dir).collect():
        values = groups[(r.token, r.arm)]
        assert r.shoppers == len(values)
        for p, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, q, p, 0.01)


def test_pair_wait_quantiles_rank_within_half_percent(spark, small_dir):
    waits = [(r.paired_ts - r.first_ts).total_seconds()
             for r in serving.paired_records(spark, small_dir).select("paired_ts", "first_ts").collect()]
    got = serving.pair_wait_quantiles(spark, small_dir).first()
    assert got.pairs == len(waits) and min(waits) >= 0
    for p, q in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        assert _rank_ok(waits, q, p, 0.005)


def test_exposure_to_purchase_lag(spark, small_dir):
    outcomes = experiments.spend_per_exposed_user(spark, small_dir)
    paid = X.split_purchases(read_table(spark, small_dir, "purchases"))[0]
    first = outcomes.join(paid.select("uuid", "ts"), "uuid").where(
        F.col("ts") >= F.col("first_exposed_ts")).groupBy("token", "uuid", "arm").agg(
        ((F.unix_micros(F.min("ts")) - F.unix_micros(F.first("first_exposed_ts"))) / 3.6e9)
        .alias("lag")).collect()
    lags, shoppers = {}, {}
    for r in first:
        lags.setdefault((r.token, r.arm), []).append(r.lag)
    for r in outcomes.groupBy("token", "arm").count().collect():
        shoppers[(r.token, r.arm)] = r["count"]
    for r in experiments.exposure_to_purchase_lag(spark, small_dir).collect():
        values = lags[(r.token, r.arm)]
        assert r.shoppers == shoppers[(r.token, r.arm)] and r.buyers == len(values)
        assert _rank_ok(values, r.p50_hours, 0.5, 0.01) and _rank_ok(values, r.p90_hours, 0.9, 0.01)


def test_pending_age_profile(spark, small_dir):
    pending = serving.pending_unmatched(spark, small_dir).collect()
    newest = A.tagged_records(spark, small_dir).agg(F.max("broker_ts")).first()[0]
    ages = {}
    for r in pending:
        ages.setdefault(r.side, []).append((newest - r.broker_ts).total_seconds() / 3600)
    for r in serving.pending_age_profile(spark, small_dir).collect():
        values = ages[r.side]
        assert r.pending == len(values) and abs(r.max_hours - max(values)) < 1e-6
        assert _rank_ok(values, r.p50_hours, 0.5, 0.01) and _rank_ok(values, r.p90_hours, 0.9, 0.01)


def test_feature_map_width(spark, small_dir):
    maps = serving.with_features(serving.paired_records(spark, small_dir)).select(
        serving.utc_day(F.col("paired_ts")).alias("day"), F.size("features").alias("w")).collect()
    widths = {}
    for r in maps:
        widths.setdefault(r.day, []).append(r.w)
    for r in serving.feature_map_width(spark, small_dir).collect():
        values = widths[r.day]
        assert r.pairs == len(values) and r.max_keys == max(values)
        assert abs(r.mean_keys - sum(values) / len(values)) < 1e-9
        assert _rank_ok(values, r.p50_keys, 0.5, 0.01) and _rank_ok(values, r.p90_keys, 0.9, 0.01)
