"""Jobs over live data against plain versions, on made-up rows and on the small tables."""

from __future__ import annotations

import json
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import statistics
from shelfwise.plans import erasure, evaluation, experiment_checks, experiments, retraining, serving, switching

START = datetime(2026, 3, 1)
ARCHIVE = "kafka_partition int, kafka_offset long, broker_ts timestamp, value string"


def close(a: float | None, b: float | None) -> bool:
    return a == b if a is None or b is None else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_purchases_count_from_just_after_a_moment_to_the_last_day(spark):
    """Made-up moments: several per shopper, and purchases exactly on both limits."""
    pick = random.Random(2)
    moments = [(i, pick.randrange(4), START + timedelta(hours=pick.randrange(900))) for i in range(200)]
    bought = [(pick.randrange(4), START + timedelta(hours=pick.randrange(1600))) for _ in range(12)]
    moments += [(1000, 9, START), (1001, 10, START), (1002, 11, START)]
    bought += [(9, START), (10, START + timedelta(days=14)), (11, START + timedelta(days=14, microseconds=1))]
    rows = retraining.bought_within(spark.createDataFrame(moments, "n int, uuid long, at timestamp"),
                                    spark.createDataFrame(bought, "uuid long, ts timestamp"), "uuid", "at", 14).collect()
    assert len(rows) == len(moments)
    for row in rows:
        assert row.bought == any(u == row.uuid and row.at < ts <= row.at + timedelta(days=14) for u, ts in bought)
    assert {r.n: r.bought for r in rows if r.n >= 1000} == {1000: False, 1001: True, 1002: False}


def test_retraining_rows_match_pairs_and_purchases(spark, small_dir):
    got = {(r.p_partition, r.p_offset): r for r in retraining.build_retraining_set(spark, small_dir).collect()}
    pairs = serving.with_features(serving.paired_records(spark, small_dir)).collect()
    purchases = spark.read.parquet(f"{small_dir}/purchases.parquet").collect()
    last, bought = max(p.ts for p in purchases), defaultdict(set)
    for p in purchases:
        if p.category == "cat50" and p.amount is not None and p.amount > 0:
            bought[p.uuid].add(p.ts)
    known = [p for p in pairs if p.paired_ts + timedelta(days=14) <= last]
    assert len(known) == len(got) > 1000
    for p in known:
        row = got[p.p_partition, p.p_offset]
        assert row.label == any(p.paired_ts < ts <= p.paired_ts + timedelta(days=14) for ts in bought[p.uuid])
        assert (row.idx, row.age, row.cat7, row.cat48) == (p.uuid, *(p.features.get(c, 0) for c in ("age", "cat7", "cat48")))


def test_later_profiles_never_count_and_ties_go_to_the_last_arrival(spark):
    shoppers = spark.createDataFrame([("e", 1, START), ("e", 2, START), ("f", 1, START + timedelta(hours=2))],
                                     "token string, uuid long, first_exposed_ts timestamp")
    rows = [(1, 0, 5, START, 20, True), (1, 1, 2, START, 30, True), (1, 1, 9, START + timedelta(seconds=1), 40, True),
            (2, 0, 6, START + timedelta(microseconds=1), 50, True), (1, 2, 1, START, 60, False)]
    profiles = spark.createDataFrame([(u, p, o, t, a, 1, 0, v) for u, p, o, t, a, v in rows],
                                     "uuid long, kafka_partition int, kafka_offset long, broker_ts timestamp, age int, man int, woman int, valid boolean")
    got = {(r.token, r.uuid): r.profile.age for r in experiment_checks.latest_profiles(shoppers, profiles).collect()}
    assert got == {("e", 1): 30, ("f", 1): 40}


def test_segments_add_up_to_the_readout(spark, small_dir):
    rows = experiment_checks.uplift_by_segment(spark, small_dir).collect()
    total = defaultdict(lambda: [0, 0, 0.0])
    for r in rows:
        total[r.token][0] += r.n_control
        total[r.token][1] += r.n_treatment
        total[r.token][2] += r.n_control * (r.mean_control or 0)
    for r in experiments.experiment_readout(spark, small_dir).collect():
        assert total[r.token][:2] == [r.n_control, r.n_treatment]
        assert math.isclose(total[r.token][2], r.n_control * r.mean_control)
    assert {r.gender for r in rows} >= {"man", "woman", "unknown"}
    assert all(r.age_band is None for r in rows if r.gender == "unknown")


def test_chi_square_tail_is_precise_down_to_tiny_values(spark):
    values = [0.0, 1e-9, 0.3, 1.0, 3.84, 7.9, 8.0, 8.1, 20.0, 100.0, 455.0, 1000.0]
    got = spark.createDataFrame([(v,) for v in values], "x double").select("x", statistics.chi_square_tail(F.col("x")).alias("p")).collect()
    for row in got:
        assert math.isclose(row.p, math.erfc(math.sqrt(row.x / 2)), rel_tol=1e-9)


def test_arm_balance_and_refunds_follow_from_spend_per_shopper(spark, small_dir):
    spend = experiments.spend_per_exposed_user(spark, small_dir).collect()
    n, total = defaultdict(int), defaultdict(int)
    for r in spend:
        n[r.token, r.arm] += 1
        total[r.token, r.arm] += r.spend
    for r in experiment_checks.refund_rate_by_arm(spark, small_dir).collect():
        assert (r.shoppers, r.paid - r.refunded) == (n[r.token, r.arm], total[r.token, r.arm])
        assert r.refunded > 0 and close(r.refund_rate, float(r.refunded) / float(r.paid))
    for share in (0.5, 0.3):
        for r in experiment_checks.arm_balance_check(spark, small_dir, share).collect():
            a, b = n[r.token, "control"], n[r.token, "treatment"]
            want = (a - (a + b) * (1 - share)) ** 2 / ((a + b) * (1 - share)) + (b - (a + b) * share) ** 2 / ((a + b) * share)
            assert (r.n_control, r.n_treatment) == (a, b) and close(r.chi2, want)
            assert close(r.p_value, math.erfc(math.sqrt(want / 2)))


def test_ranking_area_equals_all_combinations(spark):
    pick = random.Random(6)
    rows = [(m, float(pick.randrange(12)) / 3, int(pick.random() < 0.4)) for m in (1, 2) for _ in range(150)] + [(3, 0.5, 1), (3, 0.7, 1)]
    got = {r.model: r for r in statistics.ranking_areas(spark.createDataFrame(rows, "model int, score double, label int"), "model").collect()}
    for m in (1, 2):
        ones, zeros = ([s for k, s, y in rows if k == m and y == label] for label in (1, 0))
        won = sum((a > b) + (a == b) / 2 for a in ones for b in zeros)
        assert close(got[m].auc, won / len(ones) / len(zeros)) and got[m].positives == len(ones)
    assert (got[3].rows, got[3].auc) == (2, None)


def test_ranking_quality_covers_the_models_that_are_compared(spark, small_dir):
    quality = {r.model_id: r for r in evaluation.ranking_quality(spark, small_dir).collect()}
    compared = {r.model_id: r for r in evaluation.compare_models(spark, small_dir).collect()}
    assert {k: r.rows for k, r in quality.items()} == {k: r.rows for k, r in compared.items()}
    assert all(0.4 < r.auc < 1 for r in quality.values())


def test_erasing_finds_ids_in_broken_text_and_leaves_other_rows(spark):
    """Made-up messages, some deliberately broken."""
    values = ['{"uuid": 150, "age": 3, "man": 1, "woman": 0}', '{"uuid": 7, "age": 150, "man": 1, "woman": 0}', '{"uuid": 150, "age"',
              "id=1500;", "x 150", "0150", None, "", '{"uuid": 151, "age": "150"}']
    archive = spark.createDataFrame([(0, i, START, v) for i, v in enumerate(values)], ARCHIVE)
    gone = erasure.messages_about(archive, "profile", spark.createDataFrame([(150,)], "uuid long")).collect()
    assert sorted(r.kafka_offset for r in gone) == [0, 2, 4, 8]


def test_erasing_twice_erases_nothing_more(spark, odd_dir, tmp_path):
    requests = spark.read.parquet(f"{odd_dir}/exposures.parquet").where("uuid % 50 = 0").select("uuid")
    first = {r.table_name: r for r in erasure.erase_shoppers(spark, odd_dir, requests, str(tmp_path / "a")).collect()}
    again = {r.table_name: r for r in erasure.erase_shoppers(spark, str(tmp_path / "a"), requests, str(tmp_path / "b")).collect()}
    assert len(first) == 8 and sum(r.erased > 0 for r in first.values()) >= 4
    for name, row in first.items():
        assert (again[name].rows, again[name].erased) == (row.rows - row.erased, 0)
        before, after = (spark.read.parquet(f"{d}/{name}.parquet") for d in (odd_dir, tmp_path / "a"))
        assert after.schema == before.schema and after.exceptAll(before).count() == 0


def test_a_repaired_record_can_take_another_records_partner(spark, small_dir, tmp_path):
    """Made-up messages: a quoted age once kept the second profile out."""
    def profile(uuid: int, age: object) -> str:
        return json.dumps({"uuid": uuid, "age": age, "man": 1, "woman": 0})
    profiles = [(0, 0, START, profile(1, 30)), (0, 1, START + timedelta(hours=1), profile(1, "31")), (0, 2, START, profile(2, 40)),
                (0, 3, START, profile(3, 20.5)), (0, 4, START, '{"uuid": 4')]
    histories = [(9, i, START + timedelta(hours=2), json.dumps({"uuid": i, "products": {"cat1": 3}})) for i in (1, 2, 3)]
    for name, rows in (("profile_messages", profiles), ("history_messages", histories)):
        spark.createDataFrame(rows, ARCHIVE).write.parquet(str(tmp_path / f"{name}.parquet"))
    for name in ("models", "model_inputs", "tree_nodes"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    out = str(tmp_path / "out")
    got = {r.p_offset: r for r in switching.reprocess_quarantine(spark, str(tmp_path), out_dir=out).collect()}
    assert set(got) == {0, 1, 3}
    assert (got[0].new_value, got[1].old_value, got[3].old_value) == (None, None, None)
    assert [r.age for r in spark.read.parquet(f"{out}/profile").orderBy("kafka_offset").collect()] == [31, 20]
    assert [r.value for r in spark.read.parquet(f"{out}/quarantine").collect()] == ['{"uuid": 4']


def test_switching_models_publishes_only_changes(spark, small_dir):
    there = {r.uuid: r for r in switching.switch_serving_model(spark, small_dir, 1, 2, "t").collect()}
    back = {r.uuid: r for r in switching.switch_serving_model(spark, small_dir, 2, 1).collect()}
    current = {r.uuid: r.value for r in serving.latest_decision_per_user(spark, small_dir).collect()}
    assert there and {u: (r.new_value, r.old_value) for u, r in back.items()} == {u: (r.old_value, r.new_value) for u, r in there.items()}
    for uuid, row in there.items():
        assert row.old_value == current[uuid] == 1 - row.new_value
        assert json.loads(row.message) == {"uuid": uuid, "value": row.new_value, "token": "t"}
    assert switching.switch_serving_model(spark, small_dir, 1, 1).count() == 0


def test_absent_inputs_read_as_missing_decide_as_served(spark, small_dir):
    rows = switching.decisions_by_absent_rule(spark, small_dir).collect()
    served = {(r.p_partition, r.p_offset): r.value for r in serving.backfilled_decisions(spark, small_dir).collect()}
    assert {(r.p_partition, r.p_offset): r.value_null for r in rows} == served
    assert all(r.value_null == r.value_zero for r in rows if r.absent == 0)
    assert any(r.value_null != r.value_zero for r in rows)


def test_every_shopper_with_a_profile_is_decided(spark, small_dir):
    rows = {r.uuid: r for r in switching.decide_all_shoppers(spark, small_dir).collect()}
    last = {}
    for r in serving.decoded_profiles(spark, small_dir).where("valid").collect():
        last[r.uuid] = max(last.get(r.uuid, ()), (r.broker_ts, r.kafka_partition, r.kafka_offset))
    bought = defaultdict(set)
    for p in spark.read.parquet(f"{small_dir}/purchases.parquet").collect():
        if p.amount is not None and p.amount > 0 and p.category is not None:
            bought[p.uuid].add(p.category)
    assert {u: (r.p_partition, r.p_offset, r.categories) for u, r in rows.items()} == \
        {u: (*place[1:], len(bought[u])) for u, place in last.items()}


@pytest.mark.parametrize("share", [0, 1])
def test_impossible_shares_are_refused(spark, small_dir, share):
    with pytest.raises(ValueError, match="between"):
        experiment_checks.arm_balance_check(spark, small_dir, share)
