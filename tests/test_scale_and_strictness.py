"""Ranks with extra columns, deep trees, trailing text, busy shoppers and interrupted runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import messages
from shelfwise.operators import experiment, model_check
from shelfwise.operators.folds import global_rank
from shelfwise.plans import evaluation, experiments, incremental, serving


def test_ranks_are_exact_with_extra_columns_and_partitions(spark):
    rows = spark.range(60_000, numPartitions=7).select(
        (F.col("id") * 7919 % 60_000).alias("key"), (F.col("id") % 2).alias("label"),
        F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    ranked = global_rank(rows, "label", ["key"], 11)
    # Keys of one label are every second number, so the rank follows from the key.
    wrong = ranked.where(F.col("rank") != F.floor(F.col("key") / 2) + 1).count()
    assert (ranked.count(), wrong) == (60_000, 0)


def test_depth_of_a_seventy_level_tree(spark):
    nodes = spark.range(70).select(
        F.lit(1).alias("model_id"), F.lit(0).alias("tree"), F.col("id").cast("int").alias("node"),
        F.when(F.col("id") < 69, F.col("id") + 1).cast("int").alias("left_child"),
        F.lit(None).cast("int").alias("right_child"))
    assert model_check.node_depths(nodes).agg(F.max("depth")).first()[0] == 69
    loop = nodes.withColumn("left_child", F.lit(0))
    with pytest.raises(ValueError, match="loop"):
        model_check.node_depths(loop)


# Made-up payloads: one sound object, then the same with text after it.
SOUND = '{"uuid": 5, "age": 30, "man": 1, "woman": 0}'


@pytest.mark.parametrize("after", ["}", '{"x":1}', " garbage }", ',{"x":1}', '],{"x":1}', "]}"])
def test_text_after_the_object_is_rejected(spark, after):
    rows = spark.createDataFrame([(SOUND,), (SOUND + after,), (None,), ("",)], "value string")
    assert [r.valid for r in messages.with_parsed(rows, "profile").collect()] == [True, False, False, False]


def test_a_busy_shopper_adds_up_in_several_tasks(spark):
    exposures = spark.sql("select 1L exposure_id, 't' token, 1L uuid, 'control' arm, timestamp'2026-03-01' exposed_ts")
    purchases = spark.range(500).select(
        F.col("id").alias("purchase_id"), F.lit(1).cast("long").alias("uuid"),
        F.expr("timestamp'2026-03-02'").alias("ts"), F.lit(2).cast("decimal(12,2)").alias("amount"),
        F.lit("c").alias("category"), F.expr("timestamp'2026-03-02'").alias("ingested_ts"))
    got = experiment.spend_per_shopper(exposures, purchases).first()
    assert (got.spend, got.purchases) == (1000, 500)


def test_jobs_write_what_they_set_aside(spark, tiny_dir, tmp_path):
    clean = experiments.clean_purchases(spark, tiny_dir, f"{tmp_path}/p")
    assert clean.count() > 0
    assert spark.read.parquet(f"{tmp_path}/p/quarantine").where("amount is not null").count() == 0
    evaluation.load_labelled_training_set(spark, tiny_dir, f"{tmp_path}/t")
    assert {"rows", "unlabelled", "orphan_labels", "conflicting"} <= {p.name for p in (tmp_path / "t").iterdir()}
    serving.serve_decisions_backfill(spark, tiny_dir, out_dir=f"{tmp_path}/d")
    waiting = spark.read.parquet(f"{tmp_path}/d/pending")
    assert waiting.exceptAll(serving.pending_unmatched(spark, tiny_dir).select(waiting.columns)).count() == 0
    assert spark.read.parquet(f"{tmp_path}/d/quarantine").count() == \
        serving.quarantine_bad_messages(spark, tiny_dir).count()


def test_ingest_writes_its_three_tables(spark, tiny_dir, tmp_path):
    summary = serving.ingest_message_archives(spark, tiny_dir, str(tmp_path / "in"))
    flags = {r.valid: r["count"] for r in summary.groupBy("valid").count().collect()}
    read = {n: spark.read.parquet(f"{tmp_path}/in/{n}").count() for n in ("profiles", "histories", "quarantine")}
    assert read["profiles"] + read["histories"] == flags[True] and read["quarantine"] == flags[False]


def test_incremental_runs_need_a_committed_predecessor_and_ignore_late_replays(spark, tiny_dir, tmp_path):
    root, model = str(tmp_path / "state"), serving.load_stored_model(spark, tiny_dir, 1)
    profiles, histories = (spark.read.parquet(f"{tiny_dir}/{t}_messages.parquet") for t in ("profile", "history"))
    with pytest.raises(ValueError, match="committed"):
        incremental.run_increment(spark, profiles, histories, root, 1, model)
    incremental.run_increment(spark, profiles, histories, root, 0, model)
    before = incremental.decisions_so_far(spark, root).count()
    incremental.run_increment(spark, profiles, histories, root, 1, model)
    # A run that broke off before its commit marker counts for nothing.
    incremental.decisions_so_far(spark, root).limit(3).write.parquet(f"{root}/decisions/run=2")
    assert incremental.decisions_so_far(spark, root).count() == before > 0
