"""Jobs that keep the service running, against plain versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import scoring
from shelfwise.operators.importance import withheld_inputs
from shelfwise.plans import deliveries, evaluation, retraining, serving, training
from shelfwise.sources.tables import read_table
from shelfwise.sources.training import labelled_split

PLACE = "topic string, kafka_partition int, kafka_offset long"
RANGE = "topic string, kafka_partition int, first_offset long, last_offset long"


def runs(offsets: set[int]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for o in sorted(offsets):
        if out and out[-1][1] == o - 1:
            out[-1][1] = o
        else:
            out.append([o, o])
    return [tuple(r) for r in out]


def test_ranges_keep_what_is_loaded(spark):
    """Offsets around the edges of blocks, a closed gap, a range over many blocks and a partition without news."""
    pick = random.Random(4)
    first = {("profile", 0): {*range(1000, 1100), *range(2040, 2060), 5}, ("profile", 1): {7}, ("history", 0): set(range(0, 9000, 2))}
    second = {("profile", 0): {*range(1100, 2041), 4, 6, 3000}, ("history", 0): {pick.randrange(12_000) for _ in range(3000)}}
    known = deliveries.joined_ranges(spark.createDataFrame([(*k, o) for k, v in first.items() for o in v], PLACE), spark.createDataFrame([], RANGE))
    assert {tuple(r) for r in known.select("topic", "kafka_partition", "first_offset", "last_offset").collect()} == \
        {(*k, *r) for k, v in first.items() for r in runs(v)}
    records = spark.createDataFrame([(*k, o) for k, v in second.items() for o in v], PLACE)
    new = deliveries.unseen(records, known)
    assert Counter(map(tuple, new.collect())) == Counter((*k, o) for k, v in second.items() for o in v - first[k])
    both = deliveries.joined_ranges(new, known).select("topic", "kafka_partition", "first_offset", "last_offset")
    assert {tuple(r) for r in both.collect()} == {(*k, *r) for k, v in first.items() for r in runs(v | second.get(k, set()))}


def test_deliveries_add_up_to_one_load(spark, odd_dir, tmp_path):
    root, cut = str(tmp_path / "loads"), datetime(2026, 4, 1)
    topics = [read_table(spark, odd_dir, f"{t}_messages") for t in ("profile", "history")]
    early = [t.where(F.col("broker_ts") < F.lit(cut)) for t in topics]
    with pytest.raises(ValueError, match="isn't loaded"):
        deliveries.load_delivery(spark, *topics, root, 1, date(2026, 4, 30))
    assert deliveries.load_delivery(spark, *early, root, 0, date(2026, 3, 31))
    assert deliveries.load_delivery(spark, *topics, root, 1, date(2026, 4, 30))
    assert not deliveries.load_delivery(spark, *early, root, 0, date(2026, 3, 31))
    serving.write_ingest(spark, odd_dir, str(tmp_path / "once"))
    for name in ("profiles", "histories", "quarantine"):
        got, want = deliveries.loaded(spark, root, name), spark.read.parquet(str(tmp_path / "once" / name))
        assert got.columns == want.columns
        got, want = (df.select(F.to_json(F.struct("*"))) for df in (got, want))
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_withheld_inputs_score_as_null_columns(spark, tiny_dir):
    rows = labelled_split(spark, tiny_dir, "test").rows
    models = [serving.load_stored_model(spark, tiny_dir, i) for i in (1, 2)]
    got = {(r.model_id, r.feature): r for r in withheld_inputs(rows, models).collect()}
    assert len(got) == sum(len(m.features) for m in models)
    for model in models:
        used = {model.features[i] for i in model.feat if i >= 0}
        for f in ("age", "man", "cat3"):
            both = scoring.score(rows.withColumnRenamed(f, "_kept"), model, scoring.column_reader(rows.drop(f))) \
                .select("label", F.col("prediction").alias("without"), F.col("_kept").alias(f), *[c for c in rows.columns if c not in (f, "label")])
            both = scoring.score(both, model, scoring.column_reader(both)).collect()
            row = got[model.model_id, f]
            assert (row.rows, row.changed) == (len(both), sum(r.without != r.prediction for r in both))
            assert row.accuracy_without == pytest.approx(sum(r.without == r.label for r in both) / len(both))
        assert all(r.changed == 0 == r.loss for (m, f), r in got.items() if m == model.model_id and f not in used)
        assert all(abs(r.loss) * r.rows <= r.changed + 1e-9 for r in got.values())
    assert {r.rows for r in withheld_inputs(rows.limit(0), models).collect()} == {0}
    assert withheld_inputs(rows, []).count() == 0


def test_weekly_quality_counts_every_known_pair(spark, small_dir):
    labels = {(r.p_partition, r.p_offset): r.label for r in retraining.build_retraining_set(spark, small_dir).collect()}
    served = {(r.p_partition, r.p_offset): r.value for r in serving.backfilled_decisions(spark, small_dir).collect()}
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in serving.pair_profiles_histories(spark, small_dir).collect():
        place, day = (r.p_partition, r.p_offset), r.paired_ts.date()
        if place in labels:
            shown, bought = served[place], labels[place]
            counts = (1, shown, bought, shown * bought, int(shown == bought))
            want[day - timedelta(days=day.weekday())] = [a + b for a, b in zip(want[day - timedelta(days=day.weekday())], counts)]
    got = retraining.live_decision_quality(spark, small_dir).collect()
    assert {r.week: [r.pairs, r.shown, r.bought, r.hits, round(r.accuracy * r.pairs)] for r in got} == dict(want)
    assert all(r.precision == (r.hits / r.shown if r.shown else 0) and r.recall == (r.hits / r.bought if r.bought else 0) for r in got)


def test_a_new_model_is_promoted_only_when_it_does_better(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    rows = {r.model: r for r in retraining.retrain_and_promote(spark, small_dir, out_dir=out).collect()}
    new, serving_ = rows["new"], rows["serving"]
    assert new.train_rows > 100 and new.held_rows > 100 and new.promoted == (new.accuracy > serving_.accuracy) and not serving_.promoted
    served = [r.model_id for r in spark.read.parquet(f"{out}/serving/model/models").collect()]
    assert served == [101 if new.promoted else 1]
    early = {r.model: r for r in retraining.retrain_and_promote(spark, small_dir, cut=datetime(2026, 1, 1)).collect()}
    assert (early["new"].train_rows, early["new"].accuracy, early["new"].promoted) == (0, None, False)


def test_training_from_csv_files(spark, tiny_dir, tmp_path):
    for name in ("x_train", "y_train", "x_test", "y_test"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").write.option("header", "true").csv(str(tmp_path / f"{name}.csv"))
    settings = {"trees": 5, "depth": 3}
    report = {r["class"]: r for r in training.train_from_csv(spark, str(tmp_path), str(tmp_path / "out"), settings=settings).collect()}
    assert report["accuracy"].support == labelled_split(spark, tiny_dir, "test").rows.count()
    assert {r.param: r.value for r in spark.read.parquet(str(tmp_path / "out/best_params")).collect()}["n_estimators"] == "5"
    spark.read.parquet(f"{tiny_dir}/y_test.parquet").drop("label").write.mode("overwrite").option("header", "true").csv(str(tmp_path / "y_test.csv"))
    with pytest.raises(ValueError, match="label"):
        training.train_from_csv(spark, str(tmp_path), settings=settings)


def test_every_sound_model_has_its_inputs_judged(spark, tiny_dir):
    judged = {r.model_id for r in evaluation.input_importance(spark, tiny_dir).select("model_id").distinct().collect()}
    assert judged == {r.model_id for r in evaluation.compare_models(spark, tiny_dir).collect()}
