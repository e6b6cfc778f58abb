"""Streaming pairing and decisions on small made-up topics, cut into micro-batches."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pandas as pd

from shelfwise.operators import pairing as P
from shelfwise.plans import serving
from shelfwise.streaming import pairing, serve
from shelfwise.streaming.sources import topic_stream

T0 = dt.datetime(2026, 3, 1)
ENVELOPE = "kafka_partition int, kafka_offset long, broker_ts timestamp, value string"


def profile(uuid, age):
    return f'{{"uuid": {uuid}, "age": {age}, "man": 1, "woman": 0}}'


def history(uuid, n):
    return f'{{"uuid": {uuid}, "products": {{"cat17": {n}}}}}'


# Arrivals made up for the test: (minute, topic, offset, value); offsets are per topic.
ARRIVALS = [
    (1, "p", 1, profile(1, 30)),
    (2, "h", 1, history(1, 1)),
    (3, "h", 2, history(1, 2)),       # waits: the first history already paired
    (4, "h", 3, history(2, 1)),
    (5, "h", 4, history(2, 2)),       # overwrites history 3
    (6, "p", 2, "{bad"),              # deliberately corrupted, quarantined
    (7, "p", 3, profile(2, 41)),      # pairs with history 4
    (8, "p", 4, profile(1, 52)),      # pairs with the waiting history 2
    (8, "p", 4, profile(1, 52)),      # a replayed copy of the same record
    (9, "p", 5, profile(3, 60)),      # never pairs
]


def write_slices(spark, root, cuts, only=None):
    for topic in ("p", "h"):
        bounds = [0, *cuts, 100]
        for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
            if only is not None and i not in only:
                continue
            rows = [(0, off, T0 + dt.timedelta(minutes=m), v)
                    for m, t, off, v in ARRIVALS if t == topic and lo <= m < hi]
            spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("overwrite") \
                .parquet(f"{root}/{topic}/slice-{i:03d}")


def batch_pairs(spark, root):
    profiles = spark.read.parquet(f"{root}/p/slice-*")
    histories = spark.read.parquet(f"{root}/h/slice-*")
    from shelfwise.sources import archives as A
    log = serving.arrival_log_from(A.decode_profiles(A.distinct_records(profiles)),
                                   A.decode_histories(A.distinct_records(histories)))
    walked = P.walk(log, serving.log_spec())
    return sorted((r.uuid, r.p_offset, r.h_offset) for r in
                  serving.pairs_from_walk(walked, serving.log_spec()).collect())


def stream(spark, root):
    opts = {"maxFilesPerTrigger": "1"}
    return (topic_stream(spark, f"{root}/p/slice-*", "parquet", opts),
            topic_stream(spark, f"{root}/h/slice-*", "parquet", opts))


def test_stream_pairs_match_batch_for_any_cut(spark, tmp_path):
    for k, cuts in enumerate(([5], [2, 4, 8], [3, 6, 7, 9])):
        root = str(tmp_path / f"run{k}")
        write_slices(spark, root, cuts)
        want = batch_pairs(spark, root)
        assert want == [(1, 1, 1), (1, 4, 2), (2, 3, 4)]
        out = serve.SinkSpec(f"{root}/pairs", f"{root}/checkpoint")
        query = serve.start_pairs(*stream(spark, root), out, available_now=True)
        query.awaitTermination()
        got = sorted((r.uuid, r.p_offset, r.h_offset) for r in spark.read.parquet(out.path).collect())
        assert got == want


def test_restart_keeps_waiting_records(spark, tmp_path):
    root = str(tmp_path / "restart")
    out = serve.SinkSpec(f"{root}/pairs", f"{root}/checkpoint")
    # The first run sees only the records before minute 5, then stops.
    write_slices(spark, root, [5], only={0})
    serve.start_pairs(*stream(spark, root), out, available_now=True).awaitTermination()
    first = spark.read.parquet(out.path).count()
    write_slices(spark, root, [5], only={1})
    serve.start_pairs(*stream(spark, root), out, available_now=True).awaitTermination()
    got = sorted((r.uuid, r.p_offset, r.h_offset) for r in spark.read.parquet(out.path).collect())
    assert first == 1
    assert got == [(1, 1, 1), (1, 4, 2), (2, 3, 4)]


def test_quarantine_stream_holds_the_bad_record(spark, tmp_path):
    root = str(tmp_path / "quarantine")
    write_slices(spark, root, [4])
    out = serve.SinkSpec(f"{root}/flags", f"{root}/flags-checkpoint")
    bad = serve.SinkSpec(f"{root}/bad", f"{root}/bad-checkpoint")
    for q in serve.start_ingest(*stream(spark, root), out, bad, available_now=True):
        q.awaitTermination()
    flags = spark.read.parquet(out.path).collect()
    assert len(flags) == 9
    assert [(r.topic, r.kafka_offset, r.value) for r in spark.read.parquet(bad.path).collect()] \
        == [("profile", 2, "{bad")]


def test_incremental_runs_equal_one_batch(spark, tmp_path):
    from shelfwise.plans import incremental
    from shelfwise.operators.scoring import build_model

    root = str(tmp_path / "daily")
    write_slices(spark, root, [4, 8])
    # A one-split model made up for the test: show when cat17 >= 2.
    model = build_model(1, "boosted", "<", 0.0, [("cat17", 0.0, 1.0)],
                        [(0, 0, "cat17", 1.5, 1, 2, True, None),
                         (0, 1, None, None, None, None, None, -1.0),
                         (0, 2, None, None, None, None, None, 1.0)])
    state = str(tmp_path / "state")
    for run_id in range(3):
        profiles = spark.read.parquet(f"{root}/p/slice-{run_id:03d}")
        histories = spark.read.parquet(f"{root}/h/slice-{run_id:03d}")
        assert incremental.run_increment(spark, profiles, histories, state, run_id, model)
    again = incremental.run_increment(spark, profiles, histories, state, 2, model)
    got = sorted((r.uuid, r.p_offset, r.value) for r in
                 incremental.decisions_so_far(spark, state).collect())
    assert not again
    assert got == [(1, 1, 0), (1, 4, 1), (2, 3, 1)]
    pending = incremental.final_pending(spark, state, 2).collect()
    assert sorted((r.uuid, r.side, r.kafka_offset) for r in pending) == [(3, "D", 5)]


def test_a_shopper_without_a_pair_keeps_one_text_and_returns_no_table():
    # Made-up records of one shopper; the later one replaces the earlier.
    older, newer = (f'{{"side":"D","kafka_partition":0,"kafka_offset":{i},"broker_us":{i}}}' for i in (1, 2))
    kept = []
    state = SimpleNamespace(exists=False, update=kept.append)
    assert list(pairing._pair_function()((5,), [pd.DataFrame({"record": [newer, older]})], state)) == []
    assert kept == [(newer,)]


def test_one_call_pairs_many_shoppers_and_keeps_who_waits():
    # Made-up records: shopper 1 pairs with a kept record, 2 pairs within the call, 3 waits.
    def record(uuid, side, at):
        return f'{{"uuid":{uuid},"side":"{side}","kafka_partition":0,"kafka_offset":{at},"broker_us":{at}}}'
    kept = []
    state = SimpleNamespace(exists=True, get=("\n".join([record(1, "D", 1), record(4, "H", 1)]),), update=kept.append)
    arrived = [record(2, "D", 6), record(3, "H", 4), record(1, "H", 3), record(2, "H", 5)]
    [pairs] = pairing._pair_function()((0,), [pd.DataFrame({"record": arrived})], state)
    assert pairs.values.tolist() == [[1, record(1, "D", 1), record(1, "H", 3)], [2, record(2, "H", 5), record(2, "D", 6)]]
    assert kept == [("\n".join([record(4, "H", 1), record(3, "H", 4)]),)]


def test_a_new_checkpoint_divides_its_state_by_cores_not_by_shuffle_partitions(spark, tmp_path):
    write_slices(spark, tmp_path, [])
    out = serve.SinkSpec(f"{tmp_path}/pairs", f"{tmp_path}/checkpoint")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        serve.start_pairs(*[topic_stream(spark, f"{tmp_path}/{t}/slice-*") for t in "ph"], out, True).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [f for f in (tmp_path / "checkpoint/state/0").iterdir() if f.name.isdigit()]
    assert len(parts) == serve.STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism < 40
    assert spark.read.parquet(out.path).count() == 3
