"""Decoding, encoding, label coercion and feature assembly on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions import features as FT
from shelfwise.functions import messages as M
from shelfwise.sources import archives as A

TS = dt.datetime(2026, 3, 1, 12, 0, 0)


def envelope(spark, values):
    rows = [(0, i, TS, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, "
                                       "broker_ts timestamp, value string")


def test_profile_validity(spark):
    # Payloads made up for the test, including deliberately broken ones.
    cases = {
        '{"uuid": 501, "age": 34, "man": 0, "woman": 1}': True,
        ' { "woman":1,"man":0,"age":34,"uuid":501 } ': True,
        '{"uuid": 501, "age": -3, "man": 1, "woman": 1, "note": "日本語 \\t x"}': True,
        '{"uuid": 501, "age": "34", "man": 0, "woman": 1}': False,
        '{"uuid": 501, "age": 34.5, "man": 0, "woman": 1}': False,
        '{"uuid": 501, "age": 3e1, "man": 0, "woman": 1}': False,
        '{"uuid": 501, "age": 34, "man": 0}': False,
        '{"uuid": 501, "age": null, "man": 0, "woman": 1}': False,
        '{"uuid": null, "age": 34, "man": 0, "woman": 1}': False,
        "{'uuid': 501, 'age': 34, 'man': 0, 'woman': 1}": False,
        '{"uuid": 501, "age": 34, "man": ': False,
        '{bad': False,
        '': False,
        '[{"uuid": 501, "age": 34, "man": 0, "woman": 1}]': False,
        '{"uuid": 501, "age": 34, "man": 0, "woman": 1} trailing': False,
        '{"uuid": 99999999999999999999, "age": 34, "man": 0, "woman": 1}': False,
        '{"uuid": 501, "age": 3000000000, "man": 0, "woman": 1}': False,
    }
    values = list(cases) + [None]
    got = {r.kafka_offset: r for r in A.decode_profiles(envelope(spark, values)).collect()}
    for i, value in enumerate(values):
        want = cases.get(value, False)
        assert got[i].valid is want, value
        if not want:
            assert got[i].uuid is None and got[i].age is None
    assert got[0].uuid == 501 and got[0].age == 34 and got[0].woman == 1


def test_history_validity_and_keys(spark):
    # Payloads made up for the test, including deliberately broken ones.
    cases = [
        ('{"uuid": 7, "products": {"cat17": 3, " CAT17 ": -1, "age": 9, "ünï": 2}}',
         {"cat17": 3, " CAT17 ": -1, "age": 9, "ünï": 2}),
        ('{"uuid": 7}', {}),
        ('{"uuid": 7, "products": null}', {}),
        ('{"uuid": 7, "products": {}}', {}),
        ('{"uuid": 7, "products": {"cat1": null}}', None),
        ('{"uuid": 7, "products": {"cat1": 1.5}}', None),
        ('{"uuid": 7, "products": {"cat1": "3"}}', None),
        ('{"uuid": 7, "products": [1]}', None),
        ('{"uuid": 7, "products": {"cat1": 1}', None),
        (None, None),
    ]
    got = {r.kafka_offset: r for r in
           A.decode_histories(envelope(spark, [c[0] for c in cases])).collect()}
    for i, (_value, products) in enumerate(cases):
        assert got[i].valid is (products is not None)
        assert (got[i].products if got[i].products is not None else None) == products


def test_replayed_rows_count_once_and_retries_stay(spark):
    value = '{"uuid": 1, "age": 30, "man": 1, "woman": 0}'
    rows = [(0, 5, TS, value), (0, 5, TS, value), (0, 6, TS, value)]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, "
                                     "broker_ts timestamp, value string")
    assert A.distinct_records(df).count() == 2


def test_decision_message(spark):
    df = spark.createDataFrame([(501, 1, "exp-a"), (502, 0, None), (503, 1, 'q"t\\')],
                               "uuid long, value int, token string")
    got = [r.m for r in df.select(M.decision_message(F.col("uuid"), F.col("value"),
                                                     F.col("token")).alias("m")).collect()]
    assert got == ['{"uuid":501,"value":1,"token":"exp-a"}',
                   '{"uuid":502,"value":0,"token":null}',
                   '{"uuid":503,"value":1,"token":"q\\"t\\\\"}']


def test_label_coercion(spark):
    texts = [None, "yes", "1.0", " 1", "1", "0", "+1", "-1", "99999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(M.coerce_label(F.col("t")).alias("v")).collect()]
    assert got == [0, 0, 0, 0, 1, 0, 1, -1, 0]


def test_feature_assembly(spark):
    df = spark.createDataFrame(
        [(30, 1, 0, {"age": 99, "cat17": 2, "CAT17": 5}), (40, 0, 1, {})],
        "age int, man int, woman int, products map<string,int>")
    got = [r.f for r in df.select(FT.assemble(F.col("age"), F.col("man"), F.col("woman"),
                                              F.col("products")).alias("f")).collect()]
    assert got[0] == {"age": 99, "man": 1, "woman": 0, "cat17": 2, "CAT17": 5}
    assert got[1] == {"age": 40, "man": 0, "woman": 1}
    entries = df.select(F.explode(FT.input_entries(
        FT.assemble(F.col("age"), F.col("man"), F.col("woman"), F.col("products")),
        [(0, "age"), (1, "cat17"), (2, "cat42")])).alias("e")).select("e.*").collect()
    assert [(e.position, e.feature, e.value) for e in entries] == [
        (0, "age", 99), (1, "cat17", 2), (2, "cat42", None),
        (0, "age", 40), (1, "cat17", None), (2, "cat42", None)]
