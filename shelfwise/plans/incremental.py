"""Daily batch form of the live job: pair new records with stored pending ones.

Each run reads the pending table left by the previous run plus the new
records, walks them with the pairing rule (the pending record is, by
construction, earlier than every new record of its shopper), appends the
run's decisions and merges the pending table on ``uuid``: a shopper touched by
the run gets its new waiting record, or none; untouched shoppers keep theirs.

Runs are idempotent.  Decisions land in ``decisions/run=<id>`` and the pending
table in ``pending/run=<id>``, both written with overwrite, and a commit marker
is written last; a rerun of a committed run is a no-op, and a run that died
before its marker is simply redone.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import pairing as P
from shelfwise.operators import scoring as S
from shelfwise.plans import serving as SV
from shelfwise.session import require_checkpoint_dir
from shelfwise.sources import archives as A

PENDING_SCHEMA = T.StructType([
    T.StructField("uuid", T.LongType()),
    T.StructField("side", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("man", T.IntegerType()),
    T.StructField("woman", T.IntegerType()),
    T.StructField("products", T.MapType(T.StringType(), T.IntegerType())),
])


def _committed(spark: SparkSession, state_root: str, run_id: int) -> bool:
    """Whether run ``run_id`` wrote its commit marker (a one-row table)."""
    try:
        return spark.read.parquet(f"{state_root}/_commits/run={run_id}").count() == 1
    except AnalysisException:
        return False


def _of_committed(spark: SparkSession, state_root: str, name: str) -> DataFrame:
    """The rows of a table that committed runs wrote, with their ``run``."""
    commits = spark.read.parquet(f"{state_root}/_commits").select("run").distinct()
    return spark.read.parquet(f"{state_root}/{name}").join(commits, "run", "left_semi")


def pending_table(spark: SparkSession, state_root: str, run_id: int) -> DataFrame:
    """The pending table as committed by run ``run_id`` (empty before the first run, 0)."""
    path = f"{state_root}/pending/run={run_id}"
    if run_id < 0:
        return spark.createDataFrame([], PENDING_SCHEMA)
    if not _committed(spark, state_root, run_id):
        raise ValueError(f"run {run_id} isn't committed: its waiting records would be lost")
    return spark.read.schema(PENDING_SCHEMA).parquet(path)


def run_increment(spark: SparkSession, profiles: DataFrame, histories: DataFrame,
                  state_root: str, run_id: int, model: S.TreeModel,
                  token: str | None = None) -> bool:
    """Process one run's new archive rows; returns False when already committed.

    ``profiles`` and ``histories`` are envelope rows of the topic archives
    that arrived since the previous run.
    """
    marker = f"{state_root}/_commits/run={run_id}"
    if _committed(spark, state_root, run_id):
        return False
    previous = pending_table(spark, state_root, run_id - 1)
    arrived = []
    for topic, archive in (("profiles", profiles), ("histories", histories)):
        records = A.distinct_records(archive)
        if run_id:
            # A record that an earlier run has seen is a late replay.
            seen = _of_committed(spark, state_root, f"seen/{topic}").where(F.col("run") < run_id)
            records = records.join(seen, A.COORDS, "left_anti")
        arrived.append(records)
        records.select(*A.COORDS).write.mode("overwrite").parquet(f"{state_root}/seen/{topic}/run={run_id}")
    new = SV.arrival_log_from(A.decode_profiles(arrived[0]), A.decode_histories(arrived[1]))
    touched = new.select("uuid").distinct()
    # Only shoppers with new records can change; the others keep their row.
    carried = previous.join(touched, "uuid", "left_semi").select(*new.columns)
    log = carried.unionByName(new)
    spec = SV.log_spec()
    require_checkpoint_dir(spark)
    walked = P.walk(log, spec).checkpoint()
    decisions = SV.decide(SV.with_features(SV.pairs_from_walk(walked, spec)), model, token) \
        .select(*SV.DECISION_COLUMNS)
    decisions.write.mode("overwrite").parquet(f"{state_root}/decisions/run={run_id}")
    kept = previous.join(touched, "uuid", "left_anti")
    fresh = walked.where("pending").select(*PENDING_SCHEMA.fieldNames())
    kept.unionByName(fresh).write.mode("overwrite").parquet(f"{state_root}/pending/run={run_id}")
    spark.createDataFrame([(run_id,)], "run int").write.mode("overwrite").parquet(marker)
    return True


def decisions_so_far(spark: SparkSession, state_root: str) -> DataFrame:
    """All decisions appended by committed runs."""
    return _of_committed(spark, state_root, "decisions").drop("run")


def final_pending(spark: SparkSession, state_root: str, run_id: int) -> DataFrame:
    return pending_table(spark, state_root, run_id).select(
        "uuid", "side", *A.COORDS, "broker_ts")

