"""Expected-result SQL (DuckDB dialect) for the queries whose result is exact.

Each constant is an independent statement of what a Spark job returns, written
the simplest way a single machine allows: one window per shopper for the
pairing rule, ``json_valid``/``json_each`` for strict decoding, a recursive
CTE for the tree walk.  The tests run them over the same tables, registered
as views under their table names, and compare row for row.
"""

from __future__ import annotations

FEATURE_COLUMNS = ", ".join(["age", "man", "woman"] + [f"cat{i}" for i in range(1, 49)])

# Distinct records and strict decoding of both topics.
DECODED = """
profile_records AS (
  SELECT kafka_partition, kafka_offset, any_value(broker_ts) AS broker_ts, any_value(value) AS value
  FROM profile_messages GROUP BY kafka_partition, kafka_offset
),
profile_checked AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN
      json_type(value, '$.uuid') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(json_extract_string(value, '$.uuid') AS BIGINT) IS NOT NULL
      AND json_type(value, '$.age') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(json_extract_string(value, '$.age') AS INTEGER) IS NOT NULL
      AND json_type(value, '$.man') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(json_extract_string(value, '$.man') AS INTEGER) IS NOT NULL
      AND json_type(value, '$.woman') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(json_extract_string(value, '$.woman') AS INTEGER) IS NOT NULL
    ELSE FALSE END AS ok
  FROM profile_records
),
profiles AS (
  SELECT kafka_partition, kafka_offset, broker_ts,
    CASE WHEN ok THEN CAST(json_extract_string(value, '$.uuid') AS BIGINT) END AS uuid,
    CASE WHEN ok THEN CAST(json_extract_string(value, '$.age') AS INTEGER) END AS age,
    CASE WHEN ok THEN CAST(json_extract_string(value, '$.man') AS INTEGER) END AS man,
    CASE WHEN ok THEN CAST(json_extract_string(value, '$.woman') AS INTEGER) END AS woman,
    COALESCE(ok, FALSE) AS valid, value
  FROM profile_checked
),
history_records AS (
  SELECT kafka_partition, kafka_offset, any_value(broker_ts) AS broker_ts, any_value(value) AS value
  FROM history_messages GROUP BY kafka_partition, kafka_offset
),
history_shape AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN
      json_type(value, '$.uuid') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(json_extract_string(value, '$.uuid') AS BIGINT) IS NOT NULL
      AND COALESCE(json_type(value, '$.products'), 'NULL') IN ('NULL', 'OBJECT')
    ELSE FALSE END AS shape_ok
  FROM history_records
),
history_shaped AS (
  SELECT * FROM history_shape WHERE shape_ok AND json_type(value, '$.products') = 'OBJECT'
),
history_entries AS (
  SELECT h.kafka_partition, h.kafka_offset, e.key AS category, e.type AS type, e.atom AS atom
  FROM history_shaped h, json_each(h.value, '$.products') e
),
history_bad AS (
  SELECT DISTINCT kafka_partition, kafka_offset FROM history_entries
  WHERE NOT (type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(atom AS INTEGER) IS NOT NULL)
),
histories AS (
  SELECT h.kafka_partition, h.kafka_offset, h.broker_ts,
    CASE WHEN h.shape_ok AND b.kafka_offset IS NULL
         THEN CAST(json_extract_string(h.value, '$.uuid') AS BIGINT) END AS uuid,
    COALESCE(h.shape_ok AND b.kafka_offset IS NULL, FALSE) AS valid, h.value
  FROM history_shape h LEFT JOIN history_bad b
    ON b.kafka_partition = h.kafka_partition AND b.kafka_offset = h.kafka_offset
),
history_counts AS (
  SELECT e.kafka_partition, e.kafka_offset, e.category, CAST(e.atom AS INTEGER) AS n
  FROM history_entries e JOIN histories h
    ON h.kafka_partition = e.kafka_partition AND h.kafka_offset = e.kafka_offset AND h.valid
)
"""

# The pairing rule over one window per shopper.
WALK = DECODED + """,
arrivals AS (
  SELECT uuid, 'D' AS side, kafka_partition, kafka_offset, broker_ts FROM profiles WHERE valid
  UNION ALL
  SELECT uuid, 'H' AS side, kafka_partition, kafka_offset, broker_ts FROM histories WHERE valid
),
walk0 AS (
  SELECT *, row_number() OVER w AS rn, lag(side) OVER w AS prev_side,
    lag(kafka_partition) OVER w AS prev_partition, lag(kafka_offset) OVER w AS prev_offset,
    lag(broker_ts) OVER w AS prev_ts, lead(side) OVER w AS next_side,
    count(*) OVER (PARTITION BY uuid) AS n
  FROM arrivals
  WINDOW w AS (PARTITION BY uuid ORDER BY broker_ts, side, kafka_partition, kafka_offset)
),
walk1 AS (
  SELECT *, max(CASE WHEN prev_side IS NULL OR prev_side = side THEN rn END) OVER (
      PARTITION BY uuid ORDER BY broker_ts, side, kafka_partition, kafka_offset
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start
  FROM walk0
),
walked AS (SELECT *, (rn - run_start) % 2 = 1 AS paired FROM walk1),
pairs AS (
  SELECT uuid,
    CASE WHEN side = 'D' THEN kafka_partition ELSE prev_partition END AS p_partition,
    CASE WHEN side = 'D' THEN kafka_offset ELSE prev_offset END AS p_offset,
    CASE WHEN side = 'H' THEN kafka_partition ELSE prev_partition END AS h_partition,
    CASE WHEN side = 'H' THEN kafka_offset ELSE prev_offset END AS h_offset,
    broker_ts AS paired_ts, prev_ts AS first_ts, rn
  FROM walked WHERE paired
)
"""

DECODE_PROFILES = "WITH " + DECODED + """
SELECT kafka_partition, kafka_offset, broker_ts, uuid, age, man, woman, valid FROM profiles
"""

QUARANTINE_BAD_MESSAGES = "WITH " + DECODED + """
SELECT 'profile' AS topic, kafka_partition, kafka_offset, broker_ts, value FROM profiles WHERE NOT valid
UNION ALL
SELECT 'history', kafka_partition, kafka_offset, broker_ts, value FROM histories WHERE NOT valid
"""

INGEST_MESSAGE_ARCHIVES = "WITH " + DECODED + """
SELECT 'profile' AS topic, kafka_partition, kafka_offset, broker_ts, uuid, valid FROM profiles
UNION ALL
SELECT 'history', kafka_partition, kafka_offset, broker_ts, uuid, valid FROM histories
"""

DEDUPE_MESSAGE_ARCHIVE = """
SELECT DISTINCT 'profile' AS topic, kafka_partition, kafka_offset, broker_ts, value FROM profile_messages
UNION ALL
SELECT DISTINCT 'history', kafka_partition, kafka_offset, broker_ts, value FROM history_messages
"""

ORDER_ARRIVALS = "WITH " + WALK + """
SELECT uuid, side, kafka_partition, kafka_offset, broker_ts, rn AS rank FROM walked
"""

PAIR_PROFILES_HISTORIES = "WITH " + WALK + """
SELECT uuid, p_partition, p_offset, h_partition, h_offset, paired_ts FROM pairs
"""

PENDING_UNMATCHED = "WITH " + WALK + """
SELECT uuid, side, kafka_partition, kafka_offset, broker_ts FROM walked WHERE rn = n AND NOT paired
"""

OVERWRITTEN_RECORDS = "WITH " + WALK + """
SELECT uuid, side, count(*) AS lost FROM walked
WHERE NOT paired AND next_side = side GROUP BY uuid, side
"""

CATEGORY_POPULARITY = "WITH " + DECODED + """
SELECT c.category, count(*) AS records, count(DISTINCT h.uuid) AS users, sum(c.n) AS purchases
FROM history_counts c JOIN histories h USING (kafka_partition, kafka_offset)
GROUP BY c.category
"""

UNKNOWN_CATEGORIES = "WITH " + DECODED + """
SELECT c.category, count(*) AS records, count(DISTINCT h.uuid) AS users
FROM history_counts c JOIN histories h USING (kafka_partition, kafka_offset)
WHERE c.category NOT IN (SELECT feature FROM model_inputs WHERE model_id = 1)
GROUP BY c.category
"""

# Feature maps of the pairs, one row per (pair, key): products win a clash.
FEATURE_MAPS = WALK + """,
pair_entries AS (
  SELECT p.p_partition, p.p_offset, c.category AS feature, c.n AS value
  FROM pairs p JOIN history_counts c ON c.kafka_partition = p.h_partition AND c.kafka_offset = p.h_offset
),
pair_demo AS (
  SELECT p.p_partition, p.p_offset, d.feature, d.value
  FROM pairs p JOIN profiles pr ON pr.kafka_partition = p.p_partition AND pr.kafka_offset = p.p_offset,
  LATERAL (VALUES ('age', pr.age), ('man', pr.man), ('woman', pr.woman)) d(feature, value)
),
pair_features AS (
  SELECT * FROM pair_entries
  UNION ALL
  SELECT * FROM pair_demo d WHERE NOT EXISTS (
    SELECT 1 FROM pair_entries e
    WHERE e.p_partition = d.p_partition AND e.p_offset = d.p_offset AND e.feature = d.feature)
)
"""

ALIGN_MODEL_INPUTS = "WITH " + FEATURE_MAPS + """
SELECT p.uuid, p.p_partition, p.p_offset, i.position, i.feature, f.value
FROM pairs p JOIN (SELECT DISTINCT position, feature FROM model_inputs WHERE model_id = 1) i ON TRUE
LEFT JOIN pair_features f
  ON f.p_partition = p.p_partition AND f.p_offset = p.p_offset AND f.feature = i.feature
"""

MISSING_INPUT_RATE = "WITH " + FEATURE_MAPS + """,
total AS (SELECT count(*) AS pairs FROM pairs),
present AS (
  SELECT feature, count(*) AS holding FROM pair_features GROUP BY feature
)
SELECT i.position, i.feature, t.pairs, t.pairs - COALESCE(p.holding, 0) AS missing,
  CASE WHEN t.pairs > 0 THEN (t.pairs - COALESCE(p.holding, 0)) / t.pairs END AS rate
FROM (SELECT DISTINCT position, feature FROM model_inputs WHERE model_id = 1) i
JOIN total t ON TRUE LEFT JOIN present p ON p.feature = i.feature
"""


def _tree_walk(rows_cte: str, values_cte: str, model_id: int) -> str:
    """A recursive walk of model ``model_id`` over rows ``rid`` with values ``(rid, feature, v)``."""
    return f"""
model AS (SELECT * FROM models WHERE model_id = {model_id}),
inputs AS (SELECT DISTINCT position, feature, mean, scale FROM model_inputs WHERE model_id = {model_id}),
nodes AS (SELECT * FROM tree_nodes WHERE model_id = {model_id}),
{rows_cte},
{values_cte},
scaled AS (
  SELECT v.rid, v.feature, (CAST(v.v AS DOUBLE) - i.mean) / i.scale AS s
  FROM row_values v JOIN inputs i USING (feature) WHERE v.v IS NOT NULL
),
trees AS (SELECT DISTINCT tree FROM nodes),
walk(rid, tree, node) AS (
  SELECT r.rid, t.tree, 0 FROM scored_rows r JOIN trees t ON TRUE
  UNION ALL
  SELECT w.rid, w.tree,
    CASE WHEN (sv.s IS NULL AND n.missing_left)
           OR (sv.s IS NOT NULL AND (CASE WHEN (SELECT comparison FROM model) = '<'
                                          THEN sv.s < n.threshold ELSE sv.s <= n.threshold END))
         THEN n.left_child ELSE n.right_child END
  FROM walk w JOIN nodes n ON n.tree = w.tree AND n.node = w.node AND n.feature IS NOT NULL
  LEFT JOIN scaled sv ON sv.rid = w.rid AND sv.feature = n.feature
),
margins AS (
  SELECT w.rid, (SELECT base_margin FROM model) + sum(n.leaf) AS margin
  FROM walk w JOIN nodes n ON n.tree = w.tree AND n.node = w.node AND n.feature IS NULL
  GROUP BY w.rid
),
scores AS (
  SELECT r.*, m.margin,
    CASE WHEN (SELECT kind FROM model) = 'forest' THEN m.margin - (SELECT base_margin FROM model)
         ELSE 1.0 / (1.0 + exp(-m.margin)) END AS probability,
    CAST(m.margin > 0 AS INTEGER) AS prediction
  FROM scored_rows r JOIN margins m USING (rid)
)
"""


_X_TEST_ROWS = "scored_rows AS (SELECT row_number() OVER () AS rid, * FROM x_test)"
_X_VALUES = f"""row_values AS (
  SELECT rid, feature, v FROM scored_rows
  UNPIVOT INCLUDE NULLS (v FOR feature IN ({FEATURE_COLUMNS}))
)"""

SCORE_FEATURE_TABLE = "WITH RECURSIVE " + _tree_walk(_X_TEST_ROWS, _X_VALUES, 1) + """
SELECT idx, margin, probability, prediction FROM scores
"""

LABELLED = """
labels_per_id AS (
  SELECT idx, min(label) AS lo, max(label) AS hi FROM {y} GROUP BY idx
),
clean_labels AS (SELECT idx, lo AS label FROM labels_per_id WHERE lo = hi),
labelled AS (
  SELECT x.*, l.label FROM (SELECT DISTINCT * FROM {x}) x JOIN clean_labels l USING (idx)
)
"""

LOAD_LABELLED_TRAINING_SET = "WITH " + LABELLED.format(x="x_train", y="y_train") + """
SELECT * FROM labelled
"""

_TEST_ROWS = ("scored_rows AS (SELECT row_number() OVER () AS rid, * FROM labelled)")
_TEST_VALUES = f"""row_values AS (
  SELECT rid, feature, v FROM (SELECT rid, {FEATURE_COLUMNS} FROM scored_rows)
  UNPIVOT INCLUDE NULLS (v FOR feature IN ({FEATURE_COLUMNS}))
)"""

SCORED_TEST = ("WITH RECURSIVE " + LABELLED.format(x="x_test", y="y_test") + ","
               + _tree_walk(_TEST_ROWS, _TEST_VALUES, 1))

CONFUSION_MATRIX = SCORED_TEST + """,
grid AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(label, prediction))
SELECT g.label, g.prediction, count(s.rid) AS rows
FROM grid g LEFT JOIN scores s ON s.label = g.label AND s.prediction = g.prediction
GROUP BY g.label, g.prediction
"""

CLASS_REPORT_BODY = """,
classes AS (SELECT label AS c FROM scores UNION SELECT prediction FROM scores),
per_class AS (
  SELECT CAST(c AS VARCHAR) AS class,
    COALESCE(sum(CASE WHEN s.label = c AND s.prediction = c THEN 1 ELSE 0 END)
             / NULLIF(sum(CASE WHEN s.prediction = c THEN 1 ELSE 0 END), 0), 0) AS precision,
    COALESCE(sum(CASE WHEN s.label = c AND s.prediction = c THEN 1 ELSE 0 END)
             / NULLIF(sum(CASE WHEN s.label = c THEN 1 ELSE 0 END), 0), 0) AS recall,
    sum(CASE WHEN s.label = c THEN 1 ELSE 0 END) AS support
  FROM classes JOIN scores s ON TRUE GROUP BY c
),
report AS (
  SELECT class, precision, recall,
    COALESCE(2 * precision * recall / NULLIF(precision + recall, 0), 0) AS f1, support
  FROM per_class
)
"""

CLASS_REPORT = SCORED_TEST + CLASS_REPORT_BODY + """
SELECT class, precision, recall, f1, support FROM report
"""

OVERALL_REPORT = SCORED_TEST + CLASS_REPORT_BODY + """
SELECT 'accuracy' AS class, CAST(NULL AS DOUBLE) AS precision, CAST(NULL AS DOUBLE) AS recall,
  avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS f1, count(*) AS support FROM scores
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT count(*) FROM scores) FROM report
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), (SELECT count(*) FROM scores) FROM report
"""

LOG_LOSS = SCORED_TEST + """
SELECT 1 AS model_id, count(*) AS rows,
  avg(-(label * ln(least(greatest(probability, 1e-15), 1 - 1e-15))
        + (1 - label) * ln(1 - least(greatest(probability, 1e-15), 1 - 1e-15)))) AS log_loss
FROM scores
"""

_ORDERED = ", ".join(f"{c} NULLS FIRST" for c in FEATURE_COLUMNS.split(", "))

FOLDS = f""",
ranked AS (
  SELECT label, idx, row_number() OVER (
      PARTITION BY label ORDER BY idx NULLS FIRST, {_ORDERED}) AS rank,
    count(*) OVER (PARTITION BY label) AS n, {FEATURE_COLUMNS}
  FROM labelled
),
folded AS (SELECT *, CAST(floor((rank - 1) * 3 / n) AS INTEGER) AS fold FROM ranked)
"""

ASSIGN_CV_FOLDS = "WITH " + LABELLED.format(x="x_train", y="y_train") + FOLDS + """
SELECT label, rank, idx, fold FROM folded
"""

KFOLD_ACCURACY_FIXED_MODEL = (
    "WITH RECURSIVE " + LABELLED.format(x="x_train", y="y_train") + FOLDS + ","
    + _tree_walk("scored_rows AS (SELECT row_number() OVER () AS rid, * FROM folded)",
                 _TEST_VALUES, 1)
    + """
SELECT fold, count(*) AS rows, sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) AS correct,
  avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scores GROUP BY ROLLUP (fold)
""")

LABEL_BALANCE = "WITH " + LABELLED.format(x="x_train", y="y_train").replace(
    "labelled AS", "train_rows AS").replace("labels_per_id", "train_ids").replace(
    "clean_labels", "train_labels") + "," + LABELLED.format(x="x_test", y="y_test") + """,
counts AS (
  SELECT 'train' AS split, label, count(*) AS rows FROM train_rows GROUP BY label
  UNION ALL
  SELECT 'test', label, count(*) FROM labelled GROUP BY label
)
SELECT split, label, rows, rows / sum(rows) OVER (PARTITION BY split) AS share,
  max(rows) OVER (PARTITION BY split) / sum(rows) OVER (PARTITION BY split) AS majority
FROM counts
"""

TRAIN_TEST_OVERLAP = """
SELECT a.idx, a.train_rows, b.test_rows
FROM (SELECT idx, count(*) AS train_rows FROM x_train GROUP BY idx) a
JOIN (SELECT idx, count(*) AS test_rows FROM x_test GROUP BY idx) b USING (idx)
"""

STANDARDISE_FEATURES = "WITH " + LABELLED.format(x="x_train", y="y_train") + f""",
cells AS (
  SELECT feature, v FROM (SELECT {FEATURE_COLUMNS} FROM labelled)
  UNPIVOT INCLUDE NULLS (v FOR feature IN ({FEATURE_COLUMNS}))
),
positions AS (
  SELECT feature, CAST(row_number() OVER () - 1 AS INTEGER) AS position
  FROM (SELECT unnest(string_split('{FEATURE_COLUMNS}', ', ')) AS feature)
)
SELECT p.position, c.feature, avg(c.v) AS mean,
  CASE WHEN stddev_pop(c.v) IS NULL OR stddev_pop(c.v) = 0 THEN 1.0 ELSE stddev_pop(c.v) END AS scale,
  count(c.v) AS rows
FROM cells c JOIN positions p USING (feature) GROUP BY p.position, c.feature
"""

FEATURE_NULL_PROFILE = """
SELECT 'x_train' AS table_name, column_name, count(*) AS rows,
  count(*) - count(v) AS nulls, (count(*) - count(v)) / count(*) AS share
FROM (SELECT CAST(idx AS BIGINT) AS idx, * EXCLUDE (idx) FROM x_train)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'x_test', column_name, count(*), count(*) - count(v), (count(*) - count(v)) / count(*)
FROM (SELECT CAST(idx AS BIGINT) AS idx, * EXCLUDE (idx) FROM x_test)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
"""

CHECK_MODEL_TABLES = """
WITH n AS (SELECT * FROM tree_nodes),
problems AS (
  SELECT model_id, tree, node, 'duplicate_node' AS problem FROM n
  GROUP BY model_id, tree, node HAVING count(*) > 1
  UNION ALL
  SELECT c.model_id, c.tree, c.node, 'dangling_child' FROM (
    SELECT model_id, tree, node, left_child AS child FROM n WHERE left_child IS NOT NULL
    UNION ALL
    SELECT model_id, tree, node, right_child FROM n WHERE right_child IS NOT NULL) c
  WHERE NOT EXISTS (SELECT 1 FROM n m WHERE m.model_id = c.model_id AND m.tree = c.tree
                    AND m.node = c.child)
  UNION ALL
  SELECT model_id, tree, node, 'unknown_feature' FROM n
  WHERE feature IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM model_inputs i WHERE i.model_id = n.model_id AND i.feature = n.feature)
  UNION ALL
  SELECT model_id, tree, node, 'bad_split' FROM n WHERE feature IS NOT NULL AND (
    threshold IS NULL OR left_child IS NULL OR right_child IS NULL OR missing_left IS NULL)
  UNION ALL
  SELECT model_id, tree, node, 'bad_leaf' FROM n
  WHERE (feature IS NULL AND leaf IS NULL) OR (feature IS NOT NULL AND leaf IS NOT NULL)
  UNION ALL
  SELECT model_id, tree, NULL, 'no_root' FROM n GROUP BY model_id, tree
  HAVING sum(CASE WHEN node = 0 THEN 1 ELSE 0 END) = 0
  UNION ALL
  SELECT model_id, NULL, NULL, 'bad_comparison' FROM models
  WHERE comparison IS NULL OR comparison NOT IN ('<', '<=')
  UNION ALL
  SELECT model_id, NULL, NULL, 'no_inputs' FROM models m
  WHERE NOT EXISTS (SELECT 1 FROM model_inputs i WHERE i.model_id = m.model_id)
  UNION ALL
  SELECT model_id, NULL, NULL, 'no_trees' FROM models m
  WHERE NOT EXISTS (SELECT 1 FROM tree_nodes t WHERE t.model_id = m.model_id)
)
SELECT DISTINCT CAST(model_id AS INTEGER) AS model_id, CAST(tree AS INTEGER) AS tree,
  CAST(node AS INTEGER) AS node, problem FROM problems
"""

# Experiments.
EXPOSED = """
exposure_rows AS (
  SELECT DISTINCT exposure_id, token, uuid, lower(trim(arm)) AS arm, exposed_ts FROM exposures
),
known AS (SELECT * FROM exposure_rows WHERE arm IN ('control', 'treatment')),
membership AS (
  SELECT token, uuid, count(DISTINCT arm) AS arms, min(arm) AS arm,
    min(exposed_ts) AS first_exposed_ts,
    sum(CASE WHEN arm = 'control' THEN 1 ELSE 0 END) AS control_exposures,
    sum(CASE WHEN arm = 'treatment' THEN 1 ELSE 0 END) AS treatment_exposures
  FROM known GROUP BY token, uuid
),
kept AS (SELECT token, uuid, arm, first_exposed_ts FROM membership WHERE arms = 1),
paid AS (SELECT DISTINCT * FROM purchases WHERE amount IS NOT NULL),
outcomes AS (
  SELECT k.token, k.uuid, k.arm, k.first_exposed_ts,
    CAST(COALESCE(sum(p.amount), 0) AS DECIMAL(22, 2)) AS spend, count(p.purchase_id) AS purchases
  FROM kept k LEFT JOIN paid p ON p.uuid = k.uuid AND p.ts >= k.first_exposed_ts
  GROUP BY k.token, k.uuid, k.arm, k.first_exposed_ts
)
"""

SPEND_PER_EXPOSED_USER = "WITH " + EXPOSED + """
SELECT token, uuid, arm, first_exposed_ts, spend, purchases FROM outcomes
"""

ARM_CONTAMINATION = "WITH " + EXPOSED + """
SELECT token, uuid, control_exposures, treatment_exposures FROM membership WHERE arms = 2
"""

CLEAN_PURCHASES = """
SELECT DISTINCT purchase_id, uuid, ts, amount, category, ingested_ts FROM purchases
WHERE amount IS NOT NULL
"""

# One-sided normal quantiles for alpha 0.05 and power 0.8.
Z_ALPHA = 1.6448536269514722
Z_BETA = 0.8416212335729143

SAMPLE_SIZE_PER_ARM = "WITH " + EXPOSED + f"""
SELECT token, stddev_samp(CAST(spend AS DOUBLE)) AS sigma,
  2 * var_samp(CAST(spend AS DOUBLE)) * ({Z_ALPHA} + {Z_BETA}) ^ 2 / 0.7 ^ 2 AS n_exact,
  CAST(ceil(2 * var_samp(CAST(spend AS DOUBLE)) * ({Z_ALPHA} + {Z_BETA}) ^ 2 / 0.7 ^ 2) AS BIGINT)
    AS sample_size
FROM outcomes WHERE arm = 'control' GROUP BY token HAVING count(*) >= 2
"""

ARM_STATS = EXPOSED + """,
stats AS (
  SELECT t.token,
    count(CASE WHEN o.arm = 'control' THEN 1 END) AS n_control,
    count(CASE WHEN o.arm = 'treatment' THEN 1 END) AS n_treatment,
    avg(CASE WHEN o.arm = 'control' THEN CAST(o.spend AS DOUBLE) END) AS mean_control,
    avg(CASE WHEN o.arm = 'treatment' THEN CAST(o.spend AS DOUBLE) END) AS mean_treatment,
    var_samp(CASE WHEN o.arm = 'control' THEN CAST(o.spend AS DOUBLE) END) AS var_control,
    var_samp(CASE WHEN o.arm = 'treatment' THEN CAST(o.spend AS DOUBLE) END) AS var_treatment
  FROM (SELECT DISTINCT token FROM exposures) t LEFT JOIN outcomes o USING (token)
  GROUP BY t.token
),
tested AS (
  SELECT *, mean_treatment - mean_control AS uplift,
    CASE WHEN n_control >= 2 AND n_treatment >= 2 THEN (mean_treatment - mean_control)
      / sqrt(var_treatment / n_treatment + var_control / n_control) END AS z
  FROM stats
)
"""

EXPERIMENT_VERDICT = "WITH " + ARM_STATS + f"""
SELECT token, n_control, n_treatment, uplift, z,
  CASE WHEN z > {Z_ALPHA} AND n_control >= 5678 AND n_treatment >= 5678 THEN 1 ELSE 0 END AS success
FROM tested
"""

EXPERIMENT_READOUT = "WITH " + ARM_STATS + f"""
SELECT token, n_control, n_treatment, mean_control, mean_treatment, uplift, z,
  CAST(5678 AS BIGINT) AS required_n,
  CASE WHEN z > {Z_ALPHA} AND n_control >= 5678 AND n_treatment >= 5678 THEN 1 ELSE 0 END AS success
FROM tested
"""

# Decisions of the serving job: the pairs' feature maps walked through model 1.
SCORED_PAIRS = "WITH RECURSIVE " + FEATURE_MAPS + "," + _tree_walk(
    "scored_rows AS (SELECT row_number() OVER () AS rid, * FROM pairs)",
    """row_values AS (
  SELECT r.rid, f.feature, f.value AS v
  FROM scored_rows r JOIN pair_features f ON f.p_partition = r.p_partition AND f.p_offset = r.p_offset
)""", 1)

SERVE_DECISIONS_BACKFILL = SCORED_PAIRS + """
SELECT uuid, p_partition, p_offset, prediction AS value, CAST(NULL AS VARCHAR) AS token,
  '{"uuid":' || uuid || ',"value":' || prediction || ',"token":null}' AS message
FROM scores
"""

ENCODE_DECISIONS = SCORED_PAIRS + """
SELECT p_partition, p_offset,
  '{"uuid":' || uuid || ',"value":' || prediction || ',"token":null}' AS message
FROM scores
"""

LATEST_DECISION_PER_USER = SCORED_PAIRS + """
SELECT uuid, arg_max(prediction, rn) AS value, arg_max(paired_ts, rn) AS paired_ts, count(*) AS pairs
FROM scores GROUP BY uuid
"""

DECISION_RATE_BY_SEGMENT = SCORED_PAIRS + """,
segments AS (
  SELECT CAST(floor(p.age / 10) * 10 AS INTEGER) AS age_band,
    CASE WHEN p.man = 1 AND p.woman = 0 THEN 'man' WHEN p.man = 0 AND p.woman = 1 THEN 'woman'
         WHEN p.man = 1 AND p.woman = 1 THEN 'both' ELSE 'none' END AS gender,
    s.prediction
  FROM scores s JOIN profiles p ON p.kafka_partition = s.p_partition AND p.kafka_offset = s.p_offset
)
SELECT age_band, gender, count(*) AS decisions, CAST(sum(prediction) AS BIGINT) AS shown,
  sum(prediction) / count(*) AS rate
FROM segments GROUP BY age_band, gender
"""

DECISIONS_PER_DAY = SCORED_PAIRS + """
SELECT CAST(paired_ts AS DATE) AS day, count(*) AS decisions, CAST(sum(prediction) AS BIGINT) AS shown,
  sum(prediction) / count(*) AS rate
FROM scores GROUP BY CAST(paired_ts AS DATE)
"""

RETRY_DUPLICATE_RATE = """
WITH records AS (
  SELECT DISTINCT 'profile' AS topic, kafka_partition, kafka_offset, broker_ts, value FROM profile_messages
  UNION ALL
  SELECT DISTINCT 'history', kafka_partition, kafka_offset, broker_ts, value FROM history_messages
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY topic, value ORDER BY broker_ts, kafka_partition, kafka_offset) AS nth FROM records
)
SELECT topic, CAST(broker_ts AS DATE) AS day, count(*) AS records,
  count(*) FILTER (WHERE length(value) > 0 AND nth > 1) AS retries,
  count(*) FILTER (WHERE length(value) > 0 AND nth > 1) / count(*) AS rate
FROM numbered GROUP BY topic, CAST(broker_ts AS DATE)
"""

FEATURE_DRIFT_TRAIN_VS_LIVE = "WITH " + FEATURE_MAPS + "," + LABELLED.format(
    x="x_train", y="y_train") + f""",
train_cells AS (
  SELECT feature, v FROM (SELECT {FEATURE_COLUMNS} FROM labelled)
  UNPIVOT INCLUDE NULLS (v FOR feature IN ({FEATURE_COLUMNS}))
),
train AS (
  SELECT feature, avg(v) AS train_mean, stddev_pop(v) AS train_sd FROM train_cells GROUP BY feature
),
live AS (SELECT feature, avg(value) AS live_mean, count(*) AS live_rows FROM pair_features GROUP BY feature),
inputs AS (SELECT DISTINCT feature FROM model_inputs WHERE model_id = 1)
SELECT i.feature, t.train_mean, t.train_sd, l.live_mean, COALESCE(l.live_rows, 0) AS live_rows,
  CASE WHEN t.train_sd <> 0 AND COALESCE(l.live_rows, 0) > 0
       THEN (l.live_mean - t.train_mean) / t.train_sd END AS shift
FROM inputs i JOIN train t USING (feature) LEFT JOIN live l USING (feature)
"""

MODEL_SUMMARY = """
WITH RECURSIVE problems AS (SELECT * FROM (""" + CHECK_MODEL_TABLES + """) checked),
sound AS (SELECT * FROM models WHERE model_id NOT IN (SELECT model_id FROM problems)),
depths(model_id, tree, node, depth) AS (
  SELECT model_id, tree, node, 0 FROM tree_nodes WHERE node = 0
  UNION ALL
  SELECT t.model_id, t.tree, t.node, d.depth + 1
  FROM depths d JOIN tree_nodes p ON p.model_id = d.model_id AND p.tree = d.tree AND p.node = d.node
  JOIN tree_nodes t ON t.model_id = p.model_id AND t.tree = p.tree
    AND (t.node = p.left_child OR t.node = p.right_child)
  WHERE d.depth < 64
),
leaf_depth AS (
  SELECT d.model_id, max(d.depth) AS max_depth
  FROM depths d JOIN tree_nodes t ON t.model_id = d.model_id AND t.tree = d.tree AND t.node = d.node
  WHERE t.leaf IS NOT NULL GROUP BY d.model_id
)
SELECT s.model_id, s.kind, count(DISTINCT n.tree) AS trees, count(*) AS nodes, count(n.leaf) AS leaves,
  CAST(COALESCE(any_value(ld.max_depth), 0) AS INTEGER) AS max_depth,
  (SELECT count(*) FROM model_inputs i WHERE i.model_id = s.model_id) AS inputs,
  count(DISTINCT n.feature) AS used_inputs
FROM sound s JOIN tree_nodes n USING (model_id) LEFT JOIN leaf_depth ld USING (model_id)
GROUP BY s.model_id, s.kind
"""

DECISIONS_BY_EXPERIMENT_ARM = SCORED_PAIRS + "," + EXPOSED + """,
latest AS (SELECT uuid, arg_max(prediction, rn) AS value FROM scores GROUP BY uuid)
SELECT k.token, k.arm, count(*) AS shoppers, count(l.value) AS decided,
  count(*) FILTER (WHERE l.value = 1) AS shown,
  CASE WHEN count(l.value) > 0 THEN count(*) FILTER (WHERE l.value = 1) / count(l.value) END AS rate
FROM kept k LEFT JOIN latest l USING (uuid)
GROUP BY k.token, k.arm
"""

SCORE_DRIFT_BY_DAY = SCORED_PAIRS + """
SELECT CAST(paired_ts AS DATE) AS day, count(*) AS decisions, avg(margin) AS mean_margin,
  stddev_samp(margin) AS sd_margin, avg(prediction) AS shown_share
FROM scores GROUP BY CAST(paired_ts AS DATE)
"""

LATE_PURCHASE_SHARE = """
WITH unique_purchases AS (SELECT DISTINCT * FROM purchases)
SELECT CAST(ts AS DATE) AS day, count(*) AS purchases,
  count(*) FILTER (WHERE epoch_us(ingested_ts) - epoch_us(ts) > CAST(86400000000 AS BIGINT)) AS late,
  count(*) FILTER (WHERE epoch_us(ingested_ts) - epoch_us(ts) > CAST(86400000000 AS BIGINT)) / count(*)
    AS late_share
FROM unique_purchases GROUP BY CAST(ts AS DATE)
"""

ORACLES = {
    "decode_profiles": DECODE_PROFILES,
    "quarantine_bad_messages": QUARANTINE_BAD_MESSAGES,
    "ingest_message_archives": INGEST_MESSAGE_ARCHIVES,
    "dedupe_message_archive": DEDUPE_MESSAGE_ARCHIVE,
    "order_arrivals": ORDER_ARRIVALS,
    "pair_profiles_histories": PAIR_PROFILES_HISTORIES,
    "pending_unmatched": PENDING_UNMATCHED,
    "overwritten_records": OVERWRITTEN_RECORDS,
    "category_popularity": CATEGORY_POPULARITY,
    "unknown_categories": UNKNOWN_CATEGORIES,
    "align_model_inputs": ALIGN_MODEL_INPUTS,
    "missing_input_rate": MISSING_INPUT_RATE,
    "score_feature_table": SCORE_FEATURE_TABLE,
    "load_labelled_training_set": LOAD_LABELLED_TRAINING_SET,
    "confusion_matrix": CONFUSION_MATRIX,
    "class_report": CLASS_REPORT,
    "overall_report": OVERALL_REPORT,
    "log_loss": LOG_LOSS,
    "assign_cv_folds": ASSIGN_CV_FOLDS,
    "kfold_accuracy_fixed_model": KFOLD_ACCURACY_FIXED_MODEL,
    "label_balance": LABEL_BALANCE,
    "train_test_overlap": TRAIN_TEST_OVERLAP,
    "standardise_features": STANDARDISE_FEATURES,
    "feature_null_profile": FEATURE_NULL_PROFILE,
    "check_model_tables": CHECK_MODEL_TABLES,
    "spend_per_exposed_user": SPEND_PER_EXPOSED_USER,
    "arm_contamination": ARM_CONTAMINATION,
    "clean_purchases": CLEAN_PURCHASES,
    "sample_size_per_arm": SAMPLE_SIZE_PER_ARM,
    "experiment_verdict": EXPERIMENT_VERDICT,
    "experiment_readout": EXPERIMENT_READOUT,
    "serve_decisions_backfill": SERVE_DECISIONS_BACKFILL,
    "encode_decisions": ENCODE_DECISIONS,
    "latest_decision_per_user": LATEST_DECISION_PER_USER,
    "decision_rate_by_segment": DECISION_RATE_BY_SEGMENT,
    "decisions_per_day": DECISIONS_PER_DAY,
    "retry_duplicate_rate": RETRY_DUPLICATE_RATE,
    "feature_drift_train_vs_live": FEATURE_DRIFT_TRAIN_VS_LIVE,
    "model_summary": MODEL_SUMMARY,
    "decisions_by_experiment_arm": DECISIONS_BY_EXPERIMENT_ARM,
    "score_drift_by_day": SCORE_DRIFT_BY_DAY,
    "late_purchase_share": LATE_PURCHASE_SHARE,
}


def all_sql() -> dict[str, str]:
    return dict(ORACLES)
