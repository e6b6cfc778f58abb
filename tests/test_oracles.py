"""Every exact query against its expected-result SQL, on the small scale and the odd tables."""

from __future__ import annotations

import pytest

from shelfwise.operators.scoring import ModelError
from shelfwise.plans import evaluation, experiments, oracles, serving
from tests.compare import assert_same, duckdb_frame

# Queries that score with stored model 1; they must refuse a model that fails its checks.
SCORING = {"score_feature_table", "confusion_matrix", "class_report", "overall_report",
           "log_loss", "kfold_accuracy_fixed_model", "serve_decisions_backfill",
           "encode_decisions", "latest_decision_per_user", "decision_rate_by_segment",
           "decisions_per_day", "decisions_by_experiment_arm", "score_drift_by_day"}

QUERIES = {
    "decode_profiles": serving.decode_profiles,
    "quarantine_bad_messages": serving.quarantine_bad_messages,
    "ingest_message_archives": serving.ingest_summary,
    "dedupe_message_archive": serving.dedupe_message_archive,
    "order_arrivals": serving.order_arrivals,
    "pair_profiles_histories": serving.pair_profiles_histories,
    "pending_unmatched": serving.pending_unmatched,
    "overwritten_records": serving.overwritten_records,
    "category_popularity": serving.category_popularity,
    "unknown_categories": serving.unknown_categories,
    "align_model_inputs": serving.align_model_inputs,
    "missing_input_rate": serving.missing_input_rate,
    "score_feature_table": evaluation.score_feature_table,
    "load_labelled_training_set": evaluation.load_labelled_training_set,
    "confusion_matrix": evaluation.confusion_matrix,
    "class_report": evaluation.class_report,
    "overall_report": evaluation.overall_report,
    "log_loss": evaluation.log_loss,
    "assign_cv_folds": evaluation.assign_cv_folds,
    "kfold_accuracy_fixed_model": evaluation.kfold_accuracy_fixed_model,
    "label_balance": evaluation.label_balance,
    "train_test_overlap": evaluation.train_test_overlap,
    "standardise_features": evaluation.standardise_features,
    "feature_null_profile": evaluation.feature_null_profile,
    "check_model_tables": evaluation.check_model_tables,
    "spend_per_exposed_user": experiments.spend_per_exposed_user,
    "arm_contamination": experiments.arm_contamination,
    "clean_purchases": experiments.clean_purchases,
    "sample_size_per_arm": experiments.sample_size_per_arm,
    "experiment_verdict": experiments.experiment_verdict,
    "experiment_readout": experiments.experiment_readout,
    "serve_decisions_backfill": serving.serve_decisions_backfill,
    "encode_decisions": serving.encode_decisions,
    "latest_decision_per_user": serving.latest_decision_per_user,
    "decision_rate_by_segment": serving.decision_rate_by_segment,
    "decisions_per_day": serving.decisions_per_day,
    "retry_duplicate_rate": serving.retry_duplicate_rate,
    "feature_drift_train_vs_live": evaluation.feature_drift_train_vs_live,
    "model_summary": evaluation.model_summary,
    "decisions_by_experiment_arm": experiments.decisions_by_experiment_arm,
    "score_drift_by_day": serving.score_drift_by_day,
    "late_purchase_share": experiments.late_purchase_share,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_query_matches_expected_sql(spark, request, folder, name):
    table_dir = request.getfixturevalue(folder)
    if name in SCORING:
        problems = duckdb_frame(table_dir, oracles.CHECK_MODEL_TABLES)
        if any(row[0] == 1 for row in problems.rows):
            with pytest.raises(ModelError):
                QUERIES[name](spark, table_dir).collect()
            return
    expected = duckdb_frame(table_dir, oracles.ORACLES[name])
    assert_same(QUERIES[name](spark, table_dir), expected)
