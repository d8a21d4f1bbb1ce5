"""Each job equals its reference SQL, run by DuckDB over the same Parquet tables."""

import duckdb
import pytest

from tabrisk.plans import (
    applicants,
    applicants_sql,
    audits,
    audits_sql,
    cleaning,
    credit_model,
    credit_model_sql,
    decisions,
    decisions_sql,
    streams,
)
from tests.conftest import assert_rows_close

TABLES = ("applications", "decisions", "brokers", "score_requests")

CASES = {
    "current_applications": (streams.current_applications, applicants_sql.CURRENT_APPLICATIONS),
    "current_applications_batch": (applicants.current_applications_batch, applicants_sql.CURRENT_APPLICATIONS),
    "approval_fairness_by_age": (audits.approval_fairness_by_age, audits_sql.APPROVAL_FAIRNESS_BY_AGE),
    "feature_information_value": (audits.feature_information_value, audits_sql.FEATURE_INFORMATION_VALUE),
    "clean_applicant_table": (cleaning.clean_applicant_table, audits_sql.CLEAN_APPLICANT_TABLE),
    "stream_outcome_matching": (streams.stream_outcome_matching, audits_sql.MATCHED_OUTCOMES),
    "applicant_label_distribution": (applicants.applicant_label_distribution,
                                     applicants_sql.APPLICANT_LABEL_DISTRIBUTION),
    "applicant_numeric_summary": (applicants.applicant_numeric_summary,
                                  applicants_sql.APPLICANT_NUMERIC_SUMMARY),
    "applicant_missing_counts": (applicants.applicant_missing_counts,
                                 applicants_sql.APPLICANT_MISSING_COUNTS),
    "applicant_feature_projection": (applicants.applicant_feature_projection,
                                     applicants_sql.APPLICANT_FEATURE_PROJECTION),
    "applicant_age_band": (applicants.applicant_age_band, applicants_sql.APPLICANT_AGE_BAND),
    "employment_points": (applicants.applicant_employment_points, applicants_sql.EMPLOYMENT_POINTS),
    "applicant_latent_score": (applicants.applicant_latent_score, applicants_sql.APPLICANT_LATENT_SCORE),
    "median_split_label": (applicants.median_split_label, applicants_sql.MEDIAN_SPLIT_LABEL),
    "applicant_preview": (applicants.applicant_preview, applicants_sql.APPLICANT_PREVIEW),
    "label_rate_by_broker": (applicants.label_rate_by_broker, applicants_sql.LABEL_RATE_BY_BROKER),
    "numeric_summary_by_label": (applicants.numeric_summary_by_label,
                                 applicants_sql.NUMERIC_SUMMARY_BY_LABEL),
    "missing_counts_by_channel": (applicants.missing_counts_by_channel,
                                  applicants_sql.MISSING_COUNTS_BY_CHANNEL),
    "label_rate_by_age_band": (applicants.label_rate_by_age_band, applicants_sql.LABEL_RATE_BY_AGE_BAND),
    "profile_applicants": (applicants.profile_applicants, applicants_sql.PROFILE_APPLICANTS),
    "train_test_assignment": (credit_model.train_test_assignment, applicants_sql.TRAIN_TEST_ASSIGNMENT),
    "category_index_codes": (credit_model.category_index_codes, credit_model_sql.CATEGORY_INDEX_CODES),
    "request_category_codes": (credit_model.request_category_codes,
                               credit_model_sql.REQUEST_CATEGORY_CODES),
    "feature_vector_assembly": (credit_model.feature_vector_assembly,
                                credit_model_sql.FEATURE_VECTOR_ASSEMBLY),
    "feature_scale_factors": (credit_model.feature_scale_factors, credit_model_sql.FEATURE_SCALE_FACTORS),
    "scaled_features": (credit_model.scaled_features, credit_model_sql.SCALED_FEATURES),
    "unscorable_requests": (credit_model.unscorable_requests, credit_model_sql.UNSCORABLE_REQUESTS),
    "decision_auc": (decisions.decision_auc, decisions_sql.DECISION_AUC),
    "decision_auc_grade": (decisions.decision_auc_grade, decisions_sql.DECISION_AUC_GRADE),
    "monthly_auc_by_version": (decisions.monthly_auc_by_version, decisions_sql.MONTHLY_AUC_BY_VERSION),
    "auc_by_channel": (decisions.auc_by_channel, decisions_sql.AUC_BY_CHANNEL),
    "auc_by_broker_tier": (decisions.auc_by_broker_tier, decisions_sql.AUC_BY_BROKER_TIER),
    "decision_accuracy": (decisions.decision_accuracy, decisions_sql.DECISION_ACCURACY),
    "decision_weighted_precision": (decisions.decision_weighted_precision,
                                    decisions_sql.DECISION_WEIGHTED_PRECISION),
    "decision_weighted_recall": (decisions.decision_weighted_recall,
                                 decisions_sql.DECISION_WEIGHTED_RECALL),
    "decision_weighted_f1": (decisions.decision_weighted_f1, decisions_sql.DECISION_WEIGHTED_F1),
    "decision_metrics_summary": (decisions.decision_metrics_summary,
                                 decisions_sql.DECISION_METRICS_SUMMARY),
    "decision_confusion_counts": (decisions.decision_confusion_counts,
                                  decisions_sql.DECISION_CONFUSION_COUNTS),
    "decision_confusion_matrix": (decisions.decision_confusion_matrix,
                                  decisions_sql.DECISION_CONFUSION_MATRIX),
    "decision_positive_probability": (decisions.decision_positive_probability,
                                      decisions_sql.DECISION_POSITIVE_PROBABILITY),
    "decisions_of_class": (decisions.decisions_of_class, decisions_sql.DECISIONS_OF_CLASS),
    "decision_preview": (decisions.decision_preview, decisions_sql.DECISION_PREVIEW),
    "decision_roc_curve": (decisions.decision_roc_curve, decisions_sql.DECISION_ROC_CURVE),
    "decision_curve_auc": (decisions.decision_curve_auc, decisions_sql.DECISION_CURVE_AUC),
    "decision_score_histogram": (decisions.decision_score_histogram,
                                 decisions_sql.DECISION_SCORE_HISTOGRAM),
    "champion_challenger_comparison": (decisions.champion_challenger_comparison,
                                       decisions_sql.CHAMPION_CHALLENGER_COMPARISON),
    "decision_day_counts": (decisions.decision_day_counts, decisions_sql.DECISION_DAY_COUNTS),
    "decision_calibration": (decisions.decision_calibration, decisions_sql.DECISION_CALIBRATION),
    "application_corrections": (applicants.application_corrections,
                                applicants_sql.APPLICATION_CORRECTIONS),
    "request_feature_drift": (credit_model.request_feature_drift, credit_model_sql.REQUEST_FEATURE_DRIFT),
    "streaming_decision_monitor": (streams.streaming_decision_monitor, decisions_sql.DECISION_DAY_COUNTS),
    "streaming_intake_counts": (streams.streaming_intake_counts, decisions_sql.INTAKE_COUNTS),
    "score_stability_by_month": (decisions.score_stability_by_month,
                                 decisions_sql.SCORE_STABILITY_BY_MONTH),
}


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    d = f"{data_root}/{request.param}"
    return d, duck(d)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, dataset, name):
    data_dir, con = dataset
    job, sql = CASES[name]
    df = job(spark, data_dir)
    expected = con.execute(sql).fetchall()
    assert_rows_close([tuple(r) for r in df.collect()], expected)


def test_binned_auc_close_to_exact(spark, dataset):
    data_dir, _ = dataset
    exact = {r.model_version: r.auc for r in decisions.decision_auc(spark, data_dir).collect()}
    binned = decisions.decision_auc_binned(spark, data_dir).collect()
    assert {r.model_version for r in binned} == set(exact)
    for r in binned:
        assert abs(r.auc - exact[r.model_version]) <= 1e-3


def test_streamed_scores_equal_batch_scores(spark, dataset):
    data_dir, _ = dataset
    streamed = streams.stream_score_requests(spark, data_dir).collect()
    batch = credit_model.score_new_applicants(spark, data_dir).collect()
    assert len({r.request_id for r in streamed}) == len(streamed)
    assert_rows_close([tuple(r) for r in streamed], [tuple(r) for r in batch])
