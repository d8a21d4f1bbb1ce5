"""End-to-end jobs over the credit tables; each takes ``(spark, data_dir)``.

``jobs()`` names every job for launchers such as ``python -m tabrisk``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name."""
    from tabrisk.plans import applicants, audits, cleaning, credit_model, decisions, streams, uploads

    return {
        "applicant_table_shape": applicants.applicant_table_shape,
        "applicant_numeric_summary": applicants.applicant_numeric_summary,
        "applicant_missing_counts": applicants.applicant_missing_counts,
        "applicant_label_distribution": applicants.applicant_label_distribution,
        "applicant_feature_projection": applicants.applicant_feature_projection,
        "applicant_age_band": applicants.applicant_age_band,
        "employment_points": applicants.applicant_employment_points,
        "applicant_latent_score": applicants.applicant_latent_score,
        "median_split_label": applicants.median_split_label,
        "applicant_preview": applicants.applicant_preview,
        "profile_applicants": applicants.profile_applicants,
        "label_rate_by_broker": applicants.label_rate_by_broker,
        "numeric_summary_by_label": applicants.numeric_summary_by_label,
        "missing_counts_by_channel": applicants.missing_counts_by_channel,
        "label_rate_by_age_band": applicants.label_rate_by_age_band,
        "application_corrections": applicants.application_corrections,
        "current_applications": streams.current_applications,
        "decision_auc": decisions.decision_auc,
        "decision_auc_binned": decisions.decision_auc_binned,
        "decision_auc_grade": decisions.decision_auc_grade,
        "decision_accuracy": decisions.decision_accuracy,
        "decision_weighted_precision": decisions.decision_weighted_precision,
        "decision_weighted_recall": decisions.decision_weighted_recall,
        "decision_weighted_f1": decisions.decision_weighted_f1,
        "decision_confusion_counts": decisions.decision_confusion_counts,
        "decision_confusion_matrix": decisions.decision_confusion_matrix,
        "decision_metrics_summary": decisions.decision_metrics_summary,
        "decision_positive_probability": decisions.decision_positive_probability,
        "decisions_of_class": decisions.decisions_of_class,
        "decision_preview": decisions.decision_preview,
        "decision_roc_curve": decisions.decision_roc_curve,
        "decision_curve_auc": decisions.decision_curve_auc,
        "decision_score_histogram": decisions.decision_score_histogram,
        "monthly_auc_by_version": decisions.monthly_auc_by_version,
        "auc_by_channel": decisions.auc_by_channel,
        "auc_by_broker_tier": decisions.auc_by_broker_tier,
        "champion_challenger_comparison": decisions.champion_challenger_comparison,
        "decision_calibration": decisions.decision_calibration,
        "score_stability_by_month": decisions.score_stability_by_month,
        "decision_day_counts": decisions.decision_day_counts,
        "train_test_assignment": credit_model.train_test_assignment,
        "train_credit_model": credit_model.train_credit_model,
        "category_index_codes": credit_model.category_index_codes,
        "request_category_codes": credit_model.request_category_codes,
        "feature_vector_assembly": credit_model.feature_vector_assembly,
        "unscorable_requests": credit_model.unscorable_requests,
        "feature_scale_factors": credit_model.feature_scale_factors,
        "scaled_features": credit_model.scaled_features,
        "score_holdout_rows": credit_model.score_holdout_rows,
        "holdout_roc_curve": credit_model.holdout_roc_curve,
        "holdout_score_histogram": credit_model.holdout_score_histogram,
        "holdout_confusion_matrix": credit_model.holdout_confusion_matrix,
        "evaluate_holdout": credit_model.evaluate_holdout,
        "feature_importance_ranking": credit_model.feature_importance_ranking,
        "model_reload_consistency": credit_model.model_reload_consistency,
        "score_new_applicants": credit_model.score_new_applicants,
        "scored_requests_by_channel": credit_model.scored_requests_by_channel,
        "request_feature_drift": credit_model.request_feature_drift,
        "tune_credit_model": credit_model.tune_credit_model,
        "cross_validation_fold_auc": credit_model.cross_validation_fold_auc,
        "tuned_holdout_auc": credit_model.tuned_holdout_auc,
        "model_evaluation_report": credit_model.model_evaluation_report,
        "ingest_upload_csv": uploads.ingest_upload_csv,
        "upload_quarantine": uploads.upload_quarantine,
        "upload_quality_by_broker": uploads.upload_quality_by_broker,
        "train_on_uploaded_applicants": uploads.train_on_uploaded_applicants,
        "csv_round_trip": uploads.csv_round_trip,
        "streaming_decision_monitor": streams.streaming_decision_monitor,
        "streaming_intake_counts": streams.streaming_intake_counts,
        "stream_score_requests": streams.stream_score_requests,
        "approval_fairness_by_age": audits.approval_fairness_by_age,
        "model_replacement_impact": audits.model_replacement_impact,
        "score_request_outcomes": audits.score_request_outcomes,
        "decline_reasons": audits.decline_reasons,
        "feature_information_value": audits.feature_information_value,
        "walk_forward_validation": audits.walk_forward_validation,
        "clean_applicant_table": cleaning.clean_applicant_table,
        "stream_outcome_matching": streams.stream_outcome_matching,
    }
