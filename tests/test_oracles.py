"""Each job with an SQL statement of its result equals DuckDB's answer on the same tables."""

import pytest

from ashgrid import jobs
from ashgrid.operators import cleaning, importance, metrics, patches, profile, resample, samples, search_results, separation, splits
from tests.helpers import assert_same, duck_frame

CASES = {
    "load_samples": (jobs.load_samples, samples.LOAD_SAMPLES_SQL),
    "union_tagged": (jobs.union_tagged, samples.UNION_TAGGED_SQL),
    "normalize_labels": (jobs.normalize_labels, samples.NORMALIZE_LABELS_SQL),
    "filter_labels": (jobs.filter_labels, samples.FILTER_LABELS_SQL),
    "encode_ordinal": (jobs.encode_ordinal, samples.ENCODE_ORDINAL_SQL),
    "encode_alphabetical": (jobs.encode_alphabetical, samples.ENCODE_ALPHABETICAL_SQL),
    "binary_contrast": (jobs.binary_contrast, samples.BINARY_CONTRAST_SQL),
    "class_distribution": (jobs.class_distribution, profile.CLASS_DISTRIBUTION_SQL),
    "distribution_shift": (jobs.distribution_shift, profile.DISTRIBUTION_SHIFT_SQL),
    "group_class_crosstab": (jobs.group_class_crosstab, profile.GROUP_CLASS_CROSSTAB_SQL),
    "balanced_weights": (jobs.balanced_weights, profile.BALANCED_WEIGHTS_SQL),
    "missing_profile": (jobs.missing_profile, profile.MISSING_PROFILE_SQL),
    "impute_median": (jobs.impute_median, cleaning.IMPUTE_MEDIAN_SQL),
    "leave_group_out_folds": (jobs.leave_group_out_folds, splits.LEAVE_GROUP_OUT_FOLDS_SQL),
    "confusion_matrix": (jobs.confusion_matrix, metrics.CONFUSION_MATRIX_SQL),
    "pooled_scores": (jobs.pooled_scores, metrics.POOLED_SCORES_SQL),
    "run_pair_comparison": (jobs.run_pair_comparison, metrics.RUN_PAIR_COMPARISON_SQL),
    "class_metrics": (jobs.class_metrics, metrics.CLASS_METRICS_SQL),
    "per_group_metrics": (jobs.per_group_metrics, metrics.PER_GROUP_METRICS_SQL),
    "cost_weighted_loss": (jobs.cost_weighted_loss, metrics.COST_WEIGHTED_LOSS_SQL),
    "error_breakdown": (jobs.error_breakdown, metrics.ERROR_BREAKDOWN_SQL),
    "argmax_class": (jobs.argmax_class, metrics.ARGMAX_CLASS_SQL),
    "score_tiers": (jobs.score_tiers, metrics.SCORE_TIERS_SQL),
    "fold_summary": (jobs.fold_summary, search_results.FOLD_SUMMARY_SQL),
    "leaderboard": (jobs.leaderboard, search_results.LEADERBOARD_SQL),
    "rank_configurations": (jobs.rank_configurations, search_results.RANK_CONFIGURATIONS_SQL),
    "join_importances": (jobs.join_importances, importance.JOIN_IMPORTANCES_SQL),
    "average_rank": (jobs.average_rank, importance.AVERAGE_RANK_SQL),
    "consensus_score": (jobs.consensus_score, importance.CONSENSUS_SCORE_SQL),
    "category_summary": (jobs.category_summary, importance.CATEGORY_SUMMARY_SQL),
    "top_k_per_category": (jobs.top_k_per_category, importance.TOP_K_PER_CATEGORY_SQL),
    "nested_feature_sets": (jobs.nested_feature_sets, importance.NESTED_FEATURE_SETS_SQL),
    "write_feature_list": (jobs.write_feature_list, importance.WRITE_FEATURE_LIST_SQL),
    "categorize_features": (jobs.categorize_features, importance.CATEGORIZE_FEATURES_SQL),
    "join_display_names": (jobs.join_display_names, importance.JOIN_DISPLAY_NAMES_SQL),
    "cohens_d": (jobs.cohens_d, separation.COHENS_D_SQL),
    "ks_two_sample": (jobs.ks_two_sample, separation.KS_TWO_SAMPLE_SQL),
    "dataset_totals": (jobs.dataset_totals, patches.DATASET_TOTALS_SQL),
    "record_shard_validation": (jobs.record_shard_validation, patches.RECORD_SHARD_VALIDATION_SQL),
    "class_histogram": (jobs.class_histogram, separation.CLASS_HISTOGRAM_SQL),
    "overlap_coefficient": (jobs.overlap_coefficient, separation.OVERLAP_COEFFICIENT_SQL),
    "js_distance": (jobs.js_distance, separation.JS_DISTANCE_SQL),
    "confusion_normalized": (jobs.confusion_normalized, metrics.CONFUSION_NORMALIZED_SQL),
    "group_metric_summary": (jobs.group_metric_summary, metrics.GROUP_METRIC_SUMMARY_SQL),
    "score_histogram": (jobs.score_histogram, metrics.SCORE_HISTOGRAM_SQL),
    "score_box_stats": (jobs.score_box_stats, search_results.SCORE_BOX_STATS_SQL),
    "model_matrix": (jobs.model_matrix, cleaning.MODEL_MATRIX_SQL),
    "standardize": (jobs.standardize, cleaning.STANDARDIZE_SQL),
    "trim_percentiles": (jobs.trim_percentiles, cleaning.TRIM_PERCENTILES_SQL),
    "complete_cases": (jobs.complete_cases, cleaning.COMPLETE_CASES_SQL),
    "discover_features": (jobs.discover_features, samples.DISCOVER_FEATURES_SQL),
    "imputation_needs": (jobs.imputation_needs, importance.IMPUTATION_NEEDS_SQL),
    "class_separation_report": (jobs.class_separation_report, separation.CLASS_SEPARATION_REPORT_SQL),
    "separation_summary": (jobs.separation_summary, separation.SEPARATION_SUMMARY_SQL),
    "class_kde": (jobs.class_kde, separation.CLASS_KDE_SQL),
    "kde_overlap": (jobs.kde_overlap, separation.KDE_OVERLAP_SQL),
    "assemble_patch": (jobs.assemble_patch, patches.ASSEMBLE_PATCH_SQL),
    "normalize_patches": (jobs.normalize_patches, patches.NORMALIZE_PATCHES_SQL),
    "patch_features": (jobs.patch_features, patches.PATCH_FEATURES_SQL),
    "pixel_table": (jobs.pixel_table, patches.PIXEL_TABLE_SQL),
    "fold_model_matrix": (jobs.fold_model_matrix, search_results.FOLD_MODEL_MATRIX_SQL),
    "shard_quarantine": (jobs.shard_quarantine, patches.SHARD_QUARANTINE_SQL),
    "seeded_shuffle": (jobs.seeded_shuffle, splits.SEEDED_SHUFFLE_SQL),
    "stratified_split": (jobs.stratified_split, splits.STRATIFIED_SPLIT_SQL),
    "train_val_test_split": (jobs.train_val_test_split, splits.TRAIN_VAL_TEST_SPLIT_SQL),
    "stratified_kfold": (jobs.stratified_kfold, splits.STRATIFIED_KFOLD_SQL),
    "matched_downsample": (jobs.matched_downsample, splits.MATCHED_DOWNSAMPLE_SQL),
    "fold_class_weights": (jobs.fold_class_weights, splits.FOLD_CLASS_WEIGHTS_SQL),
    "classification_report": (jobs.classification_report, metrics.CLASSIFICATION_REPORT_SQL),
    "smote": (jobs.smote, resample.SMOTE_SQL),
    "borderline_smote": (jobs.borderline_smote, resample.BORDERLINE_SMOTE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(name, spark, sf001, duck):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), duck_frame(duck, sql))
