"""Expected output schema for each job."""

COUNT_FIELDS = "tp bigint, tn bigint, fp bigint, fn bigint"
RATIO_FIELDS = "bug_precision double, bug_recall double, f1 double, accuracy double"
SIZE_FIELDS = "train_rows bigint, test_rows bigint, test_bugs bigint"
FOLD_FIELDS = "cv_rows bigint, auc_fold0 double, auc_fold1 double, auc_fold2 double, mean_auc double, is_best boolean"

RESULT_SCHEMAS = {
    "approx_auc": (
        "corpus string, features string, test_rows bigint, test_bugs bigint, auc_estimate double, "
        "auc_margin_estimate double"
    ),
    "approx_frequent_terms": "label int, term string, count_estimate bigint, total_stems bigint",
    "approx_length_quantiles": "origin string, label int, pct int, documents bigint, stem_count int",
    "approx_vocabulary_size": "scope string, project string, documents bigint, stems bigint, distinct_estimate bigint",
    "area_under_pr": "corpus string, features string, test_bugs bigint, pr_area double, pr_area_margin double",
    "build_corpus": "issue_id string, origin string, classified string, summary string",
    "build_feature_tables": (
        "corpus string, side string, issue_id string, label int, term string, term_index int, term_count int, "
        "l1_weight double"
    ),
    "class_by_tracker_type": (
        "issue_type string, classified string, row_count bigint, share_of_type double, share_of_class double"
    ),
    "class_counts": "corpus string, classified string, row_count bigint, share double",
    "classify_csv_files": (
        f"train_rows bigint, test_rows bigint, vocabulary_size bigint, {COUNT_FIELDS}, {RATIO_FIELDS}, auc double, "
        "auc_margin double"
    ),
    "classify_issue_categories": "classified string, predicted string, documents bigint",
    "clean_summaries": "issue_id string, cleaned string",
    "cleaning_step_effects": "step_no int, step string, changed_summaries bigint, removed_chars bigint",
    "collapse_labels": "issue_id string, classified string, binary_class string, label int",
    "compare_models": (
        f"corpus string, model string, features string, {SIZE_FIELDS}, {COUNT_FIELDS}, {RATIO_FIELDS}, auc_margin double, place int"
    ),
    "conflicting_labels": "issue_id string, bug_rows bigint, nug_rows bigint, origins string",
    "corpus_from_csv_files": "issue_id string, origin string, classified string, summary string",
    "cross_project_evaluation": (
        f"project string, train_rows bigint, vocabulary_size bigint, {COUNT_FIELDS}, {RATIO_FIELDS}, auc_margin double"
    ),
    "cut_title_summaries": (
        "fetch_id bigint, summary string, legacy_summary string, has_tag boolean, has_marker boolean"
    ),
    "drop_unseen_tokens": "corpus string, issue_id string, stems string, dropped int",
    "evaluate_linear_svm": f"corpus string, features string, {SIZE_FIELDS}, {COUNT_FIELDS}, {RATIO_FIELDS}, auc double",
    "evaluate_naive_bayes": (
        f"corpus string, features string, train_rows bigint, {COUNT_FIELDS}, {RATIO_FIELDS}, auc double, auc_margin double"
    ),
    "evaluate_random_forest": (
        f"corpus string, features string, num_trees int, max_depth int, max_bins int, {SIZE_FIELDS}, {COUNT_FIELDS}, {RATIO_FIELDS}, "
        "auc double"
    ),
    "expand_issue_ranges": "issue_id string, url string, range_count bigint",
    "extract_page_titles": "fetch_id bigint, title_no int, title string",
    "fit_vocabulary": "corpus string, term string, term_index int, doc_count bigint, total_count bigint",
    "forest_term_importance": "term string, term_index int, doc_count bigint, importance double",
    "hand_label_runs": "project string, first_no bigint, last_no bigint, issues bigint",
    "harvest_coverage": (
        "project string, issues bigint, ok_pages bigint, empty_pages bigint, error_pages bigint, "
        "missing_pages bigint, with_summary bigint"
    ),
    "harvest_labelled_summaries": "issue_id string, summary string",
    "harvest_new_issues": "range_id bigint, row_index bigint, issue_id string, summary string",
    "incomplete_hand_labels": "issue_id string, summary string, classified string, missing string",
    "label_with_tuned_winner": (
        "issue_id string, summary string, bayes_margin double, forest_probability double, svm_margin double, "
        "bayes_f1 double, forest_f1 double, svm_f1 double, chosen_model string, suggested string"
    ),
    "linear_svm_predictions": "issue_id string, label int, margin double, prediction int",
    "load_csv_uploads": (
        "upload_id bigint, kind string, row_index string, issue_id string, summary string, classified string, "
        "issue_type string"
    ),
    "lookup_issue_pages": "issue_id string, page_status string, fetch_id bigint, html_chars int",
    "merge_harvested_summaries": "issue_id string, summary string, action string",
    "merge_label_uploads": "issue_id string, classified string, issue_type string, upload_id bigint, action string",
    "metrics_by_project": f"project string, {COUNT_FIELDS}, {RATIO_FIELDS}, auc_margin double",
    "misdirected_pages": "issue_id string, fetch_id bigint, title string, shown_id string",
    "misfiled_issues": "issue_id string, classified string, issue_type string, outcome string",
    "model_agreement": "label int, bayes_prediction int, forest_prediction int, svm_prediction int, documents bigint",
    "most_telling_terms": "corpus string, direction string, place int, term string, log_odds double, doc_count bigint",
    "naive_bayes_predictions": "issue_id string, label int, score_bug double, score_nug double, prediction int",
    "naive_bayes_weights": (
        "corpus string, features string, term string, log_weight_bug double, log_weight_nug double, "
        "log_prior_bug double, log_prior_nug double"
    ),
    "normalization_effect": (
        "corpus string, label int, both_right bigint, only_counts_right bigint, only_l1_right bigint, "
        "both_wrong bigint"
    ),
    "old_model_on_hand_labels": f"features string, train_rows bigint, {COUNT_FIELDS}, {RATIO_FIELDS}, auc_margin double",
    "preprocess_corpus": "issue_id string, origin string, classified string, stems string, stem_count int",
    "preprocessing_funnel": (
        "origin string, label int, documents bigint, null_summaries bigint, tokens bigint, words bigint, "
        "stems bigint, empty_documents bigint"
    ),
    "preview_corpus": "corpus string, row_no int, issue_id string, classified string, summary string, stems string",
    "random_forest_predictions": "issue_id string, label int, bug_probability double, prediction int",
    "random_split_rows": "issue_id string, summary string, side string",
    "reconcile_labels_and_summaries": (
        "project string, label_rows bigint, summary_rows bigint, matched_ids bigint, label_only_ids bigint, "
        "summary_only_ids bigint, joined_rows bigint"
    ),
    "remove_stop_words": "issue_id string, words string, removed int",
    "resume_grid_search": (
        "candidate int, fold int, smoothing double, train_rows bigint, held_out_rows bigint, auc double"
    ),
    "resume_harvest": "issue_id string, url string, attempts bigint, last_status int, last_fetched_at timestamp",
    "retrain_from_crawl": (
        f"model string, train_rows bigint, vocabulary_size bigint, {COUNT_FIELDS}, {RATIO_FIELDS}, auc double, auc_margin double"
    ),
    "roc_curve": (
        "threshold decimal(18,6), tp bigint, fp bigint, bug_recall double, fp_rate double, bug_precision double, "
        "f1 double"
    ),
    "run_study_from_files": (
        f"model string, setting string, corpus string, features string, {SIZE_FIELDS}, {COUNT_FIELDS}, {RATIO_FIELDS}, auc double"
    ),
    "score_calibration": "band int, documents bigint, mean_probability double, bug_share double",
    "score_new_issues": (
        "issue_id string, summary string, known_stems int, score_bug double, score_nug double, suggested string"
    ),
    "split_corpus": "corpus string, issue_id string, side string, tuning_side string, fold int",
    "stem_terms": "word string, stem string, kept boolean, occurrences bigint",
    "stream_classify_pages": "fetch_id bigint, issue_id string, score_bug double, score_nug double, prediction int",
    "stream_fetch_outcomes": (
        "hour_start timestamp, ok_fetches bigint, empty_fetches bigint, error_fetches bigint, late_fetches bigint"
    ),
    "stream_hand_label_files": "project string, classified string, row_count bigint",
    "stream_join_labels": "issue_id string, classified string, summary string",
    "stream_model_metrics": f"project string, {COUNT_FIELDS}, {RATIO_FIELDS}",
    "stream_page_summaries": "issue_id string, fetch_id bigint, fetched_at timestamp, summary string",
    "stream_vocabulary": "term string, doc_count bigint, total_count bigint",
    "strip_issue_tags": "issue_id string, greedy string, each_tag string, id_tags_only string",
    "suspect_hand_labels": "issue_id string, summary string, classified string, margin double, row_count bigint",
    "svm_converged_weights": (
        "term string, term_index int, weight double, intercept double, objective double, iterations int"
    ),
    "svm_training_curve": (
        "max_iter int, train_rows bigint, iterations int, objective double, hinge_loss double, test_auc double"
    ),
    "table_shapes": "table_name string, row_count bigint, column_count int, distinct_ids bigint",
    "tokenize_summaries": "issue_id string, token_no int, token string",
    "top_terms_per_project": "project string, label int, place int, term string, total_count bigint, doc_count bigint",
    "tracker_type_metrics": f"scope string, project string, {COUNT_FIELDS}, {RATIO_FIELDS}",
    "tune_by_metric_and_folds": (
        "metric string, folds int, candidate int, smoothing double, mean_score double, is_best boolean, "
        "check_score double"
    ),
    "tune_linear_svm": f"candidate int, reg_param double, max_iter int, {FOLD_FIELDS}, test_auc double, {RATIO_FIELDS}",
    "tune_naive_bayes": (
        f"candidate int, smoothing double, mean_auc double, is_best boolean, check_auc double, {RATIO_FIELDS}"
    ),
    "tune_random_forest": f"num_trees int, max_depth int, max_bins int, {FOLD_FIELDS}, check_auc double",
    "unseen_terms": "corpus string, term string, test_docs bigint, train_docs bigint",
    "update_model_statistics": (
        "term string, doc_count bigint, bug_count bigint, nug_count bigint, action string, newly_eligible boolean"
    ),
    "validate_csv_uploads": (
        "upload_id bigint, verdict string, records bigint, short_records bigint, long_records bigint, "
        "missing_ids bigint, repeated_ids bigint"
    ),
    "vocabulary_coverage": (
        "corpus string, side string, project string, documents bigint, stems bigint, known_stems bigint, "
        "coverage double, termless_documents bigint"
    ),
    "vocabulary_threshold_sweep": (
        f"min_df int, max_df_percent int, vocabulary_size bigint, {COUNT_FIELDS}, f1 double, accuracy double, "
        "auc_margin double"
    ),
    "worst_errors": "outcome string, place int, issue_id string, summary string, margin double",
    "write_summary_csv": "row_index bigint, issue_id string, summary string",
}
