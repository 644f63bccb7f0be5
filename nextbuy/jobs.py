"""Registry of all jobs, in workflow order: prepare, explore, train, score, monitor, update."""

from nextbuy.plans.behaviour import brands, labels, visits
from nextbuy.plans.evaluation import audiences, run_metrics, score_quality
from nextbuy.plans.features import diagnostics, encoding
from nextbuy.plans.maintenance import updates
from nextbuy.plans.preparation import dataset, extract, hand_over, inspection
from nextbuy.plans.scoring import stored_model
from nextbuy.plans.training import classifier, customers, end_to_end, selection
from nextbuy.plans.training.hand_over import split_train_evaluate_csv
from nextbuy.streaming import purchases, retraining, scores

JOBS = (
    inspection.table_inventory,
    inspection.source_quality_report,
    inspection.dataset_funnel,
    extract.purchase_extract,
    extract.extract_preview,
    extract.purchase_counts,
    extract.recurrent_purchases,
    extract.purchase_sequences,
    extract.purchase_sequence_segments,
    extract.last_purchase_label,
    dataset.build_training_dataset,
    dataset.compact_training_dataset,
    dataset.prepare_split_files,
    hand_over.parse_dataset_csv,
    hand_over.split_dataset_csv,
    hand_over.examples_csv_round_trip,
    encoding.split_class_weights,
    encoding.history_tokens,
    encoding.token_dictionary,
    encoding.encoded_feature_sets,
    encoding.category_target_encoding,
    encoding.approx_frequent_tokens,
    diagnostics.token_target_lift,
    diagnostics.unseen_value_coverage,
    diagnostics.split_balance_report,
    diagnostics.target_rate_by_segment,
    labels.point_in_time_dataset,
    labels.rolling_purchase_labels,
    labels.next_order_labels,
    labels.label_leakage_audit,
    labels.history_price_features,
    brands.brand_transitions,
    brands.target_reach_probability,
    brands.favourite_brand_baseline,
    brands.approx_brand_buyers,
    visits.time_to_next_purchase,
    classifier.train_and_save_model,
    classifier.train_with_target_statistics,
    classifier.train_on_files,
    split_train_evaluate_csv,
    end_to_end.end_to_end_training_run,
    customers.train_and_score_customers,
    customers.out_of_time_validation,
    customers.next_brand_model,
    selection.cross_validated_scores,
    selection.tune_boosting_settings,
    selection.logistic_baseline,
    stored_model.evaluate_saved_model,
    stored_model.evaluate_on_file,
    stored_model.saved_model_predictions,
    stored_model.score_customers_saved_model,
    stored_model.backfill_score_history,
    stored_model.saved_model_learning_curve,
    stored_model.best_round_truncation,
    stored_model.feature_ablation_auc,
    stored_model.score_attributions,
    stored_model.feature_importance,
    run_metrics.log_run_metrics,
    score_quality.confusion_metrics,
    score_quality.roc_auc_by_model,
    score_quality.segment_auc,
    score_quality.approx_roc_auc,
    score_quality.auc_confidence_interval,
    score_quality.log_loss_by_model,
    score_quality.threshold_curve,
    score_quality.best_f1_threshold,
    score_quality.gains_by_decile,
    score_quality.calibration_bins,
    score_quality.isotonic_score_calibration,
    score_quality.calibrated_customer_scores,
    score_quality.approx_score_cutoffs,
    audiences.offer_audience,
    audiences.model_agreement,
    audiences.score_outcome_backtest,
    updates.merge_item_updates,
    updates.refresh_training_dataset,
    updates.label_changes_after_updates,
    updates.upsert_latest_scores,
    purchases.stream_purchase_extract,
    purchases.stream_customer_state,
    purchases.stream_customer_scores,
    purchases.stream_daily_target_share,
    scores.stream_model_monitor,
    scores.stream_offer_conversions,
    retraining.stream_retrain_and_promote,
)
