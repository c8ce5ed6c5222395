"""Registry of all jobs, keyed by name.

A job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write output
also accept `output_dir`; if omitted, they write to scratch space scoped to the application.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from peerwatch.analytics import (
    anomaly,
    baselines,
    bursts,
    drift,
    exposure,
    refunds,
    sequences,
    sketches,
    trends,
)
from peerwatch.evaluation import audit, backtest, delay, ranking
from peerwatch.incremental import (
    corrections,
    merchant_days,
    rolling_scores,
    score_history,
    user_history,
)
from peerwatch.ingest import export, loading, numbering, payment_files, validation
from peerwatch.models import merchants, payments, scorecards, users
from peerwatch.network import communities, devices, trade
from peerwatch.review import (
    activity,
    cases,
    charts,
    explain,
    full_run,
    report,
    scoring,
    sql_jobs,
)
from peerwatch.streaming import arrivals, merchant_signals, user_signals

_JOBS = (
    activity.trailing_window,
    activity.enrich_transactions,
    activity.user_daily_activity,
    activity.merchant_profile,
    activity.user_profile_with_peaks,
    activity.user_profile,
    activity.user_daily_peaks,
    scoring.merchant_risk_metrics,
    scoring.user_behavior_metrics,
    scoring.merchant_risk_scores,
    scoring.user_risk_scores,
    scoring.top_risky_merchants,
    scoring.top_risky_users,
    scoring.queue_position,
    explain.peer_group_size,
    explain.leave_one_out_mean,
    explain.peer_fallback,
    explain.inclusive_peer_mean,
    explain.peer_ratio,
    explain.peer_rank,
    explain.excess_component,
    explain.capped_component,
    explain.merchant_flags,
    explain.user_flags,
    explain.merchant_weighted_score,
    explain.user_weighted_score,
    explain.merchant_reasons,
    explain.user_reasons,
    explain.risk_level,
    explain.score_contributions,
    cases.injected_case_ranks,
    cases.injected_case_recall,
    cases.top_case_ranks,
    charts.daily_turnover,
    charts.amount_quantile,
    charts.quantile_trim,
    charts.amount_histogram,
    charts.score_histogram,
    charts.top_merchants_labelled,
    report.review_digest,
    report.data_quality_summary,
    report.score_table_quality,
    report.duplicate_rows,
    report.missing_values,
    sql_jobs.run_sql_jobs,
    full_run.full_review_run,
    loading.load_csv_tables,
    loading.table_load,
    loading.conform_tables,
    loading.load_inferred_tables,
    export.csv_sink,
    payment_files.csv_scan,
    payment_files.csv_file_audit,
    payment_files.csv_type_inference,
    validation.transaction_validation,
    numbering.chronological_ids,
    ranking.threshold_sweep,
    ranking.ranking_quality,
    ranking.flag_effectiveness,
    ranking.scorecard_weight_search,
    audit.audit_sample,
    backtest.sample_targets,
    backtest.case_labels,
    backtest.inject_merchant_spike,
    backtest.inject_user_burst,
    backtest.planted_case_backtest,
    delay.case_detection_delay,
    trends.monthly_trends,
    trends.merchant_cohorts,
    trends.dashboard_totals,
    bursts.merchant_spike_vs_history,
    bursts.user_burst_windows,
    bursts.merchant_rolling_users,
    sequences.transaction_velocity,
    sequences.decline_runs,
    sequences.double_charges,
    sequences.rapid_city_changes,
    refunds.refund_matching,
    drift.metric_drift,
    exposure.case_evidence,
    exposure.risky_merchant_exposure,
    baselines.multi_level_peer_ratios,
    baselines.trimmed_peer_baselines,
    anomaly.peer_anomaly_scores,
    anomaly.rule_vs_anomaly_agreement,
    sketches.approx_amount_quantiles,
    sketches.approx_unique_users,
    sketches.approx_heavy_keys,
    devices.device_rings,
    devices.hops_to_known_case,
    trade.risk_propagation,
    trade.approx_similar_users,
    communities.user_merchant_communities,
    users.user_case_model,
    users.user_multivariate_anomaly,
    merchants.learned_peer_groups,
    merchants.merchant_category_check,
    payments.transaction_scenario_model,
    payments.expected_amount_model,
    scorecards.fitted_scorecard_weights,
    scorecards.score_calibration,
    corrections.merge_tx_corrections,
    corrections.correction_score_impact,
    user_history.user_history_merge,
    user_history.point_in_time_enrichment,
    merchant_days.incremental_merchant_days,
    rolling_scores.incremental_user_scores,
    score_history.score_backfill,
    score_history.risk_level_migration,
    score_history.review_case_upsert,
    arrivals.stream_ingest,
    arrivals.stream_csv_upsert,
    arrivals.stream_correction_match,
    merchant_signals.stream_daily_turnover,
    merchant_signals.stream_merchant_alerts,
    merchant_signals.stream_merchant_scores,
    user_signals.stream_burst_alerts,
    user_signals.stream_user_sessions,
    user_signals.stream_shared_devices,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
