"""Registry of all jobs, keyed by name.

A job is a function that takes a Spark session and the directory of input tables, and returns
a DataFrame. Any additional parameters have defaults.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from afterdeal.plans import (
    alignment,
    deals,
    growth,
    intake,
    learning,
    ledger,
    ledger_quality,
    linkage,
    market,
    performance,
    postings,
    pricing,
    regression,
    reports,
    returns,
    scorecard,
    sensitivity,
    sheet_quality,
    sheets,
    trajectories,
    variance,
)
from afterdeal.streaming import feed, totals, workbooks

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        reports.export_reports,
        reports.analysis_from_files,
        reports.analysis_scenarios,
        scorecard.deal_scorecard,
        intake.ingest_workbook_sheets,
        intake.ingest_workbook_cells,
        intake.validate_source_files,
        intake.load_deal_master,
        intake.load_name_map,
        intake.load_monthly_blocks,
        intake.load_sheet_crosswalk,
        deals.clean_deal_master,
        deals.deal_dimension,
        deals.acquisition_date_audit,
        deals.mature_cohort,
        alignment.align_to_acquisition,
        alignment.annual_rollup,
        alignment.annual_summary,
        alignment.group_cagr,
        sheets.select_practice_sheets,
        sheets.extract_sheet_series,
        sheets.sheet_metrics,
        sheets.sheet_metrics_wide,
        sheets.modeled_ebitda,
        sheets.implied_multiple,
        sheets.flatten_series,
        sheets.scan_cell_range,
        variance.ebitda_variance,
        variance.ebitda_change,
        variance.deal_variance,
        variance.variance_by_vintage,
        variance.worst_shortfalls,
        growth.growth_metrics,
        growth.driver_table,
        growth.correlation_extract,
        growth.driver_moments,
        growth.model_matrix,
        regression.driver_importance,
        regression.driver_significance,
        regression.driver_residuals,
        regression.driver_importance_by_vintage,
        regression.driver_importance_by_horizon,
        regression.driver_cross_validation,
        sensitivity.robust_driver_importance,
        sensitivity.bootstrap_driver_intervals,
        sensitivity.imputed_driver_importance,
        learning.shortfall_classifier,
        learning.nonlinear_driver_importance,
        pricing.driver_correlations,
        pricing.growth_by_multiple_band,
        pricing.comparable_deals,
        ledger.monthly_ledger,
        ledger.deal_monthly_ledger,
        ledger.calendar_month_totals,
        performance.event_time_curve,
        performance.pre_post_uplift,
        performance.acquisition_effect,
        performance.trailing_twelve_months,
        performance.ebitda_bridge,
        performance.approx_margin_quantiles,
        returns.deal_payback,
        returns.payback_curve,
        returns.deal_irr,
        market.like_for_like_growth,
        market.shock_recovery,
        market.calendar_month_effects,
        market.approx_reporting_practices,
        trajectories.trajectory_clusters,
        trajectories.revenue_forecast,
        linkage.date_mismatch_summary,
        linkage.key_fanout_audit,
        linkage.unmatched_practices,
        linkage.suggest_name_matches,
        linkage.linked_deal_groups,
        linkage.cohort_attrition,
        sheet_quality.cast_numeric_cells,
        sheet_quality.copied_sheets,
        sheet_quality.recover_shifted_sheets,
        sheet_quality.refresh_crosswalk,
        ledger_quality.ledger_gaps,
        ledger_quality.fill_ledger_gaps,
        ledger_quality.ledger_outliers,
        ledger_quality.ledger_sheet_reconciliation,
        postings.ledger_upsert,
        postings.incremental_annual_refresh,
        postings.restatement_history,
        feed.stream_feed_intake,
        feed.stream_month_close,
        feed.stream_posting_delays,
        totals.stream_annual_rollup,
        totals.stream_shortfall_alerts,
        workbooks.stream_workbook_series,
    )
}
