"""Each query with a reference SQL statement returns the same rows as that SQL, on the regular
tables and on the copy with NULLs, repeated rows and repeated keys."""

import pytest

from desklake.plans import exposure, history, monitoring, physical, pnl, risk
from desklake.streaming import pnl_history, risk_ingest

from tests.helpers import assert_same_rows, duck_rows

CASES = {
    "risk_summary_typed": (risk.risk_summary_typed, risk.RISK_SUMMARY_TYPED_SQL),
    "book_classify": (risk.book_classify, risk.BOOK_CLASSIFY_SQL),
    "bucket_labels": (risk.bucket_labels, risk.BUCKET_LABELS_SQL),
    "month_bounds": (risk.month_bounds, risk.MONTH_BOUNDS_SQL),
    "liquid_window": (risk.liquid_window, risk.LIQUID_WINDOW_SQL),
    "trade_status": (risk.trade_status, risk.TRADE_STATUS_SQL),
    "currency_split": (risk.currency_split, risk.CURRENCY_SPLIT_SQL),
    "drop_blank_rows": (risk.drop_blank_rows, risk.DROP_BLANK_ROWS_SQL),
    "scope_filter": (risk.scope_filter, risk.SCOPE_FILTER_SQL),
    "conversion_rate": (risk.conversion_rate, risk.CONVERSION_RATE_SQL),
    "missing_rates": (risk.missing_rates, risk.MISSING_RATES_SQL),
    "override_lookup": (risk.override_lookup, risk.OVERRIDE_LOOKUP_SQL),
    "fill_missing": (risk.fill_missing, risk.FILL_MISSING_SQL),
    "parameter_lookup": (risk.parameter_lookup, risk.PARAMETER_LOOKUP_SQL),
    "latest_run_between": (risk.latest_run_between, risk.LATEST_RUN_BETWEEN_SQL),
    "grid_point_totals": (risk.grid_point_totals, risk.GRID_POINT_TOTALS_SQL),
    "exposure_monthly": (risk.exposure_monthly, risk.EXPOSURE_MONTHLY_SQL),
    "hub_mirror": (risk.hub_mirror, risk.HUB_MIRROR_SQL),
    "pnl_by_portfolio": (pnl.pnl_by_portfolio, pnl.PNL_BY_PORTFOLIO_SQL),
    "pnl_bench_approvals": (pnl.pnl_bench_approvals, pnl.PNL_BENCH_APPROVALS_SQL),
    "pnl_portfolio_movers": (pnl.pnl_portfolio_movers, pnl.PNL_PORTFOLIO_MOVERS_SQL),
    "mask_unless": (pnl.mask_unless, pnl.MASK_UNLESS_SQL),
    "latest_run": (pnl.latest_run, pnl.LATEST_RUN_SQL),
    "date_window": (pnl.date_window, pnl.DATE_WINDOW_SQL),
    "top_dates_latest_view": (pnl.top_dates_latest_view, pnl.TOP_DATES_LATEST_VIEW_SQL),
    "top_dates_recent_view": (pnl.top_dates_recent_view, pnl.TOP_DATES_RECENT_VIEW_SQL),
    "effective_lookup": (pnl.effective_lookup, pnl.EFFECTIVE_LOOKUP_SQL),
    "round_columns": (pnl.round_columns_query, pnl.ROUND_COLUMNS_SQL),
    "round_to_long": (pnl.round_to_long_query, pnl.ROUND_TO_LONG_SQL),
    "pnl_by_deal": (pnl.pnl_by_deal, pnl.PNL_BY_DEAL_SQL),
    "quarter_label": (physical.quarter_label, physical.QUARTER_LABEL_SQL),
    "season_label": (physical.season_label, physical.SEASON_LABEL_SQL),
    "weekday_count": (physical.weekday_count, physical.WEEKDAY_COUNT_SQL),
    "split_by_month": (physical.split_by_month, physical.SPLIT_BY_MONTH_SQL),
    "prorate_by_month": (physical.prorate_by_month, physical.PRORATE_BY_MONTH_SQL),
    "distinct_keys": (physical.distinct_keys, physical.DISTINCT_KEYS_SQL),
    "equi_lookup": (physical.equi_lookup, physical.EQUI_LOOKUP_SQL),
    "scalar_rate": (physical.scalar_rate, physical.SCALAR_RATE_SQL),
    "global_freshness": (physical.global_freshness, physical.GLOBAL_FRESHNESS_SQL),
    "per_lookup_status": (physical.per_lookup_status, physical.PER_LOOKUP_STATUS_SQL),
    "conversion_matrix": (physical.conversion_matrix, physical.CONVERSION_MATRIX_SQL),
    "union_sources": (exposure.union_sources, exposure.UNION_SOURCES_SQL),
    "multi_unit_delta": (exposure.multi_unit_delta, exposure.MULTI_UNIT_DELTA_SQL),
    "conformed_unit": (exposure.conformed_unit, exposure.CONFORMED_UNIT_SQL),
    "exposure_monthly_conformed": (exposure.exposure_monthly_conformed, exposure.EXPOSURE_MONTHLY_CONFORMED_SQL),
    "ingestion_tracker": (monitoring.ingestion_tracker, monitoring.INGESTION_TRACKER_SQL),
    "restatement_detect": (monitoring.restatement_detect, monitoring.RESTATEMENT_DETECT_SQL),
    "restatement_report": (monitoring.restatement_report, monitoring.RESTATEMENT_REPORT_SQL),
    "history_rebuild": (history.history_rebuild, history.HISTORY_REBUILD_SQL),
    "history_replay": (history.history_replay, history.HISTORY_REPLAY_SQL),
    "risk_summary_stream_ingest": (risk_ingest.risk_summary_stream_ingest, risk.RISK_SUMMARY_TYPED_SQL),
    "pnl_history_stream_merge": (pnl_history.pnl_history_stream_merge, pnl_history.PNL_HISTORY_STREAM_MERGE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    fn, sql = CASES[name]
    base = f"{data_dir}/{folder}" if folder != "odd" else data_dir.rstrip("/") + "/odd"
    assert_same_rows(fn(spark, base).collect(), duck_rows(base, sql))


def test_report_order_is_the_result(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    assert_same_rows(pnl.report_order(spark, base).collect(), duck_rows(base, pnl.REPORT_ORDER_SQL), ordered=True)
