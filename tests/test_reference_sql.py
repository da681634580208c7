"""Each table job against the DuckDB statement that states what it returns."""

from functools import partial

import pytest

from fundrecon.operators import breaks, dependencies, performance, positions, quotes, reconcile, valuation
from fundrecon.sources import position_files, reports
from tests.compare import assert_same_rows

CASES = {
    "conformed_quotes": (quotes.run_conformed_quotes, quotes.CONFORMED_QUOTES_SQL),
    "month_end_prices": (quotes.run_month_end_prices, quotes.MONTH_END_PRICES_SQL),
    "dedupe_quotes": (quotes.run_dedupe_quotes, quotes.DEDUPE_QUOTES_SQL),
    "late_quotes": (quotes.run_late_quotes, quotes.LATE_QUOTES_SQL),
    "restated_month_end_prices": (quotes.run_restated_month_end_prices, quotes.RESTATED_MONTH_END_PRICES_SQL),
    "stale_reference_prices": (quotes.run_stale_reference_prices, quotes.STALE_REFERENCE_PRICES_SQL),
    "quote_date_parse_failures": (quotes.run_quote_date_parse_failures, quotes.QUOTE_DATE_PARSE_FAILURES_SQL),
    "quote_feed_quality": (quotes.run_quote_feed_quality, quotes.QUOTE_FEED_QUALITY_SQL),
    "price_reconciliation": (partial(reconcile.run_price_reconciliation, run_ts=reconcile.SQL_RUN_TIME), reconcile.PRICE_RECONCILIATION_SQL),
    "unmatched_positions": (reconcile.run_unmatched_positions, reconcile.UNMATCHED_POSITIONS_SQL),
    "reconciliation_status": (reconcile.run_reconciliation_status, reconcile.RECONCILIATION_STATUS_SQL),
    "position_periods": (reconcile.run_position_periods, reconcile.POSITION_PERIODS_SQL),
    "fund_instruments": (reconcile.run_fund_instruments, reconcile.FUND_INSTRUMENTS_SQL),
    "restated_reconciliation": (reconcile.run_restated_reconciliation, reconcile.RESTATED_RECONCILIATION_SQL),
    "monthly_fund_pl": (performance.run_monthly_fund_pl, performance.MONTHLY_FUND_PL_SQL),
    "cumulative_fund_pl": (performance.run_cumulative_fund_pl, performance.CUMULATIVE_FUND_PL_SQL),
    "fund_rank_by_date": (performance.run_fund_rank_by_date, performance.FUND_RANK_BY_DATE_SQL),
    "best_fund_monthly": (performance.run_best_fund_monthly, performance.BEST_FUND_MONTHLY_SQL),
    "fund_win_counts": (performance.run_fund_win_counts, performance.FUND_WIN_COUNTS_SQL),
    "best_fund_all_time": (performance.run_best_fund_all_time, performance.BEST_FUND_ALL_TIME_SQL),
    "monthly_top_fund_view": (performance.run_monthly_top_fund_view, performance.MONTHLY_TOP_FUND_VIEW_SQL),
    "fund_pl_change": (performance.run_fund_pl_change, performance.FUND_PL_CHANGE_SQL),
    "fund_pl_forecast_backtest": (performance.run_fund_pl_forecast_backtest,
                                  performance.FUND_PL_FORECAST_BACKTEST_SQL),
    "dedupe_funds_report": (positions.run_dedupe_funds_report, positions.DEDUPE_FUNDS_REPORT_SQL),
    "duplicate_position_loads": (positions.run_duplicate_position_loads, positions.DUPLICATE_POSITION_LOADS_SQL),
    "missing_position_files": (positions.run_missing_position_files, positions.MISSING_POSITION_FILES_SQL),
    "market_value_mismatch": (positions.run_market_value_mismatch, positions.MARKET_VALUE_MISMATCH_SQL),
    "fund_market_value": (positions.run_fund_market_value, positions.FUND_MARKET_VALUE_SQL),
    "asset_class_exposure": (positions.run_asset_class_exposure, positions.ASSET_CLASS_EXPOSURE_SQL),
    "instrument_name_conflicts": (positions.run_instrument_name_conflicts, positions.INSTRUMENT_NAME_CONFLICTS_SQL),
    "bond_symbol_isin_mismatch": (positions.run_bond_symbol_isin_mismatch, positions.BOND_SYMBOL_ISIN_MISMATCH_SQL),
    "security_master": (positions.run_security_master, positions.SECURITY_MASTER_SQL),
    "fund_names": (positions.run_fund_names, positions.FUND_NAMES_SQL),
    "instrument_history": (positions.run_instrument_history, positions.INSTRUMENT_HISTORY_SQL),
    "holding_changes": (positions.run_holding_changes, positions.HOLDING_CHANGES_SQL),
    "file_fund_match": (position_files.run_file_fund_match, position_files.FILE_FUND_MATCH_SQL),
    "file_report_date": (position_files.run_file_report_date, position_files.FILE_REPORT_DATE_SQL),
    "parse_position_lines": (position_files.run_parse_position_lines, position_files.PARSE_POSITION_LINES_SQL),
    "ingest_position_files": (position_files.run_ingest_position_files, position_files.INGEST_POSITION_FILES_SQL),
    "reject_position_files": (position_files.run_reject_position_files, position_files.REJECT_POSITION_FILES_SQL),
    "upsert_position_files": (position_files.run_upsert_position_files, position_files.UPSERT_POSITION_FILES_SQL),
    "named_rules": (dependencies.run_named_rules, dependencies.NAMED_RULES_SQL),
    "dependents_by_step": (dependencies.run_dependents_by_step, dependencies.DEPENDENTS_BY_STEP_SQL),
    "prerequisite_ids": (dependencies.run_prerequisite_ids, dependencies.PREREQUISITE_IDS_SQL),
    "rule_dispatch_order": (dependencies.run_rule_dispatch_order, dependencies.RULE_DISPATCH_ORDER_SQL),
    "dedupe_step_catalog": (dependencies.run_dedupe_step_catalog, dependencies.DEDUPE_STEP_CATALOG_SQL),
    "step_run_durations": (dependencies.run_step_run_durations, dependencies.STEP_RUN_DURATIONS_SQL),
    "ready_steps": (dependencies.run_ready_steps, dependencies.READY_STEPS_SQL),
    "price_break_summary": (breaks.run_price_break_summary, breaks.PRICE_BREAK_SUMMARY_SQL),
    "largest_price_breaks": (breaks.run_largest_price_breaks, breaks.LARGEST_PRICE_BREAKS_SQL),
    "persistent_price_breaks": (breaks.run_persistent_price_breaks, breaks.PERSISTENT_PRICE_BREAKS_SQL),
    "price_break_outliers": (breaks.run_price_break_outliers, breaks.PRICE_BREAK_OUTLIERS_SQL),
    "price_break_cause": (breaks.run_price_break_cause, breaks.PRICE_BREAK_CAUSE_SQL),
    "premature_step_starts": (dependencies.run_premature_step_starts, dependencies.PREMATURE_STEP_STARTS_SQL),
    "resent_file_changes": (position_files.run_resent_file_changes, position_files.RESENT_FILE_CHANGES_SQL),
    "fund_revaluation": (valuation.run_fund_revaluation, valuation.FUND_REVALUATION_SQL),
    "fund_value_at_risk": (valuation.run_fund_value_at_risk, valuation.FUND_VALUE_AT_RISK_SQL),
    "value_change_attribution": (valuation.run_value_change_attribution, valuation.VALUE_CHANGE_ATTRIBUTION_SQL),
    "consolidated_exposure": (valuation.run_consolidated_exposure, valuation.CONSOLIDATED_EXPOSURE_SQL),
    "silent_funds": (position_files.run_silent_funds, position_files.SILENT_FUNDS_SQL),
    "report_index": (partial(reports.run_report_index, run_ts=reconcile.SQL_RUN_TIME), reports.REPORT_INDEX_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(name, spark, tables, duck_cache):
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables), duck_cache(tables).sql(sql))
