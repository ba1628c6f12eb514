"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables.

Each job's result must equal its SQL's result as a multiset of rows, with
doubles compared to nine significant digits and JSON text compared as
parsed JSON (key order free, numbers by value).
"""

from __future__ import annotations

import json
import math
import os
from decimal import Decimal

import duckdb
import pytest

from feedloom.plans import (activity, ads, api_feeds, calls, contacts, dashboard, extraction, goals, ops, orders, sheets,
                            staging, transactions)

CASES = [
    (goals.goals_vs_actuals_daily, goals.GOALS_AND_ACTUALS_SQL),
    (calls.peak_concurrent_calls, calls.PEAK_CALLS_SQL),
    (extraction.extraction_gaps, extraction.EXTRACTION_GAPS_SQL),
    (orders.receivables_month_end, orders.MONTH_END_RECEIVABLES_SQL),
    (activity.contact_timeline, activity.CONTACT_ACTIVITIES_SQL),
    (activity.credit_orders_to_calls, activity.ORDERS_WITH_LAST_CALL_SQL),
    (extraction.append_run_history, extraction.RUN_AND_MISSED_DAY_HISTORY_SQL),
    (calls.call_file_status, calls.DAY_BATCH_FILE_STATUS_SQL),
    (api_feeds.landed_run_history, api_feeds.LANDED_RUN_HISTORY_SQL),
    (api_feeds.quarantined_reports, api_feeds.QUARANTINED_REPORT_RECORDS_SQL),
    (api_feeds.publish_crm_entities, api_feeds.PUBLISHED_ENTITY_RECORDS_SQL),
    (calls.publish_calls_day, calls.PUBLISHED_CALL_DAY_SQL),
    (ops.alarm_events, ops.ALARM_NOTIFICATION_ROWS_SQL),
    (ops.alarm_open_intervals, ops.ALARM_STATE_INTERVALS_SQL),
    (orders.order_version_changes, orders.ORDER_VERSION_SUMMARY_SQL),
    (contacts.contact_history_scd2, contacts.CONTACT_VERSIONS_SQL),
    (api_feeds.land_api_extracts, api_feeds.LANDED_RUN_RECORDS_SQL),
    (api_feeds.unwrap_envelopes, api_feeds.UNWRAPPED_PAGE_RECORDS_SQL),
    (api_feeds.records_in_window, api_feeds.WINDOWED_RECORDS_SQL),
    (api_feeds.check_report_text_width, api_feeds.LONG_REPORT_TEXTS_SQL),
    (api_feeds.append_sales_reports, api_feeds.APPENDED_REPORT_ROWS_SQL),
    (sheets.sheet_grid_records, sheets.GRID_RECORDS_SQL),
    (sheets.refresh_goal_sheets, sheets.GOAL_TABLE_SQL),
    (sheets.refresh_energy_board, sheets.ENERGY_BOARD_TABLE_SQL),
    (sheets.refresh_sessions_set, sheets.SESSIONS_SET_TABLE_SQL),
    (sheets.upsert_agent_names, sheets.AGENT_NAME_TABLE_SQL),
    (calls.conversion_rejects, calls.CALL_CONVERSION_REJECTS_SQL),
    (calls.infer_call_types, calls.CALL_COLUMN_TYPES_SQL),
    (calls.agent_daily_call_stats, calls.AGENT_DAY_CALL_TOTALS_SQL),
    (calls.ingest_call_drops, calls.STAMPED_EXPORT_ROWS_SQL),
    (orders.order_revenue_by_product_month, orders.PRODUCT_MONTH_REVENUE_SQL),
    (orders.upsert_impact_orders, orders.ORDER_FILE_UPSERT_COUNTS_SQL),
    (api_feeds.publish_payments, api_feeds.PUBLISHED_PAYMENTS_SQL),
    (api_feeds.payments_changed_since, api_feeds.PAYMENTS_UPDATED_SINCE_SQL),
    (api_feeds.payment_daily_totals, api_feeds.DAILY_PAYMENT_TOTALS_SQL),
    (api_feeds.publish_countries, api_feeds.PUBLISHED_COUNTRIES_SQL),
    (api_feeds.assemble_cursor_pages, api_feeds.CURSOR_RUN_PAGES_SQL),
    (api_feeds.assemble_numbered_pages, api_feeds.NUMBERED_RUN_PAGES_SQL),
    (api_feeds.rows_extracted_per_run, api_feeds.RECORDS_PER_RUN_SQL),
    (ads.publish_ads_new_days, ads.AD_TABLE_AFTER_NEW_DAYS_SQL),
    (ads.replay_ad_loads, ads.AD_TABLE_AFTER_ORDERED_REPLAY_SQL),
    (ads.ad_campaign_daily_metrics, ads.CAMPAIGN_DAY_METRICS_SQL),
    (dashboard.report_slicers, dashboard.SLICED_INCIDENTS_SQL),
    (dashboard.report_kpi_count, dashboard.SLICED_INCIDENT_COUNT_SQL),
    (dashboard.report_count_by, dashboard.INCIDENTS_BY_ARREST_AND_TYPE_SQL),
    (dashboard.report_geo_density, dashboard.INCIDENTS_PER_GRID_CELL_SQL),
    (dashboard.report_daily_series, dashboard.INCIDENTS_PER_DAY_SQL),
    (dashboard.report_anomalies, dashboard.DAILY_INCIDENT_SPIKES_SQL),
    (dashboard.report_hierarchy, dashboard.INCIDENT_ROLLUP_SQL),
    (dashboard.report_sparkline_peak, dashboard.TYPE_DAILY_PEAKS_SQL),
    (dashboard.report_drill_through, dashboard.BUSIEST_BLOCK_INCIDENTS_SQL),
    (extraction.extraction_health_daily, extraction.DAILY_EXTRACTION_HEALTH_SQL),
    (extraction.fold_attempts, extraction.FOLDED_ATTEMPTS_SQL),
    (extraction.attempt_timeline, extraction.ATTEMPT_STARTS_SQL),
    (extraction.retry_candidates, extraction.RETRYABLE_SOURCES_SQL),
    (extraction.plan_incremental_windows, extraction.NEXT_WINDOWS_SQL),
    (contacts.contact_tag_counts, contacts.CONTACTS_PER_TAG_SQL),
    (contacts.custom_field_widths, contacts.CUSTOM_FIELD_SLOT_FILL_SQL),
    (contacts.flatten_fanout_contacts, contacts.CONTACT_FLATTEN_FANOUT_SQL),
    (contacts.newest_contacts, contacts.NEWEST_CONTACTS_PER_TENANT_SQL),
    (orders.check_order_keys, orders.ORDER_KEY_VIOLATIONS_SQL),
    (orders.contact_order_summary, orders.CONTACT_ORDER_TOTALS_SQL),
    (orders.publish_orders, orders.PUBLISHED_ORDER_ITEMS_SQL),
    (transactions.transaction_amount_mismatch, transactions.TRANSACTION_TOTAL_MISMATCHES_SQL),
    (transactions.publish_transactions, transactions.PUBLISHED_TRANSACTION_ITEMS_SQL),
    (staging.archive_snapshots, staging.LANDED_FILE_ZONES_SQL),
    (staging.stage_landed_entities, staging.STAGED_FILE_STATUS_SQL),
    (calls.late_call_rows, calls.LATE_ROWS_PER_LANDING_DAY_SQL),
    (calls.duplicate_call_exports, calls.REPEATED_CALL_IDS_SQL),
    (calls.sanitize_call_headers, calls.STAGED_CALL_HEADERS_SQL),
    (calls.union_call_files, calls.CALL_FILE_UNION_STATUS_SQL),
    (sheets.sanitize_sheet_headers, sheets.STAGED_SHEET_HEADERS_SQL),
]


def _json_numbers(v):
    """Parsed JSON with every number as a float, so 997 and 997.0 compare equal."""
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, dict):
        return {k: _json_numbers(x) for k, x in v.items()}
    return [_json_numbers(x) for x in v]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, str) and v[:1] in "[{":
        try:
            return json.dumps(_json_numbers(json.loads(v)), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return _rows(con.execute(sql).fetchall())


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_reference_sql(spark, data_root, job, sql, scale):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    got = _rows(job(spark, data_dir).collect())
    want = duckdb_rows(data_dir, sql)
    assert len(got) == len(want)
    assert got == want
