"""Every query with a SQL statement of its result, compared with DuckDB on the odd-rows tables.

The odd-rows tables hold NULLs, missing-value tokens, repeated rows and repeated
keys, which is where the typing and grouping rules differ most between engines.
"""

import pytest

from aidlens.plans import incremental, load, options, payments, quality, reports, series, snapshots
from aidlens.sources import ingest
from aidlens.streaming import jobs as streaming

from .helpers import same_rows

CASES = {
    "geography_load": (load.geography_load, load.GEOGRAPHY_LOAD_SQL),
    "sector_load": (load.sector_load, load.SECTOR_LOAD_SQL),
    "payments_ingest": (load.payments_ingest, ingest.PAYMENTS_INGEST_SQL),
    "payments_quarantine": (load.payments_quarantine, ingest.PAYMENTS_QUARANTINE_SQL),
    "snapshot_ingest": (load.snapshot_ingest, ingest.SNAPSHOT_INGEST_SQL),
    "snapshot_quarantine": (load.snapshot_quarantine, ingest.SNAPSHOT_QUARANTINE_SQL),
    "region_options": (options.region_options, options.REGION_OPTIONS_SQL),
    "territory_report": (reports.territory_report, reports.TERRITORY_REPORT_SQL),
    "all_territories_report": (reports.all_territories_report, reports.ALL_TERRITORIES_REPORT_SQL),
    "chart_table_export": (reports.chart_table_export, reports.ALL_TERRITORIES_REPORT_SQL),
    "dashboard_refresh": (reports.dashboard_refresh, reports.ALL_TERRITORIES_REPORT_SQL),
    "incremental_payments_load": (incremental.incremental_payments_load, ingest.PAYMENTS_INGEST_SQL),
    "incremental_snapshot_load": (incremental.incremental_snapshot_load, ingest.SNAPSHOT_INGEST_SQL),
    "payments_stream_weekly": (streaming.payments_stream_weekly, streaming.PAYMENTS_STREAM_WEEKLY_SQL),
    "payments_stream_late_cutoff": (streaming.payments_stream_late_cutoff, streaming.PAYMENTS_STREAM_LATE_CUTOFF_SQL),
    "snapshot_stream_upsert": (streaming.snapshot_stream_upsert, snapshots.SNAPSHOT_UPSERT_SQL),
    "remainder_share_by_territory": (reports.remainder_share_by_territory, reports.REMAINDER_SHARE_BY_TERRITORY_SQL),
}


def _by_convention(module, names):
    for name in names:
        CASES[name] = (getattr(module, name), getattr(module, name.upper() + "_SQL"))


_by_convention(
    series,
    [
        "payments_national", "loans_national", "deferrals_national", "grants_national",
        "payments_region", "loans_region", "deferrals_region", "grants_region",
        "payments_department", "loans_department", "deferrals_department", "grants_department",
        "true_week_payments", "payments_deduplicated_national",
    ],
)
_by_convention(
    payments,
    [
        "week_bucket", "payments_weekly_all_sectors", "department_sector_matrix", "payments_by_activity_week", "cumulative_weekly_payments",
        "week_over_week_change", "sector_share_by_week", "average_payment_by_sector", "monthly_territory_rollup",
        "late_arrivals_by_week", "reversals_by_week", "first_payment_week", "sector_year_comparison",
        "top_sectors_by_department", "top_departments_per_sector", "department_rank_in_region",
        "top_activity_codes_per_sector", "sector_concentration", "sectors_for_80_percent",
        "peak_week_by_department", "sector_ranking", "national_totals_by_programme",
    ],
)
_by_convention(
    quality,
    [
        "null_token_profile", "orphan_territory_codes", "unlabelled_sector_codes", "sector_label_conflicts",
        "department_label_conflicts", "territory_reconciliation", "inconsistent_region_codes",
        "redelivered_payment_lines", "quarantine_summary",
    ],
)
_by_convention(
    snapshots,
    [
        "snapshot_upsert", "snapshot_corrections", "snapshot_publication_delay", "office_level_increments", "gap_filled_stock", "office_reporting_gaps", "stock_decreases",
        "latest_stock_by_department", "programme_totals_by_department", "snapshot_series_all_sectors",
        "ranking_method_comparison",
    ],
)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    fn, sql = CASES[name]
    ok, got, expected = same_rows(fn(spark, odd_dir), sql, odd_dir)
    assert ok, (name, len(got), len(expected), sorted(set(got) - set(expected), key=repr)[:3])
