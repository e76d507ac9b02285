"""Every job of the library by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aidlens.plans import (
    approx,
    completion,
    history,
    incremental,
    load,
    mending,
    options,
    panel,
    payments,
    quality,
    refresh,
    release,
    replay,
    reports,
    reversals,
    revisions,
    rounds,
    series,
    snapshots,
    trends,
    twins,
)
from aidlens.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]


def _collect(*modules_and_names: tuple[object, tuple[str, ...]]) -> dict[str, Job]:
    out: dict[str, Job] = {}
    for module, names in modules_and_names:
        for name in names:
            out[name] = getattr(module, name)
    return out


JOBS: dict[str, Job] = _collect(
    (load, ("geography_load", "sector_load", "payments_ingest", "payments_quarantine", "snapshot_ingest",
            "snapshot_quarantine")),
    (options, ("region_options", "department_options")),
    (reports, ("territory_report", "all_territories_report", "chart_table_export", "dashboard_refresh",
               "remainder_share_by_territory")),
    (series, ("payments_national", "loans_national", "deferrals_national", "grants_national", "payments_region",
              "loans_region", "deferrals_region", "grants_region", "payments_department", "loans_department",
              "deferrals_department", "grants_department", "true_week_payments", "payments_deduplicated_national")),
    (payments, ("week_bucket", "payments_weekly_all_sectors", "department_sector_matrix", "payments_by_activity_week",
                "cumulative_weekly_payments", "week_over_week_change", "sector_share_by_week",
                "average_payment_by_sector", "monthly_territory_rollup", "late_arrivals_by_week",
                "reversals_by_week", "first_payment_week", "sector_year_comparison", "top_sectors_by_department",
                "top_departments_per_sector", "department_rank_in_region", "top_activity_codes_per_sector",
                "sector_concentration", "sectors_for_80_percent", "peak_week_by_department", "sector_ranking",
                "national_totals_by_programme")),
    (quality, ("null_token_profile", "orphan_territory_codes", "unlabelled_sector_codes", "sector_label_conflicts",
               "department_label_conflicts", "territory_reconciliation", "inconsistent_region_codes",
               "redelivered_payment_lines", "quarantine_summary")),
    (snapshots, ("snapshot_upsert", "snapshot_corrections", "snapshot_publication_delay", "office_level_increments",
                 "gap_filled_stock", "office_reporting_gaps", "stock_decreases", "latest_stock_by_department",
                 "programme_totals_by_department", "snapshot_series_all_sectors", "ranking_method_comparison")),
    (approx, ("approx_payment_quantiles", "approx_distinct_offices", "approx_top_departments",
              "arrival_lag_percentiles")),
    (trends, ("weekly_anomalies", "sector_trend_slope", "weekly_payment_forecast", "department_clustering")),
    (incremental, ("incremental_payments_load", "incremental_snapshot_load")),
    (replay, ("payments_quarantine_replay",)),
    (refresh, ("territory_report_refresh",)),
    (revisions, ("report_revisions",)),
    (completion, ("recent_weeks_completed",)),
    (mending, ("repaired_facts",)),
    (panel, ("monthly_aid_panel", "department_growth_breakdown")),
    (rounds, ("payment_rounds",)),
    (twins, ("office_twins",)),
    (history, ("snapshot_history",)),
    (reversals, ("payments_net_of_reversals",)),
    (release, ("open_data_release",)),
    (streaming, ("payments_stream_weekly", "payments_stream_late_cutoff", "snapshot_stream_upsert")),
)
