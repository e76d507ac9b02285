"""Physical plans: no Python in the hot path, no cartesian products, filters and pruning at the scan."""

from aidlens.plans import payments, reports, series, snapshots


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_plans_stay_in_the_jvm(spark, small_dir):
    for fn in (series.payments_national, series.loans_department, reports.territory_report, payments.week_bucket):
        text = plan(fn(spark, small_dir))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, (fn.__name__, bad)


def test_region_filter_reaches_the_scan(spark, small_dir):
    text = plan(series.payments_region(spark, small_dir))
    assert "PushedFilters: [IsNotNull(reg), EqualTo(reg,41)" in text


def test_national_series_reads_only_needed_columns(spark, small_dir):
    text = plan(series.payments_national(spark, small_dir))
    scan = [line for line in text.splitlines() if "fds_payments" in line and "ReadSchema" in line]
    assert scan
    for unused in ("id_ligne", "code_naf", "recu_le"):
        assert all(unused not in line.split("ReadSchema")[1] for line in scan), unused


def test_per_office_windows_are_partitioned(spark, small_dir):
    text = plan(snapshots.office_level_increments(spark, small_dir))
    assert "Window" in text and "SinglePartition" not in text


def test_office_views_shuffle_snapshot_facts_once(spark, small_dir):
    df = snapshots.stock_decreases(spark, small_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning") == 1


def test_all_territories_reads_each_fact_table_once(spark, small_dir):
    from aidlens.sources.catalog import Catalog

    cat = Catalog(spark, small_dir)
    df = reports.all_territories(cat.payments(), cat.snapshots(), cat.departments(), cat.sectors())
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    for table in ("fds_payments", "pge_snapshots", "report_snapshots", "cpsti_snapshots"):
        scans = [line for line in final.splitlines() if "FileScan" in line and f"/{table}.parquet" in line]
        assert len(scans) == 1, (table, len(scans))
