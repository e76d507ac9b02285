"""The command line runs a job by name and writes its result to a new folder."""

import os
import tempfile

import pytest

from aidlens.__main__ import main
from aidlens.jobs import JOBS


def test_every_job_is_callable():
    assert len(JOBS) >= 80 and all(callable(f) for f in JOBS.values())


def test_cli_writes_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="aidlens-cli-"), "result")
    assert main(["payments_national", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == JOBS["payments_national"](spark, small_dir).count()


def test_territory_of_the_report(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="aidlens-cli-"), "result")
    assert main(["territory_report", small_dir, "--level", "regional", "--code", "41", "--out", out]) == 0
    expected = JOBS["territory_report"](spark, small_dir, level="regional", code="41")
    assert spark.read.parquet(out).exceptAll(expected).count() == 0 and expected.count() > 0
    for wrong in (["payments_national", small_dir, "--code", "41"], ["territory_report", small_dir, "--level", "regional"]):
        with pytest.raises(SystemExit):
            main(wrong)


def test_existing_output_folders_are_never_replaced(spark, small_dir):
    from pyspark.errors import AnalysisException

    from aidlens.sources.raw import land_csv_exports

    out = os.path.join(tempfile.mkdtemp(prefix="aidlens-cli-"), "result")
    assert main(["sector_load", small_dir, "--out", out]) == 0
    before = sorted(os.listdir(out))
    with pytest.raises(AnalysisException):
        main(["sector_load", small_dir, "--out", out])
    assert sorted(os.listdir(out)) == before
    from .test_csv import make_tables

    csv_dir = make_tables()
    landed = os.path.join(tempfile.mkdtemp(prefix="aidlens-landed-"), "tables")
    land_csv_exports(spark, csv_dir, landed, names=("naf_sectors",))
    with pytest.raises(AnalysisException):
        land_csv_exports(spark, csv_dir, landed, names=("naf_sectors",))
