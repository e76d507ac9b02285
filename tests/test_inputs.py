"""Inputs that need care: line breaks at the end of values, quoted CSV fields, paths with a scheme."""

import pytest
from pyspark.sql import functions as F

from aidlens.functions.text import is_plain_number, parse_day
from aidlens.session import job_folder
from aidlens.sources.raw import read_csv_text


def test_values_with_a_trailing_line_break_are_not_valid(spark):
    rows = spark.createDataFrame([("1500", "2020-04-08"), ("1500\n", "2020-04-08\n")], "n string, d string")
    found = rows.select(is_plain_number(F.col("n")).alias("n"), parse_day(F.col("d")).isNotNull().alias("d")).collect()
    assert [tuple(row) for row in found] == [(True, True), (False, False)]


def test_quoted_csv_fields(spark, tmp_path):
    # A made-up export: doubled quotes, a comma and a line break inside quotes.
    path = tmp_path / "naf_sectors.csv"
    path.write_text('code_naf,libelle_naf,code_section\n01.1A,"Commerce ""gros"", divers",G\n01.2B,"two\nlines",A\n')
    found = read_csv_text(spark, str(path), "naf_sectors").select("code_naf", "libelle_naf", "code_section").collect()
    assert [tuple(row) for row in found] == [("01.1A", 'Commerce "gros", divers', "G"), ("01.2B", "two\nlines", "A")]


@pytest.mark.parametrize("path", ["s3a://bucket/raw", "file:/data/raw/"])
def test_folder_of_a_path_with_a_scheme_is_the_same_everywhere(spark, tmp_path, monkeypatch, path):
    first = job_folder(spark, path, "job")
    monkeypatch.chdir(tmp_path)
    assert job_folder(spark, path, "job") == first
