"""Territory pickers checked against a brute force over the department file in its own row order."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from aidlens.plans import options


def test_department_options_follow_file_order(spark, odd_dir):
    table = pq.read_table(os.path.join(odd_dir, "geo_departments.parquet")).to_pylist()
    first = {}
    for row in table:
        if row["dep"] is not None and row["dep"] not in first:
            first[row["dep"]] = row["libelle"]
    expected = sorted(
        (dep, label, pos + 1) for pos, (dep, label) in enumerate(sorted(first.items(), key=lambda kv: kv[0].encode()))
    )
    got = sorted(tuple(r) for r in options.department_options(spark, odd_dir).collect())
    assert got == expected


def test_first_label_over_several_files(spark, tmp_path):
    # Two made-up files; the second is larger, so Spark reads it first.
    folder = tmp_path / "geo_departments.parquet"
    folder.mkdir()
    pq.write_table(pa.table({"dep": ["01"], "libelle": ["first"]}), folder / "part-0.parquet")
    rows = 50_000
    later = {"dep": ["01"] * rows, "libelle": [f"later {i}" for i in range(rows)]}
    pq.write_table(pa.table(later), folder / "part-1.parquet")
    assert [tuple(r) for r in options.department_options(spark, str(tmp_path)).collect()] == [("01", "first", 1)]


def test_other_levels_have_no_options(spark, small_dir):
    from aidlens.sources.catalog import Catalog

    out = options.options(Catalog(spark, small_dir), "national")
    assert out.count() == 0 and out.columns == ["value", "label", "position"]
