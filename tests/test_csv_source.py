"""CSV exports read back exactly: parquet export -> CSV -> reader -> same corpus rows."""

from __future__ import annotations

import os

import pytest

from nudgescope.sources import exports as E


@pytest.mark.parametrize("name", ["labeled_texts", "pattern_catalog", "classified_strings"])
def test_csv_round_trip_gives_same_corpus(spark, odd_dir, tmp_path, name):
    raw = E.read_table(spark, odd_dir, name)
    path = str(tmp_path / name)
    # quoted cells keep line breaks, tabs and padding; an empty quoted cell stays ''
    (raw.write.option("header", True).option("escape", '"').option("quoteAll", True)
     .option("emptyValue", '""').csv(path))
    back = E.read_export_csv(spark, path, name)
    loader = {"labeled_texts": E.load_labeled, "pattern_catalog": E.load_annotated,
              "classified_strings": E.load_classified}[name]
    assert sorted(loader(back).collect()) == sorted(loader(raw).collect())


def test_csv_without_order_column_gets_file_order(spark, tmp_path):
    path = os.path.join(str(tmp_path), "ex.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('pattern_string,classification\n"b, with comma",1.0\n"a\nsecond line",NaN\nc,x\n')
    df = E.read_export_csv(spark, path, "classified_strings").orderBy("line_no").collect()
    assert [r["pattern_string"] for r in df] == ["b, with comma", "a\nsecond line", "c"]
    assert df[0]["classification"] == 1.0 and df[2]["classification"] is None


def test_rows_are_numbered_by_file_name_whatever_the_file_sizes(spark, tmp_path):
    files = {"a.csv": 3, "b.csv": 5000, "c.csv": 40}
    for name, n in files.items():
        (tmp_path / name).write_text("title,category\n" + "".join(f"{name} {i},x\n" for i in range(n)))
    expected = [f"{name} {i}" for name, n in files.items() for i in range(n)]
    for multi_line in (True, False):
        rows = E.read_export_csv(spark, str(tmp_path), "category_titles", multi_line=multi_line).collect()
        assert [r.title for r in sorted(rows, key=lambda r: r.line_no)] == expected
        assert sorted(r.line_no for r in rows) == list(range(len(expected)))
