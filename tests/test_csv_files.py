"""Count files in CSV: columns by name, text unchanged, malformed records set aside."""

from __future__ import annotations

from visitlens.config import MEASURES
from visitlens.sources.csv_files import read_visit_files

COLUMNS = ["park_name", "unit_code", "park_type", "region", "state", "year", "month", "count_point", *MEASURES, "source_file", "loaded_at"]


def line(values: dict[str, str], columns: list[str]) -> str:
    return ",".join('"' + values.get(c, "").replace('"', '""') + '"' for c in columns) + "\n"


def test_files_with_different_layouts(spark, tmp_path):
    # Rows made up for the test.
    row = {"park_name": ' Elk, "Big"\nRidge é ', "unit_code": "ELKR", "year": "2020", "month": "7", "count_point": "MAIN",
           "recreation_visits": "1,234", "source_file": "a.csv", "loaded_at": "2020-08-05 01:02:03.456789"}
    (tmp_path / "a.csv").write_text("\ufeff" + ",".join(COLUMNS) + "\n" + line(row, COLUMNS) + "too,short\n", encoding="utf-8")
    other = ["visits_total", "overnight_stays_total", *reversed(COLUMNS)]
    text = ",".join(other) + "\n" + line(row | {"month": "8"}, other) + line(row, other).strip() + ",more\n" + line(row | {"year": "MMXX"}, other)
    (tmp_path / "b.csv").write_text(text, encoding="utf-8")
    good, rejected = read_visit_files(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")])
    rows = sorted(good.collect(), key=lambda r: r["month"])
    assert [r["month"] for r in rows] == [7, 8]
    for r in rows:
        assert (r["park_name"], r["year"], r["recreation_visits"], r["state"]) == (row["park_name"], 2020, "1,234", None)
        assert r["loaded_at"].microsecond == 456789
    assert sorted(r["file"][-5:] for r in rejected.collect()) == ["a.csv", "b.csv", "b.csv"]
