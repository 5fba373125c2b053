"""Scanning and validating delivered CSV export files."""

from __future__ import annotations

import csv
from collections import Counter
from ksiega.schemas import EXPORT_HEADERS
from ksiega.sources.csv_export import scan_export_files, validate_export_files
from ksiega.sources.tables import read_export_text
from tests.conftest import data_dir

HEADER = ";".join(EXPORT_HEADERS)
# Made-up export lines for the tests.
LINE = "FV/1;FV;03.04.2021;03.04.2021;401;210-DOSTAWCA-1;1.000,50;PLN;1.000,50;1;{opis};Firma;PL 101;F/1;2021-04;jan;03.04.2021 10:00"


def _files(spark, bodies: dict[str, str]):
    return spark.createDataFrame(list(bodies.items()), "file_name string, body string")


def test_edge_cases(spark):
    padded = ";".join(f"  {h} " if i % 3 == 0 else h for i, h in enumerate(EXPORT_HEADERS))
    quoted_header = ";".join(f'"{h}"' for h in EXPORT_HEADERS)
    bodies = {
        "plain.csv": HEADER + "\n" + LINE.format(opis="NA") + "\n",
        "padded_crlf.csv": padded + "\r\n" + LINE.format(opis='"a;b ""c"""') + "\r\n\r\n",
        "extra.csv": HEADER + "\n" + LINE.format(opis="x") + ";18th\n",
        "short.csv": HEADER + "\n" + LINE.format(opis="x").rsplit(";", 2)[0] + "\n",
        "quoted.csv": quoted_header + "\n" + ";".join(f'"{v}"' for v in LINE.format(opis="q").split(";")),
        "empty.csv": "",
        "header_only.csv": HEADER + "\n",
        "missing.csv": ";".join(EXPORT_HEADERS[:-1]) + "\n" + LINE.format(opis="m"),
    }
    files = _files(spark, bodies)
    status = {r.file_name: (r.status, r.error_type, r.data_lines, r.header_padded,
                            r.extra_field_lines)
              for r in validate_export_files(files).collect()}
    assert status == {
        "plain.csv": ("loaded", "", 1, False, 0),
        "padded_crlf.csv": ("loaded", "", 1, True, 0),
        "extra.csv": ("loaded", "", 1, False, 1),
        "short.csv": ("loaded", "", 1, False, 0),
        "quoted.csv": ("loaded", "", 1, False, 0),
        "empty.csv": ("error", "empty_file", 0, False, 0),
        "header_only.csv": ("skipped", "", 0, False, 0),
        "missing.csv": ("error", "missing_columns", 0, False, 0),
    }
    rows = {r.file_name: r for r in scan_export_files(files).collect()}
    assert set(rows) == {"plain.csv", "padded_crlf.csv", "extra.csv", "short.csv", "quoted.csv"}
    assert rows["plain.csv"].description == "NA"
    assert rows["padded_crlf.csv"].description == 'a;b "c"'
    assert rows["padded_crlf.csv"].entered_at_raw == "03.04.2021 10:00"
    assert rows["extra.csv"].entered_at_raw == "03.04.2021 10:00"
    assert (rows["short.csv"].entered_by, rows["short.csv"].entered_at_raw) == ("", "")
    assert rows["quoted.csv"].amount_pln_raw == "1.000,50"
    assert all(r.line_no == 1 for r in rows.values())


def test_scan_matches_python_csv(spark):
    """Every delivered file of the sf0.01 tables, against Python's csv module."""
    files = read_export_text(spark, data_dir())
    expected = []
    for f in files.collect():
        if not f.body:
            continue
        lines = f.body.replace("\r\n", "\n").split("\n")
        header = [h.strip().strip('"').strip() for h in lines[0].split(";")]
        if not all(h in header for h in EXPORT_HEADERS):
            continue
        for i, line in enumerate([ln for ln in lines[1:] if ln], start=1):
            values = next(csv.reader([line], delimiter=";", quotechar='"'))
            picked = [values[header.index(h)] if header.index(h) < len(values) else ""
                      for h in EXPORT_HEADERS]
            expected.append((f.file_name, i, *picked))
    got = [tuple(r) for r in scan_export_files(files).collect()]
    assert Counter(got) == Counter(expected) and len(got) > 0


def test_wide_file_keeps_every_field(spark):
    """47 columns, the export's own ones last (made up for the test)."""
    from ksiega.schemas import EXPORT_HEADERS
    extra = [f"X{i}" for i in range(30)]
    body = ";".join([*extra, *EXPORT_HEADERS]) + "\n" + ";".join(
        ["x"] * 30 + ['"a;""b"""'] + [f"v{i}" for i in range(1, 17)])
    from ksiega.sources.csv_export import scan_export_files
    row = scan_export_files(spark.createDataFrame([("wide.csv", body)], "file_name string, body string")).first()
    assert list(row)[2:] == ['a;"b"'] + [f"v{i}" for i in range(1, 17)]
