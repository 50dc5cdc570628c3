"""CSV export lines: header lookup by name, cleaning and quarantine."""

from __future__ import annotations

import datetime as dt

from smogline.sources import export as ex

HEADER_A = "Datum/Zeit;PM10 (Stundenmittelwerte);PM2.5 (Stundenmittelwerte);O3 (Stundenmittelwerte)"
HEADER_B = "﻿Messstation;O3 (Stundenmittelwerte);Datum/Zeit;PM2.5 (Stundenmittelwerte);PM10 (Stundenmittelwerte)\r"


def _lines(spark):
    # made-up export files in two column layouts
    a = [HEADER_A, "2021-07-31T22:00:00+00:00; 18.5 ;9.25;64.0", "2021-07-31T23:00:00+00:00;;8.0;61.0", "",
         HEADER_A, "2021-08-01T00:00:00+01:00;1;2", "not a time;1;2;3", "2021-08-01T02:00:00+00:00;x;2;3",
         "2021-08-01T03:00:00;1;2;3"]
    b = [HEADER_B, "ABC;40;2021-08-01T05:00:00+01:00;;7\r", "ABC;41;2021-08-01T06:00:00Z;3.5;8\r", "\r"]
    rows = [("a.csv", i + 1, line, 5) for i, line in enumerate(a)]
    rows += [("b.csv", i + 1, line, 6) for i, line in enumerate(b)]
    rows.append(("a.csv", 2, a[1], 5))  # a copy of a line
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, station_id bigint")


def test_rows_by_header_name(spark):
    out = sorted(
        (r.station, r.zeit.replace(tzinfo=None), r.pm10, r.pm2_5, r.o3) for r in ex.export_rows(_lines(spark)).collect()
    )
    assert out == [
        (5, dt.datetime(2021, 7, 31, 22), 18.5, 9.25, 64.0),
        (6, dt.datetime(2021, 8, 1, 4), 7.0, None, 40.0),
        (6, dt.datetime(2021, 8, 1, 6), 8.0, 3.5, 41.0),
    ]


def test_rejects_with_reasons(spark):
    out = sorted((r.file_name, r.line_no, r.reason) for r in ex.export_rejects(_lines(spark)).collect())
    assert out == [
        ("a.csv", 6, "field_count"),
        ("a.csv", 7, "bad_time"),
        ("a.csv", 8, "bad_value"),
        ("a.csv", 9, "bad_time"),
    ]
