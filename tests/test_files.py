"""Readers of landed files and the row filters."""

from __future__ import annotations

import json
import os

from smogline.operators import filters
from smogline.sources import export as ex
from smogline.sources import feed as fd
from smogline.sources.files import read_export_files, read_feed_files, read_parameters_json, read_stations_json

from .helpers import local, readings


def _stations(spark):
    return spark.createDataFrame([(7, "ABC"), (8, "XYZ")], "station_id bigint, code string")


def test_stations_json_with_raw_line_breaks(spark, scratch):
    path = os.path.join(scratch, "stations.json")
    with open(path, "w") as f:  # made-up station metadata
        f.write('[{"id": 1, "name": "Park", "beschreibung": "line one\nline two", "laenge": 7.5, "Breite": 47.5}]')
    row = read_stations_json(spark, path).collect()[0]
    assert (row.station_id, row.description, row.longitude) == (1, "line one\nline two", 7.5)


def test_parameters_json_to_catalogue(spark, scratch):
    path = os.path.join(scratch, "parameters.json")
    doc = {
        "pm10": {"name_short": "PM10", "unit": "ug", "name_long": "Particles", "guidelines": [
            {"name": "daily", "time_agg_field": "datum", "max_exceedances": 3, "value": 50.0}]},
        "pm2_5": {"name_short": "PM2.5", "unit": "ug", "name_long": "Fine", "valid_from": "2017-01-01"},
    }
    with open(path, "w") as f:
        json.dump(doc, f)
    rows = {r.parameter: r for r in read_parameters_json(spark, path).collect()}
    assert rows["pm10"].guidelines[0].value == 50.0
    assert str(rows["pm2_5"].valid_from) == "2017-01-01"


def test_feed_files_by_station_folder(spark, scratch):
    folder = os.path.join(scratch, "feed", "ABC")
    os.makedirs(folder)
    body = {"records": [{"fields": {"datum_zeit": "2021-01-01T00:00:00Z", "pm2_5_stundenmittelwerte_ug_m3": 3}}]}
    with open(os.path.join(folder, "page1.json"), "w") as f:  # made-up feed response
        json.dump(body, f)
    pages = read_feed_files(spark, os.path.join(scratch, "feed", "*", "*.json"), _stations(spark))
    rows = fd.feed_normalized(pages).collect()
    assert [(r.station, r.pm2_5) for r in rows] == [(7, 3.0)]


def test_export_files_keep_line_numbers(spark, scratch):
    folder = os.path.join(scratch, "export", "XYZ")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:  # made-up export
        f.write("O3 (Stundenmittelwerte);Datum/Zeit;PM10 (Stundenmittelwerte)\r\n"
                "5;2021-01-01T00:00:00+01:00;9\r\n\r\n6;2021-01-01T01:00:00+01:00;\r\n7;bad;1\r\n")
    lines = read_export_files(spark, os.path.join(scratch, "export", "*", "*.csv"), _stations(spark))
    assert sorted(r.line_no for r in lines.collect())[:5] == [1, 2, 3, 4, 5]
    assert [(r.station, r.pm10, r.o3) for r in ex.export_rows(lines).collect()] == [(8, 9.0, 5.0)]
    assert [(r.line_no, r.reason) for r in ex.export_rejects(lines).collect()] == [(5, "bad_time")]


def test_filters(spark):
    rows = [(1, "PM10".lower(), local(2019, 12, 31, 23), 1.0), (1, "pm10", local(2020, 1, 1, 0), 2.0),
            (2, "o3", local(2020, 6, 1, 0), 3.0), (1, "pm10", local(2021, 1, 1, 0), 4.0)]
    df = readings(spark, rows)
    assert sorted(r.value for r in filters.filter_years(df, 2020, 2020).collect()) == [2.0, 3.0]
    assert [r.value for r in filters.filter_dates(df, "2019-12-31", "2019-12-31").collect()] == [1.0]
    assert [r.value for r in filters.filter_period(df, year=2020, month=6).collect()] == [3.0]
    assert sorted(r.value for r in filters.select_series(df, [" PM10 "], [1]).collect()) == [1.0, 2.0, 4.0]


def test_lines_of_a_file_read_by_many_tasks_keep_their_numbers(spark, scratch):
    folder = os.path.join(scratch, "mc010")
    os.makedirs(folder)
    written = {}
    for name, n in (("long.csv", 700), ("short.csv", 3)):
        written[name] = ["" if i % 50 == 7 else f"{name};{i};" + "x" * (i % 23) for i in range(n)]
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(written[name]) + "\n")
    stations = spark.createDataFrame([(7, "mc010")], "station_id bigint, code string")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        lines = read_export_files(spark, os.path.join(scratch, "*"), stations)
        assert lines.rdd.getNumPartitions() > 10
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    for name, expected in written.items():
        got = sorted((r.line_no, r.line) for r in rows if r.file_name.endswith("/" + name))
        assert got == list(enumerate(expected, start=1))
