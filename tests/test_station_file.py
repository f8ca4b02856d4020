"""Station files with malformed numbers, and feed bodies that are not one JSON document."""

import csv
from datetime import datetime

from dockcast import jobs
from dockcast.sources.csv import malformed_values, read_station_text
from dockcast.sources.feed import parse_bike_pages, parse_weather

HEADER = ["station_name", "station_id", "station_lat", "station_lon", "mt1", "cs2", "sc4", "ac5", "sw8", "ct1", "note"]
# Made-up rows; the numbers are deliberately malformed.
ROWS = [
    ["  1. Café́, \"north\" ", "A", "37.5 N", "127.0", "n/a", "2", "3", "4 m", "5", "3000000000", "x"],
    ["2.", "B", "1e2", "-.5", "+7", " 8", "", "1.0", "5f", "-3", "x"],
    ["3.", "C", "NaN", "1d", "1", "2", "3", "4", "5", "6", "x"],
    ["3.", "C", "NaN", "1d", "1", "2", "3", "4", "5", "6", "another note"],
    ["4.", "D", "1", "2", "1", "2", "3", "4", "5", "6", "x"],
    ["4.", "D", "1", "2", "9", "2", "3", "4", "5", "6", "x"],
]


def test_malformed_numbers_cost_no_station_its_row(spark, tmp_path):
    path = tmp_path / "stations.csv"
    with path.open("w", newline="", encoding="utf-8") as out:
        csv.writer(out, quoting=csv.QUOTE_ALL).writerows([HEADER, *ROWS])
    loaded = {r.station_id: tuple(r)[1:] for r in jobs.load_station_file(spark, str(path)).collect()}
    assert loaded == {
        "A": (None, 127.0, ROWS[0][0], None, 2, 3, None, 5, None),
        "B": (100.0, -0.5, "2.", 7, None, None, None, None, -3),
        "C": (None, None, "3.", 1, 2, 3, 4, 5, 6),
    }
    reported = {tuple(r) for r in malformed_values(read_station_text(spark, str(path))).collect()}
    assert reported == {
        ("A", "station_lat", "37.5 N"), ("A", "mt1", "n/a"), ("A", "ac5", "4 m"), ("A", "ct1", "3000000000"),
        ("B", "cs2", " 8"), ("B", "ac5", "1.0"), ("B", "sw8", "5f"), ("C", "station_lat", "NaN"), ("C", "station_lon", "1d"),
    }


def test_text_behind_a_document_makes_it_invalid(spark):
    page = '{"rentBikeStatus": {"row": [{"stationId": "A", "shared": "1"}]}}'
    weather = '{"name": "X", "main": {"temp": 1.5}}'
    for parse, body, extra in ((parse_bike_pages, page, ", first_row int"), (parse_weather, weather, "")):
        behind = ["", " \n", "x", ", 1", ', "a": 1', "] [", "} {", body, ","]
        rows = [(datetime(2026, 3, 22, 0, n), body + text, 1)[: 3 if extra else 2] for n, text in enumerate(behind)]
        found = parse(spark.createDataFrame(rows, "fetched_at timestamp_ntz, body string" + extra))
        assert sorted(r.fetched_at.minute for r in found.collect()) == [0, 1]
