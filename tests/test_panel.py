from datetime import datetime, timedelta

from dockcast.plans.ingest import refresh_stations
from dockcast.plans.panel import MOMENTS, training_panel
from dockcast.schemas import SNAPSHOTS, STATIONS, WEATHER_OBS

START = datetime(2026, 3, 1)


def test_panel_equals_a_plain_search(spark):
    """Readings every few hours or minutes over ten weeks, so that blocks of the history meet."""
    times = sorted({START + timedelta(minutes=k * 1439 if k % 3 else k * 1430, seconds=k % 60) for k in range(70)}
                   | {START + timedelta(days=27, minutes=23 * k, seconds=k) for k in range(130)})
    readings = [(k, 10, k % 11 if k % 9 else None, 0, "A", at) for k, at in enumerate(times)]
    weather = [(1, START + timedelta(days=5), "Rain", 3.5, None, None), (2, START + timedelta(days=5), "Snow", 0.5, None, None)]
    found = training_panel(
        spark.createDataFrame([*readings, (999, 1, 1, 1, "B", START)], SNAPSHOTS),
        spark.createDataFrame([("A",)], "station_id string"),
        spark.createDataFrame(weather, WEATHER_OBS),
    ).collect()
    counted = [(row[5], row[2]) for row in readings if row[2] is not None]

    def near(moment):
        return next((bikes for at, bikes in reversed(counted) if abs(at - moment) <= timedelta(minutes=5)), None)

    assert sorted(row["date"] for row in found) == [at for at, _ in counted]
    for row in found:
        assert {name: row[name] for name in MOMENTS} == {name: near(row["date"] + timedelta(minutes=m)) for name, m in MOMENTS.items()}
        assert (row["main"], row["temp"]) == (("Rain", 3.5) if row["date"] >= weather[0][1] else (None, None))


def test_refreshing_twice_changes_nothing(spark):
    """Made-up feed elements: the last one with a position counts."""
    body = '{"rentBikeStatus": {"row": [%s]}}'
    elem = '{"stationId": "%s", "stationName": " n%d ", "stationLatitude": %s, "stationLongitude": "%s"}'
    rows = [("A", 1, "37.5", "127"), ("A", 2, "null", "127"), ("N", 3, "1", "2"), ("N", 4, '"1.5"', "2"), ("N", 5, "0", "0.0"), ("Q", 6, "1", "2"), ("K", 7, "1", "2")]
    pages = spark.createDataFrame([(START, 1, body % ", ".join(elem % row for row in rows))], "fetched_at timestamp_ntz, first_row int, body string")
    features = (1, 2, 3, 4, 5, 6)
    sheet = [("A", 0.0, 0.0, "a", *features), ("K", 0.0, 9.0, "k", *features), ("Q", 1.0, 1.0, "q", *features), ("Q", 1.0, 2.0, "q", *features), ("Z", None, 1.0, "z", *features)]
    once = refresh_stations(spark.createDataFrame(sheet, STATIONS), pages)
    assert sorted(tuple(row)[:5] + (row["is_added"],) for row in once.collect() if row["station_id"] != "Z") == [
        ("A", 37.5, 127.0, "a", 1, False), ("K", 0.0, 9.0, "k", 1, False), ("N", 1.5, 2.0, " n4 ", None, True)
    ]
    kept = once.drop("is_added")
    quarantined = spark.createDataFrame(sheet[2:4], STATIONS)
    again = refresh_stations(kept.unionByName(quarantined), pages).drop("is_added")
    assert sorted(map(str, again.collect())) == sorted(map(str, kept.collect()))
