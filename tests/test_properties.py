"""Laws of the reshaping and scaling steps, checked on the stored tables."""


from pyspark.sql import functions as F

from dockcast.functions.time import ts_literal

from dockcast import jobs
from dockcast.horizons import DEFAULT_AS_OF
from dockcast.operators.slots import dedup_slots, unpivot_history, with_slot
from dockcast.sources.tables import read_table


def test_dedup_is_idempotent_and_keyed(spark, sf001):
    once = jobs.dedup_slots(spark, sf001)
    twice = dedup_slots(once)
    assert once.count() == twice.count() == once.select("station_id", "slot").distinct().count()
    assert once.select("id").subtract(read_table(spark, sf001, "snapshots").select("id")).count() == 0


def test_histories_have_axis_length_and_unpivot_to_counts(spark, sf001):
    axis = jobs.slot_axis(spark, sf001)
    n = axis.count()
    hist = jobs.slot_history(spark, sf001)
    assert {len(r.history) for r in hist.collect()} == {n}
    back = unpivot_history(hist, axis).where("cnt <> 0").select("station_id", "slot", "cnt")
    selected = jobs.phase_filter_30m(spark, sf001).where(
        F.col("date") >= F.lit("2026-03-17 18:04:00").cast("timestamp_ntz")
    )
    deduped = dedup_slots(with_slot(selected)).join(hist.select("station_id"), "station_id", "left_semi")
    expected = deduped.where("parking_bike_tot_cnt <> 0").select(
        "station_id", "slot", F.col("parking_bike_tot_cnt").alias("cnt")
    )
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_scoring_is_training_moved_one_slot(spark, sf001):
    train = {r.station_id: r for r in jobs.training_frame(spark, sf001).collect()}
    score = {r.station_id: r for r in jobs.scoring_frame(spark, sf001).collect()}
    assert train.keys() == score.keys()
    for key, t in train.items():
        s = score[key]
        assert len(s.features) == len(t.features)
        assert s.features[:6] == t.features[:6]
        assert list(s.features[6:]) == list(t.features[7:]) + [t.label]


def test_scaled_training_values_lie_in_unit_interval(spark, sf001):
    rows = jobs.minmax_scale(spark, sf001).where(~F.col("is_test")).collect()
    assert rows and all(0.0 <= v <= 1.0 for r in rows for v in r.scaled)


def test_later_readings_do_not_change_inputs(spark, sf001, tmp_path):
    snapshots = read_table(spark, sf001, "snapshots")
    later = snapshots.where(F.col("date") > ts_literal(DEFAULT_AS_OF))
    assert later.count() > 0
    shifted = later.withColumn("parking_bike_tot_cnt", F.col("parking_bike_tot_cnt") + 100)
    altered = snapshots.where(F.col("date") <= ts_literal(DEFAULT_AS_OF)).unionByName(shifted)
    from dockcast.operators.quality import accepted_stations
    from dockcast.plans.inputs import horizon_inputs

    stations = accepted_stations(read_table(spark, sf001, "stations"))
    a = horizon_inputs(snapshots, stations, [DEFAULT_AS_OF]).histories
    b = horizon_inputs(altered, stations, [DEFAULT_AS_OF]).histories
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_split_depends_only_on_the_key(spark, sf001):
    full = {r.station_id: r.is_test for r in jobs.train_test_split(spark, sf001).collect()}
    from dockcast.model.split import train_test_split

    few = spark.createDataFrame([(k,) for k in list(full)[:5]], "station_id string")
    assert {r.station_id: r.is_test for r in train_test_split(few).collect()} == {k: full[k] for k in list(full)[:5]}
