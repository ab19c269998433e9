"""Boundary vectors of the formulas, thresholds and code tables.

Rows here are made up for the test: a handful of readings, trucks or status
rows chosen to sit exactly on the thresholds.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.codes import health_tier, road_class, road_name, weather_code
from fleetlens.functions.numeric import ms_to_s
from fleetlens.operators import history as hist
from fleetlens.operators import status as st
from fleetlens.operators import trips as tr
from fleetlens.operators import vehicle as vh

READING_DDL = (
    "seq long, received_ts timestamp, truck_id string, route_id string, trip_id string, plate string, "
    "consumption double, mass double, ts_ms long, lat double, lon double, acceleration double, speed double, "
    "interval_s double, interval_speed double, speed_tier int, brake_tier int, acceleration_tier int, "
    "engine_tier int, tyre_tier int, condition_tier int, incident boolean, road_type int, arrived_text string, "
    "arrived int, truck_year int, truck_type int, bearing double")


def reading(seq, trip="T1", ts=0, speed=10.0, interval_speed=0.0, interval_s=120.0, arrived=0,
            arrived_text="arr_false", route="R1", truck="K1", consumption=20.0, acceleration=0.0):
    return (seq, None, truck, route, trip, "P", consumption, 20000.0, ts, 50.0, 10.0, acceleration, speed,
            interval_s, interval_speed, 0, 0, 0, 0, 0, 0, False, 1, arrived_text, arrived, 2010, 1, 0.0)


def readings_df(spark, rows):
    return spark.createDataFrame(rows, READING_DDL)


def values(df, col):
    return [r[col] for r in df.collect()]


def test_seconds_round_half_up(spark):
    df = spark.createDataFrame([(1499,), (1500,), (-1500,)], "ms long")
    assert values(df.select(ms_to_s(F.col("ms")).alias("s")), "s") == [1, 2, -2]


def test_weather_codes(spark):
    ids = [198, 199, 299, 300, 600, 770, 771, 801, 900]
    df = spark.createDataFrame([(i,) for i in ids], "id int")
    got = values(df.select(weather_code(F.col("id"), F.lit(50), F.lit(0), F.lit(100)).alias("c")), "c")
    assert got == [-1, 4, 4, 3, 6, 5, 2, 1, -1]
    clear = spark.createDataFrame([(800, 50), (800, 0)], "id int, t long")
    got = values(clear.select(weather_code(F.col("id"), F.col("t"), F.lit(0), F.lit(100)).alias("c")), "c")
    assert got == [0, 8]


def test_publishable_keeps_fewer_than_two_arrivals(spark):
    rows = [reading(1, "A", 0), reading(2, "B", 0), reading(3, "B", 1000, arrived=1),
            reading(4, "C", 0, arrived=1), reading(5, "C", 1000, arrived=1)]
    got = {r["trip_id"]: r["n_arrivals"] for r in tr.publishable_trips(readings_df(spark, rows)).collect()}
    assert got == {"A": 0, "B": 1}


def test_baseline_and_delay_label(spark):
    ddl = ("trip_id string, route_id string, label_final_acc_sec long, avg_speed double, avg_acceleration double, "
           "avg_consumption double, batch_id long, snapshot_ts timestamp")
    snaps = spark.createDataFrame([
        ("a", "R", 100, 10.0, 0.1, 20.0, 1, None), ("b", "R", 200, 12.0, 0.3, 22.0, 1, None),
        ("b", "R", 200, 12.0, 0.3, 22.0, 2, None), ("b", "R", 200, 12.0, 0.3, 22.0, 3, None),
    ], ddl).withColumn("snapshot_ts", F.timestamp_seconds(F.col("batch_id")))
    base = hist.route_baselines(snaps).first()
    assert base["mean_duration_s"] == 150.0 and base["n_trips"] == 2
    labels = {(r["trip_id"], r["batch_id"]): (r["label"], r["delay_s"])
              for r in hist.delay_labels(snaps).collect()}
    assert labels[("a", 1)] == (50.0, -50.0) and labels[("b", 1)] == (-50.0, 50.0)
    assert hist.route_duration_by_snapshot(snaps).first()["mean_duration_s"] == 175.0


def test_capped_delay(spark):
    df = spark.createDataFrame([(4399.9,), (4400.0,), (9000.0,), (-12.7,)], "p double")
    assert values(df.select(st.capped_delay(F.col("p")).alias("d")), "d") == [4399, 4399, 4399, -12]


def test_service_interval(spark):
    df = spark.createDataFrame([("a", 2020, 7500), ("b", 2014, None), ("c", 1990, 100)],
                               "truck_id string, year int, next_service_km int")
    got = {r["truck_id"]: (r["interval_km"], r["progress_pct"]) for r in st.service_schedule(df).collect()}
    assert got == {"a": (15000, 50), "b": (12000, None), "c": (0, None)}


def test_road_names(spark):
    df = spark.createDataFrame([(4,), (5,), (None,)], "c int")
    assert values(df.select(road_name(F.col("c")).alias("n")), "n") == ["NO ROAD", "TRUCKARRIVED", "NO ROAD"]


def test_consumption_tiers(spark):
    df = spark.createDataFrame([(10.0, 10.0), (9.6, 10.0), (9.4, 10.0), (10.0, 0.0), (0.0, 0.0)], "n double, c double")
    got = values(df.select(st.consumption_tier(F.col("n"), F.col("c")).alias("t")), "t")
    assert got == [0, 1, 2, 0, 2]


def _status_rows(spark, rows):
    ddl = ("truck_id string, avg_consumption double, delay_s long, mass double, departure_s long, arrival_s long, "
           "last struct<acceleration_tier:int, speed_tier:int, brake_tier:int, engine_tier:int, tyre_tier:int, "
           "condition_tier:int, consumption:double, speed:double, acceleration:double, incident:boolean>")
    return spark.createDataFrame(rows, ddl)


def test_eco_score(spark):
    rows = [("a", 20.0, 0, 1.0, 0, 0, (1, 0, 2, 0, 0, 0, 25.0, 1.0, 0.0, False)),
            ("b", 10.0, 0, 1.0, 0, 0, (0, 0, 0, 0, 0, 0, 0.0, 1.0, 0.0, False))]
    got = {r["truck_id"]: (r["score"], r["gauge"]) for r in st.eco_score(_status_rows(spark, rows)).collect()}
    assert got == {"a": (40.0, 40.0), "b": (10000.0, 100.0)}


def test_delay_filter_early_trucks(spark):
    rows = [("a", 20.0, -120, 1.0, 0, 0, (1, 0, 0, 0, 0, 0, 20.0, 1.0, 0.0, False))]
    df = _status_rows(spark, rows)
    assert st.filter_by_delay_alerts(df, 0, 90).count() == 1
    assert st.filter_by_delay_alerts(df, 5, 90).count() == 0


def test_delay_histogram_buckets(spark):
    minutes = [0, 0, 34, 120, 0, 8, 4, 0, 0, 45, 74]
    rows = [(f"t{i}", 20.0, m * 60, 1.0, 0, 0, (0, 0, 0, 0, 0, 0, 20.0, 1.0, 0.0, False))
            for i, m in enumerate(minutes)]
    got = {r["bucket"]: r["trucks"] for r in st.delay_histogram(_status_rows(spark, rows)).collect()}
    assert got == {"early": 0, "0": 5, "1-15": 2, "16-30": 0, "31-45": 2, "46-60": 0, "over 60": 2}


def test_health_tiers(spark):
    df = spark.createDataFrame([(0.29,), (0.3,), (0.6,), (0.61,)], "x double")
    assert values(df.select(health_tier(F.col("x"), 0.3, 0.6).alias("t")), "t") == [2, 1, 1, 0]


def test_road_classes(spark):
    df = spark.createDataFrame([(39.0,), (41.0,), (66.0,), (101.0,)], "k double")
    got = values(df.select(road_class(F.col("k")).alias("c")), "c")
    assert got == ["URBAN", "INTERURBAN", "HIGHWAY", "FREEWAY"]


def test_specific_consumption(spark):
    df = spark.createDataFrame([("a", 1995), ("b", 2014), ("c", 2020), ("d", 2030)], "truck_id string, year int")
    got = {r["truck_id"]: round(r["g_per_kwh"], 6) for r in vh.specific_consumption(df).collect()}
    assert got == {"a": 190.5, "b": 184.2, "c": 183.0, "d": 183.0}


def test_cumulative_metres_half_even_and_progress(spark):
    rows = [reading(1, ts=0, interval_speed=0.5, interval_s=1.0), reading(2, ts=1000, interval_speed=1.0, interval_s=1.0),
            reading(3, ts=2000, interval_speed=1.0, interval_s=1.0)]
    routes = spark.createDataFrame([("R1", 1000.0)], "route_id string, distance_meters double")
    got = [(r["pos"], r["cum_m"]) for r in tr.reading_progress_series(readings_df(spark, rows), routes)
           .orderBy("pos").collect()]
    assert got == [(1, 0), (2, 2), (3, 2)]
    far = [reading(1, ts=0, interval_speed=1500.0, interval_s=1.0)]
    for route_rows, expected in ([("R1", 1000.0)], 1.5), ([("R1", 0.0)], None), ([("X", 5.0)], 0.015):
        r = spark.createDataFrame(route_rows, "route_id string, distance_meters double")
        assert tr.reading_progress_series(readings_df(spark, far), r).first()["progress"] == expected


def test_previous_three_speeds(spark):
    rows = [reading(i, ts=i * 1000, speed=s) for i, s in enumerate([10.0, 20.0, 30.0, 40.0, 50.0], start=1)]
    got = [r["prev3_speed"] for r in tr.speed_moving_average(readings_df(spark, rows)).orderBy("pos").collect()]
    assert got == [None, 10.0, 15.0, 20.0, 30.0]


@pytest.mark.parametrize("text,expected", [("[1, 2, 3]", 3), ("oops", 0), ("", None), (None, None), ("[]", None)])
def test_last_element_of_text_series(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(hist.last_element(F.col("s"), "bigint").alias("v")).first()["v"] == expected


def test_trip_state_orders_late_rows_and_ignores_copies(spark):
    # Reading 3 arrives first but is the latest event; seq 2 is delivered twice.
    rows = [reading(3, ts=2000, speed=30.0, arrived=1), reading(1, ts=0, speed=10.0),
            reading(2, ts=1000, speed=20.0, interval_speed=10.0), reading(2, ts=1000, speed=20.0, interval_speed=10.0)]
    s = tr.trip_state(readings_df(spark, rows)).first()
    assert (s["n_readings"], s["last_speed"], s["avg_speed"], s["distance_m"], s["duration_s"]) == (3, 30.0, 20.0, 1200, 2)


def test_route_and_baseline_defaults(spark):
    trips = spark.createDataFrame([("t1", "R1"), ("t2", "R9")], "trip_id string, route_id string")
    routes = spark.createDataFrame([("R1", 1234.5, "A", "B")],
                                   "route_id string, distance_meters double, start_name string, dest_name string")
    got = {r["trip_id"]: (r["route_length_m"], r["start_name"], r["dest_name"])
           for r in st.with_route(trips, routes).collect()}
    assert got == {"t1": (1235, "A", "B"), "t2": (100000, "Start", "Destination")}
    base = spark.createDataFrame([("R1", 900.0, None, 0.5, 12.0)],
                                 "route_id string, mean_duration_s double, mean_speed double, "
                                 "mean_acceleration double, mean_consumption double")
    got = {r["trip_id"]: tuple(r[1 + i] for i in range(1, 5)) for r in st.with_baseline(trips, base).collect()}
    assert got == {"t1": (900.0, 20.0, 0.5, 12.0), "t2": (15000.0, 20.0, 1.0, 10.0)}
