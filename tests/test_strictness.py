"""Whole-text JSON checks, ranks over many rows, and independence of time zones."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.json_text import is_whole_json
from fleetlens.operators.history import last_element
from fleetlens.operators.status import fleet_display, sort_fleet
from fleetlens.operators.weather import parse_weather
from fleetlens.plans import geo

# Deliberately damaged messages, made up for the test.
MESSAGES = {
    '{"tripId": "t1", "timeStamp": 5}': True,
    '{"tripId": "t1", "timeStamp": 5} junk': False,
    '{"tripId": "t1", "timeStamp": 5} {"tripId": "t2", "timeStamp": 6}': False,
    '{"tripId": "t1", "timeStamp": 5}], [2': False,
    "{'tripId': 't1', 'timeStamp': 5}": False,
    '{"tripId": 7, "timeStamp": 5}': False,
    '{"tripId": true, "timeStamp": 5}': False,
    "[1]": False,
    "": False,
}


def test_text_after_a_value_makes_it_invalid(spark):
    body = '{"weather": [{"id": 800, "description": "clear"}]}'
    rows = spark.createDataFrame([(1, 0, body), (2, 0, body + " oops")], "response_id long, requested_s long, body string")
    assert {r.response_id: r.condition_id for r in parse_weather(rows).collect()} == {1: 800, 2: -1}
    series = spark.createDataFrame([("[1, 2, 3]",), ("[1, 2, 3] junk",)], "s string")
    assert [r[0] for r in series.select(last_element(F.col("s"), "long")).collect()] == [3, 0]
    assert not spark.createDataFrame([(None,)], "s string").where(is_whole_json(F.col("s"))).count()


@pytest.mark.parametrize("by", ["truck_id", "speed"])
def test_every_rank_occurs_once_and_in_order(spark, by):
    rows = spark.range(60_000).select(
        F.format_string("t%06d", (F.col("id") * 7919) % 60_000).alias("truck_id"),
        F.struct(((F.col("id") * 31) % 997).cast("double").alias("speed")).alias("last"))
    ranked = sort_fleet(rows, by=by).toPandas().sort_values("rank")
    assert ranked["rank"].tolist() == list(range(1, 60_001))
    assert ranked[by].is_monotonic_increasing


def test_clock_times_ignore_the_session_time_zone(spark):
    row = spark.range(1).select(
        F.lit("t").alias("truck_id"), F.lit(60.0).alias("delay_s"), F.struct(F.lit(1.0).alias("speed")).alias("last"),
        F.lit(1000.0).alias("mass"), F.lit(1780306800).alias("departure_s"), F.lit(1780306860).alias("arrival_s"))
    before, clocks = spark.conf.get("spark.sql.session.timeZone"), set()
    try:
        for zone in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            clocks.add(tuple(fleet_display(row).select("departure_clock", "arrival_clock").first()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert clocks == {("11:40", "11:41")}


def test_incident_windows_ignore_the_local_time_zone(spark, monkeypatch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = []
    for zone in ("UTC", "Europe/Berlin"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        found.append({str(r) for r in geo.incident_reports(spark, folder).select(
            *[F.col(c).cast("string") for c in geo.incident_reports(spark, folder).columns]).collect()})
    monkeypatch.undo()
    time.tzset()
    assert found[0] == found[1]
