"""The live job's tables: the same result in any order, over micro-batches, restarts and replays."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fleetlens.ml.published import boosted_prediction, nearest_style
from fleetlens.operators.trips import fold_trips
from fleetlens.plans import fleet
from fleetlens.streaming import  live
from fleetlens.tables import Tables
from helpers import rows_of


def test_trees_from_a_table_equal_a_plain_walk(spark):
    """Made-up trees of uneven depth, two versions, and rows with null, NaN and threshold values."""
    nodes = [("1", 0, 9.0, 0, "", 0.0, -1, -1, 9.0),
             ("2", 0, 1.0, 0, "mass", 10.0, 2, 1, 0.0), ("2", 0, 1.0, 1, "", 0.0, -1, -1, 100.5),
             ("2", 0, 1.0, 2, "speed", 0.0, 3, 4, 0.0), ("2", 0, 1.0, 3, "", 0.0, -1, -1, -7.0), ("2", 0, 1.0, 4, "", 0.0, -1, -1, 3.0),
             ("2", 5, 0.1, 0, "", 0.0, -1, -1, 20.0)]
    table = spark.createDataFrame(nodes + nodes[:1], "version string, tree int, tree_weight double, node int, feature string, "
                                  "threshold double, left_node int, right_node int, value double")
    rows = spark.createDataFrame([(10.0, 0.0), (10.1, 0.0), (None, 5.0), (float("nan"), None), (3.0, float("nan"))], "mass double, speed double")
    scored = rows.select(boosted_prediction(table, {"mass": F.col("mass"), "speed": F.col("speed")}))
    assert [r[0] for r in scored.collect()] == [-5.0, 102.5, 5.0, -5.0, -5.0]
    assert rows.select(boosted_prediction(table.limit(0), {})).distinct().collect()[0][0] == 0.0


def test_nearest_style_takes_the_smaller_cluster_on_ties(spark):
    centres = spark.createDataFrame([("1", 2, 1.0, 0.0, 0.0, 2.0, 1.0, 1.0), ("1", 1, 3.0, 0.0, 0.0, 2.0, 1.0, 1.0), ("0", 9, 2.0, 0.0, 0.0, 2.0, 1.0, 1.0)],
                                    "version string, cluster int, speed double, acceleration double, consumption double, "
                                    "speed_std double, acceleration_std double, consumption_std double")
    rows = spark.createDataFrame([(4.0, None), (3.9, 0.0), (None, float("nan"))], "speed double, other double")
    averages = {"speed": F.col("speed"), "acceleration": F.col("other"), "consumption": F.col("other")}
    assert [r[0] for r in rows.select(nearest_style(centres, averages)).collect()] == [1, 2, 2]


def plain_current(rows, since_us):
    """Each truck's foremost message since a time, from the parsed messages."""
    best = {}
    for r in rows:
        try:
            m = json.loads(r.value or "")
        except ValueError:
            continue
        if r.us >= since_us and isinstance(m, dict) and isinstance(m.get("truck_id"), str) and type(m.get("telemetry_timestamp")) is int:
            order = (m["telemetry_timestamp"], m.get("departure_time"), m.get("trip_id"), r.us, r.msg_partition, r.msg_offset)
            best[m["truck_id"]] = max(best.get(m["truck_id"], ((),)), (tuple((x is not None, x) for x in order), r.value))
    return {truck: value for truck, (_, value) in best.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_detail_texts_agree_with_the_served_codes(spark, folder):
    root = data_dir(folder)
    t = Tables(spark, root)
    build = live.published_status_builder(t.routes, t.trucks, t.weather_responses, t.published_baselines,
                                          t.published_style_centres, t.published_delay_nodes)
    weather = ["Sun", "Clouds", "Wind", "Rain", "Thunderstorm", "Fog", "Snow", "Frost", "Clear Night"]
    roads = {"URBAN": "Urban", "INTERURBAN": "Interurban", "HIGHWAY": "Highway", "FREEWAY": "Freeway", "TRUCKARRIVED": "No road, pausing"}
    tier = lambda code: {0: "normal", 1: "conspicuous", 2: "bad"}.get(code, "-")
    expected = {r.truck_id: (weather[r.weather] if r.weather >= 0 else "Unknown Weather", roads.get(r.road_type, "Unknown Road"),
                             tier(r.truck_condition), tier(r.tires_efficiency), tier(r.engine_efficiency)) for r in build(fold_trips(t.readings), 0).collect()}
    found = {r.truck_id: (r.weather_text, r.road_text, r.condition_text, r.tires_text, r.engine_text)
             for r in fleet.truck_detail_labels(spark, root).collect()}
    assert found == expected and found
