"""Driven routes, distances off a route and the backtest of published delay models."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from conftest import data_dir
from fleetlens.ml.backtest import backtest_delay_models
from fleetlens.ml.delay import FEATURE_ORDER, indexed_feature_rows
from fleetlens.operators import driven_routes as dr
from fleetlens.tables import Tables

ROUTE = ("route_id string, start struct<type string, coordinates array<double>>, segments struct<type string, geometries "
         "array<struct<type string, distance double, time double, speed double, annotation int, coordinates array<array<double>>>>>")
READING = ("seq long, trip_id string, ts_ms long, route_id string, lat double, lon double, speed double, arrived int")


def _route(name, *lines):
    """A made-up route with one segment per line of [lon, lat] points."""
    return (name, {"type": "Point", "coordinates": lines[0][0]}, {"type": "GeometryCollection", "geometries": [
        {"type": "LineString", "distance": 1.0, "time": 1.0, "speed": 10.0 + i, "annotation": 0, "coordinates": line}
        for i, line in enumerate(lines)]})


def _routes(spark):
    there = [[[10.0, 50.0], [10.02, 50.0]], [[10.02, 50.0], [10.05, 50.0]]]
    back = [line[::-1] for line in there[::-1]]
    # The last route has one edge of 300 km and a segment of a single point, which does not count.
    return spark.createDataFrame([_route("there", *there), _route("back", *back),
                                  _route("far", [[20.0, 60.0], [20.0, 62.7]], [[1.0, 1.0]])], ROUTE)


def test_no_readings_and_no_routes(spark):
    none = spark.createDataFrame([], READING)
    assert dr.driven_routes(none, _routes(spark)).count() == dr.telemetry_consistency(none, _routes(spark)).count() == 0
    one = spark.createDataFrame([(1, "t", 1, "there", 50.0, 10.0, 1.0, 0)], READING)
    assert tuple(dr.driven_routes(one, _routes(spark).limit(0)).first()) == ("t", "there", None, 1, 0, False)


def test_backtest_equals_walking_the_trees(spark):
    t = Tables(spark, data_dir("odd"))
    trees = defaultdict(dict)
    for n in t.published_delay_nodes.collect():
        trees[n.version, n.tree][n.node] = n
    errors = defaultdict(list)
    for row in indexed_feature_rows(t.trip_snapshots).where(F.col("delay_s").isNotNull()).collect():
        value = {name: 0.0 if row[name] is None or math.isnan(row[name]) else row[name] for name in FEATURE_ORDER}
        guess = defaultdict(float)
        for (version, _), nodes in trees.items():
            at = nodes[0]
            while at.left_node >= 0:
                at = nodes[at.left_node if value[at.feature] <= at.threshold else at.right_node]
            guess[version] += at.tree_weight * at.value
        tenth = None if row.last_pct is None else min(10, max(0, int(row.last_pct * 10)))
        for version, g in guess.items():
            errors[version, tenth].append((g - row.delay_s, row.delay_s))
    got = {(r.version, r.progress_tenth): r for r in backtest_delay_models(t.trip_snapshots, t.published_delay_nodes).collect()}
    assert got.keys() == errors.keys() and len({v for v, _ in got}) > 1
    for key, pairs in errors.items():
        r, n = got[key], len(pairs)
        assert r.n_rows == n and math.isclose(r.mean_error_s, sum(e for e, _ in pairs) / n, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r.rmse_s, math.sqrt(sum(e * e for e, _ in pairs) / n), rel_tol=1e-6)
        assert math.isclose(r.rmse_zero_s, math.sqrt(sum(d * d for _, d in pairs) / n), rel_tol=1e-6)
    assert backtest_delay_models(t.trip_snapshots, t.published_delay_nodes.limit(0)).count() == 0
