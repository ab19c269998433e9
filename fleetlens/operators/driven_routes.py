"""Where trips really drove: readings matched to the geometry of routes.

Route edges are listed per route and grid cell, so a reading meets only the edges
around it, through an equi-join on the cell. How far a reading is from a given
route has no limit; there every different position meets all edges of that route.

Readings without a position (null or NaN ``lat`` or ``lon``) are on no route.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import METRES_PER_DEGREE, point_segment_distance, sphere_distance
from fleetlens.operators.joins import join_dimension
from fleetlens.operators.readings import ORDER_COLS, chunked_distinct_readings, distinct_readings
from fleetlens.operators.spatial import box_cells, lat_cell, lon_cell
from fleetlens.sources.route_geometry import route_segments, route_vertices

# A reading this close to a route counts as driven on it, in metres.
ON_ROUTE_M = 50.0
# A reading further away than this has left its route, in metres.
OFF_ROUTE_M = 500.0
# Edge of a grid cell, in degrees.
CELL_DEG = 0.01

EDGE = ("seg_no", "a_lat", "a_lon", "b_lat", "b_lon")


def _number(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value)


def _has_position() -> Column:
    return _number(F.col("lat")) & _number(F.col("lon"))


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` holds it inside a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _with_cell(points: DataFrame) -> DataFrame:
    return points.withColumns({"ci": lat_cell(F.col("lat"), CELL_DEG), "cj": lon_cell(F.col("lon"), CELL_DEG)})


def _distance_to(edge: Column, lat: Column, lon: Column) -> Column:
    """Metres from a point to an edge, as ``point_segment_distance``, with every step computed once inside lambdas."""
    scale = F.cos(F.radians(lat))
    steps = F.struct(((edge["a_lon"] - lon) * scale).alias("x"), (edge["a_lat"] - lat).alias("y"),
                     ((edge["b_lon"] - edge["a_lon"]) * scale).alias("dx"), (edge["b_lat"] - edge["a_lat"]).alias("dy"))
    share = lambda s: F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(F.try_divide(
        -(s["x"] * s["dx"] + s["y"] * s["dy"]), s["dx"] * s["dx"] + s["dy"] * s["dy"]), F.lit(0.0))))
    foot = lambda t: F.struct(*[(edge[f"a_{x}"] + (edge[f"b_{x}"] - edge[f"a_{x}"]) * t).alias(x) for x in ("lat", "lon")])
    return _bind(_bind(_bind(steps, share), foot), lambda at: sphere_distance(lat, lon, at["lat"], at["lon"]))


def route_edges(routes: DataFrame) -> DataFrame:
    """One row per edge of every route's polyline: ``route_id``, ``EDGE`` and ``joint``.

    A joint leads from the last vertex of a segment to the first of the next one.
    """
    following = Window.partitionBy("route_id").orderBy("seg_no", "v_no")
    vertices = route_vertices(routes).where(_has_position())
    return (vertices.select(
        "route_id", "seg_no", F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"),
        F.lead("lat").over(following).alias("b_lat"), F.lead("lon").over(following).alias("b_lon"),
        (F.lead("seg_no").over(following) != F.col("seg_no")).alias("joint"))
        .where(F.col("b_lat").isNotNull()))


def edges_by_cell(edges: DataFrame, reach_m: float = ON_ROUTE_M) -> DataFrame:
    """``route_id``, ``ci``, ``cj`` and ``edges``: the route's edges within ``reach_m`` of any point of the cell.

    Long edges are cut into pieces of a cell's size first, so that the number of
    cells grows with an edge's length and not with its bounding box.
    """
    span = F.greatest(F.abs(F.col("b_lat") - F.col("a_lat")), F.abs(F.col("b_lon") - F.col("a_lon")))
    pieces = edges.withColumn("_n", F.greatest(F.ceil(span / CELL_DEG), F.lit(1)).cast("int"))
    pieces = pieces.withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    at = lambda axis, i: F.col(f"a_{axis}") + (F.col(f"b_{axis}") - F.col(f"a_{axis}")) * i / F.col("_n")
    ends = {axis: (at(axis, F.col("_i")), at(axis, F.col("_i") + 1)) for axis in ("lat", "lon")}
    reach = reach_m / METRES_PER_DEGREE * 1.001
    polar = F.least(F.greatest(*[F.abs(end) for end in ends["lat"]]) + reach, F.lit(89.9))
    reach_lon = F.lit(reach) / F.cos(F.radians(polar))
    cells = box_cells(F.least(*ends["lat"]) - reach, F.greatest(*ends["lat"]) + reach,
                      F.least(*ends["lon"]) - reach_lon, F.greatest(*ends["lon"]) + reach_lon, CELL_DEG)
    return (pieces.select("route_id", F.struct(*EDGE).alias("edge"), F.inline(cells))
            .groupBy("route_id", "ci", "cj").agg(F.collect_set("edge").alias("edges")))


def driven_routes(readings: DataFrame, routes: DataFrame) -> DataFrame:
    """The route that each trip really drove, whatever route its truck reported.

    It is the route with most of the trip's readings on it. On ties the route that
    starts nearest to the trip's first position wins, then the reported one, then
    the smallest id. Columns: ``trip_id``, ``reported_route_id``, ``driven_route_id``
    (null when no reading is on a route), ``n_positions``, ``n_on_route``, ``wrong_id``.
    """
    r = distinct_readings(readings).select("trip_id", *ORDER_COLS, "route_id", "lat", "lon")
    order = F.struct(*ORDER_COLS)
    trips = r.groupBy("trip_id").agg(
        F.min_by(F.struct("route_id"), order).alias("_first"),
        F.min_by(F.struct("lat", "lon"), F.when(_has_position(), order)).alias("_from"),
        F.count(F.when(_has_position(), True)).alias("n_positions"),
    ).withColumn("reported_route_id", F.col("_first.route_id")).drop("_first")
    near = edges_by_cell(route_edges(routes)).withColumnRenamed("route_id", "driven_route_id")
    distance = F.array_min(F.transform("edges", lambda e: _distance_to(e, F.col("lat"), F.col("lon"))))
    counts = (_with_cell(r.where(_has_position()).select("trip_id", "lat", "lon")).join(near, ["ci", "cj"])
              .where(distance <= ON_ROUTE_M).groupBy("trip_id", "driven_route_id").agg(F.count(F.lit(1)).alias("n")))
    starts = routes.select(F.col("route_id").alias("driven_route_id"),
                           F.try_element_at("start.coordinates", F.lit(1)).alias("_lon"),
                           F.try_element_at("start.coordinates", F.lit(2)).alias("_lat"))
    ranked = join_dimension(counts.join(trips, "trip_id"), starts, on="driven_route_id").groupBy("trip_id").agg(F.min(F.struct(
        (-F.col("n")).alias("less"),
        F.coalesce(sphere_distance(F.col("_from.lat"), F.col("_from.lon"), F.col("_lat"), F.col("_lon")),
                   F.lit(math.inf)).alias("start_m"),
        (~F.col("driven_route_id").eqNullSafe(F.col("reported_route_id"))).alias("other"), "driven_route_id")).alias("best"))
    return trips.join(ranked, "trip_id", "left").select(
        "trip_id", "reported_route_id", F.col("best.driven_route_id").alias("driven_route_id"), "n_positions",
        F.coalesce(-F.col("best.less"), F.lit(0)).cast("long").alias("n_on_route"),
        F.coalesce(F.col("best.other"), F.lit(False)).alias("wrong_id"))


def segment_speed_profile(readings: DataFrame, routes: DataFrame) -> DataFrame:
    """How fast trucks drive on each segment of each route, beside the speed the route plan expects.

    A reading belongs to the nearest segment of the route its trip drove, if that is
    within ``ON_ROUTE_M``. Parked trucks and readings without a speed do not count.
    Segments that nobody drove have no mean.
    """
    driven = driven_routes(readings, routes).where(F.col("driven_route_id").isNotNull()).select(
        "trip_id", F.col("driven_route_id").alias("route_id"))
    moving = _has_position() & _number(F.col("speed")) & ~F.col("arrived").eqNullSafe(F.lit(1))
    r = _with_cell(distinct_readings(readings).where(moving).select("trip_id", "lat", "lon", "speed"))
    near = edges_by_cell(route_edges(routes).where(~F.col("joint")))
    nearest = F.array_min(F.transform("edges", lambda e: F.struct(
        _distance_to(e, F.col("lat"), F.col("lon")).alias("m"), e["seg_no"].alias("seg_no"))))
    driven_segments = (
        r.join(driven, "trip_id").join(near, ["route_id", "ci", "cj"])
        .select("trip_id", "route_id", "speed", nearest.alias("at")).where(F.col("at.m") <= ON_ROUTE_M)
        .groupBy("route_id", F.col("at.seg_no").alias("seg_no"), "trip_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("speed").alias("total"))
        .groupBy("route_id", "seg_no")
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("trips"), F.sum("total").alias("total")))
    segments = route_segments(routes).select("route_id", "seg_no", F.col("speed").alias("expected_speed"))
    return segments.join(driven_segments, ["route_id", "seg_no"], "left").select(
        "route_id", "seg_no", F.coalesce("n", F.lit(0)).cast("long").alias("n_readings"),
        F.coalesce("trips", F.lit(0)).cast("long").alias("n_trips"), (F.col("total") / F.col("n")).alias("mean_speed"),
        F.col("expected_speed").cast("double").alias("expected_speed"))


def distances_off_route(points: DataFrame, routes: DataFrame) -> DataFrame:
    """The different rows of ``points`` with a position and a known route: how many are alike (``n``), and ``off_m``.

    ``points`` has ``route_id``, ``lat`` and ``lon``; other columns are kept. A position
    is compared with each edge of its route as the edges pass by, and only the least
    distance is kept, so that shuffles carry positions and never edges.
    """
    columns = points.columns
    positions = points.where(_has_position()).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    edges = route_edges(routes).select("route_id", *EDGE[1:])
    distance = point_segment_distance(*[F.col(c) for c in ("lat", "lon", *EDGE[1:])])
    return (join_dimension(positions, edges, on="route_id", how="inner")
            .groupBy(*columns).agg(F.first("n").alias("n"), F.min(distance).alias("off_m")))


def telemetry_consistency(readings: DataFrame, routes: DataFrame) -> DataFrame:
    """Whether each trip's truck reported regularly and stayed on its assigned route.

    Columns: ``trip_id``, ``route_id`` (as first reported), ``n_readings``, ``max_gap_s``
    (null for a single reading), ``n_off`` (readings over ``OFF_ROUTE_M`` away) and
    ``max_off_m``; the last two are null for an unknown route or without positions.
    """
    r = chunked_distinct_readings(readings).select("trip_id", "_chunk", *ORDER_COLS, "route_id", "lat", "lon")
    within = Window.partitionBy("trip_id", "_chunk").orderBy(*ORDER_COLS)
    chunks = r.withColumn("_gap", F.col("ts_ms") - F.lag("ts_ms").over(within)).groupBy("trip_id", "_chunk").agg(
        F.count(F.lit(1)).alias("n"), F.max("_gap").alias("gap"), F.min("ts_ms").alias("since"), F.max("ts_ms").alias("until"),
        F.min_by(F.struct("route_id"), F.struct(*ORDER_COLS)).alias("first"))
    between = F.col("since") - F.lag("until").over(Window.partitionBy("trip_id").orderBy("_chunk"))
    trips = chunks.withColumn("gap", F.greatest("gap", between)).groupBy("trip_id").agg(
        F.min_by("first", "_chunk")["route_id"].alias("route_id"), F.sum("n").alias("n_readings"),
        (F.max("gap") / 1000).alias("max_gap_s"))
    points = r.select("trip_id", "lat", "lon").join(trips.select("trip_id", "route_id"), "trip_id")
    off = distances_off_route(points, routes).groupBy("trip_id").agg(
        F.sum(F.when(F.col("off_m") > OFF_ROUTE_M, F.col("n")).otherwise(0)).alias("n_off"), F.max("off_m").alias("max_off_m"))
    return trips.join(off, "trip_id", "left")
