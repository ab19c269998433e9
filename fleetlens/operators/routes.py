"""Route, place and dimension operators.

Routes, places and legs are fixed dimensions; joins between them and with the
truck table broadcast the smaller side after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.codes import road_class
from fleetlens.operators.history import hash_rank
from fleetlens.operators.joins import bounded_broadcast, join_dimension
from fleetlens.sources.route_geometry import kept_segments_expr, route_segments


def classify_segments(routes: DataFrame) -> DataFrame:
    """Expected speed of each kept segment in km/h and its road class."""
    s = route_segments(routes)
    kmh = F.when((F.col("time_ms") != 0) & F.col("time_ms").isNotNull(),
                 F.col("distance_m") / F.col("time_ms") * 1000 * 3.6)
    return s.select("route_id", "seg_no", kmh.alias("speed_kmh"), road_class(kmh).alias("road_class"))


def _null_skipping_sum(field: str):
    def step(acc, g):
        return F.when(g[field].isNull(), acc).when(acc.isNull(), g[field]).otherwise(acc + g[field])
    return F.aggregate(kept_segments_expr(), F.lit(None).cast("double"), step)


def route_summary(routes: DataFrame) -> DataFrame:
    """Start, goal, segment count and summed totals of each route, computed per row."""
    kept = kept_segments_expr()
    first_pt = F.try_element_at(F.try_element_at(kept, F.lit(1)).getField("coordinates"), F.lit(1))
    last_pt = F.try_element_at(F.try_element_at(kept, F.lit(-1)).getField("coordinates"), F.lit(-1))
    out = routes.select(
        "route_id",
        F.try_element_at(first_pt, F.lit(2)).alias("start_lat"),
        F.try_element_at(first_pt, F.lit(1)).alias("start_lon"),
        F.try_element_at(last_pt, F.lit(2)).alias("goal_lat"),
        F.try_element_at(last_pt, F.lit(1)).alias("goal_lon"),
        F.size(kept).cast("long").alias("n_segments"),
        _null_skipping_sum("distance").alias("total_m"),
        _null_skipping_sum("time").alias("total_ms"),
    )
    return out.filter(F.col("n_segments") > 0)


def _point_key(point: str):
    return F.struct(F.try_element_at(F.col(f"{point}.coordinates"), F.lit(1)).alias("lon"),
                    F.try_element_at(F.col(f"{point}.coordinates"), F.lit(2)).alias("lat"))


def onward_routes(routes: DataFrame) -> DataFrame:
    """Successor routes that start exactly at each route's goal; null for dead ends."""
    ends = routes.select("route_id", F.when(F.col("goal").isNotNull(), _point_key("goal")).alias("k"))
    starts = routes.filter(F.col("start").isNotNull()).select(
        F.col("route_id").alias("next_route_id"), _point_key("start").alias("k"))
    j = ends.join(bounded_broadcast(starts), on=(ends.k == starts.k) & (ends.route_id != starts.next_route_id),
                  how="left")
    return j.select("route_id", "next_route_id")


def trucks_with_routes(trucks: DataFrame, routes: DataFrame) -> DataFrame:
    r = routes.select("route_id", "start_name", "dest_name", "distance_meters")
    return join_dimension(trucks.select("truck_id", "route_id"), r, on="route_id", how="inner").select(
        "truck_id", "route_id", "start_name", "dest_name", "distance_meters")


def read_places(places: DataFrame) -> DataFrame:
    """Places to ``id, name, lat, lon`` (GeoJSON coordinates are lon, lat)."""
    return places.select(
        "id", "name",
        F.try_element_at(F.col("pos.coordinates"), F.lit(2)).alias("lat"),
        F.try_element_at(F.col("pos.coordinates"), F.lit(1)).alias("lon"))


def resolve_legs(legs: DataFrame, places: DataFrame) -> DataFrame:
    """Leg endpoints to names and coordinates; unknown places give nulls."""
    p = read_places(places)
    s = p.select(F.col("id").alias("_sid"), F.col("name").alias("start_name"),
                 F.col("lat").alias("start_lat"), F.col("lon").alias("start_lon"))
    d = p.select(F.col("id").alias("_did"), F.col("name").alias("dest_name"),
                 F.col("lat").alias("dest_lat"), F.col("lon").alias("dest_lon"))
    j = join_dimension(legs, s, on=F.col("start") == F.col("_sid"))
    j = join_dimension(j, d, on=F.col("dest") == F.col("_did"))
    return j.select("start", "dest", "start_name", "start_lat", "start_lon",
                    "dest_name", "dest_lat", "dest_lon")


def sample_place_pairs(places: DataFrame, n: int = 50, seed: int = 1) -> DataFrame:
    """The n places first in a seeded hash order, paired as (1,2), (3,4), ...

    The hash rank is computed without a single-task sort; the pairing is one
    grouped aggregate on the pair number.
    """
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id")))
    ranked = hash_rank(places.select("id"), key).filter(F.col("rank") <= n)
    pairs = ranked.withColumn("pair_no", ((F.col("rank") + 1) / 2).cast("int"))
    agg = pairs.groupBy("pair_no").agg(
        F.min_by("id", "rank").alias("origin_id"), F.max_by("id", "rank").alias("dest_id"),
        F.count(F.lit(1)).alias("_n"))
    return agg.filter(F.col("_n") == 2).select("pair_no", "origin_id", "dest_id")


def dimension_rows(routes: DataFrame, trucks: DataFrame) -> DataFrame:
    """Route and truck dimensions as one flat table with a ``dim`` column."""
    r = routes.select(
        F.lit("route").alias("dim"), F.col("route_id").alias("id"),
        F.col("distance_meters").alias("dist"), F.col("start_name").alias("start"),
        F.col("dest_name").alias("dest"), F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("int").alias("mass"), F.lit(None).cast("double").alias("surface"),
        F.lit(None).cast("int").alias("truck_type"), F.lit(None).cast("string").alias("plate"))
    t = trucks.select(
        F.lit("truck").alias("dim"), F.col("truck_id").alias("id"),
        F.lit(None).cast("double").alias("dist"), F.col("route_id").alias("start"),
        F.lit(None).cast("string").alias("dest"), F.col("year").cast("int").alias("year"),
        F.col("mass_empty").cast("int").alias("mass"), "surface",
        F.col("truck_type").cast("int").alias("truck_type"), "plate")
    return r.unionByName(t)


def lookup_fleet_entities(trucks: DataFrame, routes: DataFrame, incidents: DataFrame,
                          fleet_id: str, ids: list[str] | None = None) -> DataFrame:
    """Trucks, routes and incidents of one fleet, optionally only the given ids.

    Each table is filtered on its fleet column first, which prunes partitions
    when the tables are partitioned by fleet.
    """
    t = trucks.filter(F.col("fleet_id") == fleet_id).select(
        F.lit("truck").alias("kind"), F.col("truck_id").alias("id"), F.col("plate").alias("label"))
    r = routes.filter(F.col("fleet_id") == fleet_id).select(
        F.lit("route").alias("kind"), F.col("route_id").alias("id"),
        F.concat(F.col("start_name"), F.lit(" → "), F.col("dest_name")).alias("label"))
    i = (incidents.filter(F.col("fleet_id") == fleet_id).dropDuplicates(["incident_id"])
         .select(F.lit("incident").alias("kind"), F.col("incident_id").alias("id"),
                 F.lit(None).cast("string").alias("label")))
    out = t.unionByName(r).unionByName(i)
    if ids is not None:
        out = out.filter(F.col("id").isin(list(ids)))
    return out
