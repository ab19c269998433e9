"""Vehicle, weather, route, place, incident and GPS-track jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import driven_routes as dr
from fleetlens.operators import incidents as inc
from fleetlens.operators import routes as rt
from fleetlens.operators import tracks as tk
from fleetlens.operators import vehicle as vh
from fleetlens.operators import weather as wx
from fleetlens.operators.trips import running_trip_values
from fleetlens.operators.truck_days import truck_days
from fleetlens.sources import artifacts as art
from fleetlens.sources import route_geometry as geo
from fleetlens.streaming.dedup import deduplicate_readings
from fleetlens.tables import Tables

# Fleet whose entities the lookup job lists, and the fleet new incident reports belong to.
DEFAULT_FLEET = "sim-harbour"


def condition_tiers(spark: SparkSession, root: str) -> DataFrame:
    return vh.condition_tiers(Tables(spark, root).trucks)


def specific_consumption(spark: SparkSession, root: str) -> DataFrame:
    return vh.specific_consumption(Tables(spark, root).trucks)


def expected_consumption(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vh.expected_consumption(t.readings, t.trucks)


def parse_weather(spark: SparkSession, root: str) -> DataFrame:
    return wx.parse_weather(Tables(spark, root).weather_responses)


def classify_weather(spark: SparkSession, root: str) -> DataFrame:
    return wx.classify_weather(wx.parse_weather(Tables(spark, root).weather_responses))


def weather_enrichment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return wx.weather_enrichment(t.readings, t.weather_responses)


def import_route_geometry(spark: SparkSession, root: str) -> DataFrame:
    return geo.route_vertices(Tables(spark, root).routes)


def export_route_geojson(spark: SparkSession, root: str) -> DataFrame:
    return geo.route_geojson(geo.route_vertices(Tables(spark, root).routes))


def classify_segments(spark: SparkSession, root: str) -> DataFrame:
    return rt.classify_segments(Tables(spark, root).routes)


def route_summary(spark: SparkSession, root: str) -> DataFrame:
    return rt.route_summary(Tables(spark, root).routes)


def onward_routes(spark: SparkSession, root: str) -> DataFrame:
    return rt.onward_routes(Tables(spark, root).routes)


def trucks_with_routes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rt.trucks_with_routes(t.trucks, t.routes)


def read_places(spark: SparkSession, root: str) -> DataFrame:
    return rt.read_places(Tables(spark, root).places)


def resolve_legs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rt.resolve_legs(t.legs, t.places)


def sample_place_pairs(spark: SparkSession, root: str) -> DataFrame:
    return rt.sample_place_pairs(Tables(spark, root).places)


def export_dimensions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rt.dimension_rows(t.routes, t.trucks)


def lookup_fleet_entities(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rt.lookup_fleet_entities(t.trucks, t.routes, t.incidents, DEFAULT_FLEET)


def latest_artifacts(spark: SparkSession, root: str) -> DataFrame:
    return art.latest_artifacts(Tables(spark, root).blob_listing)


def incident_reports(spark: SparkSession, root: str) -> DataFrame:
    """Report windows as of the newest incident in the table."""
    incidents = Tables(spark, root).incidents
    # Collected as a number: a collected timestamp would take the local time zone.
    newest = incidents.agg(F.max(F.unix_micros("created_ts")).alias("t")).first()["t"]
    as_of = (dt.datetime.now(dt.timezone.utc) if newest is None
             else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=newest))
    return inc.incident_reports(incidents, as_of)


def nearest_incidents(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inc.nearest_incidents(inc.last_positions(t.readings), t.trucks, t.incidents)


def incident_routes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inc.incident_routes(t.incidents, t.routes)


def affected_trucks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inc.affected_trucks(inc.incident_routes(t.incidents, t.routes), t.trucks)


def append_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incidents without a fleet stand in for new reports of the default fleet."""
    incidents = Tables(spark, root).incidents
    reports = inc.distinct_incidents(incidents.filter(F.col("fleet_id").isNull()))
    return inc.append_incidents(incidents, reports, DEFAULT_FLEET)


def track_kinematics(spark: SparkSession, root: str) -> DataFrame:
    k = tk.track_kinematics(Tables(spark, root).gps_fixes)
    return k.select("trip_id", "seq", "ts_ms", "step_m", "speed", "acceleration", "bearing")


def downsample_track(spark: SparkSession, root: str) -> DataFrame:
    return tk.downsample_track(tk.track_kinematics(Tables(spark, root).gps_fixes))


def _crossings(t: Tables) -> DataFrame:
    return tk.incident_crossings(tk.track_kinematics(t.gps_fixes), t.readings, t.trucks, t.incidents, t.routes)


def incident_crossings(spark: SparkSession, root: str) -> DataFrame:
    return _crossings(Tables(spark, root)).select("trip_id", "seq", "incident_id", "kind", "distance_m")


def incident_episodes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tk.incident_episodes(tk.track_kinematics(t.gps_fixes), _crossings(t))


def _route_points(t: Tables) -> DataFrame:
    r = running_trip_values(t.readings)
    return r.select("trip_id", "pos", F.col("first_route_id").alias("route_id"),
                    F.col("distance_m").alias("d"))


def incident_passages(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tk.incident_passages(t.traffic_fixes, t.trucks, t.incidents, t.routes)


def locate_on_route(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tk.locate_on_route(_route_points(t), t.routes).select("trip_id", "pos", "lat", "lon")


def segment_lookahead(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tk.segment_lookahead(tk.locate_on_route(_route_points(t), t.routes), t.routes)


def recover_driven_routes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dr.driven_routes(t.readings, t.routes)


def segment_speed_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dr.segment_speed_profile(t.readings, t.routes)


def telemetry_consistency(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dr.telemetry_consistency(t.readings, t.routes)


def truck_daily_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return truck_days(deduplicate_readings(t.readings), t.trucks)
