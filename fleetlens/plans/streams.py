"""Streaming and export jobs.

Each streaming job reads its table as a stream, runs every available
micro-batch with a checkpoint in the cluster's shared work folder, and returns
what its sink holds afterwards. The same functions run continuously in
production with a processing-time trigger and a Kafka source or sink.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.ml import delay as dl
from fleetlens.ml import style as sy
from fleetlens.ml.registry import publish_model
from fleetlens.operators import history as hist
from fleetlens.operators.status import current_fleet_status, latest_per_truck, status_from_trips
from fleetlens.session import run_dir
from fleetlens.sources import exports as ex
from fleetlens.sources.telemetry import read_table_stream
from fleetlens.streaming import current_trucks, dedup, fleet_feed, history_tables, idle_trips, incident_alerts, ingest, live
from fleetlens.streaming import trip_state as ts
from fleetlens.plans.models import QUICK_GBT, _now
from fleetlens.tables import Tables, table_path

# Messages received before this time are left out of the view of current trucks.
STATUS_RESET = dt.datetime(2026, 6, 3, tzinfo=dt.timezone.utc)


def trip_state(spark: SparkSession, root: str) -> DataFrame:
    """Trip state folded from the readings stream (state kept across micro-batches)."""
    d = run_dir(spark, "trip_state")
    stream = read_table_stream(spark, table_path(root, "readings"))
    ts.run_trip_state(stream, f"{d}/state", f"{d}/checkpoint")
    return ts.current_trip_state(spark, f"{d}/state")


def deduplicate_readings_stream(spark: SparkSession, root: str) -> DataFrame:
    d = run_dir(spark, "dedup")
    stream = read_table_stream(spark, table_path(root, "readings"))
    dedup.run_dedup(stream, f"{d}/kept", f"{d}/checkpoint")
    return dedup.kept_readings(spark, f"{d}/kept")


def ingest_telemetry_topic(spark: SparkSession, root: str) -> DataFrame:
    d = run_dir(spark, "ingest")
    stream = read_table_stream(spark, table_path(root, "telemetry_messages"))
    ingest.run_ingest(stream, f"{d}/readings", f"{d}/quarantine", f"{d}/checkpoint")
    return ingest.landed_readings(spark, f"{d}/readings")


def _current_status_builder(routes: DataFrame, baselines: DataFrame):
    def build(trips: DataFrame, batch_id: int) -> DataFrame:
        s = status_from_trips(trips, routes, baselines).filter(F.col("n_arrivals") < 2)
        return current_fleet_status(latest_per_truck(s))
    return build


def status_feed_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the status feed from the readings stream and read it back (last value per truck)."""
    t = Tables(spark, root)
    d = run_dir(spark, "status_feed")
    baselines = hist.route_baselines(t.trip_snapshots)
    stream = read_table_stream(spark, table_path(root, "readings"))
    fleet_feed.run_feed(stream, f"{d}/trip_state", f"{d}/feed", f"{d}/checkpoint",
                        _current_status_builder(t.routes, baselines))
    return fleet_feed.read_feed(spark, f"{d}/feed")


def incident_alert_events(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    d = run_dir(spark, "incident_events")
    fixes = read_table_stream(spark, table_path(root, "gps_fixes"))
    incident_alerts.run_incident_events(fixes, t.readings, t.trucks, t.incidents, t.routes,
                                        f"{d}/events", f"{d}/checkpoint")
    return incident_alerts.read_events(spark, f"{d}/events")


def live_fleet_status(spark: SparkSession, root: str) -> DataFrame:
    """The live job end to end; returns the served 36-column rows of the feed.

    Baselines and both models are trained from the history table first and
    published, as the batch layer would have done before the stream starts.
    """
    t = Tables(spark, root)
    d = run_dir(spark, "live")
    models_root = f"{d}/models"
    style_model, _, _ = sy.tune_style_model(t.trip_snapshots)
    publish_model(style_model, spark, models_root, "kmeans", _now())
    gbt, _, _ = dl.train_delay_model(t.trip_snapshots, QUICK_GBT)
    publish_model(gbt, spark, models_root, "gbt", _now())
    baselines = hist.route_baselines(t.trip_snapshots)
    stream = read_table_stream(spark, table_path(root, "readings"))
    live.run_live_fleet_status(stream, t.routes, t.trucks, baselines, t.weather_responses,
                               models_root, f"{d}/out", f"{d}/checkpoint")
    return live.served_rows(fleet_feed.read_feed(spark, f"{d}/out/feed"))


def live_status_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """The served status of every truck, scored with the baselines and models published as tables."""
    t = Tables(spark, root)
    d = run_dir(spark, "served_status")
    build = live.published_status_builder(t.routes, t.trucks, t.weather_responses, t.published_baselines,
                                          t.published_style_centres, t.published_delay_nodes)
    fleet_feed.run_feed(read_table_stream(spark, table_path(root, "readings")), f"{d}/trip_state", f"{d}/feed",
                        f"{d}/checkpoint", build)
    return live.served_rows(fleet_feed.read_feed(spark, f"{d}/feed"))


def history_stream_tables(spark: SparkSession, root: str) -> DataFrame:
    """The trip history kept from the readings stream: a snapshot per trip and six hours, labels joined on read."""
    d = run_dir(spark, "history_tables")
    history_tables.run_history(read_table_stream(spark, table_path(root, "readings")), Tables(spark, root).routes, d, f"{d}/checkpoint")
    return history_tables.read_history(spark, d)


def stream_latest_per_truck(spark: SparkSession, root: str, reset: dt.datetime = STATUS_RESET) -> DataFrame:
    """Each truck's current message of the status feed since ``reset``."""
    d = run_dir(spark, "current_trucks")
    current_trucks.run_current_trucks(read_table_stream(spark, table_path(root, "status_messages")), f"{d}/trucks", f"{d}/checkpoint")
    return current_trucks.read_current_trucks(spark, f"{d}/trucks", reset)


def close_idle_trips(spark: SparkSession, root: str, idle_hours: float = idle_trips.IDLE_HOURS) -> DataFrame:
    """The final figures of every trip that has not been heard of for ``idle_hours``."""
    d = run_dir(spark, "idle_trips")
    idle_trips.run_idle_trips(read_table_stream(spark, table_path(root, "readings")), d, f"{d}/checkpoint", idle_hours)
    return idle_trips.read_closed_trips(spark, d, idle_hours)


def late_reading_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lateness of readings per route and UTC day, for sizing the trip-state watermark.

    Aggregated map-side per (route, day), so a route with a large share of the
    readings is reduced before the shuffle.
    """
    r = Tables(spark, root).readings
    r = r.filter(F.col("ts_ms").isNotNull() & F.col("route_id").isNotNull()).dropDuplicates(["seq"])
    lag = F.unix_millis("received_ts") - F.col("ts_ms")
    day = F.date_from_unix_date(F.floor(F.col("ts_ms") / 86400000).cast("int"))
    r = r.select("route_id", day.alias("day"), lag.alias("lag_ms"))
    return r.groupBy("route_id", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("lag_ms") > 600000, True)).alias("n_late_10m"),
        F.count(F.when(F.col("lag_ms") > 3600000, True)).alias("n_late_1h"),
        F.max("lag_ms").alias("max_lag_ms"))


def export_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Write routes.csv and trucks.csv, read them back into one table with a ``dim`` column."""
    t = Tables(spark, root)
    d = run_dir(spark, "dimensions")
    ex.write_dimension_csvs(t.routes, t.trucks, d)
    r, k = ex.read_dimension_csvs(spark, d)
    routes = r.select(F.lit("route").alias("dim"), F.col("routeId").alias("id"), "dist", "start", "dest",
                      F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("mass"),
                      F.lit(None).cast("double").alias("surface"), F.lit(None).cast("int").alias("truck_type"),
                      F.lit(None).cast("string").alias("plate"))
    trucks = k.select(F.lit("truck").alias("dim"), F.col("sd_truckId").alias("id"),
                      F.lit(None).cast("double").alias("dist"), F.col("initRoute").alias("start"),
                      F.lit(None).cast("string").alias("dest"), "year", "mass", "surface", "truck_type",
                      F.col("sd_truckLP").alias("plate"))
    return routes.unionByName(trucks)


def export_trip_history_text(spark: SparkSession, root: str) -> DataFrame:
    """Write the history extract as headered CSV and return what reads back."""
    history = Tables(spark, root).trip_snapshots
    d = run_dir(spark, "history_extract")
    ex.write_trip_history_text(history, f"{d}/history.csv")
    back = ex.read_trip_history_text(spark, f"{d}/history.csv", history.schema)
    return back.select("trip_id", "batch_id", "route_id", "label_final_acc_sec", "ts_acc_meters", "ts_incident")


def export_telemetry_extract(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    d = run_dir(spark, "telemetry_extract")
    extract = ex.telemetry_extract(t.readings, t.trucks)
    ex.write_csv(extract, f"{d}/telemetry.csv")
    return ex.read_csv(spark, f"{d}/telemetry.csv", extract.schema)
