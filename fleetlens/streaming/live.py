"""The live job: readings to trip state, history, labels and the 36-column status feed.

One checkpointed streaming query does all of it. Every micro-batch of changed
trips is persisted once and then:

* appended to the trip history as one scalar snapshot per changed trip,
* written to the label table for trips that have arrived,
* enriched with route names and length, the route baseline, the weather of
  the last position, the driving-style cluster and the predicted delay,
* reduced to each touched truck's current row and written to the feed.

Models and baselines are looked up again in every micro-batch from the
manifest, so a newly published version is picked up without a restart. With
no model the delay and the class are 0; with no baseline the defaults apply;
with no weather answer the code is −1 (a cold start runs the same job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.codes import road_name, truck_type_name
from fleetlens.functions.numeric import half_up, truncate_long
from fleetlens.ml import delay as dl
from fleetlens.ml import style as sy
from fleetlens.ml.delay import delay_inputs
from fleetlens.ml.published import STYLE_INPUTS, boosted_prediction, nearest_style, newest_version, number_or_zero
from fleetlens.ml.registry import load_model
from fleetlens.operators.joins import join_dimension
from fleetlens.operators.status import (
    SERVICE_INTERVAL_KM,
    SERVICE_INTERVAL_STEP_KM,
    capped_delay,
    latest_per_truck,
    status_from_trips,
)
from fleetlens.operators.weather import last_weather
from fleetlens.streaming.fleet_feed import start_feed
from fleetlens.streaming.sinks import run_available, write_batch_partition

# Names shown for a route that is not in the route table.
UNKNOWN_START = "Start"
UNKNOWN_DEST = "Destination"
# Model year the service interval is computed for.
SERVICE_YEAR = 2020

# The served columns with their types, for reading the feed back.
FEED_DDL = (
    "trip_id string, truck_id string, number_plate string, route_id string, truck_mass int, departure string, "
    "arrival string, departure_time bigint, telemetry_timestamp bigint, arrival_time bigint, telemetry_lat double, "
    "telemetry_lon double, truck_speed double, truck_consumption double, avg_truck_speed double, "
    "truck_acceleration double, avg_truck_acceleration double, normal_consumption double, route_progress int, "
    "driver_class int, delay bigint, driver_acceleration int, driver_speed int, driver_brake int, incident boolean, "
    "truck_condition int, tires_efficiency int, engine_efficiency int, weather int, year int, arrived int, "
    "truck_type string, driver_duration bigint, road_type string, next_service int, service_interval int")
FEED_COLUMNS = tuple(column.split()[0] for column in FEED_DDL.split(", "))


def snapshot_rows(trips: DataFrame) -> DataFrame:
    """Scalar history snapshot of each changed trip (series replaced by last values)."""
    return trips.select(
        "trip_id", "truck_id", "plate", "route_id", "mass", "avg_speed", "avg_acceleration",
        "avg_consumption", F.col("last.tyre_tier").alias("last_tyre_tier"),
        F.col("last.engine_tier").alias("last_engine_tier"),
        F.col("last.condition_tier").alias("last_condition_tier"),
        F.col("last.road_type").alias("last_road_type"), F.col("duration_s").alias("acc_sec"),
        F.col("distance_m").alias("acc_meters"), F.col("last.arrived").alias("last_arrived"),
        F.col("last.arrived_text").alias("last_arrived_text"), "n_arrivals")


def label_rows(trips: DataFrame) -> DataFrame:
    """Trips that have reported arrival, with the elapsed seconds at the last arrival."""
    return trips.filter(F.col("label_final_s").isNotNull()).select("trip_id", "label_final_s")


def feed_rows(status: DataFrame, routes: DataFrame, trucks: DataFrame, weather: DataFrame) -> DataFrame:
    """The 36 served columns of per-truck status rows."""
    names = routes.select(F.col("route_id").alias("_rid"), "start_name", "dest_name")
    s = join_dimension(status, names, on=F.col("route_id") == F.col("_rid"))
    body = trucks.select(F.col("truck_id").alias("_tid"), "next_service_km")
    s = join_dimension(s, body, on=F.col("truck_id") == F.col("_tid"))
    s = s.join(weather.select("trip_id", F.col("weather_code").alias("_wx")), on="trip_id", how="left")
    interval = (F.lit(SERVICE_INTERVAL_KM)
                - F.lit(SERVICE_INTERVAL_STEP_KM) * (F.lit(SERVICE_YEAR) - F.col("last.truck_year"))).cast("int")
    return s.select(
        "trip_id", "truck_id", F.col("plate").alias("number_plate"), "route_id",
        F.coalesce("start_name", F.lit(UNKNOWN_START)).alias("departure"),
        F.coalesce("dest_name", F.lit(UNKNOWN_DEST)).alias("arrival"),
        truck_type_name(F.col("last.truck_type")).alias("truck_type"),
        road_name(F.col("last.road_type")).alias("road_type"),
        F.col("last.lat").alias("telemetry_lat"), F.col("last.lon").alias("telemetry_lon"),
        half_up(F.col("last.speed"), 2).alias("truck_speed"),
        half_up(F.col("last.consumption"), 2).alias("truck_consumption"),
        half_up(F.col("last.acceleration"), 2).alias("truck_acceleration"),
        number_or_zero(F.col("avg_speed")).alias("avg_truck_speed"),
        number_or_zero(F.col("avg_acceleration")).alias("avg_truck_acceleration"),
        number_or_zero(F.col("avg_consumption")).alias("normal_consumption"),
        F.col("departure_s").alias("departure_time"), F.col("last_s").alias("telemetry_timestamp"),
        F.col("arrival_s").alias("arrival_time"), F.col("delay_s").alias("delay"),
        F.col("duration_s").alias("driver_duration"),
        F.col("last.acceleration_tier").alias("driver_acceleration"),
        F.col("last.speed_tier").alias("driver_speed"), F.col("last.brake_tier").alias("driver_brake"),
        F.col("last.condition_tier").alias("truck_condition"),
        F.col("last.tyre_tier").alias("tires_efficiency"), F.col("last.engine_tier").alias("engine_efficiency"),
        truncate_long(F.col("mass")).cast("int").alias("truck_mass"),
        F.col("progress_pct").alias("route_progress"), "driver_class",
        F.coalesce(F.col("_wx"), F.lit(-1)).alias("weather"),
        F.col("last.truck_year").alias("year"), F.col("last.arrived").alias("arrived"),
        F.col("next_service_km").alias("next_service"), interval.alias("service_interval"),
        F.col("last.incident").alias("incident")).select(*FEED_COLUMNS)


def served_rows(feed: DataFrame) -> DataFrame:
    """The feed's JSON objects as columns."""
    return feed.select(F.from_json("value", FEED_DDL, {"allowNonNumericNumbers": "true"}).alias("r")).select("r.*")


def live_status_builder(spark: SparkSession, routes: DataFrame, trucks: DataFrame,
                        baselines: DataFrame, responses: DataFrame | None, models_root: str | None):
    """Build the per-truck feed rows of a set of trips (models re-read per batch)."""
    def build(trips: DataFrame, batch_id: int) -> DataFrame:
        style = load_model(spark, models_root, "kmeans") if models_root else None
        gbt = load_model(spark, models_root, "gbt") if models_root else None
        clusters = sy.score_style(trips, style)
        preds = dl.score_delay(trips, gbt).select("trip_id", F.col("predicted_delay_s").alias("prediction_s"))
        status = status_from_trips(trips, routes, baselines, preds, clusters)
        current = latest_per_truck(status.filter(F.col("n_arrivals") < 2))
        return feed_rows(current, routes, trucks, last_weather(current, responses))
    return build


def published_status_builder(routes: DataFrame, trucks: DataFrame, responses: DataFrame, baselines: DataFrame,
                             centres: DataFrame, nodes: DataFrame):
    """Build the per-truck feed rows with baselines and models published as tables.

    The newest versions are looked up in every micro-batch. Only each truck's
    current trip is scored.
    """
    def build(trips: DataFrame, batch_id: int) -> DataFrame:
        means = newest_version(baselines).dropDuplicates(["route_id"])
        status = status_from_trips(trips, routes, means).drop("delay_s", "driver_class")
        current = latest_per_truck(status.filter(F.col("n_arrivals") < 2))
        style = nearest_style(centres, {name: F.col(f"avg_{name}") for name in STYLE_INPUTS})
        delay = capped_delay(boosted_prediction(nodes, delay_inputs()))
        scored = current.withColumns({"driver_class": style.cast("int"), "delay_s": delay})
        return feed_rows(scored, routes, trucks, last_weather(current, responses))
    return build


def history_writer(history_path: str, labels_path: str):
    def write(trips: DataFrame, batch_id: int) -> None:
        write_batch_partition(snapshot_rows(trips), batch_id, history_path)
        write_batch_partition(label_rows(trips), batch_id, labels_path)
    return write


def start_live_fleet_status(readings_stream: DataFrame, routes: DataFrame, trucks: DataFrame,
                            baselines: DataFrame, responses: DataFrame | None, models_root: str | None,
                            out_root: str, checkpoint: str, kafka_options: dict | None = None,
                            watermark: str | None = None, available_now: bool = True,
                            processing_time: str | None = None):
    spark = readings_stream.sparkSession
    build = live_status_builder(spark, routes, trucks, baselines, responses, models_root)
    return start_feed(readings_stream, f"{out_root}/trip_state", f"{out_root}/feed", checkpoint, build,
                      watermark=watermark, kafka_options=kafka_options,
                      extra=history_writer(f"{out_root}/history", f"{out_root}/labels"),
                      available_now=available_now, processing_time=processing_time)


def run_live_fleet_status(*args, **kwargs) -> None:
    run_available(start_live_fleet_status(*args, **kwargs))


def labelled_history(spark: SparkSession, out_root: str) -> DataFrame:
    """History snapshots with the final label joined on read (the newest label per trip)."""
    history = spark.read.parquet(f"{out_root}/history")
    labels = spark.read.parquet(f"{out_root}/labels")
    latest = labels.groupBy("trip_id").agg(F.max_by("label_final_s", "batch_id").alias("label_final_acc_sec"))
    return history.join(latest, on="trip_id", how="left")
