"""Trip and fleet-status jobs over a folder of fleet tables.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import history as hist
from fleetlens.operators import readings as rd
from fleetlens.operators import status as st
from fleetlens.operators import trips as tr
from fleetlens.operators.weather import last_weather
from fleetlens.session import published_dir
from fleetlens.sources.artifacts import publish_table
from fleetlens.tables import Tables, written


def _status_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return st.fleet_status_rows(t.readings, t.routes, t.trip_snapshots)


def normalize_readings(spark: SparkSession, root: str) -> DataFrame:
    return rd.normalize_readings(Tables(spark, root).readings)


def trip_state(spark: SparkSession, root: str) -> DataFrame:
    return tr.trip_state(Tables(spark, root).readings)


def trip_series(spark: SparkSession, root: str) -> DataFrame:
    return tr.trip_series(Tables(spark, root).readings)


def reading_progress_series(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tr.reading_progress_series(t.readings, t.routes)


def arrived_trips(spark: SparkSession, root: str) -> DataFrame:
    return tr.arrived_trips(Tables(spark, root).readings)


def publishable_trips(spark: SparkSession, root: str) -> DataFrame:
    return tr.publishable_trips(Tables(spark, root).readings)


def speed_moving_average(spark: SparkSession, root: str) -> DataFrame:
    return tr.speed_moving_average(Tables(spark, root).readings)


def arrival_estimates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return st.arrival_estimates(tr.fold_trips(t.readings), hist.route_baselines(t.trip_snapshots))


def arrival_forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """How far the arrival times forecast at departure were off, per route."""
    t = Tables(spark, root)
    return hist.forecast_errors(tr.fold_trips(t.readings), t.published_baselines)


def decode_codes(spark: SparkSession, root: str) -> DataFrame:
    return st.decode_codes(tr.fold_trips(Tables(spark, root).readings))


def service_schedule(spark: SparkSession, root: str) -> DataFrame:
    return st.service_schedule(Tables(spark, root).trucks)


def current_fleet_status(spark: SparkSession, root: str) -> DataFrame:
    return st.current_fleet_status(_status_rows(spark, root))


def consumption_status(spark: SparkSession, root: str) -> DataFrame:
    return st.consumption_status(_status_rows(spark, root))


def warning_counts(spark: SparkSession, root: str) -> DataFrame:
    return st.warning_counts(_status_rows(spark, root))


def eco_score(spark: SparkSession, root: str) -> DataFrame:
    return st.eco_score(_status_rows(spark, root))


def above_average_flags(spark: SparkSession, root: str) -> DataFrame:
    return st.above_average_flags(_status_rows(spark, root))


def driver_flags(spark: SparkSession, root: str) -> DataFrame:
    return st.driver_flags(_status_rows(spark, root))


def filter_by_delay_alerts(spark: SparkSession, root: str) -> DataFrame:
    return st.filter_by_delay_alerts(_status_rows(spark, root))


def fleet_kpis(spark: SparkSession, root: str) -> DataFrame:
    return st.fleet_kpis(_status_rows(spark, root))


def delay_histogram(spark: SparkSession, root: str) -> DataFrame:
    return st.delay_histogram(_status_rows(spark, root))


def fleet_display(spark: SparkSession, root: str) -> DataFrame:
    return st.fleet_display(_status_rows(spark, root))


def truck_detail_labels(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    current = written(st.latest_per_truck(tr.fold_trips(t.readings).where(F.col("n_arrivals") < 2)), "current-trips")
    return st.truck_detail_labels(current, last_weather(current, t.weather_responses))


def sort_fleet(spark: SparkSession, root: str) -> DataFrame:
    return st.sort_fleet(_status_rows(spark, root))


# ---- history -----------------------------------------------------------------

def trip_finals(spark: SparkSession, root: str) -> DataFrame:
    return hist.trip_finals(Tables(spark, root).trip_snapshots)


def route_baselines(spark: SparkSession, root: str) -> DataFrame:
    """The means of every route, as published for later jobs."""
    now = dt.datetime.now(dt.timezone.utc).replace(second=0, microsecond=0)
    means = hist.route_baselines(Tables(spark, root).trip_snapshots)
    return spark.read.schema(means.schema).parquet(publish_table(means, published_dir(spark), "route_baselines", now))


def delay_labels(spark: SparkSession, root: str) -> DataFrame:
    return hist.delay_labels(Tables(spark, root).trip_snapshots)


def labelled_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return hist.labelled_snapshots(Tables(spark, root).trip_snapshots)


def route_duration_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return hist.route_duration_by_snapshot(Tables(spark, root).trip_snapshots)


def standardize_labels(spark: SparkSession, root: str) -> DataFrame:
    return hist.standardize_labels(hist.delay_labels(Tables(spark, root).trip_snapshots))


def last_of_series(spark: SparkSession, root: str) -> DataFrame:
    return hist.last_of_series(Tables(spark, root).trip_snapshots)


def training_sample(spark: SparkSession, root: str) -> DataFrame:
    return hist.training_sample(Tables(spark, root).trip_snapshots)


def trip_history_snapshots(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return hist.trip_history_snapshots(t.readings, t.routes)


def arrival_labels(spark: SparkSession, root: str) -> DataFrame:
    return hist.arrival_labels(Tables(spark, root).readings)
