"""The trip history kept from a stream of readings, with arrival labels in a table of their own.

The history has one snapshot per trip and reporting period (six hours of UTC by
default) that brought the trip a reading. A snapshot describes the trip by all
readings received up to the period's end, so it does not depend on how the stream
was cut into micro-batches: a micro-batch writes the snapshots of its trips anew from
the first period it touches, and readers take the newest version of each.

Received readings, snapshots and labels are stored by micro-batch. Replaying one
after a restart rewrites its own partitions and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import hundredths, hundredths_half_even_int, ms_to_s
from fleetlens.operators.joins import join_dimension
from fleetlens.operators.readings import distinct_readings, interval_m, placeable
from fleetlens.operators.status import with_route
from fleetlens.operators.trips import FIRST_FIELDS, LAST_FIELDS, MEASURES, fold_trips, progress_fraction
from fleetlens.streaming.sinks import latest_by_key, run_available, write_batch_partition

PERIOD_S = 6 * 3600
READING_FIELDS = tuple(dict.fromkeys(
    ("seq", "received_ts", "trip_id", "ts_ms", "interval_speed", "interval_s", *FIRST_FIELDS, *LAST_FIELDS, *MEASURES)))
# The label that an arrived truck sends.
ARRIVED = "arr_true"
SERIES = {"ts_acc_sec": "elapsed_s", "ts_acc_meters": "cum_m", "ts_distance_pct": "progress", "ts_acc_warn": "acceleration_tier",
          "ts_brake_warn": "brake_tier", "ts_speed_warn": "speed_tier", "ts_incident": "incident"}
HISTORY_COLUMNS = (
    "trip_id", "truck_id", "plate", "route_id", "start_name", "dest_name", "mass", "avg_speed", "avg_acceleration",
    "avg_consumption", "last_tyre_tier", "last_engine_tier", "last_condition_tier", "last_road_type", "acc_sec",
    "last_arrived", "last_arrived_text", "cluster", *SERIES)


def reporting_period(period_s: int = PERIOD_S) -> Column:
    return F.floor(F.unix_seconds("received_ts") / period_s)


def period_snapshots(readings: DataFrame, routes: DataFrame, period_s: int = PERIOD_S) -> DataFrame:
    """One snapshot per trip and ``period``, with every series as a JSON array in reading order.

    Each reading meets the periods in which its trip reported from then on, a handful
    for a journey of some hours. A snapshot holds its trip's series whole, so its
    readings also fit one window.
    """
    r = distinct_readings(readings).withColumn("_received", reporting_period(period_s))
    periods = r.groupBy(F.col("trip_id").alias("_trip"), F.col("_received").alias("period")).agg(F.max("received_ts").alias("snapshot_ts"))
    seen = r.join(periods, (F.col("trip_id") == F.col("_trip")) & (F.col("_received") <= F.col("period"))).drop("_trip")
    # The fold works per trip; here every trip and period is one.
    seen = seen.withColumn("trip_id", F.struct("trip_id", "period", "snapshot_ts")).drop("period", "snapshot_ts", "_received")
    trips = with_route(fold_trips(seen, distinct=False), routes)

    whole = Window.partitionBy("trip_id")
    so_far = whole.orderBy("ts_ms", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    metres = F.coalesce(hundredths(interval_m(F.col("interval_speed"), F.col("interval_s"))), F.lit(0).cast("long"))
    steps = seen.select(
        "trip_id", "ts_ms", "seq", "acceleration_tier", "brake_tier", "speed_tier", "incident",
        (ms_to_s(F.col("ts_ms")) - ms_to_s(F.min("ts_ms").over(whole))).alias("elapsed_s"),
        hundredths_half_even_int(F.sum(metres).over(so_far)).alias("cum_m"))
    series = steps.groupBy("trip_id").agg(F.sort_array(F.collect_list(F.struct(
        "ts_ms", "seq", "elapsed_s", "cum_m", "acceleration_tier", "brake_tier", "speed_tier", "incident"))).alias("steps"))

    def text(name: str) -> Column:
        if name == "progress":
            return F.to_json(F.transform("steps", lambda s: progress_fraction(s["cum_m"], F.col("route_length_m"))))
        return F.to_json(F.transform("steps", lambda s: s[name]))

    return trips.join(series, "trip_id").select(
        "trip_id.*", "truck_id", "plate", "route_id", "start_name", "dest_name", "mass", *[f"avg_{m}" for m in MEASURES],
        *[F.col(f"last.{c}").alias(f"last_{c}") for c in ("tyre_tier", "engine_tier", "condition_tier", "road_type")],
        F.col("duration_s").alias("acc_sec"), F.col("last.arrived").alias("last_arrived"),
        F.col("last.arrived_text").alias("last_arrived_text"), F.lit(0).alias("cluster"),
        *[text(name).alias(column) for column, name in SERIES.items()])


def history_writer(spark: SparkSession, routes: DataFrame, out: str, period_s: int = PERIOD_S):
    """``foreachBatch`` function: store the readings, then the snapshots and labels that they change."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(placeable(batch).select(*READING_FIELDS), batch_id, f"{out}/received")
        received = spark.read.parquet(f"{out}/received").where(F.col("batch_id") <= batch_id)
        touched = (received.where(F.col("batch_id") == batch_id).groupBy(F.col("trip_id").alias("_trip"))
                   .agg(F.min(reporting_period(period_s)).alias("_from")))
        own = join_dimension(received.drop("batch_id"), touched, F.col("trip_id") == F.col("_trip"), "left_semi")
        snapshots = period_snapshots(own, routes, period_s).join(
            touched, (F.col("trip_id") == F.col("_trip")) & (F.col("period") >= F.col("_from"))).drop("_trip", "_from")
        write_batch_partition(snapshots, batch_id, f"{out}/history")
        written = spark.read.parquet(f"{out}/history").where(F.col("batch_id") == batch_id)
        # A snapshot that is no longer an arrival takes its label back.
        labels = written.select("trip_id", "period", F.when(F.col("last_arrived_text") == ARRIVED, F.col("acc_sec")).alias("final_acc_sec"))
        write_batch_partition(labels, batch_id, f"{out}/labels")
    return write


def run_history(readings_stream: DataFrame, routes: DataFrame, out: str, checkpoint: str, period_s: int = PERIOD_S) -> None:
    """Take in all readings available now, then stop (restartable from ``checkpoint``)."""
    writer = history_writer(readings_stream.sparkSession, routes, out, period_s)
    run_available(readings_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(writer).trigger(availableNow=True))


def read_history(spark: SparkSession, out: str) -> DataFrame:
    """The newest version of every snapshot, with the trip's final duration once it has arrived."""
    key = ["trip_id", "period"]
    labels = latest_by_key(spark.read.parquet(f"{out}/labels"), key, ["batch_id"]).where(F.col("final_acc_sec").isNotNull())
    final = labels.groupBy("trip_id").agg(F.max_by("final_acc_sec", "period").alias("label_final_acc_sec"))
    rows = latest_by_key(spark.read.parquet(f"{out}/history"), key, ["batch_id"])
    return rows.join(final, "trip_id", "left").select(
        *HISTORY_COLUMNS, "label_final_acc_sec", F.col("period").alias("batch_id"), "snapshot_ts")
