"""Trip state kept current from a stream of readings.

The stream is folded with the same aggregate as the batch job, in update mode:
each micro-batch emits the trips it changed, and the sink stores them under
the batch id. The current state of a trip is its row from the newest batch,
which equals the batch fold over every reading delivered so far. A late
reading simply takes its place in the ``(ts_ms, seq)`` order.

State: the de-duplication of ``seq`` and the per-trip partial aggregates live
in the state store (RocksDB in production sessions). Passing ``watermark``
bounds the de-duplication state to that delay on ingest time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.readings import placeable
from fleetlens.operators.trips import fold_trips
from fleetlens.streaming.sinks import latest_by_key, partition_writer, run_available

STATE_COLUMNS = (
    "trip_id", "truck_id", "route_id", "plate", "mass", "first_s", "last_s", "duration_s",
    "last_lat", "last_lon", "last_speed", "last_road_type", "last_arrived", "avg_speed",
    "avg_acceleration", "avg_consumption", "distance_m", "n_readings", "n_arrivals",
)


def dedupe_stream(readings: DataFrame, watermark: str | None = None) -> DataFrame:
    """Placeable readings once per ``seq``; bounded by ``watermark`` on ingest time if given."""
    r = placeable(readings)
    if watermark is None:
        return r.dropDuplicates(["seq"])
    return r.withWatermark("received_ts", watermark).dropDuplicatesWithinWatermark(["seq"])


def trip_state_updates(readings: DataFrame, watermark: str | None = None) -> DataFrame:
    """Streaming trip aggregate (update mode): wide trip rows including ``last``."""
    deduped = dedupe_stream(readings, watermark)
    return fold_trips(deduped, distinct=False)


def state_columns(folded: DataFrame) -> DataFrame:
    return folded.select(
        "trip_id", "truck_id", "route_id", "plate", "mass", "first_s", "last_s", "duration_s",
        F.col("last.lat").alias("last_lat"), F.col("last.lon").alias("last_lon"),
        F.col("last.speed").alias("last_speed"), F.col("last.road_type").alias("last_road_type"),
        F.col("last.arrived").alias("last_arrived"), "avg_speed", "avg_acceleration",
        "avg_consumption", "distance_m", "n_readings", "n_arrivals")


def start_trip_state(readings_stream: DataFrame, state_path: str, checkpoint: str,
                     watermark: str | None = None, available_now: bool = True,
                     processing_time: str | None = None):
    """Start the trip-state query; returns the builder's started ``StreamingQuery``."""
    updates = state_columns(trip_state_updates(readings_stream, watermark))
    w = (updates.writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(partition_writer(state_path)))
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    elif available_now:
        w = w.trigger(availableNow=True)
    return w


def run_trip_state(readings_stream: DataFrame, state_path: str, checkpoint: str,
                   watermark: str | None = None) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    run_available(start_trip_state(readings_stream, state_path, checkpoint, watermark))


def current_trip_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Current state per trip: the trip's row from the newest micro-batch."""
    rows = spark.read.parquet(state_path)
    return latest_by_key(rows, ["trip_id"], ["batch_id"]).select(*STATE_COLUMNS)
