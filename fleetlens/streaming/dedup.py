"""De-duplication of the readings stream before any aggregation.

Two deliveries are the same report when they agree in trip, event time and
arrival flag (a paused truck repeats its last report under the same time).
The kept row is the one with the smallest ``seq``, whatever the arrival order:
a grouped ``min_by`` in update mode, so a smaller ``seq`` arriving later
replaces the row kept so far. With ``watermark`` the state of a key is dropped
once event time passes it by that delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.readings import placeable
from fleetlens.streaming.sinks import latest_by_key, partition_writer, run_available

REPEAT_KEY = ("trip_id", "ts_ms", "arrived")
KEPT_COLUMNS = ("seq", "trip_id", "ts_ms", "arrived", "truck_id", "route_id", "speed", "lat", "lon")


def deduplicate_readings(readings: DataFrame, watermark: str | None = None) -> DataFrame:
    """Works on a batch or a stream: one row per repeat key, the smallest ``seq``."""
    r = placeable(readings)
    keys = list(REPEAT_KEY)
    if watermark is not None:
        r = r.withColumn("_event_ts", F.timestamp_millis("ts_ms")).withWatermark("_event_ts", watermark)
        keys = keys + ["_event_ts"]
    others = [c for c in r.columns if c not in keys]
    kept = r.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col("seq")).alias("_k"))
    return kept.select(*keys, "_k.*").select(*r.columns).drop("_event_ts")


def start_dedup(readings_stream: DataFrame, out_path: str, checkpoint: str,
                watermark: str | None = None):
    kept = deduplicate_readings(readings_stream, watermark)
    return (kept.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(partition_writer(out_path)).trigger(availableNow=True))


def run_dedup(readings_stream: DataFrame, out_path: str, checkpoint: str,
              watermark: str | None = None) -> None:
    run_available(start_dedup(readings_stream, out_path, checkpoint, watermark))


def kept_readings(spark: SparkSession, out_path: str) -> DataFrame:
    """Rows kept so far: per repeat key the newest emitted row (the smallest ``seq`` seen)."""
    rows = spark.read.parquet(out_path)
    latest = latest_by_key(rows, list(REPEAT_KEY), ["batch_id"])
    return latest.select(*KEPT_COLUMNS)
