"""The status feed: one JSON object per truck, kept current from the readings stream.

Each micro-batch folds its readings into the trip state (update mode), stores
the changed trips under the batch id, and rewrites the feed entry of every
truck those trips belong to. A truck's entry is computed from all of its
trips, so the last write per truck is always its current row; a truck without
a publishable trip gets a tombstone (null value). Replaying a batch after a
restart rewrites the same partitions, so delivery is at least once and a
reader taking the last value per key sees each truck exactly once.

With Kafka options the feed goes to a topic keyed by truck instead of a
folder; compaction on the topic then keeps the latest value per truck.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.streaming.sinks import latest_by_key, run_available, write_batch_partition
from fleetlens.streaming.trip_state import trip_state_updates

KEY = "truck_id"


def feed_records(rows: DataFrame, touched: DataFrame, key: str = KEY) -> DataFrame:
    """``key, value`` records: JSON of every row (nulls written) and tombstones for the rest."""
    value = F.to_json(F.struct(*[F.col(c) for c in rows.columns]), {"ignoreNullFields": "false"})
    kv = rows.select(F.col(key).alias("key"), value.alias("value"))
    return (touched.select(F.col(key).alias("key")).distinct()
            .join(kv, on="key", how="left"))


def write_feed(records: DataFrame, batch_id: int, path: str | None = None,
               kafka_options: dict | None = None) -> None:
    if kafka_options:
        records.selectExpr("CAST(key AS STRING) AS key", "value").write.format("kafka") \
            .options(**kafka_options).save()
    else:
        write_batch_partition(records, batch_id, path)


def read_feed(spark: SparkSession, path: str, key: str = KEY) -> DataFrame:
    """The last value per key, tombstones removed: ``key, value``."""
    rows = spark.read.parquet(path)
    latest = latest_by_key(rows, ["key"], ["batch_id"])
    return latest.filter(F.col("value").isNotNull()).select(F.col("key").alias(key), "value")


def feed_writer(spark: SparkSession, state_path: str, feed_path: str | None,
                build_rows: Callable[[DataFrame, int], DataFrame],
                kafka_options: dict | None = None,
                extra: Callable[[DataFrame, int], None] | None = None):
    """``foreachBatch`` function: store changed trips, then rewrite their trucks' entries."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # The changed trips are written once and every later step reads them back,
        # so the micro-batch's aggregate is computed a single time.
        write_batch_partition(batch, batch_id, state_path)
        state = spark.read.parquet(state_path)
        changed = state.filter(F.col("batch_id") == batch_id).drop("batch_id")
        if extra is not None:
            extra(changed, batch_id)
        touched = changed.filter(F.col(KEY).isNotNull()).select(KEY).distinct()
        trips = latest_by_key(state, ["trip_id"], ["batch_id"]).drop("batch_id")
        trips = trips.join(touched, on=KEY, how="left_semi")
        rows = build_rows(trips, batch_id)
        write_feed(feed_records(rows, touched), batch_id, feed_path, kafka_options)
    return write


def start_feed(readings_stream: DataFrame, state_path: str, feed_path: str | None, checkpoint: str,
               build_rows: Callable[[DataFrame, int], DataFrame], watermark: str | None = None,
               kafka_options: dict | None = None, extra=None, available_now: bool = True,
               processing_time: str | None = None):
    spark = readings_stream.sparkSession
    updates = trip_state_updates(readings_stream, watermark)
    w = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(feed_writer(spark, state_path, feed_path, build_rows, kafka_options, extra)))
    if processing_time:
        return w.trigger(processingTime=processing_time)
    return w.trigger(availableNow=True) if available_now else w


def run_feed(readings_stream: DataFrame, state_path: str, feed_path: str, checkpoint: str,
             build_rows: Callable[[DataFrame, int], DataFrame], **kwargs) -> None:
    run_available(start_feed(readings_stream, state_path, feed_path, checkpoint, build_rows, **kwargs))
