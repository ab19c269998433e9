"""Topic ingestion: parse telemetry messages, land readings, quarantine the rest.

Each micro-batch is split once (persisted, so the parse runs one time) into
parsed readings and rejected messages, both written as that batch's
partition. A replayed batch after a restart rewrites the same partitions, so
no message is lost or landed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.telemetry import READING_COLUMNS, split_telemetry
from fleetlens.streaming.sinks import run_available, write_batch_partition


def ingest_writer(readings_path: str, quarantine_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good, bad = split_telemetry(batch)
            write_batch_partition(good, batch_id, readings_path)
            write_batch_partition(bad, batch_id, quarantine_path)
        finally:
            batch.unpersist()
    return write


def start_ingest(messages_stream: DataFrame, readings_path: str, quarantine_path: str,
                 checkpoint: str, available_now: bool = True):
    w = (messages_stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(ingest_writer(readings_path, quarantine_path)))
    return w.trigger(availableNow=True) if available_now else w


def run_ingest(messages_stream: DataFrame, readings_path: str, quarantine_path: str,
               checkpoint: str) -> None:
    run_available(start_ingest(messages_stream, readings_path, quarantine_path, checkpoint))


def landed_readings(spark: SparkSession, readings_path: str) -> DataFrame:
    return spark.read.parquet(readings_path).select("msg_partition", "msg_offset", *READING_COLUMNS)
