"""Closing trips that nothing more is heard of, so that the live state stays small.

A trip closes once more than ``idle_hours`` pass after one of its readings without
another. The clock is the time of receipt of all readings. A trip's state is a few
running figures; when the watermark shows that it has closed, only a mark remains,
which sends later readings of the trip to a table of their own.

Every micro-batch stores the figures of the trips it touched. Which trips are closed is
decided when they are read, against the latest receipt so far, so a trip that closes
after the last reading of its own counts at once. Readings must arrive roughly in order
of receipt: within ``WATERMARK`` of the latest one.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlens.functions.numeric import hundredths, hundredths_half_even_int, ms_to_s
from fleetlens.operators.readings import interval_m
from fleetlens.streaming.sinks import latest_by_key, run_available, write_batch_partition
from fleetlens.streaming.trip_state import dedupe_stream

IDLE_HOURS = 24
WATERMARK = "1 hour"
# The label that an arrived truck sends.
ARRIVED = "arr_true"
FIGURES = "first_ms long, last_ms long, arrived boolean, hundredths long, n_readings long"
# A row is either a trip's figures or, with ``seq``, a late reading.
ROWS = f"trip_id string, truck_id string, heard_us long, {FIGURES}, seq long, ts_ms long"

# Python workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def add_readings(held: dict | None, readings: pd.DataFrame, idle_us: int) -> tuple[dict, pd.DataFrame]:
    """The trip's figures with ``readings`` (in order of receipt) taken in, and those that came too late."""
    heard = readings["received_us"]
    gaps = heard - heard.shift(fill_value=held["heard_us"] if held else int(heard.iloc[0]))
    late = (gaps > idle_us).cummax()
    taken = readings[~late]
    held = held or {"first": [2**63 - 1, 0], "truck_id": None, "last": [-2**63, 0], "arrived": False, "hundredths": 0, "n_readings": 0}
    if len(taken):
        ordered = taken.sort_values(["ts_ms", "seq"])
        first, last = ordered.iloc[0], ordered.iloc[-1]
        if [int(first.ts_ms), int(first.seq)] < held["first"]:
            held |= {"first": [int(first.ts_ms), int(first.seq)], "truck_id": first.truck_id}
        if [int(last.ts_ms), int(last.seq)] > held["last"]:
            held |= {"last": [int(last.ts_ms), int(last.seq)], "arrived": bool(last.arrived)}
        held |= {"hundredths": held["hundredths"] + int(taken["hundredths"].sum()), "n_readings": held["n_readings"] + len(taken),
                 "heard_us": int(taken["received_us"].iloc[-1])}
    return held | {"closed": bool(late.any())}, readings[late]


def closer(idle_us: int):
    """The stateful function for one trip."""
    columns = [c.split()[0] for c in ROWS.split(", ")]

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = json.loads(state.get[0]) if state.exists else None
        if state.hasTimedOut:
            state.update((json.dumps({"closed": True}),))
            return
        readings = pd.concat(frames, ignore_index=True).sort_values(["received_us", "seq"])
        if held and held["closed"]:
            late = readings
        else:
            held, late = add_readings(held, readings, idle_us)
            row = {**held, "trip_id": key[0], "first_ms": held["first"][0], "last_ms": held["last"][0]}
            yield pd.DataFrame([row]).reindex(columns=columns)
        if len(late):
            yield late.assign(heard_us=late["received_us"], trip_id=key[0]).drop(columns="hundredths").reindex(columns=columns)
        state.update((json.dumps({"closed": True} if held["closed"] else held),))
        if not held["closed"]:
            state.setTimeoutTimestamp(max((held["heard_us"] + idle_us) // 1000, state.getCurrentWatermarkMs()) + 1)

    return update


def run_idle_trips(readings_stream: DataFrame, out: str, checkpoint: str, idle_hours: float = IDLE_HOURS) -> None:
    """Take in all readings available now, then stop (restartable from ``checkpoint``)."""
    metres = F.coalesce(hundredths(interval_m(F.col("interval_speed"), F.col("interval_s"))), F.lit(0).cast("long"))
    # Readings are shuffled by offset and then by trip, so what the figures need is worked out before.
    needed = readings_stream.select(
        "trip_id", "truck_id", "seq", "ts_ms", F.col("arrived_text").eqNullSafe(ARRIVED).alias("arrived"),
        metres.alias("hundredths"), "received_ts")
    rows = dedupe_stream(needed, WATERMARK).withColumn("received_us", F.unix_micros("received_ts"))
    updates = rows.groupBy("trip_id").applyInPandasWithState(
        closer(int(idle_hours * 3_600_000_000)), ROWS, "held string", "append", GroupStateTimeout.EventTimeTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch_partition(batch.where("seq is null").drop("seq", "ts_ms"), batch_id, f"{out}/trips")
        write_batch_partition(batch.where("seq is not null").select("trip_id", "truck_id", "seq", "ts_ms", "heard_us"), batch_id, f"{out}/late")
        batch.unpersist()

    run_available(updates.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True))


def read_late_readings(spark: SparkSession, out: str) -> DataFrame:
    """Readings received after their trip had closed."""
    late = spark.read.schema("trip_id string, truck_id string, seq long, ts_ms long, heard_us long, batch_id long").parquet(f"{out}/late")
    return late.select("trip_id", "truck_id", "seq", "ts_ms", F.timestamp_micros("heard_us").alias("received_ts"))


def read_closed_trips(spark: SparkSession, out: str, idle_hours: float = IDLE_HOURS) -> DataFrame:
    """One row per closed trip, with its final figures."""
    trips = spark.read.schema(f"trip_id string, truck_id string, heard_us long, {FIGURES}, batch_id long").parquet(f"{out}/trips")
    clock = trips.select("heard_us").unionAll(read_late_readings(spark, out).select(F.unix_micros("received_ts"))).agg(F.max("heard_us")).first()[0]
    closed_us = F.col("heard_us") + int(idle_hours * 3_600_000_000)
    return latest_by_key(trips, ["trip_id"], ["batch_id"]).where(closed_us < F.lit(clock)).select(
        "trip_id", "truck_id", F.timestamp_micros(closed_us).alias("closed_ts"), "arrived",
        (ms_to_s(F.col("last_ms")) - ms_to_s(F.col("first_ms"))).alias("duration_s"),
        hundredths_half_even_int(F.col("hundredths")).alias("distance_m"), "n_readings")
