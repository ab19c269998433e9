"""Each truck's current status from the status feed, whatever order its messages arrive in.

A message describes a trip at a moment, and old states are sent again later. A
truck's current message is therefore the one that describes the latest moment, not
the last to arrive. Its state also keeps the messages that would become current if
everything received before some time were left out: those that arrived after all
messages ahead of them. There is usually one. So the view can be reset to any time
when it is read, without going through the feed again.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlens.functions.json_text import is_whole_json, text_field, whole_number_field
from fleetlens.streaming.sinks import latest_by_key, partition_writer, run_available
from fleetlens.tables import read_if_present

# In the order that decides which message is ahead; a missing value ranks lowest.
RANKED_BY = ("telemetry_timestamp", "departure_time", "trip_id", "msg_us", "msg_partition", "msg_offset")
CARRIED = ("route_progress", "arrived", "value")
MESSAGE = ("struct<telemetry_timestamp: bigint, departure_time: bigint, trip_id: string, msg_us: bigint, msg_partition: int, "
           "msg_offset: bigint, route_progress: int, arrived: int, value: string>")
UPDATES = "truck_id string, messages string"

# Python workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def status_messages(feed: DataFrame) -> DataFrame:
    """The messages that are one JSON object with a text ``truck_id`` and a whole-number ``telemetry_timestamp``."""
    parsed = feed.where(is_whole_json(F.col("value"))).withColumn("_v", F.try_parse_json("value"))
    whole = lambda name: whole_number_field(F.col("_v"), name).alias(name)
    rows = parsed.select(
        text_field(F.col("_v"), "truck_id").alias("truck_id"), whole("telemetry_timestamp"), whole("departure_time"),
        text_field(F.col("_v"), "trip_id").alias("trip_id"), F.unix_micros("msg_ts").alias("msg_us"), "msg_partition", "msg_offset",
        whole("route_progress"), whole("arrived"), "value")
    return rows.where(F.col("truck_id").isNotNull() & F.col("telemetry_timestamp").isNotNull())


def _rank(message: dict) -> tuple:
    return tuple((message[name] is not None, message[name]) for name in RANKED_BY)


def current_for_some_reset(messages: Iterable[dict]) -> list[dict]:
    """The messages that are ahead of all that arrived at their time or later, the foremost first."""
    kept: list[dict] = []
    for message in sorted(messages, key=_rank, reverse=True):
        if not kept or message["msg_us"] > kept[-1]["msg_us"]:
            kept.append(message)
    return kept


def _update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    kept = json.loads(state.get[0]) if state.exists else []
    for frame in frames:
        # Whole numbers with gaps among them arrive as floating-point numbers.
        columns = {name: [None if pd.isna(x) else x for x in frame[name].astype(object)] for name in (*RANKED_BY, *CARRIED)}
        rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
        rows = [{n: int(v) if v is not None and n not in ("trip_id", "value") else v for n, v in row.items()} for row in rows]
        kept = current_for_some_reset([*kept, *rows])
    text = json.dumps(kept, ensure_ascii=False)
    state.update((text,))
    yield pd.DataFrame({"truck_id": [key[0]], "messages": [text]})


def run_current_trucks(feed_stream: DataFrame, out: str, checkpoint: str) -> None:
    """Take in all messages available now, then stop (restartable from ``checkpoint``)."""
    updates = status_messages(feed_stream).groupBy("truck_id").applyInPandasWithState(
        _update, UPDATES, "messages string", "update", GroupStateTimeout.NoTimeout)
    run_available(updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(partition_writer(out)).trigger(availableNow=True))


def read_current_trucks(spark: SparkSession, out: str, reset: dt.datetime | None = None) -> DataFrame:
    """One row per truck with a message since ``reset`` (UTC if it names no zone): its fields and its unchanged text."""
    rows = read_if_present(spark, out, f"{UPDATES}, batch_id long")
    messages = F.from_json("messages", f"array<{MESSAGE}>")
    if reset is not None:
        since = int(reset.replace(tzinfo=reset.tzinfo or dt.timezone.utc).timestamp() * 1_000_000)
        messages = F.filter(messages, lambda m: m["msg_us"] >= since)
    current = latest_by_key(rows, ["truck_id"], ["batch_id"]).select("truck_id", F.get(messages, 0).alias("m"))
    return current.where(F.col("m").isNotNull()).select(
        "truck_id", *[f"m.{name}" for name in ("trip_id", "telemetry_timestamp", "route_progress", "arrived", "value")])
