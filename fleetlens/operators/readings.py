"""Reading-level clean-up shared by every trip job.

A reading is identified by its source offset ``seq``; repeated deliveries of
one offset are exact copies. Readings without a trip or an event time cannot be
placed and are left out of trip work. Order inside a trip is ``(ts_ms, seq)``,
so a late delivery takes its place by event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numeric import half_up, ms_to_s
from fleetlens.operators.sequence import number_rows, time_chunk

ORDER_COLS = ("ts_ms", "seq")


def placeable(readings: DataFrame) -> DataFrame:
    """Readings that carry a trip and an event time."""
    return readings.filter(F.col("trip_id").isNotNull() & F.col("ts_ms").isNotNull())


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per ``seq``.

    The de-duplication shuffles on ``seq``, a key with no hot values, so a trip,
    route or truck holding a large share of the rows cannot skew it; the trip
    aggregates that follow then combine map-side before their own shuffle.
    """
    return placeable(readings).dropDuplicates(["seq"])


def interval_m(readings_interval_speed: Column, readings_interval_s: Column) -> Column:
    """Metres covered since the previous report, rounded half-up to 2 dp."""
    return half_up(readings_interval_speed * readings_interval_s, 2)


def normalize_readings(readings: DataFrame) -> DataFrame:
    """Measures at 2 dp, interval metres and whole event seconds; repeats kept."""
    return readings.select(
        "seq",
        half_up(F.col("speed"), 2).alias("speed"),
        half_up(F.col("consumption"), 2).alias("consumption"),
        half_up(F.col("acceleration"), 2).alias("acceleration"),
        interval_m(F.col("interval_speed"), F.col("interval_s")).alias("interval_m"),
        ms_to_s(F.col("ts_ms")).alias("ts_s"),
    )


def chunked_distinct_readings(readings: DataFrame) -> DataFrame:
    """Distinct placeable readings with their trip's hour chunk ``_chunk``.

    Copies are removed by the ``seq`` de-duplication, which combines map-side,
    so even a reading delivered a great many times is reduced before any
    shuffle and before the per-chunk windows.
    """
    return distinct_readings(readings).withColumn("_chunk", time_chunk(F.col("ts_ms")))


def ordered_trip_readings(readings: DataFrame) -> DataFrame:
    """Distinct placeable readings numbered ``pos`` 1.. within their trip (plus ``_chunk``).

    Numbering adds each hour chunk's offset to the row number inside the chunk,
    so window partitions hold one hour of one trip, however long or hot the
    trip is.
    """
    return number_rows(chunked_distinct_readings(readings), "trip_id", list(ORDER_COLS))
