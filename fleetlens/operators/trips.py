"""Trip state: readings folded into one row per trip, and per-reading series.

The fold is one grouped aggregate on ``trip_id`` whose every part (first and
last reading by ``(ts_ms, seq)``, sums and counts) combines map-side, so a
shuffle carries partial states rather than readings. Means of two-decimal
values are summed in integer hundredths and rounded once at the end, which
makes the result exact and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import (
    half_even,
    hundredths,
    hundredths_half_even_int,
    mean_hundredths_half_up,
    ms_to_s,
)
from fleetlens.operators.joins import join_dimension
from fleetlens.operators.sequence import neighbour_values
from fleetlens.operators.readings import (
    chunked_distinct_readings,
    distinct_readings,
    half_up,
    interval_m,
    ordered_trip_readings,
)

# Route length assumed for a trip whose route is not in the route table, in metres.
UNKNOWN_ROUTE_LENGTH_M = 100000

FIRST_FIELDS = ("truck_id", "route_id", "plate", "mass")
LAST_FIELDS = (
    "lat", "lon", "speed", "consumption", "acceleration", "road_type", "arrived",
    "arrived_text", "truck_type", "truck_year", "speed_tier", "brake_tier",
    "acceleration_tier", "engine_tier", "tyre_tier", "condition_tier", "incident",
)
MEASURES = ("speed", "acceleration", "consumption")


def _order_key():
    return F.struct("ts_ms", "seq")


def fold_trips(readings: DataFrame, distinct: bool = True) -> DataFrame:
    """The trip aggregate with every fact later jobs need.

    Columns: trip state plus ``last`` (a struct with the last reading's fields).
    ``distinct=False`` skips the de-duplication for input that is already
    distinct, such as a de-duplicated stream.
    """
    r = distinct_readings(readings) if distinct else readings
    r = r.withColumn(
        "_im", hundredths(interval_m(F.col("interval_speed"), F.col("interval_s"))))
    aggs = [
        F.min_by(F.struct("ts_ms", *FIRST_FIELDS), _order_key()).alias("first"),
        F.max_by(F.struct("ts_ms", *LAST_FIELDS), _order_key()).alias("last"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(F.col("arrived") == 1, True)).alias("n_arrivals"),
        F.max_by(F.col("ts_ms"), F.when(F.col("arrived") == 1, _order_key())).alias("_arrived_ms"),
        F.sum(F.coalesce(F.col("_im"), F.lit(0))).alias("_dist_h"),
    ]
    for m in MEASURES:
        aggs += [
            F.sum(hundredths(F.col(m))).alias(f"_{m}_h"),
            F.count(hundredths(F.col(m))).alias(f"_{m}_n"),
            F.max(F.isnan(F.col(m))).alias(f"_{m}_nan"),
        ]
    folded = r.groupBy("trip_id").agg(*aggs)
    first_s = ms_to_s(F.col("first.ts_ms"))
    last_s = ms_to_s(F.col("last.ts_ms"))
    cols = [
        F.col("trip_id"),
        *[F.col(f"first.{c}").alias(c) for c in FIRST_FIELDS],
        first_s.alias("first_s"),
        last_s.alias("last_s"),
        (last_s - first_s).alias("duration_s"),
    ]
    for m in MEASURES:
        mean = mean_hundredths_half_up(F.col(f"_{m}_h"), F.col(f"_{m}_n"))
        cols.append(F.when(F.col(f"_{m}_nan"), F.lit(float("nan"))).otherwise(mean).alias(f"avg_{m}"))
    cols += [
        hundredths_half_even_int(F.col("_dist_h")).alias("distance_m"),
        "n_readings",
        "n_arrivals",
        (ms_to_s(F.col("_arrived_ms")) - first_s).alias("label_final_s"),
        "last",
    ]
    return folded.select(*cols)


def trip_state(readings: DataFrame) -> DataFrame:
    """One current row per trip: the columns of the trip-state table."""
    t = fold_trips(readings)
    return t.select(
        "trip_id", "truck_id", "route_id", "plate", "mass", "first_s", "last_s", "duration_s",
        F.col("last.lat").alias("last_lat"),
        F.col("last.lon").alias("last_lon"),
        F.col("last.speed").alias("last_speed"),
        F.col("last.road_type").alias("last_road_type"),
        F.col("last.arrived").alias("last_arrived"),
        "avg_speed", "avg_acceleration", "avg_consumption", "distance_m",
        "n_readings", "n_arrivals",
    )


def route_lengths(routes: DataFrame) -> DataFrame:
    """Route length in whole metres (half-up), one row per route."""
    return routes.select(
        "route_id", half_up(F.col("distance_meters")).cast("long").alias("route_length_m"))


def with_route_length(trips: DataFrame, routes: DataFrame, route_col: str = "route_id") -> DataFrame:
    """Attach ``route_length_m``; unknown or missing routes get the default length.

    The route table is a fixed dimension, so it is broadcast after a size check
    and a route that carries a large share of the readings causes no skew.
    """
    lengths = route_lengths(routes).withColumnRenamed("route_id", "_rid")
    joined = join_dimension(trips, lengths, on=F.col(route_col) == F.col("_rid"))
    return joined.drop("_rid").withColumn(
        "route_length_m",
        F.coalesce(F.col("route_length_m"), F.lit(UNKNOWN_ROUTE_LENGTH_M).cast("long")))


def progress_fraction(distance_m, length_m):
    """Covered fraction of the route at 4 dp (half-even); null for a zero length."""
    return F.when(length_m != 0, half_even(distance_m / length_m, 4))


def trip_series(readings: DataFrame) -> DataFrame:
    """Long-form series: one aligned row per trip and reading, ``pos`` from 1.

    Replaces arrays of values per trip: every series stays aligned on ``pos``
    and a long trip never becomes one huge row.
    """
    r = ordered_trip_readings(readings)
    return r.select(
        "trip_id", "pos", "ts_ms", "lat", "lon",
        interval_m(F.col("interval_speed"), F.col("interval_s")).alias("interval_m"),
        half_up(F.col("speed"), 2).alias("speed"),
        half_up(F.col("consumption"), 2).alias("consumption"),
        half_up(F.col("acceleration"), 2).alias("acceleration"),
        "speed_tier", "brake_tier", "acceleration_tier", "incident",
        "tyre_tier", "engine_tier", "arrived",
    )


def running_trip_values(readings: DataFrame) -> DataFrame:
    """Ordered distinct readings with running trip values up to each reading.

    Adds ``first_route_id``, ``first_truck_id``, ``elapsed_s``, ``distance_m``,
    the running means ``avg_speed``, ``avg_acceleration``, ``avg_consumption``
    (as in trip state) and ``last_arrival_ms`` (the trip's last arrival).

    Running totals are the totals of the earlier hour chunks of the trip (one
    small row per chunk, accumulated by a window over chunks) plus the running
    totals inside the reading's own chunk, so no window holds a whole trip.
    """
    r = chunked_distinct_readings(readings)
    r = r.withColumn("_im", F.coalesce(hundredths(interval_m(F.col("interval_speed"), F.col("interval_s"))),
                                       F.lit(0).cast("long")))
    for m in MEASURES:
        r = (r.withColumn(f"_{m}_h", hundredths(F.col(m)))
             .withColumn(f"_{m}_nan", F.isnan(F.col(m)).cast("int")))
    sums = ["_im"] + [f"_{m}_h" for m in MEASURES]
    counts = [f"_{m}_h" for m in MEASURES]
    flags = [f"_{m}_nan" for m in MEASURES]

    # Running totals inside each (trip, hour) chunk. The chunk totals below come
    # from the same distinct readings; the de-duplication shuffle is shared
    # (reused by adaptive execution) and the chunk totals combine map-side.
    local = Window.partitionBy("trip_id", "_chunk").orderBy("ts_ms", "seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    r = r.select("*", F.row_number().over(Window.partitionBy("trip_id", "_chunk").orderBy("ts_ms", "seq"))
                 .alias("_local"),
                 *[F.sum(c).over(local).alias(f"{c}_l") for c in sums],
                 *[F.count(c).over(local).alias(f"{c}_nl") for c in counts],
                 *[F.max(c).over(local).alias(f"{c}_l") for c in flags])

    chunk_aggs = ([F.sum(c).alias(f"{c}_c") for c in sums]
                  + [F.count(c).alias(f"{c}_nc") for c in counts]
                  + [F.max(c).alias(f"{c}_c") for c in flags]
                  + [F.count(F.lit(1)).alias("_rows_c"),
                     F.min_by(F.struct("ts_ms", "route_id", "truck_id"), F.struct("ts_ms", "seq")).alias("_first_c"),
                     F.max(F.when(F.col("arrived") == 1, F.col("ts_ms"))).alias("_arr_c")])
    chunks = r.groupBy("trip_id", "_chunk").agg(*chunk_aggs)
    by_chunk = Window.partitionBy("trip_id").orderBy("_chunk")
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = chunks.select(
        "trip_id", "_chunk",
        *[F.coalesce(F.sum(f"{c}_c").over(earlier), F.lit(0)).alias(f"{c}_o") for c in sums],
        *[F.coalesce(F.sum(f"{c}_nc").over(earlier), F.lit(0)).alias(f"{c}_no") for c in counts],
        *[F.coalesce(F.max(f"{c}_c").over(earlier), F.lit(0)).alias(f"{c}_o") for c in flags],
        F.coalesce(F.sum("_rows_c").over(earlier), F.lit(0)).alias("_rows_o"),
        F.first("_first_c").over(whole).alias("_first"),
        F.max("_arr_c").over(whole).alias("last_arrival_ms"))

    r = r.join(offsets, on=["trip_id", "_chunk"], how="inner")

    def total(c):
        return F.col(f"{c}_o") + F.coalesce(F.col(f"{c}_l"), F.lit(0))
    out = r.select(
        *readings_columns(r),
        (F.col("_rows_o") + F.col("_local")).cast("int").alias("pos"),
        F.col("_first.route_id").alias("first_route_id"),
        F.col("_first.truck_id").alias("first_truck_id"),
        (ms_to_s(F.col("ts_ms")) - ms_to_s(F.col("_first.ts_ms"))).alias("elapsed_s"),
        hundredths_half_even_int(total("_im")).alias("distance_m"),
        *[F.when(total(f"_{m}_nan") > 0, F.lit(float("nan")))
          .otherwise(mean_hundredths_half_up(total(f"_{m}_h"), F.col(f"_{m}_h_no") + F.col(f"_{m}_h_nl")))
          .alias(f"avg_{m}") for m in MEASURES],
        (ms_to_s(F.col("last_arrival_ms")) - ms_to_s(F.col("_first.ts_ms"))).alias("label_final_s"))
    return out


def readings_columns(df: DataFrame) -> list[str]:
    """The reading columns of a frame, without helper columns (those starting with ``_``)."""
    return [c for c in df.columns if not c.startswith("_") and c != "last_arrival_ms"]


def reading_progress_series(readings: DataFrame, routes: DataFrame) -> DataFrame:
    """Per reading: seconds since the trip start, cumulative metres, route fraction."""
    r = running_trip_values(readings).select(
        "trip_id", "pos", "elapsed_s", F.col("distance_m").alias("cum_m"), "first_route_id")
    r = with_route_length(r, routes, "first_route_id")
    return r.select(
        "trip_id", "pos", "elapsed_s", "cum_m",
        progress_fraction(F.col("cum_m"), F.col("route_length_m")).alias("progress"))


def arrived_trips(readings: DataFrame) -> DataFrame:
    """Trips whose last reading says ``arr_true``, with the elapsed seconds."""
    t = fold_trips(readings)
    return t.filter(F.col("last.arrived_text") == "arr_true").select(
        "trip_id", "truck_id", F.col("duration_s").alias("elapsed_s"))


def publishable_trips(readings: DataFrame) -> DataFrame:
    """Trips with fewer than two arrival readings."""
    t = fold_trips(readings)
    return t.filter(F.col("n_arrivals") < 2).select("trip_id", "n_arrivals")


def speed_moving_average(readings: DataFrame) -> DataFrame:
    """Mean of the non-null rounded speeds of the three previous readings."""
    r = ordered_trip_readings(readings).select(
        "trip_id", "pos", half_up(F.col("speed"), 2).alias("speed2"))
    r = neighbour_values(r, "trip_id", prev={"speed2": 3})
    prev = [F.col(f"prev{i}_speed2") for i in (1, 2, 3)]
    n = sum((p.isNotNull().cast("int") for p in prev), F.lit(0))
    total = sum((F.coalesce(p, F.lit(0.0)) for p in prev), F.lit(0.0))
    return r.select("trip_id", "pos", F.when(n > 0, total / n).alias("prev3_speed"))
