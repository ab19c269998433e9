"""Fleet status: one current row per truck, and the dashboard indicators on it.

The status of a trip combines the trip fold, the route length, the route's
baseline duration and (when available) the model outputs. The current row of a
truck is its trip with the latest last reading, then the latest departure,
then the greatest trip id: one grouped ``max_by`` that combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.codes import (
    ROAD_TEXTS, TIER_TEXTS, TRUCK_TYPE_TEXTS, WEATHER_TEXTS, map_code, road_name, truck_type_name,
)
from fleetlens.functions.numeric import div_half_up, half_up, truncate_long
from fleetlens.operators.history import (
    DEFAULT_MEAN_ACCELERATION,
    DEFAULT_MEAN_CONSUMPTION,
    DEFAULT_MEAN_DURATION_S,
    DEFAULT_MEAN_SPEED,
    route_baselines,
)
from fleetlens.operators.joins import join_dimension
from fleetlens.operators.trips import fold_trips, progress_fraction, with_route_length
from fleetlens.tables import written

# Predicted delays are capped just below this many seconds in the feed.
DELAY_CAP_S = 4400
# Service interval of a new truck in km, and the reduction per year of age.
SERVICE_INTERVAL_KM = 15000
SERVICE_INTERVAL_STEP_KM = 500
# Relative margin within which consumption above normal is only conspicuous.
CONSUMPTION_TOLERANCE = 0.05


def capped_delay(prediction_s: Column) -> Column:
    """Predicted delay in whole seconds toward zero, capped at 4399 s."""
    return F.when(prediction_s >= DELAY_CAP_S, F.lit(DELAY_CAP_S - 1).cast("long")).otherwise(
        truncate_long(prediction_s))


def trip_status(readings: DataFrame, routes: DataFrame, history: DataFrame,
                predictions: DataFrame | None = None, clusters: DataFrame | None = None,
                baselines: DataFrame | None = None) -> DataFrame:
    """Status facts per trip.

    ``predictions`` (``trip_id, prediction_s``) and ``clusters``
    (``trip_id, cluster``) are optional model outputs; without them the delay
    and the driver class are 0.
    """
    if baselines is None:
        baselines = route_baselines(history)
    return status_from_trips(fold_trips(readings), routes, baselines, predictions, clusters)


def status_from_trips(t: DataFrame, routes: DataFrame, baselines: DataFrame,
                      predictions: DataFrame | None = None,
                      clusters: DataFrame | None = None) -> DataFrame:
    """Status facts for folded trip rows (batch or one micro-batch of updates)."""
    t = with_route_length(t, routes, "route_id")
    means = baselines.select(F.col("route_id").alias("_brid"), F.col("mean_duration_s").alias("_mean"))
    t = t.join(means, on=F.col("route_id") == F.col("_brid"), how="left").drop("_brid")
    t = t.withColumn("mean_duration_s", F.coalesce(F.col("_mean"), F.lit(DEFAULT_MEAN_DURATION_S))).drop("_mean")
    if predictions is not None:
        t = t.join(predictions.select("trip_id", "prediction_s"), on="trip_id", how="left")
        delay = F.coalesce(capped_delay(F.col("prediction_s")), F.lit(0).cast("long"))
    else:
        delay = F.lit(0).cast("long")
    if clusters is not None:
        t = t.join(clusters.select("trip_id", F.col("cluster").alias("_cluster")), on="trip_id", how="left")
        driver_class = F.coalesce(F.col("_cluster"), F.lit(0)).cast("int")
    else:
        driver_class = F.lit(0)
    progress = progress_fraction(F.col("distance_m"), F.col("route_length_m"))
    return t.select(
        "*",
        progress.alias("progress_fraction"),
        F.when(progress.isNotNull(), truncate_long(progress * 100).cast("int")).alias("progress_pct"),
        F.col("first_s").alias("departure_s"),
        (F.col("first_s") + truncate_long(F.col("mean_duration_s"))).alias("arrival_s"),
        delay.alias("delay_s"),
        driver_class.cast("int").alias("driver_class"),
    )


# Defaults for a trip whose route is unknown, and for a route without a baseline.
UNKNOWN_ROUTE = {"route_length_m": 100000, "start_name": "Start", "dest_name": "Destination"}
DEFAULT_BASELINE = {"mean_duration_s": DEFAULT_MEAN_DURATION_S, "mean_speed": DEFAULT_MEAN_SPEED,
                    "mean_acceleration": DEFAULT_MEAN_ACCELERATION, "mean_consumption": DEFAULT_MEAN_CONSUMPTION}


def with_route(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Left join of the route dimension: length in whole metres and the place names, with defaults."""
    dim = routes.select(F.col("route_id").alias("_rid"),
                        half_up(F.col("distance_meters")).cast("long").alias("_len"),
                        F.col("start_name").alias("_start"), F.col("dest_name").alias("_dest"))
    j = join_dimension(trips, dim, on=F.col("route_id") == F.col("_rid"))
    return j.select(
        *trips.columns,
        F.coalesce("_len", F.lit(UNKNOWN_ROUTE["route_length_m"]).cast("long")).alias("route_length_m"),
        F.coalesce("_start", F.lit(UNKNOWN_ROUTE["start_name"])).alias("start_name"),
        F.coalesce("_dest", F.lit(UNKNOWN_ROUTE["dest_name"])).alias("dest_name"))


def with_baseline(trips: DataFrame, baselines: DataFrame) -> DataFrame:
    """Left join of the route baselines, each missing mean replaced by its default.

    One row per route: adaptive execution broadcasts it once its size is known.
    """
    b = baselines.select(F.col("route_id").alias("_brid"),
                         *[F.col(c).alias(f"_{c}") for c in DEFAULT_BASELINE])
    j = trips.join(b, on=F.col("route_id") == F.col("_brid"), how="left")
    return j.select(*trips.columns,
                    *[F.coalesce(F.col(f"_{c}"), F.lit(v)).alias(c) for c, v in DEFAULT_BASELINE.items()])


def latest_per_truck(status: DataFrame) -> DataFrame:
    """One row per truck: latest last reading, then latest departure, then trip id."""
    rows = status.filter(F.col("truck_id").isNotNull())
    order = F.struct("last_s", "first_s", "trip_id")
    picked = rows.groupBy("truck_id").agg(F.max_by(F.struct(*rows.columns), order).alias("_s"))
    return picked.select("_s.*")


def fleet_status_rows(readings: DataFrame, routes: DataFrame, history: DataFrame,
                      predictions: DataFrame | None = None,
                      clusters: DataFrame | None = None,
                      since_s: int | None = None) -> DataFrame:
    """Wide current status per truck, over publishable trips.

    ``since_s`` resets the view: trips whose last reading is before it are ignored.
    """
    s = trip_status(readings, routes, history, predictions, clusters)
    s = s.filter(F.col("n_arrivals") < 2)
    if since_s is not None:
        s = s.filter(F.col("last_s") >= since_s)
    return latest_per_truck(s)


def current_fleet_status(status_rows: DataFrame) -> DataFrame:
    """The served status columns of the wide per-truck rows."""
    return status_rows.select(
        "truck_id", "trip_id", "route_id", "last_s",
        F.col("last.lat").alias("lat"), F.col("last.lon").alias("lon"),
        F.col("last.speed").alias("speed"),
        "progress_pct", "departure_s", "arrival_s", "delay_s", "driver_class",
        F.col("last.arrived").alias("arrived"),
    )


def arrival_estimates(trips: DataFrame, baselines: DataFrame,
                      predictions: DataFrame | None = None) -> DataFrame:
    """Arrival from the route mean duration, and the capped predicted delay."""
    means = baselines.select(F.col("route_id").alias("_brid"), F.col("mean_duration_s").alias("_mean"))
    t = trips.join(means, on=F.col("route_id") == F.col("_brid"), how="left")
    if predictions is not None:
        t = t.join(predictions.select("trip_id", "prediction_s"), on="trip_id", how="left")
        pred = F.coalesce(F.col("prediction_s"), F.lit(0.0))
    else:
        pred = F.lit(0.0)
    mean = F.coalesce(F.col("_mean"), F.lit(DEFAULT_MEAN_DURATION_S))
    return t.select(
        "trip_id", "first_s", mean.alias("mean_duration_s"),
        (F.col("first_s") + truncate_long(mean)).alias("arrival_s"),
        capped_delay(pred).alias("delay_s"))


def decode_codes(trips: DataFrame) -> DataFrame:
    """Road and truck type names of each trip's last reading."""
    return trips.select(
        "trip_id",
        road_name(F.col("last.road_type")).alias("road_name"),
        truck_type_name(F.col("last.truck_type")).alias("truck_type_name"))


def service_schedule(trucks: DataFrame, as_of_year: int = 2020) -> DataFrame:
    """Service interval from the model year and progress toward the next service."""
    interval = (F.lit(SERVICE_INTERVAL_KM)
                - F.lit(SERVICE_INTERVAL_STEP_KM) * (F.lit(as_of_year) - F.col("year"))).cast("int")
    progress = F.when(
        (interval != 0) & F.col("next_service_km").isNotNull(),
        half_up((F.lit(1.0) - F.col("next_service_km") / interval) * 100).cast("int"))
    return trucks.select("truck_id", interval.alias("interval_km"), progress.alias("progress_pct"))


# ---- indicators on the wide per-truck status rows -------------------------

def current_consumption() -> Column:
    return half_up(F.col("last.consumption"), 2)


def consumption_tier(normal: Column, current: Column,
                     tolerance: float = CONSUMPTION_TOLERANCE) -> Column:
    """0 normal, 1 conspicuous, 2 bad for current against normal consumption."""
    bad_input = normal.isNull() | current.isNull() | F.isnan(normal) | F.isnan(current)
    ratio = normal / F.when(current != 0, current)
    return (F.when(bad_input, F.lit(None).cast("int"))
            .when(current == 0, F.when(normal > 0, 0).otherwise(2))
            .when(ratio >= 1, 0)
            .when(ratio + tolerance >= 1, 1)
            .otherwise(2)).cast("int")


def consumption_status(status_rows: DataFrame) -> DataFrame:
    normal, current = F.col("avg_consumption"), current_consumption()
    return status_rows.select(
        "truck_id", normal.alias("normal"), current.alias("current"),
        consumption_tier(normal, current).alias("tier"))


def _signals() -> list[Column]:
    return [F.col("last.acceleration_tier"), F.col("last.speed_tier"), F.col("last.brake_tier"),
            F.col("last.engine_tier"), F.col("last.tyre_tier"), F.col("last.condition_tier"),
            consumption_tier(F.col("avg_consumption"), current_consumption())]


def _count_equal(signals: list[Column], value: int) -> Column:
    return sum((F.coalesce((s == value).cast("int"), F.lit(0)) for s in signals), F.lit(0))


def with_warning_counts(status_rows: DataFrame) -> DataFrame:
    sig = _signals()
    return (status_rows
            .withColumn("n_tier1", _count_equal(sig, 1).cast("int"))
            .withColumn("n_tier2", _count_equal(sig, 2).cast("int"))
            .withColumn("any_warning", (F.col("n_tier1") + F.col("n_tier2")) > 0))


def warning_counts(status_rows: DataFrame) -> DataFrame:
    return with_warning_counts(status_rows).select("truck_id", "n_tier1", "n_tier2", "any_warning")


def eco_score(status_rows: DataFrame) -> DataFrame:
    """(6 − driver tiers) / 6 × normal / current × 100 at 1 dp; gauge capped at 100."""
    tiers = F.col("last.acceleration_tier") + F.col("last.speed_tier") + F.col("last.brake_tier")
    current = current_consumption()
    current = F.when(current == 0, F.lit(0.1)).otherwise(current)
    score = half_up((F.lit(6) - tiers) / F.lit(6.0) * F.col("avg_consumption") / current * 100, 1)
    return status_rows.select(
        "truck_id", score.alias("score"),
        F.when(score.isNotNull(), F.least(score, F.lit(100.0))).alias("gauge"))


def above_average_flags(status_rows: DataFrame) -> DataFrame:
    def above(cur: Column, avg: Column) -> Column:
        return F.when(cur.isNotNull() & avg.isNotNull(), cur > avg)
    return status_rows.select(
        "truck_id",
        above(half_up(F.col("last.speed"), 2), F.col("avg_speed")).alias("speed_above"),
        above(half_up(F.col("last.acceleration"), 2), F.col("avg_acceleration")).alias("acceleration_above"),
        above(current_consumption(), F.col("avg_consumption")).alias("consumption_above"))


def driver_flags(status_rows: DataFrame) -> DataFrame:
    tiers = [F.col("last.acceleration_tier"), F.col("last.speed_tier"), F.col("last.brake_tier")]
    n = sum((F.coalesce((t > 0).cast("int"), F.lit(0)) for t in tiers), F.lit(0))
    kmh = half_up(F.col("last.speed") * 3.6, 1)
    return status_rows.select(
        "truck_id", n.cast("int").alias("n_driver_warnings"),
        F.col("last.incident").alias("in_incident"),
        F.when(kmh.isNotNull(), kmh > 0).alias("moving"))


def delay_minutes(delay_s: Column) -> Column:
    """Delay in whole minutes, rounded half-up."""
    return div_half_up(delay_s, 60)


def delay_filter(m: Column, lo: int = 0, hi: int = 90) -> Column:
    """Minutes within [lo, hi]; lo = 0 also keeps early trucks, hi = 90 means no upper end."""
    cond = (m >= lo) & (m <= hi)
    if lo == 0:
        cond = cond | (m < 0)
    if hi == 90:
        cond = cond | (m > 90)
    return cond


def filter_by_delay(status_rows: DataFrame, lo: int = 0, hi: int = 90,
                    alerts_only: bool = True) -> DataFrame:
    rows = with_warning_counts(status_rows).withColumn("delay_min", delay_minutes(F.col("delay_s")))
    cond = delay_filter(F.col("delay_min"), lo, hi)
    if alerts_only:
        cond = cond & F.col("any_warning")
    return rows.filter(F.coalesce(cond, F.lit(False)))


def filter_by_delay_alerts(status_rows: DataFrame, lo: int = 0, hi: int = 90,
                           alerts_only: bool = True) -> DataFrame:
    return filter_by_delay(status_rows, lo, hi, alerts_only).select("truck_id", "delay_min", "any_warning")


def fleet_kpis(status_rows: DataFrame, lo: int = 0, hi: int = 90, alerts_only: bool = True) -> DataFrame:
    """Headline numbers over the filtered trucks, and the fleet size, in one aggregate."""
    rows = with_warning_counts(status_rows).withColumn("delay_min", delay_minutes(F.col("delay_s")))
    cond = delay_filter(F.col("delay_min"), lo, hi)
    if alerts_only:
        cond = cond & F.col("any_warning")
    passing = F.coalesce(cond, F.lit(False))
    return rows.agg(
        F.coalesce(F.sum(F.when(passing, F.col("n_tier1") + F.col("n_tier2"))), F.lit(0)).cast("long").alias("total_warnings"),
        F.count(F.when(passing & F.col("any_warning"), True)).alias("trucks_warned"),
        F.count(F.when(passing & (F.col("delay_s") > 0), True)).alias("trucks_late"),
        F.count(F.when(passing, True)).alias("n_passing"),
        F.count(F.lit(1)).alias("n_trucks"))


# Delay buckets in whole minutes: label, lower bound, upper bound (inclusive; None is open).
DELAY_BUCKETS = (
    ("early", None, -1), ("0", 0, 0), ("1-15", 1, 15), ("16-30", 16, 30),
    ("31-45", 31, 45), ("46-60", 46, 60), ("over 60", 61, None),
)


def delay_histogram(status_rows: DataFrame) -> DataFrame:
    """Trucks per delay bucket; every bucket appears, empty ones with 0."""
    m = delay_minutes(F.col("delay_s"))
    counts = []
    for label, lo, hi in DELAY_BUCKETS:
        cond = m.isNotNull()
        if lo is not None:
            cond = cond & (m >= lo)
        if hi is not None:
            cond = cond & (m <= hi)
        counts.append(F.count(F.when(cond, True)).alias(f"b{len(counts)}"))
    one_row = status_rows.agg(*counts)
    pairs = ", ".join(f"'{label}', b{i}" for i, (label, _, _) in enumerate(DELAY_BUCKETS))
    return one_row.select(F.expr(f"stack({len(DELAY_BUCKETS)}, {pairs}) as (bucket, trucks)"))


def fleet_display(status_rows: DataFrame, tz: str = "Europe/Berlin") -> DataFrame:
    """Display fields: km/h, tonnes, signed delay minutes and local clock times."""
    m = delay_minutes(F.col("delay_s"))
    delay_text = F.when(m > 0, F.concat(F.lit("+"), m.cast("string"))).otherwise(m.cast("string"))

    def clock(epoch_s: Column) -> Column:
        # Without a time zone of its own, the value does not depend on the session's.
        utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=epoch_s)
        local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)
        return F.concat(F.hour(local).cast("string"), F.lit(":"), F.lpad(F.minute(local).cast("string"), 2, "0"))
    return status_rows.select(
        "truck_id",
        half_up(F.col("last.speed") * 3.6, 1).alias("speed_kmh"),
        half_up(F.col("mass") / 1000, 1).alias("tonnes"),
        delay_text.alias("delay_text"),
        clock(F.col("departure_s")).alias("departure_clock"),
        clock(F.col("arrival_s")).alias("arrival_clock"))


def truck_detail_labels(current: DataFrame, weather: DataFrame) -> DataFrame:
    """Readable texts for each truck's detail page.

    ``current`` holds each truck's current folded trip, ``weather`` the code at its
    last position. A code that is missing or unknown gets a text that says so.
    """
    rows = current.join(weather.select("trip_id", "weather_code"), "trip_id", "left")
    tier = lambda name: map_code(F.col(f"last.{name}_tier"), TIER_TEXTS, "-")
    return rows.select(
        "truck_id", map_code(F.col("weather_code"), WEATHER_TEXTS, "Unknown Weather").alias("weather_text"),
        map_code(road_name(F.col("last.road_type")), ROAD_TEXTS, "Unknown Road").alias("road_text"),
        map_code(truck_type_name(F.col("last.truck_type")), TRUCK_TYPE_TEXTS, "Unknown Truck Type").alias("truck_type_text"),
        tier("condition").alias("condition_text"), tier("tyre").alias("tires_text"), tier("engine").alias("engine_text"))


def global_rank(df: DataFrame, order: list[Column]) -> DataFrame:
    """Exact 1-based rank in ``order`` without moving all rows into one task.

    Rows are range-partitioned on the sort key, each range ranks its own rows,
    and a per-range count (one row per range) gives the offsets. The ranges are
    cut from a sample, so they are written once: ranges cut again for the counts
    could lie elsewhere.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = written(df.repartitionByRange(partitions, *order).withColumn("_p", F.spark_partition_id()), "ranked-rows")
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_p").orderBy(*order)))
    sizes = local.groupBy("_p").agg(F.max("_local").alias("_n"))
    offsets = sizes.select("_p", (F.sum("_n").over(Window.orderBy("_p")) - F.col("_n")).alias("_off"))
    return (local.join(F.broadcast(offsets), on="_p")
            .withColumn("rank", (F.col("_off") + F.col("_local")).cast("int"))
            .drop("_p", "_local", "_off"))


def sort_fleet(status_rows: DataFrame, by: str = "truck_id", ascending: bool = True) -> DataFrame:
    """Listing order by truck id or speed, nulls last; ties by truck id."""
    rows = status_rows.select("truck_id", F.col("last.speed").alias("speed"))
    key = F.col(by)
    first = key.asc_nulls_last() if ascending else key.desc_nulls_last()
    order = [first] if by == "truck_id" else [first, F.col("truck_id").asc_nulls_last()]
    return global_rank(rows, order).select("truck_id", "speed", "rank")
