"""Trip history: finals, route baselines, labels and training extracts.

The history table holds one snapshot per trip per micro-batch that touched the
trip. Repeated snapshots of one ``(trip_id, batch_id)`` are exact copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.json_text import is_whole_json
from fleetlens.functions.numeric import half_up, hundredths, mean_hundredths_half_up, ms_to_s
from fleetlens.operators.readings import distinct_readings
from fleetlens.operators.trips import (
    progress_fraction,
    running_trip_values,
    with_route_length,
)

# Default means assumed for a route that has no baseline yet.
DEFAULT_MEAN_DURATION_S = 15000.0
DEFAULT_MEAN_SPEED = 20.0
DEFAULT_MEAN_ACCELERATION = 1.0
DEFAULT_MEAN_CONSUMPTION = 10.0

SNAPSHOT_KEY = ("trip_id", "batch_id")


def distinct_snapshots(history: DataFrame) -> DataFrame:
    return history.dropDuplicates(list(SNAPSHOT_KEY))


def _latest_order() -> Column:
    return F.struct("snapshot_ts", "batch_id")


def trip_finals(history: DataFrame) -> DataFrame:
    """The last snapshot of every trip (greatest ``snapshot_ts``, then ``batch_id``)."""
    fields = ("route_id", "label_final_acc_sec", "avg_speed", "avg_acceleration",
              "avg_consumption", "batch_id")
    last = (history.groupBy("trip_id")
            .agg(F.max_by(F.struct(*fields), _latest_order()).alias("s")))
    return last.select("trip_id", *[F.col(f"s.{c}").alias(c) for c in fields])


def route_baselines(history: DataFrame) -> DataFrame:
    """Per route, trip-weighted means of duration, speed, acceleration, consumption.

    Only labelled snapshots with a route count, and each trip contributes its
    last such snapshot. Both aggregates combine map-side, so a route holding a
    large share of the trips is reduced before it is shuffled.
    """
    labelled = history.filter(F.col("label_final_acc_sec").isNotNull() & F.col("route_id").isNotNull())
    finals = trip_finals(labelled)
    aggs = [F.count(F.lit(1)).alias("n_trips")]
    measures = {
        "mean_duration_s": F.col("label_final_acc_sec") * 100,
        "mean_speed": hundredths(F.col("avg_speed")),
        "mean_acceleration": hundredths(F.col("avg_acceleration")),
        "mean_consumption": hundredths(F.col("avg_consumption")),
    }
    for name, h in measures.items():
        aggs += [F.sum(h).alias(f"_{name}_s"), F.count(h).alias(f"_{name}_n")]
    agg = finals.groupBy("route_id").agg(*aggs)
    return agg.select(
        "route_id", "n_trips",
        *[mean_hundredths_half_up(F.col(f"_{n}_s"), F.col(f"_{n}_n")).alias(n) for n in measures])


def delay_labels(history: DataFrame, baselines: DataFrame | None = None) -> DataFrame:
    """Labelled snapshots with their route's mean duration and the delay label.

    ``label = round(mean − actual, 2)`` is positive when the trip was early;
    ``delay_s = −label`` is the quantity the delay model learns. The baseline
    table has one row per route and is small; adaptive execution turns the join
    into a broadcast once the aggregate's real size is known.
    """
    if baselines is None:
        baselines = route_baselines(history)
    labelled = distinct_snapshots(history.filter(F.col("label_final_acc_sec").isNotNull()))
    means = baselines.select("route_id", "mean_duration_s")
    joined = labelled.join(means, on="route_id", how="left")
    label = half_up(F.col("mean_duration_s") - F.col("label_final_acc_sec"), 2)
    return joined.select(
        "trip_id", "batch_id", "route_id", "label_final_acc_sec", "mean_duration_s",
        label.alias("label"), (-label).alias("delay_s"))


def forecast_errors(trips: DataFrame, baselines: DataFrame) -> DataFrame:
    """Per route, how far the arrivals forecast at departure were off, over all arrived trips.

    ``trips`` are folded trips. Each is forecast with its route's mean duration in
    the newest version of ``baselines`` that was published by its departure, or the
    default duration where that version has none. A positive error means late.
    The versions, one per publication, are listed first; trips and baselines then
    meet in one join on version and route.
    """
    versions = [r.version for r in baselines.select("version").distinct().collect()]
    published = F.array(*(F.struct(F.unix_seconds(F.to_timestamp(F.lit(v + "Z"), "yyyy-MM-dd_HH-mmX")).alias("s"),
                                   F.lit(v).alias("version")) for v in versions))
    newest = (F.array_max(F.filter(published, lambda v: v["s"] <= F.col("first_s")))["version"] if versions
              else F.lit(None).cast("string"))
    arrived = (trips.filter((F.col("last.arrived_text") == "arr_true") & F.col("route_id").isNotNull())
               .select("route_id", "duration_s", newest.alias("version")))
    means = baselines.dropDuplicates(["version", "route_id"]).select("version", "route_id", "mean_duration_s")
    mean = F.col("mean_duration_s")
    error = F.col("duration_s") - F.coalesce(mean, F.lit(DEFAULT_MEAN_DURATION_S)).cast("long")
    return arrived.join(means, ["version", "route_id"], "left").groupBy("route_id").agg(
        F.count(F.lit(1)).alias("n_trips"), F.count(F.when(mean.isNull(), True)).alias("n_default"),
        F.avg(error).alias("mean_error_s"), F.avg(F.abs(error)).alias("mean_abs_error_s"))


def labelled_snapshots(history: DataFrame, trip_ids: DataFrame | list | None = None) -> DataFrame:
    """Snapshots that carry a label, optionally only for the listed trips.

    ``trip_ids`` may be a list or a one-column DataFrame; a DataFrame is applied
    as a left-semi join so the id list may be as large as the history.
    """
    rows = history.filter(F.col("label_final_acc_sec").isNotNull())
    if trip_ids is not None:
        if isinstance(trip_ids, DataFrame):
            ids = trip_ids.select(F.col(trip_ids.columns[0]).alias("trip_id"))
            rows = rows.join(ids, on="trip_id", how="left_semi")
        else:
            rows = rows.filter(F.col("trip_id").isin(list(trip_ids)))
    return rows.select("trip_id", "batch_id", "route_id", "acc_sec", "label_final_acc_sec")


def route_duration_by_snapshot(history: DataFrame) -> DataFrame:
    """Mean labelled duration per route where every snapshot weighs the same."""
    rows = history.filter(F.col("label_final_acc_sec").isNotNull() & F.col("route_id").isNotNull())
    return rows.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.avg("label_final_acc_sec").alias("mean_duration_s"))


def standardize_labels(labels: DataFrame) -> DataFrame:
    """Z-score of ``label`` using the sample standard deviation.

    The two statistics come from one global aggregate, which combines map-side
    and returns a single row; they are then applied as literals.
    """
    rows = labels.filter(F.col("label").isNotNull())
    stats = rows.agg(F.avg("label").alias("m"), F.stddev_samp("label").alias("s")).first()
    mean, s = stats["m"], stats["s"]
    if s is None or s == 0 or mean is None:
        z = F.lit(None).cast("double")
    else:
        z = (F.col("label") - F.lit(mean)) / F.lit(s)
    return rows.select("trip_id", "batch_id", "label", z.alias("z"))


def last_element(text: Column, element_type: str) -> Column:
    """Last element of a text-encoded JSON list.

    Null or empty text gives null, text that is not such a list gives 0, and an
    empty list gives null. Text is case-folded first so Python-style literals
    such as ``True`` parse.
    """
    parsed = F.from_json(F.lower(text), f"array<{element_type}>")
    return (F.when(text.isNull() | (text == ""), F.lit(None).cast(element_type))
            .when(parsed.isNull() | ~is_whole_json(F.lower(text)), F.lit(0).cast(element_type))
            .otherwise(F.try_element_at(parsed, F.lit(-1))))


def last_of_series(history: DataFrame) -> DataFrame:
    """Last values of the text series of every snapshot; repeats kept."""
    return history.select(
        "trip_id", "batch_id",
        last_element(F.col("ts_acc_meters"), "bigint").alias("last_meters"),
        last_element(F.col("ts_distance_pct"), "double").alias("last_pct"),
        last_element(F.col("ts_acc_warn"), "int").alias("last_acc_warn"),
        last_element(F.col("ts_brake_warn"), "int").alias("last_brake_warn"),
        last_element(F.col("ts_speed_warn"), "int").alias("last_speed_warn"),
    )


def hash_rank(df: DataFrame, key: Column, prefix_chars: int = 3) -> DataFrame:
    """Global 1-based rank of rows by a hex hash ``key`` without a single-task sort.

    Rows are spread over ``16 ** prefix_chars`` buckets by the key's leading hex
    digits. Bucket sizes are counted (one small aggregate), turned into running
    offsets over that bounded bucket table, and each bucket ranks its own rows.
    Uniform hashes keep every bucket the same size.
    """
    keyed = df.withColumn("_h", key).withColumn("_b", F.substring("_h", 1, prefix_chars))
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # The bucket table is bounded by 16 ** prefix_chars rows, whatever the data size.
    offsets = counts.select(
        "_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_off"))
    local = F.row_number().over(Window.partitionBy("_b").orderBy("_h"))
    ranked = keyed.withColumn("_local", local).join(F.broadcast(offsets), on="_b")
    return ranked.withColumn("rank", (F.col("_off") + F.col("_local")).cast("long")).drop(
        "_b", "_local", "_off")


def training_sample(history: DataFrame, n: int | None = None, seed: int = 1) -> DataFrame:
    """Labelled snapshots in a deterministic hashed order, optionally the first ``n``."""
    rows = labelled_snapshots(history).dropDuplicates(list(SNAPSHOT_KEY))
    key = F.md5(F.concat_ws(":", F.col("trip_id"), F.col("batch_id").cast("string"), F.lit(str(seed))))
    ranked = hash_rank(rows, key)
    if n is not None:
        ranked = ranked.filter(F.col("rank") <= n)
    return ranked.select("trip_id", "batch_id", "rank")


def trip_history_snapshots(readings: DataFrame, routes: DataFrame) -> DataFrame:
    """One snapshot per distinct reading with running trip values and the final label.

    The label is the elapsed seconds at the trip's last arrival reading; it
    comes with the running values from the per-chunk trip totals, so it is on
    every row of the trip without a window over the whole trip.
    """
    r = running_trip_values(readings)
    r = with_route_length(r, routes, "first_route_id")
    return r.select(
        "trip_id", "seq", "ts_ms", "truck_id", "route_id", "elapsed_s", "distance_m",
        progress_fraction(F.col("distance_m"), F.col("route_length_m")).alias("progress"),
        "avg_speed", "avg_acceleration", "avg_consumption", "arrived", "label_final_s")


def arrival_labels(readings: DataFrame) -> DataFrame:
    """Per trip with an arrival reading: final duration at its last arrival.

    One aggregate over distinct readings: the trip's first event time and its
    last arrival reading by ``(ts_ms, seq)``; both combine map-side.
    """
    r = distinct_readings(readings)
    arrival_order = F.when(F.col("arrived") == 1, F.struct("ts_ms", "seq"))
    agg = r.groupBy("trip_id").agg(
        F.min("ts_ms").alias("_t0"),
        F.max_by(F.col("ts_ms"), arrival_order).alias("arrived_ms"),
        F.count(F.when(F.col("arrived") == 1, True)).alias("n_arrivals"))
    return agg.filter(F.col("n_arrivals") > 0).select(
        "trip_id",
        (ms_to_s(F.col("arrived_ms")) - ms_to_s(F.col("_t0"))).alias("final_duration_s"),
        "arrived_ms",
        "n_arrivals")
