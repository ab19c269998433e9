"""What each truck did on each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.joins import join_dimension
from fleetlens.operators.readings import interval_m
from fleetlens.operators.vehicle import road_load_litres

DAY_MS = 86_400_000
BODY = ("surface", "cw", "tyres", "condition", "engine", "year")
DRIVER_TIERS = ("acceleration_tier", "speed_tier", "brake_tier")


def _number(value: Column) -> Column:
    """The value, null for NaN."""
    return F.when(~F.isnan(value), value)


def truck_days(readings: DataFrame, trucks: DataFrame) -> DataFrame:
    """Distance, driving time, fuel and driver warnings per truck and UTC day.

    ``readings`` are free of repeats. Each counts wholly to the day of its event
    time; those without a truck are left out, and so are null and NaN terms of
    every sum. ``fuel_ratio`` compares the fuel used with what the truck's body,
    load and speed would need, over the readings that have both; trucks missing
    from ``trucks`` have none. The daily sums combine before their shuffle, so a
    busy truck is no burden to one task.
    """
    body = trucks.select(F.col("truck_id").alias("_truck"), *[F.col(c).alias(f"_{c}") for c in BODY])
    r = join_dimension(readings.where(F.col("truck_id").isNotNull()), body, on=F.col("truck_id") == F.col("_truck"))
    metres = _number(interval_m(F.col("interval_speed"), F.col("interval_s")))
    expected = road_load_litres(*[F.col(c) for c in (
        "speed", "acceleration", "mass", "_surface", "_cw", "_tyres", "_condition", "_engine", "_year")])
    terms = r.select(
        "truck_id", F.date_from_unix_date(F.floor(F.col("ts_ms") / DAY_MS).cast("int")).alias("day"), metres.alias("metres"),
        F.when((F.col("interval_speed") > 0) & ~F.isnan("interval_speed"), _number(F.col("interval_s"))).alias("driving"),
        _number(metres * F.col("consumption") / 100000).alias("fuel"), _number(metres * expected / 100000).alias("expected"),
        sum(F.coalesce((F.col(tier) > 0).cast("int"), F.lit(0)) for tier in DRIVER_TIERS).alias("warnings"))
    both = F.col("fuel").isNotNull() & F.col("expected").isNotNull()
    return (terms.groupBy("truck_id", "day").agg(
        F.coalesce(F.sum("metres"), F.lit(0.0)).alias("distance_m"), F.coalesce(F.sum("driving"), F.lit(0.0)).alias("driving_s"),
        F.sum("fuel").alias("fuel_l"), F.sum(F.when(both, F.col("fuel"))).alias("_used"),
        F.sum(F.when(both, F.col("expected"))).alias("_expected"), F.sum("warnings").alias("n_warnings"))
        .select("truck_id", "day", "distance_m", "driving_s", "fuel_l",
                F.when(F.col("_expected") != 0, F.col("_used") / F.col("_expected")).alias("fuel_ratio"), "n_warnings"))
