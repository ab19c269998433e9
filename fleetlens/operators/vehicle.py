"""Truck health tiers and the road-load fuel model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.codes import health_tier
from fleetlens.operators.joins import join_dimension

# Engine specific fuel consumption anchors: (model year, g/kWh).
SFC_ANCHORS = ((1990, 193.0), (2000, 188.0), (2010, 185.0), (2020, 183.0))
# Physical constants of the road-load model.
AIR_DENSITY = 1.293          # kg/m³
GRAVITY = 9.81               # m/s²
ROLLING_BASE = 0.0045        # rolling resistance coefficient of new tyres
ROLLING_WEAR = 0.002         # added by fully worn tyres
INERTIA_BASE = 1.1           # rotating-mass factor
INERTIA_WEAR = 0.4           # added by a truck in poor condition
ENGINE_WEAR = 0.2            # relative consumption added by a worn engine
DIESEL_DENSITY = 0.8325      # kg/l
JOULES_PER_KWH = 3.6e6


def condition_tiers(trucks: DataFrame) -> DataFrame:
    """Health scores to tiers: truck and tyres < 0.3 bad, > 0.6 normal; engine < 0.5, > 0.8."""
    return trucks.select(
        "truck_id",
        health_tier(F.col("condition"), 0.3, 0.6).alias("condition_tier"),
        health_tier(F.col("engine"), 0.5, 0.8).alias("engine_tier"),
        health_tier(F.col("tyres"), 0.3, 0.6).alias("tyre_tier"))


def specific_consumption_expr(year: Column) -> Column:
    """g/kWh, linear between the model-year anchors and clamped outside them."""
    y = F.least(F.greatest(year.cast("double"), F.lit(float(SFC_ANCHORS[0][0]))),
                F.lit(float(SFC_ANCHORS[-1][0])))
    expr = F.lit(None).cast("double")
    pieces = list(zip(SFC_ANCHORS, SFC_ANCHORS[1:]))
    for (y0, v0), (y1, v1) in reversed(pieces):
        expr = F.when(y <= y1, F.lit(v0) + (y - y0) * ((v1 - v0) / (y1 - y0))).otherwise(expr)
    return F.when(year.isNotNull(), expr)


def specific_consumption(trucks: DataFrame) -> DataFrame:
    return trucks.select("truck_id", specific_consumption_expr(F.col("year")).alias("g_per_kwh"))


def road_load_litres(v: Column, a: Column, m: Column, surface: Column, cw: Column,
                     tyres: Column, condition: Column, engine: Column, year: Column) -> Column:
    """Estimated l/100 km; null at speed 0 or when any input is null."""
    air = F.lit(0.5 * AIR_DENSITY) * v * v * surface * cw
    rolling = m * GRAVITY * (F.lit(ROLLING_BASE) + F.lit(ROLLING_WEAR) * (F.lit(1.0) - tyres))
    inertia = m * a * (F.lit(INERTIA_BASE) + F.lit(INERTIA_WEAR) * (F.lit(1.0) - condition))
    g = specific_consumption_expr(year) * (F.lit(1.0) + F.lit(ENGINE_WEAR) * (F.lit(1.0) - engine))
    litres = (air + rolling + inertia) / JOULES_PER_KWH * g * 100 / DIESEL_DENSITY
    inputs = [v, a, m, surface, cw, tyres, condition, engine, year]
    any_null = F.lit(False)
    for c in inputs:
        any_null = any_null | c.isNull()
    return F.when(~any_null & (v != 0), F.greatest(F.lit(0.0), litres))


def expected_consumption(readings: DataFrame, trucks: DataFrame) -> DataFrame:
    """Road-load fuel estimate for every distinct reading with a known truck.

    The truck table is a dimension (one row per truck) and is broadcast after a
    size check, so the readings are never shuffled for the join.
    """
    r = readings.select("seq", "truck_id", "speed", "acceleration", "mass").dropDuplicates(["seq"])
    body = trucks.select("truck_id", "surface", "cw", "tyres", "condition", "engine", "year")
    j = join_dimension(r, body, on="truck_id", how="inner")
    return j.select(
        "seq", "truck_id",
        road_load_litres(F.col("speed"), F.col("acceleration"), F.col("mass"), F.col("surface"),
                         F.col("cw"), F.col("tyres"), F.col("condition"), F.col("engine"),
                         F.col("year")).alias("expected_l_100km"))
