"""Code tables and threshold classifiers of the fleet domain."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Road type codes sent by the trucks; 5 marks the arrival report.
ROAD_NAMES = {0: "URBAN", 1: "INTERURBAN", 2: "HIGHWAY", 3: "FREEWAY", 5: "TRUCKARRIVED"}
NO_ROAD = "NO ROAD"
# Truck body types.
TRUCK_TYPE_NAMES = {0: "LOCAL", 1: "LONG_DISTANCE", 2: "LONG_DISTANCE_TRAILER"}
NO_TRUCK = "NO TRUCK"

# Texts of the truck detail page, by weather code, road name, truck type name and warning tier.
WEATHER_TEXTS = dict(enumerate(("Sun", "Clouds", "Wind", "Rain", "Thunderstorm", "Fog", "Snow", "Frost", "Clear Night")))
ROAD_TEXTS = {"URBAN": "Urban", "INTERURBAN": "Interurban", "HIGHWAY": "Highway", "FREEWAY": "Freeway",
              "TRUCKARRIVED": "No road, pausing"}
TRUCK_TYPE_TEXTS = {"LOCAL": "Local Delivery Truck", "LONG_DISTANCE": "Long-distance Truck",
                    "LONG_DISTANCE_TRAILER": "Long-distance Truck with Trailer"}
TIER_TEXTS = {0: "normal", 1: "conspicuous", 2: "bad"}

# Warning tiers.
TIER_NORMAL, TIER_CONSPICUOUS, TIER_BAD = 0, 1, 2


def map_code(code: Column, names: dict, default: str) -> Column:
    """Look a code up in a literal map; unknown or null codes give ``default``."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(names.items())])
    return F.coalesce(F.try_element_at(lookup, code), F.lit(default))


def road_name(code: Column) -> Column:
    return map_code(code, ROAD_NAMES, NO_ROAD)


def truck_type_name(code: Column) -> Column:
    return map_code(code, TRUCK_TYPE_NAMES, NO_TRUCK)


def health_tier(score: Column, bad_below: float, normal_above: float) -> Column:
    """Health score in [0, 1] to a warning tier; null stays null."""
    return (F.when(score.isNull(), F.lit(None).cast("int"))
            .when(score < bad_below, F.lit(TIER_BAD))
            .when(score > normal_above, F.lit(TIER_NORMAL))
            .otherwise(F.lit(TIER_CONSPICUOUS)))


def weather_code(condition_id: Column, t: Column, sunrise: Column, sunset: Column) -> Column:
    """Weather condition id to the fleet's weather code, first match wins.

    [199,300) thunderstorm 4, [300,600) rain 3, [600,700) snow 6, [700,770] fog 5,
    (770,800) storm 2, 800 clear: 0 by day (sunrise < t < sunset) else 8,
    (800,900) clouds 1, anything else -1. ``t``, ``sunrise`` and ``sunset`` must share a unit.
    """
    c = condition_id
    return (F.when((c >= 199) & (c < 300), 4)
            .when((c >= 300) & (c < 600), 3)
            .when((c >= 600) & (c < 700), 6)
            .when((c >= 700) & (c <= 770), 5)
            .when((c > 770) & (c < 800), 2)
            .when(c == 800, F.when((sunrise < t) & (t < sunset), 0).otherwise(8))
            .when((c > 800) & (c < 900), 1)
            .otherwise(-1)).cast("int")


def road_class(speed_kmh: Column) -> Column:
    """Expected segment speed in km/h to a road class; null stays null."""
    return (F.when(speed_kmh.isNull(), F.lit(None).cast("string"))
            .when(speed_kmh > 100, "FREEWAY")
            .when(speed_kmh > 65, "HIGHWAY")
            .when(speed_kmh > 40, "INTERURBAN")
            .otherwise("URBAN"))
