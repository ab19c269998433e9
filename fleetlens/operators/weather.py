"""Weather: stored service answers parsed, classified and joined to readings.

The join is an as-of join: each reading takes the newest observation of its
0.5° grid cell that is not after the reading and at most an hour old. It is
computed by sorting observations and readings together inside (cell, time
slot) partitions and carrying the last observation forward, so no reading is ever
paired with more than one observation and no pair set is materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.json_text import is_whole_json
from fleetlens.functions.codes import weather_code
from fleetlens.functions.numeric import half_up

KELVIN_OFFSET = 273.15
# Observations older than this are not used for a reading, in milliseconds.
MAX_OBSERVATION_AGE_MS = 3600 * 1000
# Time slot of the as-of join partitions, in milliseconds.
OBSERVATION_SLOT_MS = 300_000
# Grid cells per degree (0.5° cells).
CELLS_PER_DEGREE = 2

_CONDITION = T.ArrayType(T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("description", T.StringType())]))
WEATHER_BODY = T.StructType([
    T.StructField("weather", _CONDITION),
    T.StructField("main", T.StructType([T.StructField("temp", T.DoubleType())])),
    T.StructField("dt", T.LongType()),
    T.StructField("sys", T.StructType([
        T.StructField("sunrise", T.LongType()), T.StructField("sunset", T.LongType())])),
    T.StructField("current", T.StructType([
        T.StructField("dt", T.LongType()), T.StructField("sunrise", T.LongType()),
        T.StructField("sunset", T.LongType()), T.StructField("temp", T.DoubleType()),
        T.StructField("weather", _CONDITION)])),
])


def parse_weather(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Condition id, description, °C, sunrise, sunset and observation time per answer.

    The current shape wins over the historical one; answers with no condition
    id are invalid and get id −1, −273.15 °C and zero sun times.
    """
    b = F.from_json(F.col("body"), WEATHER_BODY)
    r = responses.select("response_id", "requested_s", "body", *keep, b.alias("b"))
    cur_id = F.try_element_at(F.col("b.weather"), F.lit(1)).getField("id")
    his_id = F.try_element_at(F.col("b.current.weather"), F.lit(1)).getField("id")
    # A body that is not a whole JSON object is invalid even if a prefix parses.
    whole = is_whole_json(F.col("body")) & F.json_object_keys(F.col("body")).isNotNull()
    is_cur = whole & cur_id.isNotNull()
    is_his = whole & ~is_cur & his_id.isNotNull()
    valid = is_cur | is_his

    def pick(cur: Column, his: Column, invalid) -> Column:
        return F.when(is_cur, cur).when(is_his, his).otherwise(invalid)
    desc_cur = F.try_element_at(F.col("b.weather"), F.lit(1)).getField("description")
    desc_his = F.try_element_at(F.col("b.current.weather"), F.lit(1)).getField("description")
    return r.select(
        "response_id",
        *keep,
        valid.alias("valid"),
        pick(cur_id, his_id, F.lit(-1)).cast("int").alias("condition_id"),
        pick(desc_cur, desc_his, F.lit(None).cast("string")).alias("description"),
        pick(F.col("b.main.temp") - KELVIN_OFFSET, F.col("b.current.temp") - KELVIN_OFFSET,
             F.lit(-KELVIN_OFFSET)).alias("temp_c"),
        pick(F.col("b.sys.sunrise"), F.col("b.current.sunrise"), F.lit(0).cast("long")).alias("sunrise_s"),
        pick(F.col("b.sys.sunset"), F.col("b.current.sunset"), F.lit(0).cast("long")).alias("sunset_s"),
        pick(F.coalesce(F.col("b.dt"), F.col("requested_s")),
             F.coalesce(F.col("b.current.dt"), F.col("requested_s")),
             F.col("requested_s")).alias("obs_s"),
    )


def classify_weather(parsed: DataFrame) -> DataFrame:
    """Weather code of each answer at its own observation time."""
    return parsed.select(
        "response_id", "condition_id",
        weather_code(F.col("condition_id"), F.col("obs_s"), F.col("sunrise_s"),
                     F.col("sunset_s")).alias("weather_code"))


def grid_cell(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Nearest 0.5° grid point as a pair of integers."""
    return (half_up(lat * CELLS_PER_DEGREE).cast("long"), half_up(lon * CELLS_PER_DEGREE).cast("long"))


def weather_for_points(points: DataFrame, responses: DataFrame, key: str = "seq",
                       max_age_ms: int = MAX_OBSERVATION_AGE_MS, slot_ms: int = OBSERVATION_SLOT_MS) -> DataFrame:
    """As-of weather for placed points (``key, lat, lon, ts_ms`` all non-null).

    Returns ``key, response_id, weather_code`` for every point; −1 when no
    observation of the point's cell lies within ``max_age_ms`` before it.
    """
    obs = parse_weather(responses, keep=("lat", "lon")).filter("valid")
    ocx, ocy = grid_cell(F.col("lat"), F.col("lon"))
    obs = (obs.select(ocx.alias("cx"), ocy.alias("cy"), (F.col("obs_s") * 1000).alias("t"),
                      "response_id", "condition_id", "sunrise_s", "sunset_s"))
    # An observation serves the points of every time slot it can reach within
    # max_age_ms, so each (cell, slot) partition holds all it needs and stays
    # as small as one cell's readings over one slot.
    obs = obs.withColumn("bucket", F.explode(F.sequence(
        F.floor(F.col("t") / slot_ms), F.floor((F.col("t") + max_age_ms) / slot_ms))))
    obs_struct = F.struct("t", "response_id", "condition_id", "sunrise_s", "sunset_s")
    key_type = points.schema[key].dataType
    obs_rows = obs.select("cx", "cy", "bucket", "t", F.lit(0).alias("kind"), "response_id",
                          F.lit(None).cast(key_type).alias("_key"), obs_struct.alias("o"))
    rcx, rcy = grid_cell(F.col("lat"), F.col("lon"))
    point_rows = points.select(
        rcx.alias("cx"), rcy.alias("cy"), F.floor(F.col("ts_ms") / slot_ms).alias("bucket"),
        F.col("ts_ms").alias("t"), F.lit(1).alias("kind"),
        F.lit(None).cast("long").alias("response_id"), F.col(key).alias("_key"),
        F.lit(None).cast(obs_struct_type()).alias("o"))
    w = (Window.partitionBy("cx", "cy", "bucket").orderBy("t", "kind", "response_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = obs_rows.unionByName(point_rows)
    carried = both.withColumn("last_obs", F.last("o", ignorenulls=True).over(w)).filter("kind = 1")
    fresh = F.col("last_obs.t") >= F.col("t") - max_age_ms
    code = weather_code(F.col("last_obs.condition_id"), F.col("t"),
                        F.col("last_obs.sunrise_s") * 1000, F.col("last_obs.sunset_s") * 1000)
    return carried.select(
        F.col("_key").alias(key),
        F.when(fresh, F.col("last_obs.response_id")).alias("response_id"),
        F.coalesce(F.when(fresh, code), F.lit(-1)).alias("weather_code"))


def weather_enrichment(readings: DataFrame, responses: DataFrame,
                       max_age_ms: int = MAX_OBSERVATION_AGE_MS) -> DataFrame:
    """Weather code for every distinct reading; −1 when no observation applies."""
    r = readings.select("seq", "lat", "lon", "ts_ms").dropDuplicates(["seq"])
    placed_ok = F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("ts_ms").isNotNull()
    matched = weather_for_points(r.filter(placed_ok), responses, "seq", max_age_ms)
    missing = r.filter(~placed_ok).select("seq", F.lit(None).cast("long").alias("response_id"),
                                          F.lit(-1).alias("weather_code"))
    return matched.unionByName(missing)


def last_weather(current: DataFrame, responses: DataFrame | None) -> DataFrame:
    """``trip_id`` and ``weather_code`` at each trip's last position."""
    points = current.select("trip_id", F.col("last.lat").alias("lat"), F.col("last.lon").alias("lon"),
                            F.col("last.ts_ms").alias("ts_ms"))
    points = points.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    if responses is None:
        return points.select("trip_id", F.lit(-1).alias("weather_code"))
    return weather_for_points(points, responses, key="trip_id")


def obs_struct_type() -> T.StructType:
    return T.StructType([
        T.StructField("t", T.LongType()), T.StructField("response_id", T.LongType()),
        T.StructField("condition_id", T.IntegerType()), T.StructField("sunrise_s", T.LongType()),
        T.StructField("sunset_s", T.LongType())])
