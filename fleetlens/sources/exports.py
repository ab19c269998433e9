"""Headered CSV extracts that read back exactly.

CSV has one empty field for both a null and an empty string. The writer keeps
them apart by quoting empty strings (``""``) and leaving nulls unquoted; the
reader maps a quoted empty field to a private marker and back to ``""``.
Whitespace is kept, multi-line text is quoted, and quotes are doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.numeric import half_up
from fleetlens.operators.joins import join_dimension

_WRITE = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
          "escape": '"', "encoding": "UTF-8"}
# Stands for a quoted empty field while reading; mapped back to "".
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"
_READ = {"header": "true", "multiLine": "true", "escape": '"', "emptyValue": _EMPTY_MARK,
         "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headered CSV extract; ``single_file`` for small dimension files."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = spark.read.options(**_READ).schema(schema).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


# ---- dimension files for the streaming jobs ----------------------------------

ROUTE_CSV = T.StructType([T.StructField("routeId", T.StringType()), T.StructField("dist", T.DoubleType()),
                          T.StructField("start", T.StringType()), T.StructField("dest", T.StringType())])
TRUCK_CSV = T.StructType([
    T.StructField("sd_truckId", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("mass", T.IntegerType()), T.StructField("surface", T.DoubleType()),
    T.StructField("truck_type", T.IntegerType()), T.StructField("initRoute", T.StringType()),
    T.StructField("sd_truckLP", T.StringType())])


def write_dimension_csvs(routes: DataFrame, trucks: DataFrame, folder: str) -> None:
    """``routes.csv`` (routeId,dist,start,dest) and ``trucks.csv`` keyed by truck id."""
    r = routes.select(F.col("route_id").alias("routeId"), F.col("distance_meters").alias("dist"),
                      F.col("start_name").alias("start"), F.col("dest_name").alias("dest"))
    t = trucks.select(F.col("truck_id").alias("sd_truckId"), "year", F.col("mass_empty").alias("mass"),
                      "surface", "truck_type", F.col("route_id").alias("initRoute"),
                      F.col("plate").alias("sd_truckLP"))
    write_csv(r, f"{folder}/routes.csv", single_file=True)
    write_csv(t, f"{folder}/trucks.csv", single_file=True)


def read_dimension_csvs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_csv(spark, f"{folder}/routes.csv", ROUTE_CSV), read_csv(spark, f"{folder}/trucks.csv", TRUCK_CSV)


def read_route_dim(spark: SparkSession, path: str) -> DataFrame:
    """Route dimension CSV for the streaming jobs, length rounded to whole metres."""
    r = read_csv(spark, path, ROUTE_CSV)
    return r.select(F.col("routeId").alias("route_id"), half_up(F.col("dist")).alias("route_length_m"),
                    F.col("start").alias("start_name"), F.col("dest").alias("dest_name"))


# ---- training extract of the trip history ------------------------------------

def write_trip_history_text(history: DataFrame, path: str) -> None:
    """Every snapshot row with its series text unchanged."""
    write_csv(history, path)


def read_trip_history_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_csv(spark, path, schema)


# ---- flat telemetry extract --------------------------------------------------

def telemetry_extract(readings: DataFrame, trucks: DataFrame) -> DataFrame:
    """Distinct readings with the truck's body, measures at 2 dp and three section markers."""
    r = readings.dropDuplicates(["seq"]).drop("truck_type")
    body = trucks.select(F.col("truck_id").alias("_tid"), "year", "surface", "cw", "truck_type")
    j = join_dimension(r, body, on=F.col("truck_id") == F.col("_tid"))
    return j.select(
        F.lit("stream_info").alias("stream_info"), "seq", "truck_id", "plate", "route_id", "trip_id", "mass",
        half_up(F.col("consumption"), 2).alias("consumption"), "ts_ms", "lat", "lon",
        half_up(F.col("speed"), 2).alias("speed"), half_up(F.col("acceleration"), 2).alias("acceleration"),
        F.lit("debug_info").alias("debug_info"), "year", half_up(F.col("surface"), 2).alias("surface"),
        half_up(F.col("cw"), 2).alias("cw"), "incident", "road_type", "truck_type",
        F.lit("warning_info").alias("warning_info"), "speed_tier", "brake_tier", "acceleration_tier")
