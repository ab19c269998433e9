"""Reading the fleet tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<table>.parquet`` under a root
folder. Reads are lazy; Catalyst prunes columns and pushes filters into the
scan, so callers select only what they need.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlens.session import run_dir

FLEET_TABLES = (
    "readings", "telemetry_messages", "trucks", "routes", "places", "legs",
    "incidents", "weather_responses", "gps_fixes", "trip_snapshots", "blob_listing",
    "published_baselines",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, empty if nothing was written there yet.

    Any other fault, such as an unreachable store, is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` saved as Parquet in a new folder of the shared work folder and read back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Tables:
    """Lazy accessor: ``Tables(spark, root).readings`` scans readings.parquet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
