"""Sources and sinks: round trips, artifact names, idempotent appends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from helpers import normalized_rows
from fleetlens.sources import exports as ex


def rows_of(df):
    return normalized_rows([tuple(r) for r in df.collect()])


def test_history_text_extract_round_trip(spark, tmp_path):
    history = spark.read.parquet(f"{data_dir('odd')}/trip_snapshots.parquet")
    # Made-up awkward text: empty, quotes, separators, line breaks and Unicode.
    extra = spark.createDataFrame([("x1", "", None), ("x2", 'a,"b"\nc ü ', "  ")],
                                  "trip_id string, ts_acc_meters string, ts_incident string")
    extra = extra.select([F.col(c) if c in extra.columns else F.lit(None).cast(t).alias(c)
                          for c, t in history.dtypes])
    data = history.unionByName(extra)
    ex.write_trip_history_text(data, str(tmp_path / "h.csv"))
    back = ex.read_trip_history_text(spark, str(tmp_path / "h.csv"), data.schema)
    assert rows_of(back) == rows_of(data)


def test_dimension_files(spark, tmp_path):
    root = data_dir("sf0.001")
    routes, trucks = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("routes", "trucks"))
    ex.write_dimension_csvs(routes, trucks, str(tmp_path))
    r, t = ex.read_dimension_csvs(spark, str(tmp_path))
    assert r.columns == ["routeId", "dist", "start", "dest"]
    assert rows_of(t.select("sd_truckId")) == rows_of(trucks.select("truck_id"))
    assert rows_of(r.select("start")) == rows_of(routes.select("start_name"))
