"""Model laws: valid clusters, reload gives the same answers, planted signal beats the mean."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from fleetlens.ml import delay as dl
from fleetlens.ml import sequences as sq
from fleetlens.ml import style as sy


def test_style_scores_without_model_are_zero(spark):
    trips = spark.createDataFrame([("t", None, None, None)],
                                  "trip_id string, avg_speed double, avg_acceleration double, avg_consumption double")
    assert sy.score_style(trips, None).first()["cluster"] == 0


def test_delay_model_beats_the_mean_on_a_planted_signal(spark):
    # Made-up history: slower trips take longer, so the delay falls with the mean speed.
    rows = []
    for t in range(60):
        for b in range(6):
            acc = 300 * b + 7 * t
            rows.append((f"trip{t}", b, f"truck{t % 5}", f"route{t % 3}", 20000.0, 20.0 - t * 0.2, 0.1, 0, 0, 0,
                         1, acc, f"[{acc * 10}]", "[0]", "[1]", "[0]", 1000 + t * 37))
    ddl = ("trip_id string, batch_id long, truck_id string, route_id string, mass double, avg_speed double, "
           "avg_acceleration double, last_tyre_tier int, last_engine_tier int, last_condition_tier int, "
           "last_road_type int, acc_sec long, ts_acc_meters string, ts_acc_warn string, ts_brake_warn string, "
           "ts_speed_warn string, label_final_acc_sec long")
    history = (spark.createDataFrame(rows, ddl)
               .withColumn("snapshot_ts", F.timestamp_seconds("batch_id"))
               .withColumn("avg_consumption", F.lit(20.0))
               .withColumn("ts_distance_pct", F.lit("[0.5]")))
    _, preds, rmse = dl.train_delay_model(history, {"maxIter": 10, "maxDepth": 3, "stepSize": 0.1})
    p = preds.collect()
    mean = sum(r["delay_s"] for r in p) / len(p)
    base = math.sqrt(sum((r["delay_s"] - mean) ** 2 for r in p) / len(p))
    assert rmse < base
    folds = preds.groupBy("trip_id").agg(F.countDistinct("fold").alias("n"))
    assert folds.filter("n > 1").count() == 0


def many_trucks(spark):
    """Made-up history of 100 trucks with three trips each; odd trucks take 400 s longer."""
    trip = F.col("id")
    truck = trip % 100
    return spark.range(300).select(
        F.format_string("trip%d", trip).alias("trip_id"), F.lit(0).cast("long").alias("batch_id"),
        F.format_string("truck%02d", truck).alias("truck_id"), F.lit("route").alias("route_id"), F.lit(20000.0).alias("mass"),
        *[F.lit(1.0).alias(f"avg_{name}") for name in ("speed", "acceleration", "consumption")],
        *[F.lit(1).alias(f"last_{name}") for name in ("tyre_tier", "engine_tier", "condition_tier", "road_type")],
        F.lit(600).cast("long").alias("acc_sec"), F.lit("[0.5]").alias("ts_distance_pct"),
        *[F.lit("[1]").alias(f"ts_{name}") for name in ("acc_meters", "acc_warn", "brake_warn", "speed_warn")],
        (1000 + 400 * (truck % 2)).cast("long").alias("label_final_acc_sec"), F.timestamp_seconds(trip).alias("snapshot_ts"))


def test_bins_of_the_delay_model_do_not_grow_with_the_fleet(spark):
    model, preds, rmse = dl.train_delay_model(many_trucks(spark), {"maxIter": 2, "maxDepth": 2, "stepSize": 0.1})
    assert model.stages[-1].getMaxBins() == dl.GBT_DEFAULTS["maxBins"]
    assert preds.count() == 300 and preds.where("predicted_delay_s is null").count() == 0
    # The delay depends on the truck alone, so trucks still have to be told apart.
    assert rmse < 150


def test_trees_read_a_table_without_ids_and_keep_categories(spark, monkeypatch):
    rows = dl._as_double_inputs(dl.delay_feature_rows(many_trucks(spark).where("truck_id < 'truck20'"))).cache()
    params, read, fit = {"maxIter": 2, "maxDepth": 2, "stepSize": 0.1}, [], dl.GBTRegressor.fit
    whole = dl.delay_pipeline(params).fit(rows)
    monkeypatch.setattr(dl.GBTRegressor, "fit", lambda self, table: read.append(table.columns) or fit(self, table))
    dl.train_delay_model(many_trucks(spark), params, n_folds=2)
    assert read == [["features", "delay_s"]] * 3
    # Few trucks are categories, which trees split by sets.
    model = dl.fit_delay_model(rows, params)
    assert " in {" in model.stages[-1].toDebugString
    assert model.stages[-1].toDebugString.split("\n")[1:] == whole.stages[-1].toDebugString.split("\n")[1:]


def test_delay_scores_without_model_are_zero(spark):
    trips = spark.createDataFrame([("t",)], "trip_id string")
    assert dl.score_delay(trips, None).first()["predicted_delay_s"] == 0.0


def test_sequences_keep_last_steps_and_pad(spark):
    long_series = "[" + ", ".join(str(i) for i in range(150)) + "]"
    flags = "[" + ", ".join(["True"] * 150) + "]"
    rows = [("long", 1, long_series, long_series, flags, 5), ("short", 1, "[1, 2]", "[3, 4]", "[False, True]", 5),
            ("bad", 1, "[1]", "[1, 2]", "[True]", 5)]
    ddl = "trip_id string, batch_id long, ts_acc_sec string, ts_acc_meters string, ts_incident string, label_final_acc_sec long"
    out = sq.sequence_features(spark.createDataFrame(rows, ddl))
    got = {(r["trip_id"], r["step"]): (r["incident"], r["seconds"], r["metres"]) for r in out.collect()}
    assert {t for t, _ in got} == {"long", "short"}
    assert got[("long", 1)] == (1.0, 50.0, 50.0) and got[("long", 100)] == (1.0, 149.0, 149.0)
    assert got[("short", 2)] == (1.0, 2.0, 4.0) and got[("short", 3)] == (0.0, 0.0, 0.0)
    assert len([k for k in got if k[0] == "short"]) == 100
