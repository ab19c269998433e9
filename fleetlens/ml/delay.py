"""Delay regression: boosted trees on labelled history snapshots.

Features are the 14 inputs of a snapshot; the target ``delay_s`` is the
actual duration minus the route mean (positive means late). Folds are assigned
by trip, so all snapshots of one trip fall in one fold; every training row is
predicted by the fold model that did not see its trip.

Trees keep statistics for every bin of every feature. Their number is therefore
fixed: truck and route ids that outnumber the bins are ordered by their mean delay
and share bins with their neighbours, so that training grows with the history's
rows and not also with the size of the fleet.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.ml.style import N_FOLDS, SEED, fit_together, trip_fold
from fleetlens.operators.history import delay_labels, distinct_snapshots, last_of_series
from fleetlens.operators.status import global_rank
from fleetlens.tables import written

NUMERIC_FEATURES = (
    "mass", "avg_speed", "avg_acceleration", "meters", "acc_sec", "tyre_tier", "engine_tier",
    "condition_tier", "road_type", "acc_tier", "brake_tier", "speed_tier",
)
# Feature order of the model: truck index, mass, route index, then the rest.
FEATURE_ORDER = ("truck_index", "mass", "route_index", "avg_speed", "avg_acceleration", "meters",
                 "acc_sec", "tyre_tier", "engine_tier", "condition_tier", "road_type", "acc_tier",
                 "brake_tier", "speed_tier")
ID_FEATURES = {"truck_id": "truck_index", "route_id": "route_index"}
GBT_DEFAULTS = {"maxDepth": 5, "maxIter": 100, "stepSize": 0.01, "maxBins": 64, "minInstancesPerNode": 1}


def frequency_index(df: DataFrame, col: str, out: str) -> DataFrame:
    """Number ids by descending row count, ties by id, from 0; null ids stay null.

    The id-count table is one row per distinct id; its ranking is range
    partitioned, so no single task holds all ids.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ranked = global_rank(counts, [F.col("_n").desc(), F.col(col).asc()])
    index = ranked.select(col, (F.col("rank") - 1).cast("int").alias(out))
    return df.join(index, on=col, how="left")


def delay_feature_rows(history: DataFrame) -> DataFrame:
    """Labelled distinct snapshots with every model input and ``delay_s``."""
    labels = delay_labels(history).select("trip_id", "batch_id", "delay_s")
    snaps = distinct_snapshots(history.filter(F.col("label_final_acc_sec").isNotNull()))
    last = last_of_series(snaps)
    rows = (snaps.join(last, on=["trip_id", "batch_id"], how="left")
            .join(labels, on=["trip_id", "batch_id"], how="left"))
    return rows.select(
        "trip_id", "batch_id", "truck_id", "route_id", "mass", "avg_speed", "avg_acceleration",
        F.col("last_meters").alias("meters"), "acc_sec",
        F.col("last_tyre_tier").alias("tyre_tier"), F.col("last_engine_tier").alias("engine_tier"),
        F.col("last_condition_tier").alias("condition_tier"), F.col("last_road_type").alias("road_type"),
        F.col("last_acc_warn").alias("acc_tier"), F.col("last_brake_warn").alias("brake_tier"),
        F.col("last_speed_warn").alias("speed_tier"), "delay_s", "last_pct")


def indexed_feature_rows(history: DataFrame) -> DataFrame:
    """``delay_feature_rows`` with trucks and routes numbered by frequency."""
    return frequency_index(frequency_index(delay_feature_rows(history), "truck_id", "truck_index"), "route_id", "route_index")


def delay_features(history: DataFrame) -> DataFrame:
    return indexed_feature_rows(history).select("trip_id", "batch_id", *FEATURE_ORDER, "delay_s")


def ordered_ids(train: DataFrame, col: str) -> list:
    """Stages that number the ids of ``col`` by their mean delay in ``train``.

    Trees order categories by their mean before they split them, so a threshold on
    this number separates ids as a split between categories would. Unseen and null
    ids stand in the middle.
    """
    mean = F.round(F.avg("delay_s"), 3)
    known = train.where(F.col(col).isNotNull()).groupBy(col).agg(mean.alias("_mean")).orderBy("_mean", col)
    ids = [row[0] for row in known.select(col).collect()]
    place = StringIndexerModel.from_labels(ids, inputCol=col, outputCol=f"{col}_place", handleInvalid="keep")
    number = SQLTransformer(statement=(
        f"SELECT * EXCEPT ({col}_place), IF({col}_place < {len(ids)}, {col}_place, {len(ids) / 2}D) AS {ID_FEATURES[col]} "
        "FROM __THIS__"))
    return [place, number]


def delay_pipeline(params: dict | None = None, ordered: dict[str, list] | None = None) -> Pipeline:
    """Indexers (unseen and null ids kept), median imputation, assembler, boosted trees.

    ``ordered`` holds the ``ordered_ids`` stages of id columns with more ids than bins.
    """
    p = {**GBT_DEFAULTS, **(params or {})}
    ordered = ordered or {}
    idx = [stage for c, o in ID_FEATURES.items() for stage in ordered.get(c) or [
        StringIndexer(inputCol=c, outputCol=o, handleInvalid="keep", stringOrderType="frequencyDesc")]]
    numeric_in = list(NUMERIC_FEATURES)
    imputer = Imputer(inputCols=[f"{c}_d" for c in numeric_in], outputCols=[f"{c}_i" for c in numeric_in],
                      strategy="median")
    cols = [c if c in ("truck_index", "route_index") else f"{c}_i" for c in FEATURE_ORDER]
    assembler = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="delay_s", predictionCol="prediction",
                       maxDepth=p["maxDepth"], maxIter=p["maxIter"], stepSize=p["stepSize"],
                       seed=SEED, maxBins=p["maxBins"], minInstancesPerNode=p["minInstancesPerNode"])
    return Pipeline(stages=[*idx, imputer, assembler, gbt])


def fit_delay_model(train: DataFrame, params: dict | None = None, ordered: dict[str, list] | None = None) -> PipelineModel:
    """``delay_pipeline`` fitted on ``train``, its trees on a table of their own.

    Every level of every tree is a job that sends the plan of its input to all tasks. The
    assembled features are therefore written first: the indexers' lists of ids stay out of that plan.
    """
    *preparing, trees = delay_pipeline(params, ordered).getStages()
    prepared = Pipeline(stages=preparing).fit(train)
    table = written(prepared.transform(train).select("features", "delay_s"), "delay_features")
    return PipelineModel([*prepared.stages, trees.fit(table)])


def _as_double_inputs(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.col(c).cast("double").alias(f"{c}_d") for c in NUMERIC_FEATURES])


def train_delay_model(history: DataFrame, params: dict | None = None, n_folds: int = N_FOLDS):
    """(refit model, out-of-fold predictions, cross-validated RMSE).

    The training table is written once, so that its partitions follow its size and
    not the number of shuffle partitions, which every tree would pay for; each fold model is fitted on the
    other folds' trips and predicts its own fold.
    """
    rows = delay_feature_rows(history).drop("last_pct").filter(F.col("delay_s").isNotNull())
    rows = written(_as_double_inputs(rows).withColumn("fold", trip_fold(F.col("trip_id"), n_folds)), "delay_training").persist()
    n_ids = rows.agg(*[F.count_distinct(c).alias(c) for c in ID_FEATURES]).first()
    # A category needs a bin for every id, one for unseen ids and one for null.
    many = [c for c in ID_FEATURES if n_ids[c] + 2 > {**GBT_DEFAULTS, **(params or {})}["maxBins"]]

    def fit(fold: int | None) -> PipelineModel:
        train = rows if fold is None else rows.filter(F.col("fold") != fold)
        return fit_delay_model(train, params, {c: ordered_ids(train, c) for c in many})

    try:
        refit, *fold_models = fit_together(rows.sparkSession, fit, [None, *range(n_folds)])
        preds = None
        for f, model in enumerate(fold_models):
            p = model.transform(rows.filter(F.col("fold") == f)).select(
                "trip_id", "batch_id", "delay_s", F.col("prediction").alias("predicted_delay_s"), "fold")
            preds = p if preds is None else preds.unionByName(p)
        preds = preds.persist()
        rmse = RegressionEvaluator(labelCol="delay_s", predictionCol="predicted_delay_s",
                                   metricName="rmse").evaluate(preds)
        return refit, preds, rmse
    finally:
        rows.unpersist()


def delay_inputs() -> dict[str, Column]:
    """The model inputs of a folded trip's current state, but for the ids."""
    last = {"tyre_tier": "tyre_tier", "engine_tier": "engine_tier", "condition_tier": "condition_tier", "road_type": "road_type",
            "acc_tier": "acceleration_tier", "brake_tier": "brake_tier", "speed_tier": "speed_tier"}
    return {**{name: F.col(name) for name in ("mass", "avg_speed", "avg_acceleration")},
            "meters": F.col("distance_m"), "acc_sec": F.col("duration_s"),
            **{name: F.col(f"last.{field}") for name, field in last.items()}}


def live_delay_inputs(trips: DataFrame) -> DataFrame:
    """Trip-state rows shaped like the model inputs (``trips`` is the wide trip fold)."""
    return _as_double_inputs(trips.select(
        "trip_id", "truck_id", "route_id", *[value.alias(name) for name, value in delay_inputs().items()]))


def score_delay(trips: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Predicted delay in seconds per live trip; 0 for every trip without a model."""
    if model is None:
        return trips.select("trip_id", F.lit(0.0).alias("predicted_delay_s"))
    p = model.transform(live_delay_inputs(trips))
    pred = F.when(F.isnan("prediction") | F.col("prediction").isNull(), F.lit(0.0)).otherwise(F.col("prediction"))
    return p.select("trip_id", pred.alias("predicted_delay_s"))
