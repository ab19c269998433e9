"""Driving styles: k-means on scaled trip means.

Features are each trip's mean speed, acceleration and consumption from its
last history snapshot, divided by their sample standard deviation and not
centred. The number of clusters is chosen by cross-validated silhouette on the
scaled features, with folds assigned by trip so that no trip is split.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.history import trip_finals
from fleetlens.tables import written

STYLE_INPUTS = ("avg_speed", "avg_acceleration", "avg_consumption")
STYLE_KS = (3, 4, 5)
N_FOLDS = 5
SEED = 1
# Models fitted at once.
PARALLEL_FITS = 8


def trip_fold(trip_id, n_folds: int = N_FOLDS):
    """Fold number of a trip from a hash of its id."""
    return F.pmod(F.xxhash64(trip_id), F.lit(n_folds)).cast("int")


def fit_together(spark: SparkSession, fit, settings: list) -> list:
    """``fit(setting)`` of all settings, several at a time.

    Fitting is a long row of short jobs, each of which leaves most of a cluster idle.
    """
    with ThreadPool(min(PARALLEL_FITS, len(settings))) as pool:
        return pool.map(inheritable_thread_target(spark)(fit), settings, chunksize=1)


def style_inputs(history: DataFrame) -> DataFrame:
    """One row per labelled trip (its last snapshot) with valid means."""
    f = trip_finals(history).filter(F.col("label_final_acc_sec").isNotNull())
    ok = F.lit(True)
    for c in STYLE_INPUTS:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return f.filter(ok).select("trip_id", *STYLE_INPUTS)


def _scaler_stages():
    assembler = VectorAssembler(inputCols=list(STYLE_INPUTS), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True)
    return [assembler, scaler]


def style_features(history: DataFrame) -> DataFrame:
    """Scaled features per trip: value / sample standard deviation (0 when it is 0)."""
    rows = style_inputs(history)
    model = Pipeline(stages=_scaler_stages()).fit(rows)
    arr = vector_to_array(F.col("features"))
    return model.transform(rows).select(
        "trip_id", arr[0].alias("speed_scaled"), arr[1].alias("acceleration_scaled"),
        arr[2].alias("consumption_scaled"))


def _kmeans(k: int) -> KMeans:
    return KMeans(featuresCol="features", predictionCol="cluster", seed=SEED, k=k)


def tune_style_model(history: DataFrame, ks=STYLE_KS, n_folds: int = N_FOLDS):
    """(refit PipelineModel, {k: mean silhouette}, chosen k).

    For every k, each fold's trips are clustered by a model fitted on the other
    folds and scored by silhouette on the scaled features. A fold whose
    validation rows fall into fewer than two clusters has no silhouette and is
    left out of that mean. The highest mean wins; ties go to the smaller k. The
    feature table is written once, in partitions that follow its size, and shared by
    every fit.
    """
    rows = written(style_inputs(history).withColumn("fold", trip_fold(F.col("trip_id"), n_folds)), "style_training").persist()
    try:
        evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="cluster",
                                        metricName="silhouette", distanceMeasure="squaredEuclidean")
        sizes = dict(rows.groupBy("fold").count().collect())

        def silhouette(setting: tuple[int, int]) -> float | None:
            k, f = setting
            if sum(sizes.values()) - sizes.get(f, 0) < k:
                return None
            train, test = rows.filter(F.col("fold") != f), rows.filter(F.col("fold") == f)
            scored = Pipeline(stages=[*_scaler_stages(), _kmeans(k)]).fit(train).transform(test)
            if scored.select("cluster").distinct().count() < 2:
                return None
            return evaluator.evaluate(scored)

        settings = [(k, f) for k in ks for f in range(n_folds)]
        found = dict(zip(settings, fit_together(rows.sparkSession, silhouette, settings)))
        metrics: dict[int, float] = {}
        for k in ks:
            scores = [found[k, f] for f in range(n_folds) if found[k, f] is not None]
            metrics[k] = sum(scores) / len(scores) if scores else float("-inf")
        best = max(metrics.items(), key=lambda kv: (kv[1], -kv[0]))[0]
        refit = Pipeline(stages=[*_scaler_stages(), _kmeans(best)]).fit(rows)
        return refit, metrics, best
    finally:
        rows.unpersist()


def style_assignments(history: DataFrame, model: PipelineModel, k: int) -> DataFrame:
    rows = style_inputs(history)
    return model.transform(rows).select("trip_id", F.lit(k).cast("int").alias("k"),
                                        F.col("cluster").cast("int").alias("cluster"))


def score_style(trips: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Cluster of each live trip (null means become 0.0); 0 for all without a model."""
    if model is None:
        return trips.select("trip_id", F.lit(0).alias("cluster"))
    rows = trips.select("trip_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in STYLE_INPUTS])
    rows = rows.select("trip_id", *[F.when(F.isnan(c), F.lit(0.0)).otherwise(F.col(c)).alias(c)
                                    for c in STYLE_INPUTS])
    return model.transform(rows).select("trip_id", F.col("cluster").cast("int").alias("cluster"))
