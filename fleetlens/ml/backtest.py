"""How far off published delay models would have been on finished trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.ml.delay import FEATURE_ORDER, indexed_feature_rows
from fleetlens.ml.published import boosted_prediction


def backtest_delay_models(history: DataFrame, nodes: DataFrame) -> DataFrame:
    """Errors of every published version by route progress, beside those of predicting no delay.

    One row per ``version`` and ``progress_tenth`` (tenths of the route covered, 0 to
    10, null where unknown) with ``n_rows``, ``mean_error_s``, ``rmse_s`` and
    ``rmse_zero_s``. The rows are the labelled snapshots with a known delay, each of
    the same weight. All versions score a row where it is, in one pass; their list
    is as long as the number of models ever published.
    """
    versions = sorted(r.version for r in nodes.select("version").distinct().collect())
    inputs = {name: F.col(name) for name in FEATURE_ORDER}
    guesses = [F.struct(F.lit(v).alias("version"), boosted_prediction(nodes.where(F.col("version") == v), inputs).alias("guess"))
               for v in versions]
    tenth = F.least(F.greatest((F.col("last_pct") * 10).cast("int"), F.lit(0)), F.lit(10))
    rows = indexed_feature_rows(history).where(F.col("delay_s").isNotNull())
    scored = rows.select(
        F.when(F.col("last_pct").isNotNull(), tenth).alias("progress_tenth"), F.col("delay_s").cast("double").alias("delay_s"),
        F.inline(F.array(*guesses) if guesses else F.array().cast("array<struct<version: string, guess: double>>")))
    error = F.col("guess") - F.col("delay_s")
    return scored.groupBy("version", "progress_tenth").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(error).alias("mean_error_s"), F.sqrt(F.avg(error * error)).alias("rmse_s"),
        F.sqrt(F.avg(F.col("delay_s") * F.col("delay_s"))).alias("rmse_zero_s"))
