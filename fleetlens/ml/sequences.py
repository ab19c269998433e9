"""Fixed-length sequences of labelled snapshots for sequence models.

Each snapshot's text series of incident flags, elapsed seconds and metres is
parsed, cut to its last ``length`` steps or zero-padded at the end, and
returned in long form, one row per step. Everything runs per row with array
functions, so no shuffle beyond the de-duplication is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.history import distinct_snapshots

SEQUENCE_LENGTH = 100


def _fit(arr, length: int):
    """Last ``length`` elements, zero-padded at the end to exactly ``length``."""
    n = F.size(arr)
    tail = F.when(n > length, F.slice(arr, n - length + 1, length)).otherwise(arr)
    pad = F.array_repeat(F.lit(0.0), F.greatest(F.lit(length) - F.size(tail), F.lit(0)))
    return F.concat(tail, pad)


def sequence_features(history: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    snaps = distinct_snapshots(history.filter(F.col("label_final_acc_sec").isNotNull()))
    inc = F.from_json(F.lower(F.col("ts_incident")), "array<boolean>")
    secs = F.from_json(F.lower(F.col("ts_acc_sec")), "array<double>")
    metres = F.from_json(F.lower(F.col("ts_acc_meters")), "array<double>")
    s = snaps.select("trip_id", "batch_id", inc.alias("i"), secs.alias("s"), metres.alias("m"))
    s = s.filter(F.col("i").isNotNull() & F.col("s").isNotNull() & F.col("m").isNotNull()
                 & (F.size("i") == F.size("s")) & (F.size("s") == F.size("m")))
    inc_num = F.transform("i", lambda x: F.when(x, F.lit(1.0)).when(~x, F.lit(0.0)))
    s = s.select("trip_id", "batch_id",
                 F.arrays_zip(_fit(inc_num, length).alias("incident"), _fit(F.col("s"), length).alias("seconds"),
                              _fit(F.col("m"), length).alias("metres")).alias("z"))
    e = s.select("trip_id", "batch_id", F.posexplode("z").alias("p", "v"))
    return e.select("trip_id", "batch_id", (F.col("p") + 1).cast("int").alias("step"),
                    F.col("v.incident").alias("incident"), F.col("v.seconds").alias("seconds"),
                    F.col("v.metres").alias("metres"))
