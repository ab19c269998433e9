"""Quality rules whose cutoffs carry a guarantee on falsely rejected documents.

Two fixed rules reject short and repetitive texts. Five further measures
(``MEASURES``) reject a document above a cutoff that is learned per stratum
(by default the language) from labelled documents held out for that purpose.

One half of the labels, over all strata, puts the levels of all measures in one
order of harm: how many bad documents lie at or above a level for each good one.
The other half tests each stratum's cutoffs along this order, from the most
lenient to the strictest. A step passes if the exact binomial probability of
seeing so few rejected good documents, were the true rate ``max_rejected``, is at
most ``error / strata``; the sequence stops at the first that fails. Testing in an
order fixed beforehand needs no correction within a sequence, and Bonferroni's
correction covers the strata. With probability ``1 - error`` the learned cutoffs
therefore reject at most ``max_rejected`` of the good documents in every stratum.
Among the steps that pass, the one that rejects most bad documents net of good
ones is taken; a stratum with too few labels gets none and only the fixed rules
apply.

Null texts count as empty, null strata form one stratum of their own, and
labels that are null, or repeated with different values, are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.text import positions, words, written
from fleetlens.operators.joins import bounded_broadcast

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
LEVELS = 50


def _per_word(count: str, step: float) -> Column:
    return F.col(count) / F.greatest(F.col("n_words"), F.lit(1)) / step


# Each measure in steps of its grid; a cutoff is a whole number of steps.
MEASURES = {
    "symbols": lambda: _per_word("n_symbols", 0.02),
    "shouts": lambda: _per_word("n_shouts", 0.02),
    "repeated_words": lambda: _per_word("n_repeat_words", 0.02),
    "repeated_lines": lambda: _per_word("n_dup_lines", 0.002),
    "word_length": lambda: _per_word("word_chars", 0.25) - 16,
}


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules look at.

    n_words, word_chars (code points in words), n_symbols, n_shouts (double
    exclamation marks), n_dup_lines (lines with a word that equal an earlier
    line) and n_repeat_words (words inside three-word windows that occur twice
    or more, the first occurrence included). Columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumns({"_words": words(F.col(text)), "_lines": lines})
    at = lambda i: F.get("_words", i)
    windows = F.transform(positions(F.size("_words") - 2), lambda i: F.struct(
        F.xxhash64(at(i), at(i + 1), at(i + 2)).alias("h"), i.alias("p")))
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.size(F.split(body, SYMBOLS)) - 1).cast("long"),
        "n_shouts": ((F.length(body) - F.length(F.replace(body, F.lit("!!"), F.lit("")))) / 2).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.sort_array(windows),
    }).drop("_words", "_lines")
    same = lambda x, j: F.coalesce(x["h"] == F.get("_windows", j)["h"], F.lit(False))
    repeated = F.filter("_windows", lambda x, i: same(x, i - 1) | same(x, i + 1))
    out = out.withColumn("_starts", F.sort_array(F.transform(repeated, lambda x: x["p"]))).drop("_windows")
    covered = F.aggregate(
        "_starts", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, p: F.struct((acc["n"] + p + 3 - F.greatest(p, acc["end"])).alias("n"), (p + 3).alias("end")),
        lambda acc: acc["n"].cast("long"))
    return out.withColumn("n_repeat_words", covered).drop("_starts")


def base_failed() -> Column:
    """Too short, or mostly repeated three-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The exact probability of at most ``k`` successes in ``n`` trials, for k below n * p; else 1.

    Summed downward from the term at ``k`` as multiples of it, so that large
    ``n`` neither underflow nor lose digits.
    """
    step = lambda acc, i: F.when(i == 0, acc).otherwise(F.struct(
        (acc["c"] + F.log((n - i + 1) / i)).alias("c"),
        (1 + acc["s"] * i * (1 - p) / ((n - i + 1) * p)).alias("s")))
    return F.when(k < n * p, F.aggregate(
        F.sequence(F.lit(0).cast("long"), k), F.struct(F.lit(0.0).alias("c"), F.lit(1.0).alias("s")), step,
        lambda acc: F.exp(acc["c"] + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)) + F.log(acc["s"])))
    ).otherwise(1.0)


def learn_cutoffs(measured: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "lang",
                  max_rejected: float = 0.05, error: float = 0.05) -> DataFrame:
    """One row per stratum: ``stratum`` and ``cutoffs``, a map from measure to the level that rejects.

    ``labels`` has ``key`` and ``quality`` (1 good, 0 bad).
    """
    known = (labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
             .agg(F.min("quality").alias("good"), F.max("quality").alias("_top"))
             .where(F.col("good") == F.col("_top")).drop("_top"))
    levels = F.array(*(F.struct(F.lit(name).alias("measure"), _level(name).alias("level")) for name in MEASURES))
    labelled = written(
        measured.where(~base_failed()).select(F.col(key).alias("_key"), _stratum(stratum).alias("stratum"), levels.alias("levels"))
        .join(known, "_key").withColumns({"sorts": F.pmod(F.xxhash64("_key"), F.lit(2)) == 0, "row": F.monotonically_increasing_id()}),
        "labelled-measures")
    harm = _order_of_harm(labelled.where("sorts"))
    reached = F.array_max(F.transform(F.filter("steps", lambda s: s["level"] <= F.col("level")), lambda s: s["harm"]))
    held = (labelled.where(~F.col("sorts")).select("stratum", "good", "row", F.inline("levels"))
            .join(F.broadcast(harm), "measure", "left").groupBy("row", "stratum", "good").agg(F.max(reached).alias("harm"))
            .groupBy("stratum", "harm").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")))
    held = written(held, "quality-counts")
    tests = max(1, held.select("stratum").distinct().count())
    strict = Window.partitionBy("stratum").orderBy(F.desc_nulls_last("harm"))
    tested = (held.withColumns({
        "n": F.sum("good").over(Window.partitionBy("stratum")), "false": F.sum("good").over(strict), "true": F.sum("bad").over(strict)})
        .where(F.col("harm").isNotNull())
        .withColumn("passes", binomial_tail(F.col("false"), F.col("n"), max_rejected) <= error / tests)
        .withColumn("passes", F.min("passes").over(strict))
        .where(F.col("passes") & (F.col("true") > F.col("false"))))
    best = tested.groupBy("stratum").agg(F.max_by("harm", F.struct(F.col("true") - F.col("false"), F.col("harm"))).alias("least"))
    cutoff = F.array_min(F.transform(F.filter("steps", lambda s: s["harm"] >= F.col("least")), lambda s: s["level"]))
    return (best.withColumn("measure", F.explode(F.array(*map(F.lit, MEASURES)))).join(F.broadcast(harm), "measure")
            .select("stratum", "measure", cutoff.alias("level")).where(F.col("level").isNotNull())
            .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("measure", "level"))).alias("cutoffs")))


def _order_of_harm(labelled: DataFrame) -> DataFrame:
    """``measure`` and ``steps``: its levels, each with the bad documents per good one there or above; never falling."""
    above = Window.partitionBy("measure").orderBy(F.desc("level"))
    up_to = Window.partitionBy("measure").orderBy("level")
    counts = labelled.select("good", F.inline("levels")).groupBy("measure", "level").agg(
        F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    steps = (counts.withColumn("harm", (F.sum("bad").over(above) + 1) / (F.sum("good").over(above) + 1)).where("level > 0")
             .withColumn("harm", F.max("harm").over(up_to)))
    return written(steps.groupBy("measure").agg(F.collect_list(F.struct("level", "harm")).alias("steps")), "order-of-harm")


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``."""
    over = [F.coalesce(_level(name) >= F.try_element_at("_cutoffs", F.lit(name)), F.lit(False)) for name in MEASURES]
    rejected = over[0]
    for other in over[1:]:
        rejected = rejected | other
    known = bounded_broadcast(cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("_cutoffs")))
    return (measured.withColumn("_of", _stratum(stratum)).join(known, F.col("_of") == F.col("_stratum"), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~rejected).drop("_of", "_stratum", "_cutoffs"))


def _level(measure: str) -> Column:
    return F.least(F.greatest(F.floor(MEASURES[measure]()), F.lit(0)), F.lit(LEVELS)).cast("int")


def _stratum(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
