"""Removing repeated passages that an earlier place already has.

Texts are taken in parts: lines, and the sentences of lines of more than
``PASSAGE`` characters. Every three consecutive lines form a window, and so does
the shortest run of parts with ``PASSAGE`` characters from each part on, which
covers passages on one or two lines. A window found twice or more anywhere is
kept where it occurs first (smallest document id, then position) and removed
elsewhere; overlapping removed windows merge, so a long passage goes as a whole.
Parts are compared without surrounding white space; windows of blank lines only
are left alone. A sentence that is only partly repeated stays.

A document whose lines all go keeps its row with an empty text. Null texts stay
null. Rows that repeat a document id are one document in different copies:
they get the same parts removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import SPACE_CHARS, let, positions, written

WINDOW = 3
PASSAGE = 150
SHORT_RUN = 4
LOOPED_RUN = 16
STEP = 1 << 8
# Few characters are white space, so that is looked for first.
SENTENCE_END = r"(?=\s)(?<=[.!?])"
# The wide marks end a sentence at once. Looking for them takes Java's matcher several times longer.
WIDE_MARKS = "。！？"
WIDE_SENTENCE_END = rf"{SENTENCE_END}|(?<=[{WIDE_MARKS}])(?=\S)"


def _bare(text: Column) -> Column:
    return F.btrim(text, F.lit(SPACE_CHARS))


def parts(text: Column) -> Column:
    """``line`` (its number) and ``text`` of every part; those of a line add up to it."""
    def cut(line: Column, number: Column) -> Column:
        wide = reduce(Column.__or__, [F.contains(line, F.lit(mark)) for mark in WIDE_MARKS])
        sentences = (F.when(F.length(line) <= PASSAGE, F.array(line)).when(wide, F.split(line, WIDE_SENTENCE_END))
                     .otherwise(F.split(line, SENTENCE_END)))
        return F.transform(sentences, lambda s: F.struct(number.alias("line"), s.alias("text")))

    return F.flatten(F.transform(F.split(text, "\n"), cut))


def _line_windows(lines: Column, found: Column) -> Column:
    """``at``, ``last`` (part numbers) and ``window`` (hash) of every three lines, given as hashes."""
    begins = F.filter(F.transform(found, lambda p, i: F.when(
        (i == 0) | (F.get(found, i - 1)["line"] != p["line"]), i)), lambda i: i.isNotNull())
    own = lambda i: [F.get(lines, i + j) for j in range(WINDOW)]
    return let(begins, lambda at: F.transform(positions(F.size(lines) - (WINDOW - 1)), lambda i: F.struct(
        F.get(at, i).alias("at"), (F.coalesce(F.get(at, i + WINDOW), F.size(found)) - 1).alias("last"),
        F.when(reduce(Column.__or__, [h != F.xxhash64(F.lit("")) for h in own(i)]), F.xxhash64(*own(i))).alias("window"))))


def _part_windows(found: Column) -> Column:
    """The same of the shortest run with ``PASSAGE`` characters from every part on."""
    bare = F.transform(found, lambda p, i: F.struct(i.alias("at"), _bare(p["text"]).alias("text")))
    sized = F.transform(F.filter(bare, lambda p: p["text"] != ""), lambda p: F.struct(
        p["at"].alias("at"), F.length(p["text"]).alias("n"), F.xxhash64(p["text"]).alias("hash")))
    window = lambda first, last, value: F.struct(first["at"].alias("at"), last.alias("last"), value.alias("window"))

    def long_run(own: Column, first: Column, i: Column, most: int) -> Column:
        """Part by part; null where ``most`` parts are not enough. The loop adds up characters and parts in one number."""
        return F.aggregate(
            F.slice(own["steps"], i + 1, most), F.lit(0).cast("long"),
            lambda a, step: F.when(a >= PASSAGE * STEP, a).otherwise(a + step),
            lambda a: F.when(a >= PASSAGE * STEP, window(
                first, F.get(own["parts"], (i + a % STEP - 1).cast("int"))["at"], F.xxhash64(F.slice(own["hashes"], i + 1, (a % STEP).cast("int"))))))

    def run(own: Column, first: Column, i: Column) -> Column:
        """Most runs have few parts and need no loop. A loop cannot end early, so it tries a few parts before all that may be needed."""
        n, value, short = F.lit(0), F.lit(0).cast("long"), F
        for k in range(SHORT_RUN):
            part = F.get(own["parts"], i + k)
            n, value = n + part["n"], F.xxhash64(value, part["hash"])
            short = short.when(n >= PASSAGE, window(first, part["at"], value))
        return short.otherwise(F.coalesce(long_run(own, first, i, LOOPED_RUN), long_run(own, first, i, PASSAGE)))

    arrays = lambda p: F.struct(p.alias("parts"), p["hash"].alias("hashes"), F.transform(
        p["n"], lambda n: n.cast("long") * STEP + 1).alias("steps"))
    return let(sized, lambda p: let(arrays(p), lambda own: F.transform(own["parts"], lambda first, i: run(own, first, i))))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``removed``: the ascending numbers of the parts to remove, for documents that have any."""
    both = F.struct(F.transform(F.split(text, "\n"), lambda line: F.xxhash64(_bare(line))).alias("lines"), parts(F.col(text)).alias("parts"))
    found = let(both, lambda b: F.concat(_line_windows(b["lines"], b["parts"]), _part_windows(b["parts"])))
    windows = (docs.where(F.col(key).isNotNull() & F.col(text).isNotNull())
               .select(F.col(key).alias("_key"), F.explode_outer(found).alias("found")).select("_key", "found.*")
               .where(F.col("window").isNotNull()))
    windows = written(windows, "line-windows")
    first = written(windows.groupBy("window").agg(F.min(F.struct("_key", "at")).alias("first"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "repeated-windows")
    later = windows.join(first, "window").where(F.struct("_key", "at") != F.col("first"))
    covered = F.array_distinct(F.flatten(F.transform(
        F.collect_list(F.struct("at", "last")), lambda p: F.sequence(p["at"], p["last"]))))
    return later.groupBy("_key").agg(F.sort_array(covered).alias("removed")).withColumnRenamed("_key", key)


def remove_lines(docs: DataFrame, removed: DataFrame, key: str = "doc_id", text: str = "text",
                 mark: str | None = None) -> DataFrame:
    """``docs`` with the listed parts cut from ``text``; ``mark`` names a new column for their numbers."""
    kept = let(parts(F.col(text)), lambda found: F.transform(
        F.array_except(positions(F.size(found)), "_removed"), lambda i: F.get(found, i)))
    joined = let(kept, lambda found: F.array_join(F.transform(found, lambda p, i: F.when(
        (i > 0) & (F.get(found, i - 1)["line"] != p["line"]), F.concat(F.lit("\n"), p["text"])).otherwise(p["text"])), ""))
    marks = removed.select(F.col(key).alias("_key"), F.col("removed").alias("_removed"))
    out = (docs.join(marks, F.col(key) == F.col("_key"), "left")
           .withColumn(text, F.when(F.col("_removed").isNull(), F.col(text)).otherwise(joined)))
    return (out.withColumn(mark, F.col("_removed")) if mark else out).drop("_key", "_removed")
