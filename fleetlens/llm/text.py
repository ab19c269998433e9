"""Words, shingles and written intermediate tables shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import run_dir

SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for null or blank text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACES))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once per row.

    Without it, the optimiser may copy an expression into the lambda functions
    that refer to it, and Spark then repeats it for every element.
    """
    return F.transform(F.array(value), body)[0]


def positions(count: Column) -> Column:
    """The array 0 .. count - 1, empty for a count below one."""
    return F.when(count > 0, F.sequence(F.lit(0), (count - 1).cast("int"))).otherwise(F.array().cast("array<int>"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` saved as Parquet in the shared work folder and read back.

    Cuts the lineage, so that a lost executor costs no recomputation, and lets
    the next join shuffle both sides, which adaptive execution can then split.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
