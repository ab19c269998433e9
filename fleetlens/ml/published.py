"""Scoring with models published as tables, in column expressions.

A published table holds several versions; the greatest one counts. A model is
small (trees times nodes, or a handful of centres), so its numbers are read once
and become constants of the expression. Every row is then scored where it is,
without a join and without Python workers.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NODE_ARRAYS = ("struct<roots: array<int>, feature: array<int>, threshold: array<double>, "
               "left: array<int>, right: array<int>, leaf: array<double>>")
STYLE_INPUTS = ("speed", "acceleration", "consumption")


def newest_version(published: DataFrame) -> DataFrame:
    """The rows of the greatest version; none of an empty table."""
    version = published.agg(F.max("version")).first()[0]
    return published.where(F.col("version") == F.lit(version))


def number_or_zero(value: Column) -> Column:
    """The value as a double, 0 for null and NaN."""
    return F.when(value.isNull() | F.isnan(value.cast("double")), F.lit(0.0)).otherwise(value.cast("double"))


def boosted_prediction(nodes: DataFrame, inputs: dict[str, Column]) -> Column:
    """The sum over all trees of tree weight times the value of the leaf reached; 0 without a model.

    ``nodes`` has one row per node: ``tree``, ``tree_weight``, ``node`` (0 is the root),
    ``feature``, ``threshold``, ``left_node``, ``right_node`` (-1 on a leaf) and ``value``.
    A row goes left when its feature is at most the threshold. Inputs that are null,
    NaN or not given count 0.
    """
    rows = sorted(newest_version(nodes).dropDuplicates(["tree", "node"]).collect(), key=lambda r: (r.tree, r.node))
    if not rows:
        return F.lit(0.0)
    place = {(r.tree, r.node): i for i, r in enumerate(rows)}
    names = sorted({r.feature for r in rows if r.left_node >= 0})
    below = [(-1, -1) if r.left_node < 0 else (place[r.tree, r.left_node], place[r.tree, r.right_node]) for r in rows]
    roots, depth = [place[t, n] for t, n in place if n == 0], 0
    level = roots
    while level := [child for i in level for child in below[i] if child >= 0]:
        depth += 1
    model = F.from_json(F.lit(json.dumps({
        "roots": roots, "feature": [names.index(r.feature) if r.left_node >= 0 else 0 for r in rows],
        "threshold": [r.threshold for r in rows], "left": [left for left, _ in below], "right": [right for _, right in below],
        "leaf": [r.tree_weight * r.value for r in rows]})), NODE_ARRAYS)
    values = F.array(*[number_or_zero(inputs.get(name, F.lit(None))) for name in names], F.lit(0.0))

    def leaf(root: Column) -> Column:
        step = lambda at, _: (F.when(F.get(model["left"], at) < 0, at)
                              .when(F.get(values, F.get(model["feature"], at)) <= F.get(model["threshold"], at), F.get(model["left"], at))
                              .otherwise(F.get(model["right"], at)))
        return F.aggregate(F.sequence(F.lit(0), F.lit(depth)), root, step)

    return F.aggregate(model["roots"], F.lit(0.0), lambda total, root: total + F.get(model["leaf"], leaf(root)))


def nearest_style(centres: DataFrame, averages: dict[str, Column]) -> Column:
    """The cluster whose centre is nearest to the scaled averages, the smaller one on ties; 0 without a model.

    ``centres`` has ``cluster``, a column for each of ``speed``, ``acceleration`` and
    ``consumption``, and what each average is divided by (``speed_std`` and so on).
    """
    def distance(centre) -> Column:
        gaps = [number_or_zero(averages[name]) / F.lit(centre[f"{name}_std"]) - F.lit(centre[name]) for name in STYLE_INPUTS]
        return sum((gap * gap for gap in gaps[1:]), gaps[0] * gaps[0])

    rows = newest_version(centres).dropDuplicates(["cluster"]).collect()
    if not rows:
        return F.lit(0)
    return F.array_min(F.array(*[F.struct(distance(c).alias("d"), F.lit(c.cluster).alias("cluster")) for c in rows]))["cluster"]
