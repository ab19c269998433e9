"""From raw documents to packed training sequences.

Each stage works on what the one before it kept: quality rules drop bad
documents, repeated passages are cut, one document of each near-duplicate group
stays, secrets are masked, and the rest is packed into sequences. Rows without a
``doc_id`` pass the stages that filter by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import line_dedup, packing, quality_rules, secret_scan, simhash_dedup
from fleetlens.llm.text import written
from fleetlens.operators.joins import bounded_broadcast
from fleetlens.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    ids = bounded_broadcast(written(dropped.select(F.col("doc_id").alias("_dropped")), "dropped-documents"))
    return docs.join(ids, F.col("doc_id") == F.col("_dropped"), "left_anti")


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    measured = written(quality_rules.measure_text(docs.select("doc_id", "lang", "text")).drop("text"), "text-measures")
    cutoffs = quality_rules.learn_cutoffs(measured, read_table(spark, folder, "labels"))
    return _without(docs, quality_rules.judge(measured, cutoffs).where(~F.col("kept")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _recounted(line_dedup.remove_lines(docs, line_dedup.repeated_lines(docs)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    marks = written(simhash_dedup.fingerprints(docs), "document-fingerprints")
    groups = marks.join(simhash_dedup.near_groups(marks), "fingerprint")
    return _without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _recounted(secret_scan.mask_secrets(docs, secret_scan.scan(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of all documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
