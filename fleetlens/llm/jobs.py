"""The text operators applied to the tables of a folder.

Each job takes ``(spark, folder)`` and reads whole tables from it. Vocabulary
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (
    bpe, curve_packing, language_model, license_scan, line_dedup, packing, phrases, quality_rules, secret_scan, simhash_dedup,
    token_files, top_k, vector_codes,
)
from fleetlens.llm.text import words, written
from fleetlens.operators.joins import bounded_broadcast
from fleetlens.session import run_dir
from fleetlens.tables import read_table


def word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts they rest on."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    measured = written(quality_rules.measure_text(docs).drop("text"), "text-measures")
    cutoffs = quality_rules.learn_cutoffs(measured, read_table(spark, folder, "labels"))
    return quality_rules.judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_shouts", "lang")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the compressed token files, with a checksum of the ids read back."""
    path = run_dir(spark, "token-files")
    token_files.write_tokens(read_table(spark, folder, "documents"), path, word_vocabulary())
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    coded = bpe.encode_and_decode(read_table(spark, folder, "documents"), word_vocabulary())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier place has, and which lines went."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_lines(docs, line_dedup.repeated_lines(docs), mark="removed")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence of every piece of every document, near copies apart."""
    docs = read_table(spark, folder, "documents")
    rows = docs.select("text", F.struct("doc_id", "source", F.size(words(F.col("text"))).alias("size")).alias("row"))
    marks = written(simhash_dedup.fingerprints(rows, key="row").select("row.*", "fingerprint"), "document-fingerprints")
    # Groups by fingerprint instead of id, so that rows without an id have one too.
    groups = simhash_dedup.near_groups(marks.select("fingerprint", F.col("fingerprint").alias("least_mark")), key="least_mark")
    return packing.pack_documents(marks.join(groups, "fingerprint"), cluster=F.col("component_id"), size=F.col("size"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    marks = written(simhash_dedup.fingerprints(read_table(spark, folder, "documents")), "document-fingerprints")
    return marks.join(simhash_dedup.near_groups(marks), "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def _stepped_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The usable embeddings in whole steps of 1/256."""
    return read_table(spark, folder, "embeddings").where(top_k.usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label",
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector, in steps of 1/256."""
    rows = _stepped_vectors(spark, folder).select("vec_id", "vector")
    return top_k.top_k(rows.where(F.col("vec_id") % 50 == 0), rows, k=5)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = language_model.score_texts(docs, ~held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret found in the documents, by document and word number."""
    return secret_scan.scan(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return license_scan.find_licenses(read_table(spark, folder, "documents"), license_scan.notices(spark))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A code of 16 bytes for every embedding, and how far the codes are off, by vector and by label."""
    coded, books = vector_codes.compress_vectors(_stepped_vectors(spark, folder))
    coded = written(coded, "vector-codes")
    totals = bounded_broadcast(written(
        coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in every language."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"))


def sequences_along_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Full training sequences of neighbouring texts, with a checksum of the ids in every piece."""
    pieces = curve_packing.pack_along_curve(
        read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
