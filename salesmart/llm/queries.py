"""Named jobs over a folder of corpus tables: documents, labels, benchmark and conversations."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import bpe, decontaminate, golay, language_crf, license_scan, mixing, quality, sanitize, target_sampling, token_store
from salesmart.session import new_work_dir
from salesmart.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id; one fold is kept out of training to measure a model."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document by a model learned from three quarters of the labels."""
    docs, held_out = read_table(spark, tables, "documents"), _fold(4) == 2
    model = quality.train_quality_model(docs, read_table(spark, tables, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data, and words that give it away, in every document."""
    return sanitize.span_digests(read_table(spark, tables, "documents"))


def licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return license_scan.scan_licenses(read_table(spark, tables, "documents"))


def mixed_order(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document in an order that mixes sources by the square root of their size."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents, exact or edited."""
    return decontaminate.benchmark_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document into token files and report what reading them gives."""
    path = new_work_dir(spark, "tokens")
    token_store.write_tokens(read_table(spark, tables, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_store.read_documents(spark, path)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document by a model learned from four fifths of those with a known one."""
    docs, held_out = read_table(spark, tables, "documents"), _fold(5) == 0
    model = language_crf.train_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_crf.predict_language(docs, model).alias("p"))
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return golay.near_duplicates(read_table(spark, tables, "documents"))


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much every document looks like the benchmark texts, and the rank of the twentieth drawn for it."""
    drawn = target_sampling.draw_like(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return drawn.select("doc.doc_id", "n_features", "weight", "score", "rank")


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of every document by byte-pair merges, and the text that they decode to, as digests."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables, "documents")
    ids = docs.select("doc_id", bpe.encode_column(spark, docs["text"], file).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                      F.sha2(bpe.decode_column(spark, F.col("ids"), file), 256).alias("decoded_sha256"))
