"""Named corpus jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds one parquet table per name.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm.decontamination import find_overlaps
from lexiflow.llm.embedding_links import embedding_components
from lexiflow.llm.importance import resample_documents
from lexiflow.llm.language import predict_language, train_language_model
from lexiflow.llm.lexical_search import rank_documents
from lexiflow.llm.license_scan import find_licenses
from lexiflow.llm.mixing import cyclic_weights, mix_sources
from lexiflow.llm.order_minhash import edit_sensitivity
from lexiflow.llm.packing import pack_documents
from lexiflow.llm.quality import score_quality, train_quality_rules
from lexiflow.llm.simhash import simhash_components
from lexiflow.llm.url_filter import filter_urls
from lexiflow.llm.warc import archive_pages
from lexiflow.session import work_dir

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A fixed fold of every id, for holding rows out of training."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, by a model that never saw fold 2 of 4."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(_fold("doc_id", 4) == 2, F.lit(False)))
    model = train_language_model(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", predict_language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, by rules that never saw the labels of fold 1 of 3."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    rules = train_quality_rules(docs, labels.where(_fold("doc_id", 3) != 1))
    return score_quality(docs, rules).select(
        "doc_id", F.coalesce(_fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word runs, at most 3 differing bits."""
    return simhash_components(_table(spark, base_dir, "documents"), width=3, radius=3)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words every document brings to a mixture of sources weighed 1, 2, 3 in turn, at most three times each."""
    docs = _table(spark, base_dir, "documents")
    mixed, _ = mix_sources(docs, cyclic_weights(docs))
    return mixed


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of sequences of at most 2048 tokens, each document ended by id 1.

    ``tokenizer_dir`` holds the tokenizer's definition; it defaults to the environment's ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(_table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), end_id=1)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages as WARC records and list what the archives hold; repeated payloads are revisits."""
    archives = work_dir(spark, "archives")
    held = archive_pages(_table(spark, base_dir, "pages"), archives, date="2024-01-01T00:00:00Z")
    return held.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by the host and path rules of ``URL_RULES``."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return filter_urls(_table(spark, base_dir, "pages"), rules)


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of vectors with the same label and a cosine of at least 0.98."""
    return embedding_components(_table(spark, base_dir, "embeddings"), least=0.98)


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edit-sensitive fingerprint of every document and of a copy with its last quarter replaced."""
    return edit_sensitivity(_table(spark, base_dir, "documents"))


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every license notice in the documents, with its place and how much of the notice is there."""
    return find_licenses(_table(spark, base_dir, "documents"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark: runs of ten words, or whole shorter items."""
    found = find_overlaps(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw a twentieth of the documents, those that read like the benchmark with the best chances."""
    return resample_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), percent=5, least_words=20)


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), k=10)
