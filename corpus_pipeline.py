"""From raw documents to packed training sequences, one stored stage after the other.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables ``documents`` and
``labels``, and returns a DataFrame. All stages but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lexiflow.llm.language import keep_known_languages, train_language_model
from lexiflow.llm.mixing import cyclic_weights, mix_sources, repeat_documents
from lexiflow.llm.packing import pack_documents
from lexiflow.llm.quality import keep_good_quality, train_quality_rules
from lexiflow.llm.simhash import drop_near_copies
from lexiflow.session import work_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language."""
    return keep_known_languages(docs, train_language_model(docs))


def judge_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that rules learnt from the labels judge to be of low quality."""
    return keep_good_quality(docs, train_quality_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return drop_near_copies(docs, width=3, radius=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out the documents of each source to meet its target."""
    _, plan = mix_sources(docs, cyclic_weights(docs))
    return repeat_documents(docs, plan)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of at most 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("language", identify_language),
    ("quality", judge_quality),
    ("near copies", drop_copies),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each is stored in the shared folder before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus-pipeline")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
