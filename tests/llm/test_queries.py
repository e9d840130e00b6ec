"""Named queries and the whole pipeline over a small folder of made-up tables."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from lexiflow.llm import queries

WORDS = {"aa": "tolo mipa runo keli sapo dune lari".split(), "bb": "grszt pfluk schtam brenk zwolf knurt plitz".split()}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path, rng = str(tmp_path_factory.mktemp("tables")), np.random.default_rng(5)
    docs = []
    for i in range(300):
        lang = "ab"[i % 2] * 2
        text = " ".join(rng.choice(WORDS[lang], int(rng.integers(20, 90)))) + " rilop" * (i == 2)
        docs.append((i, text.replace(" ", "!! ").upper() if i % 5 == 0 else text, lang, "s" if i % 3 else None, len(text)))
    docs += [(400, docs[1][1], "bb", "s", 9), (401, None, "aa", None, 0), (402, "", None, "s", 0)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 5 > 0), 0) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    urls = ["http://a.example.org/es/x", "https://example.org/en/12", "http://EXAMPLE.org/fr/", "http://x.com/de/a", "http://x.com/fr/de/", "http://x.net/", None]
    spark.createDataFrame([(i, u, "<p>") for i, u in enumerate(urls)], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    spark.createDataFrame([(0, docs[2][1]), (1, "not there at all")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_language_is_learned_from_other_folds(spark, folder):
    found = queries.document_language(spark, folder).collect()
    assert len(found) == 303
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    assert all(r.lang_pred == "ab"[r.doc_id % 2] * 2 for r in found if r.doc_id < 300)
    assert {r.lang_pred for r in found if r.doc_id > 400} == {"und"}


def test_quality_is_learned_from_other_folds(spark, folder):
    found = queries.document_quality(spark, folder).collect()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in found)
    assert all(r.predicted == (r.doc_id % 5 > 0) for r in found if r.doc_id < 300)


def test_pages_are_judged_by_the_listed_rules(spark, folder):
    found = {r.page_id: (r.rule, r.verdict) for r in queries.judged_urls(spark, folder).collect()}
    assert found == {0: ("example.org/es/", "block"), 1: ("example.org/en/1", "block"), 2: ("org/", "allow"), 3: ("com/de/", "block"),
                     4: ("com/fr/", "allow"), 5: (None, "allow"), 6: (None, "allow")}


def test_benchmark_queries_find_the_planted_document(spark, folder):
    found = {r.doc_id: r for r in queries.contaminated_documents(spark, folder).collect()}
    assert found[2].contaminated and found[2].n_hit == found[2].n_words and found[2].n_items == 1
    assert not found[1].contaminated
    best = queries.documents_for_items(spark, folder).where("item_id = 0 and rank = 1").first()
    assert best.doc_id == 2
    drawn = queries.benchmark_like_documents(spark, folder)
    assert drawn.where("rank is not null").count() == sum(len((r.text or "").split()) >= 20 for r in spark.read.parquet(f"{folder}/documents.parquet").collect()) * 5 // 100


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_pipeline_packs_good_distinct_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
        if stage is corpus_pipeline.drop_copies:
            good = {r.doc_id for r in docs.collect()}
            assert good <= {i for i in range(300) if i % 5} and len(good) > 230
    packed = {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, folder).select("doc_id").collect()}
    assert packed <= good and len(packed) > 100
