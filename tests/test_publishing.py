"""Publishing and refreshing again into one folder (made-up lexicon)."""

from __future__ import annotations

import datetime as dt
import gzip
import json
from dataclasses import replace
from pathlib import Path

from pyspark.sql import functions as F

import fixture_lexicon as cases
from lexiflow.operators import publish, quality
from lexiflow.operators.lexicon import analysis_index, lexicon_entries
from lexiflow.plans.jobs import dictionary_export, lexicon_refresh

META = publish.ExportMeta("1", "CC0-1.0", "Jørgen", "test", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))


def renamed(lex, old: str, new: str):
    """The lexicon with one headword spelled otherwise."""
    word = F.when(F.col("lex_lexeme") == old, new).otherwise(F.col("lex_lexeme"))
    return replace(lex, lexemes=lex.lexemes.withColumn("lex_lexeme", word))


def json_lines(folder: str) -> list[dict]:
    return [json.loads(line) for part in sorted(Path(folder).glob("part-*.json")) for line in part.read_text("utf-8").splitlines()]


def test_an_invalid_export_gets_no_manifest(spark, tmp_path):
    lex = cases.fixture_lexicon(spark)
    sound = dictionary_export(lex, str(tmp_path), META)
    assert {r.valid for r in sound.collect()} == {True}
    live = publish.latest_export(spark, str(tmp_path))
    faulty = replace(lex, word_classes=lex.word_classes.filter("wc_class <> 'v'"))
    assert {r.valid for r in dictionary_export(faulty, str(tmp_path), META).collect()} == {False}
    assert publish.latest_export(spark, str(tmp_path)) == live


def test_rows_are_sorted_once_for_both_copies(spark, tmp_path):
    rows = spark.createDataFrame([(i * 7 % 50, None if i % 9 == 0 else f"å{i}") for i in range(50)], "seq long, id string")
    stored = publish.write_json_dataset(rows, str(tmp_path / "rows"), compress=True)
    assert "Exchange" not in stored._jdf.queryExecution().executedPlan().toString()
    written = json_lines(str(tmp_path / "rows"))
    assert written == [r.asDict() for r in stored.collect()] == [r.asDict() for r in rows.orderBy("seq").collect()]
    parts = sorted((tmp_path / "rows.gz").glob("part-*.json.gz"))
    assert [json.loads(line) for part in parts for line in gzip.decompress(part.read_bytes()).splitlines()] == written


def test_records_are_read_once_for_all_references(spark):
    # made-up records, some of them malformed on purpose
    bodies = [("word_classes", '{"code": "t"}'), ("word_classes", '{"code": null}'), ("domains", '{"id": "dom_1"}'), ("domains", "[]"),
              ("lexicon", '{"id": "a", "word_class": "t", "semantic_classes": ["x", null, "x"], "domain": {"id": "dom_1"}}'),
              ("lexicon", '{"id": "", "word_class": null, "valence": null, "domain": {}}'), ("lexicon", '{"valence": 3, "domain": "dom_1"}'),
              ("lexicon", '["a"]'), ("lexicon", "{"), ("lexicon", None), ("lexicon", '{"id": "a", "word_class": "v", "semantic_classes": {}}')]
    records = quality.parse_once(spark.createDataFrame(
        [(1, i, name, body) for i, (name, body) in enumerate(bodies)], "export_id long, rec_id long, dataset string, body string"))
    found = quality.check_references(records)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        (4, '"a"', "unknown_semantic_class", '"x"'), (4, '"a"', "unknown_semantic_class", '"x"'), (4, '"a"', "unknown_semantic_class", "null"),
        (5, '""', "unknown_domain", "null"), (6, "?", "unknown_valence", "3"),
        (10, '"a"', "unknown_word_class", '"v"')]
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
    assert sorted((r.rec_id, r.rule, r.entry_id) for r in quality.check_entries(records).collect() if r.rec_id in (5, 7, 8, 9)) == [
        (5, "missing_id", '""'), (7, "not_object", None), (8, "not_object", None), (9, "not_object", None)]
