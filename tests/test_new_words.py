"""Reports on words and entries that change over time (all texts and records are made up for the test)."""

from __future__ import annotations

import datetime as dt

import fixture_lexicon as cases
from lexiflow.plans.changes import release_changes
from lexiflow.plans.spelling import sharing_a_form, spelling_suggestions
from lexiflow.streaming.documents import new_word_watch

LEMMAS = ["illu", "ilu", "iillu", "qimmeq", "qimeq", "qimmit", "", "a", "sinippoq", "sinnipoq", "Illu", "ånd", "and",
          "nanoq", "nanook", "😀ab", "ab"]
KNOWN = ["illu", "qimmeq", "b", "sinippoq", "ånde", "nanoq", "nannut", "abc"]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_spelling_suggestions_equal_brute_force(spark):
    texts = [lemma for i, lemma in enumerate(LEMMAS) for _ in range(i % 3 + 1)]
    lines = cases.lines_frame(spark, [f'\t"{lemma}" N Abs Sg' for lemma in texts])
    index = spark.createDataFrame([(f'"{lemma}" N Abs Sg', i, "stem") for i, lemma in enumerate(KNOWN)],
                                  "key string, lex_id long, origin string")
    expected = {}
    for lemma in set(LEMMAS) - set(KNOWN):
        best = min((edits(lemma, known), -texts.count(known), known) for known in KNOWN)
        if best[0] <= 2:
            expected[lemma] = (texts.count(lemma), best[2], best[0])
    found = spelling_suggestions(lines, index).collect()
    assert {r.lemma: (r.n_readings, r.suggestion, r.distance) for r in found} == expected
    assert len(found) == len(expected)


def test_spelling_suggestions_for_words_of_any_length(spark):
    """Known words of 20 to 28 letters, each with two edits at the start, the middle and the end."""
    known = [("abcdefghijklmnopqrstuvwxyzåø" * 2)[size % 5:][:size] for size in range(20, 29)]
    lemmas = [new for word in known for new in ("ZZ" + word, word[2:], word[:9] + "Z" + word[10:-1], word[:-2] + "ZZ")]
    lines = cases.lines_frame(spark, [f'\t"{lemma}" N Abs Sg' for lemma in lemmas])
    index = spark.createDataFrame([(f'"{word}" N Abs Sg', i, "stem") for i, word in enumerate(known)],
                                  "key string, lex_id long, origin string")
    expected = {lemma: min((edits(lemma, word), word) for word in known) for lemma in set(lemmas) - set(known)}
    found = {r.lemma: (r.distance, r.suggestion) for r in spelling_suggestions(lines, index).collect()}
    assert found == expected


def test_spelling_suggestions_compare_few_words(spark):
    """Words that share a syllable are not compared for that alone."""
    syllables = [a + b for a in "kmnpqst" for b in "aiu"]
    known = [f"{a}{b}llu{c}{d}" for a in syllables for b in syllables for c in syllables[:3] for d in syllables[:3]]
    shared = spark.createDataFrame([("rrrrlluffff", 1)], "lemma string, n_readings long")
    suggestions = spark.createDataFrame([(word, 0) for word in known], "suggestion string, _uses long")
    assert sharing_a_form(shared, suggestions).count() == 0


def test_release_changes(spark):
    bodies = [
        (1, '{"id": "a", "x": 1, "y": [1, 2], "z": null}'), (1, '{"id": "b"}'), (1, '{"id": ""}'), (1, "[1]"),
        (4, '{"y": [1,2], "x": 1, "id": "\\u0061"}'), (4, '{"id": "c"}'), (4, '{"id": "c", "x": 9}'), (4, '{"id": 5}'),
        (5, "not JSON"),
        (9, '{"id": "a", "x": 2, "y": [2, 1]}'), (9, '{"id": "c", "x": 8, "x": null}')]
    records = spark.createDataFrame([(i, export, "lexicon", body) for i, (export, body) in enumerate(bodies)],
                                    "rec_id long, export_id long, dataset string, body string")
    found = sorted(tuple(r) for r in release_changes(records).collect())
    assert found == [(4, "b", "removed", []), (4, "c", "added", []), (9, "a", "changed", ["x", "y"])]


def test_new_words_across_a_restart(spark, tmp_path):
    def doc(doc_id, day, lemmas):
        written = dt.datetime(2025, 1, day)
        return doc_id, "test", written, written, "\n".join(f'\t"{lemma}" N Abs Sg' for lemma in lemmas)

    def watch(docs):
        columns = "doc_id long, source string, written_at timestamp, arrived_at timestamp, text string"
        spark.createDataFrame(docs, columns).write.mode("append").parquet(str(tmp_path / "docs"))
        found = new_word_watch(spark, str(tmp_path / "docs"), cases.fixture_lexicon(spark), str(tmp_path / "out"),
                               str(tmp_path / "checkpoint"))
        return {r.lemma: (r.first_written.day, r.first_doc_id, r.n_docs, r.n_readings) for r in found.collect()}

    first = doc(7, 5, ["zzz", "zzz", "yyy"])
    assert watch([first, first]) == {"zzz": (5, 7, 1, 2), "yyy": (5, 7, 1, 1)}
    assert watch([first, doc(9, 2, ["zzz"]), doc(8, 2, ["zzz"])]) == {"zzz": (2, 8, 3, 4), "yyy": (5, 7, 1, 1)}
