"""Language, quality, SimHash, fingerprints and license notices on small made-up documents."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
import xxhash

from lexiflow.llm.language import keep_known_languages, predict_language, subword_counts, train_language_model
from lexiflow.llm.license_notices import full_texts
from lexiflow.llm.license_scan import align, find_licenses, notices_in, template
from lexiflow.llm.order_minhash import edit_sensitivity, likeness, order_minhash
from lexiflow.llm.quality import STATISTICS, keep_good_quality, score_quality, text_statistics, train_quality_rules
from lexiflow.llm.simhash import close_pairs, drop_near_copies, fingerprint, simhash_components

#: Words of two invented languages; texts are drawn from them for the tests.
WORDS = {"aa": "tolo mipa runo keli sapo dune".split(), "bb": "grszt pfluk schtam brenk zwolf knurt".split()}
SCHEMA = "doc_id long, text string, lang string, source string, score int, component_id string"


def made_up(lang: str, n: int, seed: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang], n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, made_up(lang, 5 + i * 3 % 60, i), lang, "s", 1, "own") for i, lang in enumerate(["aa", "bb"] * 60)]
    odd = [(200, None, "aa", None, None, None), (201, "", "bb", "s", 1, "x"), (202, " \n\t", None, "s", 1, "x"),
           (203, "12 !! 3", "aa", "s", 1, "x"), (204, made_up("aa", 60_000, 1), None, "s", 1, "x"),
           (None, made_up("aa", 9, 5), "aa", "s", 1, "x"), (3, rows[3][1], "bb", "s", 1, "own")]
    return spark.createDataFrame(rows + odd, SCHEMA).cache()


def test_subwords_of_blocks_add_up(monkeypatch):
    text = "Some Text, with 3 words... éèê and漢字 " * 50
    whole = subword_counts(text, 1 << 12)
    monkeypatch.setattr("lexiflow.llm.language.BLOCK_CHARS", 7)
    assert np.array_equal(subword_counts(text, 1 << 12), whole)
    assert subword_counts("12 --", 1 << 12) is None


def test_language_of_unseen_texts(spark, docs):
    model = train_language_model(docs.where("doc_id % 5 <> 0"), buckets=1 << 12)
    found = {r.doc_id: r for r in docs.select("doc_id", "lang", predict_language(docs, model).alias("p")).collect()}
    assert all(found[i].p.lang == found[i].lang and found[i].p.score > 0.5 for i in range(0, 120, 5))
    assert all(found[i].p == ("und", 0.0, True) for i in (200, 201, 202, 203))
    assert found[204].p.lang == "aa"
    kept = keep_known_languages(docs, model)
    assert kept.columns == docs.columns
    assert kept.where("doc_id < 120").count() == 121


def test_no_language_without_labels(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = train_language_model(empty)
    assert model.languages == []
    assert empty.select(predict_language(empty, model)).count() == 0


def test_quality_rules_tell_shouting_from_text(spark, docs):
    loud = docs.selectExpr("doc_id + 1000 as doc_id", "upper(replace(text, ' ', '!! ')) as text", "lang", "source", "score", "component_id")
    both = docs.unionByName(loud)
    labels = both.where("doc_id % 1000 < 120").selectExpr("doc_id", "int(doc_id < 1000) as quality")
    rules = train_quality_rules(both, labels.where("doc_id % 3 <> 1").unionByName(spark.sql("select 5L doc_id, int(null) quality")))
    scored = score_quality(both, rules)
    assert scored.count() == both.count()
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    assert scored.join(labels, "doc_id").where("doc_id % 3 = 1 and predicted <> quality").count() == 0
    assert keep_good_quality(both, rules).columns == docs.columns


def test_quality_without_labels_is_undecided(spark, docs):
    rules = train_quality_rules(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in score_quality(docs, rules).collect()} == {0.5}


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", "One", "É two", "A b c", "a b c\x0bd  e\nA b c a b c", "x\x00y z\x1f w v"])
def test_fingerprint_equals_definition(text):
    assert fingerprint(None if text is None else text.encode(), 3) % (1 << 64) == plain_fingerprint(text)


def test_fingerprint_of_blocks(monkeypatch):
    text = made_up("aa", 500, 3).encode()
    whole = fingerprint(text, 3)
    monkeypatch.setattr("lexiflow.llm.words.word_blocks.__defaults__", (11,))
    assert fingerprint(text, 3) == whole


@pytest.mark.parametrize("radius", [0, 2, 3, 5])
def test_bit_sliced_pairs_equal_plain_comparison(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 1 << 63, 150, dtype=np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 64, (4, 150)).astype(np.uint64)).T
    prints = np.r_[prints, *(prints ^ np.bitwise_or.reduce(flips[:, :k], axis=1) for k in (1, 3, 4))]
    found = set(zip(*(x.tolist() for x in close_pairs(prints, radius)), strict=True))
    values = prints.tolist()
    assert found == {(i, j) for i, a in enumerate(values) for j, b in enumerate(values) if (a ^ b).bit_count() <= radius}


def test_near_copies_form_groups(spark, docs):
    found = {r.doc_id: r for r in simhash_components(docs).collect()}
    prints = {i: int(r.fingerprint, 16) for i, r in found.items() if i is not None}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert {i: r.component_id for i, r in found.items() if i is not None} == group
    assert found[200].component_id == found[201].component_id == 200
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(group.values()))
    assert simhash_components(docs.limit(0)).count() == 0


def test_order_minhash_sees_order_and_repeats():
    a, b = made_up("aa", 400, 1), made_up("bb", 400, 2)
    same = order_minhash(a + b)
    assert likeness(same, order_minhash(a + b)) == 1
    assert 0.5 < likeness(order_minhash(a * 3), order_minhash(a * 3 + "x")) <= 1
    assert likeness(order_minhash(a), order_minhash(b)) < 0.1
    assert likeness(same, order_minhash(a + b[:-200])) > likeness(same, order_minhash(a[:800]))
    assert likeness(order_minhash(None), order_minhash("")) == 1
    assert likeness(order_minhash("a"), order_minhash("")) == 0


@pytest.mark.parametrize("length", [1000, 1020, 1030, 4000, 4093, 4105, 16_380])
def test_near_copies_of_any_length_stay_alike(length):
    text = "".join(np.random.default_rng(length).choice(list("abcdefgh "), length))
    assert likeness(order_minhash(text), order_minhash(text + " and a few words")) > 0.8


def test_edited_text_borrows_from_next_document(spark, docs):
    named = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = named.orderBy("doc_id").collect()
    texts = [r.text or "" for r in rows]
    found = {r.doc_id: r for r in edit_sensitivity(named).collect()}
    assert len(found) == len(rows)
    for row, text, after in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert found[row.doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[row.doc_id].n_chars == len(text)
    assert edit_sensitivity(docs).count() == docs.count()
    assert edit_sensitivity(docs.limit(0)).count() == 0


def test_alignment_rises_in_both():
    pairs = align("x the cat sat on the mat today".split(), "the cat lay on the mat".split())
    assert pairs == [(1, 0), (2, 1), (4, 3), (5, 4), (6, 5)]


def test_licenses_are_found_wherever_they_stand(spark):
    # Made-up documents with license notices put in.
    filler = "the version of this work is general " * 40
    rows = [(1, filler + "Released under the MIT License. " + filler), (2, "licensed UNDER the apache\nlicense - version 2.0!"),
            (3, "Licensed under CC BY-NC 4.0. " + filler + "Licensed under CC BY-NC 4.0."), (4, filler), (5, None), (6, "")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in found] == [(1, "MIT"), (2, "Apache-2.0"), (3, "CC-BY-NC-4.0"), (3, "CC-BY-NC-4.0")]
    assert rows[0][1][found[0].start:found[0].end] == "Released under the MIT License"


@pytest.mark.parametrize(("notice", "name"), [
    ("Licensed under the MIT License", "MIT"), ("Released under MIT License", "MIT"), ("Licensed under the Apache License 2.0", "Apache-2.0"),
    ("licensed under the GNU General Public License, version 3", "GPL-3.0"), ("Licensed under the GNU GPL v2", "GPL-2.0"),
    ("Licensed under the GNU Lesser General Public License, version 2.1", "LGPL-2.1"), ("Licensed under the GNU AGPL v3", "AGPL-3.0"),
    ("Licensed under the GNU Library General Public License, version 2", "LGPL-2.0"),
    ("Licensed strictly under CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"), ("Licensed under the Mozilla Public License 2.0", "MPL-2.0"),
    ("Released under the ISC License", "ISC"), ("Released under CC0 1.0", "CC0-1.0")])
def test_usual_wordings_name_one_license(spark, notice, name):
    found = find_licenses(spark.createDataFrame([(1, f"Some words. {notice}. More words.")], "doc_id long, text string")).collect()
    assert [(r.license, r.start, r.end) for r in found] == [(name, 12, 12 + len(notice))]


def test_full_license_texts_are_told_apart(spark):
    texts = [(name, wordings[0]) for name, wordings in full_texts().items()]
    rows = [(i, "Some words. " * 50 + text + " More words." * 50) for i, (_, text) in enumerate(texts)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).where("license like '%.% text'").collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(texts)]
    assert all(r.coverage == 1 for r in found)


def test_unlearned_language_is_rejected(spark):
    third = "vrae oshui eluah quoix yiaou".split()
    rows = [(i, made_up(lang, 30 + i % 50, i), lang) for i, lang in enumerate(["aa", "bb"] * 150)]
    rows += [(1000 + i, " ".join(np.random.default_rng(i).choice(third, 40)), None) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs)
    kept = keep_known_languages(docs, model)
    assert kept.where("lang is null").count() < 10
    assert kept.where("lang is not null").count() > 295


def test_statistics_see_capitals_of_any_script():
    small, capital = (dict(zip(STATISTICS, text_statistics(t.encode()), strict=True)) for t in ("привет, мир ١٢", "ПРИВЕТ, МИР ١٢"))
    assert (small["upper_share"], capital["upper_share"]) == (0, 1)
    assert small["digit_share"] == capital["digit_share"] == 2 / 12
    assert small["longest_word"] == 7


def test_license_text_is_found_at_every_place_around_an_edge(monkeypatch):
    monkeypatch.setattr("lexiflow.llm.license_scan.text_blocks.__defaults__", (20_000,))
    text = re.sub(r"\s", "   ", full_texts()["Apache-2.0 text"][0])
    wanted = {"Apache-2.0 text": [template(text, 0.9, "full text")]}
    for start in range(0, 45_000, 4_500):
        found = list(notices_in("x" * 7 + " y" * (start // 2) + "\n" + text + " end" * 9000, wanted, 0.9))
        assert [(name, share) for name, _, _, share in found] == [("Apache-2.0 text", 1.0)]


def test_copies_with_one_id_leave_the_same_row(spark):
    rows = [(1, "b c d", "x"), (1, "a c d", "y"), (1, "a c d", "z"), (None, "a", "q"), (None, "a", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place_of_copy string")
    kept = [drop_near_copies(docs.repartition(n)).where("doc_id = 1").collect() for n in (1, 3, 5)]
    assert kept[0] == kept[1] == kept[2] and len(kept[0]) == 1 and kept[0][0].text == "a c d"
    assert drop_near_copies(docs).count() == 3
