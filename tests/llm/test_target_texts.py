"""Decontamination, importance resampling and ranked search against plain versions, on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from lexiflow.llm.decontamination import ItemAutomaton, find_overlaps, remove_overlaps
from lexiflow.llm.importance import resample_documents
from lexiflow.llm.lexical_search import rank_documents
from lexiflow.llm.regular_sort import rank_highest

DOCS = "doc_id long, text string, item_id string, score int, rank string, found_overlap int"
ITEMS = "item_id long, text string, doc_id long"


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def made_up(n: int, seed: int, letters: str = "abcdefghijkl") -> str:
    rng = np.random.default_rng(seed)
    return "".join(w + s for w, s in zip(rng.choice(list(letters), n), rng.choice([" ", ", ", "\n", "-"], n), strict=True))


@pytest.fixture(scope="module")
def items(spark):
    rows = [(i, made_up(n, 900 + i), 1) for i, n in enumerate([30, 25, 12, 10, 9, 3, 40, 30])]
    return spark.createDataFrame([*rows, (8, rows[0][1], 1), (9, None, 1), (10, " - ", 1), (3, "É ß 7", 1), (11, "z É", 1), (None, "a b", 1)], ITEMS)


@pytest.fixture(scope="module")
def docs(spark, items):
    passages = [r.text for r in items.where("length(text) > 3").collect()]
    rows = [(i, made_up(i % 90, i) + (passages[i % len(passages)][3:] if i % 3 == 0 else "") + made_up(i % 7, i + 1), "x", 1, "r", 1) for i in range(240)]
    odd = [(500, None, None, None, None, None), (501, "", "x", 1, "r", 1), (502, " \n.", "x", 1, "r", 1), (503, "É SS 7! É ß 7", "x", 1, "r", 1),
           (504, made_up(70_000, 3, "mnopqrstuv") + passages[0], "x", 1, "r", 1), (None, passages[1], "x", 1, "r", 1), (6, rows[6][1], "x", 1, "r", 1)]
    return spark.createDataFrame(rows + odd, DOCS).repartition(5).cache()


def plain_overlap(text: str | None, listed: list[tuple[int, str | None]], window: int) -> tuple[int, set[int], set[str]]:
    own, hit, found = words(text), set(), set()
    for item, passage in listed:
        whole = words(passage)
        size = min(window, len(whole))
        runs = {tuple(whole[i:i + size]) for i in range(len(whole) - size + 1)} if size else set()
        for i in range(len(own) - size + 1 if runs else 0):
            if tuple(own[i:i + size]) in runs:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(own), hit, found


def test_automaton_equals_plain_search():
    rng = np.random.default_rng(1)
    for _ in range(300):
        window = int(rng.integers(1, 6))
        listed = [(str(i), rng.choice(list("abc"), rng.integers(0, 12)).tolist()) for i in range(rng.integers(0, 6))]
        text = " ".join(rng.choice(list("abcz"), rng.integers(0, 60)))
        automaton = ItemAutomaton([(i, [w.encode() for w in ws]) for i, ws in listed], window)
        n, spans, found = automaton.overlaps(text.encode())
        assert (n, {i for a, b in spans for i in range(a, b)}, found) == plain_overlap(text, [(i, " ".join(ws)) for i, ws in listed], window)


@pytest.mark.parametrize("block_chars", [1 << 20, 60])
def test_overlaps_equal_plain_search(docs, items, block_chars):
    listed = [(r.item_id, r.text) for r in items.where("item_id is not null").collect()]
    got = find_overlaps(docs, items, window=10, block_chars=block_chars).collect()
    assert len(got) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in got:
        n, hit, found = plain_overlap(texts[row.doc_id], listed, 10)
        assert (row.n_words, row.n_hit, row["items"]) == (n, len(hit), sorted(found))
        assert {i for a, b in zip(row.starts, row.ends, strict=True) for i in range(a, b)} == hit


def test_overlaps_with_empty_tables(docs, items):
    assert find_overlaps(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in find_overlaps(docs, items.limit(0)).collect()} == {0}


def test_removal_cuts_spans_and_drops_copies(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    held = spark.createDataFrame([(1, passage, 1)], ITEMS)
    rows = [(1, f"Ä first! ({passage}) " + "last " * 40, "x", 1, "r", 1), (2, passage + " end", "x", 1, "r", 1), (3, None, "x", 1, "r", 1), (4, "Clean.", "x", 1, "r", 1)]
    kept = remove_overlaps(spark.createDataFrame(rows, DOCS), held)
    assert kept.columns == [f.split()[0] for f in DOCS.split(", ")]
    assert {r.doc_id: r.text for r in kept.collect()} == {1: "Ä first! () " + "last " * 40, 3: None, 4: "Clean."}
    whole = remove_overlaps(spark.createDataFrame(rows, DOCS), held, longest=20, most_coverage=1.0)
    assert {r.doc_id: r.text for r in whole.collect()} == {r[0]: r[1] for r in rows}


def test_resampling_equals_plain_version(docs, items):
    def features(text):
        own = words(text)
        return [" ".join(own[i:i + k]) for k in (1, 2, 3) for i in range(len(own) - k + 1)]

    rows, wanted = docs.collect(), items.collect()
    source = Counter(crc32(f.encode()) % 10_000 for r in rows for f in features(r.text))
    target = Counter(crc32(f.encode()) % 10_000 for r in wanted for f in features(r.text))
    n, m = sum(source.values()), sum(target.values())
    expected = {}
    for r in rows:
        own = features(r.text)
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * (n + 10_000) / ((source[b] + 1) * (m + 10_000))))
                     for b in (crc32(f.encode()) % 10_000 for f in own))
        h = int(hashlib.sha256(f"42:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[:8], 16)
        expected[r.doc_id] = len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    got = resample_documents(docs, items, percent=30).collect()
    assert len(got) == len(rows)
    assert all((r.n_features, r.weight, r.score) == expected[r.doc_id] for r in got)
    long_enough = sorted((-expected[r.doc_id][2], r.doc_id or -1) for r in rows if len(words(r.text)) >= 20)
    drawn = long_enough[:len(long_enough) * 30 // 100]
    assert [(-r.score, r.doc_id or -1) for r in sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])] == drawn
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, len(drawn) + 1))
    assert resample_documents(docs.limit(0), items).count() == 0
    assert resample_documents(docs, items.limit(0)).count() == len(rows)


def test_ranks_are_exact_with_many_ties(spark):
    rows = spark.range(20_000).selectExpr("id as key", "case when id % 3 = 0 then 7 else id % 101 end as score", "id % 10 <> 4 as fit", "'own' as sort_row")
    got = rank_highest(rows.repartition(7), "score", "key", rows["fit"], 40).toPandas()
    ordered = got[got.fit].sort_values(["score", "key"], ascending=[False, True])
    n = len(ordered) * 40 // 100
    assert ordered["rank"].head(n).tolist() == list(range(1, n + 1))
    assert ordered["rank"].tail(len(ordered) - n).isna().all()
    assert got[~got.fit]["rank"].isna().all()
    assert len(got) == 20_000


def plain_ranking(rows: list, terms: set[str], k: int) -> list[tuple[int, int]]:
    texts = [(r.doc_id, Counter(words(r.text))) for r in rows]
    n, length = sum(bool(c) for _, c in texts), sum(c.total() for _, c in texts)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in texts) + 1))) for t in terms}
    scores = []
    for key, counts in texts:
        m = 100 - 90 + 90 * counts.total() * n // max(1, length)
        total = sum(w * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t, w in weight.items() if counts[t])
        scores += [(-total, -1 if key is None else key)] if total else []
    return [(key, -score) for score, key in sorted(scores)[:k]]


@pytest.mark.parametrize("query_chars", [1 << 17, 50])
def test_ranking_equals_plain_version(docs, items, query_chars):
    rows = docs.collect()
    terms: dict[int, set[str]] = {}
    for r in items.where("item_id is not null").collect():
        terms.setdefault(r.item_id, set()).update(words(r.text))
    got: dict[int, list] = {}
    for r in sorted(rank_documents(docs, items, query_chars=query_chars).collect(), key=lambda r: (r.item_id, r["rank"])):
        got.setdefault(r.item_id, []).append((-1 if r.doc_id is None else r.doc_id, r.score))
        assert r["rank"] == len(got[r.item_id])
    assert got == {i: found for i, own in terms.items() if (found := plain_ranking(rows, own, 10))}


def test_ranking_with_small_node_tables(docs, items, monkeypatch):
    whole = sorted(rank_documents(docs, items).collect())
    monkeypatch.setattr("lexiflow.llm.lexical_search.CELLS", 300)
    assert sorted(rank_documents(docs, items).collect()) == whole
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0
