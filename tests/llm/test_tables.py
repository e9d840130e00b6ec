"""Mixing, packing, archives, URL rules, vectors and components on small tables."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from lexiflow.llm.cutting_stock import plan_patterns
from lexiflow.llm.embedding_links import cap_width, embedding_components, filter_codewords, nearest_filters
from lexiflow.llm.graph import connected_components, shared_cells
from lexiflow.llm.mixing import cyclic_weights, mix_sources, repeat_documents
from lexiflow.llm.packing import pack_documents
from lexiflow.llm.tokens import encoder
from lexiflow.llm.url_filter import filter_urls
from lexiflow.llm.warc import RECORD_END, _frame, archive_pages, zstandard

DOCS = "doc_id long, text string, source string, size int, copies int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200), (200, 300)]
    found = dict(connected_components(spark.createDataFrame(links, "node long, other long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {300: 200}


def test_rows_of_a_common_key_all_meet(spark):
    rows = spark.range(500).selectExpr("id as node", "if(id < 400, 1, id) as key")
    cells = shared_cells(rows, ["key"], "node", block=50).toPandas()
    sizes = cells.groupby(["key", "low", "high"]).size()
    assert sizes.max() < 200
    met = {frozenset((a, b)) for _, cell in cells.groupby(["low", "high"]) for a in cell.node for b in cell.node}
    assert len(met) == 400 * 401 // 2


def test_mixture_meets_capped_targets(spark):
    rng = np.random.default_rng(2)
    names = ["a"] * 400 + ["b"] * 150 + [None] * 10 + ["c"] * 40
    rows = [(i, " ".join(["w"] * int(n)), s, 1, 1) for i, (s, n) in enumerate(zip(names, rng.integers(0, 60, 600), strict=True))]
    docs = spark.createDataFrame([*rows, (900, None, "a", 1, 1)], DOCS)
    mixed, plan = mix_sources(docs, cyclic_weights(docs))
    got = mixed.toPandas()
    sizes = {s: sum(len(r[1].split()) for r in rows if r[2] == s) for s in ("a", "b", "c", None)}
    target, weight, capped = {}, {"a": 1, "b": 2, "c": 3, None: 1}, set()
    while not target or any(target[s] > 3 * sizes[s] + 1e-9 for s in target):
        capped |= {s for s in target if target[s] > 3 * sizes[s] + 1e-9}
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        share = left / sum(w for s, w in weight.items() if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else w * share for s, w in weight.items()}
    for source, part in got.groupby(got.source.where(got.source.notna(), None), dropna=False):
        name = source if isinstance(source, str) else None
        assert part.target.iloc[0] == pytest.approx(target[name])
        assert abs(part.taken.sum() - target[name]) <= max(30, 0.01 * target[name])
    assert (got.taken <= 3 * got["size"]).all()
    repeated = repeat_documents(docs, plan)
    assert repeated.columns == docs.columns
    assert repeated.count() == got.copies.sum()
    assert mix_sources(docs.limit(0), cyclic_weights(docs))[0].count() == 0


def test_patterns_use_every_piece_once():
    rng = np.random.default_rng(3)
    demand = Counter(rng.integers(1, 60, 900).tolist())
    patterns, used = plan_patterns(demand, 64), Counter()
    for counts, times in patterns:
        assert sum(k * n for k, n in counts.items()) <= 64
        used.update({k: n * times for k, n in counts.items()})
    assert used == demand
    assert plan_patterns({}, 64) == []


def test_encoder_gives_the_tokenizers_ids():
    with open(TOKENIZER, encoding="utf-8") as f:
        definition = f.read()
    encode, plain = encoder(definition), Tokenizer.from_str(definition)
    for text in ["", " a  b\n\n c", "I'm<|endoftext|> x", "漢字é \x00", " " * 300_000 + "x"]:
        assert np.frombuffer(encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packed_pieces_hold_every_token(spark):
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(f"w{x}" for x in rng.integers(0, 99, n)), "s", 1, 1) for i, n in enumerate([*rng.integers(0, 900, 80), 9000])]
    rows += [(500, None, None, None, None), (501, "", "s", 1, 1)]
    got = pack_documents(spark.createDataFrame(rows, DOCS), TOKENIZER, end_id=1).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for key, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        pieces = got[got.doc_id == key].sort_values("start")
        assert pieces.start.tolist() == [0, *pieces["length"].cumsum()[:-1]]
        assert pieces["length"].sum() == len(ids) == pieces.doc_tokens.iloc[0]
        assert [crc32(ids[a:a + n].tobytes()) for a, n in zip(pieces.start, pieces["length"], strict=True)] == pieces.ids_crc32.tolist()
    got = got.sort_values(["sequence_id", "offset"])
    ends = got.groupby("sequence_id")["length"].cumsum()
    assert (ends - got["length"] == got.offset).all()
    assert ends.max() <= 2048
    assert got["length"].sum() > 2048 * (got.sequence_id.nunique() - 2)
    assert pack_documents(spark.createDataFrame([], DOCS), TOKENIZER, end_id=1).count() == 0


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages, one of which holds the bytes that end a record.
    html = ["<p>é" + "x" * 1200, "<p>é" + "x" * 1200, "<p>é" + "x" * 1200, None, "", "short", "short", RECORD_END * 3, "y" * 3_000_000]
    rows = [(i, None if i == 4 else f"http://a/{i}%\n", h, "z") for i, h in enumerate(html)] + [(None, "u", "no id", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    got = {r.page_id: r for r in archive_pages(pages, str(tmp_path / "a"), "2024-01-01T00:00:00Z").collect()}
    assert len(got) == len(rows)
    for key, url, text, _ in rows:
        row, payload = got[key], (text or "").encode()
        assert (row.payload_bytes, row.payload_digest, row.url) == (len(payload), hashlib.sha1(payload).hexdigest(), url)
        revisit = key in (0, 1)
        assert (row.record_type, row.refers_to) == (("revisit", 2) if revisit else ("response", None))
        assert bytes(row.payload) == (b"" if revisit else payload)
    assert archive_pages(pages.limit(0), str(tmp_path / "b"), "2024-01-01T00:00:00Z").count() == 0


def test_end_mark_never_stands_inside_a_record():
    record = os.urandom(50) + RECORD_END.encode() * 2 + os.urandom(50)
    frame = _frame(zstandard.ZstdCompressor(), record)
    assert RECORD_END.encode() not in frame
    assert zstandard.ZstdDecompressor().stream_reader(frame, read_across_frames=True).read() == record


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("x.org", "/es/", "block"), ("x.org", "/en/1", "block"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    urls = {"http://a.X.org/es/1?q": ("x.org/es/", "block"), "https://x.org/en/12#a/b": ("x.org/en/1", "block"), "http://x.org/en/2": ("org/", "allow"),
            "http://ax.org/es/": ("org/", "allow"), "http://x.org": (None, "allow"), "x.org/es/": (None, "allow"), "": (None, "allow"), None: (None, "allow"),
            "http://x.org:80/es/": (None, "allow"), "a://b?c://x.org/es/": (None, "allow"), "http://org/?/": ("org/", "allow")}
    pages = spark.createDataFrame([(i, u, "own", "own") for i, u in enumerate([*urls, *urls])], "page_id long, url string, host string, rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in filter_urls(pages, rules).collect()}
    assert [got[i] for i in range(len(got))] == [*urls.values()] * 2
    assert {r.verdict for r in filter_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_vector_links_equal_plain_comparison(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(60, 16))
    near = np.concatenate([base, base[:20] + rng.normal(scale=0.05, size=(20, 16)), base[:10] * 3, np.repeat(base[:1], 30, 0) + rng.normal(scale=0.05, size=(30, 16))])
    rows = [(i, v.tolist(), i % 2 if i < 80 else 0) for i, v in enumerate(near)]
    odd = [(900, None, 0), (901, [], 0), (902, [0.0] * 16, 0), (903, [float("nan")] * 16, 0), (904, [None] * 16, 0), (905, near[0].tolist(), None), (906, [1.0, 2.0], 0), (907, [2.0, 4.0], 0)]
    got = {r.vec_id: r for r in embedding_components(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    assert [got[i].n_links for i in range(len(rows))] == (linked.sum(axis=1) - 1).tolist()
    group = np.arange(len(rows))
    for _ in rows:
        group = np.where(linked, group, len(rows)).min(axis=1)
    assert [got[i].component_id for i in range(len(rows))] == group.tolist()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(900, 906))
    assert got[907].component_id == 906


@pytest.mark.parametrize(("dimensions", "rows"), [(64, 1000), (64, 1 << 32), (768, 1000), (1536, 1000)])
def test_close_vectors_share_a_filter(dimensions, rows):
    rng = np.random.default_rng(dimensions)
    found = sizes = 0
    for _ in range(300):
        a, b = rng.normal(size=(2, dimensions))
        a /= np.linalg.norm(a)
        b -= a * (a @ b)
        b = 0.98 * a + np.sqrt(1 - 0.98 ** 2) * b / np.linalg.norm(b)
        one, two = (set(nearest_filters(v, filter_codewords(rows), cap_width(dimensions)).tolist()) for v in (a, b))
        found, sizes = found + bool(one & two), sizes + len(one)
    assert found >= 297
    assert sizes / 300 < 30


def test_repeated_vectors_and_an_empty_table(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (2, [2.0, 1.0], 0)], "vec_id long, embedding array<double>, label int")
    assert sorted((r.vec_id, r.n_links) for r in embedding_components(rows).collect()) == [(1, 1), (1, 1), (2, 0)]
    assert embedding_components(rows.limit(0)).count() == 0
