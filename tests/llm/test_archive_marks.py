"""Archives stay readable when pages are full of the bytes that separate records."""

from __future__ import annotations

import hashlib

from lexiflow.llm.warc import RECORD_END, archive_pages, record_bytes

DATE = "2024-01-01T00:00:00Z"


def test_pages_full_of_record_marks_come_back(spark, tmp_path):
    # Made-up pages; each holds the separator many times, so that a trained dictionary would hold it as well.
    html = [f"<p>page {i} " + (RECORD_END + f"part {i % 7} of the text ") * 20 for i in range(300)]
    rows = [*enumerate(html), (5, html[5]), (7, html[7])]
    pages = spark.createDataFrame([(i, "http://a/", h) for i, h in rows], "page_id long, url string, html string")
    got = archive_pages(pages, str(tmp_path / "a"), DATE).collect()
    assert len(got) == len(rows)
    assert {r.page_id: r.payload_digest for r in got} == {i: hashlib.sha1(h.encode()).hexdigest() for i, h in rows}
    assert all(bytes(r.payload) == html[r.page_id].encode() for r in got if r.record_type == "response")


def test_revisits_name_their_profile():
    row = {"page_id": 1, "refers_to": 2, "url": None, "payload": b"x", "size": 1, "digest": "d"}
    assert b"\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n" in record_bytes(row, DATE)
    assert b"WARC-Profile" not in record_bytes(row | {"refers_to": None}, DATE)
