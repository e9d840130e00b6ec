"""Each JSON line of the export parses back to exactly its dictionary entry."""

from __future__ import annotations

import json
import os

from lexiflow.plans import queries as q


def test_json_lines_round_trip(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    entries = {r.id: r.asDict(recursive=True) for r in q.lexicon_entries(spark, base).collect()}
    lines = q.entry_json_lines(spark, base).collect()
    assert len(lines) == len(entries)
    for row in lines:
        assert "\n" not in row.json
        parsed = json.loads(row.json)
        expected = dict(entries[row.id])
        assert expected.pop("seq") == row.seq
        assert list(parsed) == list(expected)
        assert parsed == expected
