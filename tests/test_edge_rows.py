"""Small hand-built inputs with the awkward rows real dumps contain."""

from __future__ import annotations

import datetime as dt
from lexiflow.operators import lexicon as LX

T0 = dt.datetime(2025, 1, 1)


def test_decode_attributes_missing_and_invalid(spark):
    lexemes = spark.createDataFrame([(1,), (2,), (3,)], "lex_id long")
    attrs = spark.createDataFrame([(1, 1 | 32, 3), (2, 0, 9), (99, 1, 1)], "lex_id long, let_attrs long, lex_sandhi long")
    rows = {r.lex_id: r for r in LX.decode_attributes(lexemes, attrs).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].hidden and rows[1].plural_only and not rows[1].root and rows[1].sandhi == "gem"
    assert rows[2].sandhi is None and rows[2].sandhi_invalid
    assert rows[3].attrs == 0 and rows[3].sandhi is None and not rows[3].sandhi_invalid
