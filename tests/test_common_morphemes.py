"""A morpheme with very many lexemes costs each span one row, not one for each lexeme (all keys are made up)."""

from __future__ import annotations

from lexiflow.operators import glossing as GL

KEY = "QAR Der/nv V"
SENSES = 500


def test_glossing_matches_keys_before_lexemes(spark):
    lookup = spark.createDataFrame([(KEY, i) for i in range(SENSES)], "key string, lex_id long")
    cands = spark.createDataFrame([(7, 0, 0, 2, "UNK", "UNK", "", 0, KEY)],
                                  "reading_id long, first int, last int, n int, s1 string, s2 string, prefix string, rank int, key string")
    matched = GL.matched_keys(cands, lookup)
    assert [(r.reading_id, r.level, r.key) for r in matched.collect()] == [(7, 0, KEY)]
    assert GL.match_gloss_sources(matched, lookup).select("lex_id").distinct().count() == SENSES
