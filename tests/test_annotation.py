"""Tagging and glossing of hand-traced readings from an invented lexicon."""

from __future__ import annotations

import pytest

import fixture_lexicon as cases
from lexiflow.operators.glossing import gloss_lines


@pytest.mark.parametrize(("lang", "trace", "more"), sorted({case[2:] for case in cases.GLOSSING_CASES}))
def test_glossed_readings(spark, lang, trace, more):
    chosen = [case for case in cases.GLOSSING_CASES if case[2:] == (lang, trace, more)]
    lines = cases.lines_frame(spark, [case[0] for case in chosen])
    found = gloss_lines(lines, cases.fixture_lexicon(spark, more), lang, trace).orderBy("line_no").collect()
    assert [r.line for r in found] == [case[1] for case in chosen]
