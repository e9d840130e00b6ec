"""Reports on words in use, over lines and a lexicon made up for the test."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

import fixture_lexicon as cases
from lexiflow.operators.lexicon import analysis_index
from lexiflow.plans import usage


def test_concordance_across_block_edges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(usage, "BLOCK_WORDS", 4)
    forms = [f"w{i}" for i in range(30)]
    lines = cases.lines_frame(spark, [line for i, form in enumerate(forms) for line in (f'"<{form}>"', f'\t"l{i % 3}" N Abs Sg', "")])
    found = usage.concordance(lines, str(tmp_path / "uses"), width=3).withColumn("file", F.input_file_name()).collect()
    assert sorted((r.line_no, r.lemma, r.before, r.form, r.after) for r in found) == [
        (3 * i, f"l{i % 3}", forms[max(0, i - 3):i], form, forms[i + 1:i + 4]) for i, form in enumerate(forms)]
    ranges = {}
    for r in found:
        ranges.setdefault(r.file, []).append((r.lemma, r.doc_id, r.line_no))
    ordered = sorted((min(keys), max(keys)) for keys in ranges.values())
    assert all(last < first for (_, last), (first, _) in zip(ordered, ordered[1:]))


def test_context_is_not_moved_for_a_join(spark):
    lines = cases.lines_frame(spark, ['"<a>"', '\t"x" N Abs Sg', '\t"y" N Abs Sg', '"<b>"'])
    uses = usage.uses_in_context(lines, 3)
    assert sorted(map(tuple, uses.collect())) == [("x", 1, 0, [], "a", ["b"]), ("y", 1, 0, [], "a", ["b"])]
    plan = uses._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and plan.rindex("Window") < plan.index("Join")


def test_derived_words_ignore_valence_and_noise(spark):
    lines = cases.lines_frame(spark, [
        '\t"illu" QAR Der/nv Gram/IV V Ind 1Sg', '\t"illu"  Sem/build QAR  Der/nv V Ind 3Sg', '\t"illu" N Abs Sg',
        '\t"taku" NIQ Der/vn N Abs Sg', '\t"taku" NIQ Der/vn V Abs Sg', '\t"taku" N Der/vn'])
    def candidates(with_reside):
        index = analysis_index(cases.fixture_lexicon(spark, with_reside).lexemes)
        return {tuple(r) for r in usage.derived_word_candidates(lines, index).collect()}
    others = {('"taku" NIQ Der/vn', "N", 1, 1), ('"taku" NIQ Der/vn', "V", 1, 1)}
    assert candidates(True) == others
    assert candidates(False) == others | {('"illu" QAR Der/nv', "V", 2, 1)}


def test_valence_against_use(spark):
    lexemes = cases.fixture_lexicon(spark).lexemes
    lines = cases.lines_frame(spark, [
        '\t"taku" V Ind 3Sg', '\t"taku" V Ind 3Sg 3SgO', '\t"taku" Gram/Refl V Ind 3Sg', '\t"taku" V Ind 3Sg 3SgOx',
        '\t"pisug" V Ind 3Sg', '\t"pisug" TIP Der/vv V Ind 3Sg 3SgO', '\t"illu" V Ind SgO'])
    found = usage.check_valence_use(lines, lexemes, analysis_index(lexemes))
    assert [tuple(r) for r in found.collect()] == [("taku", "TV", 1, 2)]


def test_subjects_of_documents(spark):
    lex = cases.fixture_lexicon(spark)
    word, other = ['"<illu>"', '\t"illu" N Abs Sg', '\t"taku" V Ind 3Sg'], ['"<taku>"', '\t"taku" V Ind 3Sg']
    lines = cases.lines_frame(spark, word * 2 + other).unionByName(cases.lines_frame(spark, other, 2))
    assert [tuple(r) for r in usage.document_subjects(lines, lex).collect()] == [(1, "dom_12", 2, 2, 1.0)]


def test_a_word_counts_once_for_each_domain_of_its_lemmas(spark):
    lex = cases.fixture_lexicon(spark)
    register = F.when(F.col("lex_id") == 4, "0012").when(F.col("lex_id") == 5, "12").when(F.col("lex_id") == 7, "7").otherwise(F.col("lex_register"))
    lex = replace(lex, lexemes=lex.lexemes.withColumn("lex_register", register),
                  attrs=lex.attrs.limit(0), domains=lex.domains.unionByName(spark.createDataFrame([(7, "sea", "Sea", None, None)], lex.domains.schema)))
    illu, qarlik, pisug, taku = '\t"illu" N Abs Sg', '\t"qarlik" N Abs Pl', '\t"pisug" V Ind 3Sg', '\t"taku" V Ind 3Sg'
    lines = cases.lines_frame(spark, ['"<a>"', illu, illu, pisug, qarlik, '"<b>"', taku, '"<c>"', qarlik]).unionByName(
        cases.lines_frame(spark, ['"<a>"', illu, '"<b>"', None], 2))
    found = usage.document_subjects(lines.unionByName(lines), lex).collect()
    assert sorted((r.doc_id, r.domain_id, r.n_words, r.doc_words, round(r.lift, 6)) for r in found) == [
        (1, "dom_12", 1, 2, 0.75), (1, "dom_7", 2, 2, 1.5), (2, "dom_12", 1, 1, 1.5)]
