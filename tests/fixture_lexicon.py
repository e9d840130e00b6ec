"""A tiny invented lexicon and readings with hand-traced annotations.

All words, ids and classes are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from lexiflow.sources.lexicon import LEXEME_SCHEMA, lexicon_from_frames

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

SEMANTIC_CLASSES = [
    ("UNK", "unknown", None, None, ""),
    ("H", "human", None, None, ""),
    ("build", "building", None, None, ""),
    ("inst", "institution", None, None, ""),
    ("move", "movement", None, None, ""),
    ("cloth", "clothing", None, None, ""),
    ("part", "part", None, None, ""),
    ("V.1", ":move, go", None, None, ""),
    ("V.2", ":see", None, None, ""),
    ("V.3", ":have", None, None, ""),
    ("V.4", ":reside", None, None, ""),
]

WORD_CLASSES = [("t", "noun", "navneord", None), ("v", "verb", "udsagnsord", None)]
VALENCE = [(1, "S", 3, "intransitive", None, None), (2, "S:A", 3, "transitive", None, None)]
DOMAINS = [(0, "general", "General", None, None), (12, "law", "Law", None, None)]


def _lexeme(lex_id, word, wc, valence, lang, stem, sem1, sem2="UNK", register="nnn"):
    return (lex_id, word, wc, valence, lang, stem, sem1, sem2, register, None, "", None, None, None, "", None,
            T0, T0, None)


def lexeme_rows(with_reside: bool = False):
    rows = [
        _lexeme(1, "illu", "t", 0, "kal", "illu+N+Abs+Sg", "build", register="12"),
        _lexeme(2, "illu", "t", 0, "kal", "illu+N+Abs+Sg", "inst", "H"),
        _lexeme(3, "QAR Der/nv", "v", 0, "kal", "", "V.3"),
        _lexeme(4, "takuaa", "v", 2, "kal", "taku+V+Ind+3Sg+3SgO", "V.2"),
        _lexeme(5, "pisuppoq", "v", 1, "kal", "pisug+Orth/Alt+Gram/HV+Gram/IV+V+Ind+3Sg\nbroken", "V.1"),
        _lexeme(7, "qarliit", "t", 0, "kal", "qarlik+N+Abs+Pl", "cloth"),
        _lexeme(8, "qarlik", "t", 0, "kal", "qarlik+N+Abs+Sg", "part"),
        _lexeme(9, "takullugu", "v", 2, "kal", "taku+V+Cont+3SgO", "V.1"),
        _lexeme(101, "house", "t", 0, "eng", None, "build"),
        _lexeme(102, "home", "t", 0, "eng", None, "UNK"),
        _lexeme(103, "house", "t", 0, "eng", None, "inst"),
        _lexeme(104, "have", "v", 0, "eng", None, "V.3"),
        _lexeme(105, "see", "v", 0, "eng", None, "UNK"),
        _lexeme(106, "institution", "t", 0, "eng", None, "inst"),
        _lexeme(107, "reside", "v", 0, "eng", None, "UNK"),
        _lexeme(201, "hus", "t", 0, "dan", None, "UNK"),
    ]
    if with_reside:
        rows.append(_lexeme(6, "illoqarpoq", "v", 1, "kal", "illu+QAR+Der/nv+Gram/IV+V+Ind+3Sg", "V.4"))
    return rows


LINKS = [(1, 101, 1), (1, 102, 2), (1, 103, 3), (3, 104, 1), (4, 105, 1), (2, 106, 0), (6, 107, 1), (1, 201, 1)]
ATTRS = [(7, 32, 0)]


def fixture_lexicon(spark: SparkSession, with_reside: bool = False):
    frames = {
        "lexemes": spark.createDataFrame(lexeme_rows(with_reside), LEXEME_SCHEMA),
        "lexeme_attrs": spark.createDataFrame(ATTRS, "lex_id long, let_attrs long, lex_sandhi long"),
        "lexeme_links": spark.createDataFrame(
            [(a, b, o, None, T0) for a, b, o in LINKS],
            "lex_id long, lex_syn long, syn_order long, syn_rule string, gsyn_stamp timestamp"),
        "word_classes": spark.createDataFrame(WORD_CLASSES, "wc_class string, wc_eng string, wc_dan string, "
                                                            "wc_kal string"),
        "semantic_classes": spark.createDataFrame(SEMANTIC_CLASSES, "sem_code string, sem_eng string, "
                                                                    "sem_dan string, sem_kal string, sem_misc string"),
        "valence_frames": spark.createDataFrame(VALENCE, "val_id long, val_code string, val_langs long, "
                                                         "val_eng string, val_dan string, val_kal string"),
        "subject_domains": spark.createDataFrame(DOMAINS, "dom_id long, dom_code string, dom_eng string, "
                                                          "dom_dan string, dom_kal string"),
    }
    return lexicon_from_frames(frames, T0)


def lines_frame(spark: SparkSession, lines: list[str], doc_id: int = 1):
    return spark.createDataFrame([(doc_id, i, s) for i, s in enumerate(lines)],
                                 "doc_id long, line_no long, line string")


# Hand-traced tagging cases: input reading -> output lines in order.
TAGGING_CASES = [
    ('\t"illu" N Lok Sg @ADVL #1->2',
     ['\t"illu" Sem/build N Lok Sg @ADVL #1->2', '\t"illu" Sem/inst Sem/H N Lok Sg @ADVL #1->2']),
    ('\t"illu" QAR Der/nv Gram/IV V Ind 1Sg',
     ['\t"illu" iSem/build QAR Der/nv Gram/IV Sem/have V Ind 1Sg',
      '\t"illu" iSem/inst iSem/H QAR Der/nv Gram/IV Sem/have V Ind 1Sg']),
    ('\t"taku" Gram/TV V Ind 1Sg 3SgO LU', ['\t"taku" Gram/TV Sem/see V Ind 1Sg 3SgO LU']),
    ('\t"pisug" Gram/HV V Ind 3Pl', ['\t"pisug" Gram/HV Sem/vmove V Ind 3Pl']),
    ('\t"qarlik" N Abs Pl', ['\t"qarlik" Sem/cloth N Abs Pl', '\t"qarlik" Sem/part N Abs Pl']),
    ('\t"taku" Gram/TV V Cont 3SgO',
     ['\t"taku" Gram/TV Sem/see Heur/Cont/3Sg Heur/Cont/3SgO V Cont 3SgO',
      '\t"taku" Gram/TV Sem/vmove V Cont 3SgO']),
    ('\t"zzz" N Abs Sg @SUBJ %AG', ['\t"zzz" N Abs Sg %AG @SUBJ']),
    ('"<illumi>"', ['"<illumi>"']),
    ('\t\t"illu" N Abs Sg', ['\t\t"illu" N Abs Sg']),
]

# Hand-traced glossing cases: (input, expected output, language, trace, with lexeme 6).
GLOSSING_CASES = [
    ('\t"illu" N Lok Sg', '\t"house" Sem/build iN <tr> N Lok Sg', "eng", False, False),
    ('\t"illu" Sem/inst Sem/H N Lok Sg', '\t"institution" Sem/inst iN <tr> N Lok Sg', "eng", False, False),
    ('\t"illu" Sem/H N Lok Sg', '\t"illu" Sem/H N Lok Sg', "eng", False, False),
    ('\t"illu" QAR Der/nv Gram/IV V Ind 1Sg',
     '\t"house" Sem/build iN <tr> "have" Sem/have iV <tr> V Ind 1Sg', "eng", False, False),
    ('\t"illu" QAR Der/nv Gram/IV V Ind 1Sg', '\t"reside" iV <tr> V Ind 1Sg', "eng", False, True),
    ('\t"illu" N Lok Sg', '\t"hus" iN TR-LEX:1:201 <tr> N Lok Sg', "dan", True, False),
    ('\t"illu" Prefix/TA N Abs Sg', '\t"house" Prefix/TA Sem/build iN <tr> N Abs Sg', "eng", False, False),
    ('\t"illu" <tr-done> N Abs Sg', '\t"illu" <tr-done> N Abs Sg', "eng", False, False),
]
