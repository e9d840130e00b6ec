"""Trimming and tag removal on texts of any length."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexiflow.functions.cg import drop_sense
from lexiflow.functions.text import WS, rstrip_ws, rx, strip_ws


def test_trimming_removes_all_white_space_and_nothing_else(spark):
    code = F.unhex(F.lpad(F.hex("id"), 4, "0"))
    chars = spark.range(1, 0x10000).filter("id not between 55296 and 57343").select(F.decode(code, "UTF-16BE").alias("c"))
    padded = chars.select("c", F.concat("c", F.lit("a"), "c", F.lit("b"), "c", "c").alias("t"))
    space = F.col("c").rlike(rx(r"\A" + WS + r"\z"))
    inner = F.concat(F.lit("a"), "c", F.lit("b"))
    right = F.when(space, F.concat("c", inner)).otherwise(F.col("t"))
    assert padded.filter((strip_ws(F.col("t")) != F.when(space, inner).otherwise(F.col("t"))) | (rstrip_ws(F.col("t")) != right)).count() == 0
    assert padded.filter(space).count() == 29


def test_drop_sense_looks_at_every_token(spark):
    cases = [('"a" N Sem/x Sem/y V', ["x", "y"], '"a" N V'), ('"a" Sem/y Sem/x', ["x", "y"], '"a" Sem/y Sem/x'),
             ('"a" iSem/x QAR Sem/x', ["x"], '"a" QAR'), ("Sem/x", ["x"], ""), (" Sem/x", ["x"], ""), ("Sem/x N", ["x"], "N"),
             ('"a" notSem/x  Sem/x N ', ["x"], '"a" notSem/x  N '), ('"a" N', ["x"], '"a" N'), (None, ["x"], None)]
    df = spark.createDataFrame(cases, "key string, sense array<string>, expected string")
    assert [r.found for r in df.select(drop_sense(F.col("key"), F.col("sense")).alias("found")).collect()] == [c[2] for c in cases]
