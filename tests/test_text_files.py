"""Lines of text files keep their numbers for any split size; glossed files have the same lines (made-up texts)."""

from __future__ import annotations

import os

import fixture_lexicon as cases
from lexiflow.plans.jobs import gloss_text_files
from lexiflow.session import session_settings
from lexiflow.sources.text_files import read_text_lines


def test_numbers_do_not_depend_on_splits(spark, tmp_path):
    texts = {"a.txt": "".join(f"line {i}\r\n" if i % 7 else "\n" for i in range(3000)), "b.txt": "é\x0b x  \n\n\tlast", "c.txt": "", "d.txt": "\n"}
    for name, text in texts.items():
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
    expected = [(name, i, line.rstrip()) for name, text in texts.items() for i, line in enumerate(text.removesuffix("\n").split("\n") if text else [])]
    for size in ("100", "997", "128m"):
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": size, "spark.sql.files.openCostInBytes": "1"}):
            found = read_text_lines(spark, str(tmp_path)).collect()
        assert sorted((os.path.basename(r.file), r.line_no, r.line) for r in found) == expected


def test_glossed_files_have_the_lines_of_the_originals(spark, tmp_path):
    folder = tmp_path / "texts" / "file=local news"
    folder.mkdir(parents=True)
    chosen = [case for case in cases.GLOSSING_CASES if case[2:] == ("eng", False, False)]
    (folder / "part.txt").write_text("".join(case[0] + "\n" for case in chosen) + "\n<s>\n", encoding="utf-8")
    found = gloss_text_files(spark, str(tmp_path / "texts"), cases.fixture_lexicon(spark), str(tmp_path / "out")).collect()
    assert {r.file for r in found} == {"local news"}
    assert sum(r.gloss_eligible for r in found) == sum("<tr-done>" not in case[0] for case in chosen)
    parts = sorted((tmp_path / "out" / "file=local news").glob("part-*.txt"))
    assert [line for part in parts for line in part.read_text(encoding="utf-8").splitlines()] == [case[1] for case in chosen] + ["", "<s>"]
