"""Valid exports go live, invalid ones are held back (records made up for the test)."""

from __future__ import annotations

import json
import os

from lexiflow.operators.quality import export_diagnostics, validate_export
from lexiflow.plans.jobs import read_export_records, release_exports

ENTRY = {"id": "lex_1", "kalaallisut": "illu", "word_class": "t", "english": [], "danish": [],
         "semantic_classes": ["build"], "attrs": {}, "valence": None, "domain": None}
BODIES = {"lexicon": ENTRY, "word_classes": {"code": "t"}, "semantic_classes": {"code": "build"},
          "valence_frames": {"id": "val_1", "code": "i"}, "domains": {"id": "dom_1"}}


def test_every_invalid_export_has_its_faults(spark):
    # Made-up exports: sound, without two datasets, with a bad key and a bad reference, with a bad reference alone.
    bad = {"lexicon": ENTRY | {"word_class": "?"}}
    exports = {1: BODIES, 2: {k: v for k, v in BODIES.items() if k not in ("domains", "lexicon")}, 3: BODIES | bad | {"domains": {}}, 4: BODIES | bad}
    rows = [(export * 10 + i, export, name, json.dumps(body)) for export, bodies in exports.items() for i, (name, body) in enumerate(bodies.items())]
    records = spark.createDataFrame(rows, "rec_id long, export_id long, dataset string, body string")
    faults = export_diagnostics(records)
    assert sorted((r.export_id, r.dataset, r.rule) for r in faults.collect()) == [
        (2, "domains", "missing_dataset"), (2, "lexicon", "missing_dataset"), (3, "domains", "missing_key"), (4, "lexicon", "unknown_word_class")]
    verdicts = {r.export_id: (r.n_missing, r.n_structural, r.n_reference, r.valid) for r in validate_export(records, faults).collect()}
    assert verdicts == {1: (0, 0, 0, True), 2: (2, 2, 0, False), 3: (0, 1, 0, False), 4: (0, 0, 1, False)}


def test_a_missing_folder_is_a_fault(spark, tmp_path):
    for name in ("lexicon", "domains"):
        spark.createDataFrame([(json.dumps(BODIES[name]),)], "value string").write.text(os.path.join(tmp_path, name))
    records = read_export_records(spark, str(tmp_path))
    assert {r.dataset for r in export_diagnostics(records).filter("rule = 'missing_dataset'").collect()} == {
        "word_classes", "semantic_classes", "valence_frames"}
