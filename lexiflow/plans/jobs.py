"""Whole jobs: publish the dictionary, refresh the lexicon, annotate a corpus.

Each job reads its inputs, writes its outputs under a folder the caller names
and returns a small report DataFrame. Long jobs cut their lineage at stage
boundaries (see ``lexiflow.session.materialize``) so a lost executor only
repeats the current stage.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiflow.functions.cg import is_gloss_eligible
from lexiflow.operators import corpus as CO
from lexiflow.operators import glossing as GL
from lexiflow.operators import lexicon as LX
from lexiflow.operators import publish as PB
from lexiflow.operators import quality as Q
from lexiflow.operators import tagging as TG
from lexiflow.operators import versions as V
from lexiflow.operators.results import ReadingResults
from lexiflow.session import materialize, stored_names
from lexiflow.sources.lexicon import TABLES, Lexicon, lexicon_from_frames
from lexiflow.sources.runs import new_run, save, saved
from lexiflow.sources.text_files import read_text_lines, write_text_lines


class ExportInvalid(RuntimeError):
    """Raised when a written export fails validation and must not be published."""


# ---------------------------------------------------------------------------
# Publishing
# ---------------------------------------------------------------------------

def read_export_records(spark: SparkSession, path: str, export_id: int = 1,
                        meta: PB.ExportMeta | None = None) -> DataFrame:
    """Read a written export back as records (rec_id, export_id, dataset, body).

    A dataset without a folder has no records, which validation reports as a fault.
    """
    parts = [spark.createDataFrame([], "dataset string, body string")]
    for name in PB.DATASETS:
        if stored_names(spark, os.path.join(path, name)) is None:
            continue
        text = spark.read.text(os.path.join(path, name)).select(F.lit(name).alias("dataset"),
                                                                 F.col("value").alias("body"))
        parts.append(text)
    if meta is not None:
        import json
        parts.append(spark.createDataFrame([("meta", json.dumps(meta.as_dict(), ensure_ascii=False))],
                                           "dataset string, body string"))
    records = parts[0]
    for p in parts[1:]:
        records = records.unionByName(p)
    return records.select(F.monotonically_increasing_id().alias("rec_id"), F.lit(export_id).cast("long")
                          .alias("export_id"), "dataset", "body")


def dictionary_export(lex: Lexicon, path: str, meta: PB.ExportMeta, compress: bool = True,
                      fail_if_invalid: bool = False) -> DataFrame:
    """Build entries and catalogues, write datasets, gzip copies and shards, validate, report counts.

    Everything goes to a new run under ``path``, which ``publish.latest_export`` finds once it is complete. The written export is read back and validated before the manifest is
    written; an invalid export gets none, so readers never take it up. Returns (unit, n_records, valid): one row per dataset and one
    per shard ('shard:<initial>').
    """
    spark = lex.lexemes.sparkSession
    path = new_run(spark, path)
    datasets = {name: PB.write_json_dataset(df, os.path.join(path, name), compress)
                for name, df in PB.export_datasets(lex).items()}
    shards = PB.shard_by_initial(datasets["lexicon"], os.path.join(path, "by-letter"), meta)
    shard_counts = shards.groupBy("shard").agg(F.count(F.lit(1)).alias("n_records"))
    records = Q.parse_once(read_export_records(spark, path, 1, meta))
    diagnostics = materialize(Q.export_diagnostics(records))
    verdict = Q.validate_export(records, diagnostics).first()
    valid = bool(verdict["valid"]) if verdict is not None else False
    # the verdict has counted the records that were read back
    counts = {name: verdict["n_entries" if name == "lexicon" else f"n_{name}"] if verdict is not None else 0
              for name in PB.DATASETS}
    diagnostics.write.parquet(os.path.join(path, "_diagnostics"))
    if valid:
        PB.write_manifest(spark, path, counts, meta)
    elif fail_if_invalid:
        raise ExportInvalid(f"export under {path} failed validation")
    units = spark.createDataFrame([(name, int(n)) for name, n in counts.items()], "unit string, n_records long")
    shard_units = shard_counts.select(F.concat(F.lit("shard:"), F.col("shard")).alias("unit"),
                                      F.col("n_records").cast("long"))
    return units.unionByName(shard_units).withColumn("valid", F.lit(valid))


def validate_and_report(records: DataFrame, path: str) -> DataFrame:
    """Verdict per export; the fault rows behind it are written to the new folder ``path``."""
    parsed = Q.parse_once(records)
    Q.export_diagnostics(parsed).write.parquet(path)
    return Q.validate_export(parsed, records.sparkSession.read.parquet(path))


EXPORT_BLOCK = 10_000


def release_exports(records: DataFrame, path: str) -> DataFrame:
    """Put valid exports live in ascending order: (export_id, valid, n_faults, live_export_id).

    An invalid export is held back and the one before it stays live. Writes the fault rows of the
    exports held back under ``held_back``, the records of the export that is live at the end
    under ``live`` and, last of all, ``manifest``, all in a new run under ``path``. With no valid export only the faults
    are written, and the run before it stays the newest with a manifest.
    """
    spark = records.sparkSession
    parsed = Q.parse_once(records)
    faults = materialize(Q.export_diagnostics(parsed))
    verdicts = Q.validate_export(parsed, faults).select(
        "export_id", "valid", (F.col("n_structural") + F.col("n_reference")).alias("n_faults"),
        F.when(F.col("valid"), F.col("export_id")).alias("_valid_id"),
        F.floor(F.col("export_id") / EXPORT_BLOCK).alias("_block"))
    verdicts = materialize(verdicts)
    # the newest valid export within a block of ids, else that of the blocks before
    in_block = Window.partitionBy("_block").orderBy("export_id")
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = verdicts.groupBy("_block").agg(F.max("_valid_id").alias("_newest")) \
        .select("_block", F.max("_newest").over(earlier).alias("_before"))
    released = materialize(verdicts.withColumn("_live", F.max("_valid_id").over(in_block)).join(blocks, "_block").select(
        "export_id", "valid", "n_faults", F.coalesce("_live", "_before").alias("live_export_id")))
    path = new_run(spark, path)
    held_back = released.filter(~F.col("valid")).select("export_id")
    faults.join(held_back, "export_id", "left_semi") \
        .write.parquet(os.path.join(path, "held_back"))
    live = released.agg(F.max("live_export_id")).first()[0]
    if live is not None:
        target = os.path.join(path, "live")
        records.filter(F.col("export_id") == live).write.partitionBy("dataset").parquet(target)
        spark.read.parquet(target).groupBy("export_id", "dataset").agg(F.count(F.lit(1)).alias("n_records")) \
            .coalesce(1).write.json(os.path.join(path, "manifest"))
    return released


# ---------------------------------------------------------------------------
# Lexicon refresh
# ---------------------------------------------------------------------------

SOURCE_WARNING_TABLE = {
    "malformed_analysis": "lexemes", "unknown_domain": "lexemes", "unmapped_word_class": "lexemes",
    "unknown_sandhi": "lexeme_attrs", "unmapped_verbal_class": "semantic_classes",
}


def store_annotation_tables(lex: Lexicon, store: str, version: str) -> None:
    """Write the tag map and the analysis index of one lexicon version, then make it the current one."""
    target = os.path.join(store, "index", version)
    save(LX.semantic_tag_map(lex.semantic_classes), os.path.join(target, "tag_map"))
    save(LX.analysis_index(lex.lexemes).withColumn("version", F.lit(version)), os.path.join(target, "analysis_index"))
    save(lex.lexemes.sparkSession.createDataFrame([(version,)], "version string").coalesce(1), os.path.join(store, "index", "current"))


def versioned_index(lex: Lexicon, path: str) -> DataFrame:
    """Write the analysis index to the new folder ``path``, under the digest of the lexemes that it was built from; return it read back.

    Lexemes with the same content have the same digest, so a reader can tell whether the index is current.
    """
    version = V.fingerprint(lex.lexemes).first()["digest"][:12]
    LX.analysis_index(lex.lexemes).withColumn("version", F.lit(version)).write.parquet(path)
    return lex.lexemes.sparkSession.read.parquet(path).select("key", "lex_id", "origin")


def lexicon_refresh(lex: Lexicon, log: DataFrame, store: str, now: dt.datetime,
                    raw: dict[str, DataFrame] | None = None) -> DataFrame:
    """Audit the loaded lexicon, version it when changed, rebuild the tag map and index.

    ``raw`` holds the tables as stored; change is judged by them, so defaults filled
    in while loading never look like an edit. Without it the loaded tables count.
    Audit and warning tables are written under ``<store>/audit``. When the
    content differs from the latest version, the tables are versioned and the
    tag map and analysis index are written under ``<store>/index/<version>``;
    ``<store>/index/current`` names the version, and it is logged, only after both are
    complete, so a run that fails is made up for by the next. An
    unchanged lexicon skips the rebuild. Returns per-table counts.
    """
    spark = lex.lexemes.sparkSession
    tables = raw or lex.tables()
    constraints = materialize(Q.check_constraints(lex))
    warnings = materialize(Q.source_warnings(lex))
    save(constraints, os.path.join(store, "audit", "constraints"))
    save(warnings, os.path.join(store, "audit", "source_warnings"))
    fps = V.table_fingerprint(tables)
    digest = V.combined_digest(fps).first()["digest"]

    snap = V.snapshot_if_changed(spark, log, tables, digest, now, store,
                                 lambda version: store_annotation_tables(lex, store, version))
    new = [r["version"] for r in snap.filter("is_new").select("version").collect()]
    new_version = new[0] if new else None
    counts = fps.select("table_name", "n_rows")
    per_severity = constraints.groupBy("table_name").agg(
        F.sum(F.when(F.col("severity") == "error", 1).otherwise(0)).cast("long").alias("n_errors"),
        F.sum(F.when(F.col("severity") == "warning", 1).otherwise(0)).cast("long").alias("n_warnings"))
    table_of = F.create_map(*[x for k, v in SOURCE_WARNING_TABLE.items() for x in (F.lit(k), F.lit(v))])
    per_warning = warnings.groupBy(F.element_at(table_of, F.col("kind")).alias("table_name")).agg(
        F.count(F.lit(1)).alias("n_source_warnings"))
    return counts.join(per_severity, "table_name", "left").join(per_warning, "table_name", "left") \
        .fillna(0, ["n_errors", "n_warnings", "n_source_warnings"]) \
        .select("table_name", "n_rows", "n_errors", "n_warnings", F.col("n_source_warnings").cast("long"),
                F.lit(new_version).cast("string").alias("new_version"))


# ---------------------------------------------------------------------------
# Corpus annotation
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class AnnotationTables:
    """The analysis index and the semantic tag map of one lexicon version, stored once for many runs."""

    index: DataFrame
    tag_map: DataFrame


def build_annotation_tables(lex: Lexicon) -> AnnotationTables:
    """Both tables for ``lex``, kept in the session's checkpoint folder."""
    return AnnotationTables(materialize(LX.analysis_index(lex.lexemes)),
                            materialize(LX.semantic_tag_map(lex.semantic_classes)))


def read_stored_lexicon(spark: SparkSession, store: str, version: str | None = None,
                        load_time: dt.datetime | None = None) -> tuple[str, Lexicon, AnnotationTables]:
    """The lexicon and annotation tables that ``lexicon_refresh`` stored for ``version`` (default: the current one)."""
    if version is None:
        version = saved(spark, os.path.join(store, "index", "current")).first()["version"]
    frames = {name: saved(spark, os.path.join(store, "versions", version, name)) for name in TABLES}
    folder = os.path.join(store, "index", version)
    return version, lexicon_from_frames(frames, load_time), AnnotationTables(
        saved(spark, os.path.join(folder, "analysis_index")), saved(spark, os.path.join(folder, "tag_map")))


def annotate_lines(lines: DataFrame, lex: Lexicon, steps: tuple[str, ...] = ("tag",), lang: str = "eng",
                   trace: bool = False, last_only: bool = False, tables: AnnotationTables | None = None,
                   results: str | None = None, part: str = "0") -> DataFrame:
    """Tag and/or gloss lines; returns (doc_id, line_no, variant, line).

    Glossing after tagging glosses every tagging variant as its own line. Both
    steps use ``tables``, which are built here when not given. ``results`` is a folder for this lexicon
    version that keeps annotated readings: those that it holds are looked up, and the others are added as ``part``.
    """
    def keep(*way):
        folder = "-".join([*way, *(["trace"] if trace else [])])
        return ReadingResults(os.path.join(results, folder), part) if results else None

    tables = tables or build_annotation_tables(lex)
    stored = {"index": tables.index, "tag_map": tables.tag_map}
    out = lines.select("doc_id", "line_no", "line")
    if "tag" in steps:
        out = TG.tag_lines(out, lex, last_only=last_only, trace=trace, keep=keep("tag", *(["last"] if last_only else [])), **stored)
    else:
        out = out.withColumn("variant", F.lit(0).cast("long"))
    if "gloss" in steps:
        out = GL.gloss_lines(out, lex, lang=lang, trace=trace, keep=keep("gloss", lang), **stored).select("doc_id", "line_no", "variant", "line")
    return out.select("doc_id", "line_no", "variant", "line")


def corpus_annotation_job(lines: DataFrame, lex: Lexicon, out_path: str, steps: tuple[str, ...] = ("tag",),
                          lang: str = "eng", tables: AnnotationTables | None = None) -> DataFrame:
    """Drop redelivered lines, annotate, and write lines per document in order to the new folder ``out_path``.

    Output is range-partitioned on (doc_id, line_no, variant), so one very
    large document is spread over several files while every file stays in
    order. Returns the written lines read back.
    """
    distinct = CO.distinct_lines(lines)
    annotated = annotate_lines(distinct, lex, steps, lang, tables=tables)
    annotated.repartitionByRange("doc_id", "line_no", "variant") \
        .sortWithinPartitions("doc_id", "line_no", "variant") \
        .write.parquet(out_path)
    return lines.sparkSession.read.parquet(out_path)


def gloss_text_files(spark: SparkSession, path: str, lex: Lexicon, out_path: str, lang: str = "eng",
                     tables: AnnotationTables | None = None) -> DataFrame:
    """Gloss the text files under ``path`` and write glossed text to the new folder ``out_path``, line for line.

    Returns the lines read: (file, line_no, line, gloss_eligible). See ``lexiflow.sources.text_files`` for both sides.
    """
    lines = materialize(read_text_lines(spark, path))
    tables = tables or build_annotation_tables(lex)
    glossed = GL.gloss_lines(lines.withColumnRenamed("file", "doc_id"), lex, lang, index=tables.index, tag_map=tables.tag_map)
    write_text_lines(glossed.withColumnRenamed("doc_id", "file"), out_path)
    return lines.withColumn("gloss_eligible", is_gloss_eligible(F.col("line")))


def tag_coverage_by_document(lines: DataFrame, lex: Lexicon) -> DataFrame:
    """Per document: readings, readings the tagger labelled, readings left without a sense."""
    tagged = TG.tag_lines(CO.distinct_lines(lines), lex, with_status=True) \
        .filter(F.col("eligible") & (F.col("variant") == 0))
    return tagged.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(F.when(F.col("labelled"), 1).otherwise(0)).cast("long").alias("n_tagged"),
        F.sum(F.when(F.col("labelled"), 0).otherwise(1)).cast("long").alias("n_untagged"))


def gloss_coverage_by_document(lines: DataFrame, lex: Lexicon, lang: str = "eng") -> DataFrame:
    """Per document: eligible readings and readings with at least one translated span."""
    glossed = GL.gloss_lines(CO.distinct_lines(lines), lex, lang=lang)
    return glossed.filter("eligible").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_eligible"),
        F.sum(F.when(F.col("translated"), 1).otherwise(0)).cast("long").alias("n_translated"))
