"""Named jobs over a folder of tables: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds one parquet file (or folder) per table, named as in
``lexiflow.sources.lexicon.TABLES`` plus ``corpus_lines``, ``corpus_docs``,
``export_records`` and ``snapshot_log``. Jobs with side effects write under a
fresh folder inside the session's shared checkpoint folder and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from lexiflow.operators import glossing as GL
from lexiflow.operators import lexicon as LX
from lexiflow.operators import publish as PB
from lexiflow.operators import quality as Q
from lexiflow.plans import changes as CH
from lexiflow.plans import jobs as J
from lexiflow.plans import reports as R
from lexiflow.plans import spelling as SP
from lexiflow.plans import usage as U
from lexiflow.session import materialize, work_dir
from lexiflow.sources.lexicon import Lexicon, load_lexicon, raw_tables
from lexiflow.streaming import documents as SD

UTC = dt.timezone.utc
# Fixed run parameters, so that every run over the same tables returns the same rows.
LOAD_TIME = dt.datetime(2026, 1, 1, tzinfo=UTC)
RUN_TIME = dt.datetime(2026, 1, 4, 2, 0, tzinfo=UTC)
EXPORT_META = PB.ExportMeta(version="1", license="CC-BY-SA-4.0", attribution="lexicon editors",
                            source="lexiflow", generated_at=RUN_TIME)


def _path(base_dir: str, table: str) -> str:
    return os.path.join(base_dir, f"{table}.parquet")


def _lex(spark: SparkSession, base_dir: str) -> Lexicon:
    return load_lexicon(spark, base_dir, LOAD_TIME)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(_path(base_dir, "corpus_lines")).select(
        F.col("doc_id").cast("long"), F.col("line_no").cast("long"), F.col("line").cast("string"))


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(_path(base_dir, "export_records"))


# --- lexicon ---------------------------------------------------------------

def load_lexicon_query(spark, base_dir):
    return _lex(spark, base_dir).lexemes


def decode_attributes(spark, base_dir):
    lex = _lex(spark, base_dir)
    return LX.decode_attributes(lex.lexemes, lex.attrs)


def ranked_translations(spark, base_dir):
    return LX.ranked_translations(_lex(spark, base_dir))


def resolve_domains(spark, base_dir):
    lex = _lex(spark, base_dir)
    return LX.resolve_domains(lex.lexemes, lex.domains)


def lexicon_entries(spark, base_dir):
    return LX.lexicon_entries(_lex(spark, base_dir))


def entry_json_lines(spark, base_dir):
    return LX.entry_json_lines(LX.lexicon_entries(_lex(spark, base_dir)))


def semantic_tag_map(spark, base_dir):
    return LX.semantic_tag_map(_lex(spark, base_dir).semantic_classes)


def tag_clashes(spark, base_dir):
    return LX.tag_clashes(LX.semantic_tag_map(_lex(spark, base_dir).semantic_classes))


def analysis_index(spark, base_dir):
    """Store the index together with the version of the lexicon that it was built from, and read it back."""
    return J.versioned_index(_lex(spark, base_dir), work_dir(spark, "analysis-index"))


def catalog_word_classes(spark, base_dir):
    return LX.catalog_word_classes(_lex(spark, base_dir))


def catalog_semantic_classes(spark, base_dir):
    return LX.catalog_semantic_classes(_lex(spark, base_dir))


def catalog_valence_frames(spark, base_dir):
    return LX.catalog_valence_frames(_lex(spark, base_dir))


def catalog_domains(spark, base_dir):
    return LX.catalog_domains(_lex(spark, base_dir))


# --- reports ---------------------------------------------------------------

def homograph_headwords(spark, base_dir):
    return R.homograph_headwords(_lex(spark, base_dir))


def untranslated_entries(spark, base_dir):
    return R.untranslated_entries(_lex(spark, base_dir))


def entries_per_domain(spark, base_dir):
    return R.entries_per_domain(_lex(spark, base_dir))


def index_key_ambiguity(spark, base_dir):
    return R.index_key_ambiguity(LX.analysis_index(_lex(spark, base_dir).lexemes))


def language_counts(spark, base_dir):
    return R.language_counts(_lex(spark, base_dir))


def hidden_lexeme_usage(spark, base_dir):
    lex = _lex(spark, base_dir)
    return R.hidden_lexeme_usage(lex, LX.analysis_index(lex.lexemes))


def lemma_frequency(spark, base_dir):
    return R.lemma_frequency(_lines(spark, base_dir))


def unknown_lemmas(spark, base_dir):
    lex = _lex(spark, base_dir)
    return R.unknown_lemmas(_lines(spark, base_dir), LX.analysis_index(lex.lexemes))


def frequent_untranslated_lemmas(spark, base_dir):
    lex = _lex(spark, base_dir)
    return R.frequent_untranslated_lemmas(_lines(spark, base_dir), lex, LX.analysis_index(lex.lexemes), "eng")


def concordance(spark, base_dir):
    return U.concordance(_lines(spark, base_dir), work_dir(spark, "concordance"))


def derived_word_candidates(spark, base_dir):
    return U.derived_word_candidates(_lines(spark, base_dir), LX.analysis_index(_lex(spark, base_dir).lexemes))


def check_valence_use(spark, base_dir):
    lexemes = _lex(spark, base_dir).lexemes
    return U.check_valence_use(_lines(spark, base_dir), lexemes, LX.analysis_index(lexemes))


def document_subjects(spark, base_dir):
    return U.document_subjects(_lines(spark, base_dir), _lex(spark, base_dir))


def spelling_suggestions(spark, base_dir):
    return SP.spelling_suggestions(_lines(spark, base_dir), LX.analysis_index(_lex(spark, base_dir).lexemes))


# --- corpus preparation ----------------------------------------------------


# --- tagging ---------------------------------------------------------------


def tag_coverage_by_document(spark, base_dir):
    return J.tag_coverage_by_document(_lines(spark, base_dir), _lex(spark, base_dir))


# --- glossing --------------------------------------------------------------


def gloss_coverage_by_document(spark, base_dir):
    return J.gloss_coverage_by_document(_lines(spark, base_dir), _lex(spark, base_dir))


def corpus_annotation_job(spark, base_dir):
    return J.corpus_annotation_job(_lines(spark, base_dir), _lex(spark, base_dir),
                                   work_dir(spark, "corpus-annotation"), ("tag",))


# --- streaming -------------------------------------------------------------

def stream_ingest_lines(spark, base_dir):
    out = work_dir(spark, "stream-ingest")
    return SD.stream_ingest_lines(spark, _path(base_dir, "corpus_docs"), os.path.join(out, "ingested"),
                                  os.path.join(out, "checkpoint"))


def annotate_stream(spark, base_dir):
    out = work_dir(spark, "annotate-stream")
    return SD.annotate_stream(spark, _path(base_dir, "corpus_docs"), _lex(spark, base_dir),
                              os.path.join(out, "lines"), os.path.join(out, "checkpoint"), ("tag", "gloss"))


def stream_gloss_corpus(spark, base_dir):
    out = work_dir(spark, "stream-gloss")
    return SD.stream_gloss_corpus(spark, _path(base_dir, "corpus_docs"), _lex(spark, base_dir),
                                  os.path.join(out, "lines"), os.path.join(out, "checkpoint"))


def new_word_watch(spark, base_dir):
    out = work_dir(spark, "new-words")
    return SD.new_word_watch(spark, _path(base_dir, "corpus_docs"), _lex(spark, base_dir),
                             os.path.join(out, "counts"), os.path.join(out, "checkpoint"))


# --- quality ---------------------------------------------------------------

def check_entries(spark, base_dir):
    return Q.check_entries(_records(spark, base_dir))


def check_catalog_keys(spark, base_dir):
    return Q.check_catalog_keys(_records(spark, base_dir))


def check_references(spark, base_dir):
    return Q.check_references(_records(spark, base_dir))


def validate_export(spark, base_dir):
    return J.validate_and_report(_records(spark, base_dir), work_dir(spark, "export-faults"))


def release_exports(spark, base_dir):
    return J.release_exports(_records(spark, base_dir), work_dir(spark, "releases"))


def release_changes(spark, base_dir):
    return CH.release_changes(_records(spark, base_dir))


def check_constraints(spark, base_dir):
    return Q.check_constraints(_lex(spark, base_dir))


def source_warnings(spark, base_dir):
    return Q.source_warnings(_lex(spark, base_dir))


# --- publishing and versions -----------------------------------------------

def publish_json(spark, base_dir):
    return PB.publish_json(_lex(spark, base_dir), work_dir(spark, "publish"), EXPORT_META, compress=True)


def shard_by_initial(spark, base_dir):
    entries = materialize(LX.lexicon_entries(_lex(spark, base_dir)))
    return PB.shard_by_initial(entries, work_dir(spark, "shards"), EXPORT_META)


def dictionary_export(spark, base_dir):
    return J.dictionary_export(_lex(spark, base_dir), work_dir(spark, "dictionary-export"), EXPORT_META)


def lexicon_refresh(spark, base_dir):
    lex = _lex(spark, base_dir)
    log = spark.read.parquet(_path(base_dir, "snapshot_log"))
    return J.lexicon_refresh(lex, log, work_dir(spark, "refresh"), RUN_TIME, raw_tables(spark, base_dir))
