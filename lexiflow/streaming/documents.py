"""Streaming jobs over arriving documents.

Documents arrive whole, possibly more than once. The streams de-duplicate on
``doc_id`` with Structured Streaming state (one entry per document, far fewer
than lines), so a redelivered document is dropped however late it comes. That state lies in
RocksDB on the executors' disks and may outgrow their memory. Sinks
are checkpointed: a restarted query resumes from its offsets and state, and of a
re-run micro-batch only the newest output counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiflow.operators import corpus as CO
from lexiflow.operators import lexicon as LX
from lexiflow.plans.jobs import AnnotationTables, annotate_lines, build_annotation_tables
from lexiflow.plans.reports import known_lemmas
from lexiflow.session import materialize, session_settings
from lexiflow.sources.lexicon import Lexicon
from lexiflow.sources.runs import save, saved_parts

ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

DOC_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])


def stream_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, one file as a glob naming only it."""
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, name[:-1] + "[" + name[-1] + "]")
    return path


def read_document_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Documents (parquet files under ``path``, or one parquet file) as a stream, with a fixed schema."""
    reader = spark.readStream.schema(DOC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def distinct_documents(stream: DataFrame) -> DataFrame:
    """Each document once: state keeps the doc_ids already seen."""
    return stream.select("doc_id", "text", "written_at", "arrived_at").dropDuplicates(["doc_id"])


def run_stream(spark: SparkSession, writer, checkpoint: str) -> None:
    """Process all available input; a later run with the same ``checkpoint`` goes on where this one ended."""
    with session_settings(spark, ON_DISK):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_ingest_lines(spark: SparkSession, docs_path: str, out_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Turn arriving documents into numbered lines; returns (doc_id, line_no, line, arrived_at) read back.

    The lines of a document are appended once, to ``<out_path>/lines``. A later delivery may have arrived
    earlier, so every batch that lowers a document's first arrival says so under ``<out_path>/arrivals``, and
    the earliest counts. Both outputs and their state are exactly-once across restarts.
    """
    docs = read_document_stream(spark, docs_path, max_files_per_trigger)
    lines = CO.lines_of_text(docs.select("doc_id", "text").dropDuplicates(["doc_id"]))
    lines_path, arrivals_path = os.path.join(out_path, "lines"), os.path.join(out_path, "arrivals")
    run_stream(spark, lines.writeStream.format("parquet").option("path", lines_path).outputMode("append"),
               os.path.join(checkpoint, "lines"))

    def lowered(batch: DataFrame, batch_id: int) -> None:
        save(batch, os.path.join(arrivals_path, f"batch={batch_id}"))

    first = docs.groupBy("doc_id").agg(F.min("arrived_at").alias("arrived_at"))
    run_stream(spark, first.writeStream.foreachBatch(lowered).outputMode("update"), os.path.join(checkpoint, "arrivals"))
    earliest = saved_parts(spark, arrivals_path).groupBy("doc_id").agg(F.min("arrived_at").alias("arrived_at"))
    return spark.read.parquet(lines_path).join(earliest, "doc_id").select("doc_id", "line_no", "line", "arrived_at")


def annotate_stream(spark: SparkSession, docs_path: str, lex: Lexicon, out_path: str, checkpoint: str,
                    steps: tuple[str, ...] = ("tag",), lang: str = "eng", tables: AnnotationTables | None = None,
                    max_files_per_trigger: int | None = None, results: str | None = None) -> DataFrame:
    """Tag and/or gloss documents as they arrive; returns all annotated lines read back.

    Each micro-batch of new documents is split into lines and annotated with
    the batch jobs against one pinned lexicon; its output goes to its own
    ``batch=<id>`` folder, where the newest run counts if a batch is retried.
    The analysis index is read from ``tables``, or built once before the stream starts. Annotated readings are
    kept in ``results`` (by default beside the checkpoint), so a batch annotates only readings that
    none before it had. A new lexicon version needs another folder.
    """
    tables = tables or build_annotation_tables(lex)
    results = results or checkpoint.rstrip("/") + "-readings"
    docs = distinct_documents(read_document_stream(spark, docs_path, max_files_per_trigger))

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = CO.lines_of_text(batch.select("doc_id", "text"))
        annotated = annotate_lines(lines, lex, steps, lang, tables=tables, results=results, part=str(batch_id))
        order = ["doc_id", "line_no", "variant"]
        save(annotated.repartitionByRange(*order).sortWithinPartitions(*order), os.path.join(out_path, f"batch={batch_id}"))

    run_stream(spark, docs.writeStream.foreachBatch(process), checkpoint)
    return saved_parts(spark, out_path).select("doc_id", "line_no", "variant", "line")


def stream_gloss_corpus(spark: SparkSession, docs_path: str, lex: Lexicon, out_path: str, checkpoint: str,
                        after_tagging: bool = False, lang: str = "eng") -> DataFrame:
    """Gloss documents as they arrive, alone or after tagging."""
    steps = ("tag", "gloss") if after_tagging else ("gloss",)
    return annotate_stream(spark, docs_path, lex, out_path, checkpoint, steps, lang)


def new_word_watch(spark: SparkSession, docs_path: str, lex: Lexicon, out_path: str, checkpoint: str) -> DataFrame:
    """Lemmas of arriving documents that the lexicon lacks, with where and when each was first written.

    Every micro-batch writes its own counts to ``batch=<id>``; they are added up when
    read, so neither the order of arrival nor a restart changes the result. Returns (lemma,
    first_written, first_doc_id, n_docs, n_readings).
    """
    known = materialize(known_lemmas(LX.analysis_index(lex.lexemes)).select("lemma").distinct())
    docs = distinct_documents(read_document_stream(spark, docs_path))

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = CO.lines_of_text(batch.select("doc_id", "text", "written_at"), extra=["written_at"])
        per_doc = lines.select("doc_id", "written_at", CO.reading_lemma(F.col("line")).alias("lemma")) \
            .filter(F.col("lemma").isNotNull()).groupBy("lemma", "doc_id").agg(
            F.min("written_at").alias("written_at"), F.count(F.lit(1)).alias("n_readings"))
        save(per_doc.groupBy("lemma").agg(
            F.min(F.struct("written_at", "doc_id")).alias("first"), F.count(F.lit(1)).alias("n_docs"),
            F.sum("n_readings").alias("n_readings")).join(known, "lemma", "left_anti"), os.path.join(out_path, f"batch={batch_id}"))

    run_stream(spark, docs.writeStream.foreachBatch(process), checkpoint)
    return saved_parts(spark, out_path).groupBy("lemma").agg(
        F.min("first").alias("first"), F.sum("n_docs").alias("n_docs"), F.sum("n_readings").alias("n_readings")) \
        .select("lemma", F.col("first.written_at").alias("first_written"), F.col("first.doc_id").alias("first_doc_id"),
                "n_docs", "n_readings")


__all__ = ["read_document_stream", "distinct_documents", "stream_ingest_lines", "annotate_stream",
           "stream_gloss_corpus", "new_word_watch"]
