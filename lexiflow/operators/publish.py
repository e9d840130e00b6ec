"""Publishing: ordered JSON Lines datasets, gzip copies, letter shards and a manifest.

Datasets are written by Spark as JSON Lines parts in ``seq`` order (a range
partitioning on ``seq``), with every field present and nulls written as null.
The manifest is written last, so a reader that trusts the manifest never sees
a half-written export. Shards are a ``partitionBy`` of the entries by initial.
Every run has a folder of its own (see ``lexiflow.sources.runs``), so nothing of
an earlier one, such as a stale shard, is left in it.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiflow.functions.text import strip_ws
from lexiflow.operators import lexicon as LX
from lexiflow.session import global_row_number, materialize
from lexiflow.sources.lexicon import Lexicon
from lexiflow.sources.runs import latest_run, new_run

DATASETS = ("lexicon", "word_classes", "semantic_classes", "valence_frames", "domains")
MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("license", T.StringType()),
    T.StructField("attribution", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("generated_at", T.TimestampType()),
])


@dataclass(frozen=True)
class ExportMeta:
    """Provenance written with every export."""

    version: str
    license: str
    attribution: str
    source: str
    generated_at: dt.datetime

    def as_dict(self) -> dict:
        return {"version": self.version, "license": self.license, "attribution": self.attribution,
                "source": self.source, "generated_at": self.generated_at.astimezone(dt.timezone.utc).isoformat()}


def export_datasets(lex: Lexicon) -> dict[str, DataFrame]:
    """The five published datasets, keyed by name."""
    out = {"lexicon": LX.lexicon_entries(lex)}
    for name, build in LX.CATALOGS.items():
        out[name] = build(lex)
    return out


def write_json_dataset(df: DataFrame, path: str, compress: bool = False) -> DataFrame:
    """Write ``df`` to the new folder ``path`` as JSON Lines in ``seq`` order (nulls kept, UTF-8 unescaped).

    The rows are sorted and stored once, for the plain and the gzip copy alike. Returns the stored rows.
    """
    ordered = materialize(df.repartitionByRange("seq").sortWithinPartitions("seq"))
    ordered.write.option("ignoreNullFields", "false").json(path)
    if compress:
        ordered.write.option("ignoreNullFields", "false").option("compression", "gzip").json(path + ".gz")
    return ordered


def write_manifest(spark: SparkSession, path: str, counts: dict[str, int], meta: ExportMeta) -> DataFrame:
    rows = [(name, int(counts[name]), meta.version, meta.license, meta.attribution, meta.source,
             meta.generated_at) for name in counts]
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.json(os.path.join(path, MANIFEST))
    return manifest


def publish_json(lex: Lexicon, path: str, meta: ExportMeta, compress: bool = False,
                 datasets: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write the entries and the four catalogues as a new run under ``path``; return the manifest.

    ``latest_export`` finds the newest complete one. Each dataset is materialised once, written (plus a gzip copy when asked)
    and counted from the written copy; the manifest is written last.
    """
    spark = lex.lexemes.sparkSession
    datasets = datasets or export_datasets(lex)
    path, counts = new_run(spark, path), {}
    for name in DATASETS:
        write_json_dataset(datasets[name], os.path.join(path, name), compress)
        counts[name] = spark.read.text(os.path.join(path, name)).count()
    return write_manifest(spark, path, counts, meta)


def latest_export(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest export under ``path`` that has its manifest, or None."""
    return latest_run(spark, path, MANIFEST)


def shard_key(headword: F.Column) -> F.Column:
    """First character of the trimmed headword, lower-cased; '_' when empty or not a letter."""
    first = F.substring(strip_ws(F.coalesce(headword, F.lit(""))), 1, 1)
    return F.when(first.rlike(r"^\p{L}$"), F.lower(first)).otherwise(F.lit("_"))


def shard_positions(entries: DataFrame) -> DataFrame:
    """(shard, pos, id, seq) for every entry; ``pos`` counts from 1 within its shard in seq order.

    Positions come from one global numbering over (shard, seq) minus each
    shard's first number, so no shard is ever gathered into a single task.
    """
    keyed = entries.select(shard_key(F.col("kalaallisut")).alias("shard"), "id", "seq")
    numbered = global_row_number(keyed, ["shard", "seq"], "_g")
    starts = numbered.groupBy("shard").agg(F.min("_g").alias("_start"))
    return numbered.join(F.broadcast(starts), "shard").select(
        "shard", (F.col("_g") - F.col("_start") + 1).alias("pos"), "id", "seq")


def shard_by_initial(entries: DataFrame, path: str, meta: ExportMeta | None = None) -> DataFrame:
    """Write one folder per initial: ``shard=<x>/dataset=lexicon`` with its entries in seq order.

    All are written as a new run under ``path``, which has no shard without
    entries. The export's metadata stand beside the entries, under
    ``shard=<x>/dataset=meta``. Returns (shard, pos, id, seq).
    """
    pos = materialize(shard_positions(entries))
    path = new_run(entries.sparkSession, path)
    if meta is not None:
        meta_rows = pos.select("shard").distinct().select(
            "shard", F.lit("meta").alias("dataset"), *[F.lit(v).alias(k) for k, v in meta.as_dict().items()])
        # the run counts as complete only once the entries are there
        meta_rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("shard", "dataset").json(path)
    with_shard = entries.join(pos.select("id", "shard", "pos"), "id")
    with_shard.repartitionByRange("shard", "seq").sortWithinPartitions("shard", "seq") \
        .withColumn("dataset", F.lit("lexicon")).write.mode("append") \
        .option("ignoreNullFields", "false").partitionBy("shard", "dataset").json(path)
    return pos
