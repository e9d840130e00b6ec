"""Packing tokenized documents into training sequences of one length."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.llm.cutting_stock import plan_patterns
from lexiflow.llm.tokens import encoder
from lexiflow.session import materialize

PIECES = "doc_id long, start long, length int, ids_crc32 long, doc_tokens long, part int, place long"


def cut(tokens: int, capacity: int, grain: int) -> list[tuple[int, int]]:
    """Cut a document into (start, length): full sequences, a multiple of ``grain``, and a rest below it."""
    full = tokens // capacity * capacity
    even = tokens // grain * grain
    pieces = [(start, capacity) for start in range(0, full, capacity)]
    return pieces + [(a, b - a) for a, b in ((full, even), (even, tokens)) if b > a]


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, grain: int,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize each document once and cut it; ``place`` counts pieces of a length within a task."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, placed = encoder(definition.value), Counter()
        part = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = memoryview(encode(value.as_py() or "") + end)
                for start, length in cut(len(ids) // 4, capacity, grain):
                    rows.append((key, start, length, crc32(ids[4 * start:4 * (start + length)]), len(ids) // 4, part, placed[length]))
                    placed[length] += 1
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "place"])

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(pieces, PIECES)


def pattern_slots(demand: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the ranked pieces of each length go.

    Rows (length, first, end, each, sequence, at): pieces of this length ranked from
    ``first`` up to ``end`` fill sequences from ``sequence`` on, ``each`` to a sequence, side
    by side from offset ``at``.
    """
    full = demand.get(capacity, 0)
    patterns = plan_patterns({k: n for k, n in demand.items() if k != capacity}, capacity)
    slots, ranked, sequence = [], Counter(), 0
    for counts, times in [({capacity: 1}, full)] * bool(full) + patterns:
        at = 0
        for length, each in sorted(counts.items(), reverse=True):
            slots.append((length, ranked[length], ranked[length] + times * each, each, sequence, at))
            ranked[length] += times * each
            at += length * each
        sequence += times
    return slots


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = 2048, grain: int = 128) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens with hardly any padding.

    ``tokenizer`` is the path of a tokenizer's JSON definition; ``end_id`` follows each
    document. Long documents fill whole sequences first. What remains is cut once, at a
    multiple of ``grain``, so that few different lengths occur. Their counts, at most
    ``capacity`` numbers, are all that the driver plans with. Pieces of a length are ranked
    across all tasks, and a piece's rank tells its sequence and offset.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in tokens, ``ids_crc32`` of
    the piece's ids, ``doc_tokens``, ``sequence_id`` and ``offset``. Offsets of a sequence have no
    gaps. A null or empty text is a document of the end id alone. Repeated rows are
    documents of their own. An empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = materialize(document_pieces(docs, tokenizer, end_id, capacity, grain, doc_id, text))
    counts = materialize(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")))
    demand = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(pattern_slots(demand, capacity),
                                  "length int, first long, end long, each int, sequence long, at int")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(offsets, ["part", "length"]).withColumn("rank", F.col("before") + F.col("place")).alias("p")
    slots = F.broadcast(slots.alias("s"))
    nth = F.col("rank") - F.col("first")
    return ranked.join(slots, (F.col("p.length") == F.col("s.length")) & (F.col("rank") >= F.col("first"))
                       & (F.col("rank") < F.col("end"))).select(
        "doc_id", "start", F.col("p.length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("at") + nth % F.col("each") * F.col("p.length")).cast("long").alias("offset"))
