"""Fingerprints of texts that are close when few edits lead from one text to the other."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 64
ODD = 0x9E3779B97F4A7C15
FIRST_ID = -(1 << 63)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def piece_hashes(text: str, doublings: int) -> np.ndarray:
    """A hash of every run of 2 ** ``doublings`` characters; of the whole text if it is shorter."""
    hashes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    size = 1 << doublings
    if 0 < len(hashes) < size:
        hashes = np.r_[hashes, np.zeros(size - len(hashes), dtype=np.uint64)]
    factor, span = ODD, 1
    for _ in range(doublings):
        hashes = hashes[:-span] * np.uint64(factor) + hashes[span:]
        factor, span = factor * factor % (1 << 64), 2 * span
    return _mixed(hashes)


def order_minhash(text: str | None, doublings: int = 3) -> np.ndarray:
    """``CELLS`` 16-bit numbers for a whole text; all 0 for a null or empty one.

    Runs of characters are numbered by occurrence, so a repeated one counts each time. The
    hash of run and number deals them to cells. The two smallest of each cell are put back in
    text order and hashed as a pair, which therefore changes when the two swap places.
    """
    signature = np.zeros(CELLS, dtype=np.uint16)
    if not text:
        return signature
    hashes = piece_hashes(text, doublings)
    places = np.argsort(hashes, kind="stable")
    runs = hashes[places]
    number = np.arange(len(runs))
    occurrence = number - np.maximum.accumulate(np.where(np.r_[True, runs[1:] != runs[:-1]], number, 0))
    drawn = _mixed(runs + (occurrence.astype(np.uint64) + np.uint64(1)) * np.uint64(ODD))
    cell, rank = (drawn & np.uint64(CELLS - 1)).astype(np.int64), drawn >> np.uint64(6)
    if len(rank) > 32 * CELLS:
        low = np.flatnonzero(rank < np.uint64((1 << 58) * 16 * CELLS // len(rank)))
        if np.bincount(cell[low], minlength=CELLS).min() >= 2:
            cell, rank, places, runs = cell[low], rank[low], places[low], runs[low]
    smallest = np.lexsort((rank, cell))
    starts = np.flatnonzero(np.r_[True, np.diff(cell[smallest]) > 0])
    one, two = smallest[starts], smallest[np.minimum(starts + 1, len(smallest) - 1)]
    two = np.where(cell[two] == cell[one], two, one)
    swapped = places[one] > places[two]
    first, second = runs[np.where(swapped, two, one)], runs[np.where(swapped, one, two)]
    signature[cell[one]] = np.maximum(_mixed(_mixed(first) + second) >> np.uint64(48), 1)
    return signature


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal pairs among the cells that either signature fills; 1 for two empty texts."""
    filled = (a > 0) | (b > 0)
    return float((a == b)[filled].mean()) if filled.any() else 1.0


def text_fingerprint(text: Column | str, doublings: int = 3) -> Column:
    """Column function: the ``order_minhash`` of whole texts as hex digits, four for each cell."""

    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: order_minhash(t, doublings).tobytes().hex())

    return fingerprint(text)


def beside_next(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Bring documents together in ranges of ids, each range followed by the document after it.

    Returns (doc_id, text, range, borrowed), each range in a task of its own and sorted. ``borrowed`` marks the
    row that ends a range; the last range ends with the very first document. Ranges hold about equally much
    text: four times as many small ranges are measured and joined. The driver holds their limits, sizes and first ids.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(F.col(doc_id).cast("long"), F.lit(FIRST_ID)).alias("place"))

    def numbered(limits: list[int]) -> Column:
        return F.size(F.filter(F.array(*[F.lit(x) for x in limits]).cast("array<long>"), lambda x: x <= F.col("place")))

    small = 4 * n
    limits = sorted({int(x) for x in rows.approxQuantile("place", [i / small for i in range(1, small)], 0.2 / small)})
    sizes = rows.groupBy(numbered(limits).alias("range")).agg(F.min("place"), F.sum(F.coalesce(F.length("text"), F.lit(0)) + 100)).orderBy("range").collect()
    share, heads, filled = sum(size for *_, size in sizes) / n, [], 0
    for _, head, size in sizes:
        if not heads or filled >= share * len(heads):
            heads.append(head)
        filled += size
    rows = rows.withColumn("range", numbered(heads[1:]))
    following = [(i, heads[(i + 1) % len(heads)]) for i in range(len(heads))]
    ends = spark.createDataFrame(following, "range int, place long")
    borrowed = rows.drop("range").join(F.broadcast(ends), "place").withColumn("borrowed", F.lit(True))
    both = rows.withColumn("borrowed", F.lit(False)).unionByName(borrowed)
    return both.repartitionById(max(1, len(heads)), "range").sortWithinPartitions("range", "borrowed", "place", "text").drop("place")


def edit_sensitivity(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", doublings: int = 3) -> DataFrame:
    """Fingerprint every text, and see how the fingerprint follows an edit.

    The edited text has its last quarter replaced by as many characters from the start of the next
    document by id, or all it has; the last document takes them from the first. Returns one
    row per input row: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness to the edited text and
    to the next document. Null texts count as empty. Rows that repeat an id follow each
    other; those without one come first. An empty table gives no rows.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            found = []
            for key, value, borrowed in zip(batch["doc_id"].to_pylist(), batch["text"], batch["borrowed"].to_pylist(), strict=True):
                value = value.as_py() or ""
                if borrowed and held is None:
                    continue
                own = order_minhash(value, doublings)
                if held is not None:
                    found.append(_edited(*held, value, own, doublings))
                held = None if borrowed else (key, value, own)
            yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return beside_next(docs, doc_id, text).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def _edited(key: int | None, text: str, own: np.ndarray, following: str, after: np.ndarray, doublings: int) -> dict:
    quarter = len(text) // 4
    edited = text[:len(text) - quarter] + following[:quarter]
    changed = order_minhash(edited, doublings)
    return {"doc_id": key, "n_chars": len(text), "edited_sha256": sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
            "fingerprint": own.tobytes().hex(), "edited_fingerprint": changed.tobytes().hex(),
            "near_edited": likeness(own, changed), "near_next": likeness(own, after)}
