"""Near-duplicate documents by the bit distance of their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.llm.graph import by_cell, connected_components, shared_cells, smallest_linked, whole_cells
from lexiflow.llm.words import word_blocks
from lexiflow.session import materialize

BITS = 64
SEED = 42
FULL = np.uint64(0xFFFF_FFFF_FFFF_FFFF)
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def shingle_hashes(text: bytes, width: int) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``width`` words, repeats included, in blocks of a long text.

    A text with fewer words is one shingle of all its words; a text without any has none.
    """
    held: list[bytes] = []
    any_full = False
    for words in word_blocks(text):
        words = held + words
        if len(words) >= width:
            any_full = True
            shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
            yield np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, len(words) - width + 1)
        held = words[len(words) - width + 1:] if len(words) >= width else words
    if held and not any_full:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(held), SEED)], dtype=np.uint64)


def fingerprint(text: bytes | None, width: int) -> int:
    """SimHash of a text as a signed 64-bit number: a bit is set if over half the shingles set it."""
    ones, total = np.zeros((8, 8), dtype=np.int64), 0
    for hashes in shingle_hashes((text or b"").lower(), width):
        octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.stack([np.bincount(octets[:, i], minlength=256) for i in range(8)]) @ BYTE_BITS
        total += len(hashes)
    return int(np.packbits((2 * ones > total).ravel(), bitorder="little").view("<i8")[0])


def simhash(text: Column | str, width: int = 3) -> Column:
    """Column function: the 64-bit SimHash of whole texts over runs of ``width`` words.

    A-Z are lower-cased. Null and blank texts have the fingerprint 0.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return fingerprints((F.col(text) if isinstance(text, str) else text).cast("binary"))


def close_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs of positions whose fingerprints differ in at most ``radius`` bits.

    Bit i of 64 fingerprints is stored in one machine word. Comparing a fingerprint with
    64 others is then one exclusive-or a bit, and a few bitwise operations add the
    differences to 64 counters at once. Counters start so that they overflow just beyond
    the radius; words in which all have overflowed are dropped from the comparison.
    """
    n = len(prints)
    words = -(-n // 64)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.zeros((BITS, words * 64), dtype=np.uint8)
    planes[:, :n] = bits.T
    planes = np.packbits(planes, axis=1, bitorder="little").view("<u8")
    digits = max(1, radius.bit_length())
    start = (1 << digits) - 1 - radius
    left, right = [], []
    for first in range(0, n, 64):
        asked = bits[first:first + 64].astype(np.uint64) * FULL
        live = np.arange(words)
        shape = (len(asked), words)
        counters = [np.full(shape, FULL if start >> d & 1 else np.uint64(0)) for d in range(digits)]
        beyond = np.zeros(shape, dtype=np.uint64)
        for bit in range(BITS):
            carry = planes[bit, live][None, :] ^ asked[:, bit, None]
            for counter in counters:
                overflow = counter & carry
                counter ^= carry
                carry = overflow
            beyond |= carry
            if bit % 8 == 7 and len(live) > 1:
                some = (beyond != FULL).any(axis=0)
                if not some.all():
                    live, beyond = live[some], beyond[:, some]
                    counters = [c[:, some] for c in counters]
        near = np.unpackbits(np.ascontiguousarray(~beyond).view(np.uint8), axis=1, bitorder="little")
        i, j = np.nonzero(near)
        j = live[j // 64] * 64 + j % 64
        left.append(i[j < n] + first)
        right.append(j[j < n])
    return np.concatenate(left), np.concatenate(right)


def link_near(prints: DataFrame, radius: int) -> DataFrame:
    """Links (node, other) that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` holds distinct rows (node, print). The 64 bits are cut into radius + 2
    groups. Two fingerprints within the radius agree in at least two whole groups, so they
    meet under one of the keys made of two groups. Copies of one text are one row here.
    """
    edges = np.linspace(0, BITS, radius + 3).round().astype(int)
    groups = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [_signed(a | b) for a, b in combinations(groups, 2)]
    keyed = prints.select("node", "print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("band"), F.col("print").bitwiseAND(F.lit(mask)).alias("bits"))
        for i, mask in enumerate(masks)])).alias("key")).select("node", "print", "key.band", "key.bits")
    key = ["band", "bits"]

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_cells(batches, key, 512):
            nodes = table.column("node").to_numpy()
            found = close_pairs(table.column("print").to_numpy().view(np.uint64), radius)
            lowest = smallest_linked(nodes, *found)
            moved = lowest < nodes
            yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(lowest[moved])], ["node", "other"])

    return by_cell(shared_cells(keyed, key, "print"), key).mapInArrow(linked, "node long, other long").distinct()


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def simhash_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       width: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``radius`` differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that links lead to. Null and blank texts share the
    fingerprint zero and link like any other. A row without an id gets the component of its
    fingerprint, or null if no row with an id has that fingerprint's links. An empty table
    gives an empty result. Other columns of ``docs`` are not read.
    """
    prints = materialize(docs.select(F.col(doc_id).cast("long").alias("doc_id"), simhash(text, width).alias("print")))
    nodes = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("node")).where("node is not null"))
    joined = connected_components(link_near(nodes, radius))
    labels = nodes.join(joined, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     width: int = 3, radius: int = 3) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, with all its columns.

    Rows that repeat an id are copies of one document. Of these the one with the smallest text stays, nulls
    first, and of equal texts the one whose columns have the smallest hash. Rows without an id cannot be
    named by a group and all stay.
    """
    found = simhash_components(docs, doc_id, text, width, radius)
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    place = "place_of_copy"
    while place in docs.columns:
        place += "_"
    order = Window.partitionBy(doc_id).orderBy(text, F.xxhash64(*docs.columns))
    named = docs.join(kept, doc_id, "left_semi").withColumn(place, F.row_number().over(order)).where(F.col(place) == 1)
    named = named.select(*docs.columns)
    return named.unionByName(docs.where(F.col(doc_id).isNull())).select(*docs.columns)
