"""Linking rows that share a key, and the connected components of those links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.session import materialize

CELL = ["low", "high"]


def shared_cells(rows: DataFrame, key: list[str], spread: str, block: int = 1024) -> DataFrame:
    """Deal the rows of every key held by two or more rows into cells of bounded size.

    A key with n rows is cut into ceil(n / block) parts by the hash of ``spread``, and
    every pair of parts becomes one cell, named by ``key``, ``low`` and ``high``. Any two
    rows of a key meet in some cell, and no cell holds much more than ``2 * block`` rows,
    however common the key is. ``part`` tells on which side of a cell a row stands. Keys
    of a single row are left out, since they link nothing.
    """
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")
    parts = F.ceil(F.col("n_rows") / block).cast("int")
    return (rows.join(counts, key)
            .withColumn("part", F.pmod(F.xxhash64(spread), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("low", F.least("part", "other"))
            .withColumn("high", F.greatest("part", "other"))
            .drop("n_rows", "other"))


def by_cell(cells: DataFrame, key: list[str]) -> DataFrame:
    """Bring the rows of each cell together, one cell after the other in every partition."""
    n = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cells.repartition(n, *key, *CELL).sortWithinPartitions(*key, *CELL)


def whole_cells(batches: Iterable[pa.RecordBatch], key: list[str], rows: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut sorted batches into tables of whole cells with about ``rows`` rows or one larger cell.

    Yields each table with the number of the cell that every row belongs to.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        starts = _cell_starts(held, key)
        begin = 0
        for start, following in zip(starts, starts[1:], strict=False):
            if following - begin > rows and start > begin:
                yield _numbered(held.slice(begin, start - begin), key)
                begin = start
        if starts[-1] > begin and len(held) - begin > rows:
            yield _numbered(held.slice(begin, starts[-1] - begin), key)
            begin = starts[-1]
        held = held.slice(begin).combine_chunks()
    if held is not None and len(held):
        yield _numbered(held, key)


def _cell_starts(table: pa.Table, key: list[str]) -> list[int]:
    if not len(table):
        return [0]
    differs = np.zeros(len(table) - 1, dtype=bool)
    for name in [*key, *CELL]:
        column = table.column(name).to_numpy()
        differs |= column[1:] != column[:-1]
    return [0, *(np.flatnonzero(differs) + 1).tolist()]


def _numbered(table: pa.Table, key: list[str]) -> tuple[pa.Table, np.ndarray]:
    starts = np.zeros(len(table), dtype=np.int64)
    starts[_cell_starts(table, key)[1:]] = 1
    return table, np.cumsum(starts)


def smallest_linked(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For every position, the smallest of ``ids`` that links lead to.

    ``left`` must be sorted and hold every position, each at least linked to itself.
    """
    starts = np.flatnonzero(np.r_[True, left[1:] != left[:-1]])
    labels = ids
    while True:
        lower = np.minimum.reduceat(labels[right], starts)
        if np.array_equal(lower, labels):
            return labels
        labels = lower


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Components of an undirected graph given as rows (node, other) of comparable ids.

    Returns (node, component) for every node that is not the smallest of its component;
    ``component`` is that smallest node. Each round links neighbours to the smallest one
    around them, first among larger and then among smaller ones, so long chains shrink
    fast. Rounds end when the links no longer change. No node's neighbours are gathered:
    a hub with millions of links is a partial minimum and a join that can be split.
    """
    edges = materialize(links.where("node <> other").select(F.greatest("node", "other").alias("node"),
                                                            F.least("node", "other").alias("other")).distinct())
    seen = _digest(edges)
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        lowest = both.groupBy("node").agg(F.min("other").alias("lowest"))
        larger = (both.where("other > node").join(lowest, "node")
                  .select(F.col("other").alias("node"), F.least("node", "lowest").alias("other")).distinct())
        lowest = larger.groupBy("node").agg(F.min("other").alias("lowest"))
        smaller = (larger.join(lowest, "node").where("other <> lowest")
                   .select(F.col("other").alias("node"), F.col("lowest").alias("other")))
        edges = materialize(smaller.unionByName(lowest.withColumnRenamed("lowest", "other")).distinct())
        if (now := _digest(edges)) == seen:
            return edges.withColumnRenamed("other", "component")
        seen = now
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def _digest(edges: DataFrame) -> tuple:
    hashed = F.xxhash64("node", "other").cast("decimal(20,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(hashed)).first())
