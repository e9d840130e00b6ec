"""Near-duplicate vectors, found through random directions that lie close to both."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.graph import by_cell, connected_components, shared_cells, smallest_linked, whole_cells
from lexiflow.session import materialize

SEED = 11


def unit(vector: np.ndarray | None) -> np.ndarray | None:
    """The vector at length 1 in double precision; None if it is null, zero or not finite throughout."""
    if vector is None or not len(vector):
        return None
    values = np.array([np.nan if x is None else x for x in vector], dtype=np.float64)
    largest = np.abs(values).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    values = values / largest
    return values / np.sqrt(values @ values)


@cache
def codebooks(half: int, codewords: int) -> np.ndarray:
    """Two sets of random directions of ``half`` dimensions; any pair of them is one filter direction."""
    n = min(codewords, 4 ** min(half, 15))
    words = np.random.default_rng(SEED + half).normal(size=(2, n, half))
    return words / np.linalg.norm(words, axis=2, keepdims=True) / np.sqrt(2)


def nearest_filters(vector: np.ndarray, codewords: int, slack: float) -> np.ndarray:
    """Numbers of all filter directions whose cap holds the vector.

    Filters are the codewords of the first half joined with those of the second. The cap of
    a vector reaches from its nearest filter down by ``slack``. Only codewords that can still
    reach it are combined, so the ``codewords`` squared filters are never listed.
    """
    half = -(-len(vector) // 2)
    books = codebooks(half, codewords)
    first, second = (book @ part for book, part in zip(books, np.resize(np.r_[vector, 0.0], 2 * half).reshape(2, half), strict=True))
    least = first.max() + second.max() - slack
    i, j = np.flatnonzero(first >= least - second.max()), np.flatnonzero(second >= least - first.max())
    a, b = np.nonzero(first[i][:, None] + second[j][None, :] >= least)
    return np.sort(i[a] * len(books[1]) + j[b])


def cap_width(dimensions: int) -> float:
    """How far below its nearest filter the cap of a vector reaches.

    The products of a vector and random directions lie the closer together, the more dimensions it has. A cap
    that narrows with their root keeps about as many filters, and as many of the true pairs.
    """
    return 0.32 / np.sqrt(dimensions)


def filter_codewords(rows: int) -> int:
    """Codewords for a number of vectors: a power of two, such that no more than about 64 vectors come to each filter's row."""
    return max(1024, 1 << int(np.ceil(np.log2(max(1, rows / 64)) / 2)))


def embedding_components(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                         least: float = 0.98, codewords: int | None = None, slack: float | None = None) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``, and group what links connect.

    Equal vectors of a label are one node with a number of copies. Nodes that lie in the cap of the
    same filter meet, in cells of bounded size, and their cosine is computed in double
    precision. A pair counts only under the first filter that both share. ``codewords`` grow with the
    number of vectors and ``slack`` falls with their dimensions, unless given. With these
    defaults, no pair in 20,000 at a cosine of exactly 0.98 shared no filter; a larger
    ``slack`` finds more at more cost, and is needed for a smaller ``least``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (whether that is its own). Rows with a
    null label or id, and vectors that are null, empty, zero or hold null or non-finite
    numbers, link with nothing. Vectors of different lengths never link. An id names one vector only; a row that repeats
    it counts as another vector in ``n_links``. An empty table gives an empty result.
    """

    @F.pandas_udf("binary")
    def content(values: pd.Series) -> pd.Series:
        return pd.Series([None if unit(v) is None else sha256(np.asarray(v, np.float64) + 0.0).digest() for v in values])

    @F.pandas_udf("array<long>")
    def filters(values: pd.Series) -> pd.Series:
        return pd.Series([nearest_filters(unit(v), words, cap_width(len(v)) if slack is None else slack) for v in values])

    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"),
                          F.col(embedding).cast("array<double>").alias("embedding"))
    marked = materialize(rows.select("vec_id", "label", content("embedding").alias("content")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("content").isNotNull()
    nodes = marked.where(usable).groupBy("label", "content").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    nodes = materialize(nodes)
    words = codewords or filter_codewords(nodes.count())
    own = (rows.join(nodes, (F.col("vec_id") == F.col("node")) & rows["label"].eqNullSafe(nodes["label"])).dropDuplicates(["node"])
           .select("node", rows["label"], "copies", "embedding", F.size("embedding").alias("size")))
    coded = materialize(own.withColumn("filters", filters("embedding")))
    key = ["class", "size", "filter"]
    met = coded.select("node", F.xxhash64("label").alias("class"), "size", F.explode("filters").alias("filter"))
    cells = shared_cells(met, key, "node").join(coded.select("node", "label", "copies", "embedding", "filters"), "node")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cell in whole_cells(batches, key, 256):
            yield _count_links(table, cell, least)

    found = materialize(by_cell(cells, key).mapInArrow(compare, "node long, other long, n_links long"))
    joined = connected_components(found.select("node", "other"))
    counts = found.groupBy("node").agg(F.sum("n_links").alias("others"))
    result = (nodes.join(counts, "node", "left").join(joined, "node", "left")
              .select("label", "content", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    linked = marked.where(usable).join(result, ["label", "content"]).select("vec_id", "n_links", "component_id")
    alone = marked.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _count_links(table: pa.Table, cell: np.ndarray, least: float) -> pa.RecordBatch:
    """For each row of some cells: how many vectors it links with here, and the smallest id it leads to."""
    column = {name: table.column(name).combine_chunks() for name in table.column_names}
    nodes, copies = column["node"].to_numpy(), column["copies"].to_numpy()
    part, across = column["part"].to_numpy(), column["low"].to_numpy() != column["high"].to_numpy()
    own, sizes = column["filter"].to_numpy(), column["size"].to_numpy()
    values = np.zeros((len(nodes), sizes.max(initial=0)))
    for i, vector in enumerate(column["embedding"]):
        values[i, :sizes[i]] = unit(vector.values.to_numpy())
    label = column["label"].dictionary_encode().indices.to_numpy()
    near = (values @ values.T >= least) & (label[:, None] == label) & (cell[:, None] == cell) & (~across[:, None] | (part[:, None] != part))
    i, j = np.nonzero(np.triu(near, 1))
    lengths = np.diff(column["filters"].offsets.to_numpy())
    earlier = np.arange(-len(nodes), 0)[:, None].repeat(lengths.max(initial=1), axis=1)
    earlier[np.arange(earlier.shape[1]) < lengths[:, None]] = column["filters"].flatten().to_numpy()
    earlier = np.where(earlier < own[:, None], earlier, np.arange(-len(nodes), 0)[:, None])
    step = max(1, (1 << 23) // earlier.shape[1] ** 2)
    first = [~(earlier[i[k:k + step], :, None] == earlier[j[k:k + step], None, :]).any(axis=(1, 2)) for k in range(0, len(i), step)]
    first = np.concatenate([*first, np.zeros(0, dtype=bool)])
    i, j = i[first], j[first]
    linked = np.eye(len(nodes), dtype=bool)
    linked[i, j] = linked[j, i] = True
    others = np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
    lowest = smallest_linked(nodes, *np.nonzero(linked))
    some = others > 0
    return pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(lowest[some]), pa.array(others[some].astype(np.int64))],
                                      ["node", "other", "n_links"])
