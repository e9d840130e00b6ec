"""The best documents for each of many queries, by exact search with two trees."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.llm.blocks import in_blocks
from lexiflow.llm.words import plain_words

#: Characters of queries searched for at a time, and cells of the table of terms that a task holds for documents.
QUERY_CHARS = 1 << 17
CELLS = 1 << 22
LEAF_ITEMS, LEAF_DOCS = 8, 16
NO_ID = -(1 << 63)


@dataclass
class Node:
    """Rows [first, end) of a tree's order. ``children`` is empty in a leaf."""

    first: int
    end: int
    children: list[Node] = field(default_factory=list)
    terms: np.ndarray | None = None
    weights: np.ndarray | None = None
    most: np.ndarray | None = None


def grow(holds: np.ndarray, leaf: int) -> tuple[np.ndarray, Node]:
    """Halve rows again and again by whether they hold a term that about half of them do.

    ``holds`` tells the terms of each row. Returns the order of the rows and the root; rows that
    share terms end up in the same nodes.
    """
    order = np.arange(len(holds))
    root = Node(0, len(holds))
    open_nodes = [root]
    while open_nodes:
        node = open_nodes.pop()
        size = node.end - node.first
        if size <= leaf:
            continue
        rows = order[node.first:node.end]
        counts = holds[rows].sum(axis=0)
        has = holds[rows, np.abs(counts - size / 2).argmin()]
        middle = size - int(has.sum())
        if 0 < middle < size:
            order[node.first:node.end] = np.r_[rows[~has], rows[has]]
        else:
            middle = size // 2
        node.children = [Node(node.first, node.first + middle), Node(node.first + middle, node.end)]
        open_nodes += node.children
    return order, root


class QueryTree:
    """Queries over a common list of terms, in a tree whose nodes hold the largest weight of each term below them."""

    def __init__(self, queries: list[tuple[object, set[bytes]]], weights: dict[bytes, int]):
        self.column = {term: i for i, term in enumerate(sorted(weights))}
        weight = np.array([weights[t] for t in self.column], dtype=np.float64)
        holds = np.zeros((len(queries), len(self.column)), dtype=bool)
        for row, (_, terms) in zip(holds, queries, strict=True):
            row[[self.column[t] for t in terms]] = True
        order, self.root = grow(holds, LEAF_ITEMS)
        self.names = [queries[i][0] for i in order]
        open_nodes = [self.root]
        while open_nodes:
            node = open_nodes.pop()
            rows = holds[order[node.first:node.end]]
            node.terms = np.flatnonzero(rows.any(axis=0))
            node.weights = weight[node.terms]
            if not node.children:
                node.most = rows[:, node.terms].T * node.weights[:, None]
            open_nodes += node.children


class Best:
    """The ``k`` highest scores of each query so far, with their documents; ties go to smaller ids."""

    def __init__(self, queries: int, k: int):
        self.scores = np.zeros((queries, k))
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, first: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of some documents (rows) for the queries from ``first`` on (columns)."""
        weakest = self.scores[first:first + scores.shape[1], -1]
        for n in np.flatnonzero((scores.max(axis=0) >= weakest) & (scores.max(axis=0) > 0)):
            good = scores[:, n] >= max(weakest[n], 1)
            both = np.r_[self.scores[first + n], scores[good, n]], np.r_[self.ids[first + n], ids[good]]
            kept = np.lexsort((both[1], -both[0]))[:self.scores.shape[1]]
            self.scores[first + n], self.ids[first + n] = both[0][kept], both[1][kept]


def search(queries: QueryTree, ids: np.ndarray, table: np.ndarray, best: Best) -> None:
    """Score documents against all queries, but for pairs of nodes that cannot change ``best``.

    ``table`` has what each term contributes to each document. The largest contributions below a node
    of documents, times the largest weights below a node of queries, bound every score of
    the two. If that is under the weakest of the best scores of all these queries, none of the
    pairs is looked at. All numbers are whole and below 2 ** 53, so sums of doubles are exact.
    """
    if not len(ids) or not queries.names:
        return
    order, root = grow(table > 0, LEAF_DOCS)
    ids, table = ids[order], table[order]

    def bound(query: Node, docs: Node) -> float:
        if docs.most is None:
            docs.most = table[docs.first:docs.end].max(axis=0)
        return float(docs.most[query.terms] @ query.weights)

    pairs = [(bound(queries.root, root), queries.root, root)]
    while pairs:
        most, query, docs = pairs.pop()
        if most <= 0 or most < best.scores[query.first:query.end, -1].min():
            continue
        if not query.children and not docs.children:
            best.add(query.first, ids[docs.first:docs.end], table[docs.first:docs.end, query.terms] @ query.most)
        elif query.children and (not docs.children or query.end - query.first > LEAF_ITEMS * (docs.end - docs.first) // LEAF_DOCS):
            pairs += sorted(((bound(q, docs), q, docs) for q in query.children), key=lambda p: p[0])
        else:
            pairs += sorted(((bound(query, d), query, d) for d in docs.children), key=lambda p: p[0])


def count_terms(docs: DataFrame, terms: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Over all texts: how many have a term, how many terms they have, and how many hold each of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = length = 0
        holding: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                n, seen = 0, set()
                for words in plain_words(text):
                    n += len(words)
                    seen |= shared.value.intersection(words)
                texts, length = texts + (n > 0), length + n
                holding.update(seen)
        yield pd.DataFrame({"term": [None, b"", *holding], "n": [texts, length, *holding.values()]})

    found = docs.select("text").mapInPandas(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counts = {None if term is None else bytes(term): n for term, n in found}
    return counts.pop(None, 0), counts.pop(b"", 0), counts


def _search_block(docs: DataFrame, queries: list[tuple[object, set[bytes]]], k: int) -> DataFrame:
    """The best documents of every partition for each query of one block: (item, doc_id, score)."""
    queries = [(item, own) for item, own in queries if own]
    terms = {t for _, own in queries for t in own}
    texts, length, holding = count_terms(docs, terms)
    weights = {t: floor(1000 * log((2 * texts + 2) / (2 * holding.get(t, 0) + 1))) for t in terms}
    shared = docs.sparkSession.sparkContext.broadcast(QueryTree(queries, weights))

    def find(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = shared.value
        best = Best(len(tree.names), k)
        rows = max(LEAF_DOCS, CELLS // max(1, len(tree.column)))
        table, ids = np.zeros((rows, len(tree.column))), []
        for batch in batches:
            for key, text in zip(batch["doc_id"], batch["text"], strict=True):
                n, own = 0, Counter()
                for words in plain_words(text):
                    n += len(words)
                    own.update(w for w in words if w in tree.column)
                if not own:
                    continue
                size = 8 * (10 + 90 * n * texts // length)
                table[len(ids), [tree.column[t] for t in own]] = [1_000_000_000 * tf // (1000 * tf + size) for tf in own.values()]
                ids.append(key)
                if len(ids) == rows:
                    search(tree, np.array(ids, dtype=np.int64), table, best)
                    table[:], ids = 0, []
        search(tree, np.array(ids, dtype=np.int64), table[:len(ids)], best)
        query, place = np.nonzero(best.scores)
        yield pd.DataFrame({"item": pd.Series([str(tree.names[i]) for i in query], dtype=object), "doc_id": best.ids[query, place],
                            "score": best.scores[query, place].astype(np.int64)})

    return docs.mapInPandas(find, "item string, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", k: int = 10, query_chars: int = QUERY_CHARS) -> DataFrame:
    """The ``k`` documents that score highest for each item, by its terms' frequency in each and rarity over all documents.

    Scores follow BM25 in whole numbers: a term's weight falls with the number of documents that hold
    it, and its occurrences count less the more there are and the longer the document. Every
    task keeps the best of its own documents, so at most ``k`` rows an item leave it.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Only scores above 0 count, so an item
    may get fewer documents, or none if it is null or has no term. Equal scores are ranked by ascending
    id, rows without an id first; repeated rows of ``docs`` are ranked each. Rows of ``items`` that
    share an id are one item with the terms of all; those without an id are not searched for. Either
    table may be empty.
    """
    read = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    gathered = items.where(F.col(item_id).isNotNull()).groupBy(F.col(item_id).alias("item")).agg(
        F.array_join(F.array_sort(F.collect_set(item_text)), "\n").alias("text"))
    found = reduce(DataFrame.unionByName, (
        _search_block(read, [(item, {w for words in plain_words(t) for w in words}) for item, t in rows], k)
        for rows in in_blocks(gathered, "item", "text", query_chars)))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").cast(items.schema[item_id].dataType).alias("item_id"), "rank",
                         F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")
