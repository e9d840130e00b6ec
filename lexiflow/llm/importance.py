"""Drawing documents that resemble a target text collection, by hashed word-run features."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.regular_sort import rank_highest
from lexiflow.llm.words import plain_words

RUN = 3


def feature_buckets(text: bytes | None, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The buckets of all runs of 1 to ``RUN`` words of a whole text, as (number of words, buckets) for each block of it.

    The bucket of a run is the CRC-32 of its words, joined by one space, modulo ``buckets``. The
    checksum of a longer run continues that of the shorter one, so no run is ever joined.
    """
    held: list[bytes] = []
    for words in plain_words(text):
        spaced = [b" " + w for w in held + words]
        sums = list(map(crc32, held + words))
        found = [sums[len(held):]]
        for size in range(2, RUN + 1):
            sums = list(map(crc32, spaced[size - 1:], sums))
            found.append(sums[max(0, len(held) - size + 1):])
        yield len(words), np.concatenate([np.array(f, dtype=np.int64) for f in found]) % buckets
        held = (held + words)[1 - RUN:]


def count_features(docs: DataFrame, text: str, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task adds up its own first."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for value in batch["text"]:
                for _, found in feature_buckets(value, buckets):
                    counts += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": some, "n": counts[some]})

    parts = docs.select(F.col(text).cast("binary").alias("text")).mapInPandas(count, "bucket long, n long")
    found = parts.groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in found:
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how much a feature of each bucket speaks for the target: 1000 times the logarithm of the ratio of its smoothed shares."""
    n, of, to = len(source), float(source.sum()), float(target.sum())
    return np.array([floor(1000 * log((t + 1.0) * (of + n) / ((s + 1.0) * (to + n))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def resample_documents(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
                       percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents without replacement, in proportion to how well they fit the target texts.

    Features are all runs of one to three words, hashed to ``buckets``. ``weight`` adds up the gains of
    a document's features. To that, ``score`` adds a random part that depends on ``seed`` and the id
    alone (Gumbel noise), so that taking the highest scores is a weighted draw that every
    run repeats. Only documents of at least ``least_words`` words take part.

    Returns one row per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (1 for the
    highest score, ties by smaller id; null for documents not drawn). Null and blank texts have
    no features, weight 0, and are never drawn. Rows without an id share one random part
    and come first among ties. Repeated rows count and are drawn each. Without target texts, or
    without documents, all still holds.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(count_features(docs, text, buckets), count_features(target, target_text, buckets)))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for value in batch:
                words = features = weight = 0
                for n, found in feature_buckets(value, buckets):
                    words, features, weight = words + n, features + len(found), weight + int(gains.value[found].sum())
                rows.append((words, features, weight))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    key = F.col(doc_id).cast("long")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / F.lit(float(1 << 32)))))
    weighed = docs.select(key.alias("doc_id"), weigh(F.col(text).cast("binary")).alias("found"), noise.alias("noise"))
    scored = weighed.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("place"), "found.*",
                            (F.col("found.weight") + F.col("noise")).alias("score"))
    ranked = rank_highest(scored, "score", "place", F.col("n_words") >= least_words, percent)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
