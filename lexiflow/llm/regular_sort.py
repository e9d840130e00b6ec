"""Exact ranks by parallel sorting with regular sampling."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.session import materialize

PLACE = (1 << 33) - 1
MOST_SEGMENTS = 2000


def _before(splitters: pd.DataFrame, score: Column | str, key: Column | str, row: Column | str) -> Column:
    """Column function: how many splitters come before each row, by falling score and rising key and row."""

    @F.pandas_udf("int")
    def segment(scores: pd.Series, keys: pd.Series, rows: pd.Series) -> pd.Series:
        cuts = len(splitters)
        both = [np.r_[splitters[name], values.to_numpy()] for name, values in (("row", rows), ("key", keys), ("score", -scores))]
        order = np.lexsort(both)
        passed = np.cumsum(order < cuts)
        found = np.empty(len(order), dtype=np.int32)
        found[order] = passed
        return pd.Series(found[cuts:])

    return segment(score, key, row)


def rank_highest(rows: DataFrame, score: str, key: str, eligible: Column, percent: int, rank: str = "rank") -> DataFrame:
    """Rank the ``percent`` of the eligible rows with the highest scores; all others get a null ``rank``.

    Ranks are 1, 2, 3 and so on, by falling ``score`` and rising ``key``, both whole numbers that are
    not null; rows equal in both take any order. Their number is that share of the eligible
    rows, rounded down.

    Every partition sorts its own rows, and rows at equal distances in these runs are the
    sample. Splitters at equal distances in the sorted sample then cut the order into
    segments that cannot differ much in size, however the scores are spread. Only the
    segments that hold ranks are exchanged and sorted, each in a task of its own, and the number of
    rows in the segments before gives every row its rank. The driver sees the sample
    and one count a segment; both are bounded by the square of the number of segments.
    """
    spark = rows.sparkSession
    segments = min(MOST_SEGMENTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    own = "sort_row"
    while any(c.startswith(own) for c in rows.columns):
        own += "_"
    code = own + "_segment"
    stored = materialize(rows.withColumn(own, F.monotonically_increasing_id()))
    chosen = stored.where(F.coalesce(eligible, F.lit(False)))
    total = chosen.count()
    wanted = total * percent // 100
    if not wanted:
        return stored.drop(own).withColumn(rank, F.lit(None).cast("long"))
    order = [F.desc(score), F.asc(key), F.asc(own)]
    runs = chosen.select((-F.col(score)).alias("score"), F.col(key).alias("key"), F.col(own).alias("row")).coalesce(segments) \
        .sortWithinPartitions("score", "key", "row")
    distance = max(1, total // (segments * segments))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(PLACE))
    sample = runs.withColumn("place", place).where(F.col("place") % distance == distance // 2).drop("place").toPandas()
    sample = sample.sort_values(["score", "key", "row"], ignore_index=True)
    cuts = np.unique(np.arange(1, segments) * len(sample) // segments)
    splitters = sample.iloc[cuts] if len(sample) else sample
    coded = materialize(stored.withColumn(code, F.when(F.coalesce(eligible, F.lit(False)), _before(splitters, score, key, own))))
    sizes = dict(coded.where(F.col(code).isNotNull()).groupBy(code).count().collect())
    before, ahead = [], 0
    while ahead < wanted:
        before.append(ahead)
        ahead += sizes.get(len(before) - 1, 0)
    held = F.col(code) < len(before)
    offset = F.element_at(F.array(*[F.lit(n).cast("long") for n in before]), F.col(code) + 1)
    ranked = coded.where(held).repartitionById(len(before), code).sortWithinPartitions(*order) \
        .withColumn(rank, offset + place + 1).withColumn(rank, F.when(F.col(rank) <= wanted, F.col(rank)))
    others = coded.where(~F.coalesce(held, F.lit(False))).withColumn(rank, F.lit(None).cast("long"))
    return ranked.unionByName(others).drop(own, code)
