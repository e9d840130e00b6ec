"""Bounded, repeatable samples for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DRAWS = 1 << 30


def draw(key: Column | str, seed: int) -> Column:
    """A repeatable number from 0 up to 1 for each value of ``key``."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(DRAWS)) / F.lit(float(DRAWS))


def sample_per_class(rows: DataFrame, label: str, key: str, per_class: int, max_classes: int, seed: int) -> DataFrame:
    """About ``per_class`` rows of each of the ``max_classes`` most frequent values of ``label``.

    Rows are taken by the hash of ``key``, so the sample is the same on every run. Its size
    is bounded by the two parameters, whatever the size of ``rows``.
    """
    counts = (rows.where(F.col(label).isNotNull()).groupBy(label).count()
              .orderBy(F.desc("count"), label).limit(max_classes).collect())
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, per_class / r["count"]))])
    return rows.where(draw(key, seed) < share[F.col(label)]).limit(2 * per_class * max_classes)
