"""Joins of very long tables to lookups, balanced when a few keys carry a large share of the rows.

A corpus is heavy-tailed: one reading (or one document) can hold a third of
all lines. Joining lines to per-reading results on the reading key would send
all those lines to one task. ``join_split_hot`` finds the heaviest keys with a
partial aggregate and a bounded top-k, joins their rows map-side against a
broadcast of the (small) matching lookup rows, and shuffles only the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.session import BROADCAST_BYTES, held_bytes, materialize

DEFAULT_MAX_HOT_KEYS = 1000


def hot_keys(big: DataFrame, keys: list[str], max_hot: int = DEFAULT_MAX_HOT_KEYS) -> DataFrame:
    """The ``max_hot`` most frequent keys of ``big`` that occur more than once.

    The count per key is a partial (map-side combined) aggregate and the
    result has at most ``max_hot`` rows, so it can always be broadcast. Keys
    of equal count are taken in key order, so every run picks the same ones.
    """
    counts = big.filter(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") > 1).orderBy(F.col("_n").desc(), *keys).limit(max_hot).select(*keys)


def join_split_hot(big: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left",
                   max_hot: int = DEFAULT_MAX_HOT_KEYS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``big.join(lookup, keys, how)`` with hot keys joined map-side.

    Rows of ``big`` with a hot key meet a broadcast of the lookup rows for those keys (at most
    ``max_hot`` keys and ``max_bytes``, as measured); all other rows take an ordinary shuffle join. Should
    even the rows of the hot keys be too large, all take that join, which adaptive execution splits. The
    hot keys are chosen and stored once, so both sides of the split agree on them. Rows with a null
    key match nothing and go round the join. ``how`` is ``left``, ``inner`` or ``left_semi``.
    """
    hot = materialize(hot_keys(big, keys, max_hot))
    hot_lookup = lookup.join(F.broadcast(hot), keys, "left_semi")
    if held_bytes(hot_lookup) > max_bytes:
        hot, hot_lookup = hot.limit(0), hot_lookup.limit(0)
    keyed = F.col(keys[0]).isNotNull()
    marked = big.filter(keyed).join(F.broadcast(hot.withColumn("_hot", F.lit(True))), keys, "left")
    hot_part = marked.filter(F.col("_hot").isNotNull()).drop("_hot").join(F.broadcast(hot_lookup), keys, how)
    joined = hot_part.unionByName(_lookup_join(marked.filter(F.col("_hot").isNull()).drop("_hot"), lookup, keys, how))
    return joined.unionByName(big.filter(~keyed), allowMissingColumns=True) if how == "left" else joined


def lookup_join(big: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner",
                max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Join a large probe table to a lookup table without ever broadcasting the probes.

    Probe tables are exploded from small inputs, so their size estimates are far too low and
    the planner could pick them as the broadcast side. The lookup is broadcast when its values, as
    measured, take at most ``max_bytes``. A larger one is merged on the join keys, and the rows
    of the keys that are probed most often are split off, so that no task gets them all.
    """
    if held_bytes(lookup) <= max_bytes:
        return big.join(F.broadcast(lookup), on, how)
    return join_split_hot(big, lookup, [on] if isinstance(on, str) else on, how, max_bytes=max_bytes)


def _lookup_join(big: DataFrame, lookup: DataFrame, keys: list[str], how: str) -> DataFrame:
    small = held_bytes(lookup) <= BROADCAST_BYTES
    return big.join(F.broadcast(lookup), keys, how) if small else big.hint("merge").join(lookup, keys, how)
