"""Mixing document sources to target weights, with a limit on repetition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.session import checked_broadcast, global_row_number, materialize

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 1024
TURNS = 16


def word_count(text: str) -> Column:
    """Number of words of whole texts, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, source: str = "source", cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Rows (source, weight): the sources by code point, null last, get the weights of ``cycle`` in turn."""
    names = docs.select(F.col(source).alias("source")).distinct().withColumn("unnamed", F.col("source").isNull())
    ranked = global_row_number(names, [F.col("unnamed"), F.col("source")])
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return ranked.select("source", F.get(weights, F.pmod(F.col("seq") - 1, F.lit(len(cycle))).cast("int")).alias("weight"))


def water_level(sources: DataFrame, total: float) -> float:
    """The level at which sources filled by weight, each up to its ``cap``, hold ``total`` in all.

    Starts with every source below its cap. As long as some are above, they are set to
    their cap and what they lose is shared among the others by weight. Each round reads
    two sums from the sources. If the caps hold less than ``total``, all are filled.
    """
    level, capped = 0.0, -1
    while True:
        above = F.lit(capped >= 0) & (F.col("weight") * level >= F.col("cap"))
        fixed, open_weight, n = sources.agg(
            F.coalesce(F.sum(F.when(above, F.col("cap"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(above, 1))).first()
        if n == capped or open_weight <= 0:
            return level if open_weight > 0 else float("inf")
        level, capped = (total - fixed) / open_weight, n


def plan_mixture(sized: DataFrame, weights: DataFrame, max_repeats: int = 3) -> DataFrame:
    """How often each source is repeated so that sources share the words of all by weight.

    ``sized`` has (source, slot, size) for every document, ``weights`` (source, weight) for
    every source. Returns (source, source_size, target, whole, turn, cut): all documents of the
    source are taken ``whole`` times, and those in the ``cut`` slots from ``turn`` on once more.
    Slots come from a seeded hash and stand in a circle, so the extra ones are a fixed
    random part. Of ``TURNS`` places to start from, the one whose words come nearest to what
    is missing is taken. Only sums of at most ``SLOTS`` slots a source are ordered, never
    documents.
    """
    slots = sized.groupBy("source", "slot").agg(F.sum("size").alias("size"))
    sizes = slots.groupBy("source").agg(F.sum("size").alias("source_size")).alias("s")
    sources = materialize(
        sizes.join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
        .select("s.source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"),
                (F.col("source_size") * F.lit(float(max_repeats))).alias("cap")))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = water_level(sources, float(total))
    target = F.when(F.col("weight") > 0, F.least("cap", F.col("weight") * F.lit(level))).otherwise(F.lit(0.0))
    rate = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(F.lit(0.0))
    planned = (sources.withColumn("target", target).withColumn("rate", rate)
               .withColumn("whole", F.floor("rate").cast("int"))
               .withColumn("missing", (F.col("rate") - F.col("whole")) * F.col("source_size")))
    turned = slots.select("source", "slot", "size", F.explode(F.sequence(
        F.lit(0), F.lit(SLOTS - 1), F.lit(SLOTS // TURNS))).alias("turn")).withColumn("place", _place())
    reached = F.sum("size").over(Window.partitionBy("source", "turn").orderBy("place"))
    sums = turned.select("source", "turn", (F.col("place") + 1).alias("cut"), reached.alias("reached")).alias("m")
    off = F.abs(F.col("reached") - F.col("missing"))
    nearest = F.min(F.when(off < F.col("missing"), F.struct(off.alias("off"), "turn", "cut")))
    return (planned.alias("p").join(sums, F.col("p.source").eqNullSafe(F.col("m.source")))
            .groupBy("p.source", "source_size", "target", "whole").agg(nearest.alias("best"))
            .select("source", "source_size", "target", "whole", F.coalesce("best.turn", F.lit(0)).alias("turn"),
                    F.coalesce("best.cut", F.lit(0)).alias("cut")))


def mix_sources(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", max_repeats: int = 3, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Measure ``docs`` and plan how often each of them goes into the mixture.

    Returns two tables. The first has one row per input row: ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target`` (words its source should bring), ``copies`` and
    ``taken`` (words it brings). The second is the plan by source, for ``repeat_documents``.
    Null texts have size 0, null sources are a source of their own, sources without a weight
    bring nothing. No document is taken more than ``max_repeats`` times. Reruns agree.
    """
    sized = materialize(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                                    _slot(doc_id, seed).alias("slot"), word_count(text).alias("size")))
    plan = materialize(plan_mixture(sized, weights, max_repeats))
    mixed = (sized.alias("d").join(checked_broadcast(plan).alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
             .withColumn("copies", _copies()))
    return mixed.select("doc_id", "d.source", "size", "source_size", "target", "copies",
                        (F.col("size") * F.col("copies")).alias("taken")), plan


def repeat_documents(docs: DataFrame, plan: DataFrame, doc_id: str = "doc_id", source: str = "source",
                     seed: int = 17) -> DataFrame:
    """Every document as many times as the plan of its source says, with its own columns only."""
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                      F.col(source).alias("source"), _slot(doc_id, seed).alias("slot")).alias("d")
    found = own.join(checked_broadcast(plan).alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    return found.select("row", F.explode(F.array_repeat(F.lit(0), _copies()))).select("row.*")


def _slot(doc_id: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.col(doc_id), F.lit(seed)), F.lit(SLOTS)).cast("int")


def _place() -> Column:
    return F.pmod(F.col("slot") - F.col("turn"), F.lit(SLOTS))


def _copies() -> Column:
    return F.col("whole") + (_place() < F.col("cut")).cast("int")
