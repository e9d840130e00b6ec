"""Nearest known lemmas of lemmas that the lexicon lacks, to tell misspellings from new words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.functions.cg import bind
from lexiflow.operators.corpus import fan_out_partitions
from lexiflow.operators.skew import lookup_join
from lexiflow.plans.reports import known_lemmas, lemma_frequency
from lexiflow.session import materialize

MAX_EDITS = 2
PIECES = MAX_EDITS + 1
LONG = 24


def _shorter_forms(text: Column) -> Column:
    """Hashes of ``text`` and of all that is left of it without any one or two characters."""
    def without_one(t):
        return F.when(t != "", F.transform(F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(
            F.substr(t, F.lit(1), i - 1), F.substr(t, i + 1)))).otherwise(F.array(F.lit("")))

    forms = bind(without_one(text), lambda once: F.concat(F.array(text), once, F.flatten(F.transform(once, without_one))))
    return F.array_distinct(F.transform(forms, lambda form: F.xxhash64(form)))


def _piece_bounds(size: Column, place: Column) -> tuple[Column, Column]:
    """Start (from 0) and length of one of the ``PIECES`` nearly equal pieces of a text of ``size`` characters."""
    start = F.floor(place * size / PIECES).cast("int")
    return start, F.floor((place + 1) * size / PIECES).cast("int") - start


def spelling_suggestions(lines: DataFrame, index: DataFrame) -> DataFrame:
    """For each unknown lemma the nearest known one, at most two edits away: (lemma, n_readings, suggestion, distance).

    Two lemmas that near become equal when each loses at most two characters, so they are compared only where they
    share such a form; hardly any others do, however many lemmas there are. Known lemmas of more than ``LONG``
    characters have too many forms. Two edits leave at least one of three pieces of them whole, moved by at most two
    places, and pieces of that length are rare enough. The search misses none. Of several nearest
    lemmas the most frequent one wins, then the first by code point.
    """
    frequency = materialize(lemma_frequency(lines).select("lemma", "n_readings"))
    known = known_lemmas(index).filter(F.col("lemma") != "").select("lemma").distinct() \
        .join(frequency, "lemma", "left").fillna(0, ["n_readings"])
    # lemmas are few bytes and their forms many, so they are spread before these are listed
    known = materialize(known.repartition(fan_out_partitions(known), "lemma"))
    unknown = frequency.join(known, "lemma", "left_anti")
    unknown = materialize(unknown.repartition(fan_out_partitions(unknown), "lemma"))
    suggestions = known.select(F.col("lemma").alias("suggestion"), F.col("n_readings").alias("_uses"))
    near = sharing_a_form(unknown, suggestions.filter(F.length("suggestion") <= LONG)) \
        .unionByName(_sharing_a_piece(unknown, suggestions.filter(F.length("suggestion") > LONG))) \
        .withColumn("distance", F.levenshtein("lemma", "suggestion", MAX_EDITS).cast("long")) \
        .filter(F.col("distance") > 0)
    return near.groupBy("lemma", "n_readings").agg(
        F.min(F.struct("distance", (-F.col("_uses")).alias("rarity"), "suggestion")).alias("best")) \
        .select("lemma", "n_readings", "best.suggestion", "best.distance")


def sharing_a_form(unknown: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Unknown lemmas with each suggestion that equals them once both have lost up to two characters."""
    forms = suggestions.select("*", F.explode(_shorter_forms(F.col("suggestion"))).alias("form"))
    return unknown.filter(F.length("lemma") <= LONG + MAX_EDITS) \
        .select("*", F.explode(_shorter_forms(F.col("lemma"))).alias("form")).hint("merge").join(forms, "form").drop("form")


def _sharing_a_piece(unknown: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Unknown lemmas with each long suggestion of which they hold a piece near its place."""
    places = F.sequence(F.lit(0), F.lit(PIECES - 1))

    def own_piece(place):
        start, size = _piece_bounds(F.length("suggestion"), place)
        return F.struct(F.length("suggestion").alias("size"), place.alias("place"),
                        F.substr("suggestion", start + 1, size).alias("piece"))

    def possible_pieces(known_size, place):
        start, size = _piece_bounds(known_size, place)
        first, last = F.greatest(start - MAX_EDITS, F.lit(0)), F.least(start + MAX_EDITS, F.length("lemma") - size)
        return F.when(first <= last, F.transform(F.sequence(first, last), lambda at: F.struct(
            known_size.alias("size"), place.alias("place"), F.substr("lemma", at + 1, size).alias("piece"))))

    sizes = F.sequence(F.greatest(F.length("lemma") - MAX_EDITS, F.lit(LONG + 1)), F.length("lemma") + MAX_EDITS)
    probes = F.flatten(F.filter(F.flatten(F.transform(sizes, lambda size: F.transform(
        places, lambda place: possible_pieces(size, place)))), lambda found: found.isNotNull()))
    probes = unknown.filter(F.length("lemma") > LONG - MAX_EDITS).select(
        "lemma", "n_readings", F.explode(F.array_distinct(probes)).alias("k")).select("lemma", "n_readings", "k.*")
    pieces = suggestions.select("suggestion", "_uses", F.explode(F.transform(places, own_piece)).alias("k")) \
        .select("suggestion", "_uses", "k.*")
    return lookup_join(probes, pieces, ["size", "place", "piece"]).select("lemma", "n_readings", "suggestion", "_uses")
