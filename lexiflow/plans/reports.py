"""Editorial reports over the lexicon and the analysed corpus.

Each report is one aggregation plan: counts are partial aggregates (combined
map-side), and list-valued columns are only collected for the groups that
survive the report's filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.operators import corpus as CO
from lexiflow.operators import lexicon as LX
from lexiflow.sources.lexicon import Lexicon

LEMMA_OF_KEY = r'^"([^"]*)"'


def homograph_headwords(lex: Lexicon) -> DataFrame:
    """Headwords spelled identically by two or more published entries."""
    pub = LX.published_lexemes(lex).select(F.col("lex_lexeme").alias("kalaallisut"), "lex_id")
    counts = pub.groupBy("kalaallisut").agg(F.count(F.lit(1)).alias("n_entries")).filter("n_entries >= 2")
    ids = pub.join(counts.select("kalaallisut"), "kalaallisut", "left_semi") \
        .groupBy("kalaallisut").agg(F.array_sort(F.collect_list("lex_id")).alias("lex_ids"))
    return counts.join(ids, "kalaallisut").select("kalaallisut", F.col("n_entries").cast("long"), "lex_ids")


def untranslated_entries(lex: Lexicon) -> DataFrame:
    """Published entries lacking an English or a Danish translation."""
    targets = lex.lexemes.filter(F.col("lex_language").isin("eng", "dan")) \
        .select(F.col("lex_id").alias("lex_syn"), F.col("lex_language").alias("lang"))
    has = lex.links.select("lex_id", "lex_syn").join(targets, "lex_syn").groupBy("lex_id").agg(
        F.max(F.col("lang") == "eng").alias("has_eng"), F.max(F.col("lang") == "dan").alias("has_dan"))
    pub = LX.published_lexemes(lex).select("lex_id", "lex_lexeme").join(has, "lex_id", "left")
    missing_eng = ~F.coalesce(F.col("has_eng"), F.lit(False))
    missing_dan = ~F.coalesce(F.col("has_dan"), F.lit(False))
    return pub.filter(missing_eng | missing_dan).select(
        F.concat(F.lit("lex_"), F.col("lex_id").cast("string")).alias("id"),
        F.col("lex_lexeme").alias("kalaallisut"),
        missing_eng.alias("missing_english"), missing_dan.alias("missing_danish"))


def entries_per_domain(lex: Lexicon) -> DataFrame:
    """Published entries per subject domain, with one null row for entries without one."""
    pub = LX.attach_domain(LX.published_lexemes(lex).select("lex_id", "lex_register"), lex.domains)
    return pub.groupBy(F.col("domain.id").alias("domain_id")).agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.sum(F.when(F.col("is_unknown"), 1).otherwise(0)).cast("long").alias("n_unknown"))


def index_key_ambiguity(index: DataFrame) -> DataFrame:
    """Analysis index keys that lead to two or more lexemes."""
    per_pair = index.groupBy("key", "lex_id").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_pair.groupBy("key").agg(F.count(F.lit(1)).alias("n_lexemes"), F.sum("n").alias("n_rows"))
    amb = per_key.filter("n_lexemes >= 2")
    ids = per_pair.join(amb.select("key"), "key", "left_semi").groupBy("key") \
        .agg(F.array_sort(F.collect_list("lex_id")).alias("lex_ids"))
    return amb.join(ids, "key").select("key", F.col("n_lexemes").cast("long"), F.col("n_rows").cast("long"),
                                       "lex_ids")


def language_counts(lex: Lexicon) -> DataFrame:
    """Lexemes per language: total, hidden, published and used as translation targets."""
    hidden = LX.hidden_flag(lex.attrs)
    sources = lex.lexemes.select("lex_id")
    targets = lex.links.join(sources, "lex_id", "left_semi").select(F.col("lex_syn").alias("lex_id")).distinct() \
        .withColumn("is_target", F.lit(True))
    lx = lex.lexemes.select("lex_id", "lex_language").join(hidden, "lex_id", "left").join(targets, "lex_id", "left")
    is_hidden = F.coalesce(F.col("hidden"), F.lit(False))
    return lx.groupBy("lex_language").agg(
        F.count(F.lit(1)).alias("n_lexemes"),
        F.sum(F.when(is_hidden, 1).otherwise(0)).cast("long").alias("n_hidden"),
        F.sum(F.when((F.col("lex_language") == "kal") & ~is_hidden, 1).otherwise(0)).cast("long")
        .alias("n_published"),
        F.sum(F.when(F.col("is_target"), 1).otherwise(0)).cast("long").alias("n_targets"))


def hidden_lexeme_usage(lex: Lexicon, index: DataFrame) -> DataFrame:
    """Hidden lexemes still reachable through the analysis index or as translation targets."""
    hidden = lex.lexemes.select("lex_id", "lex_language", "lex_lexeme") \
        .join(LX.hidden_flag(lex.attrs).filter("hidden"), "lex_id").drop("hidden")
    keys = index.groupBy("lex_id").agg(F.count(F.lit(1)).alias("n_index_keys"))
    srcs = lex.links.select(F.col("lex_syn").alias("lex_id"), F.col("lex_id").alias("src")).distinct() \
        .groupBy("lex_id").agg(F.count(F.lit(1)).alias("n_sources"))
    out = hidden.join(keys, "lex_id", "left").join(srcs, "lex_id", "left").fillna(0, ["n_index_keys", "n_sources"])
    return out.filter((F.col("n_index_keys") > 0) | (F.col("n_sources") > 0)).select(
        "lex_id", "lex_language", "lex_lexeme", F.col("n_index_keys").cast("long"), F.col("n_sources").cast("long"))


def lemma_frequency(lines: DataFrame) -> DataFrame:
    """Readings and documents per corpus lemma."""
    lemmas = CO.reading_lemmas(lines)
    per_doc = lemmas.groupBy("lemma", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("lemma").agg(F.sum("n").cast("long").alias("n_readings"),
                                        F.count(F.lit(1)).alias("n_docs"))


def known_lemmas(index: DataFrame, include_derivations: bool = False, keep: list[str] | None = None) -> DataFrame:
    """(lemma, lex_id) for index keys that start with a quoted lemma, and the columns ``keep`` of the index."""
    keys = index if include_derivations else index.filter(F.col("origin") != "derivation")
    return keys.filter(F.col("key").rlike(LEMMA_OF_KEY)).select(
        F.regexp_extract("key", LEMMA_OF_KEY, 1).alias("lemma"), "lex_id", *(keep or []))


def unknown_lemmas(lines: DataFrame, index: DataFrame) -> DataFrame:
    """Corpus lemmas that no stored analysis covers, by frequency."""
    known = known_lemmas(index).select("lemma").distinct()
    return lemma_frequency(lines).join(known, "lemma", "left_anti")


def frequent_untranslated_lemmas(lines: DataFrame, lex: Lexicon, index: DataFrame, lang: str = "eng") -> DataFrame:
    """Known corpus lemmas none of whose lexemes has a translation into ``lang``."""
    lemma_lex = known_lemmas(index, include_derivations=True).distinct()
    targets = lex.lexemes.filter(F.col("lex_language") == lang).select(F.col("lex_id").alias("lex_syn"))
    translated = lex.links.select("lex_id", "lex_syn").join(targets, "lex_syn").select("lex_id").distinct() \
        .withColumn("translated", F.lit(True))
    per_lemma = lemma_lex.join(translated, "lex_id", "left").groupBy("lemma").agg(
        F.count(F.lit(1)).alias("n_lexemes"), F.max(F.coalesce("translated", F.lit(False))).alias("any_tr"))
    untranslated = per_lemma.filter(~F.col("any_tr")).select("lemma", "n_lexemes")
    return lemma_frequency(lines).join(untranslated, "lemma").select(
        "lemma", "n_readings", "n_docs", F.col("n_lexemes").cast("long"))
