"""Lexicon operators: attributes, translations, domains, entries, tag map, index, catalogues.

All of them are joins and aggregations over the base tables. Catalogue tables
(word classes, semantic classes, valence frames, domains) have a fixed size and
are broadcast after a size check; lexemes and links are shuffled on ``lex_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiflow import config as C
from lexiflow.functions import cg
from lexiflow.functions.text import LINE_BREAKS, WS, is_blank, rstrip_ws, rx, strip_ws
from lexiflow.session import checked_broadcast, global_row_number
from lexiflow.sources.lexicon import Lexicon

DOMAIN_STRUCT = "struct<id:string,code:string,english:string,danish:string,kalaallisut:string>"


# ---------------------------------------------------------------------------
# Attributes
# ---------------------------------------------------------------------------

def decode_attributes(lexemes: DataFrame, attrs: DataFrame) -> DataFrame:
    """One row per lexeme with its flag set decoded and its sandhi code named.

    A lexeme without an attribute row has flags 0 and no sandhi; attribute rows
    naming no lexeme are ignored. ``sandhi_invalid`` marks a row whose sandhi
    value lies outside 0..6.
    """
    a = attrs.select("lex_id", F.col("let_attrs").alias("_bits"), F.col("lex_sandhi").alias("_sandhi"),
                     F.lit(True).alias("_has_row"))
    joined = lexemes.select("lex_id").join(a, "lex_id", "left")
    bits = F.coalesce(F.col("_bits"), F.lit(0)).cast("long")
    sandhi_map = F.create_map(*[x for k, v in C.SANDHI_CODES.items() for x in (F.lit(k), F.lit(v))])
    cols = [F.col("lex_id"), bits.alias("attrs")]
    cols += [(bits.bitwiseAND(F.lit(bit)) != 0).alias(name) for name, bit in C.ATTR_FLAGS]
    cols += [
        F.element_at(sandhi_map, F.col("_sandhi")).alias("sandhi"),
        (F.col("_has_row").isNotNull() & ~F.coalesce(F.col("_sandhi").between(0, 6), F.lit(False)))
        .alias("sandhi_invalid"),
    ]
    return joined.select(cols)


def hidden_flag(attrs: DataFrame) -> DataFrame:
    """(lex_id, hidden) for lexemes that have an attribute row."""
    return attrs.select("lex_id", (F.col("let_attrs").bitwiseAND(F.lit(C.HIDDEN_BIT)) != 0).alias("hidden"))


# ---------------------------------------------------------------------------
# Translations
# ---------------------------------------------------------------------------

def ranked_translations(lex: Lexicon, langs=("eng", "dan")) -> DataFrame:
    """Preference-ordered, duplicate-free translation words per (lexeme, language).

    Links are followed one hop, to existing targets in ``langs``. Targets are
    ordered by (syn_order, target id); each spelling keeps its first position.
    Spellings are de-duplicated before grouping (a partial aggregate), so a
    lexeme with very many links only carries its distinct words to the group.
    """
    targets = lex.lexemes.filter(F.col("lex_language").isin(list(langs))) \
        .select(F.col("lex_id").alias("lex_syn"), F.col("lex_language").alias("lang"),
                F.col("lex_lexeme").alias("word"))
    pairs = lex.links.select("lex_id", "lex_syn", F.coalesce("syn_order", F.lit(255)).alias("syn_order")) \
        .join(targets, "lex_syn")
    per_word = pairs.groupBy("lex_id", "lang", "word").agg(
        F.min(F.struct("syn_order", "lex_syn")).alias("first"),
        F.count(F.lit(1)).alias("n"))
    grouped = per_word.groupBy("lex_id", "lang").agg(
        F.array_sort(F.collect_list(F.struct("first", "word"))).alias("_ranked"),
        F.sum("n").alias("n_targets"))
    return grouped.select("lex_id", "lang",
                          F.transform("_ranked", lambda x: x["word"]).alias("words"),
                          F.col("n_targets").cast("long"))


# ---------------------------------------------------------------------------
# Domains
# ---------------------------------------------------------------------------

def domain_struct(prefix: str = "") -> F.Column:
    return F.struct(
        F.concat(F.lit("dom_"), F.col(prefix + "dom_id").cast("string")).alias("id"),
        F.col(prefix + "dom_code").alias("code"),
        F.col(prefix + "dom_eng").alias("english"),
        F.col(prefix + "dom_dan").alias("danish"),
        F.col(prefix + "dom_kal").alias("kalaallisut"),
    )


def attach_domain(df: DataFrame, domains: DataFrame) -> DataFrame:
    """Add ``register``, ``domain`` and ``is_unknown`` to rows carrying ``lex_register``.

    Registers '0', 'nnn' and '' mean no domain. Other registers must equal the
    decimal text of a domain id ('012' does not match 12); a miss gives a null
    domain and ``is_unknown``. The domain catalogue is broadcast after a size check.
    """
    dom = checked_broadcast(domains.select(
        F.col("dom_id").cast("string").alias("_dom_key"), domain_struct().alias("_domain")))
    reg = df.withColumn("register", F.coalesce("lex_register", F.lit("nnn")))
    sentinel = F.col("register").isin(*C.NO_DOMAIN_REGISTERS)
    joined = reg.join(dom, (F.col("register") == F.col("_dom_key")) & ~sentinel, "left")
    return joined.withColumn("domain", F.col("_domain")) \
        .withColumn("is_unknown", ~sentinel & F.col("_dom_key").isNull()) \
        .drop("_dom_key", "_domain")


def resolve_domains(lexemes: DataFrame, domains: DataFrame) -> DataFrame:
    """Each lexeme's subject domain from its register text (see ``attach_domain``)."""
    return attach_domain(lexemes.select("lex_id", "lex_register"), domains) \
        .select("lex_id", "register", "domain", "is_unknown")


# ---------------------------------------------------------------------------
# Entries
# ---------------------------------------------------------------------------

def _empty_to_null(c: str) -> F.Column:
    return F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c))


def published_lexemes(lex: Lexicon, source: str = "kal") -> DataFrame:
    """Source-language lexemes that are not hidden, with their attribute row."""
    attrs = lex.attrs.select("lex_id", F.col("let_attrs").alias("_bits"), F.col("lex_sandhi").alias("_sandhi"))
    return lex.lexemes.filter(F.col("lex_language") == source) \
        .join(attrs, "lex_id", "left") \
        .filter(F.coalesce(F.col("_bits"), F.lit(0)).bitwiseAND(F.lit(C.HIDDEN_BIT)) == 0)


def fst_analyses(stem: F.Column) -> F.Column:
    """Non-blank stored analysis lines, untouched; null when there are none."""
    lines = F.filter(F.split(F.coalesce(stem, F.lit("")), rx(LINE_BREAKS), -1), lambda s: ~is_blank(s))
    return F.when(F.size(lines) > 0, lines)


def lexicon_entries(lex: Lexicon, source: str = "kal", targets=("eng", "dan")) -> DataFrame:
    """One nested dictionary entry per visible source-language lexeme.

    Columns follow the published entry shape; ``seq`` numbers entries by
    (headword by code point, lex_id) from 1.
    """
    base = published_lexemes(lex, source)
    tr = ranked_translations(lex, targets).groupBy("lex_id").agg(
        *[F.first(F.when(F.col("lang") == t, F.col("words")), ignorenulls=True).alias(f"_tr_{t}") for t in targets])
    val = checked_broadcast(lex.valence_frames.select(F.col("val_id").alias("lex_valence"),
                                                      F.col("val_code").alias("_val_code")))
    joined = attach_domain(base.join(tr, "lex_id", "left").join(val, "lex_valence", "left"), lex.domains)

    bits = F.coalesce(F.col("_bits"), F.lit(0))
    flag = dict(C.ATTR_FLAGS)
    sandhi_map = F.create_map(*[x for k, v in C.SANDHI_CODES.items() for x in (F.lit(k), F.lit(v))])
    senses = F.filter(F.array(F.coalesce("lex_semclass", F.lit(C.UNKNOWN_CLASS)),
                              F.coalesce("lex_sem2", F.lit(C.UNKNOWN_CLASS))),
                      lambda s: (s != "") & (s != C.UNKNOWN_CLASS))
    empty = F.array().cast("array<string>")
    names = {"eng": "english", "dan": "danish"}
    entries = joined.select(
        "lex_id",
        F.col("lex_lexeme"),
        F.concat(F.lit("lex_"), F.col("lex_id").cast("string")).alias("id"),
        F.col("lex_lexeme").alias("kalaallisut"),
        *[F.coalesce(F.col(f"_tr_{t}"), empty).alias(names.get(t, t)) for t in targets],
        F.col("lex_wordclass").alias("word_class"),
        senses.alias("semantic_classes"),
        F.col("_val_code").alias("valence"),
        F.col("domain"),
        _empty_to_null("lex_gender").alias("gender"),
        fst_analyses(F.col("lex_stem")).alias("fst_analyses"),
        _empty_to_null("lex_definition").alias("definition"),
        _empty_to_null("lex_info").alias("info"),
        _empty_to_null("lex_verbframe").alias("verb_frame"),
        _empty_to_null("lex_oldspelling").alias("old_spelling"),
        F.element_at(sandhi_map, F.coalesce(F.col("_sandhi"), F.lit(0))).alias("sandhi"),
        F.struct(*[(bits.bitwiseAND(F.lit(flag[n])) != 0).alias(n) for n in C.PUBLISHED_FLAGS]).alias("attrs"),
    )
    numbered = global_row_number(entries, ["lex_lexeme", "lex_id"], "seq")
    return numbered.select("seq", *ENTRY_FIELDS)


ENTRY_FIELDS = ["id", "kalaallisut", "english", "danish", "word_class", "semantic_classes", "valence", "domain",
                "gender", "fst_analyses", "definition", "info", "verb_frame", "old_spelling", "sandhi", "attrs"]


def entry_json_lines(entries: DataFrame) -> DataFrame:
    """Each entry as one JSON object per line, every field present, nulls as null."""
    return entries.select(
        "seq", "id",
        F.to_json(F.struct(*ENTRY_FIELDS), {"ignoreNullFields": "false"}).alias("json"))


# ---------------------------------------------------------------------------
# Semantic tag map
# ---------------------------------------------------------------------------

def semantic_tag_map(semantic_classes: DataFrame) -> DataFrame:
    """Map class codes to the tags written in annotated text, and back.

    A non-verbal code other than UNK is its own tag. A verbal code ('V.' in any
    case) takes the word after the leading colon of its English label, up to
    white space or a comma, prefixed 'v' when that word is itself a non-verbal
    code. Labels without the colon give no row. When codes share a tag the
    reverse direction keeps one: verbal before non-verbal, then the greatest code.
    """
    sc = semantic_classes.select("sem_code", "sem_eng")
    verbal = F.upper(F.substring("sem_code", 1, 2)) == "V."
    plain = sc.filter(~verbal & (F.col("sem_code") != C.UNKNOWN_CLASS)) \
        .select(F.col("sem_code").alias("code"), F.col("sem_code").alias("tag"), F.lit(False).alias("is_verbal"))
    word = F.regexp_extract(F.col("sem_eng"), rx(r"\A:([^\s,]+)"), 1)
    verbs = sc.filter(verbal).select(F.col("sem_code").alias("code"), word.alias("word")) \
        .filter(F.col("word") != "")
    plain_codes = checked_broadcast(plain.select(F.col("code").alias("word"), F.lit(True).alias("_clash")))
    verbs = verbs.join(plain_codes, "word", "left").select(
        "code", F.when(F.col("_clash"), F.concat(F.lit("v"), F.col("word"))).otherwise(F.col("word")).alias("tag"),
        F.lit(True).alias("is_verbal"))
    both = plain.unionByName(verbs)
    w = Window.partitionBy("tag").orderBy(F.col("is_verbal").desc(), F.col("code").desc())
    return both.withColumn("is_reverse_choice", F.row_number().over(w) == 1).select("code", "tag", "is_reverse_choice")


def tag_clashes(tag_map: DataFrame) -> DataFrame:
    """Tags that two or more codes map to, with the code chosen for reading back."""
    return tag_map.groupBy("tag").agg(
        F.array_sort(F.collect_list("code")).alias("codes"),
        F.max(F.when(F.col("is_reverse_choice"), F.col("code"))).alias("chosen"),
    ).filter(F.size("codes") >= 2)


# ---------------------------------------------------------------------------
# Analysis index
# ---------------------------------------------------------------------------

def analysis_index(lexemes: DataFrame, source: str = "kal") -> DataFrame:
    """Expand stored analyses of source lexemes into lookup keys (key, lex_id, origin).

    Origins: 'derivation' (a headword with a ' Der/xy' tag gives headword + ' ' +
    upper-case y), 'stem' (each stored 'lemma+A+B' line becomes '"lemma" A B'
    without noise tags), 'half_transitive' (' Gram/HV Gram/IV ' reduced to
    ' Gram/HV ') and 'valence' (Gram/IV or Gram/TV added after the lemma when
    the key has no Gram/ tag and the valence is 1 or 2). Duplicates are kept.
    """
    src = lexemes.filter(F.col("lex_language") == source) \
        .select("lex_id", "lex_lexeme", "lex_valence", F.coalesce("lex_stem", F.lit("")).alias("stem"))

    der_y = F.regexp_extract("lex_lexeme", rx(r"^.* Der/[nv]([nv])"), 1)
    derivation = src.filter(F.col("lex_lexeme").rlike(rx(r" Der/[nv][nv]"))).select(
        F.concat(F.col("lex_lexeme"), F.lit(" "), F.upper(der_y)).alias("key"), "lex_id",
        F.lit("derivation").alias("origin"))

    lines = src.select("lex_id", "lex_valence",
                       F.explode(F.split(strip_ws(F.col("stem")), "\n", -1)).alias("line")) \
        .filter((F.col("line") != "") & F.col("line").contains("+"))
    # a plus at the very start belongs to the lemma; white space at the end, such as a CR, to no tag
    text = rstrip_ws(F.col("line"))
    lemma_size = F.greatest(F.locate("+", F.col("line"), 2) - 1, F.lit(0))
    tags = F.replace(F.substr(text, lemma_size + 2), F.lit("+"), F.lit(" "))
    stems = lines.select("lex_id", "lex_valence", F.concat(
        F.lit('"'), F.substr("line", F.lit(1), lemma_size), F.lit('"'), cg.without_noise(F.concat(F.lit(" "), tags)),
        F.substr("line", F.length(text) + 1)).alias("key"))

    key = F.col("key")
    tag = F.when(F.col("lex_valence") == 1, F.lit('" Gram/IV ')).when(F.col("lex_valence") == 2, F.lit('" Gram/TV '))
    variants = F.array(
        F.struct(key.alias("key"), F.lit("stem").alias("origin")),
        F.when(key.contains(" Gram/HV Gram/IV "), F.struct(
            F.replace(key, F.lit(" Gram/HV Gram/IV "), F.lit(" Gram/HV ")).alias("key"),
            F.lit("half_transitive").alias("origin"))),
        F.when(~key.contains("Gram/") & F.col("lex_valence").isin(1, 2), F.struct(
            F.replace(key, F.lit('" '), tag).alias("key"), F.lit("valence").alias("origin"))),
    )
    stem_rows = stems.select("lex_id", F.explode(F.filter(variants, lambda v: v.isNotNull())).alias("v")) \
        .select(F.col("v.key").alias("key"), "lex_id", F.col("v.origin").alias("origin"))
    return derivation.unionByName(stem_rows)


def malformed_analyses(lexemes: DataFrame, source: str = "kal") -> DataFrame:
    """Stored analysis lines without '+' that indexing must skip: (lex_id, line)."""
    src = lexemes.filter(F.col("lex_language") == source) \
        .select("lex_id", F.explode(F.split(strip_ws(F.coalesce("lex_stem", F.lit(""))), "\n", -1)).alias("line"))
    return src.filter((F.col("line") != "") & ~F.col("line").contains("+"))


# ---------------------------------------------------------------------------
# Catalogues
# ---------------------------------------------------------------------------

def _catalog(df: DataFrame, id_col: F.Column, code: str, eng: str, dan: str, kal: str, order: list) -> DataFrame:
    shaped = df.select(*order_cols(order), id_col.alias("id"), F.col(code).alias("code"),
                       F.col(eng).alias("english"), F.col(dan).alias("danish"), F.col(kal).alias("kalaallisut"))
    numbered = global_row_number(shaped, [f"_o{i}" for i in range(len(order))] + ["id"], "seq")
    return numbered.select("seq", "id", "code", "english", "danish", "kalaallisut")


def order_cols(order: list) -> list:
    return [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]


def catalog_word_classes(lex: Lexicon) -> DataFrame:
    """Word class catalogue, ordered by code."""
    return _catalog(lex.word_classes, F.concat(F.lit("wc_"), F.col("wc_class")),
                    "wc_class", "wc_eng", "wc_dan", "wc_kal", ["wc_class"])


def catalog_semantic_classes(lex: Lexicon) -> DataFrame:
    """Semantic class catalogue, ordered by code."""
    return _catalog(lex.semantic_classes, F.concat(F.lit("sem_"), F.col("sem_code")),
                    "sem_code", "sem_eng", "sem_dan", "sem_kal", ["sem_code"])


def catalog_valence_frames(lex: Lexicon) -> DataFrame:
    """Valence frame catalogue, ordered by numeric id."""
    return _catalog(lex.valence_frames, F.concat(F.lit("val_"), F.col("val_id").cast("string")),
                    "val_code", "val_eng", "val_dan", "val_kal", ["val_id"])


def catalog_domains(lex: Lexicon) -> DataFrame:
    """Subject domain catalogue, ordered by numeric id."""
    return _catalog(lex.domains, F.concat(F.lit("dom_"), F.col("dom_id").cast("string")),
                    "dom_code", "dom_eng", "dom_dan", "dom_kal", ["dom_id"])


CATALOGS = {
    "word_classes": catalog_word_classes,
    "semantic_classes": catalog_semantic_classes,
    "valence_frames": catalog_valence_frames,
    "domains": catalog_domains,
}
