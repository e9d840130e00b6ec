"""Morpheme-by-morpheme glossing of CG readings into a target language.

Per span the glosser reads a sense from the span's last segment, probes the
analysis index with ranked candidate keys, relaxing each key through four
cumulative levels, and picks the best translation by one ordering:
``(rank, sense mismatch, source id, syn_order, target id)``. A greedy
left-to-right cover then chooses non-overlapping translated spans per reading.
Every step is a join, an aggregate or an array expression over distinct readings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiflow import config as C
from lexiflow.functions import cg
from lexiflow.functions.text import rx, strip_ws
from lexiflow.operators import corpus as CO
from lexiflow.operators.lexicon import analysis_index, semantic_tag_map
from lexiflow.operators.results import results_of_this_run
from lexiflow.operators.skew import join_split_hot, lookup_join
from lexiflow.session import checked_broadcast, materialize
from lexiflow.sources.lexicon import Lexicon

SPAN = CO.SPAN_KEY
READING = CO.READING_KEY
TRANSITIVITY_TAG = rx(r" Gram/[HIT]V ")
PERSONS = ("", "1", "2", "3", "4")
NUMBERS = ("Sg", "Pl")


def gloss_lookup(index: DataFrame, lex: Lexicon) -> DataFrame:
    """Index keys of lexemes the glosser may use (any class but meta-cat-lib): (key, lex_id)."""
    usable = lex.lexemes.select("lex_id", F.coalesce("lex_semclass", F.lit(C.UNKNOWN_CLASS)).alias("sem1")) \
        .filter(F.col("sem1") != C.LIBRARY_CLASS).select("lex_id")
    return index.select("key", "lex_id").distinct().join(usable, "lex_id")


def segment_senses(spans: DataFrame, tag_map: DataFrame, config=C.DEFAULT_CONFIG) -> DataFrame:
    """Sense pair read from each distinct last-segment text.

    Rules, first that applies and whose tags are all known: the first adjacent
    pair of Sem/ (or iSem/) tags; the first such tag; a pair after a skippable
    tag; one tag after a skippable tag. Returns ``seg_text``, s1, s2 and ``sense``,
    the values of the chosen tags; texts to which no rule applies give no row.
    """
    texts = spans.select("seg_text").distinct().withColumn(
        "_values", F.transform(cg.tokens(F.col("seg_text")), lambda t: cg.tag_value(t, *cg.SEM_FAMILIES)))
    values = F.col("_values")
    places = F.transform(values, lambda value, i: F.struct(
        value.alias("tag"), F.get(values, i + 1).alias("next"),
        F.coalesce((i > 0) & F.get(values, i - 1).isin(*config.skippable_sem_tags), F.lit(False)).alias("skipped")))
    texts = texts.withColumn("_places", F.filter(places, lambda p: p["tag"].isNotNull()))

    def first(test, *names):
        return F.get(F.transform(F.filter("_places", test), lambda p: F.array(*[p[n] for n in names])), F.lit(0))

    rules = F.array(first(lambda p: p["next"].isNotNull(), "tag", "next"),
                    first(lambda p: F.lit(True), "tag"),
                    first(lambda p: p["skipped"] & p["next"].isNotNull(), "tag", "next"),
                    first(lambda p: p["skipped"], "tag"))
    options = texts.select("seg_text", F.posexplode(rules).alias("rule", "sense")).filter(F.col("sense").isNotNull())
    reverse = tag_map.filter("is_reverse_choice")
    for place in (0, 1):
        code = checked_broadcast(reverse.select(F.col("tag").alias(f"_t{place}"), F.col("code").alias(f"_c{place}")))
        options = options.withColumn(f"_t{place}", F.get("sense", F.lit(place))).join(code, f"_t{place}", "left")
    known = options.filter(F.col("_c0").isNotNull() & ((F.size("sense") == 1) | F.col("_c1").isNotNull()))
    chosen = known.groupBy("seg_text").agg(F.min_by(F.struct(
        F.col("_c0").alias("s1"), F.coalesce("_c1", F.lit(C.UNKNOWN_CLASS)).alias("s2"), "sense"), "rule").alias("c"))
    return chosen.select("seg_text", "c.s1", "c.s2", "c.sense")


def gloss_candidates(spans: DataFrame, tag_map: DataFrame, config=C.DEFAULT_CONFIG,
                     segments: DataFrame | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Ranked glossing keys per span with the span's sense and droppable prefix.

    Returns span columns, s1, s2, prefix (the droppable prefix tag of the base
    key, or ''), rank and key (with the chosen sense tags removed). ``segments`` may name the texts in
    ``seg_text``, where these are quicker to list than the spans; ``extra`` columns of the spans are carried through.
    """
    senses = materialize(segment_senses(spans if segments is None else segments, tag_map, config))
    with_sense = lookup_join(spans, senses, "seg_text", "left").fillna(C.UNKNOWN_CLASS, ["s1", "s2"])
    with_cands = CO.candidate_list(with_sense, "gloss")
    sense = F.col("sense")
    with_cands = with_cands.withColumn("candidates", F.when(
        sense.isNotNull(), F.transform("candidates", lambda key: cg.drop_sense(key, sense))).otherwise(
        F.col("candidates")))
    inner = cg.bind(cg.tokens(F.col("base")), lambda toks: F.slice(toks, 2, F.greatest(F.size(toks) - 2, F.lit(0))))
    dropped = F.when(F.col("base").contains(" Prefix/"), F.get(F.filter(inner, lambda t: t.isin(*C.DROPPABLE_PREFIXES)), F.lit(0)))
    with_cands = with_cands.withColumn("prefix", F.coalesce(dropped, F.lit("")))
    near = [c for c in spans.columns if c == "near"]
    return CO.ranked_keys(with_cands, *SPAN, "n", *extra, *near, "s1", "s2", "prefix")


def number_forms(key: Column) -> Column:
    """``key`` and its forms with other persons and numbers, each distinct one once, in the order they are tried.

    For every target form (singular before plural, then by person), the plain numbers and those of the same
    person are turned into it, one kind at a time.
    """
    def turned(toks, source, target):
        return cg.joined(F.transform(toks, lambda t, i: F.when((i > 0) & t.startswith(source), F.concat(
            F.lit(target), F.substr(t, F.lit(len(source) + 1)))).otherwise(t)))

    pairs = [(source, person + number) for number in NUMBERS for person in PERSONS
             for source in dict.fromkeys([*NUMBERS, *(person + n for n in NUMBERS)])]
    return cg.bind(cg.tokens(key), lambda toks: F.array_distinct(F.array(cg.joined(toks), *[turned(toks, *pair) for pair in pairs])))


def relaxed_keys(cands: DataFrame, lookup: DataFrame) -> list[DataFrame]:
    """The probes of each candidate, to be tried in turn: its columns with level, sub and key.

    Level 0 is the key itself, level 1 an unquoted key without Gram/HV, Gram/IV and Gram/TV, level 2 that
    without the droppable prefix, and level 3 that with an inner N read as Pron, in all ``number_forms`` (``sub``
    orders them). A level that leaves a key as it was has no probe for it. Level 3 has many probes and comes by itself. It keeps
    the first token and names a Pron, so it is left out where no such key of ``lookup`` opens with that token. Candidates
    with ``near`` are only probed where that allows a hit.
    """
    own = [*SPAN, "s1", "s2", "prefix", "rank"]
    near = [c for c in cands.columns if c == "near"]
    key = F.col("key")
    keyed = cands.withColumn("_k1", F.when(key.startswith('"'), key).otherwise(F.regexp_replace(key, TRANSITIVITY_TAG, " ")))
    keyed = keyed.withColumn("_k2", F.when(F.col("prefix") == "", F.col("_k1")).otherwise(
        F.replace("_k1", F.concat(F.lit(" "), "prefix", F.lit(" ")), F.lit(" "))))
    levels = F.array(*[F.when(test, F.struct(F.lit(level).alias("level"), F.col(name).alias("key")))
                       for level, (name, test) in enumerate((("key", F.lit(True)), ("_k1", F.col("_k1") != key), ("_k2", F.col("_k2") != F.col("_k1"))))])
    plain = keyed.select(*own, *near, F.explode(levels).alias("p")).filter("p is not null") \
        .select(*own, *near, "p.level", F.lit(0).alias("sub"), "p.key")
    noun = F.col("_k2").contains(" N ") & ~F.col("_k2").contains(" Pron ")
    pronouns = materialize(lookup.filter(key.contains(" Pron ")).select(F.substring_index("key", " ", 1).alias("_head")).distinct())
    read = lookup_join(keyed.filter(noun).withColumn("_head", F.substring_index("_k2", " ", 1)), pronouns, "_head", "left_semi")
    forms = number_forms(F.replace("_k2", F.lit(" N "), F.lit(" Pron ")))
    read = read.select(*own, *near, F.lit(3).alias("level"), F.posexplode(forms).alias("sub", "key"))
    return [probes.filter(CO.may_be_known(probes, key)).drop("near") for probes in (plain, read)]


def matched_keys(cands: DataFrame, lookup: DataFrame) -> DataFrame:
    """The key of ``lookup`` that each (span, rank) finds first, through four relaxation levels.

    Level 3 is probed only for candidates without a hit before. Returns span columns, s1, s2, prefix, rank, level, sub and key. A
    common morpheme has a lexeme for each of its many senses, so these are left to ``match_gloss_sources``.
    """
    candidate = [*SPAN, "rank"]
    keys = materialize(lookup.select("key").distinct())
    found = None
    for probes in map(materialize, relaxed_keys(cands, lookup)):
        if found is not None:
            probes = lookup_join(probes, found.select(*candidate), candidate, "left_anti")
        hits = lookup_join(probes, keys, "key", "left_semi").groupBy(*candidate).agg(
            F.min(F.struct("level", "sub", "key", "s1", "s2", "prefix")).alias("hit")).select(
            *SPAN, "hit.s1", "hit.s2", "hit.prefix", "rank", "hit.level", "hit.sub", "hit.key")
        found = materialize(hits) if found is None else found.unionByName(materialize(hits))
    return found


def match_gloss_sources(matched: DataFrame, lookup: DataFrame) -> DataFrame:
    """The source lexemes of matched keys, one row each: the columns of ``matched`` and lex_id."""
    return lookup_join(matched, lookup, "key")


def translation_targets(lex: Lexicon, tag_map: DataFrame, lang: str) -> DataFrame:
    """Target-language lexemes usable as translations: (target_id, word, sem_tags, pos).

    The part of speech comes from the target's word class; a class without
    one is skipped (reported by source warnings).
    """
    fwd = checked_broadcast(tag_map.select("code", "tag"))
    pos_map = F.create_map(*[x for k, v in C.WORD_CLASS_POS.items() for x in (F.lit(k), F.lit(v))])
    wc = F.col("lex_wordclass")
    cap = F.concat(F.upper(F.substring(wc, 1, 1)), F.lower(F.substring(wc, 2, 1 << 20)))
    t = lex.lexemes.filter(F.col("lex_language") == lang).select(
        F.col("lex_id").alias("target_id"), F.col("lex_lexeme").alias("word"),
        F.element_at(pos_map, cap).alias("target_pos"),
        F.coalesce("lex_semclass", F.lit(C.UNKNOWN_CLASS)).alias("tsem1"),
        F.coalesce("lex_sem2", F.lit(C.UNKNOWN_CLASS)).alias("tsem2"))
    t = t.filter(F.col("target_pos").isNotNull())
    t = t.join(fwd.withColumnRenamed("code", "tsem1").withColumnRenamed("tag", "ttag1"), "tsem1", "left") \
        .join(fwd.withColumnRenamed("code", "tsem2").withColumnRenamed("tag", "ttag2"), "tsem2", "left")
    tags = F.concat(F.when(F.col("ttag1").isNotNull(), F.concat(F.lit(" Sem/"), F.col("ttag1"))).otherwise(F.lit("")),
                    F.when(F.col("ttag2").isNotNull(), F.concat(F.lit(" Sem/"), F.col("ttag2"))).otherwise(F.lit("")))
    return t.select("target_id", "word", tags.alias("target_tags"), "target_pos")


def key_translations(lookup: DataFrame, lex: Lexicon, targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first translation of every key: by sense pair (key, s1, s2, best), and of all its lexemes (key, best).

    Ties go to the lower source id, then lower syn_order, then lower target id.
    """
    links = lex.links.select("lex_id", F.col("lex_syn").alias("target_id"),
                             F.coalesce("syn_order", F.lit(255)).alias("syn_order"))
    found = F.struct(F.col("lex_id").alias("source_id"), "target_id", "word", "target_tags", "target_pos")
    words = links.join(targets, "target_id").groupBy("lex_id").agg(F.min_by(found, F.struct("syn_order", "target_id")).alias("best"))
    senses = lex.lexemes.select("lex_id", F.coalesce("lex_semclass", F.lit(C.UNKNOWN_CLASS)).alias("s1"),
                                F.coalesce("lex_sem2", F.lit(C.UNKNOWN_CLASS)).alias("s2"))
    by_sense = materialize(lookup.join(words, "lex_id").join(senses, "lex_id").groupBy("key", "s1", "s2").agg(
        F.min_by("best", "lex_id").alias("best")))
    return by_sense, materialize(by_sense.groupBy("key").agg(F.min_by("best", F.col("best.source_id")).alias("best")))


def best_translation(matched: DataFrame, lookup: DataFrame, lex: Lexicon, targets: DataFrame) -> DataFrame:
    """Top translation per span: the first candidate rank with a translation wins.

    Within a rank, sources whose classes equal the span's sense come first;
    other sources count only when the sense is UNK. Ties go to the lower
    source id, then lower syn_order, then lower target id. Returns span
    columns, rank, level, source_id, target_id, word, target_tags,
    target_pos and ``use_prefix`` (a candidate up to this rank resolved by
    dropping the prefix, whose tag is then restored in the output).
    """
    by_sense, by_key = key_translations(lookup, lex, targets)
    same = lookup_join(matched, by_sense, ["key", "s1", "s2"], "left").withColumn("mismatch", F.lit(False))
    other = lookup_join(matched.filter(F.col("s1") == C.UNKNOWN_CLASS), by_key, "key").withColumn("mismatch", F.lit(True))
    order = F.when(F.col("best").isNotNull(), F.struct("rank", "mismatch"))
    best = same.unionByName(other).groupBy(*SPAN).agg(
        F.min_by(F.struct("rank", "level", "prefix", "best"), order).alias("b"),
        F.min(F.when(F.col("level") == 2, F.col("rank"))).alias("_l2_rank")).filter("b is not null")
    return best.select(*SPAN, "b.rank", "b.level", "b.best.*",
                       F.when(F.coalesce(F.col("_l2_rank") <= F.col("b.rank"), F.lit(False)), F.col("b.prefix"))
                       .otherwise(F.lit("")).alias("use_prefix"))


def span_gloss_text(best: DataFrame, trace: bool = False) -> DataFrame:
    """Replacement text of each translated span."""
    text = F.concat(
        F.lit('"'), F.col("word"), F.lit('"'),
        F.when(F.col("use_prefix") != "", F.concat(F.lit(" "), F.col("use_prefix"))).otherwise(F.lit("")),
        F.col("target_tags"), F.lit(" "), F.col("target_pos"),
        F.concat(F.lit(" TR-LEX:"), F.col("source_id").cast("string"), F.lit(":"), F.col("target_id").cast("string"))
        if trace else F.lit(""),
        F.lit(" <tr>"))
    return best.withColumn("gloss", text)


def greedy_cover(translated: DataFrame, readings: DataFrame) -> DataFrame:
    """Leftmost-longest non-overlapping translated spans per reading.

    From segment 0, take the longest translated span starting there and
    continue after it; with none, move on by one segment. Returns reading_id
    and ``chosen`` (array of first, last, gloss).
    """
    longest = translated.groupBy(*READING, "first").agg(
        F.max_by(F.struct("last", "gloss"), "last").alias("s"))
    by_start = longest.groupBy(*READING).agg(
        F.map_from_entries(F.collect_list(F.struct("first", "s"))).alias("starts"))
    r = readings.select(*READING, "n").join(by_start, READING)
    init = F.struct(F.lit(0).alias("cursor"),
                    F.array().cast("array<struct<first:int,last:int,gloss:string>>").alias("chosen"))

    def step(acc, pos):
        hit = F.element_at(F.col("starts"), pos)
        at_cursor = pos == acc["cursor"]
        return F.when(at_cursor & hit.isNotNull(), F.struct(
            (hit["last"] + 1).alias("cursor"),
            F.concat(acc["chosen"], F.array(F.struct(pos.alias("first"), hit["last"].alias("last"),
                                                      hit["gloss"].alias("gloss")))).alias("chosen"))) \
            .when(at_cursor, F.struct((pos + 1).alias("cursor"), acc["chosen"].alias("chosen"))) \
            .otherwise(acc)

    folded = F.aggregate(F.sequence(F.lit(0), F.col("n") - 2), init, step)
    return r.filter(F.col("n") >= 2).select(*READING, folded["chosen"].alias("chosen"))


def render_glossed(readings: DataFrame, cover: DataFrame) -> DataFrame:
    """Final text per distinct reading (without tab and suffix): (body, hybrid, glossed, n_translated)."""
    r = readings.select(*READING, *CO.READING_TEXT, "origs", "n").join(cover, READING, "left")
    chosen = F.coalesce(F.col("chosen"), F.array().cast("array<struct<first:int,last:int,gloss:string>>"))
    segs = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda k: F.coalesce(
        F.get(F.filter(chosen, lambda c: c["first"] == k), 0)["gloss"],
        F.when(F.exists(chosen, lambda c: (c["first"] < k) & (k <= c["last"])), F.lit("")),
        F.element_at("origs", k + 1)))
    r = r.withColumn("_t", cg.collapse_spaces(F.array_join(segs, " ")))
    r = r.withColumn("_t", cg.mark_internal_sem(F.col("_t"), lone_u=True))
    return r.select(*CO.READING_TEXT, cg.mark_internal_pos(F.col("_t")).alias("glossed"),
                    F.coalesce(F.size("chosen"), F.lit(0)).alias("n_translated"))


def annotate_readings(readings: DataFrame, lex: Lexicon, index: DataFrame, tag_map: DataFrame,
                      lang: str = "eng", trace: bool = False, config=C.DEFAULT_CONFIG) -> DataFrame:
    """Glossed text of distinct readings: (body, hybrid, glossed, n_translated)."""
    lookup = materialize(gloss_lookup(index, lex))
    spans = CO.probe_spans(readings, "gloss", lookup)
    cands = gloss_candidates(spans, tag_map, config)
    best = best_translation(matched_keys(cands, lookup), lookup, lex, translation_targets(lex, tag_map, lang))
    return render_glossed(readings, greedy_cover(span_gloss_text(best, trace), readings))


def gloss_lines(lines: DataFrame, lex: Lexicon, lang: str = "eng", trace: bool = False,
                index: DataFrame | None = None, tag_map: DataFrame | None = None,
                config=C.DEFAULT_CONFIG, keep: Callable[[DataFrame, Callable], DataFrame] | None = None) -> DataFrame:
    """Gloss corpus lines: exactly one output line per input line.

    Input (doc_id, line_no, line, ...); extra columns such as a tagging
    ``variant`` are carried through. Adds ``translated`` (at least one span
    of an eligible line was translated). ``keep`` may supply results of earlier runs (see
    ``lexiflow.operators.results``).
    """
    index = index if index is not None else materialize(analysis_index(lex.lexemes))
    tag_map = tag_map if tag_map is not None else materialize(semantic_tag_map(lex.semantic_classes))
    # segmented lines feed both the distinct readings and the join back, so they are
    # written once instead of re-parsed by each of the three reads of the split join
    seg = materialize(CO.segment_lines(lines, "gloss"))

    def annotate(texts):
        return annotate_readings(CO.numbered_readings(texts), lex, index, tag_map, lang, trace, config)

    glossed = (keep or results_of_this_run)(CO.reading_texts(seg), annotate)
    extra = [c for c in lines.columns if c not in ("doc_id", "line_no", "line")]
    return with_glosses(seg, glossed, extra)


def with_glosses(segmented: DataFrame, glossed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Segmented lines with the glosses of their readings: (doc_id, line_no, *extra, line, eligible, translated)."""
    joined = join_split_hot(segmented, glossed, CO.READING_TEXT)
    line = F.when(F.col("eligible"), F.concat(F.lit("\t"), F.col("glossed"), F.col("suffix"))) \
        .otherwise(F.col("line"))
    return joined.select("doc_id", "line_no", *(extra or []), line.alias("line"), "eligible",
                         (F.coalesce(F.col("n_translated"), F.lit(0)) > 0).alias("translated"))
