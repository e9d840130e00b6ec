"""Column expressions over Constraint Grammar (CG) text.

A reading line looks like ``\\t"illu" QAR Der/nv V Ind 1Sg @PRED #3->2``: a tab,
the quoted lemma, then tags. The text is a list of tokens with one space between
them, and every helper here works on that list: it classifies tokens by the
vocabularies in ``lexiflow.config`` and keeps, drops, marks or groups them.
Everything is a built-in expression, so it runs inside the JVM next to the scan.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow import config as C
from lexiflow.functions.text import rx

READING_HEAD = '\t"'
INTERNAL_POS_TAGS = tuple("i" + tag for tag in C.POS_TAGS)
KEPT_TAGS = tuple("Gram/" + value for value in C.KEPT_GRAM_TAGS)
SEM_FAMILIES = ("Sem", "iSem")
DERIVATION_TAGS = ("Der/nn", "Der/nv", "Der/vn", "Der/vv")
ENCLITIC_TOKENS = tuple(kind + word for kind in ("", "ADV-", "CONJ-") for word in C.ENCLITICS)

NUMBER_TAG = rx(r"^\d?(Sg|Pl|Du)(Poss|O)?$")
DEPENDENCY_TAG = rx(r"^#\d+->\d+$")
CAPITALS = rx(r"^\p{Lu}{2,}$")
CAPITALS_AND_UNDERSCORES = rx(r"^\p{Lu}[\p{Lu}_]+$")


# --- tokens ----------------------------------------------------------------

def tokens(text: Column) -> Column:
    return F.split(text, " ", -1)


def joined(toks: Column) -> Column:
    return F.array_join(toks, " ")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def first_where(toks: Column, test: Callable[..., Column]) -> Column:
    """Position, from 1, of the first token that passes ``test``; 0 when none does."""
    return F.array_position(F.transform(toks, test), F.lit(True)).cast("int")


def leading(toks: Column, stop: Column) -> Column:
    """The tokens before position ``stop``; all of them when it is 0."""
    return F.when(stop > 0, F.slice(toks, 1, stop - 1)).otherwise(toks)


def tag_value(token: Column, *families: str) -> Column:
    """What follows the slash of a tag of one of these families; null for other tokens."""
    family = F.substring_index(token, "/", 1)
    value = F.substr(token, F.length(family) + 2)
    return F.when(family.isin(*families) & (value != ""), value)


def is_noise(token: Column) -> Column:
    """A tag that means nothing to lookups."""
    return tag_value(token, *C.NOISE_TAG_FAMILIES).isNotNull() & ~token.isin(*KEPT_TAGS)


def is_derivation(token: Column) -> Column:
    """A derivational morpheme, written in capitals."""
    return token.rlike(CAPITALS_AND_UNDERSCORES)


def without_noise(text: Column) -> Column:
    return joined(F.filter(tokens(text), lambda t: ~is_noise(t)))


# --- readings --------------------------------------------------------------

def is_tag_eligible(line: Column) -> Column:
    """A reading the tagger analyses: one tab, a quote, and a part-of-speech token."""
    return line.startswith(READING_HEAD) & F.arrays_overlap(
        F.slice(tokens(line), 2, F.length(line) + 1), F.array(*[F.lit(tag) for tag in C.POS_TAGS]))


def is_gloss_eligible(line: Column) -> Column:
    """A reading the glosser analyses: tag-eligible and not already translated."""
    return is_tag_eligible(line) & ~line.contains(" <tr-done> ")


def is_hybrid(text: Column) -> Column:
    return text.contains(" Hyb/") & ~text.contains(" Hyb/1-")


def _detach(reading: Column, mark: str, test: Callable[[Column], Column], run: bool) -> Column:
    """Move the first token that passes ``test``, or the unbroken run that it starts, from body to suffix.

    Every literal copy of that text leaves the body.
    """
    def cut(toks):
        return bind(F.slice(toks, first_where(toks, test), F.size(toks)), lambda rest: joined(
            leading(rest, first_where(rest, lambda t: ~test(t))) if run else F.slice(rest, 1, 1)))

    def moved(r):
        return bind(bind(tokens(r["body"]), lambda toks: F.when(F.exists(toks, test), F.concat(F.lit(" "), cut(toks)))),
                    lambda part: F.when(part.isNull(), r).otherwise(F.struct(
                        F.replace(r["body"], part, F.lit("")).alias("body"),
                        F.concat(r["suffix"], part).alias("suffix"))))

    return bind(reading, lambda r: F.when(r["body"].contains(" " + mark), moved(r)).otherwise(r))


def split_suffix(df: DataFrame, text: str, body: str = "body", suffix: str = "suffix") -> DataFrame:
    """Add ``body`` and ``suffix`` columns for the stripped reading in column ``text``.

    The suffix gathers, in this order: an enclitic after a number tag and all
    that follows, the first currency tag, the first run of % tags, the first
    run of @ tags and the first dependency tag.
    """
    def marked(mark):
        return lambda t: t.startswith(mark) & (F.length(t) > 1)

    def enclitic(toks):
        return first_where(toks, lambda t, i: t.isin(*ENCLITIC_TOKENS) & (i > 1) & F.get(toks, i - 1).rlike(NUMBER_TAG))

    # each step names the one before it once, so the plan grows by the step alone
    detached = bind(tokens(F.col(text)), lambda toks: bind(enclitic(toks), lambda at: F.struct(
        joined(leading(toks, at)).alias("body"),
        F.when(at > 0, F.concat(F.lit(" "), joined(F.slice(toks, at, F.size(toks))))).otherwise("").alias("suffix"))))
    named = reduce(or_, [F.col(text).contains(word) for word in C.ENCLITICS])
    reading = F.when(named, detached).otherwise(F.struct(F.col(text).alias("body"), F.lit("").alias("suffix")))
    for mark, test, run in (("¤", marked("¤"), False), ("%", marked("%"), True), ("@", marked("@"), True),
                            ("#", lambda t: t.rlike(DEPENDENCY_TAG), False)):
        reading = _detach(reading, mark, test, run)
    return df.withColumn("_reading", reading).withColumn(body, F.col("_reading.body")) \
        .withColumn(suffix, F.col("_reading.suffix")).drop("_reading")


# --- segments --------------------------------------------------------------

def segments(body: Column) -> Column:
    """Groups of tokens; each but the first opens with a part of speech, a derivational morpheme or a lone U."""
    def opens(t):
        return t.isin("U", *C.POS_TAGS, *INTERNAL_POS_TAGS) | is_derivation(t)

    led = F.transform(tokens(body), lambda t, i: F.when(i == 0, t).otherwise(
        F.concat(F.when(opens(t), F.lit("\n")).otherwise(" "), t)))
    return F.split(F.array_join(led, ""), "\n", -1)


def clean_segment(seg: Column, ignored_sem_tags: tuple[str, ...] = ()) -> Column:
    """Lookup form of a segment: no noise, no ignored semantic tags, no ADV- or CONJ- before an L enclitic."""
    ignored = [f"{family}/{value}" for family in SEM_FAMILIES for value in ignored_sem_tags]
    kept = F.filter(tokens(seg), lambda t: ~is_noise(t) & ~t.isin(*ignored) if ignored else ~is_noise(t))
    return joined(F.transform(kept, lambda t: F.when(
        t.startswith("ADV-L") | t.startswith("CONJ-L"), F.substr(t, F.instr(t, "-") + 1)).otherwise(t)))


def drop_sem_tags(seg: Column) -> Column:
    return joined(F.filter(tokens(seg), lambda t: tag_value(t, *SEM_FAMILIES).isNull()))


def next_class(nxt: Column) -> tuple[Column, Column]:
    """(word class, inflection) implied by the segment that follows a span."""
    head = F.substring_index(nxt, " ", 1)
    plain, internal = head.isin(*C.POS_TAGS), head.isin(*INTERNAL_POS_TAGS)
    derived = F.get(F.filter(tokens(nxt), lambda t: t.isin(*DERIVATION_TAGS)), F.lit(0))
    word_class = F.when(plain, head).when(internal, F.substr(head, F.lit(2))) \
        .otherwise(F.coalesce(F.upper(F.substring(derived, 5, 1)), F.lit("")))
    return word_class, F.when(plain | internal, F.substr(nxt, F.length(head) + 2)).otherwise("")


# --- finished text ---------------------------------------------------------

def _mark_internal(text: Column, marks: Callable[[Column], Column], trigger: Callable[[Column], Column],
                   distance: int) -> Column:
    """Prefix 'i' to tokens that an inner trigger token follows, at least ``distance`` tokens later."""
    def last_trigger(toks):
        return F.array_max(F.transform(toks, lambda t, i: F.when(trigger(t) & (i < F.size(toks) - 1), i)))

    return bind(tokens(text), lambda toks: bind(last_trigger(toks), lambda last: joined(F.transform(
        toks, lambda t, i: F.when(marks(t) & (i + distance <= last), F.concat(F.lit("i"), t)).otherwise(t)))))


def mark_internal_sem(text: Column, lone_u: bool) -> Column:
    """Turn 'Sem/' into 'iSem/' wherever a derivational morpheme (or U) follows later."""
    return bind(text, lambda whole: F.when(whole.contains("Sem/"), _mark_internal(
        whole, lambda t: tag_value(t, "Sem").isNotNull(),
        lambda t: is_derivation(t) | (t == "U") if lone_u else is_derivation(t), 1)).otherwise(whole))


def mark_internal_pos(text: Column) -> Column:
    """Prefix 'i' to a part of speech when a POS, U or capitals token follows at least two tokens later."""
    return _mark_internal(text, lambda t: t.isin(*C.POS_TAGS),
                          lambda t: t.isin("U", *C.POS_TAGS) | t.rlike(CAPITALS), 2)


def collapse_spaces(text: Column) -> Column:
    return F.regexp_replace(text, "  +", " ")


def drop_sense(key: Column, sense: Column) -> Column:
    """``key`` without the semantic tags whose one or two values, in order, are the array ``sense``.

    Only what follows the last space before the first semantic tag is taken apart, since keys can be very long.
    """
    def named(t, place):
        return F.coalesce(tag_value(t, *SEM_FAMILIES) == F.get(sense, F.lit(place)), F.lit(False))

    def chosen(toks, t, i):
        pair = (named(t, 0) & named(F.get(toks, i + 1), 1)) | (named(t, 1) & (i > 0) & named(F.get(toks, i - 1), 0))
        return F.when(F.size(sense) == 2, pair).otherwise(named(t, 0))

    def without(k, before):
        """``before`` counts the characters ahead of the first token that may be a semantic tag."""
        kept = bind(tokens(F.substr(k, before + 1)), lambda toks: F.filter(toks, lambda t, i: ~chosen(toks, t, i)))
        head = F.when(before > 0, F.substr(k, F.lit(1), before - 1))
        return F.concat_ws(" ", head, bind(kept, lambda toks: F.when(F.size(toks) > 0, joined(toks))))

    ahead = bind(F.substring_index(key, "Sem/", 1), lambda text: F.length(text) - F.length(F.substring_index(text, " ", -1)))
    return F.when(key.contains("Sem/"), bind(F.struct(key.alias("key"), ahead.alias("before")), lambda k: without(
        k["key"], k["before"]))).otherwise(key)
