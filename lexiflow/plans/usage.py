"""Reports on how words are used in running text: in what company, in what subject and in what construction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiflow import config as C
from lexiflow.functions import cg
from lexiflow.functions.text import rstrip_ws, rx
from lexiflow.operators import corpus as CO
from lexiflow.operators import lexicon as LX
from lexiflow.operators.skew import lookup_join
from lexiflow.plans.editorial import words_and_lemmas
from lexiflow.plans.reports import known_lemmas
from lexiflow.session import materialize
from lexiflow.sources.lexicon import Lexicon

BLOCK_WORDS = 10_000
OBJECT_ENDING = r"^[0-9]?(Sg|Pl|Du)O$"
VALENCE_CHANGES = ("Gram/HV", "Gram/Refl")


def uses_in_context(lines: DataFrame, width: int) -> DataFrame:
    """Every use of every lemma: (lemma, doc_id, line_no, before, form, after).

    Documents are handled in blocks of words; those next to an edge go to both blocks, so a word there has its whole
    context. Words get their lemmas first, since their context takes many times the room and is better not moved for a join.
    """
    words, lemmas = words_and_lemmas(lines)
    of_word = lemmas.groupBy("doc_id", "word_no").agg(F.collect_list("lemma").alias("lemmas"))
    size = max(BLOCK_WORDS, width)
    block, place = F.floor(F.col("word_no") / size), F.pmod("word_no", F.lit(size))
    blocks = F.array(block, F.when(place < width, block - 1), F.when(place >= size - width, block + 1))
    near = Window.partitionBy("doc_id", "_block").orderBy("word_no")
    placed = words.join(of_word, ["doc_id", "word_no"], "left") \
        .withColumn("_block", F.explode(F.filter(blocks, lambda b: b.isNotNull()))) \
        .withColumn("before", F.collect_list("form").over(near.rowsBetween(-width, -1))) \
        .withColumn("after", F.collect_list("form").over(near.rowsBetween(1, width))).filter(F.col("_block") == block)
    return placed.select(F.explode("lemmas").alias("lemma"), "doc_id", "line_no", "before", "form", "after")


def concordance(lines: DataFrame, path: str, width: int = 5) -> DataFrame:
    """Every use of every lemma with up to ``width`` word forms on either side, written to the new folder ``path``.

    Returns (lemma, doc_id, line_no, before, form, after), read back. The files are sorted by lemma, and each covers
    a range of its own, so a filter on ``lemma`` reads that lemma's part alone.
    """
    order = ["lemma", "doc_id", "line_no"]
    uses_in_context(lines, width).repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    return lines.sparkSession.read.parquet(path)


def _tags(text: Column) -> Column:
    """The tokens behind the quoted lemma that ``text`` starts with."""
    rest = F.regexp_replace(text, rx(r'^\t?"[^"]*"'), "")
    return F.filter(F.slice(cg.tokens(rest), 2, F.length(rest) + 1), lambda t: t != "")


def _readings(lines: DataFrame) -> DataFrame:
    """(doc_id, line_no, lemma, tags, pos_at) of readings with a part of speech behind their lemma."""
    return _with_pos(lines.select("doc_id", "line_no", CO.reading_lemma(F.col("line")).alias("lemma"), "line")
                     .filter(F.col("lemma").isNotNull()), "line")


def _with_pos(texts: DataFrame, text: str) -> DataFrame:
    """``texts`` with ``tags`` and the position ``pos_at`` of the first part of speech in place of ``text``; rows without one go."""
    return texts.withColumn("tags", _tags(rstrip_ws(F.col(text)))).drop(text) \
        .withColumn("pos_at", cg.first_where(F.col("tags"), lambda t: t.isin(*C.POS_TAGS))).filter("pos_at > 0")


def _stems(texts: DataFrame) -> DataFrame:
    """``texts`` with ``stem``, the lemma and its derivational morphemes, and ``pos``; only derived ones stay."""
    morphemes = F.filter(cg.leading(F.col("tags"), F.col("pos_at")), lambda t: ~t.contains("/") | t.startswith("Der/"))
    return texts.withColumn("_morphemes", morphemes).filter(F.exists("_morphemes", lambda t: t.startswith("Der/"))) \
        .withColumn("stem", F.concat(F.lit('"'), "lemma", F.lit('" '), cg.joined(F.col("_morphemes")))) \
        .withColumn("pos", F.get("tags", F.col("pos_at") - 1)).drop("_morphemes", "tags", "pos_at", "lemma")


def derived_word_candidates(lines: DataFrame, index: DataFrame) -> DataFrame:
    """Derived words that no stored analysis covers as a whole: (stem, pos, n_readings, n_docs).

    Valence, semantic and noise tags make no difference to a stem.
    """
    found = _stems(_readings(lines)).dropDuplicates(["doc_id", "line_no"])
    per_doc = found.groupBy("stem", "pos", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_doc.groupBy("stem", "pos").agg(F.sum("n").alias("n_readings"), F.count(F.lit(1)).alias("n_docs"))
    stored = _stems(_with_pos(known_lemmas(index, keep=["key"]), "key")).select("stem", "pos").distinct()
    return counts.join(stored, ["stem", "pos"], "left_anti")


def check_valence_use(lines: DataFrame, lexemes: DataFrame, index: DataFrame) -> DataFrame:
    """Verbs used with an object but stored as intransitive, or the other way round: (lemma, stored, n_transitive, n_other).

    Verbs whose lexemes disagree are left out, and so are readings with a tag or morpheme that changes valence.
    """
    verbs = lexemes.filter(F.col("lex_wordclass") == "v").select("lex_id", F.coalesce("lex_valence", F.lit(0)).alias("valence"))
    stored = known_lemmas(index.filter(~F.col("key").contains(" Der/"))).join(verbs, "lex_id").groupBy("lemma").agg(
        F.min("valence").alias("low"), F.max("valence").alias("high")).filter((F.col("low") == F.col("high")) & F.col("low").isin(1, 2)) \
        .select("lemma", F.when(F.col("low") == 1, "IV").otherwise("TV").alias("stored"))
    tags, at = F.col("tags"), F.col("pos_at")
    changed = F.exists(tags, lambda t: t.isin(*VALENCE_CHANGES) | t.startswith("Der/"))
    uses = _readings(lines).filter((F.get(tags, at - 1) == "V") & ~changed).select(
        "doc_id", "line_no", "lemma", F.exists(F.slice(tags, at + 1, F.size(tags)), lambda t: t.rlike(OBJECT_ENDING)).alias("transitive"))
    counts = uses.dropDuplicates(["doc_id", "line_no"]).groupBy("lemma").agg(
        F.count_if("transitive").alias("n_transitive"), F.count_if(~F.col("transitive")).alias("n_other"))
    contradicting = F.when(F.col("stored") == "IV", F.col("n_transitive")).otherwise(F.col("n_other"))
    return stored.join(counts, "lemma").filter(contradicting > 0).select("lemma", "stored", "n_transitive", "n_other")


def document_subjects(lines: DataFrame, lex: Lexicon) -> DataFrame:
    """Subject domains of each document: (doc_id, domain_id, n_words, doc_words, lift).

    A word has the domains of all published entries of its lemmas. ``lift`` compares their share in the document
    with that in the whole corpus. Domains are looked up first, so words without any go early, and the others
    are counted by document and set of domains.
    """
    _, lemmas = words_and_lemmas(lines)
    domains = LX.attach_domain(LX.published_lexemes(lex).select("lex_id", "lex_register"), lex.domains) \
        .filter(F.col("domain").isNotNull()).select("lex_id", F.col("domain.id").alias("domain_id"))
    of_lemma = known_lemmas(LX.analysis_index(lex.lexemes)).join(domains, "lex_id").select("lemma", "domain_id").distinct()
    of_word = lookup_join(lemmas, materialize(of_lemma), "lemma").groupBy("doc_id", "word_no") \
        .agg(F.array_sort(F.collect_set("domain_id")).alias("domains"))
    found = materialize(of_word.groupBy("doc_id", "domains").agg(F.count(F.lit(1)).alias("n")))
    in_doc = found.groupBy("doc_id").agg(F.sum("n").alias("doc_words"))
    per_domain = found.select("doc_id", "n", F.explode("domains").alias("domain_id")).groupBy("doc_id", "domain_id").agg(F.sum("n").alias("n_words"))
    share = found.select("n", F.explode("domains").alias("domain_id")).groupBy("domain_id").agg(
        (F.sum("n") / F.lit(found.agg(F.sum("n")).first()[0])).alias("share"))
    return per_domain.join(in_doc, "doc_id").join(share, "domain_id").select(
        "doc_id", "domain_id", "n_words", "doc_words", (F.col("n_words") / F.col("doc_words") / F.col("share")).alias("lift"))
