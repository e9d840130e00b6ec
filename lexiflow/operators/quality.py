"""Data-quality checks: published export records and the lexicon tables.

Export records are JSON text, parsed once into VARIANT values; JSON types,
absent fields and JSON nulls are all distinguishable there. Every check
returns fault rows; counting and verdicts are aggregations over them.
Duplicates are found with a per-key minimum (a partial aggregate) and a join
back, not with a window holding all rows of one key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow import config as C
from lexiflow.operators import lexicon as LX
from lexiflow.session import checked_broadcast, materialize
from lexiflow.sources.lexicon import Lexicon

REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"
REQUIRED_DATASETS = ("lexicon", "word_classes", "semantic_classes", "valence_frames", "domains")
CATALOG_KEYS = {"word_classes": "code", "semantic_classes": "code", "valence_frames": "id", "domains": "id"}
# Catalogue -> the field that entries refer to, and the fault of naming an unknown value of it.
REFERENCES = {
    "word_classes": ("code", "unknown_word_class"), "valence_frames": ("code", "unknown_valence"),
    "semantic_classes": ("code", "unknown_semantic_class"), "domains": ("id", "unknown_domain"),
}
REFERENCE_RULES = tuple(rule for _, rule in REFERENCES.values())


# ---------------------------------------------------------------------------
# Variant helpers
# ---------------------------------------------------------------------------

def parse_records(records: DataFrame) -> DataFrame:
    """Add ``v`` (the parsed body, null when not valid JSON) and ``kind`` (its JSON type).

    The parser ignores what follows a complete value. Each body is therefore parsed as the first
    of two items of an array: with anything but white space behind it, the items are not two.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(",0]")))
    alone = F.size(F.try_variant_get(listed, "$", "array<variant>")) == 2
    return records.withColumn("v", F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))) \
        .withColumn("kind", F.schema_of_variant("v"))


def parse_once(records: DataFrame) -> DataFrame:
    """Parsed records, stored, so that every check reads the same values; parsed ones are returned as they are.

    Of a field name repeated in an object the last value counts, in any session.
    """
    if "v" in records.columns:
        return records
    spark = records.sparkSession
    before = spark.conf.get(REPEATED_NAMES)
    spark.conf.set(REPEATED_NAMES, "true")
    try:
        return materialize(parse_records(records.select("export_id", "rec_id", "dataset", "body")))
    finally:
        spark.conf.set(REPEATED_NAMES, before)


def field(v: Column, name: str) -> Column:
    """A top-level field as a variant; null when absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def stored_object() -> Column:
    """Whether a parsed record is an object, by its stored ``kind``; finding the type anew reads the whole value."""
    return F.coalesce(F.col("kind").startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))


def is_falsy(x: Column) -> Column:
    """Absent, null, false, 0, '', [] or {} (the values that test as false)."""
    kind = F.schema_of_variant(x)
    num = F.try_variant_get(x, "$", "double")
    return (x.isNull() | F.is_variant_null(x)
            | ((kind == "STRING") & (F.try_variant_get(x, "$", "string") == ""))
            | ((kind == "BOOLEAN") & ~F.try_variant_get(x, "$", "boolean"))
            | (~kind.isin("STRING", "BOOLEAN") & ~kind.startswith("ARRAY") & ~kind.startswith("OBJECT")
               & (num == 0))
            | (kind.startswith("ARRAY") & (F.size(F.try_variant_get(x, "$", "array<variant>")) == 0))
            | (kind == "OBJECT<>"))


def json_text(x: Column) -> Column:
    return F.when(x.isNotNull(), F.to_json(x))


def _first_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Mark ``is_repeat`` on all rows but the one with the smallest rec_id per key."""
    first = df.groupBy(*keys).agg(F.min("rec_id").alias("_first"))
    return df.join(first, keys).withColumn("is_repeat", F.col("rec_id") != F.col("_first")).drop("_first")


# ---------------------------------------------------------------------------
# Q1-Q4: published exports
# ---------------------------------------------------------------------------

def check_entries(records: DataFrame) -> DataFrame:
    """Structural faults of entry records: (export_id, rec_id, rule, entry_id)."""
    parsed = parse_once(records)
    exports = records.select("export_id").distinct()
    entries = parsed.filter(F.col("dataset") == "lexicon")
    no_entries = exports.join(entries.select("export_id").distinct(), "export_id", "left_anti").select(
        "export_id", F.lit(None).cast("long").alias("rec_id"), F.lit("no_entries").alias("rule"),
        F.lit(None).cast("string").alias("entry_id"))
    v, entry_id = F.col("v"), field(F.col("v"), "id")
    keyed = entries.withColumn("_obj", stored_object()).withColumn("entry_id", F.when(F.col("_obj"), json_text(entry_id)))
    dup = _first_per_key(keyed.filter(F.col("_obj") & ~is_falsy(entry_id)).select("export_id", "rec_id", "entry_id"),
                         ["export_id", "entry_id"]) \
        .filter("is_repeat").select("export_id", "rec_id", F.lit("duplicate_id").alias("rule"), "entry_id")
    checks = [
        ("missing_headword", is_falsy(field(v, "kalaallisut"))),
        ("missing_word_class", is_falsy(field(v, "word_class"))),
        ("english_not_list", ~is_array(field(v, "english"))),
        ("danish_not_list", ~is_array(field(v, "danish"))),
        ("semantic_classes_not_list", ~is_array(field(v, "semantic_classes"))),
        ("attrs_not_object", ~is_object(field(v, "attrs"))),
        ("domain_not_object", field(v, "domain").isNotNull() & ~F.is_variant_null(field(v, "domain"))
         & ~is_object(field(v, "domain"))),
    ]
    rules = F.when(~F.col("_obj"), F.array(F.lit("not_object"))).when(is_falsy(entry_id), F.array(F.lit("missing_id"))) \
        .otherwise(F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull()))
    faulty = keyed.select("export_id", "rec_id", F.explode(rules).alias("rule"), "entry_id")
    return no_entries.unionByName(dup).unionByName(faulty)


def check_catalog_keys(records: DataFrame) -> DataFrame:
    """Missing and duplicate keys in catalogue records: (export_id, dataset, rec_id, rule, key_value)."""
    parsed = parse_once(records).filter(F.col("dataset").isin(list(CATALOG_KEYS)))
    key = F.coalesce(*[F.when(F.col("dataset") == ds, field(F.col("v"), k)) for ds, k in CATALOG_KEYS.items()])
    keyed = parsed.withColumn("_key", key)
    bad = ~stored_object() | is_falsy(F.col("_key"))
    missing = keyed.filter(bad).select("export_id", "dataset", "rec_id", F.lit("missing_key").alias("rule"),
                                       F.lit(None).cast("string").alias("key_value"))
    good = keyed.filter(~bad).select("export_id", "dataset", "rec_id", json_text(F.col("_key")).alias("key_value"))
    dup = _first_per_key(good, ["export_id", "dataset", "key_value"]).filter("is_repeat").select(
        "export_id", "dataset", "rec_id", F.lit("duplicate_key").alias("rule"), "key_value")
    return missing.unionByName(dup)


def check_references(records: DataFrame) -> DataFrame:
    """Entries naming unknown catalogue values: (export_id, rec_id, entry_id, rule, value).

    All references stand in one long table, as do all known values, so records are read once for each.
    """
    parsed = parse_once(records).filter(stored_object())
    v, dataset = F.col("v"), F.col("dataset")
    known = materialize(parsed.select(
        "export_id", F.coalesce(*[F.when(dataset == ds, F.lit(rule)) for ds, (_, rule) in REFERENCES.items()]).alias("rule"),
        F.coalesce(*[F.when(dataset == ds, json_text(field(v, name))) for ds, (name, _) in REFERENCES.items()]).alias("value"))
        .filter(F.col("value").isNotNull()).distinct())

    def named(rule, value):
        return F.struct(F.lit(rule).alias("rule"), value.alias("value"))

    null_text, valence = F.lit("null"), field(v, "valence")
    references = F.array(
        F.array(named("unknown_word_class", F.coalesce(json_text(field(v, "word_class")), null_text))),
        F.when(valence.isNotNull() & ~F.is_variant_null(valence), F.array(named("unknown_valence", F.to_json(valence)))),
        F.when(is_array(field(v, "semantic_classes")), F.transform(
            F.try_variant_get(v, "$.semantic_classes", "array<variant>"),
            lambda e: named("unknown_semantic_class", F.to_json(e)))),
        F.when(is_object(field(v, "domain")), F.array(named(
            "unknown_domain", F.coalesce(json_text(F.try_variant_get(v, "$.domain.id", "variant")), null_text)))))
    used = parsed.filter(dataset == "lexicon").select(
        "export_id", "rec_id", F.coalesce(json_text(field(v, "id")), F.lit("?")).alias("entry_id"),
        F.explode(F.flatten(F.filter(references, lambda r: r.isNotNull()))).alias("r")) \
        .select("export_id", "rec_id", "entry_id", "r.*")
    return used.join(checked_broadcast(known), ["export_id", "rule", "value"], "left_anti") \
        .select("export_id", "rec_id", "entry_id", "rule", "value")


MISSING_DATASET = "missing_dataset"


def missing_datasets(records: DataFrame) -> DataFrame:
    """The required datasets that an export has no record of: (export_id, dataset)."""
    held = records.groupBy("export_id").agg(F.collect_set("dataset").alias("held"))
    required = F.array(*[F.lit(name) for name in REQUIRED_DATASETS])
    return held.select("export_id", F.explode(F.array_except(required, "held")).alias("dataset"))


def export_diagnostics(records: DataFrame) -> DataFrame:
    """All fault rows of every export in one shape: (export_id, dataset, rule, key, detail).

    Structural faults come first: missing datasets, faulty entries and faulty catalogue keys. References are
    checked only in exports without any of these, so every row is a fault by itself.
    """
    records = parse_once(records)
    missing = missing_datasets(records).select("export_id", "dataset", F.lit(MISSING_DATASET).alias("rule"),
                                               F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("detail"))
    entries = check_entries(records).filter(F.col("rule") != "no_entries").select(
        "export_id", F.lit("lexicon").alias("dataset"), "rule", F.col("rec_id").cast("string").alias("key"), F.col("entry_id").alias("detail"))
    keys = check_catalog_keys(records).select("export_id", "dataset", "rule", F.col("rec_id").cast("string").alias("key"),
                                              F.col("key_value").alias("detail"))
    structural = materialize(missing.unionByName(entries).unionByName(keys))
    sound = records.join(checked_broadcast(structural.select("export_id").distinct()), "export_id", "left_anti")
    references = check_references(sound).select("export_id", F.lit("lexicon").alias("dataset"), "rule",
                                                F.col("entry_id").alias("key"), F.col("value").alias("detail"))
    return structural.unionByName(references)


def validate_export(records: DataFrame, faults: DataFrame | None = None) -> DataFrame:
    """Per export: staged verdict with error and record counts.

    ``faults`` are the rows of ``export_diagnostics``, which decide; they are found here when not given.
    """
    records = parse_once(records)
    faults = faults if faults is not None else export_diagnostics(records)
    counts = records.groupBy("export_id").agg(*[
        F.sum(F.when(F.col("dataset") == ds, 1).otherwise(0)).cast("long").alias(f"n_{ds}")
        for ds in REQUIRED_DATASETS])
    reference = F.col("rule").isin(*REFERENCE_RULES)
    found = faults.groupBy("export_id").agg(
        F.count_if(F.col("rule") == MISSING_DATASET).alias("n_missing"), F.count_if(~reference).alias("n_structural"),
        F.count_if(reference).alias("n_reference"))
    return counts.join(found, "export_id", "left").fillna(0, ["n_missing", "n_structural", "n_reference"]).select(
        "export_id", "n_missing", "n_structural", "n_reference",
        ((F.col("n_structural") + F.col("n_reference")) == 0).alias("valid"),
        F.col("n_lexicon").alias("n_entries"), "n_word_classes", "n_semantic_classes", "n_valence_frames",
        F.col("n_domains"))


# ---------------------------------------------------------------------------
# Q5, Q6: lexicon tables
# ---------------------------------------------------------------------------

PRIMARY_KEYS = {
    "lexemes": ["lex_id"], "lexeme_attrs": ["lex_id"], "lexeme_links": ["lex_id", "lex_syn"],
    "word_classes": ["wc_class"], "semantic_classes": ["sem_code"], "valence_frames": ["val_id"],
    "subject_domains": ["dom_id"],
}
UNIQUE_KEYS = {
    "subject_domains": [["dom_code"]],
    "valence_frames": [["val_code"]],
    "lexemes": [["lex_lexeme", "lex_language", "lex_wordclass", "lex_valence", "lex_semclass", "lex_sem2",
                 "lex_register", "lex_tiebreak"]],
}
# NOT NULL columns without a default (defaulted ones are filled on load).
NOT_NULL = {
    "lexemes": ["lex_id", "lex_lexeme", "lex_wordclass", "lex_language"],
    "lexeme_attrs": ["lex_id", "let_attrs", "lex_sandhi"],
    "lexeme_links": ["lex_id", "lex_syn"],
    "word_classes": ["wc_class"], "semantic_classes": ["sem_code"], "valence_frames": ["val_id", "val_code"],
    "subject_domains": ["dom_id", "dom_code", "dom_eng"],
}


# Foreign keys: the column, the catalogue column that must hold it, and values that refer to nothing.
FOREIGN_KEYS = {
    "lexemes": [("lex_wordclass", ("word_classes", "wc_class"), ()), ("lex_semclass", ("semantic_classes", "sem_code"), ()),
                ("lex_sem2", ("semantic_classes", "sem_code"), ()), ("lex_valence", ("valence_frames", "val_id"), ("0",)),
                ("lex_register", ("subject_domains", "dom_id"), C.NO_DOMAIN_REGISTERS), ("lex_gender", None, C.GENDERS)],
    "lexeme_attrs": [("lex_id", ("lexemes", "lex_id"), ())],
    "lexeme_links": [("lex_id", ("lexemes", "lex_id"), ()), ("lex_syn", ("lexemes", "lex_id"), ())],
}


def _constraint_values(df: DataFrame, table: str) -> DataFrame:
    """One row per row of a table and constraint to check, with the constrained value as text.

    NOT NULL columns give a row only where they are null.
    """
    def check(kind, cols, value, severity="error"):
        return F.struct(F.lit(kind).alias("constraint_kind"), F.lit(",".join(cols)).alias("column_names"),
                        value.alias("value"), F.lit(severity).alias("severity"))

    def unique(kind, cols):
        return check(kind, cols, F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}))

    checks = [F.when(F.col(c).isNull(), check("not_null", [c], F.lit(""))) for c in NOT_NULL[table]]
    checks += [unique("primary_key", PRIMARY_KEYS[table])] + [unique("unique", cols) for cols in UNIQUE_KEYS.get(table, [])]
    for column, _, none in FOREIGN_KEYS.get(table, []):
        value = F.col(column).cast("string")
        used = value.isNotNull() & ~value.isin(*none) if none else value.isNotNull()
        checks.append(F.when(used, check("foreign_key", [column], value, "warning")))
    key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in PRIMARY_KEYS[table]])
    return df.select(F.lit(table).alias("table_name"), key.alias("key"),
                     F.explode(F.filter(F.array(*checks), lambda c: c.isNotNull())).alias("c")).select("table_name", "key", "c.*")


def check_constraints(lex: Lexicon) -> DataFrame:
    """Declared-constraint violations (after defaults):
    (table_name, constraint_kind, column_names, key, severity).

    The values of all constraints stand in one long table, written in one pass over the lexicon. Repeated keys
    are one count over it, and dangling references one anti join with all catalogue values.
    """
    tables = lex.tables()
    values = materialize(reduce(DataFrame.unionByName, (_constraint_values(tables[name], name) for name in PRIMARY_KEYS)))
    constraint = ["table_name", "constraint_kind", "column_names", "value"]
    keys = values.filter(F.col("constraint_kind").isin("primary_key", "unique"))
    repeated = keys.groupBy(*constraint).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    users: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for table, keyed in FOREIGN_KEYS.items():
        for column, known, _ in keyed:
            if known:
                users.setdefault(known, []).append((table, column))
    catalogues = [tables[table].select(F.explode(F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_names"))
                                                          for t, c in used])).alias("u"), F.col(column).cast("string").alias("value"))
                  for (table, column), used in users.items()]
    known = reduce(DataFrame.unionByName, catalogues).select("u.*", "value").distinct()
    dangling = values.filter("constraint_kind = 'foreign_key'").join(known, ["table_name", "column_names", "value"], "left_anti")
    found = values.filter("constraint_kind = 'not_null'").unionByName(keys.join(repeated, constraint, "left_semi")).unionByName(dangling)
    return found.select("table_name", "constraint_kind", "column_names", "key", "severity")


def source_warnings(lex: Lexicon) -> DataFrame:
    """Rows that indexing, tagging or export must skip or degrade: (kind, lex_id, code, detail)."""
    null_s = F.lit(None).cast("string")
    malformed = LX.malformed_analyses(lex.lexemes).select(
        F.lit("malformed_analysis").alias("kind"), "lex_id", null_s.alias("code"), F.col("line").alias("detail"))
    unknown_dom = LX.attach_domain(LX.published_lexemes(lex).select("lex_id", "lex_register"), lex.domains) \
        .filter("is_unknown").select(F.lit("unknown_domain").alias("kind"), "lex_id", null_s.alias("code"),
                                     F.col("register").alias("detail"))
    sandhi = lex.attrs.join(lex.lexemes.select("lex_id"), "lex_id", "left_semi") \
        .filter(~F.coalesce(F.col("lex_sandhi").between(0, 6), F.lit(False))).select(
        F.lit("unknown_sandhi").alias("kind"), "lex_id", null_s.alias("code"),
        F.col("lex_sandhi").cast("string").alias("detail"))
    verbal = lex.semantic_classes.filter(F.col("sem_code").startswith("V.") & (
        F.col("sem_eng").isNull() | ~F.col("sem_eng").startswith(":"))).select(
        F.lit("unmapped_verbal_class").alias("kind"), F.lit(None).cast("long").alias("lex_id"),
        F.col("sem_code").alias("code"), F.col("sem_eng").alias("detail"))
    wc = F.col("lex_wordclass")
    cap = F.concat(F.upper(F.substring(wc, 1, 1)), F.lower(F.substring(wc, 2, 1 << 20)))
    word_class = lex.lexemes.filter(~cap.isin(list(C.WORD_CLASS_POS)) | wc.isNull()).select(
        F.lit("unmapped_word_class").alias("kind"), "lex_id", wc.alias("code"), null_s.alias("detail"))
    return malformed.unionByName(unknown_dom).unionByName(sandhi).unionByName(verbal).unionByName(word_class)

