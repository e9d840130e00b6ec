"""Reading the lexicon tables with fixed types and their declared column defaults.

A raw dump does not always apply column defaults, so NOT NULL columns with a
default can arrive null. ``load_lexicon`` applies them once, at the edge, so
every job downstream sees the declared data model.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEXEME_SCHEMA = T.StructType([
    T.StructField("lex_id", T.LongType()),
    T.StructField("lex_lexeme", T.StringType()),
    T.StructField("lex_wordclass", T.StringType()),
    T.StructField("lex_valence", T.LongType()),
    T.StructField("lex_language", T.StringType()),
    T.StructField("lex_stem", T.StringType()),
    T.StructField("lex_semclass", T.StringType()),
    T.StructField("lex_sem2", T.StringType()),
    T.StructField("lex_register", T.StringType()),
    T.StructField("lex_gender", T.StringType()),
    T.StructField("lex_tiebreak", T.StringType()),
    T.StructField("lex_info", T.StringType()),
    T.StructField("lex_verbframe", T.StringType()),
    T.StructField("lex_oldspelling", T.StringType()),
    T.StructField("lex_definition", T.StringType()),
    T.StructField("lex_misc", T.StringType()),
    T.StructField("lex_ctime", T.TimestampType()),
    T.StructField("lex_stamp", T.TimestampType()),
    T.StructField("wp_uid", T.LongType()),
])

ATTRS_SCHEMA = T.StructType([
    T.StructField("lex_id", T.LongType()),
    T.StructField("let_attrs", T.LongType()),
    T.StructField("lex_sandhi", T.LongType()),
])

LINKS_SCHEMA = T.StructType([
    T.StructField("lex_id", T.LongType()),
    T.StructField("lex_syn", T.LongType()),
    T.StructField("syn_order", T.LongType()),
    T.StructField("syn_rule", T.StringType()),
    T.StructField("gsyn_stamp", T.TimestampType()),
])

WORD_CLASS_SCHEMA = T.StructType([
    T.StructField("wc_class", T.StringType()),
    T.StructField("wc_eng", T.StringType()),
    T.StructField("wc_dan", T.StringType()),
    T.StructField("wc_kal", T.StringType()),
])

SEMANTIC_CLASS_SCHEMA = T.StructType([
    T.StructField("sem_code", T.StringType()),
    T.StructField("sem_eng", T.StringType()),
    T.StructField("sem_dan", T.StringType()),
    T.StructField("sem_kal", T.StringType()),
    T.StructField("sem_misc", T.StringType()),
])

VALENCE_SCHEMA = T.StructType([
    T.StructField("val_id", T.LongType()),
    T.StructField("val_code", T.StringType()),
    T.StructField("val_langs", T.LongType()),
    T.StructField("val_eng", T.StringType()),
    T.StructField("val_dan", T.StringType()),
    T.StructField("val_kal", T.StringType()),
])

DOMAIN_SCHEMA = T.StructType([
    T.StructField("dom_id", T.LongType()),
    T.StructField("dom_code", T.StringType()),
    T.StructField("dom_eng", T.StringType()),
    T.StructField("dom_dan", T.StringType()),
    T.StructField("dom_kal", T.StringType()),
])

# Table name in storage -> schema. Names are the file names under a lexicon folder.
TABLES = {
    "lexemes": LEXEME_SCHEMA,
    "lexeme_attrs": ATTRS_SCHEMA,
    "lexeme_links": LINKS_SCHEMA,
    "word_classes": WORD_CLASS_SCHEMA,
    "semantic_classes": SEMANTIC_CLASS_SCHEMA,
    "valence_frames": VALENCE_SCHEMA,
    "subject_domains": DOMAIN_SCHEMA,
}

# Declared defaults of NOT NULL columns: column -> literal (None means "load time").
LEXEME_DEFAULTS = {
    "lex_valence": 0,
    "lex_semclass": "UNK",
    "lex_sem2": "UNK",
    "lex_register": "nnn",
    "lex_tiebreak": "",
    "lex_definition": "",
    "lex_ctime": None,
    "lex_stamp": None,
}
LINK_DEFAULTS = {"syn_order": 255, "gsyn_stamp": None}
SEMANTIC_CLASS_DEFAULTS = {"sem_misc": ""}
VALENCE_DEFAULTS = {"val_langs": 3}


@dataclass
class Lexicon:
    """The base tables of one lexicon, typed and with defaults applied."""

    lexemes: DataFrame
    attrs: DataFrame
    links: DataFrame
    word_classes: DataFrame
    semantic_classes: DataFrame
    valence_frames: DataFrame
    domains: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """The tables under their storage names."""
        return {
            "lexemes": self.lexemes,
            "lexeme_attrs": self.attrs,
            "lexeme_links": self.links,
            "word_classes": self.word_classes,
            "semantic_classes": self.semantic_classes,
            "valence_frames": self.valence_frames,
            "subject_domains": self.domains,
        }


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def _with_defaults(df: DataFrame, defaults: dict, load_time: Column) -> DataFrame:
    out = []
    for name in df.columns:
        if name in defaults:
            value = defaults[name]
            fill = load_time if value is None else F.lit(value)
            out.append(F.coalesce(F.col(name), fill.cast(df.schema[name].dataType)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(out)


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one base table with its fixed schema (no inference)."""
    schema = TABLES[name]
    location = os.path.join(path, f"{name}.{fmt}")
    if fmt == "parquet":
        return _typed(spark.read.parquet(location), schema)
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(location)
    return reader.json(location)


def raw_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The typed base tables as they are stored, without defaults; empty if ``path`` holds none of them."""
    found, missing = {}, None
    for name in TABLES:
        try:
            found[name] = read_table(spark, path, name, fmt)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            missing = error
    if found and missing:
        raise missing
    return found


def _time_column(load_time) -> Column:
    if load_time is None:
        return F.current_timestamp()
    if isinstance(load_time, Column):
        return load_time
    if isinstance(load_time, dt.datetime):
        return F.lit(load_time).cast("timestamp")
    return F.lit(str(load_time)).cast("timestamp")


def apply_defaults(raw: dict[str, DataFrame], load_time=None) -> Lexicon:
    """Apply the declared column defaults to typed base tables."""
    now = _time_column(load_time)
    return Lexicon(
        lexemes=_with_defaults(raw["lexemes"], LEXEME_DEFAULTS, now),
        attrs=raw["lexeme_attrs"],
        links=_with_defaults(raw["lexeme_links"], LINK_DEFAULTS, now),
        word_classes=raw["word_classes"],
        semantic_classes=_with_defaults(raw["semantic_classes"], SEMANTIC_CLASS_DEFAULTS, now),
        valence_frames=_with_defaults(raw["valence_frames"], VALENCE_DEFAULTS, now),
        domains=raw["subject_domains"],
    )


def load_lexicon(spark: SparkSession, path: str, load_time=None, fmt: str = "parquet") -> Lexicon:
    """Read the seven base tables under ``path`` and apply their defaults.

    ``load_time`` fills null creation and change times (default: now). Nothing
    else changes: no trimming, case folding or dropping of orphan rows.
    """
    raw = {name: read_table(spark, path, name, fmt) for name in TABLES}
    return apply_defaults(raw, load_time)


def lexicon_from_frames(frames: dict[str, DataFrame], load_time=None) -> Lexicon:
    """Build a lexicon from DataFrames keyed by table name (for in-memory inputs)."""
    raw = {name: _typed(frames[name], schema) for name, schema in TABLES.items()}
    return apply_defaults(raw, load_time)
