"""Vocabularies and constants of the lexicon and of CG text.

These values define the data model and must stay exactly as listed: they are
the tag names, codes and bit positions that stored data and annotated text use.
"""

from __future__ import annotations

from dataclasses import dataclass

# Part-of-speech tokens that close a CG reading.
POS_TAGS = ("N", "V", "Pali", "Conj", "Adv", "Interj", "Pron", "Prop", "Num", "Symbol")

# Oblique cases that a dictionary lookup may rewrite to the absolutive.
OBLIQUE_CASES = ("Rel", "Trm", "Abl", "Lok", "Aeq", "Ins", "Via", "Nom", "Akk")

# Tag families that carry no meaning for lookup ("noise tags") ...
NOISE_TAG_FAMILIES = ("Gram", "Dial", "Orth", "Olang", "OLang", "Heur", "Hyb", "Err")
# ... except these grammatical tags, which stay in lookup keys.
KEPT_GRAM_TAGS = ("HV", "IV", "TV", "Refl")

# Enclitic particles that are detached from a reading and re-attached at the end.
ENCLITICS = ("LI", "LU", "LUUNNIIT")

# Semantic tags that the glosser may skip when it looks for a reading's sense.
SKIPPABLE_SEM_TAGS = (
    "an", "Be", "CognitiveMaking", "dur", "event", "Fem", "FirstName", "Geo", "H", "HH",
    "Hprof", "Hum", "Hunt", "inst", "Location", "LastName", "Mailadresse", "Mask",
    "ModeOfMovement", "Remove", "sem", "temp", "Time", "Unit", "Url", "misse",
)

# Semantic tags that the glosser ignores in lookup keys.
IGNORED_GLOSS_SEM_TAGS = ("Concessive", "Temporal")

# Bits of the lexeme attribute flag set, from bit 0 upwards.
ATTR_FLAGS = (
    ("hidden", 1),
    ("root", 2),
    ("artificial", 4),
    ("archaic", 8),
    ("alternate", 16),
    ("plural_only", 32),
    ("mass", 64),
    ("abbreviation", 128),
    ("acronym", 256),
    ("derived_morph", 512),
    ("enclitic", 1024),
    ("strict_stem", 2048),
    ("qual_plus", 4096),
    ("qual_minus", 8192),
    ("quant_plus", 16384),
    ("quant_minus", 32768),
)
HIDDEN_BIT = 1
PLURAL_ONLY_BIT = 32

# Flags that a published entry carries in its ``attrs`` object, in output order.
PUBLISHED_FLAGS = ("archaic", "plural_only", "mass", "abbreviation", "acronym", "derived_morph", "enclitic")

# Sandhi codes 1..6; 0 means none.
SANDHI_CODES = {1: "tru", 2: "add", 3: "gem", 4: "rec", 5: "rep", 6: "dep"}

# Lexicon word class (capitalised) -> part of speech written in glossed text.
WORD_CLASS_POS = {
    "T": "N", "V": "V", "Pali": "Pali", "Conj": "Conj", "Adv": "Adv", "Intj": "Interj",
    "Pron": "Pron", "Prop": "Prop", "Num": "Num", "Symbol": "Symbol", "Adj": "Adj",
    "Part": "Part", "Prep": "Prep",
}

# The catalogues of languages and grammatical genders, which no table holds.
LANGUAGES = ("kal", "eng", "dan", "lat", "fra", "deu")
GENDERS = ("c", "n", "m", "f")

# Semantic class sentinels.
UNKNOWN_CLASS = "UNK"
LIBRARY_CLASS = "meta-cat-lib"

# Register values that mean "no subject domain".
NO_DOMAIN_REGISTERS = ("0", "nnn", "")

# Contemporative-mood expansion: indicative subjects (outer) and objects (inner).
CONT_SUBJECTS = ("1Sg", "2Sg", "3Sg", "1Pl", "2Pl", "3Pl")
CONT_OBJECTS = ("3SgO", "3PlO")

# Dictionary forms probed after the actual inflection.
NOMINAL_BASE_FORMS = ("Abs Sg", "Ins Sg", "Abs Pl", "Ins Pl")
INTRANSITIVE_BASE_FORMS = ("Ind 3Sg", "Ind 3Pl")
TRANSITIVE_BASE_FORMS = ("Ind 3Sg 3SgO", "Ind 3Pl 3PlO", "Ind 3Sg 3PlO", "Ind 3Pl 3SgO")

# Glossing: prefixes that may be dropped from a key and restored in the output.
DROPPABLE_PREFIXES = ("Prefix/TA", "Prefix/AA")


@dataclass(frozen=True)
class AnnotationConfig:
    """Tunable vocabularies of the annotators (defaults are the standard ones)."""

    skippable_sem_tags: tuple[str, ...] = SKIPPABLE_SEM_TAGS


DEFAULT_CONFIG = AnnotationConfig()
