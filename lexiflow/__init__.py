"""lexiflow: a Spark-native engine for a multilingual dictionary and analysed text.

The library turns relational lexicon tables into published dictionary entries,
derives a morphological lookup index from stored analyses, adds semantic tags and
morpheme-by-morpheme translations to Constraint Grammar (CG) text in batch or as a
stream, validates published exports and keeps dated versions of the lexicon.

Every job is a plain function over DataFrames; see ``lexiflow.plans.queries`` for
the named jobs and ``README.md`` for an overview.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
