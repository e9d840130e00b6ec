"""Document quality from a sparse set of readable rules over text statistics."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, reduce
from operator import and_, eq
from unicodedata import category

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.sampling import sample_per_class
from lexiflow.llm.words import word_blocks

STATISTICS = ("words", "word_length", "upper_share", "digit_share", "symbol_share", "line_end_share",
              "distinct_share", "repeat_share", "longest_word")
UPPER, LOWER, DIGIT, SYMBOL = 1, 2, 3, 4
KINDS = {"Lu": UPPER, "Lt": UPPER, "Ll": LOWER, "Nd": DIGIT}


@cache
def kinds() -> np.ndarray:
    """The kind of every code point: a capital, a small letter, a digit, punctuation or another symbol, or none of these."""
    categories = map(category, map(chr, range(0x110000)))
    return np.fromiter((SYMBOL if c[0] in "PS" else KINDS.get(c, 0) for c in categories), np.uint8, 0x110000)


def text_statistics(text: bytes | None) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for one whole text; all 0 for a null or blank one.

    Lengths and shares count characters of any script, white space left out. ``distinct_share`` is the share of
    different words, ``repeat_share`` that of words equal to the word before.
    """
    counts, seen, previous = np.zeros(5, dtype=np.int64), set(), b""
    total = repeats = longest = 0
    for words in word_blocks(text or b""):
        joined = b" ".join(words).decode("utf-8", "replace")
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        counts += np.bincount(kinds()[codes[codes != 32]], minlength=5)
        repeats += sum(map(eq, words, [previous, *words]))
        seen.update(words)
        total += len(words)
        longest = max(longest, max(map(len, joined.split(" "))))
        previous = words[-1]
    if not total:
        return (0.0,) * len(STATISTICS)
    length, letters = counts.sum(), max(1, counts[UPPER] + counts[LOWER])
    return (float(total), length / total, counts[UPPER] / letters, counts[DIGIT] / length, counts[SYMBOL] / length,
            (text.count(b"\n") + 1) / total, len(seen) / total, repeats / total, float(longest))


def statistics(text: Column | str = "text") -> Column:
    """Column function: a struct with the ``STATISTICS`` of whole texts."""

    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=list(STATISTICS), dtype="float64")

    return measure((F.col(text) if isinstance(text, str) else text).cast("binary"))


@dataclass(frozen=True)
class Rule:
    """A weight for texts whose statistics all lie above ``low`` and at most at ``high``."""

    bounds: tuple[tuple[str, float, float], ...]
    weight: float = 0.0

    def holds(self, values: np.ndarray) -> np.ndarray:
        found = np.ones(len(values), dtype=bool)
        for name, low, high in self.bounds:
            column = values[:, STATISTICS.index(name)]
            found &= (column > low) & (column <= high)
        return found

    def condition(self, of: Column) -> Column:
        parts = [of[name] > low for name, low, _ in self.bounds if low > -np.inf]
        parts += [of[name] <= high for name, _, high in self.bounds if high < np.inf]
        return reduce(and_, parts)

    def __str__(self) -> str:
        return f"{self.weight:+.3f} if " + " and ".join(f"{low:.4g} < {name} <= {high:.4g}" for name, low, high in self.bounds)


@dataclass(frozen=True)
class QualityRules:
    """A logistic score: an offset and the weights of the rules that hold."""

    offset: float
    rules: tuple[Rule, ...]

    def score(self, of: Column) -> Column:
        """Chance of good quality, as a Spark expression over a ``statistics`` struct."""
        total = F.lit(self.offset)
        for rule in self.rules:
            total = total + F.when(rule.condition(of), F.lit(rule.weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def tree_rules(values: np.ndarray, residual: np.ndarray, depth: int, least: int,
               bounds: dict | None = None) -> list[tuple[Rule, float]]:
    """Grow a regression tree; return a rule for each of its nodes but the root, and each node's mean."""
    best = None
    for i, name in enumerate(STATISTICS if depth else ()):
        order = np.argsort(values[:, i], kind="stable")
        column, below = values[order, i], np.cumsum(residual[order])
        n = np.arange(1, len(column))
        allowed = (column[1:] > column[:-1]) & (n >= least) & (len(column) - n >= least)
        if allowed.any():
            gain = np.where(allowed, below[:-1] ** 2 / n + (below[-1] - below[:-1]) ** 2 / (len(column) - n), -np.inf)
            k = int(gain.argmax())
            if best is None or gain[k] > best[0] + 1e-9:
                best = gain[k], name, i, float((column[k] + column[k + 1]) / 2)
    if best is None:
        return []
    _, name, i, cut = best
    found = []
    for side in (values[:, i] <= cut, values[:, i] > cut):
        low, high = (bounds or {}).get(name, (-np.inf, np.inf))
        inner = (bounds or {}) | {name: (low, cut) if side is not None and values[side][0, i] <= cut else (cut, high)}
        rule = Rule(tuple((n, *inner[n]) for n in sorted(inner)))
        found.append((rule, float(residual[side].mean())))
        found += tree_rules(values[side], residual[side], depth - 1, least, inner)
    return found


def fit_rules(values: np.ndarray, good: np.ndarray, trees: int = 40, depth: int = 3, lasso: float = 0.0005,
              steps: int = 1500, seed: int = 7) -> QualityRules:
    """Take rules from boosted trees, then keep the few that a lasso logistic regression needs."""
    if not len(good) or good.min() == good.max():
        chance = (good.sum() + 1) / (len(good) + 2)
        return QualityRules(float(np.log(chance / (1 - chance))), ())
    rng = np.random.default_rng(seed)
    offset = float(np.log(good.mean() / (1 - good.mean())))
    score, rules = np.full(len(good), offset), {}
    for _ in range(trees):
        residual = good - 1 / (1 + np.exp(-score))
        some = rng.random(len(good)) < 0.5
        nodes = tree_rules(values[some], residual[some], depth, max(5, len(good) // 500)) if some.any() else []
        for rule, mean in nodes:
            rules.setdefault(rule.bounds, rule)
            score += 0.5 * mean * rule.holds(values)
    if not rules:
        return QualityRules(offset, ())
    found = list(rules.values())
    held = np.stack([rule.holds(values) for rule in found], axis=1).astype(np.float64)
    step = 4 * len(good) / np.linalg.norm(np.c_[held, np.ones(len(good))], 2) ** 2
    weights = ahead = np.zeros(len(found))
    free = free_ahead = offset
    pace = 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(held @ ahead + free_ahead))) - good
        moved = ahead - step * (held.T @ error) / len(good)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * lasso, 0)
        free_moved = free_ahead - step * error.mean()
        following = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / following * (moved - weights)
        free_ahead = free_moved + (pace - 1) / following * (free_moved - free)
        weights, free, pace = moved, free_moved, following
    kept = np.flatnonzero(np.abs(weights) > 1e-6)
    return QualityRules(float(free), tuple(Rule(found[i].bounds, float(weights[i])) for i in kept))


def train_quality_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
                        text: str = "text", per_class: int = 5000, seed: int = 7) -> QualityRules:
    """Fit rules on about ``per_class`` labelled documents of each class.

    ``labels`` has ``key`` and ``label`` (1 good, 0 bad; null rows are ignored). Only the
    bounded sample is joined to ``docs``, and only its statistics reach the driver. Repeated rows count each. Without
    labels of both kinds, or with empty tables, the score is the same for every text.
    """
    marks = labels.select(F.col(key).alias("key"), (F.col(label) == 1).cast("int").alias("good")).where("good is not null")
    chosen = sample_per_class(marks, "good", "key", per_class, 2, seed)
    read = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    rows = read.select("key", "good", statistics("text").alias("s")).select("key", "good", "s.*").toPandas()
    rows = rows.sort_values(["key", "good", *STATISTICS], kind="stable")
    return fit_rules(rows[list(STATISTICS)].to_numpy(np.float64), rows["good"].to_numpy(np.float64), seed=seed)


def score_quality(docs: DataFrame, rules: QualityRules, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5).

    Null and blank texts have statistics of 0 and are scored by the same rules. Repeated rows get one row each.
    """
    measured = docs.select(F.col(key), statistics(text).alias("measured"))
    return (measured.select(key, rules.score(F.col("measured")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def keep_good_quality(docs: DataFrame, rules: QualityRules, text: str = "text") -> DataFrame:
    """Drop the documents that score under 0.5; the others keep all their columns.

    Null and blank texts are scored like any other. Repeated rows stay or go together.
    """
    own = "measured_statistics"
    while own in docs.columns:
        own += "_"
    return docs.withColumn(own, statistics(text)).where(rules.score(F.col(own)) >= 0.5).select(*docs.columns)
