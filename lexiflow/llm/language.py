"""Language identification from averaged embeddings of hashed subwords."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.sampling import sample_per_class

UNKNOWN = "und"
GRAMS = (2, 3, 4)
BLOCK_CHARS = 1 << 20
STEP = np.uint32(0x01000193)
MIX = np.uint32(0x9E3779B1)


@cache
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def subword_counts(text: str, buckets: int) -> np.ndarray | None:
    """How often each hash bucket is hit by the 2- to 4-letter pieces of a text; None if it has no letter.

    Letters are lower-cased; every run of other characters counts as one space, so pieces
    also tell where words begin and end. Long texts are read in blocks, none of it is left out.
    """
    shift = np.uint32(32 - (buckets.bit_length() - 1))
    counts, tail = np.zeros(buckets, dtype=np.int64), np.array([32], dtype=np.uint32)
    for start in range(0, len(text), BLOCK_CHARS):
        codes = np.frombuffer(text[start:start + BLOCK_CHARS].lower().encode("utf-32-le", "surrogatepass"), "<u4")
        is_letter = letters()[codes]
        codes = np.where(is_letter, codes, np.uint32(32))
        follows_letter = np.r_[tail[-1] != 32, is_letter[:-1]]
        codes = np.r_[tail, codes[is_letter | follows_letter]]
        fresh, hashed = len(codes) - len(tail), codes
        for size in range(2, max(GRAMS) + 1):
            hashed = hashed[:-1] * STEP + codes[size - 1:]
            if size in GRAMS and len(hashed):
                counts += np.bincount((hashed[-fresh:] * MIX if fresh else hashed[:0]) >> shift, minlength=buckets)
        tail = codes[-(max(GRAMS) - 1):]
    return counts if counts.any() else None


@dataclass(frozen=True)
class LanguageModel:
    """Scores of every hash bucket for every language, and how far to trust the result.

    ``usual`` is the logarithm of the share that each bucket has in texts of the language that uses it most. A text whose
    pieces are rarer than ``least``, on average, is in none of the languages; one that mixes several of them is not.
    """

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    usual: np.ndarray
    least: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return _softmax((counts @ self.weights / counts.sum() + self.bias) / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The likeliest language, its probability, and whether the text should be rejected."""
        counts = subword_counts(text, len(self.weights)) if text and self.languages else None
        if counts is None:
            return UNKNOWN, 0.0, True
        chances = self.probabilities(counts)
        best = int(chances.argmax())
        return self.languages[best], float(min(1.0, chances[best])), bool(counts @ self.usual / counts.sum() < self.least)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp / exp.sum(axis=-1, keepdims=True)


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                         per_language: int = 1000, max_languages: int = 300, buckets: int = 1 << 14,
                         dimensions: int = 16, passes: int = 12, false_rejections: float = 0.001,
                         seed: int = 7) -> LanguageModel:
    """Fit a model on a bounded sample of the rows that name a language.

    The sample holds about ``per_language`` documents of each of the ``max_languages`` most
    frequent languages. Tasks turn whole texts into bucket counts, so the size of a text
    does not matter to the driver. Two fifths of the sample are kept out of training: they set
    the temperature of the softmax and how unusual a text may be before it is rejected, so
    that at most the share ``false_rejections`` of known texts would be. Texts that the model takes for another
    language than their label says are left out of that limit, since most are labelled wrongly. ``buckets`` is a power of two. Without any labelled text the model knows no language and rejects all.
    Null and blank texts are not learned from. Repeated rows count each; the order of rows makes no difference.
    """

    @F.pandas_udf("bucket binary, share binary")
    def histogram(texts: pd.Series) -> pd.DataFrame:
        found = [subword_counts(t, buckets) if t else None for t in texts]
        at = [None if c is None else np.flatnonzero(c).astype(np.int32) for c in found]
        shares = [None if c is None else (c[a] / c.sum()).astype(np.float32) for c, a in zip(found, at, strict=True)]
        return pd.DataFrame({"bucket": [a if a is None else a.tobytes() for a in at],
                             "share": [s if s is None else s.tobytes() for s in shares]})

    known = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    chosen = sample_per_class(known, "lang", "key", per_language, max_languages, seed)
    rows = chosen.select("key", "lang", histogram("text").alias("h")).select("key", "lang", "h.*").toPandas()
    rows = rows[rows["bucket"].notna()].sort_values(["key", "lang"], kind="stable")
    languages = sorted(rows["lang"].unique())
    target = np.searchsorted(languages, rows["lang"]) if languages else np.zeros(0, dtype=int)
    rng = np.random.default_rng(seed)
    held_out = rng.random(len(rows)) < 0.4
    features = [(np.frombuffer(at, np.int32), np.frombuffer(share, np.float32))
                for at, share in zip(rows["bucket"], rows["share"], strict=True)]
    embeddings = rng.normal(0, 1, (buckets, dimensions)).astype(np.float32)
    softmax, bias = np.zeros((dimensions, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    squares = [np.full_like(x, 1e-6) for x in (embeddings, softmax, bias)]
    rate = 0.1
    for _ in range(passes if languages else 0):
        for batch in np.array_split(order := rng.permutation(np.flatnonzero(~held_out)), -(-len(order) // 32) or 1):
            if not len(batch):
                continue
            x = _dense([features[i] for i in batch], buckets)
            hidden = x @ embeddings
            error = _softmax(hidden @ softmax + bias)
            error[np.arange(len(batch)), target[batch]] -= 1
            error /= len(batch)
            steps = x.T @ (error @ softmax.T), hidden.T @ error, error.sum(axis=0)
            for value, step, square in zip((embeddings, softmax, bias), steps, squares, strict=True):
                square += step * step
                value -= rate * step / np.sqrt(square)
    check = np.flatnonzero(held_out)
    weights = embeddings @ softmax
    usual = np.full((buckets, len(languages)), 1e-3 / buckets)
    for i in np.flatnonzero(~held_out):
        at, share = features[i]
        usual[at, target[i]] += share
    usual = np.log((usual / usual.sum(axis=0)).max(axis=1, initial=1e-9)).astype(np.float32)
    temperature, least = 1.0, -np.inf
    if len(check):
        scores, familiar = [], []
        for part in np.array_split(check, -(-len(check) // 256)):
            x = _dense([features[i] for i in part], buckets)
            scores.append(x @ weights + bias)
            familiar.append(x @ usual)
        scores, familiar = np.concatenate(scores), np.concatenate(familiar)
        true = np.arange(len(check)), target[check]
        temperature = float(min(np.geomspace(0.1, 10, 81), key=lambda t: -np.log(_softmax(scores / t)[true] + 1e-12).sum()))
        right = familiar[scores.argmax(axis=1) == target[check]]
        least = low_limit(right, false_rejections)
    return LanguageModel([str(x) for x in languages], weights.astype(np.float32), bias, temperature, usual, least)


def low_limit(values: np.ndarray, share: float) -> float:
    """The value that about ``share`` of all cases lie below, by a sample of them.

    A sample too small to hold such a case tells how fast cases thin out below its median; the limit then lies
    as much further down as that takes, if they go on thinning out so.
    """
    if len(values) * share >= 1:
        return float(np.quantile(values, share, method="lower"))
    if len(values) < 3:
        return -np.inf
    middle = float(np.median(values))
    return middle - (middle - float(values.min())) * float(np.log(0.5 / share) / np.log(0.5 * len(values)))


def _dense(features: list[tuple[np.ndarray, np.ndarray]], buckets: int) -> np.ndarray:
    x = np.zeros((len(features), buckets), dtype=np.float32)
    for row, (at, share) in zip(x, features, strict=True):
        row[at] = share
    return x


def predict_language(docs: DataFrame, model: LanguageModel, text: Column | str = "text") -> Column:
    """Column function: struct (lang, score, rejected) of whole texts.

    ``score`` is the calibrated probability of ``lang``. Null texts and texts without a
    letter get the language ``und``, score 0, and are rejected. Equal texts get equal results, and of equally
    likely languages the first in alphabetical order is taken. The model reaches the tasks
    as a broadcast of buckets times languages, which its parameters bound.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score", "rejected"])

    return predict(text)


def keep_known_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Drop the documents whose language the model rejects; the others keep all their columns.

    Null texts and texts without a letter go, as no language is known for them. Repeated rows stay or go together.
    """
    return docs.where(~predict_language(docs, model, text)["rejected"])
