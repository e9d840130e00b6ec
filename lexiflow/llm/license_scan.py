"""Finding license notices in texts, even with words changed, left out or put in."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import islice
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm import license_notices

WORD = re.compile(r"[^\W_]+")
GAP = re.compile(r"[\W_]")
BLOCK_CHARS = 1 << 22

SHORT = 20
DIGITS = frozenset("0123456789")
#: Words of short notices that name neither a license nor its version.
PLAIN = frozenset("a an and are available by distributed is it licence license licensed of program project provided published "
                  "released software terms the this under v version with work".split())
#: Words that turn the name of one license into that of another.
TURNING = frozenset("affero lesser nc nd noderivatives noncommercial sa sharealike".split())


@dataclass(frozen=True)
class Template:
    """The words of a notice, those that must stand as they are, and where runs of words occur in it.

    Licenses of one ``group`` exclude each other where they overlap.
    """

    words: list[str]
    fixed: frozenset[str]
    size: int
    runs: dict[tuple[str, ...], list[int]]
    group: str
    distinct: frozenset[str]


def template(notice: str, coverage: float, group: str) -> Template:
    """Prepare a notice for the search.

    A short one is looked for by the first word that names the license. Others are by runs of
    as many words as leave one whole in any stretch that reaches ``coverage``.
    """
    words = WORD.findall(notice.lower())
    distinct = frozenset(words)
    fixed = TURNING | {"library"} | (distinct - PLAIN) | DIGITS if len(words) < SHORT else TURNING if len(words) < 5 * SHORT else frozenset()
    if "cc" in distinct or "creative" in distinct:
        fixed |= {"by"}
    size = 1
    while size < 4 and (size + 1) * (1 - coverage) + size * (1 / coverage - 1) < 1:
        size += 1
    named = [i for i, word in enumerate(words) if word in fixed and word not in DIGITS]
    if len(words) < SHORT and named:
        return Template(words, fixed, 1, {(words[named[0]],): [named[0]]}, group, distinct)
    runs: dict[tuple[str, ...], list[int]] = {}
    for i in range(len(words) - size + 1):
        runs.setdefault(tuple(words[i:i + size]), []).append(i)
    return Template(words, fixed, size, runs, group, distinct)


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, rising in both lists, by patience alignment.

    Words that occur once in either list are anchors. The longest series of anchors that
    rises in both is kept, and the gaps between them are aligned the same way. A gap without
    anchors pairs equal words from its ends inwards, from the end next to an anchor first.
    """
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        if anchors := rising(_unique_pairs(text, template, a, b, c, d)):
            pairs += anchors
            for (i, j), (k, m) in zip([(a - 1, c - 1), *anchors], [*anchors, (b, d)], strict=True):
                gaps.append((i + 1, k, j + 1, m))
            continue
        size = (b - a, d - c)
        for at_end in (c == 0, c > 0):
            while a < b and c < d and (text[b - 1] == template[d - 1] if at_end else text[a] == template[c]):
                b, d, a, c = (b - 1, d - 1, a, c) if at_end else (b, d, a + 1, c + 1)
                pairs.append((b, d) if at_end else (a - 1, c - 1))
        if (b - a, d - c) != size:
            gaps.append((a, b, c, d))
    return sorted(pairs)


def _unique_pairs(text: list[str], template: list[str], a: int, b: int, c: int, d: int) -> list[tuple[int, int]]:
    here, there = Counter(text[a:b]), Counter(template[c:d])
    at = {word: j for j, word in enumerate(template[c:d], c) if there[word] == 1}
    return [(i, at[word]) for i, word in enumerate(text[a:b], a) if here[word] == 1 and word in at]


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, sorted by the first number, whose second numbers rise."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for n, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1], ends[pile:pile + 1] = [j], [n]
    found, n = [], ends[-1] if ends else -1
    while n >= 0:
        found.append(pairs[n])
        n = before[n]
    return found[::-1]


def densest(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The part of ``pairs`` without stray ones at its ends: most aligned words for the fewest others between them."""
    best, top, first = (0, 0, 0), None, 0
    for n, (i, _) in enumerate(pairs):
        if top is None or i - 2 * n > top:
            top, first = i - 2 * n, n
        best = max(best, (top - (i - 2 * n) + 1, first, n + 1))
    return pairs[best[1]:best[2]]


def covered_better(words: list[str], taken: list[tuple[int, int, float]], wanted: Template) -> list[tuple[int, int]]:
    """The places taken by other licenses that ``wanted`` cannot cover any better, by the words that both have."""
    own, closed = Counter(wanted.words), []
    for first, end, share in taken:
        common = (Counter(words[first:end]) & own).total()
        if common / max(len(wanted.words), end - first) < share:
            closed.append((first, end))
    return closed


def occurrences(words: list[str], wanted: Template, coverage: float,
                closed: list[tuple[int, int]] | None = None) -> Iterator[tuple[int, int, float]]:
    """Places (first word, end, coverage) where a notice stands in ``words``.

    ``coverage`` is the least share of the notice's words that must be aligned, and of the words
    between the first and the last aligned one. One word may always be missing and one put in.
    The fixed words must be the same ones in the same order. Nothing is looked for in ``closed`` places.
    """
    length, size = len(wanted.words), wanted.size
    slack = max(1, ceil(length / coverage) - length)
    fixed = [w for w in wanted.words if w in wanted.fixed]
    runs = ((w,) for w in words) if size == 1 else zip(*(words[k:] for k in range(size)), strict=False)
    past, failed = 0, []
    for i, j in ((i, j) for i, run in enumerate(runs) if run in wanted.runs for j in wanted.runs[run]):
        if i < past or any(a <= i < b for a, b in closed or ()) or any(abs(i - j - at) < gap for at, gap in failed):
            continue
        start = max(past, i - j - slack)
        pairs = align(words[start:i - j + length + slack], wanted.words)
        kept = densest(pairs)
        first, end = (kept[0][0] + start, kept[-1][0] + start + 1) if kept else (start, start)
        share = len(kept) / max(length, end - first)
        near = share >= coverage or max(length, end - first) - len(kept) <= 1
        if near and [w for w in words[first:end] if w in wanted.fixed] == fixed:
            yield first, end, share
            past, failed = end, []
        elif length >= SHORT:
            # A window moved by some words gains that many pairs at most.
            failed.append((i - j, max(1, int(coverage * length) - len(pairs))))


def text_blocks(text: str, reach: int, size: int = BLOCK_CHARS) -> Iterator[tuple[int, int, str]]:
    """Cut a whole text into blocks of about ``size`` characters: (start, end, block with what follows it).

    Blocks end between words. ``reach`` more words follow the end, or all that are left, so whatever starts in a
    block and takes no more words stands in it as a whole, however far apart the words are.
    """
    start = 0
    while start < len(text):
        gap = GAP.search(text, start + size)
        end = gap.start() if gap else len(text)
        last = deque(islice(WORD.finditer(text, end), reach), maxlen=1)
        yield start, end, text[start:last[0].end() if last else end]
        start = end


def notices_in(text: str, templates: Mapping[str, list[Template]], coverage: float) -> Iterator[tuple[str, int, int, float]]:
    """All notices (name, first character, end, coverage) in a whole text, read in overlapping blocks."""
    found: dict[str, list[tuple[int, int, float, str]]] = {}
    longest = max((len(wanted.words) for wordings in templates.values() for wanted in wordings), default=0)
    for begin, stop, part in text_blocks(text, 2 * ceil(longest / coverage) + 2):
        words = WORD.findall(part.lower())
        seen, spans = set(words), None
        taken: dict[str, list[tuple[int, int, float]]] = {}

        def unlikely(name: str) -> float:
            """Orders full texts: what the likeliest one covers need not be aligned with similar ones."""
            own = templates[name][0]
            return -len(seen & own.distinct) / len(own.distinct) if len(own.words) > 5 * SHORT else 0

        for name in sorted(templates, key=unlikely):
            for wanted in templates[name]:
                length = len(wanted.words)
                if wanted.size == 1 and len(wanted.runs) == 1:
                    if next(iter(wanted.runs))[0] not in seen:
                        continue
                elif len(words) < coverage * length - 1 or (
                        len(seen & wanted.distinct) < len(wanted.distinct) - max(1, int((1 - coverage) * length + 1e-9))):
                    continue
                spans = spans or [m.span() for m in WORD.finditer(part)]
                if len(spans) != len(words):
                    words = [part[a:b].lower() for a, b in spans]
                places = taken.setdefault(wanted.group, [])
                for first, end, share in list(occurrences(words, wanted, coverage, covered_better(words, places, wanted))):
                    places.append((first, end, share))
                    if begin + spans[first][0] < stop:
                        found.setdefault(wanted.group, []).append((begin + spans[first][0], begin + spans[end - 1][1], share, name))
    for places in found.values():
        best = None
        for place in sorted(places):
            if best and place[0] >= best[1]:
                yield best[3], *best[:3]
                best = None
            if best is None or (place[2], place[1] - place[0]) > (best[2], best[1] - best[0]):
                best = place
        yield best[3], *best[:3]


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  notices: Mapping[str, str | list[str]] | None = None, coverage: float = 0.9) -> DataFrame:
    """Find the license notices that whole texts hold.

    Returns one row per notice found: ``doc_id``, ``license``, ``start`` and ``end`` (characters) and
    ``coverage`` (0 to 1). Case, punctuation and line breaks do not matter. Null and empty
    texts hold none. Repeated rows are scanned each. Of notices that overlap, all are
    returned if they are of different licenses; of full license texts, the one that fits best.
    ``notices`` gives one or more wordings for each name, in place of the common ones.
    """
    texts = {} if notices else license_notices.full_texts()
    templates = {name: [template(w, coverage, "full text" if name in texts else name)
                        for w in ([wordings] if isinstance(wordings, str) else wordings)]
                 for name, wordings in ((notices or license_notices.notices()) | texts).items()}

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(key, *notice) for key, value in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)
                     for notice in notices_in(value.as_py() or "", templates, coverage)]
            columns = list(zip(*found, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "license", "start", "end", "coverage"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        scan, "doc_id long, license string, start long, end long, coverage double")
