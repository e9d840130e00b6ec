"""Finding and removing passages of test items in training texts with a suffix automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.blocks import BLOCK_CHARS, in_blocks
from lexiflow.llm.words import PLAIN_LETTERS, plain_words
from lexiflow.session import materialize

WORD = re.compile(rb"[^ ]+")
FOUND = "n_words long, starts array<long>, ends array<long>, items array<string>"


class ItemAutomaton:
    """The suffix automaton of the words of many items: it reads every run of words that some item holds.

    A *window* is a run of ``window`` words of an item, or a whole item of fewer words. A
    state stands for the runs that end at the same places of the items. ``window_of`` leads from
    a state to the one of its last ``window`` words, ``whole`` to the longest whole short item that
    it ends with, and ``holders`` from the states of windows to the items that hold them.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.after: list[dict[bytes, int]] = [{}]
        self.length, self.link = [0], [-1]
        ends = [self._add(words) for _, words in items]
        self.window_of, self.whole = [0] * len(self.length), [0] * len(self.length)
        short = {end for end, (_, words) in zip(ends, items, strict=True) if 0 < len(words) < window}
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            above = self.link[state]
            self.window_of[state] = self.window_of[above] or (state if self.length[state] >= window else 0)
            self.whole[state] = state if state in short else self.whole[above]
        self.holders: dict[int, list[str]] = {}
        for end, (item, words) in zip(ends, items, strict=True):
            found = {end} if 0 < len(words) < window else set()
            state = 0
            for n, word in enumerate(words, 1):
                state = self.after[state][word]
                if n >= window:
                    found.add(self.window_of[state])
            for state in found:
                self.holders.setdefault(state, []).append(item)

    def _add(self, words: list[bytes]) -> int:
        """Add the runs of one item; return the state of the whole item."""
        last = 0
        for word in words:
            known = self.after[last].get(word)
            if known is not None:
                last = self._exact(last, word, known)
                continue
            state = self._state(self.length[last] + 1, 0, {})
            while last >= 0 and word not in self.after[last]:
                self.after[last][word] = state
                last = self.link[last]
            if last >= 0:
                self.link[state] = self._exact(last, word, self.after[last][word])
            last = state
        return last

    def _state(self, length: int, link: int, after: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.after.append(after)
        return len(self.length) - 1

    def _exact(self, before: int, word: bytes, state: int) -> int:
        """The state of exactly the runs of ``before`` with ``word`` behind; parted from ``state`` if that has longer ones."""
        length = self.length[before] + 1
        if self.length[state] == length:
            return state
        part = self._state(length, self.link[state], dict(self.after[state]))
        self.link[state] = part
        while before >= 0 and self.after[before].get(word) == state:
            self.after[before][word] = part
            before = self.link[before]
        return part

    def overlaps(self, text: bytes | None) -> tuple[int, list[list[int]], set[str]]:
        """Number of words of a whole text, the spans [first, end) of words inside any window, and the items found.

        One pass over the words keeps the longest run that ends at each and that some item holds.
        """
        after, link, lengths, window_of, whole = self.after, self.link, self.length, self.window_of, self.whole
        place = state = length = 0
        spans: list[list[int]] = []
        seen = set()
        for words in plain_words(text):
            for place, word in enumerate(words, place + 1):
                following = after[state].get(word)
                while following is None and state:
                    state = link[state]
                    length = lengths[state]
                    following = after[state].get(word)
                if following is None:
                    continue
                state = following
                length += 1
                if not (window_of[state] or whole[state]):
                    continue
                wide = 0
                if length >= self.window:
                    wide = self.window
                    seen.add(window_of[state])
                item = whole[state if length == lengths[state] else link[state]]
                while item:
                    wide = max(wide, lengths[item])
                    seen.add(item)
                    item = whole[link[item]]
                if wide:
                    _cover(spans, place - wide, place)
        return place, spans, {item for found in seen for item in self.holders[found]}


def _cover(spans: list[list[int]], first: int, end: int) -> None:
    """Add a span that ends last to sorted spans, joined with those that it meets."""
    while spans and spans[-1][1] >= first:
        first = min(first, spans.pop()[0])
    spans.append([first, end])


def _scan(text: Column, shared) -> Column:
    """Column function: what the broadcast automaton finds in whole texts, as a struct of ``FOUND``."""

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [shared.value.overlaps(t) for t in texts]
            yield pd.DataFrame({"n_words": [n for n, _, _ in rows], "starts": [[a for a, _ in s] for _, s, _ in rows],
                                "ends": [[b for _, b in s] for _, s, _ in rows], "items": [sorted(i) for _, _, i in rows]})

    return scan(text.cast("binary"))


def _merged(parts: Column | str) -> Column:
    """Column function: what several automata found in one text, as if it had been a single one."""

    @F.pandas_udf(FOUND)
    def merge(found: pd.Series) -> pd.DataFrame:
        rows = []
        for several in found:
            spans: list[list[int]] = []
            for first, end in sorted(((a, b) for p in several for a, b in zip(p["starts"], p["ends"], strict=True)), key=lambda s: s[1]):
                _cover(spans, first, end)
            rows.append((several[0]["n_words"], [a for a, _ in spans], [b for _, b in spans], sorted({i for p in several for i in p["items"]})))
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return merge(parts)


def _with_overlaps(docs: DataFrame, items: DataFrame, text: str, item_id: str, item_text: str, window: int,
                   block_chars: int, name: str) -> DataFrame:
    """``docs`` with a struct of ``FOUND`` in column ``name``.

    One automaton holds the items of a block. With a single block the texts are read once and not
    moved; with more, each block reads them, and what is found comes together by row.
    """
    shared = []
    for rows in in_blocks(items, item_id, item_text, block_chars):
        listed = [(str(item), [w for words in plain_words(t) for w in words]) for item, t in rows if item is not None]
        shared.append(docs.sparkSession.sparkContext.broadcast(ItemAutomaton(listed, window)))
    if len(shared) == 1:
        return docs.withColumn(name, _scan(F.col(text), shared[0]))
    row = name + "_row"
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()))
    parts = reduce(DataFrame.unionByName, (numbered.select(row, _scan(F.col(text), s).alias(name)) for s in shared))
    found = parts.groupBy(row).agg(F.collect_list(name).alias(name)).select(row, _merged(name).alias(name))
    return numbered.join(found, row).drop(row)


def _unused(docs: DataFrame) -> str:
    name = "found_overlap"
    while any(c.startswith(name) for c in docs.columns):
        name += "_"
    return name


def find_overlaps(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 10, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Find the words of each text that lie in a run of ``window`` words of some item, or in a whole shorter item.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words found), ``starts`` and
    ``ends`` (the spans, as word positions from 0, the end not included) and ``items`` (ids as
    sorted strings). Only A-Z are lower-cased, and ASCII punctuation parts words. Null, empty
    and blank texts have no words. Rows of ``items`` that share an id count as one item with several
    texts; rows without an id or words are not looked for. Repeated rows of ``docs`` are
    each searched. Either table may be empty.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = _with_overlaps(own, items, "text", item_id, item_text, window, block_chars, "found")
    hit = F.aggregate(F.zip_with("found.ends", "found.starts", lambda end, start: end - start), F.lit(0).cast("long"), lambda a, b: a + b)
    return found.select("doc_id", "found.n_words", hit.alias("n_hit"), "found.starts", "found.ends", "found.items")


def remove_overlaps(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                    window: int = 10, longest: int = 0, most_coverage: float = 0.5, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Cut spans of more than ``longest`` words that items hold out of the texts.

    A document whose share of words found exceeds ``most_coverage`` is dropped whole. All others keep
    their columns; the text before and after a cut is joined by nothing more than what stood
    there. Texts without a span to cut stay as they are, null ones included.
    """
    name = _unused(docs)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.DataFrame) -> pd.Series:
        return pd.Series([None if t is None else _cut(t, [s for s in zip(a, b, strict=True) if s[1] - s[0] > longest])
                          for t, a, b in zip(texts, found["starts"], found["ends"], strict=True)], dtype=object)

    searched = _with_overlaps(docs, items, text, item_id, item_text, window, block_chars, name)
    hit = F.aggregate(F.zip_with(f"{name}.ends", f"{name}.starts", lambda end, start: end - start), F.lit(0).cast("long"), lambda a, b: a + b)
    kept = searched.where(hit <= F.col(f"{name}.n_words") * most_coverage)
    changed = F.when(F.size(f"{name}.starts") > 0, cut(F.col(text).cast("binary"), F.col(name))).otherwise(F.col(text))
    return kept.withColumn(text, changed).select(*docs.columns)


def _cut(text: bytes, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of the spans and what stands between them."""
    if spans:
        places = [m.span() for m in WORD.finditer(text.translate(PLAIN_LETTERS))]
        kept, begin = [], 0
        for first, end in spans:
            kept.append(text[begin:places[first][0]])
            begin = places[end - 1][1]
        text = b"".join([*kept, text[begin:]])
    return text.decode("utf-8", "replace")
