"""Token ids of whole texts inside Python tasks."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level tokenizers split texts before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def encoder(definition: str) -> Callable[[str], bytes]:
    """A function from texts to their ids, as unsigned 32-bit little-endian numbers.

    ``definition`` is the JSON of a tokenizer. One whose merges are numbered in order, on bytes,
    runs on a faster library that gives the same ids; any other runs as it is. So does a text
    with a run of white space too long for that library.
    """
    rules, tokenizer = json.loads(definition), Tokenizer.from_str(definition)

    def plain(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    if not (ranks := byte_ranks(rules)):
        return plain
    special = {t["content"]: t["id"] for t in rules["added_tokens"]}
    merges = tiktoken.Encoding("merges", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def fast(text: str) -> bytes:
        try:
            return merges.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:
            return plain(text)

    return fast


def byte_ranks(rules: dict) -> dict[bytes, int] | None:
    """The merged byte strings of a byte-level tokenizer by id; None if ids do not follow the merges."""
    before, model = rules.get("pre_tokenizer") or {}, rules["model"]
    plain = (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
             and model.get("type") == "BPE" and not rules.get("normalizer") and not model.get("ignore_merges"))
    plain = plain and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in rules["added_tokens"])
    merges = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in model.get("merges", [])]
    if not plain or any(model["vocab"].get(m) != 256 + i for i, m in enumerate(merges)):
        return None
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    letter = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    added = {t["content"] for t in rules["added_tokens"]}
    return {bytes(letter[c] for c in token): i for token, i in model["vocab"].items() if token not in added}
