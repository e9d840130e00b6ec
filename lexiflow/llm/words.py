"""Splitting whole texts into words inside Python tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator

SPACE = re.compile(rb"[\x20\x09-\x0D]")
BLOCK_BYTES = 1 << 22


def word_blocks(text: bytes, size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Yield the words of ``text`` in order, in lists that cover about ``size`` bytes each.

    Words are runs of bytes other than space, tab, LF, VT, FF and CR. Blocks end at
    white space, so no word is cut and a very long text never becomes one huge list.
    """
    start = 0
    while start < len(text):
        gap = SPACE.search(text, start + size)
        end = gap.end() if gap else len(text)
        if words := text[start:end].split():
            yield words
        start = end


#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
PLAIN_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def plain_words(text: bytes | None) -> Iterator[list[bytes]]:
    """Yield the words of a whole text as ``word_blocks`` does, in lower case and without ASCII punctuation.

    A word is a run of ASCII letters, digits and any characters beyond ASCII. Null has none.
    """
    return word_blocks((text or b"").translate(PLAIN_LETTERS))
