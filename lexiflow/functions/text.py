"""Column expressions for text handling shared by all jobs.

Patterns start with ``(?Ud)``: Unicode-aware classes and boundaries, and only LF
as a line terminator, so ``.`` matches a CR inside a line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as text tools commonly define it: Unicode White_Space plus the
# four information separators U+001C..U+001F.
WS = r"[\s\x{1c}-\x{1f}]"
# The same characters one by one: trimming by them looks at the ends of a text only, a pattern at all of it.
WS_CHARS = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                             0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# Line breaks that split a stored multi-line field: CRLF, LF, CR, VT, FF, the
# information separators FS/GS/RS, NEL and the Unicode line/paragraph separators.
LINE_BREAKS = r"\r\n|[\n\r\x{0b}\x{0c}\x{1c}\x{1d}\x{1e}\x{85}\x{2028}\x{2029}]"


def rx(pattern: str) -> str:
    """Prefix a pattern with the flags every pattern here uses."""
    return "(?Ud)" + pattern


def rstrip_ws(col: Column) -> Column:
    """Remove trailing white space (spaces, tabs, CR and other Unicode spaces)."""
    return F.rtrim(col, F.lit(WS_CHARS))


def strip_ws(col: Column) -> Column:
    """Remove white space at both ends."""
    return F.btrim(col, F.lit(WS_CHARS))


def is_blank(col: Column) -> Column:
    """True when the text is empty or all white space."""
    return col.rlike(rx(r"\A" + WS + r"*\z"))


def lit_regex(text: str) -> str:
    """Quote ``text`` for literal use inside a Java regular expression."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def alternation(words) -> str:
    """A non-capturing alternation of literal words."""
    return "(?:" + "|".join(lit_regex(w) for w in words) + ")"
