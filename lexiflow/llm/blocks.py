"""Reading a table of queries in blocks that fit in memory, each to be held against all other rows."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 1 << 20


def in_blocks(items: DataFrame, item_id: str, text: str, chars: int = BLOCK_CHARS) -> Iterator[list[tuple[str | int | None, bytes]]]:
    """Yield all rows of ``items`` as lists of (id, text in UTF-8), each list of about ``chars`` characters.

    What the driver holds at a time, and what it broadcasts, is one block, however long the
    table is. An item is never cut, so one that is longer makes a longer block. Repeated rows
    come once; a null text is empty. At least one list is yielded, if need be an empty one.
    """
    rows = items.select(F.col(item_id).alias("item"), F.coalesce(text, F.lit("")).alias("text")).distinct()
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    n = max(1, -(-total // chars))
    for block in range(n):
        part = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == block)
        yield sorted(((r[0], bytes(r[1])) for r in part.select("item", F.col("text").cast("binary")).collect()),
                     key=lambda r: (str(r[0]), r[1]))
