"""Judging URLs by a list of hosts and paths, screened by a blocked Bloom filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.session import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BITS_PER_KEY = 4


def url_host(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.col(url), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("host", "path"), F.lit(blocks)).cast("int")


def _bits() -> Column:
    """The bits of a key within its 64-bit block."""
    mask = F.lit(0).cast("long")
    for seed in range(BITS_PER_KEY):
        mask = mask.bitwiseOR(F.expr(f"shiftleft(1L, cast(pmod(xxhash64(path, host, {seed}), 64) as int))"))
    return mask


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """A blocked Bloom filter of the listed (host, path) keys: at most ``blocks`` rows (block, word).

    All bits of a key lie in one 64-bit word, so a lookup reads one row.
    """
    return listed.select(_block(blocks).alias("block"), _bits().alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("word"))


def filter_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url",
                otherwise: str = "allow", blocks: int = 1 << 16) -> DataFrame:
    """Judge every URL by the longest listed rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains
    if the URL's path starts with the rule's. Among fitting rules the one with most characters wins,
    then the longer host, then the verdict that comes last in the alphabet.

    Every different URL is taken apart into the canonical keys that a rule could have: each
    parent domain with each beginning of the path of a listed length. Keys that the Bloom
    filter may hold go on to an exact join with the rules, which removes false hits. The
    filter is broadcast: it has at most ``blocks`` rows, however long the list is. Rules
    with a null host, path or verdict are ignored.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (host and path of
    the winner, else null) and ``verdict`` (``otherwise`` without a rule). Null URLs and
    those without ``://`` have an empty host and path. Other columns are not read.
    """
    listed = materialize(rules.select("host", "path", "verdict").dropna().groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    lengths = sorted(r[0] for r in listed.select(F.length("path")).distinct().collect())
    parts = pages.select(F.col(page_id).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    labels = F.split("full_host", r"\.", -1)
    keys = (parts.select(F.col("host").alias("full_host"), F.col("path").alias("full_path")).distinct()
            .withColumn("length", F.explode(F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"),
                                                     lambda n: n <= F.length("full_path"))))
            .withColumn("first", F.explode(F.sequence(F.lit(1), F.size(labels))))
            .withColumn("host", F.array_join(F.slice(labels, F.col("first"), F.size(labels)), "."))
            .withColumn("path", F.expr("substring(full_path, 1, length)")))
    possible = (keys.withColumn("block", _block(blocks)).join(F.broadcast(bloom_blocks(listed, blocks)), "block")
                .where(_bits().bitwiseAND(F.col("word")) == _bits()))
    size = F.length("host") + F.length("path")
    winner = F.max(F.struct(size.alias("size"), F.length("host").alias("host_size"), "verdict",
                            F.concat("host", "path").alias("rule"))).alias("winner")
    judged = (possible.join(listed, ["host", "path"]).groupBy("full_host", "full_path").agg(winner)
              .withColumnsRenamed({"full_host": "host", "full_path": "path"}))
    return parts.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("winner.rule").alias("rule"),
        F.coalesce("winner.verdict", F.lit(otherwise)).alias("verdict"))
