"""Writing and reading web archives of individually compressed records with a shared dictionary."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm.sampling import draw

#: An empty skippable frame, which ends every record and which decompressors pass over.
RECORD_END = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_FRAME = struct.pack("<I", 0x184D2A5D)
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENVELOPE = ("WARC/1.1\r\nWARC-Type: {type}\r\nWARC-Record-ID: <urn:page:{page}>\r\nWARC-Date: {date}\r\n{more}"
            "WARC-Payload-Digest: sha1:{digest}\r\nWARC-Payload-Length: {size}\r\nContent-Length: {length}\r\n\r\n")
FIELDS = ["page_id long", "payload_bytes long", "payload_digest string", "record_type string", "refers_to long",
          "url string", "payload binary"]


def plan_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                 least_revisit: int = 1000) -> DataFrame:
    """Tell which pages repeat the payload of another one.

    Of equal payloads of at least ``least_revisit`` bytes, the page with the largest id is
    archived whole; the others get its id as ``refers_to``. Payloads are compared by SHA-256
    and length. Only pages whose payload occurs more than once find a partner in the join.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    read = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"))
    read = read.withColumn("size", F.octet_length("payload").cast("long")).withColumn("content", F.sha2("payload", 256))
    repeated = (read.where(F.col("size") >= least_revisit).groupBy("content", "size")
                .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return (read.join(repeated, ["content", "size"], "left")
            .select("page_id", "url", "payload", "size", F.sha1("payload").alias("digest"),
                    F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")))


def record_bytes(row: dict, date: str) -> bytes:
    """One WARC record. A revisit has no payload, but keeps the payload's digest and length."""
    revisit = row["refers_to"] is not None
    body = b"" if revisit else row["payload"]
    more = f"WARC-Refers-To: <urn:page:{row['refers_to']}>\r\nWARC-Profile: {SAME_PAYLOAD}\r\n" if revisit else ""
    if row["url"] is not None:
        more += f"WARC-Target-URI: {_one_line(row['url'])}\r\n"
    page = "" if row["page_id"] is None else row["page_id"]
    head = ENVELOPE.format(type="revisit" if revisit else "response", page=page, date=date, more=more,
                           digest=row["digest"], size=row["size"], length=len(body))
    return head.encode() + body + b"\r\n\r\n"


def _one_line(url: str) -> str:
    return url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")


def parse_record(record: bytes) -> tuple:
    """The values of ``FIELDS`` from one record."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    ids = [fields.get(name, "")[len("<urn:page:"):-1] for name in ("WARC-Record-ID", "WARC-Refers-To")]
    page, refers_to = (int(x) if x else None for x in ids)
    url = fields.get("WARC-Target-URI")
    url = url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
    return (page, int(fields["WARC-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            fields["WARC-Type"], refers_to, url, body[:int(fields["Content-Length"])])


def train_dictionary(records: DataFrame, date: str, samples: int = 1000, most_bytes: int = 1 << 16, size: int = 1 << 16,
                     seed: int = 5) -> bytes:
    """Build a dictionary from about ``samples`` archived records of at most ``most_bytes`` each.

    Both limits bound what the driver reads. Too few records to train on become the
    dictionary themselves; without any it is empty. The dictionary stands in every archive as it is, so it
    must not hold the mark that ends records: the samples are freed of it, and should it arise again where
    two of them meet, only the part behind it is used.
    """
    small = records.where((F.col("size") <= most_bytes) & F.col("refers_to").isNull())
    share = samples / max(1, small.count())
    rows = small.where(draw("page_id", seed) < share).orderBy("page_id", "digest").limit(2 * samples).collect()
    mark = RECORD_END.encode()
    texts = [record_bytes(r.asDict(), date).replace(mark, b"") for r in rows]
    try:
        trained = zstandard.train_dictionary(size, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        trained = b"".join(texts)[-size:]
    return trained.rpartition(mark)[2]


def write_archives(records: DataFrame, path: str, date: str, level: int = 3) -> None:
    """Write planned records to ``path``, one archive for each partition.

    An archive starts with a skippable frame that holds the dictionary; every record is a
    Zstandard frame of its own behind it. Spark's own writer commits the files, so lost
    tasks leave no partial archive and any store that Spark writes to will do.
    """
    dictionary = records.sparkSession.sparkContext.broadcast(train_dictionary(records, date))

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary.value)
        compressor = zstandard.ZstdCompressor(level=level, dict_data=shared)
        frames = [DICTIONARY_FRAME + struct.pack("<I", len(dictionary.value)) + dictionary.value]
        for batch in batches:
            for row in batch.to_pylist():
                frames.append(_frame(compressor, record_bytes(row, date)))
                if sum(map(len, frames[-64:])) > 1 << 22 or len(frames) >= 2048:
                    yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})
                    frames = []
        yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})

    frames = records.mapInArrow(compress, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", RECORD_END).text(path)


def _frame(compressor: zstandard.ZstdCompressor, record: bytes) -> bytes:
    """Compress a record; should the result hold the mark that ends records, in smaller frames until none does."""
    frame, mark = compressor.compress(record), RECORD_END.encode()
    if mark not in frame:
        return frame
    middle = record.find(mark) + len(mark) // 2 if mark in record else len(record) // 2
    return _frame(compressor, record[:middle]) + _frame(compressor, record[middle:])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives back into rows of ``FIELDS``; large files are split between records."""
    frames = spark.read.option("lineSep", RECORD_END).text(path).select(F.col("value").cast("binary").alias("frame"))
    is_dictionary = F.substring("frame", 1, 4) == F.lit(DICTIONARY_FRAME)
    first = frames.where(is_dictionary).first()
    dictionary = spark.sparkContext.broadcast(bytes(first[0][8:]) if first else b"")

    def expand(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary.value))
        for batch in batches:
            rows = [parse_record(decompressor.stream_reader(x, read_across_frames=True).read()) for x in batch["frame"]]
            table = pd.DataFrame(rows, columns=[f.split()[0] for f in FIELDS])
            yield table.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})

    return frames.where(~is_dictionary).mapInPandas(expand, ", ".join(FIELDS))


def archive_pages(pages: DataFrame, path: str, date: str, page_id: str = "page_id", url: str = "url",
                  html: str = "html", least_revisit: int = 1000) -> DataFrame:
    """Archive every page at ``path`` and return what the archives hold, one row per record.

    A null page is archived with an empty payload, a null id or URL without one. Rows that
    repeat an id and its payload are records of the same type. An empty table gives archives
    without records. Other columns are not archived.
    """
    write_archives(plan_records(pages, page_id, url, html, least_revisit), path, date)
    return read_archives(pages.sparkSession, path)
