"""Plain text files as tables of numbered lines, and back.

Spark splits a large text file between tasks, so no task knows how many lines stand before its own. The
lines of each split are counted first; adding up the counts in file order then tells where every split begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiflow.functions.text import rstrip_ws
from lexiflow.operators.skew import lookup_join
from lexiflow.session import session_settings

SPLIT = ["_path", "_split"]


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the UTF-8 text files under ``path``: (file, line_no, line).

    Only LF ends a line, and one at the end of a file starts no further line. ``line_no`` counts from 0 through
    the whole file, empty lines included, however the file is divided for reading. White space at the end
    of a line is removed. ``file`` is the path; for texts in folders named ``file=<name>``, each of one file, that name.
    """
    with session_settings(spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}):
        text = spark.read.option("lineSep", "\n").text(path)
    place = F.col("_metadata.file_path")
    lines = text.select((F.col("file") if "file" in text.columns else place).alias("file"), place.alias("_path"),
                        F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_at"), "value")
    # a split is read by one task in one go, so its lines have consecutive numbers
    splits = lines.groupBy(*SPLIT).agg(F.count(F.lit(1)).alias("_lines"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(*SPLIT, (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return lookup_join(lines, starts, SPLIT).select(
        "file", (F.col("_at") + F.col("_shift")).alias("line_no"), rstrip_ws(F.col("value")).alias("line"))


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write lines (file, line_no, line) as text to the new folder ``path``, a folder ``file=<name>`` for each file.

    The parts of a folder follow each other in the order of their names, so a large text is written
    by several tasks and still reads from first to last.
    """
    lines.repartitionByRange("file", "line_no").sortWithinPartitions("file", "line_no") \
        .select("file", "line").write.option("lineSep", "\n").partitionBy("file").text(path)
