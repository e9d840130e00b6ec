"""Session helpers: building a session, shared work folders and checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "lexiflow",
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``shuffle_partitions`` should be two or three times the cluster's cores. Without it a local
    session has one for each core, and any other keeps the number that it is configured with.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = os.cpu_count()
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    On a cluster the folder must be named by ``spark.checkpoint.dir`` (a shared
    file system). Only a local-mode session without one gets a private folder.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lexiflow jobs")
    path = tempfile.mkdtemp(prefix="lexiflow-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return path


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Use ``settings`` for what is planned or started inside the block, and the session's own ones again after it."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stored_names(spark: SparkSession, path: str) -> list[str] | None:
    """Names in a folder of any store that Spark reads; None if there is no such folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else None


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, inside the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    path = os.path.join(base, "lexiflow-work", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def checked_broadcast(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    Catalogue tables are small by design; the count proves it on every run. A
    larger table is returned unhinted, so the planner shuffles it instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


BROADCAST_BYTES = 32 << 20


def held_bytes(df: DataFrame) -> int:
    """Bytes that the values of ``df`` take, counted over all rows and not estimated by the planner."""
    def width(name: str, kind: str):
        if kind in ("string", "binary"):
            return F.coalesce(F.octet_length(name), F.lit(0)) + 8
        if kind.startswith(("array", "struct", "map")):
            return F.coalesce(F.octet_length(F.to_json(name)), F.lit(0)) + 8
        return F.lit(8)
    return df.agg(F.sum(sum(width(name, kind) for name, kind in df.dtypes)).alias("bytes")).first()["bytes"] or 0


def global_row_number(df: DataFrame, order_cols: list, name: str = "seq") -> DataFrame:
    """Number rows 1..N in a total order without moving all rows into one task.

    Rows are range-partitioned on the order, sorted within each partition and
    tagged with ``monotonically_increasing_id`` (partition id in the high bits,
    position in the low bits). The per-partition counts (one row per partition)
    give each partition's offset. ``order_cols`` must define a total order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (df.repartitionByRange(n_parts, *order_cols)
                 .sortWithinPartitions(*order_cols)
                 .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    with_part = ordered.withColumn("_pid", F.shiftright(F.col("_mid"), 33)) \
                       .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = with_part.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    from pyspark.sql import Window
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    # one row per partition: a proven bound for the broadcast
    out = with_part.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_pos") + 1).cast("long")) \
              .drop("_mid", "_pid", "_pos", "_off")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Used at stage boundaries of long jobs: it cuts the lineage (a lost executor
    re-reads the checkpoint instead of recomputing every earlier stage) and
    keeps query plans small.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
