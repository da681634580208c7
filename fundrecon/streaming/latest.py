"""Append-only micro-batch outputs with latest-wins reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundrecon.session import checkpoint_dir, committed, list_dir, table_path

BATCH, ATTEMPT = "batch_id", "attempt"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write one micro-batch's rows under ``<root>/batch_id=<id>`` once; returns their folder.

    Structured Streaming may replay a batch after a failure. A batch whose
    write committed is skipped. One that did not is written again as its next
    attempt, and readers leave what the stopped attempt wrote aside.
    """
    spark = df.sparkSession
    batch = f"{root.rstrip('/')}/{BATCH}={batch_id}"
    last = max((int(e.partition("=")[2]) for e in list_dir(spark, batch) if e.startswith(f"{ATTEMPT}=")), default=0)
    if last and committed(spark, f"{batch}/{ATTEMPT}={last}"):
        return f"{batch}/{ATTEMPT}={last}"
    target = f"{batch}/{ATTEMPT}={last + 1}"
    writer = df.drop(BATCH, ATTEMPT).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of every batch's last attempt, with their ``batch_id``."""
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType()), T.StructField(ATTEMPT, T.LongType())])
    rows = spark.read.schema(full).parquet(root)
    last = rows.groupBy(BATCH).agg(F.max(ATTEMPT).alias(ATTEMPT))
    # One short row per batch is broadcast: a shuffle would bring all rows of a batch into one task.
    return rows.join(F.broadcast(last), [BATCH, ATTEMPT], "left_semi").select(*schema.fieldNames(), BATCH)


def read_latest(spark: SparkSession, root: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """Rows of the newest batch of each key (all rows of that batch for the key)."""
    if not list_dir(spark, root):
        return spark.createDataFrame([], schema)
    rows = read_batches(spark, root, schema)
    newest = rows.groupBy(*key).agg(F.max(BATCH).alias(BATCH))
    return rows.join(newest, [*key, BATCH], "left_semi").select(*schema.fieldNames())


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Default checkpoint location of stream ``name``, in the shared checkpoint folder."""
    root = checkpoint_dir(spark).rstrip("/")
    parent = root.rsplit("/", 1)[0] if "/" in root else root
    return table_path(parent, f"streams/{name}")
