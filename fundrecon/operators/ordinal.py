"""1-based row numbers without funnelling all rows, or a large group, into one task.

A window with no partition (``row_number().over(Window.orderBy(...))``) moves
every row into a single task, and one partitioned by a group moves a large
group there. Here the frame is range-partitioned by the order and sorted
within partitions (a distributed sort), each row takes its position inside its
partition, and each partition is offset by the sizes of the partitions before
it. Only one small row per partition (and group) is combined centrally. The
sorted frame is checkpointed to the session's checkpoint folder so that the
counts and the rows come from the same materialised partitions, and so that
the numbering survives the loss of an executor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundrecon.session import checkpointed

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def _sorted_ranges(df: DataFrame, order: list[str | Column], partitions: int | None = None) -> DataFrame:
    """``df`` sorted over all partitions, plus each row's partition ``_part`` and 0-based place ``_local`` in it."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checkpointed(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                        .withColumn("_mid", F.monotonically_increasing_id())
                        .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
                        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))


def with_global_ordinal(df: DataFrame, order: list[str | Column], name: str = "ordinal",
                        partitions: int | None = None) -> DataFrame:
    """``df`` plus a bigint column ``name``: the row's 1-based position in ``order``."""
    sorted_parts = _sorted_ranges(df, order, partitions)
    sizes = sorted_parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    return (sorted_parts.join(F.broadcast(offsets), "_part")
            .select(*df.columns, (F.col("_offset") + F.col("_local") + 1).alias(name)))


def _with_pieces(ranges: DataFrame, group: list[str], size: Column) -> DataFrame:
    """``ranges`` plus what is known of each row's piece, the part of its ``group`` that lies in its range.

    ``_first``: place of the piece's first row. ``_before``, ``_total``: the ``size`` of the group's earlier
    pieces and of all of them. Null is a group value like any other.
    """
    pieces = ranges.groupBy("_part", *group).agg(F.min("_local").alias("_first"), size.alias("_size"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    known = pieces.select(F.col("_part").alias("_piece"), *[F.col(c).alias(f"_of_{c}") for c in group], "_first",
                          F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
                          F.sum("_size").over(whole).alias("_total"))
    return ranges.join(known, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group],
                                     F.col("_part") == F.col("_piece")))


def with_ordinal_within(df: DataFrame, group: list[str], order: list[str], name: str = "ordinal") -> DataFrame:
    """``df`` plus a bigint column ``name``: the row's 1-based position in ``order`` within its ``group``.

    A group that spans several ranges of the sort is numbered range by range:
    a row's place in its range is shifted by the group's rows in earlier ones.
    """
    placed = _with_pieces(_sorted_ranges(df, [*group, *order]), group, F.count(F.lit(1)))
    return placed.select(*df.columns, (F.col("_local") - F.col("_first") + F.col("_before") + 1).alias(name))


def exact_group_median(values: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values for even counts).

    Equal values are counted first, so the sort holds each value once and no
    range is larger than its share of distinct values.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = _with_pieces(_sorted_ranges(counts, [*group, value]), group, F.sum("_n"))
    last = F.col("_before") + F.sum("_n").over(Window.partitionBy("_part", *group).orderBy("_local"))
    ranked = placed.withColumn("_last", last)
    middle = [F.floor((F.col("_total") + k) / 2) for k in (1, 2)]
    holds = [(F.col("_last") - F.col("_n") < rank) & (rank <= F.col("_last")) for rank in middle]
    return ranked.where(holds[0] | holds[1]).groupBy(*group).agg(F.avg(value).alias(name))
