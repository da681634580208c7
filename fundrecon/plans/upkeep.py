"""Monthly upkeep of the stored positions.

Three changes follow each other: landed files are inserted, security names are
tidied and repeated loads are deleted. Each is written as a new version of the
table, which readers see only once it is complete. An upkeep that stopped
midway can therefore be run again: what is done already changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.operators.ordinal import with_global_ordinal
from fundrecon.operators.positions import dedupe_funds_report
from fundrecon.sources.position_files import ingest_position_files
from fundrecon.sources.tables import FUNDS_REPORT_COLUMNS, SOURCE_FILE, read_table
from fundrecon.sources.warehouse import read_warehouse_table, stored_positions, write_new_version


def tidy_spaces(text: Column) -> Column:
    """``text`` with every run of white space (no-break spaces too) as one space, and none at the ends."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def with_landed_files(stored: DataFrame, lines: DataFrame, fund_list: DataFrame) -> DataFrame:
    """``stored`` plus the rows of landed files whose fund-month it lacks, with ids above its own."""
    new = with_global_ordinal(ingest_position_files(lines, fund_list, stored),
                              ["file_path", "line_no", "symbol", "security_name"], "_k")
    largest = stored.agg(F.max("id")).first()[0] or 0
    return stored.unionByName(new.withColumn("id", F.col("_k") + largest).withColumnRenamed("file_path", SOURCE_FILE)
                              .select(*stored.columns))


def maintain_positions_table(lines: DataFrame, fund_list: DataFrame, warehouse: str) -> DataFrame:
    """Insert, tidy and deduplicate the positions stored in ``warehouse``; returns the table afterwards."""
    spark = lines.sparkSession
    changes = (lambda rows: with_landed_files(rows, lines, fund_list),
               lambda rows: rows.withColumn("security_name", tidy_spaces(F.col("security_name"))),
               dedupe_funds_report)
    for change in changes:
        write_new_version(change(read_warehouse_table(spark, warehouse, "funds_report", with_files=True)), warehouse,
                          "funds_report")
    return read_warehouse_table(spark, warehouse, "funds_report").select(*FUNDS_REPORT_COLUMNS)


def run_maintain_positions_table(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The upkeep with the files landed under ``root``, whose positions seed an empty warehouse."""
    store, _ = stored_positions(spark, root, warehouse)
    return maintain_positions_table(read_table(spark, root, "position_file_lines"),
                                    read_table(spark, root, "fund_list"), store)
