"""Reconciliation reports: an index of every report and the partitioned export.

A report holds the reconciliation rows of one fund, asset class and
instrument in position-date order. The export is one distributed write:
rows are hash-partitioned by the report keys and sorted within partitions, and
each task writes its reports one after the other, each as one file in a folder
of its own (``fund=.../report_class=.../instrument_id=...``) under a run-stamped
export folder. A report is bounded by its instrument's months and repeats, so
one task per report is enough, while the reports themselves spread over all
tasks.

There are as many files as reports, so nothing is done for each file outside
the tasks: the export keeps a list of its reports, and readers share out that
list instead of looking for the files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundrecon.functions.dates import format_report_date
from fundrecon.operators.breaks import read_matched
from fundrecon.operators.quotes import EQUITIES
from fundrecon.operators.reconcile import MATCHED_POSITIONS_SQL, SQL_RUN_TIME, run_stamp
from fundrecon.session import mark_committed, table_path, warehouse_dir
from fundrecon.sources.warehouse import next_version

REPORT_KEYS = ["fund", "report_class", "instrument_id"]
EXPORT_COLUMNS = ["row_number", "ref_price", "ref_datetime", "price", "datetime", "price_diff"]
EXPORT_SCHEMA = ("row_number int, ref_price double, ref_datetime string, price double, datetime string, "
                 "price_diff double")
#: The export's list of reports: their keys, each one's file below the export folder, and its number of rows.
REPORT_LIST = "_reports"
REPORT_LIST_SCHEMA = "fund string, report_class string, instrument_id string, file string, rows bigint"
#: Characters that cannot stand in the name of a partition folder.
_ESCAPED = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_READ_BYTES = 1 << 20


def report_class(security_type):
    """'Equities' for equities, 'Bonds' for government bonds."""
    return F.when(security_type == EQUITIES, F.lit("Equities")).otherwise(F.lit("Bonds"))


def report_index(matched: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """One row per report: its label, title (from the earliest row's name) and row count."""
    equity = F.col("report_class") == "Equities"
    per_report = (matched.withColumn("report_class", report_class(F.col("security_type")))
                  .groupBy(*REPORT_KEYS)
                  .agg(F.min(F.struct("datetime", F.col("security_name").isNull().alias("_missing"),
                                      "security_name")).getField("security_name").alias("security_name"),
                       F.count(F.lit(1)).alias("rows")))
    label = F.concat(F.when(equity, F.lit("[Equity]")).otherwise(F.lit("[Bond]")),
                     F.col("fund"), F.lit("_"), F.col("instrument_id"), F.lit("_"), F.lit(run_stamp(run_ts)))
    title = F.concat(F.lit("Name: "), F.col("security_name"),
                     F.when(equity, F.lit(" (Equity)")).otherwise(F.lit(" (Govt. Bond)")))
    return per_report.select(*REPORT_KEYS, "security_name", label.alias("label"), title.alias("title"), "rows")


def report_rows(matched: DataFrame, tasks: int | None = None) -> DataFrame:
    """Reconciliation rows with their report keys and 1-based position in date order, dealt to ``tasks`` by report."""
    w = Window.partitionBy(*REPORT_KEYS).orderBy("datetime")
    keyed = matched.withColumn("report_class", report_class(F.col("security_type")))
    if tasks:
        # The window reuses this partitioning, and its explicit count keeps adaptive execution from merging it.
        keyed = keyed.repartition(tasks, *REPORT_KEYS)
    return (keyed.withColumn("row_number", F.row_number().over(w))
            .select(*REPORT_KEYS, "row_number", "ref_price",
                    format_report_date(F.col("ref_date")).alias("ref_datetime"), "price",
                    format_report_date(F.col("datetime")).alias("datetime"), "price_diff"))


def export_folder(root: str, run_ts: datetime | None) -> str:
    """The run-stamped export folder (no glob characters in the name)."""
    return table_path(root, f"reconciliation_{run_stamp(run_ts)}")


def report_file(*key: str | None) -> str:
    """A report's file below the export folder, in partition folders that Spark and Hive read as columns.

    They have no folder of their own for an empty text, which shares that of null; the file's name tells them apart.
    """
    folders = [f"{name}={_ESCAPED.sub(lambda m: f'%{ord(m[0]):02X}', value) if value else '__HIVE_DEFAULT_PARTITION__'}"
               for name, value in zip(REPORT_KEYS, key)]
    empty = "".join(f"-no-{name}" for name, value in zip(REPORT_KEYS, key) if value == "")
    return "/".join([*folders, f"report{empty}.csv"])


def _file_system(folder: str):
    """Arrow's file system for ``folder`` (local or mounted folders, HDFS, S3, GCS), and the folder's path there."""
    from pyarrow import fs

    if "://" in folder:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder.removeprefix("file:")


def write_report_files(lines: DataFrame, folder: str) -> DataFrame:
    """Write the ``line`` texts of each report to its file under ``folder``; returns the list of reports.

    A report's lines must follow each other in one partition. A file appears
    under its name when it is complete, so a repeated task replaces it as a whole.
    """
    header = (",".join(EXPORT_COLUMNS) + "\n").encode()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)

        def reports() -> Iterator[dict]:
            rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
            for key, report in groupby(rows, key=lambda row: row[:-1]):
                file = report_file(*key)
                parent, _, name = f"{root}/{file}".rpartition("/")
                system.create_dir(parent, recursive=True)
                unfinished = f"{parent}/.{uuid.uuid4().hex}"
                n = 0
                with system.open_output_stream(unfinished, buffer_size=1 << 16) as out:
                    out.write(header)
                    for n, row in enumerate(report, start=1):
                        out.write(f"{row[-1]}\n".encode())
                system.move(unfinished, f"{parent}/{name}")
                yield dict(zip(REPORT_KEYS, key), file=file, rows=n)

        schema = pa.schema([*((name, pa.string()) for name in (*REPORT_KEYS, "file")), ("rows", pa.int64())])
        for part in batched(reports(), 1000):
            yield pa.RecordBatch.from_pylist(list(part), schema)

    return lines.select(*REPORT_KEYS, "line").mapInArrow(write, REPORT_LIST_SCHEMA)


def export_reports(matched: DataFrame, root: str, run_ts: datetime | None = None,
                   tasks: int | None = None) -> str:
    """Write one CSV report per fund, class and instrument; returns the export folder.

    Reports are spread over ``tasks`` writer tasks (default: the session's
    shuffle partitions). Every export is a new version below the run's folder,
    and readers take the newest one that was completed: a rerun exports the
    present data, and what a stopped attempt left is never read.
    """
    spark = matched.sparkSession
    folder = next_version(spark, export_folder(root, run_ts))
    n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = (report_rows(matched, n).sortWithinPartitions(*REPORT_KEYS, "row_number")
             .select(*REPORT_KEYS, F.to_csv(F.struct(*EXPORT_COLUMNS)).alias("line")))
    write_report_files(lines, folder).write.parquet(f"{folder}/{REPORT_LIST}")
    mark_committed(spark, folder)
    return folder


def exported_rows(spark: SparkSession, folder: str) -> int:
    """The number of rows in all reports of an export, from its list of reports."""
    reports = spark.read.schema(REPORT_LIST_SCHEMA).parquet(f"{folder.rstrip('/')}/{REPORT_LIST}")
    return reports.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every exported row read back from the report files, with its report keys."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        schema = pa.schema([(name, pa.string()) for name in (*REPORT_KEYS, "line")])
        held, size = [], 0
        for report in (r for batch in batches for r in batch.to_pylist()):
            key = [report[name] for name in REPORT_KEYS]
            with system.open_input_stream(f"{root}/{report['file']}") as file:
                lines = file.read().decode().splitlines()[1:]
            held += [(*key, line) for line in lines]
            size += sum(map(len, lines))
            if size > _READ_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*held)], schema=schema)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*held)], schema=schema)

    # The list is small beside the reports it stands for, so it is dealt out by number and not by size.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = (spark.read.schema(REPORT_LIST_SCHEMA).parquet(f"{folder.rstrip('/')}/{REPORT_LIST}").repartition(n, "file")
             .mapInArrow(read, "fund string, report_class string, instrument_id string, line string"))
    return (lines.withColumn("_r", F.from_csv("line", EXPORT_SCHEMA))
            .select(*REPORT_KEYS, *(F.col(f"_r.{c}").alias(c) for c in EXPORT_COLUMNS)))


# ------------------------------------------------------------ reference SQL

_REPORT_INDEX_TEMPLATE = f"""
WITH m AS (SELECT *, CASE WHEN security_type = 'Equities' THEN 'Equities' ELSE 'Bonds' END AS report_class
           FROM ({{matched}})),
r AS (SELECT fund, report_class, instrument_id,
             arg_min({{'n': security_name}}, (datetime, security_name IS NULL, security_name)).n AS security_name,
             count(*) AS rows
      FROM m GROUP BY ALL)
SELECT fund, report_class, instrument_id, security_name,
       CASE WHEN report_class = 'Equities' THEN '[Equity]' ELSE '[Bond]' END || fund || '_' || instrument_id
         || '_' || '{run_stamp(SQL_RUN_TIME)}' AS label,
       'Name: ' || security_name || CASE WHEN report_class = 'Equities' THEN ' (Equity)' ELSE ' (Govt. Bond)' END
         AS title,
       rows
FROM r
"""


REPORT_INDEX_SQL = _REPORT_INDEX_TEMPLATE.replace("{matched}", MATCHED_POSITIONS_SQL)


# ---------------------------------------------------------------- table jobs

def run_report_index(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    return report_index(read_matched(spark, root), run_ts)


def run_report_export(spark: SparkSession, root: str, out_root: str | None = None,
                      run_ts: datetime | None = None) -> DataFrame:
    """Export the reconciliation reports under the warehouse and read them back."""
    target = out_root or table_path(warehouse_dir(spark), "reports")
    return read_reports(spark, export_reports(read_matched(spark, root), target, run_ts))
