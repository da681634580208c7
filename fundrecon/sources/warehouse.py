"""Warehouse tables on shared storage: creation, versioned rewrites, inserts,
conditional updates and deletes, configured SQL sources and the
``price_difference`` history.

Tables are Parquet folders under a warehouse root. Parquet has no in-place
``UPDATE``/``DELETE``, so a change is written as a new version of the table
(``<table>/version=<n>``) and readers take the newest committed version; the
version being read is never overwritten. Inserts are staged in a folder of their
own beside the version and belong to it from the moment they are complete, so an
insert that stopped halfway is never read and can be repeated.

Stored positions keep the name of the file they came from. It is written with
the row, so files and rows stay linked through corrections, deletions and merges.
The ``price_difference`` history keeps
versions for each run time in the same way, so repeating a run replaces its
rows and what a stopped attempt left is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundrecon.session import checkpointed, committed, list_dir, table_path
from fundrecon.sources.tables import FUNDS_REPORT_COLUMNS, S, SCHEMAS, SOURCE_FILE, read_table

VERSION_PREFIX = "version="


# ------------------------------------------------------------ table files

#: Partition columns of the warehouse tables that are partitioned.
PARTITIONING = {"funds_report": ["datetime"]}
#: The table that is kept by run.
HISTORY = "price_difference"
#: Schemas of the tables as stored.
STORED = SCHEMAS | {"funds_report": T.StructType([*SCHEMAS["funds_report"].fields, T.StructField(SOURCE_FILE, S)])}


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(e[len(VERSION_PREFIX):]) for e in list_dir(spark, path)
                  if e.startswith(VERSION_PREFIX) and e[len(VERSION_PREFIX):].isdigit())


def latest_version(spark: SparkSession, path: str) -> int | None:
    """Number of the newest committed ``version=<n>`` folder under ``path``."""
    done = [v for v in _versions(spark, path) if committed(spark, f"{path}/{VERSION_PREFIX}{v}")]
    return done[-1] if done else None


def next_version(spark: SparkSession, path: str) -> str:
    """Path of a version above all that were started under ``path``."""
    taken = _versions(spark, path)
    return f"{path}/{VERSION_PREFIX}{(taken[-1] if taken else 0) + 1}"


def _write(df: DataFrame, name: str, path: str, mode: str) -> None:
    writer = df.write.mode(mode)
    if name in PARTITIONING:
        writer = writer.partitionBy(*PARTITIONING[name])
    writer.parquet(path)


def create_tables(spark: SparkSession, warehouse: str, names: list[str] | None = None) -> list[str]:
    """Create the named tables (default: all) as empty first versions unless they exist.

    Returns the tables that were created.
    """
    made = []
    for name in names or list(SCHEMAS):
        path = table_path(warehouse, name)
        if latest_version(spark, path) is not None:
            continue
        _write(spark.createDataFrame([], STORED[name]), name, next_version(spark, path), "errorifexists")
        made.append(name)
    return made


def current_version(spark: SparkSession, warehouse: str, name: str) -> int:
    """Number of the newest version of table ``name``, which is created empty if it is new."""
    path = table_path(warehouse, name)
    version = latest_version(spark, path)
    if version is None:
        create_tables(spark, warehouse, [name])
        version = latest_version(spark, path)
    return version


def _inserts(warehouse: str, name: str, version: int) -> str:
    return f"{table_path(warehouse, name)}/inserts/{VERSION_PREFIX}{version}"


def read_warehouse_table(spark: SparkSession, warehouse: str, name: str, with_files: bool = False) -> DataFrame:
    """The newest version of a warehouse table with all complete inserts; of the history, that of every run.

    ``with_files`` adds the column that names the file of each position.
    """
    if name == HISTORY:
        root = table_path(warehouse, f"{name}/runs")
        newest = [(f"{root}/{run}", latest_version(spark, f"{root}/{run}")) for run in list_dir(spark, root)]
        paths = [f"{path}/{VERSION_PREFIX}{n}" for path, n in newest if n is not None]
        return spark.read.schema(SCHEMAS[name]).parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS[name])
    columns = (STORED if with_files else SCHEMAS)[name].names
    version = current_version(spark, warehouse, name)
    rows = spark.read.schema(STORED[name]).parquet(f"{table_path(warehouse, name)}/{VERSION_PREFIX}{version}").select(*columns)
    staged = _inserts(warehouse, name, version)
    done = [f"{staged}/{VERSION_PREFIX}{n}" for n in _versions(spark, staged) if committed(spark, f"{staged}/{VERSION_PREFIX}{n}")]
    if not done:
        return rows
    return rows.unionByName(spark.read.schema(STORED[name]).option("basePath", staged).parquet(*done).select(*columns))


def append_rows(df: DataFrame, warehouse: str, name: str) -> str:
    """Add rows (conformed to the table) to the newest version of ``name``, all or none; returns their folder.

    They are staged in a new folder, which readers take in once its write has committed.
    """
    spark = df.sparkSession
    target = next_version(spark, _inserts(warehouse, name, current_version(spark, warehouse, name)))
    _write(conform(df, name, STORED), name, target, "errorifexists")
    return target


def write_new_version(df: DataFrame, warehouse: str, name: str) -> str:
    """Write ``df`` as the next version of table ``name``; returns the version's path.

    The versions already there, including the one ``df`` may read, are left
    untouched; readers switch to the new version once its write has committed.
    """
    spark = df.sparkSession
    path = table_path(warehouse, name)
    target = next_version(spark, path)
    _write(conform(df, name, STORED), name, target, "errorifexists")
    return target


# ------------------------------------------------------------ row changes

def conform(df: DataFrame, name: str, schemas: Mapping[str, T.StructType] = SCHEMAS) -> DataFrame:
    """Columns of table ``name`` in its order and types; missing columns become null.

    Unknown columns are an error rather than silently dropped.
    """
    schema = schemas[name]
    unknown = set(df.columns) - {f.name for f in schema.fields}
    if unknown:
        raise ValueError(f"columns not in {name}: {sorted(unknown)}")
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def records_frame(spark: SparkSession, records: list[Mapping[str, Any]], name: str) -> DataFrame:
    """Caller-supplied records (dicts) as a frame with the schema of table ``name``."""
    schema = SCHEMAS[name]
    rows = [tuple(r.get(f.name) for f in schema.fields) for r in records]
    return spark.createDataFrame(rows, schema)


def all_hold(conditions: Mapping[str, Any]) -> Column:
    """True where every ``column == value`` holds; a null comparison counts as false."""
    cond = F.lit(True)
    for column, value in conditions.items():
        cond = cond & (F.col(column) == F.lit(value))
    return F.coalesce(cond, F.lit(False))


def update_rows(df: DataFrame, conditions: Mapping[str, Any], assignments: Mapping[str, Any]) -> DataFrame:
    """Rows where all conditions hold get the assignments, judged on the values before the update."""
    hit = all_hold(conditions)
    return df.select(*[
        F.when(hit, F.lit(assignments[c]).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in assignments else F.col(c) for c in df.columns])


def delete_rows(df: DataFrame, conditions: Mapping[str, Any]) -> DataFrame:
    """Rows except those where every condition holds (null comparisons keep the row)."""
    return df.where(~all_hold(conditions))


def with_new_ids(records: DataFrame, warehouse: str, name: str) -> DataFrame:
    """Records conformed to table ``name``, written down so that they keep their new ids.

    In tables with an ``id`` the records get new ones above the table's own
    largest, in the order of their other columns.
    """
    from fundrecon.operators.ordinal import with_global_ordinal
    rows = conform(records, name, STORED)
    if "id" in rows.columns:
        largest = read_warehouse_table(records.sparkSession, warehouse, name).agg(F.max("id")).first()[0] or 0
        numbered = with_global_ordinal(rows.drop("id"), [c for c in rows.columns if c != "id"], "_k")
        rows = conform(numbered.withColumn("id", F.col("_k") + largest).drop("_k"), name, STORED)
    return checkpointed(rows)


def insert_records(records: DataFrame, warehouse: str, name: str) -> DataFrame:
    """Add caller-supplied records to table ``name``, all or none, with new ids; returns them as stored."""
    rows = with_new_ids(records, warehouse, name)
    append_rows(rows, warehouse, name)
    return rows.select(*SCHEMAS[name].names)


# ------------------------------------------------------------ price_difference history

def append_price_difference(rows: DataFrame, warehouse: str, run_ts: datetime) -> DataFrame:
    """Add one run's reconciliation rows to ``price_difference``; returns them read back.

    Each call writes the run anew as its next version. Readers take the newest
    complete one, so a repeated run neither doubles rows nor returns old ones.
    """
    from fundrecon.operators.reconcile import run_stamp
    spark = rows.sparkSession
    path = next_version(spark, table_path(warehouse, f"{HISTORY}/runs/{run_stamp(run_ts)}"))
    conform(rows, HISTORY).write.parquet(path)
    return spark.read.schema(SCHEMAS[HISTORY]).parquet(path)


# ------------------------------------------------------------ configured sources

#: Default SQL text of the configured sources, read against the warehouse
#: tables registered as temporary views.
DEFAULT_SOURCE_SQL = {
    "positions": "SELECT * FROM funds_report",
    "equity_prices": "SELECT SYMBOL, DATETIME, PRICE, quote_id, received_at FROM equity_prices",
    "bond_prices": "SELECT ISIN, DATETIME, PRICE, quote_id, received_at FROM bond_prices",
}


def register_views(spark: SparkSession, root: str, names: list[str]) -> None:
    """Register tables stored under ``root`` as temporary views of the same names."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def configured_source(spark: SparkSession, source: Mapping[str, Any]) -> DataFrame:
    """A frame from configured SQL: ``{"sql": text}`` against registered views, or
    ``{"jdbc": {...options}}`` against an external database (``url`` plus
    ``query`` or ``dbtable``; ``partitionColumn``/``lowerBound``/``upperBound``/
    ``numPartitions`` split the read across tasks)."""
    if "sql" in source:
        return spark.sql(source["sql"])
    if "jdbc" in source:
        reader = spark.read.format("jdbc")
        for key, value in source["jdbc"].items():
            reader = reader.option(key, value)
        return reader.load()
    raise ValueError("a configured source needs 'sql' or 'jdbc'")


def read_configured_sources(spark: SparkSession, root: str,
                            config: Mapping[str, Mapping[str, Any]] | None = None) -> dict[str, DataFrame]:
    """Every configured source, with the tables under ``root`` as views."""
    register_views(spark, root, ["funds_report", "equity_prices", "bond_prices"])
    cfg = config or {k: {"sql": v} for k, v in DEFAULT_SOURCE_SQL.items()}
    return {name: configured_source(spark, src) for name, src in cfg.items()}


# ---------------------------------------------------------------- table jobs

#: Parameters of the stored-position corrections run as table jobs.
CORRECTION_CONDITIONS = {"fund": "BRANNOCH", "datetime": datetime(2023, 6, 30).date(), "symbol": "KVT"}
CORRECTION_ASSIGNMENTS = {"price": 100.0, "symbol": "KVT.X"}
RELOAD_CONDITIONS = {"fund": "BRANNOCH", "datetime": datetime(2023, 6, 30).date()}


def _read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["funds_report"]).parquet(path).select(*FUNDS_REPORT_COLUMNS)


def stored_positions(spark: SparkSession, root: str, warehouse: str | None) -> tuple[str, DataFrame]:
    """The warehouse to change and its positions, with the files they came from.

    Without a ``warehouse`` a new one is made. One that has no positions yet
    adopts those under ``root`` as its first version.
    """
    from fundrecon.session import warehouse_dir
    store = warehouse or table_path(warehouse_dir(spark), f"stores/{uuid.uuid4().hex}")
    if latest_version(spark, table_path(store, "funds_report")) is None:
        write_new_version(read_table(spark, root, "funds_report"), store, "funds_report")
    return store, read_warehouse_table(spark, store, "funds_report", with_files=True)


def run_update_positions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Correct stored positions and write the result as a new table version."""
    store, stored = stored_positions(spark, root, warehouse)
    changed = update_rows(stored, CORRECTION_CONDITIONS, CORRECTION_ASSIGNMENTS)
    return _read_back(spark, write_new_version(changed, store, "funds_report"))


def run_delete_fund_month(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Remove a fund-month from the stored positions as a new table version."""
    store, stored = stored_positions(spark, root, warehouse)
    return _read_back(spark, write_new_version(delete_rows(stored, RELOAD_CONDITIONS), store, "funds_report"))


def run_read_configured_query(spark: SparkSession, root: str) -> DataFrame:
    """The positions source through its configured SQL text."""
    return read_configured_sources(spark, root)["positions"]


def run_append_price_difference(spark: SparkSession, root: str, warehouse: str | None = None,
                                run_ts: datetime | None = None) -> DataFrame:
    """Reconcile and append the run's rows to the warehouse's price_difference history."""
    from fundrecon.operators.quotes import read_quotes
    from fundrecon.operators.reconcile import price_reconciliation
    from fundrecon.session import warehouse_dir
    run_ts = run_ts or datetime.now(timezone.utc)
    rows = price_reconciliation(read_table(spark, root, "funds_report"), read_quotes(spark, root), run_ts)
    return append_price_difference(rows, warehouse or warehouse_dir(spark), run_ts)


def run_insert_rows(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Insert the rows of landed position files whose fund-month is not stored; returns the inserted rows.

    Files are told apart by fund and month, so a file that lands later is
    inserted then, and none is inserted twice.
    """
    from fundrecon.sources.position_files import ingest_position_files
    store, stored = stored_positions(spark, root, warehouse)
    new = ingest_position_files(read_table(spark, root, "position_file_lines"),
                                read_table(spark, root, "fund_list"), stored)
    return insert_records(new.drop("line_no").withColumnRenamed("file_path", SOURCE_FILE), store, "funds_report")


# ------------------------------------------------------------ reference SQL

UPDATE_POSITIONS_SQL = """
SELECT id, fund, financial_type,
       CASE WHEN coalesce(fund = 'BRANNOCH' AND datetime = DATE '2023-06-30' AND symbol = 'KVT', FALSE)
            THEN 'KVT.X' ELSE symbol END AS symbol,
       security_name, sedol, isin,
       CASE WHEN coalesce(fund = 'BRANNOCH' AND datetime = DATE '2023-06-30' AND symbol = 'KVT', FALSE)
            THEN 100.0 ELSE price END AS price,
       quantity, realised_pl, market_value, datetime
FROM funds_report
"""

DELETE_FUND_MONTH_SQL = """
SELECT * FROM funds_report WHERE NOT coalesce(fund = 'BRANNOCH' AND datetime = DATE '2023-06-30', FALSE)
"""

READ_CONFIGURED_QUERY_SQL = "SELECT * FROM funds_report"
