"""The warehouse for SQL users: a database of the session's catalogue with tables and both top-fund views.

Tables are created unless they exist, so setting up again changes nothing. The
views are defined on the tables by name and follow every later change of them.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.functions.money import EXACT_MONEY, OUTPUT_MONEY
from fundrecon.operators.quotes import EQUITIES, read_quotes
from fundrecon.operators.reconcile import price_reconciliation
from fundrecon.session import table_path, warehouse_dir
from fundrecon.sources.tables import read_table

CATALOGUE_SCHEMA = "object_name string, kind string, column_name string, position int, rows bigint, nulls bigint"

#: Both views as the reporting system defines them: the fund numbered tenth by ascending equity profit and loss
#: on each report date, and the fund that is so most often.
VIEWS = {
    "TopPerformingFundsMonthly": f"""
        SELECT CAST(rank AS BIGINT) AS rank, datetime, fund,
               CAST(round(total, 2) AS {OUTPUT_MONEY}) AS total_pl
        FROM (SELECT datetime, fund, total,
                     row_number() OVER (PARTITION BY datetime ORDER BY total ASC NULLS LAST, fund) AS rank
              FROM (SELECT datetime, fund, sum(CAST(realised_pl AS {EXACT_MONEY})) AS total
                    FROM {{database}}.funds_report WHERE financial_type = '{EQUITIES}' GROUP BY datetime, fund))
        WHERE rank = 10""",
    "AllTimeTopPerformingFund": """
        SELECT fund, count(fund) AS ranking FROM {database}.TopPerformingFundsMonthly
        GROUP BY fund ORDER BY ranking DESC, fund LIMIT 1""",
}


def set_up_catalogue(spark: SparkSession, database: str, location: str, tables: dict[str, DataFrame]) -> None:
    """Create ``database`` with the given tables, stored under ``location``, and the views, each unless it exists.

    A table gets a folder of its own in each attempt, so what a stopped one left is never read.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, rows in tables.items():
        if not spark.catalog.tableExists(f"{database}.{name}"):
            path = table_path(location, f"{name}-{uuid.uuid4().hex}")
            rows.write.format("parquet").option("path", path).saveAsTable(f"{database}.{name}")
    for name, text in VIEWS.items():
        spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{name} AS {text.format(database=database)}")


def describe_catalogue(spark: SparkSession, database: str) -> DataFrame:
    """A row for each column of each table and view of ``database``, with its number of rows and of nulls."""
    out = spark.createDataFrame([], CATALOGUE_SCHEMA)
    for entry in sorted(spark.catalog.listTables(database), key=lambda t: t.name):
        if entry.isTemporary:
            continue
        rows = spark.table(f"{database}.{entry.name}")
        quoted = [f"`{c}`" for c in rows.columns]
        counts = rows.agg(F.count(F.lit(1)).alias("rows"), F.array(*(F.count(c) for c in quoted)).alias("filled"))
        columns = counts.select("rows", "filled", F.posexplode(F.array(*map(F.lit, rows.columns))).alias("at", "column_name"))
        out = out.unionByName(columns.select(
            F.lit(entry.name.lower()).alias("object_name"),
            F.lit("view" if entry.tableType == "VIEW" else "table").alias("kind"), "column_name",
            (F.col("at") + 1).alias("position"), "rows", (F.col("rows") - F.get("filled", F.col("at"))).alias("nulls")))
    return out


def run_warehouse_catalog(spark: SparkSession, root: str, warehouse: str | None = None,
                          run_ts: datetime | None = None) -> DataFrame:
    """Set up the catalogue of a warehouse from the tables under ``root`` and list it.

    The database is named after the warehouse's folder; without a ``warehouse`` a new one is made.
    """
    store = (warehouse or table_path(warehouse_dir(spark), f"stores/{uuid.uuid4().hex}")).rstrip("/")
    database = "funds_" + re.sub(r"\W", "_", store.rsplit("/", 1)[-1]).lower()
    tables = {name: read_table(spark, root, name) for name in ("funds_report", "prog_name", "dependency_rule")}
    tables["price_difference"] = price_reconciliation(tables["funds_report"], read_quotes(spark, root), run_ts)
    set_up_catalogue(spark, database, table_path(store, "catalogue"), tables)
    return describe_catalogue(spark, database)
