"""Schemas of the warehouse tables and the reader used by every job.

Tables are read with their declared schema, so no job depends on schema
inference and Catalyst can prune columns and push filters into the Parquet
scan from the first operator on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fundrecon.session import table_path

S, I, L, D, DT, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                      T.DateType(), T.TimestampNTZType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POSITION_FIELDS = (
    ("fund", S), ("financial_type", S), ("symbol", S), ("security_name", S),
    ("sedol", S), ("isin", S), ("price", D), ("quantity", D), ("realised_pl", D),
    ("market_value", D), ("datetime", DT),
)

SCHEMAS: dict[str, T.StructType] = {
    "fund_list": _schema(("fund_name", S), ("registered_on", DT)),
    "position_file_lines": _schema(("file_path", S), ("line_no", I), ("line", S)),
    "funds_report": _schema(("id", L), *POSITION_FIELDS),
    "equity_prices": _schema(("SYMBOL", S), ("DATETIME", S), ("PRICE", D), ("quote_id", L),
                             ("received_at", TS)),
    "bond_prices": _schema(("ISIN", S), ("DATETIME", S), ("PRICE", D), ("quote_id", L),
                           ("received_at", TS)),
    "prog_name": _schema(("id", L), ("unit_nbr", I), ("step_seq_id", I), ("step_prog_name", S)),
    "dependency_rule": _schema(("id", L), ("unit_nbr", I), ("rule_id", I), ("step_seq_id", I),
                               ("step_dep_id", I)),
    "step_runs": _schema(("run_id", L), ("unit_nbr", I), ("step_seq_id", I), ("status", S),
                         ("started_at", TS), ("ended_at", TS)),
    "price_difference": _schema(("fund", S), ("security_type", S), ("security_name", S),
                                ("instrument_id", S), ("ref_price", D), ("ref_datetime", S),
                                ("price", D), ("datetime", S), ("price_diff", D),
                                ("last_updated", S)),
}

#: Column of stored positions that names the file a row was loaded from; null for rows from elsewhere.
SOURCE_FILE = "source_file"

#: Table columns in the order a position row is written.
FUNDS_REPORT_COLUMNS = [f.name for f in SCHEMAS["funds_report"].fields]


def parquet_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet``."""
    return table_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(parquet_path(root, name))
