"""Checks and summaries over the loaded positions (``funds_report``).

All operators are group-bys, joins and windows on bounded keys. Repeated
loads are found by grouping on every column except ``id``, which Spark
aggregates partially, so even a row repeated millions of times is reduced
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundrecon.functions.identifiers import isin_valid, sedol_valid
from fundrecon.functions.money import exact
from fundrecon.operators.ordinal import with_global_ordinal
from fundrecon.operators.quotes import BONDS
from fundrecon.sources.tables import FUNDS_REPORT_COLUMNS, read_table

CASH = "CASH"
CONTENT_COLUMNS = [c for c in FUNDS_REPORT_COLUMNS if c != "id"]


def dedupe_funds_report(funds_report: DataFrame) -> DataFrame:
    """One row per set of rows equal in every column of the report but ``id``: the smallest id."""
    # Grouping reads -0.0 as 0.0, so the kept row's own values are carried along.
    kept = F.min_by(F.struct(*funds_report.columns), "id").alias("kept")
    return funds_report.groupBy(*CONTENT_COLUMNS).agg(kept).select("kept.*")


def duplicate_position_loads(funds_report: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every column but ``id``."""
    return (funds_report.groupBy(*CONTENT_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("min_id"))
            .where(F.col("copies") >= 2)
            .select("fund", "datetime", "symbol", "copies", "min_id"))


def missing_position_files(funds_report: DataFrame) -> DataFrame:
    """Calendar months between a fund's first and last report with no rows at all."""
    months = funds_report.select("fund", F.trunc("datetime", "month").alias("m")).distinct()
    spans = months.groupBy("fund").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    every = spans.select("fund", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return (every.join(months, ["fund", "m"], "left_anti")
            .select("fund", F.last_day("m").alias("month_end")))


def market_value_mismatch(funds_report: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Rows whose market value differs from price x quantity by more than ``tolerance`` (relative)."""
    expected = F.col("price") * F.col("quantity")
    gap = F.abs(expected - F.col("market_value"))
    return (funds_report
            .where(F.col("price").isNotNull() & F.col("quantity").isNotNull()
                   & F.col("market_value").isNotNull()
                   & (gap > F.lit(tolerance) * F.abs(F.col("market_value"))))
            .select("id", "fund", "symbol", "datetime", expected.alias("expected"), "market_value",
                    F.when(F.col("market_value") != 0, gap / F.abs(F.col("market_value"))).alias("rel_error")))


def fund_market_value(funds_report: DataFrame) -> DataFrame:
    """Total market value, non-cash holdings and cash of each fund on each date."""
    is_cash = F.col("financial_type") == CASH
    return (funds_report.groupBy("fund", "datetime")
            .agg(F.sum(exact(F.col("market_value"))).cast("double").alias("market_value"),
                 F.count(F.when(~is_cash, F.lit(1))).alias("holdings"),
                 F.sum(F.when(is_cash, exact(F.col("market_value")))).cast("double").alias("cash")))


def asset_class_exposure(funds_report: DataFrame) -> DataFrame:
    """Share of each asset class in a fund's market value on each date."""
    per_class = (funds_report.groupBy("fund", "datetime", "financial_type")
                 .agg(F.sum(exact(F.col("market_value"))).alias("mv")))
    total = F.sum("mv").over(Window.partitionBy("fund", "datetime"))
    return per_class.select(
        "fund", "datetime", "financial_type", F.col("mv").cast("double").alias("market_value"),
        F.when(total != 0, (F.col("mv").cast("double") / total.cast("double"))).alias("share"))


def normalised_name(name):
    """Name with non-breaking spaces as spaces, white-space runs collapsed, trimmed, upper-cased."""
    spaced = F.regexp_replace(F.regexp_replace(name, "\u00a0", " "), r"\s+", " ")
    return F.upper(F.trim(spaced))


def instrument_name_conflicts(funds_report: DataFrame) -> DataFrame:
    """Instruments reported under two or more names after normalising spacing and case."""
    names = (funds_report.where((F.col("financial_type") != CASH) & F.col("security_name").isNotNull())
             .select("financial_type", "symbol", "security_name").distinct()
             .select("financial_type", "symbol", normalised_name(F.col("security_name")).alias("name"))
             .where(F.col("name").isNotNull()).distinct())
    return (names.groupBy("financial_type", "symbol")
            .agg(F.array_sort(F.collect_list("name")).alias("names"))
            .withColumn("n", F.size("names")).where(F.col("n") >= 2))


def identifier_check_digits(funds_report: DataFrame) -> DataFrame:
    """Check-digit validity of every distinct SEDOL, ISIN and bond symbol."""
    codes = (funds_report.select(F.lit("SEDOL").alias("kind"), F.col("sedol").alias("code"))
             .unionByName(funds_report.select(F.lit("ISIN").alias("kind"), F.col("isin").alias("code")))
             .unionByName(funds_report.where(F.col("financial_type") == BONDS)
                          .select(F.lit("ISIN").alias("kind"), F.col("symbol").alias("code")))
             .where(F.col("code").isNotNull()).distinct())
    return codes.withColumn("valid", F.when(F.col("kind") == "ISIN", isin_valid(F.col("code")))
                            .otherwise(sedol_valid(F.col("code"))))


def _latest_value(col: str):
    """The non-null value on the latest-dated row having one, ties to the smallest value."""
    keyed = F.struct((-F.unix_date("datetime")).alias("k"), F.col(col).alias("v"))
    return F.min(F.when(F.col(col).isNotNull(), keyed)).getField("v")


def security_master(funds_report: DataFrame) -> DataFrame:
    """One reference row per instrument: latest name and codes, date range and holders."""
    return (funds_report.where(F.col("financial_type") != CASH)
            .groupBy("financial_type", "symbol")
            .agg(_latest_value("security_name").alias("security_name"),
                 _latest_value("sedol").alias("sedol"),
                 _latest_value("isin").alias("isin"),
                 F.min("datetime").alias("first_date"), F.max("datetime").alias("last_date"),
                 F.count_distinct("fund").alias("funds")))


def bond_symbol_isin_mismatch(funds_report: DataFrame) -> DataFrame:
    """Bond rows whose ISIN column differs from the ISIN given as symbol."""
    return (funds_report.where((F.col("financial_type") == BONDS) & F.col("isin").isNotNull()
                               & (F.col("isin") != F.col("symbol")))
            .select("id", "fund", "datetime", "symbol", "isin"))


def fund_names(funds_report: DataFrame) -> DataFrame:
    """Distinct funds in name order, with their first and last report dates."""
    funds = funds_report.groupBy("fund").agg(F.min("datetime").alias("first_date"),
                                            F.max("datetime").alias("last_date"))
    return with_global_ordinal(funds, ["fund"]).select(
        "fund", F.col("ordinal").cast("int"), "first_date", "last_date")


def instrument_history(funds_report: DataFrame, symbol: str = "KVT") -> DataFrame:
    """All positions in one instrument in date order (then fund, then id), numbered.

    The numbers come from a distributed sort, so no single task holds the instrument.
    """
    rows = (funds_report.where(F.col("symbol") == symbol)
            .select("id", "fund", "financial_type", "datetime", "price", "quantity", "market_value"))
    return with_global_ordinal(rows, ["datetime", "fund", "id"], "seq").withColumn("seq", F.col("seq").cast("int"))


def holding_changes(funds_report: DataFrame) -> DataFrame:
    """Symbols each fund added or removed between consecutive report dates."""
    dates = funds_report.select("fund", "datetime").distinct()
    steps = (dates.withColumn("prev_datetime",
                              F.lag("datetime").over(Window.partitionBy("fund").orderBy("datetime")))
             .where(F.col("prev_datetime").isNotNull()))
    held = funds_report.where(F.col("financial_type") != CASH).select("fund", "datetime", "symbol").distinct()
    added = (held.join(steps, ["fund", "datetime"])
             .join(held.withColumnRenamed("datetime", "prev_datetime"),
                   ["fund", "prev_datetime", "symbol"], "left_anti")
             .withColumn("change", F.lit("added")))
    removed = (held.withColumnRenamed("datetime", "prev_datetime")
               .join(steps, ["fund", "prev_datetime"])
               .join(held, ["fund", "datetime", "symbol"], "left_anti")
               .withColumn("change", F.lit("removed")))
    cols = ["fund", "datetime", "prev_datetime", "symbol", "change"]
    return added.select(*cols).unionByName(removed.select(*cols))


def approx_distinct_holdings(funds_report: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (fund, symbol) pairs and symbols per report date.

    HyperLogLog sketches merge map-side, so the shuffle carries one sketch per
    date and task whatever the row count.
    """
    return (funds_report.groupBy("datetime")
            .agg(F.approx_count_distinct(F.struct("fund", "symbol"), rsd).alias("holdings"),
                 F.approx_count_distinct("symbol", rsd).alias("instruments")))


# ------------------------------------------------------------ reference SQL

_CONTENT = ", ".join(CONTENT_COLUMNS)

DEDUPE_FUNDS_REPORT_SQL = f"""
SELECT id, {_CONTENT} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_CONTENT} ORDER BY id) AS rn FROM funds_report)
WHERE rn = 1
"""

DUPLICATE_POSITION_LOADS_SQL = f"""
SELECT fund, datetime, symbol, count(*) AS copies, min(id) AS min_id
FROM funds_report GROUP BY {_CONTENT} HAVING count(*) >= 2
"""

MISSING_POSITION_FILES_SQL = """
WITH m AS (SELECT DISTINCT fund, date_trunc('month', datetime)::DATE AS m FROM funds_report),
s AS (SELECT fund, min(m) AS lo, max(m) AS hi FROM m GROUP BY fund),
e AS (SELECT fund, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS m FROM s)
SELECT fund, last_day(m) AS month_end FROM e WHERE NOT EXISTS (
  SELECT 1 FROM m WHERE m.fund = e.fund AND m.m = e.m)
"""

MARKET_VALUE_MISMATCH_SQL = """
SELECT id, fund, symbol, datetime, price * quantity AS expected, market_value,
       CASE WHEN market_value <> 0 THEN abs(price * quantity - market_value) / abs(market_value) END AS rel_error
FROM funds_report
WHERE price IS NOT NULL AND quantity IS NOT NULL AND market_value IS NOT NULL
  AND abs(price * quantity - market_value) > 0.001 * abs(market_value)
"""

FUND_MARKET_VALUE_SQL = """
SELECT fund, datetime, sum(market_value::DECIMAL(38,10))::DOUBLE AS market_value,
       count(*) FILTER (WHERE financial_type <> 'CASH') AS holdings,
       (sum(market_value::DECIMAL(38,10)) FILTER (WHERE financial_type = 'CASH'))::DOUBLE AS cash
FROM funds_report GROUP BY fund, datetime
"""

ASSET_CLASS_EXPOSURE_SQL = """
WITH c AS (SELECT fund, datetime, financial_type, sum(market_value::DECIMAL(38,10)) AS mv
           FROM funds_report GROUP BY ALL)
SELECT fund, datetime, financial_type, mv::DOUBLE AS market_value,
       CASE WHEN sum(mv) OVER (PARTITION BY fund, datetime) <> 0
            THEN mv::DOUBLE / (sum(mv) OVER (PARTITION BY fund, datetime))::DOUBLE END AS share
FROM c
"""

INSTRUMENT_NAME_CONFLICTS_SQL = """
WITH n AS (SELECT DISTINCT financial_type, symbol,
                  upper(trim(regexp_replace(replace(security_name, chr(160), ' '), '\\s+', ' ', 'g'))) AS name
           FROM funds_report WHERE financial_type <> 'CASH')
SELECT financial_type, symbol, list_sort(list(name)) AS names, count(*)::INT AS n
FROM n WHERE name IS NOT NULL GROUP BY financial_type, symbol HAVING count(*) >= 2
"""

BOND_SYMBOL_ISIN_MISMATCH_SQL = """
SELECT id, fund, datetime, symbol, isin FROM funds_report
WHERE financial_type = 'Government Bond' AND isin IS NOT NULL AND isin <> symbol
"""

SECURITY_MASTER_SQL = """
SELECT financial_type, symbol,
       arg_min(security_name, (-(datetime - DATE '1970-01-01'), security_name))
         FILTER (WHERE security_name IS NOT NULL) AS security_name,
       arg_min(sedol, (-(datetime - DATE '1970-01-01'), sedol)) FILTER (WHERE sedol IS NOT NULL) AS sedol,
       arg_min(isin, (-(datetime - DATE '1970-01-01'), isin)) FILTER (WHERE isin IS NOT NULL) AS isin,
       min(datetime) AS first_date, max(datetime) AS last_date, count(DISTINCT fund) AS funds
FROM funds_report WHERE financial_type <> 'CASH' GROUP BY financial_type, symbol
"""

FUND_NAMES_SQL = """
SELECT fund, row_number() OVER (ORDER BY fund)::INT AS ordinal, min(datetime) AS first_date,
       max(datetime) AS last_date
FROM funds_report GROUP BY fund
"""

INSTRUMENT_HISTORY_SQL = """
SELECT id, fund, financial_type, datetime, price, quantity, market_value,
       row_number() OVER (ORDER BY datetime, fund, id)::INT AS seq
FROM funds_report WHERE symbol = 'KVT'
"""

HOLDING_CHANGES_SQL = """
WITH d AS (SELECT fund, datetime, lag(datetime) OVER (PARTITION BY fund ORDER BY datetime) AS prev_datetime
           FROM (SELECT DISTINCT fund, datetime FROM funds_report)),
h AS (SELECT DISTINCT fund, datetime, symbol FROM funds_report WHERE financial_type <> 'CASH')
SELECT d.fund, d.datetime, d.prev_datetime, h.symbol, 'added' AS change
FROM d JOIN h ON h.fund = d.fund AND h.datetime = d.datetime
WHERE d.prev_datetime IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM h p WHERE p.fund = d.fund AND p.datetime = d.prev_datetime AND p.symbol = h.symbol)
UNION ALL
SELECT d.fund, d.datetime, d.prev_datetime, h.symbol, 'removed'
FROM d JOIN h ON h.fund = d.fund AND h.datetime = d.prev_datetime
WHERE NOT EXISTS (
  SELECT 1 FROM h c WHERE c.fund = d.fund AND c.datetime = d.datetime AND c.symbol = h.symbol)
"""

APPROX_DISTINCT_HOLDINGS_EXACT_SQL = """
SELECT datetime, count(DISTINCT (fund, symbol)) AS holdings, count(DISTINCT symbol) AS instruments
FROM funds_report GROUP BY datetime
"""


# ---------------------------------------------------------------- table jobs

def _positions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "funds_report")


def run_dedupe_funds_report(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_funds_report(_positions(spark, root))


def run_duplicate_position_loads(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_position_loads(_positions(spark, root))


def run_missing_position_files(spark: SparkSession, root: str) -> DataFrame:
    return missing_position_files(_positions(spark, root))


def run_market_value_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return market_value_mismatch(_positions(spark, root))


def run_fund_market_value(spark: SparkSession, root: str) -> DataFrame:
    return fund_market_value(_positions(spark, root))


def run_asset_class_exposure(spark: SparkSession, root: str) -> DataFrame:
    return asset_class_exposure(_positions(spark, root))


def run_instrument_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return instrument_name_conflicts(_positions(spark, root))


def run_identifier_check_digits(spark: SparkSession, root: str) -> DataFrame:
    return identifier_check_digits(_positions(spark, root))


def run_security_master(spark: SparkSession, root: str) -> DataFrame:
    return security_master(_positions(spark, root))


def run_bond_symbol_isin_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return bond_symbol_isin_mismatch(_positions(spark, root))


def run_fund_names(spark: SparkSession, root: str) -> DataFrame:
    return fund_names(_positions(spark, root))


def run_instrument_history(spark: SparkSession, root: str) -> DataFrame:
    return instrument_history(_positions(spark, root))


def run_holding_changes(spark: SparkSession, root: str) -> DataFrame:
    return holding_changes(_positions(spark, root))


def run_approx_distinct_holdings(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_holdings(_positions(spark, root))
