"""Price reconciliation: each reported equity and bond price against the last
reference price of its calendar month.

The whole reconciliation is one plan for all funds and instruments: month-end
quotes (a partially aggregated group-by) joined to the positions on
``(security_type, instrument_id, year, month)``. The join strategy is left to
adaptive execution: the month-end side grows with instruments times months,
so it is never force-broadcast, and a heavily held instrument is split by the
skew-join rule because the month-end side is unique per key.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundrecon.functions.dates import format_report_date
from fundrecon.operators.quotes import (BONDS, CONFORMED_QUOTES_SQL, EQUITIES, MONTH_END_PRICES_SQL, MONTH_KEYS,
                                        RESTATED_MONTH_END_PRICES_SQL, month_end_prices, read_quotes)
from fundrecon.sources.tables import SOURCE_FILE, read_table

#: Asset classes that are reconciled; cash is never priced.
RECONCILED_CLASSES = (EQUITIES, BONDS)

#: The run time for which the reference SQL states the results.
SQL_RUN_TIME = datetime(2024, 1, 31, 18, 0, 0)

RECONCILIATION_COLUMNS = ["fund", "security_type", "security_name", "instrument_id", "ref_price",
                          "ref_datetime", "price", "datetime", "price_diff", "last_updated"]


def run_ts_text(run_ts: datetime | None) -> str:
    """The run time (default: now, in UTC) as stored in ``last_updated``."""
    return (run_ts or datetime.now(timezone.utc)).strftime("%Y-%m-%d %H:%M:%S")


def run_stamp(run_ts: datetime | None) -> str:
    """The run time (default: now, in UTC) as used in folder names and report labels."""
    return (run_ts or datetime.now(timezone.utc)).strftime("%Y_%m_%d_%H%M%S")


def position_periods(funds_report: DataFrame) -> DataFrame:
    """Every position row with the calendar year and month of its date."""
    return funds_report.withColumns({"year": F.year("datetime"), "month": F.month("datetime")})


def reconcilable_positions(funds_report: DataFrame, funds: list[str] | None = None) -> DataFrame:
    """Equity and bond positions keyed like month-end quotes (optionally of some funds only).

    The file a stored position came from is kept where it is known.
    """
    if funds is not None:
        funds_report = funds_report.where(F.col("fund").isin(*funds))
    return (funds_report.where(F.col("financial_type").isin(*RECONCILED_CLASSES))
            .select("id", "fund", F.col("financial_type").alias("security_type"), "security_name",
                    F.col("symbol").alias("instrument_id"), "price", "datetime",
                    F.year("datetime").alias("year"), F.month("datetime").alias("month"),
                    *(c for c in funds_report.columns if c == SOURCE_FILE)))


def match_positions(funds_report: DataFrame, month_end: DataFrame, funds: list[str] | None = None,
                    by: dict[str, Column] | None = None) -> DataFrame:
    """Positions joined to their month-end quote, with dates kept as dates.

    ``by`` names further columns of ``month_end`` that must equal a value of the position; they are kept.

    Columns: id, fund, security_type, security_name, instrument_id, price,
    datetime (position date), year, month, ref_date, ref_price, price_diff.
    """
    by = by or {}
    quotes = month_end.select(*MONTH_KEYS, *by, "ref_date", "ref_price")
    return (reconcilable_positions(funds_report, funds).withColumns(by).join(quotes, [*MONTH_KEYS, *by], "inner")
            .withColumn("price_diff", F.col("price") - F.col("ref_price")))


def reconciliation_rows(matched: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """The ten reconciliation columns, dates as ``2023-Apr-28`` text."""
    return matched.select(
        "fund", "security_type", "security_name", "instrument_id", "ref_price",
        format_report_date(F.col("ref_date")).alias("ref_datetime"), "price",
        format_report_date(F.col("datetime")).alias("datetime"), "price_diff",
        F.lit(run_ts_text(run_ts)).alias("last_updated"))


def price_reconciliation(funds_report: DataFrame, quotes: DataFrame, run_ts: datetime | None = None,
                         funds: list[str] | None = None) -> DataFrame:
    """Every equity and bond position (of all funds, or of ``funds``) against its
    month-end reference price."""
    return reconciliation_rows(match_positions(funds_report, month_end_prices(quotes), funds), run_ts)


def quoted_instruments(quotes: DataFrame) -> DataFrame:
    """Instruments having any row in their feed, whatever its date or price."""
    return quotes.select("security_type", "instrument_id").distinct()


def unmatched_positions(funds_report: DataFrame, quotes: DataFrame) -> DataFrame:
    """Equity and bond positions that got no month-end quote, with the reason."""
    month_end = month_end_prices(quotes).select(*MONTH_KEYS)
    missing = reconcilable_positions(funds_report).join(month_end, MONTH_KEYS, "left_anti")
    known = quoted_instruments(quotes).withColumn("_quoted", F.lit(True))
    return (missing.join(known, ["security_type", "instrument_id"], "left")
            .select("id", "fund", F.col("security_type").alias("financial_type"),
                    F.col("instrument_id").alias("symbol"), "datetime",
                    F.when(F.col("_quoted"), F.lit("no_quote_in_month"))
                    .otherwise(F.lit("no_quotes")).alias("reason")))


def reconciliation_status(funds_report: DataFrame, quotes: DataFrame) -> DataFrame:
    """'Complete' or 'Incomplete' per fund, plus an overall row with a null fund.

    A fund is complete when every equity and bond it holds has quotes at all;
    funds holding only cash are complete. One ``rollup`` gives both levels.
    """
    holdings = funds_report.select("fund", "financial_type", "symbol").distinct()
    known = (quoted_instruments(quotes)
             .select(F.col("security_type").alias("financial_type"),
                     F.col("instrument_id").alias("symbol"), F.lit(True).alias("_quoted")))
    flagged = (holdings.join(known, ["financial_type", "symbol"], "left")
               .select("fund", F.when(F.col("financial_type").isin(*RECONCILED_CLASSES),
                                      F.coalesce("_quoted", F.lit(False)))
                       .otherwise(F.lit(True)).alias("ok")))
    return (flagged.rollup("fund").agg(F.bool_and("ok").alias("ok"))
            .select("fund", F.when(F.col("ok"), F.lit("Complete"))
                    .otherwise(F.lit("Incomplete")).alias("status")))


def restated_reconciliation(funds_report: DataFrame, quotes: DataFrame) -> DataFrame:
    """Re-reconcile the fund-months whose month-end price changed after month close.

    For every position of a restated instrument-month: the price, the
    month-end price known at close (null if there was none) and the final
    one, with the break against each. Only restated months are joined, so the
    work follows the late quotes, not the whole history.
    """
    from fundrecon.operators.quotes import restated_month_end_prices
    restated = restated_month_end_prices(quotes)
    return (reconcilable_positions(funds_report).join(restated, MONTH_KEYS)
            .select("id", "fund", "security_type", "instrument_id", "datetime", "price",
                    "close_price", "final_price", "final_date",
                    (F.col("price") - F.col("close_price")).alias("diff_at_close"),
                    (F.col("price") - F.col("final_price")).alias("diff_final")))


def fund_instruments(funds_report: DataFrame) -> DataFrame:
    """Distinct instruments per fund and class, numbered in symbol order."""
    distinct = (funds_report.where(F.col("financial_type").isin(*RECONCILED_CLASSES))
                .select("fund", "financial_type", "symbol").distinct())
    w = Window.partitionBy("fund", "financial_type").orderBy("symbol")
    return distinct.withColumn("ordinal", F.row_number().over(w))


# ------------------------------------------------------------ reference SQL

POSITION_PERIODS_SQL = """
SELECT *, year(datetime)::INT AS year, month(datetime)::INT AS month FROM funds_report
"""

MATCHED_POSITIONS_SQL = f"""
WITH m AS ({MONTH_END_PRICES_SQL})
SELECT p.id, p.fund, p.financial_type AS security_type, p.security_name, p.symbol AS instrument_id,
       p.price, p.datetime, m.ref_date, m.ref_price, p.price - m.ref_price AS price_diff
FROM funds_report p JOIN m
  ON m.security_type = p.financial_type AND m.instrument_id = p.symbol
 AND m.year = year(p.datetime) AND m.month = month(p.datetime)
WHERE p.financial_type IN ('Equities', 'Government Bond')
"""

PRICE_RECONCILIATION_SQL = f"""
SELECT fund, security_type, security_name, instrument_id, ref_price,
       strftime(ref_date, '%Y-%b-%d') AS ref_datetime, price,
       strftime(datetime, '%Y-%b-%d') AS datetime, price_diff,
       '{run_ts_text(SQL_RUN_TIME)}' AS last_updated
FROM ({MATCHED_POSITIONS_SQL})
"""

UNMATCHED_POSITIONS_SQL = f"""
WITH m AS ({MONTH_END_PRICES_SQL}), q AS ({CONFORMED_QUOTES_SQL})
SELECT p.id, p.fund, p.financial_type, p.symbol, p.datetime,
       CASE WHEN EXISTS (SELECT 1 FROM q WHERE q.security_type = p.financial_type
                                          AND q.instrument_id = p.symbol)
            THEN 'no_quote_in_month' ELSE 'no_quotes' END AS reason
FROM funds_report p
WHERE p.financial_type IN ('Equities', 'Government Bond')
  AND NOT EXISTS (SELECT 1 FROM m WHERE m.security_type = p.financial_type AND m.instrument_id = p.symbol
                  AND m.year = year(p.datetime) AND m.month = month(p.datetime))
"""

RECONCILIATION_STATUS_SQL = f"""
WITH q AS (SELECT DISTINCT security_type, instrument_id FROM ({CONFORMED_QUOTES_SQL})),
f AS (SELECT p.fund,
             bool_and(CASE WHEN p.financial_type IN ('Equities', 'Government Bond')
                           THEN q.instrument_id IS NOT NULL ELSE TRUE END) AS ok
      FROM funds_report p LEFT JOIN q ON q.security_type = p.financial_type AND q.instrument_id = p.symbol
      GROUP BY p.fund)
SELECT fund, CASE WHEN ok THEN 'Complete' ELSE 'Incomplete' END AS status FROM f
UNION ALL
SELECT NULL, CASE WHEN bool_and(ok) THEN 'Complete' ELSE 'Incomplete' END FROM f
"""

RESTATED_RECONCILIATION_SQL = f"""
WITH r AS ({RESTATED_MONTH_END_PRICES_SQL})
SELECT p.id, p.fund, p.financial_type AS security_type, p.symbol AS instrument_id, p.datetime, p.price,
       r.close_price, r.final_price, r.final_date, p.price - r.close_price AS diff_at_close,
       p.price - r.final_price AS diff_final
FROM funds_report p JOIN r ON r.security_type = p.financial_type AND r.instrument_id = p.symbol
 AND r.year = year(p.datetime) AND r.month = month(p.datetime)
WHERE p.financial_type IN ('Equities', 'Government Bond')
"""

FUND_INSTRUMENTS_SQL = """
SELECT fund, financial_type, symbol,
       row_number() OVER (PARTITION BY fund, financial_type ORDER BY symbol)::INT AS ordinal
FROM (SELECT DISTINCT fund, financial_type, symbol FROM funds_report
      WHERE financial_type IN ('Equities', 'Government Bond'))
"""


# ---------------------------------------------------------------- table jobs

def run_price_reconciliation(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    return price_reconciliation(read_table(spark, root, "funds_report"), read_quotes(spark, root), run_ts)


def run_unmatched_positions(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_positions(read_table(spark, root, "funds_report"), read_quotes(spark, root))


def run_reconciliation_status(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation_status(read_table(spark, root, "funds_report"), read_quotes(spark, root))


def run_position_periods(spark: SparkSession, root: str) -> DataFrame:
    return position_periods(read_table(spark, root, "funds_report"))


def run_restated_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return restated_reconciliation(read_table(spark, root, "funds_report"), read_quotes(spark, root))


def run_fund_instruments(spark: SparkSession, root: str) -> DataFrame:
    return fund_instruments(read_table(spark, root, "funds_report"))
