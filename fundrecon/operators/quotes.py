"""Reference price feeds: one quote shape, month-end prices and feed quality.

The two feeds differ in key column and date format; ``conform_quotes`` turns
both into ``security_type, instrument_id, ref_date, ref_price, quote_id,
received_at``. Every later operator works on that shape, so a new feed only
needs an entry in ``FEEDS``.

Month-end selection is an aggregation (``max`` of a ``(date, quote_id,
price)`` struct) rather than a sorted window: it combines map-side, so an
instrument quoted many times a day is reduced before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundrecon.functions.dates import BOND_DATE_FORMAT, EQUITY_DATE_FORMAT, parse_date
from fundrecon.sources.tables import read_table

EQUITIES = "Equities"
BONDS = "Government Bond"


@dataclass(frozen=True)
class Feed:
    """A reference price feed: table, asset class, key column and date format."""
    table: str
    security_type: str
    key_column: str
    date_format: str


#: The reference feeds: equity quotes keyed by ticker with month/day/year dates,
#: bond quotes keyed by ISIN with year-month-day dates.
FEEDS = (
    Feed("equity_prices", EQUITIES, "SYMBOL", EQUITY_DATE_FORMAT),
    Feed("bond_prices", BONDS, "ISIN", BOND_DATE_FORMAT),
)

QUOTE_COLUMNS = ["security_type", "instrument_id", "ref_date", "ref_price", "quote_id", "received_at"]
MONTH_KEYS = ["security_type", "instrument_id", "year", "month"]


def conform_feed(feed_df: DataFrame, feed: Feed, keep_text: bool = False) -> DataFrame:
    """One feed in the common quote shape; bad or missing dates become null."""
    cols = [
        F.lit(feed.security_type).alias("security_type"),
        F.col(feed.key_column).alias("instrument_id"),
        parse_date(F.col("DATETIME"), feed.date_format).alias("ref_date"),
        F.col("PRICE").alias("ref_price"),
        F.col("quote_id"),
        F.col("received_at"),
    ]
    if keep_text:
        cols.append(F.col("DATETIME").alias("datetime_text"))
    return feed_df.select(*cols)


def conform_quotes(equity_prices: DataFrame, bond_prices: DataFrame,
                   keep_text: bool = False) -> DataFrame:
    """Both feeds stacked in the common quote shape, repeated rows kept."""
    frames = {"equity_prices": equity_prices, "bond_prices": bond_prices}
    out = None
    for feed in FEEDS:
        part = conform_feed(frames[feed.table], feed, keep_text)
        out = part if out is None else out.unionByName(part)
    return out


def read_quotes(spark: SparkSession, root: str, keep_text: bool = False) -> DataFrame:
    """Conformed quotes of both feeds stored under ``root``."""
    return conform_quotes(read_table(spark, root, "equity_prices"),
                          read_table(spark, root, "bond_prices"), keep_text)


def _pick() -> Column:
    """Struct ordered by date, then quote id: its max is the month-end quote."""
    return F.struct(F.col("ref_date"), F.col("quote_id"), F.col("ref_price"))


def month_end_prices(quotes: DataFrame, *by: str) -> DataFrame:
    """Last quote of each instrument in each calendar month, with its own date.

    Undated quotes are dropped; among quotes on the latest date the highest
    ``quote_id`` wins; a null price is kept. Each value of the columns ``by``
    has a pick of its own.
    """
    picked = (quotes.where(F.col("ref_date").isNotNull())
              .groupBy(*by, "security_type", "instrument_id",
                       F.year("ref_date").alias("year"), F.month("ref_date").alias("month"))
              .agg(F.max(_pick()).alias("q")))
    return picked.select(*by, *MONTH_KEYS, F.col("q.ref_date").alias("ref_date"),
                         F.col("q.ref_price").alias("ref_price"), F.col("q.quote_id").alias("quote_id"))


def dedupe_quotes(quotes: DataFrame) -> DataFrame:
    """One row per instrument, date and price, with its first delivery and copies."""
    return (quotes.where(F.col("ref_date").isNotNull())
            .groupBy("security_type", "instrument_id", "ref_date", "ref_price")
            .agg(F.min("quote_id").alias("first_quote_id"),
                 F.min("received_at").alias("first_received_at"),
                 F.count_distinct("quote_id").alias("copies")))


def distinct_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes with re-delivered copies (same feed and ``quote_id``) removed."""
    return quotes.dropDuplicates(["security_type", "quote_id"])


def late_quotes(quotes: DataFrame) -> DataFrame:
    """Dated quotes received after the last day of the month they price."""
    received = F.to_date("received_at")
    close = F.last_day("ref_date")
    return (distinct_quotes(quotes.where(F.col("ref_date").isNotNull()))
            .where(received > close)
            .select("security_type", "instrument_id", "ref_date", "quote_id", "received_at",
                    F.datediff(received, close).alias("days_late")))


def restated_month_end_prices(quotes: DataFrame) -> DataFrame:
    """Month-end prices that changed after month close because of late quotes.

    The month-end quote is chosen twice in one aggregation: among quotes
    received by the month's last day ("close") and among all quotes ("final").
    """
    on_time = F.to_date("received_at") <= F.last_day("ref_date")
    pick = _pick()
    chosen = (quotes.where(F.col("ref_date").isNotNull())
              .groupBy("security_type", "instrument_id",
                       F.year("ref_date").alias("year"), F.month("ref_date").alias("month"))
              .agg(F.max(F.when(on_time, pick)).alias("close"), F.max(pick).alias("final")))
    return (chosen
            .where(F.col("close").isNull() | (F.col("close.quote_id") != F.col("final.quote_id")))
            .select(*MONTH_KEYS,
                    F.col("close.quote_id").alias("close_quote_id"),
                    F.col("close.ref_price").alias("close_price"),
                    F.col("final.quote_id").alias("final_quote_id"),
                    F.col("final.ref_price").alias("final_price"),
                    F.col("final.ref_date").alias("final_date")))


def stale_reference_prices(month_end: DataFrame, days: int = 5) -> DataFrame:
    """Month-end quotes dated more than ``days`` days before their month's end."""
    before = F.datediff(F.last_day("ref_date"), F.col("ref_date"))
    return (month_end.where(before > days)
            .select(*MONTH_KEYS, "ref_date", before.alias("days_before")))


def quote_date_parse_failures(quotes_with_text: DataFrame) -> DataFrame:
    """Distinct unparseable date texts per feed, with rows and instruments."""
    return (quotes_with_text
            .where(F.col("datetime_text").isNotNull() & F.col("ref_date").isNull())
            .groupBy("security_type", "datetime_text")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("instrument_id").alias("instruments")))


def quote_feed_quality(quotes_with_text: DataFrame) -> DataFrame:
    """Per feed: rows, distinct quotes, repeats and data-quality counts over quotes.

    Copies are collapsed first (one partially aggregated shuffle on the quote
    id); the per-feed totals then aggregate a single row per quote.
    """
    per_quote = (quotes_with_text
                 .groupBy("security_type", "quote_id")
                 .agg(F.count(F.lit(1)).alias("copies"),
                      F.first("instrument_id").alias("instrument_id"),
                      F.first("datetime_text").alias("datetime_text"),
                      F.first("ref_date").alias("ref_date"),
                      F.first("ref_price").alias("ref_price"),
                      F.first("received_at").alias("received_at")))
    late = (F.col("ref_date").isNotNull()
            & (F.trunc(F.to_date("received_at"), "month") > F.trunc("ref_date", "month")))

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return (per_quote.groupBy("security_type")
            .agg(F.sum("copies").alias("rows"),
                 F.count(F.lit(1)).alias("quotes"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("repeated"),
                 n(F.col("datetime_text").isNull()).alias("null_dates"),
                 n(F.col("datetime_text").isNotNull() & F.col("ref_date").isNull()).alias("bad_dates"),
                 n(F.col("ref_price").isNull()).alias("null_prices"),
                 n(F.col("ref_price") <= 0).alias("nonpositive_prices"),
                 n(late).alias("late"),
                 F.count_distinct("instrument_id").alias("instruments")))


def top_quoted_instruments(quotes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most quoted instruments of each feed (rows counted, repeats included).

    Counting is a partially aggregated group-by, so the shuffle carries one row
    per instrument and map task; the ranking window then runs on the small
    per-instrument counts.
    """
    counts = quotes.groupBy("security_type", "instrument_id").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("security_type").orderBy(F.desc("rows"), F.asc("instrument_id"))
    return (counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .select("security_type", "instrument_id", "rows"))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables stating what the operators return.

QUOTES_WITH_TEXT_SQL = """
SELECT 'Equities' AS security_type, SYMBOL AS instrument_id,
       CASE WHEN regexp_full_match(DATETIME, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(DATETIME, '%m/%d/%Y')::DATE END AS ref_date,
       PRICE AS ref_price, quote_id, received_at, DATETIME AS datetime_text
FROM equity_prices
UNION ALL
SELECT 'Government Bond', ISIN,
       CASE WHEN regexp_full_match(DATETIME, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_strptime(DATETIME, '%Y-%m-%d')::DATE END,
       PRICE, quote_id, received_at, DATETIME
FROM bond_prices
"""

CONFORMED_QUOTES_SQL = f"SELECT * EXCLUDE (datetime_text) FROM ({QUOTES_WITH_TEXT_SQL})"

MONTH_END_PRICES_SQL = f"""
WITH q AS ({QUOTES_WITH_TEXT_SQL}),
ranked AS (
  SELECT *, year(ref_date) AS year, month(ref_date) AS month,
         row_number() OVER (PARTITION BY security_type, instrument_id, year(ref_date), month(ref_date)
                            ORDER BY ref_date DESC, quote_id DESC) AS rn
  FROM q WHERE ref_date IS NOT NULL)
SELECT security_type, instrument_id, year::INT AS year, month::INT AS month, ref_date, ref_price, quote_id
FROM ranked WHERE rn = 1
"""

DEDUPE_QUOTES_SQL = f"""
WITH q AS ({QUOTES_WITH_TEXT_SQL})
SELECT security_type, instrument_id, ref_date, ref_price, min(quote_id) AS first_quote_id,
       min(received_at) AS first_received_at, count(DISTINCT quote_id) AS copies
FROM q WHERE ref_date IS NOT NULL
GROUP BY security_type, instrument_id, ref_date, ref_price
"""

LATE_QUOTES_SQL = f"""
WITH q AS (SELECT DISTINCT security_type, instrument_id, ref_date, quote_id, received_at
           FROM ({QUOTES_WITH_TEXT_SQL}) WHERE ref_date IS NOT NULL)
SELECT security_type, instrument_id, ref_date, quote_id, received_at,
       datediff('day', last_day(ref_date), received_at::DATE)::INT AS days_late
FROM q WHERE received_at::DATE > last_day(ref_date)
"""

RESTATED_MONTH_END_PRICES_SQL = f"""
WITH q AS (SELECT DISTINCT security_type, instrument_id, ref_date, ref_price, quote_id, received_at,
                  year(ref_date)::INT AS year, month(ref_date)::INT AS month
           FROM ({QUOTES_WITH_TEXT_SQL}) WHERE ref_date IS NOT NULL),
final AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_type, instrument_id, year, month
                                                      ORDER BY ref_date DESC, quote_id DESC) rn FROM q) WHERE rn = 1),
close AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_type, instrument_id, year, month
                                                      ORDER BY ref_date DESC, quote_id DESC) rn
                         FROM q WHERE received_at::DATE <= last_day(ref_date)) WHERE rn = 1)
SELECT f.security_type, f.instrument_id, f.year, f.month, c.quote_id AS close_quote_id,
       c.ref_price AS close_price, f.quote_id AS final_quote_id, f.ref_price AS final_price,
       f.ref_date AS final_date
FROM final f LEFT JOIN close c USING (security_type, instrument_id, year, month)
WHERE c.quote_id IS NULL OR c.quote_id <> f.quote_id
"""

STALE_REFERENCE_PRICES_SQL = f"""
WITH m AS ({MONTH_END_PRICES_SQL})
SELECT security_type, instrument_id, year, month, ref_date,
       datediff('day', ref_date, last_day(ref_date))::INT AS days_before
FROM m WHERE datediff('day', ref_date, last_day(ref_date)) > 5
"""

QUOTE_DATE_PARSE_FAILURES_SQL = f"""
WITH q AS ({QUOTES_WITH_TEXT_SQL})
SELECT security_type, datetime_text, count(*) AS rows, count(DISTINCT instrument_id) AS instruments
FROM q WHERE datetime_text IS NOT NULL AND ref_date IS NULL
GROUP BY security_type, datetime_text
"""

QUOTE_FEED_QUALITY_SQL = f"""
WITH q AS ({QUOTES_WITH_TEXT_SQL}),
t AS (SELECT security_type, count(*) AS rows, count(DISTINCT quote_id) AS quotes FROM q GROUP BY 1),
d AS (SELECT DISTINCT * FROM q)
SELECT t.security_type, t.rows, t.quotes, t.rows - t.quotes AS repeated,
       count(*) FILTER (WHERE datetime_text IS NULL) AS null_dates,
       count(*) FILTER (WHERE datetime_text IS NOT NULL AND ref_date IS NULL) AS bad_dates,
       count(*) FILTER (WHERE ref_price IS NULL) AS null_prices,
       count(*) FILTER (WHERE ref_price <= 0) AS nonpositive_prices,
       count(*) FILTER (WHERE ref_date IS NOT NULL
                        AND date_trunc('month', received_at::DATE) > date_trunc('month', ref_date)) AS late,
       count(DISTINCT instrument_id) AS instruments
FROM d JOIN t USING (security_type)
GROUP BY t.security_type, t.rows, t.quotes
"""


# ---------------------------------------------------------------- table jobs

def run_conformed_quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_quotes(spark, root)


def run_month_end_prices(spark: SparkSession, root: str) -> DataFrame:
    return month_end_prices(read_quotes(spark, root))


def run_dedupe_quotes(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_quotes(read_quotes(spark, root))


def run_late_quotes(spark: SparkSession, root: str) -> DataFrame:
    return late_quotes(read_quotes(spark, root))


def run_restated_month_end_prices(spark: SparkSession, root: str) -> DataFrame:
    return restated_month_end_prices(read_quotes(spark, root))


def run_stale_reference_prices(spark: SparkSession, root: str) -> DataFrame:
    return stale_reference_prices(month_end_prices(read_quotes(spark, root)))


def run_quote_date_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    return quote_date_parse_failures(read_quotes(spark, root, keep_text=True))


def run_quote_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    return quote_feed_quality(read_quotes(spark, root, keep_text=True))


def run_top_quoted_instruments(spark: SparkSession, root: str) -> DataFrame:
    return top_quoted_instruments(read_quotes(spark, root))
