"""Value and risk of the funds' holdings.

Repeated loads of a fund-month are counted once everywhere: rows equal in
every column except ``id`` are one. Amounts are summed as decimals, so results
do not depend on the order in which partitions combine. Windows only run over
a fund's report dates or an instrument's months; holdings are aggregated per
fund, date and instrument before anything else is done with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundrecon.functions.money import exact
from fundrecon.operators.positions import CONTENT_COLUMNS
from fundrecon.operators.quotes import MONTH_END_PRICES_SQL, month_end_prices, read_quotes
from fundrecon.operators.reconcile import RECONCILED_CLASSES
from fundrecon.sources.tables import read_table


def _securities(funds_report: DataFrame) -> DataFrame:
    """Equity and bond rows, repeated loads once."""
    return funds_report.where(F.col("financial_type").isin(*RECONCILED_CLASSES)).select(*CONTENT_COLUMNS).distinct()


def _total(amount):
    return F.sum(exact(amount)).cast("double")


def fund_revaluation(funds_report: DataFrame, quotes: DataFrame) -> DataFrame:
    """Reported value of each fund and date against the value at month-end reference prices.

    A position without quantity, market value or positive reference price is
    unpriced; its market value is shown apart and left out of the comparison.
    """
    prices = month_end_prices(quotes).select(
        F.col("security_type").alias("financial_type"), F.col("instrument_id").alias("symbol"), "year", "month",
        "ref_price")
    held = (_securities(funds_report).withColumns({"year": F.year("datetime"), "month": F.month("datetime")})
            .join(prices, ["financial_type", "symbol", "year", "month"], "left"))
    priced = F.coalesce(F.col("quantity").isNotNull() & F.col("market_value").isNotNull() & (F.col("ref_price") > 0),
                        F.lit(False))
    values = held.withColumn("priced", priced).groupBy("fund", "datetime").agg(
        F.count(F.lit(1)).alias("positions"), F.count(F.when(~F.col("priced"), 1)).alias("unpriced"),
        F.coalesce(_total(F.when(~F.col("priced"), F.col("market_value"))), F.lit(0.0)).alias("unpriced_value"),
        _total(F.when(F.col("priced"), F.col("market_value"))).alias("reported_value"),
        _total(F.when(F.col("priced"), F.col("quantity") * F.col("ref_price"))).alias("reference_value"))
    return values.withColumn("ratio", F.when(F.col("reference_value") != 0,
                                             F.col("reported_value") / F.col("reference_value")))


def monthly_returns(quotes: DataFrame) -> DataFrame:
    """``financial_type, symbol, month, return`` where this and the previous month have a positive price."""
    months = month_end_prices(quotes).select(
        F.col("security_type").alias("financial_type"), F.col("instrument_id").alias("symbol"),
        F.make_date("year", "month", F.lit(1)).alias("month"), "ref_price")
    by_month = Window.partitionBy("financial_type", "symbol").orderBy("month")
    return (months.withColumns({"_month": F.lag("month").over(by_month), "_price": F.lag("ref_price").over(by_month)})
            .where((F.add_months("_month", 1) == F.col("month")) & (F.col("ref_price") > 0) & (F.col("_price") > 0))
            .select("financial_type", "symbol", "month", (F.col("ref_price") / F.col("_price") - 1).alias("return")))


def fund_value_at_risk(funds_report: DataFrame, quotes: DataFrame, one_in: int = 20) -> DataFrame:
    """One-month value at risk of each fund's latest holdings by historical simulation.

    Every month in which a held instrument has a return is a scenario. With n
    scenarios the value at risk is the loss in the (n / ``one_in`` + 1)-th worst.
    """
    held = _securities(funds_report)
    latest = held.groupBy("fund").agg(F.max("datetime").alias("datetime"))
    holdings = (held.join(latest, ["fund", "datetime"]).groupBy("fund", "datetime", "financial_type", "symbol")
                .agg(F.sum(exact(F.coalesce("market_value", F.lit(0.0)))).alias("value")))
    scenarios = (holdings.join(monthly_returns(quotes), ["financial_type", "symbol"])
                 .groupBy("fund", "month").agg(_total(F.col("value").cast("double") * F.col("return")).alias("pl"))
                 # One entry a month, so the list is as long as the price history.
                 .groupBy("fund").agg(F.array_sort(F.collect_list(F.struct("pl", "month"))).alias("worst")))
    place = F.floor(F.size("worst") / one_in).cast("int")
    return (holdings.groupBy("fund", "datetime").agg(F.sum("value").cast("double").alias("value"))
            .join(scenarios, "fund", "left")
            .select("fund", "datetime", "value",
                    F.when(F.col("worst").isNull(), 0).otherwise(F.size("worst")).cast("long").alias("scenarios"),
                    (F.lit(0.0) - F.get("worst", place)["pl"]).alias("var_95"),
                    F.get("worst", F.lit(0))["month"].alias("worst_month"),
                    F.get("worst", F.lit(0))["pl"].alias("worst_pl")))


def value_change_attribution(funds_report: DataFrame) -> DataFrame:
    """Change in each fund's holdings value since its previous report date, split into prices and trades.

    Holdings without a usable price and quantity on either date are left out of
    both and counted as skipped.
    """
    holding = ["financial_type", "symbol"]
    amount = F.col("price") * F.col("quantity")
    held = (_securities(funds_report).groupBy("fund", "datetime", *holding)
            .agg(F.sum(exact(F.col("quantity"))).alias("q"), F.sum(exact(amount)).cast("double").alias("v"),
                 F.bool_or(amount.isNull()).alias("unusable"))
            .withColumns({"unusable": F.col("unusable") | (F.col("q") == 0), "q": F.col("q").cast("double")}))
    by_date = Window.partitionBy("fund").orderBy("datetime")
    dates = held.select("fund", "datetime").distinct().withColumns(
        {"before": F.lag("datetime").over(by_date), "after": F.lead("datetime").over(by_date)})
    # Each holding ends one period and starts the next; grouping by period brings both dates together.
    own = F.struct("q", "v", "unusable")
    nothing = F.lit(None).cast("struct<q:double,v:double,unusable:boolean>")
    periods = (held.join(dates, ["fund", "datetime"])
               .select("fund", *holding, F.explode(F.array(
                   F.struct(F.col("datetime").alias("end"), F.col("before").alias("start"),
                            own.alias("now"), nothing.alias("was")),
                   F.struct(F.col("after").alias("end"), F.col("datetime").alias("start"),
                            nothing.alias("now"), own.alias("was")))).alias("p"))
               .where("p.start is not null and p.end is not null")
               .groupBy("fund", "p.end", "p.start", *holding)
               .agg(F.max("p.now").alias("now"), F.max("p.was").alias("was")))
    skipped = F.coalesce("now.unusable", F.lit(False)) | F.coalesce("was.unusable", F.lit(False))
    now, was = F.coalesce("now.v", F.lit(0.0)), F.coalesce("was.v", F.lit(0.0))
    price, price_before = F.try_divide("now.v", "now.q"), F.try_divide("was.v", "was.q")
    both = F.col("now").isNotNull() & F.col("was").isNotNull()
    rows = periods.withColumn("skip", skipped).select(
        "fund", "end", "start", "skip", F.when(~F.col("skip"), was).alias("prev_value"),
        F.when(~F.col("skip"), now).alias("value"),
        F.when(~F.col("skip") & both, F.col("was.q") * (price - price_before)).alias("price_effect"),
        F.when(~F.col("skip"), F.when(both, (F.col("now.q") - F.col("was.q")) * price).otherwise(now - was))
        .alias("trade_effect"))
    sums = [F.coalesce(_total(F.col(c)), F.lit(0.0)).alias(c)
            for c in ("prev_value", "value", "price_effect", "trade_effect")]
    return (rows.groupBy("fund", "end", "start").agg(*sums, F.count(F.when(F.col("skip"), 1)).alias("skipped"))
            .select("fund", F.col("end").alias("datetime"), F.col("start").alias("prev_datetime"),
                    "prev_value", "value", "price_effect", "trade_effect", "skipped"))


def consolidated_exposure(funds_report: DataFrame) -> DataFrame:
    """Exposure of all funds together to each instrument, by month, with the largest holder.

    A fund counts with its latest report of the month.
    """
    rows = funds_report.withColumn("month", F.trunc("datetime", "month"))
    latest = rows.groupBy("fund", "month").agg(F.max("datetime").alias("datetime"))
    instrument = ["month", "financial_type", "symbol"]
    by_fund = (rows.select("month", *CONTENT_COLUMNS).distinct().join(latest, ["fund", "month", "datetime"], "left_semi")
               .groupBy(*instrument, "fund").agg(F.sum(exact(F.col("market_value"))).alias("own")))
    largest = F.min(F.when(F.col("own").isNotNull(), F.struct((-F.col("own")).alias("less"), "fund")))
    exposure = by_fund.groupBy(*instrument).agg(
        F.count("fund").alias("funds"), F.sum("own").alias("held"), largest["fund"].alias("largest_holder"))
    totals = by_fund.groupBy("month").agg(F.sum("own").alias("total"))
    return exposure.join(totals, "month").select(
        *instrument, "funds", F.col("held").cast("double").alias("market_value"),
        F.when(F.col("total") != 0, F.col("held").cast("double") / F.col("total").cast("double")).alias("share"),
        "largest_holder")


# ------------------------------------------------------------ reference SQL

_SECURITIES_SQL = """
SELECT DISTINCT * EXCLUDE (id) FROM funds_report WHERE financial_type IN ('Equities', 'Government Bond')
"""

FUND_REVALUATION_SQL = f"""
WITH m AS ({MONTH_END_PRICES_SQL}),
p AS (SELECT s.*, m.ref_price,
             coalesce(quantity IS NOT NULL AND market_value IS NOT NULL AND ref_price > 0, FALSE) AS priced
      FROM ({_SECURITIES_SQL}) s LEFT JOIN m ON m.security_type = s.financial_type AND m.instrument_id = s.symbol
       AND m.year = year(s.datetime) AND m.month = month(s.datetime)),
v AS (SELECT fund, datetime, count(*) AS positions, count(*) FILTER (WHERE NOT priced) AS unpriced,
             coalesce(sum(market_value) FILTER (WHERE NOT priced), 0) AS unpriced_value,
             sum(market_value) FILTER (WHERE priced) AS reported_value,
             sum(quantity * ref_price) FILTER (WHERE priced) AS reference_value
      FROM p GROUP BY fund, datetime)
SELECT *, CASE WHEN reference_value <> 0 THEN reported_value / reference_value END AS ratio FROM v
"""

FUND_VALUE_AT_RISK_SQL = f"""
WITH m AS (SELECT *, make_date(year, month, 1) AS first FROM ({MONTH_END_PRICES_SQL})),
r AS (SELECT a.security_type, a.instrument_id, a.first AS month, a.ref_price / b.ref_price - 1 AS ret
      FROM m a JOIN m b ON a.security_type = b.security_type AND a.instrument_id = b.instrument_id
       AND b.first = a.first - INTERVAL 1 MONTH
      WHERE a.ref_price > 0 AND b.ref_price > 0),
s AS ({_SECURITIES_SQL}),
h AS (SELECT fund, datetime, financial_type, symbol, coalesce(market_value, 0) AS mv FROM s
      WHERE datetime = (SELECT max(datetime) FROM s t WHERE t.fund = s.fund)),
pl AS (SELECT fund, month, sum(mv * ret) AS pl
       FROM h JOIN r ON r.security_type = h.financial_type AND r.instrument_id = h.symbol GROUP BY fund, month),
k AS (SELECT *, row_number() OVER (PARTITION BY fund ORDER BY pl, month) AS place,
             count(*) OVER (PARTITION BY fund) AS n FROM pl),
v AS (SELECT fund, datetime, sum(mv) AS value FROM h GROUP BY fund, datetime)
SELECT v.fund, v.datetime, v.value, coalesce(w.n, 0) AS scenarios, -x.pl AS var_95, w.month AS worst_month,
       w.pl AS worst_pl
FROM v LEFT JOIN k w ON w.fund = v.fund AND w.place = 1 LEFT JOIN k x ON x.fund = v.fund AND x.place = x.n // 20 + 1
"""

VALUE_CHANGE_ATTRIBUTION_SQL = f"""
WITH h AS (SELECT fund, datetime, financial_type, symbol, sum(quantity) AS q, sum(price * quantity) AS v,
                  bool_or(price IS NULL OR quantity IS NULL) OR sum(quantity) = 0 AS bad
           FROM ({_SECURITIES_SQL}) GROUP BY ALL),
d AS (SELECT fund, datetime, lag(datetime) OVER (PARTITION BY fund ORDER BY datetime) AS prev
      FROM (SELECT DISTINCT fund, datetime FROM h)),
a AS (SELECT d.*, h.* EXCLUDE (fund, datetime) FROM d JOIN h USING (fund, datetime) WHERE prev IS NOT NULL),
b AS (SELECT d.*, h.* EXCLUDE (fund, datetime) FROM d JOIN h ON h.fund = d.fund AND h.datetime = d.prev),
j AS (SELECT fund, datetime, prev, a.q, a.v, b.q AS pq, b.v AS pv, coalesce(a.bad, FALSE) OR coalesce(b.bad, FALSE) AS bad
      FROM a FULL JOIN b USING (fund, datetime, prev, financial_type, symbol))
SELECT fund, datetime, prev AS prev_datetime, coalesce(sum(pv) FILTER (WHERE NOT bad), 0) AS prev_value,
       coalesce(sum(v) FILTER (WHERE NOT bad), 0) AS value,
       coalesce(sum(pq * (v / q - pv / pq)) FILTER (WHERE NOT bad), 0) AS price_effect,
       coalesce(sum(CASE WHEN pq IS NULL THEN v WHEN q IS NULL THEN -pv ELSE (q - pq) * (v / q) END)
                FILTER (WHERE NOT bad), 0) AS trade_effect,
       count(*) FILTER (WHERE bad) AS skipped
FROM j GROUP BY fund, datetime, prev
"""

CONSOLIDATED_EXPOSURE_SQL = """
WITH r AS (SELECT DISTINCT * EXCLUDE (id), date_trunc('month', datetime)::DATE AS month FROM funds_report),
f AS (SELECT month, financial_type, symbol, fund, sum(market_value) AS own FROM r
      WHERE datetime = (SELECT max(datetime) FROM r t WHERE t.fund = r.fund AND t.month = r.month) GROUP BY ALL),
t AS (SELECT month, sum(own) AS total FROM f GROUP BY month),
k AS (SELECT *, row_number() OVER (PARTITION BY month, financial_type, symbol
                                   ORDER BY round(own, 6) DESC NULLS LAST, fund) AS place FROM f)
SELECT month, financial_type, symbol, count(*) AS funds, sum(own) AS market_value,
       CASE WHEN any_value(total) <> 0 THEN sum(own) / any_value(total) END AS share,
       min(fund) FILTER (WHERE place = 1 AND own IS NOT NULL) AS largest_holder
FROM k JOIN t USING (month) GROUP BY month, financial_type, symbol
"""


# ---------------------------------------------------------------- table jobs

def run_fund_revaluation(spark: SparkSession, root: str) -> DataFrame:
    return fund_revaluation(read_table(spark, root, "funds_report"), read_quotes(spark, root))


def run_fund_value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    return fund_value_at_risk(read_table(spark, root, "funds_report"), read_quotes(spark, root))


def run_value_change_attribution(spark: SparkSession, root: str) -> DataFrame:
    return value_change_attribution(read_table(spark, root, "funds_report"))


def run_consolidated_exposure(spark: SparkSession, root: str) -> DataFrame:
    return consolidated_exposure(read_table(spark, root, "funds_report"))
