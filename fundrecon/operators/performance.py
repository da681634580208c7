"""Fund performance on realised equity profit and loss.

Everything starts from one aggregation, ``monthly_fund_pl``: the equity P/L of
each fund on each report date (dates grouped exactly). It is a partially
aggregated group-by, so a fund holding a third of all rows is reduced map-side
before the shuffle; every later step (rankings, running totals, wins) works on
one row per fund and date.

Totals are summed as ``decimal(38,10)``: the result, and therefore every
ranking, is the same however the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundrecon.functions.money import exact, round_money
from fundrecon.operators.quotes import EQUITIES
from fundrecon.sources.tables import read_table


def monthly_fund_pl(funds_report: DataFrame) -> DataFrame:
    """Equity P/L per report date and fund: ``datetime, fund, total_pl_exact, equity_rows``."""
    return (funds_report.where(F.col("financial_type") == EQUITIES)
            .groupBy("datetime", "fund")
            .agg(F.sum(exact(F.col("realised_pl"))).alias("total_pl_exact"),
                 F.count(F.lit(1)).alias("equity_rows")))


def monthly_fund_pl_report(funds_report: DataFrame) -> DataFrame:
    """``monthly_fund_pl`` with the total as an unrounded double."""
    return monthly_fund_pl(funds_report).select(
        "datetime", "fund", F.col("total_pl_exact").cast("double").alias("total_pl"), "equity_rows")


def _with_cumulative(monthly: DataFrame) -> DataFrame:
    """Adds the running total of each fund's non-null totals up to each date."""
    w = (Window.partitionBy("fund").orderBy("datetime")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("cumulative_exact", F.sum("total_pl_exact").over(w))


def cumulative_fund_pl(funds_report: DataFrame) -> DataFrame:
    """Running total of each fund's equity P/L across its report dates."""
    return _with_cumulative(monthly_fund_pl(funds_report)).select(
        "fund", "datetime", F.col("total_pl_exact").cast("double").alias("total_pl"),
        F.col("cumulative_exact").cast("double").alias("cumulative_pl"))


def fund_rank_by_date(funds_report: DataFrame, ascending: bool = False) -> DataFrame:
    """League table per report date: rank by total (nulls last, ties by fund) and field size."""
    order = F.col("total_pl_exact").asc_nulls_last() if ascending else F.col("total_pl_exact").desc_nulls_last()
    w = Window.partitionBy("datetime").orderBy(order, F.col("fund").asc())
    return (monthly_fund_pl(funds_report)
            .withColumn("rank", F.row_number().over(w))
            .withColumn("funds", F.count(F.lit(1)).over(Window.partitionBy("datetime")))
            .select("datetime", "fund", "rank", "funds",
                    F.col("total_pl_exact").cast("double").alias("total_pl")))


def best_fund_monthly(funds_report: DataFrame) -> DataFrame:
    """The highest-earning fund of each report date, with that date's and cumulative P/L.

    Only dates with a non-null total take part; ties go to the smallest fund
    name. Money is rounded only at output.
    """
    ranked = _with_cumulative(monthly_fund_pl(funds_report)).where(F.col("total_pl_exact").isNotNull())
    w = Window.partitionBy("datetime").orderBy(F.col("total_pl_exact").desc(), F.col("fund").asc())
    return (ranked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select(F.lit(1).cast("bigint").alias("rank"), "datetime", "fund",
                    round_money(F.col("total_pl_exact")).alias("total_pl"),
                    round_money(F.col("cumulative_exact")).alias("cumulative_pl")))


def fund_win_counts(best_monthly: DataFrame) -> DataFrame:
    """Report dates won by each fund."""
    return best_monthly.groupBy("fund").agg(F.count(F.lit(1)).alias("wins"))


def best_fund_all_time(best_monthly: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` funds with the most monthly wins (ties to the smallest name)."""
    return (fund_win_counts(best_monthly)
            .orderBy(F.desc("wins"), F.asc("fund")).limit(k)
            .select("fund", F.col("wins").alias("ranking")))


def monthly_top_fund_view(funds_report: DataFrame, position: int = 10) -> DataFrame:
    """The reporting system's monthly view as it is defined.

    Funds of each report date are numbered by ascending total, nulls last, and
    the one numbered ``position`` (10) is kept, so dates with fewer funds give
    no row. This is the view's literal meaning; ``best_fund_monthly`` is the
    corrected "best fund".
    """
    w = Window.partitionBy("datetime").orderBy(F.col("total_pl_exact").asc_nulls_last(), F.col("fund").asc())
    return (monthly_fund_pl(funds_report)
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") == position)
            .select(F.col("rank").cast("bigint").alias("rank"), "datetime", "fund",
                    round_money(F.col("total_pl_exact")).alias("total_pl")))


def all_time_top_fund_view(monthly_view: DataFrame) -> DataFrame:
    """The reporting system's all-time view: the fund most often in the monthly view."""
    return (monthly_view.groupBy("fund").agg(F.count("fund").alias("ranking"))
            .orderBy(F.desc("ranking"), F.asc("fund")).limit(1))


def fund_pl_change(funds_report: DataFrame) -> DataFrame:
    """Each fund's P/L change from its previous report date with an equity total."""
    w = Window.partitionBy("fund").orderBy("datetime")
    monthly = monthly_fund_pl(funds_report).select(
        "fund", "datetime", F.col("total_pl_exact").cast("double").alias("total_pl"))
    return (monthly
            .withColumn("prev_datetime", F.lag("datetime").over(w))
            .withColumn("prev_total_pl", F.lag("total_pl").over(w))
            .withColumn("change", F.col("total_pl") - F.col("prev_total_pl")))


def _dated_totals(funds_report: DataFrame) -> DataFrame:
    """Non-null monthly totals with their month index ``t`` (year * 12 + month)."""
    return (monthly_fund_pl(funds_report).where(F.col("total_pl_exact").isNotNull())
            .select("fund", "datetime",
                    F.col("total_pl_exact").cast("double").alias("y"),
                    (F.year("datetime") * 12 + F.month("datetime") - 1).cast("double").alias("t")))


def _trend_fit(dated: DataFrame) -> DataFrame:
    """Least-squares trend of ``y`` over ``t`` per fund, with the mean as fallback."""
    return dated.groupBy("fund").agg(
        F.count(F.lit(1)).alias("history_points"),
        F.max("datetime").alias("last_date"),
        F.max("t").alias("last_t"),
        F.avg("y").alias("mean_pl"),
        F.regr_slope("y", "t").alias("slope"),
        F.regr_intercept("y", "t").alias("intercept"))


def _trend_at(t, min_points: int):
    """The fitted trend evaluated at month index ``t`` (the mean for short histories)."""
    trend = F.col("intercept") + F.col("slope") * t
    return (F.when((F.col("history_points") >= min_points) & F.col("slope").isNotNull(), trend)
            .otherwise(F.col("mean_pl")))


def fund_pl_forecast(funds_report: DataFrame, min_points: int = 2) -> DataFrame:
    """Next-month equity P/L per fund from a least-squares trend over its history.

    Each report date is placed on a month index (year * 12 + month); the
    trend is fitted with the built-in regression aggregates, one group per
    fund, and evaluated at the month after the fund's last report. Funds with
    fewer than ``min_points`` dated totals get the mean as forecast.
    """
    fit = _trend_fit(_dated_totals(funds_report))
    return fit.select(
        "fund", "last_date",
        F.last_day(F.add_months("last_date", 1)).alias("forecast_date"),
        "history_points", "mean_pl", "slope",
        _trend_at(F.col("last_t") + 1, min_points).alias("forecast_pl"))


def fund_pl_forecast_backtest(funds_report: DataFrame, min_points: int = 2) -> DataFrame:
    """Held-out accuracy of ``fund_pl_forecast``: each fund's latest dated total is
    forecast from the totals before it and compared with what was reported.

    One row per fund: the held-out date, the number of earlier points, the
    trend forecast, the actual total, their error, and the same for the plain
    mean of the earlier points as a baseline. A fund with a single dated total
    has nothing to learn from and keeps null forecasts. The per-fund rows are
    small (one per report date), so the split is a window over each fund's dates.
    """
    dated = _dated_totals(funds_report).withColumn(
        "_holdout", F.col("datetime") == F.max("datetime").over(Window.partitionBy("fund")))
    held = dated.where("_holdout").select("fund", F.col("datetime").alias("holdout_date"),
                                          F.col("t").alias("holdout_t"), F.col("y").alias("actual_pl"))
    fit = _trend_fit(dated.where(~F.col("_holdout")))
    forecast = _trend_at(F.col("holdout_t"), min_points)
    return (held.join(fit, "fund", "left")
            .select("fund", "holdout_date",
                    F.coalesce("history_points", F.lit(0)).alias("train_points"),
                    forecast.alias("forecast_pl"), "actual_pl",
                    (forecast - F.col("actual_pl")).alias("error"),
                    F.abs(forecast - F.col("actual_pl")).alias("abs_error"),
                    F.col("mean_pl").alias("baseline_pl"),
                    F.abs(F.col("mean_pl") - F.col("actual_pl")).alias("baseline_abs_error")))


#: Names under which ``register_views`` publishes the fund rankings.
VIEW_NAMES = {
    "monthly_top_fund_view": "top_performing_funds_monthly",
    "all_time_top_fund_view": "all_time_top_performing_fund",
    "best_fund_monthly": "best_fund_monthly",
    "best_fund_all_time": "best_fund_all_time",
}


def register_views(funds_report: DataFrame) -> dict[str, str]:
    """Publish the rankings as temporary views (the monthly view feeding the all-time
    view by name, as the reporting system defines them); returns view names."""
    spark = funds_report.sparkSession
    monthly_top_fund_view(funds_report).createOrReplaceTempView(VIEW_NAMES["monthly_top_fund_view"])
    all_time_top_fund_view(spark.table(VIEW_NAMES["monthly_top_fund_view"])).createOrReplaceTempView(
        VIEW_NAMES["all_time_top_fund_view"])
    best_fund_monthly(funds_report).createOrReplaceTempView(VIEW_NAMES["best_fund_monthly"])
    best_fund_all_time(spark.table(VIEW_NAMES["best_fund_monthly"])).createOrReplaceTempView(
        VIEW_NAMES["best_fund_all_time"])
    return dict(VIEW_NAMES)


# ------------------------------------------------------------ reference SQL

MONTHLY_FUND_PL_SQL = """
SELECT datetime, fund, sum(realised_pl::DECIMAL(38,10))::DOUBLE AS total_pl, count(*) AS equity_rows
FROM funds_report WHERE financial_type = 'Equities' GROUP BY datetime, fund
"""

_MONTHLY_EXACT = """
SELECT datetime, fund, sum(realised_pl::DECIMAL(38,10)) AS t FROM funds_report
WHERE financial_type = 'Equities' GROUP BY datetime, fund
"""

CUMULATIVE_FUND_PL_SQL = f"""
SELECT fund, datetime, t::DOUBLE AS total_pl,
       (sum(t) OVER (PARTITION BY fund ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE
         AS cumulative_pl
FROM ({_MONTHLY_EXACT})
"""

FUND_RANK_BY_DATE_SQL = f"""
SELECT datetime, fund,
       row_number() OVER (PARTITION BY datetime ORDER BY t DESC NULLS LAST, fund)::INT AS rank,
       count(*) OVER (PARTITION BY datetime) AS funds, t::DOUBLE AS total_pl
FROM ({_MONTHLY_EXACT})
"""

BEST_FUND_MONTHLY_SQL = f"""
WITH m AS (SELECT *, sum(t) OVER (PARTITION BY fund ORDER BY datetime
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
           FROM ({_MONTHLY_EXACT})),
r AS (SELECT *, row_number() OVER (PARTITION BY datetime ORDER BY t DESC, fund) AS rn
      FROM m WHERE t IS NOT NULL)
SELECT 1::BIGINT AS rank, datetime, fund, round(t, 2)::DECIMAL(38,2) AS total_pl,
       round(c, 2)::DECIMAL(38,2) AS cumulative_pl
FROM r WHERE rn = 1
"""

FUND_WIN_COUNTS_SQL = f"SELECT fund, count(*) AS wins FROM ({BEST_FUND_MONTHLY_SQL}) GROUP BY fund"

BEST_FUND_ALL_TIME_SQL = f"""
SELECT fund, wins AS ranking FROM ({FUND_WIN_COUNTS_SQL}) ORDER BY wins DESC, fund LIMIT 1
"""

MONTHLY_TOP_FUND_VIEW_SQL = f"""
SELECT rank, datetime, fund, round(t, 2)::DECIMAL(38,2) AS total_pl FROM (
  SELECT *, row_number() OVER (PARTITION BY datetime ORDER BY t ASC NULLS LAST, fund) AS rank
  FROM ({_MONTHLY_EXACT})) WHERE rank = 10
"""

FUND_PL_FORECAST_BACKTEST_SQL = f"""
WITH d AS (SELECT fund, datetime, t::DOUBLE AS y, (year(datetime) * 12 + month(datetime) - 1)::DOUBLE AS x,
                  datetime = max(datetime) OVER (PARTITION BY fund) AS holdout
           FROM ({_MONTHLY_EXACT}) WHERE t IS NOT NULL),
fit AS (SELECT fund, count(*) AS n, avg(y) AS mean_pl, regr_slope(y, x) AS slope, regr_intercept(y, x) AS icpt
        FROM d WHERE NOT holdout GROUP BY fund),
f AS (SELECT h.fund, h.datetime AS holdout_date, coalesce(fit.n, 0) AS train_points,
             CASE WHEN fit.n >= 2 AND fit.slope IS NOT NULL THEN fit.icpt + fit.slope * h.x ELSE fit.mean_pl END AS fc,
             h.y AS actual_pl, fit.mean_pl
      FROM d h LEFT JOIN fit USING (fund) WHERE h.holdout)
SELECT fund, holdout_date, train_points, fc AS forecast_pl, actual_pl, fc - actual_pl AS error,
       abs(fc - actual_pl) AS abs_error, mean_pl AS baseline_pl, abs(mean_pl - actual_pl) AS baseline_abs_error
FROM f
"""

FUND_PL_CHANGE_SQL = f"""
SELECT fund, datetime, t::DOUBLE AS total_pl,
       lag(datetime) OVER w AS prev_datetime, lag(t::DOUBLE) OVER w AS prev_total_pl,
       t::DOUBLE - lag(t::DOUBLE) OVER w AS change
FROM ({_MONTHLY_EXACT}) WINDOW w AS (PARTITION BY fund ORDER BY datetime)
"""


# ---------------------------------------------------------------- table jobs

def _positions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "funds_report")


def run_monthly_fund_pl(spark: SparkSession, root: str) -> DataFrame:
    return monthly_fund_pl_report(_positions(spark, root))


def run_cumulative_fund_pl(spark: SparkSession, root: str) -> DataFrame:
    return cumulative_fund_pl(_positions(spark, root))


def run_fund_rank_by_date(spark: SparkSession, root: str) -> DataFrame:
    return fund_rank_by_date(_positions(spark, root))


def run_best_fund_monthly(spark: SparkSession, root: str) -> DataFrame:
    return best_fund_monthly(_positions(spark, root))


def run_fund_win_counts(spark: SparkSession, root: str) -> DataFrame:
    return fund_win_counts(best_fund_monthly(_positions(spark, root)))


def run_best_fund_all_time(spark: SparkSession, root: str) -> DataFrame:
    return best_fund_all_time(best_fund_monthly(_positions(spark, root)))


def run_monthly_top_fund_view(spark: SparkSession, root: str) -> DataFrame:
    return monthly_top_fund_view(_positions(spark, root))


def run_all_time_top_fund_view(spark: SparkSession, root: str) -> DataFrame:
    return all_time_top_fund_view(monthly_top_fund_view(_positions(spark, root)))


def run_fund_pl_change(spark: SparkSession, root: str) -> DataFrame:
    return fund_pl_change(_positions(spark, root))


def run_fund_pl_forecast(spark: SparkSession, root: str) -> DataFrame:
    return fund_pl_forecast(_positions(spark, root))


def run_fund_pl_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    return fund_pl_forecast_backtest(_positions(spark, root))
