"""The monthly close, and the restatement of closed months.

A close takes the position files that landed in one month, stores them, and
reconciles them with the prices known by the end of that month. Months that
have not been closed yet are caught up together, with the outcome of closing
them one after the other, earliest first. A restatement takes in
corrected files for months already stored and shows what they changed.

Both can stop anywhere and be run again: rows are stored all or none and name
their file, and each run's reconciliation replaces an earlier attempt's.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.functions.money import exact
from fundrecon.operators.positions import dedupe_funds_report
from fundrecon.operators.quotes import EQUITIES, MONTH_KEYS, month_end_prices, read_quotes
from fundrecon.operators.reconcile import (RECONCILED_CLASSES, match_positions, reconcilable_positions,
                                           reconciliation_rows)
from fundrecon.plans.loading import ingest_landed_files, upsert_landed_files
from fundrecon.session import checkpointed, list_dir, table_path
from fundrecon.sources.position_files import classify_files
from fundrecon.sources.tables import SOURCE_FILE, read_table
from fundrecon.sources.warehouse import (VERSION_PREFIX, append_price_difference, latest_version, next_version,
                                         read_warehouse_table, stored_positions)

CLOSE_SCHEMA = ("run_month date, file_path string, fund string, security_type string, security_name string, "
                "instrument_id string, datetime date, ref_date date, price double, ref_price double, price_diff double")
#: A position breaks if its price is off by more than this share of the reference price.
TOLERANCE = 0.01


def landing_month(path: Column) -> Column:
    """First day of the month in ``inbox/<yyyy>/<mm>/...``; null for other paths."""
    found = F.regexp_extract(path, r"^inbox/([0-9]{4}/(?:0[1-9]|1[0-2]))/", 1)
    return F.when(found != "", F.to_date(found, "yyyy/MM"))


def month_end(month: date) -> date:
    return (month.replace(day=28) + timedelta(days=4)).replace(day=1) - timedelta(days=1)


def prices_known_by(quotes: DataFrame, positions: DataFrame) -> DataFrame:
    """Month-end prices of the ``positions`` as known at the end of each one's ``run_month``.

    The quotes are reduced to one pick for each month of receipt before the
    runs choose among those received in time.
    """
    received = month_end_prices(quotes.withColumn("received", F.trunc("received_at", "month")), "received")
    wanted = reconcilable_positions(positions).withColumn("run_month", landing_month(F.col(SOURCE_FILE))).select(
        "run_month", *MONTH_KEYS).distinct()
    in_time = received.join(wanted, MONTH_KEYS).where(F.col("received") <= F.col("run_month"))
    return month_end_prices(in_time, "run_month")


def close_months(months: list[date], lines: DataFrame, fund_list: DataFrame, quotes: DataFrame, warehouse: str) -> None:
    """Store the files that landed in each of ``months`` and reconcile them with the quotes received by its end.

    The breaks are added to the history under their month's last second, and
    written with their files as the month's close, which marks it as done.
    """
    spark = lines.sparkSession
    ingest_landed_files(lines.where(landing_month(F.col("file_path")).isin(months)), fund_list, warehouse,
                        landing_month(F.col("file_path")))
    stored = read_warehouse_table(spark, warehouse, "funds_report", with_files=True)
    landed = stored.where(landing_month(F.col(SOURCE_FILE)).isin(months))
    matched = checkpointed(match_positions(landed, prices_known_by(quotes, landed),
                                           by={"run_month": landing_month(F.col(SOURCE_FILE))}))
    columns = [c.split()[0] for c in CLOSE_SCHEMA.split(", ")]
    for month in sorted(months):
        own = matched.where(F.col("run_month") == F.lit(month))
        run_ts = datetime.combine(month_end(month), time(23, 59, 59))
        append_price_difference(reconciliation_rows(own, run_ts), warehouse, run_ts)
        own.withColumnRenamed(SOURCE_FILE, "file_path").select(*columns).write.parquet(
            next_version(spark, table_path(warehouse, f"closes/{month:%Y-%m}")))


def monthly_close_runs(lines: DataFrame, fund_list: DataFrame, quotes: DataFrame, warehouse: str) -> DataFrame:
    """Close every month in which files landed and that is not closed yet; returns the breaks of all closes.

    Files whose path has no landing month are in no close. Quotes that arrive
    later never change a close, and repeating a finished one adds nothing.
    """
    spark = lines.sparkSession
    months = [r[0] for r in lines.select(landing_month(F.col("file_path")).alias("m")).where("m is not null")
              .distinct().collect()]
    root = table_path(warehouse, "closes")
    due = [month for month in months if latest_version(spark, f"{root}/{month:%Y-%m}") is None]
    if due:
        close_months(due, lines, fund_list, quotes, warehouse)
    newest = [(f"{root}/{name}", latest_version(spark, f"{root}/{name}")) for name in list_dir(spark, root)]
    paths = [f"{path}/{VERSION_PREFIX}{n}" for path, n in newest if n is not None]
    return spark.read.schema(CLOSE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], CLOSE_SCHEMA)


def fund_month_figures(positions: DataFrame, months: DataFrame, prices: DataFrame, suffix: str) -> DataFrame:
    """Positions, unmatched ones, breaks and equity P/L of the given ``fund, datetime``; repeated rows count once."""
    rows = dedupe_funds_report(positions.join(months, ["fund", "datetime"], "left_semi"))
    held = rows.groupBy("fund", "datetime").agg(
        F.count_if(F.col("financial_type").isin(*RECONCILED_CLASSES)).alias("positions"),
        F.sum(F.when(F.col("financial_type") == EQUITIES, exact(F.col("realised_pl")))).cast("double").alias("total_pl"))
    off = F.abs("price_diff") > TOLERANCE * F.abs("ref_price")
    matched = match_positions(rows, prices).groupBy("fund", "datetime").agg(
        F.count(F.lit(1)).alias("matched"), F.count_if(off & (F.col("ref_price") != 0)).alias("breaks"))
    figures = months.join(held, ["fund", "datetime"], "left").join(matched, ["fund", "datetime"], "left")

    def number(column: str) -> Column:
        return F.coalesce(column, F.lit(0).cast("long"))

    return figures.select("fund", "datetime", number("positions").alias(f"positions_{suffix}"),
                          (number("positions") - number("matched")).alias(f"unmatched_{suffix}"),
                          number("breaks").alias(f"breaks_{suffix}"), F.col("total_pl").alias(f"total_pl_{suffix}"))


def restate_fund_months(lines: DataFrame, fund_list: DataFrame, quotes: DataFrame, warehouse: str,
                        run_ts: datetime | None = None) -> DataFrame:
    """Replace the fund-months that files deliver, reconcile them again, and compare each with what was stored.

    One row for each delivered fund and date, also where the file has no data
    lines. The new reconciliation is added to the history under ``run_ts``.
    """
    spark = lines.sparkSession
    run_ts = run_ts or datetime.now(timezone.utc)
    months = checkpointed(classify_files(lines, fund_list, None).where(F.col("reason").isNull())
                          .select("fund", F.col("report_date").alias("datetime")).distinct())
    prices = checkpointed(month_end_prices(quotes))
    before = checkpointed(fund_month_figures(read_warehouse_table(spark, warehouse, "funds_report"), months, prices, "before"))
    upsert_landed_files(lines, fund_list, warehouse)
    stored = read_warehouse_table(spark, warehouse, "funds_report")
    delivered = stored.join(months, ["fund", "datetime"], "left_semi")
    append_price_difference(reconciliation_rows(match_positions(delivered, prices), run_ts), warehouse, run_ts)
    after = fund_month_figures(stored, months, prices, "after")
    figures = ("positions", "unmatched", "breaks", "total_pl")
    return before.join(after, ["fund", "datetime"]).select(
        "fund", "datetime", *(f"{c}_{side}" for c in figures for side in ("before", "after")))


# ---------------------------------------------------------------- table jobs

def run_monthly_close_runs(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The closes of all months in which files landed under ``root``, whose positions seed an empty warehouse."""
    store, _ = stored_positions(spark, root, warehouse)
    return monthly_close_runs(read_table(spark, root, "position_file_lines"), read_table(spark, root, "fund_list"),
                              read_quotes(spark, root), store)


def run_restate_fund_months(spark: SparkSession, root: str, warehouse: str | None = None,
                            run_ts: datetime | None = None) -> DataFrame:
    """The restatement by the files landed under ``root``, whose positions seed an empty warehouse."""
    store, _ = stored_positions(spark, root, warehouse)
    return restate_fund_months(read_table(spark, root, "position_file_lines"), read_table(spark, root, "fund_list"),
                               read_quotes(spark, root), store, run_ts)
