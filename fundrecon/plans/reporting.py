"""The reporting run: reconcile every fund, export the reports, record the
run's status, optionally append the history, and produce the top-fund views.

The reconciled positions are computed once and checkpointed, then reused by
the export and the history append. The outputs do not depend on each other and
are written at the same time: most of the run is the writing of many small
report files, which leaves room for the other jobs. Every output is written
under the warehouse, stamped with the run time; the run returns a small summary
of what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.operators.performance import (all_time_top_fund_view, best_fund_all_time, best_fund_monthly,
                                             monthly_top_fund_view)
from fundrecon.operators.quotes import month_end_prices, read_quotes
from fundrecon.operators.reconcile import (match_positions, reconciliation_rows, reconciliation_status,
                                           run_stamp)
from fundrecon.session import checkpointed, table_path, warehouse_dir
from fundrecon.sources.reports import export_reports, exported_rows
from fundrecon.sources.tables import read_table
from fundrecon.sources.warehouse import append_price_difference, next_version

SUMMARY_SCHEMA = "step string, target string, rows bigint"


def _write_output(df: DataFrame, path: str) -> str:
    """Write a run output as the next version below ``path``."""
    target = next_version(df.sparkSession, path)
    df.write.parquet(target)
    return target


def fund_report_run(spark: SparkSession, funds_report: DataFrame, quotes: DataFrame, warehouse: str,
                    run_ts: datetime | None = None, write_history: bool = False) -> DataFrame:
    """Run the whole report for one run time; returns ``step, target, rows`` per output."""
    run_ts = run_ts or datetime.now(timezone.utc)
    run_root = table_path(warehouse, f"runs/{run_stamp(run_ts)}")
    matched = checkpointed(match_positions(funds_report, month_end_prices(quotes)))

    def reports() -> list[tuple]:
        folder = export_reports(matched, table_path(warehouse, "reports"), run_ts)
        return [("reports", folder, exported_rows(spark, folder))]

    def status() -> list[tuple]:
        found = spark.read.parquet(_write_output(reconciliation_status(funds_report, quotes), f"{run_root}/status"))
        overall = found.where(F.col("fund").isNull()).select("status").first()
        return [("status", overall.status if overall else "Complete", found.where(F.col("fund").isNotNull()).count())]

    def history() -> list[tuple]:
        if not write_history:
            return [("price_difference", "disabled", 0)]
        appended = append_price_difference(reconciliation_rows(matched, run_ts), warehouse, run_ts)
        return [("price_difference", table_path(warehouse, "price_difference"), appended.count())]

    def top_funds(monthly: Callable[[DataFrame], DataFrame], all_time: Callable[[DataFrame], DataFrame]) -> list[tuple]:
        by_month = _write_output(monthly(funds_report), f"{run_root}/{monthly.__name__}")
        overall = _write_output(all_time(spark.read.parquet(by_month)), f"{run_root}/{all_time.__name__}")
        return [(view.__name__, path, spark.read.parquet(path).count())
                for view, path in ((monthly, by_month), (all_time, overall))]

    outputs = [reports, status, history, partial(top_funds, monthly_top_fund_view, all_time_top_fund_view),
               partial(top_funds, best_fund_monthly, best_fund_all_time)]
    with ThreadPoolExecutor(len(outputs)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(output)) for output in outputs]
    return spark.createDataFrame([row for output in started for row in output.result()], SUMMARY_SCHEMA)


def run_fund_report_run(spark: SparkSession, root: str, warehouse: str | None = None,
                        run_ts: datetime | None = None, write_history: bool = True) -> DataFrame:
    """The reporting run over the tables under ``root``, writing to the warehouse."""
    return fund_report_run(spark, read_table(spark, root, "funds_report"), read_quotes(spark, root),
                           warehouse or warehouse_dir(spark), run_ts, write_history)
