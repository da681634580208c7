"""The warehouse load: create the tables, load the step catalogue, and ingest
every landed position file once.

Landed files are classified against the warehouse's own ``funds_report``. Rows
of accepted files are added with new ids and the name of their file, all or
none; rejected files are quarantined with their reason. A file that has rows in
the table or stands in the load log is not looked at again, so rerunning the
load, or restarting it after a stop, adds no row twice. On its first run against
an empty warehouse the load adopts an existing positions table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.functions.dates import format_report_date
from fundrecon.operators.dependencies import dedupe_step_catalog
from fundrecon.operators.ordinal import with_global_ordinal
from fundrecon.operators.quotes import month_end_prices
from fundrecon.operators.reconcile import match_positions
from fundrecon.session import checkpointed, list_dir, table_path, warehouse_dir
from fundrecon.sources.landing import read_landed_files
from fundrecon.sources.position_files import accepted_position_rows, classify_files, upsert_position_files
from fundrecon.sources.tables import FUNDS_REPORT_COLUMNS, SOURCE_FILE, read_table
from fundrecon.sources.warehouse import (append_rows, create_tables, read_warehouse_table,
                                         stored_positions, with_new_ids, write_new_version)
from fundrecon.streaming.ingest import (VERDICT_FILE_SCHEMA, read_accepted_files, read_file_verdicts,
                                        read_ingested_rows, start_position_ingest)
from fundrecon.streaming.latest import BATCH

SUMMARY_SCHEMA = "step string, target string, rows bigint"
#: The load log and the quarantine have a row for each file.
LOG_SCHEMA = "file_path string, fund string, report_date date, reason string"


def _log(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    path = table_path(warehouse, name)
    if not list_dir(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def load_step_catalogue(prog_name: DataFrame, dependency_rule: DataFrame, warehouse: str) -> int:
    """Write the deduplicated step catalogue as a new version of ``dependency_rule``.

    One rule per distinct dependency with the step's name attached, so the
    scheduler tables are free of repeated seeding.
    """
    catalogue = dedupe_step_catalog(dependency_rule, prog_name)
    rules = with_global_ordinal(catalogue.select("unit_nbr", "rule_id", "step_seq_id", "step_dep_id"),
                                ["unit_nbr", "rule_id", "step_seq_id", "step_dep_id"], "id")
    path = write_new_version(rules, warehouse, "dependency_rule")
    names = (catalogue.where(F.col("step_prog_name").isNotNull())
             .select("unit_nbr", "step_seq_id", "step_prog_name").distinct())
    names = with_global_ordinal(names, ["unit_nbr", "step_seq_id", "step_prog_name"], "id")
    write_new_version(names, warehouse, "prog_name")
    return dependency_rule.sparkSession.read.parquet(path).count()


def quarantine(verdicts: DataFrame, warehouse: str) -> int:
    """Note the rejected files among ``verdicts`` with their reason, each once; returns how many are new."""
    spark = verdicts.sparkSession
    known = _log(spark, warehouse, "quarantine")
    rejected = checkpointed(verdicts.where(F.col("reason").isNotNull()).select("file_path", "fund", "report_date", "reason")
                            .join(known, ["file_path", "reason"], "left_anti")
                            .select("file_path", "fund", "report_date", "reason"))
    rejected.write.mode("append").parquet(table_path(warehouse, "quarantine"))
    return rejected.count()


def loaded_by_earlier_runs(verdicts: DataFrame, lines: DataFrame, run: Column) -> DataFrame:
    """``verdicts`` as successive runs would give them: what an earlier run stores is already loaded for the later ones.

    ``run`` orders the files by their ``file_path``. A file without data lines stores nothing.
    """
    filled = lines.where((F.col("line_no") >= 1) & (F.length("line") > 0)).select("file_path").distinct()
    first = (verdicts.where(F.col("reason").isNull()).join(filled, "file_path", "left_semi")
             .groupBy("fund", "report_date").agg(F.min(run).alias("_first")))
    late = F.col("reason").isNull() & (run > F.col("_first"))
    return (verdicts.join(first, ["fund", "report_date"], "left")
            .withColumn("reason", F.when(late, "already_loaded").otherwise(F.col("reason")))
            .select(*verdicts.columns))


def ingest_landed_files(lines: DataFrame, fund_list: DataFrame, warehouse: str,
                        run: Column | None = None) -> tuple[int, int]:
    """Add the rows of every new acceptable file to ``funds_report`` and quarantine the other files.

    Quarantined files are judged again by every load, since their fund may
    have been registered meanwhile. With ``run``, an order of the files, the
    outcome is that of one load after the other. Returns (rows added, files
    newly quarantined).
    """
    spark = lines.sparkSession
    stored = read_warehouse_table(spark, warehouse, "funds_report", with_files=True)
    # The log tells of files without rows; a load that stopped before writing it left its files in the table.
    done = _log(spark, warehouse, "load_log").select("file_path").unionByName(
        stored.select(F.col(SOURCE_FILE).alias("file_path")).where("file_path is not null").distinct())
    new_lines = lines.join(done, "file_path", "left_anti")
    verdicts = checkpointed(classify_files(new_lines, fund_list, stored))
    if run is not None:
        verdicts = checkpointed(loaded_by_earlier_runs(verdicts, new_lines, run))
    start = stored.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = with_global_ordinal(accepted_position_rows(new_lines, verdicts),
                                   ["file_path", "line_no", "symbol", "security_name"], "_k")
    fresh = checkpointed(numbered.withColumn("id", (start + F.col("_k")).cast("bigint"))
                         .withColumnRenamed("file_path", SOURCE_FILE).select(*FUNDS_REPORT_COLUMNS, SOURCE_FILE))
    added = fresh.count()
    if added:
        append_rows(fresh, warehouse, "funds_report")
    (verdicts.where(F.col("reason").isNull()).select("file_path", "fund", "report_date", "reason")
     .write.mode("append").parquet(table_path(warehouse, "load_log")))
    return added, quarantine(verdicts, warehouse)


def upsert_landed_files(lines: DataFrame, fund_list: DataFrame, warehouse: str) -> None:
    """Replace the stored fund-months that acceptable files deliver, all or none, and quarantine the other files."""
    spark = lines.sparkSession
    quarantine(classify_files(lines, fund_list, None), warehouse)
    stored = read_warehouse_table(spark, warehouse, "funds_report", with_files=True)
    write_new_version(upsert_position_files(lines, fund_list, stored), warehouse, "funds_report")


def rows_not_from(stored: DataFrame, files: DataFrame) -> DataFrame:
    """Stored positions that came from none of the ``files`` (column ``source_file``).

    Those that came from no file at all stay out of the join, which would bring them together in one task.
    """
    named = F.col(SOURCE_FILE).isNotNull()
    return stored.where(named).join(files, SOURCE_FILE, "left_anti").unionByName(stored.where(~named))


def store_streamed_positions(spark: SparkSession, output: str, warehouse: str) -> int:
    """Bring ``funds_report`` up to what the stream with this ``output`` has accepted; returns the rows written.

    Only files that got lines since they were last stored are looked at. Their
    rows go in all or none, in place of those stored from the same files, so a
    call that stopped is made good by the next one. Rejected files are
    quarantined with their newest reason.
    """
    log = f"{output.rstrip('/')}/stored"
    accepted = read_accepted_files(spark, output)
    if list_dir(spark, log):
        accepted = accepted.join(spark.read.schema(accepted.schema).parquet(log), ["file_path", BATCH], "left_anti")
    accepted = checkpointed(accepted)
    fresh = with_new_ids(read_ingested_rows(spark, output, accepted).drop("line_no")
                         .withColumnRenamed("file_path", SOURCE_FILE), warehouse, "funds_report")
    stored = read_warehouse_table(spark, warehouse, "funds_report", with_files=True)
    files = accepted.select(F.col("file_path").alias(SOURCE_FILE))
    if not stored.join(files, SOURCE_FILE, "left_semi").isEmpty():
        write_new_version(rows_not_from(stored, files).unionByName(fresh), warehouse, "funds_report")
    elif not fresh.isEmpty():
        append_rows(fresh, warehouse, "funds_report")
    accepted.write.mode("append").parquet(log)
    quarantine(read_file_verdicts(spark, output, VERDICT_FILE_SCHEMA), warehouse)
    return fresh.count()


def load_streamed_lines(spark: SparkSession, lines_dir: str, fund_list: DataFrame, warehouse: str, output: str,
                        checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> int:
    """Stream the lines that landed in ``lines_dir`` since the last call into ``funds_report``; returns the rows written.

    A fund-month counts as loaded if rows of it came from anywhere but this
    stream, so a file whose last lines arrive after a restart is still completed.
    """
    own = read_file_verdicts(spark, output).select(F.col("file_path").alias(SOURCE_FILE))
    others = rows_not_from(read_warehouse_table(spark, warehouse, "funds_report", with_files=True), own)
    start_position_ingest(spark, lines_dir, fund_list, others, output, checkpoint,
                          max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return store_streamed_positions(spark, output, warehouse)


def reconcile_folder(folder: str, fund_list: DataFrame, quotes: DataFrame, warehouse: str) -> DataFrame:
    """Load the CSV files under ``folder`` and reconcile all positions of ``warehouse`` that came from files.

    Files are read by their own headers. Those loaded before are not loaded
    again, rejected ones are quarantined with their reason. Each row tells its
    file, as a path below ``folder``.
    """
    spark = fund_list.sparkSession
    ingest_landed_files(read_landed_files(spark, folder, "*.[cC][sS][vV]", relative=True), fund_list, warehouse)
    stored = read_warehouse_table(spark, warehouse, "funds_report", with_files=True)
    matched = match_positions(stored.where(F.col(SOURCE_FILE).isNotNull()), month_end_prices(quotes))
    return matched.select(F.col(SOURCE_FILE).alias("file_path"), "fund", "security_type", "security_name", "instrument_id",
                          "ref_price", format_report_date(F.col("ref_date")).alias("ref_datetime"), "price",
                          format_report_date(F.col("datetime")).alias("datetime"), "price_diff")


def warehouse_load_run(spark: SparkSession, lines: DataFrame, fund_list: DataFrame, prog_name: DataFrame,
                       dependency_rule: DataFrame, warehouse: str,
                       existing_positions: DataFrame | None = None) -> DataFrame:
    """Create tables, load the step catalogue and ingest the landed files; returns a summary."""
    created = create_tables(spark, warehouse)
    summary = [("create_tables", ",".join(created) or "present", len(created))]
    if existing_positions is not None and read_warehouse_table(spark, warehouse, "funds_report").isEmpty():
        append_rows(existing_positions, warehouse, "funds_report")
        summary.append(("adopt_positions", table_path(warehouse, "funds_report"),
                        read_warehouse_table(spark, warehouse, "funds_report").count()))
    summary.append(("step_catalogue", table_path(warehouse, "dependency_rule"),
                    load_step_catalogue(prog_name, dependency_rule, warehouse)))
    appended, quarantined = ingest_landed_files(lines, fund_list, warehouse)
    summary.append(("funds_report", table_path(warehouse, "funds_report"), appended))
    summary.append(("quarantine", table_path(warehouse, "quarantine"), quarantined))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def run_warehouse_load_run(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The load over the tables under ``root``; their positions seed an empty warehouse."""
    return warehouse_load_run(
        spark, read_table(spark, root, "position_file_lines"), read_table(spark, root, "fund_list"),
        read_table(spark, root, "prog_name"), read_table(spark, root, "dependency_rule"),
        warehouse or warehouse_dir(spark), existing_positions=read_table(spark, root, "funds_report"))


def run_upsert_landed_files(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace the stored fund-months that landed files deliver, and quarantine the rejected files.

    The result is a new version of the table, which readers see as a whole.
    """
    store, _ = stored_positions(spark, root, warehouse)
    upsert_landed_files(read_table(spark, root, "position_file_lines"), read_table(spark, root, "fund_list"), store)
    return read_warehouse_table(spark, store, "funds_report")
