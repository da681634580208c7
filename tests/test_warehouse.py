"""Writes to the warehouse: versions, corrections, history appends, inserts and exports."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fundrecon.operators.breaks import read_matched
from fundrecon.operators.reconcile import price_reconciliation
from fundrecon.operators.quotes import read_quotes
from fundrecon.sources import reports, warehouse as wh
from fundrecon.sources.tables import SCHEMAS, read_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.fixture()
def store():
    return tempfile.mkdtemp(prefix="fundrecon-wh-")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_update_sets_only_matching_rows_on_old_values(spark):
    schema = SCHEMAS["funds_report"]
    d = dt.date(2023, 6, 30)
    rows = [
        (1, "BRANNOCH", "Equities", "KVT", "K", None, None, 10.0, 1.0, 0.0, 10.0, d),
        (2, "BRANNOCH", "Equities", "KVT", "K", None, None, 11.0, 1.0, 0.0, 11.0, dt.date(2023, 5, 31)),
        (3, None, "Equities", "KVT", "K", None, None, 12.0, 1.0, 0.0, 12.0, d),  # null fund: unchanged
        (4, "brannoch", "Equities", "KVT", "K", None, None, 13.0, 1.0, 0.0, 13.0, d),  # case differs
    ]
    df = spark.createDataFrame(rows, schema)
    out = wh.update_rows(df, wh.CORRECTION_CONDITIONS, wh.CORRECTION_ASSIGNMENTS)
    got = {r.id: (r.symbol, r.price) for r in out.collect()}
    assert got == {1: ("KVT.X", 100.0), 2: ("KVT", 11.0), 3: ("KVT", 12.0), 4: ("KVT", 13.0)}


def test_delete_keeps_rows_with_null_conditions(spark):
    schema = SCHEMAS["funds_report"]
    d = dt.date(2023, 6, 30)
    rows = [(1, "BRANNOCH", "CASH", "USDCURR", None, None, None, None, None, None, 5.0, d),
            (2, None, "CASH", "USDCURR", None, None, None, None, None, None, 5.0, d),
            (3, "BRANNOCH", "CASH", "USDCURR", None, None, None, None, None, None, 5.0, None)]
    out = wh.delete_rows(spark.createDataFrame(rows, schema), wh.RELOAD_CONDITIONS)
    assert sorted(r.id for r in out.collect()) == [2, 3]


def test_update_and_delete_write_new_versions(spark, tables, store, duck_cache):
    before = read_table(spark, tables, "funds_report")
    updated = wh.run_update_positions(spark, tables, store)
    assert updated.count() == before.count()
    deleted = wh.run_delete_fund_month(spark, tables, store)
    expected = duck_cache(tables).sql(
        "SELECT * FROM funds_report WHERE NOT coalesce(fund = 'BRANNOCH' AND datetime = DATE '2023-06-30', FALSE)")
    assert_same_rows(deleted, expected)
    assert wh.latest_version(spark, f"{store}/funds_report") == 3


def test_price_difference_append_is_idempotent_per_run(spark, tables, store):
    run_ts = dt.datetime(2024, 1, 31, 18, 0, 0)
    rows = price_reconciliation(read_table(spark, tables, "funds_report"), read_quotes(spark, tables))
    first = wh.run_append_price_difference(spark, tables, store, run_ts)
    n = first.count()
    assert n == rows.count() and n > 0
    again = wh.run_append_price_difference(spark, tables, store, run_ts)
    assert again.count() == n
    later = dt.datetime(2024, 2, 1, 9, 30, 0)
    other = wh.run_append_price_difference(spark, tables, store, run_ts=later)
    assert other.count() == n
    assert {r.last_updated for r in other.collect()} == {"2024-02-01 09:30:00"}
    history = wh.read_warehouse_table(spark, store, "price_difference")
    assert history.count() == 2 * n


def test_insert_rows_conforms_and_is_idempotent(spark, tables, store):
    first = wh.run_insert_rows(spark, tables, store)
    n = first.count()
    again = wh.run_insert_rows(spark, tables, store)
    assert n > 0 and again.count() == 0
    stored = wh.read_warehouse_table(spark, store, "funds_report")
    assert stored.count() == read_table(spark, tables, "funds_report").count() + n
    assert first.columns == SCHEMAS["funds_report"].fieldNames()


def test_conform_rejects_unknown_columns(spark):
    df = spark.createDataFrame([(1, "x")], "id bigint, not_a_column string")
    with pytest.raises(ValueError):
        wh.conform(df, "funds_report")


def test_records_frame_fills_missing_columns(spark, store):
    recs = [{"id": 1, "fund": "F", "financial_type": "CASH", "symbol": "USDCURR", "market_value": 1.5,
             "datetime": dt.date(2023, 1, 31)}]
    wh.append_rows(wh.records_frame(spark, recs, "funds_report"), store, "funds_report")
    got = wh.read_warehouse_table(spark, store, "funds_report").collect()
    assert len(got) == 1 and got[0].price is None and got[0].market_value == 1.5


def test_configured_sql_source(spark, tables):
    cfg = {"equities": {"sql": "SELECT * FROM funds_report WHERE financial_type = 'Equities'"}}
    out = wh.read_configured_sources(spark, tables, cfg)["equities"]
    assert out.count() == read_table(spark, tables, "funds_report").where("financial_type = 'Equities'").count()


def test_report_export_round_trip(spark, tables, store):
    run_ts = dt.datetime(2024, 3, 1, 12, 0, 0)
    matched = read_matched(spark, tables)
    folder = reports.export_reports(matched, store, run_ts)
    assert "2024_03_01_120000" in folder
    back = reports.read_reports(spark, folder)
    expected = reports.report_rows(matched)
    key = ["fund", "report_class", "instrument_id", "ref_price", "ref_datetime", "price", "datetime",
           "price_diff"]
    assert _rows(back.select(*key)) == _rows(expected.select(*key))
    assert reports.exported_rows(spark, folder) == matched.count()
    # Within a report, row numbers run 1..n and follow the position dates.
    per = back.withColumn("_d", F.to_date("datetime", "yyyy-MMM-dd")).collect()
    groups = {}
    for r in per:
        groups.setdefault((r.fund, r.report_class, r.instrument_id), []).append((r.row_number, r._d))
    for rows in groups.values():
        rows.sort()
        assert [n for n, _ in rows] == list(range(1, len(rows) + 1))
        assert all(a[1] <= b[1] for a, b in zip(rows, rows[1:]))
    # A rerun of the same run exports the data of its own time, and spreads it over several tasks.
    fund = matched.select("fund").first().fund
    later = reports.export_reports(matched.where(F.col("fund") == fund), store, run_ts)
    assert reports.read_reports(spark, later).count() == matched.where(F.col("fund") == fund).count()
    assert reports.report_rows(matched, 8).select(F.spark_partition_id()).distinct().count() > 1


def test_many_reports_are_read_in_few_tasks(spark, store):
    """Work for each report is done in shared tasks, and keys come back as they were, also those no folder can be named after."""
    # Made-up positions, one a report.
    odd = ["a/b", "50%", "x=1", "q'\"s", " ", "", "é", "[c]", "back\\slash"]
    rows = [("F", "Equities", name, dt.date(2023, 6, 30), 1.5, dt.date(2023, 6, 29), 1.0, 0.5)
            for name in odd + [f"S{i}" for i in range(400)]]
    matched = spark.createDataFrame(rows, "fund string, security_type string, instrument_id string, datetime date, "
                                          "price double, ref_date date, ref_price double, price_diff double")
    folder = reports.export_reports(matched, store, dt.datetime(2024, 3, 2))
    back = reports.read_reports(spark, folder)
    assert back.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(
        ("F", "Equities", r[2], 1, 1.0, "2023-Jun-29", 1.5, "2023-Jun-30", 0.5) for r in rows)
    # Each report is a file of its own, which Spark's reader finds by its folder.
    assert spark.read.option("header", True).csv(folder).groupBy("instrument_id").count().count() == len(rows)


def test_changes_build_on_each_other(spark, store):
    """Rows that were inserted survive an update and a deletion of other rows."""
    root = data_dir("sf0.001")
    inserted = {r.id for r in wh.run_insert_rows(spark, root, store).select("id").collect()}
    wh.run_update_positions(spark, root, store)
    deleted = wh.run_delete_fund_month(spark, root, store)
    assert inserted <= {r.id for r in deleted.select("id").collect()}
    given = read_table(spark, root, "funds_report")
    gone = given.where("fund = 'BRANNOCH' AND datetime = DATE '2023-06-30'").count()
    assert deleted.count() == given.count() + len(inserted) - gone


def test_unfinished_run_is_not_read(spark, store):
    """What a stopped attempt left behind neither shows nor blocks the next attempt."""
    run_ts = dt.datetime(2024, 1, 31, 18, 0, 0)
    rows = price_reconciliation(read_table(spark, data_dir("sf0.001"), "funds_report"),
                                read_quotes(spark, data_dir("sf0.001")), run_ts)
    path = f"{store}/price_difference/runs/2024_01_31_180000/version=1"
    rows.write.parquet(path)
    os.remove(f"{path}/_SUCCESS")
    assert wh.append_price_difference(rows, store, run_ts).count() == rows.count()
    assert wh.read_warehouse_table(spark, store, "price_difference").count() == rows.count()


def test_insert_that_stopped_halfway_is_repeated_as_a_whole(spark, tables, store):
    """Half of the rows were written, but the insert was never completed."""
    missing = wh.run_insert_rows(spark, tables, tempfile.mkdtemp(prefix="fundrecon-wh-"))
    _, before = wh.stored_positions(spark, tables, store)
    half = missing.limit(missing.count() // 2)
    os.remove(f"{wh.append_rows(half, store, 'funds_report')}/_SUCCESS")
    assert half.count() > 0 and wh.read_warehouse_table(spark, store, "funds_report").count() == before.count()
    inserted = wh.run_insert_rows(spark, tables, store)
    assert _rows(inserted) == _rows(missing)
    assert _rows(wh.read_warehouse_table(spark, store, "funds_report")) == _rows(before.drop("source_file").unionByName(missing))


def test_positions_keep_their_file_through_changes(spark, store):
    root = data_dir("sf0.001")
    wh.run_insert_rows(spark, root, store)

    def files():
        stored = wh.read_warehouse_table(spark, store, "funds_report", with_files=True)
        return {r.id: r.source_file for r in stored.where("source_file is not null").collect()}

    before = files()
    wh.run_update_positions(spark, root, store)
    wh.run_delete_fund_month(spark, root, store)
    assert before and files() == before
