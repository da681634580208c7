"""The end-to-end jobs: warehouse load and reporting run."""

import datetime as dt
import os
import tempfile
import threading

from pyspark.sql import functions as F

from fundrecon.operators.quotes import conform_quotes, read_quotes
from fundrecon.plans.closing import (landing_month, month_end, monthly_close_runs, run_monthly_close_runs,
                                     run_restate_fund_months)
from fundrecon.plans.loading import (ingest_landed_files, reconcile_folder, run_upsert_landed_files, run_warehouse_load_run,
                                     upsert_landed_files)
from fundrecon.plans import reporting
from fundrecon.plans.reporting import run_fund_report_run
from fundrecon.plans.upkeep import run_maintain_positions_table
from fundrecon.sources.landing import read_landed_files
from fundrecon.sources.position_files import ingest_position_files, reject_position_files
from fundrecon.sources.tables import SCHEMAS, read_table
from fundrecon.sources.warehouse import read_warehouse_table


def _summary(df):
    return {r.step: (r.target, r.rows) for r in df.collect()}


def test_warehouse_load_is_idempotent(spark, tables):
    store = tempfile.mkdtemp(prefix="load-")
    lines, funds, loaded = (read_table(spark, tables, t) for t in ("position_file_lines", "fund_list", "funds_report"))
    expected_rows = ingest_position_files(lines, funds, loaded).count()
    expected_rejects = reject_position_files(lines, funds, loaded).count()
    first = _summary(run_warehouse_load_run(spark, tables, store))
    assert first["funds_report"][1] == expected_rows
    assert first["quarantine"][1] == expected_rejects
    total = read_warehouse_table(spark, store, "funds_report").count()
    assert total == loaded.count() + expected_rows
    second = _summary(run_warehouse_load_run(spark, tables, store))
    assert second["funds_report"][1] == 0 and second["quarantine"][1] == 0
    assert read_warehouse_table(spark, store, "funds_report").count() == total
    ids = read_warehouse_table(spark, store, "funds_report").select("id")
    assert ids.distinct().count() == total


def test_reporting_run(spark, tables):
    store = tempfile.mkdtemp(prefix="report-")
    run_ts = dt.datetime(2024, 2, 29, 23, 0, 0)
    out = _summary(run_fund_report_run(spark, tables, store, run_ts=run_ts))
    assert "2024_02_29_230000" in out["reports"][0]
    assert out["status"][0] in ("Complete", "Incomplete")
    assert out["price_difference"][1] == out["reports"][1]
    again = _summary(run_fund_report_run(spark, tables, store, run_ts=run_ts))
    assert again["price_difference"][1] == out["price_difference"][1]
    assert read_warehouse_table(spark, store, "price_difference").count() == out["reports"][1]


def test_reporting_run_writes_its_outputs_at_the_same_time(spark, monkeypatch):
    positions = spark.createDataFrame(
        [(1, "F", "Equities", "A", "Name", 2.0, 1.0, dt.date(2023, 5, 31))],
        "id long, fund string, financial_type string, symbol string, security_name string, price double, "
        "realised_pl double, datetime date")
    quotes = spark.createDataFrame([("Equities", "A", dt.date(2023, 5, 30), 1.5, 1)],
                                   "security_type string, instrument_id string, ref_date date, ref_price double, "
                                   "quote_id long")
    stored, export, append = threading.Event(), reporting.export_reports, reporting.append_price_difference

    def export_after_history(*args):
        assert stored.wait(120), "the history waits for the reports"
        return export(*args)

    def append_and_tell(*args):
        rows = append(*args)
        stored.set()
        return rows

    monkeypatch.setattr(reporting, "export_reports", export_after_history)
    monkeypatch.setattr(reporting, "append_price_difference", append_and_tell)
    out = _summary(reporting.fund_report_run(spark, positions, quotes, tempfile.mkdtemp(prefix="report-"),
                                             dt.datetime(2024, 2, 29), write_history=True))
    assert out["reports"][1] == out["price_difference"][1] == 1


def test_upkeep_inserts_tidies_and_deduplicates(spark, tables):
    store = tempfile.mkdtemp(prefix="upkeep-")
    lines, funds, before = (read_table(spark, tables, t) for t in ("position_file_lines", "fund_list", "funds_report"))
    out = run_maintain_positions_table(spark, tables, store)
    content = [c for c in before.columns if c != "id"]

    def plain(df):
        """Distinct rows without id, names tidied by Python's own idea of white space."""
        rows = df.select(*content).collect()
        return {tuple(" ".join(v.split()) if c == "security_name" and v is not None else v
                      for c, v in zip(content, r)) for r in rows}

    expected = plain(before) | plain(ingest_position_files(lines, funds, before))
    rows = out.collect()
    assert len(rows) == len(expected) and {tuple(r[c] for c in content) for r in rows} == expected
    assert len({r.id for r in rows}) == len(rows)
    assert sorted(run_maintain_positions_table(spark, tables, store).collect(), key=lambda r: r.id) \
        == sorted(rows, key=lambda r: r.id)


def test_folder_of_csv_files_is_loaded_once_and_reconciled(spark, tables):
    folder, store = tempfile.mkdtemp(prefix="csv files-"), tempfile.mkdtemp(prefix="folder-")
    header = "FINANCIAL TYPE,SYMBOL,SECURITY NAME,{},PRICE,QUANTITY,REALISED P/L,MARKET VALUE"
    # Files made up for this test: two of one fund and month, one of an unknown fund.
    files = {"in/Alder.2023-06-30.csv": [header.format("SEDOL"), "Equities,AA,\"A, Inc\",,10,1,0,10", "CASH,USDCURR,CASH,,,,,5"],
             "in/more/pos-ALDER.2023-06-30.CSV": [header.format("ISIN"), "Equities,AA,A,,12,1,0,12", "Equities,AA,A,,12,1,0,12"],
             "in/Nobody.2023-06-30.csv": [header.format("ISIN"), "Equities,AA,A,,10,1,0,10"]}
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("\n".join(text) + "\n")
    funds = spark.createDataFrame([("Alder", dt.date(2020, 1, 1))], SCHEMAS["fund_list"])
    quotes = conform_quotes(
        spark.createDataFrame([("AA", "6/29/2023", 11.0, 1, dt.datetime(2023, 6, 30))], SCHEMAS["equity_prices"]),
        spark.createDataFrame([], SCHEMAS["bond_prices"]))
    for _ in range(2):
        rows = reconcile_folder(folder, funds, quotes, store).collect()
        assert sorted((r.file_path, r.security_name, r.price, r.price_diff, r.datetime) for r in rows) == [
            ("in/Alder.2023-06-30.csv", "A, Inc", 10.0, -1.0, "2023-Jun-30"),
            *[("in/more/pos-ALDER.2023-06-30.CSV", "A", 12.0, 1.0, "2023-Jun-30")] * 2]
        assert read_warehouse_table(spark, store, "funds_report").count() == 4
        assert [(r.file_path, r.reason) for r in spark.read.parquet(f"{store}/quarantine").collect()] == [
            ("in/Nobody.2023-06-30.csv", "no_fund")]
        # Replacing the month by the same files changes neither the rows nor their files.
        upsert_landed_files(read_landed_files(spark, folder, "*.[cC][sS][vV]", relative=True), funds, store)


def test_load_that_stopped_before_its_log(spark, tables):
    """The rows were added but the files not noted: the next load must not take them for another delivery."""
    store = tempfile.mkdtemp(prefix="load-")
    lines, funds = read_table(spark, tables, "position_file_lines"), read_table(spark, tables, "fund_list")
    added, rejected = ingest_landed_files(lines, funds, store)
    os.rename(f"{store}/load_log", f"{store}/load_log-lost")
    assert added > 0 and ingest_landed_files(lines, funds, store) == (0, 0)
    assert spark.read.parquet(f"{store}/quarantine").count() == rejected


def test_rejects_of_repeated_upserts_are_noted_once(spark, tables):
    store = tempfile.mkdtemp(prefix="upsert-")
    rows = run_upsert_landed_files(spark, tables, store).drop("id").collect()
    noted = spark.read.parquet(f"{store}/quarantine").count()
    again = run_upsert_landed_files(spark, tables, store).drop("id").collect()
    assert rows and sorted(again, key=repr) == sorted(rows, key=repr)
    assert spark.read.parquet(f"{store}/quarantine").count() == noted


def test_monthly_closes_go_on_after_a_stop(spark, tables):
    whole, stopped = tempfile.mkdtemp(prefix="close-"), tempfile.mkdtemp(prefix="close-")
    rows = sorted(run_monthly_close_runs(spark, tables, whole).collect(), key=repr)
    assert rows and sorted(run_monthly_close_runs(spark, tables, whole).collect(), key=repr) == rows
    # One close was lost after its rows had been stored, and only that one is made again.
    month = max(r.run_month for r in rows)
    os.rename(f"{whole}/closes/{month:%Y-%m}", f"{stopped}/lost")
    assert sorted(run_monthly_close_runs(spark, tables, whole).collect(), key=repr) == rows
    assert read_warehouse_table(spark, whole, "price_difference").count() == len(rows)


def test_closes_use_the_prices_known_by_then(spark, tables):
    store = tempfile.mkdtemp(prefix="close-")
    rows = run_monthly_close_runs(spark, tables, store).toPandas()
    lines, funds, loaded = (read_table(spark, tables, t) for t in ("position_file_lines", "fund_list", "funds_report"))
    taken = {(r.fund, r.datetime) for r in loaded.select("fund", "datetime").distinct().collect()}
    landed = ingest_position_files(lines, funds, loaded.limit(0)).withColumn("m", landing_month(F.col("file_path"))).toPandas()
    quotes = read_quotes(spark, tables).where("ref_date is not null").toPandas()
    expected = 0
    for month in sorted(landed["m"].dropna().unique()):
        own = landed[landed["m"] == month]
        own = own[[key not in taken for key in zip(own["fund"], own["datetime"])]]
        known = quotes[quotes["received_at"].dt.date <= month_end(month)]
        priced = {(k, i, d.year, d.month) for k, i, d in zip(known["security_type"], known["instrument_id"], known["ref_date"])}
        expected += sum((k, i, d.year, d.month) in priced for k, i, d in zip(own["financial_type"], own["symbol"], own["datetime"]))
        taken |= set(zip(own["fund"], own["datetime"]))
    assert len(rows) == expected > 0


def test_months_are_caught_up_in_one_load_as_if_one_by_one(spark):
    store = tempfile.mkdtemp(prefix="close-")
    header = "FINANCIAL TYPE,SYMBOL,SECURITY NAME,SEDOL,PRICE,QUANTITY,REALISED P/L,MARKET VALUE"
    # Files made up for this test. July's has no rows, so August's two are loaded and September's comes too late.
    files = {"inbox/2023/07/Alder.2023-06-30.csv": [], "inbox/2023/08/Alder.2023-06-30.csv": ["Equities,AA,A,,10,1,0,10"],
             "inbox/2023/08/b/Alder.2023-06-30.csv": ["Equities,AA,A,,12,1,0,12"],
             "inbox/2023/09/Alder.2023-06-30.csv": ["Equities,AA,A,,13,1,0,13"],
             "inbox/2023/09/Alder.2023-05-31.csv": ["Equities,AA,A,,14,1,0,14"],
             "inbox/2023/10/Birch.2023-06-30.csv": ["Equities,AA,A,,15,1,0,15"]}
    lines = spark.createDataFrame([(path, i, line) for path, rows in files.items() for i, line in enumerate([header, *rows])],
                                  SCHEMAS["position_file_lines"])
    funds = spark.createDataFrame([(name, dt.date(2020, 1, 1)) for name in ("Alder", "Birch")], SCHEMAS["fund_list"])
    quotes = conform_quotes(spark.createDataFrame(
        [("AA", "6/28/2023", 1.0, 1, dt.datetime(2023, 8, 31, 23)), ("AA", "6/29/2023", 2.0, 2, dt.datetime(2023, 9, 1)),
         ("AA", "5/30/2023", 3.0, 3, dt.datetime(2023, 10, 1))], SCHEMAS["equity_prices"]),
        spark.createDataFrame([], SCHEMAS["bond_prices"]))
    for _ in range(2):
        rows = monthly_close_runs(lines, funds, quotes, store).collect()
        assert sorted((r.run_month.month, r.price, r.ref_price) for r in rows) == [(8, 10.0, 1.0), (8, 12.0, 1.0), (10, 15.0, 2.0)]
        assert sorted(r.price for r in read_warehouse_table(spark, store, "funds_report").collect()) == [10.0, 12.0, 14.0, 15.0]
        assert [tuple(r) for r in spark.read.parquet(f"{store}/quarantine").select("file_path", "reason").collect()] == [
            ("inbox/2023/09/Alder.2023-06-30.csv", "already_loaded")]
    assert os.listdir(f"{store}/funds_report/inserts/version=1") == ["version=1"]


def test_restating_twice_changes_nothing_more(spark, tables):
    store, run_ts = tempfile.mkdtemp(prefix="restate-"), dt.datetime(2024, 1, 31, 18)
    first = run_restate_fund_months(spark, tables, store, run_ts).toPandas()
    again = run_restate_fund_months(spark, tables, store, run_ts).toPandas()
    figures = ("positions", "unmatched", "breaks", "total_pl")
    assert len(first) == len(again) > 0 and any((first[f"{c}_before"] != first[f"{c}_after"]).any() for c in figures)
    key = ["fund", "datetime"]
    first, again = first.sort_values(key, ignore_index=True), again.sort_values(key, ignore_index=True)
    for c in figures:
        assert again[f"{c}_before"].equals(again[f"{c}_after"]) and again[f"{c}_after"].equals(first[f"{c}_after"])
