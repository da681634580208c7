"""Laws that hold whatever the data: balances, invariance to partitioning,
plan shape, and agreement with plain-Python rules on generated inputs."""

import csv
import datetime as dt
import re

from hypothesis import example, given, settings, strategies as st
from pyspark.sql import functions as F

from fundrecon.functions.dates import date_from_digit_runs, digit_runs
from fundrecon.operators import performance, quotes, reconcile
from fundrecon.sources import position_files as pf
from fundrecon.sources.tables import read_table
from tests.conftest import data_dir
from tests.test_reference_sql import CASES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def test_matched_plus_unmatched_is_every_equity_and_bond(spark, tables):
    fr = read_table(spark, tables, "funds_report")
    q = quotes.read_quotes(spark, tables)
    matched = reconcile.price_reconciliation(fr, q).count()
    unmatched = reconcile.unmatched_positions(fr, q).count()
    assert matched + unmatched == fr.where(F.col("financial_type").isin("Equities", "Government Bond")).count()


def test_wins_sum_to_dates(spark, tables):
    fr = read_table(spark, tables, "funds_report")
    best = performance.best_fund_monthly(fr)
    wins = performance.fund_win_counts(best).agg(F.sum("wins")).first()[0] or 0
    dated = performance.monthly_fund_pl(fr).where("total_pl_exact IS NOT NULL").select("datetime").distinct()
    assert wins == best.count() == dated.count()


def test_repartitioning_changes_nothing(spark, tables):
    fr = read_table(spark, tables, "funds_report")
    q = quotes.read_quotes(spark, tables)
    run_ts = dt.datetime(2024, 1, 31, 18, 0, 0)
    a = reconcile.price_reconciliation(fr, q, run_ts)
    b = reconcile.price_reconciliation(fr.repartition(7, "symbol"), q.repartition(5), run_ts)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = performance.best_fund_monthly(fr.repartition(11))
    assert sorted(c.collect()) == sorted(performance.best_fund_monthly(fr).collect())


def test_plans_have_no_python_or_cross_products(spark):
    folder = data_dir("sf0.001")
    for name, (job, _) in CASES.items():
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        for node in PYTHON_NODES + CROSS_NODES:
            assert node not in plan, (name, node)


def _python_report_date(base: str):
    runs = re.findall(r"[0-9]+", base)
    try:
        if len(runs) == 1 and len(runs[0]) == 8:
            return dt.datetime.strptime(runs[0], "%Y%m%d").date()
        if len(runs) == 3:
            m, d, y = sorted(int(r) for r in runs)
            return dt.date(y, m, d)
    except (ValueError, OverflowError):
        return None
    return None


name_parts = st.lists(st.one_of(st.integers(0, 40000).map(str), st.sampled_from(
    ["Fund", "pos-", ".csv", " - ", "_", ".", "-", "QX_monthly_", " holdings"])), min_size=1, max_size=7)


@settings(max_examples=5, deadline=None)
@given(st.lists(name_parts.map("".join), min_size=20, max_size=40))
@example(["400004000040000_1_2", "99999999999999999999_3_4", "12_31_2023", "20230431"] * 5)
def test_report_date_agrees_with_python(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "base_name string")
    got = [r.d for r in df.select(date_from_digit_runs(digit_runs(F.col("base_name"))).alias("d")).collect()]
    assert got == [_python_report_date(n) for n in names]


field = st.one_of(st.text(alphabet="ab ,\"", max_size=6), st.sampled_from(["", "N/A", "-0.0", "12.5", "1e3"]))


def _quote(v: str) -> str:
    return '"' + v.replace('"', '""') + '"' if any(c in v for c in ',"') else v


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(field, min_size=8, max_size=8), min_size=10, max_size=30))
def test_csv_fields_agree_with_python(spark, rows):
    # Made-up CSV lines: random text fields, quoted where they hold commas or quotes.
    lines = [",".join(_quote(v) for v in r) for r in rows]
    df = spark.createDataFrame([("f", i + 1, l, "ISIN") for i, l in enumerate(lines)],
                               "file_path string, line_no int, line string, id_kind string")
    got = {r.line_no: r for r in pf.parse_lines(df).collect()}
    for i, line in enumerate(lines):
        want = next(csv.reader([line]))
        r = got[i + 1]
        assert r.financial_type == (want[0] or None)
        assert r.symbol == (want[1] or None)
        assert r.security_name == (want[2] or None)
        assert r.isin == (want[3] or None) and r.sedol is None
        for col, text in zip(("price", "quantity", "realised_pl", "market_value"), want[4:8]):
            try:
                expected = float(text)
            except ValueError:
                expected = None
            assert getattr(r, col) == expected, (line, col)
