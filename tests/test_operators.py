"""Operators without a single SQL statement: checked against brute-force
versions, exact bounds or hand-worked rows (including odd ones)."""

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fundrecon.functions.dates import date_from_digit_runs, digit_runs
from fundrecon.operators import breaks, performance, positions, quotes
from fundrecon.operators.breaks import read_matched
from fundrecon.operators.ordinal import with_global_ordinal, with_ordinal_within
from fundrecon.sources import position_files as pf
from fundrecon.sources.tables import read_table
from tests.conftest import duck_for


def test_identifier_check_digits_matches_python(spark, tables):
    def luhn_isin(code):
        if not (len(code) == 12 and code[:2].isalpha() and code[:2].isupper()
                and all(c.isdigit() or ("A" <= c <= "Z") for c in code[2:11]) and code[11].isdigit()):
            return False
        digits = "".join(str(ord(c) - 55) if c.isalpha() else c for c in code)
        total = 0
        for i, ch in enumerate(reversed(digits)):
            d = int(ch)
            if i % 2 == 1:
                d *= 2
                d = d // 10 + d % 10
            total += d
        return total % 10 == 0

    def sedol(code):
        if not (len(code) == 7 and all(c.isdigit() or ("A" <= c <= "Z") for c in code[:6]) and code[6].isdigit()):
            return False
        vals = [int(c) if c.isdigit() else ord(c) - 55 for c in code[:6]]
        return (10 - sum(v * w for v, w in zip(vals, (1, 3, 1, 7, 3, 9))) % 10) % 10 == int(code[6])

    out = positions.identifier_check_digits(read_table(spark, tables, "funds_report")).collect()
    assert out
    for r in out:
        assert r.valid == (luhn_isin(r.code) if r.kind == "ISIN" else sedol(r.code)), r


@pytest.mark.parametrize("name,expected", [
    ("QX_monthly_Brannoch.20230731.csv", dt.date(2023, 7, 31)),
    ("Statement-of-Foo.09-30-2023.csv", dt.date(2023, 9, 30)),
    ("Foo.31-07-2023 holdings.csv", dt.date(2023, 7, 31)),
    ("pos-Foo.2023-07-31.csv", dt.date(2023, 7, 31)),
    ("Foo.02-30-2023.csv", None),          # impossible calendar date
    ("Foo.2023-07.csv", None),             # two runs
    ("Foo.csv", None),                     # no digits
    ("Foo.2023731.csv", None),             # one run of seven digits
    ("Foo 2 1.03-31-2023.csv", None),      # five runs
])
def test_report_date_from_name(spark, name, expected):
    df = spark.createDataFrame([(name,)], "base_name string")
    got = df.select(date_from_digit_runs(digit_runs(F.col("base_name"))).alias("d")).first().d
    assert got == expected


def test_fund_match_ignores_case_and_folders(spark):
    funds = spark.createDataFrame([("Brann", dt.date(2020, 1, 1)), ("Brannoch", dt.date(2020, 1, 1)),
                                   ("Solel", dt.date(2020, 1, 1))], "fund_name string, registered_on date")
    files = spark.createDataFrame([
        ("inbox/solel/x.csv",), ("inbox/2023/QX_monthly_brannoch.20230731.csv",),
        ("inbox/2023/pos-SOLEL.2023-07-31.csv",), ("inbox/2023/pos-none.2023-07-31.csv",)], "file_path string")
    files = files.withColumn("base_name", pf.base_name(F.col("file_path")))
    got = {r.file_path: (r.fund, r.match_count) for r in pf.file_fund_match(files, funds).collect()}
    assert got == {"inbox/solel/x.csv": (None, 0),
                   "inbox/2023/QX_monthly_brannoch.20230731.csv": (None, 2),
                   "inbox/2023/pos-SOLEL.2023-07-31.csv": ("SOLEL", 1),
                   "inbox/2023/pos-none.2023-07-31.csv": (None, 0)}


def test_parse_lines_odd_rows(spark):
    # Made-up position lines with quoting, empty fields and bad numbers.
    lines = [
        (1, 'Equities,AABN,"Luxalsol, Foods Inc.",,145.87,10,-0.0,1458.7'),
        (2, 'Equities,NA,"He said ""hi"" ",,N/A,,5,'),
        (3, 'Government Bond,XS0000000009,BOND  ,B0YBKJ7,99.5,1e3,,99500'),
        (4, 'CASH,USDCURR,CASH,,,,,123.5'),
    ]
    df = spark.createDataFrame([("f", n, l, "SEDOL") for n, l in lines],
                               "file_path string, line_no int, line string, id_kind string")
    got = {r.line_no: r for r in pf.parse_lines(df).collect()}
    assert got[1].security_name == "Luxalsol, Foods Inc." and got[1].sedol is None
    assert math.copysign(1.0, got[1].realised_pl) == -1.0
    assert got[2].symbol == "NA" and got[2].security_name == 'He said "hi" ' and got[2].price is None
    assert got[2].quantity is None and got[2].realised_pl == 5.0 and got[2].market_value is None
    assert got[3].security_name == "BOND  " and got[3].sedol == "B0YBKJ7" and got[3].isin is None
    assert got[3].quantity == 1000.0
    assert got[4].price is None and got[4].market_value == 123.5


def test_global_ordinal_matches_sort(spark):
    pdf = pd.DataFrame({"k": np.random.default_rng(1).integers(0, 50, 500), "v": np.arange(500)})
    df = spark.createDataFrame(pdf)
    got = with_global_ordinal(df, ["k", "v"], partitions=7).toPandas().sort_values("ordinal")
    want = pdf.sort_values(["k", "v"]).reset_index(drop=True)
    assert list(got["ordinal"]) == list(range(1, 501))
    assert list(got["v"]) == list(want["v"])


def test_ordinal_within_matches_window(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 300), "b": rng.integers(0, 5, 300), "v": np.arange(300)})
    got = with_ordinal_within(spark.createDataFrame(pdf), ["g"], ["b", "v"], "n").toPandas()
    pdf["n"] = pdf.sort_values(["b", "v"]).groupby("g").cumcount() + 1
    merged = got.merge(pdf, on=["g", "b", "v"], suffixes=("", "_want"))
    assert len(merged) == 300 and (merged["n"] == merged["n_want"]).all()


def test_fund_pl_forecast_matches_least_squares(spark, tables):
    fr = read_table(spark, tables, "funds_report")
    got = {r.fund: r for r in performance.fund_pl_forecast(fr).collect()}
    monthly = performance.monthly_fund_pl_report(fr).toPandas().dropna(subset=["total_pl"])
    assert set(got) == set(monthly["fund"])
    for fund, g in monthly.groupby("fund"):
        t = np.array([d.year * 12 + d.month - 1 for d in g["datetime"]], dtype=float)
        y = g["total_pl"].to_numpy()
        if len(g) >= 2 and np.ptp(t) > 0:
            slope, intercept = np.polyfit(t, y, 1)
            want = intercept + slope * (t.max() + 1)
        else:
            want = y.mean()
        assert got[fund].forecast_pl == pytest.approx(want, rel=1e-6, abs=1e-3)
        assert got[fund].history_points == len(g)


def test_forecast_backtest_holds_out_last_date(spark):
    # Made-up positions: a straight-line fund, a noisy fund with a null total
    # and a repeated date row, and a fund with a single report date.
    rows = []
    for i, pl in enumerate([100.0, 110.0, 120.0, 130.0]):
        rows.append(("line", dt.date(2023, 1 + i, 28), pl))
    for i, pl in enumerate([5.0, None, -3.0, 8.0, 1.0]):
        rows.append(("noisy", dt.date(2023, 1 + i, 28), pl))
    rows.append(("noisy", dt.date(2023, 1, 28), 2.0))
    rows.append(("single", dt.date(2023, 6, 30), 42.0))
    fr = spark.createDataFrame([(f, "Equities", d, pl) for f, d, pl in rows],
                               "fund string, financial_type string, datetime date, realised_pl double")
    got = {r.fund: r for r in performance.fund_pl_forecast_backtest(fr).collect()}
    assert set(got) == {"line", "noisy", "single"}
    # A straight line is forecast exactly from its first three months.
    assert got["line"].holdout_date == dt.date(2023, 4, 28)
    assert got["line"].train_points == 3
    assert got["line"].forecast_pl == pytest.approx(130.0)
    assert got["line"].abs_error == pytest.approx(0.0, abs=1e-9)
    assert got["line"].baseline_abs_error == pytest.approx(20.0)
    # Noisy fund: the null total is skipped and the repeated date summed.
    t = np.array([0.0, 2.0, 3.0])
    y = np.array([7.0, -3.0, 8.0])
    slope, intercept = np.polyfit(t, y, 1)
    want = intercept + slope * 4.0
    assert got["noisy"].train_points == 3
    assert got["noisy"].forecast_pl == pytest.approx(want)
    assert got["noisy"].error == pytest.approx(want - 1.0)
    assert got["noisy"].baseline_pl == pytest.approx(y.mean())
    # Nothing to learn from a single date: the row stays, without forecasts.
    assert got["single"].train_points == 0
    assert got["single"].forecast_pl is None and got["single"].actual_pl == 42.0


def test_anomaly_model_matches_pandas(spark, tables):
    matched = read_matched(spark, tables)
    got = breaks.break_anomaly_model(matched).toPandas()
    m = matched.toPandas()
    m = m[m["price_diff"].notna() & (m["ref_price"] != 0)].copy()
    m["rel"] = m["price_diff"] / m["ref_price"].abs()
    cutoff = max(m["datetime"]).replace(day=1)
    train = m[m["datetime"] < cutoff]
    score = m[m["datetime"] >= cutoff]
    stats = train.groupby(["security_type", "instrument_id"])["rel"].agg(["count", "mean", "std"]).reset_index()
    assert len(got) == len(score)
    merged = got.merge(stats, on=["security_type", "instrument_id"], how="left")
    has = merged["count"].fillna(0) >= 3
    ok = has & (merged["std"] > 0)
    want_z = (merged["rel_break"] - merged["mean"]) / merged["std"]
    assert np.allclose(merged.loc[ok, "z"].astype(float), want_z[ok].astype(float), rtol=1e-6)
    assert merged.loc[~ok, "z"].isna().all()
    assert (merged["anomaly"] == (ok & (want_z.abs() > 4.0))).all()


def test_approx_quantiles_within_rank_bounds(spark, tables):
    matched = read_matched(spark, tables)
    got = breaks.approx_break_quantiles(matched).collect()
    vals = matched.where("price_diff IS NOT NULL").select("security_type", F.abs("price_diff").alias("a")).toPandas()
    assert got
    for r in got:
        xs = np.sort(vals[vals.security_type == r.security_type]["a"].to_numpy())
        n = len(xs)
        lo = xs[max(0, math.ceil((r.q - 0.01) * n) - 1)]
        hi = xs[min(n - 1, math.ceil((r.q + 0.01) * n) - 1)]
        assert lo <= r.value <= hi


def test_approx_distinct_within_five_percent(spark, tables):
    fr = read_table(spark, tables, "funds_report")
    got = {r.datetime: r for r in positions.approx_distinct_holdings(fr).collect()}
    exact = duck_for(tables).sql(positions.APPROX_DISTINCT_HOLDINGS_EXACT_SQL).fetchall()
    assert len(got) == len(exact)
    for d, holdings, instruments in exact:
        r = got[d]
        assert abs(r.holdings - holdings) <= 0.05 * holdings
        assert abs(r.instruments - instruments) <= 0.05 * instruments


def test_top_quoted_instruments(spark, tables):
    q = quotes.read_quotes(spark, tables)
    got = quotes.top_quoted_instruments(q).collect()
    counts = q.groupBy("security_type", "instrument_id").count().toPandas()
    for st, g in counts.groupby("security_type"):
        total = g["count"].sum()
        mine = {r.instrument_id: r.rows for r in got if r.security_type == st}
        assert len(mine) <= 10
        for _, row in g[g["count"] > 0.01 * total].nlargest(10, "count").iterrows():
            if row["count"] > 0.01 * total and row["instrument_id"] in mine:
                assert abs(mine[row["instrument_id"]] - row["count"]) <= 0.001 * total
        heavy = g[g["count"] > 0.01 * total]
        if len(heavy) <= 10:
            assert set(heavy["instrument_id"]) <= set(mine)


def test_month_label(spark):
    from fundrecon.functions.dates import month_label
    df = spark.createDataFrame([(dt.date(2023, 4, 30),), (None,)], "d date")
    assert [r.m for r in df.select(month_label(F.col("d")).alias("m")).collect()] == ["04-2023", None]


def test_views_read_back(spark, tables):
    fr = read_table(spark, tables, "funds_report")
    names = performance.register_views(fr)
    assert sorted(spark.table(names["best_fund_monthly"]).collect()) == sorted(
        performance.best_fund_monthly(fr).collect())
    assert spark.table(names["all_time_top_fund_view"]).count() <= 1


def test_reconciliation_of_one_fund(spark, tables):
    from fundrecon.operators.reconcile import price_reconciliation
    fr = read_table(spark, tables, "funds_report")
    q = quotes.read_quotes(spark, tables)
    whole = price_reconciliation(fr, q)
    one = price_reconciliation(fr, q, funds=["BRANNOCH"])
    assert one.count() == whole.where("fund = 'BRANNOCH'").count() > 0
