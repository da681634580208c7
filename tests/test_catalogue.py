"""The SQL catalogue: its tables and views by name, set up twice, and after a change."""

import tempfile

from fundrecon.operators.performance import all_time_top_fund_view, monthly_top_fund_view
from fundrecon.sources.catalogue import run_warehouse_catalog
from fundrecon.sources.tables import read_table


def test_catalogue_lists_tables_and_views(spark, tables):
    store = tempfile.mkdtemp(prefix="catalogue-")
    listed = run_warehouse_catalog(spark, tables, store).collect()
    database = f"funds_{store.rsplit('/', 1)[-1].replace('-', '_')}".lower()
    positions = read_table(spark, tables, "funds_report")
    monthly = monthly_top_fund_view(positions)
    names = {"funds_report": positions, "topperformingfundsmonthly": monthly,
             "alltimetopperformingfund": all_time_top_fund_view(monthly), "prog_name": read_table(spark, tables, "prog_name")}
    assert len({r.object_name for r in listed}) == 6
    for name, rows in names.items():
        own = {r.column_name: r for r in listed if r.object_name == name}
        assert [c for c, _ in sorted(own.items(), key=lambda x: x[1].position)] == rows.columns
        assert {r.kind for r in own.values()} == {"view" if "top" in name else "table"}
        found = spark.table(f"{database}.{name}")
        assert found.dtypes == rows.dtypes and sorted(found.collect(), key=repr) == sorted(rows.collect(), key=repr)
        assert all((r.rows, r.nulls) == (rows.count(), rows.where(f"`{c}` is null").count()) for c, r in own.items())
    # Setting up again adds nothing; the views follow a change of their table.
    assert sorted(run_warehouse_catalog(spark, tables, store).collect()) == sorted(listed)
    spark.sql(f"INSERT INTO {database}.funds_report SELECT * FROM {database}.funds_report WHERE financial_type = 'Equities'")
    doubled = {(r.datetime, r.total_pl) for r in spark.table(f"{database}.TopPerformingFundsMonthly").collect()}
    assert len(doubled) == monthly.count() and (not doubled or doubled != {(r.datetime, r.total_pl) for r in monthly.collect()})
