"""Command line: run one table job and write its result.

    python -m fundrecon fundrecon.operators.reconcile:run_price_reconciliation \\
        --tables /data/tables --out /data/out/price_reconciliation

The job is any ``run_*`` function taking ``(spark, tables_folder)``. The
result is written as Parquet (or CSV) with Spark; nothing is collected.
"""

from __future__ import annotations

import argparse
import importlib
from datetime import datetime

from fundrecon.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fundrecon", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function, e.g. fundrecon.operators.reconcile:run_price_reconciliation")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "append", "ignore"])
    parser.add_argument("--run-time", type=datetime.fromisoformat,
                        help="run time of jobs that stamp their results (default: now)")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(module_name), func_name)
    spark = build_session(app_name=f"fundrecon:{func_name}")
    options = {"run_ts": args.run_time} if args.run_time else {}
    writer = job(spark, args.tables, **options).write.mode(args.mode)
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)


if __name__ == "__main__":
    main()
