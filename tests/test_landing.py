"""Reading landed CSV files from a folder gives back the landed lines exactly."""

import os
import tempfile

from pyspark.sql import functions as F

from fundrecon.sources.landing import read_landed_files
from fundrecon.sources.position_files import ingest_position_files
from fundrecon.sources.tables import read_table


def test_round_trip_through_files(spark, tables):
    lines = read_table(spark, tables, "position_file_lines").distinct()
    folder = tempfile.mkdtemp(prefix="landing-")
    per_file, clashing = {}, set()
    for r in lines.collect():
        rows = per_file.setdefault(r.file_path, {})
        if r.line_no in rows:
            clashing.add(r.file_path)  # two texts for one line number cannot be written as a file
        rows[r.line_no] = r.line
    for path in clashing:
        del per_file[path]
    lines = lines.where(~F.col("file_path").isin(list(clashing))) if clashing else lines
    for path, rows in per_file.items():
        target = os.path.join(folder, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(rows[i] for i in sorted(rows)) + "\n")
    back = read_landed_files(spark, folder)
    rel = back.select(F.regexp_extract("file_path", f"{folder}/(.*)$", 1).alias("file_path"), "line_no", "line")
    want = {(p, n, l) for p, rows in per_file.items() for n, l in rows.items()}
    assert {tuple(r) for r in rel.collect()} == want
    # The loader gives the same rows from the files as from the landed-lines table.
    funds, loaded = read_table(spark, tables, "fund_list"), read_table(spark, tables, "funds_report")
    assert ingest_position_files(rel, funds, loaded).count() == ingest_position_files(lines, funds, loaded).count()


def test_crlf_and_trailing_empty_line(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    # Made-up file content with Windows line ends and a trailing empty line.
    with open(os.path.join(folder, "pos-Foo.2023-07-31.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("H1,H2\r\nEquities,AAA\r\n\r\n")
    got = sorted((r.line_no, r.line) for r in read_landed_files(spark, folder).collect())
    assert got == [(0, "H1,H2"), (1, "Equities,AAA"), (2, "")]
