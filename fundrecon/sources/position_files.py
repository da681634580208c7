"""Landed fund position files: fund and date from the file name, typed rows
from the CSV lines, acceptance rules, and loading into ``funds_report``.

Files arrive as one row per physical line (``file_path, line_no, line``).
Everything is decided per file in one small file-level table (fund, report
date, header layout, reject reason), which is then joined back to the lines;
each line is split by Spark's own CSV parser (``from_csv``) in generated code.

Fund matching is a substring test of every registered fund name against the
file's base name. It is evaluated as an equi-join: each base name is cut into
its substrings of the lengths that fund names actually have, and those are
joined to the upper-cased names. No file is compared with every fund.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.functions.dates import date_from_digit_runs, digit_runs
from fundrecon.functions.money import exact
from fundrecon.operators.ordinal import with_global_ordinal
from fundrecon.sources.tables import FUNDS_REPORT_COLUMNS, SOURCE_FILE, read_table

#: The header line a position file must start with; the fourth column names
#: the identifier kind of the file, SEDOL or ISIN.
HEADER_TEMPLATE = "FINANCIAL TYPE,SYMBOL,SECURITY NAME,{},PRICE,QUANTITY,REALISED P/L,MARKET VALUE"
IDENTIFIER_KINDS = ("SEDOL", "ISIN")

#: Reject reasons, in the order they are checked.
REJECT_REASONS = ("no_fund", "several_funds", "no_date", "bad_header", "already_loaded")

CSV_FIELDS = ["financial_type", "symbol", "security_name", "code", "price", "quantity",
              "realised_pl", "market_value"]
NUMERIC_FIELDS = ["price", "quantity", "realised_pl", "market_value"]
POSITION_FIELDS = ["financial_type", "symbol", "security_name", "sedol", "isin", "price",
                   "quantity", "realised_pl", "market_value"]


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines with identical repeats removed (a file delivered twice counts once)."""
    return lines.select("file_path", "line_no", "line").distinct()


def landed_files(lines: DataFrame) -> DataFrame:
    """One row per distinct file path, with its base name."""
    return lines.select("file_path").distinct().withColumn("base_name", base_name(F.col("file_path")))


def fund_name_hits(files: DataFrame, fund_list: DataFrame) -> DataFrame:
    """``file_path, fund_name``: registered names occurring in each base name, ignoring case.

    Each base name is cut into its substrings of the lengths that fund names
    have, and the pieces are equi-joined to the upper-cased names. The list
    of distinct name lengths is bounded by the longest name, so it is the only
    thing read on the driver.
    """
    funds = fund_list.select(F.col("fund_name"), F.upper("fund_name").alias("key")).where(
        F.length("key") > 0)
    lengths = sorted(r[0] for r in funds.select(F.length("key")).distinct().collect())
    if not lengths:
        return files.select("file_path", F.lit(None).cast("string").alias("fund_name")).limit(0)
    upper_base = F.upper(F.col("base_name"))
    cuts = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(upper_base), F.lit(1))),
        lambda i: F.transform(F.array(*[F.lit(n) for n in lengths]),
                              lambda n: F.substring(upper_base, i, n))))
    pieces = (files.select("file_path", F.explode(F.array_distinct(cuts)).alias("key"))
              .where(F.length("key") > 0))
    return pieces.join(funds, "key").select("file_path", "fund_name").distinct()


def file_fund_match(files: DataFrame, fund_list: DataFrame) -> DataFrame:
    """Registered funds whose name occurs in each file's base name, ignoring case.

    Returns ``file_path, fund, match_count``: the upper-cased fund when exactly
    one name matches, else null.
    """
    matches = (fund_name_hits(files, fund_list)
               .groupBy("file_path")
               .agg(F.count(F.lit(1)).alias("match_count"), F.upper(F.min("fund_name")).alias("only")))
    return (files.join(matches, "file_path", "left")
              .select("file_path",
                      F.when(F.col("match_count") == 1, F.col("only")).alias("fund"),
                      F.coalesce(F.col("match_count"), F.lit(0)).cast("int").alias("match_count")))


def silent_funds(fund_list: DataFrame, funds_report: DataFrame, lines: DataFrame) -> DataFrame:
    """Registered funds with no loaded positions and no landed file naming them."""
    landed = fund_name_hits(landed_files(lines), fund_list).select("fund_name")
    loaded = funds_report.select(F.col("fund").alias("_fund")).distinct()
    return (fund_list.join(landed, "fund_name", "left_anti")
            .join(loaded, F.upper(F.col("fund_name")) == F.col("_fund"), "left_anti")
            .select("fund_name", "registered_on"))


def file_report_date(files: DataFrame) -> DataFrame:
    """Report date from the digit runs of each base name (see ``date_from_digit_runs``)."""
    runs = digit_runs(F.col("base_name"))
    return files.select("file_path", date_from_digit_runs(runs).alias("report_date"),
                        F.size(runs).cast("int").alias("digit_runs"))


def header_kinds(lines: DataFrame) -> DataFrame:
    """``file_path, id_kind``: SEDOL or ISIN when line 0 is a known header, else null."""
    expected = {HEADER_TEMPLATE.format(k): k for k in IDENTIFIER_KINDS}
    kind = F.lit(None).cast("string")
    for text, k in expected.items():
        kind = F.when(F.col("line") == text, F.lit(k)).otherwise(kind)
    return (lines.where(F.col("line_no") == 0)
            .groupBy("file_path").agg(F.min(kind).alias("id_kind"), F.count_distinct("line").alias("_n"))
            .select("file_path", F.when(F.col("_n") == 1, F.col("id_kind")).alias("id_kind")))


def classify_files(lines: DataFrame, fund_list: DataFrame,
                   funds_report: DataFrame | None) -> DataFrame:
    """One row per landed file: fund, report date, header kind and reject reason.

    ``reason`` is null for files that are loaded; otherwise the first of
    ``REJECT_REASONS`` that applies. Without ``funds_report`` no file counts
    as already loaded.
    """
    files = landed_files(lines)
    table = (files.join(file_fund_match(files, fund_list), "file_path")
             .join(file_report_date(files), "file_path")
             .join(header_kinds(lines), "file_path", "left"))
    if funds_report is None:
        table = table.withColumn("_loaded", F.lit(False))
    else:
        loaded = (funds_report.select("fund", F.col("datetime").alias("report_date"))
                  .distinct().withColumn("_loaded", F.lit(True)))
        table = table.join(loaded, ["fund", "report_date"], "left")
    reason = (F.when(F.col("match_count") == 0, F.lit("no_fund"))
              .when(F.col("match_count") > 1, F.lit("several_funds"))
              .when(F.col("report_date").isNull(), F.lit("no_date"))
              .when(F.col("id_kind").isNull(), F.lit("bad_header"))
              .when(F.col("_loaded"), F.lit("already_loaded")))
    return table.select("file_path", "fund", "match_count", "report_date", "digit_runs", "id_kind",
                        reason.alias("reason"))


def parse_lines(data_lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Split data lines as CSV (double-quote quoting) into the typed position fields.

    Needs ``line`` and ``id_kind``; the fourth field fills ``sedol`` or
    ``isin`` by the file's header. Empty text is null; numbers that do not
    parse are null.
    """
    schema = ", ".join(f"{c} string" for c in CSV_FIELDS)
    parsed = data_lines.withColumn(
        "_r", F.from_csv(F.col("line"), schema, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}))

    def text(c: str) -> Column:
        v = F.col(f"_r.{c}")
        return F.when(v != "", v)

    fields = {
        "financial_type": text("financial_type"),
        "symbol": text("symbol"),
        "security_name": text("security_name"),
        "sedol": F.when(F.col("id_kind") == "SEDOL", text("code")),
        "isin": F.when(F.col("id_kind") == "ISIN", text("code")),
        **{c: text(c).try_cast("double") for c in NUMERIC_FIELDS},
    }
    keep = [c for c in data_lines.columns if c not in ("line", "id_kind")] + (["line"] if keep_line else [])
    return parsed.select(*keep, *[v.alias(k) for k, v in fields.items()])


def data_lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Non-empty data lines (line_no >= 1) of the given files, with the file's columns."""
    return (distinct_lines(lines).where((F.col("line_no") >= 1) & (F.length("line") > 0))
            .join(files, "file_path"))


def parse_position_lines(lines: DataFrame) -> DataFrame:
    """Every data line of files with a known header, parsed by that file's header."""
    kinds = header_kinds(lines).where(F.col("id_kind").isNotNull())
    return parse_lines(data_lines_of(lines, kinds)).select("file_path", "line_no", *POSITION_FIELDS)


def accepted_position_rows(lines: DataFrame, classified: DataFrame, keep_line: bool = False) -> DataFrame:
    """Rows of every loadable file: file_path, line_no, fund, fields, datetime."""
    ok = (classified.where(F.col("reason").isNull())
          .select("file_path", "fund", F.col("report_date").alias("datetime"), "id_kind"))
    rows = parse_lines(data_lines_of(lines, ok), keep_line)
    return rows.select("file_path", "line_no", "fund", *POSITION_FIELDS, "datetime",
                       *(["line"] if keep_line else []))


def ingest_position_files(lines: DataFrame, fund_list: DataFrame, funds_report: DataFrame) -> DataFrame:
    """Typed rows of every acceptable landed file whose fund-month is not loaded yet."""
    return accepted_position_rows(lines, classify_files(lines, fund_list, funds_report))


def reject_position_files(lines: DataFrame, fund_list: DataFrame, funds_report: DataFrame) -> DataFrame:
    """Landed files that are not loaded, with the first reason that applies."""
    return (classify_files(lines, fund_list, funds_report).where(F.col("reason").isNotNull())
            .select("file_path", "reason"))


def upsert_position_files(lines: DataFrame, fund_list: DataFrame, funds_report: DataFrame) -> DataFrame:
    """Loaded positions with every fund-month that a landed file delivers replaced.

    Files are classified without the already-loaded rule (a delivered month
    replaces the stored one). Kept rows keep their ids; new rows get ids above
    the largest stored id, numbered by file path and line.
    """
    classified = classify_files(lines, fund_list, None)
    new_rows = accepted_position_rows(lines, classified, keep_line=True)
    # An accepted file without data lines replaces its fund-month as well.
    delivered = (classified.where(F.col("reason").isNull())
                 .select("fund", F.col("report_date").alias("datetime")).distinct())
    kept = funds_report.join(delivered, ["fund", "datetime"], "left_anti")
    start = funds_report.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = with_global_ordinal(new_rows, ["file_path", "line_no", "line"], "_k")
    fresh = numbered.withColumn("id", (start + F.col("_k")).cast("bigint")).withColumnRenamed("file_path", SOURCE_FILE)
    columns = [*FUNDS_REPORT_COLUMNS, *(c for c in funds_report.columns if c == SOURCE_FILE)]
    return kept.select(*columns).unionByName(fresh.select(*columns))


def resent_file_changes(lines: DataFrame, fund_list: DataFrame, funds_report: DataFrame) -> DataFrame:
    """Holdings that each re-sent file would add to, remove from or change in its loaded fund-month.

    Both sides are stacked and grouped by their amounts, so repeated rows count
    once; a holding differs if some amounts stand on one side only.
    """
    resent = (classify_files(lines, fund_list, funds_report).where(F.col("reason") == "already_loaded")
              .withColumn("reason", F.lit(None).cast("string")))
    row = ["file_path", "fund", "datetime", "financial_type", "symbol"]
    # Adding zero turns -0.0 into 0.0.
    amounts = [(F.col(c) + F.lit(0.0)).alias(c) for c in NUMERIC_FIELDS]
    in_file = accepted_position_rows(lines, resent).select(*row, *amounts, F.lit(True).alias("new"))
    loaded = (funds_report.join(resent.select("file_path", "fund", F.col("report_date").alias("datetime")),
                                ["fund", "datetime"]).select(*row, *amounts, F.lit(False).alias("new")))
    sides = in_file.unionByName(loaded).groupBy(*row, *NUMERIC_FIELDS).agg(
        F.bool_or("new").alias("new"), F.bool_or(~F.col("new")).alias("old"))

    def value(side: str) -> Column:
        return F.sum(F.when(F.col(side), exact(F.col("market_value")))).cast("double")

    return (sides.groupBy(*row)
            .agg(F.bool_or("new").alias("_new"), F.bool_or("old").alias("_old"),
                 F.bool_or(F.col("new") != F.col("old")).alias("_differs"),
                 value("old").alias("loaded_value"), value("new").alias("file_value"))
            .where("_differs")
            .select(*row, F.when(~F.col("_old"), "added").when(~F.col("_new"), "removed").otherwise("changed")
                    .alias("change"), "loaded_value", "file_value"))


# ---------------------------------------------------------------- table jobs

def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, root, "position_file_lines"), read_table(spark, root, "fund_list"),
            read_table(spark, root, "funds_report"))


def run_file_fund_match(spark: SparkSession, root: str) -> DataFrame:
    lines, funds, _ = _inputs(spark, root)
    return file_fund_match(landed_files(lines), funds)


def run_silent_funds(spark: SparkSession, root: str) -> DataFrame:
    lines, funds, loaded = _inputs(spark, root)
    return silent_funds(funds, loaded, lines)


def run_file_report_date(spark: SparkSession, root: str) -> DataFrame:
    lines, _, _ = _inputs(spark, root)
    return file_report_date(landed_files(lines))


def run_parse_position_lines(spark: SparkSession, root: str) -> DataFrame:
    lines, _, _ = _inputs(spark, root)
    return parse_position_lines(lines)


def run_ingest_position_files(spark: SparkSession, root: str) -> DataFrame:
    return ingest_position_files(*_inputs(spark, root))


def run_reject_position_files(spark: SparkSession, root: str) -> DataFrame:
    return reject_position_files(*_inputs(spark, root))


def run_upsert_position_files(spark: SparkSession, root: str) -> DataFrame:
    return upsert_position_files(*_inputs(spark, root))


def run_resent_file_changes(spark: SparkSession, root: str) -> DataFrame:
    return resent_file_changes(*_inputs(spark, root))


# ------------------------------------------------------------ reference SQL
# DuckDB statements for the file rules. Lines are split with a regular
# expression that yields each comma-led field (quoted or not).

FILE_CLASSIFICATION_SQL = """
WITH l AS (SELECT DISTINCT file_path, line_no, line FROM position_file_lines),
files AS (SELECT DISTINCT file_path, regexp_extract(file_path, '[^/]*$') AS base FROM l),
fm AS (SELECT f.file_path, count(DISTINCT fl.fund_name)::INT AS match_count,
              CASE WHEN count(DISTINCT fl.fund_name) = 1 THEN upper(min(fl.fund_name)) END AS fund
       FROM files f LEFT JOIN fund_list fl ON contains(upper(f.base), upper(fl.fund_name))
       GROUP BY f.file_path),
runs AS (SELECT file_path, regexp_extract_all(base, '[0-9]+') AS r FROM files),
srt AS (SELECT file_path, r, list_sort(list_transform(r, lambda x: TRY_CAST(x AS BIGINT))) AS n FROM runs),
dt AS (SELECT file_path, len(r)::INT AS digit_runs,
              CASE WHEN len(r) = 1 AND length(r[1]) = 8 THEN try_strptime(r[1], '%Y%m%d')::DATE
                   WHEN len(r) = 3 AND n[3] <= 9999
                   THEN try_strptime(lpad(n[3]::VARCHAR, 4, '0') || '-' || n[1]::VARCHAR || '-' || n[2]::VARCHAR,
                                     '%Y-%m-%d')::DATE END AS report_date
       FROM srt),
hk AS (SELECT file_path,
              CASE WHEN count(DISTINCT line) = 1 THEN
                CASE min(line)
                  WHEN 'FINANCIAL TYPE,SYMBOL,SECURITY NAME,SEDOL,PRICE,QUANTITY,REALISED P/L,MARKET VALUE' THEN 'SEDOL'
                  WHEN 'FINANCIAL TYPE,SYMBOL,SECURITY NAME,ISIN,PRICE,QUANTITY,REALISED P/L,MARKET VALUE' THEN 'ISIN'
                END END AS id_kind
       FROM l WHERE line_no = 0 GROUP BY file_path),
loaded AS (SELECT DISTINCT fund, datetime FROM funds_report)
SELECT f.file_path, fm.fund, fm.match_count, dt.report_date, dt.digit_runs, hk.id_kind,
       CASE WHEN fm.match_count = 0 THEN 'no_fund'
            WHEN fm.match_count > 1 THEN 'several_funds'
            WHEN dt.report_date IS NULL THEN 'no_date'
            WHEN hk.id_kind IS NULL THEN 'bad_header'
            WHEN EXISTS (SELECT 1 FROM loaded WHERE loaded.fund = fm.fund AND loaded.datetime = dt.report_date)
            THEN 'already_loaded' END AS reason
FROM files f JOIN fm USING (file_path) JOIN dt USING (file_path) LEFT JOIN hk USING (file_path)
"""

SILENT_FUNDS_SQL = """
SELECT fund_name, registered_on FROM fund_list f
WHERE NOT EXISTS (SELECT 1 FROM funds_report r WHERE r.fund = upper(f.fund_name))
  AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT file_path FROM position_file_lines) l
                  WHERE contains(upper(regexp_extract(l.file_path, '[^/]*$')), upper(f.fund_name)))
"""

FILE_FUND_MATCH_SQL = f"SELECT file_path, fund, match_count FROM ({FILE_CLASSIFICATION_SQL})"

FILE_REPORT_DATE_SQL = f"SELECT file_path, report_date, digit_runs FROM ({FILE_CLASSIFICATION_SQL})"

REJECT_POSITION_FILES_SQL = f"SELECT file_path, reason FROM ({FILE_CLASSIFICATION_SQL}) WHERE reason IS NOT NULL"

_SPLIT_LINES = """
SELECT file_path, line_no, line, id_kind, fund, report_date,
       list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                      lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS v
FROM (SELECT DISTINCT file_path, line_no, line FROM position_file_lines)
JOIN ({files}) USING (file_path)
WHERE line_no >= 1 AND length(line) > 0
"""

_TYPED_FIELDS = """
SELECT file_path, line_no::INT AS line_no, fund,
       nullif(v[1], '') AS financial_type, nullif(v[2], '') AS symbol, nullif(v[3], '') AS security_name,
       CASE WHEN id_kind = 'SEDOL' THEN nullif(v[4], '') END AS sedol,
       CASE WHEN id_kind = 'ISIN' THEN nullif(v[4], '') END AS isin,
       TRY_CAST(v[5] AS DOUBLE) AS price, TRY_CAST(v[6] AS DOUBLE) AS quantity,
       TRY_CAST(v[7] AS DOUBLE) AS realised_pl, TRY_CAST(v[8] AS DOUBLE) AS market_value,
       report_date AS datetime, line
FROM ({split})
"""

PARSE_POSITION_LINES_SQL = (
    "SELECT * EXCLUDE (fund, datetime, line) FROM ("
    + _TYPED_FIELDS.format(split=_SPLIT_LINES.format(
        files=f"SELECT file_path, id_kind, NULL AS fund, NULL AS report_date FROM ({FILE_CLASSIFICATION_SQL}) "
              "WHERE id_kind IS NOT NULL"))
    + ")")

INGEST_POSITION_FILES_SQL = "SELECT * EXCLUDE (line) FROM (" + _TYPED_FIELDS.format(split=_SPLIT_LINES.format(
    files=f"SELECT file_path, id_kind, fund, report_date FROM ({FILE_CLASSIFICATION_SQL}) WHERE reason IS NULL")) + ")"

UPSERT_POSITION_FILES_SQL = f"""
WITH c AS (SELECT * FROM ({FILE_CLASSIFICATION_SQL})
           WHERE reason IS NULL OR reason = 'already_loaded'),
n AS ({_TYPED_FIELDS.format(split=_SPLIT_LINES.format(files="SELECT file_path, id_kind, fund, report_date FROM c"))}),
d AS (SELECT DISTINCT fund, datetime FROM n)
SELECT id, fund, financial_type, symbol, security_name, sedol, isin, price, quantity, realised_pl,
       market_value, datetime
FROM funds_report r WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.fund = r.fund AND d.datetime = r.datetime)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM funds_report) + row_number() OVER (ORDER BY file_path, line_no, line),
       fund, financial_type, symbol, security_name, sedol, isin, price, quantity, realised_pl,
       market_value, datetime
FROM n
"""

RESENT_FILE_CHANGES_SQL = f"""
WITH c AS (SELECT * FROM ({FILE_CLASSIFICATION_SQL}) WHERE reason = 'already_loaded'),
n AS (SELECT DISTINCT file_path, fund, datetime, financial_type, symbol, price, quantity, realised_pl, market_value
      FROM ({_TYPED_FIELDS.format(split=_SPLIT_LINES.format(files="SELECT file_path, id_kind, fund, report_date FROM c"))})),
o AS (SELECT DISTINCT c.file_path, r.fund, r.datetime, financial_type, symbol, price, quantity, realised_pl, market_value
      FROM funds_report r JOIN c ON c.fund = r.fund AND c.report_date = r.datetime),
d AS (SELECT * FROM (SELECT * FROM n EXCEPT SELECT * FROM o) UNION ALL (SELECT * FROM o EXCEPT SELECT * FROM n)),
h AS (SELECT DISTINCT file_path, fund, datetime, financial_type, symbol FROM d),
nv AS (SELECT file_path, financial_type, symbol, sum(market_value) AS v, TRUE AS there FROM n GROUP BY ALL),
ov AS (SELECT file_path, financial_type, symbol, sum(market_value) AS v, TRUE AS there FROM o GROUP BY ALL)
SELECT h.*, CASE WHEN ov.there IS NULL THEN 'added' WHEN nv.there IS NULL THEN 'removed' ELSE 'changed' END AS change,
       ov.v AS loaded_value, nv.v AS file_value
FROM h LEFT JOIN nv ON nv.file_path = h.file_path AND nv.financial_type IS NOT DISTINCT FROM h.financial_type
                   AND nv.symbol IS NOT DISTINCT FROM h.symbol
       LEFT JOIN ov ON ov.file_path = h.file_path AND ov.financial_type IS NOT DISTINCT FROM h.financial_type
                   AND ov.symbol IS NOT DISTINCT FROM h.symbol
"""
