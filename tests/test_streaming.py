"""Streaming jobs: the final result equals the batch result, across a restart."""

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from fundrecon.operators import quotes, reconcile
from fundrecon.plans import loading
from fundrecon.sources import position_files as pf
from fundrecon.sources.tables import read_table
from fundrecon.sources.warehouse import read_warehouse_table, stored_positions
from fundrecon.streaming.breaks import read_price_breaks, start_price_breaks
from fundrecon.streaming.ingest import read_file_verdicts, read_ingested_rows, start_position_ingest
from fundrecon.streaming.latest import read_batches, read_latest, write_batch
from fundrecon.streaming.month_end import read_month_end_prices, start_month_end_prices
from tests.compare import assert_same_rows

CHUNKS = 3


def _land(df, chunk_col, folder, chunks):
    """Append the rows of each chunk to ``folder`` as its own file, in chunk order."""
    tagged = df.withColumn("_c", chunk_col)
    for i in chunks:
        tagged.where(F.col("_c") == i).drop("_c").coalesce(1).write.mode("append").parquet(folder)


def _arrival_chunk(df):
    t = F.unix_micros(F.col("received_at").cast("timestamp"))
    cuts = df.select(t.alias("t")).stat.approxQuantile("t", [1 / 3, 2 / 3], 0.0)
    return F.when(t <= cuts[0], 0).when(t <= cuts[1], 1).otherwise(2)


def _land_quotes(spark, tables, base, chunks):
    out = {}
    for t in ("equity_prices", "bond_prices"):
        df = read_table(spark, tables, t)
        _land(df, _arrival_chunk(df), f"{base}/{t}", chunks)
        out[t] = f"{base}/{t}"
    return out


def _wait(q):
    q.awaitTermination()
    assert q.exception() is None


def test_month_end_stream_revises_and_restarts(spark, tables, duck_cache):
    base = tempfile.mkdtemp(prefix="stream-me-")
    sources = _land_quotes(spark, tables, base, [0, 1])
    out, ckpt = f"{base}/out", f"{base}/ckpt"
    _wait(start_month_end_prices(spark, sources, out, ckpt, max_files_per_trigger=1))
    first = read_month_end_prices(spark, out).count()
    assert first > 0
    _land_quotes(spark, tables, base, [2])  # late landing after a stop
    _wait(start_month_end_prices(spark, sources, out, ckpt, max_files_per_trigger=1))
    assert_same_rows(read_month_end_prices(spark, out), duck_cache(tables).sql(quotes.MONTH_END_PRICES_SQL))


def test_price_break_stream_matches_batch(spark, tables, duck_cache):
    base = tempfile.mkdtemp(prefix="stream-br-")
    sources = _land_quotes(spark, tables, base, [0, 1, 2])
    out, ckpt = f"{base}/out", f"{base}/ckpt"
    positions = read_table(spark, tables, "funds_report")
    _wait(start_price_breaks(spark, positions, sources, out, ckpt, max_files_per_trigger=1))
    expected = duck_cache(tables).sql(f"SELECT * EXCLUDE (last_updated) FROM ({reconcile.PRICE_RECONCILIATION_SQL})")
    assert_same_rows(read_price_breaks(spark, out), expected)


def test_position_ingest_stream_matches_batch(spark, tables, duck_cache):
    base = tempfile.mkdtemp(prefix="stream-in-")
    lines = read_table(spark, tables, "position_file_lines")
    chunk = F.pmod(F.xxhash64("file_path", "line_no", "line"), F.lit(CHUNKS))
    folder = f"{base}/lines"
    _land(lines, chunk, folder, [0, 1])
    out, ckpt = f"{base}/out", f"{base}/ckpt"
    funds, loaded = read_table(spark, tables, "fund_list"), read_table(spark, tables, "funds_report")
    _wait(start_position_ingest(spark, folder, funds, loaded, out, ckpt, max_files_per_trigger=1))
    _land(lines, chunk, folder, [2])
    # Lines delivered twice count once.
    _land(lines, chunk, folder, [1])
    _wait(start_position_ingest(spark, folder, funds, loaded, out, ckpt, max_files_per_trigger=1))
    assert_same_rows(read_ingested_rows(spark, out), duck_cache(tables).sql(pf.INGEST_POSITION_FILES_SQL))
    rejected = read_file_verdicts(spark, out).where("reason IS NOT NULL")
    assert_same_rows(rejected, duck_cache(tables).sql(pf.REJECT_POSITION_FILES_SQL))


def test_streamed_positions_are_stored_once(spark, tables, duck_cache):
    base = tempfile.mkdtemp(prefix="stream-store-")
    lines, funds = read_table(spark, tables, "position_file_lines"), read_table(spark, tables, "fund_list")
    chunk = F.pmod(F.xxhash64("file_path", "line_no", "line"), F.lit(2))
    folder, out, ckpt = f"{base}/lines", f"{base}/out", f"{base}/ckpt"
    store, before = stored_positions(spark, tables, f"{base}/warehouse")

    _land(lines, chunk, folder, [0])
    first = loading.load_streamed_lines(spark, folder, funds, store, out, ckpt)
    _land(lines, chunk, folder, [1])  # the other lines of the same files
    loading.load_streamed_lines(spark, folder, funds, store, out, ckpt)
    # A call that stopped after it had stored its rows: they are written again in place of themselves.
    shutil.move(f"{out}/stored", f"{out}/forgotten")
    again = loading.store_streamed_positions(spark, out, store)
    assert 0 < first < again and loading.store_streamed_positions(spark, out, store) == 0

    expected = duck_cache(tables).sql(pf.INGEST_POSITION_FILES_SQL)
    stored = read_warehouse_table(spark, store, "funds_report", with_files=True)
    assert stored.count() == stored.select("id").distinct().count() == before.count() + again
    added = stored.where("source_file IS NOT NULL").withColumnRenamed("source_file", "file_path")
    columns = [c for c in read_ingested_rows(spark, out).columns if c != "line_no"]
    assert added.select(columns).exceptAll(read_ingested_rows(spark, out).select(columns)).isEmpty()
    assert_same_rows(read_ingested_rows(spark, out), expected)
    rejected = duck_cache(tables).sql(pf.REJECT_POSITION_FILES_SQL).fetchall()
    quarantined = {r.file_path for r in spark.read.parquet(f"{store}/quarantine").collect()}
    assert {r[0] for r in rejected} <= quarantined


def test_positions_without_a_file_stay_spread(spark):
    """They all have the same empty join key, and are most of a table that was not loaded from files."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    stored = spark.range(0, 1000, 1, 8).select("id", F.when(F.col("id") % 100 == 0, F.col("id").cast("string")).alias("source_file"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        left = loading.rows_not_from(stored, spark.createDataFrame([("100",), ("200",)], "source_file string"))
        sizes = [r["count"] for r in left.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 998 and max(sizes) < 200


def test_replayed_batch_replaces_what_a_stopped_attempt_left(spark):
    root = tempfile.mkdtemp(prefix="stream-replay-")
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    # An attempt that stopped while it committed: one row is there, the success marker is not.
    batch.where("k = 'a'").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{root}/batch_id=0/attempt=1")
    for _ in range(2):
        write_batch(batch, root, 0)
        assert sorted(map(tuple, read_latest(spark, root, batch.schema, ["k"]).collect())) == [("a", 1), ("b", 2)]


def test_rows_of_one_batch_stay_spread(spark):
    """A stream has few batches, so a task that reads a whole one reads a large share of the output."""
    root = tempfile.mkdtemp(prefix="stream-spread-")
    batch = spark.range(0, 8000, 1, 8)
    write_batch(batch, root, 0)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
                "spark.sql.files.maxPartitionBytes": "16k", "spark.sql.files.openCostInBytes": "16k"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = read_batches(spark, root, batch.schema)
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 8000 and max(sizes) <= 1000
