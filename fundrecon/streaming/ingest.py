"""Position-file lines loaded continuously as they land.

Lines of one file may arrive over several micro-batches and in any order.
Each micro-batch (1) appends its lines to a staging table, (2) re-evaluates
only the files it touched, from all their staged lines, with the same rules
as the batch load (fund, date, header, already-loaded check, CSV parsing),
and (3) appends both the files' verdicts and the parsed rows under the batch
id. Reading keeps, per file, the newest verdict and, for accepted files, the
rows of that same batch, so once every line has arrived the result equals the
batch load. Staged lines are deduplicated when read, so a line delivered twice
counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fundrecon.session import list_dir
from fundrecon.sources.position_files import (INGEST_POSITION_FILES_SQL, POSITION_FIELDS, accepted_position_rows,
                                             classify_files)
from fundrecon.sources.tables import SCHEMAS
from fundrecon.streaming.latest import BATCH, read_batches, read_latest, stream_checkpoint, write_batch

#: Staged lines are partitioned by a hash bucket of their file path, so a
#: micro-batch re-reads only the buckets of the files it touched.
FILE_BUCKET = "file_bucket"
FILE_BUCKETS = 16

ROW_COLUMNS = ["file_path", "line_no", "fund", *POSITION_FIELDS, "datetime"]
VERDICT_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()),
                               T.StructField("reason", T.StringType())])
#: What a batch stores per file: the verdict and what parsing the file needs.
VERDICT_FILE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("fund", T.StringType()),
    T.StructField("report_date", T.DateType()), T.StructField("id_kind", T.StringType()),
    T.StructField("reason", T.StringType())])


def file_bucket():
    return F.pmod(F.xxhash64("file_path"), F.lit(FILE_BUCKETS)).cast("int")


def _row_schema() -> T.StructType:
    base = {f.name: f for f in SCHEMAS["funds_report"].fields}
    fields = [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.IntegerType())]
    fields += [base[c] for c in ROW_COLUMNS[2:]]
    return T.StructType(fields)


def _paths(output: str) -> dict[str, str]:
    root = output.rstrip("/")
    return {"lines": f"{root}/lines", "verdicts": f"{root}/verdicts", "rows": f"{root}/rows"}


def process_lines_batch(batch: DataFrame, batch_id: int, output: str, fund_list: DataFrame,
                        funds_report: DataFrame) -> None:
    """Stage one micro-batch of lines and re-evaluate the files it touched."""
    spark = batch.sparkSession
    paths = _paths(output)
    batch = batch.select("file_path", "line_no", "line").withColumn(FILE_BUCKET, file_bucket()).persist()
    lines = None
    try:
        write_batch(batch, paths["lines"], batch_id, partition_by=[FILE_BUCKET])
        staged_schema = T.StructType(SCHEMAS["position_file_lines"].fields
                                     + [T.StructField(FILE_BUCKET, T.IntegerType())])
        staged = spark.read.schema(staged_schema).parquet(paths["lines"])
        touched = batch.select(FILE_BUCKET, "file_path").distinct()
        # The bucket join prunes the staged partitions to the touched buckets; the
        # file join then keeps the touched files' lines.
        lines = (staged.join(touched.select(FILE_BUCKET).distinct(), FILE_BUCKET, "left_semi")
                 .join(touched, [FILE_BUCKET, "file_path"], "left_semi")
                 .select("file_path", "line_no", "line")).persist()
        verdicts = classify_files(lines, fund_list, funds_report)
        written = write_batch(verdicts.select("file_path", "fund", "report_date", "id_kind", "reason"),
                              paths["verdicts"], batch_id)
        # The committed verdicts of this batch (also those of an earlier attempt
        # when the batch is replayed) drive the parsing: the classification and
        # its check against every stored fund-month run once per batch.
        committed_verdicts = spark.read.schema(VERDICT_FILE_SCHEMA).parquet(written)
        rows = accepted_position_rows(lines, committed_verdicts)
        write_batch(rows.select(*ROW_COLUMNS), paths["rows"], batch_id)
    finally:
        batch.unpersist()
        if lines is not None:
            lines.unpersist()


def start_position_ingest(spark: SparkSession, lines_dir: str, fund_list: DataFrame, funds_report: DataFrame,
                          output: str, checkpoint: str | None = None, available_now: bool = True,
                          max_files_per_trigger: int | None = None, glob: str | None = None) -> StreamingQuery:
    """Start loading the lines landing in ``lines_dir`` (Parquet files of position lines)."""
    reader = spark.readStream.schema(SCHEMAS["position_file_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.parquet(lines_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        process_lines_batch(batch, batch_id, output, fund_list, funds_report)

    writer = (stream.writeStream.foreachBatch(sink)
              .option("checkpointLocation", checkpoint or stream_checkpoint(spark, "position_ingest")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_file_verdicts(spark: SparkSession, output: str, schema: T.StructType = VERDICT_SCHEMA) -> DataFrame:
    """The newest verdict of every file: null reason means loaded."""
    return read_latest(spark, _paths(output)["verdicts"], schema, ["file_path"])


def read_accepted_files(spark: SparkSession, output: str) -> DataFrame:
    """``file_path, batch_id`` of every file whose newest verdict accepts it, with that verdict's batch."""
    path = _paths(output)["verdicts"]
    if not list_dir(spark, path):
        return spark.createDataFrame([], f"file_path string, {BATCH} bigint")
    verdicts = read_batches(spark, path, VERDICT_SCHEMA)
    newest = verdicts.groupBy("file_path").agg(F.max(BATCH).alias(BATCH))
    return (verdicts.join(newest, ["file_path", BATCH], "left_semi").where(F.col("reason").isNull())
            .select("file_path", BATCH))


def read_ingested_rows(spark: SparkSession, output: str, files: DataFrame | None = None) -> DataFrame:
    """Rows of the accepted ``files`` (default: all of them), from the batch of their newest verdict."""
    path = _paths(output)["rows"]
    if not list_dir(spark, path):
        return spark.createDataFrame([], _row_schema())
    accepted = read_accepted_files(spark, output) if files is None else files
    return read_batches(spark, path, _row_schema()).join(accepted, ["file_path", BATCH], "left_semi").select(*ROW_COLUMNS)


#: After every line has arrived the stream holds the batch load of the landed files.
STREAMING_POSITION_INGEST_SQL = INGEST_POSITION_FILES_SQL
