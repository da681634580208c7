"""Month-end reference prices kept current while quotes stream in.

The month-end pick (latest date, then highest quote id) is a streaming
aggregation of ``max(struct(ref_date, quote_id, ref_price))`` per instrument
and month in update mode: every micro-batch emits exactly the months whose
pick changed, including months revised by late quotes, and the state store
keeps one small struct per month. No watermark drops late quotes, because a
late quote must still revise its month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fundrecon.operators.quotes import FEEDS, MONTH_END_PRICES_SQL, MONTH_KEYS, conform_feed
from fundrecon.sources.tables import SCHEMAS
from fundrecon.streaming.latest import read_latest, stream_checkpoint, write_batch

MONTH_END_SCHEMA = T.StructType([
    T.StructField("security_type", T.StringType()), T.StructField("instrument_id", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("ref_date", T.DateType()), T.StructField("ref_price", T.DoubleType()),
    T.StructField("quote_id", T.LongType()),
])


def quote_stream(spark: SparkSession, sources: dict[str, str], max_files_per_trigger: int | None = None,
                 glob: dict[str, str] | None = None) -> DataFrame:
    """Both feeds read as file streams (``sources``: feed table name -> folder), conformed."""
    out = None
    for feed in FEEDS:
        reader = spark.readStream.schema(SCHEMAS[feed.table])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if glob and feed.table in glob:
            reader = reader.option("pathGlobFilter", glob[feed.table])
        part = conform_feed(reader.parquet(sources[feed.table]), feed)
        out = part if out is None else out.unionByName(part)
    return out


def month_end_updates(quotes: DataFrame) -> DataFrame:
    """Streaming month-end picks; in update mode each batch holds the changed months."""
    picked = (quotes.where(F.col("ref_date").isNotNull())
              .groupBy("security_type", "instrument_id",
                       F.year("ref_date").alias("year"), F.month("ref_date").alias("month"))
              .agg(F.max(F.struct("ref_date", "quote_id", "ref_price")).alias("q")))
    return picked.select(*MONTH_KEYS, F.col("q.ref_date").alias("ref_date"),
                         F.col("q.ref_price").alias("ref_price"), F.col("q.quote_id").alias("quote_id"))


def start_month_end_prices(spark: SparkSession, sources: dict[str, str], output: str,
                           checkpoint: str | None = None, available_now: bool = True,
                           max_files_per_trigger: int | None = None,
                           glob: dict[str, str] | None = None) -> StreamingQuery:
    """Start the stream; changed months of each batch are appended to ``output``."""
    updates = month_end_updates(quote_stream(spark, sources, max_files_per_trigger, glob))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    writer = (updates.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint or stream_checkpoint(spark, "month_end_prices")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_month_end_prices(spark: SparkSession, output: str) -> DataFrame:
    """Current month-end prices: the newest pick of every instrument and month."""
    return read_latest(spark, output, MONTH_END_SCHEMA, MONTH_KEYS)


#: After every quote has arrived the stream holds exactly the batch month-end prices.
STREAMING_MONTH_END_PRICES_SQL = MONTH_END_PRICES_SQL
