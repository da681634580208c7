"""Price breaks kept current while reference quotes stream in.

The month-end picks stream in as in ``month_end``; each micro-batch joins
only the months whose pick changed to the (static) positions of those months
and appends the resulting reconciliation rows under the batch id. Reading
keeps, per instrument and month, the rows of the newest batch, so a late
quote that becomes the month-end quote replaces the earlier match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fundrecon.functions.dates import format_report_date
from fundrecon.operators.quotes import MONTH_KEYS
from fundrecon.operators.reconcile import PRICE_RECONCILIATION_SQL, reconcilable_positions
from fundrecon.streaming.latest import read_latest, stream_checkpoint, write_batch
from fundrecon.streaming.month_end import month_end_updates, quote_stream

BREAK_COLUMNS = ["fund", "security_type", "security_name", "instrument_id", "ref_price", "ref_datetime",
                 "price", "datetime", "price_diff"]
BREAK_SCHEMA = T.StructType([
    T.StructField("fund", T.StringType()), T.StructField("security_type", T.StringType()),
    T.StructField("security_name", T.StringType()), T.StructField("instrument_id", T.StringType()),
    T.StructField("ref_price", T.DoubleType()), T.StructField("ref_datetime", T.StringType()),
    T.StructField("price", T.DoubleType()), T.StructField("datetime", T.StringType()),
    T.StructField("price_diff", T.DoubleType()),
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
])


def breaks_for(months: DataFrame, positions: DataFrame) -> DataFrame:
    """Reconciliation rows of the given month-end picks against the positions."""
    return (positions.join(months.select(*MONTH_KEYS, "ref_date", "ref_price"), MONTH_KEYS)
            .select("fund", "security_type", "security_name", "instrument_id", "ref_price",
                    format_report_date(F.col("ref_date")).alias("ref_datetime"), "price",
                    format_report_date(F.col("datetime")).alias("datetime"),
                    (F.col("price") - F.col("ref_price")).alias("price_diff"), "year", "month"))


def start_price_breaks(spark: SparkSession, funds_report: DataFrame, sources: dict[str, str], output: str,
                       checkpoint: str | None = None, available_now: bool = True,
                       max_files_per_trigger: int | None = None,
                       glob: dict[str, str] | None = None) -> StreamingQuery:
    """Start the stream; each batch appends the rows of the months whose price changed."""
    positions = reconcilable_positions(funds_report)
    updates = month_end_updates(quote_stream(spark, sources, max_files_per_trigger, glob))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(breaks_for(batch, positions), output, batch_id)

    writer = (updates.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint or stream_checkpoint(spark, "price_breaks")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_price_breaks(spark: SparkSession, output: str) -> DataFrame:
    """Current breaks: per instrument and month, the rows matched to the newest pick.

    A month whose newest pick matched no position keeps no rows, because its
    newest batch wrote none; the key is taken from the month-end feed of the
    same batches.
    """
    return read_latest(spark, output, BREAK_SCHEMA, MONTH_KEYS).select(*BREAK_COLUMNS)


#: After every quote has arrived the stream holds the batch reconciliation (no run stamp).
STREAMING_PRICE_BREAKS_SQL = f"SELECT * EXCLUDE (last_updated) FROM ({PRICE_RECONCILIATION_SQL})"
