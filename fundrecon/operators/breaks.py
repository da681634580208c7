"""Price-break analytics over reconciled positions.

All operators start from ``match_positions`` (positions joined to their
month-end quote, dates kept as dates, ``price_diff = price - ref_price``).

* Per-date top-k uses ``row_number() <= k``, which Spark plans with a
  partial ``WindowGroupLimit`` before the shuffle, so a report date with many
  positions sends only k rows per task.
* Exact medians do not gather an instrument's breaks in one task: equal values
  are counted, the distinct ones are range-partitioned by ``(instrument,
  value)`` (a hot instrument spans many partitions), and the middle ranks are
  picked by running totals of the counts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundrecon.operators.ordinal import exact_group_median
from fundrecon.operators.quotes import month_end_prices, read_quotes
from fundrecon.operators.reconcile import MATCHED_POSITIONS_SQL, match_positions, reconcilable_positions
from fundrecon.session import checkpointed
from fundrecon.sources.tables import read_table

INSTRUMENT = ["security_type", "instrument_id"]


def _abs_diff():
    return F.abs(F.col("price_diff"))


def breaks_beyond(tolerance: float):
    """A break: non-zero reference price and |price_diff| > tolerance x |ref_price|."""
    return (F.col("ref_price") != 0) & (_abs_diff() > F.lit(tolerance) * F.abs(F.col("ref_price")))


def price_break_summary(matched: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per fund and position date: reconciled rows, breaks, exact matches, null diffs, largest break."""
    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return (matched.groupBy("fund", "datetime")
            .agg(F.count(F.lit(1)).alias("positions"),
                 n(breaks_beyond(tolerance)).alias("breaks"),
                 n(F.col("price_diff") == 0).alias("exact"),
                 n(F.col("price_diff").isNull()).alias("null_diffs"),
                 F.max(_abs_diff()).alias("max_abs_diff")))


def largest_price_breaks(matched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest relative breaks on each position date."""
    rel = (matched.where(F.col("price_diff").isNotNull() & (F.col("ref_price") != 0))
           .withColumn("rel_break", _abs_diff() / F.abs(F.col("ref_price"))))
    w = Window.partitionBy("datetime").orderBy(F.desc("rel_break"), "fund", "instrument_id", "price")
    return (rel.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("datetime", "rank", "fund", "security_type", "instrument_id", "price", "ref_price",
                    "rel_break"))


def price_break_cause(matched: DataFrame, funds_report: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """For each break, whether the fund's or the reference price departs from what all funds report.

    The consensus of an instrument-month is the median of the distinct prices
    of its funds; with fewer than three funds the cause stays unclear.
    """
    key = ["security_type", "instrument_id", "year", "month"]
    reported = checkpointed(reconcilable_positions(funds_report).where(F.col("price").isNotNull())
                            .select(*key, "fund", "price").distinct())
    funds = (reported.select(*key, "fund").distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("funds"))
             .join(exact_group_median(reported, key, "price", "consensus"), key))
    broken = matched.where(_abs_diff() > F.lit(tolerance) * F.abs(F.col("ref_price")))

    def agrees(price: str):
        return F.abs(F.col(price) - F.col("consensus")) <= F.lit(tolerance) * F.abs(F.col("consensus"))

    cause = (F.when(F.col("funds") < 3, "unclear").when(agrees("ref_price") & ~agrees("price"), "fund")
             .when(agrees("price") & ~agrees("ref_price"), "reference").otherwise("unclear"))
    return (broken.join(funds, key)
            .select("id", "fund", "security_type", "instrument_id", "datetime", "price", "ref_price", "funds",
                    "consensus", cause.alias("cause")))


def persistent_price_breaks(matched: DataFrame, tolerance: float = 0.01, min_months: int = 3) -> DataFrame:
    """Holdings breaking in ``min_months`` or more consecutive calendar months (longest, earliest run)."""
    holding = ["fund", "security_type", "instrument_id"]
    months = (matched.where(breaks_beyond(tolerance))
              .select(*holding, F.trunc("datetime", "month").alias("m")).distinct()
              .withColumn("_i", F.year("m") * 12 + F.month("m")))
    island = F.col("_i") - F.row_number().over(Window.partitionBy(*holding).orderBy("_i"))
    runs = (months.withColumn("_g", island)
            .groupBy(*holding, "_g")
            .agg(F.count(F.lit(1)).alias("months"), F.min("m").alias("first_month"),
                 F.max("m").alias("last_month")))
    best = Window.partitionBy(*holding).orderBy(F.desc("months"), "first_month")
    return (runs.where(F.col("months") >= min_months)
            .withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
            .select(*holding, F.col("months").cast("int"), "first_month", "last_month"))


def price_break_outliers(matched: DataFrame, k: float = 5.0) -> DataFrame:
    """Reconciled rows whose break is more than ``k`` median absolute deviations from
    the instrument's median break.

    The reconciled breaks feed four branches (median, deviations, their median
    and the final filter), so they are materialised once in the checkpoint
    folder instead of re-running the reconciliation for each.
    """
    diffs = checkpointed(matched.where(F.col("price_diff").isNotNull())
                         .select(*INSTRUMENT, "fund", "datetime", "price_diff"))
    med = exact_group_median(diffs, INSTRUMENT, "price_diff", "m")
    dev = diffs.join(med, INSTRUMENT).withColumn("_dev", F.abs(F.col("price_diff") - F.col("m")))
    mad = exact_group_median(dev, INSTRUMENT, "_dev", "mad")
    return (dev.join(mad, INSTRUMENT)
            .where((F.col("mad") > 0) & (F.col("_dev") > F.lit(k) * F.col("mad")))
            .select("fund", "security_type", "instrument_id", "datetime", "price_diff", "m", "mad",
                    (F.col("_dev") / F.col("mad")).alias("score")))


def approx_break_quantiles(matched: DataFrame, quantiles=(0.5, 0.9, 0.99),
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of |price_diff| per asset class (rank error about 1/accuracy).

    The quantile sketches are built per task and merged, so no task holds a
    whole asset class.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    sketch = (matched.where(F.col("price_diff").isNotNull())
              .groupBy("security_type")
              .agg(F.percentile_approx(_abs_diff(), qs, accuracy).alias("_v")))
    return sketch.select("security_type", F.posexplode("_v").alias("_i", "value")).select(
        "security_type", qs[F.col("_i")].alias("q"), "value")


def break_anomaly_model(matched: DataFrame, score_from: date | None = None,
                        threshold: float = 4.0, min_history: int = 3) -> DataFrame:
    """Learn each instrument's usual relative break and score newer reconciliations.

    Training rows are those dated before ``score_from`` (default: the first
    day of the newest position month); the model per instrument is the mean
    and standard deviation of the relative break ``price_diff / |ref_price|``,
    one partially aggregated group-by. Rows from ``score_from`` on are scored
    with ``z = (rel - mean) / stddev``; ``anomaly`` flags |z| > ``threshold``
    when the instrument has ``min_history`` training rows and a non-zero
    spread. Instruments without history are scored null.

    The newest month, the model and the scores all read the reconciled breaks,
    so these are materialised once.
    """
    rel = checkpointed(matched.where(F.col("price_diff").isNotNull() & (F.col("ref_price") != 0))
                       .select("fund", *INSTRUMENT, "datetime", "price", "ref_price",
                               (F.col("price_diff") / F.abs(F.col("ref_price"))).alias("rel_break")))
    if score_from is None:
        cutoff = rel.select(F.trunc(F.max("datetime"), "month")).scalar()
    else:
        cutoff = F.lit(score_from)
    train = rel.where(F.col("datetime") < cutoff)
    model = train.groupBy(*INSTRUMENT).agg(
        F.count(F.lit(1)).alias("history"), F.avg("rel_break").alias("mean_rel"),
        F.stddev_samp("rel_break").alias("std_rel"))
    scored = (rel.where(F.col("datetime") >= cutoff).join(model, INSTRUMENT, "left")
              .withColumn("z", F.when((F.col("history") >= min_history) & (F.col("std_rel") > 0),
                                      (F.col("rel_break") - F.col("mean_rel")) / F.col("std_rel"))))
    return scored.select("fund", "security_type", "instrument_id", "datetime", "price", "ref_price",
                         "rel_break", F.coalesce("history", F.lit(0)).alias("history"), "mean_rel",
                         "std_rel", "z", F.coalesce(F.abs("z") > threshold, F.lit(False)).alias("anomaly"))


# ------------------------------------------------------------ reference SQL

PRICE_BREAK_SUMMARY_SQL = f"""
SELECT fund, datetime, count(*) AS positions,
       count(*) FILTER (WHERE ref_price <> 0 AND abs(price_diff) > 0.01 * abs(ref_price)) AS breaks,
       count(*) FILTER (WHERE price_diff = 0) AS exact,
       count(*) FILTER (WHERE price_diff IS NULL) AS null_diffs,
       max(abs(price_diff)) AS max_abs_diff
FROM ({MATCHED_POSITIONS_SQL}) GROUP BY fund, datetime
"""

LARGEST_PRICE_BREAKS_SQL = f"""
SELECT datetime, rank, fund, security_type, instrument_id, price, ref_price, rel_break FROM (
  SELECT *, row_number() OVER (PARTITION BY datetime ORDER BY rel_break DESC, fund, instrument_id, price)::INT AS rank
  FROM (SELECT *, abs(price_diff) / abs(ref_price) AS rel_break FROM ({MATCHED_POSITIONS_SQL})
        WHERE price_diff IS NOT NULL AND ref_price <> 0))
WHERE rank <= 10
"""

PERSISTENT_PRICE_BREAKS_SQL = f"""
WITH b AS (SELECT DISTINCT fund, security_type, instrument_id, date_trunc('month', datetime)::DATE AS m
           FROM ({MATCHED_POSITIONS_SQL})
           WHERE ref_price <> 0 AND abs(price_diff) > 0.01 * abs(ref_price)),
g AS (SELECT *, year(m) * 12 + month(m)
               - row_number() OVER (PARTITION BY fund, security_type, instrument_id ORDER BY m) AS grp FROM b),
r AS (SELECT fund, security_type, instrument_id, count(*)::INT AS months, min(m) AS first_month,
             max(m) AS last_month FROM g GROUP BY fund, security_type, instrument_id, grp)
SELECT fund, security_type, instrument_id, months, first_month, last_month FROM (
  SELECT *, row_number() OVER (PARTITION BY fund, security_type, instrument_id
                               ORDER BY months DESC, first_month) AS rn
  FROM r WHERE months >= 3) WHERE rn = 1
"""

PRICE_BREAK_OUTLIERS_SQL = f"""
WITH d AS (SELECT * FROM ({MATCHED_POSITIONS_SQL}) WHERE price_diff IS NOT NULL),
m AS (SELECT security_type, instrument_id, median(price_diff) AS m FROM d GROUP BY ALL),
a AS (SELECT d.security_type, d.instrument_id, median(abs(d.price_diff - m.m)) AS mad
      FROM d JOIN m USING (security_type, instrument_id) GROUP BY ALL)
SELECT d.fund, d.security_type, d.instrument_id, d.datetime, d.price_diff, m.m, a.mad,
       abs(d.price_diff - m.m) / a.mad AS score
FROM d JOIN m USING (security_type, instrument_id) JOIN a USING (security_type, instrument_id)
WHERE a.mad > 0 AND abs(d.price_diff - m.m) > 5 * a.mad
"""

PRICE_BREAK_CAUSE_SQL = f"""
WITH m AS ({MATCHED_POSITIONS_SQL}),
d AS (SELECT DISTINCT financial_type, symbol, year(datetime) AS y, month(datetime) AS mo, fund, price
      FROM funds_report WHERE price IS NOT NULL),
c AS (SELECT financial_type, symbol, y, mo, count(DISTINCT fund) AS funds, median(price) AS c FROM d GROUP BY ALL),
b AS (SELECT m.*, c.funds, c.c, abs(price - c) <= 0.01 * abs(c) AS fund_ok, abs(ref_price - c) <= 0.01 * abs(c) AS ref_ok
      FROM m JOIN c ON c.financial_type = m.security_type AND c.symbol = m.instrument_id
       AND c.y = year(m.datetime) AND c.mo = month(m.datetime)
      WHERE abs(price_diff) > 0.01 * abs(ref_price))
SELECT id, fund, security_type, instrument_id, datetime, price, ref_price, funds, c AS consensus,
       CASE WHEN funds < 3 THEN 'unclear' WHEN ref_ok AND NOT fund_ok THEN 'fund'
            WHEN fund_ok AND NOT ref_ok THEN 'reference' ELSE 'unclear' END AS cause
FROM b
"""


# ---------------------------------------------------------------- table jobs

def read_matched(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled positions of the tables under ``root``."""
    return match_positions(read_table(spark, root, "funds_report"), month_end_prices(read_quotes(spark, root)))


def run_price_break_summary(spark: SparkSession, root: str) -> DataFrame:
    return price_break_summary(read_matched(spark, root))


def run_largest_price_breaks(spark: SparkSession, root: str) -> DataFrame:
    return largest_price_breaks(read_matched(spark, root))


def run_persistent_price_breaks(spark: SparkSession, root: str) -> DataFrame:
    return persistent_price_breaks(read_matched(spark, root))


def run_price_break_outliers(spark: SparkSession, root: str) -> DataFrame:
    return price_break_outliers(read_matched(spark, root))


def run_approx_break_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_break_quantiles(read_matched(spark, root))


def run_break_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    return break_anomaly_model(read_matched(spark, root))


def run_price_break_cause(spark: SparkSession, root: str) -> DataFrame:
    positions = read_table(spark, root, "funds_report")
    return price_break_cause(match_positions(positions, month_end_prices(read_quotes(spark, root))), positions)
