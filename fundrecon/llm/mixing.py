"""Mixing of sources, languages and topics to target shares of the tokens.

Iterative proportional fitting finds a weight for every combination of source,
language and topic, so that the weighted tokens meet the target share of every
source, every language and every topic. Each combination then gives that part of
its tokens: its documents stand in an order that a hash fixes, and those before
the point where the wanted tokens are reached are drawn. That point comes from
sums over narrow ranges of the hash, so no task needs a whole combination.

Sources can be very many, languages and topics are short lists. A round
therefore solves the sources inside one Spark aggregation and brings only a
language-by-topic table to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundrecon.llm.words import texts_of, words_by_text
from fundrecon.session import checkpointed
from fundrecon.sources.tables import parquet_path

TOPICS = 8
#: Targets are natural shares raised to this power: 1 leaves the mixture as it is, 0 makes all shares equal.
FLATTENING = 0.8
_NONE = "\x00"
#: Ranges of the hash that orders the documents of a combination.
RANGES = 4096
#: Combinations whose limits are sent to all tasks (about 60 bytes each); more are joined by a shuffle.
LIMITS_SENT = 500_000


def with_topic(docs: DataFrame, topics: int = TOPICS) -> DataFrame:
    """``row, topic``: each row of ``docs`` as a whole, and a topic number taken from its vocabulary.

    Every distinct word votes for or against each topic by the bits of its
    hash, so texts with much vocabulary in common get the same topic.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.arange(8, 8 + topics, dtype=np.uint64)
        for batch in batches:
            found = [int((((np.unique(w)[:, None] >> bits) & np.uint64(1)).sum(axis=0)).argmax()) if len(w) else 0
                     for w in words_by_text(texts_of(batch["row"].field("text")), fold_case=True)]
            yield pa.record_batch([batch["row"], pa.array(found, pa.int32())], ["row", "topic"])

    return docs.select(F.struct("*").alias("row")).mapInArrow(
        apply, T.StructType([T.StructField("row", docs.schema), T.StructField("topic", T.IntegerType())]))


def _target(values: np.ndarray, sizes: np.ndarray, power: float, stated: Mapping) -> np.ndarray:
    """The wanted share of each value: as stated, and flattened natural shares of what that leaves for the others."""
    known = np.array([stated.get(v, np.nan) for v in values.tolist()], dtype=float)
    others = np.where(np.isnan(known), sizes ** power, 0)
    left = max(1 - sum(stated.values()), 0) if others.sum() else 0
    wanted = np.where(np.isnan(known), left * others / max(others.sum(), 1e-300), known)
    return wanted / max(wanted.sum(), 1e-300)


def mixture_weights(cells: DataFrame, power: float = FLATTENING, tolerance: float = 1e-3, rounds: int = 50,
                    targets: Mapping[str, Mapping] | None = None) -> DataFrame:
    """``source, lang, topic, n, weight`` for every row of ``cells`` (``source, lang, topic, n`` tokens).

    A weight is the factor by which the combination's tokens have to change.
    ``targets`` are explained at ``mix_sources``. Stops when every target is met
    to ``tolerance``.
    """
    spark, targets = cells.sparkSession, targets or {}
    pairs = cells.groupBy("lang", "topic").agg(F.sum("n").alias("n")).orderBy("lang", "topic").toPandas()
    if not len(pairs):
        return cells.withColumn("weight", F.lit(1.0))
    langs, lang_of = np.unique(pairs["lang"], return_inverse=True)
    topics, topic_of = np.unique(pairs["topic"], return_inverse=True)
    n = pairs["n"].to_numpy(dtype=float)
    want_lang = _target(langs, np.bincount(lang_of, n), power, targets.get("lang", {}))
    want_topic = _target(topics, np.bincount(topic_of, n), power, targets.get("topic", {}))
    places = F.broadcast(spark.createDataFrame(
        [(r.lang, int(r.topic), i) for i, r in enumerate(pairs.itertuples())], "lang string, topic int, place int"))
    sources = (cells.join(places, ["lang", "topic"]).groupBy("source")
               .agg(F.sum("n").alias("total"), F.collect_list(F.struct("lang", "topic", "place", "n")).alias("own")))
    stated = targets.get("source", {})
    known = F.broadcast(spark.createDataFrame([(str(k), float(v)) for k, v in stated.items()], "source string, stated double"))
    sources = checkpointed(sources.join(known, "source", "left"))
    natural = F.when(F.col("stated").isNull(), F.pow("total", F.lit(power)))
    others = sources.agg(F.sum(natural)).first()[0] or 1.0
    sources = sources.withColumn("wanted", F.coalesce("stated", natural / others * max(1 - sum(stated.values()), 0)))
    whole = sources.agg(F.sum("wanted")).first()[0] or 1.0
    factor = np.ones(len(pairs))

    def solved() -> DataFrame:
        """Each source's factor, given those of the language and topic pairs."""
        known = F.array(*map(F.lit, factor.tolist()))
        reached = F.aggregate("own", F.lit(0.0), lambda s, x: s + x["n"] * F.get(known, x["place"]))
        return sources.withColumn("factor", F.col("wanted") / whole / reached)

    for _ in range(rounds):
        sums = (solved().select("factor", F.explode("own").alias("x")).groupBy("x.place")
                .agg(F.sum(F.col("factor") * F.col("x.n"))).toPandas().sort_values("place").iloc[:, 1].to_numpy())
        off = max(np.abs(np.bincount(lang_of, sums * factor) - want_lang).max(),
                  np.abs(np.bincount(topic_of, sums * factor) - want_topic).max())
        if off < tolerance:
            break
        for _ in range(10):
            factor *= (want_lang / np.bincount(lang_of, sums * factor))[lang_of]
            factor *= (want_topic / np.bincount(topic_of, sums * factor))[topic_of]
    tokens = float(n.sum())
    known = F.array(*map(F.lit, factor.tolist()))
    return solved().select("source", "factor", F.explode("own").alias("x")).select(
        "source", "x.lang", "x.topic", "x.n", (F.col("factor") * F.get(known, F.col("x.place")) * tokens).alias("weight"))


def draw_scale(weights: DataFrame, share: float) -> float:
    """The factor on all weights at which capped draws (probability 1 at most) keep ``share`` of the tokens."""
    bins = (weights.groupBy(F.round(F.log("weight"), 2).alias("step"))
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("weight")).alias("wn")).toPandas())
    n, mean = bins["n"].to_numpy(dtype=float), (bins["wn"] / bins["n"]).to_numpy(dtype=float)
    low, high = 0.0, 1 / max(mean.min(initial=1.0), 1e-12)
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (n * np.minimum(1, middle * mean)).sum() < share * n.sum() else (low, middle)
    return high


def draw_limits(placed: DataFrame, weights: DataFrame, share: float) -> DataFrame:
    """``source, lang, topic, below``: the part of the hash range (0 to ``RANGES``) that each combination gives.

    ``placed``: ``source, lang, topic, range, n`` tokens. What a combination
    misses by, since documents are whole or it has no more to give, is made up
    by the next one of its source.
    """
    cell = ["source", "lang", "topic"]
    scale = draw_scale(weights, share)

    def limits(rows: pd.DataFrame) -> pd.DataFrame:
        found, missing = [], 0.0
        rows = rows.sort_values(["chance", "lang", "topic", "range"], ascending=[False, True, True, True])
        for (_, lang, topic), own in rows.groupby(["chance", "lang", "topic"], sort=False):
            n = own["n"].to_numpy()
            reached = np.cumsum(n)
            wanted = missing + own["chance"].iloc[0] * reached[-1]
            # A range is drawn if that brings the tokens closer to what is wanted.
            taken = int(np.searchsorted(reached - n / 2, wanted, side="right"))
            missing = wanted - (reached[taken - 1] if taken else 0)
            found.append((own["source"].iloc[0], lang, topic, int(own["range"].iloc[taken - 1]) + 1 if taken else 0))
        return pd.DataFrame(found, columns=[*cell, "below"])

    # A source has a row for each language, topic and range at most.
    return (placed.join(weights.select(*cell, (F.col("weight") * scale).alias("chance")), cell)
            .groupBy("source").applyInPandas(limits, "source string, lang string, topic int, below int"))


def mix_sources(docs: DataFrame, share: float = 0.8, power: float = FLATTENING,
                targets: Mapping[str, Mapping] | None = None) -> DataFrame:
    """Draw ``share`` of the tokens of ``docs`` so that sources, languages and topics meet their targets.

    ``docs`` has ``doc_id, text, source, lang`` and any other columns, which are
    kept. ``targets`` can state shares (0 to 1) for values of ``source``,
    ``lang`` and ``topic``, as in ``{"source": {"books": 0.4}}``; the other
    values divide what is left by their natural shares raised to ``power``. A
    combination gives at most all of its tokens, so a target beyond them is
    missed, and the more so the larger ``share`` is.

    Rows without a source or language form a source or language of their own; a
    text's tokens are taken as a quarter of its bytes, 1 at least. The draw
    depends on identifier and text alone, so it is repeatable, and equal rows
    share their fate.
    """
    def group(column: str) -> Column:
        return F.coalesce(F.col(f"row.{column}").cast("string"), F.lit(_NONE)).alias(column)

    tokens = F.greatest(F.ceil(F.coalesce(F.octet_length("row.text"), F.lit(0)) / 4), F.lit(1))
    place = F.pmod(F.xxhash64("row.doc_id", "row.text", F.lit("mix")), F.lit(RANGES)).cast("int").alias("range")
    rows = with_topic(docs)
    placed = checkpointed(rows.select(group("source"), group("lang"), "topic", place, tokens.alias("n"))
                          .groupBy("source", "lang", "topic", "range").agg(F.sum("n").cast("double").alias("n")))
    cells = placed.groupBy("source", "lang", "topic").agg(F.sum("n").alias("n"))
    weights = checkpointed(mixture_weights(cells, power, targets=targets))
    limits = checkpointed(draw_limits(placed, weights, share))
    if limits.count() <= LIMITS_SENT:
        limits = F.broadcast(limits)
    return (rows.select("row", group("source"), group("lang"), "topic", place).join(limits, ["source", "lang", "topic"])
            .where("range < below").select("row.*"))


def run_mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, drawn to flattened shares of sources, languages and topics."""
    return mix_sources(spark.read.parquet(parquet_path(folder, "documents")))
