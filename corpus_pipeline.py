"""Preparation of a training corpus from documents, in stages.

Each stage is a function of (spark, documents, tables folder). ``run`` writes
every stage's result as Parquet in the session's shared folder and reads it
again for the next stage, so a lost executor never costs more than a stage.

A null text counts as an empty one. Rows that repeat an identifier with its text
are one document after the second stage. Empty tables give an empty result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from fundrecon.llm.exact_copies import drop_exact_copies
from fundrecon.llm.mixing import mix_sources
from fundrecon.llm.near_copies import drop_near_copies
from fundrecon.llm.packing import pack_documents
from fundrecon.llm.quality import keep_good, quality_labels
from fundrecon.session import checkpoint_dir
from fundrecon.sources.tables import parquet_path


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject; null and empty texts are scored like any other."""
    return keep_good(docs, quality_labels(spark, folder))


def distinct_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each distinct text; all null and empty texts together keep one."""
    return drop_exact_copies(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies; texts without words are no one's copies."""
    return drop_near_copies(docs)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn to the target shares of sources, languages and topics; nulls form a source or language."""
    return mix_sources(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens; a null or empty text is its end mark alone."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("quality", good_text), ("exact copies", distinct_text), ("near copies", one_of_near_copies),
          ("mixture", mixture), ("packing", sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; returns the packed sequences' pieces."""
    base = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(parquet_path(folder, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{i}")
        docs = spark.read.parquet(f"{base}/{i}")
    return docs
