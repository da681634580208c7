"""Text quality from compression with dictionaries of good and of bad text.

Two Zstandard dictionaries are built from labelled texts. A text that a
dictionary shortens more resembles that dictionary's class, so the difference
between the two compressed sizes, as a share of their sum, is the evidence.
It is taken twice: from the text itself, and from its shape (letters, capitals
and digits each reduced to one character), which shows layout and symbol junk
in any language. A logistic curve fitted on other labelled rows turns the
evidence into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.llm.calibration import Logistic, fold, for_the_curve, labelled_sample
from fundrecon.llm.words import texts_of
from fundrecon.sources.tables import parquet_path

#: Labelled rows of each class that the classifier is fitted on, and bytes of the pieces that dictionaries learn from.
ROWS_PER_CLASS, SAMPLE_BYTES = 2500, 8000
DICTIONARY_BYTES = 64 << 10

_SHAPE = bytes(ord("a") if 97 <= b <= 122 or b >= 128 else ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57
               else b for b in range(256))


def _views(text: bytes) -> tuple[bytes, bytes]:
    return text, text.translate(_SHAPE)


class CompressionEvidence:
    """Compressed sizes of texts under dictionaries of class 0 and class 1."""

    def __init__(self, dictionaries: list[tuple[bytes, bytes]]):
        self.dictionaries = dictionaries  # for each view of a text: (bad, good)

    @classmethod
    def fit(cls, texts: list[bytes], labels: np.ndarray) -> CompressionEvidence:
        views = list(zip(*map(_views, texts)))
        return cls([tuple(cls._dictionary([t[at:at + SAMPLE_BYTES] for t, y in zip(view, labels) if y == c
                                           for at in range(0, max(len(t), 1), SAMPLE_BYTES)])
                          for c in (0, 1)) for view in views] if texts else [(b"", b"")] * 2)

    @staticmethod
    def _dictionary(samples: list[bytes]) -> bytes:
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3).as_bytes()
        except zstandard.ZstdError:
            # Too little text for training: the text itself serves as the dictionary.
            return b"".join(samples)[-DICTIONARY_BYTES:]

    def compressors(self) -> list[tuple[zstandard.ZstdCompressor, ...]]:
        return [tuple(zstandard.ZstdCompressor(level=1, write_content_size=False, write_dict_id=False,
                                               dict_data=zstandard.ZstdCompressionDict(d) if len(d) >= 8 else None)
                      for d in pair) for pair in self.dictionaries]

    def features(self, texts: list[bytes]) -> np.ndarray:
        """For both views: the normalised size difference, and the mean size as a share of the text's."""
        pairs, rows = self.compressors(), []
        for text in texts:
            row = []
            for view, (bad, good) in zip(_views(text), pairs):
                b, g = len(bad.compress(view)), len(good.compress(view))
                row += [(b - g) / (b + g), (b + g) / 2 / (len(view) + 20)]
            rows.append(row)
        return np.array(rows, dtype=float).reshape(-1, 4)


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS
                ) -> tuple[CompressionEvidence, Logistic]:
    """Dictionaries from three quarters of a bounded labelled sample, the curve from the rest.

    ``docs``: ``doc_id, text``. ``labels``: ``doc_id, label`` (1 for good text).
    """
    sample = F.broadcast(labelled_sample(labels, rows_per_class))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(sample, "doc_id").toPandas()
    rows = rows.sort_values(["doc_id", "label"], ignore_index=True)
    texts = [(t or "").encode() for t in rows["text"]]
    y, held = rows["label"].to_numpy(), for_the_curve(rows["doc_id"])
    evidence = CompressionEvidence.fit([t for t, h in zip(texts, held) if not h], y[~held])
    return evidence, Logistic.fit(evidence.features([t for t, h in zip(texts, held) if h]), y[held])


def score_quality(docs: DataFrame, evidence: CompressionEvidence, curve: Logistic) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row; null texts count as empty."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch[0], pa.array(curve.score(evidence.features(texts_of(batch[1]))))],
                                  ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(apply, "doc_id long, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, held_fold: int = 0,
                   threshold: float = 0.3) -> DataFrame:
    """Every document's ``doc_id, held_out, score, predicted``, learned without the held-out fold."""
    learn = labels.where(fold("doc_id", folds) != held_fold)
    return score_quality(docs, *fit_quality(docs, learn)).select(
        "doc_id", (fold("doc_id", folds) == held_fold).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(parquet_path(folder, "labels")).select("doc_id", F.col("quality").alias("label"))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from the labels outside one fold of five."""
    return quality_scores(spark.read.parquet(parquet_path(folder, "documents")), quality_labels(spark, folder))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    evidence, curve = fit_quality(docs, labels)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(curve.score(evidence.features(texts_of(batch["text"]))) >= threshold))

    return docs.mapInArrow(apply, docs.schema)
