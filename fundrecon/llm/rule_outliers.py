"""Documents with unusual rule statistics, found by an isolation forest.

Every text is reduced to counts that quality rules look at (words, symbols,
repeated lines and word windows, capitals and so on). Random splits isolate
unusual documents after few steps: the mean path length over the trees is the
document's normality. The path length below which a document is rejected is
calibrated on labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.llm.calibration import hashed_sample
from fundrecon.llm.words import texts_of, words_by_text
from fundrecon.session import checkpointed
from fundrecon.sources.tables import parquet_path

SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\r\x0b\x0c"
_CAPITALS = bytes(range(65, 91))
_CONTINUATION = bytes(range(0x80, 0xC0))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
#: Shares of repeated lines and words, and of capitals, up to these are usual: headings, quotations and names recur.
USUAL_REPEATS, USUAL_CAPITALS = 0.3, 0.15


def _repeated_words(words: np.ndarray, size: int = 3) -> int:
    """Words that lie in a ``size``-word window found at least twice."""
    if len(words) < size + 1:
        return 0
    windows = words[size - 1:].copy()
    for k in range(1, size):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + words[size - 1 - k:len(words) - k]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    covered = np.zeros(len(words), dtype=bool)
    for at in (order[1:][same], order[:-1][same]):
        for k in range(size):
            covered[at + k] = True
    return int(covered.sum())


def _counts(text: bytes, words: np.ndarray) -> tuple[int, ...]:
    lines = [x for x in text.split(b"\n") if x.strip(_SPACE)]
    return (len(words), len(text.translate(None, _SPACE + _CONTINUATION)),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), _repeated_words(words),
            len(lines), len(text) - len(text.translate(None, _CAPITALS)))


def rule_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the counts of ``COUNTS`` for every row; a null text has none of anything."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch[1])
            rows = np.array([_counts(t, w) for t, w in zip(texts, words_by_text(texts))],
                            dtype=np.int64).reshape(-1, len(COUNTS))
            yield pa.record_batch([batch[0], *map(pa.array, rows.T.copy())], ["doc_id", *COUNTS])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        apply, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def _shares(rows: np.ndarray) -> np.ndarray:
    """Counts as shares, so that a document's length alone does not make it unusual."""
    n = dict(zip(COUNTS, rows.astype(float).T))
    words, chars = np.maximum(n["n_words"], 1), np.maximum(n["word_chars"], 1)
    return np.stack([n["n_symbols"] / words, np.maximum(n["n_capitals"] / chars, USUAL_CAPITALS), chars / words,
                     np.maximum(n["n_dup_lines"] / np.maximum(n["n_lines"], 1), USUAL_REPEATS),
                     np.maximum(n["n_repeat_words"] / words, USUAL_REPEATS)], axis=1)


def _average_path(n: np.ndarray | float) -> np.ndarray:
    """Mean depth of an unsuccessful search in a random binary tree of n rows."""
    n = np.maximum(np.asarray(n, dtype=float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1)


@dataclass
class Forest:
    """Trees as flat arrays; node i has children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray
    depth: int

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = 100, tree_rows: int = 256, seed: int = 7) -> Forest:
        rng = np.random.default_rng(seed)
        tree_rows = min(tree_rows, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(tree_rows, 2)))))
        size = 2 ** (depth + 1) - 1
        feature, path = np.zeros((trees, size), np.int64), np.zeros((trees, size))
        split = np.full((trees, size), np.inf)  # a leaf sends every row to its first child
        for t in range(trees):
            todo = [(0, 0, rows[rng.choice(len(rows), tree_rows, replace=False)])]
            while todo:
                node, level, own = todo.pop()
                spread = np.flatnonzero(np.ptp(own, axis=0)) if len(own) > 1 else []
                if level == depth or not len(spread):
                    length = level + _average_path(len(own))
                    while node < size:
                        path[t, node] = length
                        node = 2 * node + 1
                    continue
                f = rng.choice(spread)
                cut = rng.uniform(own[:, f].min(), own[:, f].max())
                feature[t, node], split[t, node] = f, cut
                right = own[:, f] > cut
                todo += [(2 * node + 1, level + 1, own[~right]), (2 * node + 2, level + 1, own[right])]
        return cls(feature, split, path, depth)

    def path_length(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row over all trees; short paths are unusual."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > split[node])
            total += path[node]
        return total / len(self.feature)


def base_failed() -> Column:
    """The fixed rules: under 50 words, or over half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def fit_forest(statistics: DataFrame, sample_rows: int = 20_000) -> Forest | None:
    """A forest fitted on ``sample_rows`` rows that pass the fixed rules, chosen by a hash of their id."""
    rows = (hashed_sample(statistics.where(~base_failed()), sample_rows, "doc_id", *COUNTS)
            .select(*COUNTS).toPandas().to_numpy())
    return Forest.fit(_shares(rows)) if len(rows) else None


def with_path_length(statistics: DataFrame, forest: Forest | None) -> DataFrame:
    """``statistics`` plus ``path_length``."""
    if forest is None:
        return statistics.withColumn("path_length", F.lit(0.0))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch[c].to_numpy() for c in COUNTS], axis=1)
            yield batch.append_column("path_length", pa.array(forest.path_length(_shares(counts))))

    return statistics.select("doc_id", *COUNTS).mapInArrow(
        apply, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", path_length double")


def calibrate(scored: DataFrame, labels: DataFrame, good_lost: float = 0.005) -> float:
    """The longest path length to reject, at which at most ``good_lost`` of the good rows are lost.

    ``labels`` has ``doc_id`` and ``good`` (boolean). Path lengths are counted in
    steps of 0.01 by Spark; without labelled rows nothing is rejected.
    """
    steps = (scored.where(~base_failed()).join(labels, "doc_id")
             .groupBy(F.floor(F.col("path_length") * 100).alias("step"))
             .agg(F.sum(F.col("good").cast("long")).alias("good"), F.count(F.lit(1)).alias("rows"))
             .toPandas().sort_values("step"))
    if not len(steps):
        return 0.0
    good = steps["good"].to_numpy(dtype=float)
    bad = steps["rows"].to_numpy(dtype=float) - good
    allowed = np.cumsum(good) <= good_lost * good.sum()
    gain = np.where(allowed, np.cumsum(bad) - np.cumsum(good), 0)
    return float((steps["step"].to_numpy()[gain.argmax()] + 1) / 100) if gain.max() > 0 else 0.0


def rule_outliers(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rule statistics and a verdict for every row of ``docs``.

    Returns ``doc_id``, the counts, ``base_failed``, ``path_length`` and
    ``kept``. ``labels`` has ``doc_id`` and ``good``. Rows without text fail the
    fixed rules; repeated rows get equal verdicts.
    """
    statistics = checkpointed(rule_statistics(docs, id_col, text_col))
    scored = with_path_length(statistics, fit_forest(statistics))
    least = calibrate(scored, labels)
    return scored.withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & (F.col("path_length") >= least))


def run_rule_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """All documents judged by their rule statistics, calibrated on the quality labels."""
    labels = spark.read.parquet(parquet_path(folder, "labels")).where(F.col("quality").isNotNull()).select(
        "doc_id", (F.col("quality") == 1).alias("good"))
    return rule_outliers(spark.read.parquet(parquet_path(folder, "documents")), labels)
