"""Near-duplicate documents: banded MinHash candidates, verified sequentially.

Documents are sets of word shingles. Equal sets form classes, and only one
member of a class is compared. Classes that agree on a whole band of MinHash
values share a bucket. Inside a bucket signatures are compared batch by batch:
a pair is given up as soon as the posterior probability that its similarity
reaches the threshold falls below the chosen miss probability. Survivors are
verified on their full shingle sets.

A bucket of many copies of one text is not expanded into pairs. A first round
compares the rows of a few bands within blocks of bounded size, which joins
most of such a group. Later only buckets that still hold different groups are
looked at, and only rows of different groups are compared there, again in
blocks that are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.llm.components import components
from fundrecon.llm.words import mix, shingle_set, texts_of, words_by_text
from fundrecon.session import checkpointed
from fundrecon.sources.tables import parquet_path

#: Bands and MinHash values in a band. Two sets of similarity 0.75 share no bucket with probability 5e-6.
BANDS, BAND_ROWS = 32, 4
#: Signature values that are compared before each look at the posterior.
BATCH = 32
#: Bands of the first round, and rows of a bucket that are compared with each other in one piece.
FIRST_BANDS, BLOCK_ROWS = 4, 256

_FACTORS = np.random.default_rng(75).integers(0, 2**32, (BANDS * BAND_ROWS, 2), dtype=np.uint64).astype(np.uint32) | 1


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a shingle set."""
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(shingles), 2048):
        values = low[None, at:at + 2048] * _FACTORS[:, :1] + high[None, at:at + 2048] * _FACTORS[:, 1:]
        least = np.minimum(least, values.min(axis=1))
    return least


def _band_keys(values: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in values.reshape(BANDS, BAND_ROWS).T.astype(np.uint64):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def least_agreements(threshold: float, miss: float, batch: int = BATCH) -> list[int]:
    """For each number of batches, the fewest agreeing values that keep a pair in play.

    With a uniform prior the similarity of a pair with m agreements among n
    values has a Beta(m + 1, n - m + 1) posterior; its upper tail at the
    threshold is a binomial sum.
    """
    bounds = []
    for n in range(batch, BANDS * BAND_ROWS + 1, batch):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail = sum(comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))
        bounds.append(m)
    return bounds


def _is_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def links_in_cell(groups: list[int], signatures: np.ndarray, sets: list[np.ndarray], bounds: list[int],
                  percent: int) -> list[tuple[int, int]]:
    """Links that join the rows of a cell as far as any pair of them is similar.

    ``groups`` names the group each row belongs to already; rows of one group
    are not compared. One link between two groups is enough.
    """
    root = {g: g for g in groups}

    def find(g: int) -> int:
        while root[g] != g:
            root[g] = root[root[g]]
            g = root[g]
        return g

    links = []
    for i in range(1, len(groups)):
        others = np.array([j for j in range(i) if find(groups[j]) != find(groups[i])], dtype=np.int64)
        agreed = np.zeros(len(others), dtype=np.int64)
        for step, bound in enumerate(bounds):
            part = slice(step * BATCH, (step + 1) * BATCH)
            agreed += (signatures[others, part] == signatures[i, part]).sum(axis=1)
            others, agreed = others[agreed >= bound], agreed[agreed >= bound]
            if not len(others):
                break
        for j in others[np.argsort(-agreed, kind="stable")]:
            a, b = find(groups[i]), find(groups[j])
            if a != b and _is_similar(sets[i], sets[j], percent):
                root[max(a, b)] = min(a, b)
                links.append((groups[i], groups[j]))
    return links


def shingle_summaries(docs: DataFrame, size: int = 5) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, bands``: the size of a row's shingle set, two hashes of it, its buckets."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, first, second, bands = [], [], [], []
            for words in words_by_text(texts_of(batch[1]), fold_case=True):
                own = shingle_set(words, size)
                counts.append(len(own))
                first.append(int(own.sum(dtype=np.uint64).view(np.int64)))
                second.append(int(mix(own).sum(dtype=np.uint64).view(np.int64)))
                bands.append(_band_keys(signature(own)) if len(own) else None)
            yield pa.record_batch([batch[0], pa.array(counts, pa.int64()), pa.array(first, pa.int64()),
                                   pa.array(second, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                                  ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        apply, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _shingles(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, signature, shingles`` as bytes."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(w, size) for w in words_by_text(texts_of(batch[1]), fold_case=True)]
            yield pa.record_batch([batch[0], pa.array([signature(s).tobytes() for s in sets], pa.binary()),
                                   pa.array([s.tobytes() for s in sets], pa.binary())],
                                  ["doc_id", "signature", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, signature binary, shingles binary")


def _links(cells: DataFrame, bounds: list[int], percent: int) -> DataFrame:
    """Links found in the cells: rows of ``bucket, low, high, grp, signature, shingles``."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, groups, signatures, sets = None, [], [], []

        def found() -> pa.RecordBatch:
            pairs = links_in_cell(groups, np.frombuffer(b"".join(signatures), np.uint32).reshape(len(groups), -1),
                                  sets, bounds, percent) if len(groups) > 1 else []
            return pa.record_batch([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            keys = zip(*(batch[c].to_pylist() for c in ("bucket", "low", "high")))
            for key, group, own, shingles in zip(keys, batch["grp"].to_pylist(), batch["signature"].to_pylist(),
                                                 batch["shingles"].to_pylist()):
                if key != last:
                    yield found()
                    last, groups, signatures, sets = key, [], [], []
                groups.append(group)
                signatures.append(own)
                sets.append(np.frombuffer(shingles, np.uint64))
        yield found()

    key = ["bucket", "low", "high"]
    return cells.repartition(*key).sortWithinPartitions(*key).mapInArrow(apply, "a long, b long")


def _first_cells(rows: DataFrame, block_rows: int) -> DataFrame:
    """Every bucket's rows dealt to blocks of about ``block_rows``, each compared on its own."""
    sizes = rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id", "bucket"), F.col("blocks"))
    return rows.join(sizes, "bucket").select("bucket", block.alias("low"), block.alias("high"), "doc_id",
                                             F.col("doc_id").alias("grp"))


def _mixed_cells(rows: DataFrame, block_rows: int) -> DataFrame:
    """Cells that bring rows of different groups together, for buckets that hold several groups.

    The rows of a bucket's largest group and all its other rows are cut into
    blocks. A cell is a pair of blocks, of which one at most belongs to the
    largest group, so that group is never compared with itself.
    """
    parts = rows.groupBy("bucket", "grp").agg(F.count(F.lit(1)).alias("n"))
    sizes = (parts.groupBy("bucket").agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("rows"),
                                         F.max(F.struct("n", "grp")).alias("top"))
             .where("groups > 1")
             .select("bucket", F.col("top.grp").alias("top"), F.ceil(F.col("top.n") / block_rows).alias("core"),
                     F.ceil((F.col("rows") - F.col("top.n")) / block_rows).alias("rest")))
    mixed = F.xxhash64("doc_id", "bucket")
    placed = rows.join(sizes, "bucket").withColumn(
        "own", F.when(F.col("grp") == F.col("top"), F.pmod(mixed, F.col("core")))
        .otherwise(F.col("core") + F.pmod(mixed, F.col("rest"))))
    others = F.sequence(F.when(F.col("own") < F.col("core"), F.col("core")).otherwise(F.lit(0).cast("long")),
                        F.col("core") + F.col("rest") - 1)
    return (placed.withColumn("other", F.explode(others)).where("other <> own")
            .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                    "doc_id", "grp"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, size: int = 5,
                miss: float = 1e-4, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least ``percent``.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row;
    ``component_id`` is the smallest identifier reachable over links. Texts
    without words are linked with nothing. Rows that repeat an identifier are
    one document. Rows without one are kept unless a document with an
    identifier has the same shingles.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    summaries = checkpointed(shingle_summaries(docs, size))
    equal = ["n_shingles", "set_a", "set_b"]
    classes = checkpointed(summaries.where("n_shingles > 0").groupBy(*equal)
                           .agg(F.min("doc_id").alias("member"), F.first("bands").alias("bands"))
                           .where("member is not null"))
    placed = classes.select(F.col("member").alias("doc_id"), F.posexplode("bands").alias("band", "bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    rows = checkpointed(placed.join(shared, "bucket"))
    sets = checkpointed(_shingles(docs.join(rows.select("doc_id").distinct(), "doc_id", "left_semi"), size))
    bounds = least_agreements(percent / 100, miss)

    def linked(cells: DataFrame) -> DataFrame:
        return components(_links(cells.join(sets, "doc_id"), bounds, percent))

    first = linked(_first_cells(rows.where(F.col("band") < FIRST_BANDS), block_rows))
    grouped = rows.join(first.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("grp"))
    second = linked(_mixed_cells(grouped, block_rows))
    groups = (classes.select(*equal, "member")
              .join(first.select(F.col("node").alias("member"), F.col("component").alias("one")), "member", "left")
              .withColumn("one", F.coalesce("one", "member"))
              .join(second.select(F.col("node").alias("one"), F.col("component").alias("two")), "one", "left")
              .select(*equal, F.coalesce("two", "one").alias("component_id")))
    component = F.coalesce("component_id", "doc_id")
    return summaries.join(groups, equal, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) without all but the first document of each group."""
    kept = near_copies(docs, **options).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(kept, F.col("row.doc_id").cast("long").eqNullSafe(F.col("kept_id")), "left_semi").select("row.*")


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents: five-word shingles, similarity 0.75 or more."""
    return near_copies(spark.read.parquet(parquet_path(folder, "documents")))
