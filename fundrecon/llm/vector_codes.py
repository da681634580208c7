"""Short codes for vectors: each part of a vector becomes the index of a codebook entry.

Vectors are turned into integers and cut into equal parts. Every part position
has a codebook, which a fixed number of rounds fits to all rows (each entry
moves to the mean of the parts nearest to it). All arithmetic that decides a
result is on integers, so results do not depend on the order of the rows.

The nearest entry is found with fixed pivots. A part's distances to the pivots
of its position are computed once and stored with it. In every round they give
a lower bound on its distance to each entry; entries are tried in the order of
these bounds, and only until the bound exceeds the best exact distance.

A round brings one sum for each codebook component to the driver, whatever the
number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.session import checkpointed
from fundrecon.sources.tables import parquet_path

#: Pivots for each part position.
PIVOTS = 3
#: Largest integer component; squared distances then fit into 64 bits.
LARGEST = 1 << 26


def usable(vector: Column) -> Column:
    """Whether a vector is there, with finite components only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(False))


def as_integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` for every component."""
    scaled = np.floor(vectors.astype(np.float64) * scale)
    if len(scaled) and np.abs(scaled).max(initial=0) > LARGEST:
        raise ValueError(f"vector components beyond {LARGEST // scale} cannot be coded exactly")
    return scaled.astype(np.int64)


def choose_pivots(books: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """For each part position the first entry and those that lie farthest from the ones chosen before."""
    chosen = []
    for book in books:
        picks = [0]
        while len(picks) < min(count, len(book)):
            gaps = ((book[:, None] - book[picks][None]) ** 2).sum(axis=-1).min(axis=1)
            picks.append(int(gaps.argmax()))
        chosen.append(book[picks])
    return np.array(chosen)


def pivot_distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of rows of parts (row, position, component) to the pivots of each position."""
    return np.sqrt(((parts[:, :, None] - pivots[None]) ** 2).sum(axis=-1).astype(np.float64)).astype(np.float32)


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, books: np.ndarray, pivots: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest entry for every row and part position; ties go to the lower index."""
    index = np.zeros(parts.shape[:2], dtype=np.int64)
    distance = np.full(parts.shape[:2], np.iinfo(np.int64).max)
    rows = np.arange(len(parts))
    for place, (book, own_pivots) in enumerate(zip(books, pivots)):
        known = to_pivots[:, place].astype(np.float64)
        entries = np.sqrt(((book[:, None] - own_pivots[None]) ** 2).sum(axis=-1).astype(np.float64))
        # By the triangle inequality; the slack covers the rounding of stored distances.
        slack = 1e-6 * (known.max(axis=1, initial=0) + entries.max(initial=0))[:, None]
        least = np.maximum(np.abs(known[:, None] - entries[None]).max(axis=-1) - slack, 0) ** 2
        order = np.argsort(least, axis=1)
        best, at, open_rows = distance[:, place], index[:, place], rows
        for turn in range(len(book)):
            entry = order[open_rows, turn]
            near = least[open_rows, entry] <= best[open_rows]
            open_rows, entry = open_rows[near], entry[near]
            if not len(open_rows):
                break
            exact = ((parts[open_rows, place] - book[entry]) ** 2).sum(axis=-1)
            better = (exact < best[open_rows]) | ((exact == best[open_rows]) & (entry < at[open_rows]))
            best[open_rows[better]], at[open_rows[better]] = exact[better], entry[better]
    return index, distance


def _stored(batch: pa.RecordBatch, n_parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Integer parts and pivot distances of the rows of a prepared batch."""
    def rows(name: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(batch[name].to_pylist()), kind).reshape(batch.num_rows, n_parts, -1)

    return rows("parts", np.int32).astype(np.int64), rows("to_pivots", np.float32)


def _sums(prepared: DataFrame, books: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For every entry the sums of the components of its parts, and last the number of parts."""
    n_parts, entries, width = books.shape

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts * entries, width + 1), dtype=np.int64)
        for batch in batches:
            parts, to_pivots = _stored(batch, n_parts)
            place = (nearest_entries(parts, to_pivots, books, pivots)[0] + np.arange(n_parts) * entries).ravel()
            order = np.argsort(place, kind="stable")
            used, first = np.unique(place[order], return_index=True)
            with_count = np.concatenate([parts.reshape(-1, width), np.ones((len(place), 1), np.int64)], axis=1)
            if len(used):
                total[used] += np.add.reduceat(with_count[order], first, axis=0)
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    found = np.zeros(n_parts * entries * (width + 1), dtype=object)
    for row in (prepared.select("parts", "to_pivots").mapInArrow(apply, "place long, value long")
                .groupBy("place").agg(F.sum("value").alias("value")).collect()):
        found[row.place] = row.value
    return found.reshape(n_parts, entries, width + 1)


def vector_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 n_parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for every usable vector.

    ``code`` has two hex digits for each part, ``error`` is the squared distance
    between the integer vector and its coded form, ``label_error`` its sum over
    all rows of the same label (null is a label too). ``codebooks_sha256`` is
    the hash of all final components as decimal text joined by commas.

    The codebooks start as the parts of the ``entries`` rows with the smallest
    identifiers (of equal ones, the smaller vector first); fewer rows make
    smaller codebooks. Entries without parts stay as they are. Left out are
    null vectors, those with null or non-finite components, and those of
    another length than the first. Repeated rows count as often as they occur.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits for a part, so at most 256 entries")
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.col(label_col).alias("label")).where(usable(F.col("vector")) & (F.size("vector") > 0))
    first = rows.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(1).collect()
    if not first:
        return rows.select("vec_id", F.lit("").alias("code"), *(F.lit(0).cast("long").alias(c) for c in ("error", "label_error")),
                           F.lit("").alias("codebooks_sha256"))
    length = len(first[0].vector)
    if length % n_parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {n_parts} equal parts")
    rows = rows.where(F.size("vector") == length)
    start = rows.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    books = as_integers(np.array([r.vector for r in start]), scale).reshape(len(start), n_parts, -1).transpose(1, 0, 2)
    pivots = choose_pivots(books)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch["vector"].flatten().to_numpy(zero_copy_only=False)
            parts = as_integers(flat, scale).reshape(batch.num_rows, n_parts, -1)
            near = pivot_distances(parts, pivots)
            yield pa.record_batch([batch["vec_id"], batch["label"],
                                   pa.array([p.tobytes() for p in parts.astype(np.int32)], pa.binary()),
                                   pa.array([d.tobytes() for d in near], pa.binary())],
                                  ["vec_id", "label", "parts", "to_pivots"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    prepared = checkpointed(rows.mapInArrow(prepare, f"vec_id {kinds['vec_id']}, label {kinds['label']}, "
                                                     "parts binary, to_pivots binary"))
    for _ in range(rounds):
        sums = _sums(prepared, books, pivots)
        used = sums[..., -1] > 0
        books = books.copy()
        books[used] = (sums[used][:, :-1] // sums[used][:, -1:]).astype(np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, distance = nearest_entries(*_stored(batch, n_parts), books, pivots)
            codes = [row.tobytes().hex() for row in index.astype(np.uint8)]
            yield pa.record_batch([batch["vec_id"], batch["label"], pa.array(codes, pa.string()),
                                   pa.array(distance.sum(axis=1))], ["vec_id", "label", "code", "error"])

    coded = checkpointed(prepared.mapInArrow(
        assign, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings: eight parts, sixteen entries each, six rounds."""
    return vector_codes(spark.read.parquet(parquet_path(folder, "embeddings")))
