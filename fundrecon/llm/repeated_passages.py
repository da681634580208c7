"""Removal of long passages that occur more than once in a corpus, to the byte.

A passage is any string of ``length`` bytes that also starts somewhere else.
Every window of that length is assigned to one anchor: the short byte string
inside it whose hash is smallest. Equal windows have equal anchors at equal
offsets, so only windows around repeated anchors have to be compared.

1. Anchors are counted over the corpus; each task adds up its own first.
   Repeated ones, and those of them that stand in different text, are marked
   in two bitmaps of fixed size.
2. The run of windows of each marked anchor is listed with a hash of all its
   text. A run found twice is repeated as a whole, which settles copies.
3. Different runs around one anchor meet once each, and their windows are
   compared one offset at a time. This finds the exact ends of passages.
   Around an anchor that is very common, windows instead of runs are dealt to
   the tasks, so that no task has to hold all of its surroundings.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundrecon.llm.words import mix, running_sums, slices_of, span_hashes, texts_of
from fundrecon.session import checkpoint_dir
from fundrecon.sources.tables import parquet_path

#: Bytes of an anchor, and the bitmap's size as a power of two. A full bitmap costs time, not correctness.
ANCHOR_BYTES, BITMAP_BITS = 128, 27
#: Occurrences of an anchor up to which its runs are compared in one task.
GROUP_RUNS = 16_384
#: Bits that hold a position while the smallest hash is looked for.
_PLACE = np.uint64((1 << 28) - 1)


def _runs(data: np.ndarray, stops: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, run hash, first window, number of windows and anchor offset of every run in joined texts."""
    none = np.empty(0, np.uint64), np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3
    if len(data) < length:
        return none
    sums, wide = running_sums(data), length - ANCHOR_BYTES + 1
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = span_hashes(sums, at, at + ANCHOR_BYTES)
    # Smallest hash in every window: minima to the end and from the start of blocks, two of which cover a window.
    ranked = np.full(-(-len(at) // wide) * wide, 2**64 - 1, dtype=np.uint64)
    ranked[:len(at)] = (hashes & ~_PLACE) | at.astype(np.uint64)
    blocks = ranked.reshape(-1, wide)
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    n = len(data) - length + 1
    anchor = (np.minimum(onward[:n], upto[wide - 1:wide - 1 + n]) & _PLACE).astype(np.int64)
    # A window must end in the text it starts in.
    inside = np.ones(n, dtype=bool)
    for stop in stops:
        inside[max(stop - length + 1, 0):stop] = False
    first = np.flatnonzero(inside & np.concatenate(([True], (anchor[1:] != anchor[:-1]) | ~inside[:-1])))
    if not len(first):
        return none
    last = np.flatnonzero(inside & np.concatenate(((anchor[1:] != anchor[:-1]) | ~inside[1:], [True])))
    size, offset = last - first + 1, anchor[first] - first
    whole = mix(span_hashes(sums, first, last + length) + (offset * 1024 + size).astype(np.uint64))
    return hashes[anchor[first]], whole, first, size, offset


def _anchor_counts(docs: DataFrame, length: int) -> DataFrame:
    """``anchor, n, low, high``: occurrences of every anchor, and the extremes of its runs' hashes."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch["text"])
            found = [(np.empty(0, np.uint64),) * 2]
            for a, b in slices_of(texts):
                stops = np.cumsum([len(t) for t in texts[a:b]])
                found.append(_runs(np.frombuffer(b"".join(texts[a:b]), np.uint8), stops, length)[:2])
            anchors, runs = map(np.concatenate, zip(*found))
            order = np.lexsort((runs.view(np.int64), anchors))
            anchors, runs = anchors[order].view(np.int64), runs[order].view(np.int64)
            first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1]))[:len(anchors)])
            last = np.concatenate((first[1:], [len(anchors)]))[:len(first)] - 1
            yield pa.record_batch([pa.array(anchors[first]), pa.array(last - first + 1), pa.array(runs[first]),
                                   pa.array(runs[last])], ["anchor", "n", "low", "high"])

    return docs.select("text").mapInArrow(apply, "anchor long, n long, low long, high long").groupBy("anchor").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))


def _bitmaps(anchors: DataFrame, group_runs: int) -> np.ndarray:
    """Bitmaps of the repeated anchors, of those with different runs, and of those with over ``group_runs`` runs.

    They are gathered as 64-bit words, of which there are at most
    ``2 ** (BITMAP_BITS - 6)``.
    """
    top = F.shiftrightunsigned("anchor", 64 - BITMAP_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(anchor, {64 - BITMAP_BITS}) & 63 as int))")
    words = (anchors.where("n > 1").groupBy(F.shiftright(top, 6).cast("int").alias("place"))
             .agg(F.bit_or(bit).alias("repeated"),
                  F.coalesce(F.bit_or(F.when(F.col("low") != F.col("high"), bit)), F.lit(0)).alias("different"),
                  F.coalesce(F.bit_or(F.when(F.col("n") > group_runs, bit)), F.lit(0)).alias("common"))
             .toPandas())
    bitmaps = np.zeros((3, 1 << (BITMAP_BITS - 6)), dtype=np.uint64)
    for bitmap, column in zip(bitmaps, ("repeated", "different", "common")):
        bitmap[words["place"].to_numpy(dtype=np.int64)] = words[column].to_numpy(dtype=np.int64).view(np.uint64)
    return bitmaps


def _marked_runs(docs: DataFrame, bitmaps, length: int) -> DataFrame:
    """Runs around repeated anchors, with their text where runs differ; a task gives equal text only once."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (repeated, different, common), seen = bitmaps.value, set()
        for batch in batches:
            texts, ids, keys = texts_of(batch["text"]), batch["doc_id"].to_pylist(), batch["text_key"].to_pylist()
            for a, b in slices_of(texts):
                joined = b"".join(texts[a:b])
                stops = np.cumsum([len(t) for t in texts[a:b]])
                anchor, run, first, size, offset = _runs(np.frombuffer(joined, np.uint8), stops, length)
                bit = anchor >> np.uint64(64 - BITMAP_BITS)
                place, shift = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
                kept = np.flatnonzero((repeated[place] >> shift) & np.uint64(1))
                differs, many = (((b[place] >> shift) & np.uint64(1))[kept] for b in (different, common))
                doc = np.searchsorted(stops, first[kept], side="right")
                start = first[kept] - np.concatenate(([0], stops))[doc]
                spans = []
                for r, f, n, d in zip(run[kept].tolist(), first[kept].tolist(), size[kept].tolist(), differs.tolist()):
                    spans.append(joined[f:f + n + length - 1] if d and r not in seen else None)
                    seen.add(r)
                if len(seen) > 2_000_000:
                    seen.clear()
                yield pa.record_batch(
                    [pa.array([ids[a + d] for d in doc], pa.int64()), pa.array([keys[a + d] for d in doc], pa.int64()),
                     pa.array(start), pa.array(size[kept]), pa.array(offset[kept]),
                     pa.array(anchor[kept].view(np.int64)), pa.array(run[kept].view(np.int64)),
                     pa.array(many == 1), pa.array(spans, pa.binary())],
                    ["doc_id", "text_key", "start", "size", "offset", "anchor", "run", "common", "span"])

    return docs.mapInArrow(apply, "doc_id long, text_key long, start long, size long, offset long, "
                                  "anchor long, run long, common boolean, span binary")


def _window_hashes(offset: int, size: int, span: bytes, length: int) -> np.ndarray:
    """Hashes of a run's windows; equal ones have the same text and the anchor at the same place."""
    at = np.arange(size)
    return span_hashes(running_sums(np.frombuffer(span, np.uint8)), at, at + length) ^ mix((offset - at).astype(np.uint64))


def _repeated_windows(runs: DataFrame, length: int) -> DataFrame:
    """``anchor, run, low, high``: windows of a run that also occur in another run around the same anchor."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, group = None, {}

        def found() -> pa.RecordBatch:
            rows = []
            if len(group) > 1:
                own = [_window_hashes(*run, length) for run in group.values()]
                _, place, counts = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
                again, at = counts[place] > 1, 0
                for run, hashes in zip(group, own):
                    flags = np.concatenate(([False], again[at:at + len(hashes)], [False]))
                    edges = np.flatnonzero(flags[1:] != flags[:-1]).tolist()
                    rows += [(last, run, a, b) for a, b in zip(edges[::2], edges[1::2])]
                    at += len(hashes)
            return pa.record_batch([pa.array([r[k] for r in rows], pa.int64()) for k in range(4)],
                                   ["anchor", "run", "low", "high"])

        for batch in batches:
            for anchor, run, offset, size, span in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != last:
                    yield found()
                    last, group = anchor, {}
                group.setdefault(run, (offset, size, span))
        yield found()

    return (runs.where("span is not null and not common").select("anchor", "run", "offset", "size", "span")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(apply, "anchor long, run long, low long, high long"))


def _common_windows(runs: DataFrame, length: int) -> DataFrame:
    """The same as ``_repeated_windows`` for very common anchors, whose windows are spread by their own hash."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(i, 512) for batch in batches for i in range(0, batch.num_rows, 512)):
            sizes = part["size"].to_numpy()
            hashes = [_window_hashes(*run, length) for run in zip(*(part[c].to_pylist() for c in ("offset", "size", "span")))]
            yield pa.record_batch([pa.array(np.repeat(part["anchor"].to_numpy(), sizes)),
                                   pa.array(np.repeat(part["run"].to_numpy(), sizes)),
                                   pa.array(np.concatenate([np.arange(n) for n in sizes])),
                                   pa.array(np.concatenate(hashes).view(np.int64))], ["anchor", "run", "at", "window"])

    windows = (runs.where("span is not null and common").select("anchor", "run", "offset", "size", "span")
               .mapInArrow(apply, "anchor long, run long, at long, window long"))
    again = (windows.groupBy("anchor", "window").agg(F.min("run").alias("one"), F.max("run").alias("other"))
             .where("one <> other").select("anchor", "window"))
    # Neighbouring windows make one range: their places and their ranks grow alike.
    rank = F.dense_rank().over(Window.partitionBy("anchor", "run").orderBy("at"))
    return (windows.join(again, ["anchor", "window"]).withColumn("range", F.col("at") - rank)
            .groupBy("anchor", "run", "range").agg(F.min("at").alias("low"), (F.max("at") + 1).alias("high"))
            .drop("range"))


def _cut(length: int):
    """Texts with their repeated windows to what is left of them."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, windows in zip(batch["doc_id"].to_pylist(), texts_of(batch["text"]),
                                          batch["windows"].to_pylist()):
                kept, at, spans, removed = [], 0, 0, 0
                end = -1
                for low, high in sorted((w["low"], w["high"]) for w in windows or ()):
                    if low > end:
                        kept.append(text[max(at, 0):low])
                        spans += 1
                        end = low
                    removed += max(high + length - 1 - end, 0)
                    end = at = max(end, high + length - 1)
                kept.append(text[at:])
                rows.append((doc, len(text), removed, spans, b"".join(kept)))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))] if rows else
                [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return apply


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                    group_runs: int = GROUP_RUNS) -> DataFrame:
    """Every row's text without the bytes of repeated passages.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` (``kept`` as bytes,
    since a cut may divide a character). All copies of a passage go, the first
    included. A null text is empty. Repeated rows are copies of each other.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    bitmaps = spark.sparkContext.broadcast(_bitmaps(_anchor_counts(docs, length), group_runs))
    path = f"{checkpoint_dir(spark).rstrip('/')}/runs-{uuid.uuid4().hex}"
    _marked_runs(keyed, bitmaps, length).write.parquet(path)
    runs = spark.read.parquet(path)
    key = ["anchor", "run"]
    # Runs found twice are repeated from their first to their last window.
    whole = (runs.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("high")).where("n > 1")
             .select(*key, F.lit(0).cast("long").alias("low"), "high"))
    windows = (runs.select("doc_id", "text_key", "start", *key).join(
        whole.unionByName(_repeated_windows(runs, length)).unionByName(_common_windows(runs, length)), key)
        .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct(
            (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))).alias("windows"))
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "windows"))
    joined = keyed.join(windows, keyed["doc_id"].eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    return joined.select("doc_id", "text", "windows").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of 400 bytes that occur twice.

    What is left comes with its SHA-256. In the text, bytes of a character that
    a cut divided are shown by the replacement character.
    """
    cut = without_repeats(spark.read.parquet(parquet_path(folder, "documents")))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
