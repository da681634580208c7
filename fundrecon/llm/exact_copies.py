"""Exact duplicates of whole texts, found in compressed radix tries.

Texts are dealt to tasks by length and content hash. A task inserts the full
bytes into a Patricia trie, whose terminal nodes hold the owner (the smallest
or largest identifier) and the number of copies, so equality never rests on a
hash alone. Each task first folds the copies it reads itself, so a text that
makes up a third of the corpus crosses the network once per task, not once
per row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundrecon.llm.words import texts_of
from fundrecon.sources.tables import parquet_path

#: Bytes of distinct text that a task holds in its trie before it lets subtrees go.
TRIE_BYTES = 32 << 20
_ROWS_OUT = 512


def _common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by halving (slices compare natively)."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """A Patricia trie: edges carry byte strings, terminals carry [owner, copies]."""

    def __init__(self, pick=min):
        self.pick, self.bytes = pick, 0
        self._root: list = [{}, None]  # edges by first byte, terminal

    def insert(self, text: bytes, owner: int | None, copies: int = 1) -> None:
        node, at = self._root, 0
        while at < len(text):
            edge = node[0].get(text[at])
            if edge is None:
                leaf: list = [{}, None]
                node[0][text[at]] = [text[at:], leaf]
                self.bytes += len(text) - at
                node, at = leaf, len(text)
            elif text.startswith(edge[0], at):
                node, at = edge[1], at + len(edge[0])
            else:
                cut = _common_prefix(edge[0], text[at:at + len(edge[0])])
                middle = [{edge[0][cut]: [edge[0][cut:], edge[1]]}, None]
                node[0][text[at]] = [edge[0][:cut], middle]
                node, at = middle, at + cut
        if node[1] is None:
            node[1] = [owner, copies]
            self.bytes += 64
        else:
            have = node[1]
            have[0] = owner if have[0] is None else have[0] if owner is None else self.pick(have[0], owner)
            have[1] += copies

    def drain(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Every text with its owner and copies; subtrees are released as they are read."""
        stack = [(b"", self._root)]
        self._root, self.bytes = [{}, None], 0
        while stack:
            prefix, (edges, terminal) = stack.pop()
            if terminal is not None:
                yield prefix, terminal[0], terminal[1]
            while edges:
                _, (label, child) = edges.popitem()
                stack.append((prefix + label, child))


def _fold(pick, final: bool):
    """Arrow batches of (body, owner, copies) to one row for each distinct text.

    In the final pass rows arrive ordered by length and content hash, so that
    all copies of a text are in the trie before its subtree is let go.
    """
    def rows(items) -> pa.RecordBatch:
        bodies, owners, copies = zip(*items)
        if final:
            return pa.record_batch({"n_bytes": pa.array(map(len, bodies), pa.int64()),
                                    "text_sha256": [hashlib.sha256(b).hexdigest() for b in bodies],
                                    "keep_id": pa.array(owners, pa.int64()),
                                    "group_size": pa.array(copies, pa.int64())})
        return pa.record_batch({"body": pa.array(bodies, pa.binary()), "owner": pa.array(owners, pa.int64()),
                                "copies": pa.array(copies, pa.int64())})

    def drained(trie: Trie) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for item in trie.drain():
            held.append(item)
            size += len(item[0])
            if len(held) == _ROWS_OUT or size > (4 << 20):
                yield rows(held)
                held, size = [], 0
        if held:
            yield rows(held)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, last = Trie(pick), None
        for batch in batches:
            keys = batch["content_hash"].to_pylist() if final else [None] * batch.num_rows
            for text, owner, n, key in zip(texts_of(batch["body"]), batch["owner"].to_pylist(),
                                           batch["copies"].to_pylist(), keys):
                if trie.bytes > TRIE_BYTES and (not final or (len(text), key) != last):
                    yield from drained(trie)
                trie.insert(text, owner, n)
                last = (len(text), key)
        yield from drained(trie)

    return apply


def text_owners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "largest") -> DataFrame:
    """One row per distinct text: ``n_bytes, text_sha256, keep_id, group_size``.

    ``keep_id`` is the largest (or smallest) identifier with that text; null
    only if no copy has an identifier. A null text counts as the empty text.
    """
    pick = {"largest": max, "smallest": min}[keep]
    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"),
                       F.col(id_col).cast("long").alias("owner"), F.lit(1).cast("long").alias("copies"))
    folded = (rows.mapInArrow(_fold(pick, final=False), "body binary, owner long, copies long")
              .withColumn("content_hash", F.xxhash64("body")).withColumn("n_bytes", F.length("body")))
    return (folded.repartition("n_bytes", "content_hash").sortWithinPartitions("n_bytes", "content_hash")
            .mapInArrow(_fold(pick, final=True),
                        "n_bytes long, text_sha256 string, keep_id long, group_size long"))


def _sha256(text_col: str):
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 keep: str = "largest") -> DataFrame:
    """Every row's group of equal texts: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Rows without an identifier are kept only where no copy has one. Rows that
    repeat the owner's identifier as well as its text are the same document
    and are all marked kept; ``drop_exact_copies`` leaves one of them.
    """
    owners = text_owners(docs, id_col, text_col, keep)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), _sha256(text_col).alias("text_sha256"))
    return rows.join(owners.drop("n_bytes"), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "largest") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns kept."""
    owners = text_owners(docs, id_col, text_col, keep).select("keep_id", F.col("text_sha256").alias("keep_sha256"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("own_id"), _sha256(text_col).alias("own_sha256"))
    # Joined by identifier, not by text: each owner meets its own row only, however many copies a text has.
    once = Window.partitionBy("keep_id", "keep_sha256").orderBy(F.lit(0))
    return (rows.join(owners, F.col("own_id").eqNullSafe(F.col("keep_id")) & (F.col("own_sha256") == F.col("keep_sha256")))
            .withColumn("copy", F.row_number().over(once)).where("copy = 1").select("row.*"))


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents; of equal texts the largest identifier stays."""
    return exact_copies(spark.read.parquet(parquet_path(folder, "documents")))
