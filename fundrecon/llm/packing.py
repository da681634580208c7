"""Packing of tokenised documents into training sequences of a fixed length.

Each task reads its documents in order and keeps a fixed number of open
windows. A document goes to the fullest window that still has room for it. If
none has, the fullest window is completed with the document's first tokens and
emitted, and the rest of the document is placed in the same way. At the end a
task merges its open windows into full ones; what then remains is emitted in
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.llm.words import hash_words, slices_of, texts_of
from fundrecon.sources.tables import parquet_path

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
#: Pre-tokens of the byte-level vocabulary.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space beyond ASCII in UTF-8, which can join ASCII white space in one pre-token.
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
#: Words whose ids a task remembers.
_WORDS_HELD = 1_000_000


class Encoder:
    """Token ids of texts under a byte-level BPE vocabulary file.

    Tokens never cross the single spaces or line breaks between words, so each
    distinct word is encoded once and remembered by its hash; the memory is
    emptied when it holds ``_WORDS_HELD`` words. Texts with other white space
    are encoded as a whole.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            vocab = json.load(f)["model"]["vocab"]
        # Printable bytes stand for themselves in the file, the others for code points from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = (b for b in range(256) if b not in set(plain))
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items()}
        self._encode = tiktoken.Encoding("corpus", pat_str=PRE_TOKENS, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        self._newline = self._encode("\n")[0]
        self._forget()

    def _forget(self) -> None:
        """Known word hashes in order, and where their ids lie in the pool."""
        self._keys, self._at = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._length, self._pool = np.empty(0, np.int64), np.empty(0, np.uint32)

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        """Encode new words in one call: a line break between two words is a token of its own."""
        ids = np.array(self._encode(b"\n".join([*words, b""]).decode()), dtype=np.uint32)
        ends = np.flatnonzero(ids == self._newline)
        starts = np.concatenate(([0], ends[:-1] + 1))
        where = np.searchsorted(self._keys, keys)
        self._at = np.insert(self._at, where, starts + len(self._pool))
        self._length = np.insert(self._length, where, ends - starts)
        self._keys = np.insert(self._keys, where, keys)
        self._pool = np.concatenate((self._pool, ids))

    def _slice(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        whole = {i for i, t in enumerate(texts) if _WIDE_SPACE.search(t)}
        joined = b"\n".join(texts)
        if whole:
            # Their words would not stand apart when learned; the same number of line breaks keeps the offsets.
            joined = b"\n".join(b"\n" * len(t) if i in whole else t for i, t in enumerate(texts))
        data = np.frombuffer(joined, dtype=np.uint8)
        hashes, starts, ends = hash_words(joined)
        stops = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
        cuts = np.concatenate(([0], np.searchsorted(starts, stops)))
        # A word with the space before it is another unit than the word alone.
        spaced = np.zeros(len(starts), dtype=bool)
        spaced[1:] = data[starts[1:] - 1] == 0x20
        broken = np.ones(len(starts), dtype=bool)
        broken[cuts[:-1][cuts[:-1] < len(starts)]] = False
        broken &= ~spaced
        odd_gap = np.concatenate(([False], starts[1:] - ends[:-1] != 1)) if len(starts) else spaced
        other = odd_gap | (broken & (data[starts - 1] != 0x0A)) if len(starts) else odd_gap
        odd = np.zeros(len(texts), dtype=bool)
        odd[np.searchsorted(stops, starts[other], side="right")] = True

        units, first, place = np.unique(hashes ^ (spaced * np.uint64(0x5851F42D4C957F2D)),
                                        return_index=True, return_inverse=True)
        if len(self._keys) > _WORDS_HELD:
            self._forget()
        near = np.minimum(np.searchsorted(self._keys, units), max(len(self._keys) - 1, 0))
        new = self._keys[near] != units if len(self._keys) else np.ones(len(units), dtype=bool)
        if new.any():
            self._learn(units[new], [joined[a - s:b] for a, b, s in zip(
                starts[first[new]].tolist(), ends[first[new]].tolist(), spaced[first[new]].tolist())])
        known = np.searchsorted(self._keys, units)[place]
        # Lay the ids of all words end to end, with a line break's token where one stands before the word.
        length = self._length[known]
        until = np.cumsum(length + broken)
        ids = np.full(int(until[-1]) if len(until) else 0, self._newline, dtype=np.uint32)
        within = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
        ids[np.repeat(until - length, length) + within] = self._pool[np.repeat(self._at[known], length) + within]
        bounds = np.concatenate(([0], until))[cuts]
        for i, text in enumerate(texts):
            words = cuts[i + 1] - cuts[i]
            edges = len(text) and (not words or starts[cuts[i]] != stops[i] - len(text) - 1
                                   or ends[cuts[i + 1] - 1] != stops[i] - 1)
            if odd[i] or edges:
                yield np.array(self._encode(text.decode()), dtype=np.uint32)
            else:
                yield ids[bounds[i]:bounds[i + 1]]

    def ids(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        for at, end in slices_of(texts):
            yield from self._slice(texts[at:end])


class Packer:
    """Bounded-space online packing of (document, ids) into sequences."""

    def __init__(self, capacity: int, windows: int, first_sequence: int):
        self.capacity, self.windows, self.next = capacity, windows, first_sequence
        self.open: list[list] = []  # [tokens, pieces]; a piece is (doc, start, ids, doc tokens)

    def _emit(self, pieces: list) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, self.next, offset
            offset += len(ids)
        self.next += 1

    def add(self, doc: int | None, ids: np.ndarray) -> Iterator[tuple]:
        start, total = 0, len(ids)
        while total - start >= self.capacity:
            yield from self._emit([(doc, start, ids[start:start + self.capacity], total)])
            start += self.capacity
        while start < total:
            need = total - start
            fits = [w for w in self.open if self.capacity - w[0] >= need]
            if fits or len(self.open) < self.windows:
                if fits:
                    window = max(fits, key=lambda w: w[0])
                else:
                    self.open.append(window := [0, []])
                part = need
            else:
                window = max(self.open, key=lambda w: w[0])
                part = self.capacity - window[0]
            window[1].append((doc, start, ids[start:start + part], total))
            window[0] += part
            start += part
            if window[0] == self.capacity:
                self.open = [w for w in self.open if w is not window]
                yield from self._emit(window[1])

    def finish(self) -> Iterator[tuple]:
        """Merge the open windows; the last tokens go to sequences of power-of-two lengths."""
        pieces = [p for w in sorted(self.open, key=lambda w: -w[0]) for p in w[1]]
        left, self.open = sum(len(p[2]) for p in pieces), []
        while left:
            size = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            taken, room = [], size
            while room:
                doc, start, ids, total = pieces.pop(0)
                taken.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    pieces.insert(0, (doc, start + room, ids[room:], total))
                room -= len(taken[-1][2])
            yield from self._emit(taken)
            left -= size


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 1, windows: int = 16) -> DataFrame:
    """The pieces of all documents: which tokens lie where in which sequence.

    ``vocabulary`` is the path of a byte-level BPE tokenizer file that every
    executor can read. Each document's ids end with ``end_id``; a null or
    empty text is that id alone. Repeated rows are packed as often as they
    occur. ``ids_crc32`` covers the piece's ids as little-endian 32-bit values.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        packer = Packer(capacity, windows, TaskContext.get().partitionId() << 40)
        names = [f.split()[0] for f in SCHEMA.split(", ")]

        def table(rows: list) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names)

        rows: list[tuple] = []
        for batch in batches:
            for doc, ids in zip(batch[0].to_pylist(), encoder.ids(texts_of(batch[1]))):
                rows.extend(packer.add(doc, np.append(ids, np.uint32(end_id))))
            if rows:
                yield table(rows)
                rows = []
        if rows := list(packer.finish()):
            yield table(rows)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, SCHEMA)


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens of the 50k byte-level vocabulary."""
    return pack_documents(spark.read.parquet(parquet_path(folder, "documents")),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
