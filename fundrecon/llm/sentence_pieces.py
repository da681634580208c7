"""Encoding of texts into sentence pieces and back, with each piece's place in the original text.

A text is normalised by the vocabulary's character map: at every place the
longest rule that fits is applied, and for each byte that results the byte of
the original it came from is recorded. White space is treated as the
vocabulary asks. Pieces cover the normalised text without gaps, so the record
gives the original bytes of every piece.

No piece spans the start of a word, so each distinct word of a batch is split
into pieces once. The merges within a word are the vocabulary library's own.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.llm.words import slices_of, texts_of
from fundrecon.sources.tables import parquet_path

#: The character that stands for a space in pieces.
SPACE = "▁"
#: Characters of distinct words that a task remembers.
_HELD = 1 << 24
_SCHEMA = "doc_id long, ids array<int>, starts array<int>, ends array<int>, decoded string"

# Each byte that is no part of a character is shown by its own replacement character.
codecs.register_error("one-for-each-byte", lambda e: ("�", e.start + 1))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of the fields of a serialised message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte, at = message[at], at + 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = number() if kind == 2 else {1: 8, 5: 4}[kind]
            yield field, message[at:at + size]
            at += size


def character_rules(charsmap: bytes) -> dict[bytes, bytes]:
    """The rules of a compiled character map: what each byte string is replaced by.

    The map is a double-array trie, whose leaves hold offsets into the zero-terminated replacements behind it.
    """
    if not charsmap:
        return {}
    size = int.from_bytes(charsmap[:4], "little")
    units = np.frombuffer(charsmap, "<u4", size // 4, 4).astype(np.int64)
    texts = charsmap[4 + size:]

    def base(node: np.ndarray) -> np.ndarray:
        return node ^ (units[node] >> 10 << ((units[node] & 512) >> 6))

    rules, nodes, keys = {}, base(np.zeros(1, np.int64)), [b""]
    labels = np.arange(1, 256)
    while len(nodes):
        children = nodes[:, None] ^ labels
        inside = children < len(units)
        found = inside & ((units[np.where(inside, children, 0)] & 0x800000FF) == labels)
        parent, label = np.nonzero(found)
        nodes = children[found]
        keys = [keys[p] + bytes([c + 1]) for p, c in zip(parent.tolist(), label.tolist())]
        ends = units[nodes] >> 8 & 1
        nodes = base(nodes)
        for i in np.flatnonzero(ends).tolist():
            start = int(units[nodes[i]] & 0x7FFFFFFF)
            rules[keys[i]] = texts[start:texts.index(b"\0", start)]
    return rules


class SentencePieces:
    """A vocabulary file: normalises, encodes with places, and decodes."""

    def __init__(self, path: str):
        import sentencepiece

        with open(path, "rb") as f:
            model = f.read()
        spec = {k: v for field, own in _fields(model) if field == 3 for k, v in _fields(own)}
        self._rules = character_rules(spec.get(2, b""))
        self._prefixed, self._trimmed = bool(spec.get(3, 1)), bool(spec.get(4, 1))
        self._longest = max(map(len, self._rules), default=0)
        seconds = defaultdict(set)
        for key in self._rules:
            seconds[key[:1]].add(key[1:2])
        self._candidates = re.compile(b"|".join(
            re.escape(a) + (b"" if b"" in b else b"[" + b"".join(map(re.escape, sorted(b))) + b"]")
            for a, b in sorted(seconds.items())), re.DOTALL) if self._rules else None
        # The words handed over are normalised already: the later settings replace those of the file.
        self._words = sentencepiece.SentencePieceProcessor(
            model_proto=model + b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x00")
        whole = self._words
        ids = range(whole.vocab_size())
        names = [whole.id_to_piece(i) for i in ids]
        if any(dict(_fields(v)).get(3) == 4 for k, v in _fields(model) if k == 1):
            raise ValueError("vocabularies with symbols defined by their user are not supported")
        plain = [not (whole.is_control(i) or whole.is_unknown(i) or whole.is_byte(i)) for i in ids]
        self._plain = np.array(plain)
        self._surface = pa.array([n.replace(SPACE, " ").encode() if p else bytes([int(n[3:5], 16)]) if whole.is_byte(i)
                                  else " ⁇ ".encode() if whole.is_unknown(i) else b""
                                  for i, n, p in zip(ids, names, plain)], pa.binary())
        self._size = np.array([len(n.encode()) if p else 1 for n, p in zip(names, plain)])
        joined = [n for n, p in zip(names, plain) if p and len(n) > 1]
        bytewise = any(map(whole.is_byte, ids))
        if not bytewise or any(re.search(f"[^{SPACE}]{SPACE}", n) for n in joined):
            self._cut = re.compile(".+", re.DOTALL)
        elif any("\n" in n for n in joined):
            self._cut = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        else:
            self._cut = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self._known: dict[str, bytes] = {}  # ids as 32-bit integers
        self._held = 0

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the place in ``text`` it comes from."""
        places = np.arange(len(text) + 1)
        if self._candidates:
            parts, origins, done, at = [], [], 0, self._candidates.search(text)
            while at:
                start = at.start()
                size = next((n for n in range(self._longest, 0, -1) if text[start:start + n] in self._rules
                             and start + n <= len(text)), 0)
                if size:
                    new = self._rules[text[start:start + size]]
                    parts += [text[done:start], new]
                    origins += [places[done:start], np.full(len(new), start)]
                    done = start + size
                at = self._candidates.search(text, start + max(size, 1))
            text, places = b"".join([*parts, text[done:]]), np.concatenate([*origins, places[done:]])
        if self._trimmed:
            gaps = np.frombuffer(text, np.uint8) == 0x20
            kept = ~(gaps & np.concatenate(([True], gaps[:-1])))[:len(gaps)]
            last = len(gaps) - int(np.argmin(gaps[::-1])) if not gaps.all() else 0
            kept[last:] = False
            end = places[last] if last else places[-1]
            text = np.frombuffer(text, np.uint8)[kept].tobytes()
            places = np.append(places[:-1][kept], end)
        if not text:
            return text, places[-1:]
        sizes = np.where(np.frombuffer(text + b".", np.uint8) == 0x20, 3, 1)
        places, text = np.repeat(places, sizes), text.replace(b" ", SPACE.encode())
        if self._prefixed:
            places, text = np.concatenate((np.full(3, places[0]), places)), SPACE.encode() + text
        return text, places

    def encode(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids, and where its pieces start and end: piece i covers the bytes ``[i]`` to ``[i + 1]``."""
        normal = [self.normalise(t) for t in texts]
        words = [self._cut.findall(t.decode("utf-8", "one-for-each-byte")) for t, _ in normal]
        if self._held > _HELD:
            self._known, self._held = {}, 0
        new = list({w for own in words for w in own if w not in self._known})
        self._known.update((w, array("i", ids).tobytes())
                           for w, ids in zip(new, self._words.encode(new, num_threads=1) if new else ()))
        self._held += sum(map(len, new))
        for own, (_, places) in zip(words, normal):
            ids = np.frombuffer(b"".join(map(self._known.__getitem__, own)), np.int32)
            yield ids, places[np.concatenate(([0], np.cumsum(self._size[ids])))]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts before it."""
        pieces = self._surface.take(pa.array(ids))
        extra = 0
        if self._prefixed or self._trimmed:
            for i, surface in zip(ids, pieces):
                starts = bool(self._plain[i]) and surface.as_py().startswith(b" ")
                extra += starts
                if len(surface.as_py()) > starts or (starts and not self._trimmed):
                    break
        # The surfaces lie end to end in the array's own buffer.
        _, offsets, joined = pieces.buffers()
        end = int(np.frombuffer(offsets, np.int32)[len(pieces)]) if len(pieces) else 0
        return joined[extra:end].to_pybytes().decode("utf-8", "one-for-each-byte") if end else ""


def sentence_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, starts, ends, decoded`` for every row.

    Piece ``i`` covers the bytes from ``starts[i]`` up to ``ends[i]`` of the
    UTF-8 text; ``decoded`` is the text that the ids give back. A null text is
    empty and has no pieces. Repeated rows are encoded each. ``vocabulary`` is
    the path of a vocabulary file that every executor can read.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = SentencePieces(vocabulary)
        for batch in batches:
            texts = texts_of(batch[1])
            for a, b in slices_of(texts):
                found = list(pieces.encode(texts[a:b]))
                offsets = np.concatenate(([0], np.cumsum([len(ids) for ids, _ in found]))).astype(np.int32)

                def lists(parts: list[np.ndarray]) -> pa.Array:
                    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts).astype(np.int32)))

                yield pa.record_batch([batch[0].slice(a, b - a), lists([ids for ids, _ in found]),
                                       lists([p[:-1] for _, p in found]), lists([p[1:] for _, p in found]),
                                       pa.array([pieces.decode(ids) for ids, _ in found], pa.string())],
                                      ["doc_id", "ids", "starts", "ends", "decoded"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(apply, _SCHEMA)


def run_sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in pieces of the 32k vocabulary: their number, and hashes of the ids and of the text they give back."""
    pieces = sentence_pieces(spark.read.parquet(parquet_path(folder, "documents")),
                             os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
