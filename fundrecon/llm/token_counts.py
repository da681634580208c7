"""Token counts under a unigram vocabulary, by dynamic programming over a trie of words.

A text is cut at white space, and each word (with a mark for the space before
it) is segmented into the vocabulary pieces of the highest total score. Words
repeat and share beginnings: distinct new words are visited in order, which is
a walk through their trie, and the forward scores of a shared beginning are
computed once. Each word's count is remembered at its end.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.llm.words import hash_words, slices_of, texts_of
from fundrecon.sources.tables import parquet_path

SPACE_MARK = "▁"
#: Words whose counts a task remembers.
_WORDS_HELD = 2_000_000


def piece_scores(path: str) -> dict[str, float]:
    """Log-probabilities of the pieces of a SentencePiece file.

    Files of merge-based vocabularies hold ranks, not probabilities; by Zipf's
    law a piece's probability is taken as inverse to its rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = log(sum(1 / (r + 2) for r in range(len(pieces))))
    return {p: -log(r + 2) - total for r, p in enumerate(pieces)}


class TokenCounter:
    """Counts of pieces in texts; characters outside the vocabulary count as their UTF-8 bytes."""

    def __init__(self, scores: dict[str, float]):
        self.scores, self.longest = scores, max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10
        self._keys, self._counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def count_words(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Place in ``words`` and number of pieces of each word, in trie order."""
        # best[i]: score and (negative) number of pieces of the best way to reach offset i.
        before, best = "", [(0.0, 0)]
        get, longest = self.scores.get, self.longest
        for place in sorted(range(len(words)), key=words.__getitem__):
            word = words[place]
            shared = len(os.path.commonprefix((before, word)))
            del best[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode())
                score, pieces = best[end - 1]
                top = (score + size * self.unknown, pieces - size)
                for start in range(max(0, end - longest), end):
                    own = get(word[start:end])
                    if own is not None:
                        score, pieces = best[start]
                        if (way := (score + own, pieces - 1)) > top:
                            top = way
                best.append(top)
            before = word
            yield place, -best[-1][1]

    def _slice(self, texts: list[bytes]) -> np.ndarray:
        joined = b"\n".join(texts)
        hashes, starts, ends = hash_words(joined)
        units, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._keys) > _WORDS_HELD:
            self._keys, self._counts = self._keys[:0], self._counts[:0]
        at = np.searchsorted(self._keys, units)
        known = np.zeros(len(units), dtype=bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == units[inside]
        new = first[~known]
        counts = np.zeros(len(new), dtype=np.int64)
        for i, n in self.count_words([SPACE_MARK + joined[a:b].decode() for a, b in zip(starts[new].tolist(),
                                                                                       ends[new].tolist())]):
            counts[i] = n
        self._keys = np.insert(self._keys, at[~known], units[~known])
        self._counts = np.insert(self._counts, at[~known], counts)
        each = self._counts[np.searchsorted(self._keys, units)][place]
        stops = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
        totals = np.concatenate(([0], np.cumsum(each)))[np.concatenate(([0], np.searchsorted(starts, stops)))]
        return np.diff(totals)

    def count(self, texts: list[bytes]) -> np.ndarray:
        """The number of pieces of each text."""
        return np.concatenate([np.empty(0, np.int64), *(self._slice(texts[a:b]) for a, b in slices_of(texts))])


def token_counts(docs: DataFrame, scores: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens`` for every row; a null or empty text has no tokens."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(scores)
        for batch in batches:
            yield pa.record_batch([batch[0], pa.array(counter.count(texts_of(batch[1])))], ["doc_id", "n_tokens"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)).mapInArrow(
        apply, "doc_id long, n_tokens long")


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents under the 32k-piece vocabulary."""
    scores = piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts(spark.read.parquet(parquet_path(folder, "documents")), scores)
