"""Passages that repeat themselves over and over: periodic runs of words.

A run is a stretch of words in which every word equals the one a period before
it, which no neighbouring word extends, and which holds its (smallest) period
often enough. A pair of equal stretches that cannot be extended to either side
is a maximal pair. One whose distance is small against its length is exactly a
run: the distance is the period, and nothing has to be extended.

1. Places whose next few words occur only once in a text cannot belong to such
   a pair. Texts without repeated places are done at once.
2. The places of the other texts are sorted by the words that follow, doubling
   the number of words compared, and neighbours get their common length.
3. Stretches of that order with a common length form a tree of intervals. It is
   built bottom-up: joined intervals merge the lists of their places, each with
   the class of the word to its left. Places that become neighbours, with
   different words on their left, are maximal pairs of that common length.

Neighbours are enough. Were there a third occurrence between the two places of
a run's first pair, the run would have a smaller period.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrecon.llm.words import hash_words, mix, running_sums, slices_of, span_hashes, texts_of

_SCHEMA = ("doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def sorted_places(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """All places in the order of the words that follow them, and the ranks by their next 1, 2, 4, ... words.

    The last word must occur once.
    """
    values, ranks = np.unique(words, return_inverse=True)
    levels, size = [ranks], 1
    # A rank is the number of places before its group, so that groups can be refined alone.
    ranks = (np.cumsum(np.bincount(ranks)) - np.bincount(ranks))[ranks]
    levels[0] = ranks
    while True:
        shared = np.flatnonzero(np.bincount(ranks, minlength=len(ranks))[ranks] > 1)
        if not len(shared):
            order = np.empty(len(ranks), dtype=np.int64)
            order[ranks] = np.arange(len(ranks))
            return order, levels
        key = ranks[shared] * len(ranks) + ranks[shared + size]
        by = np.argsort(key)
        key, shared = key[by], shared[by]
        at = np.arange(len(key))
        group = key // len(ranks)
        outer = np.maximum.accumulate(np.where(np.concatenate(([True], group[1:] != group[:-1])), at, 0))
        inner = np.maximum.accumulate(np.where(np.concatenate(([True], key[1:] != key[:-1])), at, 0))
        ranks = ranks.copy()
        ranks[shared] = group + inner - outer
        levels.append(ranks)
        size *= 2


def common_lengths(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many words each place in ``order`` and the next one have in common."""
    length = np.zeros(max(len(order) - 1, 0), dtype=np.int64)
    one, other = order[:-1], order[1:]
    for level in range(len(levels) - 1, -1, -1):
        length += (levels[level][one + length] == levels[level][other + length]).astype(np.int64) << level
    return length


def maximal_pairs(order: np.ndarray, common: np.ndarray, left: np.ndarray, least: int, repeats: int
                  ) -> Iterator[tuple[int, int, int]]:
    """First place, distance and length of the maximal pairs of ``least`` words or more that are periodic.

    ``left`` is the class of the word before each place. A pair is periodic if
    its length is at least ``repeats - 1`` times its distance.
    """
    # Interval at each of its ends: [first, last, places]; places not joined yet are no entries.
    at_first: dict[int, list] = {}
    at_last: dict[int, list] = {}
    joints = np.flatnonzero(common >= least)
    joints = joints[np.argsort(-common[joints], kind="stable")]
    places, classes = order.tolist(), left.tolist()
    for joint, length in zip(joints.tolist(), common[joints].tolist()):
        one = at_last.pop(joint, None) or [joint, joint, [places[joint]]]
        other = at_first.pop(joint + 1, None) or [joint + 1, joint + 1, [places[joint + 1]]]
        joined = [one[0], other[1], None]
        large, small = (one[2], other[2]) if len(one[2]) >= len(other[2]) else (other[2], one[2])
        reach, inserted = length // (repeats - 1), -1
        for place in small:
            k = bisect(large, place)
            if k and place - large[k - 1] <= reach and large[k - 1] != inserted and classes[large[k - 1]] != classes[place]:
                yield large[k - 1], place - large[k - 1], length
            if k < len(large) and large[k] - place <= reach and classes[large[k]] != classes[place]:
                yield place, large[k] - place, length
            large.insert(k, place)
            inserted = place
        joined[2] = large
        at_first[joined[0]] = at_last[joined[1]] = joined


def runs_of(words: np.ndarray, text_of: np.ndarray, least_words: int = 24, repeats: int = 3) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs in joined texts, sorted; ``text_of`` numbers the text of each word.

    A run has at least ``least_words`` words and ``repeats`` periods.
    """
    # A run's first pair leaves out one period, which is at most the run's share of it.
    least = least_words - least_words // repeats
    if len(words) <= least:
        return []
    own = mix(words ^ mix(text_of.astype(np.uint64)))
    at = np.arange(len(own) - least + 1)
    at = at[text_of[at] == text_of[at + least - 1]]
    nexts = span_hashes(running_sums(np.arange(len(own)), own), at, at + least)
    by = np.argsort(nexts)
    again = nexts[by][1:] == nexts[by][:-1]
    texts = np.unique(text_of[at[by[1:][again]]])
    if not len(texts):
        return []
    # Only texts with repeated places go on, each ended by a mark of its own.
    chosen = np.flatnonzero(np.isin(text_of, texts))
    ends = np.flatnonzero(np.diff(text_of[chosen], append=-1) != 0) + 1
    marks = mix(np.arange(len(ends), dtype=np.uint64) + np.uint64(1 << 40))
    joined, origin = np.insert(own[chosen], ends, marks), np.insert(chosen, ends, -1)
    order, levels = sorted_places(joined)
    # The word before the first one is the last mark.
    found: dict[tuple[int, int], int] = {}
    for start, period, length in maximal_pairs(order, common_lengths(order, levels), np.roll(levels[0], 1), least, repeats):
        if length + period >= least_words:
            key = int(origin[start]), length + period
            found[key] = min(found.get(key, period), period)
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 24,
                  repeats: int = 3) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row.

    ``runs`` are sorted by start (a word's number from 0), then period.
    ``collapsed`` has one space between words and of each run the first period
    only. A null text has no words; repeated rows are looked at each.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch[1])
            for a, b in slices_of(texts):
                hashes, starts, _ = hash_words(b"\n".join(texts[a:b]))
                stops = np.cumsum([len(t) + 1 for t in texts[a:b]])
                first = np.concatenate(([0], np.searchsorted(starts, stops)))
                text_of = np.repeat(np.arange(b - a), np.diff(first))
                runs: list[list[dict]] = [[] for _ in range(b - a)]
                kept = np.ones(len(hashes), dtype=bool)
                for start, length, period in runs_of(hashes, text_of, least_words, repeats):
                    own = text_of[start]
                    runs[own].append({"start": start - int(first[own]), "length": length, "period": period})
                    kept[start + period:start + length] = False
                collapsed = []
                for i, text in enumerate(texts[a:b]):
                    words = text.split()
                    if runs[i]:
                        words = [words[k] for k in np.flatnonzero(kept[first[i]:first[i + 1]]).tolist()]
                    collapsed.append(b" ".join(words))
                yield pa.record_batch(
                    [batch[0].slice(a, b - a), pa.array(np.diff(first)),
                     pa.array(runs, pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(apply, _SCHEMA)


def run_report(runs: DataFrame) -> DataFrame:
    """One line for each row of ``periodic_runs``: its most often repeated run, and hashes of all runs and of what is left.

    Of runs that repeat equally often, the first counts. Hashes are SHA-256 in
    hexadecimal; runs are written as ``start,length,period`` lines.
    """
    def stronger(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    top = F.aggregate("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), stronger)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"),
                                                               r["period"].cast("string")), F.lit("\n")))
    return runs.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.col("top.length") * 1000 / F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
