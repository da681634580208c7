"""Toxicity from the shares of toxic and ordinary documents that hold a word, a word pair or the beginning of a word.

As in Kneser-Ney smoothing, an expression counts once for each context it
occurs in; the context is the document, so copied or repeated phrases do not
inflate it. Counts over the whole corpus give the shared backoff distribution.
The toxic and the ordinary model each take the labelled counts, discount them
by what sampling error explains, and fill the rest from the shared counts. Rare
expressions therefore have equal likelihood in both models, and only
expressions with class evidence tell the models apart. A word pair with
evidence is used as such, otherwise its last word is, and a word too rare for
evidence of its own counts by its beginning, which it shares with other forms.

A text's score is the difference of its two log-likelihoods per word, turned
into a probability by a logistic curve fitted on other labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.llm.calibration import Logistic, fold, hashed_sample, unambiguous
from fundrecon.llm.words import mix, parts_of, texts_of, words_by_text
from fundrecon.session import checkpointed
from fundrecon.sources.tables import parquet_path

#: Labelled rows of each class that the curve is fitted on.
ROWS_PER_CLASS = 25_000
#: A class count is discounted by this share of its expected value and this many standard deviations.
SHARE, DEVIATIONS = 1.0, 4.0
#: Standard deviations for the look at the labelled rows alone, before the corpus is counted.
LABELLED_DEVIATIONS = 2.0
#: Expressions that a task adds up before it hands them over.
_HELD = 1 << 20
#: Bytes of a word's beginning.
LEAD = 6
#: Bits of the filter that keeps most expressions without class evidence out of the corpus counts.
FILTER_BITS = 27
#: Up to so many labels are sent to the tasks (9 bytes each); more are joined by a shuffle of the texts.
LABELS_SENT = 20_000_000

_PUNCTUATION = bytes.maketrans(b".,;:!?\"()", b"         ")


def _words(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the hashes of its words, and of their beginnings (0 for words that are no longer)."""
    plain = [t.translate(_PUNCTUATION) for t in texts]
    for words, leads in zip(words_by_text(plain, fold_case=True), words_by_text(plain, fold_case=True, lead=LEAD)):
        yield words, np.where(leads != words, mix(leads ^ np.uint64(0x94D049BB133111EB)), np.uint64(0))


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hashes of the pairs that end at each word but the first."""
    return mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])


def expression_counts(docs: DataFrame, wanted: np.ndarray | None = None, labelled=None) -> DataFrame:
    """``expression, label, rows``: in how many rows of each label a word, word pair or beginning of a word occurs.

    ``docs``: ``label, text``, or what ``labelled`` turns into them, batch by batch.
    Expressions are told apart by 64-bit hashes. An expression can have several
    result rows, which are to be added up.
    ``wanted`` is a bit for each ending of a hash; expressions without their bit are left out.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new: dict[int, list[np.ndarray]] = {}
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def add_up() -> int:
            """Bring all expressions of a label together; returns how many are held."""
            for label, parts in new.items():
                known, rows = held.get(label, (np.empty(0, np.uint64), np.empty(0, np.int64)))
                found, place = np.unique(np.concatenate([known, *parts]), return_inverse=True)
                total = np.bincount(place[len(known):], minlength=len(found))
                total[place[:len(known)]] += rows
                held[label] = found, total
            new.clear()
            return sum(len(found) for found, _ in held.values())

        def hand_over() -> Iterator[pa.RecordBatch]:
            for label, (found, rows) in held.items():
                for at in range(0, len(found), 1 << 16):
                    own = found[at:at + (1 << 16)].view(np.int64)
                    yield pa.record_batch([pa.array(own), pa.array(np.full(len(own), label, np.int32)),
                                           pa.array(rows[at:at + (1 << 16)])], ["expression", "label", "rows"])
            held.clear()

        size = 0
        for batch in parts_of(labelled(batches) if labelled else batches):
            for label, (words, leads) in zip(batch[0].to_pylist(), _words(texts_of(batch[1]))):
                found = np.concatenate([words, _pairs(words), leads[leads != 0]])
                if wanted is not None:
                    place = found & np.uint64(8 * len(wanted) - 1)
                    found = found[(wanted[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
                new.setdefault(label, []).append(np.unique(found))
                size += len(new[label][-1])
                if size > _HELD:
                    size = 0
                    if add_up() > _HELD:
                        yield from hand_over()
        add_up()
        yield from hand_over()

    return docs.mapInArrow(apply, "expression long, label int, rows long")


def class_counts(docs: DataFrame, labels: DataFrame, sent: int = LABELS_SENT) -> DataFrame:
    """``expression_counts`` of the rows of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, label``) covers."""
    if labels.count() > sent:
        return expression_counts(docs.join(labels, "doc_id").select(F.col("label").cast("int"), "text"))
    known = labels.select("doc_id", F.col("label").cast("byte")).toArrow()
    ids, classes = known["doc_id"].to_numpy(), known["label"].to_numpy()
    order = np.argsort(ids)
    ids, classes = ids[order], classes[order]

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if len(ids) else ():
            own = batch[0].to_numpy(zero_copy_only=False)
            at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
            found = pa.array(ids[at] == own)
            yield pa.record_batch([pa.array(classes[at].astype(np.int32)), batch[1]], ["label", "text"]).filter(found)

    # In the same step as the counting, so that a task needs one Python worker only.
    return expression_counts(docs.where("doc_id is not null").select("doc_id", "text"), labelled=labelled)


def _filter_of(expressions: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A table of 2 to the power ``bits`` bits, set where the hash of one of ``expressions`` ends so."""
    place = F.col("expression").bitwiseAND(F.lit((1 << bits) - 1)) + 1
    table = np.zeros((1 << bits) // 8, dtype=np.uint8)
    for row in (expressions.groupBy(F.bitmap_bucket_number(place).alias("part"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toLocalIterator()):
        at = (row.part - 1) * len(row.bits)
        table[at:at + len(row.bits)] = np.frombuffer(row.bits, dtype=np.uint8)
    return table


class ToxicityModel:
    """Log-likelihood ratios of the expressions whose class counts carry evidence."""

    def __init__(self, expressions: np.ndarray, ratios: np.ndarray):
        order = np.argsort(expressions)
        self.expressions, self.ratios = expressions[order], ratios[order]

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Class counts from all rows of ``docs`` that ``labels`` covers, backed off to shares of all ``docs``."""
        total = max(docs.count(), 1)
        found = dict(map(tuple, docs.select("doc_id").join(labels, "doc_id").groupBy("label").count().collect()))
        sizes = {"toxic": max(found.get(1, 0), 1), "ordinary": max(found.get(0, 0), 1)}

        def excess(column: str, expected: Column, deviations: float = DEVIATIONS) -> Column:
            """What a class count exceeds its expected value by, after the discount; it never falls short by more."""
            discount = expected * SHARE + F.sqrt(expected + 0.25) * deviations
            return F.greatest(F.col(column) - expected - discount, F.lit(0.0))

        def smoothed(column: str) -> Column:
            expected = F.col("rows") / total * sizes[column]
            return (expected + excess(column, expected)) / sizes[column] + 1e-3

        # The labelled rows are part of the corpus, so their share of it is the least that can be expected.
        least = (F.col("toxic") + F.col("ordinary")) / total
        # Nor is an expression that ordinary rows hold as often. Only toxic rows single expressions out: ordinary texts
        # are most of a corpus, so what they alone hold never exceeds its discounted share of the corpus.
        usual = F.col("ordinary") / sizes["ordinary"]
        classes = checkpointed(
            class_counts(docs, labels).groupBy("expression")
            .agg(*(F.sum(F.when(F.col("label") == y, F.col("rows")).otherwise(0)).alias(c)
                   for c, y in (("toxic", 1), ("ordinary", 0))))
            .where(F.least(excess("toxic", least * sizes["toxic"]),
                           excess("toxic", usual * sizes["toxic"], LABELLED_DEVIATIONS)) > 0))
        corpus = (expression_counts(docs.select(F.lit(0).alias("label"), "text"), _filter_of(classes))
                  .groupBy("expression").agg(F.sum("rows").alias("rows")))
        ratios = (corpus.join(classes, "expression")
                  .select("expression", F.log(smoothed("toxic") / smoothed("ordinary")).cast("float").alias("ratio"))
                  .where("ratio <> 0").toArrow())
        return cls(ratios["expression"].to_numpy().view(np.uint64), ratios["ratio"].to_numpy())

    def _ratios(self, found: np.ndarray) -> np.ndarray:
        """The ratio of each expression, 0 without evidence."""
        if not len(self.expressions):
            return np.zeros(len(found), dtype=np.float32)
        at = np.minimum(np.searchsorted(self.expressions, found), len(self.expressions) - 1)
        return np.where(self.expressions[at] == found, self.ratios[at], np.float32(0))

    def features(self, texts: list[bytes]) -> np.ndarray:
        """The log-likelihood difference per word, on a logarithmic scale."""
        sums = []
        for words, leads in _words(texts):
            own, joint, lead = self._ratios(words), self._ratios(_pairs(words)), self._ratios(leads)
            own = np.where(own != 0, own, lead)
            own[1:] = np.where(joint != 0, joint, own[1:])
            sums.append(own.sum() / max(len(words), 1))
        return np.log(2e-3 + np.maximum(np.array(sums, dtype=float), 0)).reshape(-1, 1)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS
                 ) -> tuple[ToxicityModel, Logistic]:
    """Class counts from three quarters of the labelled rows, the curve from a bounded sample of the rest.

    ``docs``: ``doc_id, text``. ``labels``: ``doc_id, label`` (1 for toxic text).
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labels = unambiguous(labels)
    # By a hash, since labels may follow the identifiers.
    held = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(4)) == 0
    model = ToxicityModel.fit(docs, labels.where(~held))
    parts = [hashed_sample(labels.where(held & (F.col("label") == c)), rows_per_class, "doc_id") for c in (0, 1)]

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts_of(batches):
            yield pa.record_batch([batch[0], pa.array(model.features(texts_of(batch[1]))[:, 0])], ["label", "x"])

    fitted = (docs.join(F.broadcast(parts[0].unionByName(parts[1])), "doc_id").select("label", "text")
              .mapInArrow(evidence, "label int, x double").toPandas())
    x, y = fitted[["x"]].to_numpy(), fitted["label"].to_numpy()
    # The sample's bound must not change the mix of the classes.
    sizes = dict(map(tuple, labels.groupBy("label").count().collect()))
    weights = np.array([sizes[c] / max(np.sum(y == c), 1) for c in y.tolist()], dtype=float)
    return model, Logistic.fit(x, y, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, curve: Logistic) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row; null texts count as empty."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts_of(batches):
            yield pa.record_batch([batch[0], pa.array(curve.score(model.features(texts_of(batch[1]))))],
                                  ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(apply, "doc_id long, score double")


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 3, held_fold: int = 1,
                    threshold: float = 0.7) -> DataFrame:
    """Every document's ``doc_id, held_out, score, predicted``, learned without the held-out fold."""
    learn = labels.where(fold("doc_id", folds) != held_fold)
    return score_toxicity(docs, *fit_toxicity(docs, learn)).select(
        "doc_id", (fold("doc_id", folds) == held_fold).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside one fold of three."""
    labels = spark.read.parquet(parquet_path(folder, "labels")).select("doc_id", F.col("toxic").alias("label"))
    return toxicity_scores(spark.read.parquet(parquet_path(folder, "documents")), labels)
