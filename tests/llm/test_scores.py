"""Classifiers, rule statistics and mixing: held-out accuracy, brute-force counts and targets."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundrecon.llm import mixing, quality, rule_outliers as ro, toxicity
from fundrecon.llm.calibration import Logistic
from tests.llm.conftest import prose

INSULTS = ["grumblehead", "nitwitty", "oafling"]  # made up for the tests


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(5)
    rows = []
    for i in range(900):
        words = prose(i + 5000, rng.randint(60, 200)).split()
        good, toxic = i % 4 != 0, i % 3 == 0
        if not good:
            share, size = rng.uniform(0.3, 1), rng.randint(1, 9)
            words = [w + rng.choice("#%|") * size if rng.random() < share else w for w in words]
        if toxic:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), int(good), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, good int, toxic int")


@pytest.mark.parametrize("name,apply", [("good", quality.quality_scores), ("toxic", toxicity.toxicity_scores)])
def test_held_out_accuracy(labelled, docs, name, apply):
    labels = labelled.select("doc_id", F.col(name).alias("label"))
    rows = apply(labelled.select("doc_id", "text"), labels).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 100 and np.mean([r.predicted == r.label for r in rows]) > 0.95
    odd = apply(docs, labels).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert apply(docs.limit(0), labels.limit(0)).count() == 0


def test_toxic_pairs_of_ordinary_words(spark):
    """Half of the labelled rows are toxic, few of the corpus; each word of the pair is as common in ordinary text."""
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        words, toxic = prose(i + 20_000, 80).split(), i % 20 == 0
        for _ in range(3):
            at = rng.randrange(len(words))
            words[at:at] = ["paper", "goose"] if toxic else ["goose", "paper"]  # an insult made up for the test
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.where("doc_id % 20 < 2").select("doc_id", F.col("toxic").alias("label"))
    model, curve = toxicity.fit_toxicity(docs, labels)
    found = toxicity.score_toxicity(docs, model, curve).join(docs, "doc_id").where("doc_id % 20 in (0, 2)").collect()
    assert np.mean([(r.score > 0.5) == r.toxic for r in found]) > 0.95


def test_every_expression_has_its_own_count(spark):
    words = [f"w{i}" for i in range(60_000)]
    docs = spark.createDataFrame([(0, " ".join(words[i::40])) for i in range(40)], "label int, text string")
    counts = toxicity.expression_counts(docs)
    assert counts.groupBy("expression").agg(F.sum("rows").alias("n")).where("n = 1").count() == 2 * 60_000 - 40


def test_labels_sent_or_joined(docs):
    labels = docs.where("doc_id % 3 = 0").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label")).distinct()
    sent, joined = (sorted(map(tuple, toxicity.class_counts(docs, labels, n).groupBy("expression", "label").sum("rows").collect()))
                    for n in (1000, 0))
    assert sent == joined and len(sent) > 10 and {label for _, label, _ in sent} == {0, 1}


def test_row_weights_stand_for_repeated_rows():
    x, y = np.random.default_rng(4).normal(size=(60, 1)), np.arange(60) % 2
    x[:, 0] += y
    times = np.where(y == 1, 1, 9)
    repeated = Logistic.fit(np.repeat(x, times, axis=0), np.repeat(y, times), penalty=0)
    weighted = Logistic.fit(x, y, times.astype(float), penalty=0)
    assert np.allclose(weighted.score(x), repeated.score(x), atol=1e-4)


def test_dictionaries_learn_from_whole_texts():
    junk = b"#%|late junk|%#"  # made up for the test
    texts = [prose(1, 3000).encode() + junk, prose(2, 3000).encode()]
    (bad, good), _ = quality.CompressionEvidence.fit(texts, np.array([0, 1])).dictionaries
    assert len(texts[0]) > 2 * quality.SAMPLE_BYTES and junk in bad and junk not in good


def test_keep_good_keeps_columns(labelled, docs):
    labels = labelled.select("doc_id", F.col("good").alias("label"))
    kept = quality.keep_good(labelled, labels)
    assert kept.columns == labelled.columns
    assert {r.good for r in kept.groupBy("good").count().where("count > 30").collect()} == {1}


def test_rule_statistics(docs, texts):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                len(repeated))

    got = sorted((tuple(r)[:6] for r in ro.rule_statistics(docs).collect()), key=repr)
    assert got == sorted(((i, *counts(t)) for i, t in texts), key=repr)


def test_rule_outliers(labelled, docs):
    labelled = labelled.where("good = 1 OR doc_id % 32 = 0")  # bad text has to be unusual
    verdicts = ro.rule_outliers(labelled, labelled.select("doc_id", (F.col("good") == 1).alias("good")))
    rows = verdicts.join(labelled.select("doc_id", "good"), "doc_id").where("not base_failed").collect()
    assert np.mean([r.kept for r in rows if r.good]) > 0.98
    assert np.mean([r.kept for r in rows if not r.good]) < 0.5
    empty = ro.rule_outliers(docs.limit(0), docs.limit(0).select("doc_id", F.lit(True).alias("good")))
    assert empty.count() == 0


def test_mixing_meets_targets(spark, docs):
    rng = np.random.default_rng(3)
    cells = spark.createDataFrame([(f"s{s}", lang, t, float(rng.integers(1, 1000)))
                                   for s in range(9) for lang in ("a", "b", "c") for t in range(3)],
                                  "source string, lang string, topic int, n double")
    weights = mixing.mixture_weights(cells, power=0.5).toPandas()
    for column in ("source", "lang", "topic"):
        natural = weights.groupby(column)["n"].sum() ** 0.5
        reached = (weights["n"] * weights["weight"]).groupby(weights[column]).sum() / weights["n"].sum()
        assert np.allclose(reached, natural / natural.sum(), atol=5e-3)
    stated = {"source": {"s1": 0.5}, "lang": {"a": 0.1}}
    weights = mixing.mixture_weights(cells, power=0.5, targets=stated).toPandas()
    reached = {c: (weights["n"] * weights["weight"]).groupby(weights[c]).sum() / weights["n"].sum() for c in stated}
    assert abs(reached["source"]["s1"] - 0.5) < 5e-3 and abs(reached["lang"]["a"] - 0.1) < 5e-3
    drawn = mixing.mix_sources(docs)
    assert drawn.columns == docs.columns and 0 < drawn.count() <= docs.count()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_drawn_tokens_meet_their_targets(spark):
    rng = random.Random(8)
    rows = [(i, prose(i + 70_000, rng.randint(5, 60)), rng.choice("aaaabbc"), rng.choice(["en", "en", "en", "de", "fr"]), 1, 2)
            for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, _source int, range int")
    targets = {"source": {"a": 0.4, "b": 0.4, "c": 0.2}, "lang": {"en": 0.5}}
    drawn = mixing.mix_sources(docs, share=0.4, targets=targets)
    assert drawn.columns == docs.columns

    def shares(frame, column):
        sizes = frame.groupBy(column).agg(F.sum(F.ceil(F.length("text") / 4)).alias("n")).toPandas().set_index(column)["n"]
        return sizes / sizes.sum()

    for column, wanted in targets.items():
        before, after = shares(docs, column), shares(drawn, column)
        assert all(abs(after[v] - w) < min(0.01, abs(before[v] - w)) for v, w in wanted.items())
