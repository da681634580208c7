import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "ter", "an", "sur", "pe", "do", "vil", "en", "ro", "gat"]


def prose(seed: int, words: int) -> str:
    """Invented prose, made up for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with copies, near copies, shared passages, nulls, ties and columns named like results and helpers."""
    passage = prose(900, 90)
    rows = [(i, prose(i, 60 + i), "en", "a") for i in range(12)]
    words = prose(3, 200).split()
    for i in range(20, 32):
        changed = list(words)
        changed[(i * 7) % 200] = f"edit{i}"
        changed[(i * 13 + 5) % 200] = f"other{i}"
        rows.append((i, " ".join(changed), "fr", "b"))
    rows += [(i, f"{prose(i, 30)}\n{passage} {prose(i + 99, 30)}", "en", "a") for i in range(40, 45)]
    rows += [(50, rows[0][1], "en", "a"), (51, rows[0][1], None, "a"), (52, None, "en", None), (53, "", "en", "b"),
             (54, "  \n\t ", "en", "b"), (55, "one two", "en", "b"), (56, "one two", "en", "b"),
             (57, "word " * 3000, "en", "b"), (58, prose(8, 20_000), "de", "c"), (59, "ü\xa0 x\n\n  y　z", "de", "c"),
             (None, prose(77, 70), "en", "a"), (60, prose(78, 70), "en", "a"), (60, prose(78, 70), "en", "a")]
    names = ("_source", "_lang", "_topic", "_copy", "_keep_id", "_kept_id", "keep_id", "row", "topic", "range")
    return spark.createDataFrame([(*r, True, 0.5, *range(len(names))) for r in rows],
                                 "doc_id long, text string, lang string, source string, kept boolean, score double, "
                                 + ", ".join(f"{n} int" for n in names))


@pytest.fixture(scope="session")
def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
