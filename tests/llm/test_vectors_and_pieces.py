"""Vector codes, sentence pieces and periodic runs against brute-force versions and the vocabulary library."""

import hashlib
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from fundrecon.llm import periodic_runs as pr, sentence_pieces as sp, vector_codes as vc

PIECES = "piece_bpe_32k.model"


def plain_codes(rows, n_parts, entries, rounds, scale):
    """Codes by comparing every part with every entry, in plain integers. Rows: (id, vector, label)."""
    rows = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[:2])
    width = len(rows[0][1]) // n_parts
    parts = [[tuple(math.floor(scale * x) for x in v[p * width:(p + 1) * width]) for p in range(n_parts)] for _, v, _ in rows]
    books = [[own[p] for own in parts[:entries]] for p in range(n_parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        members = defaultdict(list)
        for own in parts:
            for p in range(n_parts):
                members[p, nearest(own[p], books[p])[1]].append(own[p])
        for (p, i), found in members.items():
            books[p][i] = tuple(sum(c) // len(found) for c in zip(*found))
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    coded, by_label = [], defaultdict(int)
    for (vec_id, _, label), own in zip(rows, parts):
        near = [nearest(own[p], books[p]) for p in range(n_parts)]
        error = sum(d for d, _ in near)
        by_label[label] += error
        coded.append((vec_id, "".join(f"{i:02x}" for _, i in near), error, label))
    return sorted((v, c, e, by_label[label], hashlib.sha256(text.encode()).hexdigest()) for v, c, e, label in coded)


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors with ties, copies, nulls, non-finite components and columns named like results."""
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in np.float32(rng.normal(size=8) * (1 + i % 3))], i % 4 if i % 5 else None) for i in range(90)]
    rows += [(90 + i, [0.5, -0.5] * 4, 1) for i in range(40)] + [(5, [float(i)] * 8, 2) for i in range(2)]
    rows += [(200, None, 1), (201, [None] * 8, 1), (202, [float("nan")] * 8, 1), (203, [math.inf] + [0.0] * 7, 1),
             (204, [-math.inf] + [0.0] * 7, None), (205, [], 1)]
    return spark.createDataFrame([(*r, "x", 1) for r in rows],
                                 "vec_id long, embedding array<float>, label int, code string, error int")


@pytest.mark.parametrize("options", [dict(n_parts=4, entries=7, rounds=4, scale=64), dict(n_parts=8, entries=16, rounds=6, scale=4096),
                                     dict(n_parts=1, entries=200, rounds=2, scale=4096)])
def test_vector_codes(vectors, options):
    rows = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    assert sorted(map(tuple, vc.vector_codes(vectors, **options).collect())) == plain_codes(rows, **options)


def test_vector_codes_of_odd_tables(vectors):
    names = ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    for few in (vectors.limit(0), vectors.where("vec_id between 200 and 205")):
        coded = vc.vector_codes(few)
        assert coded.columns == names and coded.count() == 0
    one = vc.vector_codes(vectors.where("vec_id = 7")).collect()
    assert [(r.code, r.error, r.label_error) for r in one] == [("00" * 8, 0, 0)]
    for wrong in (dict(n_parts=3), dict(entries=257)):
        with pytest.raises(ValueError):
            vc.vector_codes(vectors, **wrong)


def test_no_entry_is_missed_by_the_bounds():
    rng = np.random.default_rng(1)
    parts, books = rng.integers(-900, 900, (400, 2, 3)), rng.integers(-900, 900, (2, 16, 3))
    books[:, 9] = books[:, 4]
    pivots = vc.choose_pivots(books)
    index, distance = vc.nearest_entries(parts, vc.pivot_distances(parts, pivots), books, pivots)
    exact = ((parts[:, :, None] - books[None]) ** 2).sum(axis=-1)
    assert (index == exact.argmin(axis=-1)).all() and (distance == exact.min(axis=-1)).all()


def _library(path):
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_file=path)


def test_pieces_equal_the_library(docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    library = _library(path)
    rows = sp.sentence_pieces(docs, path).collect()
    source = defaultdict(list)
    for r in docs.collect():
        source[r.doc_id].append(r.text or "")
    assert sorted(repr(r.doc_id) for r in rows) == sorted(repr(r.doc_id) for r in docs.collect())
    for row in rows:
        text = next(t for t in source[row.doc_id] if library.encode(t) == row.ids)
        assert row.decoded == library.decode(row.ids) == text
        # The pieces cover the whole text without gaps.
        ends = [0, *row.ends]
        assert row.starts == ends[:-1] and ends[-1] == len(text.encode())
    assert sp.sentence_pieces(no_docs, path).count() == 0


def _with_character_map(folder, prefix: int, trim: int) -> str:
    """The vocabulary with the library's own map of compatible characters, and the given treatment of white space."""
    import sentencepiece
    spec = {k: v for k, v in sp._fields(dict(sp._fields(
        sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()))[3])}

    def sized(message: bytes) -> bytes:
        n, out = len(message), b""
        while n > 127:
            n, out = n >> 7, out + bytes([n & 127 | 128])
        return out + bytes([n]) + message

    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as f:
        model = f.read() + b"\x1a" + sized(b"\x12" + sized(spec[2]) + bytes([0x18, prefix, 0x20, trim]))
    path = folder / f"pieces-{prefix}{trim}.model"
    path.write_bytes(model)
    return str(path)


@pytest.mark.parametrize("prefix, trim", [(1, 1), (0, 1), (1, 0)])
def test_pieces_keep_their_place_through_the_character_map(tmp_path, prefix, trim):
    path = _with_character_map(tmp_path, prefix, trim)
    library, own, rng = _library(path), sp.SentencePieces(path), random.Random(4)
    # Made-up text of characters that the map replaces, joins or drops.
    letters = "a  bé éﬁＡ①㍿ 　\xa0\t\n​▁x½ｶﾞ"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(800)]
    for text, (ids, places) in zip(texts, own.encode([t.encode() for t in texts])):
        want = library.encode_as_offset_mapping(text)
        assert ids.tolist() == want["ids"] and own.decode(ids) == library.decode(want["ids"])
        for i, (start, end) in enumerate(want["offsets"]):
            if not library.is_byte(want["ids"][i]):
                assert (places[i], places[i + 1]) == (len(text[:start].encode()), len(text[:end].encode()))


def test_decoding_of_any_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    library, own, rng = _library(path), sp.SentencePieces(path), random.Random(9)
    for _ in range(500):
        # Many byte pieces, which seldom make whole characters.
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(32000), 0, 1, 2, 28705]) for _ in range(rng.randint(0, 12))]
        assert own.decode(np.array(ids, dtype=np.int32)) == library.decode(ids)


def plain_runs(words, least=24, repeats=3):
    """Runs by trying every period."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = period
        while at < len(words):
            start = at
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(least, repeats * period):
                found.setdefault((start - period, length), period)
            at += 1
    return sorted((s, n, p) for (s, n), p in found.items())


@pytest.fixture(scope="module")
def repetitive(spark, docs):
    """Made-up texts with stretches that repeat, besides the shared documents."""
    rng, rows = random.Random(6), []
    for i in range(300):
        words = []
        for _ in range(rng.randint(1, 4)):
            unit = [f"w{rng.randrange(rng.choice([1, 2, 4, 90]))}" for _ in range(rng.randint(1, 12))]
            words += unit * rng.randint(1, 12) + unit[:rng.randint(0, len(unit))]
        rows.append((1000 + i, rng.choice([" ", "\n", " \t "]).join(words)))
    return spark.createDataFrame(rows, "doc_id long, text string").unionByName(docs.select("doc_id", "text"))


def test_periodic_runs(repetitive, no_docs):
    def key(r):
        return repr(r.doc_id), r.collapsed

    want, some = defaultdict(list), 0
    for r in repetitive.collect():
        words = (r.text or "").encode().split()
        runs = plain_runs(words) if len(words) < 5000 else []
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        some += len(runs) > 0
        want[r.doc_id].append((len(words), runs, b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()))
    found = defaultdict(list)
    for r in pr.periodic_runs(repetitive).collect():
        found[r.doc_id].append((r.n_words, [tuple(x) for x in r.runs], r.collapsed))
    assert some > 50 and found.keys() == want.keys()
    assert all(sorted(found[d]) == sorted(want[d]) for d in want)
    assert pr.run_report(pr.periodic_runs(no_docs)).count() == 0


def test_report_of_runs(repetitive):
    runs = pr.periodic_runs(repetitive)
    lines = {(r.doc_id, r.collapsed_sha256): r for r in pr.run_report(runs).collect()}
    for r in runs.collect():
        line = lines[r.doc_id, hashlib.sha256(r.collapsed.encode()).hexdigest()]
        top = max(r.runs, key=lambda x: (x.length / x.period, -x.start, -x.period), default=None)
        assert line.n_runs == len(r.runs)
        assert (line.start, line.length, line.period) == (tuple(top) if top else (None,) * 3)
        assert line.exponent_milli == (1000 * top.length // top.period if top else None)
        text = "".join(f"{x.start},{x.length},{x.period}\n" for x in r.runs)
        assert line.runs_sha256 == hashlib.sha256(text.encode()).hexdigest()
