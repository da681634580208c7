"""Duplicate removal against brute-force versions of the same rules."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from fundrecon.llm import exact_copies as ec, near_copies as nc, repeated_passages as rp


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_trie_finds_equal_texts():
    trie = ec.Trie(max)
    words = [b"", b"a", b"ab", b"abc", b"abd", b"b", b"abc", b"", b"ab"]
    for i, w in enumerate(words):
        trie.insert(w, i)
    assert sorted(trie.drain()) == sorted((w, max(i for i, x in enumerate(words) if x == w), words.count(w))
                                          for w in set(words))
    assert list(trie.drain()) == []


def test_exact_copies(docs, no_docs, texts):
    got = {(r.doc_id, r.text_sha256): r for r in ec.exact_copies(docs).collect()}
    for doc, text in texts:
        same = [i for i, t in texts if t == text]
        owner = max((i for i in same if i is not None), default=None)
        row = got[doc, _sha(text.encode())]
        assert (row.keep_id, row.group_size, row.kept) == (owner, len(same), doc == owner)
    smallest = {r.doc_id: r.keep_id for r in ec.exact_copies(docs, keep="smallest").collect()}
    assert smallest[51] == 0
    left = ec.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert Counter(r.text or "" for r in left.collect()) == Counter({t: 1 for _, t in texts})
    assert ec.exact_copies(no_docs).count() == ec.drop_exact_copies(no_docs).count() == 0


def test_trie_lets_subtrees_go(docs, monkeypatch):
    want = sorted(map(tuple, ec.exact_copies(docs).collect()), key=repr)
    fold = ec._fold
    monkeypatch.setattr(ec, "_fold", lambda *a, **k: _with_small_trie(fold(*a, **k)))
    assert sorted(map(tuple, ec.exact_copies(docs).collect()), key=repr) == want


def _with_small_trie(apply):
    def run(batches):
        ec.TRIE_BYTES = 1000
        yield from apply(batches)
    return run


def _components(texts, percent=75):
    sets = []
    for _, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    return sets, [min(texts[j][0] for j in range(len(texts)) if find(j) == find(i)) for i in range(len(texts))]


def test_near_copies(docs, no_docs, texts):
    named = [t for t in texts if t[0] is not None]
    sets, want = _components(named)
    for block_rows in (256, 3):
        got = {r.doc_id: r for r in nc.near_copies(docs, block_rows=block_rows).collect()}
        assert {i: (got[i].n_shingles, got[i].component_id, got[i].kept) for i, _ in named} == {
            i: (len(s), c, c == i) for (i, _), s, c in zip(named, sets, want)}
    assert len(set(want)) < len(set(t for _, t in named))
    left = nc.drop_near_copies(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {*want, None}
    assert nc.near_copies(no_docs).count() == 0


def test_pairs_are_not_given_up_early():
    bounds = nc.least_agreements(0.75, 1e-4)
    rng = np.random.default_rng(1)
    agreed = rng.random((20_000, 128)) < 0.75
    lost = np.zeros(len(agreed), dtype=bool)
    for k, bound in enumerate(bounds, 1):
        lost |= agreed[:, :k * nc.BATCH].sum(axis=1) < bound
    assert lost.mean() < 1e-3


def _without_repeats(texts, length):
    found = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    for doc, text in texts:
        gone = np.zeros(len(text) + 2, dtype=bool)
        for i in range(len(text) - length + 1):
            if found[text[i:i + length]] > 1:
                gone[i + 1:i + length + 1] = True
        kept = bytes(b for b, g in zip(text, gone[1:]) if not g)
        yield doc, len(text), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), _sha(kept)


@pytest.mark.parametrize("group_runs", [rp.GROUP_RUNS, 1])
def test_repeated_passages(docs, no_docs, texts, group_runs):
    want = sorted(_without_repeats([(i, t.encode()) for i, t in texts], 400), key=repr)
    got = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, _sha(bytes(r.kept)))
                  for r in rp.without_repeats(docs, group_runs=group_runs).collect()), key=repr)
    assert got == want and sum(r[2] for r in want) > 0
    assert rp.without_repeats(no_docs).count() == 0


def test_near_copies_among_pages_of_one_template(spark):
    """Every link is found in crowded buckets, and no page of its own is joined."""
    rng, rows = np.random.default_rng(12), []
    template = [[f"t{k}-{i}" for i in range(50)] for k in range(4)]
    for i in range(400):
        words = [w for part in template for w in [*part, *(f"w{x}" for x in rng.integers(0, 10**6, 15))]]
        rows.append((i, " ".join(words)))
        if i % 10 == 0:  # a copy with a few other words, and one of the copy
            for n in (1000, 2000):
                words[int(rng.integers(len(words)))] = f"e{n + i}"
                rows.append((n + i, " ".join(words)))
    found = nc.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), block_rows=32).collect()
    _, want = _components(rows)
    assert {r.doc_id: r.component_id for r in found} == dict(zip([i for i, _ in rows], want))
    assert len(set(want)) == 400
