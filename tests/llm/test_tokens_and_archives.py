"""Packing, token counts and web archives: exact round trips and brute-force versions."""

import hashlib
import io
import os
import random
import tempfile
import zlib

import numpy as np
import pytest

from fundrecon.llm import packing, token_counts as tc, warc
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    from tokenizers import Tokenizer

    made = Tokenizer.from_file(vocabulary)
    made.encode_special_tokens = True
    return made


def test_encoder_agrees_with_the_tokenizer(vocabulary, tokenizer):
    rng = random.Random(2)
    texts = ["".join(rng.choice(" \n\tab'é1.\xa0s　") for _ in range(rng.randint(0, 40))) for _ in range(1500)]
    texts += [prose(i, 50) for i in range(50)] + ["<|endoftext|> x", "it's 12 o'clock", ""]
    got = packing.Encoder(vocabulary).ids([t.encode() for t in texts])
    assert [g.tolist() for g in got] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_places_every_token_once(docs, texts, vocabulary, tokenizer):
    rows = packing.pack_documents(docs, vocabulary, capacity=256, windows=4).collect()
    ids = {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in texts}
    pieces: dict = {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], dtype="<u4")
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(part.tobytes()), len(ids[r.doc_id]))
    times = {i: sum(x == i for x, _ in texts) for i in ids}
    assert {i: sum(p.length for p in own) for i, own in pieces.items()} == {i: len(x) * times[i] for i, x in ids.items()}
    sequences: dict = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]]
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0


def test_token_counts(docs, texts):
    scores = {"▁": -3.0, "▁ka": -4.0, "lo": -2.5, "ka": -3.0, "k": -5.0, "a": -4.0, "mi": -2.0, "termi": -6.0,
              "ter": -4.5, "an": -3.5, "e": -5.0, "n": -5.5}
    counter = tc.TokenCounter(scores)

    def best(word):
        ways = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            own = [(ways[end - 1][0] + size * counter.unknown, ways[end - 1][1] - size)]
            own += [(ways[s][0] + scores[word[s:end]], ways[s][1] - 1) for s in range(end) if word[s:end] in scores]
            ways.append(max(own))
        return -ways[-1][1]

    want = sorted(((i, sum(best("▁" + w.decode()) for w in t.encode().split())) for i, t in texts), key=repr)
    assert sorted(map(tuple, tc.token_counts(docs, scores).collect()), key=repr) == want


def test_archives_round_trip(spark):
    long = "<p>" + "äx" * 200 + "</p>"
    noise = "".join(map(chr, np.random.default_rng(1).integers(32, 50_000, 40_000)))
    pages = [(5, "http://a", long), (3, "http://b", long), (9, None, long), (1, "http://c", "short"),
             (2, "http://d", "short"), (4, "http://e", None), (6, "http://f", noise), (7, "bad\r\nurl: x", "\r\n\r\nWARC/")]
    path = tempfile.mkdtemp(prefix="archives-") + "/a"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    for size in (warc.RANGE_BYTES, 777):
        got = {r.page_id: r for r in warc.read_archives(spark, path, size).collect()}
        assert len(got) == len(pages)
        for page, _, html in pages:
            payload, revisit = (html or "").encode(), html == long and page != 3
            assert (got[page].record_type, got[page].refers_to) == (("revisit", 3) if revisit else ("response", None))
            assert got[page].payload_digest == hashlib.sha256(payload).hexdigest()
            assert got[page].payload_bytes == len(payload) and got[page].payload == (b"" if revisit else payload)


def test_false_magic_is_not_a_record():
    record = b"WARC/1.1\r\n\r\n" + warc.MAGIC * 50
    stored = zlib.compressobj(0, zlib.DEFLATED, 31)  # uncompressed blocks keep the magic visible
    data = (stored.compress(record) + stored.flush()) * 3
    cuts = [0, 20, 90, len(data) // 2, len(data)]
    parts = [list(warc.records_in_range(io.BytesIO(data), a, b)) for a, b in zip(cuts, cuts[1:])]
    assert sum(parts, []) == [record] * 3


def test_digest_and_length_are_those_of_the_payload():
    # A header made up for the test that does not match its payload.
    record = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha256:00\r\nX-Payload-Length: 9\r\n"
              b"Content-Length: 3\r\n\r\nabc\r\n\r\n")
    got = warc._fields(record)
    assert (got["payload_digest"], got["payload_bytes"]) == (hashlib.sha256(b"abc").hexdigest(), 3)


@pytest.mark.parametrize("size", [50, 60_000])
def test_damaged_records_are_an_error(size):
    # Damage made up for the test: one archive is cut off, one has a changed checksum.
    noise = np.random.default_rng(2).integers(0, 256, size, dtype=np.uint8).tobytes()
    packer = zlib.compressobj(wbits=31)
    member = packer.compress(b"WARC/1.1\r\n\r\n" + noise) + packer.flush()
    assert len(list(warc.records_in_range(io.BytesIO(member * 2), 0, 2 * len(member)))) == 2
    for data in (member + member[:-20], member + member[:-8] + bytes(8)):
        with pytest.raises(ValueError, match="cannot be unpacked"):
            list(warc.records_in_range(io.BytesIO(data), 0, len(data)))
