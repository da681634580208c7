"""The corpus pipeline's result: whole documents, none left twice, nothing for empty tables."""

import tempfile
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from fundrecon.llm.near_copies import near_copies


@pytest.fixture(scope="module")
def folder(docs, spark):
    path = tempfile.mkdtemp(prefix="corpus-")
    docs.select("doc_id", "text", "lang", "source").write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(12)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_leave_one_of_each_text(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        assert docs.columns == columns, name
    texts = Counter(r.text or "" for r in docs.collect())
    assert len(texts) > 10 and set(texts.values()) == {1}
    components = [r.component_id for r in near_copies(docs).where("n_shingles > 0 and doc_id is not null").collect()]
    assert len(set(components)) == len(components)


def test_every_packed_document_is_whole(spark, folder):
    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, folder).collect():
        pieces[r.doc_id].append(r)
    given = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    assert len(pieces) > 5 and pieces.keys() <= given
    for doc, own in pieces.items():
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            assert r.start == at or doc is None
            at = r.start + r.length
        assert at == own[0].doc_tokens or doc is None
    places = [(r.sequence_id, r.offset) for own in pieces.values() for r in own]
    assert len(set(places)) == len(places)


def test_empty_tables(spark, folder):
    empty = tempfile.mkdtemp(prefix="corpus-")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
