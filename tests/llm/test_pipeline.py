"""The corpus pipeline over given documents and made-up odd ones."""

import os

import pytest
from citydesk.sources.tables import read_table

corpus_pipeline = pytest.importorskip("corpus_pipeline")

PROSE = " ".join(f"plain{i} words{i * 7 % 50}" for i in range(60))


@pytest.fixture
def folder(spark, data_root, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, os.path.join(data_root, "sf0.001"), name).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_pipeline_takes_odd_documents(spark, folder):
    given = read_table(spark, folder, "documents")
    leak = max((r.text for r in read_table(spark, folder, "benchmark").collect() if r.text), key=len)
    odd = [
        (-1, None),
        (-2, ""),
        (-3, PROSE),
        (-4, PROSE),  # exact copy
        (-5, PROSE + " end"),  # near copy
        (None, PROSE + " stop"),
        (None, "quite another text without an id"),
        (-6, "first text of a repeated id"),
        (-6, "second text of a repeated id"),
        (-7, f"Before. {leak} After."),
        (-8, "long text " + " ".join(f"w{i}" for i in range(5000))),
    ]
    docs = spark.createDataFrame([(i, text, "en", "made-up", len(text or "")) for i, text in odd], given.schema)
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), name)
    pieces = docs.collect()
    ids = [r.doc_id for r in pieces if r.piece == 0]
    assert len([i for i in ids if i in (-3, -4, -5)]) <= 1
    assert ids.count(-6) == 2
    assert -7 not in ids
    assert -8 in ids
    assert len([i for i in ids if i in (-1, -2)]) == 1  # null and empty texts are equal
    assert 1 <= ids.count(None) <= 2


def test_empty_table(spark, folder):
    docs = read_table(spark, folder, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), name)
    assert docs.count() == 0
