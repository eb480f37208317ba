"""Every stage of the corpus pipeline on odd rows: missing and repeated ids, NULLs, empty tables."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i}" for i in range(200))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder with labels only; the stages take the documents as an argument."""
    path = tmp_path_factory.mktemp("labels")
    spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, s, 1) for i, t, s in texts], SCHEMA)


def kept(df):
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_one_copy_stays_whatever_its_id(spark, folder):
    rows = docs(spark, [(1, LONG, "a"), (1, LONG + "\n", "a"), (None, "clean and alone", "a"), (1, "another text", None), (2, None, "a"), (None, "", "b")])
    found = kept(corpus_pipeline.distinct_documents(spark, rows, folder))
    assert found == {(1, LONG + "\n"): 1, (None, "clean and alone"): 1, (1, "another text"): 1, **{k: 1 for k in found if not k[1]}} and sum(found.values()) == 4


def test_one_near_copy_stays_whatever_its_id(spark, folder):
    near = LONG.replace("word100 ", "")
    rows = docs(spark, [(3, LONG, "a"), (3, near, "a"), (None, near + " end", "b"), (None, "clean and alone", "a"), (4, None, None)])
    found = kept(corpus_pipeline.dissimilar_documents(spark, rows, folder))
    assert sum(found.values()) == 3 and found[None, "clean and alone"] == found[4, None] == 1


def test_mixing_takes_no_row_more_often_than_allowed(spark, folder):
    rows = docs(spark, [(7, f"{LONG} {i}", s) for i in range(12) for s in ("a", "b", None)] + [(None, LONG, "a"), (8, None, "c")])
    found = kept(corpus_pipeline.mixed_documents(spark, rows, folder))
    words = sum(n * len((t or "").split()) for (_, t), n in found.items())
    assert words == pytest.approx(37 * 201, rel=0.05)
    # Every text but the first stands in three rows, and a row is taken three times at most.
    assert max(found.values()) <= 9


def test_stages_take_empty_tables_and_pack_every_document(spark, folder):
    empty = docs(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
    rows = docs(spark, [(1, LONG, "a"), (1, LONG, "a"), (None, "x", None), (2, None, "a")])
    packed = corpus_pipeline.packed_documents(spark, rows, folder).collect()
    assert Counter(r["doc_id"] for r in packed) == {1: 2, None: 1, 2: 1}
    assert kept(corpus_pipeline.good_documents(spark, rows, folder)) <= Counter((r["doc_id"], r["text"]) for r in rows.collect())
