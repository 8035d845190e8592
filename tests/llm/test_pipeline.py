"""All stages of the corpus pipeline on small documents made up for the test."""

import os
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from cultiva.llm.mixing import mixed
from cultiva.llm.packing import encoded
from cultiva.llm.quality import good_documents
from cultiva.session import scratch_path
from tests.llm.odd_texts import LINE, sentences

CLASHING = "doc_id long, text string, source string, size string, target string, quality_score int, copies int, own string"


@pytest.fixture(scope="module")
def folder(spark):
    path, rows = scratch_path(spark, "pipeline-input"), []
    for i in range(300):
        text = sentences(i, 12)
        if i % 3 == 0:
            text += " BUY NOW!! CLICK!!" * 20  # made-up junk
        if i % 10 == 1:
            text = f"{LINE}\n{text}"
        rows.append((i, text, "ab"[i % 2]))
    rows += [(1000 + i, rows[i][1] + " Again.", "a") for i in (1, 2, 4)]  # near copies
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 3 != 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, folder)
        assert left.columns == docs.columns
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in pieces}
    good = {i for i in range(300) if i % 3}
    assert kept <= good
    # Both sources are as large, and a weighs 5 to b's 2: all of a stays, some of it twice, and four sevenths of b.
    assert {i for i in kept if i % 2 == 0} == {i for i in good if i % 2 == 0}
    assert 0.45 <= sum(i % 2 for i in kept) / sum(i % 2 for i in good) <= 0.7

    # The shared line stays in one document, and the tokens are those of the texts that are left.
    texts = {r["doc_id"]: r["text"] for r in left.collect()}
    assert kept == set(texts) and sum(LINE in t for t in texts.values()) <= 1
    # Copies of a document may be cut at different places, so tokens are counted place by place.
    tokens = defaultdict(Counter)
    for r in pieces:
        tokens[r["doc_id"]].update(enumerate(r["tokens"], r["start"]))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for doc_id, ids in zip(texts, encoded(list(texts.values()), path), strict=True):
        assert set(tokens[doc_id]) == set(enumerate([*memoryview(ids).cast("I"), 1]))
        assert len(set(tokens[doc_id].values())) == 1  # every copy is whole


def test_stages_keep_columns_named_like_their_own(spark, folder):
    docs = spark.createDataFrame([(i, sentences(i, 5), "ab"[i % 2], "s", "t", i, 4, "o") for i in range(40)], CLASHING)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    given = {r["doc_id"]: tuple(r) for r in docs.collect()}
    for out in (mixed(docs), good_documents(docs, labels)):
        assert out.columns == docs.columns
        rows = out.collect()
        assert rows and all(tuple(r) == given[r["doc_id"]] for r in rows)
