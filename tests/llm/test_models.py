"""Near-duplicate vectors against all pairs, the quality model on held-out texts, and the components of long chains."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cultiva.llm.components import components
from cultiva.llm.quality import MAX_TRAINING_PASSAGES, N_FEATURES, AttentionModel, _encode, good_documents, quality_scores
from cultiva.llm.vector_dedup import near_vectors
from tests.llm.odd_texts import sentences

VECTORS = "vec_id long, embedding array<float>, label int, node string"


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 64))
    near = base[:20] + rng.normal(size=(20, 64)) * 0.15
    vectors = np.concatenate([base, near, base[:1], base[:1]]).astype(np.float32)
    rows = [(i, v.tolist(), 0 if i < 70 else 1 if i < 80 else 0, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 64, [float("nan")] + [1.0] * 63, [None] + [1.0] * 63, [1.0, 2.0]]
    rows += [(100 + i, v, 0, None) for i, v in enumerate(odd)] + [(200, vectors[0].tolist(), None, None)]
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[: len(vectors)]])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    out = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    assert [out[i]["n_links"] for i in range(len(vectors))] == (linked.sum(1) - 1).tolist()
    assert out[81]["component_id"] == 0 and not out[81]["kept"]
    assert all(out[i]["n_links"] == 0 and out[i]["kept"] for i in (*range(100, 106), 200))
    assert near_vectors(spark.createDataFrame([], VECTORS)).isEmpty()


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame([*chain, *star, (5, 5)], "u long, v long")).collect()}
    assert all(found[i] == 100 for i in range(101, 141)) and all(found[i] == 7 for i in range(200, 260))


def test_quality_is_learned_from_labels(spark):
    # Made-up junk: good sentences with a shouted tail.
    texts = [sentences(i, 12) + (" BUY NOW!! CLICK!!" * 20 if i % 3 == 0 else "") for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (500, None), (501, "")], "doc_id long, text string")
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    out = quality_scores(docs, labels).collect()
    held = [r for r in out if r["held_out"] and r["doc_id"] < 400]
    assert len(out) == 402 and len(held) > 60 and all(0 <= r["score"] <= 1 for r in out)
    assert sum(r["predicted"] == int(r["doc_id"] % 3 != 0) for r in held) >= 0.95 * len(held)
    kept = {r["doc_id"] for r in good_documents(docs, labels).collect()}
    assert kept == {r["doc_id"] for r in out if r["predicted"]}
    assert quality_scores(docs, labels.where("false")).count() == 402
    assert quality_scores(docs.where("false"), labels).isEmpty()


def test_quality_is_not_learned_on_the_driver(spark, monkeypatch):
    monkeypatch.setattr(AttentionModel, "fit", None)  # in this process alone
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "plain words").otherwise("#### 0000").alias("text"))
    out = quality_scores(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))).collect()
    assert len(out) == 40 and all(r["predicted"] == r["doc_id"] % 2 for r in out)


def test_quality_tells_words_from_shuffled_letters(spark):
    # Made-up junk: the same letters, digits and marks as ordinary sentences, in any order.
    rng = random.Random(8)
    texts = [sentences(i, 12) for i in range(600)]
    texts = [t if i % 2 else "".join(rng.sample(t, len(t))) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = quality_scores(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))).where("held_out").collect()
    assert len(out) > 100 and sum(r["predicted"] == r["doc_id"] % 2 for r in out) >= 0.98 * len(out)


def test_long_texts_give_evenly_spaced_passages_to_the_training():
    text = "".join(f"{i:06} word " for i in range(10_000))
    batch = pa.RecordBatch.from_pydict({"label": [1.0, 0.0, 0.0], "text": [text, "short", None]})
    sizes = [len(v) // (4 * N_FEATURES) for v in next(_encode(iter([batch]))).column("passages").to_pylist()]
    assert sizes == [MAX_TRAINING_PASSAGES, 1, 1]
