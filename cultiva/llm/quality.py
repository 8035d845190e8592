"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages.  Each passage is encoded by its hashed byte trigrams, which tell words from strings of letters, and by its mix of
letters, digits and marks.  Gated attention (Ilse, Tomczak and Welling, 2018) weighs the
passages, and the weighted mean is scored.  Only documents are labelled; the attention learns by
itself which passages give a bad document away.

The model is trained in one task with a bounded sample of labelled documents; only its weights reach the driver.  Scoring is one pass over
the texts in the map tasks.  A score depends on the text alone.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cultiva.llm.scratch import free_word_caches, release_memory, text_slices
from cultiva.llm.words import text_block

#: Labelled documents that the model is trained on, at most.
MAX_TRAINING_DOCS = 10_000
#: Passages of a document that the model is trained on, at most; longer texts give evenly spaced ones.  Scores use all passages.
MAX_TRAINING_PASSAGES = 32
PASSAGE_BYTES = 512
#: Texts that are encoded at once.  Encoding takes about 80 bytes for each byte of text.
BLOCK_BYTES = 1 << 20
#: Buckets that byte trigrams are hashed into.
BUCKETS = 256
THRESHOLD = 0.7
HELD_OUT = 2

_WIDTH, _EPOCHS, _BATCH, _RATE = 16, 25, 500, 0.01
#: Pull of the encoder's weights towards zero, so that few labelled documents don't overrate single trigrams.
_DECAY = 0.01


def _byte_kinds() -> np.ndarray:
    """Kind of each byte: letters, digits, white space and non-ASCII bytes by group, each mark by itself."""
    kinds = np.arange(256) % 32 + 8
    kinds[:32], kinds[127:] = 5, 6
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    kinds[marks] = np.arange(len(marks)) + 7
    for group, chars in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n")):
        kinds[[ord(c) for c in chars]] = group
    return kinds


_KINDS = _byte_kinds()
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint32)
N_KINDS = int(_KINDS.max()) + 1
N_FEATURES = N_KINDS + BUCKETS + 1


def passages(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encoded passages of consecutive texts, and the index of each text's first one.

    A text of n bytes has ceil(n / 512) passages, an empty one has a passage of zeros.  A passage is the square
    roots of the shares of its bytes' kinds and of its trigrams' buckets, and its length.
    """
    sizes = np.diff(offsets)
    count = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.concatenate(([0], np.cumsum(count)))
    within = np.arange(len(raw)) - np.repeat(offsets[:-1], sizes)
    of = np.repeat(first[:-1], sizes) + within // PASSAGE_BYTES
    kinds = np.bincount(of * N_KINDS + _KINDS[raw], minlength=first[-1] * N_KINDS).reshape(-1, N_KINDS)
    length = kinds.sum(1, keepdims=True)
    low = _LOWER[raw]
    trigram = low[:-2] | (low[1:-1] << np.uint32(8)) | (low[2:] << np.uint32(16))
    bucket = (trigram * np.uint32(0x9E3779B1)) >> np.uint32(24)
    whole = of[:-2] == of[2:]
    grams = np.bincount(of[:-2][whole] * BUCKETS + bucket[whole], minlength=first[-1] * BUCKETS).reshape(-1, BUCKETS)
    shares = np.hstack([kinds, grams]) / np.maximum(length, 1)
    return np.hstack([np.sqrt(shares), length / PASSAGE_BYTES]).astype(np.float32), first[:-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class AttentionModel:
    """Gated-attention pooling over encoded passages, trained with Adam on the log loss."""

    def __init__(self, features: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = {"W": (features, _WIDTH), "b": _WIDTH, "V": (_WIDTH, _WIDTH), "U": (_WIDTH, _WIDTH), "w": _WIDTH, "c": _WIDTH, "d": 1}
        self.p = {k: rng.normal(0, 0.03 if k == "W" else 0.3, s) for k, s in shapes.items()}
        self.mean, self.scale = np.zeros(features, np.float32), np.ones(features, np.float32)

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        p, bag = self.p, np.repeat(np.arange(len(first)), np.diff([*first, len(x)]))
        h = np.tanh(x @ p["W"] + p["b"])
        t, g = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        s = (t * g) @ p["w"]
        e = np.exp(s - np.maximum.reduceat(s, first)[bag])
        a = e / np.add.reduceat(e, first)[bag]
        z = np.add.reduceat(a[:, None] * h, first)
        return {"bag": bag, "h": h, "t": t, "g": g, "a": a, "z": z, "y": _sigmoid(z @ p["c"] + p["d"])}

    def scores(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward((x - self.mean) / self.scale, first)["y"]

    def _gradient(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.p, self._forward(x, first)
        h, t, g, a, bag = f["h"], f["t"], f["g"], f["a"], f["bag"]
        dy = (f["y"] - labels) / len(labels)
        dz = dy[:, None] * p["c"]
        along = (h * dz[bag]).sum(1)
        ds = a * (along - (f["z"] * dz).sum(1)[bag])
        dt, dg = ds[:, None] * p["w"] * g * (1 - t * t), ds[:, None] * p["w"] * t * g * (1 - g)
        dh = (a[:, None] * dz[bag] + dt @ p["V"].T + dg @ p["U"].T) * (1 - h * h)
        out = {"W": x.T @ dh, "b": dh.sum(0), "V": h.T @ dt, "U": h.T @ dg, "w": (t * g).T @ ds, "c": f["z"].T @ dy, "d": dy.sum(keepdims=True)}
        return {k: v + (_DECAY if k == "W" else 1e-4) * p[k] for k, v in out.items()}

    def fit(self, x: np.ndarray, sizes: list[int], labels: np.ndarray, seed: int = 0) -> AttentionModel:
        """Learn from consecutive bags of ``sizes`` passages in ``x``, which is scaled in place, as it is large."""
        rng = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(0), x.std(0) + np.float32(0.01)
        x -= self.mean
        x /= self.scale
        bags = np.split(x, np.cumsum(sizes)[:-1])
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        v = {k: np.zeros_like(x) for k, x in self.p.items()}
        step = 0
        for _ in range(max(_EPOCHS, 400 * _BATCH // max(len(bags), 1) // 4 + 1)):
            order = rng.permutation(len(bags))
            for i in range(0, len(order), _BATCH):
                part = order[i : i + _BATCH]
                sizes = [len(bags[j]) for j in part]
                first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
                step += 1
                for k, slope in self._gradient(np.concatenate([bags[j] for j in part]), first, labels[part]).items():
                    m[k] = 0.9 * m[k] + 0.1 * slope
                    v[k] = 0.999 * v[k] + 0.001 * slope * slope
                    self.p[k] = self.p[k] - _RATE * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
        return self


def held_out(doc_id: Column) -> Column:
    """Documents that are never learned from: the id's CRC-32 leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == HELD_OUT, F.lit(False))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, most=BLOCK_BYTES):
        x, first = passages(*text_block(batch.column("text")))
        ends = [*first[1:], len(x)]
        chosen = [np.unique(np.linspace(a, b - 1, min(b - a, MAX_TRAINING_PASSAGES)).astype(int)) for a, b in zip(first, ends, strict=True)]
        values = [x[rows].tobytes() for rows in chosen]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(values, pa.binary())], ["label", "passages"])


def _fitted(encoded: bytes | bytearray, sizes: list[int], targets: np.ndarray) -> AttentionModel:
    """A model of consecutive documents of ``sizes`` encoded passages; with one kind of label at most, it scores every text alike."""
    model = AttentionModel(N_FEATURES)
    if len(set(targets)) < 2:
        model.p = {k: np.zeros_like(v) for k, v in model.p.items()}
        model.p["d"] += 4.0 * (2 * targets.mean() - 1 if len(targets) else 0)
        return model
    return model.fit(np.frombuffer(encoded, np.float32).reshape(-1, N_FEATURES), sizes, targets)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the model fitted to all encoded documents of the task."""
    free_word_caches()
    encoded, sizes, targets = bytearray(), [], []
    for batch in batches:
        targets += batch.column("label").to_pylist()
        for value in batch.column("passages"):
            encoded += value.as_buffer()
            sizes.append(len(value.as_buffer()) // (4 * N_FEATURES))
    model = pickle.dumps(_fitted(encoded, sizes, np.array(targets)))
    del encoded
    release_memory()
    yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])


def train(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> AttentionModel:
    """A model fitted to at most ``max_docs`` documents of ``labels(doc_id, quality)`` outside the held-out part.

    With no labels, or only one kind of them, the model scores every text alike.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = (
        known.groupBy("doc_id").agg(F.max("quality").cast("double").alias("label")).orderBy(F.xxhash64("doc_id")).limit(max_docs)
    )
    encoded = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
        .mapInArrow(_encode, "label double, passages binary").withColumn("place", F.monotonically_increasing_id())
    )
    # The order of the examples decides the fit, so it is that of the documents however the shuffle delivers them.
    fitted = encoded.repartition(1).sortWithinPartitions("place").mapInArrow(_fit, "model binary").collect()
    return pickle.loads(fitted[0]["model"]) if fitted else _fitted(b"", [], np.array([]))


def _scored(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``docs`` with a ``quality_score`` for the whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=BLOCK_BYTES):
            scores = model.scores(*passages(*text_block(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "quality_score"])

    return docs.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", quality_score double")


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs(doc_id, text)``.

    The score estimates the chance that ``labels.quality`` is 1.  Null and empty texts are scored as an empty
    passage; repeated rows and null ids are kept (a null id isn't held out).
    """
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    model = train(plain, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=BLOCK_BYTES):
            scores = model.scores(*passages(*text_block(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return plain.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    names = {c: c if c == "text" else f"own_{i}" for i, c in enumerate(docs.columns)}  # none is called like the score
    scored = _scored(docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()]), train(docs, labels))
    return scored.where(F.col("quality_score") >= threshold).select(*[F.col(n).alias(c) for c, n in names.items()])
