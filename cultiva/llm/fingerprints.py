"""Lempel-Ziv phrase fingerprints of whole texts.

A text is parsed into phrases as a dictionary coder does: each phrase is the longest one seen before in the text, and one word more.
Texts that would compress well together share phrases.  The fingerprint keeps the smallest of each of many hashes over the set of
phrases, so the share of equal places estimates the overlap of two texts' phrases.

To compare every document with the next one, texts are brought into ranges of doc_id and sorted there: one shuffle.  The first
document of each range also goes to the end of the range before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cultiva.llm.scratch import text_slices
from cultiva.llm.words import text_block, word_hashes

PLACES = 64
#: Documents in a range (about), and ranges at most.
RANGE_DOCS = 2000
MAX_RANGES = 10_000

_NO_ID = -(1 << 63)
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, PLACES, np.uint64) * np.uint64(2) + np.uint64(1)


def phrases(words: list[int]) -> set[int]:
    """Hashes of the distinct dictionary phrases of a sequence of word hashes."""
    seen: set[int] = set()
    phrase = 0
    for word in words:
        phrase = hash((phrase, word))
        if phrase not in seen:
            seen.add(phrase)
            phrase = 0
    return seen


def _signature(found: set[int]) -> np.ndarray:
    """For each of 64 hash functions, 16 bits of the smallest value over the phrases; zeros without phrases."""
    if not found:
        return np.zeros(PLACES, np.uint16)
    values = np.fromiter(found, np.int64, len(found)).view(np.uint64)
    least = np.full(PLACES, ~np.uint64(0))
    with np.errstate(over="ignore"):
        for i in range(0, len(values), 4096):
            np.minimum(least, (values[i : i + 4096, None] * _FACTORS).min(0), out=least)
        return (least * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.uint16)


def signatures(texts: list[str]) -> list[np.ndarray]:
    """The fingerprint of each text as an array.  Equal texts have equal fingerprints."""
    hashes, counts = word_hashes(*text_block(pa.array(texts, pa.large_string())))
    values, out, at = hashes.view(np.int64).tolist(), [], 0
    for n in counts.tolist():
        out.append(_signature(phrases(values[at : at + n])))
        at += n
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by range and doc_id; each is handed out once the row behind it is known."""
    held = None
    for batch in text_slices(batches):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        rows = list(zip(batch.column("range").to_pylist(), batch.column("ahead").to_pylist(), batch.column("doc_id").to_pylist(), texts, signatures(texts), strict=True))
        rows = [held, *rows] if held else rows
        held = rows[-1]
        now = [(a, b) for a, b in zip(rows, rows[1:], strict=False) if not a[1] and a[0] == b[0]]
        edited = [a[3][: len(a[3]) - len(a[3]) // 4] + b[3][: len(a[3]) // 4] for a, b in now]
        others = signatures(edited)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([a[2] for a, _ in now], pa.int64()),
                pa.array([len(a[3]) for a, _ in now], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array([a[4].astype(">u2").tobytes().hex() for a, _ in now], pa.string()),
                pa.array([e.astype(">u2").tobytes().hex() for e in others], pa.string()),
                pa.array([likeness(a[4], e) for (a, _), e in zip(now, others, strict=True)], pa.float64()),
                pa.array([likeness(a[4], b[4]) for a, b in now], pa.float64()),
            ],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited text, and how alike they are.

    The edited text has its last quarter (in code points, rounded down) replaced by the start of the next document in order of doc_id; the
    last document is followed by the first.  One row per row of ``docs(doc_id, text)``: ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``.  A null text counts as empty.  Rows without a doc_id come first; rows with equal doc_id
    follow each other in an order set by their texts.  A text without words has a fingerprint of zeros.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("place"))
    ids = rows.select("place")
    ranges = min(ids.count() // RANGE_DOCS + 1, MAX_RANGES)
    cuts = ids.agg(F.percentile_approx("place", [i / ranges for i in range(1, ranges)] or [0.5], 20 * ranges)).first()[0]
    # Each range starts at its cut; the first also holds all smaller ids.
    edges = [-float("inf"), *sorted({float(c) for c in cuts or [0]}), float("inf")]
    ranged = Bucketizer(splits=edges, inputCol="at", outputCol="range")
    number = lambda df: ranged.transform(df.withColumn("at", F.col("place").cast("double"))).withColumn("range", F.col("range").cast("int"))
    firsts = sorted((r["range"], r["first"]) for r in number(ids).groupBy("range").agg(F.min("place").alias("first")).collect())
    ahead = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    spark = docs.sparkSession
    ahead = spark.createDataFrame(ahead, "place long, range int")
    own = number(rows).select("range", F.lit(False).alias("ahead"), "place", "doc_id", "text")
    next_ones = rows.join(F.broadcast(ahead), "place").select("range", F.lit(True).alias("ahead"), "place", "doc_id", "text")
    return (
        own.unionAll(next_ones)
        .repartition("range")
        .sortWithinPartitions("range", "ahead", "place", F.xxhash64("text"))
        .mapInArrow(
            _compare,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
        )
    )
