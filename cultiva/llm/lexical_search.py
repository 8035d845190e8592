"""Ranked search for many queries over all documents: Block-Max MaxScore on compressed postings.

Documents are indexed where they lie.  Each index shard (a few million term occurrences) is one row: its documents, and for each
term its postings in compressed blocks, with the counts that bound what a block can score.  Only terms that the queries use are indexed.

Every task searches its shards for all queries of a block.  A query's terms are taken in the order of their
bounds; once the terms that are left cannot lift a new document into the best ones, they stop naming candidates.  For these terms the block
maxima reject candidates first, and only blocks that still hold one are decompressed.  The best documents found so far carry over from shard to
shard, and the tasks' heaps are merged at the end.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cultiva.llm.scratch import text_slices, written
from cultiva.llm.words import text_block, word_hashes

TOP = 20
BLOCK_DOCS = 128
#: A shard is closed when it holds so many postings or documents.
SHARD_POSTINGS = 4_000_000
SHARD_DOCS = 500_000
#: Queries are searched in blocks of so many characters of text, which bounds what is broadcast.
QUERY_CHARS = 4_000_000

_NO_ID = (1 << 63) - 1
_TERM_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

SHARD = (
    "n_docs long, n_terms long, doc_ids array<long>, lengths array<int>, terms array<long>, df array<long>, first_block array<int>,"
    " block_last array<int>, first_peak array<int>, peak_tf array<int>, peak_length array<int>, blocks array<binary>"
)
_TYPES = {"array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()), "array<binary>": pa.list_(pa.binary()), "long": pa.int64()}
_FIELDS = [tuple(f.split()) for f in SHARD.split(",")]


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the terms of all texts in order, and the number of terms of each: letters, digits and all beyond ASCII."""
    hashes, counts = word_hashes(*text_block(texts), _TERM_BYTES)
    return hashes.view(np.int64), counts


def _peaks(tf: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The postings that no other one beats in both count and shortness: one of them scores highest, whatever the corpus."""
    order = np.lexsort((-tf, length))
    tf, length = tf[order], length[order]
    best = np.maximum.accumulate(tf)
    top = np.concatenate(([True], best[1:] > best[:-1]))
    return tf[top], length[top]


class _Shard:
    """Postings that are collected until they make a shard."""

    def __init__(self) -> None:
        self.ids, self.lengths, self.postings = [], [], []
        self.n_docs = self.n_postings = 0

    def add(self, ids: np.ndarray, hashes: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> None:
        doc = np.repeat(np.arange(len(counts)), counts)
        at = np.searchsorted(wanted, hashes)
        at[at == len(wanted)] = 0
        hit = wanted[at] == hashes if len(wanted) else np.zeros(len(hashes), bool)
        key, tf = np.unique(at[hit] * len(counts) + doc[hit], return_counts=True)
        self.postings.append((key // len(counts), key % len(counts) + self.n_docs, tf))
        self.ids.append(ids)
        self.lengths.append(counts)
        self.n_docs += len(counts)
        self.n_postings += len(key)

    def row(self, wanted: np.ndarray) -> pa.RecordBatch:
        lengths = np.concatenate(self.lengths)
        term, doc, tf = (np.concatenate(c) for c in zip(*self.postings, strict=True))
        order = np.lexsort((doc, term))
        term, doc, tf = term[order], doc[order], tf[order]
        starts = np.flatnonzero(np.concatenate(([True], term[1:] != term[:-1]))) if len(term) else np.zeros(0, np.int64)
        first_block, last, first_peak, peak_tf, peak_length, blocks = [0], [], [0], [], [], []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(term)], strict=False):
            for i in range(start, end, BLOCK_DOCS):
                k = min(i + BLOCK_DOCS, end)
                most, short = _peaks(tf[i:k], lengths[doc[i:k]])
                peak_tf += most.tolist()
                peak_length += short.tolist()
                first_peak.append(len(peak_tf))
                last.append(doc[k - 1])
                gaps = np.diff(doc[i:k], prepend=0)
                blocks.append(zlib.compress(np.concatenate((gaps, tf[i:k])).astype("<i4").tobytes(), 1))
            first_block.append(len(blocks))
        has_terms = lengths > 0
        values = [
            int(has_terms.sum()), int(lengths.sum()), np.concatenate(self.ids), lengths, wanted[term[starts]], np.diff([*starts, len(term)]),
            first_block, last, first_peak, peak_tf, peak_length, blocks,
        ]
        return pa.RecordBatch.from_arrays([pa.array([v], _TYPES[t]) for v, (_, t) in zip(values, _FIELDS, strict=True)], [n for n, _ in _FIELDS])


def _index(wanted, shard_postings: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, shard = wanted.value, _Shard()
        for batch in text_slices(batches):
            hashes, counts = term_hashes(batch.column("text"))
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            shard.add(ids, hashes, counts, terms)
            if shard.n_postings >= shard_postings or shard.n_docs >= SHARD_DOCS:
                yield shard.row(terms)
                shard = _Shard()
        if shard.n_docs:
            yield shard.row(terms)

    return run


class Query(NamedTuple):
    """Weight of each distinct term of a query, times its repeats in the query."""

    terms: np.ndarray
    weights: np.ndarray


class Corpus(NamedTuple):
    """Documents with terms, and all their terms."""

    n_docs: int
    n_terms: int

    def weight(self, df: int) -> int:
        return math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * df + 1)))

    def share(self, tf: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term adds for each unit of its weight: more for a higher count, less in a longer document."""
        m = 100 - 25 + (25 * length.astype(np.int64) * self.n_docs) // max(self.n_terms, 1)
        tf = tf.astype(np.int64)
        return (1_000_000_000 * tf) // (1000 * tf + 12 * m)


class _Lists:
    """The postings of one shard, with the bounds of its blocks under the corpus statistics."""

    def __init__(self, row: dict[str, np.ndarray], blocks: pa.Array, corpus: Corpus):
        self.row, self.blocks, self.corpus = row, blocks, corpus
        self.terms = row["terms"]
        peaks = corpus.share(row["peak_tf"], row["peak_length"])
        self.block_max = np.maximum.reduceat(peaks, row["first_peak"][:-1]) if len(peaks) else peaks
        self.term_max = np.maximum.reduceat(self.block_max, row["first_block"][:-1]) if len(peaks) else peaks
        self.opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, b: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and what the term adds to each for a unit of weight.  Blocks stay open while the shard is searched."""
        if b not in self.opened:
            raw = np.frombuffer(zlib.decompress(self.blocks[b].as_py()), "<i4")
            doc = np.cumsum(raw[: len(raw) // 2])
            self.opened[b] = doc, self.corpus.share(raw[len(raw) // 2 :], self.row["lengths"][doc])
        return self.opened[b]

    def postings(self, blocks: list[int]) -> tuple[np.ndarray, np.ndarray]:
        parts = [self.block(b) for b in blocks]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def best_in_shard(lists: _Lists, query: Query, least: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of the shard (by place) that may be among the ``top`` with at least the score ``least``, and their scores."""
    at = np.searchsorted(lists.terms, query.terms)
    at[at == len(lists.terms)] = 0
    here = np.flatnonzero((lists.terms[at] == query.terms) & (query.weights > 0)) if len(lists.terms) else []
    docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(here):
        return docs, scores
    at, weights = at[here], query.weights[here]
    bounds = weights * lists.term_max[at]
    order = np.argsort(-bounds, kind="stable")
    at, weights, bounds = at[order], weights[order], bounds[order]
    left = np.concatenate((np.cumsum(bounds[::-1])[::-1], [0]))  # what this list and all after it can add at most
    first_block, block_last = lists.row["first_block"], lists.row["block_last"]
    for k, (term, weight) in enumerate(zip(at.tolist(), weights.tolist(), strict=True)):
        if len(scores) >= top:
            least = max(least, int(np.partition(scores, len(scores) - top)[len(scores) - top]))
        blocks = range(first_block[term], first_block[term + 1])
        if left[k] >= least:  # essential: a document found here for the first time can still be one of the best
            found, share = lists.postings(list(blocks))
            both = np.concatenate((docs, found))
            docs, place = np.unique(both, return_inverse=True)
            added = np.concatenate((scores, weight * share))
            order = np.argsort(place, kind="stable")
            scores = np.add.reduceat(added[order], np.searchsorted(place[order], np.arange(len(docs)))) if len(docs) else added
            continue
        stay = scores + left[k] >= least
        docs, scores = docs[stay], scores[stay]
        if not len(docs):
            break
        block = blocks.start + np.searchsorted(block_last[blocks.start : blocks.stop], docs)
        inside = block < blocks.stop
        most = np.zeros(len(docs), np.int64)
        most[inside] = weight * lists.block_max[block[inside]]
        stay = scores + most + left[k + 1] >= least
        docs, scores, block, inside = docs[stay], scores[stay], block[stay], inside[stay]
        if inside.any():
            found, share = lists.postings(np.unique(block[inside]).tolist())
            place = np.searchsorted(found, docs)
            place[place == len(found)] = 0
            hit = found[place] == docs
            scores[hit] += weight * share[place[hit]]
    return docs, scores


def _search(shared, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, queries = shared.value
        heaps = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for i in range(len(batch)):
                row = {n: batch.column(n)[i].values.to_numpy(zero_copy_only=False) for n, t in _FIELDS if t in ("array<int>", "array<long>")}
                lists = _Lists(row, batch.column("blocks")[i].values, corpus)
                for q, query in enumerate(queries):
                    ids, scores = heaps[q]
                    docs, new = best_in_shard(lists, query, int(scores[-1]) if len(scores) >= top else 1, top)
                    if len(docs):
                        ids, scores = np.concatenate((ids, row["doc_ids"][docs])), np.concatenate((scores, new))
                        order = np.lexsort((ids, -scores))[:top]
                        heaps[q] = ids[order], scores[order]
        sizes = [len(h[0]) for h in heaps]
        if sum(sizes):
            columns = [np.repeat(np.arange(len(queries)), sizes), np.concatenate([h[0] for h in heaps]), np.concatenate([h[1] for h in heaps])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "doc_id", "score"])

    return run


def _search_block(docs: DataFrame, items: list[tuple], top: int, shard_postings: int) -> DataFrame:
    """``item_id, item`` (place in ``items``), ``doc_id`` and ``score`` of the best documents that each task found."""
    spark = docs.sparkSession
    hashes, counts = term_hashes(pa.array([text for _, text in items], pa.string()))
    wanted = np.unique(hashes)
    index = written(docs.mapInArrow(_index(spark.sparkContext.broadcast(wanted), shard_postings), SHARD), "search-index")
    corpus = Corpus(*index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first())
    lists = index.select(F.explode(F.arrays_zip("terms", "df")).alias("list"))
    sums = lists.groupBy("list.terms").agg(F.sum("list.df").alias("df")).toArrow()
    weights = {t: corpus.weight(df) for t, df in zip(sums.column("terms").to_pylist(), sums.column("df").to_pylist(), strict=True)}
    queries, start = [], 0
    for n in counts.tolist():
        repeats = sorted(Counter(hashes[start : start + n].tolist()).items())
        start += n
        terms, times = np.array([t for t, _ in repeats], np.int64), [n * weights.get(t, 0) for t, n in repeats]
        queries.append(Query(terms, np.array(times, np.int64)))
    found = index.mapInArrow(_search(spark.sparkContext.broadcast((corpus, queries)), top), "item long, doc_id long, score long")
    names = spark.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(items)], "item long, item_id long")
    return found.join(F.broadcast(names), "item")


def _blocks(items: DataFrame) -> Iterator[list[tuple]]:
    block, held = [], 0
    for item_id, text in items.orderBy("item_id", "text").toLocalIterator():
        if block and held + len(text) > QUERY_CHARS:
            yield block
            block, held = [], 0
        block.append((item_id, text))
        held += len(text)
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, top: int = TOP, shard_postings: int = SHARD_POSTINGS) -> DataFrame:
    """The ``top`` documents of ``docs(doc_id, text)`` for the text of each row of ``items(item_id, text)``.

    Returns ``item_id, rank`` (from 1), ``doc_id, score``: highest scores first, equal ones by ascending doc_id, none of 0.
    A term is a run of letters, digits and characters beyond ASCII, with A-Z lower-cased.  Null and empty texts have none: such documents are never
    found and such items find nothing.  Repeated items count once; different texts under one item_id are
    ranked apart.  Repeated documents are all ranked; those without a doc_id come last among equal scores.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    result = None
    for block, texts in enumerate(_blocks(asked)):
        found = _search_block(rows, texts, top, shard_postings).withColumn("block", F.lit(block))
        result = found if result is None else result.unionAll(found)
    if result is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = Window.partitionBy("block", "item").orderBy(F.desc("score"), "doc_id")
    return (
        result.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("item_id", "rank", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "score")
    )
