"""Remove passages that repeat across documents, by hashes of sliding sentence spans.

A sentence ends at a full stop, an exclamation or question mark or a line break.  It is also cut after words whose hash ends in three zero
bits, and after the lowest word of every ``WINDOW`` words in a row, so that a passage pasted into the middle of a sentence, or one without
marks, still has whole sentences of its own: any ``MIN_WORDS + 2 * WINDOW`` words in a row hold a span that depends on them alone.  From every sentence on, the run of sentences that first reaches ``MIN_WORDS`` words is a span, and every sentence ends a span too.  Spans are
compared by hash across all documents; the document with the smallest doc_id keeps a repeated span, the others lose its sentences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cultiva.llm.scratch import text_slices
from cultiva.llm.words import WHITE, mix, text_block, word_hashes

MIN_WORDS = 25
WINDOW = 8
_NO_ID = -(1 << 63)
_FACTOR = 0xD6E8FEB86659FD93
_BLANK = np.isin(np.arange(256), list(WHITE))
_STOPS = np.isin(np.arange(256), list(b".!?"))


def _lowest(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether a word is the lowest of some ``WINDOW`` words in a row of its text; equal words are equally low.

    Words whose hash ends in three zero bits are lower than all others, as sentences are cut after them anyway.
    """
    if len(hashes) < WINDOW:
        return np.zeros(len(hashes), bool)
    order = (hashes << np.uint64(61)) | (hashes >> np.uint64(3))
    windows = len(hashes) - WINDOW + 1
    least = order[:windows].copy()
    for j in range(1, WINDOW):
        np.minimum(least, order[j : j + windows], out=least)
    text_of = np.repeat(np.arange(len(counts)), counts)
    least[text_of[:windows] != text_of[WINDOW - 1 :]] = 0  # runs into the next text
    most = np.zeros(len(hashes), np.uint64)
    for j in range(WINDOW):
        np.maximum(most[j : j + windows], least, out=most[j : j + windows])
    return most == order


class _Sentences:
    """Sentences and spans of consecutive texts, as places in their words and bytes."""

    def __init__(self, texts: pa.Array, min_words: int):
        self.raw, self.offsets = text_block(texts)
        hashes, counts = word_hashes(self.raw, self.offsets)
        blank = _BLANK[self.raw]
        edge = np.zeros(len(self.raw) + 1, bool)
        edge[self.offsets] = True
        word = ~blank
        begins = np.flatnonzero(word & (np.concatenate(([True], blank[:-1])) | edge[:-1])) if len(word) else np.zeros(0, int)
        ends = np.flatnonzero(word & (np.concatenate((blank[1:], [True])) | edge[1:])) + 1 if len(word) else begins
        breaks = np.concatenate(([0], np.cumsum(self.raw == 10)))
        n = len(hashes)
        last = np.zeros(n + 1, bool)
        last[np.cumsum(counts)[counts > 0] - 1] = True
        if n:
            last[:n] |= _STOPS[self.raw[ends - 1]] | ((hashes & np.uint64(7)) == 0) | _lowest(hashes, counts)
            last[: n - 1] |= breaks[begins[1:]] > breaks[ends[:-1]]
        #: First word of each sentence, and the number of words.
        self.starts = np.concatenate(([0], np.flatnonzero(last[:n]) + 1))
        self.bytes_at = np.append(begins, len(self.raw))
        text_of = np.repeat(np.arange(len(counts)), counts)
        self.text = text_of[self.starts[:-1]] if n else np.zeros(0, int)
        stop = np.searchsorted(self.starts, self.starts[:-1] + min_words) if n else np.zeros(0, int)
        stop = np.maximum(stop, np.arange(len(stop)) + 2)  # at least two sentences
        whole = stop < len(self.starts)
        whole[whole] = self.text[stop[whole] - 1] == self.text[: len(stop)][whole]
        first, stop = np.flatnonzero(whole), stop[whole]
        # Sentences that end no span so far end one that starts as late as it can.
        ends = np.setdiff1d(np.arange(1, len(self.starts)), stop)
        begin = np.minimum(np.searchsorted(self.starts, self.starts[ends] - min_words, "right") - 1, ends - 2)
        fits = begin >= 0
        fits[fits] = self.text[begin[fits]] == self.text[ends[fits] - 1]
        first, stop = np.concatenate((first, begin[fits])), np.concatenate((stop, ends[fits]))
        order = np.argsort(first, kind="stable")
        self.first, self.stop = first[order], stop[order]
        with np.errstate(over="ignore"):
            up = np.multiply.accumulate(np.append(np.uint64(1), np.full(n, _FACTOR, np.uint64)))
            down = np.multiply.accumulate(np.append(np.uint64(1), np.full(n, pow(_FACTOR, -1, 1 << 64), np.uint64)))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[:n])))
            a, b = self.starts[self.first], self.starts[self.stop]
            self.spans = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64)).view(np.int64)

    def of_text(self, i: int) -> slice:
        return slice(*np.searchsorted(self.text[self.first], [i, i + 1]))


def _has_earlier(spans: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document holds the span, too."""
    order = np.argsort(docs, kind="stable")
    order = order[np.argsort(spans[order], kind="stable")]
    ordered = spans[order]
    begins = np.concatenate((np.ones(min(1, len(order)), bool), ordered[1:] != ordered[:-1]))
    first = order[np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))]
    found = np.zeros(len(order), bool)
    found[order] = docs[order] > docs[first]
    return found


def _spans(min_words: int):
    """Distinct spans of each text.

    Those that a smaller document of the same block of texts holds are known to be repeated.  They come in a row with the document as ``own`` key;
    so of a span that very many documents share, only one a block is compared with other blocks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            s = _Sentences(batch.column("text"), min_words)
            held = [np.unique(s.spans[s.of_text(i)]) for i in range(batch.num_rows)]
            spans, text = np.concatenate(held), np.repeat(np.arange(len(held)), [len(h) for h in held])
            docs = batch.column("doc").to_numpy()
            repeated = _has_earlier(spans, docs[text])
            for chosen in (~repeated, repeated):
                ends = np.concatenate(([0], np.cumsum(np.bincount(text[chosen], minlength=len(held))))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(spans[chosen]))
                own = pa.array(docs, mask=np.full(len(docs), chosen is not repeated))
                yield pa.RecordBatch.from_arrays([batch.column("doc"), own, lists], ["doc", "own", "spans"])

    return run


def _clean(min_words: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            s = _Sentences(batch.column("text"), min_words)
            per_text = np.bincount(s.text, minlength=batch.num_rows)
            firsts = np.concatenate(([0], np.cumsum(per_text)))
            texts, dropped = [], []
            for i, (text, repeated) in enumerate(zip(batch.column("text"), batch.column("repeated"), strict=True)):
                part = s.of_text(i)
                spans, first, stop = s.spans[part], s.first[part], s.stop[part]
                again = np.ones(len(spans), bool)  # also what the text itself said before
                again[np.unique(spans, return_index=True)[1]] = False
                if repeated.is_valid:
                    again |= np.isin(spans, repeated.values.to_numpy())
                if not again.any():
                    texts.append(text.as_py())
                    dropped.append(0)
                    continue
                size = int(per_text[i])
                change = np.bincount(first[again] - firsts[i], minlength=size + 1) - np.bincount(stop[again] - firsts[i], minlength=size + 1)
                gone = np.cumsum(change)[:size] > 0
                at = s.bytes_at[s.starts[firsts[i] : firsts[i + 1] + 1]].copy()
                at[0], at[-1] = s.offsets[i], s.offsets[i + 1]
                texts.append(b"".join(s.raw[at[j] : at[j + 1]].tobytes() for j in np.flatnonzero(~gone)).decode())
                dropped.append(int(gone.sum()))
            columns = {n: batch.column(n) for n in names} | {"text": pa.array(texts, pa.string())}
            counts = [pa.array(per_text, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns.values(), *counts], [*columns, "n_sentences", "n_dropped"])

    return run


def drop_repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Texts without the sentences that an earlier document, or the text itself further up, has in the same run.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  One row per input row: ``doc_id, text`` (what stays), ``n_sentences`` and
    ``n_dropped``.  Words are compared with A-Z lower-cased and white space ignored.  A document whose sentences all go has an empty text; null
    texts stay null.  Rows with equal doc_id count as one document and don't clear each other; rows without a doc_id count as the first one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keyed = docs.withColumn("doc", F.coalesce("doc_id", F.lit(_NO_ID)))
    spans = keyed.select("doc", "text").mapInArrow(_spans(min_words), "doc long, own long, spans array<long>")
    spans = spans.select("doc", "own", F.explode("spans").alias("span"))
    keeper = F.min("doc").over(Window.partitionBy("span", "own"))  # every span is shuffled once
    repeated = spans.withColumn("keeper", keeper).where("own is not null or doc <> keeper")
    repeated = repeated.groupBy("doc").agg(F.collect_set("span").alias("repeated"))
    return (
        keyed.join(repeated, "doc", "left")
        .select("doc_id", "text", "repeated")
        .mapInArrow(_clean(min_words, ["doc_id"]), "doc_id long, text string, n_sentences long, n_dropped long")
    )
