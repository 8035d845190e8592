"""Token counts of whole texts by a two-tier lookup in the map tasks.

The first tier is a compact table of the most frequent words and their token counts, counted over
all texts and broadcast.  Every map task counts with bounded memory and passes on only its top words.  Words the table lacks are encoded
once by each worker and kept there.  The table only decides what is looked up faster; every text is counted in full.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cultiva.llm.scratch import text_slices, written
from cultiva.llm.wordcache import WordCache, shared_cache, special_strings, tokenizer

#: Entries of the broadcast table, and words that a map task passes on for it (at most).
TABLE_WORDS, TASK_WORDS = 50_000, 10_000

_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the one white-space character before it; of more white space, all but the last stands alone.
UNIT = re.compile(f"[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]?[^{_WHITE}]+")


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in text_slices(batches):
        for text in batch.column("text").to_pylist():
            counts.update(UNIT.findall(text or ""))
        if len(counts) > 10 * TABLE_WORDS:
            counts = Counter(dict(counts.most_common(TABLE_WORDS)))
    top = counts.most_common(TASK_WORDS)
    yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])


def frequent_words(docs: DataFrame, path: str) -> dict[str, int]:
    """Token counts of the most frequent words in all texts: at most ``TABLE_WORDS`` entries.

    Words are grouped by the size of their count, in steps of a tenth; the groups that fit into the table go in whole.  So only
    the table's own words reach the driver.
    """
    top = docs.select("text").mapInArrow(_common, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = written(top.withColumn("step", F.floor(F.log("n") * 10).cast("int")), "frequent-words")
    least, held = None, 0
    for r in top.groupBy("step").count().orderBy(F.desc("step")).collect():
        held += r["count"]
        if held > TABLE_WORDS:
            break
        least = r["step"]
    words = [r["word"] for r in top.where(F.col("step") >= F.lit(least)).select("word").collect()]
    made = tokenizer(path).encode_batch_fast(words, add_special_tokens=False)
    return {w: len(e) for w, e in zip(words, made, strict=True)}


def token_counts(docs: DataFrame, tokenizer_path: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every text of ``docs(doc_id, text)``, and whether it has more than ``limit`` tokens.

    One row per input row: ``doc_id, n_bytes, n_tokens, over_limit``.  A null text counts as empty
    (0 bytes, 0 tokens); repeated rows and null ids are kept.  The counts are those of
    the tokenizer's own encoding without added special tokens; special strings in a text
    are single tokens, as the library takes them.  The tokenizer keeps white space with the next word; by default it is
    ``byte_bpe_50k.json`` in $TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    table = docs.sparkSession.sparkContext.broadcast(frequent_words(docs, path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = table.value
        rare = shared_cache("counts", path, lambda: WordCache(path, len, int.__add__))
        special = special_strings(path)
        for batch in text_slices(batches, keep_words=True):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            units = [UNIT.findall(t) for t in texts]
            rare.learn(set().union(*units) - frequent.keys())
            known = rare.known
            counts = []
            for text, parts in zip(texts, units, strict=True):
                if any(s in text for s in special):
                    counts.append(len(tokenizer(path).encode(text, add_special_tokens=False)))
                else:
                    counts.append(sum([frequent[u] if u in frequent else known[u] for u in parts]))
            sizes = [len(t.encode()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array([c > limit for c in counts])],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
