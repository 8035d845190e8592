"""Harmonic packing of tokenized documents into training sequences.

A piece of ``n`` tokens belongs to class ``capacity // n``: so many pieces of
its class fill a sequence, whatever their exact lengths.  Each task fills sequences of its own, one open
sequence for each class, so tasks never wait for each other and nothing is shuffled.
Documents are cut where that saves padding: a remainder of 1500 tokens becomes
1024 + 409 + 67, which fill sequences with 2, 5 and 30 pieces.

What is left in open sequences when a task ends is laid end to end and cut into full sequences
and a tail whose parts are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cultiva.llm.scratch import text_slices
from cultiva.llm.wordcache import WordCache, shared_cache, special_strings, tokenizer

CAPACITY = 2048
END_ID = 1
#: A remainder is cut when its class would leave more than this share of a sequence empty.
SLACK = 0.01

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def _id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def encoded(texts: list[str], path: str) -> Iterator[bytes]:
    """Token ids of each text as little-endian 32-bit numbers."""
    cache = shared_cache("ids", path, lambda: WordCache(path, _id_bytes, bytes.__add__, fold_case=True))
    special = [s for s in special_strings(path) if any(c.isspace() for c in s)]
    # The tokenizer ignores case but in special tokens, so fewer words differ in lower case.
    words = [_words(t.lower() if t.isascii() and "<" not in t else t) for t in texts]
    cache.learn(set().union(*words) if words else set())
    for text, parts in zip(texts, words, strict=True):
        if special and any(s in text for s in special):
            yield _id_bytes(tokenizer(path).encode(text, add_special_tokens=False).ids)
        else:
            yield b"".join(map(cache.known.__getitem__, parts))


def _words(text: str) -> list[str]:
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    return text.split(" ") if text else []


def cut(length: int, capacity: int = CAPACITY, slack: float = SLACK) -> list[int]:
    """Lengths of the pieces that a document of ``length`` tokens is cut into."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        fit = capacity // rest
        if capacity - fit * rest > slack * capacity and capacity // (fit + 1):
            pieces.append(capacity // (fit + 1))
            rest -= pieces[-1]
        else:
            pieces.append(rest)
            rest = 0
    return pieces


class _Sequences:
    """The sequences one task fills; full ones are handed out as rows."""

    def __init__(self, first_id: int, capacity: int, with_tokens: bool):
        self.next_id, self.capacity, self.with_tokens = first_id, capacity, with_tokens
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id, start: int, ids: bytes, doc_tokens: int) -> None:
        fit = self.capacity // (len(ids) // 4)
        pieces = self.open.setdefault(fit, [])
        pieces.append((doc_id, start, ids, doc_tokens))
        if len(pieces) == fit:
            self._close(self.open.pop(fit))

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            n = len(ids) // 4
            row = (doc_id, start, n, zlib.crc32(ids), doc_tokens, self.next_id, offset)
            self.rows.append((*row, ids) if self.with_tokens else row)
            offset += n
        self.next_id += 1

    def finish(self) -> None:
        """Cut what is left in open sequences into full ones and a tail of powers of two."""
        left = [p for fit in sorted(self.open) for p in self.open[fit]]
        self.open = {}
        total = sum(len(p[2]) // 4 for p in left)
        room, now = self._room(total), []
        for doc_id, start, ids, doc_tokens in left:
            while ids:
                part, ids = ids[: 4 * room], ids[4 * room :]
                now.append((doc_id, start, part, doc_tokens))
                start += len(part) // 4
                total -= len(part) // 4
                room -= len(part) // 4
                if not room:
                    self._close(now)
                    room, now = self._room(total), []

    def _room(self, total: int) -> int:
        return self.capacity if total >= self.capacity else 1 << (total.bit_length() - 1) if total else 0


def _pack(path: str, capacity: int, end_id: int, with_tokens: bool):
    end = end_id.to_bytes(4, "little")
    names = [f.split()[0] for f in PIECES.split(", ")] + ["tokens"] * with_tokens

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, pa.int64()) for c in list(zip(*rows, strict=True))[:7]]
        if with_tokens:
            ids = pa.py_buffer(b"".join(r[7] for r in rows))
            ends = pa.array([0, *(r[2] for r in rows)], pa.int32()).to_numpy().cumsum(dtype="int32")
            values = pa.Array.from_buffers(pa.int32(), len(ids) // 4, [None, ids])
            columns.append(pa.ListArray.from_arrays(pa.array(ends), values))
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _Sequences(TaskContext.get().partitionId() << 36, capacity, with_tokens)
        for batch in text_slices(batches, keep_words=True):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded(texts, path), strict=True):
                ids += end
                total, start = len(ids) // 4, 0
                for n in cut(total, capacity):
                    sequences.add(doc_id, start, ids[4 * start : 4 * (start + n)], total)
                    start += n
            if sequences.rows:
                yield batch_of(sequences.rows)
                sequences.rows = []
        sequences.finish()
        if sequences.rows:
            yield batch_of(sequences.rows)

    return run


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    with_tokens: bool = False,
) -> DataFrame:
    """Pack every document of ``docs(doc_id, text)`` into sequences of at most ``capacity`` tokens.

    A document is its token ids and then ``end_id``; a null or empty text is the end id alone.
    One row per piece: ``doc_id, start`` (the document's ids before it), ``length, ids_crc32, doc_tokens,
    sequence_id, offset`` and, if asked for, the ``tokens`` themselves.  Repeated rows and rows without a
    doc_id are packed like any other.  ``capacity`` is a power of two.

    The tokenizer must drop white space, so that words are encoded apart from each
    other; by default it is ``word_bpe_49k.json`` in $TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    schema = PIECES + ", tokens array<int>" * with_tokens
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_pack(path, capacity, end_id, with_tokens), schema)
